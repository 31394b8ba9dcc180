"""Terms, vocabulary and TF-IDF weights.

Terms of a document are its word tokens (runs of two or more letters, digits
or underscores, after accent folding and lower-casing) and each adjacent pair
of tokens joined by one space.

Two representations are offered:

* long tables ``(doc, term, tf)`` and ``(doc, term, index, weight)`` for
  inspection and reports, and
* a column of sparse weights for models, computed row by row with no shuffle:
  ``CountVectorizerModel`` counts the known terms, native array functions
  apply sublinear tf, idf and L2 normalisation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.text import fold_accents

TOKEN = r"[\p{L}\p{N}_]{2,}"


@dataclass(frozen=True)
class VocabularySettings:
    """How the vocabulary is chosen."""

    max_terms: int = 2000
    min_df: int = 4
    max_df_share: float = 0.9


def tokens(text: Column | str) -> Column:
    """Word tokens of an accent-folded, lower-cased text, in order."""
    c = F.col(text) if isinstance(text, str) else text
    folded = F.lower(fold_accents(F.coalesce(c, F.lit(""))))
    return F.regexp_extract_all(folded, F.lit(TOKEN), 0)


def ngram_terms(toks: Column) -> Column:
    """Unigrams followed by adjacent bigrams."""
    n = F.size(toks)
    bigrams = F.when(
        n > 1,
        F.zip_with(F.slice(toks, F.lit(1), n - 1), F.slice(toks, F.lit(2), n - 1), lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(toks, bigrams)


def terms(text: Column | str) -> Column:
    """All terms (unigrams and bigrams) of a text."""
    return ngram_terms(tokens(text))


def term_frequencies(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """One row per document and distinct term with its count ``tf``."""
    exploded = docs.select(F.col(doc), F.explode(terms(text)).alias("term"))
    return exploded.groupBy(doc, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_statistics(docs: DataFrame, doc: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``(per_term, n_docs)``: document frequency and total count per term, and N.

    Rows of ``docs`` are documents (repeated rows count as separate documents).
    Each row's terms are sorted, so that the first of equal ones can be told:
    it counts for the document frequency, all count for the corpus. Both come
    from one aggregate keyed by term, so the only shuffle carries map-side
    partial counts per term.
    """
    # The outer array holds one item, so that a row's terms are found and sorted once.
    marks = F.flatten(F.transform(F.array(F.sort_array(terms(text))), lambda t: F.transform(
        t, lambda x, i: F.struct(x.alias("term"), F.when((i > 0) & (F.get(t, i - 1) == x), 0).otherwise(1).alias("first")))))
    per_term = docs.select(F.explode(marks).alias("m")).groupBy(F.col("m.term").alias("term")).agg(
        F.sum("m.first").cast("bigint").alias("df"), F.count(F.lit(1)).cast("bigint").alias("count")
    )
    n_docs = docs.agg(F.count(F.lit(1)).alias("n"))
    return per_term, n_docs


def choose_vocabulary(per_term: DataFrame, n: int, settings: VocabularySettings = VocabularySettings()) -> DataFrame:
    """Keep terms with min_df <= df <= max_df_share * N, then the ``max_terms``
    with the largest count (ties by term); index them in term order."""
    share = F.lit(settings.max_df_share).cast("decimal(20,10)")
    within = (F.col("df") >= settings.min_df) & (F.col("df").cast("decimal(38,10)") <= share * F.lit(n))
    top = per_term.filter(within).orderBy(F.desc("count"), F.asc("term")).limit(settings.max_terms)
    idx = F.row_number().over(Window.orderBy("term")) - 1
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1.0
    return top.select(
        "term", idx.cast("int").alias("index"), F.col("df").cast("bigint"), F.col("count").cast("bigint"),
        idf.alias("idf"),
    )


class EmptyVocabulary(ValueError):
    """No term met the document-frequency limits."""


@dataclass
class Vocabulary:
    """A fitted vocabulary: terms in index order with their idf, and N."""

    terms: list[str]
    idf: list[float]
    df: list[int]
    count: list[int]
    n_docs: int

    @property
    def size(self) -> int:
        return len(self.terms)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(t, i, d, c, w) for i, (t, d, c, w) in enumerate(zip(self.terms, self.df, self.count, self.idf))]
        return spark.createDataFrame(rows, "term string, index int, df bigint, count bigint, idf double")

    # ------------------------------------------------------------ vectors

    def tf_vectors(self, df: DataFrame, text: str, out: str) -> DataFrame:
        """Count vector of known terms per row (no shuffle)."""
        tmp = "__terms"
        model = CountVectorizerModel.from_vocabulary(self.terms, inputCol=tmp, outputCol=out)
        return model.transform(df.withColumn(tmp, terms(text))).drop(tmp)

    def weights(self, df: DataFrame, text: str, out: str) -> DataFrame:
        """Add ``out`` = struct(indices, values): the L2-normalised sublinear-tf x idf weights of each row."""
        tf = "__tf"
        # A literal that Spark folds into one constant array.
        idf = F.split(F.lit(" ".join(map(repr, self.idf))), " ").cast("array<double>")
        u = F.unwrap_udt(F.col(tf))
        scaled = F.zip_with(u["indices"], u["values"], lambda i, n: (F.lit(1.0) + F.log(n)) * F.element_at(idf, i + 1))
        norm = lambda w: F.sqrt(F.aggregate(w, F.lit(0.0), lambda total, x: total + x * x))
        # The inner arrays hold one item each, so that weights and norm are computed once.
        values = F.flatten(F.transform(F.transform(F.array(scaled), lambda w: F.struct(w.alias("w"), norm(w).alias("norm"))),
                                       lambda s: F.transform(s["w"], lambda x: x / s["norm"])))
        return self.tf_vectors(df, text, tf).withColumn(out, F.struct(u["indices"].alias("indices"), values.alias("values"))).drop(tf)

    def long_weights(self, df: DataFrame, doc: str, text: str) -> DataFrame:
        """One row per document and known term: term, index, weight."""
        w = self.weights(df, text, "__w")
        exploded = w.select(
            F.col(doc), F.explode(F.arrays_zip(F.col("__w.indices").alias("index"), F.col("__w.values").alias("weight"))).alias("e")
        )
        # The vocabulary table has at most ``max_terms`` rows, so it is broadcast.
        names = F.broadcast(self.table(df.sparkSession).select("index", "term"))
        weights = exploded.select(F.col(doc), F.col("e.index").cast("int").alias("index"), F.col("e.weight").alias("weight"))
        return weights.join(names, "index").select(doc, "term", "index", "weight")


def fit_vocabulary(docs: DataFrame, doc: str, text: str, settings: VocabularySettings = VocabularySettings()) -> Vocabulary:
    """Fit the vocabulary on ``docs``; only vocabulary-sized data reaches the driver."""
    per_term, n_docs = term_statistics(docs, doc, text)
    n = int(n_docs.first()["n"])
    table = choose_vocabulary(per_term, n, settings).orderBy("index").collect()
    if not table:
        raise EmptyVocabulary("no term meets the document-frequency limits")
    return Vocabulary(
        terms=[r["term"] for r in table],
        idf=[float(r["idf"]) for r in table],
        df=[int(r["df"]) for r in table],
        count=[int(r["count"]) for r in table],
        n_docs=n,
    )


def save_vocabulary(vocab: Vocabulary, spark: SparkSession, path: str, settings: VocabularySettings = VocabularySettings()) -> None:
    """Store the vocabulary table and its parameters under ``path``."""
    vocab.table(spark).coalesce(1).write.mode("errorifexists").parquet(f"{path}/terms")
    params = spark.createDataFrame(
        [(vocab.n_docs, settings.max_terms, settings.min_df, settings.max_df_share)],
        "n_docs bigint, max_terms int, min_df int, max_df_share double",
    )
    params.coalesce(1).write.mode("errorifexists").json(f"{path}/params")


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Reload a stored vocabulary; a missing path is an error."""
    from pyspark.errors import AnalysisException

    try:
        params = spark.read.json(f"{path}/params").first()
        rows = spark.read.parquet(f"{path}/terms").orderBy("index").collect()
    except AnalysisException as exc:
        raise FileNotFoundError(f"no saved vocabulary at {path}") from exc
    return Vocabulary(
        terms=[r["term"] for r in rows], idf=[float(r["idf"]) for r in rows],
        df=[int(r["df"]) for r in rows], count=[int(r["count"]) for r in rows], n_docs=int(params["n_docs"]),
    )


# ---------------------------------------------------------------- vectors

def to_vector(size: int, indices: Column, values: Column) -> Column:
    """Wrap indices and values into sparse ML vectors of ``size``; Arrow hands the arrays over as they are."""
    @F.arrow_udf(VectorUDT())
    def wrap(i: pa.Array, v: pa.Array) -> pa.Array:
        kind, sizes = pa.array(np.zeros(len(i), np.int8)), pa.array(np.full(len(i), size, np.int32))
        return pa.StructArray.from_arrays([kind, sizes, i, v], ["type", "size", "indices", "values"])

    return wrap(indices.cast("array<int>"), values.cast("array<double>"))
