"""Approximate profiles for very large tables.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``); a sketch
  stays in exact coupon mode for small cardinalities, so small counts come
  out exact. Sketches of partitions merge map-side, so one small sketch per
  task is shuffled.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary) with a
  rank error of at most ``1 / accuracy`` of the rows; the maximum is exact.
* Label and term counts need no estimate: a per-key count with map-side
  combining is already one pass, and its result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.ml.vocabulary import VocabularySettings, choose_vocabulary, term_statistics
from tiercast.operators.prepare import label_distribution

SKETCH_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_dataset_profile(prepared: DataFrame) -> DataFrame:
    """Exact row and empty-text counts; sketched distinct tickets, domains and root labels."""
    return prepared.agg(
        F.count(F.lit(1)).alias("n_rows"),
        approx_distinct("ticket_id").cast("bigint").alias("approx_tickets"),
        approx_distinct("y1").cast("bigint").alias("approx_y1_classes"),
        approx_distinct("y2").cast("bigint").alias("approx_y2_classes"),
        F.count_if(F.col("summary") == "").alias("missing_text_summary"),
        F.count_if(F.col("content") == "").alias("missing_text_content"),
    )


def approx_label_distribution(prepared: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` labels per level with their counts (computed exactly)."""
    d = label_distribution(prepared, top=top, full_levels=())
    return d.select("level", "rank", "label", F.col("count").alias("approx_count"))


def length_quantiles(texts: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (source, field): approximate quantiles of ``length`` plus the exact maximum."""
    agg = texts.filter(F.col("length").isNotNull()).groupBy("source", "field").agg(
        F.percentile_approx("length", list(quantiles), accuracy).alias("qs"),
        F.max("length").alias("max_len"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("qs").alias("v"))
    body = agg.select("source", "field", F.explode(pairs).alias("p"), "n").select(
        "source", "field", F.col("p.q").alias("q"), F.col("p.v").cast("bigint").alias("value"), "n"
    )
    top = agg.select("source", "field", F.lit(1.0).alias("q"), F.col("max_len").cast("bigint").alias("value"), "n")
    return body.unionByName(top)


def text_lengths(df: DataFrame, source: str, fields=("content", "summary")) -> DataFrame:
    """Long form (source, field, length in code points) of a table's text columns."""
    stack = ", ".join(f"'{f}', char_length(`{f}`)" for f in fields)
    return df.selectExpr(f"'{source}' as source", f"stack({len(fields)}, {stack}) as (field, length)")


def frequent_terms(docs: DataFrame, doc: str, text: str, min_share: float = 0.001, min_df: int = 4) -> DataFrame:
    """Terms in at least ``max(min_df, min_share * N)`` documents, with their document count."""
    per_term, n_docs = term_statistics(docs, doc, text)
    n = int(n_docs.first()["n"])
    threshold = max(float(min_df), n * min_share)
    return per_term.filter(F.col("df") >= threshold).select("term", F.col("df").cast("bigint").alias("approx_df"))


def vocabulary_table(docs: DataFrame, doc: str, text: str, settings: VocabularySettings = VocabularySettings()) -> DataFrame:
    """The vocabulary table from one aggregate over the corpus."""
    per_term, n_docs = term_statistics(docs, doc, text)
    n = int(n_docs.first()["n"])
    return choose_vocabulary(per_term, n, settings)
