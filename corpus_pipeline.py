"""Clean a text corpus for language-model training, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark passages go, secrets are blacked out, and what is
left becomes token ids. Every stage is a function of (spark, docs, folder) that
returns the documents it keeps with all their columns; the last one returns
token ids. Each result is written and read back before the next stage, so a
lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm import bpe, decontaminate, secret_scan, simhash, toxicity
from tiercast.llm.shared import bound_batches, documents, keep, tokenizer_path
from tiercast.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    bound_batches(spark)
    model = toxicity.fit_toxicity(documents(spark, folder), read_table(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Ids may repeat or be null, so rows are told apart by a key of their own. It
    is written down with them, as it could change if it were computed again.
    """
    bound_batches(spark)
    rows = keep(docs.withColumn("_row_key", F.monotonically_increasing_id()), "near-duplicate-rows")
    groups = simhash.near_duplicates(rows, doc_id="_row_key").select(F.col("doc_id").alias("_row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row_key"))["_row_key"]
    kept = rows.select("_row_key", "doc_id").join(groups, "_row_key").groupBy("component_id").agg(first.alias("_row_key"))
    return rows.join(kept, "_row_key", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str, least_words: int = decontaminate.LEAST_WORDS) -> DataFrame:
    """Documents without benchmark passages of at least ``least_words`` words.

    Each row is judged by its text alone, whatever its id. One item such as
    "yes" would empty the corpus, so shorter ones are left to the caller.
    """
    bound_batches(spark)
    return docs.where(~decontaminate.holds_passage(read_table(spark, folder, "benchmark"), F.col("text"), least_words=least_words))


def black_out_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    # Only the text goes through the scan, so that columns of any name come out as they were.
    rows = secret_scan.find_secrets(docs.select("text", F.struct(*docs.columns).alias("row")))
    clean = rows.select("row", secret_scan.redact(F.col("text"), F.col("spans")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit) of every document."""
    bound_batches(spark)
    tokenizer = bpe.Tokenizer(spark, tokenizer_path("word_bpe_49k.json"))
    return (docs.select("doc_id", tokenizer.encode(F.col("text")).alias("token_ids"))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", black_out_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
