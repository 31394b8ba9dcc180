"""Labelled samples for fitting text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure models on: one in five, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts and labels (text, label) of at most ``limit`` labelled documents that may be trained on.

    The choice is by hash of the id: the same documents every time, whatever
    the order of rows, and spread over the whole table.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")
