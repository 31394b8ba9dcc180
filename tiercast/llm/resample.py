"""Draw documents that resemble a target collection, by importance resampling.

A text is a bag of hashed words and word pairs. How much more often the target
collection holds a bucket than the documents do is the bucket's gain; the mean
gain of a text's features is its weight. Adding Gumbel noise to the weights and
taking the highest scores draws documents in proportion to their weights,
without replacement.

Texts are split, coded and paired by Arrow kernels: only distinct words and
distinct pairs are ever hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.shared import documents, keep, text_runs
from tiercast.session import read_table

#: What stands between words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


def hashed_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, then pairs of neighbouring words: per occurrence its text and code, per code its bucket."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=BETWEEN)
    flat = pc.list_flatten(words)
    filled = pc.greater(pc.binary_length(flat), 0)
    home = pc.list_parent_indices(words).filter(filled).to_numpy()
    coded = flat.filter(filled).dictionary_encode()
    names, codes = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy().astype(np.int64)
    sums = [zlib.crc32(name) for name in names]
    yield home, codes, np.array(sums, dtype=np.int64) % BUCKETS

    together = home[1:] == home[:-1]
    pairs = pa.array((codes[:-1] * len(names) + codes[1:])[together], pa.int64()).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(names), 1))
    sums = [zlib.crc32(b" " + names[b], sums[a]) for a, b in zip(first.tolist(), second.tolist(), strict=True)]
    yield home[1:][together], pairs.indices.to_numpy(), np.array(sums, dtype=np.int64) % BUCKETS


def bucket_counts(df: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS)
        for batch in batches:
            for texts in text_runs(batch.column(0)):
                for _, codes, buckets in hashed_features(texts):
                    total += np.bincount(buckets, np.bincount(codes, minlength=len(buckets)), BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found].astype(np.int64))], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for r in df.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, target to corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def resample(df: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``df`` with its weight, score and rank: doc_id, n_features, weight, score, rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn:
    those with the highest scores, ties to the smaller id. They have ranks from
    1 on, all others null. Noise depends on ``seed`` and the id alone, so a run
    can be repeated; a null id draws like an empty one, and repeated ids share
    their noise. Null and wordless texts have no features and weight 0. An
    empty target collection favours texts of rare features.
    """
    gains = bucket_gains(bucket_counts(df, text), bucket_counts(target, "text"))

    @F.arrow_udf("struct<n_features:long,n_words:long,weight:long>")
    def weigh(column: pa.Array) -> pa.Array:
        parts = []
        for texts in text_runs(column):
            total, n = np.zeros((2, len(texts)), dtype=np.int64)
            words = None
            for home, codes, buckets in hashed_features(texts):
                own = np.bincount(home, minlength=len(texts))
                words, n = own if words is None else words, n + own
                total += np.bincount(home, gains[buckets][codes], len(texts)).astype(np.int64)
            parts.append((n, words, np.where(n > 0, total // np.maximum(n, 1), 0)))
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_features", "n_words", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296)))
    scored = keep(df.select(F.col(doc_id).alias("doc_id"), weigh(F.col(text)).alias("found")).select(
        "doc_id", "found.n_features", "found.weight", (F.col("found.weight") + noise).alias("score"),
        (F.col("found.n_words") >= least_words).alias("may_be_drawn")), "resample-scores")

    # Rows are written in order; a row's rank is its place in its part plus the sizes of earlier parts.
    ordered = keep(scored.orderBy(F.desc("may_be_drawn"), F.desc("score"), "doc_id")
                   .withColumn("place", F.monotonically_increasing_id()), "resample-order")
    part = F.shiftright("place", 33).cast("int")
    sizes = (ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("may_be_drawn").alias("eligible"))
             .orderBy("part").collect())
    drawn = sum(r["eligible"] for r in sizes) * percent // 100
    before = accumulate((r["n"] for r in sizes), initial=0)
    parts = df.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(sizes, before)], "part int, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(parts), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the benchmark's texts being likeliest."""
    return resample(documents(spark, folder), read_table(spark, folder, "benchmark"))
