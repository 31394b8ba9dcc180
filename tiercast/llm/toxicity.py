"""Toxicity scores from a linear model over character n-grams.

Every n-gram of a text is a yes-or-no feature, scaled by its naive Bayes
log-count ratio: how much more often toxic texts hold it than others do. A
logistic regression on the scaled features gives the score. N-grams of up to
eight characters find insults with any ending, in any language the labels
cover, without taking their common syllables for insults. Both classes weigh
the same in training, so that a language with few toxic examples still counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.shared import documents, keep, slices
from tiercast.llm.training import held_out, labelled_sample
from tiercast.session import read_table

SIZES = (4, 6, 8)
BITS = 22
#: Labelled documents a model is fitted on, at most, and n-grams it keeps. Many more n-grams would only recall single texts.
SAMPLE, FEATURES = 6_000, 1 << 11


def ngram_features(text: str) -> np.ndarray:
    """Hashed features of a text's character n-grams, each once; words are set apart by one space."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    found, h = [], np.zeros(len(codes), dtype=np.uint32)
    for i in range(min(max(SIZES), len(codes))):  # hashes of i + 1 characters grow from those of i
        h = (h[:len(codes) - i] ^ codes[i:]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        if i + 1 in SIZES:
            found.append(h >> np.uint32(32 - BITS))
    if not found:
        return np.zeros(0, dtype=np.uint32)
    every = np.concatenate(found)
    place = np.arange(len(every), dtype=np.int32)
    last = np.empty(1 << BITS, dtype=np.int32)  # only places written on the next line are read
    last[every] = place
    return every[last[every] == place]


def _fit(rows: list[np.ndarray], toxic: np.ndarray, log_ratio: np.ndarray, ridge: float = 1e-3, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on features scaled by ``log_ratio``; both classes weigh the same."""
    sizes = np.array([len(r) for r in rows])
    flat, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    scale, n = log_ratio[flat], len(rows)
    weight = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (n - toxic.sum()))
    w, b = np.zeros(len(log_ratio)), 0.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, rounds + 1):
        score = b + np.bincount(row, w[flat] * scale, minlength=n)
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) * weight
        slope = np.append(np.bincount(flat, error[row] * scale, minlength=len(w)) + ridge * w, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w * log_ratio, b


class ToxicityModel:
    """A fitted model: one weight per hashed n-gram, and an intercept."""

    def __init__(self, spark: SparkSession, features: np.ndarray, weights: np.ndarray, intercept: float):
        self.parts = spark.sparkContext.broadcast((features, weights.astype(np.float32), intercept))

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null, empty and blank texts get what the model gives a text without known n-grams."""
        parts = self.parts

        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            features, weights, intercept = parts.value
            table = np.zeros(1 << BITS, dtype=np.float32)
            table[features] = weights
            sums = np.array([intercept + table[ngram_features(t)].sum(dtype=np.float64) for part in slices(texts) for t in part])
            return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())

        return run(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, features: int = FEATURES) -> ToxicityModel:
    """Fit on at most ``sample`` labelled rows of ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Only the ``features`` n-grams that tell most about toxicity are kept, so
    what reaches the driver is bounded. Without labels of both kinds every
    text scores the same: the smoothed share of toxic labels.
    """
    @F.arrow_udf("array<int>")
    def ngrams(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_features(t).astype(np.int32) for part in slices(texts) for t in part], pa.list_(pa.int32()))

    rows = keep(labelled_sample(docs, labels, "toxic", sample)
                .select(F.monotonically_increasing_id().alias("row"), "label", ngrams(F.col("text")).alias("found")), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 0.5) / (toxic + clean + 1)
        return ToxicityModel(docs.sparkSession, np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("n") - F.col("toxic") + 1) / (clean + 2))
    told = (rows.select("label", F.explode("found").alias("feature"))
            .groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
            .select("feature", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt("n")).alias("gain"))
            .orderBy(F.desc("gain"), "feature").limit(features).collect())
    told.sort(key=lambda r: r["feature"])
    chosen = np.array([r["feature"] for r in told], dtype=np.int64)
    # Looked up row by row: a join would first turn every n-gram of the sample into a row to sort.
    own = F.sort_array(F.array_intersect("found", F.lit(chosen.tolist()).cast("array<int>")))
    known = rows.select("row", "label", own.alias("found")).orderBy("row").toArrow()
    weights, intercept = _fit([np.searchsorted(chosen, np.array(x, dtype=np.int64)) for x in known.column("found").to_pylist()],
                              known.column("label").to_numpy().astype(float), np.array([r["ratio"] for r in told]))
    return ToxicityModel(docs.sparkSession, chosen, weights, intercept)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with a model fitted on the labelled documents that aren't held out."""
    docs = documents(spark, folder)
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
