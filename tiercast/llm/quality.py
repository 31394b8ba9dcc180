"""Text quality scores from a factorisation machine.

A text is described by its hashed words, by statistics of its structure
(capitals, signs, repeated words and lines, ...) and by its size. The model
adds a weight for each of them and one for each pair; pair weights are products
of short factor vectors, so that all pairs together take linear time: half the
square of the summed factors less the summed squares.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.shared import documents, slices
from tiercast.llm.training import held_out, labelled_sample
from tiercast.session import read_table

BUCKETS, FACTORS = 1 << 14, 4
#: Labelled documents a model is fitted on, at most.
SAMPLE = 6_000
CAPITALS, LETTERS = re.compile("[A-ZÀ-ÖØ-Þ]+"), re.compile(r"[^\W\d_]+")
DIGITS, SIGNS = re.compile(r"\d+"), re.compile(r"[^\w\s.,;:'\"()-]+")
STATISTICS = 10


def describe(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed distinct words of a text, and its statistics; both are zero for a blank text."""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    distinct = set(words)
    n, count = max(len(text), 1), max(len(words), 1)
    share = lambda pattern: sum(map(len, pattern.findall(text))) / n
    letters = share(LETTERS)
    shape = np.array([
        letters, share(CAPITALS) / max(letters, 1 / n), share(DIGITS), share(SIGNS),
        len(distinct) / count, len(set(lines)) / max(len(lines), 1), sum(map(len, words)) / count / 10,
        len(SIGNS.findall(text)) / count, np.log1p(len(text)) / 10, np.log1p(len(lines)) / 10]) if words else np.zeros(STATISTICS)
    crc = zlib.crc32
    hashed = np.array([crc(w.lower().encode("utf-8", "replace")) for w in distinct], dtype=np.uint32) % BUCKETS
    return np.unique(hashed).astype(np.int32), shape


class FactorisationMachine:
    """Weights and factors for word buckets and standardised statistics."""

    def __init__(self, middle: np.ndarray, spread: np.ndarray, bias: float):
        self.middle, self.spread, self.bias = middle, spread, bias
        size = BUCKETS + STATISTICS
        self.weights = np.zeros(size)
        self.factors = np.random.default_rng(7).normal(0, 0.02, (size, FACTORS))

    def columns(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, feature and value of everything that isn't zero; a text's words have length one together."""
        shapes = np.clip((np.array([s for _, s in rows]) - self.middle) / self.spread, -5, 5)
        sizes = np.array([len(w) for w, _ in rows])
        row = np.concatenate([np.repeat(np.arange(len(rows)), sizes), np.repeat(np.arange(len(rows)), STATISTICS)])
        feature = np.concatenate([*(w for w, _ in rows), np.tile(np.arange(BUCKETS, BUCKETS + STATISTICS), len(rows))])
        value = np.concatenate([np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes), shapes.ravel()])
        return row, feature, value

    def sums(self, n: int, row: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Raw score of each row, and its summed factors."""
        scaled = self.factors[feature] * value[:, None]
        total = np.stack([np.bincount(row, scaled[:, k], minlength=n) for k in range(FACTORS)], axis=1)
        squares = np.bincount(row, (scaled**2).sum(axis=1), minlength=n)
        linear = np.bincount(row, self.weights[feature] * value, minlength=n)
        return self.bias + linear + 0.5 * ((total**2).sum(axis=1) - squares), total

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        raw, _ = self.sums(len(rows), *self.columns(rows))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 120, ridge: float = 1e-4) -> None:
        """Logistic loss by full gradient steps with adaptive step sizes."""
        row, feature, value = self.columns(rows)
        n, size = len(rows), len(self.weights)
        state = np.zeros((2, size, FACTORS + 1))
        for step in range(1, rounds + 1):
            raw, total = self.sums(n, row, feature, value)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - good) / n
            pull = error[row] * value
            slope = np.empty((size, FACTORS + 1))
            slope[:, 0] = np.bincount(feature, pull, minlength=size) + ridge * self.weights
            own = np.bincount(feature, pull * value, minlength=size)
            for k in range(FACTORS):
                slope[:, k + 1] = (np.bincount(feature, pull * total[row, k], minlength=size)
                                   - own * self.factors[:, k] + ridge * self.factors[:, k])
            state[0] = 0.9 * state[0] + 0.1 * slope
            state[1] = 0.99 * state[1] + 0.01 * slope**2
            move = 0.05 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
            self.weights -= move[:, 0]
            self.factors -= move[:, 1:]
            self.bias -= 0.5 * error.sum()


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled rows of ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Only hashed words and statistics of those rows reach the driver. Without
    labelled rows, every text scores one half.
    """
    @F.arrow_udf("struct<words:array<int>,shape:array<double>>")
    def described(texts: pa.Array) -> pa.Array:
        words, shapes = zip(*(describe(t) for part in slices(texts) for t in part), strict=True) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(words, pa.list_(pa.int32())), pa.array(shapes, pa.list_(pa.float64()))], ["words", "shape"])

    found = (labelled_sample(docs, labels, "quality", sample).select("label", described(F.col("text")).alias("d"))
             .select("label", "d.words", "d.shape").toArrow())
    if not found.num_rows:
        model = FactorisationMachine(np.zeros(STATISTICS), np.ones(STATISTICS), 0.0)
        model.factors[:] = 0
        return model
    rows = [(w.values.to_numpy(), s.values.to_numpy()) for w, s in zip(found.column("words"), found.column("shape"), strict=True)]
    good = found.column("label").to_numpy().astype(float)
    order = np.lexsort([good, *np.array([s for _, s in rows]).T])  # the same sums whatever the order of rows
    rows, good = [rows[i] for i in order], good[order]
    shapes = np.array([s for _, s in rows])
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = FactorisationMachine(shapes.mean(axis=0), shapes.std(axis=0) + 1e-3, float(np.log(share / (1 - share))))
    model.fit(rows, good)
    return model


def quality_score(spark: SparkSession, model: FactorisationMachine, text: Column) -> Column:
    """Probability that a text is of good quality; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        scores = [shared.value.score([describe(t) for t in part]) for part in slices(texts)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())

    return run(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, with a model fitted on the labelled documents that aren't held out."""
    docs = documents(spark, folder)
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
