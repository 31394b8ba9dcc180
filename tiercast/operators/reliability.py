"""How far stored predictions can be trusted: calibrated confidences and intervals of accuracy.

Input is a wide table of predictions as in ``evaluation``, with ``interaction_id``
and ``ticket_id``; of rows that repeat a model and interaction, one counts.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast import LEVELS
from tiercast.operators.evaluation import applicable, chain_columns, long_predictions

CALIBRATION = "model string, level string, confidences array<double>, values array<double>"


def _once(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["model", "interaction_id"])


# ---------------------------------------------------------------- calibration

def confidence_counts(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Rows and correct rows per model, level and stated confidence, where there are a truth and a confidence."""
    stated = applicable(long_predictions(_once(df), levels)).where(F.col("confidence").isNotNull() & ~F.isnan("confidence"))
    return stated.groupBy("model", "level", "confidence").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("pred_label") == F.col("true_label")).alias("correct"))


def fit_calibration(counts: DataFrame, side_by_side: int = 4) -> DataFrame:
    """Per model and level, the non-decreasing function of confidence that fits the outcomes best.

    ``counts`` comes from ``confidence_counts``, best read from a written table,
    as each model and level is fitted by a job of its own. A function is stored
    as the ends of its level stretches, which are far fewer than confidences.
    """
    def fit(model: str, level: str) -> tuple:
        own = counts.where((F.col("model") == model) & (F.col("level") == level)).select(
            "confidence", (F.col("correct") / F.col("rows")).alias("share"), F.col("rows").cast("double").alias("weight"))
        found = IsotonicRegression(featuresCol="confidence", labelCol="share", weightCol="weight").fit(own)
        return model, level, found.boundaries.toArray().tolist(), found.predictions.toArray().tolist()

    pairs = counts.select("model", "level").distinct().collect()
    with ThreadPoolExecutor(max_workers=side_by_side) as pool:
        return counts.sparkSession.createDataFrame(list(pool.map(lambda p: fit(*p), pairs)), CALIBRATION)


def calibrated(confidence: Column, confidences: Column, values: Column) -> Column:
    """A calibration's value at ``confidence``: on the line between its neighbours, or that of the nearest end."""
    after = F.size(F.filter(confidences, lambda c: c <= confidence))
    low, high = F.get(values, after - 1), F.get(values, after)
    start, end = F.get(confidences, after - 1), F.get(confidences, after)
    value = F.coalesce(low + (high - low) * (confidence - start) / (end - start), low, high)
    return F.when(confidence.isNotNull() & ~F.isnan(confidence), value)


def calibrate(stated: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``calibrated`` to rows with ``model``, ``level`` and ``confidence``; null where nothing was learned.

    The calibration has one row per model and level, so every task gets it whole.
    """
    return (stated.join(F.broadcast(calibration), ["model", "level"], "left")
            .withColumn("calibrated", calibrated(F.col("confidence"), F.col("confidences"), F.col("values")))
            .drop("confidences", "values"))


# ---------------------------------------------------------------- intervals

def accuracy_intervals(df: DataFrame, levels=LEVELS, replicates: int = 2000, block: int = 50, seed: int = 7) -> DataFrame:
    """Chained accuracy per model, and its difference per pair of models, with 95% intervals.

    The bounds are quantiles over ``replicates`` draws of as many tickets as
    there are, with replacement; a ticket brings all its interactions. Tickets
    with equally many interactions and points are alike, so a draw needs no more
    than the numbers of tickets per kind. Kinds grow far slower than tickets, and
    the draws are dealt to tasks in blocks. The bounds don't depend on partitions.
    """
    # Scores are fractions of at most len(levels) parts; in whole points their sums are exact.
    unit = math.lcm(*range(1, len(levels) + 1))
    scored = _once(df).select("model", "interaction_id", "ticket_id", F.round(chain_columns(levels)["score"] * unit).cast("long").alias("points"))
    other = scored.select("interaction_id", F.col("model").alias("baseline"), F.col("points").alias("base_points"))
    pairs = scored.join(other, "interaction_id").where(F.col("model") < F.col("baseline"))
    compared = scored.select("model", F.lit("").alias("baseline"), "ticket_id", "points").unionByName(
        pairs.select("model", "baseline", "ticket_id", (F.col("points") - F.col("base_points")).alias("points")))
    tickets = compared.groupBy("model", "baseline", "ticket_id").agg(F.count(F.lit(1)).alias("size"), F.sum("points").alias("points"))
    kinds = tickets.groupBy("model", "baseline", "size", "points").agg(F.count(F.lit(1)).alias("tickets"))
    groups = kinds.groupBy("model", "baseline").agg(
        F.sum("tickets").alias("tickets"), F.sum(F.col("size") * F.col("tickets")).alias("interactions"),
        (F.sum(F.col("points") * F.col("tickets")) / F.sum(F.col("size") * F.col("tickets")) / unit).alias("estimate"),
        F.sort_array(F.collect_list(F.struct("size", "points", "tickets"))).alias("kinds"))

    @F.arrow_udf("array<double>")
    def draw(sizes: pa.Array, points: pa.Array, counts: pa.Array, blocks: pa.Array) -> pa.Array:
        out = []
        for size, point, count, number in zip(sizes, points, counts, blocks.to_pylist()):
            size, point, count = (x.values.to_numpy() for x in (size, point, count))
            rng, total = np.random.default_rng([seed, number]), int(count.sum())
            drawn = (rng.multinomial(total, count / total) for _ in range(block))
            out.append([float(d @ point / (d @ size) / unit) for d in drawn])
        return pa.array(out, pa.list_(pa.float64()))

    blocks = F.explode(F.sequence(F.lit(1), F.lit(-(-replicates // block)))).alias("block")
    dealt = groups.select("*", blocks).repartition("model", "baseline", "block")
    draws = dealt.select("model", "baseline", "tickets", "interactions", "estimate",
                         F.explode(draw("kinds.size", "kinds.points", "kinds.tickets", "block")).alias("drawn"))
    return draws.groupBy("model", "baseline", "tickets", "interactions", "estimate").agg(
        F.percentile("drawn", F.lit(0.025)).alias("lower"), F.percentile("drawn", F.lit(0.975)).alias("upper")
    ).select("model", "baseline", "tickets", "interactions", "estimate", "lower", "upper")
