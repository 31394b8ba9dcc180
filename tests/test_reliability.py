"""Calibrated confidences and accuracy intervals on small made-up predictions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiercast.operators import reliability as rel

COLUMNS = "model string, ticket_id long, interaction_id long, y2_true string, y2_pred string, y2_conf double"


def predictions(spark, rows):
    """Rows of (model, ticket, interaction, correct, confidence) at one level."""
    return spark.createDataFrame([(m, t, i, "a", "a" if ok else None, c) for m, t, i, ok, c in rows], COLUMNS)


def test_calibration_pools_confidences_that_fall_short(spark):
    rows = [("m", 1, 1, True, 0.3), ("m", 1, 2, False, 0.5), ("m", 1, 3, True, 0.9), ("m", 1, 4, True, None), ("m", 1, 5, True, float("nan"))]
    counts = rel.confidence_counts(predictions(spark, rows + rows[:2]), ["y2"])
    fitted = rel.fit_calibration(counts)
    got = {r.confidence: (r.rows, r.correct, r.calibrated) for r in rel.calibrate(counts, fitted).collect()}
    assert got == {0.3: (1, 1, 0.5), 0.5: (1, 0, 0.5), 0.9: (1, 1, 1.0)}
    new = spark.createDataFrame([("m", 0.1), ("m", 0.7), ("m", 1.0), ("m", None), ("other", 0.5)], "model string, confidence double")
    applied = rel.calibrate(new.withColumn("level", F.lit("y2")), fitted).collect()
    assert [r.calibrated for r in applied] == [0.5, pytest.approx(0.75), 1.0, None, None]


def test_intervals_equal_plain_resampling(spark):
    rng = np.random.default_rng(3)
    rows, n = [], 0
    for ticket in range(60):
        for _ in range(int(rng.integers(1, 9)) + 60 * (ticket == 0)):
            n += 1
            rows += [("a", ticket, n, bool(rng.random() < 0.3 + 0.5 * (ticket % 2)), 0.5), ("b", ticket, n, bool(rng.random() < 0.6), 0.5)]
    got = {(r.model, r.baseline): r for r in rel.accuracy_intervals(predictions(spark, rows + rows[:50]).repartition(5), ["y2"]).collect()}
    assert set(got) == {("a", ""), ("b", ""), ("a", "b")}
    score = {m: np.array([r[3] for r in rows if r[0] == m], dtype=float) for m in "ab"}
    ticket = np.array([r[1] for r in rows if r[0] == "a"])
    for key, values in {("a", ""): score["a"], ("b", ""): score["b"], ("a", "b"): score["a"] - score["b"]}.items():
        sums, sizes = np.bincount(ticket, values), np.bincount(ticket)
        drawn = rng.integers(0, 60, (20_000, 60))
        low, high = np.quantile(sums[drawn].sum(axis=1) / sizes[drawn].sum(axis=1), [0.025, 0.975])
        r = got[key]
        assert (r.tickets, r.interactions, r.estimate) == (60, n, pytest.approx(values.mean()))
        assert abs(r.lower - low) < 0.1 * (high - low) and abs(r.upper - high) < 0.1 * (high - low)


def test_intervals_of_one_ticket_and_of_none(spark):
    one = predictions(spark, [("a", 1, 1, True, 0.5), ("a", 1, 2, False, 0.5), ("a", 1, 3, False, 0.5), ("b", 1, 9, True, 0.5)])
    got = {(r.model, r.baseline): r for r in rel.accuracy_intervals(one, ["y2"]).collect()}
    assert set(got) == {("a", ""), ("b", "")}  # no interaction in common, no comparison
    assert all(r.lower == r.estimate == r.upper for r in got.values())
    assert rel.accuracy_intervals(one.limit(0), ["y2"]).count() == 0
    assert rel.fit_calibration(rel.confidence_counts(one.limit(0), ["y2"])).count() == 0
