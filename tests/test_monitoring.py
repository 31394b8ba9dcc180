"""Watching a cascade in use, follow-up texts, message files and late rows, on small made-up rows."""

import math

import pytest
from pyspark.sql import functions as F
from tiercast.operators.evaluation import current_performance
from tiercast.operators.replies import unseen_content

MARK = " Re: "


def test_unseen_content_keeps_only_new_fragments(spark):
    history = spark.createDataFrame([(1, "old text"), (1, None), (2, None), (None, "first")], "ticket_id long, content string")
    rows = [
        (10, 1, f"new words{MARK}old text", 5), (11, 1, f"more{MARK}new words{MARK}more", 6), (12, 1, "old text", 7),
        (13, 2, "old text", 1), (14, None, "first", 1), (15, None, "first", 2), (16, 3, None, 1),
    ]
    messages = spark.createDataFrame(rows, "message_id long, ticket_id long, content string, s long").withColumn(
        "sent_at", F.timestamp_seconds("s"))
    got = {r.message_id: (r.content_unseen, r.known_ticket) for r in unseen_content(messages, history).collect()}
    assert got == {
        10: ("new words", True), 11: ("more", True), 12: ("old text", True), 13: ("old text", True),
        14: ("first", False), 15: ("first", False), 16: ("", False),
    }


def test_predictions_are_judged_by_current_labels(spark):
    none = "__MISSING__"
    stored = spark.createDataFrame(
        [("m", 1, "a", "a", "b", "b", none, "c"), ("m", 2, "a", "x", "b", "b", "c", "c"), ("m", 9, "a", "a", "b", "b", "c", "c")],
        "model string, interaction_id long, y2_true string, y2_pred string, y3_true string, y3_pred string, y4_true string, y4_pred string")
    truth = spark.createDataFrame([(1, "s", "a", none, none), (2, "s", "x", "b", "z")],
                                  "interaction_id long, source_file string, y2_now string, y3_now string, y4_now string")
    got = {r.level: tuple(r)[3:] for r in current_performance(stored, truth).collect()}
    chained = pytest.approx((1 + 2 / 3) / 2)
    assert got == {"y2": (2, 2, 2, 1.0, 1, chained), "y3": (2, 1, 1, 1.0, 1, chained), "y4": (2, 1, 0, 0.0, 1, chained)}
