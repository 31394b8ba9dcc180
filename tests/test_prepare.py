"""Preparation, reply dedup and the stratified split on small built inputs."""

import math

import pytest
from pyspark.sql import functions as F

from tiercast import MISSING
from tiercast.operators import prepare as prep
from tiercast.operators import replies

SCHEMA = ("ticket_id bigint, interaction_id bigint, summary string, content string, y1 string, y2 string, "
          "y3 string, y4 string, source_file string")


def test_prepare_rules(spark):
    rows = [
        (1, 1, None, "body", " Storefront ", " Fault ", "  ", "N/A", "s"),
        (1, 2, "  ", "NA", None, "Request", " Refund ", " Full refund", "s"),
        (2, 3, "x", "y", "nan", " ", "a", "b", "s"),        # blank root label: dropped
        (2, 4, "x", "y", "d", None, "a", "b", "s"),         # null root label: dropped
        (3, 5, "x", "y", "d", "#N/A", "a", "b", "s"),       # missing-value text: dropped
        (3, 6, "keep  inner", " y", "d", "Fault", " Rückbuchung　", "<NA>", "s"),
    ]
    df, report = prep.prepare_training_rows(spark.createDataFrame(rows, SCHEMA))
    got = {r.interaction_id: r for r in df.collect()}
    assert sorted(got) == [1, 2, 6]
    assert report.counts() == (6, 3)
    assert (got[1].summary, got[1].content, got[1].y1, got[1].y2, got[1].y3, got[1].y4) == (
        "", "body", "Storefront", "Fault", MISSING, MISSING)
    assert (got[2].summary, got[2].content, got[2].y1, got[2].y3, got[2].y4) == ("", "", None, "Refund", "Full refund")
    assert (got[6].summary, got[6].content, got[6].y3, got[6].y4) == ("keep  inner", " y", "Rückbuchung", MISSING)


def test_label_distribution_ties(spark):
    rows = [(1, i, "", "", "d", lab, MISSING, MISSING, "s") for i, lab in enumerate(["b", "a", "a", "b", "c"])]
    got = prep.label_distribution(spark.createDataFrame(rows, SCHEMA)).filter("level = 'y2'").orderBy("rank").collect()
    assert [(r["rank"], r.label, r["count"]) for r in got] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_class_weights_sum_to_rows(spark):
    rows = [(1, i, "", "", "d", lab, MISSING, MISSING, "s") for i, lab in enumerate("aaaabbc")]
    w = prep.balanced_class_weights(spark.createDataFrame(rows, SCHEMA)).filter("level = 'y2'").collect()
    assert sum(r.rows * r.weight for r in w) == pytest.approx(7)
    assert {r.label: round(r.weight, 6) for r in w} == {"a": round(7 / 12, 6), "b": round(7 / 6, 6), "c": round(7 / 3, 6)}


DEDUP = [
    (1, 1, "App crashes.", "App crashes."),
    (1, 2, "Still broken. Re: App crashes.", "Still broken."),
    (1, 3, "Re: App crashes.", "Re: App crashes."),
    (1, 4, "app crashes. RE: app crashes.", "app crashes."),
    (1, 5, "Fixed. *****(PERSON) Customer Support team,", "Fixed."),
    (2, 6, "Still broken. Re: App crashes.", "Still broken. App crashes."),
    (None, 7, "Same. Re: Same.", "Same."),
    (None, 8, "Same. Re: Same.", "Same."),
    (3, 9, "", ""),
]


@pytest.mark.parametrize("parts", [1, 5])
def test_dedup_fixture(spark, parts):
    df = spark.createDataFrame([(t, i, c) for t, i, c, _ in DEDUP], "ticket_id bigint, interaction_id bigint, content string")
    got = {r.interaction_id: r.content_dedup for r in replies.dedup_interactions(df.repartition(parts)).collect()}
    assert got == {i: want for _, i, _, want in DEDUP}


def test_dedup_exact_copies(spark):
    # A repeated row: the first copy keeps its own fragment, the second copy finds it seen.
    rows = [(1, 1, "Hello. Re: Old."), (1, 1, "Hello. Re: Old.")]
    df = spark.createDataFrame(rows, "ticket_id bigint, interaction_id bigint, content string")
    got = sorted(r.content_dedup for r in replies.dedup_interactions(df).collect())
    assert got == ["Hello. Old.", "Hello. Re: Old."]


def test_reply_stats(spark):
    df = spark.createDataFrame([(t, i, c) for t, i, c, _ in DEDUP], "ticket_id bigint, interaction_id bigint, content string")
    stats = {r.ticket_id: r for r in replies.reply_dedup_stats(df).collect()}
    assert set(stats) == {1, 2, 3}
    assert (stats[1].interactions, stats[1].fragments, stats[1].kept) == (5, 7, 4)
    assert stats[3].fragments == 0 and stats[3].chars_before == 0


def _split_rows(spark, sizes):
    rows, i = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((i // 3, i, "", "", "d", label, MISSING, MISSING, "s"))
            i += 1
    return spark.createDataFrame(rows, SCHEMA)
