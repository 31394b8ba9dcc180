"""Streaming jobs: same result as batch, independent of micro-batches, restartable."""

import os
import tempfile

import pandas as pd
import pytest

from tests.conftest import folder
from tiercast.streaming.ingest import ingest_landing, labelled_table, quarantined


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_landing_ingest_quarantines_and_never_appends_twice(spark):
    d = _tmp()
    landing = f"{d}/landing"
    for name in ("store_interactions", "purchase_interactions"):
        spark.read.parquet(f"{folder('sf0.001')}/{name}.parquet").repartition(2).write.parquet(f"{landing}/{name}")
    # A file without a required column: it must go to quarantine.
    spark.read.parquet(f"{folder('sf0.001')}/purchase_interactions.parquet").limit(5).drop("content") \
        .coalesce(1).write.mode("append").parquet(f"{landing}/purchase_interactions")
    args = (f"{d}/table", f"{d}/quarantine", f"{d}/checkpoint")
    ingest_landing(spark, landing, *args, max_files=2)
    n = sum(spark.read.parquet(f"{folder('sf0.001')}/{t}.parquet").count()
            for t in ("store_interactions", "purchase_interactions"))
    assert labelled_table(spark, f"{d}/table").count() == n
    reasons = quarantined(spark, f"{d}/quarantine").collect()
    assert len(reasons) == 1 and "content" in reasons[0].reason
    # Run again after a restart with no new files: nothing is appended.
    ingest_landing(spark, landing, *args, max_files=2)
    assert labelled_table(spark, f"{d}/table").count() == n


def test_unreadable_and_wrongly_typed_files_are_set_aside(spark, tmp_path):
    # Three files made up for this test: a good one, one with a wrong type, one that is no Parquet file.
    good = spark.createDataFrame([(1, 2, "s", "c", "a", "b", "c", "d")],
                                 "ticket_id long, interaction_id long, summary string, content string, type1 string, type2 string, type3 string, type4 string")
    for name, df in (("good", good), ("typed", good.selectExpr("* except (summary)", "7 AS summary"))):
        df.coalesce(1).write.parquet(str(tmp_path / "landing" / name))
    (tmp_path / "landing" / "broken").mkdir()
    (tmp_path / "landing" / "broken" / "x.parquet").write_bytes(b"not a parquet file")
    paths = [str(tmp_path / x) for x in ("landing", "table", "quarantine", "checkpoint")]
    for _ in range(2):
        ingest_landing(spark, *paths)
    assert labelled_table(spark, paths[1]).count() == 1
    assert {r.source_file for r in quarantined(spark, paths[2]).collect()} == {"typed", "broken"}
