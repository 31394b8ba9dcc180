"""Reading, validating and writing tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tiercast.sources.labelled import InvalidSource, SPREADSHEET_HEADERS, read_export, read_exports, write_table


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_missing_columns_are_named(spark):
    src = spark.read.parquet(f"{folder('sf0.001')}/purchase_interactions.parquet").drop("content", "type3")
    path = _tmp() + "/bad"
    src.write.parquet(path)
    with pytest.raises(InvalidSource, match=r"bad_export is missing columns: \['content', 'type3'\]"):
        read_export(spark, path, "bad_export")


def test_empty_source_fails(spark):
    src = spark.read.parquet(f"{folder('sf0.001')}/purchase_interactions.parquet").limit(0)
    path = _tmp() + "/empty"
    src.write.parquet(path)
    with pytest.raises(InvalidSource, match="has no rows"):
        read_export(spark, path, "empty_export")


def test_union_by_name_drops_phantoms(spark):
    f = folder("sf0.001")
    df = read_exports(spark, {"store_interactions": f"{f}/store_interactions.parquet",
                              "purchase_interactions": f"{f}/purchase_interactions.parquet"})
    assert df.columns == ["ticket_id", "interaction_id", "summary", "content", "y1", "y2", "y3", "y4", "queue",
                          "source_file"]
    raw = spark.read.parquet(f"{f}/purchase_interactions.parquet")
    mine = df.filter("source_file = 'purchase_interactions'")
    assert mine.count() == raw.count()
    assert mine.select("summary", F.col("y1").alias("type1")).exceptAll(raw.select("summary", "type1")).count() == 0
    assert sorted(r.y1 or "" for r in mine.select("y1").collect()) == sorted(r.type1 or "" for r in raw.select("type1").collect())


def test_csv_round_trip(spark):
    f = folder("odd")
    df = spark.read.parquet(f"{f}/store_interactions.parquet").drop("_c8", "_c9")
    headers = {v: k for k, v in SPREADSHEET_HEADERS.items()}
    out = _tmp() + "/export.csv"
    write_table(df.select([F.col(c).alias(headers.get(c, c)) for c in df.columns]).coalesce(1), out, fmt="csv")
    back = read_export(spark, out, "store_interactions", fmt="csv", headers=SPREADSHEET_HEADERS)
    want = sorted((r.interaction_id, r.content or "", r.summary or "") for r in df.collect())
    got = sorted((r.interaction_id, r.content or "", r.summary or "") for r in back.collect())
    assert got == want
