"""Ingest labelled export files as they land.

The landing folder holds one sub-folder per export (its name becomes
``source_file``) with Parquet or CSV files. A file stream lists new files; for
each micro-batch the list of new paths (bounded by ``max_files``) reaches the
driver, and every file is validated alone. Good files are appended to the
labelled table once per batch id (a replayed batch finds its commit, so
nothing is appended twice); a failing file is copied whole to
quarantine together with the reason. A file seen before is never listed
again, as the stream's checkpoint remembers it.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tiercast.sources.commits import read_committed, write_committed
from tiercast.sources.labelled import InvalidSource, read_export
from tiercast.streaming.messages import run

log = logging.getLogger(__name__)

# The fixed schema of Spark's binary-file source; only ``path`` is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _copy(spark: SparkSession, src: str, dst_dir: str) -> None:
    """Copy one file into ``dst_dir`` with the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_path = jvm.org.apache.hadoop.fs.Path(src)
    dst_path = jvm.org.apache.hadoop.fs.Path(dst_dir)
    src_fs = src_path.getFileSystem(conf)
    dst_fs = dst_path.getFileSystem(conf)
    dst_fs.mkdirs(dst_path)
    target = jvm.org.apache.hadoop.fs.Path(dst_path, src_path.getName())
    if not dst_fs.exists(target):
        jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src_path, dst_fs, target, False, False, conf)


def ingest_landing(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files: int = 10,
) -> None:
    """Process every file now in ``landing``; returns when all are handled."""
    glob = "*.csv" if fmt == "csv" else "*.parquet"
    listing = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files).load(landing).select("path")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r["path"] for r in batch.collect())
        good: list[DataFrame] = []
        bad: list[tuple[str, str, str]] = []
        for path in paths:
            source = path.rstrip("/").split("/")[-2]
            try:
                good.append(read_export(spark, path, source, fmt=fmt))
            except (InvalidSource, PySparkException, Py4JJavaError) as exc:
                bad.append((path, source, str(exc)))
                _copy(spark, path, f"{quarantine}/files/batch={batch_id}")
                log.warning("quarantined %s: %s", path, exc)
        name = f"batch={batch_id:012d}"
        if good:
            rows = good[0]
            for g in good[1:]:
                rows = rows.unionByName(g, allowMissingColumns=True)
            write_committed(rows, table, name)
        if bad:
            reasons = spark.createDataFrame(bad, "path string, source_file string, reason string")
            write_committed(reasons.coalesce(1), f"{quarantine}/reasons", name, fmt="json")

    q = listing.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    run(q)


LABELLED_COLUMNS = ["ticket_id", "interaction_id", "summary", "content", "y1", "y2", "y3", "y4"]


def labelled_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows appended so far, extra columns included (null where a file lacked them)."""
    df = read_committed(spark, table)
    if df is None:
        raise FileNotFoundError(f"nothing has been ingested into {table}")
    extras = [c for c in df.columns if c not in LABELLED_COLUMNS and c != "source_file"]
    return df.select(*LABELLED_COLUMNS, *extras, "source_file")


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """Files set aside, with their reason."""
    df = read_committed(spark, f"{quarantine}/reasons", fmt="json")
    if df is None:
        return spark.createDataFrame([], "path string, source_file string, reason string")
    return df.select("path", "source_file", "reason")
