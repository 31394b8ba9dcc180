"""Helpers that several text operators use: lineage cuts, ordering, vocabularies."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.session import read_table, run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids and texts of a table folder; a null text counts as empty."""
    return read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    Later steps then survive lost executors without recomputing what came before.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let Spark hand rows to Python in batches of about ``size``, however long their texts are.

    Both sides hold whole batches in memory. A size that the session was given stays.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that Latin-1 prints stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def vocabulary_bytes(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary."""
    back = {c: b for b, c in enumerate(byte_symbols())}
    vocab = json.loads(tokenizer_json)["model"]["vocab"]
    return {bytes(back[c] for c in token): i for token, i in vocab.items()}


def slices(texts: pa.Array, size: int = 2_000_000):
    """Python strings of an Arrow array in runs of about ``size`` characters.

    Null texts come as ''. Python objects for only one run exist at a time.
    """
    run, held = [], 0
    for value in texts:
        text = value.as_py() or ""
        run.append(text)
        held += len(text)
        if held >= size:
            yield run
            run, held = [], 0
    if run:
        yield run


def text_runs(texts: pa.Array, size: int = 2_000_000):
    """Parts of an Arrow array of texts, each of about ``size`` bytes; null texts come as ''."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, size + (ends[at - 1] if at else 0), side="right")))
        yield texts.slice(at, end - at)
        at = end


def ordered_ranges(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Deal rows into ranges of ``key`` (a bigint), each sorted, with its successor; null keys are left out.

    Adds ``range_id`` (0, 1, ...; ranges ascend like the key) and ``borrowed``.
    Every range ends with a borrowed copy of the row that follows it: the first
    row of the next range or, after the last range, the very first row. A task
    that walks one range therefore always knows the next row, with one shuffle
    and no global sort in one task. Returns the rows, clustered and sorted by
    (range_id, borrowed, key), and the number of ranges.
    """
    spark, df = df.sparkSession, df.where(F.col(key).isNotNull())
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = df.agg(F.min(key).alias("least"),
                   F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], 100 * n).alias("cuts")).first()
    if found["least"] is None:
        return df.withColumns({"range_id": F.lit(0), "borrowed": F.lit(False)}).limit(0), 0
    heads = np.unique(np.array([found["least"], *found["cuts"]], dtype=np.int64))
    last = len(heads) - 1

    @F.arrow_udf("array<int>")
    def ranges(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(heads, values, side="right") - 1
        is_head = heads[own] == values
        before = np.where(own == 0, last, own - 1)
        ends = np.cumsum(1 + is_head)
        flat = np.empty(ends[-1] if len(ends) else 0, dtype=np.int32)
        flat[ends - 1 - is_head] = own
        flat[ends[is_head] - 1] = before[is_head]
        return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), flat)

    dealt = (df.select("*", F.posexplode(ranges(F.col(key))).alias("copy", "range_id"))
             .withColumn("borrowed", F.col("copy") > 0).drop("copy"))
    return (dealt.repartitionById(n, F.col("range_id")).sortWithinPartitions("range_id", "borrowed", key), last + 1)


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
