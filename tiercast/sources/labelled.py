"""Labelled interaction exports: read, validate, normalise names, write.

Each export is read on its own and matched by column name, so exports whose
columns come in a different order line up correctly. Phantom columns made by
trailing delimiters are dropped; columns other exports lack pass through.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Required columns of a labelled export, with their types.
REQUIRED = (
    ("ticket_id", T.LongType()),
    ("interaction_id", T.LongType()),
    ("summary", T.StringType()),
    ("content", T.StringType()),
    ("type1", T.StringType()),
    ("type2", T.StringType()),
    ("type3", T.StringType()),
    ("type4", T.StringType()),
)

# Label columns and their short names: domain, root, child, grandchild.
LABEL_NAMES = {"type1": "y1", "type2": "y2", "type3": "y3", "type4": "y4"}

# Header names used by spreadsheet exports of the same data, mapped to ours.
SPREADSHEET_HEADERS = {
    "Ticket id": "ticket_id",
    "Interaction id": "interaction_id",
    "Ticket Summary": "summary",
    "Interaction content": "content",
    "Type 1": "type1",
    "Type 2": "type2",
    "Type 3": "type3",
    "Type 4": "type4",
}

OUTPUT_COLUMNS = ["ticket_id", "interaction_id", "summary", "content", "y1", "y2", "y3", "y4"]

_PHANTOM = re.compile(r"_c\d+")


class InvalidSource(ValueError):
    """An input table that cannot be used, with the reason."""


def is_phantom(name: str) -> bool:
    """Columns made by trailing delimiters: ``_c<digits>`` or ``Unnamed...``."""
    return bool(_PHANTOM.fullmatch(name)) or name.startswith("Unnamed")


def _csv_reader(spark: SparkSession, keep_leading_space: bool):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", not keep_leading_space)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_export(
    spark: SparkSession,
    path: str,
    source_name: str,
    fmt: str = "parquet",
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read and validate one labelled export.

    Fails, naming the source and every missing column, when a required column is
    absent, and fails when the export has no rows. The scan uses an explicit
    schema: required columns with their types, extra columns as found, phantom
    columns left out (so they are never read).
    """
    headers = dict(headers or {})
    if fmt == "csv":
        header_df = _csv_reader(spark, keep_leading_space=False).csv(path)
        raw_names = header_df.columns
        schema = T.StructType([T.StructField(n, T.StringType()) for n in raw_names])
        df = _csv_reader(spark, keep_leading_space=False).schema(schema).csv(path)
        df = df.select([F.col(f"`{n}`").alias(headers.get(n, n)) for n in raw_names])
        file_fields = {f.name: f.dataType for f in df.schema}
    else:
        file_schema = spark.read.format(fmt).load(path).schema
        file_fields = {headers.get(f.name, f.name): f.dataType for f in file_schema}
        df = None

    missing = [name for name, _ in REQUIRED if name not in file_fields]
    if missing:
        raise InvalidSource(f"{source_name} is missing columns: {missing}")

    whole = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    wrong = [f"{name} is {file_fields[name].simpleString()}" for name, kind in REQUIRED if fmt != "csv"
             and file_fields[name] != kind and not (isinstance(kind, whole) and isinstance(file_fields[name], whole))]
    if wrong:
        raise InvalidSource(f"{source_name} has columns of a wrong type: {', '.join(wrong)}")

    required_names = {name for name, _ in REQUIRED}
    extras = [n for n in file_fields if n not in required_names and not is_phantom(n)]
    if df is None:
        inverse = {v: k for k, v in headers.items()}
        fields = [T.StructField(inverse.get(n, n), t) for n, t in REQUIRED]
        fields += [T.StructField(inverse.get(n, n), file_fields[n]) for n in extras]
        df = spark.read.format(fmt).schema(T.StructType(fields)).load(path)
        df = df.select([F.col(f"`{f.name}`").alias(headers.get(f.name, f.name)) for f in fields])
    else:
        df = df.select(
            [F.col(n).cast(t).alias(n) for n, t in REQUIRED] + [F.col(n) for n in extras]
        )

    if df.isEmpty():
        raise InvalidSource(f"{source_name} has no rows")
    return df.withColumnsRenamed(LABEL_NAMES).withColumn("source_file", F.lit(source_name))


def union_exports(frames: list[DataFrame]) -> DataFrame:
    """Append exports by column name, keeping duplicates; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    extras = [c for c in out.columns if c not in OUTPUT_COLUMNS and c != "source_file"]
    return out.select(*OUTPUT_COLUMNS, *extras, "source_file")


def read_exports(
    spark: SparkSession,
    sources: Mapping[str, str],
    fmt: str = "parquet",
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every export of ``sources`` (name -> path) and append them."""
    if not sources:
        raise InvalidSource("no labelled exports given")
    return union_exports(
        [read_export(spark, path, name, fmt=fmt, headers=headers) for name, path in sources.items()]
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a table; CSV gets a header and quotes escaped by doubling.

    By default an existing path is an error; pass ``mode="overwrite"`` only for
    a path whose current contents may be replaced.
    """
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.format(fmt).save(path)
