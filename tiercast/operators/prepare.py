"""Tidy labelled rows and describe them: profiles, label counts, classes, weights."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tiercast import LEVELS, MISSING
from tiercast.functions.text import S, strip_space

log = logging.getLogger(__name__)

# Texts that mean "no value" in exported tables, compared after trimming.
MISSING_TOKENS = ("N/A", "NA", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A")


def is_missing(col: Column) -> Column:
    """True for null, blank, or one of the missing-value texts (after trimming)."""
    # Anchored, so that a long text is left at its first words.
    return col.isNull() | F.regexp_like(col, F.lit(f"^{S}*+(?:{'|'.join(MISSING_TOKENS)})?{S}*+\\z"))


def tidy(col: str) -> Column:
    """Trimmed value, or null when missing."""
    return F.when(is_missing(F.col(col)), F.lit(None)).otherwise(strip_space(F.col(col)))


@dataclass
class DropReport:
    """Rows seen and rows dropped for a missing root label, filled by the next action."""

    observation: Observation

    def counts(self) -> tuple[int, int]:
        m = self.observation.get
        return int(m["rows_in"]), int(m["rows_dropped"])

    def log(self) -> tuple[int, float]:
        rows_in, dropped = self.counts()
        share = dropped / rows_in if rows_in else 0.0
        log.warning("Dropped %d rows with a missing root label (%.1f%%)", dropped, 100 * share)
        return dropped, share


def prepare_training_rows(df: DataFrame, root: str = "y2") -> tuple[DataFrame, DropReport]:
    """Drop rows without a root label, blank missing texts, trim labels.

    Child levels that are missing get the sentinel. Case and inner spacing of
    labels never change; repeated rows stay. The returned report holds the
    number of rows seen and dropped once the result has been computed.
    """
    obs = Observation("prepare_training_rows")
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(is_missing(F.col(root))).alias("rows_dropped"),
    )
    kept = observed.filter(~is_missing(F.col(root)))
    children = [lvl for lvl in LEVELS if lvl != root]
    out = kept.withColumns(
        {
            "summary": F.when(is_missing(F.col("summary")), F.lit("")).otherwise(F.col("summary")),
            "content": F.when(is_missing(F.col("content")), F.lit("")).otherwise(F.col("content")),
            "y1": tidy("y1"),
            root: strip_space(F.col(root)),
            **{c: F.coalesce(tidy(c), F.lit(MISSING)) for c in children},
        }
    )
    return out, DropReport(obs)


def dataset_profile(prepared: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Row count, exact distinct domains, and rows whose summary or content is ''."""
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("y1").alias("n_y1_classes"),
        F.count_if(F.col("summary") == "").alias("missing_text_summary"),
        F.count_if(F.col("content") == "").alias("missing_text_content"),
    ]
    return prepared.groupBy(*(by or [])).agg(*aggs)


def per_source_profile(ingested: DataFrame, prepared: DataFrame) -> DataFrame:
    """The profile per source table, with rows read and rows dropped."""
    rows_in = ingested.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_in"))
    prof = dataset_profile(prepared, by=["source_file"])
    out = rows_in.join(prof, "source_file", "left")
    return out.select(
        "source_file",
        "rows_in",
        (F.col("rows_in") - F.coalesce("n_rows", F.lit(0))).alias("rows_dropped"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_rows", "n_y1_classes", "missing_text_summary", "missing_text_content")],
    )


def level_labels(prepared: DataFrame, levels=LEVELS) -> DataFrame:
    """Long form (level, label) of every row and level."""
    stack = ", ".join(f"'{lvl}', `{lvl}`" for lvl in levels)
    return prepared.selectExpr(f"stack({len(levels)}, {stack}) as (level, label)")


def label_counts(prepared: DataFrame, levels=LEVELS) -> DataFrame:
    """Rows per (level, label); the sentinel counts as a label."""
    return level_labels(prepared, levels).groupBy("level", "label").agg(F.count(F.lit(1)).alias("count"))


def label_distribution(prepared: DataFrame, top: int = 10, full_levels=("y2",), levels=LEVELS) -> DataFrame:
    """Every label of the root level and the ``top`` largest of the others.

    Ranked by count (descending), ties by label. The window runs over the
    per-label counts, one row per label, never over the rows themselves.
    """
    counts = label_counts(prepared, levels)
    w = Window.partitionBy("level").orderBy(F.desc("count"), F.asc("label"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    keep = F.col("level").isin(*full_levels) | (F.col("rank") <= top)
    return ranked.filter(keep).select("level", "rank", "label", F.col("count").cast("bigint"))


def label_path_pairs(prepared: DataFrame) -> DataFrame:
    """Every (y2, y3, y4) path with its row count and distinct tickets."""
    return prepared.groupBy("y2", "y3", "y4").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ticket_id").alias("tickets")
    )


def encode_labels(prepared: DataFrame, levels=LEVELS) -> DataFrame:
    """Per level, the labels a model can predict in code-point order with their index."""
    counts = label_counts(prepared, levels).filter(F.col("label") != MISSING)
    w = Window.partitionBy("level").orderBy("label")
    return counts.select(
        "level",
        "label",
        (F.row_number().over(w) - 1).cast("int").alias("index"),
        F.col("count").cast("bigint").alias("rows"),
    )


def balanced_class_weights(prepared: DataFrame, levels=LEVELS) -> DataFrame:
    """Weight n / (k * n_c) per level and label over rows with a label there."""
    counts = label_counts(prepared, levels).filter(F.col("label") != MISSING)
    per_level = Window.partitionBy("level")
    n = F.sum("count").over(per_level)
    k = F.count(F.lit(1)).over(per_level)
    return counts.select(
        "level",
        "label",
        F.col("count").cast("bigint").alias("rows"),
        (n / (k * F.col("count"))).alias("weight"),
    )


def data_summary(prepared: DataFrame, top: int = 10) -> DataFrame:
    """One row: the dataset profile plus label counts per level as maps.

    The root level lists every label, the others their ``top`` labels, largest
    first; these are class-sized aggregates.
    """
    dist = label_distribution(prepared, top=top)
    maps = dist.groupBy("level").agg(
        F.map_from_entries(F.transform(F.array_sort(F.collect_list(F.struct("rank", "label", "count"))),
                                       lambda s: F.struct(s["label"], s["count"]))).alias("m")
    )
    wide = maps.groupBy().pivot("level", list(LEVELS)).agg(F.first("m"))
    wide = wide.select(*[F.col(lvl).alias(f"{lvl}_distribution") for lvl in LEVELS])
    prof = dataset_profile(prepared)
    key = F.lit(1)
    both = prof.withColumn("__k", key).join(wide.withColumn("__k", key), "__k").drop("__k")
    return both.select("n_rows", "n_y1_classes", *[f"{lvl}_distribution" for lvl in LEVELS],
                       "missing_text_summary", "missing_text_content")
