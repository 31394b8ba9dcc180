"""Jobs over the labelled interaction exports of a table folder.

Each job takes the Spark session and the folder holding the tables and returns
a DataFrame. Jobs that must keep a result write it under a fresh run folder in
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions import text as tx
from tiercast.operators import prepare as prep
from tiercast.operators import replies, split
from tiercast.session import run_folder, table_path
from tiercast.sources.labelled import read_exports, write_table

# The labelled exports of a table folder, by table name.
EXPORTS = ("store_interactions", "purchase_interactions")


def labelled_sources(folder: str) -> dict[str, str]:
    return {name: table_path(folder, name) for name in EXPORTS}


def ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Both exports, validated, renamed and tagged (not written)."""
    return read_exports(spark, labelled_sources(folder))


def ingest_labelled_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load, validate and append both exports, and write the labelled table."""
    df = ingested(spark, folder)
    out = run_folder(spark, "labelled_interactions")
    write_table(df, out)
    return spark.read.parquet(out)


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    df, _ = prep.prepare_training_rows(ingested(spark, folder))
    return df


def prepare_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows: root label present, texts blanked, labels trimmed, sentinel set.

    Writes them and logs how many rows were dropped.
    """
    rows, report = prep.prepare_training_rows(ingested(spark, folder))
    out = run_folder(spark, "prepared_rows")
    write_table(rows.select("ticket_id", "interaction_id", "summary", "content", "y1", "y2", "y3", "y4", "source_file"), out)
    report.log()
    return spark.read.parquet(out)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prep.dataset_profile(prepared(spark, folder))


def per_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prep.per_source_profile(ingested(spark, folder), prepared(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return prep.label_distribution(prepared(spark, folder))


def label_path_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return prep.label_path_pairs(prepared(spark, folder))


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    return prep.encode_labels(prepared(spark, folder))


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return prep.balanced_class_weights(prepared(spark, folder))


def fold_rare_classes(spark: SparkSession, folder: str) -> DataFrame:
    return split.fold_rare_classes(prepared(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return split.assign_split(prepared(spark, folder)).select("interaction_id", "y2", "split")


def split_leakage_report(spark: SparkSession, folder: str) -> DataFrame:
    return split.split_leakage_report(split.assign_split(prepared(spark, folder)))


# ---------------------------------------------------------------- text

def _raw_texts(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, folder).select("ticket_id", "interaction_id", "summary", "content")


def clean_content(spark: SparkSession, folder: str) -> DataFrame:
    return _raw_texts(spark, folder).select("interaction_id", tx.clean_content("content").alias("content_clean"))


def clean_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _raw_texts(spark, folder).select("interaction_id", tx.clean_summary("summary").alias("summary_clean"))


def strip_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    return _raw_texts(spark, folder).select(
        "interaction_id", tx.strip_boilerplate("content").alias("content_stripped")
    )


def split_quoted_replies(spark: SparkSession, folder: str) -> DataFrame:
    return replies.split_quoted_replies(_raw_texts(spark, folder))


def dedup_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return replies.dedup_interactions(prepared(spark, folder)).select("ticket_id", "interaction_id", "content_dedup")


def training_text(prepared_rows: DataFrame, rules: tx.NoiseRules = tx.NoiseRules()) -> DataFrame:
    """Reply removal per ticket, then cleaned summary and content and their join."""
    d = replies.dedup_interactions(prepared_rows)
    return d.withColumns(
        {"summary_clean": tx.clean_summary("summary"), "content_clean": tx.clean_content("content_dedup", rules)}
    ).withColumn(
        "text_combined", F.trim(F.concat(F.col("summary_clean"), F.lit(" "), F.col("content_clean")))
    )


def preprocess_training_text(spark: SparkSession, folder: str) -> DataFrame:
    return training_text(prepared(spark, folder)).select(
        "ticket_id", "interaction_id", "summary_clean", "content_clean", "text_combined", "y2", "y3", "y4"
    )


def reply_dedup_stats(spark: SparkSession, folder: str) -> DataFrame:
    return replies.reply_dedup_stats(prepared(spark, folder))


def reply_fragment_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return replies.reply_fragment_frequency(_raw_texts(spark, folder))


# ---------------------------------------------------------------- approximate

def approx_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    from tiercast.operators.approx import approx_dataset_profile as profile

    return profile(prepared(spark, folder))


def approx_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    from tiercast.operators.approx import approx_label_distribution as dist

    return dist(prepared(spark, folder))


def message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Length quantiles of content and summary per source table."""
    from tiercast.operators.approx import length_quantiles, text_lengths
    from tiercast.session import read_table

    parts = [text_lengths(read_table(spark, folder, name), name) for name in (*EXPORTS, "inbound_messages")]
    texts = parts[0]
    for p in parts[1:]:
        texts = texts.unionByName(p)
    return length_quantiles(texts)


# ---------------------------------------------------------------- SQL statements
# DuckDB statements over the two export tables (as views) that state what the
# jobs above return; tests compare the jobs with them.

_WS_SQL = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_MISSING_TOKENS_SQL = "('N/A', 'NA', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A')"


def _trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def _missing_sql(col: str) -> str:
    t = _trim_sql(col)
    return f"({col} IS NULL OR {t} = '' OR {t} IN {_MISSING_TOKENS_SQL})"


INGESTED_SQL = """
  SELECT ticket_id, interaction_id, summary, content, type1 AS y1, type2 AS y2, type3 AS y3, type4 AS y4,
         NULL::VARCHAR AS queue, 'store_interactions' AS source_file FROM store_interactions
  UNION ALL
  SELECT ticket_id, interaction_id, summary, content, type1, type2, type3, type4, queue, 'purchase_interactions'
  FROM purchase_interactions
"""

PREPARED_SQL = f"""
  SELECT ticket_id, interaction_id,
    CASE WHEN {_missing_sql('summary')} THEN '' ELSE summary END AS summary,
    CASE WHEN {_missing_sql('content')} THEN '' ELSE content END AS content,
    CASE WHEN {_missing_sql('y1')} THEN NULL ELSE {_trim_sql('y1')} END AS y1,
    {_trim_sql('y2')} AS y2,
    CASE WHEN {_missing_sql('y3')} THEN '__MISSING__' ELSE {_trim_sql('y3')} END AS y3,
    CASE WHEN {_missing_sql('y4')} THEN '__MISSING__' ELSE {_trim_sql('y4')} END AS y4,
    source_file
  FROM ({INGESTED_SQL}) WHERE NOT {_missing_sql('y2')}
"""

INGEST_LABELLED_INTERACTIONS_SQL = INGESTED_SQL

PREPARE_TRAINING_ROWS_SQL = PREPARED_SQL

DATASET_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT y1)::BIGINT AS n_y1_classes,
  count(*) FILTER (WHERE summary = '')::BIGINT AS missing_text_summary,
  count(*) FILTER (WHERE content = '')::BIGINT AS missing_text_content
FROM ({PREPARED_SQL})
"""

PER_SOURCE_PROFILE_SQL = f"""
WITH i AS (SELECT source_file, count(*) AS rows_in FROM ({INGESTED_SQL}) GROUP BY ALL),
p AS (SELECT source_file, count(*) AS n_rows, count(DISTINCT y1) AS n_y1_classes,
        count(*) FILTER (WHERE summary = '') AS missing_text_summary,
        count(*) FILTER (WHERE content = '') AS missing_text_content
      FROM ({PREPARED_SQL}) GROUP BY ALL)
SELECT source_file, rows_in::BIGINT AS rows_in, (rows_in - coalesce(n_rows, 0))::BIGINT AS rows_dropped,
  coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_y1_classes, 0)::BIGINT AS n_y1_classes,
  coalesce(missing_text_summary, 0)::BIGINT AS missing_text_summary,
  coalesce(missing_text_content, 0)::BIGINT AS missing_text_content
FROM i LEFT JOIN p USING (source_file)
"""

LEVEL_LABELS_SQL = f"""
  SELECT 'y2' AS level, y2 AS label FROM ({PREPARED_SQL}) UNION ALL
  SELECT 'y3', y3 FROM ({PREPARED_SQL}) UNION ALL SELECT 'y4', y4 FROM ({PREPARED_SQL})
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT level, label, count(*) AS n FROM ({LEVEL_LABELS_SQL}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY n DESC, label) AS rk FROM c)
SELECT level, rk::INTEGER AS rank, label, n::BIGINT AS count FROM r WHERE level = 'y2' OR rk <= 10
"""

LABEL_PATH_PAIRS_SQL = f"""
SELECT y2, y3, y4, count(*)::BIGINT AS rows, count(DISTINCT ticket_id)::BIGINT AS tickets
FROM ({PREPARED_SQL}) GROUP BY ALL
"""

ENCODE_LABELS_SQL = f"""
WITH c AS (SELECT level, label, count(*) AS n FROM ({LEVEL_LABELS_SQL}) WHERE label <> '__MISSING__' GROUP BY ALL)
SELECT level, label, (row_number() OVER (PARTITION BY level ORDER BY label) - 1)::INTEGER AS index, n::BIGINT AS rows
FROM c
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT level, label, count(*) AS n FROM ({LEVEL_LABELS_SQL}) WHERE label <> '__MISSING__' GROUP BY ALL)
SELECT level, label, n::BIGINT AS rows,
  sum(n) OVER (PARTITION BY level) / (count(*) OVER (PARTITION BY level) * n) AS weight
FROM c
"""

FOLD_RARE_CLASSES_SQL = f"""
SELECT y2, count(*)::BIGINT AS rows, CASE WHEN count(*) >= 3 THEN y2 ELSE '__rare__' END AS stratum
FROM ({PREPARED_SQL}) GROUP BY y2
"""
