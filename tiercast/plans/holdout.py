"""Jobs over stored per-level holdout predictions (the ``holdout_scores`` table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators import evaluation as ev
from tiercast.operators import reliability
from tiercast.session import read_table, run_folder
from tiercast.sources.labelled import write_table

HOLDOUT = "holdout_scores"


def holdout(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOLDOUT)


def chained_accuracy_per_row(spark: SparkSession, folder: str) -> DataFrame:
    return ev.chained_accuracy_per_row(holdout(spark, folder))


def chained_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ev.chained_accuracy(holdout(spark, folder))


def chained_accuracy_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return ev.chained_accuracy_breakdown(holdout(spark, folder))


def per_label_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.per_label_metrics(holdout(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class report of every model; written as one table, returned read back."""
    report = ev.classification_report(holdout(spark, folder))
    out = run_folder(spark, "classification_report")
    write_table(report.coalesce(1), out, fmt="csv")
    return report


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix(holdout(spark, folder))


def confusion_top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_top_pairs(holdout(spark, folder))


def misclassified_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ev.misclassified_rows(holdout(spark, folder))


def error_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The error sample, also written as CSV; empty excerpts stay apart from missing ones."""
    out = run_folder(spark, "error_analysis")
    write_table(ev.error_analysis(holdout(spark, folder)).coalesce(1), f"{out}/rows")
    sample = spark.read.parquet(f"{out}/rows")
    write_table(sample, f"{out}/csv", fmt="csv")
    return sample


def metrics_document(spark: SparkSession, folder: str, model_paths: dict[str, str] | None = None) -> DataFrame:
    """One nested record per model, written as a JSON document with the data
    profile of the labelled exports in the same folder (when they are there).

    ``model_paths`` says where each model is saved; others have no path.
    """
    out = run_folder(spark, "metrics_document")
    doc = ev.metrics_document(holdout(spark, folder), _saved_at(model_paths))
    write_metrics_json(doc, _labelled_profile(spark, folder), out)
    return doc


def _labelled_profile(spark: SparkSession, folder: str) -> DataFrame | None:
    from tiercast.operators.prepare import data_summary
    from tiercast.plans.labelled import EXPORTS, prepared
    from tiercast.session import table_path
    from tiercast.sources.commits import exists

    if not all(exists(spark, table_path(folder, name)) for name in EXPORTS):
        return None
    return data_summary(prepared(spark, folder))


def write_metrics_json(models: DataFrame, profile: DataFrame | None, out: str) -> None:
    """Write one JSON document: the data profile and one entry per model."""
    entries = models.select(F.struct(*[F.col(c) for c in models.columns]).alias("m"))
    doc = entries.agg(F.map_from_entries(F.collect_list(F.struct(F.col("m.model_name"), F.col("m")))).alias("models"))
    if profile is not None:
        prof = profile.select(F.struct(*profile.columns).alias("data_summary"))
        doc = _beside(prof, doc)
    doc.coalesce(1).write.mode("errorifexists").json(f"{out}/metrics")


def _beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row frames side by side."""
    key = F.lit(1)
    return left.withColumn("__k", key).join(right.withColumn("__k", key), "__k").drop("__k")


def evaluation_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every model and write class report, chain breakdown, confusion
    matrices, error sample and the metrics document."""
    return write_reports(holdout(spark, folder), run_folder(spark, "evaluation_reports"))


def write_reports(df: DataFrame, out: str, profile: DataFrame | None = None, model_paths: dict[str, str] | None = None) -> DataFrame:
    """Write the report files of an evaluation run under ``out``; returns the scores per model and level.

    The predictions are read once for all reports that count rows, and once for
    the error sample. ``model_paths`` says where each model is saved.
    """
    write_table(ev.label_counts(df), f"{out}/label_counts")
    counts = df.sparkSession.read.parquet(f"{out}/label_counts")
    write_table(ev.classification_report(counts).coalesce(1), f"{out}/classification_reports", fmt="csv")
    write_table(ev.chained_accuracy_breakdown(counts).coalesce(1), f"{out}/chained_accuracy", fmt="csv")
    ev.confusion_matrix(counts).write.mode("errorifexists").partitionBy("model", "level").parquet(f"{out}/confusion_matrices")
    write_table(ev.error_analysis(df).coalesce(1), f"{out}/error_analysis", fmt="csv")
    write_metrics_json(ev.metrics_document(counts, _saved_at(model_paths)), profile, out)
    return ev.evaluation_table(counts)


def _saved_at(model_paths: dict[str, str] | None) -> Column:
    path = F.lit(None).cast("string")
    for model, saved in (model_paths or {}).items():
        path = F.when(F.col("model") == model, F.lit(saved)).otherwise(path)
    return path


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return ev.model_comparison(holdout(spark, folder))


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return ev.model_agreement(holdout(spark, folder))


def confidence_band(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confidence_bands(holdout(spark, folder))


def accuracy_by_confidence_band(spark: SparkSession, folder: str) -> DataFrame:
    return ev.accuracy_by_confidence_band(holdout(spark, folder))


def union_model_reports(spark: SparkSession, folder: str) -> DataFrame:
    return ev.union_model_reports(holdout(spark, folder))


def hierarchy_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stored predictions whose predicted label path is not a labelled one."""
    from tiercast.plans.labelled import prepared

    return ev.hierarchy_consistency(holdout(spark, folder), prepared(spark, folder))


def calibrated_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stated confidence is right, per model and level, made monotonic.

    The calibration is saved next to the counts, for ``reliability.calibrate`` to
    apply to new predictions.
    """
    out = run_folder(spark, "calibration")
    write_table(reliability.confidence_counts(holdout(spark, folder)), f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    write_table(reliability.fit_calibration(counts), f"{out}/calibration")
    return reliability.calibrate(counts, spark.read.parquet(f"{out}/calibration"))


def accuracy_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Chained accuracy of each model, and differences between models, with 95% intervals."""
    return reliability.accuracy_intervals(holdout(spark, folder))


# ---------------------------------------------------------------- SQL statements
# DuckDB statements over the ``holdout_scores`` table (as a view) that state
# what the jobs above return; tests compare the jobs with them.

_LONG_SQL = """
  SELECT model, interaction_id, 'y2' AS level, y2_true AS t, y2_pred AS p, y2_conf AS c FROM holdout_scores
  UNION ALL SELECT model, interaction_id, 'y3', y3_true, y3_pred, y3_conf FROM holdout_scores
  UNION ALL SELECT model, interaction_id, 'y4', y4_true, y4_pred, y4_conf FROM holdout_scores
"""

CHAIN_STATES_SQL = """
  SELECT model, interaction_id, y2_true, y3_true, y4_true,
    CASE WHEN y2_true = '__MISSING__' THEN 'na' WHEN y2_pred IS NOT DISTINCT FROM y2_true THEN 'ok' ELSE 'here' END AS s2,
    CASE WHEN y3_true = '__MISSING__' THEN 'na'
         WHEN y2_true <> '__MISSING__' AND y2_pred IS DISTINCT FROM y2_true THEN 'earlier'
         WHEN y3_pred IS NOT DISTINCT FROM y3_true THEN 'ok' ELSE 'here' END AS s3,
    CASE WHEN y4_true = '__MISSING__' THEN 'na'
         WHEN (y2_true <> '__MISSING__' AND y2_pred IS DISTINCT FROM y2_true)
           OR (y3_true <> '__MISSING__' AND y3_pred IS DISTINCT FROM y3_true) THEN 'earlier'
         WHEN y4_pred IS NOT DISTINCT FROM y4_true THEN 'ok' ELSE 'here' END AS s4
  FROM holdout_scores
"""

CHAINED_ACCURACY_PER_ROW_SQL = f"""
WITH s AS ({CHAIN_STATES_SQL}),
k AS (
  SELECT model, interaction_id,
    (s2 <> 'na')::INT + (s3 <> 'na')::INT + (s4 <> 'na')::INT AS m,
    (s2 = 'ok')::INT + (s3 = 'ok')::INT + (s4 = 'ok')::INT AS c
  FROM s)
SELECT model, interaction_id, m::INTEGER AS applicable,
  CASE WHEN m = 0 THEN 0.0 ELSE c::DOUBLE / m END AS score
FROM k
"""

CHAINED_ACCURACY_SQL = f"""
SELECT model, count(*)::BIGINT AS rows, round(coalesce(avg(score), 0.0), 6) AS chained_accuracy
FROM ({CHAINED_ACCURACY_PER_ROW_SQL}) GROUP BY model
"""

CHAINED_ACCURACY_BREAKDOWN_SQL = f"""
WITH s AS ({CHAIN_STATES_SQL}),
l AS (
  SELECT model, 'y2' AS level, s2 AS st FROM s UNION ALL
  SELECT model, 'y3', s3 FROM s UNION ALL SELECT model, 'y4', s4 FROM s)
SELECT model, level,
  count(*) FILTER (WHERE st = 'ok')::BIGINT AS correct,
  count(*) FILTER (WHERE st = 'here')::BIGINT AS broken_at_this_level,
  count(*) FILTER (WHERE st = 'earlier')::BIGINT AS broken_at_earlier_level,
  count(*) FILTER (WHERE st = 'na')::BIGINT AS not_applicable,
  count(*) FILTER (WHERE st <> 'na')::BIGINT AS applicable_total,
  round(CASE WHEN count(*) FILTER (WHERE st <> 'na') = 0 THEN 0.0
        ELSE (count(*) FILTER (WHERE st = 'ok'))::DOUBLE / count(*) FILTER (WHERE st <> 'na') END, 6) AS level_accuracy
FROM l GROUP BY model, level
"""

CLASS_COUNTS_SQL = f"""
  SELECT model, level, cls, sum(a) AS actual, sum(pr) AS predicted, sum(tp) AS tp FROM (
    SELECT model, level, t AS cls, 1 AS a, 0 AS pr, (t = p)::INT AS tp FROM ({_LONG_SQL}) WHERE t <> '__MISSING__'
    UNION ALL
    SELECT model, level, p, 0, 1, 0 FROM ({_LONG_SQL}) WHERE t <> '__MISSING__' AND p IS NOT NULL)
  GROUP BY model, level, cls
"""

CLASS_SCORES_SQL = f"""
  SELECT *, CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1 FROM (
    SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp::DOUBLE / predicted END AS prec,
              CASE WHEN actual = 0 THEN 0.0 ELSE tp::DOUBLE / actual END AS rec
    FROM ({CLASS_COUNTS_SQL}))
"""

PER_LABEL_METRICS_SQL = f"""
WITH ml AS (SELECT DISTINCT model, level FROM ({_LONG_SQL})),
agg AS (
  SELECT model, level, sum(actual) AS n, sum(tp) AS tp, avg(prec) AS mp, avg(rec) AS mr, avg(f1) AS mf
  FROM ({CLASS_SCORES_SQL}) GROUP BY model, level)
SELECT ml.model, ml.level, coalesce(n, 0)::BIGINT AS n_rows,
  round(CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE tp::DOUBLE / n END, 6) AS accuracy,
  round(coalesce(mp, 0.0), 6) AS macro_precision, round(coalesce(mr, 0.0), 6) AS macro_recall,
  round(coalesce(mf, 0.0), 6) AS macro_f1
FROM ml LEFT JOIN agg USING (model, level)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH sc AS ({CLASS_SCORES_SQL}),
summ AS (
  SELECT model, level, sum(actual) AS n, sum(tp) AS tp, avg(prec) AS mp, avg(rec) AS mr, avg(f1) AS mf,
    sum(prec * actual) AS wp, sum(rec * actual) AS wr, sum(f1 * actual) AS wf
  FROM sc GROUP BY model, level HAVING sum(actual) > 0)
SELECT model, level, cls AS class, round(prec, 6) AS precision, round(rec, 6) AS recall,
  round(f1, 6) AS f1_score, round(actual::DOUBLE, 6) AS support FROM sc
UNION ALL SELECT model, level, 'accuracy', round(tp / n, 6), round(tp / n, 6), round(tp / n, 6), round(tp / n, 6) FROM summ
UNION ALL SELECT model, level, 'macro avg', round(mp, 6), round(mr, 6), round(mf, 6), round(n::DOUBLE, 6) FROM summ
UNION ALL SELECT model, level, 'weighted avg', round(wp / n, 6), round(wr / n, 6), round(wf / n, 6), round(n::DOUBLE, 6) FROM summ
"""

CONFUSION_MATRIX_SQL = f"""
WITH l AS (SELECT * FROM ({_LONG_SQL}) WHERE t <> '__MISSING__'),
labels AS (SELECT DISTINCT model, level, t AS label FROM l UNION SELECT DISTINCT model, level, p FROM l WHERE p IS NOT NULL),
counts AS (SELECT model, level, t, p, count(*) AS n FROM l GROUP BY ALL)
SELECT a.model, a.level, a.label AS true_label, b.label AS pred_label, coalesce(counts.n, 0)::BIGINT AS count
FROM labels a JOIN labels b ON a.model = b.model AND a.level = b.level
LEFT JOIN counts ON counts.model = a.model AND counts.level = a.level AND counts.t = a.label AND counts.p = b.label
"""

CONFUSION_TOP_PAIRS_SQL = f"""
WITH l AS (SELECT * FROM ({_LONG_SQL}) WHERE t <> '__MISSING__'),
counts AS (SELECT model, level, t, p, count(*) AS n, sum(count(*)) OVER (PARTITION BY model, level) AS total
           FROM l GROUP BY model, level, t, p),
r AS (SELECT *, row_number() OVER (PARTITION BY model, level ORDER BY n DESC, t, p) AS rk
      FROM counts WHERE t IS DISTINCT FROM p)
SELECT model, level, rk::INTEGER AS rank, t AS true_label, p AS pred_label, n::BIGINT AS count,
  round(n / total, 6) AS share FROM r WHERE rk <= 5
"""

MISCLASSIFIED_WHERE_SQL = """
  y2_pred IS DISTINCT FROM y2_true
  OR (y3_true <> '__MISSING__' AND y3_pred IS DISTINCT FROM y3_true)
  OR (y4_true <> '__MISSING__' AND y4_pred IS DISTINCT FROM y4_true)
"""

MISCLASSIFIED_ROWS_SQL = f"""
SELECT model, ticket_id, interaction_id, y2_true, y2_pred, y3_true, y3_pred, y4_true, y4_pred, y2_conf
FROM holdout_scores WHERE {MISCLASSIFIED_WHERE_SQL}
"""

ERROR_ANALYSIS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY interaction_id) AS rn
           FROM holdout_scores WHERE {MISCLASSIFIED_WHERE_SQL})
SELECT model, ticket_id, interaction_id,
  substr(CASE WHEN ticket_summary = '' THEN text_combined ELSE ticket_summary END, 1, 120) AS message_excerpt,
  y2_true, y2_pred, y3_true, y3_pred, y4_true, y4_pred, round_even(y2_conf, 3) AS y2_conf
FROM r WHERE rn <= 10
"""

MODEL_COMPARISON_SQL = f"""
WITH p AS ({PER_LABEL_METRICS_SQL}), c AS ({CHAINED_ACCURACY_SQL})
SELECT c.model, c.chained_accuracy,
  max(accuracy) FILTER (WHERE level = 'y2') AS y2_accuracy, max(macro_f1) FILTER (WHERE level = 'y2') AS y2_macro_f1,
  max(accuracy) FILTER (WHERE level = 'y3') AS y3_accuracy, max(macro_f1) FILTER (WHERE level = 'y3') AS y3_macro_f1,
  max(accuracy) FILTER (WHERE level = 'y4') AS y4_accuracy, max(macro_f1) FILTER (WHERE level = 'y4') AS y4_macro_f1
FROM c JOIN p USING (model) GROUP BY c.model, c.chained_accuracy
"""

EVALUATION_REPORTS_SQL = f"""
SELECT p.*, c.chained_accuracy FROM ({PER_LABEL_METRICS_SQL}) p JOIN ({CHAINED_ACCURACY_SQL}) c USING (model)
"""

MODEL_AGREEMENT_SQL = """
WITH a AS (SELECT DISTINCT interaction_id, y2_true, y3_true, y4_true, y2_pred, y3_pred, y4_pred
           FROM holdout_scores WHERE model = 'rf'),
b AS (SELECT DISTINCT interaction_id, y2_pred, y3_pred, y4_pred FROM holdout_scores WHERE model = 'lr'),
j AS (SELECT a.*, b.y2_pred AS b2, b.y3_pred AS b3, b.y4_pred AS b4 FROM a JOIN b USING (interaction_id)),
l AS (SELECT 'y2' AS level, y2_true AS t, y2_pred AS x, b2 AS y FROM j UNION ALL
      SELECT 'y3', y3_true, y3_pred, b3 FROM j UNION ALL SELECT 'y4', y4_true, y4_pred, b4 FROM j),
lv AS (SELECT * FROM (VALUES ('y2'), ('y3'), ('y4')) v(level)),
g AS (SELECT level, count(*) AS pairs, count(*) FILTER (WHERE x = y) AS agree,
        count(*) FILTER (WHERE x = y AND x = t) AS agree_correct,
        count(*) FILTER (WHERE x = t AND y IS DISTINCT FROM t) AS rf_only_correct,
        count(*) FILTER (WHERE y = t AND x IS DISTINCT FROM t) AS lr_only_correct
      FROM l WHERE t <> '__MISSING__' GROUP BY level)
SELECT lv.level, coalesce(pairs, 0)::BIGINT AS pairs, coalesce(agree, 0)::BIGINT AS agree,
  coalesce(agree_correct, 0)::BIGINT AS agree_correct, coalesce(rf_only_correct, 0)::BIGINT AS rf_only_correct,
  coalesce(lr_only_correct, 0)::BIGINT AS lr_only_correct
FROM lv LEFT JOIN g USING (level)
"""

BAND_SQL = "CASE WHEN c >= 0.70 THEN 'high' WHEN c >= 0.40 THEN 'medium' ELSE 'low' END"

CONFIDENCE_BAND_SQL = f"""
SELECT model, interaction_id, level, c AS confidence, {BAND_SQL} AS band FROM ({_LONG_SQL})
"""

ACCURACY_BY_CONFIDENCE_BAND_SQL = f"""
SELECT model, level, {BAND_SQL} AS band, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE p = t)::BIGINT AS correct,
  round(count(*) FILTER (WHERE p = t) / count(*), 6) AS accuracy
FROM ({_LONG_SQL}) WHERE t <> '__MISSING__' GROUP BY ALL
"""

UNION_MODEL_REPORTS_SQL = CHAINED_ACCURACY_BREAKDOWN_SQL

# The best non-decreasing fit at a place is the highest, over all starts up to it, of
# the lowest mean outcome from that start to any end from the place on.
CALIBRATED_CONFIDENCE_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM ({_LONG_SQL}) WHERE t <> '__MISSING__' AND c IS NOT NULL AND NOT isnan(c)),
n AS (SELECT model, level, c AS confidence, count(*) AS rows, count(*) FILTER (WHERE p = t) AS correct FROM l GROUP BY ALL),
s AS (SELECT *, sum(rows) OVER w AS all_rows, sum(correct) OVER w AS all_correct
      FROM n WINDOW w AS (PARTITION BY model, level ORDER BY confidence)),
m AS (SELECT a.model, a.level, a.confidence AS start, b.confidence,
        (b.all_correct - a.all_correct + a.correct) / (b.all_rows - a.all_rows + a.rows) AS mean
      FROM s a JOIN s b ON a.model = b.model AND a.level = b.level AND a.confidence <= b.confidence),
f AS (SELECT model, level, confidence, min(mean) OVER (PARTITION BY model, level, start ORDER BY confidence DESC) AS least FROM m)
SELECT model, level, confidence, rows::BIGINT AS rows, correct::BIGINT AS correct, max(least) AS calibrated
FROM n JOIN f USING (model, level, confidence) GROUP BY ALL
"""

def _hierarchy_sql() -> str:
    from tiercast.plans.labelled import PREPARED_SQL

    return _HIERARCHY_TEMPLATE.format(prepared=PREPARED_SQL)


_HIERARCHY_TEMPLATE = """
WITH paths AS (SELECT y2, y3, y4 FROM ({prepared})),
known AS (SELECT DISTINCT 'y2>y3' AS edge, y2 AS a, y3 AS b FROM paths WHERE y3 <> '__MISSING__'
          UNION SELECT DISTINCT 'y3>y4', y3, y4 FROM paths WHERE y4 <> '__MISSING__'),
r AS (SELECT *, row_number() OVER () AS rid FROM holdout_scores),
e AS (SELECT model, rid, 'y2>y3' AS edge, y2_pred AS a, y3_pred AS b FROM r
      UNION ALL SELECT model, rid, 'y3>y4', y3_pred, y4_pred FROM r),
bad AS (SELECT DISTINCT e.model, e.rid FROM e LEFT JOIN known k ON e.edge = k.edge AND e.a = k.a AND e.b = k.b
        WHERE e.b <> '__MISSING__' AND k.edge IS NULL)
SELECT model, count(*)::BIGINT AS rows,
  (SELECT count(*) FROM bad WHERE bad.model = r.model)::BIGINT AS inconsistent_rows,
  round((SELECT count(*) FROM bad WHERE bad.model = r.model) / count(*), 6) AS inconsistent_share
FROM r GROUP BY model
"""

HIERARCHY_CONSISTENCY_SQL = _hierarchy_sql()
