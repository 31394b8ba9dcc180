"""Write-once outputs: the merged predictions table and the scored CSV."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tiercast.operators import evaluation as ev
from tiercast.plans import holdout


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


SCHEMA = "message_id bigint, __pos bigint, y2_predicted string"


def test_report_files_hold_the_reports(spark):
    df, out = spark.read.parquet(f"{folder('sf0.001')}/holdout_scores.parquet"), f"{_tmp()}/reports"
    scores = holdout.write_reports(df, out, model_paths={"rf": "models/rf"})
    assert sorted(scores.collect()) == sorted(ev.evaluation_table(df).collect())

    def written(name, report):
        back = spark.read.schema(report.schema).csv(f"{out}/{name}", header=True, escape='"', multiLine=True)
        assert sorted(map(str, back.collect())) == sorted(map(str, report.collect()))

    written("classification_reports", ev.classification_report(df))
    written("chained_accuracy", ev.chained_accuracy_breakdown(df))
    cells = spark.read.parquet(f"{out}/confusion_matrices").select("model", "level", "true_label", "pred_label", "count")
    assert sorted(cells.collect()) == sorted(ev.confusion_matrix(df).collect())
    assert spark.read.csv(f"{out}/error_analysis", header=True, escape='"', multiLine=True).count() == ev.error_analysis(df).count()
    models = spark.read.json(f"{out}/metrics").first().models
    assert (models.rf.model_artefact, models.rf.chained_accuracy) == ("models/rf", ev.chained_accuracy(df).where("model = 'rf'").first().chained_accuracy)
    assert "model_artefact" not in models.lr.asDict() or models.lr.model_artefact is None
