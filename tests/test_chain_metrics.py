"""Chained accuracy and per-class metrics on small hand-built predictions."""

from itertools import product

import pytest

from tiercast import MISSING
from tiercast.operators import evaluation as ev

M = MISSING
SCHEMA = ("model string, interaction_id bigint, ticket_id bigint, ticket_summary string, text_combined string, "
          "y2_true string, y2_pred string, y2_conf double, y3_true string, y3_pred string, y3_conf double, "
          "y4_true string, y4_pred string, y4_conf double")


def frame(spark, chains):
    rows = []
    for i, (t, p) in enumerate(chains):
        rows.append(("m", i, i, "", "", t[0], p[0], 0.5, t[1], p[1], 0.5, t[2], p[2], 0.5))
    return spark.createDataFrame(rows, SCHEMA)


def chain_score(states):
    """The rule itself: levels right up to the first wrong one, over the levels that have a true label."""
    right = 0
    for state in (s for s in states if s != "missing"):
        if state == "wrong":
            break
        right += 1
    applicable = sum(s != "missing" for s in states)
    return right / applicable if applicable else 0.0


def test_every_combination_of_levels(spark):
    combinations = list(product(("right", "wrong", "missing"), repeat=3))
    chains = [(tuple(M if s == "missing" else f"l{i}" for i, s in enumerate(c)),
               tuple("other" if s == "wrong" else f"l{i}" for i, s in enumerate(c))) for c in combinations]
    df = frame(spark, chains)
    got = {r.interaction_id: r.score for r in ev.chained_accuracy_per_row(df).collect()}
    want = [chain_score(c) for c in combinations]
    assert [got[i] for i in range(len(want))] == pytest.approx(want, abs=1e-6)
    assert ev.chained_accuracy(df).first().chained_accuracy == pytest.approx(sum(want) / len(want), abs=1e-6)


@pytest.mark.parametrize("truth,pred,score,applicable", [
    (("a", "b", M), ("a", "b", "x"), 1.0, 2),
    (("a", M, "c"), ("a", "x", "c"), 1.0, 2),
    ((M, M, M), ("a", "b", "c"), 0.0, 0),
    (("a", "b", "c"), ("a", None, "c"), 1 / 3, 3),
])
def test_missing_levels(spark, truth, pred, score, applicable):
    r = ev.chained_accuracy_per_row(frame(spark, [(truth, pred)])).first()
    assert (r.score, r.applicable) == (pytest.approx(score, abs=1e-9), applicable)


def test_no_rows_scores_zero(spark):
    df = frame(spark, [(("a", "b", "c"), ("a", "b", "c"))]).limit(0)
    assert ev.chained_accuracy(df).count() == 0
    assert ev.per_label_metrics(df).count() == 0


def test_breakdown_counts_add_up(spark):
    df = frame(spark, [
        (("a", "b", "c"), ("a", "b", "c")),
        (("a", "b", "c"), ("x", "b", "c")),
        (("a", M, "c"), ("a", "b", "x")),
        (("a", "b", M), ("a", "x", "c")),
    ])
    rows = {r.level: r for r in ev.chained_accuracy_breakdown(df).collect()}
    assert (rows["y2"].correct, rows["y2"].broken_at_this_level, rows["y2"].broken_at_earlier_level) == (3, 1, 0)
    assert (rows["y3"].correct, rows["y3"].broken_at_this_level, rows["y3"].broken_at_earlier_level,
            rows["y3"].not_applicable) == (1, 1, 1, 1)
    assert (rows["y4"].correct, rows["y4"].broken_at_this_level, rows["y4"].broken_at_earlier_level,
            rows["y4"].not_applicable) == (1, 1, 1, 1)
    for r in rows.values():
        assert r.applicable_total + r.not_applicable == 4


def test_golden_report(spark):
    # Confusion matrix of a published forest report for the root level (true x predicted).
    labels = ["Others", "Problem/Fault", "Suggestion"]
    counts = [[5, 1, 1], [0, 14, 2], [0, 2, 17]]
    chains = []
    for i, t in enumerate(labels):
        for j, p in enumerate(labels):
            chains += [((t, M, M), (p, "x", "x"))] * counts[i][j]
    df = frame(spark, chains)
    rep = {r["class"]: r for r in ev.classification_report(df).filter("level = 'y2'").collect()}
    assert rep["Others"].precision == pytest.approx(1.0)
    assert rep["Others"].recall == pytest.approx(0.714286, abs=1e-6)
    assert rep["Problem/Fault"].f1_score == pytest.approx(0.848485, abs=1e-6)
    assert rep["Suggestion"].support == 19.0
    assert rep["accuracy"].support == pytest.approx(0.857143, abs=1e-6)
    assert rep["macro avg"].precision == pytest.approx(0.891176, abs=1e-6)
    assert rep["macro avg"].recall == pytest.approx(0.828008, abs=1e-6)
    assert rep["macro avg"].f1_score == pytest.approx(0.851204, abs=1e-6)
    assert rep["weighted avg"].f1_score == pytest.approx(0.856505, abs=1e-6)
    per = ev.per_label_metrics(df).filter("level = 'y2'").first()
    assert (per.n_rows, per.accuracy, per.macro_f1) == (42, pytest.approx(0.857143, abs=1e-6),
                                                        pytest.approx(0.851204, abs=1e-6))


def test_predicted_only_class_lowers_macro(spark):
    df = frame(spark, [(("a", M, M), ("a", M, M)), (("a", M, M), ("z", M, M))])
    per = ev.per_label_metrics(df).filter("level = 'y2'").first()
    # classes a (P 1, R 0.5, F1 2/3) and z (all 0)
    assert per.macro_precision == pytest.approx(0.5)
    assert per.macro_recall == pytest.approx(0.25)
    assert per.macro_f1 == pytest.approx(1 / 3, abs=1e-6)
    cells = {(r.true_label, r.pred_label): r["count"] for r in ev.confusion_matrix(df).filter("level='y2'").collect()}
    assert cells == {("a", "a"): 1, ("a", "z"): 1, ("z", "a"): 0, ("z", "z"): 0}


def test_bands(spark):
    df = spark.createDataFrame([(0.7,), (0.6999,), (0.4,), (0.39,), (None,)], "c double")
    got = [r.b for r in df.select(ev.confidence_band("c").alias("b")).collect()]
    assert got == ["high", "medium", "medium", "low", "low"]
