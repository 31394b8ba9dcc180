"""Evaluation of stored per-level predictions.

Input is a wide table with, per level ``L``, columns ``L_true``, ``L_pred`` and
``L_conf`` plus a ``model`` column. Reports that only count rows first reduce it
to ``label_counts``: how often each combination of labels occurs per model. That
table depends on the number of classes and not of rows, and can be passed to all
these reports in place of the predictions, so that one scan feeds them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast import LEVELS, MISSING


def _r6(col: Column) -> Column:
    return F.round(col, 6)


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def label_counts(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Rows (``n``) per model and combination of true and predicted labels; such a table comes back as it is."""
    labels = [f"{lvl}_{side}" for lvl in levels for side in ("true", "pred")]
    if set(df.columns) == {"model", *labels, "n"}:
        return df
    return df.groupBy("model", *labels).agg(F.count(F.lit(1)).alias("n"))


def _count_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0))).cast("bigint")


# ---------------------------------------------------------------- chains

def chain_columns(levels=LEVELS, missing: str = MISSING) -> dict[str, Column]:
    """Per-level chain status and the per-row score as column expressions.

    For each level: ``__app_L`` (truth present), ``__state_L`` one of
    'not_applicable', 'correct', 'broken_here', 'broken_earlier'. Plus
    ``applicable`` and ``score`` for the row.
    """
    cols: dict[str, Column] = {}
    alive: Column = F.lit(True)
    correct_prefix: Column = F.lit(0)
    applicable: Column = F.lit(0)
    for lvl in levels:
        t, p = F.col(f"{lvl}_true"), F.col(f"{lvl}_pred")
        app = t != F.lit(missing)
        ok = F.coalesce(p == t, F.lit(False))
        cols[f"__state_{lvl}"] = (
            F.when(~app, "not_applicable")
            .when(~alive, "broken_earlier")
            .when(ok, "correct")
            .otherwise("broken_here")
        )
        correct_prefix = correct_prefix + F.when(app & alive & ok, 1).otherwise(0)
        applicable = applicable + F.when(app, 1).otherwise(0)
        alive = alive & (~app | ok)
    cols["applicable"] = applicable.cast("int")
    cols["score"] = F.when(applicable == 0, F.lit(0.0)).otherwise(correct_prefix / applicable)
    return cols


def chained_accuracy_per_row(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Score each row by how far down the label chain it stays correct."""
    c = chain_columns(levels)
    return df.select("model", "interaction_id", c["applicable"].alias("applicable"), c["score"].alias("score"))


def chained_accuracy(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Mean chained accuracy and row count per model."""
    c = chain_columns(levels)
    return label_counts(df, levels).groupBy("model").agg(
        F.sum("n").alias("rows"), _r6(F.sum(c["score"] * F.col("n")) / F.sum("n")).alias("chained_accuracy"))


def chained_accuracy_breakdown(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Per model and level: rows correct, broken here, broken earlier, not applicable."""
    c = chain_columns(levels)
    states = label_counts(df, levels).select("model", "n", *[c[f"__state_{lvl}"].alias(lvl) for lvl in levels])
    stack = ", ".join(f"'{lvl}', `{lvl}`" for lvl in levels)
    long = states.selectExpr("model", "n", f"stack({len(levels)}, {stack}) as (level, state)")
    agg = long.groupBy("model", "level").agg(
        *[_count_if(F.col("state") == s).alias(name) for s, name in (
            ("correct", "correct"),
            ("broken_here", "broken_at_this_level"),
            ("broken_earlier", "broken_at_earlier_level"),
            ("not_applicable", "not_applicable"),
        )]
    )
    total = F.col("correct") + F.col("broken_at_this_level") + F.col("broken_at_earlier_level")
    return agg.select(
        "model",
        "level",
        "correct",
        "broken_at_this_level",
        "broken_at_earlier_level",
        "not_applicable",
        total.alias("applicable_total"),
        _r6(_safe_div(F.col("correct"), total)).alias("level_accuracy"),
    )


# ---------------------------------------------------------------- long form

def long_predictions(df: DataFrame, levels=LEVELS, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and level: model, level, truth, prediction, confidence."""
    stack = ", ".join(f"'{lvl}', `{lvl}_true`, `{lvl}_pred`, `{lvl}_conf`" for lvl in levels)
    return df.selectExpr("model", *extra, f"stack({len(levels)}, {stack}) as (level, true_label, pred_label, confidence)")


def long_counts(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Label counts level by level, where the truth is present: model, level, truth, prediction, n."""
    stack = ", ".join(f"'{lvl}', `{lvl}_true`, `{lvl}_pred`" for lvl in levels)
    return applicable(label_counts(df, levels).selectExpr("model", "n", f"stack({len(levels)}, {stack}) as (level, true_label, pred_label)"))


def applicable(long: DataFrame, missing: str = MISSING) -> DataFrame:
    """Rows whose truth at their level is present."""
    return long.filter(F.col("true_label") != F.lit(missing))


def model_levels(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Every (model, level) pair, one row each, from the distinct models."""
    models = df.select("model").distinct()
    return models.select("model", F.explode(F.array(*[F.lit(lvl) for lvl in levels])).alias("level"))


def class_counts(long: DataFrame) -> DataFrame:
    """From long counts, per model, level and class: actual rows, predicted rows, true positives.

    Classes are the union of true and predicted labels; a class that is only
    predicted has actual = 0.
    """
    roles = long.select(
        "model",
        "level",
        "n",
        F.explode(
            F.array(
                F.struct(F.col("true_label").alias("cls"), F.lit(1).alias("a"), F.lit(0).alias("p"),
                         F.when(F.col("true_label") == F.col("pred_label"), 1).otherwise(0).alias("tp")),
                F.struct(F.col("pred_label").alias("cls"), F.lit(0).alias("a"), F.lit(1).alias("p"),
                         F.lit(0).alias("tp")),
            )
        ).alias("r"),
    ).filter(F.col("r.cls").isNotNull())
    return roles.groupBy("model", "level", F.col("r.cls").alias("class")).agg(
        *[F.sum(F.col(f"r.{role}") * F.col("n")).alias(name) for role, name in (("a", "actual"), ("p", "predicted"), ("tp", "tp"))]
    )


def _per_class_scores(counts: DataFrame) -> DataFrame:
    precision = _safe_div(F.col("tp"), F.col("predicted"))
    recall = _safe_div(F.col("tp"), F.col("actual"))
    with_pr = counts.withColumns({"precision": precision, "recall": recall})
    f1 = _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.withColumn("f1", f1)


def per_label_metrics(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Per model and level: rows, accuracy and macro precision, recall and F1."""
    df = label_counts(df, levels)
    scores = _per_class_scores(class_counts(long_counts(df, levels)))
    agg = scores.groupBy("model", "level").agg(
        F.sum("actual").alias("n_rows"),
        F.sum("tp").alias("__tp"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )
    full = model_levels(df, levels).join(agg, ["model", "level"], "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return full.select(
        "model",
        "level",
        n.alias("n_rows"),
        _r6(_safe_div(F.coalesce(F.col("__tp"), F.lit(0)), n)).alias("accuracy"),
        *[_r6(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in ("macro_precision", "macro_recall", "macro_f1")],
    )


def classification_report(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Per class precision, recall, F1 and support, plus accuracy and averages.

    The 'accuracy' row repeats the accuracy in every column, support included.
    Levels without rows are left out.
    """
    df = label_counts(df, levels)
    scores = _per_class_scores(class_counts(long_counts(df, levels)))
    per_class = scores.select(
        "model", "level", "class", "precision", "recall", F.col("f1").alias("f1_score"),
        F.col("actual").cast("double").alias("support"),
    )
    summ = scores.groupBy("model", "level").agg(
        F.sum("actual").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("actual")).alias("wp"),
        F.sum(F.col("recall") * F.col("actual")).alias("wr"),
        F.sum(F.col("f1") * F.col("actual")).alias("wf"),
    ).filter(F.col("n") > 0)
    acc = F.col("tp") / F.col("n")
    n = F.col("n").cast("double")
    summaries = summ.select(
        "model", "level",
        F.explode(F.array(
            F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                     acc.alias("f1_score"), acc.alias("support")),
            F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                     F.col("mf").alias("f1_score"), n.alias("support")),
            F.struct(F.lit("weighted avg").alias("class"), (F.col("wp") / n).alias("precision"),
                     (F.col("wr") / n).alias("recall"), (F.col("wf") / n).alias("f1_score"), n.alias("support")),
        )).alias("s"),
    ).select("model", "level", "s.*")
    out = per_class.unionByName(summaries)
    return out.select(
        "model", "level", "class",
        *[_r6(F.col(c)).alias(c) for c in ("precision", "recall", "f1_score", "support")],
    )


def confusion_matrix(df: DataFrame, levels=LEVELS) -> DataFrame:
    """True x predicted counts per model and level over all label pairs, zeros included.

    The label set of a (model, level) is class-sized; its pairs are generated
    from that set, and the row counts come from one aggregate.
    """
    counts = long_counts(df, levels).groupBy("model", "level", "true_label", "pred_label").agg(F.sum("n").alias("count"))
    labels = (
        counts.select("model", "level", F.explode(F.array("true_label", "pred_label")).alias("label"))
        .filter(F.col("label").isNotNull())
        .groupBy("model", "level")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"))
    )
    cells = labels.select(
        "model", "level", F.explode("labels").alias("true_label"), "labels"
    ).select("model", "level", "true_label", F.explode("labels").alias("pred_label"))
    out = cells.join(counts, ["model", "level", "true_label", "pred_label"], "left")
    return out.select(
        "model", "level", "true_label", "pred_label", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def confusion_top_pairs(df: DataFrame, top: int = 5, levels=LEVELS) -> DataFrame:
    """The ``top`` most frequent confusions per model and level, with their share of rows."""
    counts = long_counts(df, levels).groupBy("model", "level", "true_label", "pred_label").agg(F.sum("n").alias("count"))
    n = F.sum("count").over(Window.partitionBy("model", "level"))
    off = counts.withColumn("__n", n).filter(
        (F.col("true_label") != F.col("pred_label")) | F.col("pred_label").isNull()
    )
    w = Window.partitionBy("model", "level").orderBy(F.desc("count"), "true_label", "pred_label")
    ranked = off.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select(
        "model", "level", F.col("rank").cast("int"), "true_label", "pred_label",
        F.col("count").cast("bigint"), _r6(F.col("count") / F.col("__n")).alias("share"),
    )


# ---------------------------------------------------------------- errors

def misclassified_filter(levels=LEVELS, missing: str = MISSING) -> Column:
    """Wrong at the root level, or wrong at a lower level that has a true label."""
    cond = None
    for i, lvl in enumerate(levels):
        t, p = F.col(f"{lvl}_true"), F.col(f"{lvl}_pred")
        wrong = ~F.coalesce(p == t, F.lit(False))
        if i > 0:
            wrong = wrong & (t != F.lit(missing))
        cond = wrong if cond is None else (cond | wrong)
    return cond


ERROR_COLUMNS = ["model", "ticket_id", "interaction_id", "y2_true", "y2_pred", "y3_true", "y3_pred",
                 "y4_true", "y4_pred", "y2_conf"]


def misclassified_rows(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Stored predictions wrong at the root or at a lower level with a true label."""
    return df.filter(misclassified_filter(levels)).select(*ERROR_COLUMNS)


def error_analysis(df: DataFrame, per_model: int = 10, excerpt: int = 120, levels=LEVELS) -> DataFrame:
    """The first ``per_model`` misclassified rows per model by interaction id.

    The row-number filter becomes a group limit that Spark applies before the
    shuffle, so each task sends at most ``per_model`` rows per model.
    """
    wrong = df.filter(misclassified_filter(levels))
    w = Window.partitionBy("model").orderBy("interaction_id")
    first = wrong.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= per_model)
    text = F.when(F.col("ticket_summary") == "", F.col("text_combined")).otherwise(F.col("ticket_summary"))
    return first.select(
        "model", "ticket_id", "interaction_id",
        F.substring(text, 1, excerpt).alias("message_excerpt"),
        "y2_true", "y2_pred", "y3_true", "y3_pred", "y4_true", "y4_pred",
        F.bround("y2_conf", 3).alias("y2_conf"),
    )


# ---------------------------------------------------------------- summaries

def evaluation_table(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Per model and level: macro scores with the model's chained accuracy."""
    df = label_counts(df, levels)
    per = per_label_metrics(df, levels)
    chain = chained_accuracy(df, levels).select("model", "chained_accuracy")
    return per.join(chain, "model", "left").select(
        "model", "level", "n_rows", "accuracy", "macro_precision", "macro_recall", "macro_f1",
        F.coalesce("chained_accuracy", F.lit(0.0)).alias("chained_accuracy"),
    )


def metrics_document(df: DataFrame, artefact_path: Column | None = None, levels=LEVELS) -> DataFrame:
    """One nested record per model: chained accuracy, per-level metrics, model path."""
    df = label_counts(df, levels)
    per = per_label_metrics(df, levels)
    order = F.array_position(F.array(*[F.lit(lvl) for lvl in levels]), F.col("level"))
    nested = per.groupBy("model").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(
                order.alias("__o"),
                F.col("level").alias("label"),
                F.col("accuracy"),
                F.col("macro_precision").alias("precision_macro"),
                F.col("macro_recall").alias("recall_macro"),
                F.col("macro_f1").alias("f1_macro"),
                F.col("n_rows").alias("n_samples"),
            ))),
            lambda s: s.dropFields("__o"),
        ).alias("per_level_metrics")
    )
    chain = chained_accuracy(df, levels).select("model", "chained_accuracy")
    out = nested.join(chain, "model")
    path = artefact_path if artefact_path is not None else F.lit(None).cast("string")
    return out.select(
        F.col("model").alias("model_name"), "chained_accuracy", "per_level_metrics", path.alias("model_artefact")
    )


def model_comparison(df: DataFrame, levels=LEVELS) -> DataFrame:
    """One row per model: chained accuracy and per-level accuracy and macro F1."""
    df = label_counts(df, levels)
    per = per_label_metrics(df, levels)
    wide = per.groupBy("model").pivot("level", list(levels)).agg(
        F.first("accuracy").alias("accuracy"), F.first("macro_f1").alias("macro_f1")
    )
    chain = chained_accuracy(df, levels).select("model", "chained_accuracy")
    out = chain.join(wide, "model")
    cols = []
    for lvl in levels:
        cols += [F.coalesce(F.col(f"{lvl}_accuracy"), F.lit(0.0)).alias(f"{lvl}_accuracy"),
                 F.coalesce(F.col(f"{lvl}_macro_f1"), F.lit(0.0)).alias(f"{lvl}_macro_f1")]
    return out.select("model", "chained_accuracy", *cols)


def model_agreement(df: DataFrame, first: str = "rf", second: str = "lr", levels=LEVELS) -> DataFrame:
    """Agreement of two models per level over interactions both scored.

    Repeated rows are taken once per model; then the two models' rows are
    joined on interaction id (a key after de-duplication).
    """
    def side(m: str, tag: str) -> DataFrame:
        cols = ["interaction_id"] + [F.col(f"{lvl}_pred").alias(f"{tag}_{lvl}") for lvl in levels]
        if tag == "a":
            cols += [F.col(f"{lvl}_true").alias(f"t_{lvl}") for lvl in levels]
        return df.filter(F.col("model") == m).dropDuplicates(["interaction_id"]).select(*cols)

    pairs = side(first, "a").join(side(second, "b"), "interaction_id")
    stack = ", ".join(f"'{lvl}', t_{lvl}, a_{lvl}, b_{lvl}" for lvl in levels)
    long = pairs.selectExpr(f"stack({len(levels)}, {stack}) as (level, t, a, b)").filter(F.col("t") != MISSING)
    a_ok = F.coalesce(F.col("a") == F.col("t"), F.lit(False))
    b_ok = F.coalesce(F.col("b") == F.col("t"), F.lit(False))
    agree = F.coalesce(F.col("a") == F.col("b"), F.lit(False))
    agg = long.groupBy("level").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(agree).alias("agree"),
        F.count_if(agree & a_ok).alias("agree_correct"),
        F.count_if(a_ok & ~b_ok).alias(f"{first}_only_correct"),
        F.count_if(b_ok & ~a_ok).alias(f"{second}_only_correct"),
    )
    base = df.sparkSession.createDataFrame([(lvl,) for lvl in levels], "level string")
    out = base.join(agg, "level", "left")
    return out.select("level", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                 ("pairs", "agree", "agree_correct", f"{first}_only_correct",
                                  f"{second}_only_correct")])


# ---------------------------------------------------------------- bands

def confidence_band(conf: Column | str, high: float = 0.70, medium: float = 0.40) -> Column:
    """'high' at or above ``high``, 'medium' at or above ``medium``, else 'low' (null too)."""
    c = F.col(conf) if isinstance(conf, str) else conf
    return F.when(c >= high, "high").when(c >= medium, "medium").otherwise("low")


def confidence_bands(df: DataFrame, levels=LEVELS) -> DataFrame:
    """One row per input row and level with the confidence and its band."""
    long = long_predictions(df, levels, extra=("interaction_id",))
    return long.select("model", "interaction_id", "level", "confidence", confidence_band("confidence").alias("band"))


def accuracy_by_confidence_band(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Per model, level and band: rows, correct rows and accuracy."""
    long = applicable(long_predictions(df, levels))
    ok = F.coalesce(F.col("pred_label") == F.col("true_label"), F.lit(False))
    agg = long.groupBy("model", "level", confidence_band("confidence").alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("correct")
    )
    return agg.select("model", "level", "band", "rows", "correct", _r6(F.col("correct") / F.col("rows")).alias("accuracy"))


def union_model_reports(df: DataFrame, levels=LEVELS) -> DataFrame:
    """Evaluate each model's rows alone and stack the reports by column name."""
    models = [r["model"] for r in df.select("model").distinct().orderBy("model").collect()]
    parts = [chained_accuracy_breakdown(df.filter(F.col("model") == m), levels) for m in models]
    if not parts:
        return chained_accuracy_breakdown(df, levels)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_performance(stored: DataFrame, truth: DataFrame, levels=LEVELS, missing: str = MISSING) -> DataFrame:
    """Stored predictions judged by today's labels, per model, source file and level.

    ``truth`` holds ``<level>_now`` by ``interaction_id`` and ``source_file``;
    predictions without a row there are left out. ``relabelled`` counts rows
    whose label has changed since the prediction was stored.
    """
    joined = stored.join(truth, "interaction_id")
    changed = {lvl: ~F.col(f"{lvl}_true").eqNullSafe(F.col(f"{lvl}_now")) for lvl in levels}
    rows = joined.withColumns({f"__changed_{lvl}": c for lvl, c in changed.items()}).withColumns(
        {f"{lvl}_true": F.col(f"{lvl}_now") for lvl in levels})
    rows = rows.withColumn("__score", chain_columns(levels)["score"])
    counts = []
    for lvl in levels:
        labelled = F.col(f"{lvl}_true") != missing
        counts.append(F.struct(
            F.lit(lvl).alias("level"), F.count_if(labelled).alias("labelled"),
            F.count_if(labelled & (F.col(f"{lvl}_pred") == F.col(f"{lvl}_true"))).alias("correct"),
            F.count_if(f"__changed_{lvl}").alias("relabelled")))
    per_source = rows.groupBy("model", "source_file").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("__score").alias("chained_accuracy"), F.array(*counts).alias("levels"))
    return per_source.select("*", F.inline("levels")).select(
        "model", "source_file", "level", "predictions", "labelled", "correct",
        F.when(F.col("labelled") > 0, F.col("correct") / F.col("labelled")).alias("accuracy"), "relabelled", "chained_accuracy")


def hierarchy_consistency(predictions: DataFrame, paths: DataFrame, levels=LEVELS) -> DataFrame:
    """Per model: rows whose predicted parent-child pairs never occur in the labelled paths.

    ``paths`` holds the label columns of labelled rows. A predicted pair
    (level k, level k+1) counts as known when some labelled row has it; pairs
    with a missing predicted child are not judged. The known-pair table is
    class-sized, so joining it keeps the large side in place.
    """
    pairs = None
    for parent, child in zip(levels, levels[1:]):
        p = paths.select(F.lit(f"{parent}>{child}").alias("edge"), F.col(parent).alias("a"), F.col(child).alias("b"))
        pairs = p if pairs is None else pairs.unionByName(p)
    known = pairs.filter(F.col("b") != MISSING).distinct().withColumn("__known", F.lit(True))
    stack = ", ".join(f"'{a}>{b}', `{a}_pred`, `{b}_pred`" for a, b in zip(levels, levels[1:]))
    rows = predictions.withColumn("__row", F.monotonically_increasing_id())
    edges = rows.selectExpr("model", "__row", f"stack({len(levels) - 1}, {stack}) as (edge, a, b)").filter(
        F.col("b") != MISSING)
    judged = edges.join(known, ["edge", "a", "b"], "left")
    per_row = judged.groupBy("model", "__row").agg(F.count_if(F.col("__known").isNull()).alias("unknown"))
    totals = rows.groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
    bad = per_row.groupBy("model").agg(F.count_if(F.col("unknown") > 0).alias("inconsistent_rows"))
    out = totals.join(bad, "model", "left")
    n_bad = F.coalesce(F.col("inconsistent_rows"), F.lit(0)).cast("bigint")
    return out.select("model", F.col("rows").cast("bigint"), n_bad.alias("inconsistent_rows"),
                      _r6(n_bad / F.col("rows")).alias("inconsistent_share"))
