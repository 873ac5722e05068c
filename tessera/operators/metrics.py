"""Evaluation of scored rows: binary, multi-class and regression metrics,
confusion matrices, ROC and precision-recall areas, threshold sweeps and
class reports.

Every function takes a scored DataFrame and groups by ``model_id`` (or given
columns), so one job evaluates many models.  Curves first aggregate rows to
counts per distinct score, then run cumulative sums with
``functions.ordering.running_totals``; no step holds a model's rows in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed, global_positions, running_totals

CLASSIFIER_TASKS = ("binary", "multiclass")
EPS = 1e-15


# ---------------------------------------------------------------- row sets

def binary_rows(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Rows of binary models with truth '0' or '1' and scores: ``model_id, label, p``.

    ``p`` is the score of class '1' (``scores[1]``); copies of rows all count.
    """
    m = models.where(F.col("task") == "binary").select("model_id")
    rows = predictions.join(m, "model_id").where(
        F.col("truth").isin("0", "1") & F.col("scores").isNotNull())
    return rows.select("model_id", "item_ref", "split", "truth",
                       (F.col("truth") == "1").cast("int").alias("label"),
                       F.try_element_at(F.col("scores"), F.lit(2)).alias("p")).where(F.col("p").isNotNull())


def classifier_rows(predictions: DataFrame, models: DataFrame, tasks: Sequence[str] = CLASSIFIER_TASKS,
                    binary_threshold: float | None = None) -> DataFrame:
    """Rows of classifiers whose truth is one of the model's classes and whose scores are set.

    Adds ``truth_index`` (0-based), ``predicted_index`` (first highest score)
    and ``predicted``.  With ``binary_threshold``, binary models predict '1'
    when ``scores[1] >= binary_threshold`` instead.
    """
    m = models.where(F.col("task").isin(*tasks)).select("model_id", "task", "class_names")
    rows = predictions.join(m, "model_id").where(
        F.col("scores").isNotNull() & F.array_contains(F.col("class_names"), F.col("truth")))
    best = F.array_position(F.col("scores"), F.array_max(F.col("scores"))).cast("int") - 1
    if binary_threshold is not None:
        p1 = F.try_element_at(F.col("scores"), F.lit(2))
        best = F.when(F.col("task") == "binary",
                      F.when(p1 >= F.lit(binary_threshold), F.lit(1)).otherwise(F.lit(0))).otherwise(best)
    rows = rows.withColumn("truth_index", (F.array_position(F.col("class_names"), F.col("truth")) - 1).cast("int"))
    rows = rows.withColumn("predicted_index", best)
    return rows.withColumn("predicted", F.try_element_at(F.col("class_names"), F.col("predicted_index") + 1))


def one_vs_rest_rows(rows: DataFrame) -> DataFrame:
    """Expand classifier rows to one binary problem per class.

    Binary models give class '1' with ``scores[1]``; multi-class models give
    every class ``k`` with ``scores[k]``.  Output: ``model_id, class_index,
    class_name, label, p``.
    """
    expanded = rows.select("model_id", "task", "class_names", "truth_index",
                           F.posexplode("scores").alias("class_index", "p"))
    expanded = expanded.where((F.col("task") == "multiclass") | (F.col("class_index") == 1))
    return expanded.select(
        "model_id", "class_index",
        F.try_element_at(F.col("class_names"), F.col("class_index") + 1).alias("class_name"),
        (F.col("truth_index") == F.col("class_index")).cast("int").alias("label"), "p"
    ).where(F.col("p").isNotNull() & F.col("class_name").isNotNull())


def regression_rows(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Rows of regression models with a target and scores; ``prediction = scores[0]``."""
    m = models.where(F.col("task") == "regression").select("model_id")
    rows = predictions.join(m, "model_id").where(F.col("target").isNotNull() & F.col("scores").isNotNull())
    return rows.select("model_id", "split", "target",
                       F.try_element_at(F.col("scores"), F.lit(1)).alias("prediction"))


# ---------------------------------------------------------------- curves

def score_counts(rows: DataFrame, group_cols: Sequence[str], score_col: str = "p",
                 label_col: str = "label") -> DataFrame:
    """Positives and negatives per distinct score (tied scores are one point)."""
    return rows.groupBy(*group_cols, score_col).agg(
        F.sum(F.col(label_col)).cast("bigint").alias("pos"),
        F.sum(F.lit(1) - F.col(label_col)).cast("bigint").alias("neg"))


def cumulative_counts(rows: DataFrame, group_cols: Sequence[str], score_col: str = "p",
                      label_col: str = "label") -> DataFrame:
    """Per distinct score ``t``: ``pos``, ``neg`` at ``t``, ``cum_pos``, ``cum_neg`` with score >= t, and
    ``all_pos``, ``all_neg`` of the whole group.

    The per-score counts are checkpointed to the shared folder once: the
    running totals read them several times (bucket bounds, bucket sums,
    windows), and without the cut each read would rescan the scored rows.
    """
    counts = checkpointed(score_counts(rows, group_cols, score_col, label_col))
    return running_totals(counts, group_cols, score_col, ["pos", "neg"], descending=True, total_prefix="all_")


def roc_curve(rows: DataFrame, group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """Recall and false-positive rate at every distinct score threshold."""
    return roc_points(cumulative_counts(rows, list(group_cols)), group_cols)


def roc_points(cum: DataFrame, group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """``roc_curve`` from an existing table of ``cumulative_counts``."""
    return cum.select(*group_cols, F.col("p").alias("threshold"),
                      F.col("cum_pos").alias("true_positives"), F.col("cum_neg").alias("false_positives"),
                      F.try_divide(F.col("cum_pos"), F.col("all_pos")).cast("double").alias("recall"),
                      F.try_divide(F.col("cum_neg"), F.col("all_neg")).cast("double").alias("false_positive_rate"))


def _auc_expr() -> Column:
    # Each negative at score t counts the positives strictly above t plus half the tied ones.
    num = F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") * F.lit(0.5)))
    return F.try_divide(num, F.sum("pos").cast("double") * F.sum("neg"))


def _ap_expr() -> Column:
    # Sum over thresholds of the recall step times the precision there.
    step = F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    return F.try_divide(F.sum(step), F.sum("pos").cast("double"))


def area_under_roc(rows: DataFrame, group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """Trapezoid area under ROC from (0, 0); null without positives or negatives."""
    cum = cumulative_counts(rows, list(group_cols))
    return cum.groupBy(*group_cols).agg(_auc_expr().alias("au_roc"))


def average_precision(rows: DataFrame, group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """Sum of recall steps times precision over distinct scores; null without positives."""
    cum = cumulative_counts(rows, list(group_cols))
    return cum.groupBy(*group_cols).agg(_ap_expr().alias("au_pr"))


def curve_areas(rows: DataFrame, group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """``au_roc`` and ``au_pr`` from one pass over the scored rows."""
    return cumulative_counts(rows, list(group_cols)).groupBy(*group_cols).agg(_auc_expr().alias("au_roc"), _ap_expr().alias("au_pr"))


def area_under_pr(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Average precision per model and class, one-vs-rest."""
    ovr = one_vs_rest_rows(classifier_rows(predictions, models))
    return average_precision(ovr, ["model_id", "class_name"])


def area_under_roc_binned(rows: DataFrame, bins: int = 4096,
                          group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """Approximate ROC area from score histograms, for very large inputs.

    A model's scores are cut at ``bins`` of its own quantiles, so the bins follow its scores
    however closely these are packed.  Each cut value is a bin of its own, and the scores between
    two cuts are another; a score that many rows share is always a cut.  Pairs inside a
    bin count half.  As no bin between cuts holds more than about ``1 / bins`` of the rows, the area is
    off by at most that much.  The bin table has at most ``2 * bins`` rows per model.
    """
    group_cols = list(group_cols)
    side = round(bins ** 0.5)
    probs = [i / (side * side) for i in range(1, side * side)]
    cuts = F.sort_array(F.array_distinct(F.percentile_approx("p", probs, 8 * side * side)))
    # Two levels of cuts, so that a score is compared with few of them.
    levels = checkpointed(rows.groupBy(*group_cols).agg(cuts.alias("_cuts")).select(*group_cols, F.transform(
        F.sequence(F.lit(0), F.floor((F.size("_cuts") - 1) / side).cast("int")),
        lambda i: F.slice("_cuts", i * side + 1, side)).alias("_cuts")))
    joined = rows.select(*group_cols, "label", "p").join(levels, group_cols)
    block = F.size(F.filter("_cuts", lambda c: F.element_at(c, -1) < F.col("p")))
    joined = joined.withColumn("_block", block).withColumn("_near", F.get("_cuts", F.col("_block")))
    below = F.coalesce(F.size(F.filter("_near", lambda c: c < F.col("p"))), F.lit(0))
    at_cut = F.coalesce(F.array_contains("_near", F.col("p")), F.lit(False)).cast("int")
    place = (2 * (F.col("_block") * side + below) + at_cut).cast("double")
    cum = cumulative_counts(joined.select(*group_cols, "label", place.alias("p")), group_cols)
    return cum.groupBy(*group_cols).agg(_auc_expr().alias("au_roc"))


def roc_curve_per_class(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """ROC points of every class of every multi-class model, the class against all others.  A row without a
    usable score for a class is left out of that class only."""
    ovr = one_vs_rest_rows(classifier_rows(predictions, models, tasks=("multiclass",))).where(~F.isnan("p"))
    return roc_curve(ovr, ["model_id", "class_name"])


def choose_cutoffs(rows: DataFrame) -> DataFrame:
    """Per model the score cut-off with the best F1 on its validation rows, and what it gives on its test rows.

    Takes ``binary_rows``.  Among equal F1 the highest cut-off wins.  Test rows have no part in the choice; models without
    validation rows have no cut-off."""
    rows = rows.where(~F.isnan("p"))
    valid = cumulative_counts(rows.where(F.col("split") == "validation"), ["model_id"])
    f1 = 2 * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg") + F.col("all_pos"))
    best = valid.groupBy("model_id").agg(F.max(F.struct(f1.alias("f1"), "p")).alias("best"))
    chosen = checkpointed(best.select("model_id", F.col("best.p").alias("threshold"), F.col("best.f1").alias("validation_f1")))
    hit = F.col("p") >= F.col("threshold")
    counts = rows.where(F.col("split") == "test").join(chosen.select("model_id", "threshold"), "model_id").groupBy("model_id").agg(
        F.count_if(hit & (F.col("label") == 1)).alias("tp"), F.count_if(hit & (F.col("label") == 0)).alias("fp"),
        F.count_if(~hit & (F.col("label") == 1)).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return chosen.join(counts, "model_id", "left").select(
        "model_id", "threshold", "validation_f1", F.try_divide(tp, tp + fp).alias("test_precision"),
        F.try_divide(tp, tp + fn).alias("test_recall"), F.try_divide(2 * tp, 2 * tp + fp + fn).alias("test_f1"))


# ---------------------------------------------------------------- scalar metrics

def threshold_metrics(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row of counts and rates of all scored rows (``label, p``), without the curve; null where nothing is counted."""
    hit, true = F.col("p") >= threshold, F.col("label") == 1
    own = F.least(F.greatest(F.when(true, F.col("p")).otherwise(1 - F.col("p")), F.lit(EPS)), F.lit(1 - EPS))
    sums = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(hit & true).alias("tp"), F.count_if(hit).alias("found"),
                    F.count_if(true).alias("positives"), F.count_if(hit == true).alias("right"), F.avg(-F.log(own)).alias("log_loss"))
    return sums.select("n", F.try_divide("tp", "found").alias("precision"), F.try_divide("tp", "positives").alias("recall"),
                       F.try_divide("right", "n").alias("accuracy"), "log_loss")


def evaluate_binary(rows: DataFrame, threshold: float = 0.5,
                    group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """Precision, recall, accuracy, F1, log loss and ROC area per model.

    Positive prediction means ``p >= threshold``; a zero denominator gives
    null.  Everything is computed from the per-score counts, so the scored
    rows are read once.
    """
    return binary_metrics(cumulative_counts(rows, list(group_cols)), threshold, group_cols)


def binary_metrics(cum: DataFrame, threshold: float = 0.5, group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """``evaluate_binary`` from an existing table of ``cumulative_counts``."""
    pos_pred = F.col("p") >= F.lit(threshold)
    q = F.least(F.greatest(F.col("p"), F.lit(EPS)), F.lit(1 - EPS))
    loss = F.col("pos") * -F.log(q) + F.col("neg") * -F.log(F.lit(1.0) - q)
    out = cum.groupBy(*group_cols).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum(F.when(pos_pred, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(pos_pred, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pos_pred, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~pos_pred, F.col("neg")).otherwise(0)).alias("tn"),
        (F.sum(loss) / F.sum(F.col("pos") + F.col("neg"))).alias("log_loss"),
        _auc_expr().alias("roc_auc"))
    prec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double")
    rec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double")
    out = out.withColumn("precision", prec).withColumn("recall", rec)
    out = out.withColumn("accuracy", F.try_divide(F.col("tp") + F.col("tn"), F.col("n")).cast("double"))
    out = out.withColumn("f1_score", F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                                  F.col("precision") + F.col("recall")))
    return out.select(*group_cols, F.col("n").cast("bigint").alias("n"), "precision", "recall", "accuracy",
                      "f1_score", "log_loss", "roc_auc")


def evaluate_segments(rows: DataFrame, segments: DataFrame, key: str = "item_ref") -> DataFrame:
    """Binary metrics of each model overall and for every segment of its items.

    ``rows`` are ``binary_rows``; ``segments`` has one row per item: ``key`` and text columns, each a dimension.  A null
    value is the segment ''.  The dimension ``all`` holds every row."""
    dimensions = [F.struct(F.lit(c).alias("dimension"), F.coalesce(F.col(c), F.lit("")).alias("segment"))
                  for c in segments.columns if c != key]
    places = segments.select(key, F.array(F.struct(F.lit("all").alias("dimension"), F.lit("").alias("segment")), *dimensions).alias("places"))
    spread = rows.where(~F.isnan("p")).join(places, key).select("model_id", "label", "p", F.explode("places").alias("place")).select(
        "model_id", "place.*", "label", "p")
    group = ["model_id", "dimension", "segment"]
    cum = checkpointed(cumulative_counts(spread, group))
    positives = cum.groupBy(*group).agg(F.sum("pos").alias("positives"))
    return binary_metrics(cum, 0.5, group).join(positives, group).select(
        *group, "n", "positives", "precision", "recall", "log_loss", "roc_auc")


def evaluate_multiclass(rows: DataFrame, group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """Accuracy and mean cross-entropy ``-ln(max(p_truth, 1e-15))`` per model."""
    p_truth = F.try_element_at(F.col("scores"), F.col("truth_index") + 1)
    return rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_index") == F.col("truth_index")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_truth, F.lit(EPS)))).alias("cross_entropy"))


def evaluate_regression(rows: DataFrame, group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """Mean absolute error, mean squared error and R^2 per model.

    R^2 uses ``var_pop(target) * n`` as the total sum of squares (a
    numerically stable one-pass aggregate); null when it is 0.
    """
    err = F.col("prediction") - F.col("target")
    agg = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err * err).alias("mean_squared_error"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("target") * F.count(F.lit(1))).alias("_sst"))
    r2 = F.when(F.col("_sst") == 0, F.lit(None).cast("double")).otherwise(
        F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return agg.select(*group_cols, "n", "mean_absolute_error", "mean_squared_error", r2.alias("r2_score"))


# ---------------------------------------------------------------- confusion and reports

def class_grid(models: DataFrame, tasks: Sequence[str] = CLASSIFIER_TASKS) -> DataFrame:
    """Every (expected, predicted) pair of each model's classes, with their positions."""
    m = models.where(F.col("task").isin(*tasks)).select("model_id", "class_names")
    e = m.select("model_id", "class_names", F.posexplode("class_names").alias("expected_index", "expected_label"))
    return e.select("model_id", "expected_index", "expected_label",
                    F.posexplode("class_names").alias("predicted_index", "predicted_label"))


def confusion_cells(counts: DataFrame, models: DataFrame, tasks: Sequence[str] = CLASSIFIER_TASKS) -> DataFrame:
    """Zero-filled confusion matrix from ``(model_id, expected_index, predicted_index, n)`` counts."""
    grid = class_grid(models, tasks)
    cells = grid.join(counts, ["model_id", "expected_index", "predicted_index"], "left")
    return checkpointed(cells).select("model_id", "expected_index", "expected_label", "predicted_index", "predicted_label",
                        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def confusion_matrix(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Counts by expected and predicted class for every classifier, zero cells included."""
    counts = rows.groupBy("model_id", F.col("truth_index").alias("expected_index"),
                          F.col("predicted_index")).agg(F.count(F.lit(1)).alias("n"))
    return confusion_cells(counts, models)


def classification_report(cells: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class from confusion cells, plus
    'macro avg' and 'weighted avg' rows (support = all rows of the model).

    A zero denominator gives 0.
    """
    diag = F.when(F.col("expected_index") == F.col("predicted_index"), F.col("n")).otherwise(F.lit(0))
    by_expected = cells.groupBy("model_id", F.col("expected_index").alias("k"),
                                F.col("expected_label").alias("class_name")).agg(
        F.sum(diag).alias("tp"), F.sum("n").alias("support"))
    by_predicted = cells.groupBy("model_id", F.col("predicted_index").alias("k")).agg(F.sum("n").alias("n_pred"))
    per = by_expected.join(by_predicted, ["model_id", "k"])
    zero = F.lit(0.0)
    per = per.withColumn("precision", F.when(F.col("n_pred") == 0, zero).otherwise(F.col("tp") / F.col("n_pred")))
    per = per.withColumn("recall", F.when(F.col("support") == 0, zero).otherwise(F.col("tp") / F.col("support")))
    per = per.withColumn("f1_score", F.when(F.col("precision") + F.col("recall") == 0, zero).otherwise(
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    per = per.select("model_id", "k", "class_name", "precision", "recall", "f1_score",
                     F.col("support").cast("bigint").alias("support"))
    total = F.sum("support")

    def wavg(c):
        return F.when(total == 0, zero).otherwise(F.sum(F.col(c) * F.col("support")) / total)

    macro = per.groupBy("model_id").agg(
        F.lit("macro avg").alias("class_name"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1_score").alias("f1_score"), total.alias("support"))
    weighted = per.groupBy("model_id").agg(
        F.lit("weighted avg").alias("class_name"), wavg("precision").alias("precision"),
        wavg("recall").alias("recall"), wavg("f1_score").alias("f1_score"), total.alias("support"))
    return per.drop("k").unionByName(macro).unionByName(weighted)


def threshold_sweep(rows: DataFrame, thresholds: Sequence[float] | None = None,
                    start: float = 0.0, stop: float = 1.0, step: float = 0.05,
                    group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    """Confusion counts and rates at each threshold of a grid (``p >= t`` is positive).

    Rows are first counted per (model, highest grid index not above ``p``), a
    table bounded by models x grid; each count then feeds every threshold at
    or below its index.  No row-by-threshold product is formed.
    """
    group_cols = list(group_cols)
    if thresholds is None:
        count = int(round((stop - start) / step)) + 1
        # Rounding removes the drift of repeated steps, so 3 * 0.05 is exactly 0.15.
        thresholds = [round(start + i * step, 12) for i in range(count)]
    grid = sorted(float(t) for t in thresholds)
    grid_col = F.array(*[F.lit(t) for t in grid])
    idx = F.size(F.filter(grid_col, lambda t: t <= F.col("p"))) - 1
    counts = checkpointed(rows.groupBy(*group_cols, idx.alias("_idx")).agg(
        F.sum("label").alias("_pos"), F.sum(F.lit(1) - F.col("label")).alias("_neg")))
    totals = counts.groupBy(*group_cols).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    spread = counts.where(F.col("_idx") >= 0).select(
        *group_cols, "_pos", "_neg", F.explode(F.sequence(F.lit(0), F.col("_idx"))).alias("_i"))
    above = spread.groupBy(*group_cols, "_i").agg(F.sum("_pos").alias("tp"), F.sum("_neg").alias("fp"))
    cells = totals.select(*group_cols, "_P", "_N", F.posexplode(grid_col).alias("_i", "threshold"))
    out = cells.join(above, [*group_cols, "_i"], "left")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("bigint")
    fp = F.coalesce(F.col("fp"), F.lit(0)).cast("bigint")
    out = out.select(*group_cols, "threshold", tp.alias("tp"), fp.alias("fp"),
                     (F.col("_N") - fp).cast("bigint").alias("tn"), (F.col("_P") - tp).cast("bigint").alias("fn"))
    prec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double")
    rec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double")
    out = out.withColumn("precision", prec).withColumn("recall", rec)
    out = out.withColumn("false_positive_rate",
                         F.try_divide(F.col("fp"), F.col("fp") + F.col("tn")).cast("double"))
    return out.withColumn("f1_score", F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                                   F.col("precision") + F.col("recall")))


# ---------------------------------------------------------------- run metrics

def first_evaluation_values(run_metrics: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """A model's value of each evaluation metric: the row with the smallest
    (recorded_at, run_id, evaluation_no) among rows without an epoch.  NaN is kept.
    """
    rows = run_metrics.where(F.col("epoch").isNull())
    if metrics is not None:
        rows = rows.where(F.col("metric").isin(*metrics))
    order = F.struct("recorded_at", "run_id", "evaluation_no")
    return rows.groupBy("model_id", "metric").agg(F.min_by("value", order).alias("value"))


def final_metrics(run_metrics: DataFrame) -> DataFrame:
    """Last value of every metric series of every run.

    History rows (with an epoch) take the value at the largest epoch;
    evaluation rows take the value at the largest evaluation number.  The
    chosen value is returned even when null or NaN.  Rows equal in (run,
    metric, epoch, evaluation number) are identical copies, so picking by the
    order key counts each once without a separate de-duplication shuffle.
    """
    kind = F.when(F.col("epoch").isNotNull(), F.lit("history")).otherwise(F.lit("evaluation"))
    order = F.when(F.col("epoch").isNotNull(), F.col("epoch")).otherwise(F.col("evaluation_no"))
    rows = run_metrics.withColumn("kind", kind).withColumn("_order", order)
    picked = rows.groupBy("run_id", "kind", "metric").agg(
        F.max_by(F.struct("model_id", "epoch", "value"), F.col("_order")).alias("_row"))
    return picked.select("run_id", "kind", "metric", F.col("_row.model_id").alias("model_id"),
                         F.col("_row.epoch").alias("epoch"), F.col("_row.value").alias("value"))


def metric_lookup(run_metrics: DataFrame, models: DataFrame, metric: str = "auPrc",
                  strict: bool = False) -> DataFrame:
    """A named metric from each model's first evaluation; null when absent, or an error with ``strict``."""
    values = first_evaluation_values(run_metrics, [metric]).select("model_id", F.col("value").alias("metric_value"))
    out = models.select("model_id").join(values, "model_id", "left")
    if strict:
        out = out.withColumn("metric_value", F.when(F.col("metric_value").isNotNull(), F.col("metric_value"))
                             .otherwise(F.raise_error(F.concat(F.lit(f"no {metric} evaluation for "),
                                                               F.col("model_id")))))
    return out


def metric_trends(run_metrics: DataFrame, models: DataFrame) -> DataFrame:
    """How each evaluation metric of a model family changes from run to run.

    A run's value is that of its first evaluation with the metric (unnumbered ones last).  Runs without a value
    are skipped, so the next one is compared with the run before them.  Runs are ordered by the time of the
    value, then by id.  Neighbours are found by position, so that a series of any length is spread over tasks.
    """
    rows = run_metrics.where(F.col("epoch").isNull()).join(models.select("model_id", "family"), "model_id")
    order = F.struct(F.col("evaluation_no").isNull(), "evaluation_no")
    first = rows.groupBy("family", "metric", "run_id").agg(
        F.min_by(F.struct("model_id", "recorded_at", "value"), order).alias("first")).select("family", "metric", "run_id", "first.*")
    series = global_positions(first.where(F.col("value").isNotNull() & ~F.isnan("value")), ["recorded_at", "run_id"], ["family", "metric"])
    before = series.select("family", "metric", (F.col("position") + 1).alias("position"), F.col("value").alias("previous_value"))
    return series.join(before, ["family", "metric", "position"], "left").select(
        "family", "metric", "run_id", "model_id", "recorded_at", "value", "previous_value",
        (F.col("value") - F.col("previous_value")).alias("change"))


# ---------------------------------------------------------------- leaderboard

def model_metric_values(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Each scored model's value of its own ``metric_key``: ``model_id, metric, value``.

    auRoc and auPrc of multi-class models are macro means one-vs-rest (auRoc
    over classes with positives and negatives, auPrc over classes with
    positives); accuracy uses the first highest score; logLoss is
    ``-ln(max(p_truth, 1e-15))``; meanAbsoluteError uses ``scores[0]``.  Only
    the metric a model is ranked on is computed, so one-vs-rest expansion is
    limited to models ranked by a curve.
    """
    keyed = models.select("model_id", "task", "class_names", "metric_key")
    curve_models = keyed.where(F.col("metric_key").isin("auRoc", "auPrc"))
    rows = classifier_rows(predictions, curve_models)
    ovr = one_vs_rest_rows(rows)
    cum = cumulative_counts(ovr, ["model_id", "class_name"])
    per_class = cum.groupBy("model_id", "class_name").agg(_auc_expr().alias("auRoc"), _ap_expr().alias("auPrc"))
    curves = per_class.groupBy("model_id").agg(F.avg("auRoc").alias("auRoc"), F.avg("auPrc").alias("auPrc"))
    curves = curves.join(curve_models.select("model_id", "metric_key"), "model_id").select(
        "model_id", F.col("metric_key").alias("metric"),
        F.when(F.col("metric_key") == "auRoc", F.col("auRoc")).otherwise(F.col("auPrc")).alias("value"))
    scalar_models = keyed.where(F.col("metric_key").isin("accuracy", "logLoss"))
    srows = classifier_rows(predictions, scalar_models).join(
        scalar_models.select("model_id", "metric_key"), "model_id")
    p_truth = F.try_element_at(F.col("scores"), F.col("truth_index") + 1)
    value = F.when(F.col("metric_key") == "accuracy",
                   (F.col("predicted_index") == F.col("truth_index")).cast("double")).otherwise(
        -F.log(F.greatest(p_truth, F.lit(EPS))))
    scalars = srows.groupBy("model_id", F.col("metric_key").alias("metric")).agg(F.avg(value).alias("value"))
    reg_models = keyed.where(F.col("metric_key") == "meanAbsoluteError")
    reg = regression_rows(predictions, reg_models).groupBy("model_id").agg(
        F.lit("meanAbsoluteError").alias("metric"),
        F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("value"))
    return curves.unionByName(scalars).unionByName(reg)


def model_leaderboard(predictions: DataFrame, models: DataFrame, split: str = "test") -> DataFrame:
    """Evaluate every model with rows in ``split`` on its family's metric and
    rank within the family (1 is best, ties share the smaller rank, null or
    NaN last)."""
    from pyspark.sql import Window
    test = predictions.where(F.col("split") == split)
    values = model_metric_values(test, models)
    scored = models.select("model_id", "family", "metric_key", "greater_is_better").join(
        values, (models.model_id == values.model_id) & (models.metric_key == values.metric), "inner"
    ).select(models.model_id, "family", "metric_key", "greater_is_better", "value")
    bad = F.col("value").isNull() | F.isnan("value")
    key = F.when(bad, F.lit(None)).otherwise(
        F.when(F.col("greater_is_better"), -F.col("value")).otherwise(F.col("value")))
    w = Window.partitionBy("family").orderBy(F.col("_bad"), F.col("_key").asc_nulls_last())
    ranked = scored.withColumn("_bad", bad).withColumn("_key", key)
    return ranked.select("family", "model_id", "metric_key", "value", F.rank().over(w).cast("int").alias("rank"))
