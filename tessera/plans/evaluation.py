"""Evaluation, scoring-output and gate jobs over stored predictions and run metrics.

Each job reads ``predictions``, ``models`` and ``run_metrics`` from a folder
of tables and returns one DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over views of the same names; the tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.operators import gates as G
from tessera.operators import metrics as M
from tessera.operators.features import decode_labels as _decode
from tessera.session import store_dir
from tessera.sources import tables
from tessera.sources.catalog import table

GATE_MINIMUMS = {"auPrc": 0.95, "auRoc": 0.9, "logLoss": 9}


def _inputs(spark: SparkSession, tables_dir: str):
    return table(spark, tables_dir, "predictions"), table(spark, tables_dir, "models")


# ---------------------------------------------------------------- shared SQL pieces

_BINARY_ROWS = """
binary_rows AS (
  SELECT p.model_id, CAST(p.truth = '1' AS INTEGER) AS label, p.scores[2] AS p
  FROM predictions p JOIN models m ON p.model_id = m.model_id
  WHERE m.task = 'binary' AND p.truth IN ('0', '1') AND p.scores IS NOT NULL AND p.scores[2] IS NOT NULL)"""

_CLASSIFIER_ROWS = """
clf AS (
  SELECT p.model_id, m.task, m.class_names, p.truth, p.scores, p.split,
         list_position(m.class_names, p.truth) - 1 AS truth_index,
         list_position(p.scores, list_max(p.scores)) - 1 AS predicted_index
  FROM predictions p JOIN models m ON p.model_id = m.model_id
  WHERE m.task IN ('binary', 'multiclass') AND p.scores IS NOT NULL
    AND list_contains(m.class_names, p.truth))"""

_BINARY_CUM = _BINARY_ROWS + """,
counts AS (SELECT model_id, p, SUM(label) AS pos, SUM(1 - label) AS neg FROM binary_rows GROUP BY 1, 2),
cum AS (SELECT *, SUM(pos) OVER w AS cum_pos, SUM(neg) OVER w AS cum_neg FROM counts
        WINDOW w AS (PARTITION BY model_id ORDER BY p DESC ROWS UNBOUNDED PRECEDING))"""

_AUC = """CASE WHEN SUM(pos) = 0 OR SUM(neg) = 0 THEN NULL
     ELSE SUM(neg * (cum_pos - 0.5 * pos)) / (SUM(pos)::DOUBLE * SUM(neg)) END"""

_AP = """CASE WHEN SUM(pos) = 0 THEN NULL
     ELSE SUM(pos * cum_pos / (cum_pos + cum_neg)::DOUBLE) / SUM(pos) END"""


# ---------------------------------------------------------------- binary metrics

def evaluate_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of binary metrics per model at a 0.5 threshold."""
    predictions, models = _inputs(spark, tables_dir)
    return M.evaluate_binary(M.binary_rows(predictions, models), threshold=0.5)


EVALUATE_BINARY_SQL = "WITH" + _BINARY_CUM + """,
auc AS (SELECT model_id, """ + _AUC + """ AS roc_auc FROM cum GROUP BY 1),
s AS (SELECT model_id, COUNT(*) AS n,
        COUNT(*) FILTER (WHERE p >= 0.5 AND label = 1) AS tp,
        COUNT(*) FILTER (WHERE p >= 0.5 AND label = 0) AS fp,
        COUNT(*) FILTER (WHERE p < 0.5 AND label = 1) AS fn,
        COUNT(*) FILTER (WHERE p < 0.5 AND label = 0) AS tn,
        AVG(CASE WHEN label = 1 THEN -ln(least(greatest(p, 1e-15), 1 - 1e-15))
                 ELSE -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END) AS log_loss
      FROM binary_rows GROUP BY 1),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall FROM s)
SELECT r.model_id, CAST(n AS BIGINT) AS n, precision, recall, (tp + tn) / n AS accuracy,
       CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1_score,
       log_loss, roc_auc
FROM r LEFT JOIN auc ON r.model_id = auc.model_id"""


def evaluate_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test metrics of purchase models per operating system, device type and country, to see for whom they do worse."""
    rows = M.binary_rows(*_inputs(spark, tables_dir)).where(F.col("split") == "test")
    sessions = table(spark, tables_dir, "web_sessions").select(
        F.col("session_id").cast("string").alias("item_ref"), F.col("device.operatingSystem").alias("os"),
        F.col("device.isMobile").cast("string").alias("is_mobile"), F.col("geo_network.country").alias("country"))
    return M.evaluate_segments(rows, sessions.dropDuplicates(["item_ref"]))


EVALUATE_SEGMENTS_SQL = "WITH" + _BINARY_ROWS.replace("p.model_id,", "p.model_id, p.split, p.item_ref,", 1) + """,
s AS (SELECT DISTINCT ON (session_id) CAST(session_id AS VARCHAR) AS item_ref, coalesce(device.operatingSystem, '') AS os,
             coalesce(CAST(device.isMobile AS VARCHAR), '') AS is_mobile, coalesce(geo_network.country, '') AS country FROM web_sessions),
j AS (SELECT b.model_id, b.label, b.p, s.* FROM binary_rows b JOIN s ON s.item_ref = b.item_ref WHERE b.split = 'test' AND NOT isnan(b.p)),
d AS (SELECT model_id, 'all' AS dimension, '' AS segment, label, p FROM j UNION ALL SELECT model_id, 'os', os, label, p FROM j
      UNION ALL SELECT model_id, 'is_mobile', is_mobile, label, p FROM j UNION ALL SELECT model_id, 'country', country, label, p FROM j),
c AS (SELECT *, rank() OVER (PARTITION BY model_id, dimension, segment ORDER BY p)
               + (COUNT(*) OVER (PARTITION BY model_id, dimension, segment, p) - 1) / 2 AS place FROM d)
SELECT model_id, dimension, segment, CAST(COUNT(*) AS BIGINT) AS n, CAST(SUM(label) AS BIGINT) AS positives,
       COUNT(*) FILTER (WHERE p >= 0.5 AND label = 1) / nullif(COUNT(*) FILTER (WHERE p >= 0.5), 0) AS precision,
       COUNT(*) FILTER (WHERE p >= 0.5 AND label = 1) / nullif(SUM(label), 0) AS recall,
       AVG(-ln(CASE WHEN label = 1 THEN least(greatest(p, 1e-15), 1 - 1e-15) ELSE 1 - least(greatest(p, 1e-15), 1 - 1e-15) END)) AS log_loss,
       (SUM(CASE WHEN label = 1 THEN place ELSE 0 END) - SUM(label) * (SUM(label) + 1) / 2)
         / nullif(SUM(label) * SUM(1 - label), 0) AS roc_auc
FROM c GROUP BY 1, 2, 3"""


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and false-positive rate at every distinct score of each binary model."""
    predictions, models = _inputs(spark, tables_dir)
    return M.roc_curve(M.binary_rows(predictions, models))


ROC_CURVE_SQL = "WITH" + _BINARY_CUM + """,
tot AS (SELECT model_id, SUM(pos) AS all_pos, SUM(neg) AS all_neg FROM counts GROUP BY 1)
SELECT cum.model_id, p AS threshold, CAST(cum_pos AS BIGINT) AS true_positives,
       CAST(cum_neg AS BIGINT) AS false_positives,
       CASE WHEN all_pos = 0 THEN NULL ELSE cum_pos / all_pos END AS recall,
       CASE WHEN all_neg = 0 THEN NULL ELSE cum_neg / all_neg END AS false_positive_rate
FROM cum JOIN tot ON cum.model_id = tot.model_id"""


def roc_curve_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of multi-class models, one class against the rest."""
    return M.roc_curve_per_class(*_inputs(spark, tables_dir))


ROC_CURVE_PER_CLASS_SQL = "WITH" + _CLASSIFIER_ROWS + """,
ovr AS (SELECT model_id, class_names, truth_index, generate_subscripts(class_names, 1) - 1 AS k, scores
        FROM clf WHERE task = 'multiclass'),
rows AS (SELECT model_id, class_names[k + 1] AS class_name, CAST(truth_index = k AS INTEGER) AS label, scores[k + 1] AS p
         FROM ovr WHERE scores[k + 1] IS NOT NULL AND NOT isnan(scores[k + 1])),
counts AS (SELECT model_id, class_name, p, SUM(label) AS pos, SUM(1 - label) AS neg FROM rows GROUP BY 1, 2, 3)
SELECT model_id, class_name, p AS threshold, CAST(SUM(pos) OVER w AS BIGINT) AS true_positives,
       CAST(SUM(neg) OVER w AS BIGINT) AS false_positives,
       SUM(pos) OVER w / nullif(SUM(pos) OVER g, 0) AS recall,
       SUM(neg) OVER w / nullif(SUM(neg) OVER g, 0) AS false_positive_rate
FROM counts WINDOW g AS (PARTITION BY model_id, class_name),
                   w AS (PARTITION BY model_id, class_name ORDER BY p DESC ROWS UNBOUNDED PRECEDING)"""


def choose_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each binary model's best score cut-off on the validation split, and how it does on the test split.

    The scoring split's rows, with the class predicted at their model's cut-off, are stored as a new run of
    ``<store>/scored/cutoff``."""
    predictions, models = _inputs(spark, tables_dir)
    chosen = checkpointed(M.choose_cutoffs(M.binary_rows(predictions, models)))
    waiting = predictions.where(F.col("split") == "scoring").select(
        "model_id", "item_ref", F.try_element_at("scores", F.lit(2)).alias("probability"))
    scored = waiting.where(F.col("probability").isNotNull() & ~F.isnan("probability")).join(
        chosen.select("model_id", "threshold"), "model_id")
    scored = scored.withColumn("predicted", F.when(F.col("probability") >= F.col("threshold"), "1").otherwise("0"))
    tables.write_partitioned(scored.withColumn("run_id", F.lit(uuid.uuid4().hex[:16])), f"{store_dir(spark)}/scored/cutoff", "run_id")
    return chosen


CHOOSE_CUTOFF_SQL = "WITH" + _BINARY_ROWS.replace("p.model_id,", "p.model_id, p.split,", 1) + """,
usable AS (SELECT * FROM binary_rows WHERE NOT isnan(p)),
counts AS (SELECT model_id, p, SUM(label) AS pos, SUM(1 - label) AS neg FROM usable WHERE split = 'validation' GROUP BY 1, 2),
cum AS (SELECT model_id, p, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp, SUM(pos) OVER (PARTITION BY model_id) AS positives
        FROM counts WINDOW w AS (PARTITION BY model_id ORDER BY p DESC ROWS UNBOUNDED PRECEDING)),
best AS (SELECT model_id, p AS threshold, 2 * tp / (tp + fp + positives) AS validation_f1,
                row_number() OVER (PARTITION BY model_id ORDER BY 2 * tp / (tp + fp + positives) DESC, p DESC) AS rn FROM cum),
t AS (SELECT b.model_id, COUNT(*) FILTER (WHERE p >= threshold AND label = 1) AS tp,
             COUNT(*) FILTER (WHERE p >= threshold AND label = 0) AS fp, COUNT(*) FILTER (WHERE p < threshold AND label = 1) AS fn
      FROM best b JOIN usable u ON u.model_id = b.model_id AND u.split = 'test' WHERE rn = 1 GROUP BY 1)
SELECT b.model_id, threshold, validation_f1, tp / nullif(tp + fp, 0) AS test_precision, tp / nullif(tp + fn, 0) AS test_recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS test_f1
FROM best b LEFT JOIN t ON t.model_id = b.model_id WHERE rn = 1"""


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of each binary model."""
    predictions, models = _inputs(spark, tables_dir)
    return M.area_under_roc(M.binary_rows(predictions, models))


AREA_UNDER_ROC_SQL = "WITH" + _BINARY_CUM + """
SELECT model_id, """ + _AUC + """ AS au_roc FROM cum GROUP BY 1"""


def area_under_roc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate area under ROC of each binary model from score histograms."""
    predictions, models = _inputs(spark, tables_dir)
    return M.area_under_roc_binned(M.binary_rows(predictions, models))


def area_under_pr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision per class, one-vs-rest, for every classifier."""
    predictions, models = _inputs(spark, tables_dir)
    return M.area_under_pr(predictions, models)


AREA_UNDER_PR_SQL = "WITH" + _CLASSIFIER_ROWS + """,
ovr AS (
  SELECT model_id, task, class_names, truth_index, generate_subscripts(scores, 1) - 1 AS k, unnest(scores) AS p
  FROM clf),
rows AS (
  SELECT model_id, class_names[k + 1] AS class_name, CAST(truth_index = k AS INTEGER) AS label, p FROM ovr
  WHERE (task = 'multiclass' OR k = 1) AND p IS NOT NULL AND class_names[k + 1] IS NOT NULL),
counts AS (SELECT model_id, class_name, p, SUM(label) AS pos, SUM(1 - label) AS neg FROM rows GROUP BY 1, 2, 3),
cum AS (SELECT *, SUM(pos) OVER w AS cum_pos, SUM(neg) OVER w AS cum_neg FROM counts
        WINDOW w AS (PARTITION BY model_id, class_name ORDER BY p DESC ROWS UNBOUNDED PRECEDING))
SELECT model_id, class_name, """ + _AP + """ AS au_pr FROM cum GROUP BY 1, 2"""


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and rates on the grid 0, 0.05, ..., 1 for each binary model."""
    predictions, models = _inputs(spark, tables_dir)
    return M.threshold_sweep(M.binary_rows(predictions, models), start=0.0, stop=1.0, step=0.05)


THRESHOLD_SWEEP_SQL = "WITH" + _BINARY_ROWS + """,
grid AS (SELECT i / 20 AS threshold FROM range(0, 21) t(i)),
c AS (
  SELECT b.model_id, g.threshold,
         COUNT(*) FILTER (WHERE p >= threshold AND label = 1) AS tp,
         COUNT(*) FILTER (WHERE p >= threshold AND label = 0) AS fp,
         COUNT(*) FILTER (WHERE NOT p >= threshold AND label = 0) AS tn,
         COUNT(*) FILTER (WHERE NOT p >= threshold AND label = 1) AS fn
  FROM binary_rows b CROSS JOIN grid g GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
             CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS false_positive_rate FROM c)
SELECT model_id, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn,
       CAST(fn AS BIGINT) AS fn, precision, recall, false_positive_rate,
       CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1_score
FROM r"""


# ---------------------------------------------------------------- multi-class and regression

def evaluate_multiclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and mean cross-entropy of each multi-class model."""
    predictions, models = _inputs(spark, tables_dir)
    return M.evaluate_multiclass(M.classifier_rows(predictions, models, tasks=("multiclass",)))


EVALUATE_MULTICLASS_SQL = "WITH" + _CLASSIFIER_ROWS + """
SELECT model_id, CAST(COUNT(*) AS BIGINT) AS n,
       AVG(CAST(predicted_index = truth_index AS DOUBLE)) AS accuracy,
       AVG(-ln(greatest(coalesce(scores[truth_index + 1], 1e-15), 1e-15))) AS cross_entropy
FROM clf WHERE task = 'multiclass' GROUP BY 1"""


def evaluate_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute and squared error and R^2 of each regression model."""
    predictions, models = _inputs(spark, tables_dir)
    return M.evaluate_regression(M.regression_rows(predictions, models))


EVALUATE_REGRESSION_SQL = """
WITH r AS (
  SELECT p.model_id, p.target, p.scores[1] AS prediction
  FROM predictions p JOIN models m ON p.model_id = m.model_id
  WHERE m.task = 'regression' AND p.target IS NOT NULL AND p.scores IS NOT NULL),
a AS (SELECT model_id, COUNT(*) AS n, AVG(abs(prediction - target)) AS mean_absolute_error,
             AVG((prediction - target) * (prediction - target)) AS mean_squared_error,
             SUM((prediction - target) * (prediction - target)) AS sse, var_pop(target) * COUNT(*) AS sst
      FROM r GROUP BY 1)
SELECT model_id, CAST(n AS BIGINT) AS n, mean_absolute_error, mean_squared_error,
       CASE WHEN sst = 0 THEN NULL ELSE 1 - sse / sst END AS r2_score FROM a"""


def _binary_cut_rows(predictions: DataFrame, models: DataFrame) -> DataFrame:
    return M.classifier_rows(predictions, models, binary_threshold=0.5)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by expected and predicted class for every classifier, zero cells included."""
    predictions, models = _inputs(spark, tables_dir)
    cells = M.confusion_matrix(_binary_cut_rows(predictions, models), models)
    return cells.select("model_id", "expected_label", "predicted_label", "n")


_CUT_CELLS = "WITH" + _CLASSIFIER_ROWS + """,
cut AS (SELECT model_id, truth_index AS ei,
               CASE WHEN task = 'binary' THEN CASE WHEN scores[2] >= 0.5 THEN 1 ELSE 0 END
                    ELSE predicted_index END AS pi FROM clf),
cls AS (SELECT model_id, unnest(class_names) AS name, generate_subscripts(class_names, 1) - 1 AS idx
        FROM models WHERE task IN ('binary', 'multiclass')),
grid AS (SELECT e.model_id, e.idx AS ei, e.name AS expected_label, q.idx AS pi, q.name AS predicted_label
         FROM cls e JOIN cls q ON e.model_id = q.model_id),
cnt AS (SELECT model_id, ei, pi, COUNT(*) AS n FROM cut GROUP BY 1, 2, 3),
cells AS (SELECT g.*, coalesce(cnt.n, 0) AS n FROM grid g
          LEFT JOIN cnt ON g.model_id = cnt.model_id AND g.ei = cnt.ei AND g.pi = cnt.pi)"""

CONFUSION_MATRIX_SQL = _CUT_CELLS + """
SELECT model_id, expected_label, predicted_label, CAST(n AS BIGINT) AS n FROM cells"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class and model, with macro and weighted averages."""
    predictions, models = _inputs(spark, tables_dir)
    cells = M.confusion_matrix(_binary_cut_rows(predictions, models), models)
    return M.classification_report(cells)


CLASSIFICATION_REPORT_SQL = _CUT_CELLS + """,
per AS (
  SELECT e.model_id, e.ei, e.expected_label AS class_name, e.tp, e.support, q.n_pred
  FROM (SELECT model_id, ei, expected_label, SUM(CASE WHEN ei = pi THEN n ELSE 0 END) AS tp, SUM(n) AS support
        FROM cells GROUP BY 1, 2, 3) e
  JOIN (SELECT model_id, pi, SUM(n) AS n_pred FROM cells GROUP BY 1, 2) q ON e.model_id = q.model_id AND e.ei = q.pi),
m AS (SELECT model_id, class_name, support,
             CASE WHEN n_pred = 0 THEN 0.0 ELSE tp / n_pred END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1_score FROM m)
SELECT model_id, class_name, precision, recall, f1_score, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model_id, 'macro avg', AVG(precision), AVG(recall), AVG(f1_score), CAST(SUM(support) AS BIGINT) FROM f GROUP BY 1
UNION ALL
SELECT model_id, 'weighted avg',
       CASE WHEN SUM(support) = 0 THEN 0.0 ELSE SUM(precision * support) / SUM(support) END,
       CASE WHEN SUM(support) = 0 THEN 0.0 ELSE SUM(recall * support) / SUM(support) END,
       CASE WHEN SUM(support) = 0 THEN 0.0 ELSE SUM(f1_score * support) / SUM(support) END,
       CAST(SUM(support) AS BIGINT) FROM f GROUP BY 1"""


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name of the best class of every classifier score vector (first wins ties)."""
    predictions, models = _inputs(spark, tables_dir)
    m = models.where(F.col("task").isin("binary", "multiclass")).select("model_id", "class_names")
    rows = predictions.where(F.col("scores").isNotNull()).join(m, "model_id")
    return _decode(rows).select("model_id", "item_ref", "predicted", "best_score")


DECODE_LABELS_SQL = """
SELECT p.model_id, p.item_ref, m.class_names[list_position(p.scores, list_max(p.scores))] AS predicted,
       list_max(p.scores) AS best_score
FROM predictions p JOIN models m ON p.model_id = m.model_id
WHERE m.task IN ('binary', 'multiclass') AND p.scores IS NOT NULL"""


def predict_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0.3,
                      keep_original_columns: bool = True) -> DataFrame:
    """Apply a custom cut-off to binary scores (``p >= threshold`` is '1')."""
    from tessera.operators.scoring import apply_threshold
    predictions, models = _inputs(spark, tables_dir)
    m = models.where(F.col("task") == "binary").select("model_id")
    rows = predictions.join(m, "model_id").where(F.col("scores").isNotNull())
    rows = rows.select("model_id", "item_ref", "truth",
                       F.try_element_at(F.col("scores"), F.lit(2)).alias("probability"))
    return apply_threshold(rows, "probability", threshold, keep_original_columns,
                           positive="1", negative="0")


PREDICT_THRESHOLD_SQL = """
SELECT p.model_id, p.item_ref, p.truth, p.scores[2] AS probability,
       CASE WHEN p.scores[2] >= 0.3 THEN '1' ELSE '0' END AS predicted_label
FROM predictions p JOIN models m ON p.model_id = m.model_id
WHERE m.task = 'binary' AND p.scores IS NOT NULL"""


# ---------------------------------------------------------------- run metrics and gates

def final_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last value of every metric series of every run."""
    return M.final_metrics(table(spark, tables_dir, "run_metrics"))


FINAL_METRICS_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id, metric, epoch, evaluation_no) * FROM run_metrics),
k AS (SELECT *, CASE WHEN epoch IS NOT NULL THEN 'history' ELSE 'evaluation' END AS kind,
             CASE WHEN epoch IS NOT NULL THEN epoch ELSE evaluation_no END AS ord FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, kind, metric ORDER BY ord DESC NULLS LAST) AS rn FROM k)
SELECT run_id, kind, metric, model_id, epoch, value FROM r WHERE rn = 1"""


def metric_lookup(spark: SparkSession, tables_dir: str, metric: str = "auPrc",
                  strict: bool = False) -> DataFrame:
    """A named metric from each model's first evaluation."""
    return M.metric_lookup(table(spark, tables_dir, "run_metrics"), table(spark, tables_dir, "models"),
                           metric, strict)


_FIRST_EVAL = """
firsts AS (
  SELECT model_id, metric, value FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, metric
                                 ORDER BY recorded_at, run_id, evaluation_no NULLS FIRST) AS rn
    FROM run_metrics WHERE epoch IS NULL) WHERE rn = 1)"""

METRIC_LOOKUP_SQL = "WITH" + _FIRST_EVAL + """
SELECT m.model_id, f.value AS metric_value
FROM models m LEFT JOIN firsts f ON f.model_id = m.model_id AND f.metric = 'auPrc'"""


def run_metric_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model family, the change of each evaluation metric from one run to the next."""
    return M.metric_trends(table(spark, tables_dir, "run_metrics"), table(spark, tables_dir, "models"))


RUN_METRIC_TRENDS_SQL = """
WITH e AS (SELECT m.family, r.*, row_number() OVER (PARTITION BY m.family, r.metric, r.run_id ORDER BY r.evaluation_no NULLS LAST) AS rn
           FROM run_metrics r JOIN models m ON m.model_id = r.model_id WHERE r.epoch IS NULL),
s AS (SELECT family, metric, run_id, model_id, recorded_at, value, lag(value) OVER (
        PARTITION BY family, metric ORDER BY recorded_at, run_id) AS previous_value
      FROM e WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value))
SELECT *, value - previous_value AS change FROM s"""


def challenger_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass each candidate at least as good as its family's incumbent."""
    return G.challenger_gate(table(spark, tables_dir, "run_metrics"), table(spark, tables_dir, "models"))


CHALLENGER_GATE_SQL = "WITH" + _FIRST_EVAL + """,
c AS (SELECT m.model_id, m.family, m.metric_key, m.greater_is_better, i.model_id AS incumbent_id
      FROM models m LEFT JOIN models i ON i.family = m.family AND i.is_incumbent
      WHERE NOT m.is_incumbent),
v AS (SELECT c.*, a.value AS metric, b.value AS incumbent_metric FROM c
      LEFT JOIN firsts a ON a.model_id = c.model_id AND a.metric = c.metric_key
      LEFT JOIN firsts b ON b.model_id = c.incumbent_id AND b.metric = c.metric_key)
SELECT model_id, family, metric, incumbent_metric,
       CASE WHEN incumbent_metric IS NULL THEN TRUE
            WHEN metric IS NULL OR isnan(metric) THEN FALSE
            WHEN isnan(incumbent_metric) THEN FALSE
            WHEN greater_is_better THEN metric >= incumbent_metric
            ELSE metric <= incumbent_metric END AS passed
FROM v"""


def threshold_gate(spark: SparkSession, tables_dir: str, minimums=None) -> DataFrame:
    """Pass each classifier whose auRoc and auPrc meet the minimums."""
    return G.threshold_gate(table(spark, tables_dir, "run_metrics"), table(spark, tables_dir, "models"),
                            minimums or GATE_MINIMUMS)


THRESHOLD_GATE_SQL = "WITH" + _FIRST_EVAL + """,
v AS (SELECT m.model_id, r.value AS au_roc, p.value AS au_prc FROM models m
      LEFT JOIN firsts r ON r.model_id = m.model_id AND r.metric = 'auRoc'
      LEFT JOIN firsts p ON p.model_id = m.model_id AND p.metric = 'auPrc'
      WHERE m.task IN ('binary', 'multiclass'))
SELECT model_id, au_roc, au_prc,
       coalesce(au_roc IS NOT NULL AND NOT isnan(au_roc) AND au_roc >= 0.9, FALSE)
       AND coalesce(au_prc IS NOT NULL AND NOT isnan(au_prc) AND au_prc >= 0.95, FALSE) AS passed
FROM v"""


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the models of each family on the family's metric over the test split."""
    predictions, models = _inputs(spark, tables_dir)
    return M.model_leaderboard(predictions, models, split="test")


MODEL_LEADERBOARD_SQL = """
WITH t AS (SELECT * FROM predictions WHERE split = 'test'),""" + _CLASSIFIER_ROWS.replace(
    "FROM predictions p", "FROM t p") + """,
ovr AS (SELECT model_id, task, class_names, truth_index, generate_subscripts(scores, 1) - 1 AS k,
               unnest(scores) AS p FROM clf),
rows AS (SELECT model_id, class_names[k + 1] AS class_name, CAST(truth_index = k AS INTEGER) AS label, p FROM ovr
         WHERE (task = 'multiclass' OR k = 1) AND p IS NOT NULL AND class_names[k + 1] IS NOT NULL),
counts AS (SELECT model_id, class_name, p, SUM(label) AS pos, SUM(1 - label) AS neg FROM rows GROUP BY 1, 2, 3),
cum AS (SELECT *, SUM(pos) OVER w AS cum_pos, SUM(neg) OVER w AS cum_neg FROM counts
        WINDOW w AS (PARTITION BY model_id, class_name ORDER BY p DESC ROWS UNBOUNDED PRECEDING)),
pc AS (SELECT model_id, class_name, """ + _AUC + """ AS auroc, """ + _AP + """ AS auprc FROM cum GROUP BY 1, 2),
vals AS (
  SELECT model_id, 'auRoc' AS metric, AVG(auroc) AS value FROM pc GROUP BY 1
  UNION ALL SELECT model_id, 'auPrc', AVG(auprc) FROM pc GROUP BY 1
  UNION ALL SELECT model_id, 'accuracy', AVG(CAST(predicted_index = truth_index AS DOUBLE)) FROM clf GROUP BY 1
  UNION ALL SELECT model_id, 'logLoss', AVG(-ln(greatest(coalesce(scores[truth_index + 1], 1e-15), 1e-15)))
            FROM clf GROUP BY 1
  UNION ALL SELECT p.model_id, 'meanAbsoluteError', AVG(abs(p.scores[1] - p.target))
            FROM t p JOIN models m ON p.model_id = m.model_id
            WHERE m.task = 'regression' AND p.target IS NOT NULL AND p.scores IS NOT NULL GROUP BY 1),
s AS (SELECT m.family, m.model_id, m.metric_key, v.value, m.greater_is_better,
             (v.value IS NULL OR isnan(v.value)) AS bad
      FROM models m JOIN vals v ON v.model_id = m.model_id AND v.metric = m.metric_key)
SELECT family, model_id, metric_key, value,
       CAST(rank() OVER (PARTITION BY family ORDER BY bad,
            CASE WHEN bad THEN NULL WHEN greater_is_better THEN -value ELSE value END ASC NULLS LAST) AS INTEGER) AS rank
FROM s"""
