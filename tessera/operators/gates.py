"""Promotion gates over tables of models.

A gate is a join of candidate metrics to the values they must match (an incumbent's
metric, or fixed minimums) followed by a ``when`` chain, so one job decides
for every model and family at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.metrics import first_evaluation_values

GATED_METRICS = ("auRoc", "auPrc")


def compare_to_incumbent(metric: Column, incumbent: Column, greater_is_better: Column) -> Column:
    """The challenger rule, in order: no incumbent value passes; a missing or
    NaN challenger fails; a NaN incumbent fails; otherwise at least as good
    passes (ties pass)."""
    better = F.when(greater_is_better, metric >= incumbent).otherwise(metric <= incumbent)
    return (F.when(incumbent.isNull(), F.lit(True))
            .when(metric.isNull() | F.isnan(metric), F.lit(False))
            .when(F.isnan(incumbent), F.lit(False))
            .otherwise(better))


def challenger_gate(run_metrics: DataFrame, models: DataFrame) -> DataFrame:
    """Pass each non-incumbent model that is at least as good as its family's
    incumbent on the family's metric, in the metric's direction."""
    values = first_evaluation_values(run_metrics)
    cand = models.where(~F.col("is_incumbent")).select("model_id", "family", "metric_key", "greater_is_better")
    inc = models.where(F.col("is_incumbent")).select("family", F.col("model_id").alias("incumbent_id"))
    cand = cand.join(inc, "family", "left")
    mine = values.select(F.col("model_id").alias("_m"), F.col("metric").alias("_k"), F.col("value").alias("metric"))
    theirs = values.select(F.col("model_id").alias("_i"), F.col("metric").alias("_k2"),
                           F.col("value").alias("incumbent_metric"))
    out = cand.join(mine, (cand.model_id == mine._m) & (cand.metric_key == mine._k), "left")
    out = out.join(theirs, (out.incumbent_id == theirs._i) & (out.metric_key == theirs._k2), "left")
    passed = compare_to_incumbent(F.col("metric"), F.col("incumbent_metric"), F.col("greater_is_better"))
    return out.select("model_id", "family", "metric", "incumbent_metric", passed.alias("passed"))


def meets_minimums(values: Mapping[str, Column], minimums: Mapping[str, float],
                   considered=GATED_METRICS) -> Column:
    """True when every considered minimum is met (present, not NaN, >=); no minimum passes."""
    checks = [values[k].isNotNull() & ~F.isnan(values[k]) & (values[k] >= F.lit(float(v)))
              for k, v in minimums.items() if k in considered]
    out = F.lit(True)
    for c in checks:
        out = out & F.coalesce(c, F.lit(False))
    return out


def threshold_gate(run_metrics: DataFrame, models: DataFrame, minimums: Mapping[str, float]) -> DataFrame:
    """Pass each classifier whose first-evaluation auRoc and auPrc meet the minimums.

    Keys other than auRoc and auPrc are ignored; equality passes; a missing or
    NaN considered metric fails.
    """
    values = first_evaluation_values(run_metrics, list(GATED_METRICS))
    wide = values.groupBy("model_id").pivot("metric", list(GATED_METRICS)).agg(F.first("value"))
    out = models.where(F.col("task").isin("binary", "multiclass")).select("model_id").join(wide, "model_id", "left")
    passed = meets_minimums({"auRoc": F.col("auRoc"), "auPrc": F.col("auPrc")}, minimums)
    return out.select("model_id", F.col("auRoc").alias("au_roc"), F.col("auPrc").alias("au_prc"),
                      passed.alias("passed"))
