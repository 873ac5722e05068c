"""Purchases predicted from a session and from what its visitor did before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.operators import features as feat
from tessera.operators import metrics as M
from tessera.operators import scoring, splits
from tessera.operators import training as tr
from tessera.plans import training
from tessera.plans.tabular import EVALUATION, SCORING, TRAINING
from tessera.session import store_dir
from tessera.sources.catalog import table

#: Counts enter as logarithms, because the tenth visit says less than the second.
HISTORY_FEATURES = {
    "visits_log": "log1p(prior_visits)",
    "purchases_log": "log1p(prior_purchases)",
    "purchase_share": "prior_purchases / greatest(prior_visits, 1)",
    "first_visit": "CASE WHEN days_since_last_visit IS NULL THEN 1 ELSE 0 END",
    "recency_log": "log1p(coalesce(days_since_last_visit, 0))",
}
HISTORY = ["prior_visits", "prior_purchases", "days_since_last_visit"]


def sessions_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, features and visitor history of every session of every shard; copies of a session count once."""
    sessions = feat.session_features(table(spark, tables_dir, "web_sessions"),
                                     keep=("session_id", "visitor_id", "visit_start", "table_suffix"))
    # The few flat columns are written before the history reads them twice.
    return feat.visit_history(checkpointed(sessions.dropDuplicates(["session_id"])))


def visitor_history_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of a purchase for every session of the scoring shards, from the session and its visitor's history.

    A second model without the history is fitted on the same training shards.  The report ``evaluation`` has
    the metrics of both on the evaluation shards, and so tells what the history is worth.
    """
    run_id = training.new_run_id()
    rows = checkpointed(sessions_with_history(spark, tables_dir))
    part = lambda shards: rows.where(splits.range_filter("table_suffix", *shards))
    models = {"with-history": tr.session_pipeline(extra=HISTORY_FEATURES).fit(part(TRAINING)),
              "without-history": tr.session_pipeline().fit(part(TRAINING))}
    scored = [tr.positive_probability(model.transform(part(EVALUATION))).select(
        F.lit(name).alias("model_id"), "label", F.col("probability").alias("p")) for name, model in models.items()]
    cum = checkpointed(M.cumulative_counts(scored[0].unionByName(scored[1]), ["model_id"]))
    training.write_reports(spark, "visitor_history_model", run_id, {"evaluation": M.binary_metrics(cum)})
    for name, model in models.items():
        scoring.save_model(spark, model, f"{store_dir(spark)}/models", f"visitors-{name}", run_id, True)
    return tr.positive_probability(models["with-history"].transform(part(SCORING))).select("session_id", *HISTORY, "probability")


VISIT_HISTORY_SQL = """
WITH sessions AS (SELECT DISTINCT session_id, visitor_id, table_suffix, epoch_us(visit_start) AS at,
                         totals.transactions IS NOT NULL AS bought FROM web_sessions)
SELECT s.session_id, count(e.session_id) AS prior_visits, count(*) FILTER (WHERE e.bought) AS prior_purchases,
       (s.at - max(e.at)) / 86400000000.0 AS days_since_last_visit
FROM sessions s LEFT JOIN sessions e ON e.visitor_id = s.visitor_id AND e.at < s.at
WHERE s.table_suffix BETWEEN '20170801' AND '20170901' GROUP BY s.session_id, s.at"""
