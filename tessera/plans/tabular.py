"""Jobs over tabular inputs: web-session shards and the specimen table.

Covers features, date and fraction splits, seeded shuffles, batches and
epochs, SQL-to-table, exports, dataset import, the run-partitioned metric
store, and scoring with a fixed-weight session model.
"""

from __future__ import annotations

import hashlib

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import metrics as M
from tessera.operators import scoring
from tessera.operators import splits
from tessera.session import fresh_dir, store_dir
from tessera.sources import tables
from tessera.sources.catalog import relation, table

TRAINING = ("20160801", "20170630")
EVALUATION = ("20170701", "20170801")
SCORING = ("20170801", "20170901")

# The purchase model with known weights used to check batch scoring exactly.
FIXED_SESSION_MODEL = scoring.LinearScorer(
    intercept=-4.0,
    expressions=["CAST(pageviews AS DOUBLE)",
                 "CASE WHEN country = 'United States' THEN 1.0 ELSE 0.0 END",
                 "CASE WHEN is_mobile IS TRUE THEN 1.0 ELSE 0.0 END"],
    weights=[0.25, 0.8, -0.5])

# DuckDB versions of the shared pieces.
_HASH = "(('0x' || substr(md5({}), 1, 8))::BIGINT / 4294967296.0)"
_FEATURES_SQL = """CASE WHEN totals.transactions IS NULL THEN 0 ELSE 1 END AS label,
       coalesce(device.operatingSystem, '') AS os, device.isMobile AS is_mobile,
       coalesce(geo_network.country, '') AS country, coalesce(totals.pageviews, 0) AS pageviews"""
_FIXED_PROBABILITY_SQL = """1 / (1 + exp(-(-4.0 + 0.25 * coalesce(totals.pageviews, 0)
         + 0.8 * CASE WHEN coalesce(geo_network.country, '') = 'United States' THEN 1.0 ELSE 0.0 END
         - 0.5 * CASE WHEN device.isMobile IS TRUE THEN 1.0 ELSE 0.0 END)))"""


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "web_sessions")


def _in_range(lo_hi) -> F.Column:
    return splits.range_filter("table_suffix", *lo_hi)


# ---------------------------------------------------------------- sessions

def session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and four features of every session row, copies included."""
    return feat.session_features(_sessions(spark, tables_dir))


SESSION_FEATURES_SQL = "SELECT session_id, " + _FEATURES_SQL + " FROM web_sessions"


def date_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training, evaluation and scoring membership of session rows by shard date range."""
    return splits.date_split(_sessions(spark, tables_dir).select("session_id", "table_suffix"))


DATE_SPLIT_SQL = """
SELECT session_id, table_suffix, 'training' AS split FROM web_sessions WHERE table_suffix BETWEEN '20160801' AND '20170630'
UNION ALL SELECT session_id, table_suffix, 'evaluation' FROM web_sessions WHERE table_suffix BETWEEN '20170701' AND '20170801'
UNION ALL SELECT session_id, table_suffix, 'scoring' FROM web_sessions WHERE table_suffix BETWEEN '20170801' AND '20170901'"""


def sharded_scan(spark: SparkSession, tables_dir: str, lo: str = "20170701", hi: str = "20170801") -> DataFrame:
    """Every session row stored in a shard whose suffix lies in ``[lo, hi]``."""
    return tables.read_shards(spark, f"{tables_dir.rstrip('/')}/web_sessions.parquet", lo, hi)


SHARDED_SCAN_SQL = "SELECT * FROM web_sessions WHERE table_suffix BETWEEN '20170701' AND '20170801'"

TRAINING_FEATURES_QUERY = """
SELECT CASE WHEN totals.transactions IS NULL THEN 0 ELSE 1 END AS label,
       coalesce(device.operatingSystem, '') AS os, device.isMobile AS is_mobile,
       coalesce(geo_network.country, '') AS country, coalesce(totals.pageviews, CAST(0 AS BIGINT)) AS pageviews
FROM {source} WHERE table_suffix BETWEEN '20160801' AND '20170630'"""


def query_to_table(spark: SparkSession, tables_dir: str, destination: str = "session_training_features") -> DataFrame:
    """Store the training features query as a named table (or a temporary view when unnamed)."""
    view = f"web_sessions_{uuid.uuid4().hex[:8]}"
    _sessions(spark, tables_dir).createOrReplaceTempView(view)
    path = fresh_dir(spark, "tables") + f"/{destination}" if destination else None
    name = tables.query_to_table(spark, TRAINING_FEATURES_QUERY.format(source=view), destination, path)
    return spark.table(name)


QUERY_TO_TABLE_SQL = ("SELECT " + _FEATURES_SQL + " FROM web_sessions "
                      "WHERE table_suffix BETWEEN '20160801' AND '20170630'")


def predict_table(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Score the scoring shards with the fixed session model."""
    rows = feat.session_features(_sessions(spark, tables_dir).where(_in_range(SCORING)))
    path = fresh_dir(spark, "tables") + f"/{destination}" if destination else None
    return scoring.predict_table(FIXED_SESSION_MODEL, rows, ["session_id"], 0.5, destination, path)


PREDICT_TABLE_SQL = ("SELECT session_id, " + _FIXED_PROBABILITY_SQL + " AS probability, "
                     "CASE WHEN " + _FIXED_PROBABILITY_SQL + " >= 0.5 THEN 1 ELSE 0 END AS predicted_label "
                     "FROM web_sessions WHERE table_suffix BETWEEN '20170801' AND '20170901'")


def score_saved_model(spark: SparkSession, tables_dir: str, replace: bool = False) -> DataFrame:
    """Save the fixed session model as version 1, reload it and score the scoring shards."""
    root = fresh_dir(spark, "models")
    path = scoring.save_model(spark, FIXED_SESSION_MODEL, root, "session-purchase", 1, replace)
    model = scoring.load_model(path)
    rows = feat.session_features(_sessions(spark, tables_dir).where(_in_range(SCORING)))
    return model.transform(rows).select("session_id", "probability")


SCORE_SAVED_MODEL_SQL = ("SELECT session_id, " + _FIXED_PROBABILITY_SQL + " AS probability "
                         "FROM web_sessions WHERE table_suffix BETWEEN '20170801' AND '20170901'")


# ---------------------------------------------------------------- splits and orders

def _specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "specimens")


def fraction_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/10/10 split of specimens by seeded key hash."""
    return splits.fraction_split(_specimens(spark, tables_dir).select("specimen_id"), "specimen_id", "42")


FRACTION_SPLIT_SQL = ("SELECT specimen_id, CASE WHEN u < 0.8 THEN 'training' WHEN u < 0.9 THEN 'validation' "
                      "ELSE 'test' END AS split FROM (SELECT specimen_id, "
                      + _HASH.format("'42:' || specimen_id") + " AS u FROM specimens)")


def seeded_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable order of specimens for seed 42, epoch 0."""
    return splits.seeded_shuffle(_specimens(spark, tables_dir).select("specimen_id"), "specimen_id", "42", 0)


SEEDED_SHUFFLE_SQL = ("SELECT specimen_id, CAST(row_number() OVER (ORDER BY "
                      + _HASH.format("'42:0:' || specimen_id") + ", specimen_id) - 1 AS BIGINT) AS position "
                      "FROM specimens")


def assign_batches(spark: SparkSession, tables_dir: str, batch_size: int = 16, workers: int = 1) -> DataFrame:
    """Batches of the seeded order: size, fullness and the number of full steps."""
    ordered = splits.seeded_shuffle(_specimens(spark, tables_dir).select("specimen_id"), "specimen_id", "42", 0)
    return splits.batch_summary(splits.assign_batches(ordered, batch_size, workers), batch_size, workers)


ASSIGN_BATCHES_SQL = """
WITH o AS (SELECT row_number() OVER (ORDER BY """ + _HASH.format("'42:0:' || specimen_id") + """, specimen_id) - 1 AS position
           FROM specimens),
b AS (SELECT CAST(floor(position / 16) AS BIGINT) AS batch_id, CAST(COUNT(*) AS INTEGER) AS size FROM o GROUP BY 1)
SELECT batch_id, size, size = 16 AS full, CAST(floor((SELECT COUNT(*) FROM specimens) / 16) AS BIGINT) AS steps
FROM b"""


def repeat_epochs(spark: SparkSession, tables_dir: str, epochs: int = 3) -> DataFrame:
    """Specimens repeated for three epochs, each in its own seeded order."""
    out = splits.repeat_epochs(_specimens(spark, tables_dir).select("specimen_id"), "specimen_id", epochs, "42")
    return out.select(F.col("epoch").cast("int"), "specimen_id", "position")


REPEAT_EPOCHS_SQL = """
SELECT CAST(e AS INTEGER) AS epoch, specimen_id,
       CAST(row_number() OVER (PARTITION BY e ORDER BY """ + _HASH.format("'42:' || e || ':' || specimen_id") + """,
                                specimen_id) - 1 AS BIGINT) AS position
FROM specimens, range(0, 3) t(e)"""


# ---------------------------------------------------------------- exports, datasets, stores

def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write specimens as gzip CSV with a header and read the files back."""
    src = _specimens(spark, tables_dir)
    path = tables.export_csv(src, fresh_dir(spark, "export-csv"), ",", True, "gzip")
    return tables.read_csv(spark, path, src.schema, ",", True)


EXPORT_CSV_SQL = "SELECT * FROM specimens"


def export_formats(spark: SparkSession, tables_dir: str, fmt: str = "json") -> DataFrame:
    """Write predictions as JSON lines (or Parquet) and read them back."""
    src = table(spark, tables_dir, "predictions")
    path = tables.export_format(src, fresh_dir(spark, f"export-{fmt}"), fmt)
    return tables.read_format(spark, path, src.schema, fmt)


EXPORT_FORMATS_SQL = "SELECT * FROM predictions"


def import_tabular(spark: SparkSession, tables_dir: str, reimport: bool = False) -> DataFrame:
    """Make the specimen dataset once; a second import reuses it."""
    src = _specimens(spark, tables_dir)
    path = f"{store_dir(spark)}/datasets/imported-specimens-{hashlib.md5(tables_dir.encode()).hexdigest()[:12]}"
    tables.import_dataset(spark, src, path, reimport)
    return tables.import_dataset(spark, src, path, reimport)


IMPORT_TABULAR_SQL = "SELECT * FROM specimens"


def metrics_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write run metrics partitioned by run, rewrite every run, and read the store back."""
    src = table(spark, tables_dir, "run_metrics")
    path = fresh_dir(spark, "metrics-store")
    tables.write_partitioned(src, path, "run_id")
    tables.write_partitioned(src, path, "run_id")
    return tables.read_partitioned(spark, path, src.schema)


METRICS_STORE_SQL = "SELECT * FROM run_metrics"


# ---------------------------------------------------------------- tables, queries and hold-outs as input

def score_relation(spark: SparkSession, model, table_name: str | None = None, query: str | None = None,
                   holdout: DataFrame | None = None) -> DataFrame:
    """``label, probability`` of the sessions of a table or a query (not both), else of ``holdout``."""
    rows = feat.session_features(relation(spark, table_name, query, holdout), keep=())
    return scoring.positive_probability(model.transform(rows)).select("label", "probability")


def predict_relation(spark: SparkSession, model, table_name: str | None = None, query: str | None = None,
                     threshold: float = 0.5) -> DataFrame:
    """Predicted sessions of a table or a query.  Exactly one of them must be given."""
    rows = feat.session_features(relation(spark, table_name, query), with_label=False)
    return scoring.predict_table(model, rows, ["session_id"], threshold)


def evaluate_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed session model evaluated on a named table, on a query's rows and on its own hold-out."""
    sessions = _sessions(spark, tables_dir)
    view = f"web_sessions_{uuid.uuid4().hex[:8]}"
    sessions.createOrReplaceTempView(view)
    lo, hi = SCORING
    inputs = {
        "table": {"table_name": view},
        "query": {"query": f"SELECT * FROM {view} WHERE table_suffix BETWEEN '{lo}' AND '{hi}'"},
        "none": {},
    }
    out = None
    for source, given in inputs.items():
        scored = score_relation(spark, FIXED_SESSION_MODEL, holdout=sessions.where(_in_range(EVALUATION)), **given)
        part = M.threshold_metrics(scored.withColumnRenamed("probability", "p")).select(F.lit(source).alias("source"), "*")
        out = part if out is None else out.unionByName(part)
    return out


EVALUATE_RELATION_SQL = """
WITH r AS (SELECT table_suffix, CASE WHEN totals.transactions IS NULL THEN 0 ELSE 1 END AS label,
                  """ + _FIXED_PROBABILITY_SQL + """ AS p FROM web_sessions),
s AS (SELECT 'table' AS source, '00000000' AS lo, '99999999' AS hi UNION ALL SELECT 'query', '20170801', '20170901'
      UNION ALL SELECT 'none', '20170701', '20170801'),
j AS (SELECT s.source, r.* FROM s LEFT JOIN r ON r.table_suffix BETWEEN s.lo AND s.hi)
SELECT source, CAST(COUNT(label) AS BIGINT) AS n,
       COUNT(*) FILTER (WHERE p >= 0.5 AND label = 1) / nullif(COUNT(*) FILTER (WHERE p >= 0.5), 0) AS precision,
       COUNT(*) FILTER (WHERE p >= 0.5 AND label = 1) / nullif(COUNT(*) FILTER (WHERE label = 1), 0) AS recall,
       COUNT(*) FILTER (WHERE (p >= 0.5) = (label = 1)) / nullif(COUNT(label), 0) AS accuracy,
       AVG(-ln(least(greatest(CASE WHEN label = 1 THEN p ELSE 1 - p END, 1e-15), 1 - 1e-15))) AS log_loss
FROM j GROUP BY 1"""
