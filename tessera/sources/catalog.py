"""Access to the input tables of a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def relation(spark: SparkSession, table_name: str | None = None, query: str | None = None,
             default: DataFrame | None = None) -> DataFrame:
    """The input of a scoring or evaluation step: a table name or a query, not both.

    Giving both is an error.  Giving neither returns ``default`` (e.g. a
    model's stored hold-out for evaluation) and is an error when there is none
    (e.g. for prediction).  Empty strings count as not given.
    """
    if table_name and query:
        raise ValueError("give a table or a query, not both")
    if table_name:
        return spark.table(table_name)
    if query:
        return spark.sql(query)
    if default is None:
        raise ValueError("give a table or a query")
    return default
