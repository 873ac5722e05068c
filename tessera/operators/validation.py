"""Splitting checked rows into a dataset and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_validated(spark: SparkSession, checked: DataFrame, root: str) -> DataFrame:
    """Write the checked rows once, then the valid rows as ``dataset`` and the
    rest, with reasons, as ``quarantine``; return the checked rows as written.

    Writing the checked table first cuts the lineage, so the expensive checks
    (file decoding, duplicate detection) run once.
    """
    checked.write.mode("overwrite").parquet(f"{root}/checked")
    written = spark.read.schema(checked.schema).parquet(f"{root}/checked")
    written.where(F.col("valid")).write.mode("overwrite").parquet(f"{root}/dataset")
    written.where(~F.col("valid")).write.mode("overwrite").parquet(f"{root}/quarantine")
    return written
