"""Tables in and out: SQL results as tables, shard ranges, exports, datasets, metric stores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources import fs

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def query_to_table(spark: SparkSession, query: str, destination: str | None = None,
                   path: str | None = None) -> str:
    """Run SQL and store the result under ``destination`` (replacing it); return the name.

    An empty or missing name stores the result as a temporary view with a
    generated name instead.
    """
    df = spark.sql(query)
    if not destination:
        name = f"query_result_{uuid.uuid4().hex[:12]}"
        df.createOrReplaceTempView(name)
        return name
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(destination)
    return destination


def read_shards(spark: SparkSession, path: str, lo: str, hi: str, suffix_col: str = "table_suffix",
                schema: StructType | None = None) -> DataFrame:
    """Rows of the daily shards whose suffix lies in ``[lo, hi]`` compared as text.

    On a dataset partitioned by the suffix this prunes whole partitions; on
    flat files the range is pushed to the Parquet reader as a filter.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).where(F.col(suffix_col).between(F.lit(lo), F.lit(hi)))


def csv_options(sep: str = ",", header: bool = True) -> dict:
    """Writer and reader options for exact CSV round trips: quote with '"',
    double inner quotes, keep surrounding spaces, null as an empty field."""
    return {"sep": sep, "header": str(header).lower(), "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": '""'}


def export_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True,
               compression: str | None = "gzip") -> str:
    """Write ``df`` as delimited text files; one header line per file."""
    writer = df.write.mode("overwrite").options(**csv_options(sep, header))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, sep: str = ",",
             header: bool = True) -> DataFrame:
    """Read files written by ``export_csv`` with a declared schema.

    An unquoted empty field is null and a quoted one (``""``) is the empty
    string.  The parser reports both as "" unless the null marker differs, so
    reading uses a NUL character as the null marker: unquoted empty fields
    come back as that marker and then as null, quoted ones as "".
    """
    opts = csv_options(sep, header)
    opts["nullValue"] = "\u0000"
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).option("multiLine", "true").option("mode", "FAILFAST").csv(path)


def export_format(df: DataFrame, path: str, fmt: str = "json") -> str:
    """Write ``df`` as JSON lines or Parquet.  Avro needs a module Spark does not ship."""
    if fmt == "json":
        df.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}; use 'json' or 'parquet'")
    return path


def read_format(spark: SparkSession, path: str, schema: StructType, fmt: str = "json") -> DataFrame:
    """Read an export back with the table's schema."""
    if fmt == "json":
        return (spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
                .option("mode", "FAILFAST").json(path))
    return spark.read.schema(schema).parquet(path)


def import_dataset(spark: SparkSession, source: DataFrame, path: str, reimport: bool = False) -> DataFrame:
    """Write ``source`` as a dataset at ``path`` unless a committed one exists.

    A dataset is reused when its write committed and ``reimport`` is false.
    A folder left by a stopped write has no commit marker and is rewritten,
    so reruns and restarts leave exactly one copy of each row.
    """
    if reimport or not fs.is_complete(spark, path):
        source.write.mode("overwrite").parquet(path)
    return spark.read.schema(source.schema).parquet(path)


def import_files(spark: SparkSession, paths: str | list[str], schema: StructType, path: str,
                 reimport: bool = False, sep: str = ",", header: bool = True) -> DataFrame:
    """Make a dataset at ``path`` from CSV files read with a declared schema (see ``import_dataset``)."""
    return import_dataset(spark, read_csv(spark, paths, schema, sep, header), path, reimport)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write with dynamic partition overwrite: only the partitions present in
    ``df`` are replaced, atomically at job commit.  Rows are brought together by partition first, so
    each one has few files; adaptive execution splits large ones."""
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned store with the original column order and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
