"""Writing one file per row from executors, under stable names.

Each task writes its rows' bytes to ``<folder>/<name>`` through Arrow's
file-system layer (local, HDFS or object stores), first under a temporary
name and then renamed, so a retried or lost task never leaves a partial file
under a final name.  Rerunning writes the same names with the same bytes.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrow import map_rows


def _filesystem(folder: str):
    import pyarrow.fs as pafs
    uri = folder
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        uri = "file://" + uri
    return pafs.FileSystem.from_uri(uri)


def write_file(folder: str, name: str, data: bytes) -> dict:
    """Write one file from inside a task; returns ``file_name``, ``length`` and ``md5``."""
    fs, base = _filesystem(folder)
    final = f"{base}/{name}"
    parent, leaf = final.rsplit("/", 1)
    fs.create_dir(parent, recursive=True)
    temp = f"{parent}/.{leaf}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(temp) as f:
        f.write(data)
    fs.move(temp, final)
    return {"file_name": name, "length": len(data), "md5": hashlib.md5(data).hexdigest()}


def write_files(df: DataFrame, folder: str, name_col: str = "file_name", content_col: str = "content",
                keep=()) -> DataFrame:
    """Write every row's bytes as ``folder/<name>``; return ``keep`` columns,
    ``file_name``, ``length`` and ``md5`` of what was written (lazily: the
    files are written when the result is computed)."""
    keep = list(keep)
    out_schema = ", ".join([f"{k} {df.schema[k].dataType.simpleString()}" for k in keep]
                           + ["file_name string", "length bigint", "md5 string"])

    def write(row):
        written = write_file(folder, row[name_col], bytes(row[content_col]))
        yield {**{k: row[k] for k in keep}, **written}

    return map_rows(df, write, out_schema, [*keep, name_col, content_col])


def read_back(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """The files under ``folder`` as ``file_name, length, md5`` computed by Spark from their bytes."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        F.col("length"), F.md5("content").alias("md5"))
