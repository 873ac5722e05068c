"""Gzipped record shards of raster patches, read as one row per record.

Spark lists the shards with the ``binaryFile`` source (one row per file, the
file as bytes); an Arrow-batched task gunzips each shard and yields one row
per record.  Spark does not decompress ``binaryFile`` content, so the task
does.
"""

from __future__ import annotations

import gzip
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType)

from tessera.functions.arrow import map_rows
from tessera.functions.records import frames, parse_float_example

PATCH_PLANES = ("R", "G", "B", "label_1", "label_2")


def read_patch_records(spark: SparkSession, pattern: str, planes: Sequence[str] = PATCH_PLANES,
                       height: int = 32, width: int = 32) -> DataFrame:
    """One row per record of every shard matching ``pattern``: shard path,
    0-based record index, height, width and the float planes.

    A plane whose length is not ``height * width`` fails the read.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    schema = StructType([StructField("shard", StringType()), StructField("record_index", LongType()),
                         StructField("height", IntegerType()), StructField("width", IntegerType())]
                        + [StructField(p, ArrayType(FloatType())) for p in planes])
    size = height * width

    def parse(row):
        data = row["content"]
        if data[:2] == b"\x1f\x8b":
            data = gzip.decompress(data)
        for i, payload in enumerate(frames(data)):
            feats = parse_float_example(payload)
            out = {"shard": row["path"], "record_index": i, "height": height, "width": width}
            for p in planes:
                values = feats.get(p)
                if values is None or values.size != size:
                    raise ValueError(f"{row['path']} record {i}: plane {p} is not {height}x{width}")
                out[p] = values.tolist()
            yield out

    return map_rows(files, parse, schema)
