"""Photo files in any format that Spark's ``image`` source reads (JPEG, PNG, GIF, BMP), as RGB pixels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrow import map_rows
from tessera.functions.ordering import checkpointed

PARTITIONS_PER_TASK = 16


def read_photos(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(photos, rejected)`` of all files under ``folder``, each decoded once.

    ``photos`` has ``path, height, width, pixels``: 8-bit red, green, blue per pixel, rows top to bottom.
    Grey photos have equal channels, and an alpha channel is dropped.  ``rejected`` lists the ``path`` of
    files that do not decode.
    """
    files = spark.read.format("image").option("recursiveFileLookup", "true").load(folder).select("image.*")
    # Spark puts at most about 32 files into a partition, however small; starting a task for these takes longer than reading them.
    files = files.coalesce(max(2 * spark.sparkContext.defaultParallelism, files.rdd.getNumPartitions() // PARTITIONS_PER_TASK))

    def to_rgb(row):
        out = {"path": row["origin"], "height": None, "width": None, "pixels": None}
        if row["height"] > 0:
            # Spark gives blue first, and one, three or four bytes per pixel.
            stored = np.frombuffer(row["data"], np.uint8).reshape(row["height"], row["width"], row["nChannels"])
            rgb = np.repeat(stored, 3, axis=2) if row["nChannels"] == 1 else stored[:, :, 2::-1]
            out.update(height=row["height"], width=row["width"], pixels=np.ascontiguousarray(rgb).tobytes())
        yield out

    # Written first, so that files are decoded once for both results.
    found = checkpointed(map_rows(files, to_rgb, "path string, height int, width int, pixels binary",
                                  ["origin", "height", "width", "nChannels", "data"]))
    return found.where("pixels is not null"), found.where("pixels is null").select("path")
