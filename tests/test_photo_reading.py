"""Many small photo files are read by few tasks."""

import os

import numpy as np

from tessera.functions import png
from tessera.sources.photos import read_photos


def test_small_photos_share_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    content = png.encode_rgb(np.full((2, 3, 3), 7, np.uint8))
    for i in range(100 * cores):
        (tmp_path / f"{i}.png").write_bytes(content)
    photos, rejected = read_photos(spark, str(tmp_path))
    assert photos.count() == 100 * cores and rejected.isEmpty()
    written = {os.path.basename(f) for f in photos.inputFiles()}
    assert len(written) <= 2 * cores
