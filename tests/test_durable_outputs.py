"""What later sessions and readers rely on: exact positions, stored outputs, weighted fits, fast decoding."""

import os
import subprocess
import sys
import time

import numpy as np
from pyspark.sql import functions as F

from tessera.functions import png
from tessera.operators.splits import repeat_epochs, seeded_shuffle
from tessera.plans import images, manifests
from tessera.plans.training import fit_pixel_model
from tessera.session import store_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_positions_are_complete_with_extra_columns(spark):
    rows = spark.range(0, 400_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    got = seeded_shuffle(rows, "id").agg(F.count("extra"), F.countDistinct("position"), F.max("position")).first()
    assert tuple(got) == (400_000, 400_000, 399_999)
    epochs = repeat_epochs(rows.limit(100_000), "id", 3).groupBy("epoch").agg(
        F.count("extra"), F.countDistinct("position"), F.max("position")).collect()
    assert sorted(map(tuple, epochs)) == [(e, 100_000, 100_000, 99_999) for e in range(3)]


def test_pixel_model_follows_the_counts(spark):
    rows = [([0.0] * 12, 0, 1000), ([0.0] * 12, 1, 1), ([1.0] * 12, 1, 1000), ([1.0] * 12, 0, 1)]
    for first, second in ((0, 1), (1, 0)):
        data = spark.createDataFrame([(f, label if first == 0 else 1 - label, n) for f, label, n in rows],
                                     "features array<double>, label int, weight long")
        model = fit_pixel_model(data, 2)
        lr = model.stages[-1]
        bias = lr.interceptVector.toArray()
        assert int(np.argmax(bias)) == first


def test_rejected_rows_are_stored(spark, tables_dir):
    for job, run in (("index_labels", manifests.index_labels), ("import_box_manifest", manifests.import_box_manifest),
                     ("assemble_examples/files_without_line", manifests.assemble_examples)):
        run(spark, tables_dir)
        assert spark.read.parquet(f"{store_dir(spark)}/rejected/{job}").count() > 0, job
    decoded = images.decode_images(spark, tables_dir).count()
    undecoded = spark.read.parquet(f"{store_dir(spark)}/rejected/decode_images").count()
    lines = spark.read.parquet(f"{store_dir(spark)}/rejected/assemble_examples/lines_without_file")
    files = spark.read.parquet(f"{tables_dir}/image_files.parquet")
    assert decoded + undecoded == files.count()
    assert {"uri", "label"} <= set(lines.columns) and lines.join(files, lines.uri == files.path).isEmpty()


def test_two_sessions_share_the_store(tmp_path):
    code = ("import sys; from tessera.session import build_session, store_dir, work_dir\n"
            "s = build_session('x', 'local[1]', {'spark.sql.warehouse.dir': sys.argv[1] + '/w', 'spark.checkpoint.dir': sys.argv[1] + '/c'})\n"
            "print(store_dir(s), work_dir(s))")
    env = os.environ | {"PYTHONPATH": ROOT}
    first, second = (subprocess.run([sys.executable, "-c", code, str(tmp_path)], env=env, capture_output=True, text=True,
                                    check=True).stdout.splitlines()[-1].split() for _ in range(2))
    assert first[0] == second[0] and first[1] != second[1]


def test_paeth_and_average_rows_decode_fast():
    rng = np.random.default_rng(5)
    pixels = rng.integers(0, 256, (512, 512, 3)).astype(np.int32)
    padded = np.zeros((513, 513, 3), np.int32)
    padded[1:, 1:] = pixels
    left, up, corner = padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]
    p = left + up - corner
    pa, pb, pc = abs(p - left), abs(p - up), abs(p - corner)
    paeth = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, up, corner))
    kinds = np.arange(512) % 2 + 3
    guess = np.where((kinds == 4)[:, None, None], paeth, (left + up) >> 1)
    rows = np.concatenate([kinds[:, None], ((pixels - guess) & 255).reshape(512, -1)], axis=1).astype(np.uint8)
    start = time.perf_counter()
    assert np.array_equal(png._unfilter(rows, 3).reshape(512, 512, 3), pixels)
    assert time.perf_counter() - start < 1
