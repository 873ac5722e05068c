"""Box matching against brute force, binned areas, models trained again and again, and jobs whose rows no
other test compares."""

import itertools
import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions import png
from tessera.operators import features as feat
from tessera.operators import images as im
from tessera.operators import metrics as M
from tessera.plans import  images, retraining, tabular, training
from tessera.session import store_dir
from tessera.sources.catalog import table
from tessera.sources.photos import read_photos

CORNERS = ["x_min", "y_min", "x_max", "y_max"]


# ---------------------------------------------------------------- boxes

def usable(r):
    box = [r[c] for c in CORNERS]
    return (r["label"] is not None and all(b is not None and 0 <= b <= 1 for b in box) and box[0] <= box[2] and box[1] <= box[3])


def overlap(a, b):
    shared = max(0.0, min(a[2], b[2]) - max(a[0], b[0])) * max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    joint = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - shared
    return shared / joint if joint > 0 else 0.0


def plain_matches(truth, found):
    """(model, photo, label) -> true boxes and (score, overlap or None) of each predicted box, one box at a time."""
    true = {}
    for r in filter(usable, truth):
        true.setdefault((r["uri"], r["label"]), []).append(tuple(r[c] for c in CORNERS))
    photos, models = {uri for uri, _ in true}, {r["model_id"] for r in found}
    good = {(r["model_id"], r["uri"], r["label"], r["score"], *(r[c] for c in CORNERS)) for r in found
            if usable(r) and r["score"] is not None and not math.isnan(r["score"]) and r["uri"] in photos}
    keys = {(m, *k) for m in models for k in true} | {g[:3] for g in good}
    out = {}
    for key in keys:
        free, boxes = sorted(true.get(key[1:], [])), []
        n = len(free)
        for g in sorted((g for g in good if g[:3] == key), key=lambda g: (-g[3], g[4:])):
            best = max(free, key=lambda t: (overlap(g[4:], t), [-x for x in t]), default=None)
            hit = best is not None and overlap(g[4:], best) >= 0.5
            boxes.append((g[3], overlap(g[4:], best) if hit else None))
            if hit:
                free.remove(best)
        out[key] = n, boxes
    return out


def rows_of(df):
    return [r.asDict() for r in df.collect()]


# ---------------------------------------------------------------- areas and cut-offs

@pytest.mark.parametrize("scale", [1.0, 1e-9])
def test_binned_area_follows_packed_scores(spark, scale):
    rng = np.random.default_rng(5)
    label = rng.random(40_000) < 0.01
    p = np.where(label, rng.beta(3, 4, 40_000), rng.beta(2, 6, 40_000)) * scale
    p[(~label) & (rng.random(40_000) < 0.6)] = 0.0  # many rows share one score
    rows = spark.createDataFrame(pd.DataFrame({"model_id": "m", "label": label.astype(int), "p": p}))
    exact, binned = M.area_under_roc(rows).first().au_roc, M.area_under_roc_binned(rows, 1024).first().au_roc
    assert exact < 0.97 and abs(binned / exact - 1) < 0.002


def test_test_rows_never_move_the_cutoff(spark):
    rows = [("m", "validation", l, p) for l, p in ((1, 0.9), (0, 0.8), (1, 0.7), (0, 0.2))]
    other = [("m", "test", 0, 0.95), ("m", "test", 1, 0.7), ("m", "test", 1, float("nan"))]
    schema = "model_id string, split string, label int, p double"
    alone, both = (M.choose_cutoffs(spark.createDataFrame(r, schema)).first() for r in (rows, rows + other))
    assert (alone.threshold, alone.validation_f1, alone.test_f1) == (0.7, 0.8, None)
    assert (both.threshold, both.test_precision, both.test_recall) == (0.7, 0.5, 1.0)


def test_metric_changes_sum_to_last_minus_first(spark, tables_dir):
    rows = M.metric_trends(table(spark, tables_dir, "run_metrics"), table(spark, tables_dir, "models")).toPandas()
    for _, series in rows.sort_values(["recorded_at", "run_id"]).groupby(["family", "metric"]):
        assert math.isclose(series.change.sum(), series.value.iloc[-1] - series.value.iloc[0], abs_tol=1e-9)


def test_evaluation_input_is_a_table_or_a_query(spark, tables_dir):
    model = tabular.FIXED_SESSION_MODEL
    table(spark, tables_dir, "web_sessions").createOrReplaceTempView("some_sessions")
    for call in (tabular.score_relation, tabular.predict_relation):
        with pytest.raises(ValueError):
            call(spark, model, "some_sessions", "SELECT * FROM some_sessions")
        assert call(spark, model, query="SELECT * FROM some_sessions LIMIT 3").count() == 3
    with pytest.raises(ValueError):
        tabular.predict_relation(spark, model)


# ---------------------------------------------------------------- masks

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_class_iou_equals_counting_pixels(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    files = {r.path: r.content for r in table(spark, tables, "image_files").collect()}
    models = {r.model_id: r.class_names for r in table(spark, tables, "models").where("task = 'segmentation'").collect()}
    found = {}
    for line in table(spark, tables, "mask_manifest").where("dataItemResourceLabels['ml_use'] = 'test'").collect():
        ann = line.maskAnnotation or line.segmentationAnnotation
        mask = png.decode_rgb(files.get(ann.categoryMaskGcsUri)) if ann else None
        if mask is None:
            continue
        for p in table(spark, tables, "mask_predictions").where(F.col("item_uri") == line.imageGcsUri).collect():
            names = models.get(p.model_id)
            if names is None or mask.shape[:2] != (p.height, p.width):
                continue
            true = np.zeros(mask.shape[:2], int)
            for e in ann.annotationSpecColors or []:
                rgb = [math.floor(c * 255) for c in (e.color.red, e.color.green, e.color.blue)]
                true[(mask == rgb).all(2)] = names.index(e.displayName) if e.displayName in names else 0
            guess = np.frombuffer(p.classes, np.uint8).reshape(mask.shape[:2])
            for k in range(len(names)):
                a, b = (true == k) & (guess < len(names)), guess == k
                sums = np.array([a.sum(), b.sum(), (a & b).sum(), (a | b).sum(), (a & b).sum() / a.size, (a | b).sum() / a.size])
                found[p.model_id, names[k]] = found.get((p.model_id, names[k]), 0) + sums
    got = {(r.model_id, r.class_name): r for r in images.class_iou(spark, tables).collect()}
    assert found and got.keys() == found.keys()
    for key, (a, b, both, either, w_both, w_either) in found.items():
        r = got[key]
        assert (r.true_pixels, r.predicted_pixels) == (a, b)
        for value, part, whole in ((r.iou, both, either), (r.weighted_iou, w_both, w_either)):
            assert value is None if whole == 0 else math.isclose(value, part / whole, abs_tol=1e-9)


def test_resized_scaled_and_counted_images(spark, tables_dir):
    files = {r.path: png.decode_rgb(r.content) for r in table(spark, tables_dir, "image_files").collect()}
    masks = {p: m for p, m in files.items() if p.startswith(images.MASKS_PREFIX) and m is not None}
    got = {r.path: r.pixels for r in images.resize_masks(spark, tables_dir).collect()}
    assert got.keys() == masks.keys()
    for path, mask in masks.items():
        rows, columns = (np.floor((np.arange(128) + 0.5) * n / 128).astype(int) for n in mask.shape[:2])
        assert bytes(got[path]) == mask[rows][:, columns].tobytes()
    flowers = {p: m for p, m in files.items() if p.startswith(images.FLOWERS_PREFIX) and m is not None}
    scaled = {r.path: r for r in images.scale_pixels(spark, tables_dir).collect()}
    assert scaled.keys() == flowers.keys()
    assert all(np.allclose(scaled[p].pixels, m.reshape(-1) / 255) for p, m in flowers.items())
    counted = {}
    for r in images.distinct_mask_colors(spark, tables_dir).collect():
        counted.setdefault(r.path, {})[r.red, r.green, r.blue] = r.n_pixels
    want = {p: {tuple(c): n for c, n in zip(*(x.tolist() for x in np.unique(m.reshape(-1, 3), axis=0, return_counts=True)))}
            for p, m in masks.items()}
    assert counted == want


def test_photos_of_any_format(spark, tmp_path):
    rng = np.random.default_rng(2)
    photo = rng.integers(0, 256, (5, 7, 3), dtype=np.uint8)
    (tmp_path / "a b.png").write_bytes(png.encode_rgb(photo))
    (tmp_path / "broken.jpg").write_bytes(b"\xff\xd8 cut off")  # made up: no image
    found, rejected = read_photos(spark, str(tmp_path))
    row = found.first()
    assert (row.height, row.width, bytes(row.pixels)) == (5, 7, photo.tobytes()) and found.count() == 1
    assert [r.path.rsplit("/", 1)[1] for r in rejected.collect()] == ["broken.jpg"]


def test_files_without_line_are_those_that_no_line_names(spark):
    manifest = spark.createDataFrame([("m", 1, "p/roses.png", None, [("roses",)], None), ("m", 2, "p/odd.png", None, [("orchids",)], None)],
                                     "manifest_file string, line_no long, imageGcsUri string, textContent string, "
                                     "classificationAnnotations array<struct<displayName: string>>, dataItemResourceLabels map<string,string>")
    files = spark.createDataFrame([(f"p/{n}.png", 1) for n in ("roses", "odd", "new")], "path string, length long")
    examples, orphans, unlisted = feat.assemble_examples(manifest, files, file_prefix="p/")
    assert [r.uri for r in examples.collect()] == ["p/roses.png"] and orphans.count() == 0
    assert [r.path for r in unlisted.collect()] == ["p/new.png"]


# ---------------------------------------------------------------- training

def test_weekly_models_are_promoted_and_found_again(spark, tables_dir):
    weeks = retraining.WEEKS[:3]
    rows = retraining.weekly_retraining(spark, tables_dir, weeks).orderBy("week_start").collect()
    assert [r.week_start for r in rows] == weeks and rows[0].incumbent_metric is None and rows[0].promoted
    for before, row in itertools.pairwise(rows):
        assert row.training_rows == before.training_rows + before.evaluation_rows
        assert row.promoted == (row.incumbent_metric is None or row.metric is not None and row.metric >= row.incumbent_metric)
    sessions = feat.session_features(table(spark, tables_dir, "web_sessions")).limit(5)
    assert retraining.promoted_model(spark, tables_dir).transform(sessions).count() == 5
    assert retraining.promoted_model(spark, "no such tables") is None
    reports = spark.read.parquet(f"{store_dir(spark)}/reports/weekly_retraining/evaluation")
    assert reports.select("run_id").distinct().count() == len(weeks)


def test_new_photos_are_those_no_line_names(spark, tables_dir):
    listed = {r[0] for r in table(spark, tables_dir, "class_manifest").select("imageGcsUri").collect()}
    want = {r.path for r in table(spark, tables_dir, "image_files").collect()
            if "/images/flowers/" in r.path and r.path not in listed and png.decode_rgb(r.content) is not None}
    got = retraining.classify_new_photos(spark, tables_dir).collect()
    assert {r.path for r in got} == want and want
    for r in got:
        assert math.isclose(sum(r.probabilities), 1) and r.predicted == feat.FLOWER_CLASSES[int(np.argmax(r.probabilities))]


def test_trials_of_a_large_budget_differ():
    trials = training.trial_schedule(30)
    assert len(set(trials)) == 30 and trials[:8] == training.TRIAL_SPACE


def test_custom_training_reports_every_split(spark, tables_dir):
    known = training.specimen_rows(table(spark, tables_dir, "specimens")).where("target is not null")
    sizes = {r["split"]: r["count"] for r in known.groupBy("split").count().collect()}
    for job in (training.train_custom, training.query_export_custom_train):
        rows = job(spark, tables_dir).collect()
        assert {r.split: r.n for r in rows} == sizes and all(r.accuracy > 0.7 for r in rows)


def test_every_text_and_test_photo_is_predicted(spark, tables_dir):
    texts = {r.path for r in table(spark, tables_dir, "text_files").select("path").collect()}
    got = training.predict_text(spark, tables_dir).collect()
    assert {r.path for r in got} == texts and {r.predicted for r in got} <= set(feat.SNIPPET_CLASSES)
    photos = training.flower_items(spark, tables_dir).where("split = 'test'")
    predicted = training.flower_classifier_job(spark, tables_dir).collect()
    assert sorted(r.uri for r in predicted) == sorted(r.uri for r in photos.collect())


def test_pixel_classes_have_the_photo_size(spark, tables_dir):
    items, _, _ = training.leaf_items(spark, tables_dir)
    test = {r.image_uri: r for r in items.where("split = 'test'").collect()}
    got = training.train_pixel_classifier(spark, tables_dir).collect()
    assert {r.image_uri for r in got} == test.keys()
    right = total = 0
    for r in got:
        true = np.frombuffer(test[r.image_uri].classes, np.uint8)
        right += (np.frombuffer(r.classes, np.uint8) == true).sum()
        total += r.height * r.width
    assert right / total > 0.8
