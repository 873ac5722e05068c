"""Jobs without a SQL statement, checked against plain-Python versions on the sf0.01 tables
and on the small tables with nulls, repeated rows and repeated keys."""

import hashlib
import math

import numpy as np
import pytest

from support import duck_for
from tessera.functions import png
from tessera.plans import images as img_plans
from tessera.plans import training


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def rows(tables_dir):
    con = duck_for(tables_dir)

    def fetch(sql):
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return [dict(zip(cols, r)) for r in cur.fetchall()]

    return fetch


def _u(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2 ** 32


def _annotation(line):
    return line["maskAnnotation"] or line["segmentationAnnotation"]


def _legend(line):
    ann = _annotation(line)
    if not ann or ann["annotationSpecColors"] is None:
        return []
    return [(e["displayName"], tuple(math.floor(e["color"][c] * 255) for c in ("red", "green", "blue")))
            for e in ann["annotationSpecColors"]]


def _files(rows):
    return {r["path"]: bytes(r["content"]) for r in rows("SELECT path, content FROM image_files")}


def _classes(mask, legend, class_of):
    out = np.zeros(mask.shape[:2], dtype=np.uint8)
    for name, colour in legend:
        hit = np.all(mask == np.array(colour, dtype=np.uint8), axis=2)
        out[hit] = class_of(name)
    return out


def test_colors_to_classes(spark, tables_dir, rows):
    lines = rows("SELECT * FROM mask_manifest")
    files = _files(rows)
    names = sorted({n for line in lines if (line["dataItemResourceLabels"] or {}).get("ml_use") == "training"
                    for n, _ in _legend(line) if n is not None})
    vocab = {n: i + 1 for i, n in enumerate(names)}
    want = {}
    for line in lines:
        legend = _legend(line)
        if any(n not in vocab for n, _ in legend):
            continue
        ann = _annotation(line)
        mask = png.decode_rgb(files.get(ann["categoryMaskGcsUri"])) if ann else None
        if mask is None:
            continue
        want[(line["manifest_file"], line["line_no"])] = _classes(mask, legend, vocab.get).tobytes()
    got = {(r.manifest_file, r.line_no): bytes(r.classes) for r in img_plans.colors_to_classes(spark, tables_dir).collect()}
    assert got == want and len(got) > 0


def _truth_pairs(rows, split=None):
    lines = rows("SELECT * FROM mask_manifest ORDER BY manifest_file, line_no")
    by_item = {}
    for line in lines:
        if split is not None and (line["dataItemResourceLabels"] or {}).get("ml_use") != split:
            continue
        by_item.setdefault(line["imageGcsUri"], line)
    files = _files(rows)
    models = {m["model_id"]: list(m["class_names"]) for m in rows("SELECT * FROM models WHERE task = 'segmentation'")}
    out = []
    for p in rows("SELECT * FROM mask_predictions"):
        line = by_item.get(p["item_uri"])
        if p["model_id"] not in models or line is None or not _annotation(line):
            continue
        mask = png.decode_rgb(files.get(_annotation(line)["categoryMaskGcsUri"]))
        if mask is None or mask.shape[:2] != (p["height"], p["width"]):
            continue
        names = models[p["model_id"]]
        truth = _classes(mask, _legend(line), lambda n: names.index(n) if n in names else 0)
        pred = np.frombuffer(bytes(p["classes"]), dtype=np.uint8).reshape(p["height"], p["width"])
        out.append((p["model_id"], p["item_uri"], truth.reshape(-1), pred.reshape(-1), len(names), names))
    return out


def test_pair_masks(spark, tables_dir, rows):
    want = {(m, i): (t.size, int((t == p).sum())) for m, i, t, p, _, _ in _truth_pairs(rows)}
    got = {(r.model_id, r.item_uri): (r.n_pixels, r.n_agree) for r in img_plans.pair_masks(spark, tables_dir).collect()}
    assert got == want and len(got) > 0


def test_pixel_confusion_and_iou(spark, tables_dir, rows):
    cells = {}
    sizes = {}
    for model, _, truth, pred, k, names in _truth_pairs(rows, "test"):
        sizes[model] = (k, names)
        ok = (truth < k) & (pred < k)
        counts = np.bincount(truth[ok].astype(int) * k + pred[ok], minlength=k * k)
        cells[model] = cells.get(model, np.zeros(k * k, dtype=np.int64)) + counts
    want = {}
    for model, (k, names) in sizes.items():
        for e in range(k):
            for p in range(k):
                want[(model, names[e], names[p])] = int(cells[model][e * k + p])
    got = {(r.model_id, r.expected_label, r.predicted_label): r.n
           for r in img_plans.pixel_confusion(spark, tables_dir).collect()}
    assert {key: v for key, v in got.items() if key[0] in sizes} == want and len(want) > 0
    ious = {r.model_id: r.mean_iou for r in img_plans.mean_iou(spark, tables_dir).collect()}
    for model, (k, _) in sizes.items():
        m = cells[model].reshape(k, k)
        union = m.sum(0) + m.sum(1) - np.diag(m)
        vals = [m[i, i] / union[i] for i in range(k) if union[i] > 0]
        assert ious[model] == pytest.approx(float(np.mean(vals)) if vals else 0.0)


def test_paired_flip(spark, tables_dir, rows):
    out = {r.image_uri: r for r in img_plans.paired_flip(spark, tables_dir).collect()}
    files = _files(rows)
    assert out
    for uri, r in out.items():
        flipped = _u("42:0:" + uri) < 0.5
        assert r.flipped == flipped
        image = png.decode_rgb(files[uri])
        expect = image[:, ::-1] if flipped else image
        assert bytes(r.image) == np.ascontiguousarray(expect).tobytes()


def test_manifest_validation(spark, tables_dir, rows):
    lines = rows("SELECT * FROM class_manifest ORDER BY manifest_file, line_no")
    images = _files(rows)
    texts = {r["path"] for r in rows("SELECT path FROM text_files")}
    flowers = ["daisy", "dandelion", "roses", "sunflowers", "tulips"]
    snippets = ["csharp", "java", "javascript", "python"]
    seen, want = set(), {}
    for line in lines:
        uri = line["imageGcsUri"] or line["textContent"]
        ann = line["classificationAnnotations"]
        classes = flowers if line["imageGcsUri"] is not None else snippets if line["textContent"] is not None else []
        if not ann:
            reason = "no_annotation"
        elif ann[0]["displayName"] not in classes:
            reason = "unknown_label"
        elif uri not in images and uri not in texts:
            reason = "missing_file"
        elif uri in images and png.decode_rgb(images[uri]) is None:
            reason = "undecodable"
        elif uri in seen:
            reason = "duplicate_uri"
        else:
            reason = None
        if uri is not None:
            seen.add(uri)
        want[(line["manifest_file"], line["line_no"])] = reason
    got = {(r.manifest_file, r.line_no): r.reason for r in img_plans.manifest_validation(spark, tables_dir).collect()}
    assert got == want


def test_predict_masks_argmax(spark):
    # Stand-in scores of the same rule as the registered job, on a made-up 2x3 mask.
    import pyspark.sql.functions as F

    from tessera.functions.binary import ints_from_bytes
    from tessera.operators.images import argmax_mask
    stored = np.array([[0, 1, 2], [3, 0, 1]], dtype=np.uint8)
    k = 4
    df = spark.createDataFrame([(2, 3, stored.tobytes())], "height int, width int, classes binary")
    scores = F.transform(ints_from_bytes(F.col("classes")), lambda c, i: F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda j: ((c + j) * 7 + F.floor(i / F.col("width")).cast("int") + 2 * (i % F.col("width"))) % 11))
    got = bytes(df.select(argmax_mask(scores).alias("m")).first().m)
    want = []
    for y in range(2):
        for x in range(3):
            s = [((int(stored[y, x]) + j) * 7 + y + 2 * x) % 11 for j in range(k)]
            want.append(s.index(max(s)))
    assert got == bytes(want)


def test_flower_items_split_by_tag(spark, tables_dir, rows):
    items = training.flower_items(spark, tables_dir).collect()
    tags = {(r["manifest_file"], r["line_no"]): (r["dataItemResourceLabels"] or {}).get("ml_use")
            for r in rows("SELECT * FROM class_manifest")}
    for it in items:
        assert it.split == (tags[(it.manifest_file, it.line_no)] or "training")
        assert len(it.features) == 32 * 32 * 3 and 0.0 <= min(it.features) and max(it.features) <= 1.0


def _palette(k):
    return ((37 * k) % 256, (91 * k) % 256, (53 * k) % 256) if 0 <= k <= 13 else (0, 0, 0)
