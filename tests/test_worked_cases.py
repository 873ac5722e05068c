"""Small hand-computed cases for the operators, on rows the tests build."""

import math
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.functions import png
from tessera.operators import features as feat
from tessera.operators import gates as G
from tessera.operators import images as im
from tessera.operators import metrics as M
from tessera.operators import splits
from tessera.operators import text as tx
from tessera.plans.images import mean_iou_from_cells


def test_session_label_counts_zero_transactions_as_purchase(spark):
    rows = spark.createDataFrame(
        [(1, (None, 3), ("Windows", True), ("US",)), (2, (0, None), None, (None,)), (3, (2, 1), ("", None), None)],
        "session_id long, totals struct<transactions:long,pageviews:long>, "
        "device struct<operatingSystem:string,isMobile:boolean>, geo_network struct<country:string>")
    out = {r.session_id: r for r in feat.session_features(rows).collect()}
    assert [out[i].label for i in (1, 2, 3)] == [0, 1, 1]
    assert out[2].os == "" and out[2].is_mobile is None and out[2].pageviews == 0
    assert out[3].country == "" and out[1].pageviews == 3


def test_best_class_first_wins_ties(spark):
    df = spark.createDataFrame([([0.1, 0.45, 0.45], ["a", "b", "c"])], "scores array<double>, class_names array<string>")
    assert feat.decode_labels(df).first().predicted == "b"


def test_file_split_seven_files(spark):
    df = spark.createDataFrame([(f"f{i}", j) for i in range(7) for j in range(3)], "file string, rec int")
    out = splits.file_split(df, "file").groupBy("file").agg(F.countDistinct("split").alias("k"), F.first("split").alias("s"))
    rows = out.collect()
    assert all(r.k == 1 for r in rows)
    assert sorted(r.s for r in rows).count("training") == 5


def test_batches_of_sixteen(spark):
    df = spark.range(35).withColumnRenamed("id", "key")
    ordered = splits.seeded_shuffle(df, "key")
    summary = splits.batch_summary(splits.assign_batches(ordered, 16), 16).orderBy("batch_id").collect()
    assert [r.size for r in summary] == [16, 16, 3]
    assert [r.full for r in summary] == [True, True, False]
    assert {r.steps for r in summary} == {2}


def test_shuffle_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "key")
    a = {r.key: r.position for r in splits.seeded_shuffle(df.repartition(1), "key").collect()}
    b = {r.key: r.position for r in splits.seeded_shuffle(df.repartition(13), "key").collect()}
    assert a == b and sorted(a.values()) == list(range(500))


def test_fraction_split_is_a_function_of_the_key(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = {r.k: r.split for r in splits.fraction_split(df.repartition(7), "k").collect()}
    b = {r.k: r.split for r in splits.fraction_split(df.coalesce(1), "k").collect()}
    assert a == b
    share = sum(v == "training" for v in a.values()) / 1000
    assert 0.75 < share < 0.85


def test_bilinear_and_nearest_rows():
    row = np.array([[0, 100]], dtype=np.float64).reshape(1, 2, 1).repeat(3, axis=2)
    out = im.bilinear(row, 1, 4)[0, :, 0]
    assert out.tolist() == [0, 25, 75, 100]
    assert np.array([0, 2])[im.nearest_index(2, 4)].tolist() == [0, 0, 2, 2]


def test_legend_colours_truncate():
    mask = np.array([[[127, 0, 255], [128, 0, 255]]], dtype=np.uint8)
    colour = math.floor(0.5 * 255) * 65536 + 0 * 256 + math.floor(1.0 * 255)
    assert im.legend_index(mask, [colour]).tolist() == [[1, 0]]


def test_later_legend_entry_wins():
    mask = np.array([[[1, 2, 3]]], dtype=np.uint8)
    c = 1 * 65536 + 2 * 256 + 3
    assert im.legend_index(mask, [c, c]).tolist() == [[2]]


def test_vocabulary_and_sequences(spark):
    corpus = spark.createDataFrame([("t", "A b, a!")], "path string, text string")
    vocab = tx.build_vocabulary(corpus)
    ids = {r.token: r.token_id for r in vocab.collect()}
    assert ids == {"a": 2, "b": 3}
    texts = spark.createDataFrame([("x", "b z a"), ("empty", "!!!")], "path string, text string")
    out = {r.path: r.ids for r in tx.encode_sequences(texts, vocab, length=5).collect()}
    assert out["x"] == [3, 1, 2, 0, 0]
    assert out["empty"] == [0, 0, 0, 0, 0]


def test_tokens_keep_non_ascii_case_and_drop_punctuation(spark):
    df = spark.createDataFrame([("ÀB-c\td\u000be",)], "t string")
    assert df.select(tx.tokens(F.col("t")).alias("k")).first().k == ["Àbc", "d", "e"]


def _binary(spark, labels, scores):
    return spark.createDataFrame([("m", lab, s) for lab, s in zip(labels, scores)], "model_id string, label int, p double")


def test_roc_area_and_average_precision(spark):
    rows = _binary(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert M.area_under_roc(rows).first().au_roc == pytest.approx(0.75)
    assert M.average_precision(rows).first().au_pr == pytest.approx(0.833333, abs=1e-6)


def test_roc_area_counts_ties_half_and_one_class_is_null(spark):
    tied = _binary(spark, [0, 1], [0.5, 0.5])
    assert M.area_under_roc(tied).first().au_roc == pytest.approx(0.5)
    one = _binary(spark, [1, 1], [0.2, 0.9])
    assert M.area_under_roc(one).first().au_roc is None


def test_binned_area_is_close(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2000)
    scores = np.clip(labels * 0.3 + rng.random(2000) * 0.7, 0, 1)
    rows = _binary(spark, labels.tolist(), scores.tolist())
    exact = M.area_under_roc(rows).first().au_roc
    approx = M.area_under_roc_binned(rows).first().au_roc
    assert abs(approx - exact) / exact < 0.02


def test_sweep_law(spark):
    rows = _binary(spark, [0, 0, 1, 1, 1], [0.0, 0.4, 0.35, 0.8, 1.0])
    for r in M.threshold_sweep(rows).collect():
        assert r.tp + r.fp + r.tn + r.fn == 5
    first = M.threshold_sweep(rows).where(F.col("threshold") == 0.35).first()
    assert (first.tp, first.fp) == (3, 1)


def _cells(spark):
    models = spark.createDataFrame([("m", "multiclass", ["0", "1", "2"])],
                                   "model_id string, task string, class_names array<string>")
    truth, pred = [0, 0, 1, 1], [0, 1, 1, 1]
    counts = spark.createDataFrame([("m", t, p, 1) for t, p in zip(truth, pred)],
                                   "model_id string, expected_index int, predicted_index int, n long")
    counts = counts.groupBy("model_id", "expected_index", "predicted_index").agg(F.sum("n").alias("n"))
    return M.confusion_cells(counts, models)


def test_confusion_iou_and_report(spark):
    cells = _cells(spark)
    matrix = {(r.expected_index, r.predicted_index): r.n for r in cells.collect()}
    assert [[matrix[(i, j)] for j in range(3)] for i in range(3)] == [[1, 1, 0], [0, 2, 0], [0, 0, 0]]
    iou = mean_iou_from_cells(cells).first()
    assert iou.mean_iou == pytest.approx(0.583333, abs=1e-6) and iou.n_classes == 2
    report = {r.class_name: r for r in M.classification_report(cells).collect()}
    assert [round(report[c].f1_score, 6) for c in ("0", "1", "2")] == [0.666667, 0.8, 0.0]
    assert report["macro avg"].f1_score == pytest.approx(0.488889, abs=1e-6)
    assert report["weighted avg"].f1_score == pytest.approx(0.733333, abs=1e-6)
    assert report["weighted avg"].support == 4


def test_challenger_rule(spark):
    df = spark.createDataFrame([(None, None), (None, 0.5), (0.5, 0.5), (float("nan"), 0.5)], "m double, i double")
    out = df.select(G.compare_to_incumbent(F.col("m"), F.col("i"), F.lit(True)).alias("p")).collect()
    assert [r.p for r in out] == [True, False, True, False]


def test_minimums_ignore_other_keys(spark):
    df = spark.createDataFrame([(0.95, None)], "auPrc double, auRoc double")
    ok = df.select(G.meets_minimums({"auPrc": F.col("auPrc"), "auRoc": F.col("auRoc")},
                                    {"auPrc": 0.95, "logLoss": 9}).alias("p")).first().p
    assert ok
    none = df.select(G.meets_minimums({"auPrc": F.col("auPrc")}, {}).alias("p")).first().p
    assert none


def test_flip_twice_is_identity():
    px = bytes(range(2 * 3 * 3))
    assert im.flip_left_right(im.flip_left_right(px, 2, 3), 2, 3) == px
    assert im.flip_left_right(px, 2, 3)[:3] == px[6:9]


def test_palette_round_trip(spark):
    df = spark.createDataFrame([([0, 1, 13, 14, 5],)], "mask array<int>")
    rgb = im.classes_to_colors(df).first().pixels
    colours = [tuple(rgb[i:i + 3]) for i in range(0, len(rgb), 3)]
    palette = {((37 * k) % 256, (91 * k) % 256, (53 * k) % 256): k for k in range(14)}
    assert len(palette) == 14
    assert [palette[c] for c in colours] == [0, 1, 13, 0, 5]


# Made-up PNGs built here, one per filter type, to check the decoder.
def _png(rows: np.ndarray, ctype: int, filters) -> bytes:
    h = rows.shape[0]
    bpp = {0: 1, 2: 3, 4: 2, 6: 4}[ctype]
    raw = rows.reshape(h, -1).astype(np.int32)
    out = bytearray()
    prev = np.zeros(raw.shape[1], np.int32)
    for y in range(h):
        f = filters[y % len(filters)]
        line = raw[y]
        left = np.concatenate([np.zeros(bpp, np.int32), line[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, np.int32), prev[:-bpp]])
        if f == 0:
            enc = line
        elif f == 1:
            enc = line - left
        elif f == 2:
            enc = line - prev
        elif f == 3:
            enc = line - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            enc = line - np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
        out.append(f)
        out += bytes((enc & 255).astype(np.uint8))
        prev = line

    def chunk(k, b):
        return struct.pack(">I", len(b)) + k + b + struct.pack(">I", zlib.crc32(k + b) & 0xFFFFFFFF)

    hdr = struct.pack(">IIBBBBB", rows.shape[1], h, 8, ctype, 0, 0, 0)
    return png.SIGNATURE + chunk(b"IHDR", hdr) + chunk(b"IDAT", zlib.compress(bytes(out))) + chunk(b"IEND", b"")


def test_png_filters_and_colour_types():
    rng = np.random.default_rng(1)
    rgb = rng.integers(0, 256, (5, 7, 3), dtype=np.uint8)
    data = _png(rgb, 2, [0, 1, 2, 3, 4])
    assert np.array_equal(png.decode_rgb(data), rgb)
    rgba = rng.integers(0, 256, (4, 3, 4), dtype=np.uint8)
    assert np.array_equal(png.decode_rgb(_png(rgba, 6, [4, 3])), rgba[:, :, :3])
    grey = rng.integers(0, 256, (3, 5, 1), dtype=np.uint8)
    assert np.array_equal(png.decode_rgb(_png(grey, 0, [1])), np.repeat(grey, 3, axis=2))
    assert png.decode_rgb(data[:-20]) is None
    assert png.decode_rgb(b"not an image") is None
    assert np.array_equal(png.decode_rgb(png.encode_rgb(rgb)), rgb)


def test_box_lines(spark):
    from tessera.sources.manifests import import_box_manifest
    lines = spark.createDataFrame([
        Row(manifest_file="a", line_no=2, split=" train", uri="u", label="b", x_min=0.1, y_min=0.1, x_max=0.5, y_max=0.5),
        Row(manifest_file="a", line_no=1, split="", uri="u", label="a", x_min=0.1, y_min=0.1, x_max=0.5, y_max=0.5),
        Row(manifest_file="a", line_no=3, split="x", uri="u", label="c", x_min=0.6, y_min=0.1, x_max=0.5, y_max=0.5),
        Row(manifest_file="a", line_no=4, split="x", uri="u", label=None, x_min=0.1, y_min=0.1, x_max=0.5, y_max=0.5),
    ])
    items, quarantine = import_box_manifest(lines)
    item = items.first()
    assert item.split is None and item.n_rejected == 2
    assert [b.label for b in item.boxes] == ["a", "b"]
    assert quarantine.count() == 2


def test_relation_takes_one_input(spark):
    from tessera.sources.catalog import relation
    spark.range(3).createOrReplaceTempView("three")
    assert relation(spark, "three").count() == 3
    assert relation(spark, query="SELECT 1 AS x").count() == 1
    with pytest.raises(ValueError):
        relation(spark, "three", "SELECT 1")
    with pytest.raises(ValueError):
        relation(spark, "", "")
    assert relation(spark, default=spark.range(2)).count() == 2


def test_class_csv_lines(spark, tmp_path):
    from tessera.sources.manifests import read_class_csv
    (tmp_path / "a.csv").write_text("TRAIN,file:/x/1.png,daisy\n,file:/x/2.png,roses\r\ntest,file:/x/3.png,\n")
    rows = {r.line_no: r for r in read_class_csv(spark, str(tmp_path / "*.csv")).collect()}
    assert rows[1].dataItemResourceLabels == {"ml_use": "train"}
    assert rows[2].dataItemResourceLabels is None and rows[2].classificationAnnotations[0].displayName == "roses"
    assert rows[3].classificationAnnotations is None and rows[3].imageGcsUri == "file:/x/3.png"


def test_import_files_once(spark, tmp_path):
    from tessera.sources.tables import import_files
    (tmp_path / "in.csv").write_text("id,name\n1,a\n2,b\n")
    schema = spark.createDataFrame([], "id long, name string").schema
    target = str(tmp_path / "dataset")
    import_files(spark, str(tmp_path / "in.csv"), schema, target)
    again = import_files(spark, str(tmp_path / "in.csv"), schema, target)
    assert sorted((r.id, r.name) for r in again.collect()) == [(1, "a"), (2, "b")]


def test_binned_area_on_clustered_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 3000)
    scores = 0.5 + (labels * 0.3 + rng.random(3000)) * 1e-4
    rows = _binary(spark, labels.tolist(), scores.tolist())
    exact = M.area_under_roc(rows).first().au_roc
    approx = M.area_under_roc_binned(rows).first().au_roc
    assert abs(approx - exact) / exact < 0.02


# Made-up interlaced PNGs, built pass by pass, to check Adam7 decoding.
def _interlaced_png(img: np.ndarray) -> bytes:
    passes = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
    out = bytearray()
    for x0, y0, dx, dy in passes:
        sub = img[y0::dy, x0::dx]
        if sub.size == 0:
            continue
        for row in sub:
            out.append(0)
            out += row.tobytes()

    def chunk(k, b):
        return struct.pack(">I", len(b)) + k + b + struct.pack(">I", zlib.crc32(k + b) & 0xFFFFFFFF)

    hdr = struct.pack(">IIBBBBB", img.shape[1], img.shape[0], 8, 2, 0, 0, 1)
    return png.SIGNATURE + chunk(b"IHDR", hdr) + chunk(b"IDAT", zlib.compress(bytes(out))) + chunk(b"IEND", b"")


@pytest.mark.parametrize("shape", [(9, 11), (5, 7), (1, 1), (2, 3)])
def test_interlaced_png(shape):
    rng = np.random.default_rng(7)
    img = rng.integers(0, 256, (*shape, 3), dtype=np.uint8)
    assert np.array_equal(png.decode_rgb(_interlaced_png(img)), img)
