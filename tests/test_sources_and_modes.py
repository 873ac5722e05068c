"""Readers, writers and modes on files and rows the tests build."""

import gzip
import hashlib
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.records import masked_crc
from tessera.operators import images as im
from tessera.operators import scoring
from tessera.sources import files as fio
from tessera.sources.manifests import read_manifest
from tessera.sources.records import read_patch_records


def _examples(spark):
    rows = [("s1", 0, 1, [0, 1, 1, 0]), ("s1", 0, 2, [0, 1, 1, 0]), ("s2", 3, 1, [2, 2, 2, 2])]
    return spark.createDataFrame(rows, "shard string, record_index long, annotator int, mask array<int>")


def test_duplicate_mask_modes(spark):
    report = {(r.shard, r.annotator): r for r in im.duplicate_masks(_examples(spark), "report").collect()}
    assert report[("s1", 1)].n_same == 2 and report[("s1", 1)].is_first and not report[("s1", 2)].is_first
    assert report[("s1", 1)].digest == hashlib.md5(bytes([0, 1, 1, 0])).hexdigest()
    assert im.duplicate_masks(_examples(spark), "drop").count() == 2
    with pytest.raises(ValueError):
        im.duplicate_masks(_examples(spark), "error")


def test_save_model_keeps_existing_version_unless_replaced(spark, tmp_path):
    root = str(tmp_path)
    first = scoring.LinearScorer(intercept=0.0, expressions=["x"], weights=[1.0])
    second = scoring.LinearScorer(intercept=5.0, expressions=["x"], weights=[1.0])
    path = scoring.save_model(spark, first, root, "m", 1)
    scoring.save_model(spark, second, root, "m", 1, replace=False)
    df = spark.createDataFrame([(0.0,)], "x double")
    assert scoring.load_model(path).transform(df).first().probability == pytest.approx(0.5)
    scoring.save_model(spark, second, root, "m", 1, replace=True)
    assert scoring.load_model(path).transform(df).first().probability > 0.99


def test_manifest_lines_keep_positions_and_malformed_lines_fail(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"imageGcsUri": "u1"}\n{"imageGcsUri": "u2", "classificationAnnotations": '
                                      '[{"displayName": "roses"}]}\n')
    (tmp_path / "b.jsonl").write_text('{"textContent": "t1"}\r\n')
    rows = read_manifest(spark, str(tmp_path / "*.jsonl")).collect()
    got = sorted((r.manifest_file.split("/")[-1], r.line_no, r.imageGcsUri or r.textContent) for r in rows)
    assert got == [("a.jsonl", 1, "u1"), ("a.jsonl", 2, "u2"), ("b.jsonl", 1, "t1")]
    (tmp_path / "c.jsonl").write_text('{"imageGcsUri": \n')
    with pytest.raises(Exception):
        read_manifest(spark, str(tmp_path / "*.jsonl")).collect()


def _varint(n):
    out = bytearray()
    while True:
        b, n = n & 0x7F, n >> 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _example(planes):
    body = b""
    for name, values in planes.items():
        packed = np.asarray(values, "<f4").tobytes()
        flist = b"\x0a" + _varint(len(packed)) + packed
        feature = b"\x12" + _varint(len(flist)) + flist
        entry = b"\x0a" + _varint(len(name)) + name.encode() + b"\x12" + _varint(len(feature)) + feature
        body += b"\x0a" + _varint(len(entry)) + entry
    return b"\x0a" + _varint(len(body)) + body


def _frame(payload):
    head = struct.pack("<Q", len(payload))
    return head + struct.pack("<I", masked_crc(head)) + payload + struct.pack("<I", masked_crc(payload))


def test_record_shards_round_trip(spark, tmp_path):
    # Made-up 2x2 planes for the test.
    rng = np.random.default_rng(3)
    records = [{p: rng.random(4).astype(np.float32) for p in ("R", "G", "B", "label_1", "label_2")} for _ in range(3)]
    (tmp_path / "s.tfrecord.gz").write_bytes(gzip.compress(b"".join(_frame(_example(r)) for r in records)))
    rows = sorted(read_patch_records(spark, str(tmp_path / "*.gz"), height=2, width=2).collect(),
                  key=lambda r: r.record_index)
    assert [r.record_index for r in rows] == [0, 1, 2]
    for r, want in zip(rows, records):
        assert np.array_equal(np.array(r.G, np.float32), want["G"])
    (tmp_path / "t.tfrecord.gz").write_bytes(gzip.compress(_frame(_example(records[0]))[:-9]))
    with pytest.raises(Exception):
        read_patch_records(spark, str(tmp_path / "t.tfrecord.gz"), height=2, width=2).collect()


def test_written_files_equal_their_bytes(spark, tmp_path):
    data = [("a/x.bin", bytes([1, 2, 3])), ("y.bin", b"")]
    df = spark.createDataFrame(data, "file_name string, content binary")
    log = {r.file_name: r for r in fio.write_files(df, str(tmp_path), "file_name", "content").collect()}
    assert log["a/x.bin"].md5 == hashlib.md5(bytes([1, 2, 3])).hexdigest()
    assert (tmp_path / "a" / "x.bin").read_bytes() == bytes([1, 2, 3])
    back = {r.file_name: r for r in fio.read_back(spark, str(tmp_path), "*.bin").collect()}
    assert back["x.bin"].length == 3 and back["x.bin"].md5 == log["a/x.bin"].md5
    # Spark lists no rows for zero-length files, so the empty one is checked on disk.
    assert (tmp_path / "y.bin").read_bytes() == b""
    assert not list(tmp_path.rglob("*.tmp"))


def test_png_files_round_trip_through_spark(spark):
    rng = np.random.default_rng(5)
    img = rng.integers(0, 256, (3, 4, 3), dtype=np.uint8)
    df = spark.createDataFrame([("p", 3, 4, img.tobytes())], "name string, height int, width int, pixels binary")
    encoded = im.encode_png(df, ["name"]).select(F.col("name").alias("path"), "content")
    decoded = im.decode_images(encoded).first()
    assert decoded.decoded and decoded.pixels == img.tobytes()


def test_fused_decoding_equals_two_steps(spark, tables_dir):
    from tessera.sources.catalog import table
    files = table(spark, tables_dir, "image_files").where(F.col("path").startswith("file:/lake/images/flowers/"))
    images, _ = im.split_decoded(im.decode_images(files))
    two = {r.path: r.pixels for r in im.resize_images(images, 8, 8).collect()}
    one = {r.path: r.pixels for r in im.resize_images(files, 8, 8, encoded=True).collect()}
    assert one == two and len(one) > 0


def test_line_numbers_across_many_splits(spark, tmp_path):
    from tessera.sources.manifests import numbered_lines
    want = {}
    for f in range(3):
        lines = [f"file{f}-line{i}-" + "x" * (i * 7 % 50) for i in range(1, 300)]
        lines[10] = ""
        (tmp_path / f"m{f}.txt").write_text("\n".join(lines) + "\n")
        want.update({(f"m{f}.txt", i + 1): line for i, line in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = numbered_lines(spark, str(tmp_path / "*.txt")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert {(r.manifest_file.split("/")[-1], r.line_no): r.line for r in rows} == want


def test_query_to_table_names_and_views(spark, tmp_path):
    from tessera.sources.tables import query_to_table
    view = query_to_table(spark, "SELECT 1 AS x")
    assert spark.table(view).first().x == 1 and spark.catalog.tableExists(view)
    name = query_to_table(spark, "SELECT 2 AS x", "stored_result", str(tmp_path / "stored"))
    query_to_table(spark, "SELECT 3 AS x", "stored_result", str(tmp_path / "stored"))
    assert [r.x for r in spark.table(name).collect()] == [3]


def test_predict_table_destination(spark, tmp_path):
    from tessera.operators.scoring import LinearScorer, predict_table
    model = LinearScorer(intercept=0.0, expressions=["x"], weights=[1.0])
    df = spark.createDataFrame([(1, 0.0), (2, 2.0)], "id int, x double")
    none = predict_table(model, df, ["id"], 0.5, destination="")
    assert {r.id: r.predicted_label for r in none.collect()} == {1: 1, 2: 1}
    assert {r.id: r.predicted_label for r in predict_table(model, df, ["id"], 0.8).collect()} == {1: 0, 2: 1}
    stored = predict_table(model, df, ["id"], 0.0, "scored_rows", str(tmp_path / "scored"))
    assert stored.count() == 2 and spark.catalog.tableExists("scored_rows")


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from tessera.sources.tables import export_csv, read_csv
    # Made-up rows with delimiters, quotes, line breaks, spaces, empty text and nulls.
    rows = [(1, 'a,b', ' lead', 'say "hi"'), (2, "line\nbreak", "", None), (3, None, "trail ", "x")]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string")
    back = read_csv(spark, export_csv(df, str(tmp_path / "out")), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_import_files_keeps_empty_text(spark, tmp_path):
    from tessera.sources.tables import import_files
    (tmp_path / "in.csv").write_text('id,name\n1,""\n2,\n')
    schema = spark.createDataFrame([], "id long, name string").schema
    rows = import_files(spark, str(tmp_path / "in.csv"), schema, str(tmp_path / "ds")).collect()
    assert sorted((r.id, r.name) for r in rows) == [(1, ""), (2, None)]


def test_strict_modes_fail(spark, tables_dir):
    from tessera.operators.features import index_labels
    from tessera.operators.images import mask_vocabulary
    from tessera.operators.metrics import metric_lookup
    from tessera.plans.images import colors_to_classes
    from tessera.sources.catalog import table
    manifest = table(spark, tables_dir, "class_manifest")
    indexed, rejected = index_labels(manifest)
    assert rejected.count() > 0 and indexed.count() + rejected.count() == manifest.count()
    with pytest.raises(Exception):
        index_labels(manifest, strict=True)[0].collect()
    with pytest.raises(Exception):
        metric_lookup(table(spark, tables_dir, "run_metrics"), table(spark, tables_dir, "models"),
                      "noSuchMetric", strict=True).collect()
    lenient = colors_to_classes(spark, tables_dir)
    assert lenient.count() > 0
    names = {r.class_name for r in table(spark, tables_dir, "mask_manifest").select(
        F.explode(F.transform(F.coalesce("maskAnnotation", "segmentationAnnotation")["annotationSpecColors"],
                              lambda e: e["displayName"])).alias("class_name")).collect()}
    training = {r.class_name for r in mask_vocabulary(table(spark, tables_dir, "mask_manifest")).collect()}
    if names - training:
        with pytest.raises(ValueError):
            colors_to_classes(spark, tables_dir, strict=True)
