"""Invariants of the training jobs on the sf0.01 tables: models beat their baselines,
reloads score identically, searches choose their best candidate."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import metrics as M
from tessera.operators import splits
from tessera.plans import tabular
from tessera.plans import training as T
from tessera.sources.catalog import table


def _purchase_rate(spark, tables_dir):
    train = feat.session_features(table(spark, tables_dir, "web_sessions").where(
        splits.range_filter("table_suffix", *tabular.TRAINING)))
    return train.agg(F.avg("label")).first()[0]


def test_session_model_beats_constant_rate(spark, tables_dir):
    scored = T.train_logistic(spark, tables_dir)
    rows = scored.select(F.lit("m").alias("model_id"), "label", F.col("probability").alias("p"))
    metrics = M.evaluate_binary(rows).first()
    rate = _purchase_rate(spark, tables_dir)
    baseline = rows.agg(F.avg(F.when(F.col("label") == 1, -math.log(rate)).otherwise(-math.log(1 - rate)))).first()[0]
    assert metrics.roc_auc > 0.5
    assert metrics.log_loss < baseline


def test_scoring_output_uses_closed_threshold(spark, tables_dir):
    out = T.session_purchase_model(spark, tables_dir)
    bad = out.where((F.col("probability") >= 0.5) != (F.col("predicted_label") == 1)).count()
    assert bad == 0


def test_reloaded_model_scores_identically(spark, tables_dir):
    out = T.train_export_reload(spark, tables_dir)
    worst = out.agg(F.max(F.abs(F.col("probability_before") - F.col("probability_after"))
                          / F.greatest(F.abs("probability_before"), F.lit(1e-300)))).first()[0]
    assert worst <= 1e-12


def test_history_is_gapless_and_falls(spark, tables_dir):
    rows = T.training_history(spark, tables_dir).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == list(range(len(rows)))
    assert rows[-1].value <= rows[0].value


def test_report_rows(spark, tables_dir):
    out = {(r.report, r.name): r.value for r in T.train_and_report(spark, tables_dir).collect()}
    n_eval = feat.session_features(table(spark, tables_dir, "web_sessions").where(
        splits.range_filter("table_suffix", *tabular.EVALUATION))).count()
    assert sum(out[("confusion", f"{e}_{p}")] for e in (0, 1) for p in (0, 1)) == n_eval
    assert 0 <= out[("metrics", "roc_auc")] <= 1


def test_specimen_search_accuracy(spark, tables_dir):
    out = T.specimen_auto_model(spark, tables_dir)
    rows = T.specimen_rows(table(spark, tables_dir, "specimens")).select("specimen_id", "target")
    acc = out.join(rows, "specimen_id").agg(F.avg((F.col("predicted_species") == F.col("target")).cast("double"))).first()[0]
    assert acc >= 0.85


def test_auto_tabular_chooses_best(spark, tables_dir):
    rows = T.auto_tabular(spark, tables_dir).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and len(rows) >= 3
    assert chosen[0].validation_score == max(r.validation_score for r in rows)


def test_text_model_accuracy_and_reload(spark, tables_dir):
    items = T.snippet_items(spark, tables_dir).select("path", "label")
    out = T.train_text_classifier(spark, tables_dir).join(items, "path")
    assert out.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0] >= 0.8
    reloaded = T.snippet_classifier_job(spark, tables_dir).join(items, "path")
    assert reloaded.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0] >= 0.8


def _majority_share(df, col):
    counts = [r["count"] for r in df.groupBy(col).count().collect()]
    return max(counts) / sum(counts)


def test_flower_classifier_beats_majority(spark, tables_dir):
    items = T.flower_items(spark, tables_dir)
    test = items.where(F.col("split") == "test").select("uri", "label")
    out = T.train_image_classifier(spark, tables_dir).join(test.dropDuplicates(["uri"]), "uri")
    acc = out.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc > _majority_share(test, "label")
    sums = out.select(F.aggregate("probabilities", F.lit(0.0), lambda a, b: a + b).alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_image_search_laws(spark, tables_dir):
    rows = T.auto_image_classifier(spark, tables_dir, budget=3).collect()
    assert len(rows) == 3
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    assert chosen[0].validation_au_prc == max(r.validation_au_prc for r in rows)


def test_pixel_classifier_beats_majority(spark, tables_dir):
    report = T.leaf_segmentation_job(spark, tables_dir).collect()
    support = sum(r.support for r in report)
    correct = sum(r.recall * r.support for r in report)
    assert correct / support > max(r.support for r in report) / support


@pytest.mark.parametrize("job", [T.threshold_promote, T.image_train_gate_export])
def test_gated_jobs_return_one_decision(spark, tables_dir, job):
    rows = job(spark, tables_dir).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r.get("promoted", r.get("exported")) == r["passed"]


def test_in_task_segmentation_matches_model_transform(spark, tables_dir):
    import numpy as np
    from pyspark.ml.functions import array_to_vector

    items, vocab, _ = T.leaf_items(spark, tables_dir)
    n_classes = vocab.agg(F.max("class_id")).first()[0] + 1
    model = T.fit_pixel_model(T.pixel_feature_counts(items.where(F.col("split") == "training")), n_classes)
    one = items.where(F.col("split") == "test").orderBy("image_uri").limit(1)
    masks = T.segment_images(one, model, ["image_uri", "height", "width"]).first()
    row = one.first()
    img = np.frombuffer(row.pixels, np.uint8).reshape(row.height, row.width, 3)
    feats = spark.createDataFrame([(i, f) for i, f in enumerate(T.pixel_features(img).tolist())],
                                  "pixel int, features array<double>")
    pred = model.transform(feats.withColumn("features", array_to_vector("features"))).orderBy("pixel")
    want = bytes(int(r.prediction) for r in pred.select("prediction").collect())
    assert bytes(masks.classes) == want
