"""Models that are trained again as data arrives: the weekly session model, the classifier of new photos and the
review of photo labels."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.operators import features as feat
from tessera.operators import images as im
from tessera.operators import metrics as M
from tessera.operators import scoring
from tessera.operators import training as tr
from tessera.operators.softmax import fit_softmax
from tessera.plans import training
from tessera.plans.images import FLOWERS_PREFIX
from tessera.session import store_dir, write_rejected
from tessera.sources import fs
from tessera.sources.catalog import table

FIRST_SHARD = "20160801"
WEEKS = [dt.date(2017, 7, 3) + dt.timedelta(weeks=i) for i in range(9)]


def _promoted_root(spark: SparkSession, tables_dir: str) -> str:
    return f"{store_dir(spark)}/promoted/sessions-{hashlib.md5(tables_dir.encode()).hexdigest()[:12]}"


def promoted_model(spark: SparkSession, tables_dir: str) -> PipelineModel | None:
    """The session model promoted last for these tables, in this or an earlier session."""
    root = _promoted_root(spark, tables_dir)
    weeks = fs.list_names(spark, root)
    return scoring.load_model(f"{root}/{max(weeks)}") if weeks else None


def weekly_retraining(spark: SparkSession, tables_dir: str, weeks: list[dt.date] | None = None) -> DataFrame:
    """Train the session model anew every Monday on all earlier shards, and promote it if it does at least as
    well on the new week as the model promoted last.

    Both models score the week in one pass.  The metric is the area under the ROC curve, null in a
    week without purchases or without other sessions.  A week without a metric of the promoted model passes.
    Promoted models are kept by week in the store, and every week's evaluation is a run of its own.
    """
    sessions = table(spark, tables_dir, "web_sessions").where(F.col("table_suffix") >= FIRST_SHARD)
    # Five small columns are written once; nine training runs then read them instead of the nested rows.
    rows = checkpointed(feat.session_features(sessions, keep=("table_suffix",)))
    days = {r["table_suffix"]: r["n"] for r in rows.groupBy("table_suffix").agg(F.count(F.lit(1)).alias("n")).collect()}
    root, incumbent, out = _promoted_root(spark, tables_dir), None, []
    for monday in weeks or WEEKS:
        lo, hi = (d.strftime("%Y%m%d") for d in (monday, monday + dt.timedelta(days=6)))
        n_train = sum(n for day, n in days.items() if day < lo)
        n_week = sum(n for day, n in days.items() if lo <= day <= hi)
        models = {"incumbent": incumbent}
        if n_train:
            models["challenger"] = tr.session_pipeline().fit(rows.where(F.col("table_suffix") < lo))
        week, scored = rows.where(F.col("table_suffix").between(lo, hi)), None
        for name, model in models.items():
            if model is not None and n_week:
                part = tr.positive_probability(model.transform(week)).select(
                    F.lit(name).alias("model_id"), "label", F.col("probability").alias("p"))
                scored = part if scored is None else scored.unionByName(part)
        areas = {} if scored is None else {r["model_id"]: r["au_roc"] for r in M.area_under_roc(scored).collect()}
        metric, before = areas.get("challenger"), areas.get("incumbent")
        promoted = before is None or metric is not None and metric >= before
        if promoted and "challenger" in models:
            incumbent = models["challenger"]
            scoring.save_model(spark, incumbent, root.rsplit("/", 1)[0], root.rsplit("/", 1)[1], lo, replace=True)
        out.append((monday, n_train, n_week, metric, before, promoted))
        report = spark.createDataFrame(out[-1:], WEEK_SCHEMA)
        training.write_reports(spark, "weekly_retraining", f"{root.rsplit('-', 1)[1]}-{lo}", {"evaluation": report})
    return spark.createDataFrame(out, WEEK_SCHEMA)


WEEK_SCHEMA = ("week_start date, training_rows bigint, evaluation_rows bigint, metric double, incumbent_metric double, "
               "promoted boolean")


def classify_new_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every flower photo that no manifest line names, with a model trained on the listed ones.

    Photos with a line tagged 'test' are held out, and the accuracy on them is written as a report.  New
    photos that do not decode are listed among the rejected rows.
    """
    run_id = training.new_run_id()
    manifest = table(spark, tables_dir, "class_manifest")
    lines = feat.labelled_image_lines(manifest)
    test = manifest.where(F.col("dataItemResourceLabels").getItem("ml_use") == "test").select(
        F.col("imageGcsUri").alias("uri"), F.lit("test").alias("held")).distinct()
    labels = lines.join(test, "uri", "left").select("uri", "label_index", F.coalesce("held", F.lit("training")).alias("split"))
    files = table(spark, tables_dir, "image_files")
    new = files.join(manifest.select(F.col("imageGcsUri").alias("path")), "path", "left_anti").where(
        F.col("path").contains(FLOWERS_PREFIX.split("lake", 1)[1]))
    wanted = new.select("path").unionByName(labels.select(F.col("uri").alias("path"))).distinct()
    # All photos, listed or new, are decoded once.
    photos = checkpointed(im.to_feature_array(files.join(wanted, "path", "left_semi"), training.IMAGE_SIZE, training.IMAGE_SIZE,
                                              ["path"], encoded=True))
    known = labels.join(photos.withColumnRenamed("path", "uri"), "uri")
    model = training.fit_image_classifier(known.where("split = 'training'"))
    scoring.save_model(spark, model, f"{store_dir(spark)}/models", "flowers-new-photos", run_id, True)
    held_out = training.score_images(model, known.where("split = 'test'")).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted_index") == F.col("label_index")).cast("double")).alias("accuracy"))
    training.write_reports(spark, "classify_new_photos", run_id, {"held_out": held_out})
    names = checkpointed(new.select("path"))
    write_rejected(names.join(photos.select("path"), "path", "left_anti"), "classify_new_photos")
    return training.score_images(model, photos.join(names, "path", "left_semi")).select("path", "predicted", "probabilities")


REVIEW_FOLDS = 5


def photo_label_review(spark: SparkSession, tables_dir: str, folds: int = REVIEW_FOLDS) -> DataFrame:
    """Every listed photo and label, with the class given by a model that never saw the photo; where they differ,
    the label is suspect.

    Photos are dealt into ``folds`` parts by a hash of their path, whatever the split tags of their lines, and each part
    is classified by a model trained on the others.  Labels outside the five flower classes are never learned
    and so always suspect.  If no other photo has a known label, all classes are equally likely.
    """
    labels = table(spark, tables_dir, "class_manifest").select(
        F.col("imageGcsUri").alias("path"), feat.first_annotation().alias("label")).where(
        "path IS NOT NULL AND label IS NOT NULL").distinct()
    labels = checkpointed(labels)
    files = table(spark, tables_dir, "image_files").join(labels, "path", "left_semi")
    photos = checkpointed(im.to_feature_array(files, training.IMAGE_SIZE, training.IMAGE_SIZE, ["path"], encoded=True))
    photos = photos.withColumn("part", F.pmod(F.xxhash64("path"), F.lit(folds)).cast("int"))
    names = F.lit(feat.FLOWER_CLASSES)
    position = F.array_position(names, F.col("label"))
    known = labels.where(position > 0).select("path", (position - 1).cast("int").alias("label_index")).join(photos, "path")
    sizes = {r["part"]: r["count"] for r in known.groupBy("part").count().collect()}
    judged = [fold for fold in range(folds) if sum(sizes.values()) > sizes.get(fold, 0)]
    models = dict(zip(judged, fit_softmax(known, len(feat.FLOWER_CLASSES), [1e-2] * len(judged), judged) if judged else []))
    scored = None
    for fold in range(folds):
        part = photos.where(F.col("part") == fold)
        if fold in models:
            part = training.score_images(models[fold], part)
        else:
            part = part.withColumn("predicted", names[0]).withColumn("probabilities", F.array_repeat(F.lit(1 / len(feat.FLOWER_CLASSES)), len(feat.FLOWER_CLASSES)))
        part = part.select("path", "predicted", "probabilities")
        scored = part if scored is None else scored.unionByName(part)
    return labels.join(scored, "path").select(
        "path", "label", "predicted", F.when(position > 0, F.get("probabilities", (position - 1).cast("int"))).otherwise(0.0).alias("label_probability"),
        (F.col("label") != F.col("predicted")).alias("suspect"))
