"""Training jobs: session purchase model, tabular model search, image, text and
pixel classifiers, and the end-to-end train -> evaluate -> gate -> export jobs.

Reports (metrics, confusion matrices, curves, histories) are written to a
store partitioned by run id, so a rerun replaces only its own run.  Models are
saved in MLlib's format under versioned folders.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.arrow import map_rows
from tessera.functions.hashing import fraction_label, seeded_unit
from tessera.functions.ordering import checkpointed
from tessera.operators import features as feat
from tessera.operators import images as im
from tessera.operators import metrics as M
from tessera.operators import scoring
from tessera.operators import splits
from tessera.operators import text as tx
from tessera.operators import training as tr
from tessera.operators.gates import compare_to_incumbent, meets_minimums
from tessera.operators.softmax import fit_softmax
from tessera.plans import images as image_plans
from tessera.plans.tabular import EVALUATION, SCORING, TRAINING
from tessera.session import fresh_dir, store_dir
from tessera.sources import tables
from tessera.sources.catalog import table

PROMOTION_MINIMUMS = {"auPrc": 0.95, "auRoc": 0.95}
IMAGE_SIZE = 32


# ---------------------------------------------------------------- shared helpers

def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def write_reports(spark: SparkSession, job: str, run_id: str, reports: dict[str, DataFrame]) -> str:
    """Write each report to ``<store>/reports/<job>/<name>``, partitioned by run id;
    other runs' partitions stay untouched."""
    root = f"{store_dir(spark)}/reports/{job}"
    for name, df in reports.items():
        tables.write_partitioned(df.withColumn("run_id", F.lit(run_id)), f"{root}/{name}", "run_id")
    return root


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back, cutting the lineage."""
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _sessions(spark: SparkSession, tables_dir: str, lo_hi) -> DataFrame:
    rows = table(spark, tables_dir, "web_sessions").where(splits.range_filter("table_suffix", *lo_hi))
    return feat.session_features(rows)


def _binary_scored(model: PipelineModel, rows: DataFrame, keep=("session_id", "label")) -> DataFrame:
    return tr.positive_probability(model.transform(rows)).select(*keep, "probability")


# ---------------------------------------------------------------- sessions

def fit_session_model(spark: SparkSession, tables_dir: str, max_iter: int = 100) -> PipelineModel:
    """Fit the session purchase model on the training shards only."""
    train = _sessions(spark, tables_dir, TRAINING)
    return tr.session_pipeline(max_iter=max_iter).fit(train)


def session_reports(scored: DataFrame) -> dict[str, DataFrame]:
    """Metrics, confusion counts and ROC points of scored evaluation rows.

    The rows are scored once: all reports come from one written table of counts per score."""
    rows = scored.select(F.lit("session-purchase").alias("model_id"), "label", F.col("probability").alias("p"))
    cum = checkpointed(M.cumulative_counts(rows, ["model_id"]))
    counts = cum.select((F.col("p") >= 0.5).cast("int").alias("predicted"), F.explode(F.array(
        F.struct(F.lit(1).alias("expected"), F.col("pos").alias("n")), F.struct(F.lit(0).alias("expected"), F.col("neg").alias("n")))).alias("c"))
    confusion = counts.groupBy("c.expected", "predicted").agg(F.sum("c.n").alias("n")).where("n > 0")
    return {"metrics": M.binary_metrics(cum), "confusion": confusion, "roc": M.roc_points(cum)}


def session_purchase_model(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Which sessions end in a purchase: fit on training shards, evaluate on the
    evaluation shards (metrics, confusion, ROC), score the scoring shards.

    The run id is derived from the input folder, so a rerun on the same
    tables replaces the saved model and its report partitions.
    """
    run_id = "sessions-" + hashlib.md5(tables_dir.encode()).hexdigest()[:12]
    model = fit_session_model(spark, tables_dir)
    scoring.save_model(spark, model, f"{store_dir(spark)}/models", "session-purchase", run_id, replace=True)
    evaluated = _binary_scored(model, _sessions(spark, tables_dir, EVALUATION))
    write_reports(spark, "session_purchase_model", run_id, session_reports(evaluated))
    rows = _sessions(spark, tables_dir, SCORING)
    scored = scoring.positive_probability(model.transform(rows), "probability").select("session_id", "probability")
    out = scoring.apply_threshold(scored, "probability", 0.5)
    if destination:
        path = fresh_dir(spark, "tables") + f"/{destination}"
        out.write.mode("overwrite").option("path", path).saveAsTable(destination)
        return spark.table(destination)
    return out


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the session logistic model and score every evaluation row."""
    model = fit_session_model(spark, tables_dir)
    scoring.save_model(spark, model, f"{store_dir(spark)}/models", "session-logistic", new_run_id(), replace=True)
    return _binary_scored(model, _sessions(spark, tables_dir, EVALUATION))


def train_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, then always evaluate on the stored hold-out: metrics, confusion and ROC as rows."""
    run_id = new_run_id()
    model = fit_session_model(spark, tables_dir)
    evaluated = _binary_scored(model, _sessions(spark, tables_dir, EVALUATION))
    reports = session_reports(evaluated)
    m = reports["metrics"]
    metric_rows = m.select(F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in ["precision", "recall", "accuracy", "f1_score", "log_loss", "roc_auc"]]),
        F.array(*[F.col(c).cast("double") for c in ["precision", "recall", "accuracy", "f1_score", "log_loss",
                                                    "roc_auc"]]))).alias("name", "value"))
    metric_rows = metric_rows.select(F.lit("metrics").alias("report"), "name", "value")
    grid = evaluated.sparkSession.createDataFrame([(e, p) for e in (0, 1) for p in (0, 1)],
                                                  "expected int, predicted int")
    confusion = grid.join(reports["confusion"], ["expected", "predicted"], "left").select(
        F.lit("confusion").alias("report"), F.concat_ws("_", "expected", "predicted").alias("name"),
        F.coalesce("n", F.lit(0)).cast("double").alias("value"))
    roc = reports["roc"]
    roc_rows = roc.select(F.lit("roc").alias("report"),
                          F.concat(F.lit("recall@"), F.col("threshold").cast("string")).alias("name"),
                          F.col("recall").alias("value")).unionByName(
        roc.select(F.lit("roc").alias("report"),
                   F.concat(F.lit("fpr@"), F.col("threshold").cast("string")).alias("name"),
                   F.col("false_positive_rate").alias("value")))
    out = metric_rows.unionByName(confusion).unionByName(roc_rows)
    scoring.save_model(spark, model, f"{store_dir(spark)}/models", "session-report", run_id, replace=True)
    write_reports(spark, "train_and_report", run_id, {"report": out})
    return out


def train_export_reload(spark: SparkSession, tables_dir: str, replace: bool = False) -> DataFrame:
    """Train, save as version 1, reload, and score the scoring shards with both models."""
    model = fit_session_model(spark, tables_dir)
    path = scoring.save_model(spark, model, fresh_dir(spark, "models"), "session-purchase", 1, replace)
    reloaded = scoring.load_model(path)
    rows = _sessions(spark, tables_dir, SCORING)
    before = tr.positive_probability(model.transform(rows), "probability_before").select(
        *rows.columns, "probability_before")
    after = tr.positive_probability(reloaded.transform(before), "probability_after")
    return after.select("session_id", "probability_before", "probability_after")


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training loss per iteration of the session logistic model (up to 100 iterations)."""
    model = fit_session_model(spark, tables_dir, max_iter=100)
    history = tr.history_rows(spark, tr.objective_history(model))
    write_reports(spark, "training_history", new_run_id(), {"history": history})
    return history


# ---------------------------------------------------------------- specimens

SPECIMEN_CATEGORICAL = ["island", "sex", "clutch_complete", "study"]
SPECIMEN_NUMERIC = ["bill_length_mm", "bill_depth_mm", "flipper_length_mm", "body_mass_g"]


def specimen_rows(specimens: DataFrame) -> DataFrame:
    """Specimens with a normalised species target and the seeded 80/10/10 split."""
    rows = specimens.withColumn("target", F.lower(F.trim(F.col("species"))))
    return splits.fraction_split(rows, "specimen_id", "42")


def search_classifiers(train: DataFrame, valid: DataFrame, candidates: dict[str, Estimator],
                       categorical, numeric):
    """Fit every candidate on ``train``; return ``(label model, {kind: (model, validation accuracy)})``."""
    labeler = StringIndexer(inputCol="target", outputCol="label", handleInvalid="keep").fit(train)
    tr_rows, va_rows = labeler.transform(train), labeler.transform(valid)
    results = {}
    for kind, est in candidates.items():
        model = tr.tabular_pipeline(est, categorical, numeric).fit(tr_rows)
        acc = model.transform(va_rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        results[kind] = (model, float(acc) if acc is not None else float("nan"))
    return labeler, results


def _best(results: dict, greater_is_better: bool = True) -> str:
    ordered = sorted(results.items(), key=lambda kv: (np.nan_to_num(kv[1][1], nan=-np.inf if greater_is_better
                                                                  else np.inf)))
    return (ordered[-1] if greater_is_better else ordered[0])[0]


def auto_tabular(spark: SparkSession, tables_dir: str, task: str = "classification") -> DataFrame:
    """Pick the best of a linear model, a forest and boosted trees on the validation split."""
    run_id = new_run_id()
    rows = specimen_rows(table(spark, tables_dir, "specimens"))
    if task == "classification":
        rows = rows.where(F.col("target").isNotNull())
        train = rows.where(F.col("split") == "training")
        n_classes = train.select("target").distinct().count()
        labeler, results = search_classifiers(train, rows.where(F.col("split") == "validation"),
                                              tr.classifier_candidates(n_classes), SPECIMEN_CATEGORICAL,
                                              SPECIMEN_NUMERIC)
        chosen = _best(results, True)
        test = labeler.transform(rows.where(F.col("split") == "test"))
        test_metric = results[chosen][0].transform(test).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("value")).withColumn(
            "metric", F.lit("accuracy"))
    else:
        rows = rows.where(F.col("body_mass_g").isNotNull()).withColumn("label", F.col("body_mass_g").cast("double"))
        numeric = [c for c in SPECIMEN_NUMERIC if c != "body_mass_g"]
        train, valid = rows.where(F.col("split") == "training"), rows.where(F.col("split") == "validation")
        results = {}
        for kind, est in tr.regressor_candidates().items():
            model = tr.tabular_pipeline(est, SPECIMEN_CATEGORICAL, numeric).fit(train)
            mae = model.transform(valid).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
            results[kind] = (model, float(mae) if mae is not None else float("nan"))
        chosen = _best(results, False)
        test_metric = results[chosen][0].transform(rows.where(F.col("split") == "test")).agg(
            F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("value")).withColumn(
            "metric", F.lit("meanAbsoluteError"))
    scoring.save_model(spark, results[chosen][0], f"{store_dir(spark)}/models", f"specimens-{task}", run_id, True)
    write_reports(spark, "auto_tabular", run_id, {"test_metrics": test_metric})
    return spark.createDataFrame([(k, v[1], k == chosen) for k, v in results.items()],
                                 "model_kind string, validation_score double, chosen boolean")


def specimen_auto_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make the specimen dataset once, search candidate classifiers for species,
    and predict the test specimens with the best one."""
    run_id = new_run_id()
    src = table(spark, tables_dir, "specimens")
    digest = hashlib.md5(tables_dir.encode()).hexdigest()[:12]
    dataset_path = f"{store_dir(spark)}/datasets/specimens-{digest}"
    dataset = tables.import_dataset(spark, src, dataset_path, reimport=False)
    rows = specimen_rows(dataset).where(F.col("target").isNotNull())
    candidates = {
        "logistic_regression": LogisticRegression(featuresCol="features", labelCol="label", maxIter=200,
                                                  regParam=1e-3),
        "random_forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60,
                                                maxDepth=8, seed=42),
    }
    labeler, results = search_classifiers(rows.where(F.col("split") == "training"),
                                          rows.where(F.col("split") == "validation"), candidates,
                                          SPECIMEN_CATEGORICAL, SPECIMEN_NUMERIC)
    chosen = _best(results, True)
    model = results[chosen][0]
    full = PipelineModel(stages=[*model.stages, IndexToString(inputCol="prediction", outputCol="predicted_species",
                                                              labels=labeler.labels)])
    scoring.save_model(spark, full, f"{store_dir(spark)}/models", "specimens-species", run_id, True)
    write_reports(spark, "specimen_auto_model", run_id, {"candidates": spark.createDataFrame(
        [(k, v[1], k == chosen) for k, v in results.items()],
        "model_kind string, validation_accuracy double, chosen boolean")})
    scored = full.transform(rows.where(F.col("split") == "test"))
    return scored.select("specimen_id", "predicted_species",
                         F.array_max(vector_to_array("probability")).alias("probability"),
                         F.lit(chosen).alias("model_kind"))


def default_trainer() -> Estimator:
    """The trainer used when none is given: a random forest over the specimen features."""
    return tr.tabular_pipeline(RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40,
                                                      seed=42), SPECIMEN_CATEGORICAL, SPECIMEN_NUMERIC)


def run_trainer(rows: DataFrame, trainer: Estimator) -> DataFrame:
    """Fit a user's estimator on the training split and report accuracy on every split."""
    labeler = StringIndexer(inputCol="target", outputCol="label", handleInvalid="keep").fit(
        rows.where(F.col("split") == "training"))
    labelled = labeler.transform(rows)
    model = trainer.fit(labelled.where(F.col("split") == "training"))
    scored = model.transform(labelled)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def train_custom(spark: SparkSession, tables_dir: str,
                 trainer: Callable[[], Estimator] = default_trainer) -> DataFrame:
    """Run a user-supplied estimator on the prepared training, validation and test splits."""
    rows = specimen_rows(table(spark, tables_dir, "specimens")).where(F.col("target").isNotNull())
    return run_trainer(rows, trainer())


CUSTOM_TRAINING_QUERY = "SELECT * FROM {source} WHERE species IS NOT NULL"


def query_export_custom_train(spark: SparkSession, tables_dir: str,
                              trainer: Callable[[], Estimator] = default_trainer) -> DataFrame:
    """Run a query, export its rows as gzip CSV, read the files back and train a user's estimator on them."""
    src = table(spark, tables_dir, "specimens")
    view = f"specimens_{uuid.uuid4().hex[:8]}"
    src.createOrReplaceTempView(view)
    name = tables.query_to_table(spark, CUSTOM_TRAINING_QUERY.format(source=view))
    path = tables.export_csv(spark.table(name), fresh_dir(spark, "custom-export"), ",", True, "gzip")
    exported = tables.read_csv(spark, path, src.schema)
    rows = specimen_rows(exported)
    return run_trainer(rows, trainer())


# ---------------------------------------------------------------- images

def flower_items(spark: SparkSession, tables_dir: str, fallback: str = "training") -> DataFrame:
    """Labelled flower lines whose image decodes, with split and 32x32 scaled features.

    The split is the line's tag; untagged lines are training, or with
    ``fallback='fractions'`` split 0.6/0.2/0.2 by the seeded hash of the URI.
    The decoded and resized items are written once, so training and scoring
    do not decode again.
    """
    lines = feat.labelled_image_lines(table(spark, tables_dir, "class_manifest"))
    tag = F.col("dataItemResourceLabels").getItem("ml_use")
    if fallback == "fractions":
        other = fraction_label(seeded_unit("42", F.col("uri")), (0.6, 0.2, 0.2))
    else:
        other = F.lit("training")
    lines = lines.withColumn("split", F.coalesce(tag, other))
    files = table(spark, tables_dir, "image_files").join(
        lines.select(F.col("uri").alias("path")).distinct(), "path", "left_semi")
    prepared = im.to_feature_array(files, IMAGE_SIZE, IMAGE_SIZE, ["path"], encoded=True)
    items = lines.join(prepared, lines.uri == prepared.path).drop("path", "dataItemResourceLabels")
    return materialize(spark, items, "flower-items")


def fit_image_classifier(train: DataFrame, estimator=None) -> PipelineModel:
    """Fit a softmax classifier (or ``estimator``) on scaled pixel vectors."""
    est = estimator or tr.softmax_classifier(max_iter=100, reg_param=1e-2)
    rows = tr.with_vector(train.select("label_index", "features")).select(
        "features", tr.nominal_label("label_index", len(feat.FLOWER_CLASSES)).alias("label"))
    return Pipeline(stages=[est]).fit(rows)


def score_images(model: PipelineModel, items: DataFrame) -> DataFrame:
    """Class probabilities (in class order), best class and its name for each item."""
    scored = model.transform(tr.with_vector(items))
    scored = tr.class_probabilities(scored)
    names = F.array(*[F.lit(c) for c in feat.FLOWER_CLASSES])
    best = feat.best_class_position(F.col("probabilities"))
    return scored.withColumn("predicted_index", best - 1).withColumn("predicted", F.element_at(names, best))


def image_curve_rows(scored: DataFrame, model_id: str = "challenger") -> DataFrame:
    """One-vs-rest rows ``model_id, class_name, label, p`` of scored images."""
    names = F.array(*[F.lit(c) for c in feat.FLOWER_CLASSES])
    ex = scored.select("label_index", F.posexplode("probabilities").alias("k", "p"))
    return ex.select(F.lit(model_id).alias("model_id"), F.element_at(names, F.col("k") + 1).alias("class_name"),
                     (F.col("label_index") == F.col("k")).cast("int").alias("label"), "p")


def macro_areas(ovr: DataFrame) -> DataFrame:
    """Per model: macro auRoc over classes with positives and negatives, macro auPrc over classes with positives."""
    per = M.curve_areas(ovr, ["model_id", "class_name"])
    return per.groupBy("model_id").agg(F.avg("au_roc").alias("au_roc"), F.avg("au_pr").alias("au_prc"))


def image_reports(spark: SparkSession, scored: DataFrame, model: PipelineModel) -> dict[str, DataFrame]:
    """Confusion matrix, class report, history and test metrics of a scored test split."""
    models = spark.createDataFrame([("challenger", "multiclass", list(feat.FLOWER_CLASSES))],
                                   "model_id string, task string, class_names array<string>")
    counts = scored.groupBy(F.lit("challenger").alias("model_id"), F.col("label_index").alias("expected_index"),
                            "predicted_index").agg(F.count(F.lit(1)).alias("n"))
    cells = M.confusion_cells(counts, models)
    p_truth = F.element_at("probabilities", F.col("label_index") + 1)
    test_metrics = scored.agg(
        F.avg((F.col("predicted_index") == F.col("label_index")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_truth, F.lit(1e-15)))).alias("loss"))
    test_metrics = test_metrics.select(F.explode(F.map_from_arrays(
        F.array(F.lit("accuracy"), F.lit("loss")), F.array("accuracy", "loss"))).alias("metric", "value"))
    return {"confusion_matrix": cells.select("expected_label", "predicted_label", "n"),
            "class_report": M.classification_report(cells).drop("model_id"),
            "history": tr.history_rows(spark, tr.objective_history(model)),
            "test_metrics": test_metrics}


def train_image_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax classifier on resized, scaled flower images; probabilities for every test item."""
    run_id = new_run_id()
    items = flower_items(spark, tables_dir)
    model = fit_image_classifier(items.where(F.col("split") == "training"))
    scoring.save_model(spark, model, f"{store_dir(spark)}/models", "flowers-softmax", run_id, True)
    write_reports(spark, "train_image_classifier", run_id,
                  {"history": tr.history_rows(spark, tr.objective_history(model))})
    scored = score_images(model, items.where(F.col("split") == "test"))
    return scored.select("uri", "probabilities", "predicted")


def flower_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest -> decoded, resized, scaled images in seeded batches -> classifier -> test predictions."""
    run_id = new_run_id()
    items = flower_items(spark, tables_dir)
    train = items.where(F.col("split") == "training").withColumn("_key", F.concat_ws(":", "manifest_file",
                                                                                      F.col("line_no")))
    batched = splits.assign_batches(splits.seeded_shuffle(train, "_key", "42", 0), 16)
    model = fit_image_classifier(batched)
    scoring.save_model(spark, model, f"{store_dir(spark)}/models", "flowers-classifier", run_id, True)
    scored = checkpointed(score_images(model, items.where(F.col("split") == "test")).drop("features", "rawPrediction", "probability"))
    reports = image_reports(spark, scored, model)
    write_reports(spark, "flower_classifier_job", run_id, {"test_metrics": reports["test_metrics"]})
    return scored.select("uri", "predicted", "probabilities")


TRIAL_SPACE = [
    ("softmax", 1e-2), ("softmax", 1e-3), ("softmax", 1e-1), ("random_forest", 20),
    ("softmax", 3e-2), ("random_forest", 40), ("softmax", 3e-3), ("random_forest", 60),
]


def _trial_estimator(kind: str, param, seed: int = 42):
    if kind == "softmax":
        return tr.softmax_classifier(max_iter=100, reg_param=float(param))
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=int(param), maxDepth=8,
                                  seed=seed)


def trial_schedule(budget: int):
    """The first ``budget`` (kind, parameter) trials.  Beyond the trial space, each further pass through it halves
    the penalties and adds seven trees to the forests, so no trial repeats."""
    passes = [divmod(i, len(TRIAL_SPACE)) for i in range(budget)]
    return [(kind, param / 2 ** again if kind == "softmax" else param + 7 * again)
            for again, (kind, param) in ((again, TRIAL_SPACE[i]) for again, i in passes)]


def multi_label_trial(train: DataFrame, valid: DataFrame, kind: str, param):
    """One binary model per class (positive when the class is among the item's
    annotations); returns the models and their one-vs-rest validation rows."""
    models, parts = [], []
    for name in feat.FLOWER_CLASSES:
        positive = F.array_contains("all_labels", name).cast("int")
        rows = tr.with_vector(train.withColumn("label_index", positive).select("label_index", "features"))
        rows = rows.select("features", tr.nominal_label("label_index", 2).alias("label"))
        model = Pipeline(stages=[_trial_estimator(kind, param)]).fit(rows)
        scored = tr.positive_probability(model.transform(tr.with_vector(valid)), "p")
        parts.append(scored.select(F.lit("trial").alias("model_id"), F.lit(name).alias("class_name"),
                                   positive.alias("label"), "p"))
        models.append(model)
    ovr = parts[0]
    for part in parts[1:]:
        ovr = ovr.unionByName(part)
    return models, ovr


def auto_image_classifier(spark: SparkSession, tables_dir: str, budget: int = 8, early_stopping: bool = False,
                          patience: int = 3, multi_label: bool = False) -> DataFrame:
    """Budgeted search over image classifiers ranked by validation auPrc.

    ``budget`` is the number of trials; with ``early_stopping`` the search
    ends after ``patience`` trials without improvement.  ``multi_label``
    trains one binary model per class on every annotation of an item.
    """
    run_id = new_run_id()
    items = flower_items(spark, tables_dir, fallback="fractions")
    if multi_label:
        annotations = table(spark, tables_dir, "class_manifest").select(
            "manifest_file", "line_no",
            F.transform("classificationAnnotations", lambda a: a["displayName"]).alias("all_labels"))
        items = items.join(annotations, ["manifest_file", "line_no"])
    train = items.where(F.col("split") == "training")
    valid = items.where(F.col("split") == "validation")
    schedule = trial_schedule(budget)
    penalties = [float(param) for kind, param in schedule if kind == "softmax" and not multi_label]
    # Fitted together, all softmax trials take hardly longer than one.
    softmax = iter(fit_softmax(train, len(feat.FLOWER_CLASSES), penalties) if penalties else [])
    trials, best, since = [], None, 0
    for trial, (kind, param) in enumerate(schedule):
        if multi_label:
            model, ovr = multi_label_trial(train, valid, kind, param)
        else:
            model = next(softmax) if kind == "softmax" else fit_image_classifier(train, _trial_estimator(kind, param))
            ovr = image_curve_rows(score_images(model, valid), "trial")
        row = macro_areas(ovr).first()
        score = float(row["au_prc"]) if row and row["au_prc"] is not None else float("nan")
        trials.append((trial, kind, score, model))
        if best is None or (not np.isnan(score) and (np.isnan(best[2]) or score > best[2])):
            best, since = trials[-1], 0
        else:
            since += 1
        if early_stopping and since >= patience:
            break
    models_root = f"{store_dir(spark)}/models"
    if multi_label:
        for name, model in zip(feat.FLOWER_CLASSES, best[3]):
            scoring.save_model(spark, model, f"{models_root}/flowers-auto-{run_id}", name, 1, True)
    else:
        scoring.save_model(spark, best[3], models_root, "flowers-auto", run_id, True)
    return spark.createDataFrame([(t, k, s, t == best[0]) for t, k, s, _ in trials],
                                 "trial int, model_kind string, validation_au_prc double, chosen boolean")


def threshold_promote(spark: SparkSession, tables_dir: str, minimums: dict | None = None) -> DataFrame:
    """Train a flower classifier; export it only when test auRoc and auPrc meet the minimums."""
    run_id = new_run_id()
    minimums = PROMOTION_MINIMUMS if minimums is None else minimums
    items = flower_items(spark, tables_dir)
    model = fit_image_classifier(items.where(F.col("split") == "training"))
    scored = checkpointed(score_images(model, items.where(F.col("split") == "test")).drop("features", "rawPrediction", "probability"))
    ovr = image_curve_rows(scored)
    areas = macro_areas(ovr)
    sweep = M.threshold_sweep(ovr, group_cols=["model_id", "class_name"])
    write_reports(spark, "threshold_promote", run_id, {"confidence_metrics": sweep, "areas": areas})
    row = areas.first()
    au_roc = float(row["au_roc"]) if row and row["au_roc"] is not None else None
    au_prc = float(row["au_prc"]) if row and row["au_prc"] is not None else None
    decided = spark.createDataFrame([(au_roc, au_prc)], "au_roc double, au_prc double")
    decided = decided.withColumn("passed", meets_minimums({"auRoc": F.col("au_roc"), "auPrc": F.col("au_prc")},
                                                          minimums))
    passed = bool(decided.first()["passed"])
    if passed:
        scoring.save_model(spark, model, f"{store_dir(spark)}/exported", "flowers-promoted", run_id, True)
    return decided.withColumn("promoted", F.lit(passed))


def image_train_gate_export(spark: SparkSession, tables_dir: str, family: str = "flowers-classifier") -> DataFrame:
    """Import, split, train, write reports, compare with the family's incumbent on auPrc, export if passed.

    The incumbent's auPrc is its first recorded evaluation in ``run_metrics``.
    """
    run_id = new_run_id()
    items = flower_items(spark, tables_dir, fallback="fractions")
    model = fit_image_classifier(items.where(F.col("split") == "training"))
    scored = checkpointed(score_images(model, items.where(F.col("split") == "test")).drop("features", "rawPrediction", "probability"))
    write_reports(spark, "image_train_gate_export", run_id, image_reports(spark, scored, model))
    challenger = macro_areas(image_curve_rows(scored)).select("au_prc")
    models = table(spark, tables_dir, "models")
    incumbent = models.where((F.col("family") == family) & F.col("is_incumbent")).select("model_id")
    inc_value = M.first_evaluation_values(table(spark, tables_dir, "run_metrics"), ["auPrc"]).join(
        incumbent, "model_id").agg(F.first("value").alias("incumbent_metric"))
    decided = splits.attach_row(challenger.select(F.col("au_prc").alias("challenger_metric")), inc_value)
    decided = decided.withColumn("passed", compare_to_incumbent(F.col("challenger_metric"),
                                                                F.col("incumbent_metric"), F.lit(True)))
    row = decided.first()
    passed = bool(row["passed"])
    if passed:
        scoring.save_model(spark, model, f"{store_dir(spark)}/exported", family, run_id, True)
    return spark.createDataFrame([(row["challenger_metric"], row["incumbent_metric"], passed, passed)],
                                 "challenger_metric double, incumbent_metric double, passed boolean, "
                                 "exported boolean")


# ---------------------------------------------------------------- text

def snippet_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One item per snippet path named by a labelled text line (first line wins), with its text and hash split."""
    classes = F.array(*[F.lit(c) for c in feat.SNIPPET_CLASSES])
    lines = table(spark, tables_dir, "class_manifest").where(F.col("textContent").isNotNull())
    lines = lines.select(F.col("textContent").alias("path"), feat.first_annotation().alias("label"),
                         "manifest_file", "line_no")
    lines = lines.withColumn("label_index", (F.array_position(classes, F.col("label")) - 1).cast("int"))
    lines = lines.where(F.col("label_index") >= 0)
    first = lines.groupBy("path").agg(F.min(F.struct("manifest_file", "line_no", "label", "label_index")).alias("_f"))
    items = first.select("path", "_f.label", "_f.label_index")
    files = table(spark, tables_dir, "text_files").select("path", F.col("content").alias("text"))
    items = items.join(files, "path")
    return items.withColumn("u", seeded_unit("42", F.col("path")))


def fit_text_model(spark: SparkSession, tables_dir: str, length: int | None = None) -> PipelineModel:
    """Vocabulary from training texts, then a softmax over the tokens (all, or the first ``length``); the vocabulary
    lives in the model."""
    from tessera.plans.text import training_texts
    vocab = tx.build_vocabulary(training_texts(spark, tables_dir))
    words = [r["token"] for r in vocab.orderBy("token_id").select("token").collect()]
    items = snippet_items(spark, tables_dir)
    train = items.where(F.col("u") < 0.8).select(
        "text", tr.nominal_label("label_index", len(feat.SNIPPET_CLASSES)).alias("label"))
    return tr.text_pipeline(words, length=length).fit(train)


def predict_language(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Class name with the highest score (first on ties) for each raw text."""
    scored = tr.class_probabilities(model.transform(texts))
    names = F.array(*[F.lit(c) for c in feat.SNIPPET_CLASSES])
    return scored.withColumn("predicted", F.element_at(names, feat.best_class_position(F.col("probabilities"))))


def train_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the snippet language model and predict every non-training item."""
    model = fit_text_model(spark, tables_dir)
    scoring.save_model(spark, model, f"{store_dir(spark)}/models", "snippets-language", new_run_id(), True)
    items = snippet_items(spark, tables_dir).where(F.col("u") >= 0.8)
    return predict_language(model, items).select("path", "predicted")


def predict_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every snippet file's raw text with the trained model."""
    model = fit_text_model(spark, tables_dir)
    files = table(spark, tables_dir, "text_files").select("path", F.col("content").alias("text"))
    return predict_language(model, files).select("path", "predicted")


def snippet_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on sequences of 250 tokens, save with the vocabulary, reload, and predict the test snippets with the
    reloaded model; accuracy and loss on them are written as a report."""
    run_id = new_run_id()
    model = fit_text_model(spark, tables_dir, tx.SEQUENCE_LENGTH)
    path = scoring.save_model(spark, model, f"{store_dir(spark)}/models", "snippets-sequences", run_id, True)
    test = snippet_items(spark, tables_dir).where(F.col("u") >= 0.9)
    scored = checkpointed(predict_language(scoring.load_model(path), test).select("path", "label", "label_index", "predicted", "probabilities"))
    own = F.greatest(F.element_at("probabilities", F.col("label_index") + 1), F.lit(M.EPS))
    write_reports(spark, "snippet_classifier_job", run_id, {"test_metrics": scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"), F.avg(-F.log(own)).alias("loss"))})
    return scored.select("path", "predicted")


# ---------------------------------------------------------------- pixels

PIXEL_FEATURES = 12
FEATURE_STEP = 16


def box_mean(channel: np.ndarray, radius: int) -> np.ndarray:
    padded = np.pad(channel, radius, mode="edge").astype(np.float64)
    integral = np.pad(padded.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    size = 2 * radius + 1
    h, w = channel.shape
    total = (integral[size:size + h, size:size + w] - integral[:h, size:size + w]
             - integral[size:size + h, :w] + integral[:h, :w])
    return total / (size * size)


def pixel_features(img: np.ndarray) -> np.ndarray:
    """Per pixel: RGB, 3x3 and 7x7 neighbourhood means and brightness-normalised colour,
    quantised to steps of 1/16.

    Quantising makes pixels of similar colour share one feature vector, so the
    weighted training table is bounded by the number of distinct vectors rather
    than growing with the number of pixels.
    """
    v = img.astype(np.float64) / 255.0
    h, w = v.shape[:2]
    near = np.stack([box_mean(v[:, :, c], 1) for c in range(3)], axis=2)
    wide = np.stack([box_mean(v[:, :, c], 3) for c in range(3)], axis=2)
    chroma = v / (v.sum(axis=2, keepdims=True) + 1e-6)
    feats = np.concatenate([v, near, wide, chroma], axis=2).reshape(h * w, -1)
    return np.round(feats * FEATURE_STEP) / FEATURE_STEP


def _mask_for(row, img) -> np.ndarray:
    mask = np.frombuffer(row["classes"], np.uint8).reshape(row["mask_height"], row["mask_width"])
    if mask.shape != img.shape[:2]:
        mask = mask[im.nearest_index(mask.shape[0], img.shape[0])][:, im.nearest_index(mask.shape[1], img.shape[1])]
    return mask


def _image_cols():
    return ["height", "width", "pixels", "classes", "mask_height", "mask_width"]


def pixel_feature_counts(items: DataFrame) -> DataFrame:
    """Weighted training rows: each image emits its distinct (feature vector, class)
    pairs with pixel counts, and Spark sums them across images.  Flat regions
    collapse to a few rows, so the table stays far smaller than the pixels."""
    schema = StructType.fromDDL("features array<double>, label int, weight bigint")

    def count(row):
        img = np.frombuffer(row["pixels"], np.uint8).reshape(row["height"], row["width"], 3)
        table = np.concatenate([pixel_features(img), _mask_for(row, img).reshape(-1, 1)], axis=1)
        unique, counts = np.unique(table, axis=0, return_counts=True)
        for vec, n in zip(unique.tolist(), counts.tolist()):
            yield {"features": vec[:-1], "label": int(vec[-1]), "weight": int(n)}

    per_image = map_rows(items, count, schema, _image_cols(), rows_per_batch=8192)
    return per_image.groupBy("features", "label").agg(F.sum("weight").alias("weight"))


def fit_pixel_model(weighted: DataFrame, n_classes: int) -> PipelineModel:
    """Multinomial logistic regression over weighted pixel feature rows."""
    rows = tr.with_vector(weighted).select(
        "features", tr.nominal_label("label", n_classes).alias("label"), F.col("weight").cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", family="multinomial",
                            maxIter=100, regParam=1e-4)
    return Pipeline(stages=[lr]).fit(rows)


def linear_parts(model: PipelineModel):
    lr = model.stages[-1]
    return lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()


def segment_images(items: DataFrame, model: PipelineModel, keep) -> DataFrame:
    """Predicted class mask per image, computed in the image's task from the model's
    coefficients (a classes x features matrix), without one row per pixel."""
    weights, bias = linear_parts(model)
    keep = list(keep)
    schema = StructType([items.schema[k] for k in keep] + StructType.fromDDL("classes binary").fields)

    def predict(row):
        img = np.frombuffer(row["pixels"], np.uint8).reshape(row["height"], row["width"], 3)
        logits = pixel_features(img) @ weights.T + bias
        yield {**{k: row[k] for k in keep}, "classes": np.argmax(logits, axis=1).astype(np.uint8).tobytes()}

    return map_rows(items, predict, schema, [*keep, "height", "width", "pixels"])


def segmentation_counts(items: DataFrame, model: PipelineModel, n_classes: int) -> DataFrame:
    """Pooled (true class, predicted class) pixel counts over the items, per image in the task."""
    weights, bias = linear_parts(model)
    schema = StructType.fromDDL("expected_index int, predicted_index int, n bigint")

    def count(row):
        img = np.frombuffer(row["pixels"], np.uint8).reshape(row["height"], row["width"], 3)
        pred = np.argmax(pixel_features(img) @ weights.T + bias, axis=1)
        truth = _mask_for(row, img).reshape(-1).astype(np.int64)
        ok = truth < n_classes
        cells = np.bincount(truth[ok] * n_classes + pred[ok], minlength=n_classes * n_classes)
        for cell in np.nonzero(cells)[0].tolist():
            yield {"expected_index": cell // n_classes, "predicted_index": cell % n_classes, "n": int(cells[cell])}

    per_image = map_rows(items, count, schema, _image_cols(), rows_per_batch=4096)
    return per_image.groupBy("expected_index", "predicted_index").agg(F.sum("n").alias("n"))


def leaf_items(spark: SparkSession, tables_dir: str):
    """Leaf items with decoded image and class mask (training vocabulary), split by tag
    (untagged items train); returns ``(items, vocabulary, rejected lines)``."""
    manifest = table(spark, tables_dir, "mask_manifest")
    vocab = im.mask_vocabulary(manifest)
    lines = image_plans.mask_lines(spark, tables_dir).withColumn("split", F.coalesce("ml_use", F.lit("training")))
    known, rejected = image_plans.lines_with_classes(lines, vocab)
    files = table(spark, tables_dir, "image_files")
    encoded = image_plans.with_content(image_plans.with_content(known, files, "mask_uri", "mask_content"),
                                       files, "image_uri", "image_content")
    items = im.classes_from_legend(encoded, ["manifest_file", "line_no", "image_uri", "split"], "image_content")
    return materialize(spark, items, "leaf-items"), vocab, rejected


def train_pixel_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pixel classifier of leaf photos; a predicted class mask for every test item."""
    items, vocab, _ = leaf_items(spark, tables_dir)
    n_classes = vocab.agg(F.max("class_id")).first()[0] + 1
    weighted = materialize(spark, pixel_feature_counts(items.where(F.col("split") == "training")), "leaf-pixels")
    model = fit_pixel_model(weighted, n_classes)
    scoring.save_model(spark, model, f"{store_dir(spark)}/models", "leaves-pixels", new_run_id(), True)
    return segment_images(items.where(F.col("split") == "test"), model, ["image_uri", "height", "width"])


def leaf_segmentation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest -> class masks -> per-pixel classifier -> pooled test-pixel class report."""
    run_id = new_run_id()
    items, vocab, rejected = leaf_items(spark, tables_dir)
    n_classes = vocab.agg(F.max("class_id")).first()[0] + 1
    weighted = materialize(spark, pixel_feature_counts(items.where(F.col("split") == "training")), "leaf-pixels")
    model = fit_pixel_model(weighted, n_classes)
    counts = segmentation_counts(items.where(F.col("split") == "test"), model, n_classes).withColumn(
        "model_id", F.lit("leaves"))
    names = vocab.orderBy("class_id").select("class_name").collect()
    models = spark.createDataFrame([("leaves", "segmentation", [r["class_name"] for r in names])],
                                   "model_id string, task string, class_names array<string>")
    cells = M.confusion_cells(counts, models, tasks=("segmentation",))
    report = M.classification_report(cells)
    per_class = report.where(~F.col("class_name").isin("macro avg", "weighted avg")).drop("model_id")
    accuracy = cells.agg((F.sum(F.when(F.col("expected_index") == F.col("predicted_index"), F.col("n")))
                          / F.sum("n")).alias("value")).withColumn("metric", F.lit("pixel_accuracy"))
    write_reports(spark, "leaf_segmentation_job", run_id, {
        "confusion_matrix": cells.select("expected_label", "predicted_label", "n"),
        "class_report": report.drop("model_id"),
        "history": tr.history_rows(spark, tr.objective_history(model)),
        "test_metrics": accuracy,
        "rejected": rejected})
    scoring.save_model(spark, model, f"{store_dir(spark)}/models", "leaves-segmentation", run_id, True)
    return per_class.select("class_name", "precision", "recall", "f1_score", "support")
