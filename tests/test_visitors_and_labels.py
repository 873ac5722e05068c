"""What was known of a visitor before a session, and labels judged by models that never saw the photo."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import duck_for
from tessera.functions import png
from tessera.operators import features as feat
from tessera.operators import training as tr
from tessera.operators.softmax import fit_softmax
from tessera.plans import retraining, visitors
from tessera.session import store_dir
from tessera.sources.catalog import table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_histories_equal_a_join_with_earlier_sessions(spark, tables_dir, folder):
    tables = tables_dir.replace("sf0.01", folder)
    want = {r[0]: r[1:] for r in duck_for(tables).sql(visitors.VISIT_HISTORY_SQL).fetchall()}
    got = visitors.visitor_history_model(spark, tables).collect()
    assert len(got) == len(want) and {r.session_id: tuple(r)[1:4] for r in got} == want
    assert all(0 < r.probability < 1 for r in got)


def test_history_is_worth_something(spark, tables_dir):
    visitors.visitor_history_model(spark, tables_dir)
    reports = spark.read.parquet(f"{store_dir(spark)}/reports/visitor_history_model/evaluation").collect()
    assert {r.model_id for r in reports} == {"with-history", "without-history"}
    assert all(r.roc_auc > 0.5 for r in reports)


def test_history_counts_strictly_earlier_sessions_only(spark):
    rng, start = random.Random(3), dt.datetime(1969, 12, 31, 22)
    rows = [(i, rng.choice([None, 1, 1, 1, 2]), start + dt.timedelta(minutes=rng.randrange(300)), rng.randrange(2)) for i in range(400)]
    got = feat.visit_history(spark.createDataFrame(rows, "session_id long, visitor_id long, visit_start timestamp, label int")).collect()
    assert len(got) == len(rows)
    for r in got:
        past = [x for x in rows if x[1] is not None and x[1] == r.visitor_id and x[2] < r.visit_start]
        assert (r.prior_visits, r.prior_purchases) == (len(past), sum(x[3] for x in past))
        days = (r.visit_start - max(x[2] for x in past)) / dt.timedelta(days=1) if past else None
        assert r.days_since_last_visit == (days if days is None else pytest.approx(days))


def test_every_listed_label_is_reviewed(spark, tables_dir):
    readable = {r.path for r in table(spark, tables_dir, "image_files").collect() if png.decode_rgb(r.content) is not None}
    want = {(r.imageGcsUri, r.classificationAnnotations[0].displayName) for r in table(spark, tables_dir, "class_manifest").collect()
            if r.imageGcsUri in readable and r.classificationAnnotations and r.classificationAnnotations[0].displayName is not None}
    got = retraining.photo_label_review(spark, tables_dir).collect()
    assert len(got) == len(want) and {(r.path, r.label) for r in got} == want
    for r in got:
        assert r.suspect == (r.label != r.predicted) and (r.label in feat.FLOWER_CLASSES or r.label_probability == 0)
    assert sum(not r.suspect for r in got) > max(Counter(r.label for r in got).values())


def test_a_photo_never_judges_itself(spark, tables_dir, tmp_path):
    """One photo with a label and one with an unknown one: nothing is left to learn from for the first."""
    photos = table(spark, tables_dir, "image_files").where(F.col("path").contains("/flowers/")).orderBy("path").limit(1)
    manifest = table(spark, tables_dir, "class_manifest").where(feat.first_annotation() == "tulips").limit(1)
    path = photos.first().path
    photos.write.parquet(f"{tmp_path}/image_files.parquet")
    manifest.withColumn("imageGcsUri", F.lit(path)).write.parquet(f"{tmp_path}/class_manifest.parquet")
    row = retraining.photo_label_review(spark, str(tmp_path)).first()
    assert (row.label, row.predicted, row.suspect) == ("tulips", "daisy", True) and row.label_probability == pytest.approx(0.2)


def test_review_models_equal_models_fitted_one_by_one(spark):
    """Classifiers that are fitted together, each without one part of the rows, are those that MLlib fits alone."""
    rng, rows = random.Random(5), []
    for i in range(300):
        x = [rng.gauss(0, 1) for _ in range(4)] + [1.0]
        rows.append((x, int(x[0] + rng.gauss(0, 1) > 0) + int(x[1] > 1), i % 4))
    examples = spark.createDataFrame(rows, "features array<double>, label_index int, part int")
    for part, model in zip((3, 1), fit_softmax(examples, 3, [1e-2, 1e-2], [3, 1], tol=1e-12)):
        kept = tr.with_vector(examples.where(F.col("part") != part)).withColumn("label", F.col("label_index"))
        want = tr.softmax_classifier(reg_param=1e-2).setTol(1e-12).fit(kept)
        assert np.allclose(model.stages[-1].coefficientMatrix.toArray(), want.coefficientMatrix.toArray(), atol=1e-3)
        assert np.allclose(model.stages[-1].interceptVector, want.interceptVector, atol=1e-3)
