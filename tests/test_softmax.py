"""Softmax classifiers that share every read of their examples."""

import random

import numpy as np

from tessera.operators import scoring, softmax
from tessera.operators import training as tr


def test_a_search_reads_the_examples_as_often_as_one_fit(spark, tmp_path, monkeypatch):
    rng, rows, reads = random.Random(4), [], []
    for _ in range(300):
        x = [rng.gauss(0, 1), rng.gauss(5, 3), 0.5]
        rows.append((x, int(x[0] + rng.gauss(0, 1) > 0)))
    examples = spark.createDataFrame(rows, "features array<double>, label_index int")
    summed = softmax._summed
    monkeypatch.setattr(softmax, "_summed", lambda *args: reads.append(1) or summed(*args))
    penalties = [1e-3, 1e-2, 1e-1, 1.0]
    models = softmax.fit_softmax(examples, 2, penalties)
    assert len(reads) <= 30
    vectors = tr.with_vector(examples).withColumnRenamed("label_index", "label")
    for penalty, model in zip(penalties, models):
        want = tr.softmax_classifier(reg_param=penalty).fit(vectors)
        assert np.allclose(model.stages[-1].coefficientMatrix.toArray(), want.coefficientMatrix.toArray(), atol=5e-3)
    loaded = scoring.load_model(scoring.save_model(spark, models[0], str(tmp_path), "softmax"))
    assert loaded.transform(vectors).select("probability").collect() == models[0].transform(vectors).select("probability").collect()
