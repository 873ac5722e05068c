"""Softmax classifiers that are fitted together, for searches over penalties and for cross-validation.

Every classifier minimises what MLlib's multinomial ``LogisticRegression`` does: the mean log loss plus an L2
penalty on the coefficients of standardised features.  All of them take each step with one read of the
examples, in which the tasks add up losses and gradients as matrix products.  The steps are taken in
coordinates where the features are uncorrelated, which brings a fit nearer to the minimum in as many steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Generator, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_dir, ship_package

ROWS = 1024
BLOCK = 64
MEMORY = 10
#: Assumed second derivative of the log loss by a score.  It changes how fast the minimum is reached, not where it lies.
CURVATURE = 0.05


def _binary(values: np.ndarray) -> pa.Array:
    """One binary value for every row of a matrix."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (values.itemsize * values.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _pack(rows: DataFrame) -> DataFrame:
    """The examples ``features, label, part`` written once, with features as 32-bit floats."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                values = part.column(0).flatten().to_numpy().astype(np.float32).reshape(len(part), -1)
                yield pa.RecordBatch.from_arrays([_binary(values), part.column(1), part.column(2)], ["features", "label", "part"])

    ship_package(rows.sparkSession)
    path = fresh_dir(rows.sparkSession, "examples")
    schema = "features binary, label int, part int"
    rows.mapInArrow(run, schema).write.option("compression", "uncompressed").parquet(path)
    # As many tasks as there are cores, so the number of partial sums does not grow with the examples.
    return rows.sparkSession.read.schema(schema).parquet(path).coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def _matrices(batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, labels and parts of at most ``ROWS`` examples at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            packed = rows.column(0)
            _, offsets, data = packed.buffers()
            bounds = np.frombuffer(offsets, np.int32)[packed.offset:packed.offset + len(packed) + 1]
            x = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]].view(np.float32).reshape(len(rows), -1)
            yield x, rows.column(1).to_numpy(), rows.column(2).to_numpy()


def _summed(examples: DataFrame, add: Callable[[Iterator], np.ndarray | None]) -> np.ndarray:
    """The sum over all tasks of the array that ``add`` makes of a task's matrices."""
    def run(batches):
        total = add(_matrices(batches))
        if total is not None:
            yield pa.RecordBatch.from_arrays([_binary(total.astype(np.float64).reshape(1, -1))], ["total"])

    totals = examples.mapInArrow(run, "total binary").collect()
    if not totals:
        raise ValueError("there are no examples to learn from")
    return sum(np.frombuffer(r.total, np.float64) for r in totals)


def _moments(examples: DataFrame, n_parts: int, n_classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per part: the examples of each class, and the sums of all features and of their squares."""
    def add(matrices):
        total = None
        for x, label, part in matrices:
            total = np.zeros((n_parts, n_classes + 2 * x.shape[1])) if total is None else total
            for p in np.unique(part):
                own = x[part == p].astype(np.float64)
                total[p] += np.concatenate([np.bincount(label[part == p], minlength=n_classes), own.sum(0), (own * own).sum(0)])
        return total

    total = _summed(examples, add).reshape(n_parts, -1)
    return total[:, :n_classes], *np.split(total[:, n_classes:], 2, axis=1)


def _correlations(examples: DataFrame, mean: np.ndarray, scale: np.ndarray, n: float) -> np.ndarray:
    """The features' correlation matrix; Spark adds up the tasks' matrices in blocks of rows."""
    mean, scale = mean.astype(np.float32), scale.astype(np.float32)

    def products(batches):
        total = np.zeros((len(mean), len(mean)), np.float32)
        for x, _, _ in _matrices(batches):
            z = (x - mean) * scale
            total += z.T @ z
        for at in range(0, len(total), BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), _binary(total[at:at + BLOCK].reshape(1, -1))], ["block", "total"])

    def add(table):
        total = sum(np.frombuffer(v.as_buffer(), np.float32) for v in table.column("total"))
        return pa.table({"block": table.column("block").slice(0, 1), "total": _binary(total.reshape(1, -1))})

    schema = "block int, total binary"
    blocks = examples.mapInArrow(products, schema).groupBy("block").applyInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.total, np.float32) for r in sorted(blocks, key=lambda r: r.block)]).reshape(len(mean), -1) / n


def minimise(x: np.ndarray, max_iter: int, tol: float) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """L-BFGS for a convex function: yields points, is sent the value and gradient there, and returns the minimum.

    It ends when the squared gradient is below ``tol`` times the value, or after ``max_iter`` steps."""
    value, slope = yield x
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        if slope @ slope <= tol * value:
            break
        way, used = -slope, []
        for s, y in reversed(pairs):
            used.append((s @ way) / (s @ y))
            way = way - used[-1] * y
        if pairs:
            s, y = pairs[-1]
            way = way * ((s @ y) / (y @ y))
        for (s, y), a in zip(pairs, reversed(used)):
            way = way + (a - (y @ way) / (s @ y)) * s
        step = 1.0
        while True:
            new_value, new_slope = yield x + step * way
            if new_value <= value + 1e-4 * step * (slope @ way):
                break
            step /= 2
            if step < 1e-6:
                return x
        s, y = step * way, new_slope - slope
        if s @ y > 0:
            pairs = [*pairs, (s, y)][-MEMORY:]
        x, value, slope = x + s, new_value, new_slope
    return x


def fit_softmax(rows: DataFrame, n_classes: int, penalties: Sequence[float], held_out: Sequence[int] | None = None,
                max_iter: int = 100, tol: float = 1e-6) -> list[PipelineModel]:
    """One softmax classifier for each penalty, as MLlib models.

    ``rows`` has ``features`` (array of doubles), ``label_index`` and, with ``held_out``, an integer ``part``:
    the classifier at position i then learns from all parts but ``held_out[i]``.
    """
    parts = sorted(set(held_out or ()))
    # Parts that every classifier learns from count as one, number 0.
    part = F.array_position(F.lit(parts), F.col("part")) if parts else F.lit(0)
    examples = _pack(rows.select("features", F.col("label_index").cast("int"), part.cast("int")))
    left_out = np.array([parts.index(p) + 1 for p in held_out] if parts else [-1] * len(penalties))
    classes, sums, squares = _moments(examples, len(parts) + 1, n_classes)
    width, n_models = sums.shape[1], len(penalties)

    def spread(kept):
        """Number of examples, means and inverse standard deviations (0 for a constant feature)."""
        n = classes[kept].sum()
        mean = sums[kept].sum(0) / n
        variance = np.maximum(squares[kept].sum(0) / n - mean ** 2, 0) * n / max(n - 1, 1)
        return n, mean, np.where(variance > 1e-12, 1 / np.sqrt(np.maximum(variance, 1e-12)), 0)

    n_all, centre, scale_all = spread(np.full(len(classes), True))
    values, axes = np.linalg.eigh(_correlations(examples, centre, scale_all, n_all).astype(np.float64))
    kept = [np.arange(len(classes)) != p for p in left_out]
    n, means, scales = (np.array(v) for v in zip(*map(spread, kept)))
    stretch = 1 / np.sqrt(CURVATURE * np.maximum(values, 0) + np.array(penalties)[:, None])

    def coefficients(i, x):
        """Coefficients of the standardised features, and intercepts for features less ``centre``."""
        x = x.reshape(n_classes, width + 1)
        weights = (x[:, :-1] * stretch[i]) @ axes.T
        return weights, x[:, -1] / np.sqrt(CURVATURE) - weights * scales[i] @ (means[i] - centre)

    def evaluate(points):
        """Value and gradient of each classifier's function at its point, by one read of the examples."""
        found = {i: coefficients(i, x) for i, x in points.items()}
        which = np.array(list(points))
        weights = np.concatenate([w * scales[i] for i, (w, _) in found.items()]).T.astype(np.float32)
        shift = np.concatenate([b for _, b in found.values()]).astype(np.float32)
        middle, out = centre.astype(np.float32), left_out[which]

        def add(matrices):
            total = None
            for x, label, part in matrices:
                x, row = x - middle, np.arange(len(x))
                score = (x @ weights + shift).reshape(len(x), len(out), n_classes)
                score -= score.max(2, keepdims=True)
                p = np.exp(score)
                all_classes = p.sum(2)
                learns = part[:, None] != out
                loss = ((np.log(all_classes) - score[row, :, label]) * learns).sum(0, np.float64)
                p /= all_classes[:, :, None]
                p[row, :, label] -= 1
                p *= learns[:, :, None]
                p = p.reshape(len(x), -1)
                new = np.concatenate([loss, p.sum(0, np.float64), (p.T @ x).ravel()])
                total = new if total is None else total + new
            return total

        loss, by_shift, by_weight = np.split(_summed(examples, add), [len(out), len(out) * (1 + n_classes)])
        by_shift, by_weight = by_shift.reshape(-1, n_classes), by_weight.reshape(-1, n_classes, width)
        results = {}
        for k, i in enumerate(points):
            w = found[i][0]
            by_w = (by_weight[k] - by_shift[k][:, None] * (means[i] - centre)) * scales[i] / n[i] + penalties[i] * w
            slope = np.column_stack([(by_w @ axes) * stretch[i], by_shift[k] / n[i] / np.sqrt(CURVATURE)])
            results[i] = (loss[k] / n[i] + penalties[i] / 2 * (w * w).sum(), slope.ravel())
        return results

    searches = [minimise(np.zeros(n_classes * (width + 1)), max_iter, tol) for _ in range(n_models)]
    points, best = {i: next(s) for i, s in enumerate(searches)}, {}
    while points:
        for i, result in evaluate(points).items():
            try:
                points[i] = searches[i].send(result)
            except StopIteration as end:
                best[i] = end.value
                del points[i]
    models = []
    for i in range(n_models):
        weights, shift = coefficients(i, best[i])
        weights = weights * scales[i]
        models.append(softmax_model(rows, weights, shift - weights @ centre))
    return models


def softmax_model(rows: DataFrame, weights: np.ndarray, intercepts: np.ndarray) -> PipelineModel:
    """An MLlib model with these coefficients (classes by features), which saves and scores as any other."""
    sc = rows.sparkSession.sparkContext
    matrix = DenseMatrix(*weights.shape, weights.ravel(order="F"))
    java = JavaWrapper._new_java_obj("org.apache.spark.ml.classification.LogisticRegressionModel",
                                     f"softmax_{uuid.uuid4().hex[:12]}", _py2java(sc, matrix), _py2java(sc, DenseVector(intercepts - intercepts.mean())), len(weights), True)
    return PipelineModel(stages=[LogisticRegressionModel(java)])
