"""Batch scoring: apply a model to a table, cut probabilities, save and reload models.

Models are MLlib ``PipelineModel`` objects.  ``LinearScorer`` is a
fixed-weight logistic model written as Spark SQL expressions, so a known
model can be scored, saved in the MLlib format and reloaded like a fitted
one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import fs


class LinearScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Logistic model with fixed weights: ``p = 1 / (1 + exp(-(b + sum w_i * x_i)))``.

    Each ``x_i`` is a Spark SQL expression over the input columns, so the
    whole model runs inside whole-stage code generation.
    """

    intercept = Param(Params._dummy(), "intercept", "bias term", typeConverter=TypeConverters.toFloat)
    expressions = Param(Params._dummy(), "expressions", "SQL feature expressions",
                        typeConverter=TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "weight of each expression", typeConverter=TypeConverters.toListFloat)
    outputCol = Param(Params._dummy(), "outputCol", "probability column", typeConverter=TypeConverters.toString)

    def __init__(self, intercept: float = 0.0, expressions: Sequence[str] = (), weights: Sequence[float] = (),
                 outputCol: str = "probability"):
        super().__init__()
        self._setDefault(intercept=0.0, expressions=[], weights=[], outputCol="probability")
        self._set(intercept=intercept, expressions=list(expressions), weights=list(weights), outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        z = F.lit(self.getOrDefault(self.intercept))
        for expr, w in zip(self.getOrDefault(self.expressions), self.getOrDefault(self.weights)):
            z = z + F.lit(w) * F.expr(expr).cast("double")
        return dataset.withColumn(self.getOrDefault(self.outputCol), F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


def positive_probability(df: DataFrame, col: str = "probability") -> DataFrame:
    """Replace a probability vector by the probability of class 1; doubles pass through."""
    if isinstance(df.schema[col].dataType, VectorUDT):
        return df.withColumn(col, vector_to_array(F.col(col))[1])
    return df


def apply_threshold(scored: DataFrame, probability_col: str = "probability", threshold: float = 0.5,
                    keep_original_columns: bool = True, positive=1, negative=0,
                    label_col: str = "predicted_label") -> DataFrame:
    """Add ``label_col`` = positive when probability >= threshold (0.0 is a real threshold)."""
    out = scored.withColumn(label_col, F.when(F.col(probability_col) >= F.lit(float(threshold)), F.lit(positive))
                            .otherwise(F.lit(negative)))
    if not keep_original_columns:
        out = out.select(probability_col, label_col)
    return out


def predict_table(model, df: DataFrame, keep: Sequence[str], threshold: float = 0.5,
                  destination: str | None = None, destination_path: str | None = None) -> DataFrame:
    """Score ``df``; return ``keep`` columns, ``probability`` and ``predicted_label``.

    With a non-empty ``destination``, the result is also stored as that table
    (replacing it) and read back from it; an empty name writes nothing.
    """
    scored = positive_probability(model.transform(df), "probability")
    out = apply_threshold(scored.select(*keep, "probability"), "probability", threshold)
    if destination:
        writer = out.write.mode("overwrite").format("parquet")
        if destination_path:
            writer = writer.option("path", destination_path)
        writer.saveAsTable(destination)
        return df.sparkSession.table(destination)
    return out


def save_model(spark: SparkSession, model, root: str, name: str, version: int | str = 1,
               replace: bool = False) -> str:
    """Save under ``root/name/version``; an existing version is kept unless ``replace``."""
    path = f"{root.rstrip('/')}/{name}/{version}"
    if fs.exists(spark, path) and not replace:
        return path
    if not isinstance(model, PipelineModel):
        model = PipelineModel(stages=[model])
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a model saved by ``save_model``."""
    return PipelineModel.load(path)
