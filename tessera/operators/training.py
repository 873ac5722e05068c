"""Model training on MLlib: pipelines, candidate searches and training history.

Feature preparation is part of each pipeline (SQL transformers, indexers,
encoders), so a saved model carries everything it needs to score raw rows,
including a text model's vocabulary.  Fits run on Spark's data-parallel
optimisers; nothing is collected except bounded artefacts such as a
vocabulary list or per-iteration losses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.feature import (CountVectorizerModel, Imputer, OneHotEncoder, SQLTransformer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.text import tokens_sql


# ---------------------------------------------------------------- sessions

SESSION_PREP_SQL = """
SELECT *, concat('v:', os) AS os_cat, concat('v:', country) AS country_cat,
       CASE WHEN is_mobile IS NULL THEN 'null' WHEN is_mobile THEN 'true' ELSE 'false' END AS mobile_cat,
       CAST(pageviews AS DOUBLE) AS pageviews_num, log1p(CAST(greatest(pageviews, 0) AS DOUBLE)) AS pageviews_log
FROM __THIS__"""


def session_pipeline(max_iter: int = 100, reg_param: float = 1e-4, extra: Mapping[str, str] | None = None) -> Pipeline:
    """Logistic regression on the session features.

    Text categories (including '' and values unseen in training) are indexed
    with an extra slot for unknowns and one-hot encoded; a null ``is_mobile``
    is its own category; page views enter raw and as ``log1p``.  ``extra`` maps
    names of further numeric features to SQL expressions that are never null.
    """
    cats, extra = ["os_cat", "country_cat", "mobile_cat"], dict(extra or {})
    more = [SQLTransformer(statement="SELECT *, " + ", ".join(
        f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in extra.items()) + " FROM __THIS__")] if extra else []
    return Pipeline(stages=[
        SQLTransformer(statement=SESSION_PREP_SQL), *more,
        StringIndexer(inputCols=cats, outputCols=[c + "_idx" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[c + "_idx" for c in cats], outputCols=[c + "_vec" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[c + "_vec" for c in cats] + ["pageviews_num", "pageviews_log", *extra],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param),
    ])


def positive_probability(scored: DataFrame, out_col: str = "probability") -> DataFrame:
    """Probability of class 1 from an MLlib probability vector."""
    return scored.withColumn(out_col, vector_to_array(F.col("probability"))[1])


def class_probabilities(scored: DataFrame, out_col: str = "probabilities") -> DataFrame:
    """The probability vector as ``array<double>``."""
    return scored.withColumn(out_col, vector_to_array(F.col("probability")))


def objective_history(model: PipelineModel) -> list[float]:
    """Training loss per iteration of the pipeline's final (logistic) stage."""
    last = model.stages[-1]
    if hasattr(last, "summary") and last.hasSummary:
        return list(last.summary.objectiveHistory)
    return []


def history_rows(spark: SparkSession, losses: Sequence[float], metric: str = "loss") -> DataFrame:
    """``(metric, epoch, value)`` rows of a loss history (bounded by the iteration count)."""
    return spark.createDataFrame([(metric, i, float(v)) for i, v in enumerate(losses)],
                                 "metric string, epoch int, value double")


# ---------------------------------------------------------------- flat tables

def tabular_pipeline(estimator, categorical: Sequence[str], numeric: Sequence[str],
                     label_col: str | None = "label") -> Pipeline:
    """Impute numeric columns (median), index and encode categorical ones, assemble, fit ``estimator``."""
    cat_cols = [c + "_cat" for c in categorical]
    prep = SQLTransformer(statement="SELECT *, " + ", ".join(
        [f"coalesce(CAST({c} AS STRING), 'null') AS {c}_cat" for c in categorical]
        + [f"CAST({c} AS DOUBLE) AS {c}_num" for c in numeric]) + " FROM __THIS__")
    num_cols = [c + "_num" for c in numeric]
    stages = [prep,
              Imputer(inputCols=num_cols, outputCols=[c + "_imp" for c in num_cols], strategy="median"),
              StringIndexer(inputCols=cat_cols, outputCols=[c + "_idx" for c in cat_cols], handleInvalid="keep"),
              OneHotEncoder(inputCols=[c + "_idx" for c in cat_cols], outputCols=[c + "_vec" for c in cat_cols],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[c + "_vec" for c in cat_cols] + [c + "_imp" for c in num_cols],
                              outputCol="features", handleInvalid="keep")]
    return Pipeline(stages=[*stages, estimator])


def classifier_candidates(n_classes: int, seed: int = 42) -> dict[str, Estimator]:
    """A linear model, a random forest and boosted trees (one-vs-rest beyond two classes)."""
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=seed)
    return {
        "logistic_regression": LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                                                  regParam=1e-3),
        "random_forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50,
                                                maxDepth=8, seed=seed),
        "boosted_trees": gbt if n_classes <= 2 else OneVsRest(classifier=gbt, featuresCol="features",
                                                               labelCol="label", parallelism=4),
    }


def regressor_candidates(seed: int = 42) -> dict[str, Estimator]:
    """A linear model, a random forest and boosted trees for a numeric target."""
    return {
        "linear_regression": LinearRegression(featuresCol="features", labelCol="label", regParam=1e-3),
        "random_forest": RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=50,
                                               maxDepth=8, seed=seed),
        "boosted_trees": GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4,
                                      seed=seed),
    }


# ---------------------------------------------------------------- vectors of pixels and text

def nominal_label(col: str, n_classes: int) -> F.Column:
    """A label column that tells MLlib how many classes exist, seen in training or not."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes, "name": col}}
    return F.col(col).cast("double").alias(col, metadata=meta)


def with_vector(df: DataFrame, array_col: str = "features") -> DataFrame:
    """``array<double>`` features -> MLlib vector column of the same name."""
    return df.withColumn(array_col, array_to_vector(F.col(array_col)))


def softmax_classifier(max_iter: int = 100, reg_param: float = 1e-3) -> LogisticRegression:
    """Multinomial logistic regression: a linear softmax classifier."""
    return LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                              maxIter=max_iter, regParam=reg_param)


def text_pipeline(vocabulary: Sequence[str], max_iter: int = 100, reg_param: float = 1e-2,
                  length: int | None = None) -> Pipeline:
    """Raw text -> all tokens, or the first ``length`` -> token presence over the fixed vocabulary -> softmax.

    Presence (not counts) without standardisation keeps rare one-off tokens
    from dominating the weights.  The vocabulary is stored in the model, so
    the saved model scores raw strings.
    """
    tokens = tokens_sql("text") if length is None else f"slice({tokens_sql('text')}, 1, {length})"
    tokenize = SQLTransformer(statement=f"SELECT *, {tokens} AS tokens FROM __THIS__")
    presence = CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol="tokens", outputCol="features",
                                                    binary=True)
    softmax = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                                 maxIter=max_iter, regParam=reg_param, standardization=False)
    return Pipeline(stages=[tokenize, presence, softmax])
