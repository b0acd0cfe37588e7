"""Fit MLlib models on features defined as SQL expressions."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.operators.frames import cached

# Keeps coefficients finite under perfect separation, e.g. when a storm determines the outcome.
_RIDGE_PENALTY = 1e-3


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(f"double({feature})" for feature in features)
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))


def glm_predictions(
    train_df: DataFrame, df: DataFrame, features: Sequence[str], **options: str
) -> DataFrame:
    """Fit a generalized linear model to `train_df.label` and add a `prediction` column to `df`.

    `options`, such as `family`, are passed to MLlib. If all labels are equal, fitting is skipped
    and the prediction is that label, or 0 if there are no labels.
    """
    with cached(_with_feature_vector(train_df, features)) as examples:
        min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return df.withColumn("prediction", F.lit(float(min_label or 0)))
        model = GeneralizedLinearRegression(
            regParam=_RIDGE_PENALTY, tol=1e-3, **options
        ).fit(examples)
    return model.transform(_with_feature_vector(df, features)).drop("features")


def standardized_clusters(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add a zero-based k-means `cluster`, using features standardized to mean 0 and variance 1.

    `df` is read three times, so it should be materialized.
    """
    moments = df.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}))" for x in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return df.withColumn("cluster", F.lit(0))
    scaled_features = [
        f"({feature} - {mean!r}D) / {stddev!r}D"
        for feature, (mean, stddev) in zip(features, moments)
        if stddev
    ]
    points = _with_feature_vector(df, scaled_features)
    model = KMeans(k=k, seed=1, maxIter=100, tol=1e-3, predictionCol="cluster").fit(
        points
    )
    return model.transform(points).drop("features")
