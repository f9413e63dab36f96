"""Calibration of model confidence against observed accuracy, using isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.operators.evaluation import CORRECT
from sector_uptake.session import materialize


def fit(verified: DataFrame) -> IsotonicRegressionModel | None:
    """Fit an isotonic regression of correctness on confidence, or return None if there are no verified rows.

    Rows are grouped by confidence first, so a very common value such as 1.0 becomes one weighted point.
    """
    points = materialize(
        verified.groupBy("confidence").agg(
            F.expr(f"avg(double({CORRECT})) as label"), F.count("*").alias("repos")
        )
    )
    if points.isEmpty():
        return None
    return IsotonicRegression(
        featuresCol="confidence", weightCol="repos", predictionCol="calibrated"
    ).fit(points)


def apply(model: IsotonicRegressionModel | None, predictions: DataFrame) -> DataFrame:
    """Add ``calibrated``: linearly interpolated within the fitted range, clamped outside it, null without a model."""
    if model is None:
        return predictions.withColumn("calibrated", F.lit(None).cast("double"))
    return model.transform(predictions)
