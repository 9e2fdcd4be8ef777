"""Calibrate scores to observed purchase rates with isotonic regression."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.functions.scoring import SCORE_SCALE, score_to_fixed_point
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.scratch import materialize


def fit_calibration(histogram: DataFrame) -> DataFrame:
    """Fit an isotonic regression to a score histogram and add its prediction as ``probability``."""
    rates = materialize(histogram, "histogram").withColumn(
        "rate", F.col("positives") / F.col("sessions")
    )
    regression = IsotonicRegression(
        featuresCol="intent_score",
        labelCol="rate",
        weightCol="sessions",
        predictionCol="probability",
    )
    return regression.fit(rates).transform(rates).drop("rate")


def apply_calibration(decisions: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add the calibrated ``probability`` for each decision's score.

    A score missing from ``calibration`` uses the next lower score, or the lowest if none is lower.
    """
    scaled_score = score_to_fixed_point("intent_score")
    score_window = Window.orderBy("intent_score")
    range_start = F.when(F.row_number().over(score_window) > 1, scaled_score).otherwise(
        0
    )
    range_end = F.lead(scaled_score, 1, SCORE_SCALE + 1).over(score_window) - 1
    score_lookup = calibration.select(
        F.sequence(range_start, range_end).alias("span"), "probability"
    ).select(F.explode("span").alias("_points"), "probability")
    keyed_decisions = decisions.withColumn("_points", scaled_score)
    return lookup_join(keyed_decisions, score_lookup, ["_points"], "left").drop(
        "_points"
    )
