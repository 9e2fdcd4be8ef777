"""Evaluate how well logged scores predict purchases.

Reports are computed from `score_histogram`, which has at most 10,001 rows (one per possible
score). This gives exact metrics without sorting the sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.functions.scoring import SCORE_SCALE, score_bin, score_to_fixed_point
from sessionscore.functions.statistics import area_under_curve, total
from sessionscore.operators.events import drop_null_sessions

CALIBRATION_BINS = 10

# Clip scores by this margin to avoid infinite log loss at 0 and 1.
SCORE_MARGIN = 0.0001


def is_purchase_outcome() -> Column:
    """Return whether the outcome is exactly ``purchase``, or null if the outcome is null."""
    return F.col("outcome") == "purchase"


def peak_scores(decision_log: DataFrame) -> DataFrame:
    """Return the maximum logged ``intent_score`` for each non-null session."""
    max_score = F.max("intent_score").alias("intent_score")
    return drop_null_sessions(decision_log).groupBy("user_session").agg(max_score)


def scored_sessions(decision_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute `peak_scores` with a ``bought`` flag, using one aggregation to avoid a join."""
    scores = decision_log.select(
        "user_session", "intent_score", F.lit(False).alias("bought")
    )
    buyers = outcomes.filter(is_purchase_outcome()).select(
        "user_session", F.lit(True).alias("bought")
    )
    return (
        drop_null_sessions(scores.unionByName(buyers, allowMissingColumns=True))
        .groupBy("user_session")
        .agg(
            F.max("intent_score").alias("intent_score"),
            F.bool_or("bought").alias("bought"),
        )
        .filter(F.isnotnull("intent_score"))
    )


def score_histogram(decision_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count ``sessions`` and ``positives`` (sessions with a purchase) per peak session score."""
    return (
        scored_sessions(decision_log, outcomes)
        .groupBy("intent_score")
        .agg(F.count("*").alias("sessions"), F.count_if("bought").alias("positives"))
    )


def calibration_report(
    histogram: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean score and purchase rate per score bin. They match for a calibrated model."""
    return histogram.groupBy(
        score_bin("intent_score", num_bins).alias("score_bin")
    ).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("positives").alias("positives"),
        (F.sum(F.col("intent_score") * F.col("sessions")) / F.sum("sessions")).alias(
            "mean_score"
        ),
        (F.sum("positives") / F.sum("sessions")).alias("purchase_rate"),
    )


def ranking_quality(histogram: DataFrame) -> DataFrame:
    """Return a single row with the AUC, Brier score and log loss of the session scores."""
    score = F.col("intent_score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    clipped = F.greatest(F.lit(SCORE_MARGIN), F.least(score, F.lit(1 - SCORE_MARGIN)))
    squared_error = positives * (1 - score) ** 2 + negatives * score**2
    loss = -positives * F.log(clipped) - negatives * F.log1p(-clipped)
    return (
        histogram.withColumn("negatives", F.col("sessions") - positives)
        .withColumn("so_far", F.sum(negatives).over(Window.orderBy(score)))
        .agg(
            total("sessions").alias("sessions"),
            total("positives").alias("positives"),
            area_under_curve("positives", "negatives", "so_far").alias("auc"),
            (F.sum(squared_error) / F.sum("sessions")).alias("brier"),
            (F.sum(loss) / F.sum("sessions")).alias("log_loss"),
        )
    )


def threshold_sweep(histogram: DataFrame) -> DataFrame:
    """Compute targeted sessions, precision and recall at score thresholds 0%, 1%, ..., 100%."""
    score_pct = F.floor(score_to_fixed_point("intent_score") * 100 / SCORE_SCALE).alias(
        "threshold_pct"
    )
    thresholds = histogram.sparkSession.range(101, numPartitions=1).toDF(
        "threshold_pct"
    )
    bin_counts = (
        histogram.select(score_pct, "sessions", "positives")
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(total("sessions").alias("sessions"), total("positives").alias("positives"))
    )
    running_window = Window.orderBy(F.desc("threshold_pct"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    targeted = F.sum("sessions").over(running_window)
    buyers = F.sum("positives").over(running_window)
    return bin_counts.select(
        F.col("threshold_pct").cast("int"),
        targeted.alias("targeted"),
        buyers.alias("buyers"),
        F.try_divide(buyers, targeted).alias("precision"),
        F.try_divide(buyers, F.sum("positives").over(full_window)).alias("recall"),
    )
