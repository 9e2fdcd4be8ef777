"""Derive intent scores, buckets and next best actions from features."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.scoring import (
    HIGH,
    MEDIUM_SCORE_THRESHOLD,
    Weights,
    intent_bucket,
    intent_logit,
    intent_score,
    next_best_action,
)
from sessionscore.functions.times import WINDOW, window_start
from sessionscore.operators.events import scorable_events
from sessionscore.operators.features import feature_sums, window_features
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.scratch import materialize

DECISION_KEY = ("window_start", "user_session")
DECISION_COLUMNS = (
    "window_start",
    "window_end",
    "user_session",
    "cart_value",
    "depth",
    "intent_score",
    "intent_bucket",
    "next_best_action",
)


def score_from_features(weights: Weights, prefix: str = "") -> Column:
    """Compute the intent score from the feature columns with the given prefix."""
    logit = intent_logit(
        f"{prefix}cart_value", f"{prefix}energy", weights, f"{prefix}depth"
    )
    return intent_score(logit)


def with_decision(features: DataFrame, weights: Weights) -> DataFrame:
    """Add ``intent_score``, ``intent_bucket`` and ``next_best_action`` to each feature row."""
    scored = features.withColumn("intent_score", score_from_features(weights))
    bucketed = scored.withColumn("intent_bucket", intent_bucket("intent_score"))
    return bucketed.withColumn("next_best_action", next_best_action("intent_bucket"))


def score_with_preset(
    features: DataFrame, weights: Weights, demo: bool = False
) -> DataFrame:
    """Apply `with_decision`. In demo mode, fall back to the preset if the weights are too small."""
    return with_decision(features, weights.effective(demo))


def score_windows(
    raw_events: DataFrame,
    vectors: DataFrame,
    weights: Weights,
    window_size: timedelta = WINDOW,
) -> DataFrame:
    """Return one decision per window and session, including its ``energy`` feature."""
    features = window_features(scorable_events(raw_events, vectors), window_size)
    return with_decision(features, weights).select(*DECISION_COLUMNS, "energy")


def filter_bucket(decisions: DataFrame, bucket: str = HIGH) -> DataFrame:
    """Filter decisions by their stored ``intent_bucket``."""
    return decisions.filter(F.col("intent_bucket") == bucket)


def decision_feed(decisions: DataFrame) -> DataFrame:
    """Project decisions to the marketing feed schema, dropping internal model columns."""
    bounds = F.struct(
        F.col("window_start").alias("start"), F.col("window_end").alias("end")
    )
    return decisions.select(
        bounds.alias("time_window"),
        "user_session",
        "depth",
        "intent_score",
        "intent_bucket",
        "next_best_action",
    )


def score_explanations(
    raw_events: DataFrame,
    vectors: DataFrame,
    weights: Weights,
    min_score: float = MEDIUM_SCORE_THRESHOLD,
) -> DataFrame:
    """Compute each product's logit contribution for windows scoring at least ``min_score``.

    Few windows qualify, so they are selected first and only their events are shuffled by product.
    """
    events = scorable_events(raw_events, vectors).withColumn(
        "window_start", window_start("event_ts")
    )
    scores = window_features(events).withColumn(
        "intent_score", score_from_features(weights)
    )
    # Use a null-safe join key: the null session is scored too, but would not match in an equi-join.
    session_key = {
        "anonymous": F.isnull("user_session"),
        "session": F.coalesce("user_session", F.lit("")),
    }
    join_keys = ["window_start", *session_key]
    selected_windows = scores.filter(F.col("intent_score") >= min_score).withColumns(
        session_key
    )
    selected_windows = materialize(
        selected_windows.select(*join_keys, "intent_score"), "acted-on"
    )
    return (
        lookup_join(events.withColumns(session_key), selected_windows, join_keys)
        .groupBy(*DECISION_KEY, "product_id", "intent_score")
        .agg(*feature_sums())
        .select(
            *DECISION_KEY,
            "product_id",
            "intent_score",
            F.col("depth").alias("events"),
            (F.col("cart_value") * weights.cart_price_w).alias("cart_term"),
            (F.col("energy") * weights.energy_w).alias("energy_term"),
        )
    )
