"""Shopper behaviour analytics: funnels, hesitation, time to purchase and semantic drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.functions.scoring import (
    MEDIUM_SCORE_THRESHOLD,
    Weights,
    action_weight,
)
from sessionscore.functions.times import WINDOW, shift_timestamp, window_start
from sessionscore.functions.vectors import cosine, l2_norm, vector_mean, vector_sum
from sessionscore.operators.catalogue import vector_width
from sessionscore.operators.decisions import score_from_features
from sessionscore.operators.events import (
    attach_vectors,
    drop_null_sessions,
    exclude_purchases,
    complete_events,
    is_type,
)
from sessionscore.operators.features import session_minutes
from sessionscore.operators.skew import lookup_join

MIN_HESITATION_VIEWS = 2

_JOURNEY_KEY = ["user_session", "product_id"]


def _event_time_if_type(event_type: str) -> Column:
    return F.when(is_type(event_type), F.col("event_ts"))


def conversion_funnel(history: DataFrame) -> DataFrame:
    """Count the journeys per category that reach the view, cart and purchase stages in order.

    A journey is one session's events for one product. Equal timestamps count as in order.
    """
    journeys = (
        complete_events(history)
        .groupBy(*_JOURNEY_KEY)
        .agg(
            F.min("category_code").alias("category_code"),
            F.min(_event_time_if_type("view")).alias("first_view"),
            F.max(_event_time_if_type("purchase")).alias("last_purchase"),
        )
        .filter(F.isnotnull("first_view"))
    )
    # Deduplication limits a journey to one cart event per second, regardless of traffic volume.
    carts = complete_events(history.filter(is_type("cart"))).select(
        *_JOURNEY_KEY, "event_ts"
    )
    cart_ts_after_view = F.when(
        F.col("event_ts") >= F.col("first_view"), F.col("event_ts")
    )
    return (
        journeys.join(carts.distinct(), _JOURNEY_KEY, "left")
        .groupBy(*journeys.columns)
        .agg(F.min(cart_ts_after_view).alias("first_cart"))
        .groupBy("category_code")
        .agg(
            F.count("*").alias("viewed"),
            F.count("first_cart").alias("carted"),
            F.count_if(F.col("last_purchase") >= F.col("first_cart")).alias(
                "purchased"
            ),
        )
        .withColumn("conversion", F.col("purchased") / F.col("viewed"))
    )


def hesitation_signals(
    raw_events: DataFrame, min_views: int = MIN_HESITATION_VIEWS
) -> DataFrame:
    """Find products that a session views repeatedly but never buys. Events are deduplicated."""
    events = complete_events(
        raw_events.filter(is_type("view", "cart", "remove_from_cart", "purchase"))
    )
    return (
        events.select(*_JOURNEY_KEY, "event_type", "event_ts")
        .distinct()
        .groupBy(*_JOURNEY_KEY)
        .agg(
            F.count_if(is_type("view")).alias("views"),
            F.count_if(is_type("cart")).alias("carts"),
            F.count_if(is_type("remove_from_cart")).alias("removals"),
            F.min(_event_time_if_type("view")).alias("first_view"),
            F.max(_event_time_if_type("view")).alias("last_view"),
            F.bool_or(is_type("purchase")).alias("bought"),
        )
        .filter((F.col("views") >= min_views) & ~F.col("bought"))
        .drop("bought")
    )


def purchase_lead_time(
    raw_events: DataFrame,
    vectors: DataFrame,
    weights: Weights,
    min_score: float = MEDIUM_SCORE_THRESHOLD,
) -> DataFrame:
    """Compute the time from the end of each buyer's first flagged minute to the first purchase."""
    is_flagged = (F.col("depth") > 0) & (score_from_features(weights) >= min_score)
    buyers = (
        session_minutes(raw_events, vectors)
        .groupBy("user_session")
        .agg(
            F.min("purchased_at").alias("purchased_at"),
            F.min(F.when(is_flagged, shift_timestamp("window_start", WINDOW))).alias(
                "flagged_at"
            ),
        )
        .filter(F.isnotnull("purchased_at"))
    )
    pre_purchase_flag_ts = F.when(
        F.col("flagged_at") <= F.col("purchased_at"), F.col("flagged_at")
    )
    return buyers.withColumn("flagged_at", pre_purchase_flag_ts).withColumn(
        "lead_seconds", F.unix_seconds("purchased_at") - F.unix_seconds("flagged_at")
    )


def semantic_drift(raw_events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute cosine similarity of product centroids in a session's consecutive active minutes."""
    width = vector_width(vectors)
    # Cosine similarity is scale-invariant, so the vector sum can replace the mean.
    minutes = (
        attach_vectors(complete_events(raw_events), vectors)
        .groupBy("user_session", window_start("event_ts").alias("window_start"))
        .agg(F.count("*").alias("depth"), vector_sum("prod_vec", width).alias("centre"))
    )
    # Each session partition has at most 1,440 rows per day, regardless of its event count.
    session_window = Window.partitionBy("user_session").orderBy("window_start")
    return (
        minutes.withColumn("previous_start", F.lag("window_start").over(session_window))
        .withColumn("previous", F.lag("centre").over(session_window))
        .withColumn("similarity", cosine("centre", "previous"))
        .drop("centre", "previous")
    )


def session_embeddings(raw_events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each session's embedding as the action-weighted mean of its product vectors.

    ``focus`` is 1 when all vectors have the same direction and decreases as they diverge.
    """
    width = vector_width(vectors)
    norm = l2_norm("vector").alias("norm")
    products = vectors.select(F.col("word").alias("product_id"), "vector", norm)
    sessions = (
        lookup_join(
            exclude_purchases(drop_null_sessions(raw_events)), products, ["product_id"]
        )
        .withColumn("weight", action_weight("event_type"))
        .groupBy("user_session")
        .agg(
            F.sum("weight").alias("total_weight"),
            vector_mean("vector", width, "weight").alias("embedding"),
            (F.sum(F.col("norm") * F.col("weight")) / F.sum("weight")).alias(
                "mean_norm"
            ),
        )
    )
    focus = F.try_divide(l2_norm("embedding"), F.col("mean_norm"))
    return sessions.withColumn("focus", focus).drop("mean_norm")
