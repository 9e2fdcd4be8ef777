"""Compute model features and labels, per session for training and per window for scoring.

Every feature is a sum, so Spark partially aggregates it before the shuffle. Regardless of its
size, a session needs only one small row per task and three values in streaming state.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.functions.scoring import action_weight
from sessionscore.functions.times import WINDOW, shift_timestamp, window_start
from sessionscore.operators.events import (
    attach_energy,
    drop_null_products,
    drop_null_sessions,
    exclude_purchases,
    complete_events,
    is_type,
    typed_events,
)
from sessionscore.operators.skew import lookup_join, collect_sorted_lists
from sessionscore.sources.scratch import materialize

# Maps feature columns to their names in the stored training table.
TRAINING_COLUMN_NAMES = {"energy": "weighted_energy", "cart_value": "cart_price_sum"}


def _conditional_sum(value: Column, condition: Column | None) -> Column:
    return F.sum(
        value if condition is None else F.when(condition, value).otherwise(0.0)
    )


def depth(condition: Column | None = None) -> Column:
    """Return an aggregate that counts events."""
    return F.count("*") if condition is None else F.count_if(condition)


def cart_value(condition: Column | None = None) -> Column:
    """Return an aggregate that sums cart event prices. Cart removals are not subtracted."""
    cart_condition = (
        is_type("cart") if condition is None else is_type("cart") & condition
    )
    return _conditional_sum(F.col("price_val").cast("double"), cart_condition)


def energy(condition: Column | None = None, of: str = "product_energy") -> Column:
    """Return an aggregate that sums each event's product energy times its action weight."""
    return _conditional_sum(F.col(of) * action_weight("event_type"), condition)


def label() -> Column:
    """Return an aggregate that is 1 if any event is a purchase and 0 otherwise."""
    return (F.count_if(is_type("purchase")) > 0).cast("int")


def feature_sums(
    condition: Column | None = None, prefix: str = "", of: str = "product_energy"
) -> list[Column]:
    """Return the ``depth``, ``cart_value`` and ``energy`` aggregates over matching events."""
    return [
        depth(condition).alias(f"{prefix}depth"),
        cart_value(condition).alias(f"{prefix}cart_value"),
        energy(condition, of).alias(f"{prefix}energy"),
    ]


def merged_feature_sums(prefix: str = "") -> list[Column]:
    """Return aggregates that roll up `feature_sums` to a coarser grain."""
    return [
        F.sum(prefix + name).alias(name) for name in ("depth", "cart_value", "energy")
    ]


def is_known_product() -> Column:
    """Return whether the event's product has a vector, after a left join with `attach_energy`."""
    return F.isnotnull("product_energy")


def is_feature_event() -> Column:
    """Return whether the event contributes to training features."""
    return is_known_product() & ~is_type("purchase")


def window_features(
    events: DataFrame,
    window_size: timedelta = WINDOW,
    extra_keys: Sequence[Column] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate scorable events into features per tumbling window and session.

    Events with a null session are grouped as one session. ``extra_keys`` adds grouping keys, and
    ``max_cols`` lists columns whose maximum is included in the output.
    """
    start = window_start("event_ts", window_size).alias("window_start")
    max_aggs = (F.max(name).alias(name) for name in max_cols)
    aggregated = events.groupBy(*extra_keys, start, "user_session").agg(
        *feature_sums(), *max_aggs
    )
    end = shift_timestamp("window_start", window_size).alias("window_end")
    feature_cols = ("cart_value", "depth", "energy")
    return aggregated.select(
        "window_start", end, "user_session", *feature_cols, *max_cols
    )


def window_interactions(
    events: DataFrame, window_size: timedelta = WINDOW
) -> DataFrame:
    """Compute window features with a time-ordered list of products and action weights.

    Intended for inspection: unlike in scoring, row size grows with the window's event count.
    """
    entry = F.struct("product_id", action_weight("event_type").alias("weight"))
    entries = events.withColumns(
        {"window_start": window_start("event_ts", window_size), "entry": entry}
    )
    keys = ["window_start", "user_session"]
    collected = collect_sorted_lists(
        entries, keys, ["event_ts", "entry"], feature_sums()
    )
    return collected.select(
        *keys, F.col("list").alias("interactions"), "depth", "energy", "cart_value"
    )


def session_features(raw_events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute unlabelled training features for each non-null session."""
    events = attach_energy(exclude_purchases(drop_null_sessions(raw_events)), vectors)
    return typed_events(events).groupBy("user_session").agg(*feature_sums())


def session_labels(raw_events: DataFrame) -> DataFrame:
    """Compute the purchase label for each session, ignoring events without a product."""
    return (
        drop_null_products(raw_events)
        .groupBy("user_session")
        .agg(label().alias("label"))
    )


def session_totals(
    raw_events: DataFrame, vectors: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute the features, label and ``extra_aggs`` per non-null session in a single shuffle.

    The left join retains unknown products because purchasing one still sets the label.
    """
    events = typed_events(
        attach_energy(drop_null_sessions(raw_events), vectors, "left")
    )
    # Events without a product must not contribute to the features or the label.
    events = events.withColumn(
        "event_type", F.when(F.isnotnull("product_id"), F.col("event_type"))
    )
    return events.groupBy("user_session").agg(
        *feature_sums(is_feature_event()), label().alias("label"), *extra_aggs
    )


def training_examples(
    raw_events: DataFrame, vectors: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return `session_totals` for sessions with at least one feature event."""
    return session_totals(raw_events, vectors, *extra_aggs).filter(F.col("depth") > 0)


def training_set(totals: DataFrame) -> DataFrame:
    """Build the training table from the output of `session_totals`."""
    examples = totals.filter(F.col("depth") > 0).withColumnsRenamed(
        TRAINING_COLUMN_NAMES
    )
    return examples.select("user_session", *TRAINING_COLUMN_NAMES.values(), "label")


def assemble_features(training_data: DataFrame) -> DataFrame:
    """Add the model input array ``features``: ``[weighted_energy, cart_price_sum]``."""
    return training_data.withColumn(
        "features", F.array(*TRAINING_COLUMN_NAMES.values())
    )


def pre_purchase_training_set(raw_events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build the training table from events strictly before each session's first purchase.

    ``leaked_events`` counts the feature events at or after that purchase, which the standard
    training table includes.
    """
    purchases = complete_events(raw_events.filter(is_type("purchase")))
    first_purchases = purchases.groupBy("user_session").agg(
        F.min("event_ts").alias("bought_at")
    )
    events = complete_events(attach_energy(exclude_purchases(raw_events), vectors))
    is_pre_purchase = F.isnull("bought_at") | (F.col("event_ts") < F.col("bought_at"))
    return (
        lookup_join(
            events,
            materialize(first_purchases, "buyers"),
            ["user_session"],
            "left",
            raw_events,
        )
        .groupBy("user_session", F.isnotnull("bought_at").cast("int").alias("label"))
        .agg(
            *feature_sums(is_pre_purchase),
            depth(~is_pre_purchase).alias("leaked_events"),
        )
        .filter(F.col("depth") > 0)
        .withColumnsRenamed(TRAINING_COLUMN_NAMES)
        .select(
            "user_session",
            "depth",
            *TRAINING_COLUMN_NAMES.values(),
            "label",
            "leaked_events",
        )
    )


def session_minutes(raw_events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute serving features and the first purchase time per non-null session and active minute.

    Minutes containing only unknown products have depth 0.
    """
    events = complete_events(attach_energy(raw_events, vectors, "left"))
    return events.groupBy(
        "user_session", window_start("event_ts").alias("window_start")
    ).agg(
        *feature_sums(is_known_product()),
        F.min(F.when(is_type("purchase"), F.col("event_ts"))).alias("purchased_at"),
    )


def window_examples(raw_events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build labelled one-minute features, excluding windows that end after the first purchase."""
    # Skew is bounded: a session has at most 1,440 rows per day, regardless of its event count.
    bought_at = F.min("purchased_at").over(Window.partitionBy("user_session"))
    minute_features = session_minutes(raw_events, vectors).withColumn(
        "bought_at", bought_at
    )
    is_pre_purchase = F.isnull("bought_at") | (
        shift_timestamp("window_start", WINDOW) <= F.col("bought_at")
    )
    return minute_features.filter(is_pre_purchase & (F.col("depth") > 0)).select(
        "depth",
        "energy",
        "cart_value",
        F.isnotnull("bought_at").cast("int").alias("label"),
    )
