"""Cart abandonment detection: items neither purchased nor removed before a timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.functions.times import shift_timestamp
from sessionscore.operators.events import is_type

CART_ABANDONMENT_TIMEOUT = timedelta(minutes=30)

CART_ACTIVITY_SCHEMA = "user_session string, product_id string, event_ts timestamp, price_val float, resolved boolean"
ABANDONED_CART_SCHEMA = (
    "user_session string, product_id string, carted_at timestamp, deadline timestamp, "
    "price_val float"
)

_RESOLUTION_EVENT_TYPES = ("purchase", "remove_from_cart")
_ITEM_KEY = ("user_session", "product_id")


def cart_activity(events: DataFrame) -> DataFrame:
    """Select cart additions and resolutions from typed events. Only additions have ``price_val``."""
    return events.filter(is_type("cart", *_RESOLUTION_EVENT_TYPES)).select(
        *_ITEM_KEY,
        "event_ts",
        F.when(is_type("cart"), F.col("price_val")).alias("price_val"),
        is_type(*_RESOLUTION_EVENT_TYPES).alias("resolved"),
    )


def aggregate_per_second(activity: DataFrame) -> DataFrame:
    """Aggregate cart activity by session, product and second, keeping the maximum price."""
    return activity.groupBy(*_ITEM_KEY, "event_ts").agg(
        F.max("price_val").alias("price_val"), F.bool_or("resolved").alias("resolved")
    )


def abandoned_carts(
    activity: DataFrame, timeout: timedelta = CART_ABANDONMENT_TIMEOUT
) -> DataFrame:
    """Return cart additions not resolved between ``carted_at`` and ``deadline``, inclusive.

    A descending window finds each addition's next purchase or removal without joining to all of
    them. The input comes from `aggregate_per_second`, so window partitions stay small no matter
    how often an item is added.
    """
    descending_window = Window.partitionBy(*_ITEM_KEY).orderBy(F.desc("event_ts"))
    resolved_at = F.min(F.when(F.col("resolved"), F.col("event_ts"))).over(
        descending_window
    )
    return (
        activity.withColumns(
            {
                "resolved_at": resolved_at,
                "deadline": shift_timestamp("event_ts", timeout),
            }
        )
        .filter(F.isnotnull("price_val"))
        .filter(F.isnull("resolved_at") | (F.col("resolved_at") > F.col("deadline")))
        .select(
            *_ITEM_KEY, F.col("event_ts").alias("carted_at"), "deadline", "price_val"
        )
    )
