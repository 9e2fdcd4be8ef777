"""Batch detection of landed events that arrive too late for the streaming job.

The streaming job tracks the maximum valid event time over events with a product ID, known or not.
A delivery's watermark (``cutoff``) is that maximum over earlier deliveries, minus the allowed
lateness. An event is late if its one-minute window ends at or before the watermark.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.functions.columns import ColumnOrName, as_column
from sessionscore.functions.times import (
    ALLOWED_LATENESS,
    WINDOW,
    shift_timestamp,
    window_start,
)
from sessionscore.operators.events import (
    attach_energy,
    events_with_valid_time,
    typed_events,
)
from sessionscore.operators.features import is_known_product
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.scratch import materialize


def max_event_time() -> Column:
    """Return an aggregate for the maximum timestamp of typed events with a product ID."""
    return F.max(F.when(F.isnotnull("product_id"), F.col("event_ts")))


def event_window_end(window_size: timedelta = WINDOW) -> Column:
    """Return the end of the typed event's window, which determines whether the event is late."""
    return shift_timestamp(window_start("event_ts", window_size), window_size)


def is_late(
    watermark: ColumnOrName = "cutoff", window_size: timedelta = WINDOW
) -> Column:
    """Return whether the event's window ends at or before the watermark. Never returns null."""
    return F.coalesce(
        event_window_end(window_size) <= as_column(watermark), F.lit(False)
    )


def drop_future_events(
    raw_events: DataFrame, now: Column, tolerance: timedelta
) -> DataFrame:
    """Return typed events with a valid timestamp at most ``tolerance`` after ``now``.

    The watermark is monotonic, so one far-future event would close all windows up to that time.
    """
    return events_with_valid_time(raw_events).filter(
        F.col("event_ts") <= shift_timestamp(now, tolerance)
    )


def filter_to_late_windows(raw_events: DataFrame, late_events: DataFrame) -> DataFrame:
    """Return the typed events in one-minute windows that contain any of ``late_events``."""
    minute = window_start("event_ts").alias("_minute")
    late_windows = materialize(
        events_with_valid_time(late_events).select(minute).distinct(), "late-minutes"
    )
    events = events_with_valid_time(raw_events).select("*", minute)
    return lookup_join(events, late_windows, ["_minute"], "left_semi").drop("_minute")


def with_cutoff(
    landed_events: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return typed events with the watermark of their ``delivery`` added as ``cutoff``."""
    events = typed_events(landed_events)
    max_event_times = events.groupBy("delivery").agg(max_event_time().alias("clock"))
    preceding_window = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = shift_timestamp(
        F.max("clock").over(preceding_window), -allowed_lateness
    ).alias("cutoff")
    watermarks = materialize(max_event_times.select("delivery", watermark), "cutoffs")
    return lookup_join(events, watermarks, ["delivery"], "left")


def layer_reconciliation(
    landed_events: DataFrame,
    vectors: DataFrame,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Reconcile bronze, silver and scored row counts per delivery, with counts by drop reason."""
    events = attach_energy(
        with_cutoff(landed_events, allowed_lateness), vectors, "left"
    )
    status = (
        F.when(F.isnull("product_id"), "no_product")
        .when(~is_known_product(), "unknown_product")
        .when(F.isnull("event_ts"), "bad_time")
        .when(is_late(), "late")
        .otherwise("scored")
    )
    is_scored = F.col("fate") == "scored"
    grouped = events.withColumn("fate", status).groupBy(
        "delivery",
        "fate",
        F.when(is_scored, window_start("event_ts")),
        F.when(is_scored, F.col("user_session")),
    )

    def count_rows(*statuses: str) -> Column:
        return F.sum(F.when(F.col("fate").isin(*statuses), F.col("count")).otherwise(0))

    return (
        grouped.count()
        .groupBy("delivery")
        .agg(
            F.sum("count").alias("bronze_rows"),
            count_rows("no_product").alias("no_product"),
            count_rows("unknown_product").alias("unknown_product"),
            count_rows("bad_time", "late", "scored").alias("silver_rows"),
            count_rows("bad_time").alias("bad_time"),
            count_rows("late").alias("late"),
            count_rows("scored").alias("scored"),
            F.count_if(is_scored).alias("revisions"),
        )
    )
