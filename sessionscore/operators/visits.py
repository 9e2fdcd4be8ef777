"""Sessionization: split each session's events into visits separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.times import window_start
from sessionscore.operators.events import drop_null_sessions
from sessionscore.operators.features import feature_sums, merged_feature_sums

# A visit ends only when the inactivity gap is strictly longer than this.
VISIT_GAP = timedelta(minutes=30)

VISIT_SCHEMA = (
    "user_session string, visit_start timestamp, last_event timestamp, "
    "depth bigint, cart_value double, energy double"
)


def visit_fragments(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Pre-aggregate scorable events by session and tumbling window of length ``gap``.

    No gap within one window is long enough to end a visit. This reduces even the busiest session
    to a few dozen rows per day before any sorting.
    """
    windowed_events = drop_null_sessions(events).groupBy(
        "user_session", window_start("event_ts", gap).alias("slot")
    )
    return windowed_events.agg(
        F.min("event_ts").alias("visit_start"),
        F.max("event_ts").alias("last_event"),
        *feature_sums(),
    ).drop("slot")


def merge_visits(fragments: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge fragments or existing visits that overlap or are at most ``gap`` apart."""
    duration_seconds = (
        F.unix_seconds("last_event")
        - F.unix_seconds("visit_start")
        + gap.total_seconds()
    )
    visit_window = F.session_window(
        "visit_start", F.make_interval(secs=duration_seconds)
    )
    return (
        fragments.groupBy("user_session", visit_window)
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("last_event").alias("last_event"),
            *merged_feature_sums(),
        )
        .drop("session_window")
    )
