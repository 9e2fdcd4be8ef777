"""Small monitoring aggregates that are updated incrementally from a stream."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionscore.functions.scoring import bucket_name, bucket_rank
from sessionscore.functions.statistics import fraction_of_total
from sessionscore.functions.times import window_start
from sessionscore.operators.changelog import final_decisions
from sessionscore.operators.decisions import DECISION_KEY
from sessionscore.operators.events import drop_null_sessions
from sessionscore.operators.skew import lookup_join
from sessionscore.streaming.archive import TimeIndexedTable
from sessionscore.streaming.carry import BatchStateStore
from sessionscore.streaming.runtime import Source, for_each_batch

# Minimum share of all events for a session to count as a heavy hitter.
HEAVY_HITTER_SHARE = 0.001

_REVISIONS = (
    "window_start timestamp, user_session string, gold_batch bigint, "
    "rank int, depth bigint, cart_value double"
)
_MINUTE_SUMMARY = "window_start timestamp, rank int, decisions bigint, events bigint, cart_value double"
_COUNTERS = "user_session string, events bigint, total_events bigint, undercount bigint"


def _minute_summary_state(spark: SparkSession, path: str) -> BatchStateStore:
    return BatchStateStore(spark, f"{path}/summary", _MINUTE_SUMMARY)


def write_bucket_mix(
    decisions: Source, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a summary of final decisions per minute and bucket from the gold changelog.

    Each batch recomputes only the minutes it affects. This retracts superseded revisions
    regardless of arrival order and, unlike subtracting them, accumulates no floating-point error.
    """
    spark = decisions.sparkSession
    revisions = TimeIndexedTable(spark, f"{path}/revisions", _REVISIONS, "window_start")
    state = _minute_summary_state(spark, path)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        projected_df = batch_df.select(
            *DECISION_KEY,
            F.col("batch_id").alias("gold_batch"),
            bucket_rank("intent_bucket").alias("rank"),
            "depth",
            "cart_value",
        )
        affected_hours = revisions.add(projected_df, batch_id)
        if not affected_hours:
            return
        affected_minutes = revisions.batch(batch_id).select("window_start").distinct()
        candidates_df = revisions.during(affected_hours, batch_id)
        affected_df = lookup_join(
            candidates_df, affected_minutes, ["window_start"], "left_semi"
        )
        recomputed_df = (
            final_decisions(affected_df.withColumnRenamed("gold_batch", "batch_id"))
            .groupBy("window_start", "rank")
            .agg(
                F.count("*").alias("decisions"),
                F.sum("depth").alias("events"),
                F.sum("cart_value").alias("cart_value"),
            )
        )
        unchanged_df = state.rows(before=batch_id).join(
            affected_minutes, "window_start", "left_anti"
        )
        state.save(batch_id, unchanged_df.unionByName(recomputed_df))

    return for_each_batch(decisions, update_summary, path, interval)


def read_bucket_mix(spark: SparkSession, path: str) -> DataFrame:
    """Return the current distribution of intent buckets per hour."""
    hourly_df = (
        _minute_summary_state(spark, path)
        .rows()
        .groupBy(
            window_start("window_start", timedelta(hours=1)).alias("hour_start"),
            bucket_name("rank").alias("intent_bucket"),
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("decisions", "events", "cart_value"))
        )
    )
    return hourly_df.withColumn("share", fraction_of_total("decisions", "hour_start"))


def _counter_state(spark: SparkSession, path: str) -> BatchStateStore:
    return BatchStateStore(spark, f"{path}/counters", _COUNTERS)


def write_heavy_sessions(
    raw: Source,
    path: str,
    interval: str | None = None,
    min_share: float = HEAVY_HITTER_SHARE,
) -> StreamingQuery:
    """Track heavy-hitter sessions with lossy counting, avoiding a counter for every session.

    Each batch's exact counts are added to the counters. All counters are then decremented by
    ``min_share / 4`` times the batch's event count and evicted on reaching zero. This bounds the
    error regardless of order and batching, and the number of counters grows only logarithmically.
    """
    state = _counter_state(raw.sparkSession, path)

    def update_counters(batch_df: DataFrame, batch_id: int) -> None:
        prev_totals = state.notes(before=batch_id)
        total_events = prev_totals.get("total_events", 0) + batch_df.count()
        undercount = math.floor(total_events * min_share / 4)
        totals = {"total_events": total_events, "undercount": undercount}
        counters_df = (
            state.rows(before=batch_id)
            .select("user_session", "events")
            .unionByName(batch_df.withColumn("events", F.lit(1)))
            .groupBy("user_session")
            .agg(
                (F.sum("events") - undercount + prev_totals.get("undercount", 0)).alias(
                    "events"
                )
            )
            .filter(F.col("events") > 0)
            .withColumns(
                {name: F.lit(value).cast("bigint") for name, value in totals.items()}
            )
        )
        state.save(batch_id, counters_df, **totals)

    sessions = raw.transform(
        lambda events: drop_null_sessions(events).select("user_session")
    )
    return for_each_batch(sessions, update_counters, path, interval)


def read_heavy_sessions(
    spark: SparkSession, path: str, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return sessions that may have at least ``min_share`` of all events, with lower-bound counts."""
    is_candidate = (F.col("events") + F.col("undercount")) / F.col(
        "total_events"
    ) >= min_share
    return _counter_state(spark, path).rows().filter(is_candidate).drop("undercount")
