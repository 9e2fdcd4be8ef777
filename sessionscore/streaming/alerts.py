"""Write each alert exactly once to an outbox table. Downstream consumers handle delivery."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionscore.functions.scoring import HIGH, MEDIUM, next_best_action
from sessionscore.functions.times import ALLOWED_LATENESS, shift_timestamp
from sessionscore.operators.carts import (
    ABANDONED_CART_SCHEMA,
    CART_ACTIVITY_SCHEMA,
    CART_ABANDONMENT_TIMEOUT,
    abandoned_carts,
    cart_activity,
    aggregate_per_second,
)
from sessionscore.operators.events import drop_null_sessions, complete_events
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming.carry import (
    BatchStateStore,
    advance_event_clock,
    event_clock_to_timestamp,
)
from sessionscore.streaming.runtime import Query, Source, for_each_batch, start_stateful

_WARM_DECISIONS = (
    "user_session string, intent_bucket string, gold_batch bigint, window_start timestamp, "
    "intent_score double"
)
ESCALATIONS = f"{_WARM_DECISIONS}, alert_action string"


def _outbox(spark: SparkSession, path: str, schema: str) -> BatchTable:
    return BatchTable(spark, f"{path}/outbox", schema)


def _warm_decisions(log: DataFrame) -> DataFrame:
    warm_df = drop_null_sessions(log).filter(F.col("intent_bucket").isin(MEDIUM, HIGH))
    return warm_df.withColumnRenamed("batch_id", "gold_batch")


def _detect_escalations(warm_df: DataFrame) -> DataFrame:
    """Return each batch's new alerts. State holds each session's first medium and high rows."""

    def first_in_bucket(bucket: str) -> Column:
        sort_key = F.struct(
            "gold_batch",
            "read_at",
            (-F.col("intent_score")).alias("deficit"),
            "window_start",
        )
        return F.min(F.when(F.col("intent_bucket") == bucket, sort_key))

    first_decisions_df = (
        warm_df.withColumn("read_at", F.current_timestamp())
        .groupBy("user_session")
        .agg(
            first_in_bucket(MEDIUM).alias("medium"), first_in_bucket(HIGH).alias("high")
        )
    )
    is_before_high = F.isnull("high") | (
        F.col("medium.gold_batch") < F.col("high.gold_batch")
    )
    alerts_by_bucket = F.create_map(
        F.lit(MEDIUM), F.when(is_before_high, F.col("medium")), F.lit(HIGH), "high"
    )
    return (
        first_decisions_df.select(
            "user_session", F.explode(alerts_by_bucket).alias("intent_bucket", "first")
        )
        .filter(F.col("first.read_at") == F.current_timestamp())
        .select(
            "user_session",
            "intent_bucket",
            "first.gold_batch",
            "first.window_start",
            (-F.col("first.deficit")).alias("intent_score"),
            next_best_action("intent_bucket").alias("alert_action"),
        )
    )


def write_escalation_alerts(
    decisions: Source, path: str, interval: str | None = None
) -> Query:
    """Alert when a session first reaches a higher intent bucket.

    Duplicate alerts are suppressed, as are email alerts after a discount alert. ``decisions`` is
    the gold changelog as a stream of complete batches in ascending order.
    """
    outbox = _outbox(decisions.sparkSession, path, ESCALATIONS)

    def start_query(warm_df: DataFrame, trigger_interval: str | None) -> StreamingQuery:
        return for_each_batch(
            _detect_escalations(warm_df), outbox.append, path, trigger_interval
        )

    warm_source = decisions.transform(_warm_decisions)
    return start_stateful(warm_source, _WARM_DECISIONS, start_query, path, interval)


def read_escalation_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read all escalation alerts. ``batch_id`` identifies the gold revision that triggered each."""
    alerts_df = _outbox(spark, path, ESCALATIONS).read().drop("batch_id")
    return alerts_df.withColumnRenamed("gold_batch", "batch_id")


def write_abandoned_cart_alerts(
    raw: Source,
    path: str,
    interval: str | None = None,
    patience: timedelta = CART_ABANDONMENT_TIMEOUT,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Alert on add-to-cart events with no purchase or removal within the ``patience`` timeout.

    Each add-to-cart is evaluated once, when the maximum event time exceeds its deadline by more
    than ``lateness``. Each batch stores only the cart activity not finalized by earlier batches.
    """
    spark = raw.sparkSession
    outbox = _outbox(spark, path, ABANDONED_CART_SCHEMA)
    state_store = BatchStateStore(spark, f"{path}/pending", CART_ACTIVITY_SCHEMA)

    def is_finalized(time_col: str, clock: int | None) -> Column:
        cutoff = shift_timestamp(event_clock_to_timestamp(clock), -lateness - patience)
        return F.coalesce(F.col(time_col) < cutoff, F.lit(False))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = complete_events(batch_df)
        previous_clock = state_store.notes(before=batch_id).get("clock")
        clock = events_df.agg(advance_event_clock(previous_clock)).first()[0]
        activity_df = state_store.rows(before=batch_id).unionByName(
            cart_activity(events_df)
        )
        pending_df = activity_df.filter(~is_finalized("event_ts", previous_clock))
        state_store.save(batch_id, aggregate_per_second(pending_df), clock=clock)
        abandoned_df = abandoned_carts(state_store.rows(before=batch_id + 1), patience)
        outbox.append(abandoned_df.filter(is_finalized("carted_at", clock)), batch_id)

    return for_each_batch(raw, process_batch, path, interval)


def read_abandoned_cart_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read all abandoned cart alerts."""
    return _outbox(spark, path, ABANDONED_CART_SCHEMA).read().drop("batch_id")
