"""Stateful scoring of a stream of raw events. State holds three aggregates per active key."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sessionscore.functions.scoring import Weights
from sessionscore.functions.times import ALLOWED_LATENESS, WINDOW, to_interval_string
from sessionscore.operators.changelog import latest_revisions
from sessionscore.operators.decisions import DECISION_COLUMNS, with_decision
from sessionscore.operators.events import (
    drop_null_products,
    lookup_energies,
    project_events,
    events_with_valid_time,
)
from sessionscore.operators.features import (
    is_known_product,
    merged_feature_sums,
    session_features,
    window_features,
)
from sessionscore.session import session_defaults
from sessionscore.sources.schemas import BRONZE, DECISION, EVENT_FIELDS
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming.admission import ADMITTED_EVENTS, LateEventRouter
from sessionscore.streaming.runtime import (
    BatchFeed,
    BatchHandler,
    Query,
    ChainedQuery,
    Source,
    append_rows,
    for_each_batch,
    start_chained_query,
    staging_table,
    start_stateful,
)

_SESSION_AGGREGATES = (
    "user_session string, depth bigint, cart_value double, energy double"
)
SESSION_SCORES = f"{_SESSION_AGGREGATES}, intent_score double, intent_bucket string, next_best_action string"

# Evict closed windows from state in the next batch with data instead of in a no-data micro-batch.
# Only suitable for queries that emit nothing when a window closes.
_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def _clock(time_col: str) -> Column:
    """Clamp pre-epoch timestamps to the epoch, which is Spark's initial watermark."""
    return F.greatest(time_col, F.timestamp_seconds(F.lit(0)))


def watermark_events(
    raw: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return typed events with a product and a valid timestamp, watermarked on ``clock``."""
    events = events_with_valid_time(drop_null_products(raw)).withColumn(
        "clock", _clock("event_ts")
    )
    return events.withWatermark("clock", to_interval_string(lateness))


def _event_time_window(size: timedelta) -> Column:
    """Return the window grouping key that lets Spark evict closed windows from state."""
    return F.window("clock", to_interval_string(size))


def score_updates(
    admitted: DataFrame,
    weights: Weights,
    size: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return a stream of decisions per window and session, based on each key's events so far.

    The watermark tracks the `LateEventRouter` cutoff and never passes it, so it only closes
    windows and never drops events. Each decision includes the maximum of every extra column.
    """
    extra_columns = admitted.drop(*StructType.fromDDL(ADMITTED_EVENTS).names).columns
    event_time = _clock("event_ts")
    events = admitted.withColumns(
        {"clock": event_time, "tick": F.when(~is_known_product(), event_time)}
    )
    # Filter unknown products via the clock column to prevent predicate pushdown past the watermark.
    matched_df = events.withWatermark("clock", to_interval_string(lateness)).filter(
        "clock IS DISTINCT FROM tick"
    )
    features = window_features(
        matched_df, size, [_event_time_window(size)], extra_columns
    )
    return with_decision(features, weights).select(
        *DECISION_COLUMNS, "energy", *extra_columns
    )


def score_stream(
    raw: Source,
    vectors: DataFrame,
    weights: Weights,
    write: Callable[..., StreamingQuery],
    path: str,
    interval: str | None = None,
    size: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    greatest: str = "",
) -> ChainedQuery:
    """Route raw events through `LateEventRouter` and score them with `score_updates`.

    The result is passed to ``write(updates, interval=...)``. Both late and accepted events are
    stored under ``path``. ``greatest`` is a DDL string of event columns, such as
    ``"delivery int"``, whose maximum is included in each decision.
    """

    def start_scoring(events: DataFrame, trigger_interval: str) -> StreamingQuery:
        return write(
            score_updates(events, weights, size, lateness), interval=trigger_interval
        )

    schema = f"{ADMITTED_EVENTS}, {greatest}" if greatest else ADMITTED_EVENTS
    router = LateEventRouter(vectors, path, size, lateness, schema)
    return start_chained_query(raw, router, schema, start_scoring, path, interval)


def read_admitted_stream(spark: SparkSession, path: str) -> BatchFeed:
    """Return the events scored by `score_stream` as a source for downstream queries."""
    return BatchFeed(staging_table(spark, path, ADMITTED_EVENTS))


def write_closed_decisions(
    updates: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append each decision from `score_updates` once, after its window has closed."""
    return append_rows(updates.select(*DECISION_COLUMNS), path, interval)


def close_decisions(
    admitted: Source, weights: Weights, path: str, interval: str | None = None
) -> Query:
    """Run `write_closed_decisions` alongside a live job, using the events that job accepted."""

    def start_query(events: DataFrame, trigger_interval: str | None) -> StreamingQuery:
        return write_closed_decisions(
            score_updates(events, weights), path, trigger_interval
        )

    return start_stateful(admitted, ADMITTED_EVENTS, start_query, path, interval)


def read_closed_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Read the decisions for all one-minute windows that have closed so far."""
    return spark.read.schema(DECISION).parquet(path)


def write_distinct_events(
    raw: DataFrame,
    path: str,
    interval: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Deduplicate events while their one-minute window is open and append each one once.

    The deduplication key is the five raw fields. ``dropDuplicates`` would shuffle every duplicate;
    this aggregation combines them map-side and emits an event only if no earlier batch had it.
    State for closed windows is evicted by the next batch, which scans the state anyway.
    """
    deduplicated_df = (
        watermark_events(raw, lateness)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(_event_time_window(WINDOW), *EVENT_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    table = BatchTable(raw.sparkSession, path, BRONZE)
    new_events = project_events(deduplicated_df.filter("is_new"))
    with session_defaults(raw.sparkSession, _NO_EMPTY_BATCHES):
        return for_each_batch(new_events, table.append, path, interval)


def read_distinct_event_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_distinct_events` as a stream, to be scored in place of bronze."""
    return BatchTable(spark, path, BRONZE).follow()


def write_session_scores(
    raw: Source,
    vectors: DataFrame,
    weights: Weights,
    path: str,
    interval: str | None = None,
) -> ChainedQuery:
    """Append the session-level score of every session that a batch updates.

    These are the same features the model is trained on. They are not windowed, so each session's
    totals stay in state indefinitely.
    """
    table = BatchTable(raw.sparkSession, path, SESSION_SCORES)

    def aggregate_batch(batch_df: DataFrame, batch_id: int, emit: BatchHandler) -> None:
        emit(session_features(batch_df, lookup_energies(batch_df, vectors)), batch_id)

    def start_scoring(partial_sums: DataFrame, trigger_interval: str) -> StreamingQuery:
        totals = partial_sums.groupBy("user_session").agg(*merged_feature_sums())
        return for_each_batch(
            with_decision(totals, weights), table.append, path, trigger_interval
        )

    return start_chained_query(
        raw,
        aggregate_batch,
        _SESSION_AGGREGATES,
        start_scoring,
        f"{path}/_sums",
        interval,
    )


def read_session_scores(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest score for each session."""
    revisions = BatchTable(spark, path, SESSION_SCORES).read()
    return latest_revisions(revisions, ("user_session",)).drop("batch_id")
