"""Maintain tables incrementally by merging new data instead of recomputing them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionscore.functions.scoring import Weights
from sessionscore.operators.changelog import (
    SESSION_DECISION_SCHEMA,
    as_session_decisions,
    combine_session_decisions,
    latest_decisions,
)
from sessionscore.operators.decisions import (
    DECISION_COLUMNS,
    DECISION_KEY,
    score_windows,
)
from sessionscore.operators.events import lookup_energies
from sessionscore.operators.features import (
    merged_feature_sums,
    session_totals,
    training_set,
)
from sessionscore.sources.schemas import DECISION
from sessionscore.sources.scratch import materialize, write_table
from sessionscore.sources.tables import PARQUET, KeyedTable
from sessionscore.streaming.layers import read_gold
from sessionscore.streaming.runtime import Source, for_each_batch

_SESSION_TOTALS_SCHEMA = (
    "user_session string, depth bigint, cart_value double, energy double, label int"
)


def _merge_batches(
    stream: Source, merge_fn: Callable[..., bool], path: str, interval: str | None
) -> StreamingQuery:
    """Merge each micro-batch, tagged with its batch ID so that retries are idempotent."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_fn(batch, name=f"batch-{batch_id}")

    return for_each_batch(stream, merge_batch, path, interval)


def compact_gold(
    spark: SparkSession, gold_path: str, path: str, file_format: str = PARQUET
) -> DataFrame:
    """Write the latest decision per minute and session to a new table and read it back."""
    changelog = read_gold(spark, gold_path, file_format).select(
        *DECISION_COLUMNS, "batch_id"
    )
    return write_table(latest_decisions(changelog), path)


def serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds each session's current action."""
    return KeyedTable(spark, path, SESSION_DECISION_SCHEMA, combine_session_decisions)


def upsert_revisions(table: KeyedTable, revisions: DataFrame, name: str) -> bool:
    """Upsert gold revisions into the `serving_table`. Idempotent and order-independent."""
    return table.merge(as_session_decisions(revisions), name)


def write_serving(
    gold: Source, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the `serving_table` from the gold changelog stream."""
    table = serving_table(gold.sparkSession, path)
    return _merge_batches(gold, partial(upsert_revisions, table), path, interval)


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the `serving_table`."""
    return serving_table(spark, path).read()


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds each session's aggregated features and label.

    Sessions without feature events are retained too, so the label of an early purchase is not lost.
    """

    def aggregate_totals(totals: DataFrame) -> DataFrame:
        label = F.max("label").alias("label")
        return totals.groupBy("user_session").agg(*merged_feature_sums(), label)

    return KeyedTable(spark, path, _SESSION_TOTALS_SCHEMA, aggregate_totals)


def merge_events(
    table: KeyedTable, raw: DataFrame, vectors: DataFrame, name: str
) -> bool:
    """Merge a named batch of events into the `totals_table`. Repeating a ``name`` is a no-op."""
    return table.merge(session_totals(raw, lookup_energies(raw, vectors)), name)


def write_session_totals(
    raw: Source, vectors: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the `totals_table` from an event stream."""
    table = totals_table(raw.sparkSession, path)
    return _merge_batches(
        raw, partial(merge_events, table, vectors=vectors), path, interval
    )


def read_training_set(spark: SparkSession, path: str) -> DataFrame:
    """Return the training set derived from the `totals_table`."""
    return training_set(totals_table(spark, path).read())


def decisions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of decisions per minute and session, deduplicated by highest event count."""

    def deduplicate_by_depth(decisions: DataFrame) -> DataFrame:
        values = F.struct("depth", *decisions.drop(*DECISION_KEY, "depth").columns)
        deduplicated = decisions.groupBy(*DECISION_KEY).agg(F.max(values).alias("best"))
        return deduplicated.select(*DECISION_KEY, "best.*").select(*DECISION_COLUMNS)

    return KeyedTable(spark, path, DECISION, deduplicate_by_depth)


def write_decisions(
    gold: Source, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the `decisions_table` from the gold changelog stream."""
    table = decisions_table(gold.sparkSession, path)
    decisions = gold.transform(lambda revisions: revisions.select(*DECISION_COLUMNS))
    return _merge_batches(decisions, table.merge, path, interval)


def read_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the `decisions_table`."""
    return decisions_table(spark, path).read()


def repair_decisions(
    table: KeyedTable, raw: DataFrame, vectors: DataFrame, weights: Weights
) -> DataFrame:
    """Correct the `decisions_table` for missed events and return the corrections.

    ``raw`` must contain all ingested events for the windows to check, including late ones. A
    decision is upserted if it is missing or based on fewer events than were ingested.
    """
    rescored = score_windows(raw, vectors, weights).alias("new")
    join_condition = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in DECISION_KEY
    ]
    corrections = materialize(
        rescored.join(table.read().alias("old"), join_condition, "left")
        .filter(F.col("new.depth") > F.coalesce("old.depth", F.lit(0)))
        .select(
            *(f"new.{name}" for name in DECISION_COLUMNS),
            F.col("old.depth").alias("old_depth"),
            F.col("old.intent_score").alias("old_score"),
        ),
        "corrections",
    )
    if not corrections.isEmpty():
        table.merge(corrections.select(*DECISION_COLUMNS), f"repair-{table.version()}")
    return corrections.select(
        *DECISION_KEY,
        F.when(F.isnull("old_depth"), "insert").otherwise("update").alias("change"),
        "old_depth",
        "old_score",
        F.col("depth").alias("new_depth"),
        F.col("intent_score").alias("new_score"),
    )
