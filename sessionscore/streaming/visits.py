"""Streaming decisions per visit instead of per minute.

Spark's streaming session windows emit a visit only after it closes, when it is too late to act.
Here every batch also publishes the open visits, which serve as the state for the next batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionscore.functions.scoring import Weights
from sessionscore.functions.times import ALLOWED_LATENESS, shift_timestamp
from sessionscore.operators.decisions import with_decision
from sessionscore.operators.events import lookup_energies, scorable_events
from sessionscore.operators.visits import (
    VISIT_GAP,
    VISIT_SCHEMA,
    merge_visits,
    visit_fragments,
)
from sessionscore.sources import files
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming.carry import BatchStateStore, event_clock_to_timestamp
from sessionscore.streaming.runtime import Source, for_each_batch

VISIT_DECISIONS = f"{VISIT_SCHEMA}, intent_score double, intent_bucket string, next_best_action string"


def _visit_stores(spark: SparkSession, path: str) -> tuple[BatchTable, BatchStateStore]:
    return (
        BatchTable(spark, f"{path}/closed", VISIT_DECISIONS),
        BatchStateStore(spark, f"{path}/open", VISIT_DECISIONS),
    )


def write_visit_decisions(
    raw: Source,
    vectors: DataFrame,
    weights: Weights,
    path: str,
    interval: str | None = None,
    gap: timedelta = VISIT_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain a table of scored visits.

    Events more than ``lateness`` behind the latest event scored in earlier batches are dropped. A
    visit is closed and appended as final once no event within the allowed lateness can extend it.
    """
    spark = raw.sparkSession
    closed_table, open_state = _visit_stores(spark, path)

    def update_visits(batch_df: DataFrame, batch_id: int) -> None:
        max_event_time = open_state.notes(before=batch_id).get("clock")
        events = scorable_events(batch_df, lookup_energies(batch_df, vectors))
        if max_event_time is not None:
            events = events.filter(
                F.col("event_ts")
                >= shift_timestamp(event_clock_to_timestamp(max_event_time), -lateness)
            )
        fragments = visit_fragments(events, gap)
        open_visits = open_state.rows(before=batch_id).select(*fragments.columns)
        visits = with_decision(
            merge_visits(open_visits.unionByName(fragments), gap), weights
        )
        with files.staging_folder(spark, path) as staging:
            visits.write.parquet(f"{staging.path}/visits")
            visits = spark.read.schema(VISIT_DECISIONS).parquet(
                f"{staging.path}/visits"
            )
            max_event_time = visits.agg(F.unix_seconds(F.max("last_event"))).first()[0]
            is_closed = F.col("last_event") < shift_timestamp(
                event_clock_to_timestamp(max_event_time), -lateness - gap
            )
            closed_table.append(visits.filter(is_closed), batch_id)
            open_state.save(
                batch_id,
                visits.filter(~is_closed),
                clock=max_event_time,
                batch=batch_id,
            )

    return for_each_batch(raw, update_visits, path, interval)


def read_visit_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per visit, closed or open, as of the last completed batch."""
    closed_table, open_state = _visit_stores(spark, path)
    batch_id = open_state.notes().get("batch", -1)
    closed_visits = (
        closed_table.read().filter(F.col("batch_id") <= batch_id).drop("batch_id")
    )
    return closed_visits.unionByName(open_state.rows(before=batch_id + 1))
