"""Incremental attribution of purchases to actions, from the decision and outcome streams."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sessionscore.operators.attribution import (
    ATTRIBUTION_WINDOW,
    ATTRIBUTION_SCHEMA,
    TIMELINE_SCHEMA,
    attribute_purchases,
    session_timeline,
)
from sessionscore.operators.changelog import latest_revisions
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming.archive import HOUR, TimeIndexedTable, epoch_hour
from sessionscore.streaming.runtime import (
    BatchFeed,
    Source,
    get_committed_batch_ids,
    for_each_batch,
)


def _attributions_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/attributions", ATTRIBUTION_SCHEMA)


def write_attributions(
    decisions: Source,
    outcomes: DataFrame,
    path: str,
    interval: str | None = None,
    span: timedelta = ATTRIBUTION_WINDOW,
) -> StreamingQuery:
    """Attribute each purchase when it is reported, and reattribute it if a better match arrives.

    Reports can arrive days late. A stream-stream join would keep that whole period in state and
    join every purchase in a busy session to all of its actions. Instead, actions and purchases
    are stored in a table, and each batch reprocesses only the affected sessions and hours.
    """
    spark = decisions.sparkSession
    timeline = TimeIndexedTable(spark, f"{path}/timeline", TIMELINE_SCHEMA, "at")
    hour_offsets = range(math.ceil(span / HOUR) + 1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hours = timeline.add(batch_df, batch_id)
        if not hours:
            return
        affected_hours = {hour + offset for hour in hours for offset in hour_offsets}
        lookback_df = timeline.during(
            {hour - offset for hour in affected_hours for offset in hour_offsets},
            batch_id,
        )
        sessions_df = timeline.batch(batch_id).select("user_session").distinct()
        session_history_df = lookup_join(
            lookback_df, sessions_df, ["user_session"], "left_semi"
        )
        is_affected = epoch_hour("outcome_time").isin(affected_hours)
        attributions_df = attribute_purchases(session_history_df, span).filter(
            is_affected
        )
        _attributions_table(spark, path).append(attributions_df, batch_id)

    def process_feed_batch(updates_df: DataFrame, batch_id: int) -> None:
        process_batch(
            session_timeline(
                decisions.read(get_committed_batch_ids(updates_df)), updates_df
            ),
            batch_id,
        )

    if isinstance(decisions, BatchFeed):
        commits_df = decisions.table.announcements()
        updates_df = outcomes.drop("batch_id").unionByName(
            commits_df, allowMissingColumns=True
        )
        return for_each_batch(updates_df, process_feed_batch, path, interval)
    return for_each_batch(
        session_timeline(decisions, outcomes), process_batch, path, interval
    )


def read_attributions(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest attribution for each purchase."""
    return latest_revisions(
        _attributions_table(spark, path).read(), ("outcome_id",)
    ).drop("batch_id")
