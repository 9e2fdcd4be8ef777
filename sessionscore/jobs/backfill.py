"""Batch scoring of historical events into a date-partitioned table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sessionscore.functions.scoring import Weights
from sessionscore.functions.times import utc_date
from sessionscore.operators.decisions import DECISION_COLUMNS, score_windows
from sessionscore.operators.events import filter_by_dates
from sessionscore.sources.partitions import PartitionedTable
from sessionscore.sources.schemas import DECISION

DATED_DECISION_SCHEMA = f"score_date date, {DECISION}"


def _table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, DATED_DECISION_SCHEMA, ["score_date"])


def run_backfill(
    raw_df: DataFrame,
    vectors: DataFrame,
    weights: Weights,
    path: str,
    dates: Sequence[date] = (),
) -> None:
    """Score raw events, optionally restricted to the given UTC dates.

    A rerun overwrites only the date partitions that it scores or that are listed in ``dates``.
    The table is unchanged until all dates are scored. Overwritten decisions are retained for
    audits and rollbacks in the table's hidden ``_replaced`` directory. If a run is interrupted
    while swapping partitions, the next run completes the swap first.
    """
    decisions = score_windows(filter_by_dates(raw_df, dates), vectors, weights).select(
        *DECISION_COLUMNS
    )
    dated_df = decisions.withColumn("score_date", utc_date("window_start"))
    # Rebalance so each task writes few date partitions and skewed dates are split across tasks.
    rebalanced_df = dated_df.hint("rebalance", "score_date")
    _table(raw_df.sparkSession, path).replace(
        [rebalanced_df], f"{path}/_replaced", dates
    )


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Read the backfilled decisions. Filtering on ``score_date`` enables partition pruning."""
    return _table(spark, path).read().select("score_date", *DECISION_COLUMNS)
