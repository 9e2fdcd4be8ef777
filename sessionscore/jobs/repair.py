"""Repair the live job's decisions to account for late-arriving events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sessionscore.jobs.follow import run_side_tables
from sessionscore.jobs.live import Lakehouse
from sessionscore.jobs.upkeep import decisions_table, repair_decisions
from sessionscore.operators.events import filter_by_dates
from sessionscore.operators.lateness import filter_to_late_windows
from sessionscore.sources.models import DEFAULT_VERSION, ModelStore
from sessionscore.streaming.admission import read_late_events
from sessionscore.streaming.layers import read_bronze


def run_repair(
    spark: SparkSession,
    lake: Lakehouse,
    model_dir: str,
    version: str = DEFAULT_VERSION,
    demo: bool = False,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Update the ``decisions`` side table from gold, correct it from bronze and return the changes.

    Only windows with late events are rescored, restricted to the UTC ``dates`` if any are given.
    Gold is left unchanged as the record of what was served. The table supports a single writer, so
    do not run this concurrently with a streaming query that updates it.
    """
    model = ModelStore(spark, model_dir).load(version)
    bronze_events = filter_by_dates(
        read_bronze(spark, lake.bronze, lake.file_format), dates
    )
    affected_events = filter_to_late_windows(
        bronze_events, read_late_events(spark, lake.admitted)
    )
    run_side_tables(spark, lake, ["decisions"], model_dir)
    table = decisions_table(spark, lake.table("decisions"))
    return repair_decisions(
        table, affected_events, model.vectors, model.weights.effective(demo)
    )
