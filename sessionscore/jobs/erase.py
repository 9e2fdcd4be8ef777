"""Erase opted-out sessions from stored tables and report audit counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.jobs.live import Lakehouse
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.partitions import PartitionedTable
from sessionscore.sources.schemas import GOLD, LANDED, SILVER
from sessionscore.sources.scratch import materialize


def get_unsubscribed_sessions(outcomes: DataFrame) -> DataFrame:
    """Return the sessions with an ``unsubscribed`` outcome."""
    return outcomes.filter(F.col("outcome") == "unsubscribed").select("user_session")


def get_layer_tables(
    spark: SparkSession, lake: Lakehouse
) -> dict[str, PartitionedTable]:
    """Return the bronze, silver and gold tables. Stop the live job before erasing from them."""
    return {
        layer: PartitionedTable(
            spark,
            lake.table(layer),
            f"{schema}, batch_id bigint",
            ["batch_id"],
            lake.file_format,
        )
        for layer, schema in {"bronze": LANDED, "silver": SILVER, "gold": GOLD}.items()
    }


def _erase_from(
    table: PartitionedTable, requests: DataFrame, retired_dir: str
) -> DataFrame:
    table.recover(retired_dir)
    partition_col = table.divided_by[0]

    def count_exprs(suffix: str) -> list:
        session_count = F.count_distinct("user_session").alias(f"sessions_{suffix}")
        return [F.count("*").alias(f"rows_{suffix}"), session_count]

    flagged = lookup_join(table.read(), requests, ["user_session"], "left")
    before = flagged.groupBy(partition_col).agg(
        *count_exprs("before"), F.bool_or("erase").alias("affected")
    )
    before = materialize(before, "before-erasure")
    affected_partitions = [
        value for (value,) in before.filter("affected").select(partition_col).collect()
    ]
    if affected_partitions:
        retained_rows = flagged.filter(
            F.col(partition_col).isin(affected_partitions) & F.isnull("erase")
        )
        table.replace(
            [retained_rows.select(*table.read().columns)],
            retired_dir,
            affected_partitions,
        )
    after = materialize(
        table.read().groupBy(partition_col).agg(*count_exprs("after")), "after-erasure"
    )
    return before.drop("affected").join(after, partition_col, "left").fillna(0)


def run_erasure(
    layers: Mapping[str, PartitionedTable], sessions: DataFrame, retired_dir: str
) -> DataFrame:
    """Rewrite affected partitions without the given sessions and return before/after counts.

    On return, no table file contains rows for these sessions. The replaced files are moved to
    ``retired_dir``, which must be outside the tables. This library never deletes data, so erasure
    is only permanent once the owner deletes that directory. Rerun the job if it is interrupted.
    """
    if any(f"{retired_dir}/".startswith(f"{table.path}/") for table in layers.values()):
        raise ValueError(
            f"The folder for retired files, {retired_dir}, lies inside a table"
        )
    requests = (
        sessions.select("user_session").distinct().withColumn("erase", F.lit(True))
    )
    requests = materialize(requests, "erasure-requests")
    audit_reports = (
        _erase_from(table, requests, f"{retired_dir}/{layer}").select(
            F.lit(layer).alias("layer"), "*"
        )
        for layer, table in layers.items()
    )
    return reduce(DataFrame.union, audit_reports)
