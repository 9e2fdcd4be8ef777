"""Validate incoming JSON lines and route them to the accepted or quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionscore.operators.quality import check_lines
from sessionscore.sources import files
from sessionscore.sources.schemas import BRONZE, EVENT_FIELDS
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming.runtime import for_each_batch

_SCHEMAS = {
    "accepted": f"file_name string, line_no bigint, {BRONZE}",
    "quarantine": "file_name string, line_no bigint, faults array<string>, payload string",
}


def _table(spark: SparkSession, path: str, name: str) -> BatchTable:
    return BatchTable(spark, f"{path}/{name}", _SCHEMAS[name])


def run_quarantine(
    lines: DataFrame, vectors: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append each non-blank line exactly once to the accepted or quarantine table under ``path``.

    ``lines`` has ``file_name``, ``line_no`` and ``payload`` columns. A single Spark job parses each
    batch and writes the rows for both tables. Only quarantined lines retain their payload. Reruns
    process only new files.
    """
    spark = lines.sparkSession
    is_invalid = F.size("faults") > 0

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        routed_lines = check_lines(batch, vectors).select(
            "file_name",
            "line_no",
            *EVENT_FIELDS,
            "faults",
            F.when(is_invalid, F.col("payload")).alias("payload"),
            F.when(is_invalid, "quarantine").otherwise("accepted").alias("table"),
        )
        with files.staging_folder(spark, path) as staging:
            routed_lines.write.partitionBy("table").parquet(staging.path)
            for name in _SCHEMAS:
                _table(spark, path, name).adopt(
                    f"{staging.path}/table={name}", batch_id
                )

    return for_each_batch(lines, route_batch, path, interval)


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid events with their source file and line number."""
    return _table(spark, path, "accepted").read().drop("batch_id")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined lines with their validation errors."""
    return _table(spark, path, "quarantine").read().drop("batch_id")
