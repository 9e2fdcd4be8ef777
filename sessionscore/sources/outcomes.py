"""Readers for outcome reports: Parquet files recording session outcomes after a decision."""

from pyspark.sql import DataFrame, SparkSession

from sessionscore.sources import files
from sessionscore.sources.schemas import OUTCOMES


def _require_outcomes_table(spark: SparkSession, path: str) -> None:
    files.require_path(spark, path, "table of outcome reports", "Check the path.")


def read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read all outcome reports without deduplicating them."""
    _require_outcomes_table(spark, path)
    return spark.read.schema(OUTCOMES).parquet(path)


def read_outcome_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of outcome reports as a stream."""
    _require_outcomes_table(spark, path)
    return spark.readStream.schema(OUTCOMES).parquet(path)
