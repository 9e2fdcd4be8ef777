"""The three streaming tables: bronze (raw events), silver (typed, with vectors), gold (decisions)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionscore.operators.events import (
    attach_vectors,
    project_events,
    typed_events,
    lookup_vectors,
)
from sessionscore.sources import files
from sessionscore.sources.schemas import GOLD, LANDED, SILVER
from sessionscore.sources.scratch import create_empty_df
from sessionscore.sources.tables import PARQUET, BatchTable
from sessionscore.streaming.runtime import BatchFeed, Source, for_each_batch

# Batch ID of the empty, schema-only file that initializes a new table.
_BEFORE_FIRST_BATCH = -1


def _require_layer_table(spark: SparkSession, path: str, layer: str) -> None:
    files.require_path(spark, path, f"{layer} table", "Run the live job first.")


def bronze_table(
    spark: SparkSession, path: str, file_format: str = PARQUET
) -> BatchTable:
    """Return the table of raw events and their ingestion times. The table need not exist yet."""
    return BatchTable(spark, path, LANDED, file_format, announced=True)


def init_bronze_table(
    spark: SparkSession, path: str, file_format: str = PARQUET
) -> None:
    """Create an empty typed bronze table unless the path exists, so readers can start early."""
    if not files.exists(spark, path):
        batch_dir = bronze_table(spark, path).folder(_BEFORE_FIRST_BATCH)
        create_empty_df(spark, LANDED).write.save(batch_dir, file_format)


def write_bronze(
    events: DataFrame,
    path: str,
    interval: str | None = None,
    file_format: str = PARQUET,
) -> StreamingQuery:
    """Append raw events unchanged and unvalidated, so every downstream layer can be rebuilt."""
    spark = events.sparkSession
    init_bronze_table(spark, path, file_format)
    bronze_df = project_events(events).withColumn("arrived_at", F.current_timestamp())
    return for_each_batch(
        bronze_df, bronze_table(spark, path, file_format).append, path, interval
    )


def read_bronze(
    spark: SparkSession, path: str, file_format: str = PARQUET
) -> DataFrame:
    """Read the raw events from all committed batches."""
    _require_layer_table(spark, path, "bronze")
    return project_events(bronze_table(spark, path, file_format).read())


def read_bronze_stream(
    spark: SparkSession, path: str, file_format: str = PARQUET, one_by_one: bool = False
) -> BatchFeed:
    """Stream bronze via its commit markers, so partially written batches are never read."""
    _require_layer_table(spark, path, "bronze")
    feed = BatchFeed(bronze_table(spark, path, file_format), one_by_one)
    return feed.transform(lambda df: df.drop("batch_id"))


def enrich_events(raw: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build the silver rows: events for known products, with typed time, price and vector."""
    matched_df = attach_vectors(
        project_events(raw), lookup_vectors(raw, vectors), by_product=True
    )
    typed_df = typed_events(matched_df)
    return typed_df.select(*typed_df.drop("prod_vec").columns, "prod_vec")


def write_silver(
    raw: Source,
    vectors: DataFrame,
    path: str,
    interval: str | None = None,
    file_format: str = PARQUET,
) -> StreamingQuery:
    """Apply `enrich_events` to each batch and append it, including late and duplicate events."""
    table = BatchTable(raw.sparkSession, path, SILVER, file_format)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(enrich_events(batch_df, vectors), batch_id)

    return for_each_batch(raw, append_batch, path, interval)


def read_silver(
    spark: SparkSession, path: str, file_format: str = PARQUET
) -> DataFrame:
    """Read the enriched events from all committed batches."""
    _require_layer_table(spark, path, "silver")
    return BatchTable(spark, path, SILVER, file_format).read().drop("batch_id")


def gold_table(
    spark: SparkSession, path: str, schema: str = GOLD, file_format: str = PARQUET
) -> BatchTable:
    """Return the changelog table with the columns in ``schema``. The table need not exist yet."""
    return BatchTable(spark, path, schema, file_format, announced=True)


def write_gold(
    decisions: DataFrame,
    path: str,
    model_version: str,
    interval: str | None = None,
    file_format: str = PARQUET,
) -> StreamingQuery:
    """Append each batch's updated decisions with the model version and batch metadata."""
    table = gold_table(decisions.sparkSession, path, file_format=file_format)
    audit_columns = {
        "model_version": F.lit(model_version),
        "batch_time": F.current_timestamp(),
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df.withColumns(audit_columns), batch_id)

    return for_each_batch(decisions, append_batch, path, interval)


def read_gold(spark: SparkSession, path: str, file_format: str = PARQUET) -> DataFrame:
    """Read a snapshot of the changelog. Every action on the result sees the same batches."""
    _require_layer_table(spark, path, "gold")
    return gold_table(spark, path, file_format=file_format).read()


def read_gold_stream(
    spark: SparkSession, path: str, file_format: str = PARQUET
) -> DataFrame:
    """Read the changelog as a stream, for stateful queries and stream-stream joins."""
    return gold_table(spark, path, file_format=file_format).follow()
