"""File-backed state persisted between micro-batches.

Spark's arbitrary stateful operators call Python once per key, with all of that key's rows. Storing
pending rows in a table instead lets each batch use built-in aggregations, which partially
aggregate hot keys before the shuffle.
"""

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.operators.lateness import max_event_time
from sessionscore.sources import files
from sessionscore.sources.scratch import create_empty_df

# Retain recent state versions, because readers may still be scanning them.
NUM_RETAINED_STATES = 10


class BatchStateStore:
    """Per-batch state rows and metadata. A retried batch starts from the same previous state."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._own: deque[files.ManagedFolder] = deque()

    def rows(self, before: int | None = None) -> DataFrame:
        """Read the latest state rows, considering only batch IDs below ``before`` if given."""
        state_dir = self._folder(before)
        if state_dir is None:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(f"{state_dir}/rows")

    def notes(self, before: int | None = None) -> dict:
        """Read the metadata for the same state version as `rows`."""
        state_dir = self._folder(before)
        return (
            files.read_json(self._spark, f"{state_dir}/notes.json") if state_dir else {}
        )

    def save(
        self, batch_id: int, state_df: DataFrame | None = None, **metadata
    ) -> None:
        """Save a batch's state. Past the retention limit, delete this instance's oldest version."""
        with files.staging_folder(self._spark, self._path) as staging:
            if state_df is not None:
                state_df.write.parquet(f"{staging.path}/rows")
            files.write_json(self._spark, f"{staging.path}/notes.json", metadata)
            if staging.move_to(f"{self._path}/batch_id={batch_id}"):
                self._own.append(staging)
        if len(self._own) > NUM_RETAINED_STATES:
            self._own.popleft().discard()

    def _folder(self, before: int | None) -> str | None:
        saved_ids = files.list_partition_numbers(self._spark, self._path, "batch_id")
        earlier_ids = [
            batch_id for batch_id in saved_ids if before is None or batch_id < before
        ]
        return f"{self._path}/batch_id={earlier_ids[-1]}" if earlier_ids else None


def advance_event_clock(clock: int | None) -> Column:
    """Aggregate typed events into the updated event clock, in epoch seconds. It never decreases."""
    return F.greatest(F.unix_seconds(max_event_time()), F.lit(clock).cast("bigint"))


def event_clock_to_timestamp(clock: int | None) -> Column:
    """Convert the event clock to a timestamp, or null if no event has been seen."""
    return F.timestamp_seconds(F.lit(clock).cast("bigint"))
