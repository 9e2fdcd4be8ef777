"""Replay recorded rows as an ordered sequence of files to backtest incremental jobs."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sessionscore.sources import files
from sessionscore.sources.history import write_event_csv
from sessionscore.sources.scratch import SPLITTABLE_PARQUET_OPTIONS, create_scratch_dir


@dataclass(frozen=True)
class Replay:
    """Recorded rows partitioned into numbered steps. Iterating moves them to `inbox` in order."""

    spark: SparkSession
    folder: str
    schema: StructType

    @property
    def inbox(self) -> str:
        return f"{self.folder}/inbox"

    def waiting(self) -> list[int]:
        """Return the undelivered steps in ascending order."""
        return files.list_partition_numbers(
            self.spark, f"{self.folder}/waiting", "step"
        )

    def deliver(self, step: int) -> None:
        """Atomically move a step's files to the inbox."""
        files.publish(
            self.spark, f"{self.folder}/waiting/step={step}", f"{self.inbox}/{step}"
        )

    def __iter__(self) -> Iterator[int]:
        for step in self.waiting():
            self.deliver(step)
            yield step

    def deliver_all(self) -> list[int]:
        return list(self)

    def play(self, query: StreamingQuery, steps: Iterable[int] | None = None) -> None:
        """Deliver steps (default: all pending) as one micro-batch each, then stop the query."""
        try:
            for step in self.waiting() if steps is None else steps:
                self.deliver(step)
                query.processAllAvailable()
        finally:
            query.stop()

    def stream(self) -> DataFrame:
        """Stream Parquet steps as they are delivered."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.inbox)

    def read(self, step: int) -> DataFrame:
        """Read a single delivered Parquet step."""
        return self.spark.read.schema(self.schema).parquet(f"{self.inbox}/{step}")


def _stage_replay(steps_df: DataFrame, file_format: str) -> Replay:
    spark = steps_df.sparkSession
    replay = Replay(
        spark, create_scratch_dir(spark, "replay"), steps_df.drop("step").schema
    )
    steps_df.write.save(
        f"{replay.folder}/waiting",
        file_format,
        partitionBy="step",
        **SPLITTABLE_PARQUET_OPTIONS,
    )
    files.make_folder(spark, replay.inbox)
    return replay


def replay_deliveries(df: DataFrame) -> Replay:
    """Create a replay with one Parquet step per ``delivery`` value."""
    return _stage_replay(df.withColumn("step", F.col("delivery")), "parquet")


def replay_lines(lines_df: DataFrame) -> Replay:
    """Create a text replay with one step per ``delivery`` and one line per ``payload``."""
    return _stage_replay(
        lines_df.select("payload", F.col("delivery").alias("step")), "text"
    )


def replay_ranges(df: DataFrame, range_col: Column, steps: int = 3) -> Replay:
    """Create a Parquet replay whose steps are equal-width ranges of a non-null integer column."""
    min_value, max_value = df.agg(F.min(range_col), F.max(range_col)).first()
    step = F.lit(0)
    if min_value is not None:
        for i in range(1, steps):
            step += (range_col > min_value + (max_value - min_value) * i // steps).cast(
                "int"
            )
    return _stage_replay(df.withColumn("step", step), "parquet")


def replay_csv(history_df: DataFrame, compression: str | None = None) -> str:
    """Write recorded history in its source CSV format and return the output path."""
    path = f"{create_scratch_dir(history_df.sparkSession, 'history')}/csv"
    write_event_csv(history_df, path, compression)
    return path
