"""Tables with atomic, idempotent writes.

Each write is staged in a hidden directory and committed with a single rename, so readers never
see partial output and retries are no-ops. Like Spark's streaming checkpoints, this requires a file
system with atomic renames and a single writer per table.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.sources import files
from sessionscore.sources.scratch import create_empty_df

PARQUET = "parquet"
TABLE_FORMATS = (PARQUET, "orc")

# The rename commits the batch, so no _SUCCESS marker is needed.
_BATCH_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def validate_increment_name(name: str) -> None:
    """Raise `ValueError` if the increment name is not a safe directory name."""
    if not re.fullmatch(r"[^\W_][\w-]*", name):
        raise ValueError(
            f"An increment's name is a word with - or _ inside at most, not {name!r}"
        )


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one ``batch_id=N`` partition per non-empty micro-batch.

    If ``announced`` is set, each batch also writes a commit marker to a flat directory, so
    consumers can discover new batches without listing the data files of earlier ones.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = PARQUET
    announced: bool = False

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Skip it and return False if it is empty or already committed.

        The DataFrame is always evaluated, because a stateful query commits its state as it runs.
        """
        with files.staging_folder(self.spark, self.path) as staging:
            writer = df.withColumn("batch_id", F.lit(batch_id)).write
            writer.save(
                staging.path, self.file_format, partitionBy="batch_id", **_BATCH_OPTIONS
            )
            return self.adopt(f"{staging.path}/batch_id={batch_id}", batch_id)

    def adopt(self, staged_path: str, batch_id: int) -> bool:
        """Commit a staged subdirectory as a batch. Return False if missing or already committed."""
        if not files.exists(self.spark, staged_path):
            return False
        is_new = files.publish(self.spark, staged_path, self.folder(batch_id))
        if self.announced:
            self.announce(batch_id)
        return is_new

    def announce(self, batch_id: int) -> None:
        """Idempotently write a commit marker to notify consumers of a committed batch."""
        with files.staging_folder(self.spark, self.path) as staging:
            files.write_bytes(self.spark, staging.path, str(batch_id).encode())
            staging.move_to(f"{self.path}/_batches/{batch_id}")

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def batch_ids(self) -> list[int]:
        return files.list_partition_numbers(self.spark, self.path, "batch_id")

    def read(self) -> DataFrame:
        """Read a snapshot with the ``batch_id`` column. Batches appended later are not visible."""
        return self._scan([self.path] if files.exists(self.spark, self.path) else [])

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing the files of other batches."""
        existing_paths = [
            path
            for path in map(self.folder, batch_ids)
            if files.exists(self.spark, path)
        ]
        return self._scan(existing_paths, basePath=self.path)

    def follow(self, **options: bool) -> DataFrame:
        """Read the table as a stream of complete batches."""
        files.make_folder(self.spark, self.path)
        schema = f"{self.schema}, batch_id bigint"
        return self.spark.readStream.load(
            self.path, self.file_format, schema, **options
        )

    def announcements(self) -> DataFrame:
        """Read the commit markers as a stream of ``batch_id`` values."""
        files.make_folder(self.spark, f"{self.path}/_batches")
        return self.spark.readStream.csv(f"{self.path}/_batches", "batch_id bigint")

    def _scan(self, paths: Sequence[str], **options: str) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint"
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(list(paths), self.file_format, schema, **options)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserting named increments.

    ``combine`` reduces rows in the table's schema to one per key: new keys are inserted, and
    existing keys are merged with their stored row. A merge writes only the increment, so its cost
    is independent of table size. Readers combine the latest snapshot with subsequent increments,
    and the result is compacted into a new snapshot every ``snapshot_every`` merges.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 16

    def merge(self, df: DataFrame, name: str) -> bool:
        """Upsert an increment. Skip it and return False if its name was already merged."""
        validate_increment_name(name)
        snapshot_version = self._in_snapshot()
        increments = self._since(snapshot_version)
        if name in increments or files.exists(self.spark, f"{self.path}/folded/{name}"):
            return False
        self._write(self.combine(df), f"increments/after={snapshot_version}/{name}")
        if len(increments) + 1 >= self.snapshot_every:
            self.compact()
        return True

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_version = self._in_snapshot()
        snapshot_paths = (
            [f"{self.path}/snapshots/increments={snapshot_version}"]
            if snapshot_version
            else []
        )
        increment_paths = [
            f"{self.path}/increments/after={snapshot_version}/{name}"
            for name in self._since(snapshot_version)
        ]
        paths = snapshot_paths + increment_paths
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return self.combine(df) if len(paths) > 1 else df

    def compact(self) -> None:
        """Compact the current rows into a snapshot, so reads need no merge."""
        snapshot_version = self._in_snapshot()
        if increments := self._since(snapshot_version):
            for name in increments:
                files.make_folder(self.spark, f"{self.path}/folded/{name}")
            self._write(
                self.read(),
                f"snapshots/increments={snapshot_version + len(increments)}",
            )

    def version(self) -> int:
        """Return the number of increments merged so far."""
        snapshot_version = self._in_snapshot()
        return snapshot_version + len(self._since(snapshot_version))

    def _since(self, snapshot_version: int) -> list[str]:
        return files.names(
            self.spark, f"{self.path}/increments/after={snapshot_version}"
        )

    def _in_snapshot(self) -> int:
        return max(
            files.list_partition_numbers(
                self.spark, f"{self.path}/snapshots", "increments"
            ),
            default=0,
        )

    def _write(self, df: DataFrame, relative_path: str) -> None:
        with files.staging_folder(self.spark, self.path) as staging:
            df.write.parquet(staging.path)
            staging.move_to(f"{self.path}/{relative_path}")
