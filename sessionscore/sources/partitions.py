"""Crash-safe partition overwrites.

New partitions are fully staged and committed with a single rename, then swapped in one at a time.
An interrupted swap is completed by the next run. Replaced partitions are moved to a
caller-supplied archive directory and are never deleted.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sessionscore.session import session_defaults
from sessionscore.sources import files
from sessionscore.sources.scratch import create_empty_df
from sessionscore.sources.tables import PARQUET

# Concurrent writers let a task keep one file open per partition, avoiding a sort by partition.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 16}

# Each open file buffers one row group in memory.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**24,
    "orc.stripe.size": 2**24,
}


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by the ``divided_by`` columns. Overwrites apply at the first level."""

    spark: SparkSession
    path: str
    schema: str
    divided_by: Sequence[str]
    file_format: str = PARQUET

    @property
    def _incoming(self) -> str:
        return f"{self.path}/_incoming"

    def read(self) -> DataFrame:
        """Read the table. Filters on the partition column use partition pruning."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(self.path, self.file_format, self.schema)

    def write_to(self, df: DataFrame, output_dir: str, mode: str = "error") -> None:
        """Write a DataFrame to a directory using this table's partitioning, without a shuffle.

        Each task writes one file to every partition for which it has rows.
        """
        with session_defaults(df.sparkSession, _CONCURRENT_WRITER_CONF):
            df.write.save(
                output_dir,
                self.file_format,
                mode,
                list(self.divided_by),
                **_FILE_OPTIONS,
            )

    def replace(
        self, dfs: Iterable[DataFrame], archive_dir: str, truncate_values: Iterable = ()
    ) -> None:
        """Overwrite the partitions present in ``dfs`` and clear any others in ``truncate_values``."""
        self.recover(archive_dir)
        with files.staging_folder(self.spark, self.path) as staging:
            for df in dfs:
                self.write_to(df, staging.path, "append")
            for value in truncate_values:
                files.make_folder(
                    self.spark, f"{staging.path}/{self.divided_by[0]}={value}"
                )
            staging.move_to(files.ManagedFolder(self.spark, self._incoming, "run").path)
        self.recover(archive_dir)
        staging.discard()

    def recover(self, archive_dir: str) -> None:
        """Complete pending partition swaps. Call this before reading the input for `replace`."""
        for run in files.names(self.spark, self._incoming):
            for partition in files.names(self.spark, f"{self._incoming}/{run}"):
                target_path = f"{self.path}/{partition}"
                if files.exists(self.spark, target_path):
                    files.publish(
                        self.spark, target_path, f"{archive_dir}/{run}/{partition}"
                    )
                files.publish(
                    self.spark, f"{self._incoming}/{run}/{partition}", target_path
                )
