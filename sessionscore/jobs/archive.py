"""Compacted, date-partitioned audit archives of bronze and gold. Live layers are not modified."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionscore.functions.times import utc_date
from sessionscore.jobs.live import Lakehouse
from sessionscore.sources import files
from sessionscore.sources.partitions import PartitionedTable
from sessionscore.sources.tables import PARQUET, validate_increment_name
from sessionscore.streaming.layers import bronze_table, gold_table

# Timestamp column that determines the archive date for each layer.
LAYER_TIME_COLUMNS = {"bronze": "arrived_at", "gold": "batch_time"}

# Increment name reserved for compaction output. Callers cannot use it.
_MERGED_INCREMENT = "all.merged"

# Approximate target file size when compacting a date partition.
_TARGET_FILE_BYTES = 16 * 2**20

Checksum = dict[str, int | None]


def _checksum_terms(columns: list[str]) -> list[Column]:
    """Return per-row checksum terms: 1 for the row count, plus the parts of a 128-bit hash."""
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    values = [*columns, *map(F.isnull, columns)]
    hashes = [F.xxhash64(F.lit(seed), *values) for seed in range(2)]
    # Split each hash into 32-bit halves to avoid overflow when summing.
    halves = [
        F.shiftright(F.shiftleft(row_hash, shift), 32)
        for row_hash in hashes
        for shift in (0, 32)
    ]
    return [F.lit(1), *halves]


def _checksum_sums(columns: list[str]) -> list[Column]:
    return [
        F.sum(term).alias(f"sum_{n}") for n, term in enumerate(_checksum_terms(columns))
    ]


def checksum(df: DataFrame) -> Checksum:
    """Compute an order-independent checksum from the row count and summed row hashes."""
    return df.agg(*_checksum_sums(df.columns)).first().asDict()


@dataclass(frozen=True)
class ArchiveStats:
    """An archive's ``row_count`` and ``sessions`` by date, and its `checksum` (None if empty)."""

    by_date: DataFrame
    checksum: Checksum | None


@dataclass(frozen=True)
class HistoryTable:
    """A layer's archive, partitioned as ``archive_date=D/increment=NAME`` with D from ``time``."""

    spark: SparkSession
    path: str
    schema: str
    time: str
    file_format: str = PARQUET

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _table(self) -> PartitionedTable:
        schema = f"{self.schema}, archive_date date, increment string"
        partition_cols = "archive_date", "increment"
        return PartitionedTable(
            self.spark, self.path, schema, partition_cols, self.file_format
        )

    @property
    def _retired(self) -> str:
        return f"{self.path}/_replaced"

    def increments(self) -> list[str]:
        """List the names of all increments added so far."""
        return files.names(self.spark, f"{self.path}/_increments")

    def add(self, df: DataFrame, name: str) -> None:
        """Append an increment idempotently. A retry only completes an interrupted write."""
        validate_increment_name(name)
        pending_dir = f"{self.path}/_increments/{name}"
        if not files.exists(self.spark, pending_dir):
            partitions = {"archive_date": utc_date(self.time), "increment": F.lit(name)}
            with files.staging_folder(self.spark, self.path) as staging:
                self._table.write_to(
                    df.select(*self.columns).withColumns(partitions), staging.path
                )
                staging.move_to(pending_dir)
        self.complete(name)

    def complete(self, name: str) -> None:
        """Move an increment's pending files into their date partitions."""
        self._table.recover(self._retired)
        pending_dir = f"{self.path}/_increments/{name}"
        for day in files.names(self.spark, pending_dir):
            for part in files.names(self.spark, f"{pending_dir}/{day}"):
                files.publish(
                    self.spark,
                    f"{pending_dir}/{day}/{part}",
                    f"{self.path}/{day}/{part}",
                )

    def _is_scattered(self, day: str) -> bool:
        """Check whether a date partition has multiple increments or multiple uncompacted files."""
        parts = files.names(self.spark, f"{self.path}/{day}")
        return len(parts) > 1 or any(
            len(files.names(self.spark, f"{self.path}/{day}/{part}")) > 1
            for part in parts
            if part != f"increment={_MERGED_INCREMENT}"
        )

    def compact(self) -> None:
        """Compact fragmented date partitions without a shuffle. Old files move to ``_replaced``."""
        self._table.recover(self._retired)
        fragmented_days = list(
            filter(self._is_scattered, files.names(self.spark, self.path))
        )
        if not fragmented_days:
            return
        df = self.read().withColumn("increment", F.lit(_MERGED_INCREMENT))

        def coalesce_partition(day: str) -> DataFrame:
            date_filter = F.col("archive_date").cast("string") == day.removeprefix(
                "archive_date="
            )
            num_files = (
                files.size(self.spark, f"{self.path}/{day}") // _TARGET_FILE_BYTES + 1
            )
            return df.filter(date_filter).coalesce(num_files)

        self._table.replace(map(coalesce_partition, fragmented_days), self._retired)

    def read(self) -> DataFrame:
        """Read the archived rows, including ``archive_date``."""
        return self._table.read().drop("increment")

    def _signed(self, source_df: DataFrame) -> DataFrame:
        """Union the archive rows (``excess`` = 1) with the source rows (``excess`` = -1)."""
        signed_dfs = (
            df.select(*self.columns, F.lit(sign).alias("excess"))
            for df, sign in ((self.read(), 1), (source_df, -1))
        )
        return reduce(DataFrame.union, signed_dfs)

    def _unbalanced_dates(self, signed_df: DataFrame) -> list[date | None]:
        """Return the dates where archive and source differ in row count or 128-bit checksum."""
        diffs = [
            F.abs(F.sum(F.col("excess") * term))
            for term in _checksum_terms(self.columns)
        ]
        by_date = signed_df.groupBy(utc_date(self.time)).agg(
            F.greatest(*diffs).alias("gap")
        )
        return [day for day, _ in by_date.filter("gap > 0").collect()]

    def tally(self) -> ArchiveStats:
        """Compute the statistics for both `differences` and `summary` in a single scan."""
        observation = Observation()
        df = self.read().observe(observation, *_checksum_sums(self.columns))
        # Count sessions during the scan, while each session's rows are still co-located.
        counts_df = df.groupBy("archive_date").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_session").alias("sessions"),
        )
        arrow_counts = counts_df.toArrow()
        # Spark prunes an empty scan from the plan, along with its observed metrics.
        metrics = observation.get if arrow_counts.num_rows else None
        return ArchiveStats(
            self.spark.createDataFrame(arrow_counts, counts_df.schema), metrics
        )

    def differences(
        self,
        source_df: DataFrame,
        expected: Checksum | None = None,
        actual: Checksum | None = None,
    ) -> DataFrame:
        """Reconcile with the source, counting ``missing`` and ``surplus`` rows per mismatched date.

        Per-date checksums cover every row on both sides. Only dates with a checksum mismatch are
        shuffled for a row-level comparison. Neither side is rescanned if ``expected`` (the source
        `checksum`) is given and equals ``actual`` (the archive checksum from `tally`).
        """
        signed_df = self._signed(source_df)
        day = utc_date(self.time)
        dates = (
            [] if actual and actual == expected else self._unbalanced_dates(signed_df)
        )
        return (
            signed_df.filter(day.isin(dates) | (F.isnull(day) & F.lit(None in dates)))
            .groupBy(*self.columns)
            .agg(F.sum("excess").alias("excess"))
            .filter(F.col("excess") != 0)
            .groupBy(utc_date(self.time).alias("archive_date"))
            .agg(
                F.sum(F.greatest(-F.col("excess"), F.lit(0))).alias("missing"),
                F.sum(F.greatest("excess", F.lit(0))).alias("surplus"),
            )
        )

    def summary(self, stats: ArchiveStats | None = None) -> DataFrame:
        """Return row, distinct row and session counts, and min and max timestamps, per date.

        To save a scan, pass ``stats`` computed by `tally` since the last `add`.
        """
        totals_df = (stats or self.tally()).by_date
        by_day = self.read().distinct().groupBy(F.col("archive_date").alias("day"))
        distinct_df = by_day.agg(
            F.count("*").alias("distinct_rows"),
            F.min(self.time).alias("first_time"),
            F.max(self.time).alias("last_time"),
        )
        return totals_df.join(
            distinct_df, F.col("archive_date").eqNullSafe(F.col("day"))
        ).select(
            "archive_date",
            "row_count",
            "distinct_rows",
            "sessions",
            "first_time",
            "last_time",
        )


def run_archive(
    spark: SparkSession, lake: Lakehouse, path: str, file_format: str = PARQUET
) -> DataFrame:
    """Archive batches added since the last run, compact, and return a reconciliation report."""
    files.require_path(spark, lake.bronze, "bronze table", "Run the live job first.")
    sources = {
        "bronze": bronze_table(spark, lake.bronze, lake.file_format),
        "gold": gold_table(spark, lake.gold, file_format=lake.file_format),
    }
    reports = []
    for layer, source in sources.items():
        history = HistoryTable(
            spark,
            f"{path}/{layer}",
            source.schema,
            LAYER_TIME_COLUMNS[layer],
            file_format,
        )
        # Increments are named after their last batch ID. The latest may have been interrupted.
        batch_ids, last_archived = source.batch_ids(), max(
            map(int, history.increments()), default=-1
        )
        history.complete(str(last_archived))
        if new_batch_ids := [
            batch_id for batch_id in batch_ids if batch_id > last_archived
        ]:
            history.add(source.read_batches(new_batch_ids), str(new_batch_ids[-1]))
        history.compact()
        diff_df = history.differences(source.read_batches(batch_ids))
        reports.append(diff_df.select(F.lit(layer).alias("layer"), "*"))
    return reduce(DataFrame.union, reports)
