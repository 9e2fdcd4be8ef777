"""An archive of all rows in a stream, indexed by hour for lookback queries."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.sources import files
from sessionscore.sources.tables import BatchTable

HOUR = timedelta(hours=1)


def epoch_hour(time_col: str) -> Column:
    """Convert a timestamp column to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(time_col) / HOUR.total_seconds())


class TimeIndexedTable:
    """A batch table with an index from each hour of ``time_col`` to the batches containing it.

    Lookback queries read only the matching batches, so their cost is unaffected by the age of the
    stream or by outlier timestamps far in the past or future.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time_col: str):
        self._spark = spark
        self._index = f"{path}/hours"
        self._time = time_col
        self._table = BatchTable(spark, f"{path}/rows", schema)

    def add(self, df: DataFrame, batch_id: int) -> list[int]:
        """Append and index a batch, and return its distinct `epoch_hour` values."""
        self._table.append(df, batch_id)
        hours = sorted(
            self.batch(batch_id).agg(F.collect_set(epoch_hour(self._time))).first()[0]
        )
        for hour in hours:
            files.make_folder(self._spark, f"{self._index}/{hour}/batch_id={batch_id}")
        return hours

    def batch(self, batch_id: int) -> DataFrame:
        return self._table.read_batches([batch_id]).drop("batch_id")

    def during(self, hours: Collection[int], max_batch_id: int) -> DataFrame:
        """Read rows in the given hours from batches up to and including ``max_batch_id``."""
        matching_batch_ids = {
            batch_id
            for hour in hours
            for batch_id in files.list_partition_numbers(
                self._spark, f"{self._index}/{hour}", "batch_id"
            )
            if batch_id <= max_batch_id
        }
        df = self._table.read_batches(matching_batch_ids).drop("batch_id")
        return df.filter(epoch_hour(self._time).isin(*hours))
