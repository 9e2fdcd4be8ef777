"""Tests that erasure shuffles only session IDs, never full rows."""

from pyspark.sql import functions as F

from sessionscore.jobs.erase import run_erasure
from sessionscore.sources.partitions import PartitionedTable
from tests import made_up
from tests.effort import measure_shuffle_bytes


def test_write_and_erasure_do_not_shuffle_wide_rows(spark, folder):
    wide_df = spark.range(10_000).select(
        (F.col("id") % 10).cast("string").alias("user_session"),
        F.array(*map(F.rand, range(0, 3_200, 100))).alias("prod_vec"),
        (F.col("id") % 3).alias("day"),
    )
    table = PartitionedTable(spark, f"{folder}/table", wide_df.schema.toDDL(), ["day"])
    requests_df = made_up.table(spark, [("7",)], "user_session string")

    def write_and_erase():
        table.write_to(wide_df, table.path)
        run_erasure({"silver": table}, requests_df, f"{folder}/retired")

    assert 0 < measure_shuffle_bytes(spark, write_and_erase) < 100_000
    assert table.read().count() == 9_000
