"""Test that skew-aware joins and windows match the built-in results and distribute hot keys."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionscore.operators import skew
from sessionscore.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from tests.compare import assert_same_rows, physical_plan, rows

NUM_ROWS = 3_000


@pytest.fixture
def facts(spark):
    """Return skewed rows: a third share one key, a third have a null key, the rest are spread."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('k', id % 200) END")
    ids_df = spark.range(NUM_ROWS, numPartitions=16)
    return ids_df.select(key.alias("key"), F.hash("id").alias("at"), "id")


@pytest.fixture
def dimension(spark):
    key = F.expr("if(id = 0, 'hot', concat('k', id))")
    return spark.range(150).select(key.alias("key"), (F.col("id") * 2).alias("value"))


@pytest.fixture
def fixed_partitions(configure):
    configure("spark.sql.adaptive.enabled", "false")


def max_partition_rows(df) -> int:
    return max(count for _, count in rows(df.groupBy(F.spark_partition_id()).count()))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_huge, facts, dimension, how):
    joined_df = skew.lookup_join(facts, dimension, ["key"], how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(rows(joined_df), rows(facts.join(dimension, "key", how)))


def test_salted_lookup_spreads_hot_keys_across_partitions(
    as_if_huge, fixed_partitions, configure, facts, dimension
):
    configure(SHUFFLE_PARTITIONS.key, 32)
    assert max_partition_rows(facts.join(dimension, "key", "left")) >= NUM_ROWS / 3
    assert (
        max_partition_rows(skew.lookup_join(facts, dimension, ["key"], "left"))
        < NUM_ROWS / 6
    )


def test_salted_lookup_matches_int_and_bigint_join_keys(spark, as_if_huge):
    int_keys_df = spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "int(id % 2) AS key"
    )
    assert (
        skew.lookup_join(int_keys_df, spark.range(2).toDF("key"), ["key"]).count()
        == NUM_ROWS
    )


def test_broadcast_depends_on_measured_size(spark, configure):
    configure(BROADCAST_BYTES.key, 20_000)
    small_df, large_df = (
        spark.range(100).select(F.lit("x" * n).alias("key")) for n in (10, 1000)
    )
    assert skew.fits_broadcast(small_df)
    assert not skew.fits_broadcast(large_df)


def test_large_dimension_is_pruned_to_batch_keys(spark, configure):
    configure(BROADCAST_BYTES.key, 20_000)
    large_df = spark.range(100_000).selectExpr("id AS key", "-id AS value")
    pruned_df = skew.prune_dimension(
        large_df, spark.range(1_000).selectExpr("id % 3 - 1 AS key")
    )
    assert sorted(rows(pruned_df)) == [(0, 0), (1, -1)]
    assert skew.fits_broadcast(pruned_df) and not skew.fits_broadcast(large_df)


def test_only_keys_above_row_threshold_are_hot(configure, facts):
    assert skew.hot_key_filter(facts, ["key"]) is None
    configure(HOT_KEY_ROWS.key, 100)
    hot_df = facts.filter(skew.hot_key_filter(facts, ["key"]))
    assert set(rows(hot_df, "key")) == {("hot",), (None,)}


@pytest.mark.parametrize("aggregate", [F.sum, F.max, F.min])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregate_matches_plain_window(as_if_huge, facts, aggregate, keys):
    actual_df = skew.with_running_aggregate(
        facts, "so_far", aggregate, F.col("id"), keys, ["at", "id"]
    )
    expected_col = aggregate("id").over(Window.partitionBy(*keys).orderBy("at", "id"))
    assert_same_rows(rows(actual_df), rows(facts.withColumn("so_far", expected_col)))


@pytest.mark.parametrize("partitions", [8, 100])
def test_lagged_values_cross_partitions_of_any_size(
    as_if_huge, configure, facts, partitions
):
    configure(SHUFFLE_PARTITIONS.key, partitions)
    subset_df = facts.filter("id < 300")
    actual_df = skew.with_lagged_values(
        subset_df, "before", "id", ["key"], ["at", "id"], reach=5
    )
    window_spec = Window.partitionBy("key").orderBy("at", "id")
    expected_col = F.array(
        *(F.lag("id", offset).over(window_spec) for offset in range(1, 6))
    )
    assert_same_rows(
        rows(actual_df), rows(subset_df.withColumn("before", expected_col))
    )


def test_duplicate_rows_are_numbered_across_many_partitions(
    as_if_huge, fixed_partitions, configure, facts
):
    configure(SHUFFLE_PARTITIONS.key, 32)
    duplicates_df = facts.select(F.lit("hot").alias("key"), F.lit(0).alias("at"))
    numbered_df = skew.with_running_aggregate(
        duplicates_df, "place", F.sum, F.lit(1), ["key"], ["at"]
    )
    numbered_rows = rows(numbered_df.select("place", F.spark_partition_id()))
    assert sorted(row_number for row_number, _ in numbered_rows) == list(
        range(1, NUM_ROWS + 1)
    )
    assert len({partition_id for _, partition_id in numbered_rows}) >= 8


def test_chained_aggregation_does_not_reshuffle_non_hot_keys(as_if_huge, facts):
    def get_max_row_number(numbered_df):
        return numbered_df.groupBy("key").agg(F.max("place"))

    counts_df = skew.with_running_aggregate(
        facts, "place", F.sum, F.lit(1), ["key"], ["id"], then=get_max_row_number
    )
    non_hot_plan = physical_plan(counts_df).partition("Range (")[0]
    assert non_hot_plan.count("Exchange") == 1
    assert_same_rows(rows(counts_df), rows(facts.groupBy("key").count()))


def test_sampling_detects_hot_key_among_frequent_keys(spark):
    large_df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id % 80) AS key")
    hot_df = large_df.filter(skew.hot_key_filter(large_df, ["key"]))
    assert rows(hot_df.distinct()) == [(-1,)]


def test_aqe_does_not_coalesce_hot_key_partitions(as_if_huge, facts):
    hot_df = facts.filter("key = 'hot'")
    numbered_df = skew.with_running_aggregate(
        hot_df, "place", F.sum, F.lit(1), ["key"], ["id"]
    )
    partition_sizes = Counter(
        partition_id
        for _, partition_id in rows(numbered_df.select("place", F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 6
