"""Skew-safe joins and window operations that stay parallel when one key dominates the data.

E-commerce traffic is inherently skewed: a best-selling product appears in many events, and a
session ID embedded in a cached page is shared by many shoppers.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from sessionscore.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from sessionscore.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Key counts are estimated from a sample in which the smallest hot key has about this many rows.
_SAMPLES_PER_HOT_KEY = 200

# Skip measuring a table whose files are smaller than the broadcast limit by at least this factor.
_TINY_FILES_FACTOR = 128

# Maximum fraction of the driver heap a broadcast table may use, regardless of the configured limit.
_BROADCAST_HEAP_SHARE = 1 / 12

_ROW_OVERHEAD_BYTES = 48
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A key is hot if it has more than `HOT_KEY_ROWS` rows and would fill over half of an average
    shuffle partition, so there are fewer than two per partition. Counts are estimated and keys are
    compared by hash. Misclassifying a key changes its execution path but not the result.
    """
    min_rows = HOT_KEY_ROWS.get(rows.sparkSession)
    max_hot_keys = 2 * SHUFFLE_PARTITIONS.get(rows.sparkSession)
    fraction = _SAMPLES_PER_HOT_KEY / max(min_rows, _SAMPLES_PER_HOT_KEY)
    # Cast to string so the hash matches across tables that store the key with different types.
    key_hash = (
        F.xxhash64(*(F.col(name).cast("string") for name in keys)) if keys else F.lit(0)
    )
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    threshold = counts.agg(
        F.greatest(F.sum("count") / max_hot_keys, F.lit(min_rows * fraction))
    )
    hot_hashes = [
        row.key for row in counts.filter(F.col("count") > threshold.scalar()).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _field_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, _FIXED_WIDTH_TYPES):
        return F.lit(8)
    if isinstance(data_type, (StringType, BinaryType)):
        return 16 + F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH_TYPES
    ):
        return 24 + 8 * F.coalesce(F.array_size(field.name), F.lit(0))
    raise TypeError(
        f"Cannot measure the column {field.name} of type {data_type.simpleString()}"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _has_tiny_files(df: DataFrame) -> bool:
    return estimate_size_bytes(df) * _TINY_FILES_FACTOR <= BROADCAST_BYTES.get(
        df.sparkSession
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a table fits the broadcast limit, scanning it unless its files are tiny."""
    if _has_tiny_files(df):
        return True
    spark = df.sparkSession
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    limit = min(BROADCAST_BYTES.get(spark), heap_bytes * _BROADCAST_HEAP_SHARE)
    row_bytes = sum(
        (_field_bytes(field) for field in df.schema), F.lit(_ROW_OVERHEAD_BYTES)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def _hot_key_salt_counts(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt values for each key, or None if no key needs salting."""
    is_hot = hot_key_filter(facts, keys)
    if is_hot is None:
        return None
    return F.when(is_hot, SHUFFLE_PARTITIONS.get(facts.sparkSession)).otherwise(1)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join skewed facts to a dimension with few rows per key (inner, left, left_semi or left_anti).

    The dimension is broadcast if it fits the broadcast limit. Otherwise it is shuffled and hot keys
    are salted: their dimension rows are replicated to spread the join across tasks. The salt is
    derived from the fact's input partition ID, which is stable across task retries.

    If ``facts`` is expensive to compute, pass ``counted_in`` to detect hot keys on a cheaper
    DataFrame with at least as many rows per key.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    num_salts = _hot_key_salt_counts(facts if counted_in is None else counted_in, keys)
    if num_salts is None:
        return facts.join(dimension, list(keys), how)
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")


def prune_dimension(dimension: DataFrame, keys: DataFrame) -> DataFrame:
    """Materialize the dimension rows that match ``keys``, which may contain duplicates.

    A tiny dimension is returned unfiltered. A small key set is broadcast, so the dimension is
    scanned without being broadcast or shuffled.
    """
    if _has_tiny_files(dimension):
        return dimension
    distinct_keys = keys.distinct()
    if not _has_tiny_files(distinct_keys):
        # Materialize the keys to avoid computing them for both the size check and the join.
        distinct_keys = materialize(distinct_keys, "keys")
    return materialize(
        lookup_join(dimension, distinct_keys, keys.columns, "left_semi"), "needed"
    )


def with_range_partition_id(
    rows: DataFrame, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows roughly evenly and add a partition ID that increases with ``order_by``."""
    num_partitions = SHUFFLE_PARTITIONS.get(rows.sparkSession)
    # Break ties by input partition ID so that large runs of identical rows are also split.
    partitioned = rows.withColumn(
        output_col, F.spark_partition_id()
    ).repartitionByRange(num_partitions, *order_by, output_col)
    return partitioned.withColumn(output_col, F.spark_partition_id())


def collect_sorted_lists(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[Column] = (),
) -> DataFrame:
    """Collect the last ``order_by`` column into a ``list`` per key and compute any ``sums``.

    Lists are sorted by ``order_by``. Hot keys are sorted in parallel range partitions and
    concatenated at the end, but each list must still fit in a single row.
    """

    def collect_sorted(*columns: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*columns)))[columns[-1]]

    aggregates = [collect_sorted(*order_by).alias("list"), *sums]
    is_hot = hot_key_filter(rows, keys)
    non_hot_lists = (
        (rows if is_hot is None else rows.filter(~is_hot))
        .groupBy(*keys)
        .agg(*aggregates)
    )
    if is_hot is None:
        return non_hot_lists
    totals = (
        F.sum(name).alias(name) for name in non_hot_lists.drop(*keys, "list").columns
    )
    return non_hot_lists.unionByName(
        with_range_partition_id(rows.filter(is_hot), "_slice", [*keys, *order_by])
        .groupBy(*keys, "_slice")
        .agg(*aggregates)
        .groupBy(*keys)
        .agg(F.flatten(collect_sorted("_slice", "list")).alias("list"), *totals)
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _with_skew_safe_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    window_fn: Callable[[WindowSpec], Column],
    carryover_fn: Transform,
    counted_in: DataFrame | None,
    then: Transform,
) -> DataFrame:
    """Add a backward-looking window column without processing an entire hot key in one task.

    Hot keys are range-partitioned into ordered slices. For each slice, ``carryover_fn`` builds a
    few rows that summarize all preceding rows. These sort first in the window and are then dropped.
    """
    per_key_expr = window_fn(Window.partitionBy(*keys).orderBy(*order_by))
    is_hot = hot_key_filter(rows if counted_in is None else counted_in, keys)
    if is_hot is None:
        return then(rows.withColumn(output_col, per_key_expr))

    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    slices = materialize(
        with_range_partition_id(rows.filter(is_hot), "_slice", [*keys, *order_by]),
        "slices",
    )
    with_carryover = slices.withColumn("_own", F.lit(True)).unionByName(
        carryover_fn(slices).withColumn("_own", F.lit(False)), allowMissingColumns=True
    )
    # Sorted rows compress so well that Spark would otherwise coalesce the slices into one task.
    with_carryover = with_carryover.repartitionById(
        SHUFFLE_PARTITIONS.get(rows.sparkSession), "_slice"
    )
    per_slice_expr = window_fn(
        Window.partitionBy(*keys, "_slice").orderBy("_own", *order_by)
    )
    hot_rows = (
        with_carryover.withColumn(output_col, per_slice_expr)
        .filter("_own")
        .drop("_own", "_slice")
    )
    return then(rows.filter(~is_hot).withColumn(output_col, per_key_expr)).unionByName(
        then(hot_rows)
    )


def with_running_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    counted_in: DataFrame | None = None,
    then: Transform = _identity,
) -> DataFrame:
    """Add the running `F.sum`, `F.min` or `F.max` of a value per key, including the current row.

    ``order_by`` sorts ascending with nulls first. See `lookup_join` for ``counted_in``. ``then`` is
    a follow-up per-key transform, such as an aggregation. Passing it here reuses the partitioning
    of non-hot keys and avoids shuffling them again.
    """

    def get_preceding_aggregates(slices: DataFrame) -> DataFrame:
        preceding_window = Window.partitionBy(*keys).orderBy("_slice")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        slice_aggregates = slices.groupBy(*keys, "_slice").agg(
            agg_fn(output_col).alias(output_col)
        )
        return slice_aggregates.withColumn(
            output_col, agg_fn(output_col).over(preceding_window)
        )

    def build_running_aggregate(window: WindowSpec) -> Column:
        return agg_fn(output_col).over(window.rowsBetween(Window.unboundedPreceding, 0))

    with_value = rows.withColumn(output_col, value)
    return _with_skew_safe_window(
        with_value,
        keys,
        order_by,
        output_col,
        build_running_aggregate,
        get_preceding_aggregates,
        counted_in,
        then,
    )


def with_lagged_values(
    rows: DataFrame,
    output_col: str,
    input_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    reach: int = 1,
    counted_in: DataFrame | None = None,
    then: Transform = _identity,
) -> DataFrame:
    """Add an array of the previous ``reach`` values of ``input_col`` per key, nearest first.

    Lags before the key's first row are null. See `with_running_aggregate` for the other arguments.
    """

    def get_preceding_rows(slices: DataFrame) -> DataFrame:
        descending_window = Window.partitionBy(*keys, "_slice").orderBy(
            *map(F.desc, order_by)
        )
        preceding_window = (
            Window.partitionBy(*keys).orderBy("_slice").rowsBetween(-reach, -1)
        )
        return (
            slices.withColumn("_from_end", F.row_number().over(descending_window))
            .filter(F.col("_from_end") <= reach)
            .groupBy(*keys, "_slice")
            .agg(
                F.collect_list(F.struct(*dict.fromkeys([*order_by, input_col]))).alias(
                    "_tail"
                )
            )
            .withColumn(
                "_tail", F.flatten(F.collect_list("_tail").over(preceding_window))
            )
            .select(*keys, "_slice", F.inline("_tail"))
        )

    def build_lag_array(window: WindowSpec) -> Column:
        return F.array(
            *(F.lag(input_col, offset).over(window) for offset in range(1, reach + 1))
        )

    return _with_skew_safe_window(
        rows,
        keys,
        order_by,
        output_col,
        build_lag_array,
        get_preceding_rows,
        counted_in,
        then,
    )
