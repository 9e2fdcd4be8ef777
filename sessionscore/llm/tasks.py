"""Helpers for running NumPy and Arrow code on size-limited batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import sessionscore
from sessionscore.settings import SHUFFLE_PARTITIONS
from sessionscore.sources import files
from sessionscore.sources.scratch import get_shared_dir

Batches = Iterable[pa.RecordBatch]

# Limit the text per batch, because vectorized code allocates several temporary values per byte.
TARGET_BATCH_BYTES = 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_ARCHIVE_NAME = "sessionscore-tasks.zip"


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and limit the Arrow batch size, unless it is already set.

    Spark's default batches hold tens of megabytes of text, and each task keeps several off-heap
    copies. The setting cannot be restored, because plans run lazily after the operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, TARGET_BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those that start later."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
        return
    package_dir = Path(sessionscore.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = files.ManagedFolder(spark, get_shared_dir(spark), "code")
    files.write_bytes(spark, f"{folder.path}/{_ARCHIVE_NAME}", buffer.getvalue())
    folder.discard_on_exit()
    sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func``, which yields dicts of equal-length columns, to each task's Arrow batches."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in func(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()
        # Python workers are reused and would otherwise hold their peak memory in later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices sized by the first (text) column."""
    _configure_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        chunks = (
            pa.array(func(*(column[start:end] for column in columns)), arrow_type)
            for start, end in split_by_size(
                pc.binary_length(columns[0]).to_numpy(), TARGET_BATCH_BYTES
            )
        )
        return pa.concat_arrays([pa.array([], arrow_type), *chunks])

    return F.arrow_udf(run, return_type)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose total size, excluding the last row, is below ``limit``."""
    return _runs((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def rebatch(
    batches: Batches,
    column: str = "text",
    limit: int = TARGET_BATCH_BYTES,
    row_bytes: int = 16,
) -> Iterator[pa.RecordBatch]:
    """Resize batches to about ``limit`` bytes, counting ``column`` plus ``row_bytes`` per row."""

    def iter_numbered_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            sizes = (
                pc.binary_length(batch[column]).to_numpy().astype(np.int64) + row_bytes
            )
            batch_ids = (total_bytes + np.cumsum(sizes) - sizes) // limit
            yield from (
                (batch_ids[start], batch[start:end]) for start, end in _runs(batch_ids)
            )
            total_bytes += sizes.sum()

    for _, slices in groupby(iter_numbered_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


def groups(batches: Batches, column: str) -> Iterator[tuple[int, Batches]]:
    """Yield each integer key with an iterator of its batches. Input must be sorted by ``column``."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[column].to_numpy()
            yield from (
                (int(keys[start]), batch[start:end]) for start, end in _runs(keys)
            )

    for key, slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), slices)


def repartition_by_shard(
    df: DataFrame, num_shards: int, *sort_columns: str
) -> DataFrame:
    """Spread zero-indexed shards evenly across partitions, sorted so `groups` can stream them."""
    num_partitions = min(num_shards, SHUFFLE_PARTITIONS.get(df.sparkSession))
    partitioned = df.repartitionById(
        num_partitions, (F.col("shard") % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shard", *sort_columns)
