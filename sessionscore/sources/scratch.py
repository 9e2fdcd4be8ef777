"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionscore.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Each row group is read by one task, so small row groups allow parallel reads of a single file.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": 4 * 2**20}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sessionscore-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared directory, deleted when its `scratch_scope` or the application exits."""
    scratch_dir = files.ManagedFolder(spark, get_shared_dir(spark), label)
    files.make_folder(spark, scratch_dir.path)
    if scope := _scope.get():
        scope.callback(scratch_dir.discard)
    else:
        scratch_dir.discard_on_exit()
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created inside the block on exit.

    This keeps them from accumulating in long-running applications. DataFrames built in the block
    may read from them, so write out results before exiting.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage, and the result survives executor loss.
    """
    return write_table(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted weights. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return create_small_df(spark, [], schema)
