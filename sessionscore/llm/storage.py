"""Intermediate tables, written to the cluster's shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sessionscore.sources.scratch import (
    SPLITTABLE_PARQUET_OPTIONS,
    create_scratch_dir,
    scratch_scope,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(folder: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet with eager shuffle file cleanup, then read the table back."""
    spark, path = rows.sparkSession, f"{folder}/rows"
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into a compressed scratch table and return a DataFrame reading it."""
    return _write(create_scratch_dir(rows.sparkSession, label), rows)


@contextmanager
def working_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables that `materialize` creates inside the block on exit.

    Yields a function that writes the block's final result, which is excluded from this cleanup.
    """
    folder = create_scratch_dir(spark, label)
    with scratch_scope():
        yield partial(_write, folder)
