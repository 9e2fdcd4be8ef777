"""Readers for a directory of recorded tables, each stored as ``<name>.parquet``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.functions.scoring import Weights
from sessionscore.sources.models import ModelStore
from sessionscore.sources.schemas import RECORDED_SCHEMAS
from sessionscore.sources.scratch import create_scratch_dir

logger = logging.getLogger(__name__)

# The production and candidate model versions, and their vector tables.
DEPLOYED, PROPOSED = "v1", "v2"
VECTOR_TABLES = {DEPLOYED: "product_vectors", PROPOSED: "candidate_vectors"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recorded table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(RECORDED_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recorded table as a stream, without copying it."""
    # The file stream source rejects a single file path, but accepts a glob that matches it.
    return spark.readStream.schema(RECORDED_SCHEMAS[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )


def read_weights(
    spark: SparkSession, data_dir: str, *versions: str
) -> dict[str, Weights]:
    """Return the recorded weights for the given versions, omitting any that are missing."""
    weights_df = read_table(spark, data_dir, "model_weights")
    rows = weights_df.filter(F.col("model_version").isin(*versions)).collect()
    return {
        row.model_version: Weights(row.energy_w, row.cart_price_w, row.intercept)
        for row in rows
    }


def publish_recorded_models(
    spark: SparkSession, data_dir: str, *versions: str
) -> ModelStore:
    """Save recorded versions to a new model store. Log and skip versions without weights."""
    store = ModelStore(spark, create_scratch_dir(spark, "models"))
    weights = read_weights(spark, data_dir, *versions)
    for version in versions:
        if version in weights:
            vectors_df = read_table(spark, data_dir, VECTOR_TABLES[version])
            store.save(version, vectors_df, weights[version])
        else:
            logger.warning(
                "Model version %s has no weights in %s; skipping it", version, data_dir
            )
    return store
