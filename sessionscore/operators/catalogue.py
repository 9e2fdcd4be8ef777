"""Operators on the product vector table, with columns ``word`` (product id) and ``vector``."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.vectors import embedding_array, l1_energy, l2_norm, unit

# Two independent hashes that together identify a unit vector. Arrays are slow keys in Spark.
DIRECTION_COLUMNS = ("direction_high", "direction_low")


def vector_width(vectors: DataFrame) -> int:
    """Return the vector dimension, or 1 for an empty table, where any dimension is valid."""
    row = vectors.select(F.size("vector")).first()
    return row[0] if row else 1


def with_array_vectors(vectors: DataFrame) -> DataFrame:
    """Convert the ``vector`` column to arrays if it holds MLlib vectors."""
    if isinstance(vectors.schema["vector"].dataType, VectorUDT):
        return vectors.withColumn("vector", embedding_array("vector"))
    return vectors


def with_energy(vectors: DataFrame) -> DataFrame:
    """Add each product's ``energy``, unless the column already exists."""
    if "energy" in vectors.columns:
        return vectors
    return with_array_vectors(vectors).withColumn("energy", l1_energy("vector"))


def product_energies(
    vectors: DataFrame, output_column: str = "product_energy"
) -> DataFrame:
    """Return ``product_id`` and energy, the only vector feature needed for scoring."""
    return (
        with_energy(vectors).select("word", "energy").toDF("product_id", output_column)
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize vectors and add `DIRECTION_COLUMNS`. Drop zero vectors, which lack a direction."""
    unit_vectors = vectors.filter(l2_norm("vector") > 0).select(
        "word", unit("vector").alias("vector")
    )
    return unit_vectors.withColumns(
        {name: F.xxhash64(F.lit(name), "vector") for name in DIRECTION_COLUMNS}
    )
