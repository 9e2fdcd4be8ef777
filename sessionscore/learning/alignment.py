"""Align and compare two versions of the product vectors from different embedding spaces."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.vectors import (
    array_literal,
    unrolled_dot,
    l1_energy,
    l2_norm,
    vector_sum,
)
from sessionscore.operators.catalogue import vector_width


def fit_procrustes_rotation(pairs: DataFrame, dim: int) -> np.ndarray:
    """Return the orthogonal Procrustes matrix that best aligns ``new`` vectors with ``old`` ones.

    Spark aggregates the cross-covariance; only that small square matrix is decomposed on the driver.
    """
    covariance_rows = (
        pairs.dropna()
        .select(F.posexplode("old").alias("axis", "component"), "new")
        .groupBy("axis")
        .agg(vector_sum("new", dim, "component"))
    )
    covariance = np.zeros((dim, dim))
    for axis, row in covariance_rows.collect():
        covariance[axis] = row
    u, _, vt = np.linalg.svd(covariance)
    return u @ vt


def compute_version_drift(old_vectors: DataFrame, new_vectors: DataFrame) -> DataFrame:
    """Return each product's status (kept, dropped or added), both energies and aligned cosine."""
    dim = vector_width(old_vectors)
    pairs = old_vectors.select("word", F.col("vector").alias("old")).join(
        new_vectors.select("word", F.col("vector").alias("new")), "word", "full"
    )
    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .otherwise("kept")
    )
    rotation = array_literal(fit_procrustes_rotation(pairs, dim), 2)
    product_cols = {
        "status": status,
        "old_energy": l1_energy("old"),
        "new_energy": l1_energy("new"),
        "lengths": l2_norm("old") * l2_norm("new"),
    }
    # Multiply row by row to keep the expression small enough for Spark's code generation.
    aligned_dot = F.sum(F.get("old", "axis") * unrolled_dot("row", "new", dim))
    return (
        pairs.withColumns(product_cols)
        .select("*", F.posexplode(rotation).alias("axis", "row"))
        .groupBy("word", *product_cols)
        .agg(F.try_divide(aligned_dot, F.col("lengths")).alias("aligned_cosine"))
        .drop("lengths")
    )
