"""Vector arithmetic on ``array<double>`` columns.

The aggregates take the vectors' ``width`` and keep one plain sum per component, which Spark adds
up before it shuffles.
"""

import json
import sys
from collections.abc import Iterable

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionscore.functions.columns import ColumnOrName


def embedding_array(vector: ColumnOrName) -> Column:
    """An MLlib vector as ``array<double>``."""
    return vector_to_array(vector)


def array_literal(values: Iterable, ndim: int) -> Column:
    """Build a constant, possibly ragged array of doubles, passed to Spark as a single literal."""
    schema = "array<" * ndim + "double" + ">" * ndim
    return F.from_json(F.lit(json.dumps(values, default=list)), schema)


def array_sum(values: ColumnOrName) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def l1_energy(vector: ColumnOrName) -> Column:
    """Compute a product's energy, defined as the L1 norm of its vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.abs(x))


def interaction_energy(interactions: ColumnOrName) -> Column:
    """Compute the weighted sum of L1 norms over an ``array<struct<vector, weight>>``."""
    return array_sum(
        F.transform(
            interactions, lambda entry: l1_energy(entry["vector"]) * entry["weight"]
        )
    )


def scale_vector(vector: ColumnOrName, factor: Column) -> Column:
    """Multiply a vector by ``factor``, which is kept outside the lambda to evaluate it once."""
    return F.zip_with(
        vector, F.array_repeat(factor, F.array_size(vector)), lambda x, f: x * f
    )


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    return array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def unrolled_dot(left: str, right: str, dim: int) -> Column:
    """Compute `dot` as an unrolled sum so Spark can use codegen; lambdas are interpreted."""
    return F.expr(
        " + ".join(f"get({left}, {i}) * get({right}, {i})" for i in range(dim))
    )


def l2_norm(vector: ColumnOrName) -> Column:
    """Compute the Euclidean norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def unit(vector: ColumnOrName) -> Column:
    """Normalize a vector to unit length. Zero vectors are returned unchanged."""
    norm = F.greatest(l2_norm(vector), F.lit(sys.float_info.min))
    return F.zip_with(
        vector, F.array_repeat(norm, F.array_size(vector)), lambda x, n: x / n
    )


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute cosine similarity, returning null if either vector is null or zero."""
    return F.try_divide(dot(left, right), l2_norm(left) * l2_norm(right))


def vector_sum(vector: str, dim: int, weight_col: str | None = None) -> Column:
    """Aggregate vectors into an element-wise sum, optionally weighted by ``weight_col``."""
    factor = f" * {weight_col}" if weight_col else ""
    return F.expr(
        f"array({', '.join(f'sum({vector}[{i}]{factor})' for i in range(dim))})"
    )


def vector_mean(vector: str, dim: int, weight_col: str) -> Column:
    """Aggregate vectors into an element-wise weighted mean."""
    means = (
        f"sum({vector}[{i}] * {weight_col}) / sum({weight_col})" for i in range(dim)
    )
    return F.expr(f"array({', '.join(means)})")
