"""Approximate nearest-neighbour search over products by cosine similarity.

Products are partitioned into cells around k-means centroids (an IVF index), and each query probes
only its nearest cells. The number of probes needed depends on the vectors, so it is estimated:
exact neighbours are computed for a fixed-size sample of products, and the probe count is set
high enough to reach the target recall on that sample.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.learning import kernels
from sessionscore.operators.catalogue import DIRECTION_COLUMNS, normalize_vectors
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.scratch import create_empty_df, materialize

NUM_NEIGHBOURS = 10
TARGET_RECALL = 0.97

# Limits on the size of the data sent to every task.
MAX_CELLS = 16_384
RECALL_SAMPLE_SIZE = 512

# Approximate limit on members, and on queries, per block, regardless of cell skew.
BLOCK_ROWS = 20_000

_SAMPLE_PER_CELL = 100
_MATCH_SCHEMA = "word string, neighbour string, cosine double"


def _fit_centroids(members: DataFrame, num_members: int) -> np.ndarray:
    """Fit unit-length centroids that give cells of about ``4 * sqrt(num_members)`` members."""
    num_cells = min(max(math.isqrt(num_members) // 4, 2), MAX_CELLS)
    sample = members.sample(
        min(1.0, num_cells * _SAMPLE_PER_CELL / num_members), seed=0
    )
    k_means = KMeans(k=num_cells, initMode="random", maxIter=5, seed=0)
    model = k_means.fit(sample.select(array_to_vector("vector").alias("features")))
    centroids = np.array(model.clusterCenters())
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )


def _assign_cells(
    products: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Assign each product to its ``num_probes`` nearest cells, with one row per assignment."""
    return products.mapInArrow(
        lambda batches: kernels.assign_nearest_cells(batches, centroids, num_probes),
        f"{products.schema.toDDL()}, cell int",
    )


def _top_k_neighbours(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` neighbours per word, ranked in ``place``, excluding self-matches."""
    rank_window = Window.partitionBy("word").orderBy(F.desc("cosine"), "neighbour")
    return (
        matches.filter(F.col("word") != F.col("neighbour"))
        .select(
            "word",
            F.row_number().over(rank_window).alias("place"),
            "neighbour",
            "cosine",
        )
        .filter(F.col("place") <= k)
    )


def _estimate_num_probes(
    products: DataFrame,
    members: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate from a sample of products how many cells to probe to reach ``recall``."""
    candidates = products.sample(
        min(1.0, 2 * RECALL_SAMPLE_SIZE / products.count()), seed=0
    )
    sample = candidates.orderBy(F.xxhash64("word")).limit(RECALL_SAMPLE_SIZE).toArrow()

    def search_partition(batches):
        for batch in batches:
            yield from kernels.find_nearest_members(
                sample, pa.table(batch), k + 1
            ).to_batches()

    exact_neighbours = _top_k_neighbours(
        members.mapInArrow(search_partition, _MATCH_SCHEMA), k
    )
    cell_assignments = members.select(F.col("word").alias("neighbour"), "cell")
    neighbour_cells = (
        exact_neighbours.join(cell_assignments, "neighbour")
        .select("word", "cell")
        .collect()
    )
    cell_scores = dict(
        zip(
            sample["word"].to_pylist(),
            kernels.to_matrix(sample["vector"]) @ centroids.T,
        )
    )
    ranks = [
        np.sum(cell_scores[word] >= cell_scores[word][cell])
        for word, cell in neighbour_cells
    ]
    return int(np.quantile(ranks, recall, method="higher"))


def _search_cells(
    queries: DataFrame, members: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Compare each cell's queries with all its members, in blocks of bounded size."""

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias(name))

    def hash_salt(name: str) -> Column:
        return F.pmod(F.xxhash64("word"), F.col(name)).alias(name)

    def explode_salts(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1)).alias(name)

    block_counts = materialize(
        count_blocks(queries, "across").join(count_blocks(members, "down"), "cell"),
        "grid",
    )
    salted_queries = lookup_join(queries, block_counts, ["cell"]).select(
        *queries.columns, hash_salt("across"), explode_salts("down")
    )
    salted_members = lookup_join(members, block_counts, ["cell"]).select(
        *members.columns, explode_salts("across"), hash_salt("down")
    )
    block_keys = ("cell", "across", "down")
    return (
        salted_queries.groupBy(*block_keys)
        .cogroup(salted_members.groupBy(*block_keys))
        .applyInArrow(
            lambda left, right: kernels.find_nearest_members(left, right, k + 1),
            _MATCH_SCHEMA,
        )
    )


def similar_products(
    vectors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    recall: float = TARGET_RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per product, excluding zero vectors.

    Returns ``word``, ``place`` (the rank), ``neighbour`` and their exact ``cosine``. ``recall`` is
    the target fraction of results that are among the true ``k`` nearest neighbours.
    """
    products = materialize(normalize_vectors(vectors), "directions")
    # Among products with the same normalized vector, only the first k + 1 can be neighbours.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*DIRECTION_COLUMNS).orderBy("word")
    )
    eligible = products.withColumn("twin", duplicate_rank).filter(
        F.col("twin") <= k + 1
    )
    eligible = materialize(eligible.select("word", "vector"), "eligible")
    num_eligible = eligible.count()
    if num_eligible < 2:
        return _top_k_neighbours(
            create_empty_df(vectors.sparkSession, _MATCH_SCHEMA), k
        )

    centroids = _fit_centroids(eligible, num_eligible)
    members = materialize(_assign_cells(eligible, centroids, 1), "members")
    # Drop undersized cells and reassign their members, so that one probe always finds k neighbours.
    cell_sizes = dict(members.groupBy("cell").count().collect())
    valid_cells = [cell for cell, size in sorted(cell_sizes.items()) if size > k] or [0]
    if len(valid_cells) < len(centroids):
        centroids = centroids[valid_cells]
        members = materialize(_assign_cells(eligible, centroids, 1), "members")

    queries = products.select("word", "vector", F.lit(-math.inf).alias("floor"))
    num_probes = _estimate_num_probes(queries, members, centroids, k, recall)
    if num_eligible > block_rows and num_probes > 1:
        # Probe the nearest cell first for a similarity threshold that prunes most other candidates.
        initial_matches = _search_cells(
            _assign_cells(queries, centroids, 1), members, k, block_rows
        )
        min_scores = (
            _top_k_neighbours(initial_matches, k)
            .groupBy("word")
            .agg(F.min("cosine").alias("floor"))
        )
        queries = materialize(queries.drop("floor").join(min_scores, "word"), "queries")
    return _top_k_neighbours(
        _search_cells(
            _assign_cells(queries, centroids, num_probes), members, k, block_rows
        ),
        k,
    )
