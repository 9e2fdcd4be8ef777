"""Executor-side matrix operations for embedding training and nearest-neighbour search.

This module imports nothing from the package and is pickled by value with each task.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of similarity scores held in memory at a time.
_BLOCK_CELLS = 250_000

# Maximum number of links unpacked at a time.
_BLOCK_LINKS = 2_000_000

# Cosine similarities are rounded to this many decimals so that identical vectors always tie.
_DECIMALS = 13

# Exponent applied to product traffic to get the noise distribution for negatives.
_NOISE_POWER = 0.75


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def top_k_matches(
    queries: np.ndarray,
    targets: np.ndarray,
    k: int,
    min_scores: np.ndarray | float = -np.inf,
) -> Iterator[tuple]:
    """Yield blocks of (query index, target index, dot product) for each query's top ``k`` targets.

    Each query gets at most ``k`` matches, even with ties. Targets that score below the query's
    ``min_scores`` threshold are excluded.
    """
    k = min(k, len(targets))
    block_rows = max(_BLOCK_CELLS // len(targets), 1)
    min_scores = np.broadcast_to(min_scores, len(queries)) - 10.0**-_DECIMALS
    for start in range(0, len(queries), block_rows):
        scores = queries[start : start + block_rows] @ targets.T
        candidate_rows = np.flatnonzero(
            scores.max(axis=1) >= min_scores[start : start + block_rows]
        )
        target_idx = np.argpartition(scores[candidate_rows], -k, axis=1)[:, -k:].ravel()
        query_idx = np.repeat(candidate_rows, k)
        top_scores = scores[query_idx, target_idx]
        mask = top_scores >= min_scores[start + query_idx]
        yield start + query_idx[mask], target_idx[mask], top_scores[mask].round(
            _DECIMALS
        )


def assign_nearest_cells(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, num_probes: int
) -> Iterator[pa.RecordBatch]:
    """Emit each row once for each of its ``num_probes`` nearest centroids, adding ``cell``."""
    for batch in batches:
        if batch.num_rows:
            for row_idx, cells, _ in top_k_matches(
                to_matrix(batch["vector"]), centroids, num_probes
            ):
                yield batch.take(row_idx).append_column(
                    "cell", pa.array(cells, pa.int32())
                )


def find_nearest_members(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return ``word``, ``neighbour`` and ``cosine`` for each query's ``k`` nearest members.

    Members whose similarity is below the query's ``floor`` are excluded.
    """
    query_idx = member_idx = np.empty(0, np.int64)
    cosines = np.empty(0)
    if queries.num_rows and members.num_rows:
        min_scores = queries["floor"].to_numpy()
        blocks = top_k_matches(
            to_matrix(queries["vector"]), to_matrix(members["vector"]), k, min_scores
        )
        query_idx, member_idx, cosines = map(np.concatenate, zip(*blocks))
    words = queries["word"].take(query_idx)
    neighbours = members["word"].take(member_idx)
    return pa.table({"word": words, "neighbour": neighbours, "cosine": cosines})


def exceeds_with_tolerance(cosines: np.ndarray | float, bars: np.ndarray) -> np.ndarray:
    """Return whether each cosine exceeds its threshold in ``bars`` by more than rounding error."""
    return cosines > bars + 10.0**-_DECIMALS


def count_closer(
    batches: Iterator[pa.RecordBatch], queries: np.ndarray, bars: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each query, count the partition's vectors that score above its threshold in ``bars``."""
    counts = np.zeros(len(queries), np.int64)
    block_rows = max(_BLOCK_CELLS // len(queries), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            scores = to_matrix(batch["vector"][start : start + block_rows]) @ queries.T
            counts += exceeds_with_tolerance(scores, bars).sum(axis=0)
    yield pa.record_batch({"query": np.arange(len(queries)), "closer": counts})


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array; the inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _pack_pages(links: pa.Table) -> pa.RecordBatch:
    """Pack links into one row per tile, sorting them for better compression."""
    links = links.combine_chunks()
    order = np.lexsort(
        [links[name].to_numpy() for name in ("target", "source", "tile")]
    )
    tiles, tile_starts = np.unique(links["tile"].to_numpy()[order], return_index=True)
    offsets = np.append(tile_starts, len(order)).astype(np.int32)
    list_columns = {
        f"{name}s": pa.ListArray.from_arrays(offsets, links[name].to_numpy()[order])
        for name in ("source", "target", "weight")
    }
    return pa.record_batch({"tile": tiles} | list_columns)


def pack_pages(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's links into pages, in chunks of at most ``limit`` links."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered += batch.num_rows
        while num_buffered >= limit:
            links = pa.Table.from_batches(buffer)
            yield _pack_pages(links[:limit])
            buffer = links[limit:].to_batches()
            num_buffered = num_buffered - limit
    if num_buffered:
        yield _pack_pages(pa.Table.from_batches(buffer))


def _unpack_pages(pages: pa.Table) -> Iterator[list[np.ndarray]]:
    """Unpack pages into blocks of source, target and weight arrays."""
    columns = [
        pc.list_flatten(pages[name]) for name in ("sources", "targets", "weights")
    ]
    for start in range(0, len(columns[0]), _BLOCK_LINKS):
        yield [column[start : start + _BLOCK_LINKS].to_numpy() for column in columns]


def tile_traffic(pages: pa.Table) -> pa.Table:
    """Sum a tile's link weights per product ``number`` as ``traffic`` (the weighted degree)."""
    product_numbers = np.empty(0, np.int32)
    traffic = np.empty(0)
    for sources, targets, weights in _unpack_pages(pages):
        endpoints = pa.array(
            np.concatenate([product_numbers, sources, targets])
        ).dictionary_encode()
        product_numbers = endpoints.dictionary.to_numpy()
        traffic = np.bincount(
            endpoints.indices.to_numpy(), np.concatenate([traffic, weights, weights])
        )
    tile = pa.repeat(pages["tile"][0], len(product_numbers))
    return pa.table({"tile": tile, "number": product_numbers, "traffic": traffic})


def _add_positive_gradients(
    gradients: np.ndarray,
    vectors: np.ndarray,
    endpoints: list[np.ndarray],
    weights: np.ndarray,
) -> None:
    """Add each link's gradient with respect to its source vector to ``gradients`` in place."""
    order = np.argsort(endpoints[0])
    block_rows = max(_BLOCK_CELLS // vectors.shape[1], 1)
    for start in range(0, len(order), block_rows):
        source, target, weight = (
            column[order[start : start + block_rows]]
            for column in (*endpoints, weights)
        )
        contexts = vectors[target]
        contexts *= (
            weight * _sigmoid(-np.einsum("ij,ij->i", vectors[source], contexts))
        )[:, None]
        group_starts = np.flatnonzero(np.diff(source, prepend=-1))
        gradients[source[group_starts]] += np.add.reduceat(contexts, group_starts)


def attract(pages: pa.Table, members: pa.Table) -> pa.Table:
    """Add ``pull``, the log-likelihood gradient of each tile member's links.

    ``vector`` is set to null in rows where ``tiles`` is null.
    """
    vectors = to_matrix(members["vector"])
    gradients = np.zeros_like(vectors)
    for sources, targets, weights in _unpack_pages(pages):
        endpoints = [
            pc.index_in(ids, members["number"]).to_numpy() for ids in (sources, targets)
        ]
        for direction in (endpoints, endpoints[::-1]):
            _add_positive_gradients(gradients, vectors, direction, weights)
    has_tiles = members["tiles"].is_valid().to_numpy()
    offsets = np.append(0, np.cumsum(has_tiles) * vectors.shape[1]).astype(np.int32)
    masked_vectors = pa.ListArray.from_arrays(
        offsets, vectors[has_tiles].ravel(), mask=pa.array(~has_tiles)
    )
    metadata = members.drop_columns(["tile", "vector"])
    return metadata.add_column(1, "vector", masked_vectors).append_column(
        "pull", _to_list_array(gradients)
    )


def apply_contrastive_step(learning_rate: float, gradient_table: pa.Table) -> pa.Table:
    """Apply one contrastive gradient update to a group's vectors, clipped to ``max_step``.

    ``pull`` holds the positive gradients. The rest of the group serves as negatives, with the
    same total weight as the positives.
    """
    group = gradient_table.drop_columns(["group", "pull"]).filter(
        gradient_table["vector"].is_valid()
    )
    vectors = to_matrix(group["vector"])
    step_params = group.select(["traffic", "inertia", "max_step"])
    traffic, inertia, max_step = (
        column.to_numpy()[:, None] for column in step_params.columns
    )
    noise = (1 - np.eye(len(vectors))) * traffic.T**_NOISE_POWER
    noise /= np.maximum(noise.sum(axis=1, keepdims=True), 1)
    gradients = -traffic * ((noise * _sigmoid(vectors @ vectors.T)) @ vectors)
    vector_idx = pc.index_in(gradient_table["number"], group["number"]).to_numpy()
    np.add.at(gradients, vector_idx, to_matrix(gradient_table["pull"]))
    steps = learning_rate * gradients / (traffic + inertia)
    norms = np.linalg.norm(steps, axis=1, keepdims=True)
    steps *= np.divide(max_step, norms, out=np.ones_like(norms), where=norms > max_step)
    return group.drop_columns("vector").add_column(
        1, "vector", _to_list_array(vectors + steps)
    )


def make_contrastive_step(learning_rate: float) -> Callable[[pa.Table], pa.Table]:
    """Bind `apply_contrastive_step` to a learning rate, with the type hints Spark requires."""

    def step(gradient_table: pa.Table) -> pa.Table:
        return apply_contrastive_step(learning_rate, gradient_table)

    return step
