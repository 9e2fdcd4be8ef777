"""Distributed context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. A *node* is a context of the preceding bytes plus a
bit prefix of the current byte. It counts the zeros and ones that follow and assigns them the
Krichevsky-Trofimov probability ``Pe``. Its weighted probability is ``Pw = Pe`` at maximum depth and
``Pw = (Pe + product of its children's Pw) / 2`` otherwise. The next-bit prediction interpolates the
node's own estimate, with weight ``Pe / (2 * Pw)``, and its child's prediction.

A *gram* is an integer that packs a context (most recent byte highest) followed by the next byte.
The subtree for the two most recent bytes has at most ``256 ** 3`` grams and is weighted in a single
task. The top two levels have at most 65,535 nodes regardless of the corpus, and are broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.llm.tasks import Batches, groups, map_batches

MIN_DEPTH, MAX_DEPTH = 2, 4

# Small subtrees are combined into batches of about this many grams.
_SUBTREE_BATCH_GRAMS = 100_000

_lgamma = np.vectorize(math.lgamma, otypes=[float])


class Level(NamedTuple):
    """Nodes at one depth, encoded as ``context << 8 | 1 followed by the bit prefix``, ascending."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    def predict(
        self, rows: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability at the selected nodes, given the child predictions."""
        estimate = (self.counts[bits, rows] + 0.5) / (self.counts.sum(axis=0)[rows] + 1)
        return child_probs + self.own_weight[rows] * (estimate - child_probs)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return _lgamma(distinct)[inverse]


def _build_weighted_level(
    nodes: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None
) -> Level:
    log_estimate = _log_gamma(counts + 0.5).sum(axis=0) - _log_gamma(
        counts.sum(axis=0) + 1
    )
    log_estimate -= math.log(math.pi)
    if log_children is None:
        return Level(nodes, counts, log_estimate, np.ones(len(nodes)))
    log_total = np.logaddexp(log_estimate, log_children)
    return Level(
        nodes, counts, log_total - math.log(2), np.exp(log_estimate - log_total)
    )


def _parents(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent by dropping the oldest context byte."""
    return nodes >> 16 << 8 | nodes & 255


def _scatter_sum(indices: np.ndarray, size: int, columns: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(indices, column, size) for column in columns], float)


def _sum_by_node(
    nodes: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes, the inverse indices and the per-node sums of each column."""
    distinct, inverse = np.unique(nodes, return_inverse=True)
    return distinct, inverse, _scatter_sum(inverse, len(distinct), columns)


def _sum_by_parent(level: Level) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _sum_by_node(_parents(level.nodes), [*level.counts, level.log_weighted])


class _BitDecision(NamedTuple):
    """One of the eight bits of each gram, with its node and probability at context depth 2."""

    level: Level
    rows: np.ndarray
    bits: np.ndarray
    probabilities: np.ndarray


def _iter_bit_decisions(subtrees: pa.RecordBatch, depth: int) -> Iterator[_BitDecision]:
    """Weight complete subtrees bottom-up, yielding one result per bit position."""
    grams = subtrees["gram"].to_numpy()
    gram_counts = subtrees["count"].to_numpy()
    for bit_index in range(8):
        bits = grams >> (7 - bit_index) & 1
        leaves = grams >> 8 << 8 | (256 | grams & 255) >> (8 - bit_index)
        nodes, rows, counts = _sum_by_node(
            leaves, [gram_counts * (1 - bits), gram_counts * bits]
        )
        level = _build_weighted_level(nodes, counts, None)
        probabilities = level.predict(rows, bits, 0.0)
        for _ in range(depth - MIN_DEPTH):
            nodes, parent_rows, sums = _sum_by_parent(level)
            level = _build_weighted_level(nodes, sums[:2], sums[2])
            rows = parent_rows[rows]
            probabilities = level.predict(rows, bits, probabilities)
        yield _BitDecision(level, rows, bits, probabilities)


def _batch_subtrees(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffered, n_rows = [], 0
    for _, subtree in groups(batches, "subtree"):
        for batch in subtree:
            buffered.append(batch)
            n_rows += len(batch)
        if n_rows >= _SUBTREE_BATCH_GRAMS:
            yield pa.concat_batches(buffered)
            buffered, n_rows = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _partition_by_subtree(grams: DataFrame, depth: int) -> DataFrame:
    subtree = F.shiftright("gram", 8 * (depth - MIN_DEPTH + 1))
    return (
        grams.withColumn("subtree", subtree)
        .repartition("subtree")
        .sortWithinPartitions("gram")
    )


def compute_top_levels(grams: DataFrame, depth: int) -> list[Level]:
    """Compute the levels at context depths 1 and 0 from the ``gram`` and ``count`` columns.

    Both levels have a row for every possible node, so a node's id is also its row index.
    """

    def aggregate_subtrees(batches: Batches) -> Iterator[dict]:
        for subtrees in _batch_subtrees(batches):
            for decision in _iter_bit_decisions(subtrees, depth):
                nodes, _, sums = _sum_by_parent(decision.level)
                yield {
                    "node": nodes,
                    "zeros": sums[0],
                    "ones": sums[1],
                    "children": sums[2],
                }

    schema = "node long, zeros double, ones double, children double"
    partial_sums = map_batches(
        _partition_by_subtree(grams, depth), aggregate_subtrees, schema
    )
    totals = partial_sums.groupBy("node").sum("zeros", "ones", "children").toArrow()
    nodes, *columns = (column.to_numpy() for column in totals.columns)
    sums = _scatter_sum(nodes, 256 * 256, columns)
    level_one = _build_weighted_level(np.arange(256 * 256), sums[:2], sums[2])
    nodes, _, sums = _sum_by_parent(level_one)
    return [level_one, _build_weighted_level(nodes, sums[:2], sums[2])]


def _predict(batches: Batches, top: Broadcast, depth: int) -> Iterator[dict]:
    for subtrees in _batch_subtrees(batches):
        log_probabilities = np.zeros(len(subtrees))
        for level, rows, bits, probabilities in _iter_bit_decisions(subtrees, depth):
            nodes = level.nodes[rows]
            for parent_level in top.value:
                nodes = _parents(nodes)
                probabilities = parent_level.predict(nodes, bits, probabilities)
            log_probabilities += np.log10(probabilities)
        yield {"gram": subtrees["gram"], "value": log_probabilities}


def log_probabilities(
    query_grams: DataFrame, grams: DataFrame, top: list[Level], depth: int
) -> DataFrame:
    """Return each query or training ``gram`` with its last byte's log10 probability, ``value``."""
    all_grams = grams.unionByName(query_grams.select("gram", F.lit(0).alias("count")))
    gram_counts = all_grams.groupBy("gram").agg(F.sum("count").alias("count"))
    predict = partial(
        _predict, top=grams.sparkSession.sparkContext.broadcast(top), depth=depth
    )
    return map_batches(
        _partition_by_subtree(gram_counts, depth), predict, "gram long, value double"
    )
