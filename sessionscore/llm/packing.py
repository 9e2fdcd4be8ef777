"""Retrieval-based packing of related documents into training sequences.

A single scan collects `bm25` statistics for the whole corpus. Documents are then partitioned into
shards of bounded size by a MinHash of their words, so texts with more words in common are more
likely to share a shard. Each shard builds an inverted index. A context window starts with a seed
document and is filled with its highest-scoring unused neighbours. The last one is split at the
window boundary, and its remainder seeds the next window. Only a shard's last sequence can be short.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.llm import bm25
from sessionscore.llm.buffers import (
    WordHashes,
    count_terms,
    hash_words,
    lengths_to_offsets,
    reduce_between,
    mix64,
    split,
)
from sessionscore.llm.byte_bpe import load_encoder, broadcast_tokenizer
from sessionscore.llm.rows import select_texts
from sessionscore.llm.tasks import (
    Batches,
    repartition_by_shard,
    groups,
    map_batches,
    rebatch,
)

WINDOW = 2048
SHARD_BYTES = 8 * 2**20

# Per-document overhead added when sizing shards, which bounds the number of documents per shard.
_DOCUMENT_BYTES = 1024

_CELL_BITS = 18

# A sequence id is the shard number followed by a per-shard counter of this many bits.
_SEQUENCE_BITS = 32

_PIECE_SCHEMA = (
    "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, "
    "ids binary"
)


def _minhash_cells(words: WordHashes) -> np.ndarray:
    """Map each text's minimum word hash to one of a fixed number of cells (hash buckets)."""
    min_hashes = reduce_between(np.minimum, words.hashes, words.offsets)
    return (mix64(min_hashes) >> np.uint64(64 - _CELL_BITS)).view(np.int64)


def _compute_corpus_stats(texts_df: DataFrame) -> tuple[bm25.Statistics, np.ndarray]:
    """Compute BM25 statistics and each cell's byte offset, using fixed-size counters per task."""
    bounds = np.cumsum([2**bm25.SLOT_BITS, 2**_CELL_BITS, 2])

    def count_partition(batches: Batches) -> Iterator[dict]:
        counters = np.zeros(bounds[-1], np.int64)
        doc_freqs, cell_bytes, totals = np.split(counters, bounds[:-1])
        for batch in rebatch(batches):
            words = hash_words(batch["text"])
            text_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            np.add.at(doc_freqs, bm25.term_slots(count_terms(words).terms), 1)
            np.add.at(cell_bytes, _minhash_cells(words), text_bytes + _DOCUMENT_BYTES)
            totals += len(batch), len(words.hashes)
        indices = np.flatnonzero(counters)
        yield {"counter": indices, "amount": counters[indices]}

    partial_counts_df = map_batches(
        texts_df.select("text"), count_partition, "counter int, amount long"
    )
    indices, amounts = (
        partial_counts_df.groupBy("counter").sum("amount").toArrow().columns
    )
    counters = np.zeros(bounds[-1], np.int64)
    counters[indices.to_numpy()] = amounts.to_numpy()
    doc_freqs, cell_bytes, totals = np.split(counters, bounds[:-1])
    return bm25.Statistics.of(doc_freqs, *totals), lengths_to_offsets(cell_bytes)


def _assign_shards(
    batches: Batches, cell_offsets: Broadcast, shard_bytes: int
) -> Iterator[dict]:
    """Range-partition the cells into equal-sized shards by byte offset.

    ``lot`` is a hash salt that determines a document's position within its cell.
    """
    for batch in rebatch(batches):
        cells = _minhash_cells(hash_words(batch["text"]))
        starts = cell_offsets.value[cells]
        ends = cell_offsets.value[cells + 1]
        positions = starts + batch["lot"].to_numpy() % np.maximum(ends - starts, 1)
        yield {
            "shard": positions // shard_bytes,
            "doc_id": batch["doc_id"],
            "text": batch["text"],
        }


def retrieval_order(
    index: bm25.ShardIndex, lengths: list[int], window: int
) -> list[int]:
    """Return document indices in packing order, breaking score ties by lowest index."""
    order, packed_tokens = [0], lengths[0]
    used_mask = np.zeros(index.size)
    used_mask[0] = -np.inf
    while len(order) < index.size:
        scores = index.scores(order[-1]) + used_mask
        window_end = (packed_tokens // window + 1) * window
        while packed_tokens < window_end and len(order) < index.size:
            neighbour = scores.argmax()
            scores[neighbour] = used_mask[neighbour] = -np.inf
            order.append(neighbour)
            packed_tokens += lengths[neighbour]
    return order


@dataclass(frozen=True)
class _Packer:
    tokenizer: Broadcast
    statistics: Broadcast
    end_id: int
    window: int
    shard_bytes: int

    def __call__(self, batches: Batches) -> Iterator[dict]:
        for shard, shard_batches in groups(batches, "shard"):
            first_sequence_id = shard << _SEQUENCE_BITS
            # Rows with the same id and text get the same salt, so a shard can be oversized.
            for block in rebatch(
                shard_batches, limit=2 * self.shard_bytes, row_bytes=_DOCUMENT_BYTES
            ):
                chunks = self._pack(block, first_sequence_id)
                first_sequence_id = chunks["sequence_id"][-1] + 1
                yield chunks

    def _pack(self, block: pa.RecordBatch, first_sequence_id: int) -> dict:
        encoded = load_encoder(self.tokenizer.value).encode(block["text"])
        lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        index = bm25.ShardIndex(
            count_terms(hash_words(block["text"])), self.statistics.value
        )
        order = np.array(retrieval_order(index, lengths.tolist(), self.window))

        ordered = encoded.take(order)
        token_ids = np.insert(
            ordered.values.to_numpy(), ordered.offsets.to_numpy()[1:], self.end_id
        )
        doc_offsets = lengths_to_offsets(lengths[order])
        bounds = np.union1d(doc_offsets, np.arange(0, len(token_ids), self.window))
        starts = bounds[:-1]
        doc_ranks = np.searchsorted(doc_offsets, starts, "right") - 1
        return {
            "sequence_id": first_sequence_id + starts // self.window,
            "offset": starts % self.window,
            "doc_id": block["doc_id"].take(order[doc_ranks]),
            "start": starts - doc_offsets[doc_ranks],
            "length": np.diff(bounds),
            "doc_tokens": lengths[order[doc_ranks]],
            "ids": split(
                token_ids.astype("<u4", copy=False), bounds * token_ids.itemsize
            ),
        }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents and return one row per chunk, with its ``sequence_id`` and ``offset``.

    A document is encoded as byte-level BPE ids followed by ``end_id``, ``doc_tokens`` in total. A
    chunk holds ``length`` of these tokens from ``start``, stored in ``ids`` as little-endian 32-bit
    integers. A null or empty text encodes to just ``end_id``. Every row is packed, including
    duplicates and rows with a null id. Ties are broken by lowest id, so the result does not depend
    on input order or partitioning.
    """
    sc = docs.sparkSession.sparkContext
    texts_df = select_texts(docs)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    statistics, cell_offsets = _compute_corpus_stats(texts_df)
    sharded_df = map_batches(
        texts_df.withColumn("lot", F.xxhash64("doc_id", "text")),
        partial(
            _assign_shards,
            cell_offsets=sc.broadcast(cell_offsets),
            shard_bytes=shard_bytes,
        ),
        "shard long, doc_id long, text string",
    )
    return map_batches(
        repartition_by_shard(
            sharded_df, int(cell_offsets[-1]) // shard_bytes + 1, "doc_id", "text"
        ),
        _Packer(tokenizer, sc.broadcast(statistics), end_id, window, shard_bytes),
        _PIECE_SCHEMA,
    )
