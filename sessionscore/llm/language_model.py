"""Text scoring with a byte-level `context_tree` model and a word-level unigram baseline.

Each *token* is a word with A-Z lower-cased and a trailing space; a line feed is the end-of-text
token. Both models are tables that grow with the corpus. For scoring, documents are partitioned
into blocks of bounded size, and each block looks up only its distinct tokens and n-grams. A
frequent word therefore contributes one join row per block rather than one per occurrence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.statistics import total
from sessionscore.llm import context_tree
from sessionscore.llm.buffers import (
    sliding_uint64,
    lengths_to_offsets,
    reduce_between,
    split,
)
from sessionscore.llm.rows import select_texts
from sessionscore.llm.storage import materialize, working_tables
from sessionscore.llm.tasks import (
    TARGET_BATCH_BYTES,
    Batches,
    repartition_by_shard,
    groups,
    map_batches,
    rebatch,
)
from sessionscore.operators.skew import lookup_join

DEPTH = context_tree.MAX_DEPTH
BLOCK_BYTES = 32 * 2**20

_SPACE, _END = b" \n"

# Number of batches to read from a block between merges of the partial counts.
_MERGE_EVERY = 8

# The parts of a block, in the order in which its task receives them.
_TOKENS, _GRAMS, _TEXTS = range(3)


@dataclass(frozen=True)
class LanguageModel:
    """Training counts by ``token`` and by ``gram``, plus the top levels of the context tree."""

    tokens: DataFrame
    n_tokens: int
    n_distinct: int
    grams: DataFrame
    top: list[context_tree.Level]
    depth: int


class _TokenizedBatch(NamedTuple):
    """Flattened tokens and n-grams for a batch of texts, each with per-text offsets."""

    tokens: pa.Array
    token_offsets: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray


def _tokenize(texts: pa.Array, depth: int) -> _TokenizedBatch:
    raw = texts.cast(pa.binary()).to_pylist()
    lines = [b" ".join([*text.lower().split(), b"\n"]) for text in raw]
    offsets = lengths_to_offsets(list(map(len, lines)))
    padded = np.frombuffer(b"".join([b"\n" * depth, *lines]), np.uint8)
    data = padded[depth:]
    bounds = np.append(0, np.flatnonzero((data == _SPACE) | (data == _END)) + 1)

    grams = (sliding_uint64(padded)[: len(data)] & np.uint64(256**depth - 1)).view(
        np.int64
    )
    # Pad the context before the start of each text with end-of-text tokens.
    for position in range(depth):
        rows = (offsets[:-1] + position)[np.diff(offsets) > position]
        pad_bytes = depth - position
        grams[rows] = grams[rows] >> 8 * pad_bytes << 8 * pad_bytes | int.from_bytes(
            b"\n" * pad_bytes
        )
    grams <<= 8
    grams |= data
    return _TokenizedBatch(
        split(data, bounds), np.searchsorted(bounds, offsets), grams, offsets
    )


def _merge_counts(parts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(parts).group_by("key", use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _count_block(block: Batches, depth: int) -> Iterator[dict]:
    """Yield the token counts, then the n-gram counts, aggregated over one block's batches."""
    partial_counts = {"token": [], "gram": []}
    for batch in block:
        if len(partial_counts["token"]) > _MERGE_EVERY:
            partial_counts = {
                name: [_merge_counts(parts)] for name, parts in partial_counts.items()
            }
        tokenized = _tokenize(batch["text"], depth)
        token_counts = pc.value_counts(tokenized.tokens).flatten()
        gram_counts = list(np.unique(tokenized.grams, return_counts=True))
        for parts, batch_counts in zip(
            partial_counts.values(), (token_counts, gram_counts)
        ):
            parts.append(pa.table(batch_counts, ["key", "count"]))
    for name, parts in partial_counts.items():
        keys, counts = _merge_counts(parts).columns
        yield dict.fromkeys(partial_counts, pa.nulls(len(keys))) | {
            name: keys,
            "count": counts,
        }


def _count_blocks(batches: Batches, depth: int) -> Iterator[dict]:
    stream = rebatch(batches)
    for first_batch in stream:
        yield from _count_block(
            chain([first_batch], islice(stream, BLOCK_BYTES // TARGET_BATCH_BYTES - 1)),
            depth,
        )


def _split_tokens_and_grams(df: DataFrame, column: str) -> list[DataFrame]:
    return [
        df.where(F.isnotnull(name)).select(name, column) for name in ("token", "gram")
    ]


def train_language_model(docs: DataFrame, depth: int = DEPTH) -> LanguageModel:
    """Train a model by counting all tokens and n-grams, using ``depth`` bytes of context.

    Every row is counted, including duplicates; a null or empty text is a single end-of-text
    token. A model trained on no text assigns each byte a probability of 1/256.
    """
    if not context_tree.MIN_DEPTH <= depth <= context_tree.MAX_DEPTH:
        raise ValueError(
            f"depth must be {context_tree.MIN_DEPTH} to {context_tree.MAX_DEPTH}"
        )
    texts_df = select_texts(docs).select("text")
    schema = "token binary, gram long, count long"
    partial_counts_df = map_batches(
        texts_df, partial(_count_blocks, depth=depth), schema
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token", "gram").agg(F.sum("count").alias("count")),
        "counts",
    )
    tokens_df, grams_df = _split_tokens_and_grams(counts_df, "count")
    n_tokens, n_distinct = tokens_df.agg(total("count"), F.count("*")).first()
    top_levels = context_tree.compute_top_levels(grams_df, depth)
    return LanguageModel(tokens_df, n_tokens, n_distinct, grams_df, top_levels, depth)


def _emit_lookup_keys(batches: Batches, depth: int) -> Iterator[dict]:
    for shard, block in groups(batches, "shard"):
        for counts in _count_block(rebatch(block), depth):
            yield counts | {"shard": pa.repeat(shard, len(counts["count"]))}


def _build_lookups(
    texts_df: DataFrame, n_blocks: int, model: LanguageModel
) -> DataFrame:
    """Look up each block's in-vocabulary token counts and n-gram log probabilities."""
    emit_keys = partial(_emit_lookup_keys, depth=model.depth)
    schema = "shard long, token binary, gram long"
    with working_tables(texts_df.sparkSession, "lookups") as materialize_result:
        keys_df = materialize(
            map_batches(repartition_by_shard(texts_df, n_blocks), emit_keys, schema),
            "requests",
        )
        tokens_df, grams_df = _split_tokens_and_grams(keys_df, "shard")
        counts_df = model.tokens.select(
            "token", F.col("count").cast("double").alias("value")
        )
        tokens_df = lookup_join(tokens_df, counts_df, ["token"]).withColumn(
            "part", F.lit(_TOKENS)
        )
        log_probs_df = context_tree.log_probabilities(
            grams_df, model.grams, model.top, model.depth
        )
        grams_df = lookup_join(
            grams_df, materialize(log_probs_df, "predictions"), ["gram"]
        )
        grams_df = grams_df.withColumn("part", F.lit(_GRAMS))
        return materialize_result(
            tokens_df.unionByName(grams_df, allowMissingColumns=True)
        )


class _Lookup:
    """Key-value lookup table for one block. Missing keys return 0."""

    def __init__(self, batches: Batches, key: str):
        parts = [batch.select([key, "value"]) for batch in batches]
        keys, values = pa.Table.from_batches(parts).columns if parts else ([], [])
        self._keys = pd.Index(np.asarray(keys))
        self._values = np.append(values, 0.0)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


def _score_blocks(batches: Batches, depth: int) -> Iterator[dict]:
    for _, block in groups(batches, "shard"):
        token_lookup = gram_lookup = _Lookup([], "token")
        for part, part_batches in groups(block, "part"):
            if part == _TOKENS:
                token_lookup = _Lookup(part_batches, "token")
            elif part == _GRAMS:
                gram_lookup = _Lookup(part_batches, "gram")
            else:
                yield from (
                    _score_texts(batch, token_lookup, gram_lookup, depth)
                    for batch in rebatch(part_batches)
                )


def _score_texts(
    batch: pa.RecordBatch, token_lookup: _Lookup, gram_lookup: _Lookup, depth: int
) -> dict:
    tokenized = _tokenize(batch["text"], depth)
    encoded = tokenized.tokens.dictionary_encode()
    counts = token_lookup[np.asarray(encoded.dictionary)][encoded.indices.to_numpy()]
    sum_per_doc = partial(reduce_between, np.add, offsets=tokenized.token_offsets)
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(tokenized.token_offsets),
        "n_known": sum_per_doc((counts > 0).astype(np.int64)),
        "log_counts": sum_per_doc(np.log10(counts + 1)),
        "n_bytes": np.diff(tokenized.gram_offsets),
        "score": reduce_between(
            np.add, gram_lookup[tokenized.grams], tokenized.gram_offsets
        ),
    }


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the log10 probabilities of each row's text without updating the model's counts.

    ``score`` comes from the context tree, and ``bits_per_byte`` is the corresponding code length.
    ``base_score`` comes from the unigram model with add-one smoothing; ``n_known`` of the
    ``n_tokens`` are in its vocabulary. A null or empty text is scored as a single end-of-text
    token. Duplicate rows and rows with a null id are scored like any others.
    """
    texts_df = select_texts(docs)
    n_blocks = texts_df.agg(total(F.octet_length("text"))).first()[0] // block_bytes + 1
    n_blocks = max(n_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    texts_df = texts_df.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    )
    parts_df = _build_lookups(texts_df.drop("doc_id"), n_blocks, model).unionByName(
        texts_df.withColumn("part", F.lit(_TEXTS)), allowMissingColumns=True
    )
    scored_df = map_batches(
        repartition_by_shard(parts_df, n_blocks, "part"),
        partial(_score_blocks, depth=model.depth),
        "doc_id long, n_tokens long, n_known long, log_counts double, n_bytes long, score double",
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return scored_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )
