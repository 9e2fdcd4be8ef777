"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

Tokens near the ends of a chunk are unreliable because they lack context. Adjacent chunks are
therefore merged at a token boundary in their overlap that both share and that is provably stable
(see `byte_bpe`). If an overlap has no such boundary, the document is retried with larger overlaps.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.llm.byte_bpe import Encoder, load_encoder, broadcast_tokenizer
from sessionscore.llm.rows import digest, select_texts
from sessionscore.llm.storage import materialize
from sessionscore.llm.tasks import Batches, map_batches, rebatch
from sessionscore.operators.skew import lookup_join

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 64

_OVERLAP_GROWTH_FACTOR = 16
_SHORT_TEXT_BATCH_BYTES = 8 * 2**20

_CHUNK_SCHEMA = "key binary, start long, is_last boolean, text string"
_ENCODED_SCHEMA = (
    "key binary, start long, tokens long, head map<long, long>, tail map<long, long>"
)


def _count_short(batches: Batches, spec: Broadcast) -> Iterator[dict]:
    for batch in rebatch(batches, limit=_SHORT_TEXT_BATCH_BYTES):
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": load_encoder(spec.value).encode(batch["text"]).value_lengths(),
            "n_chunks": pa.repeat(1, len(batch)),
        }


def _split_into_chunks(batches: Batches, step: int, overlap: int) -> Iterator[dict]:
    """Split texts into chunks with stride ``step``, overlapping by ``overlap`` characters."""
    for batch in rebatch(batches):
        chunks = [
            (
                key,
                start,
                start + step + overlap >= len(text),
                text[start : start + step + overlap],
            )
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist())
            for start in range(0, max(len(text) - overlap, 1), step)
        ]
        yield dict(zip(("key", "start", "is_last", "text"), zip(*chunks)))


def _find_stable_boundaries(
    encoder: Encoder, text: str, starts: list[int], zone: range
) -> list[tuple]:
    """Return (offset within ``zone``, token index) for each stable token boundary in ``zone``."""
    token_indices = range(
        bisect_left(starts, zone.start + 1), bisect_left(starts, zone.stop)
    )
    return [
        (starts[index] - zone.start, index)
        for index in token_indices
        if starts[index - 1] < starts[index] and encoder.is_stable(text, starts[index])
    ]


def _encode_chunks(
    batches: Batches, spec: Broadcast, step: int, overlap: int
) -> Iterator[dict]:
    for batch in rebatch(batches):
        encoder = load_encoder(spec.value)
        token_counts, heads, tails = [], [], []
        for text, is_last in zip(
            batch["text"].to_pylist(), batch["is_last"].to_pylist()
        ):
            starts = encoder.token_starts(text)
            find_boundaries = partial(_find_stable_boundaries, encoder, text, starts)
            token_counts.append(len(starts))
            heads.append(find_boundaries(range(overlap)))
            tails.append(
                None if is_last else find_boundaries(range(step, step + overlap))
            )
        key_columns = {"key": batch["key"], "start": batch["start"]}
        yield key_columns | {"tokens": token_counts, "head": heads, "tail": tails}


def _merge_chunk_counts(
    texts: DataFrame, spec: Broadcast, step: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` and ``n_chunks`` per ``key``; ``n_tokens`` is null if a merge failed."""
    # Duplicate texts produce identical chunks, which are deduplicated map-side before the shuffle.
    chunks = map_batches(
        texts, partial(_split_into_chunks, step=step, overlap=overlap), _CHUNK_SCHEMA
    ).distinct()
    encoded = map_batches(
        chunks,
        partial(_encode_chunks, spec=spec, step=step, overlap=overlap),
        _ENCODED_SCHEMA,
    )
    tail = F.col("tail")
    next_head = F.col("next_head")
    boundary = F.array_min(F.array_intersect(F.map_keys(tail), F.map_keys(next_head)))
    # Count the tokens before the shared boundary, minus those the next chunk has before it.
    net_tokens = F.when(tail.isNull(), F.col("tokens")).otherwise(
        tail[boundary] - next_head[boundary]
    )
    text_window = Window.partitionBy("key").orderBy("start")
    return (
        encoded.withColumn("next_head", F.lead("head").over(text_window))
        .withColumn("share", net_tokens)
        .groupBy("key")
        .agg(
            F.when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens"),
            F.count("*").alias("n_chunks"),
        )
    )


def _count_long(
    texts: DataFrame, spec: Broadcast, step: int, overlap: int
) -> DataFrame:
    """Count tokens, retrying failed texts with larger overlaps, at worst as a single chunk."""
    results = []
    while True:
        counts = materialize(
            _merge_chunk_counts(texts, spec, max(step, overlap), overlap),
            "token-counts",
        )
        results.append(counts.filter(F.isnotnull("n_tokens")))
        failed_keys = counts.filter(F.isnull("n_tokens")).select("key")
        if failed_keys.isEmpty():
            return reduce(DataFrame.unionByName, results)
        texts = lookup_join(texts, failed_keys, ["key"], "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each row.

    Counts match encoding the whole text with a byte-level BPE tokenizer without adding special
    tokens. A special token that appears in the text counts as that token. Texts that fit in one
    chunk are counted without a shuffle. Null and empty texts have zero tokens. Duplicate rows and
    rows with a null id are counted like any other row.
    """
    spec = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    # Ensure that an added token truncated in one chunk is complete in the adjacent chunk.
    overlap = max([overlap_chars, 2, *map(len, load_encoder(spec.value).added_tokens)])
    texts = select_texts(docs)
    is_long = F.octet_length("text") > chunk_chars
    short_counts = map_batches(
        texts.filter(~is_long),
        partial(_count_short, spec=spec),
        "doc_id long, n_bytes long, n_tokens long, n_chunks long",
    )
    long_texts = texts.filter(is_long).withColumn("key", digest("text"))
    long_counts = _count_long(
        long_texts.select("key", "text"), spec, chunk_chars, overlap
    )
    sizes = long_texts.select(
        "doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes")
    )
    return short_counts.unionByName(
        lookup_join(sizes, long_counts, ["key"]).drop("key")
    )
