"""Utilities for storing texts as flat byte buffers and hashing their words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

TERM_BITS = 40

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a byte buffer at the offsets without copying it. Inverse of `flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., length - 1`` for all lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def reduce_between(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce the values between consecutive offsets, returning 0 for empty ranges."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that the high bits depend on all input bits."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    return mixed


class WordHashes(NamedTuple):
    """Concatenated word hashes for a batch of texts, with the start offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array) -> WordHashes:
    """Split texts on ASCII whitespace and hash each word in full after lowercasing A-Z."""
    data, offsets = flatten(pc.ascii_lower(texts))
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    chunks = sliding_uint64(data)
    hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_counts)
    byte_offsets = 8 + 8 * ragged_arange(tail_counts)
    tails = (
        chunks[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    tails = mix64(mix64(tails) + byte_offsets.view(np.uint64))
    hashes[long_words] += reduce_between(np.add, tails, lengths_to_offsets(tail_counts))
    return WordHashes(mix64(hashes), np.searchsorted(starts, offsets))


class TermCounts(NamedTuple):
    """Distinct terms and their counts for a batch of texts, sorted by text and term."""

    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def count_terms(words: WordHashes, bits: int = TERM_BITS) -> TermCounts:
    """Count term frequencies per text, identifying terms by the top ``bits`` of their hashes."""
    text_prefixes = np.arange(len(words.offsets)) << bits
    terms = (words.hashes >> np.uint64(64 - bits)).view(np.int64)
    packed_keys = np.repeat(text_prefixes[:-1], np.diff(words.offsets)) | terms
    pairs, counts = np.unique(packed_keys, return_counts=True)
    return TermCounts(
        pairs >> bits,
        pairs & (2**bits - 1),
        counts,
        np.searchsorted(pairs, text_prefixes),
    )
