"""A byte-level BPE tokenizer, with detection of split points that preserve token ids.

The tokenizer first splits text into pre-tokens with a fixed regex and merges bytes only within each
pre-token. A pre-token contains one character class (letters, digits, whitespace or other), apart
from an optional leading space or apostrophe, and only whitespace runs use lookahead. A class change
after any other character is therefore a boundary in every context, and the two sides are tokenized
independently. Such a position is *stable* unless it falls inside an added token.
"""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sessionscore.llm.buffers import flatten, lengths_to_offsets, split
from sessionscore.llm.tasks import split_by_size
from sessionscore.sources import files

# Each worker caches token ids for up to this many bytes of distinct words.
_REMEMBERED_BYTES = 24 * 2**20

# The tokenizers library is fastest on inputs of about this size.
_CALL_BYTES = 4096


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory given by ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate a ``tokenizers`` JSON file and broadcast it for use with `load_encoder`."""
    spec = json.loads(files.read_bytes(spark, path))
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_supported = (
        spec["normalizer"] is None
        and spec["model"]["type"] == "BPE"
        and not spec["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(_is_context_sensitive, spec["added_tokens"]))
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    minimal_spec = spec | {"truncation": None, "padding": None, "post_processor": None}
    return spark.sparkContext.broadcast(json.dumps(minimal_spec))


def _is_context_sensitive(added: dict) -> bool:
    has_whitespace = any(map(str.isspace, added["content"]))
    return has_whitespace or added["lstrip"] or added["rstrip"] or added["single_word"]


class Encoder:
    """Caching encoder that matches ``tokenizers`` ids exactly, without adding special tokens."""

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        added = {
            i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items()
        }
        self.added_tokens = list(added.values())
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added)] = [
            len(token.encode()) for token in added.values()
        ]
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._changes_class = lru_cache(2**16)(self._splits_apart)

    def _splits_apart(self, char_pair: str) -> bool:
        return len(self._tokenizer.pre_tokenizer.pre_tokenize_str(char_pair)) == 2

    def is_stable(self, text: str, position: int) -> bool:
        """Return whether an interior position is a stable split point, based on this text alone."""
        prev_char = text[position - 1]
        return (
            not (prev_char.isspace() or prev_char == "'")
            and self._changes_class(prev_char + text[position])
            and not any(
                token
                in text[max(position - len(token) + 1, 0) : position + len(token) - 1]
                for token in self.added_tokens
            )
        )

    def token_starts(self, text: str) -> list[int]:
        """Return the start offset of each token, in code points."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return [start for start, _ in encoding.offsets]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, splitting it into words and encoding only uncached ones."""
        data, offsets = flatten(texts)
        bounds = _word_bounds(data, offsets)
        words = split(data, bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.take(np.searchsorted(bounds, offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_rows = np.full(len(distinct_words), -1)
        cache_rows[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_rows < 0)
        cache_rows[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        # Frequent words appear early, so nothing is evicted once the cache is full.
        if self._words.nbytes + new_words.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_rows)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        _, offsets = flatten(words)
        strings = words.cast(pa.large_string())
        encodings = (
            self._tokenizer.encode_batch_fast(
                [strings[start:end].to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0].ids
            for start, end in split_by_size(np.diff(offsets), _CALL_BYTES)
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the stable split points before a space or line feed."""
    after_non_space = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 onwards are never whitespace.
    after_non_space |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = after_non_space & ((data[2:] == 0x20) | (data[2:] == 0x0A))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def load_encoder(spec: str) -> Encoder:
    """Return the encoder for a broadcast tokenizer spec, built once per worker process."""
    return Encoder(spec)
