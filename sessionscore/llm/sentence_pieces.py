"""SentencePiece encoding and decoding, with Viterbi states reused across common word prefixes.

Each task splits its texts into words at the space marker, then deduplicates and sorts them. Sorted
order is a depth-first traversal of their trie, so the forward states for the prefix shared with
the previous word stay on a stack, and each trie node is scored once.

In a unigram model, each piece adds its log probability to the path score. A BPE model's scores are
merge ranks, so maximising their sum does not give its encoding. Instead, a transition has zero cost
if applying BPE to the two pieces' concatenated text yields exactly those pieces, and is invalid
otherwise. Exactly one path has only valid transitions, and it is the BPE encoding (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from sessionscore.llm.buffers import flatten, split
from sessionscore.llm.rows import select_exact, select_texts
from sessionscore.llm.tasks import Batches, split_by_size, map_batches, rebatch
from sessionscore.sources import files

SPACE_MARKER = "▁"

# Batch size in bytes of text; each batch forms one trie.
TRIE_BYTES = 8 * 2**20

_DECODE_BATCH_IDS = 2**20
_STEP_CACHE_SIZE = 2**18

# In a unigram model, an unknown character scores this much less than the rarest piece.
_UNKNOWN_PENALTY = 10.0

_COLUMNS = ["doc_id", "ids"]
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

_PieceType = ModelProto.SentencePiece


class Piece(NamedTuple):
    text: str
    length: int
    score: float
    ids: tuple[int, ...]


class PieceModel:
    """A unigram or BPE model whose pieces never cross word boundaries."""

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        self._pieces = {
            entry.piece: Piece(entry.piece, len(entry.piece), entry.score, (piece_id,))
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == _PieceType.NORMAL
        }
        if (
            model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or any(
                entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
                for entry in model.pieces
            )
            or any(
                re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece)
                for piece in self._pieces
            )
        ):
            raise ValueError(
                "Only unigram and BPE models with plain pieces within words are read"
            )
        self._library = SentencePieceProcessor(model_proto=content)
        self._is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._has_bytes = model.trainer_spec.byte_fallback
        self._strips_first_mark = model.normalizer_spec.add_dummy_prefix
        self._prefixes = {
            text[:end] for text in self._pieces for end in range(len(text) + 1)
        }
        self._unknown_score = (
            min(piece.score for piece in self._pieces.values()) - _UNKNOWN_PENALTY
        )
        self._surfaces = pa.array(
            [_surface_bytes(entry, model) for entry in model.pieces], pa.binary()
        )
        self._is_marked = np.array(
            [entry.piece.startswith(SPACE_MARKER) for entry in model.pieces]
        )
        self._ending_in = lru_cache(_STEP_CACHE_SIZE)(self._find_endings)
        self._may_follow = lru_cache(_STEP_CACHE_SIZE)(self._stay_apart)

    def _unknown(self, character: str) -> Piece:
        byte_ids = [
            self._library.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()
        ]
        ids = byte_ids if self._has_bytes else [self._library.unk_id()]
        return Piece(character, 1, self._unknown_score, tuple(ids))

    def _find_endings(self, text: str) -> tuple[str, list[Piece]]:
        """Return the longest suffix that is a piece prefix, and all pieces matching a suffix."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [self._pieces[suffix] for suffix in suffixes if suffix in self._pieces]
        if text[-1] not in self._pieces:
            pieces.append(self._unknown(text[-1]))
        return next(suffix for suffix in suffixes if suffix in self._prefixes), pieces

    def _stay_apart(self, first: str, second: str) -> bool:
        """Return whether applying BPE merges to ``first + second`` yields exactly those pieces."""
        parts = list(first + second)
        while merges := [
            (-self._pieces[left + right].score, i)
            for i, (left, right) in enumerate(pairwise(parts))
            if left + right in self._pieces
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([first, second] if first else [second])

    def segment(self, sorted_words: list[str]) -> Iterator[list[int]]:
        """Yield each word's piece ids. Any order works, but sorted input maximises prefix reuse."""
        match_suffixes = self._ending_in
        is_valid_pair = self._may_follow
        is_bpe = self._is_bpe
        # State per prefix: (best score, last piece's text, last piece's ids, extendable suffix).
        states, prev_word = [(0.0, "", (), "")], ""
        for word in sorted_words:
            prefix_length = _common_prefix_length(prev_word, word)
            del states[prefix_length + 1 :]
            for character in word[prefix_length:]:
                suffix, pieces = match_suffixes(states[-1][3] + character)
                best = (-math.inf,)
                for text, length, piece_score, ids in pieces:
                    score, prev_piece, _, _ = states[-length]
                    if is_bpe:
                        if is_valid_pair(prev_piece, text):
                            best = score, text, ids, suffix
                            break
                    elif score + piece_score > best[0]:
                        best = score + piece_score, text, ids, suffix
                states.append(best)
            prev_word = word
            yield _backtrack_best_path(states)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = flatten(normalised)
        bounds = _word_bounds(data, offsets)
        words = split(data, bounds).dictionary_encode()
        order = pc.sort_indices(words.dictionary)
        sorted_words = (
            words.dictionary.take(order)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        encodings = pa.array(
            self.segment(sorted_words), pa.list_(pa.int32()), size=len(order)
        )
        ids_by_word = encodings.take(pc.sort_indices(order).take(words.indices))
        ids = ids_by_word.values.to_numpy()
        doc_offsets = ids_by_word.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        if not self._has_bytes:
            ids, doc_offsets = _merge_unknown_runs(
                ids, doc_offsets, self._library.unk_id()
            )
        return pa.ListArray.from_arrays(doc_offsets, ids)

    def decode(self, encoded: pa.ListArray) -> list[str]:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        data, offsets = flatten(self._surfaces.take(ids))
        doc_offsets = encoded.offsets.to_numpy()
        bounds = offsets[doc_offsets - doc_offsets[0]]
        # Strip the dummy prefix added by encoding from the start of the first non-empty piece.
        first_piece_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        has_leading_marker = np.append(self._is_marked[ids], False)[first_piece_indices]
        starts = bounds[:-1] + (has_leading_marker & self._strips_first_mark)
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(starts, bounds[1:])
        ]


def _common_prefix_length(first: str, second: str) -> int:
    length = 0
    for left, right in zip(first, second):
        if left != right:
            break
        length += 1
    return length


def _backtrack_best_path(states: list[tuple]) -> list[int]:
    """Return the best path's piece ids by backtracking from the final Viterbi state."""
    path, end = [], len(states) - 1
    while end:
        _, text, ids, _ = states[end]
        path += ids[::-1]
        end -= len(text)
    return path[::-1]


def _surface_bytes(entry: _PieceType, model: ModelProto) -> bytes:
    match entry.type:
        case _PieceType.BYTE:
            return bytes([int(entry.piece.strip("<>"), 16)])
        case _PieceType.CONTROL:
            return b""
        case _PieceType.UNKNOWN:
            return model.trainer_spec.unk_surface.encode()
    return entry.piece.replace(SPACE_MARKER, " ").encode()


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of the start of each run of space markers."""
    first, second, third = SPACE_MARKER.encode()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-3] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary[3:] &= ~is_boundary[:-3]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _merge_unknown_runs(
    ids: np.ndarray, doc_offsets: np.ndarray, unk_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each document, returning the new ids and offsets."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unk_id) | (ids[:-1] != unk_id)
    keep_mask[doc_offsets] = True
    return ids[keep_mask[:-1]], (np.cumsum(keep_mask, dtype=np.int32) - 1)[doc_offsets]


@lru_cache(maxsize=1)
def _load_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    """Validate a model file on the driver and broadcast its contents to the executors."""
    content = files.read_bytes(spark, model_file)
    _load_model(content)
    return spark.sparkContext.broadcast(content)


def _decode_batch(encoded: pa.RecordBatch, model: PieceModel) -> Iterator[dict]:
    for start, end in split_by_size(
        encoded["ids"].value_lengths().to_numpy(), _DECODE_BATCH_IDS
    ):
        doc_ids, ids = encoded[start:end].columns
        yield {"doc_id": doc_ids, "ids": ids, "text": model.decode(ids)}


def encode_documents(
    docs: DataFrame,
    model_file: str,
    decoded: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and piece ``ids`` for every row, with no shuffle or added special tokens.

    Text is normalised using the model's rules. Null or empty text produces no ids. Ties between
    unigram paths are broken in favour of the longer last piece. Duplicate rows and rows with a null
    id are encoded like any others. Setting ``decoded`` adds the ``text`` column of
    `decode_documents` in the same pass, using half as many Python workers as a separate decode.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model_file)

    def encode_batches(batches: Batches) -> Iterator[dict]:
        for batch in rebatch(batches, limit=trie_bytes):
            model = _load_model(broadcast_model.value)
            encoded = pa.record_batch(
                [batch["doc_id"], model.encode(batch["text"])], _COLUMNS
            )
            if decoded:
                yield from _decode_batch(encoded, model)
            else:
                yield dict(zip(_COLUMNS, encoded.columns))

    return map_batches(
        select_texts(docs),
        encode_batches,
        _DECODED_SCHEMA if decoded else _ENCODED_SCHEMA,
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for every row.

    The decoded text is the normalised input, with any literal space marker replaced by a space.
    A null ``ids`` array is treated as empty. Control ids decode to an empty string,
    out-of-vocabulary ids to the unknown token's surface form, and invalid UTF-8 to U+FFFD.
    """
    broadcast_model = _broadcast_model(encoded.sparkSession, model_file)

    def decode_batches(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield from _decode_batch(batch, _load_model(broadcast_model.value))

    df = select_exact(encoded, *_COLUMNS).withColumn(
        "ids", F.coalesce("ids", F.array())
    )
    return map_batches(df, decode_batches, _DECODED_SCHEMA)
