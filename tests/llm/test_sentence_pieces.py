"""Tests for SentencePiece encoding and decoding against the reference library."""

import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from sessionscore.llm.byte_bpe import tokenizer_path
from sessionscore.llm.queries import SENTENCE_PIECE_FILE
from sessionscore.llm.sentence_pieces import (
    PieceModel,
    decode_documents,
    encode_documents,
)
from tests.compare import assert_same_rows, rows
from tests.llm import made_up

TEXT_FRAGMENTS = [
    *" \n\t▁aeltns.=1é漢🙂𓀀\x00",
    "  ",
    " " * 17,
    "the",
    "inter",
    "ation",
    "<s>",
    "<0x41>",
    "===",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(SENTENCE_PIECE_FILE)


def to_unigram_model(model_bytes: bytes, byte_fallback: bool) -> bytes:
    """Convert to a unigram model with synthetic log probabilities that sum without rounding."""
    model = ModelProto.FromString(model_bytes)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        del model.pieces[3:259]
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -2 - piece_id * 37 % 64 / 8
    return model.SerializeToString()


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def both(request, model_file):
    model_bytes = Path(model_file).read_bytes()
    if request.param != "bpe":
        model_bytes = to_unigram_model(model_bytes, request.param == "unigram")
    return PieceModel(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


@settings(max_examples=200)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference(both, texts):
    model, reference = both
    encoded = model.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(reference.encode, texts))
    assert model.decode(encoded) == list(map(reference.decode, encoded.to_pylist()))


def test_each_trie_node_is_scored_once(model_file):
    model = PieceModel(Path(model_file).read_bytes())
    words = ["▁inter", "▁internal", "▁international", "▁internet", "▁into"]
    model.encode(pa.array([" ".join(word[1:] for word in words[::-1] * 3)]))
    stats = model._ending_in.cache_info()
    assert stats.hits + stats.misses == len(
        {w[: n + 1] for w in words for n in range(len(w))}
    )


def test_peak_memory_is_linear_in_word_length(both):
    (model, reference), word = both, "international" * 2_000
    tracemalloc.start()
    encoded = model.encode(pa.array([word, word + "x"]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert encoded.to_pylist() == reference.encode(
        [word, word + "x"]
    ) and peak < 300 * len(word)


def test_document_encode_decode_round_trip(spark, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    docs = made_up.edge_case_docs()
    encoded_df = encode_documents(
        made_up.table(spark, docs), model_file, trie_bytes=500
    )
    expected = [
        (doc_id, reference.encode(text or ""), text or "") for doc_id, text in docs
    ]
    assert_same_rows(rows(decode_documents(encoded_df, model_file)), expected)


def test_decode_handles_null_special_and_invalid_ids(spark, model_file):
    the_id, lead_byte_id = 272, 3 + 0xC3
    cases = [
        (None, ""),
        ([1, the_id, 2], "the"),
        ([the_id, 99_999, None], "the ⁇  ⁇ "),
        ([lead_byte_id], "�"),
    ]
    encoded_df = spark.createDataFrame(
        [(n, ids, "stale") for n, (ids, _) in enumerate(cases)],
        "doc_id long, ids array<int>, text string",
    )
    decoded = rows(decode_documents(encoded_df, model_file), "doc_id", "text")
    assert sorted(decoded) == made_up.assign_doc_ids(text for _, text in cases)


def test_empty_input_returns_no_rows(spark, model_file):
    encoded_df = encode_documents(made_up.table(spark, []), model_file)
    assert not rows(decode_documents(encoded_df, model_file))


def test_rejects_pieces_that_cross_word_boundaries(model_file):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    model.pieces.add(piece="of▁the")
    with pytest.raises(ValueError, match="within words"):
        PieceModel(model.SerializeToString())
