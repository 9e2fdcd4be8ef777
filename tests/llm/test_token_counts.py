"""Tests for token counts against the reference tokenizer's encoding of unchunked text."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionscore.llm import byte_bpe
from sessionscore.llm.token_counts import count_tokens
from tests.compare import assert_same_rows, rows
from tests.llm import made_up

TEXT_FRAGMENTS = [
    *" \n\t\r  \x1c\x85'stl.<|>1²é漢。🙂́",
    "  ",
    "\n\n",
    "the",
    "'re",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def encoder(bpe_file):
    return byte_bpe.Encoder(Path(bpe_file).read_text())


@settings(max_examples=300)
@given(text=EDGE_CASE_TEXTS)
def test_splitting_at_stable_boundary_preserves_token_ids(encoder, library_ids, text):
    for offset in range(1, len(text)):
        if encoder.is_stable(text, offset):
            assert library_ids(text[:offset]) + library_ids(
                text[offset:]
            ) == library_ids(text)


@settings(max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_word_cache_overflow_preserves_token_ids(bpe_file, library_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 3_000)
    encoder = byte_bpe.Encoder(Path(bpe_file).read_text())
    for text in (made_up.generate_text(seed, 100) for seed in range(8)):
        assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


@pytest.mark.parametrize("chunk_chars", [50, 16_384])
def test_chunked_counts_match_full_text_counts(
    spark, bpe_file, library_ids, chunk_chars
):
    edge_cases = [
        "<|endoftext|>" * 40,
        "a <|endoftext|>  <|endoftext|>b\n\n" * 30,
        "漢字かな交じり文、句読点。" * 60,
        "we'll they're " * 50,
        "word" + " " * 700 + "\n" * 300 + "word",
        "🙂" * 200,
        *(made_up.generate_text(0, 40)[:length] for length in range(45, 125)),
    ]
    docs = made_up.edge_case_docs() + made_up.assign_doc_ids(
        edge_cases + edge_cases[:3]
    )
    counts_df = count_tokens(
        made_up.table(spark, docs), bpe_file, chunk_chars, overlap_chars=4
    )
    expected = [
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in docs
    ]
    assert_same_rows(rows(counts_df, "doc_id", "n_bytes", "n_tokens"), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_overlap_grows_only_for_texts_with_unaligned_chunks(
    spark, bpe_file, library_ids
):
    aligned = "some words " * 200
    unaligned = "some words " * 100 + "q" * 121 + "some words " * 89
    counts_df = count_tokens(
        made_up.table(spark, made_up.assign_doc_ids([aligned, unaligned])),
        bpe_file,
        50,
        16,
    )
    (_, _, aligned_tokens, aligned_chunks), (
        _,
        _,
        unaligned_tokens,
        unaligned_chunks,
    ) = sorted(rows(counts_df))
    assert (aligned_tokens, unaligned_tokens) == (
        len(library_ids(aligned)),
        len(library_ids(unaligned)),
    )
    assert (aligned_chunks, unaligned_chunks) == (44, 8)


def test_empty_input_returns_no_counts(spark, bpe_file):
    assert not rows(count_tokens(made_up.table(spark, []), bpe_file))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            made_up.table(spark, []), byte_bpe.tokenizer_path("word_bpe_49k.json")
        )
