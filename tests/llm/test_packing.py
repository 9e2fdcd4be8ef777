"""Test that sequence packing is lossless and groups related documents into context windows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sessionscore.llm import bm25
from sessionscore.llm.buffers import count_terms, hash_words
from sessionscore.llm.packing import pack_documents
from tests.compare import collect_records
from tests.llm import made_up

END = 1


def generate_topic_text(topic: int, seed: int) -> str:
    topic_terms = [
        f"topic{topic}term{n}" for n in random.Random(seed).sample(range(12), 6)
    ]
    return " ".join(["the", "of", *topic_terms])


def collect_sorted_pieces(pieces_df):
    return sorted(
        collect_records(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


@pytest.mark.parametrize("common_share", [0, 0.5, 1])
def test_index_scores_match_bm25_formula(monkeypatch, common_share):
    monkeypatch.setattr(bm25, "_COMMON_SHARE", common_share)
    texts = ["a a b rare", "a b b b c", "c c d", "", "b only"]
    terms = count_terms(hash_words(pa.array(texts)))
    bags_of_words = [Counter(t.split()) for t in texts]
    doc_frequencies = np.bincount(
        bm25.term_slots(terms.terms), minlength=2**bm25.SLOT_BITS
    )
    index = bm25.ShardIndex(terms, bm25.Statistics.of(doc_frequencies, 5, 14))

    def score_term(word, bag):
        doc_frequency = sum(word in other for other in bags_of_words)
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() / (14 / 5))
        return (
            math.log(1 + (5.5 - doc_frequency) / (doc_frequency + 0.5))
            * bag[word]
            * 2.2
            / (bag[word] + length_norm)
        )

    for query_index, query in enumerate(bags_of_words):
        expected = [
            sum(score_term(word, bag) for word in query) for bag in bags_of_words
        ]
        assert np.delete(index.scores(query_index), query_index) == pytest.approx(
            np.delete(expected, query_index)
        )


@pytest.mark.parametrize(("window", "shard_bytes"), [(2048, 2**23), (64, 10_000)])
def test_pieces_cover_documents_and_sequences_contiguously(
    spark, bpe_file, library_ids, window, shard_bytes
):
    docs = made_up.edge_case_docs() + made_up.assign_doc_ids(
        made_up.generate_text(n, 5 * n) for n in range(60)
    )
    docs += [(7, "the same row")] * 90
    pieces = collect_sorted_pieces(
        pack_documents(
            made_up.table(spark, docs), bpe_file, END, window, shard_bytes=shard_bytes
        )
    )
    sequence_lengths = Counter()
    reconstructed_docs = Counter()
    token_ids = []
    for piece in pieces:
        assert (piece["offset"], piece["start"]) == (
            sequence_lengths[piece["sequence_id"]],
            len(token_ids),
        )
        assert 0 < piece["length"] == len(piece["ids"]) / 4
        sequence_lengths[piece["sequence_id"]] += piece["length"]
        token_ids += np.frombuffer(piece["ids"], "<u4").tolist()
        if len(token_ids) == piece["doc_tokens"]:
            reconstructed_docs[piece["doc_id"], tuple(token_ids)] += 1
            token_ids = []
    assert reconstructed_docs == Counter(
        (doc_id, (*library_ids(text), END)) for doc_id, text in docs
    )
    assert max(sequence_lengths.values()) == window
    estimated_bytes = sum(len((text or "").encode()) + 1024 for _, text in docs)
    assert (
        sum(length < window for length in sequence_lengths.values())
        <= estimated_bytes // shard_bytes + 1
    )


def test_most_sequences_contain_a_single_topic(spark, bpe_file):
    docs = made_up.assign_doc_ids(generate_topic_text(n % 10, n) for n in range(600))
    topics_by_sequence = defaultdict(set)
    for piece in collect_records(
        pack_documents(made_up.table(spark, docs), bpe_file, END, window=100)
    ):
        topics_by_sequence[piece["sequence_id"]].add(piece["doc_id"] % 10)
    assert sum(len(topics) == 1 for topics in topics_by_sequence.values()) > 0.9 * len(
        topics_by_sequence
    )


def test_tie_break_is_independent_of_row_order_and_partitioning(spark, bpe_file):
    docs = made_up.assign_doc_ids(generate_topic_text(n % 3, n % 7) for n in range(100))
    input_dfs = made_up.table(spark, docs, 1), made_up.table(spark, docs[::-1], 7)
    forward_result, reversed_result = (
        collect_sorted_pieces(pack_documents(df, bpe_file, END, 50, shard_bytes=20_000))
        for df in input_dfs
    )
    assert forward_result == reversed_result


def test_empty_input_produces_no_pieces(spark, bpe_file):
    assert not collect_records(pack_documents(made_up.table(spark, []), bpe_file, END))
