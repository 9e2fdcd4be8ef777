"""Test weighted SimHash fingerprints and fingerprint linking against reference implementations."""

import pytest
from xxhash import xxh64_intdigest

from sessionscore.llm.fingerprints import (
    fingerprint_documents,
    fit_term_weights,
    link_fingerprints,
)
from tests.compare import assert_same_rows, rows
from tests.llm import made_up
from tests.llm.helpers import min_ids_by_component, has_python_operator, split_words

DOCS = made_up.edge_case_docs() + made_up.assign_doc_ids(
    made_up.generate_text(seed, 400) for seed in range(20, 50)
)


def word_hash(word):
    return xxh64_intdigest(word.encode(), 42)


def reference_fingerprint(text, weights):
    hashes = {word_hash(word) for word in split_words((text or "").lower())}
    votes = [
        sum(
            weights.weights[h >> (64 - weights.bits)] * (1 if h >> bit & 1 else -1)
            for h in hashes
        )
        for bit in range(64)
    ]
    return (
        sum(1 << bit for bit in range(63) if votes[bit] > 0) - (votes[63] > 0) * 2**63
    )


@pytest.fixture(scope="module")
def weights(spark):
    return fit_term_weights(made_up.table(spark, DOCS))


def test_rare_words_have_higher_weights(weights):
    common_weight, rare_weight = (
        weights.weights[word_hash(w) >> (64 - weights.bits)] for w in ("ka", "words")
    )
    assert (common_weight, rare_weight) == (1, 5)


def test_fingerprints_match_reference(spark, weights):
    fingerprints_df = fingerprint_documents(
        made_up.table(spark, DOCS), weights, carry=["key"]
    )
    assert_same_rows(
        rows(fingerprints_df),
        [(i, "key", reference_fingerprint(text, weights)) for i, text in DOCS],
    )
    assert not has_python_operator(fingerprints_df)


def test_hamming_distance_decreases_with_word_overlap(spark, weights):
    base_words, other_words = (
        made_up.generate_text(seed, 600).split() for seed in (70, 71)
    )
    docs = made_up.assign_doc_ids(
        " ".join(base_words[:n_shared] + other_words[n_shared:])
        for n_shared in (600, 595, 400, 0)
    )
    fingerprints = [
        fp
        for _, fp in sorted(
            rows(fingerprint_documents(made_up.table(spark, docs), weights))
        )
    ]
    _, near_distance, mid_distance, far_distance = (
        ((fp ^ fingerprints[0]) % 2**64).bit_count() for fp in fingerprints
    )
    assert near_distance <= 5 < mid_distance < far_distance


@pytest.mark.parametrize("huge", [False, True])
def test_link_counts_and_components_match_brute_force(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    records = [
        (9, 0),
        (9, 0),
        (8, 0b111),
        (7, 0b111111),
        (None, 0b1111 << 20),
        (None, -1),
        (3, -2),
    ]
    records += [(n, 0x5555 << 30) for n in range(100, 200)] + [(2, 0x3333 << 45)]
    fingerprints_df = spark.createDataFrame(
        [*records, (1, None)], "doc_id long, fingerprint long"
    )
    expected = [
        (
            fp,
            sum(((fp ^ other) % 2**64).bit_count() <= 3 for _, other in records) - 1,
            min_id,
        )
        for fp, min_id in min_ids_by_component(records, 3).items()
    ]
    assert_same_rows(rows(link_fingerprints(fingerprints_df)), expected)


def test_empty_input_produces_no_fingerprints(spark):
    empty_df = made_up.table(spark, [])
    fingerprints_df = fingerprint_documents(
        empty_df, fit_term_weights(empty_df, bits=4)
    )
    assert not rows(fingerprints_df) and not rows(link_fingerprints(fingerprints_df))
