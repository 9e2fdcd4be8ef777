"""Test near-duplicate detection against a reference SimHash and brute-force pairwise comparison."""

from collections import Counter

import pytest

from sessionscore.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_same_rows, rows
from tests.llm import made_up
from tests.llm.helpers import (
    collect_ids_and_texts,
    min_ids_by_component,
    reference_simhash,
)

ORIGINAL = made_up.generate_text(9, 900)
NEAR_DUPLICATES = made_up.assign_doc_ids(
    ORIGINAL + " " + made_up.generate_text(0, n_extra_words)
    for n_extra_words in range(40)
)


@pytest.mark.parametrize(("size", "radius", "huge"), [(3, 2, False), (5, 1, True)])
def test_groups_match_brute_force(spark, request, size, radius, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    docs = (
        made_up.edge_case_docs()
        + NEAR_DUPLICATES
        + made_up.assign_doc_ids(["One  and\nthe same", "one AND the same"] * 90, 100)
    )
    doc_fingerprints = [
        (doc_id, reference_simhash(text, size)) for doc_id, text in docs
    ]
    min_ids = min_ids_by_component(doc_fingerprints, radius)
    groups_df = near_duplicate_groups(
        made_up.table(spark, docs), size, radius, bucket_rows=4
    )
    assert_same_rows(
        rows(groups_df), [(doc_id, fp, min_ids[fp]) for doc_id, fp in doc_fingerprints]
    )
    assert len({fp for _, fp in doc_fingerprints if min_ids[fp] == 0}) > 1


def test_keeps_one_row_per_group(spark):
    other_text, null_id_text, unique_text = (
        made_up.generate_text(seed, 80) for seed in (1, 2, 3)
    )
    expected = [
        (5, ORIGINAL),
        (5, other_text),
        (None, null_id_text),
        (None, unique_text),
        (1, None),
    ]
    duplicates = [
        (6, ORIGINAL + " ka"),
        (None, ORIGINAL),
        (5, other_text),
        (8, other_text),
        (8, other_text),
        (None, null_id_text),
        (2, " "),
    ]
    assert collect_ids_and_texts(
        drop_near_duplicates(made_up.table(spark, duplicates + expected))
    ) == Counter(expected)


def test_tie_break_on_equal_ids_is_independent_of_row_order(spark):
    docs = [(1, "same words here"), (1, "Same Words here"), (1, "same  words here")]
    forward_result, reversed_result = (
        collect_ids_and_texts(drop_near_duplicates(made_up.table(spark, d)))
        for d in (docs, docs[::-1])
    )
    assert forward_result == reversed_result and forward_result.total() == 1


def test_empty_input_produces_no_groups(spark):
    empty_df = made_up.table(spark, [])
    assert not rows(near_duplicate_groups(empty_df)) and not collect_ids_and_texts(
        drop_near_duplicates(empty_df)
    )
