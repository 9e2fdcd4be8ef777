"""Tests for suffix sorting and substring deduplication against brute-force references."""

import random
import tracemalloc
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionscore.llm import induced_sort, substring_dedup
from sessionscore.llm.external_memory import Suffixes, SuffixQueue, Workspace
from sessionscore.llm.induced_sort import sort_suffixes
from sessionscore.llm.substring_dedup import find_repeats, remove_repeats
from tests.compare import assert_same_rows, rows
from tests.llm import made_up
from tests.llm.helpers import collect_ids_and_texts, reference_substring_dedup

PERIODIC_SEQUENCES = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=5), st.integers(1, 12)
    ),
    max_size=8,
).map(lambda runs: b"".join(bytes(pattern) * repeats for pattern, repeats in runs))


def assert_suffixes_sorted(data, depth, workspace):
    blocks = list(sort_suffixes(np.frombuffer(data, np.uint8), 256, depth, workspace))
    order = sorted(range(len(data)), key=lambda start: data[start:], reverse=True)
    lcp_lengths = [
        len(commonprefix([data[a : a + depth], data[b : b + depth]]))
        for a, b in pairwise(order)
    ]
    assert [position for block, _ in blocks for position in block] == order
    assert [length for _, block in blocks for length in block] == [0, *lcp_lengths][
        : len(data)
    ]


@settings(max_examples=150)
@given(
    PERIODIC_SEQUENCES | st.binary(max_size=80),
    st.sampled_from([1, 4, 200]),
    st.sampled_from([1, 5, 32, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(data, depth, block_size):
    assert_suffixes_sorted(data, depth, Workspace(block=block_size))


def test_external_sort_cleans_up_temp_files(tmp_path):
    text = made_up.generate_text(0, 700)
    assert_suffixes_sorted(
        (text + text[500:3000]).encode(), 200, Workspace(str(tmp_path), 100, 256)
    )
    assert not list(tmp_path.iterdir())


def test_external_sort_bounds_peak_heap_usage(tmp_path):
    data = np.frombuffer(made_up.generate_text(0, 150_000).encode(), np.uint8)
    tracemalloc.start()
    blocks = sort_suffixes(data, 256, 200, Workspace(str(tmp_path), 2**14, 2**13))
    count = sum(len(positions) for positions, _ in blocks)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == len(data) and peak < 4 * len(data)


def test_induced_sort_scans_input_once_per_direction(monkeypatch):
    original_sweep, sizes = induced_sort._sweep, []

    def counting_sweep(codes, *args):
        sizes.append(len(codes) - 1)
        return original_sweep(codes, *args)

    monkeypatch.setattr(induced_sort, "_sweep", counting_sweep)
    data = made_up.generate_text(0, 700).encode()
    assert_suffixes_sorted(data, 200, Workspace())
    assert sizes.count(len(data)) == 2


@pytest.mark.parametrize("block", [3, 1000])
def test_sorts_descending_runs_with_long_common_prefixes(block):
    runs = (
        bytes([1, *range(100, 100 - length, -1)])
        for length in [*range(1, 30), 17, 29, 5]
    )
    assert_suffixes_sorted(b"".join(runs), 200, Workspace(block=block))


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=6), st.integers(1, 40)
)
def test_suffix_queue_is_stable_and_respects_batch_limit(runs, limit):
    queue = SuffixQueue(Workspace(), 180, np.uint32)
    pushed = []
    popped = []
    for run in map(sorted, runs):
        positions = np.arange(len(run)) + len(pushed)
        queue.push(Suffixes(np.array(run), positions, positions))
        pushed += zip(run, positions)
    while queue:
        front = queue.front(limit)
        keys, positions, _ = queue.read(front)
        queue.remove(front)
        assert 0 < len(keys) <= limit
        popped += zip(keys, positions)
    assert popped == sorted(pushed)


def make_docs_with_duplicate_spans() -> made_up.Docs:
    passage = "".join(random.Random(0).choices("abcdefgh ", k=700))
    texts = [
        made_up.generate_text(n, 30) + passage + made_up.generate_text(-n, 30 + n)
        for n in range(100, 160)
    ]
    digits = "".join(random.Random(1).choices("0123456789", k=399))
    texts += [
        f"a{digits[:199]}b",
        f"c{digits[:199]}d",
        f"e{digits[199:]}f",
        f"g{digits[199:]}h",
    ]
    full_text = made_up.generate_text(7, 100)[:300]
    texts += [
        full_text,
        full_text[:150],
        full_text[150:],
        "ab" * 100,
        "cd" * 101,
        "é" * 5_000,
    ]
    texts += [
        made_up.generate_text(8, 60)
        + made_up.generate_text(9, 200)
        + made_up.generate_text(8, 60)
    ]
    return made_up.assign_doc_ids(texts + [made_up.generate_text(10, 80)] * 100)


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(200, 2**22), (200, 20_000), (13, 100_000)]
)
def test_duplicate_spans_match_reference(spark, request, window, shard_bytes):
    if shard_bytes == 20_000:
        request.getfixturevalue("as_if_huge")
    docs = made_up.edge_case_docs() + make_docs_with_duplicate_spans()
    repeats_df = find_repeats(made_up.table(spark, docs), window, shard_bytes)
    assert_same_rows(rows(repeats_df), list(reference_substring_dedup(docs, window)))


def test_common_passage_avoids_per_window_join_fanout(spark, monkeypatch):
    original_join = substring_dedup.lookup_join
    row_counts = []

    def counting_join(fact_df, dimension_df, keys, *args):
        joined_df = original_join(fact_df, dimension_df, keys, *args)
        if keys == ["segment"]:
            row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(substring_dedup, "lookup_join", counting_join)
    docs = make_docs_with_duplicate_spans()[:60]
    repeats_df = find_repeats(made_up.table(spark, docs), 200, 20_000)
    assert_same_rows(rows(repeats_df), list(reference_substring_dedup(docs, 200)))
    assert sum(row_counts) < 60 * len(docs)


def test_dedup_preserves_valid_utf8_and_other_columns(spark):
    shared = "0123456789abcdefghij"
    docs = [
        (1, f"one é{shared}é end"),
        (2, f"two ©{shared}è fin"),
        (3, None),
        (None, "short"),
    ]
    deduped_df = remove_repeats(made_up.table(spark, docs), min_bytes=20)
    assert collect_ids_and_texts(deduped_df) == Counter(
        [(1, "one  end"), (2, "two  fin"), *docs[2:]]
    )


def test_empty_input_has_no_duplicate_spans(spark):
    assert not rows(find_repeats(made_up.table(spark, [])))
