"""Test secret detection and redaction. All credentials in this file are fake."""

import math
import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sessionscore.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    find_high_entropy_ranges,
    redact_secrets,
)
from tests.compare import assert_same_rows, rows
from tests.llm import made_up
from tests.llm.helpers import collect_ids_and_texts

RANDOM_KEY = "q7Zp2LmX9vTb4KdR8sWn3YcF"


def scan_text(text, scanner=SecretScanner()):
    return [
        (kind, text[start:end])
        for kind, start, end in scanner.scan(pa.array([text]))[0]
    ]


@given(
    st.text("abcdefg", max_size=60),
    st.integers(2, 12),
    st.sampled_from([0.7, 1.7, 2.2]),
)
def test_sliding_window_entropy_matches_brute_force(candidate, window, min_bits):
    expected_positions = set()
    for start in range(len(candidate) - window + 1):
        probabilities = [
            count / window
            for count in Counter(candidate[start : start + window]).values()
        ]
        if -sum(p * math.log2(p) for p in probabilities) >= min_bits:
            expected_positions.update(range(start, start + window))
    spans = find_high_entropy_ranges(candidate, window, min_bits)
    assert [position for span in spans for position in range(*span)] == sorted(
        expected_positions
    )
    assert not any(end in expected_positions for _, end in spans)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("PassWord = 'twelve.chars'", [("assign", "twelve.chars")]),
        ("password = elevenchars", []),
        ('{"apikey":"aaaaaaaaaaaaaaaa"}', [("assign", "a" * 16), ("hex", "a" * 16)]),
        ("token=secret : swallowed-by-the-failed-match", []),
        ("toKen = a-kelvin-sign-is-no-k", []),
        ("token\t= tabs-do-not-count", []),
        ("AKIAQQQQQQQQQQQQQQ AKIAQQQQQQQQQQQQQ", [("access", "AKIA" + "Q" * 14)]),
        ("fffffffffffffff FFFFFFFFFFFFFFFF", []),
        (f"see {RANDOM_KEY}.", [("entropy_mixed", RANDOM_KEY)]),
        (
            "9F3A7C1E5B08D264FA93",
            [
                ("entropy_hex", "9F3A7C1E5B08D264FA93"),
                ("entropy_upper", "9F3A7C1E5B08D264FA93"),
                ("entropy_mixed", "9F3A7C1E5B08D264FA93"),
            ],
        ),
    ],
)
def test_secret_detection_rules(text, expected):
    assert scan_text(text) == expected


@pytest.mark.parametrize(
    "harmless",
    [
        "Zwoelfboxkaempferjagdquerung",
        "usr/local/share/big-project_v2",
        "quickBrownFoxJumpsOverLazyDogs",
        "9f3a7c1e-5b08-d264-fa93-1c7e0b5d8246",
        RANDOM_KEY + "EXAMPLE",
    ],
)
def test_allowlist_suppresses_false_positives(harmless):
    assert scan_text(harmless, SecretScanner(allowed=()))
    assert not scan_text(harmless)


def test_allowlist_does_not_suppress_known_formats():
    assert scan_text("secret: example-value-1") == [("assign", "example-value-1")]


def test_sliding_window_finds_key_in_low_entropy_string():
    [(_, secret)] = scan_text("z" * 500 + RANDOM_KEY + "z" * 500)
    assert RANDOM_KEY in secret and len(secret) < 2 * len(RANDOM_KEY)


def test_detects_nearly_all_random_keys_and_ignores_prose():
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    assert sum(bool(scan_text(key)) for key in keys) >= 297
    assert not scan_text(made_up.generate_text(0, 5_000))


def test_spans_use_code_point_offsets_and_edge_cases_have_no_secrets(spark):
    docs = [*made_up.edge_case_docs(), (1, "🙂é token: abc.def.ghi.jkl")]
    expected = [(doc_id, ()) for doc_id, _ in docs[:-1]] + [(1, (("assign", 10, 25),))]
    assert_same_rows(rows(find_secrets(made_up.table(spark, docs))), expected)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    doc_with_secrets = (1, f"é token={'0f' * 10} and {RANDOM_KEY}!")
    redacted_df = redact_secrets(
        made_up.table(spark, [*made_up.edge_case_docs(), doc_with_secrets])
    )
    expected = [*made_up.edge_case_docs(), (1, "é token=[SECRET] and [SECRET]!")]
    assert collect_ids_and_texts(redacted_df) == Counter(expected)


def test_empty_input_produces_no_rows(spark):
    empty_df = made_up.table(spark, [])
    assert not rows(find_secrets(empty_df)) and not collect_ids_and_texts(
        redact_secrets(empty_df)
    )
