"""Tests for training data, scoring and audit reports, using twelve hand-written events."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sessionscore.functions.scoring import PRESET_WEIGHTS, action_weight
from sessionscore.functions.times import window_start
from sessionscore.functions.vectors import interaction_energy
from sessionscore.operators import audit, decisions, events, features, sequences
from sessionscore.sources.schemas import RECORDED_SCHEMAS
from tests import made_up
from tests.compare import assert_same_rows, rows
from tests.made_up import timestamp_at, event, make_revision


@pytest.fixture
def raw(spark):
    return made_up.table(
        spark,
        [
            event("10:00:05", "s1"),
            event("10:00:20", "s1", "cart", "102", "500.00"),
            event("10:00:40", "s1", "purchase", "102", "500.00"),
            event("10:01:00", "s1"),
            event("10:00:10", "s2", "cart", "102", "800.00"),
            event("10:00:10", "s2", "cart", "101", "abc"),
            event("10:00:30", "s2", "cart", "999", "900.00"),
            event("10:00:15", "s3", price=None),
            event("10:00:25", "s3", "purchase", None),
            event("10:00:50", "s4", "purchase"),
            event("10:00:55", None, product="102"),
            ("nan", "view", "102", "1.00", "s3"),
        ],
    )


@pytest.fixture
def gold(raw, vectors):
    return decisions.score_windows(raw, vectors, PRESET_WEIGHTS)


def test_sequences_sort_invalid_timestamps_first_and_break_ties_by_product(raw):
    assert dict(
        rows(sequences.session_sequences(raw), "user_session", "product_seq")
    ) == {
        "s1": ("101", "102", "102", "101"),
        "s2": ("101", "102", "999"),
        "s3": ("102", "101"),
        "s4": ("101",),
        None: ("102",),
    }


def test_vocabulary_requires_at_least_two_events_per_product(raw):
    assert dict(rows(sequences.product_vocabulary(raw))) == {"101": 5, "102": 5}


def test_labels_ignore_purchases_with_null_product(raw):
    assert dict(rows(features.session_labels(raw))) == {
        "s1": 1,
        "s2": 0,
        "s3": 0,
        "s4": 1,
        None: 0,
    }


def test_training_features_exclude_purchases_and_unknown_products(raw, vectors):
    training_df = features.training_set(features.session_totals(raw, vectors))
    assert sorted(rows(training_df)) == [
        ("s1", 24, 500, 1),
        ("s2", 30, 800, 0),
        ("s3", 6, 0, 0),
    ]


def test_pre_purchase_training_set_ends_at_first_purchase(raw, vectors):
    assert sorted(rows(features.pre_purchase_training_set(raw, vectors))) == [
        ("s1", 2, 22, 500, 1, 1),
        ("s2", 2, 30, 800, 0, 0),
        ("s3", 1, 2, 0, 0, 0),
    ]


def test_scoring_emits_one_decision_per_minute_and_session(gold):
    columns = ("depth", "energy", "cart_value", "intent_score", "next_best_action")
    assert_same_rows(
        rows(gold, "window_start", "user_session", *columns),
        [
            (timestamp_at("10:00"), "s1", 3, 26.0, 500.0, 0.69, "EMAIL_NUDGE"),
            (timestamp_at("10:01"), "s1", 1, 2.0, 0.0, 0.0522, "LOG_ONLY"),
            (timestamp_at("10:00"), "s2", 2, 30.0, 800.0, 0.9241, "PUSH_DISCOUNT"),
            (timestamp_at("10:00"), "s3", 1, 2.0, 0.0, 0.0522, "LOG_ONLY"),
            (timestamp_at("10:00"), "s4", 1, 2.0, 0.0, 0.0522, "LOG_ONLY"),
            (timestamp_at("10:00"), None, 1, 4.0, 0.0, 0.0573, "LOG_ONLY"),
        ],
    )


def test_hourly_windows_aggregate_multiple_minutes(raw, vectors):
    hourly_df = decisions.score_windows(
        raw, vectors, PRESET_WEIGHTS, timedelta(hours=1)
    )
    assert rows(hourly_df.filter("user_session = 's1'"), "window_end", "depth") == [
        (timestamp_at("11:00"), 4)
    ]


def test_typed_and_raw_events_score_identically(raw, vectors, gold):
    typed_df = events.clean_history(raw)
    assert_same_rows(
        rows(decisions.score_windows(typed_df, vectors, PRESET_WEIGHTS)), rows(gold)
    )


def test_summed_energy_matches_energy_of_collected_vectors(raw, vectors, gold):
    entry = F.struct(
        F.col("prod_vec").alias("vector"), action_weight("event_type").alias("weight")
    )
    energy_df = (
        events.attach_vectors(events.events_with_valid_time(raw), vectors)
        .groupBy(window_start("event_ts"), "user_session")
        .agg(interaction_energy(F.collect_list(entry)))
    )
    assert_same_rows(
        rows(energy_df), rows(gold, "window_start", "user_session", "energy")
    )


def test_explanation_terms_reproduce_the_score(raw, vectors):
    terms = decisions.score_explanations(raw, vectors, PRESET_WEIGHTS, min_score=0.055)
    sums = terms.groupBy("user_session", "intent_score").agg(
        F.expr("sum(cart_term + energy_term)")
    )
    assert {session for session, _, _ in rows(sums)} == {"s1", "s2", None}
    for _, score, term_sum in rows(sums):
        assert 1 / (1 + math.exp(3 - term_sum)) == pytest.approx(score, abs=5e-5)


def test_audit_reports_are_sorted(gold):
    assert rows(audit.bucket_report(gold)) == [("LOW", 4), ("HIGH", 1), ("MEDIUM", 1)]
    assert rows(audit.top_leads(gold), "user_session") == [("s2",)]
    assert rows(audit.depth_report(gold)) == [(1, 0.0535), (2, 0.9241), (3, 0.69)]


def test_mean_score_rounds_half_up(spark):
    log = [
        make_revision("10:00", "a", 1, 0.0001),
        make_revision("10:00", "b", 1, 0.0002),
    ]
    report_df = audit.depth_report(
        made_up.table(spark, log, RECORDED_SCHEMAS["decision_log"])
    )
    assert rows(report_df) == [(1, 0.0002)]


def test_top_leads_breaks_ties_by_window_then_session(spark):
    tied_keys = [
        ("10:01", "a"),
        ("10:00", "b"),
        ("10:00", "B"),
        ("10:00", None),
        ("10:00", "b"),
    ]
    log = [
        make_revision(start_time, session, 1, 0.9) for start_time, session in tied_keys
    ]
    leads_df = audit.top_leads(
        made_up.table(spark, log, RECORDED_SCHEMAS["decision_log"]), k=4
    )
    assert rows(leads_df, "user_session") == [(None,), ("B",), ("b",), ("b",)]
