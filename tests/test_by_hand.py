"""Tests for the built-in queries on small inputs against hand-computed results.

Product 101 has energy 2 and product 102 has energy 4. With the preset weights, one view of 101
scores ``sigmoid(-2.9) = 0.0522``. A cart event for 101 scores 0.5 at a price of 500 and 0.9241
at 1,000.
"""

from collections import Counter
from datetime import date, timedelta
from math import log, sqrt

import pytest

from sessionscore.plans.catalogue import QUERIES
from sessionscore.sources.schemas import RECORDED_SCHEMAS
from tests import made_up
from tests.compare import assert_same_rows, rows
from tests.made_up import timestamp_at, event, make_revision

DAY = date(2024, 1, 1)
BAD_TIME = "25:00:00"


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(name, **tables):
        vectors = {
            "product_vectors": [
                ("101", [2.0, 0.0]),
                ("102", [0.0, -4.0]),
                ("0", [0.0, 0.0]),
            ]
        }
        data_dir = tmp_path_factory.mktemp("by-hand")
        made_up.write_tables(
            data_dir, dict.fromkeys(RECORDED_SCHEMAS, []) | vectors | tables
        )
        return rows(QUERIES[name](spark, str(data_dir)))

    return run_query


def to_stream_rows(*events, delivery_id=1):
    return [(*raw_event, delivery_id, timestamp_at("23:00")) for raw_event in events]


def to_history_rows(*events, category=None):
    return [(*raw_event, category, None) for raw_event in events]


def make_cart_event(clock, session, price, product="101"):
    return event(clock, session, "cart", product, str(price))


def make_outcome(
    outcome_id, session, outcome_type="purchase", clock="12:00", revenue=None
):
    return (
        outcome_id,
        session,
        outcome_type,
        clock and timestamp_at(clock),
        revenue,
        timestamp_at("23:00"),
    )


def test_running_sequences_group_by_second_and_sort_invalid_timestamps_first(run):
    history = to_history_rows(
        *(event("10:00:01", None, product=product) for product in ("9", "10", "9")),
        event(BAD_TIME, None, "purchase", "7"),
        event("10:00:02", None, product=None),
    )
    expected = [
        (None, None, ["7"], 1),
        (None, timestamp_at("10:00:01"), ["10", "9", "9"], 4),
    ]
    assert_same_rows(run("running_sequences", event_history=history), expected)


def test_context_pairs_skip_rare_products_and_use_window_of_five(run):
    products = ["a", "rare", "b", "b", "b", "b", "b", "c"]
    history = to_history_rows(
        *(event(f"10:00:0{n}", product=product) for n, product in enumerate(products))
    )
    history += to_history_rows(
        event("10:00:00", None, product="a"), event("10:00:00", None, product="b")
    )
    history += to_history_rows(event("10:00:00", "alone", product="c"))
    actual = run("product_context_pairs", event_history=history)
    assert sorted(actual) == [("a", "b", 6, 2), ("b", "c", 5, 1)]


def test_window_interactions_are_ordered_and_window_end_is_exclusive(run):
    events = to_stream_rows(
        make_cart_event("10:00:59", None, "n/a"),
        event("10:00:59", None, "purchase"),
        make_cart_event("10:00:00", None, 2.5, "102"),
        event("10:01:00", None, None),
        event("10:00:30", None, product="999"),
    )
    expected = [
        (
            timestamp_at("10:00"),
            None,
            [("102", 5.0), ("101", 1.0), ("101", 5.0)],
            3,
            32.0,
            2.5,
        ),
        (timestamp_at("10:01"), None, [("101", 1.0)], 1, 2.0, 0.0),
    ]
    assert_same_rows(run("window_interactions", stream_events=events), expected)


def test_demo_mode_overrides_only_weights_strictly_below_preset(run):
    weights = [("flat", 0.0, 0.0, 0.0), ("equal", 0.05, 0.0, 9.9)]
    actual = run(
        "weight_mode_comparison",
        stream_events=to_stream_rows(event("10:00:00")),
        model_weights=weights,
    )
    assert sorted(actual) == [
        ("equal", False, "HIGH", False, 1, 1.0),
        ("equal", True, "HIGH", False, 1, 1.0),
        ("flat", False, "MEDIUM", False, 1, 0.5),
        ("flat", True, "LOW", True, 1, 0.0522),
    ]


def test_weight_comparison_handles_many_versions(run):
    weights = [(f"v{version}", 0.1, 0.0, 0.0) for version in range(1_500)]
    actual = run(
        "weight_mode_comparison",
        stream_events=to_stream_rows(event("10:00:00")),
        model_weights=weights,
    )
    assert len(actual) == 3_000


def test_longer_windows_aggregate_cart_events_within_hour_boundaries(run):
    events = to_stream_rows(
        make_cart_event("10:04:59", "a", 500),
        make_cart_event("10:05:00", "a", 500),
        event("11:00:00", None),
    )
    expected = [(minutes, "LOW", 1, 0, 1) for minutes in (1, 5, 15, 60)]
    expected += [(minutes, "MEDIUM", 2, 1, 2) for minutes in (1, 5)]
    expected += [(minutes, "HIGH", 1, 1, 2) for minutes in (15, 60)]
    assert_same_rows(run("window_size_comparison", stream_events=events), expected)


def test_model_swap_scores_each_model_with_its_own_vocabulary(run):
    products = {"a": "101", None: "101", "b": "102", "c": "new", "d": "neither"}
    actual = run(
        "model_swap_impact",
        stream_events=to_stream_rows(
            *(event("10:00:00", s, product=p) for s, p in products.items())
        ),
        candidate_vectors=[("101", [3.0]), ("new", [0.0])],
        model_weights=[("v1", 0.0, 0.0, -1.0), ("v2", 1.0, 0.0, 0.0)],
    )
    assert sorted(actual) == [
        ("LOW", "HIGH", 2, 1),
        ("LOW", "NONE", 1, 1),
        ("NONE", "MEDIUM", 1, 1),
    ]


def test_training_aggregates_by_session_and_serving_by_minute(run):
    history = to_history_rows(
        make_cart_event("10:00:00", "split", 500),
        make_cart_event("10:01:00", "split", 500),
        event("10:00:00", "buyer", "purchase"),
        event(BAD_TIME, "untimed"),
        make_cart_event("10:00:00", None, 1_000),
    )
    actual = run("training_serving_skew", event_history=history)
    assert sorted(actual) == [
        ("HIGH", "MEDIUM", 1),
        ("LOW", "NONE", 1),
        ("NONE", "LOW", 1),
    ]


def test_late_revision_of_older_window_does_not_overwrite_served_decision(run):
    log_rows = [
        make_revision("10:05", "a", 2, 0.5),
        make_revision("10:00", "a", 9, 0.8),
        make_revision("10:00", None, 1),
    ]
    actual = run("upsert_session_decisions", decision_log=log_rows)
    assert actual == [
        (
            "a",
            timestamp_at("10:05"),
            2,
            0.5,
            "MEDIUM",
            "EMAIL_NUDGE",
            0.8,
            timestamp_at("10:00"),
        )
    ]


def with_bucket_and_action(row, bucket, action):
    return (*row[:6], bucket, action, *row[8:])


def test_leads_filter_on_stored_bucket_and_keep_duplicates(run):
    high_bucket_row = with_bucket_and_action(
        make_revision("10:00", None, 1, 0.1), "HIGH", "LOG_ONLY"
    )
    low_bucket_row = with_bucket_and_action(
        make_revision("10:00", "a", 1, 0.9), "LOW", "PUSH_DISCOUNT"
    )
    actual = run(
        "actionable_leads",
        decision_log=[high_bucket_row, high_bucket_row, low_bucket_row],
    )
    assert (
        actual
        == [
            (
                (timestamp_at("10:00"), timestamp_at("10:01")),
                None,
                1,
                0.1,
                "HIGH",
                "LOG_ONLY",
            )
        ]
        * 2
    )


def test_decision_feed_deduplicates_to_latest_revision(run):
    log_rows = [
        make_revision("10:00", "a", 1, 0.9),
        *[make_revision("10:00", "a", 3, 0.5, depth=2)] * 2,
    ]
    actual = run("decision_feed", decision_log=log_rows)
    assert actual == [
        (
            (timestamp_at("10:00"), timestamp_at("10:01")),
            "a",
            2,
            0.5,
            "MEDIUM",
            "EMAIL_NUDGE",
        )
    ]


def test_rule_violations_are_reported_once_per_revision(run):
    log_rows = [
        with_bucket_and_action(
            make_revision("10:00", "a", 1, 0.7), "MEDIUM", "EMAIL_NUDGE"
        ),
        with_bucket_and_action(
            make_revision("10:00", "b", 1, 0.4), "MEDIUM", "LOG_ONLY"
        ),
        make_revision("10:00", None, 1, depth=2),
        *[make_revision("10:00", None, 5, depth=2)] * 2,
        make_revision("10:00", None, 6, depth=3),
    ]
    expected = [("a", 1, "wrong_bucket"), ("b", 1, "wrong_action")]
    expected += [(None, 5, "depth_not_rising"), (None, 5, "written_twice")]
    actual = run("decision_rule_violations", decision_log=log_rows)
    assert_same_rows(actual, [(timestamp_at("10:00"), *row) for row in expected])


REVISED_DECISIONS = [
    make_revision("10:00", "a", 1, 0.9),
    *[make_revision("10:00", "a", 2, 0.1)] * 2,
    make_revision("15:00", "a", 3, 0.5),
    make_revision("10:00", None, 1, 0.1),
]


def test_revisions_inflate_log_row_counts_but_not_session_counts(run):
    expected = [
        ("log_rows", "HIGH", 1, 0.2),
        ("log_rows", "MEDIUM", 1, 0.2),
        ("log_rows", "LOW", 3, 0.6),
    ]
    expected += [
        ("final_decisions", "LOW", 2, 2 / 3),
        ("final_decisions", "MEDIUM", 1, 1 / 3),
    ]
    expected += [("sessions", "MEDIUM", 1, 1.0)]
    assert_same_rows(run("revision_bias", decision_log=REVISED_DECISIONS), expected)


def test_transitions_skip_gaps_and_superseded_revisions(run):
    actual = run(
        "bucket_transitions",
        decision_log=[*REVISED_DECISIONS, make_revision("10:00", "b", 1)],
    )
    assert sorted(actual) == [
        ("LOW", "END", 1, 0.5),
        ("LOW", "MEDIUM", 1, 0.5),
        ("MEDIUM", "END", 1, 1.0),
    ]


def test_drift_uses_first_date_as_baseline_with_smoothed_bins(run):
    start, end, *rest = make_revision("10:00", "a", 2, 1.0)
    next_day = (start + timedelta(days=1), end + timedelta(days=1), *rest)
    actual = run(
        "score_drift", decision_log=[make_revision("23:59", "a", 1, 0.1), next_day]
    )
    assert_same_rows(
        actual, [(DAY, 1, 0.1, 0.0), (date(2024, 1, 2), 1, 1.0, 2 / 6 * log(3))]
    )


def test_cutoffs_match_scores_at_target_percentiles(run):
    log_rows = [
        make_revision("10:00", f"s{rank}", 1, rank / 100) for rank in range(1, 41)
    ]
    actual = run("score_cutoffs", decision_log=log_rows)
    assert sorted(actual) == [(DAY, "HIGH", 40, 0.4), (DAY, "MEDIUM", 40, 0.38)]


LABELED_TABLES = {
    "decision_log": [
        make_revision("10:00", session, batch_id, score)
        for batch_id, (session, score) in enumerate(
            [("a", 1.0), ("a", 0.2), ("b", 0.3), ("c", 0.3), (None, 0.5)]
        )
    ],
    "action_outcomes": [
        *[make_outcome(1, "a")] * 2,
        make_outcome(2, "b"),
        make_outcome(3, "c", "Purchase"),
        make_outcome(4, "z"),
    ],
}


def test_calibration_uses_max_score_per_session(run):
    assert sorted(run("calibration_report", **LABELED_TABLES)) == [
        (3, 2, 1, 0.3, 0.5),
        (9, 1, 1, 1.0, 1.0),
    ]


def test_auc_counts_ties_as_half_and_log_loss_is_clipped(run):
    log_loss = -(log(0.9999) + log(0.3) + log(0.7)) / 3
    assert_same_rows(
        run("ranking_quality", **LABELED_TABLES),
        [(3, 2, 0.75, (0.49 + 0.09) / 3, log_loss)],
    )


def test_thresholds_are_inclusive(run):
    expected = [
        (pct, 3, 2, 2 / 3, 1.0) if pct <= 30 else (pct, 1, 1, 1.0, 0.5)
        for pct in range(101)
    ]
    assert_same_rows(run("threshold_sweep", **LABELED_TABLES), expected)


def test_arm_assignment_is_balanced_independent_and_deterministic(run):
    events = to_stream_rows(
        *(event("10:00:00", f"s{n}") for n in range(2_500)), event("10:00:00", None)
    )
    assignments = run("assign_experiment_arms", stream_events=events + events[:9])
    arms = {(experiment, session): arm for experiment, session, arm in assignments}
    arm_sizes = Counter((experiment, arm) for experiment, _, arm in assignments)
    joint_sizes = Counter(
        (arms["discount_trial", f"s{n}"], arms["email_trial", f"s{n}"])
        for n in range(2_500)
    )
    assert len(assignments) == 5_000 and len(arm_sizes) == len(joint_sizes) == 4
    assert all(abs(size - 1_250) <= 2 * sqrt(2_500) + 1 for size in arm_sizes.values())
    assert all(abs(size - 625) <= 2 * sqrt(2_500) + 1 for size in joint_sizes.values())
    assert set(run("assign_experiment_arms", stream_events=events[40:0:-1])) < set(
        assignments
    )


def test_experiment_counts_purchases_at_or_after_first_assignment(run):
    assignments = [
        ("a", "offer", "12:00"),
        ("a", "offer", "13:00"),
        ("b", "control", "12:01"),
    ]
    assignments += [
        ("both", "offer", "09:00"),
        ("both", "control", "09:00"),
        ("c", None, "09:00"),
    ]
    purchases = [
        *[make_outcome(1, "a", revenue=7.0)] * 2,
        make_outcome(2, "a"),
        make_outcome(3, "both", revenue=1.0),
    ]
    purchases += [
        make_outcome(4, "b", revenue=1.0),
        make_outcome(5, "b", clock=None, revenue=1.0),
    ]
    arms = [
        (session, "trial", arm, timestamp_at(clock))
        for session, arm, clock in assignments
    ]
    expected = [
        ("trial", "control", 1, 0, 0.0, 0.0, None, None),
        ("trial", "offer", 1, 1, 1.0, 7.0, 1.0, sqrt(2)),
    ]
    assert_same_rows(
        run("experiment_report", experiment_arms=arms, action_outcomes=purchases),
        expected,
    )
