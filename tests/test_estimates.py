"""Tests of estimates, calibration and action policy against exact results. A/B data is synthetic."""

import random
from collections import defaultdict

import numpy as np
from pytest import approx

from sessionscore.learning import policy
from sessionscore.learning.calibration import apply_calibration
from sessionscore.plans import sql
from sessionscore.plans.catalogue import QUERIES
from sessionscore.sources.schemas import RECORDED_SCHEMAS
from tests import made_up
from tests.brute_force import fetch, fit_isotonic
from tests.compare import assert_same_rows, collect_records, rows
from tests.made_up import timestamp_at, make_revision

TIMED_HISTORY = f"(FROM {sql.typed('event_history')} WHERE event_ts IS NOT NULL)"
PEAK_SCORES = """(
    SELECT user_session, max(intent_score) AS score FROM decision_log
    WHERE user_session IS NOT NULL GROUP BY user_session)"""


def test_heavy_sessions_finds_all_heavy_hitters_within_error_bound(spark, data_dir):
    counts = dict(
        fetch(data_dir, "SELECT user_session, count(*) FROM stream_events GROUP BY ALL")
    )
    counts.pop(None, None)
    total = sum(counts.values())
    heavy_hitters = rows(QUERIES["heavy_sessions"](spark, data_dir))
    assert {row[0] for row in heavy_hitters} >= {
        s for s in counts if counts[s] >= total / 1000
    }
    for session, event_count, total_events in heavy_hitters:
        assert total_events == total and counts[session] >= total / 2000
        assert event_count == approx(counts[session], abs=total / 2000)


def test_calibration_matches_isotonic_regression(spark, data_dir):
    histogram_sql = f"""
        SELECT score, count(*), count(*) FILTER (user_session IN (
                   SELECT user_session FROM action_outcomes WHERE outcome = 'purchase'))
        FROM {PEAK_SCORES} GROUP BY score ORDER BY score"""
    scores, sessions, positives = zip(*fetch(data_dir, histogram_sql))
    rates = dict(zip(scores, map(float, fit_isotonic(positives, sessions))))
    calibration_df = QUERIES["recalibrate_scores"](spark, data_dir)
    assert_same_rows(
        rows(calibration_df), list(zip(scores, sessions, positives, rates.values()))
    )
    expected = [
        (session, score, rates[score])
        for session, score in fetch(data_dir, f"FROM {PEAK_SCORES}")
    ]
    assert_same_rows(rows(QUERIES["calibrated_sessions"](spark, data_dir)), expected)


def test_unseen_scores_use_next_lower_calibration_step(spark):
    schema = "intent_score double, probability double"
    calibration_df = made_up.table(spark, [(0.2, 0.1), (0.6, 0.5)], schema)
    expected = {0.0: 0.1, 0.2: 0.1, 0.5999: 0.1, 0.6: 0.5, 1.0: 0.5, None: None}
    scores_df = made_up.table(
        spark, [(score,) for score in expected], "intent_score double"
    )
    assert dict(rows(apply_calibration(scores_df, calibration_df))) == expected


def test_policy_learns_best_intervention_per_score_band(spark):
    rng, tables = random.Random(8), defaultdict(list)
    uplifts = {(0.05, "shipping"): 0.3, (0.5, "discount"): 0.3}
    uplifts |= {(0.9, "shipping"): -0.2, (0.9, "discount"): -0.2}
    for index in range(9_000):
        session, score = f"s{index}", rng.choice([0.05, 0.5, 0.9])
        arm = rng.choice(["control", "shipping", "discount"])
        tables["decision_log"].append(make_revision("10:00", session, 1, score))
        tables["experiment_arms"].append(
            (session, "offers", arm, timestamp_at("10:05"))
        )
        if rng.random() < 0.3 + uplifts.get((score, arm), 0):
            # A buyer's score rises after enrolment; the policy must ignore it to avoid leakage.
            tables["decision_log"].append(make_revision("10:09", session, 2, 0.99))
            purchase = (
                index,
                session,
                "purchase",
                timestamp_at("10:10"),
                5.0,
                timestamp_at("11:00"),
            )
            tables["action_outcomes"].append(purchase)

    inputs = (
        made_up.table(spark, data, RECORDED_SCHEMAS[name])
        for name, data in tables.items()
    )
    policy_df = policy.learn_action_policy(*inputs)
    for row in collect_records(policy_df.filter("chosen")):
        assert [row["uplift"], row["holdout_uplift"]] == approx([0.3, 0.3], abs=0.12)
    expected = {
        0.01: "shipping",
        0.15: "none",
        0.45: "discount",
        0.95: "none",
        None: "none",
    }
    scores_df = made_up.table(
        spark, [(score,) for score in expected], "intent_score double"
    )
    interventions_df = policy.apply_policy(scores_df, policy_df)
    assert dict(rows(interventions_df, "intent_score", "intervention")) == expected


def test_sessions_are_assigned_interventions_by_score_band(spark, data_dir):
    policy_df = QUERIES["learn_action_policy"](spark, data_dir)
    choices = dict(rows(policy_df.filter("chosen"), "score_from", "intervention"))
    expected = [
        (
            session,
            choices.get(
                max(start for start in policy.BAND_STARTS if start <= score), "none"
            ),
        )
        for session, score in fetch(data_dir, f"FROM {PEAK_SCORES}")
    ]
    interventions_df = QUERIES["policy_interventions"](spark, data_dir)
    assert_same_rows(rows(interventions_df, "user_session", "intervention"), expected)
