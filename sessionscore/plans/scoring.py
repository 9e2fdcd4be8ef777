"""Queries that batch-score recorded events and compare scoring configurations."""

from pyspark.sql import DataFrame, SparkSession

from sessionscore.functions.scoring import PRESET_WEIGHTS
from sessionscore.jobs.backfill import (
    DATED_DECISION_SCHEMA,
    read_backfill,
    run_backfill,
)
from sessionscore.operators import comparisons, decisions, features
from sessionscore.operators.events import scorable_events
from sessionscore.plans import sql
from sessionscore.sources.recorded import (
    DEPLOYED,
    PROPOSED,
    read_table,
    read_tables,
    read_weights,
)
from sessionscore.sources.schemas import DECISION
from sessionscore.sources.scratch import create_empty_df, create_scratch_dir


def _read_events_and_vectors(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "stream_events", "product_vectors")


WINDOW_FEATURES_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, user_session,
       cart_value, depth, energy
FROM {sql.LIVE_MINUTES}
"""


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model features per session and one-minute window."""
    return features.window_features(
        scorable_events(*_read_events_and_vectors(spark, data_dir))
    )


WINDOW_INTERACTIONS_SQL = f"""
SELECT window_start, user_session,
       list(struct_pack(product_id, weight) ORDER BY event_ts, product_id, weight) AS interactions,
       count(*) AS depth, sum(l1 * weight) AS energy, sum(carted) AS cart_value
FROM {sql.LIVE_EVENTS} GROUP BY window_start, user_session
"""


def window_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted product interactions and their totals per session and one-minute window."""
    return features.window_interactions(
        scorable_events(*_read_events_and_vectors(spark, data_dir))
    )


SCORE_WINDOWS_SQL = (
    f"SELECT {sql.DECISION}, energy FROM {sql.with_decision(sql.LIVE_MINUTES)}"
)


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session's one-minute windows with the preset weights and assign actions."""
    return decisions.score_windows(
        *_read_events_and_vectors(spark, data_dir), PRESET_WEIGHTS
    )


SCORE_WITH_PRESET_SQL = f"""
SELECT {sql.DECISION} FROM {sql.with_decision(sql.LIVE_MINUTES, sql.with_demo_override(sql.weights(DEPLOYED)))}
"""


def score_with_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the deployed weights in demo mode. Return no rows if the weights are missing."""
    weights = read_weights(spark, data_dir, DEPLOYED).get(DEPLOYED)
    if weights is None:
        return create_empty_df(spark, DECISION)
    scored = decisions.score_with_preset(
        window_features(spark, data_dir), weights, demo=True
    )
    return scored.select(*decisions.DECISION_COLUMNS)


SCORE_EXPLANATIONS_SQL = f"""
SELECT e.window_start, e.user_session, product_id, intent_score, count(*) AS events,
       0.005 * sum(carted) AS cart_term, 0.05 * sum(l1 * weight) AS energy_term
FROM {sql.LIVE_EVENTS} e JOIN {sql.with_decision(sql.LIVE_MINUTES)} d
  ON e.window_start = d.window_start AND e.user_session IS NOT DISTINCT FROM d.user_session
WHERE intent_score >= 0.4 GROUP BY ALL
"""


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-product score contributions for every discount or email decision."""
    return decisions.score_explanations(
        *_read_events_and_vectors(spark, data_dir), PRESET_WEIGHTS
    )


_PROPOSED_HISTORY = sql.minute_features(
    sql.scorable("event_history", "candidate_vectors")
)
BACKFILL_HISTORY_SCORES_SQL = f"""
SELECT window_start::DATE AS score_date, {sql.DECISION}
FROM {sql.with_decision(_PROPOSED_HISTORY, sql.weights(PROPOSED))}
"""


def backfill_history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores by date for all history with the proposed model and return the table."""
    weights = read_weights(spark, data_dir, PROPOSED).get(PROPOSED)
    if weights is None:
        return create_empty_df(spark, DATED_DECISION_SCHEMA)
    path = create_scratch_dir(spark, "backfill")
    run_backfill(
        *read_tables(spark, data_dir, "event_history", "candidate_vectors"),
        weights,
        path,
    )
    return read_backfill(spark, path)


_BOTH_MODES = sql.with_demo_override(
    "(SELECT *, unnest([false, true]) AS demo FROM model_weights)", "demo"
)
WEIGHT_MODE_COMPARISON_SQL = f"""
SELECT model_version, demo, intent_bucket, overridden, count(*) AS decisions,
       avg(intent_score) AS mean_score
FROM {sql.with_decision(sql.LIVE_MINUTES, _BOTH_MODES)} GROUP BY ALL
"""


def weight_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare intent bucket distributions across recorded weights, with demo mode off and on."""
    model_weights = read_table(spark, data_dir, "model_weights")
    return comparisons.weight_mode_comparison(
        window_features(spark, data_dir), model_weights
    )


_SIZED_WINDOWS = f"""(
    SELECT window_minutes, floor(epoch(event_ts) / 60 / window_minutes) AS slot, user_session,
           {sql.FEATURES}
    FROM (SELECT *, unnest([1, 5, 15, 60]) AS window_minutes FROM {sql.LIVE_EVENTS})
    GROUP BY ALL)"""
WINDOW_SIZE_COMPARISON_SQL = f"""
SELECT window_minutes, intent_bucket, count(*) AS decisions,
       count(DISTINCT user_session) AS sessions, sum(depth)::BIGINT AS events
FROM {sql.with_decision(_SIZED_WINDOWS)} GROUP BY ALL
"""


def window_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare intent bucket distributions and reach for 1-, 5-, 15- and 60-minute windows."""
    minute_features = window_features(spark, data_dir)
    events = read_table(spark, data_dir, "stream_events")
    return comparisons.window_size_comparison(
        minute_features, PRESET_WEIGHTS, events=events
    )


_PROPOSED_MINUTES = sql.minute_features(
    sql.scorable("stream_events", "candidate_vectors")
)
MODEL_SWAP_IMPACT_SQL = f"""
SELECT coalesce(a.intent_bucket, 'NONE') AS old_bucket,
       coalesce(b.intent_bucket, 'NONE') AS new_bucket, count(*) AS decisions,
       count(DISTINCT coalesce(a.user_session, b.user_session)) AS sessions
FROM {sql.with_decision(sql.LIVE_MINUTES, sql.weights(DEPLOYED))} a
FULL JOIN {sql.with_decision(_PROPOSED_MINUTES, sql.weights(PROPOSED))} b
  ON a.window_start = b.window_start AND a.user_session IS NOT DISTINCT FROM b.user_session
GROUP BY ALL
"""


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how decisions would change under the proposed vectors and weights."""
    raw_events, deployed_vectors = _read_events_and_vectors(spark, data_dir)
    proposed_vectors = read_table(spark, data_dir, "candidate_vectors")
    weights = read_weights(spark, data_dir, DEPLOYED, PROPOSED)
    return comparisons.model_swap_impact(
        raw_events,
        deployed_vectors,
        weights.get(DEPLOYED),
        proposed_vectors,
        weights.get(PROPOSED),
    )


TRAINING_SERVING_SKEW_SQL = f"""
SELECT coalesce(trained.intent_bucket, 'NONE') AS training_bucket,
       coalesce(served.intent_bucket, 'NONE') AS serving_bucket, count(*) AS sessions
FROM (SELECT DISTINCT user_session FROM {sql.with_vectors("event_history")}
      WHERE user_session IS NOT NULL AND l1 IS NOT NULL)
LEFT JOIN {sql.with_decision(sql.training_examples("event_history"))} trained USING (user_session)
LEFT JOIN (SELECT user_session, arg_max(intent_bucket, intent_score) AS intent_bucket
           FROM {sql.with_decision(sql.minute_features(sql.scorable("event_history")))}
           GROUP BY user_session) served USING (user_session)
GROUP BY ALL
"""


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often session-level and one-minute features yield different intent buckets."""
    inputs = read_tables(spark, data_dir, "event_history", "product_vectors")
    return comparisons.training_serving_skew(*inputs, PRESET_WEIGHTS)
