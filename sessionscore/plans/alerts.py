"""Backtests of the streams that run alongside the live job: alerts, attribution and monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.functions.times import utc_date
from sessionscore.operators.features import session_features
from sessionscore.plans import sql
from sessionscore.sources.models import ModelStore
from sessionscore.sources.recorded import (
    DEPLOYED,
    read_table_stream,
    read_table,
    read_tables,
)
from sessionscore.sources.replay import replay_ranges
from sessionscore.sources.scratch import materialize, create_scratch_dir
from sessionscore.streaming import alerts, attribution, monitors, online
from sessionscore.streaming.runtime import ZERO_TRIGGER_INTERVAL

ESCALATION_ALERTS_SQL = f"""
SELECT user_session, intent_bucket, batch_id, window_start, intent_score,
       {sql.action("intent_bucket")} AS alert_action
FROM (SELECT *, if(intent_bucket = 'HIGH', 2, 1) AS level FROM {sql.DECISION_LOG}
      WHERE user_session IS NOT NULL AND intent_bucket IN ('MEDIUM', 'HIGH')
      QUALIFY row_number() OVER (
          PARTITION BY user_session, batch_id
          ORDER BY level DESC, intent_score DESC, window_start) = 1)
QUALIFY level > coalesce(max(level) OVER (
    PARTITION BY user_session ORDER BY batch_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
"""


def escalation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changelog with restarts and return alerts for sessions reaching a higher bucket."""
    path = create_scratch_dir(spark, "escalations")
    log_replay = replay_ranges(
        read_table(spark, data_dir, "decision_log"), F.col("batch_id")
    )
    for _ in log_replay:
        alerts.write_escalation_alerts(log_replay.stream(), path).awaitTermination()
    return alerts.read_escalation_alerts(spark, path)


ABANDONED_CART_ALERTS_SQL = f"""
WITH used AS {sql.complete_events(sql.typed("stream_events"))}
FROM (SELECT user_session, product_id, event_ts AS carted_at,
             event_ts + INTERVAL 30 MINUTE AS deadline, max(price_val) AS price_val
      FROM used WHERE event_type = 'cart' GROUP BY user_session, product_id, event_ts) c
WHERE deadline + INTERVAL 10 MINUTE < (SELECT max(event_ts) FROM used) AND NOT EXISTS (
    FROM used r
    WHERE r.user_session = c.user_session AND r.product_id = c.product_id
      AND r.event_type IN ('purchase', 'remove_from_cart')
      AND r.event_ts BETWEEN c.carted_at AND c.deadline)
"""


def abandoned_cart_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for cart items that are neither purchased nor removed within 30 minutes."""
    path = create_scratch_dir(spark, "carts")
    bronze = read_table_stream(spark, data_dir, "stream_events")
    alerts.write_abandoned_cart_alerts(bronze, path).awaitTermination()
    return alerts.read_abandoned_cart_alerts(spark, path)


LIVE_ACTION_ATTRIBUTION_SQL = f"""
SELECT outcome_id, o.user_session, outcome_time, revenue, next_best_action AS credited_action,
       batch_time AS decided_at, intent_score
FROM {sql.OUTCOMES} o LEFT JOIN (FROM {sql.DECISION_LOG} WHERE next_best_action <> 'LOG_ONLY') d
  ON o.user_session = d.user_session
 AND batch_time BETWEEN outcome_time - INTERVAL 60 MINUTE AND outcome_time
WHERE outcome = 'purchase' AND o.user_session IS NOT NULL AND outcome_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY outcome_id ORDER BY batch_time DESC, batch_id DESC, window_start DESC) = 1
"""


def live_action_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two streams to attribute each purchase to the latest action in the preceding hour."""
    path = create_scratch_dir(spark, "attribution")
    decisions = read_table_stream(spark, data_dir, "decision_log")
    outcomes = read_table_stream(spark, data_dir, "action_outcomes")
    attribution.write_attributions(decisions, outcomes, path).awaitTermination()
    return attribution.read_attributions(spark, path)


LIVE_BUCKET_MONITOR_SQL = f"""
SELECT date_trunc('hour', window_start) AS hour_start, intent_bucket, count(*) AS decisions,
       sum(depth)::BIGINT AS events, sum(cart_value) AS cart_value,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM {sql.FINAL_DECISIONS} GROUP BY hour_start, intent_bucket
"""


def live_bucket_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the hourly bucket distribution of final decisions."""
    path = create_scratch_dir(spark, "bucket-mix")
    log_replay = replay_ranges(
        read_table(spark, data_dir, "decision_log"), F.col("batch_id")
    )
    log_replay.play(
        monitors.write_bucket_mix(log_replay.stream(), path, ZERO_TRIGGER_INTERVAL)
    )
    return monitors.read_bucket_mix(spark, path)


def heavy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter sessions (crawlers and shared IDs) with at least 0.1% of all events."""
    path = create_scratch_dir(spark, "heavy")
    bronze = read_table_stream(spark, data_dir, "stream_events")
    monitors.write_heavy_sessions(bronze, path).awaitTermination()
    return monitors.read_heavy_sessions(spark, path)


def online_outcome_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a purchase model for each day on which live session outcomes were reported."""
    raw_events, vectors, outcomes = read_tables(
        spark, data_dir, "stream_events", "product_vectors", "action_outcomes"
    )
    path = create_scratch_dir(spark, "online")
    features = materialize(session_features(raw_events, vectors), "features")
    models = online.DailyModelStore(ModelStore(spark, f"{path}/models"), DEPLOYED)
    models.store.save(DEPLOYED, vectors)
    outcome_replay = replay_ranges(outcomes, F.unix_date(utc_date("reported_at")))
    for _ in outcome_replay:
        online.train_from_outcomes(
            outcome_replay.stream(), features, models, path
        ).awaitTermination()
    return online.read_daily_fits(spark, path)
