"""Backtests of table maintenance: compaction and incremental merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.functions.scoring import PRESET_WEIGHTS
from sessionscore.jobs import upkeep
from sessionscore.operators.decisions import DECISION_COLUMNS, score_windows
from sessionscore.operators.features import training_set
from sessionscore.operators.lateness import filter_to_late_windows, is_late, with_cutoff
from sessionscore.plans import sql
from sessionscore.sources.recorded import read_table, read_tables, table_path
from sessionscore.sources.replay import replay_deliveries, replay_ranges
from sessionscore.sources.scratch import create_scratch_dir

LATEST_DECISIONS_SQL = f"""
SELECT * EXCLUDE (batch_time), count(*) OVER decision AS revisions
FROM (SELECT DISTINCT * FROM {sql.DECISION_LOG})
WINDOW decision AS (PARTITION BY window_start, user_session)
QUALIFY batch_id = max(batch_id) OVER decision
"""


def latest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog into a new table with the latest decision per session and window."""
    path = f"{create_scratch_dir(spark, 'compacted')}/decisions"
    return upkeep.compact_gold(spark, table_path(data_dir, "decision_log"), path)


UPSERT_SESSION_DECISIONS_SQL = f"""
SELECT user_session, window_start, batch_id, intent_score, intent_bucket, next_best_action,
       max(intent_score) OVER (PARTITION BY user_session) AS peak_score,
       min(window_start) OVER (PARTITION BY user_session) AS first_window
FROM {sql.DECISION_LOG} WHERE user_session IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_session ORDER BY window_start DESC, batch_id DESC) = 1
"""


def upsert_session_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the changelog into a serving table of each session's latest action."""
    table = upkeep.serving_table(spark, create_scratch_dir(spark, "serving"))
    changelog = replay_ranges(
        read_table(spark, data_dir, "decision_log"), F.col("batch_id")
    )
    for range_id in changelog:
        upkeep.upsert_revisions(table, changelog.read(range_id), f"part-{range_id}")
    table.compact()
    return table.read()


_ALL_EVENTS = f"""(
    SELECT {sql.EVENT_FIELDS} FROM event_history
    UNION ALL SELECT {sql.EVENT_FIELDS} FROM stream_events)"""
MERGE_SESSION_FEATURES_SQL = f"""
SELECT user_session, energy AS weighted_energy, cart_value AS cart_price_sum, label
FROM {sql.training_examples(_ALL_EVENTS)}
"""


def merge_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the event history, then merge in each live delivery."""
    history, stream_events, vectors = read_tables(
        spark, data_dir, "event_history", "stream_events", "product_vectors"
    )
    table = upkeep.totals_table(spark, create_scratch_dir(spark, "totals"))
    upkeep.merge_events(table, history, vectors, "history")
    deliveries = replay_deliveries(stream_events.drop("arrived_at"))
    for delivery_id in deliveries:
        upkeep.merge_events(
            table, deliveries.read(delivery_id), vectors, f"delivery-{delivery_id}"
        )
    return training_set(table.read())


REPAIR_LATE_WINDOWS_SQL = f"""
SELECT b.window_start, b.user_session, if(a.depth IS NULL, 'insert', 'update') AS change,
       a.depth AS old_depth, a.intent_score AS old_score,
       b.depth AS new_depth, b.intent_score AS new_score
FROM {sql.with_decision(sql.LIVE_MINUTES)} b
LEFT JOIN {sql.with_decision(sql.minute_features(sql.scorable(sql.on_time("stream_events"))))} a
  ON a.window_start = b.window_start AND a.user_session IS NOT DISTINCT FROM b.user_session
WHERE a.depth IS DISTINCT FROM b.depth
"""


def repair_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store decisions as served, rescore windows with late events, and return the corrections."""
    raw_events, vectors = read_tables(
        spark, data_dir, "stream_events", "product_vectors"
    )
    table = upkeep.decisions_table(spark, create_scratch_dir(spark, "decisions"))
    events_with_cutoff = with_cutoff(raw_events)
    served_decisions = score_windows(
        events_with_cutoff.filter(~is_late()), vectors, PRESET_WEIGHTS
    )
    table.merge(served_decisions.select(*DECISION_COLUMNS), "live")
    affected_events = filter_to_late_windows(
        raw_events, events_with_cutoff.filter(is_late())
    )
    return upkeep.repair_decisions(table, affected_events, vectors, PRESET_WEIGHTS)
