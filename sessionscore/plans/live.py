"""Backtests that replay recorded traffic through the streaming layers and return the output."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.functions.scoring import PRESET_WEIGHTS
from sessionscore.functions.times import to_micros
from sessionscore.jobs.audit import run_audit
from sessionscore.jobs.export import run_replay
from sessionscore.jobs.live import (
    Lakehouse,
    filter_future_events,
    run_layers,
    run_medallion,
)
from sessionscore.jobs.train import run_training
from sessionscore.learning.intent import weight_columns
from sessionscore.operators.changelog import final_decisions, latest_revisions
from sessionscore.operators.decisions import DECISION_COLUMNS, DECISION_KEY
from sessionscore.plans import sql
from sessionscore.sources.inbox import read_event_stream
from sessionscore.sources.models import DEFAULT_VERSION, Model, ModelStore
from sessionscore.sources.recorded import (
    DEPLOYED,
    PROPOSED,
    read_table_stream,
    publish_recorded_models,
    read_table,
    read_weights,
)
from sessionscore.sources.replay import (
    Replay,
    replay_csv,
    replay_deliveries,
    replay_lines,
    replay_ranges,
)
from sessionscore.sources.schemas import BRONZE, DECISION, GOLD
from sessionscore.sources.scratch import create_scratch_dir
from sessionscore.streaming import admission, layers, scoring, visits
from sessionscore.streaming.runtime import ZERO_TRIGGER_INTERVAL, ChainedQuery

# Model version used to save the preset weights and tag their decisions.
PRESET_VERSION = "preset"

# Last delivery scored by the deployed model in the rollout backtest.
LAST_DEPLOYED_DELIVERY = 2

# Maximum amount by which event time may exceed arrival time in the clock skew backtest.
MAX_AHEAD = timedelta(minutes=1)


def _create_scratch_lakehouse(spark: SparkSession) -> Lakehouse:
    return Lakehouse(create_scratch_dir(spark, "lake"))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_vectors")


def _replay_traffic(spark: SparkSession, data_dir: str) -> Replay:
    return replay_deliveries(
        read_table(spark, data_dir, "stream_events").drop("arrived_at")
    )


def _read_gold(spark: SparkSession, lake: Lakehouse, schema: str = GOLD) -> DataFrame:
    """Read a backtest's gold changelog, which is empty if there was nothing to score."""
    return layers.gold_table(spark, lake.gold, schema).read()


def _preset_model(spark: SparkSession, data_dir: str) -> Model:
    return Model(PRESET_VERSION, _vectors(spark, data_dir), PRESET_WEIGHTS)


def _save_preset_model(spark: SparkSession, data_dir: str, lake: Lakehouse) -> str:
    """Save the deployed vectors with the preset weights and return the model store path."""
    store = ModelStore(spark, f"{lake.root}/models")
    store.save(PRESET_VERSION, _vectors(spark, data_dir), PRESET_WEIGHTS)
    return store.path


def _score_into_gold(
    events: DataFrame, model: Model, lake: Lakehouse, **options
) -> ChainedQuery:
    gold_writer = partial(
        layers.write_gold, path=lake.gold, model_version=model.version
    )
    return scoring.score_stream(
        events, model.vectors, model.weights, gold_writer, lake.admitted, **options
    )


INGEST_BRONZE_SQL = f"SELECT {sql.EVENT_FIELDS} FROM {sql.FEED}"


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed files into bronze, restarting the query after each delivery."""
    lake = _create_scratch_lakehouse(spark)
    feed = replay_lines(read_table(spark, data_dir, "feed_lines"))
    layers.init_bronze_table(spark, lake.bronze)
    events = read_event_stream(spark, feed.inbox)
    for _ in feed:
        layers.write_bronze(events, lake.bronze).awaitTermination()
    return layers.read_bronze(spark, lake.bronze)


ENRICH_SILVER_SQL = f"""
SELECT {sql.EVENT_FIELDS}, event_ts, price_val, vector AS prod_vec
FROM {sql.with_vectors("stream_events")} WHERE vector IS NOT NULL
"""


def enrich_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze events into silver, casting columns and joining product vectors."""
    lake = _create_scratch_lakehouse(spark)
    bronze = read_table_stream(spark, data_dir, "stream_events")
    layers.write_silver(
        bronze, _vectors(spark, data_dir), lake.silver
    ).awaitTermination()
    return layers.read_silver(spark, lake.silver)


def _changelog_sql(events: str) -> str:
    revisions = f"""(
        SELECT delivery, window_start, user_session, (sum(count(*)) OVER so_far)::BIGINT AS depth,
               sum(sum(carted)) OVER so_far AS cart_value,
               sum(sum(l1 * weight)) OVER so_far AS energy
        FROM {sql.scorable(sql.on_time(events))} GROUP BY delivery, window_start, user_session
        WINDOW so_far AS (PARTITION BY window_start, user_session ORDER BY delivery))"""
    return f"SELECT delivery, {sql.DECISION} FROM {sql.with_decision(revisions)}"


def _score_to_changelog(traffic: Replay, events: DataFrame, model: Model) -> DataFrame:
    """Score the replayed event stream and return each revision with its delivery number."""
    lake = _create_scratch_lakehouse(traffic.spark)
    traffic.play(
        _score_into_gold(
            events, model, lake, interval=ZERO_TRIGGER_INTERVAL, greatest="delivery int"
        )
    )
    return _read_gold(traffic.spark, lake, f"delivery int, {DECISION}").drop("batch_id")


GOLD_CHANGELOG_SQL = _changelog_sql("stream_events")


def gold_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay deliveries one at a time and return every revision written to gold."""
    traffic = _replay_traffic(spark, data_dir)
    return _score_to_changelog(
        traffic, traffic.stream(), _preset_model(spark, data_dir)
    )


GUARDED_GOLD_CHANGELOG_SQL = _changelog_sql(f"""(
    SELECT delivery, {sql.EVENT_FIELDS} FROM {sql.typed("stream_events")}
    WHERE epoch_us(event_ts) - epoch_us(arrived_at) <= {to_micros(MAX_AHEAD)})""")


def guarded_gold_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog with future-dated events excluded from scoring and the watermark."""
    traffic = replay_deliveries(read_table(spark, data_dir, "stream_events"))
    valid_events = filter_future_events(traffic.stream(), MAX_AHEAD)
    return _score_to_changelog(traffic, valid_events, _preset_model(spark, data_dir))


_FEED_MINUTES = sql.minute_features(sql.scorable(sql.FEED))
SCORE_LIVE_TRAFFIC_SQL = f"""
SELECT {sql.DECISION} FROM {sql.with_decision(_FEED_MINUTES, sql.with_demo_override(sql.weights(DEPLOYED)))}
"""


def score_live_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live job's final decisions on the full feed, using the deployed model in demo mode."""
    lake = _create_scratch_lakehouse(spark)
    store = publish_recorded_models(spark, data_dir, DEPLOYED)
    if store.versions():
        feed = replay_lines(read_table(spark, data_dir, "feed_lines"))
        feed.deliver_all()
        run_medallion(spark, feed.inbox, lake, store.path, DEPLOYED, demo=True)
    return final_decisions(_read_gold(spark, lake)).select(*DECISION_COLUMNS)


_RESUMED = sql.minute_features(
    sql.scorable(sql.on_time(sql.FEED)), "count(DISTINCT delivery) AS revisions"
)
RESUME_AFTER_STOP_SQL = f"""
SELECT window_start, user_session, revisions, depth, cart_value, intent_score
FROM {sql.with_decision(_RESUMED)}
"""


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job with a restart after each feed delivery and return the final decisions."""
    lake = _create_scratch_lakehouse(spark)
    feed = replay_lines(read_table(spark, data_dir, "feed_lines"))
    model_dir = _save_preset_model(spark, data_dir, lake)
    for _ in feed:
        run_medallion(spark, feed.inbox, lake, model_dir, PRESET_VERSION)
    latest_decisions = latest_revisions(
        _read_gold(spark, lake), DECISION_KEY, F.count("*").alias("revisions")
    )
    return latest_decisions.select(
        *DECISION_KEY, "revisions", "depth", "cart_value", "intent_score"
    )


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history CSV through the live job in ordered batches and return final decisions."""
    csv_path = replay_csv(read_table(spark, data_dir, "event_history"))
    lake = _create_scratch_lakehouse(spark)
    model_dir = _save_preset_model(spark, data_dir, lake)
    run_replay(spark, csv_path, lake, model_dir, PRESET_VERSION, multiline=True)
    return final_decisions(_read_gold(spark, lake)).select(
        *DECISION_KEY,
        *(
            "depth",
            "cart_value",
            "intent_score",
            "intent_bucket",
            "next_best_action",
            "batch_id",
        ),
    )


_SWAPPED_EVENTS = f"""(
    SELECT *, '{DEPLOYED}' AS version FROM {sql.scorable(sql.on_time("stream_events"))}
    WHERE delivery <= {LAST_DEPLOYED_DELIVERY}
    UNION ALL
    SELECT *, '{PROPOSED}' FROM {sql.scorable(sql.on_time("stream_events"), "candidate_vectors")}
    WHERE delivery > {LAST_DEPLOYED_DELIVERY})"""
_SWAPPED = sql.minute_features(
    _SWAPPED_EVENTS, "arg_max(version, delivery) AS last_version"
)
MODEL_SWAP_ON_RESTART_SQL = f"""
SELECT window_start, user_session, model_version, depth, cart_value, energy, intent_score
FROM {sql.with_decision(_SWAPPED, "model_weights")}
WHERE model_version = last_version
  AND EXISTS {sql.weights(DEPLOYED)} AND EXISTS {sql.weights(PROPOSED)}
"""


def model_swap_on_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch from the deployed model to the proposed one mid-stream and return final decisions."""
    lake = _create_scratch_lakehouse(spark)
    store = publish_recorded_models(spark, data_dir, DEPLOYED, PROPOSED)
    if store.versions() == [DEPLOYED, PROPOSED]:
        traffic = _replay_traffic(spark, data_dir)
        pre_swap_deliveries = [
            delivery
            for delivery in traffic.waiting()
            if delivery <= LAST_DEPLOYED_DELIVERY
        ]
        for version, deliveries in ((DEPLOYED, pre_swap_deliveries), (PROPOSED, None)):
            query = _score_into_gold(
                traffic.stream(),
                store.load(version),
                lake,
                interval=ZERO_TRIGGER_INTERVAL,
            )
            traffic.play(query, deliveries)
    return final_decisions(_read_gold(spark, lake)).select(
        *DECISION_KEY, "model_version", "depth", "cart_value", "energy", "intent_score"
    )


def train_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training, scoring and the audit, and return the final decisions with the model weights.

    The audit is written alongside the live tables. Scoring is skipped if training yields no weights.
    """
    csv_path = replay_csv(read_table(spark, data_dir, "event_history"), "gzip")
    lake = _create_scratch_lakehouse(spark)
    model_dir = f"{lake.root}/models"
    summary = run_training(spark, csv_path, model_dir, multiline=True).first()
    weights = None
    if summary.log_loss is not None:
        model = ModelStore(spark, model_dir).load(DEFAULT_VERSION)
        weights = model.weights
        run_layers(read_table_stream(spark, data_dir, "stream_events"), lake, model)
        run_audit(spark, lake.gold).write.parquet(f"{lake.root}/audit")
    return final_decisions(_read_gold(spark, lake)).select(
        *DECISION_KEY,
        *(
            "depth",
            "cart_value",
            "energy",
            "intent_score",
            "intent_bucket",
            "next_best_action",
        ),
        *weight_columns(weights),
    )


LATE_EVENTS_SQL = f"""
SELECT delivery, {sql.EVENT_FIELDS}, window_start + INTERVAL 1 MINUTE AS window_end, cutoff
FROM {sql.scorable(sql.with_lateness("stream_events"))} WHERE late
"""


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events in each delivery that arrive too late to be scored."""
    path = create_scratch_dir(spark, "late")
    vectors = _vectors(spark, data_dir)
    traffic = _replay_traffic(spark, data_dir)
    for _ in traffic:
        admission.write_late_events(traffic.stream(), vectors, path).awaitTermination()
    return admission.read_late_events(spark, path, f"delivery int, {BRONZE}")


CLOSED_WINDOW_DECISIONS_SQL = f"""
SELECT {sql.DECISION} FROM {sql.with_decision(sql.minute_features(sql.scorable(sql.on_time("stream_events"))))}
WHERE window_start + INTERVAL 11 MINUTE <= (
    SELECT max(event_ts) FROM {sql.typed("stream_events")} WHERE product_id IS NOT NULL)
"""


def closed_window_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each decision once, when its one-minute window closes."""
    lake = _create_scratch_lakehouse(spark)
    traffic = _replay_traffic(spark, data_dir)
    vectors = _vectors(spark, data_dir)
    decision_writer = partial(scoring.write_closed_decisions, path=lake.table("closed"))
    query = scoring.score_stream(
        traffic.stream(),
        vectors,
        PRESET_WEIGHTS,
        decision_writer,
        lake.admitted,
        ZERO_TRIGGER_INTERVAL,
    )
    traffic.play(query)
    return scoring.read_closed_decisions(spark, lake.table("closed"))


_DISTINCT_EVENTS = f"(SELECT DISTINCT {sql.EVENT_FIELDS} FROM stream_events)"
SCORE_WITHOUT_RESENDS_SQL = f"""
SELECT {sql.DECISION} FROM {sql.with_decision(sql.minute_features(sql.scorable(_DISTINCT_EVENTS)))}
"""


def score_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events before scoring and return the final decisions."""
    lake = _create_scratch_lakehouse(spark)
    deduplicated_path = f"{lake.root}/distinct"
    bronze = read_table_stream(spark, data_dir, "stream_events")
    scoring.write_distinct_events(bronze, deduplicated_path).awaitTermination()
    events = scoring.read_distinct_event_stream(spark, deduplicated_path)
    _score_into_gold(events, _preset_model(spark, data_dir), lake).awaitTermination()
    return final_decisions(_read_gold(spark, lake)).select(*DECISION_COLUMNS)


_VISITS = f"""(
    SELECT user_session, min(event_ts) AS visit_start, max(event_ts) AS last_event, {sql.FEATURES}
    FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY user_session ORDER BY event_ts)
                        AS visit
          FROM (SELECT *, event_ts - INTERVAL 30 MINUTE > lag(event_ts) OVER (
                              PARTITION BY user_session ORDER BY event_ts) AS resumes
                FROM {sql.LIVE_EVENTS} WHERE user_session IS NOT NULL))
    GROUP BY user_session, visit)"""
SESSION_WINDOW_SCORES_SQL = f"""
SELECT user_session, visit_start, last_event, depth, cart_value, intent_score, intent_bucket,
       next_best_action
FROM {sql.with_decision(_VISITS)}
"""


def session_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision per visit, using session windows split on gaps of over 30 minutes."""
    path = create_scratch_dir(spark, "visits")
    bronze = read_table_stream(spark, data_dir, "stream_events")
    visits.write_visit_decisions(
        bronze, _vectors(spark, data_dir), PRESET_WEIGHTS, path
    ).awaitTermination()
    return visits.read_visit_decisions(spark, path).drop("energy")


RUNNING_SESSION_SCORES_SQL = f"""
SELECT user_session, depth, cart_value, energy, intent_score, intent_bucket, next_best_action
FROM {sql.with_decision(sql.training_examples("stream_events"), sql.weights(DEPLOYED))}
"""


def running_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's cumulative score with the deployed model, across a query restart."""
    path = create_scratch_dir(spark, "sessions")
    vectors = _vectors(spark, data_dir)
    weights = read_weights(spark, data_dir, DEPLOYED)
    if weights:
        traffic = replay_ranges(
            read_table(spark, data_dir, "stream_events"), F.col("delivery"), 2
        )
        for _ in traffic:
            query = scoring.write_session_scores(
                traffic.stream(), vectors, weights[DEPLOYED], path
            )
            query.awaitTermination()
    return scoring.read_session_scores(spark, path)
