"""Tests for the live job: decision updates, late events, restarts and model rollouts."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sessionscore.errors import MissingModelError
from sessionscore.functions.scoring import PRESET_WEIGHTS, Weights
from sessionscore.jobs.audit import run_audit
from sessionscore.jobs.export import run_export, run_replay
from sessionscore.jobs.follow import read_side_table, run_side_tables
from sessionscore.jobs.live import Lakehouse, run_medallion
from sessionscore.operators.changelog import final_decisions
from sessionscore.operators.decisions import DECISION_COLUMNS, score_windows
from sessionscore.plans import sql
from sessionscore.plans.live import replay_history
from sessionscore.sources.models import ModelStore
from sessionscore.sources.replay import replay_csv
from sessionscore.sources.schemas import EVENT_FIELDS, RECORDED_SCHEMAS, SILVER
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming import alerts, layers
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.made_up import FileFeed, timestamp_at, event


class LiveJobHarness:
    """Runs the live job against a temporary inbox, lakehouse and model store."""

    def __init__(self, spark, folder, vectors):
        self.spark = spark
        self.inbox = FileFeed(spark, f"{folder}/inbox")
        self.lake = Lakehouse(f"{folder}/lake")
        self.models = ModelStore(spark, f"{folder}/models")
        self.models.save("v1", vectors, PRESET_WEIGHTS)

    def run(self, *raw_events, **options):
        if raw_events:
            self.inbox.add_json(*raw_events)
        return run_medallion(
            self.spark, self.inbox.path, self.lake, self.models.path, **options
        )

    def changelog(self, *columns):
        gold_df = layers.read_gold(self.spark, self.lake.gold)
        return rows(gold_df.orderBy("batch_id", "user_session"), *columns)

    def decisions(self):
        return rows(
            final_decisions(layers.read_gold(self.spark, self.lake.gold)),
            *DECISION_COLUMNS,
        )

    def follow(self, *table_names, **options):
        run_side_tables(self.spark, self.lake, table_names, self.models.path, **options)
        return [read_side_table(self.spark, self.lake, name) for name in table_names]

    def sizes(self):
        return (
            layers.read_bronze(self.spark, self.lake.bronze).count(),
            layers.read_silver(self.spark, self.lake.silver).count(),
            len(self.changelog()),
        )


@pytest.fixture
def shop(spark, folder, vectors):
    yield LiveJobHarness(spark, folder, vectors)
    for query in spark.streams.active:
        query.stop()


def fail_after_writing(patch, table_name: str, batch_id: int = 0) -> None:
    original_adopt = BatchTable.adopt

    def adopt_then_fail(self, staged_path, current_batch_id):
        adopted = original_adopt(self, staged_path, current_batch_id)
        if self.path.endswith(table_name) and current_batch_id >= batch_id:
            raise OSError("the application was lost")
        return adopted

    patch.setattr(BatchTable, "adopt", adopt_then_fail)


def shuffled_history(num_events: int) -> list[tuple]:
    """Generate one day of shuffled events: half share a timestamp and three have an invalid one."""
    rng = random.Random(4)
    times = [
        f"{rng.randrange(24):02}:{rng.randrange(60):02}:00"
        for _ in range(num_events // 2 - 3)
    ]
    times += ["12:00:00"] * (num_events // 2) + ["soon"] * 3
    rng.shuffle(times)
    return [event(event_time, f"s{rng.randrange(5)}") for event_time in times]


def test_only_open_windows_are_updated(shop):
    shop.run(event("10:00:05", "a"))
    shop.run(event("10:00:40", "a"), event("10:20:30", "b"))
    shop.run(event("10:00:50", "a"), event("10:10:10", "c"), event("10:09:59", "d"))
    assert shop.changelog("window_start", "user_session", "depth") == [
        (timestamp_at("10:00"), "a", 1),
        (timestamp_at("10:00"), "a", 2),
        (timestamp_at("10:20"), "b", 1),
        (timestamp_at("10:10"), "c", 1),
    ]
    assert shop.sizes() == (6, 6, 4)
    shop.run()
    assert shop.sizes() == (6, 6, 4)


def test_watermark_advances_on_unknown_but_not_null_products(shop):
    shop.run(event("10:11:00", product="999"), event("23:00:00", product=None))
    shop.run(event("10:00:59", "closed"), event("10:01:00", "open"))
    assert shop.changelog("user_session") == [("open",)]


def test_max_ahead_prevents_future_event_from_closing_windows(shop):
    options = {"max_ahead": timedelta(minutes=1)}
    shop.run(
        event("10:00:00"),
        ("2999-01-01 00:00:00 UTC", "view", "101", "1", "fast"),
        **options,
    )
    shop.run(event("10:00:30"), **options)
    assert shop.changelog("user_session", "depth") == [("s", 1), ("s", 2)]
    assert shop.sizes() == (3, 3, 2)


def test_closed_windows_are_evicted_from_state(shop):
    _, gold, _ = shop.run(
        event("10:00:05", "a"), event("10:01:05", "b"), event("10:30:00", "c")
    )
    (state_operator,) = gold.tail.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 1


@pytest.mark.parametrize("table", ["bronze", "silver", "waiting", "gold", "relayed"])
def test_batch_retry_after_write_is_idempotent(shop, monkeypatch, table):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_writing(patch, table)
        shop.run(event("10:00:05"))
    assert not shop.spark.streams.active
    shop.run()
    shop.run(event("10:00:06"))
    assert shop.changelog("depth") == [(1,), (2,)]
    assert shop.sizes() == (2, 2, 2)


def test_interrupted_first_offset_write_does_not_block_restart(shop):
    offsets_dir = Path(shop.lake.gold, "_checkpoint", "offsets")
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.unfinished.tmp").touch()
    shop.run(event("10:00:05"))
    assert shop.sizes() == (1, 1, 1)


def test_new_model_version_applies_to_open_windows(shop, spark):
    shop.run(event("10:00:05"))
    shop.models.save(
        "v2", made_up.vector_table(spark, {"101": [10.0]}), Weights(0.25, 0.0, -3.0)
    )
    shop.run(event("10:00:06"), version="v2")
    assert shop.changelog("model_version", "energy", "intent_score") == [
        ("v1", 2.0, 0.0522),
        ("v2", 12.0, 0.5),
    ]


def test_running_queries_feed_gold_and_downstream_consumers(shop, spark, folder):
    bronze_query, *other_queries = shop.run(interval="100 milliseconds")
    gold_df = layers.read_gold_stream(spark, shop.lake.gold)
    alerts_query = alerts.write_escalation_alerts(
        gold_df, f"{folder}/alerts", "100 milliseconds"
    )
    for raw_event in (
        event("10:20:00", "a", "cart", price="900"),
        event("10:00:00", "late"),
    ):
        shop.inbox.add_json(raw_event)
        for query in (bronze_query, *other_queries, alerts_query):
            query.processAllAvailable()
            query.processAllAvailable()
    assert shop.sizes() == (2, 2, 1)
    alerts_df = alerts.read_escalation_alerts(spark, f"{folder}/alerts")
    assert rows(alerts_df, "user_session", "batch_id", "alert_action") == [
        ("a", 0, "PUSH_DISCOUNT")
    ]


def test_job_does_not_start_without_weights(shop, vectors):
    shop.models.save("untrained", vectors)
    with pytest.raises(MissingModelError, match="no weights"):
        shop.run(event("10:00:05"), version="untrained")
    assert not Path(shop.lake.root).exists()


def test_job_leaves_spark_conf_unchanged(shop, spark):
    original_conf = spark.conf.getAll
    shop.run(event("10:00:05"))
    assert spark.conf.getAll == original_conf


def test_init_bronze_creates_empty_table_and_is_idempotent(shop, spark):
    layers.init_bronze_table(spark, shop.lake.bronze)
    bronze_df = layers.read_bronze(spark, shop.lake.bronze)
    assert (bronze_df.columns, bronze_df.count()) == (list(EVENT_FIELDS), 0)
    # The second JSON line is deliberately truncated.
    shop.inbox.add_lines('{"product_id": 101.0}', '{"product_id": 1', "")
    shop.run()
    layers.init_bronze_table(spark, shop.lake.bronze)
    ingested_rows = rows(layers.read_bronze(spark, shop.lake.bronze), "product_id")
    assert sorted(ingested_rows, key=str) == [("101.0",), (None,)]


@pytest.mark.parametrize("interval", [None, "100 milliseconds"])
def test_exported_history_is_fully_scored_when_rate_limited(
    shop, spark, vectors, configure, interval
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history_df = made_up.table(spark, shuffled_history(400)).repartition(4)
    run_export(spark, replay_csv(history_df), shop.inbox.path, lines_per_file=20)
    assert len({file.name[:10] for file in Path(shop.inbox.path).rglob("part-*")}) > 2
    for query in shop.run(max_files_per_batch=6, interval=interval):
        query.processAllAvailable()
        query.processAllAvailable()
    assert len(set(shop.changelog("batch_id"))) >= 4
    assert_same_rows(
        shop.decisions(),
        rows(score_windows(history_df, vectors, PRESET_WEIGHTS), *DECISION_COLUMNS),
    )


def test_interrupted_replay_resumes_and_preserves_batches_in_every_layer(
    shop, spark, vectors, monkeypatch
):
    history_df = made_up.table(spark, shuffled_history(6_000))
    csv = replay_csv(history_df)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_writing(patch, "gold", batch_id=1)
        run_replay(spark, csv, shop.lake, shop.models.path)
    run_replay(spark, csv, shop.lake, shop.models.path)

    assert_same_rows(
        rows(layers.read_bronze(spark, shop.lake.bronze)), rows(history_df)
    )
    assert_same_rows(
        shop.decisions(),
        rows(score_windows(history_df, vectors, PRESET_WEIGHTS), *DECISION_COLUMNS),
    )
    for table in (
        layers.bronze_table(spark, shop.lake.bronze),
        BatchTable(spark, shop.lake.silver, SILVER),
    ):
        assert rows(table.read().groupBy("batch_id").count(), "count") == [(2_000,)] * 3
    assert len(set(shop.changelog("batch_id"))) == 3


def test_replayed_history_matches_batch_scoring_in_event_time_order(spark, data_dir):
    decisions_df = replay_history(spark, data_dir)
    scored_sql = sql.with_decision(sql.minute_features(sql.scorable(sql.CSV_HISTORY)))
    actual_df = decisions_df.drop("batch_id")
    assert_matches_sql(
        actual_df, data_dir, f"SELECT {', '.join(actual_df.columns)} FROM {scored_sql}"
    )
    batch_ids = [
        batch_id
        for _, batch_id in sorted(rows(decisions_df, "window_start", "batch_id"))
    ]
    assert batch_ids == sorted(batch_ids) and len(set(batch_ids)) > 1


def test_gold_and_side_tables_classify_late_events_consistently(shop):
    shop.run(event("10:00:05", "a"), event("10:30:00", "b"))
    shop.run(
        event("10:00:06", "a"), event("10:25:00", "b"), event("10:00:07", product="999")
    )
    shop.run(
        event("10:19:59", "c"), event("10:25:01", "b"), event("10:40:00", product="999")
    )
    late_df, closed_df = shop.follow("late_events", "closed_decisions")
    assert sorted(rows(late_df, *EVENT_FIELDS)) == [
        event("10:00:06", "a"),
        event("10:19:59", "c"),
    ]
    assert sum(decision[4] for decision in shop.decisions()) + late_df.count() == 6
    assert_same_rows(
        rows(closed_df),
        [row for row in shop.decisions() if row[1] <= timestamp_at("10:30")],
    )


def test_future_event_does_not_stall_side_tables(shop):
    options = {"max_ahead": timedelta(minutes=1)}
    table_names = "abandoned_carts", "visits", "closed_decisions", "late_events"
    shop.run(
        event("09:00:00", "a"),
        ("2999-01-01 00:00:00 UTC", "view", "101", "1", "fast"),
        **options,
    )
    shop.follow(*table_names, **options)
    shop.run(event("10:00:00", "b", "cart"), event("11:00:00", "c"), **options)
    sessions = [
        sorted(rows(df, "user_session")) for df in shop.follow(*table_names, **options)
    ]
    assert sessions == [[("b",)], [("a",), ("b",), ("c",)], [("a",), ("b",)], []]


def test_stateful_and_multi_stream_consumers_do_not_list_old_batches(
    shop, spark, folder, monkeypatch
):
    listed_paths = set()
    original_follow = BatchTable.follow

    def spy_follow(table, **options):
        listed_paths.add(Path(table.path))
        return original_follow(table, **options)

    monkeypatch.setattr(BatchTable, "follow", spy_follow)
    outcomes = FileFeed(
        spark, f"{folder}/outcomes", RECORDED_SCHEMAS["action_outcomes"]
    )
    outcomes.add(
        (1, "a", "purchase", timestamp_at("10:45"), 9.5, timestamp_at("10:46"))
    )

    def process_batch(*raw_events):
        shop.run(*raw_events)
        table_names = "escalations", "closed_decisions", "attributions"
        alerts_df, closed_df, attributions_df = shop.follow(
            *table_names, outcomes_path=outcomes.path
        )
        assert listed_paths and not any(
            list(path.glob("batch_id=*")) for path in listed_paths
        )
        return (
            sorted(rows(alerts_df, "alert_action")),
            rows(closed_df, "window_start"),
            sorted(rows(attributions_df, "outcome_id", "credited_action")),
        )

    assert process_batch(event("10:00:00", "a", "cart", price="500")) == (
        [("EMAIL_NUDGE",)],
        [],
        [(1, None)],
    )
    shop.run(event("10:30:00", "a", "cart", price="900"))
    (decided_at,) = shop.changelog("batch_time")[-1]
    outcomes.add((2, "a", "purchase", decided_at, 9.5, decided_at))
    assert process_batch() == (
        [("EMAIL_NUDGE",), ("PUSH_DISCOUNT",)],
        [(timestamp_at("10:00"),)],
        [(1, None), (2, "PUSH_DISCOUNT")],
    )


def test_scored_batch_reaches_consumers_after_announce_failure(shop, monkeypatch):
    original_announce = BatchTable.announce

    def fail_for_admitted(table, batch_id):
        if table.path.startswith(shop.lake.admitted):
            raise OSError("the application was lost")
        original_announce(table, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "announce", fail_for_admitted)
        shop.run(event("10:00:00", "a"))
    shop.run(event("10:30:00", "b"))
    (closed_df,) = shop.follow("closed_decisions")
    assert rows(closed_df, "user_session", "depth") == [("a", 1)]


def test_layers_support_orc_format(shop, spark, folder):
    shop.lake = Lakehouse(f"{folder}/orc-lake", "orc")
    shop.run(event("10:00:05"))
    for layer_path in (shop.lake.bronze, shop.lake.silver, shop.lake.gold):
        assert {file.suffix for file in Path(layer_path).glob("batch_id=*/part-*")} == {
            ".orc"
        }
    assert run_audit(spark, shop.lake.gold, file_format="orc").count() == 2
    assert [df.count() for df in shop.follow("serving", "visits")] == [1, 1]
