"""Tests for the auxiliary streaming queries, restarting each query between micro-batches."""

import math
import random
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from sessionscore.functions.scoring import PRESET_WEIGHTS
from sessionscore.sources.models import ModelStore
from sessionscore.sources.schemas import BRONZE, RECORDED_SCHEMAS
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming import (
    admission,
    alerts,
    attribution,
    monitors,
    online,
    scoring,
    visits,
)
from sessionscore.streaming.carry import BatchStateStore
from sessionscore.streaming.layers import read_gold, write_gold
from sessionscore.streaming.runtime import (
    ZERO_TRIGGER_INTERVAL,
    BatchFeed,
    for_each_batch,
)
from tests import made_up
from tests.compare import rows
from tests.made_up import FileFeed, timestamp_at, event, make_revision


@pytest.fixture
def events(spark, folder):
    return FileFeed(spark, f"{folder}/events")


@pytest.fixture
def log(spark, folder):
    return FileFeed(spark, f"{folder}/log", RECORDED_SCHEMAS["decision_log"])


@pytest.fixture
def out(folder):
    return f"{folder}/out"


@pytest.fixture
def run_twice(monkeypatch):
    """Run a query with a failure injected after its first batch saves state, then restart it."""
    original_save = BatchStateStore.save

    def save_then_fail(*args, **kwargs):
        original_save(*args, **kwargs)
        raise OSError("the application was lost")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchStateStore, "save", save_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_late_event_cutoff_persists_across_restarts_and_retries(
    spark, events, vectors, out, run_twice
):
    for batch in (
        [event("10:11:00", product="999"), event("09:00:00", "first batch")],
        [event("10:00:59", "late"), event("10:01:00", "in time")],
        [event("10:00:00", "also late"), event("10:00:00", "unknown", product="999")],
    ):
        events.add(*batch)
        run_twice(lambda: admission.write_late_events(events.stream(), vectors, out))
    late_events_df = admission.read_late_events(spark, out)
    assert sorted(rows(late_events_df, "user_session", "window_end", "cutoff")) == [
        ("also late", timestamp_at("10:01"), timestamp_at("10:01")),
        ("late", timestamp_at("10:01"), timestamp_at("10:01")),
    ]


def test_closed_decision_is_emitted_once_when_window_closes(
    spark, events, vectors, out
):
    def process_batch(*batch):
        events.add(*batch)
        write = partial(scoring.write_closed_decisions, path=out)
        scoring.score_stream(
            events.stream(), vectors, PRESET_WEIGHTS, write, f"{out}-in"
        ).awaitTermination()
        return rows(scoring.read_closed_decisions(spark, out), "window_start", "depth")

    assert process_batch(event("10:00:05"), event("10:10:59")) == []
    assert process_batch(event("10:00:06"), event("10:11:00")) == [
        (timestamp_at("10:00"), 2)
    ]
    assert process_batch(event("10:00:07")) == [(timestamp_at("10:00"), 2)]


def test_resent_events_are_deduplicated_while_window_is_open(
    spark, events, vectors, folder, out
):
    cart = event("10:00:05", None, "cart")
    for batch in (
        [cart, cart, event("10:10:30")],
        [cart],
        [cart, event("10:00:06", None)],
    ):
        events.add(*batch)
        scoring.write_distinct_events(
            events.stream(), f"{folder}/distinct"
        ).awaitTermination()
        distinct_df = scoring.read_distinct_event_stream(spark, f"{folder}/distinct")
        write = partial(write_gold, path=out, model_version="v1")
        scoring.score_stream(
            distinct_df, vectors, PRESET_WEIGHTS, write, f"{out}-in"
        ).awaitTermination()
    revisions_df = (
        read_gold(spark, out).filter("user_session IS NULL").orderBy("batch_id")
    )
    assert rows(revisions_df, "depth", "cart_value") == [(1, 10.0), (2, 10.0)]


def test_session_totals_accumulate_and_only_updated_sessions_are_published(
    spark, events, vectors, out
):
    for batch in (
        [event("10:00:00", "a"), event("10:00:00", "b")],
        [("nan", "cart", "102", "20", "a"), event("23:00:00", "b", "purchase")],
    ):
        events.add(*batch)
        scoring.write_session_scores(
            events.stream(), vectors, PRESET_WEIGHTS, out
        ).awaitTermination()
    totals = rows(
        scoring.read_session_scores(spark, out), "user_session", "depth", "energy"
    )
    assert sorted(totals) == [("a", 2, 22.0), ("b", 1, 2.0)]
    assert spark.read.parquet(out).count() == 3


def test_visits_extend_merge_and_close_across_batches(
    spark, events, vectors, out, run_twice
):
    def process_batch(*event_times):
        events.add(*map(event, event_times))
        run_twice(
            lambda: visits.write_visit_decisions(
                events.stream(), vectors, PRESET_WEIGHTS, out
            )
        )
        decisions_df = visits.read_visit_decisions(spark, out)
        return sorted(rows(decisions_df, "visit_start", "last_event", "depth"))

    first_visit = (timestamp_at("10:00"), timestamp_at("11:05"), 4)
    assert process_batch("10:00:00", "10:35:00") == [
        (timestamp_at("10:00"),) * 2 + (1,),
        (timestamp_at("10:35"),) * 2 + (1,),
    ]
    assert process_batch("10:30:00", "11:05:00") == [first_visit]
    assert process_batch("11:35:01", "12:00:00") == [
        first_visit,
        (timestamp_at("11:35:01"), timestamp_at("12:00"), 2),
    ]
    assert process_batch("11:20:00", "11:50:00") == [
        first_visit,
        (timestamp_at("11:35:01"), timestamp_at("12:00"), 3),
    ]


def test_session_alerts_fire_once_per_bucket_and_only_on_escalation(spark, log, out):
    for batch in (
        [("10:00", "a", 1, 0.5), ("10:01", "a", 1, 0.6), ("10:00", "b", 2, 0.8)],
        [("10:02", "a", 3, 0.65), ("10:02", "b", 3, 0.5), ("10:00", "b", 2, 0.8)],
        [("10:03", "a", 4, 0.9), ("10:03", "c", 4, 0.5), ("10:04", "c", 4, 0.7)],
    ):
        log.add(*(make_revision(*values) for values in batch))
        alerts.write_escalation_alerts(log.stream(), out).awaitTermination()
    alerts_df = alerts.read_escalation_alerts(spark, out)
    assert sorted(
        rows(alerts_df, "user_session", "batch_id", "intent_score", "alert_action")
    ) == [
        ("a", 1, 0.6, "EMAIL_NUDGE"),
        ("a", 4, 0.9, "PUSH_DISCOUNT"),
        ("b", 2, 0.8, "PUSH_DISCOUNT"),
        ("c", 4, 0.7, "PUSH_DISCOUNT"),
    ]


def test_cart_abandonment_is_evaluated_once_after_deadline(
    spark, events, out, run_twice
):
    def process_batch(*batch):
        events.add(*batch)
        run_twice(lambda: alerts.write_abandoned_cart_alerts(events.stream(), out))
        alerts_df = alerts.read_abandoned_cart_alerts(spark, out)
        return sorted(rows(alerts_df, "user_session", "price_val"))

    carts = [
        event("10:00:00", session, "cart") for session in ("left", "bought", "slow")
    ]
    assert process_batch(*carts, event("10:40:00", "other")) == []
    abandoned_carts = process_batch(
        event("10:00:00", "left", "cart", price="12"),
        event("10:30:00", "bought", "purchase"),
        event("10:30:01", "slow", "remove_from_cart"),
        event("10:40:01", "other"),
    )
    assert abandoned_carts == [("left", 12.0), ("slow", 10.0)]
    assert process_batch(*carts, event("12:00:00", "other")) == abandoned_carts


def test_attribution_is_correct_regardless_of_stream_arrival_order(
    spark, folder, log, out
):
    outcomes = FileFeed(
        spark, f"{folder}/outcomes", RECORDED_SCHEMAS["action_outcomes"]
    )

    def make_purchase(outcome_id, session, event_time):
        return (
            outcome_id,
            session,
            "purchase",
            timestamp_at(event_time),
            9.5,
            timestamp_at("23:00"),
        )

    def run_attribution():
        attribution.write_attributions(
            log.stream(), outcomes.stream(), out
        ).awaitTermination()
        attributions_df = attribution.read_attributions(spark, out)
        return sorted(rows(attributions_df, "outcome_id", "credited_action"))

    log.add(make_revision("10:00", "a", 1, 0.5))
    outcomes.add(make_purchase(1, "b", "10:30"))
    assert run_attribution() == [(1, None)]
    outcomes.add(
        make_purchase(2, "a", "11:00"),
        make_purchase(3, "a", "11:00:01"),
        make_purchase(1, "b", "10:30"),
    )
    assert run_attribution() == [(1, None), (2, "EMAIL_NUDGE"), (3, None)]
    log.add(make_revision("10:30", "b", 2, 0.9), make_revision("10:10", "a", 2, 0.1))
    assert run_attribution() == [(1, "PUSH_DISCOUNT"), (2, "EMAIL_NUDGE"), (3, None)]


def test_bucket_mix_retracts_superseded_revisions(spark, log, out, run_twice):
    def process_batch(*batch):
        log.add(*batch)
        run_twice(lambda: monitors.write_bucket_mix(log.stream(), out))
        mix_df = monitors.read_bucket_mix(spark, out)
        return sorted(
            rows(mix_df, "intent_bucket", "decisions", "events", "cart_value", "share")
        )

    first_revision = make_revision("10:00", None, 1, 0.5, depth=1, cart_value=1e30)
    assert process_batch(first_revision, make_revision("10:59", "b", 1)) == [
        ("LOW", 1, 1, 0.0, 0.5),
        ("MEDIUM", 1, 1, 1e30, 0.5),
    ]
    revised_mix = [("LOW", 2, 4, 2.5, 1.0)]
    assert (
        process_batch(make_revision("10:00", None, 7, 0.1, depth=3, cart_value=2.5))
        == revised_mix
    )
    assert (
        process_batch(first_revision, make_revision("10:00", None, 4, 0.9))
        == revised_mix
    )


def test_heavy_hitter_sessions_are_detected_within_error_bound(spark, events, out):
    rng = random.Random(3)
    min_share = 0.05
    true_counts = Counter()
    for batch_id in range(4):
        long_tail = [f"s{batch_id}-{rng.randrange(150)}" for _ in range(900)]
        batch = (
            long_tail
            + ["steady"] * 56
            + ["light"] * 20
            + ["burst"] * (230 if batch_id == 0 else 0)
        )
        true_counts.update(batch)
        events.add(*(event("10:00:00", session) for session in [*batch, None]))
        monitors.write_heavy_sessions(
            events.stream(), out, min_share=min_share
        ).awaitTermination()

    heavy_hitters = rows(monitors.read_heavy_sessions(spark, out, min_share))
    assert {session for session, _, _ in heavy_hitters} == {"steady", "burst"}
    for session, estimate, total in heavy_hitters:
        assert total == true_counts.total()
        assert 0 < true_counts[session] - estimate <= total * min_share / 4


class OnlineTrainingHarness:
    """Run online training on daily outcome reports for four sessions with identical features."""

    def __init__(self, spark, folder, vectors):
        self.spark = spark
        self.path = f"{folder}/learning"
        self.outcomes = FileFeed(
            spark, f"{folder}/outcomes", RECORDED_SCHEMAS["action_outcomes"]
        )
        self.store = ModelStore(spark, f"{folder}/models")
        self.store.save("v1", vectors, PRESET_WEIGHTS)

    def report(self, day: int, **outcomes):
        timestamp = timestamp_at("23:59") + timedelta(days=day - 1)
        self.outcomes.add(
            *((day, *report, timestamp, None, timestamp) for report in outcomes.items())
        )

    def start(self, trigger_interval=None):
        schema = "user_session string, energy double, cart_value double"
        features_df = made_up.table(
            self.spark, [(session, 1.0, 1.0) for session in "abcd"], schema
        )
        daily_store = online.DailyModelStore(self.store, "v1")
        return online.train_from_outcomes(
            self.outcomes.stream(),
            features_df,
            daily_store,
            self.path,
            trigger_interval,
        )

    def fits(self):
        fits_df = online.read_daily_fits(self.spark, self.path).orderBy("report_date")
        return rows(fits_df, "examples", "positives")


def test_online_training_saves_and_resumes_from_daily_models(
    spark, folder, vectors, run_twice
):
    harness = OnlineTrainingHarness(spark, folder, vectors)
    daily_outcomes = [
        {"a": "opened"},
        {"b": "purchase", "c": "opened"},
        {"a": "purchase", "d": "expired"},
    ]
    for day, outcomes in enumerate(daily_outcomes, 1):
        harness.report(day, **outcomes)
        run_twice(harness.start)

    assert harness.fits() == [(1, 0), (3, 1), (4, 2)]
    daily_models = [
        harness.store.load(version) for version in harness.store.versions()[1:]
    ]
    logits = {
        model.version: sum(vars(model.weights).values()) for model in daily_models
    }
    assert logits == pytest.approx(
        {"v1-2024-01-02": math.log(1 / 2), "v1-2024-01-03": 0}, abs=1e-4
    )
    assert all(model.vectors.count() == 2 for model in daily_models)


def test_running_training_query_fits_once_per_completed_date(spark, folder, vectors):
    harness = OnlineTrainingHarness(spark, folder, vectors)
    fit_snapshots = []
    query = harness.start(ZERO_TRIGGER_INTERVAL)
    for day, outcomes in [
        (1, {"a": "opened"}),
        (1, {"b": "purchase"}),
        (2, {"c": "opened"}),
        (2, {"d": "opened"}),
    ]:
        harness.report(day, **outcomes)
        query.processAllAvailable()
        query.processAllAvailable()
        fit_snapshots.append(harness.fits())
    query.stop()
    assert fit_snapshots == [[], [], [(2, 1)], [(2, 1)]]


def test_batch_feed_reads_only_new_batches_regardless_of_table_history(
    spark, folder, out
):
    table = BatchTable(spark, f"{folder}/table", BRONZE, announced=True)
    files_read = []

    def record_file_count(batch_df, batch_id):
        files_read.append((batch_id, len(batch_df.inputFiles())))

    for batch_ids, one_batch_at_a_time in [
        (range(5), False),
        ([7], False),
        ([8, 10], True),
        ([10], True),
    ]:
        for batch_id in batch_ids:
            table.append(made_up.table(spark, [event("10:00:00")]), batch_id)
        for_each_batch(
            BatchFeed(table, one_batch_at_a_time), record_file_count, out
        ).awaitTermination()
    assert files_read == [(4, 5), (7, 1), (8, 1), (10, 1)]
