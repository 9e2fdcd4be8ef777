"""Tests for the persisted output and rerun behaviour of the batch jobs."""

from datetime import date

import numpy as np
import pytest
from pytest import approx

from sessionscore.errors import MissingModelError
from sessionscore.functions.scoring import PRESET_WEIGHTS, Weights
from sessionscore.jobs import quarantine, upkeep
from sessionscore.jobs.backfill import read_backfill, run_backfill
from sessionscore.jobs.export import run_export
from sessionscore.jobs.train import run_training
from sessionscore.operators.decisions import DECISION_COLUMNS, score_windows
from sessionscore.operators.features import training_examples
from sessionscore.plans import sql
from sessionscore.plans.catalogue import QUERIES
from sessionscore.sources.history import read_event_csv
from sessionscore.sources.inbox import read_inbox_lines
from sessionscore.sources.models import ModelStore
from sessionscore.sources.recorded import read_table
from sessionscore.sources.replay import replay_csv
from sessionscore.sources.schemas import BRONZE
from tests import made_up
from tests.brute_force import SESSION_WEIGHTS, LabeledExamples, fetch
from tests.compare import assert_same_rows, collect_records, rows
from tests.made_up import FileFeed, event, json_line

VOCABULARY = f"""(
    SELECT product_id AS word, [0] AS vector FROM {sql.CSV_HISTORY}
    WHERE product_id IS NOT NULL GROUP BY word HAVING count(*) >= 2)"""


def test_training_summary_matches_saved_model(spark, data_dir, folder):
    csv_path = replay_csv(read_table(spark, data_dir, "event_history"))
    (summary,) = collect_records(run_training(spark, csv_path, folder, multiline=True))
    model = ModelStore(spark, folder).load("v1")
    assert_same_rows(
        rows(model.vectors, "word"), fetch(data_dir, f"SELECT word FROM {VOCABULARY}")
    )
    assert summary["vocabulary_size"] == model.vectors.count()

    sessions_df = training_examples(
        read_event_csv(spark, csv_path, multiline=True), model.vectors
    )
    examples = LabeledExamples(rows(sessions_df, "energy", "cart_value", "label"))
    weights = [getattr(model.weights, name) for name in SESSION_WEIGHTS]
    assert [summary[name] for name in SESSION_WEIGHTS] == weights
    assert (summary["examples"], summary["positives"]) == examples.counts()
    assert summary["log_loss"] == approx(examples.loss(weights))
    assert summary["log_loss"] == approx(examples.least_loss())


def test_model_trained_without_purchases_cannot_be_loaded(spark, folder):
    csv_path = replay_csv(made_up.table(spark, [event("10:00:00"), event("10:00:01")]))
    summary_df = run_training(spark, csv_path, folder)
    assert rows(summary_df) == [(1, 1, 0, None, None, None, None)]
    with pytest.raises(MissingModelError, match="no weights"):
        ModelStore(spark, folder).load("v1")


def test_newly_trained_model_scores_all_in_vocabulary_events(spark, data_dir):
    decisions_df = QUERIES["train_score_audit"](spark, data_dir)
    columns = ("window_start", "user_session", "depth", "cart_value")
    features_sql = sql.minute_features(sql.scorable("stream_events", VOCABULARY))
    expected = fetch(data_dir, f"SELECT {', '.join(columns)} FROM {features_sql}")
    assert_same_rows(rows(decisions_df, *columns), expected)
    for row in collect_records(decisions_df):
        weights = [row[name] for name in SESSION_WEIGHTS]
        logit = np.dot(weights, [1, row["energy"], row["cart_value"]])
        assert row["intent_score"] == approx(1 / (1 + np.exp(-logit)), abs=5.01e-5)


def test_export_limits_records_per_file_without_data_loss(spark, tmp_path):
    events = [event("10:00:00", f"s{index}", product="007") for index in range(25)]
    events += [(None,) * 5] * 2
    run_export(
        spark,
        replay_csv(made_up.table(spark, events).coalesce(1)),
        f"{tmp_path}/inbox",
        10,
    )
    line_counts = [
        len(path.read_text().splitlines()) for path in tmp_path.glob("inbox/*/*.json")
    ]
    assert sorted(line_counts) == [7, 10, 10]
    assert_same_rows(
        rows(spark.read.schema(BRONZE).json(f"{tmp_path}/inbox/*")), events
    )


def test_backfill_overwrites_only_requested_dates(spark, vectors, folder):
    def backfill(days, weights, dates=()):
        events = [
            (f"2024-01-0{day} 23:59:59 UTC", "view", "101", "1", "s") for day in days
        ]
        run_backfill(made_up.table(spark, events), vectors, weights, folder, dates)
        stored_rows = rows(read_backfill(spark, folder), "score_date", "intent_bucket")
        return sorted((score_date.day, bucket) for score_date, bucket in stored_rows)

    high_intent_weights = Weights(energy_w=0.0, cart_price_w=0.0, intercept=5.0)
    assert backfill([1, 2, 3], PRESET_WEIGHTS) == [(1, "LOW"), (2, "LOW"), (3, "LOW")]
    assert backfill([1, 2, 3], high_intent_weights, [date(2024, 1, 2)]) == [
        (1, "LOW"),
        (2, "HIGH"),
        (3, "LOW"),
    ]
    assert backfill([1, 2], high_intent_weights, [date(2024, 1, 3)]) == [
        (1, "LOW"),
        (2, "HIGH"),
    ]


def test_every_line_is_either_accepted_or_quarantined_once(spark, vectors, folder):
    inbox = FileFeed(spark, f"{folder}/inbox")
    # The malformed lines are synthetic test data.
    invalid_line = json_line(("soon", None, "999", "free", None))
    inbox.add_lines(
        json_line(event("10:00:00")) + "\r", " ", '{"event_time": "20', invalid_line, ""
    )
    lines_df = read_inbox_lines(spark, inbox.path)
    for _ in range(2):
        quarantine.run_quarantine(
            lines_df, vectors, f"{folder}/sorted"
        ).awaitTermination()
    accepted_df = quarantine.read_accepted(spark, f"{folder}/sorted")
    assert rows(accepted_df) == [(f"file:{inbox.path}/file-1", 1, *event("10:00:00"))]
    quarantined_df = quarantine.read_quarantine(spark, f"{folder}/sorted")
    assert dict(rows(quarantined_df, "line_no", "faults")) == {
        3: ("broken_json",),
        4: ("bad_time", "no_type", "unknown_product", "bad_price", "no_session"),
    }


def test_merge_retains_earlier_purchase_and_ignores_duplicate_batch(
    spark, vectors, folder
):
    def merge_batch(batch_id, *events):
        table = upkeep.totals_table(spark, folder)
        upkeep.merge_events(table, made_up.table(spark, events), vectors, batch_id)
        return rows(upkeep.read_training_set(spark, folder))

    assert merge_batch("first", event("10:00:00", kind="purchase", product="999")) == []
    assert merge_batch("second", event("10:05:00", kind="cart")) == [
        ("s", 10.0, 10.0, 1)
    ]
    assert merge_batch("second", event("10:05:00", kind="cart")) == [
        ("s", 10.0, 10.0, 1)
    ]


def test_repaired_table_matches_full_recompute(spark, vectors, folder):
    on_time = [event("10:00:00", "a"), event("10:00:00", None), event("10:00:00", "b")]
    late = [event("10:00:30", None, "cart"), event("09:00:00", "a")]
    on_time_df, landed_df = (
        made_up.table(spark, events) for events in (on_time, on_time + late)
    )
    table = upkeep.decisions_table(spark, folder)
    table.merge(
        score_windows(on_time_df, vectors, PRESET_WEIGHTS).select(*DECISION_COLUMNS),
        "live",
    )

    corrections_df = upkeep.repair_decisions(table, landed_df, vectors, PRESET_WEIGHTS)
    assert dict(rows(corrections_df, "user_session", "change")) == {
        None: "update",
        "a": "insert",
    }
    assert upkeep.repair_decisions(table, landed_df, vectors, PRESET_WEIGHTS).isEmpty()
    expected_df = score_windows(landed_df, vectors, PRESET_WEIGHTS)
    assert_same_rows(rows(table.read()), rows(expected_df, *DECISION_COLUMNS))
