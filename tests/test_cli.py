"""End-to-end CLI tests that build every table and model from a synthetic shop's history CSV."""

import csv
import json
import random
from uuid import uuid4

import pytest
from pyspark.ml.linalg import Vectors

from sessionscore.cli import main
from sessionscore.functions.scoring import Weights
from sessionscore.jobs.follow import SIDE_TABLES
from sessionscore.jobs.quarantine import read_accepted
from sessionscore.operators.decisions import DECISION_COLUMNS
from sessionscore.plans.catalogue import QUERIES
from sessionscore.sources.models import ModelStore
from sessionscore.sources.schemas import EVENT_FIELDS, OUTCOMES
from tests.compare import assert_same_rows, rows
from tests.made_up import FileFeed, timestamp_at, event

NUM_SESSIONS = 60
BUYERS = range(0, NUM_SESSIONS, 3)
NUM_DECISIONS = NUM_SESSIONS + len(BUYERS)


def history() -> list[tuple]:
    """Generate a six-event session every five minutes. Buyers purchase in the following minute."""
    rng, events = random.Random(9), []
    for index in range(NUM_SESSIONS):
        hour = 10 + index // 12
        minute = index % 12 * 5
        session = f"s{index}"
        event_types = rng.choices(
            ["view", "cart"], [1 if index in BUYERS else 4, 1], k=6
        )
        for second, event_type in enumerate(event_types):
            product = str(rng.randrange(100, 108))
            price = str(rng.randrange(100, 300))
            events.append(
                event(
                    f"{hour}:{minute:02}:0{second}", session, event_type, product, price
                )
            )
        if index in BUYERS:
            events.append(
                event(f"{hour}:{minute + 1:02}:00", session, "purchase", product, price)
            )
    return events


class CliRunner:
    """Runs CLI commands, expanding ``~`` to the test's base directory."""

    def __init__(self, spark, home):
        self.spark, self.home = spark, home
        self.models = ModelStore(spark, f"{home}/models")

    def status(self, command: str) -> int:
        return main([arg.replace("~", str(self.home)) for arg in command.split()])

    def run(self, command: str) -> None:
        assert self.status(command) == 0

    def read(self, table: str):
        return self.spark.read.parquet(f"{self.home}/{table}")

    def result(self, command: str):
        table = uuid4().hex
        self.run(f"{command} --output ~/{table}")
        return self.read(table)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a CLI runner after training a model and scoring the same history as live traffic."""
    runner = CliRunner(spark, tmp_path_factory.mktemp("shop"))
    with open(runner.home / "history.csv", "w", newline="") as file:
        csv.writer(file).writerows([EVENT_FIELDS, *history()])
    outcomes = [
        (
            index,
            f"s{index}",
            "purchase" if index in BUYERS else "expired",
            timestamp_at("15:00"),
        )
        for index in range(NUM_SESSIONS)
    ]
    FileFeed(spark, f"{runner.home}/outcomes", OUTCOMES).add(
        *((*row, 5.0, timestamp_at("16:00")) for row in outcomes)
    )
    runner.run("train ~/history.csv ~/models")
    runner.run("export ~/history.csv ~/inbox")
    runner.run("score ~/inbox ~/lake ~/models")
    return runner


def test_audit_counts_every_decision(shop):
    report_df = shop.result("audit ~/lake/gold --final-only")
    assert set(rows(report_df, "report")) == {("buckets",), ("leads",), ("depths",)}
    assert sum(count or 0 for (count,) in rows(report_df, "row_count")) == NUM_DECISIONS


def test_streaming_output_matches_backfill(shop):
    shop.run("compact ~/lake/gold ~/compacted")
    shop.run("backfill ~/history.csv ~/backfilled ~/models --dates 2024-01-01")
    stream_rows, batch_rows = (
        rows(shop.read(name), *DECISION_COLUMNS) for name in ("compacted", "backfilled")
    )
    assert len(stream_rows) == NUM_DECISIONS
    assert_same_rows(stream_rows, batch_rows)


def test_follow_populates_all_side_tables(shop):
    shop.run(f"follow ~/lake ~/models {' '.join(SIDE_TABLES)} --outcomes ~/outcomes")
    row_counts = {
        name: shop.result(f"show ~/lake {name}").count() for name in SIDE_TABLES
    }
    for name in ("abandoned_carts", "bucket_mix", "escalations"):
        assert row_counts.pop(name) > 0
    assert row_counts == {
        "attributions": len(BUYERS),
        "closed_decisions": NUM_DECISIONS - 4,
        "decisions": NUM_DECISIONS,
        "heavy_sessions": NUM_SESSIONS,
        "late_events": 0,
        "serving": NUM_SESSIONS,
        "session_scores": NUM_SESSIONS,
        "training_set": NUM_SESSIONS,
        "visits": NUM_SESSIONS,
    }


def test_late_event_is_captured_and_repaired(shop, spark):
    inbox = FileFeed(spark, f"{shop.home}/slow-inbox")
    for event_time in ("12:00:00", "11:00:00"):
        inbox.add_json(event(event_time))
        shop.run("score ~/slow-inbox ~/slow-lake ~/models")
    shop.run("follow ~/slow-lake ~/models late_events")
    assert rows(shop.result("show ~/slow-lake late_events"), *EVENT_FIELDS) == [
        event("11:00:00")
    ]
    corrections_df = shop.result("repair ~/slow-lake ~/models")
    assert rows(corrections_df, "window_start", "change") == [
        (timestamp_at("11:00"), "insert")
    ]
    assert shop.result("show ~/slow-lake decisions").count() == 2


@pytest.mark.parametrize(
    "line",
    [
        "retrain ~/history.csv ~/models retrained",
        "retrain --per-minute ~/history.csv ~/models by-minute",
        "refit ~/lake ~/outcomes ~/models refitted",
        "refresh ~/lake ~/models refreshed",
    ],
)
def test_new_model_version_is_complete_and_deployed_version_is_unchanged(shop, line):
    deployed_files = sorted(shop.home.glob("models/v1/**/*"))
    shop.run(line)
    assert shop.models.load(line.split()[-1]).vectors.count() == 8
    assert sorted(shop.home.glob("models/v1/**/*")) == deployed_files


def test_daily_model_can_be_served(shop):
    fits_df = shop.result("learn ~/lake ~/outcomes ~/models")
    assert rows(fits_df, "examples", "positives") == [(NUM_SESSIONS, len(BUYERS))]
    shop.run("score ~/inbox ~/daily-lake ~/models --version v1-2024-01-01")
    assert shop.read("daily-lake/gold").count() == NUM_DECISIONS


def test_replayed_lake_supports_archiving_and_session_erasure(shop, spark):
    shop.run("replay ~/history.csv ~/orc-lake ~/models --format orc")
    assert shop.result("archive ~/orc-lake ~/archive --format orc").isEmpty()
    assert shop.read("archive/gold").count() == NUM_DECISIONS
    erasure_request = (1, "s1", "unsubscribed", None, None, timestamp_at("16:00"))
    FileFeed(spark, f"{shop.home}/requests", OUTCOMES).add(erasure_request)
    report_df = shop.result("erase ~/orc-lake ~/requests ~/retired --format orc")
    erased_counts = dict(
        rows(report_df.selectExpr("layer", "rows_before - rows_after"))
    )
    assert erased_counts == {"bronze": 6, "silver": 6, "gold": 1}


def test_calibration_is_saved_with_model_version(shop):
    calibration_df = shop.result("calibrate ~/lake/gold ~/outcomes ~/models")
    assert sum(count for (count,) in rows(calibration_df, "positives")) == len(BUYERS)
    assert_same_rows(rows(shop.models.load_calibration("v1")), rows(calibration_df))


def test_valid_event_files_are_not_quarantined(shop, spark):
    shop.run("quarantine ~/inbox ~/sorted ~/models")
    assert_same_rows(
        rows(read_accepted(spark, f"{shop.home}/sorted"), *EVENT_FIELDS), history()
    )


def test_exported_mllib_model_can_be_published(shop, spark):
    vectors_df = spark.createDataFrame(
        [("101", Vectors.dense(1, -2))], ["word", "vector"]
    )
    vectors_df.coalesce(1).write.parquet(f"{shop.home}/exported")
    weights = {"energy_w": 0.1, "cart_price_w": 0.2, "intercept": -1.0}
    (shop.home / "weights.json").write_text(json.dumps(weights))
    shop.run("publish ~/exported ~/weights.json ~/models --version imported")
    model = shop.models.load("imported")
    assert (rows(model.vectors), model.weights) == (
        [("101", (1, -2), 3)],
        Weights(**weights),
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("train ~/absent ~/models", "no history CSV"),
        ("export ~/absent ~/inbox", "no history CSV"),
        ("replay ~/absent ~/other-lake ~/models", "no history CSV"),
        ("score ~/inbox ~/lake ~/models --version absent", "has no weights"),
        ("audit ~/absent", "no gold table"),
        ("follow ~/absent ~/models heavy_sessions", "no bronze table"),
        ("follow ~/lake ~/models attributions", "outcome reports"),
    ],
)
def test_missing_input_fails_with_single_line_error(shop, capsys, line, complaint):
    assert shop.status(line) == 1
    (message,) = capsys.readouterr().err.splitlines()
    assert complaint in message


def test_builtin_queries_can_be_listed_and_run(spark, sample_dir, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert main(["query", "bucket_report", sample_dir]) == 0
    assert "LOW" in capsys.readouterr().out
