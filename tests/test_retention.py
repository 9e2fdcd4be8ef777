"""Crash recovery tests for backfill, archive and erasure, injecting a failure after each rename."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest

from sessionscore.functions.scoring import PRESET_WEIGHTS
from sessionscore.functions.times import utc_date
from sessionscore.jobs.archive import HistoryTable, run_archive
from sessionscore.jobs.backfill import read_backfill, run_backfill
from sessionscore.jobs.erase import run_erasure
from sessionscore.jobs.live import Lakehouse
from sessionscore.sources import files
from sessionscore.sources.partitions import PartitionedTable
from sessionscore.sources.schemas import LANDED
from sessionscore.streaming.layers import bronze_table
from tests import made_up
from tests.compare import assert_same_rows, rows

VISITS = "user_session string, at timestamp"


def make_visits(*sessions_and_days):
    return [
        (session, datetime(2024, 1, day, 23, 59)) for session, day in sessions_and_days
    ]


@pytest.fixture
def interrupted(monkeypatch):
    """Return a job runner that fails after the Nth directory rename and reports whether it did."""
    original_publish = files.publish

    def run_with_failure(job, renames: int) -> bool:
        rename_counter = count(1)

        def publish_then_fail(*args):
            published = original_publish(*args)
            if next(rename_counter) == renames:
                raise InterruptedError("the application was lost")
            return published

        with monkeypatch.context() as patch:
            patch.setattr(files, "publish", publish_then_fail)
            try:
                job()
            except InterruptedError:
                return True
        return False

    return run_with_failure


@pytest.mark.parametrize("renames", [1, 2, 3, 4])
def test_interrupted_backfill_loses_no_partitions(
    spark, vectors, folder, interrupted, renames
):
    def backfill(*days):
        raw_events = [
            (f"2024-01-0{day} 12:00:00 UTC", "view", "101", "1", "s") for day in days
        ]
        run_backfill(made_up.table(spark, raw_events), vectors, PRESET_WEIGHTS, folder)

    backfill(1, 2)
    assert interrupted(lambda: backfill(1, 2), renames)
    backfill(3)
    assert sorted(
        score_date.day
        for (score_date,) in rows(read_backfill(spark, folder), "score_date")
    ) == [1, 2, 3]


@pytest.mark.parametrize("renames", range(1, 7))
def test_interrupted_increment_is_archived_exactly_once(
    spark, folder, interrupted, renames
):
    first = make_visits(("a", 1), ("a", 1), ("", 2))
    second = make_visits((None, 2), ("b ", 3))
    history = HistoryTable(spark, folder, VISITS, "at", "orc")
    history.add(made_up.table(spark, first, VISITS), "first")

    def add_second_and_compact():
        history.add(made_up.table(spark, second, VISITS), "second")
        history.compact()

    assert interrupted(add_second_and_compact, renames)
    add_second_and_compact()
    add_second_and_compact()
    assert_same_rows(rows(history.read(), "user_session", "at"), first + second)
    assert len(history.read().inputFiles()) == 3


def test_differences_from_source_are_reported_by_date(spark, folder):
    history = HistoryTable(spark, folder, VISITS, "at")
    history.add(
        made_up.table(spark, make_visits(("a", 1), ("", 2), ("c", 3)), VISITS), "only"
    )
    source_df = made_up.table(
        spark, make_visits(("a", 1), ("a", 1), (None, 2), ("c", 3)), VISITS
    )
    assert sorted(rows(history.differences(source_df))) == [
        (date(2024, 1, 1), 1, 0),
        (date(2024, 1, 2), 1, 1),
    ]


def test_each_run_archives_only_new_batches(spark, folder):
    lake = Lakehouse(f"{folder}/lake")
    landed_df = made_up.table(
        spark, [(*made_up.event("10:00:00"), made_up.timestamp_at("10:00"))], LANDED
    )
    for batch_ids in ([0, 2], [], [10]):
        for batch_id in batch_ids:
            bronze_table(spark, lake.bronze).append(landed_df, batch_id)
        assert run_archive(spark, lake, f"{folder}/archive").isEmpty()
    assert spark.read.parquet(f"{folder}/archive/bronze").count() == 3


@pytest.mark.parametrize("renames", range(1, 6))
def test_interrupted_erasure_completes_on_rerun(spark, folder, interrupted, renames):
    retained_rows = make_visits(("A", 1), ("a ", 1), (None, 1), (None, 1), ("b", 3))
    visits_df = made_up.table(
        spark, retained_rows + make_visits(("a", 1), ("a", 2)), VISITS
    )
    table = PartitionedTable(spark, f"{folder}/table", f"{VISITS}, day date", ["day"])
    table.write_to(visits_df.withColumn("day", utc_date("at")), table.path)
    requests_df = made_up.table(
        spark, [("a",), ("a",), ("unknown",), (None,)], "user_session string"
    )

    def erase():
        return run_erasure({"visits": table}, requests_df, f"{folder}/retired")

    assert interrupted(erase, renames)
    erase()
    data_files = sorted(map(str, Path(table.path).rglob("part-*")))
    assert_same_rows(
        rows(spark.read.schema(VISITS).parquet(*data_files)), retained_rows
    )
    assert sorted(rows(erase().drop("layer", "day"))) == [(1, 1, 1, 1), (4, 2, 4, 2)]
    assert sorted(map(str, Path(table.path).rglob("part-*"))) == data_files


def test_erasure_rejects_retired_dir_inside_table(spark, folder):
    table = PartitionedTable(spark, folder, f"{VISITS}, day date", ["day"])
    with pytest.raises(ValueError, match="inside a table"):
        run_erasure({"visits": table}, table.read(), f"{folder}/_retired")
