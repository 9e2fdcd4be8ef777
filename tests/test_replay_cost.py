"""Test that a replay packs small files into few tasks and avoids extra scans for statistics."""

from pathlib import Path

import pytest

from sessionscore.functions.scoring import PRESET_WEIGHTS
from sessionscore.jobs import export
from sessionscore.jobs.export import run_replay
from sessionscore.jobs.live import Lakehouse
from sessionscore.operators.skew import prune_dimension
from sessionscore.settings import BROADCAST_BYTES
from sessionscore.sources.models import DEFAULT_VERSION, ModelStore
from sessionscore.sources.replay import replay_csv
from sessionscore.sources.schemas import EVENT_FIELDS
from sessionscore.sources.scratch import materialize
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming.admission import (
    ADMITTED_EVENTS,
    LateEventRouter,
    read_late_events,
)
from sessionscore.streaming.layers import read_bronze
from tests import made_up
from tests.compare import assert_same_rows, rows
from tests.effort import measure_rows_read
from tests.made_up import event


def test_small_event_files_are_packed_into_few_partitions(
    spark, vectors, folder, configure
):
    num_cores = spark.sparkContext.defaultParallelism
    lake = Lakehouse(f"{folder}/lake")
    history_df = made_up.table(spark, [made_up.event("10:00:00")] * 4_000 * num_cores)
    ModelStore(spark, f"{folder}/models").save(DEFAULT_VERSION, vectors, PRESET_WEIGHTS)
    configure("spark.sql.files.maxPartitionBytes", "4m")
    run_replay(spark, replay_csv(history_df), lake, f"{folder}/models", batches=1)
    assert read_bronze(spark, lake.bronze).count() == 4_000 * num_cores
    assert len(list(Path(lake.bronze).glob("batch_id=0/part-*"))) <= 2 * num_cores


def test_replay_counts_history_without_extra_scan(spark, folder, monkeypatch):
    file_limits = []

    def record_file_limit(*args, max_files_per_batch):
        file_limits.append(max_files_per_batch)

    monkeypatch.setattr(export, "run_medallion", record_file_limit)
    # The invalid timestamp and the all-null row are synthetic edge cases.
    history = [event("10:00:00")] * 2_999 + [event("soon"), (None,) * 5]
    csv = replay_csv(made_up.table(spark, history))

    def replay():
        run_replay(spark, csv, Lakehouse(f"{folder}/lake"), f"{folder}/models")

    # The sort alone scans its input twice.
    assert measure_rows_read(spark, replay) // len(history) == 2
    replay()
    assert file_limits == [2, 2]


def test_prune_dimension_scans_large_batch_once(spark, configure):
    configure(BROADCAST_BYTES.key, 20_000)
    dim_rows = [(1, "a"), (1, "a"), (2, None), (7, "unused"), (None, "no key")]
    dim_df = materialize(
        made_up.table(spark, dim_rows, "key bigint, value string"), "table"
    )
    keys_df = materialize(
        spark.range(1_000).selectExpr("nullif(id % 4, 0) AS key"), "batch"
    )
    matched = []
    assert (
        measure_rows_read(
            spark, lambda: matched.extend(rows(prune_dimension(dim_df, keys_df)))
        )
        // 1_000
        == 1
    )
    assert_same_rows(matched, dim_rows[:3])


def test_router_computes_watermark_without_extra_scan(spark, vectors, folder):
    router = LateEventRouter(vectors, folder)
    sink = BatchTable(spark, f"{folder}/out", ADMITTED_EVENTS)
    batch_df = materialize(made_up.table(spark, [event("10:00:00")] * 1_000), "batch")
    assert measure_rows_read(spark, lambda: router(batch_df, 0, sink.append)) == 1_000


@pytest.mark.parametrize("huge", [False, True])
def test_edge_case_batches_do_not_stall_or_reset_watermark(
    spark, vectors, folder, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    router = LateEventRouter(vectors, folder)
    sink = BatchTable(spark, f"{folder}/out", ADMITTED_EVENTS)
    late_event = event("10:00:59", None)
    # The invalid timestamp and the all-null row are synthetic edge cases.
    batches = [
        [],
        [event("10:11:00", "unknown", product="999"), event("23:00:00", product=None)],
        [event("soon"), (None,) * 5],
        [late_event, late_event],
        [late_event, event("10:01:00", "")],
    ]
    for batch_id, batch in enumerate(batches):
        router(materialize(made_up.table(spark, batch), "batch"), batch_id, sink.append)
    admitted_rows = rows(sink.read(), "batch_id", "user_session", "product_energy")
    assert sorted(admitted_rows) == [(1, "unknown", None), (4, "", 2.0)]
    assert rows(read_late_events(spark, folder), *EVENT_FIELDS) == [late_event] * 3
