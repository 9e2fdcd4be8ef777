"""Tests for file I/O, table storage and the model store."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sessionscore.errors import MissingInputError, MissingModelError
from sessionscore.functions.scoring import PRESET_WEIGHTS, Weights
from sessionscore.sources import files, scratch
from sessionscore.sources.history import read_event_csv, write_event_csv
from sessionscore.sources.models import ModelStore
from sessionscore.sources.replay import replay_ranges
from sessionscore.sources.schemas import EVENT_FIELDS
from sessionscore.sources.tables import BatchTable, KeyedTable
from sessionscore.streaming.archive import HOUR, TimeIndexedTable
from sessionscore.streaming.carry import NUM_RETAINED_STATES, BatchStateStore
from tests import made_up
from tests.compare import assert_same_rows, rows

COUNTS = "key string, n bigint"


@pytest.fixture
def counts(spark):
    return lambda **values: made_up.table(spark, list(values.items()), COUNTS)


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after other tasks have written their files."""
    n = F.when(F.col("id") == 7, F.raise_error(F.lit("lost"))).otherwise(F.col("id"))
    return spark.range(8, numPartitions=8).select(F.lit("a").alias("key"), n.alias("n"))


@pytest.fixture
def totals(spark, folder):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return KeyedTable(spark, folder, COUNTS, sum_by_key, snapshot_every=3)


def test_edge_case_strings_round_trip_through_csv(spark, folder):
    values = [
        *(
            " padded ",
            " ",
            "a,b",
            'say "x"',
            '"',
            '""',
            "back\\",
            '\\"',
            "茶器",
            "#1",
            "007",
            "null",
        ),
        *("two\nlines", "\t", "x" * 50_000),
    ]
    history = [(value,) * 5 for value in values] + [(None,) * 5, EVENT_FIELDS]
    write_event_csv(made_up.table(spark, [*history, ("",) * 5]), f"{folder}/csv")
    actual_df = read_event_csv(spark, f"{folder}/csv", multiline=True)
    assert_same_rows(rows(actual_df), [*history, (None,) * 5])


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "history.csv"
    header = "brand,user_session,price,product_id,event_type,event_time"
    path.write_text(f"{header}\r\nb,s,,007,view,t\r\n")
    events_df = read_event_csv(spark, str(path))
    assert rows(events_df, *EVENT_FIELDS) == [("t", "view", "007", None, "s")]


def test_csv_errors_report_missing_file_or_columns(spark, tmp_path):
    path = tmp_path / "history.csv"
    with pytest.raises(MissingInputError, match="history.csv"):
        read_event_csv(spark, str(path))
    path.write_text("event_time,event_type,product_id\n")
    with pytest.raises(ValueError, match="price, user_session"):
        read_event_csv(spark, str(path))


def test_append_is_idempotent_and_skips_empty_batches(spark, folder, counts):
    table = BatchTable(spark, folder, COUNTS)
    for df, batch_id in [
        (counts(a=1), 0),
        (counts(a=1), 0),
        (counts(), 1),
        (counts(a=2), 2),
    ]:
        table.append(df, batch_id)
    assert sorted(rows(table.read())) == [("a", 1, 0), ("a", 2, 2)]
    assert sorted(entry.name for entry in Path(folder).iterdir()) == [
        "batch_id=0",
        "batch_id=2",
    ]


def test_snapshot_ignores_later_and_failed_batches(spark, folder, counts, failing):
    table = BatchTable(spark, folder, COUNTS)
    table.append(counts(a=1), 0)
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.append(failing, 1)
    table.append(counts(b=1), 1)
    assert rows(snapshot_df) == [("a", 1, 0)]
    assert sorted(rows(table.read())) == [("a", 1, 0), ("b", 1, 1)]


def test_merge_upserts_idempotently_across_snapshots(totals, counts):
    assert rows(totals.read()) == []
    for i in range(4):
        assert totals.merge(counts(a=1, **{f"new{i}": 5}), f"delivery-{i}")
    assert not totals.merge(counts(a=1), "delivery-0")
    expected = {"a": 4, "new0": 5, "new1": 5, "new2": 5, "new3": 5}
    assert dict(rows(totals.read())) == expected
    assert any("snapshots" in path for path in totals.read().inputFiles())
    totals.compact()
    assert dict(rows(totals.read())) == expected
    assert all("snapshots" in path for path in totals.read().inputFiles())


def test_interrupted_merge_leaves_table_readable(totals, counts, failing):
    totals.merge(counts(a=1), "first")
    with pytest.raises(PySparkException):
        totals.merge(failing, "second")
    assert rows(totals.read()) == [("a", 1)]
    assert totals.merge(counts(a=2), "second")
    assert rows(totals.read()) == [("a", 3)]


def test_merge_rejects_path_traversal_in_increment_name(totals, counts):
    with pytest.raises(ValueError, match="name"):
        totals.merge(counts(a=1), "../elsewhere")


def test_retried_batch_starts_from_same_state(spark, folder, counts):
    store = BatchStateStore(spark, folder, COUNTS)
    assert (rows(store.rows()), store.notes()) == ([], {})
    store.save(3, counts(a=1), clock=30)
    store.save(5, counts(a=2), clock=50)
    assert (rows(store.rows(before=5)), store.notes(before=5)) == (
        [("a", 1)],
        {"clock": 30},
    )
    assert (rows(store.rows()), store.notes()) == ([("a", 2)], {"clock": 50})


def test_state_store_deletes_only_its_own_old_versions(spark, folder):
    BatchStateStore(spark, folder).save(0)
    store = BatchStateStore(spark, folder)
    for batch_id in range(NUM_RETAINED_STATES + 3):
        store.save(batch_id)
    remaining_dirs = {entry.name for entry in Path(folder).iterdir()}
    assert remaining_dirs == {
        f"batch_id={n}" for n in (0, *range(3, NUM_RETAINED_STATES + 3))
    }


def test_archive_lookup_reads_only_batches_for_requested_hours(spark, folder):
    def to_epoch_hours(*times):
        return sorted(
            {
                (made_up.timestamp_at(time) - datetime(1970, 1, 1)) // HOUR
                for time in times
            }
        )

    archive = TimeIndexedTable(spark, folder, "at timestamp", "at")
    # The first batch includes a timestamp far ahead of the rest to simulate clock skew.
    batches = [
        ["08:00", "23:00"],
        ["09:10"],
        [],
        ["10:20"],
        ["09:30", "11:00"],
        ["10:40"],
    ]
    for batch_id, times in enumerate(batches):
        df = made_up.table(
            spark, [(made_up.timestamp_at(time),) for time in times], "at timestamp"
        )
        assert (
            archive.add(df, batch_id)
            == archive.add(df, batch_id)
            == to_epoch_hours(*times)
        )

    matched_df = archive.during(to_epoch_hours("10:00"), 5)
    assert sorted(rows(matched_df)) == [
        (made_up.timestamp_at("10:20"),),
        (made_up.timestamp_at("10:40"),),
    ]
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "batch_id=3",
        "batch_id=5",
    }
    assert archive.during(to_epoch_hours("09:00", "10:00"), 4).count() == 3


def test_overwriting_model_version_does_not_affect_existing_readers(
    spark, folder, vectors
):
    store = ModelStore(spark, folder)
    store.save("v1", vectors, PRESET_WEIGHTS)
    original_model = store.load("v1")
    new_weights = Weights(0.1 + 0.2, 1e-17, -3.0, depth_w=0.5)
    store.save("v1", made_up.vector_table(spark, {"7": [-1.0, 2.0]}), new_weights)
    assert rows(store.load("v1").vectors) == [("7", (-1.0, 2.0), 3.0)]
    assert store.load("v1").weights == new_weights
    assert dict(rows(original_model.vectors, "word", "energy")) == {
        "101": 2.0,
        "102": 4.0,
    }


def test_weights_are_saved_as_plain_json(spark, tmp_path):
    ModelStore(spark, str(tmp_path)).save("v1", weights=PRESET_WEIGHTS)
    (weights_path,) = tmp_path.rglob("weights.json")
    weights = json.loads(weights_path.read_text())
    assert weights == {"energy_w": 0.05, "cart_price_w": 0.005, "intercept": -3}


def test_saving_weights_keeps_vectors_but_saving_vectors_clears_weights(
    spark, folder, vectors
):
    store = ModelStore(spark, folder)
    with pytest.raises(MissingModelError, match="v1.*no product vectors"):
        store.load_vectors("v1")
    store.save("v1", vectors)
    store.save("v1", weights=PRESET_WEIGHTS)
    assert store.load("v1").vectors.count() == 2
    store.save("v1", vectors)
    with pytest.raises(MissingModelError, match="v1.*no weights"):
        store.load("v1")


def test_shared_vectors_are_preserved_when_source_version_is_overwritten(
    spark, folder, vectors
):
    store = ModelStore(spark, folder)
    store.save("v1", vectors)
    store.save("refit", weights=PRESET_WEIGHTS, vectors_of="v1")
    store.save("v1", made_up.vector_table(spark, {"7": [1.0]}))
    assert sorted(rows(store.load("refit").vectors, "word")) == [("101",), ("102",)]


def test_scratch_tables_are_written_to_shared_dir(spark, counts):
    (file_path,) = scratch.materialize(counts(a=1), "test").inputFiles()
    assert scratch.get_shared_dir(spark).removeprefix("file:") in file_path


def test_scratch_scope_deletes_only_its_own_tables(spark, counts):
    before_df = scratch.materialize(counts(a=1), "test")
    with scratch.scratch_scope():
        scoped_df = scratch.materialize(counts(a=2), "test")
        assert rows(scoped_df) == [("a", 2)]
    after_df = scratch.materialize(counts(a=3), "test")
    exists = [
        files.exists(spark, df.inputFiles()[0])
        for df in (before_df, scoped_df, after_df)
    ]
    assert exists == [True, False, True]


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_replay_emits_every_row_exactly_once_in_order(spark):
    replay = replay_ranges(spark.range(-5, 5), F.col("id"), steps=3)
    ids_by_step = [
        sorted(row_id for (row_id,) in rows(replay.read(step))) for step in replay
    ]
    assert len(ids_by_step) == 3 and sum(ids_by_step, []) == list(range(-5, 5))
