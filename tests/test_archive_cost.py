"""Tests that archiving, compaction and verification avoid shuffling rows and limit scans."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sessionscore.jobs.archive import HistoryTable, checksum
from sessionscore.plans.retention import archive_layers
from sessionscore.sources.tables import TABLE_FORMATS
from tests import made_up
from tests.compare import rows
from tests.effort import measure_rows_read, measure_shuffle_bytes

VISITS = "user_session string, at timestamp"
NOON = datetime(2024, 1, 1, 12)
NIGHT = datetime(2024, 1, 1, 23, 59)
EDGE_CASE_VISITS = [
    ("a", NOON),
    ("a", NOON),
    ("a", NIGHT),
    ("", NOON),
    (None, NOON),
    ("a", None),
]


def test_valid_archive_does_not_shuffle_rows(spark, folder):
    source_df = spark.range(0, 20_000, 1, 4).select(
        F.sha2(F.col("id").cast("string"), 256).alias("user_session"),
        F.timestamp_seconds(F.col("id") % 2 * 86_400).alias("at"),
    )
    history = HistoryTable(spark, folder, "user_session string, at timestamp", "at")

    def archive_and_verify():
        history.add(source_df, "only")
        history.compact()
        assert not rows(history.differences(source_df))

    assert 0 < measure_shuffle_bytes(spark, archive_and_verify) < 20_000
    assert history.read().count() == 20_000 and len(history.read().inputFiles()) == 2


def test_detects_value_swapped_with_null_column(spark, folder):
    schema = "a string, b string, at timestamp"
    noon = datetime(2024, 1, 1, 12)
    history = HistoryTable(spark, folder, schema, "at")
    history.add(
        made_up.table(spark, [("x", None, noon), ("x", None, None)], schema), "only"
    )
    source_df = made_up.table(spark, [(None, "x", noon), (None, "x", None)], schema)
    assert set(rows(history.differences(source_df))) == {
        (date(2024, 1, 1), 1, 1),
        (None, 1, 1),
    }


def test_verifying_all_formats_scans_source_once(spark, tmp_path):
    tables = {
        "stream_events": [
            (*made_up.event("10:00:00", f"s{n}"), 1, NOON) for n in range(30)
        ],
        "decision_log": [made_up.make_revision("10:00", f"s{n}", 0) for n in range(20)],
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    # Two scans split the source into increments and one computes its checksum.
    # Each archive format needs one scan to write and two to read back.
    max_scans = 3 + 3 * len(TABLE_FORMATS)
    assert (
        0
        < measure_rows_read(spark, lambda: rows(archive_layers(spark, data_dir)))
        <= max_scans * 50
    )


@pytest.mark.parametrize("file_format", TABLE_FORMATS)
def test_stats_provide_checksum_and_summary_with_nulls_and_duplicates(
    spark, folder, file_format
):
    source_df = made_up.table(spark, EDGE_CASE_VISITS, VISITS)
    history = HistoryTable(spark, folder, VISITS, "at", file_format)
    history.add(source_df, "only")
    stats = history.tally()
    assert stats.checksum == checksum(source_df)
    expected = {(NOON.date(), 5, 4, 2, NOON, NIGHT), (None, 1, 1, 1, None, None)}
    assert set(rows(history.summary(stats))) == set(rows(history.summary())) == expected


@pytest.mark.parametrize(
    "archived, original, expected",
    [
        (
            EDGE_CASE_VISITS[1:],
            EDGE_CASE_VISITS[:-1],
            {(NOON.date(), 1, 0), (None, 0, 1)},
        ),
        ([("", NOON)], [(None, NOON)], {(NOON.date(), 1, 1)}),
        ([], [("a", NOON)], {(NOON.date(), 1, 0)}),
        ([("a", NOON)], [], {(NOON.date(), 0, 1)}),
        ([], [], set()),
    ],
)
def test_detects_differences_with_precomputed_checksums(
    spark, folder, archived, original, expected
):
    history = HistoryTable(spark, folder, VISITS, "at")
    history.add(made_up.table(spark, archived, VISITS), "only")
    source_df = made_up.table(spark, original, VISITS)
    diff_df = history.differences(
        source_df, checksum(source_df), history.tally().checksum
    )
    assert set(rows(diff_df)) == expected
