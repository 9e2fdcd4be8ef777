"""Tests for reading and writing the event history as compressed CSV."""

from pathlib import Path

from sessionscore.sources.history import read_event_csv, write_event_csv
from tests import made_up
from tests.compare import assert_same_rows, rows


def test_gzip_csv_round_trip_preserves_events(spark, folder):
    events = [
        made_up.event("10:00:00", session) for session in ("a", 'b,"\nç', None)
    ] * 500
    write_event_csv(made_up.table(spark, events).coalesce(1), f"{folder}/csv", "gzip")
    assert_same_rows(
        rows(read_event_csv(spark, f"{folder}/csv", multiline=True)), events
    )
    assert sum(part.stat().st_size for part in Path(folder).rglob("part-*")) < len(
        events
    )
