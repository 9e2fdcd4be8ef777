"""Test that event deduplication scans its state once per input batch and still closes windows."""

import pytest

from sessionscore.sources.schemas import BRONZE, EVENT_FIELDS
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming.runtime import ZERO_TRIGGER_INTERVAL
from sessionscore.streaming.scoring import write_distinct_events
from tests.compare import assert_same_rows, rows
from tests.made_up import FileFeed, event


def test_next_batch_evicts_closed_windows_without_empty_batch(spark, folder):
    feed = FileFeed(spark, f"{folder}/events")
    for batch in ([event("10:00:05"), event("10:30:00")], [event("10:31:00")]):
        feed.add(*batch)
        query = write_distinct_events(feed.stream(), f"{folder}/distinct")
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [
            len(batch)
        ]
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 2


@pytest.mark.parametrize("restart", [False, True])
def test_drops_invalid_late_and_duplicate_events(spark, folder, restart):
    feed = FileFeed(spark, f"{folder}/events")
    path = f"{folder}/distinct"
    closed_window_event = event("10:00:05")
    open_window_event = event("10:30:00", None, None, price=None)
    new_event = event("10:20:00", "")
    # The invalid timestamp and the all-null row are synthetic edge cases.
    invalid_events = [event("soon"), (None,) * 5, event("23:00:00", product=None)]
    batches = [
        [closed_window_event, closed_window_event, open_window_event, *invalid_events],
        [closed_window_event, open_window_event, event("10:19:59", "late"), new_event],
        [],
        [closed_window_event, open_window_event, new_event],
    ]
    query = write_distinct_events(feed.stream(), path, ZERO_TRIGGER_INTERVAL)
    try:
        for batch in batches:
            if restart:
                query.stop()
                query = write_distinct_events(
                    feed.stream(), path, ZERO_TRIGGER_INTERVAL
                )
            feed.add(*batch)
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    output_rows = rows(BatchTable(spark, path, BRONZE).read(), *EVENT_FIELDS)
    assert_same_rows(output_rows, [closed_window_event, open_window_event, new_event])
