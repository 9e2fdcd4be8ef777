"""Export the history CSV as event files and replay them through the live job."""

import math
from uuid import uuid4

from pyspark.sql import SparkSession

from sessionscore.jobs.live import Lakehouse, run_medallion
from sessionscore.session import session_defaults
from sessionscore.sources import files
from sessionscore.sources.history import read_event_csv
from sessionscore.sources.inbox import (
    LINES_PER_FILE,
    write_time_ordered_files,
    small_file_settings,
)
from sessionscore.sources.models import DEFAULT_VERSION

REPLAY_BATCHES = 3


def run_export(
    spark: SparkSession,
    history_csv: str,
    inbox: str,
    lines_per_file: int = LINES_PER_FILE,
    multiline: bool = False,
) -> None:
    """Write every history row to the inbox as small JSON files, with all columns as strings.

    The files appear together in a new subdirectory, and the live job reads them in time order.
    """
    history = read_event_csv(spark, history_csv, multiline)
    write_time_ordered_files(history, f"{inbox}/export-{uuid4().hex}", lines_per_file)


def run_replay(
    spark: SparkSession,
    history_csv: str,
    lake: Lakehouse,
    model_dir: str,
    version: str = DEFAULT_VERSION,
    batches: int = REPLAY_BATCHES,
    multiline: bool = False,
) -> None:
    """Replay history through bronze, silver and gold in event-time order, so no event is late.

    Each batch exceeds an even split of the rows by at most one file. Files are exported to the
    lakehouse's own inbox only once; an interrupted replay resumes from each layer's checkpoint.
    """
    history = read_event_csv(spark, history_csv, multiline)
    inbox = lake.table("inbox")
    if files.exists(spark, f"{inbox}/history"):
        num_events = history.count()
    else:
        num_events = write_time_ordered_files(history, f"{inbox}/history")
    max_files = max(math.ceil(num_events / batches / LINES_PER_FILE), 1)
    with session_defaults(spark, small_file_settings(spark)):
        run_medallion(
            spark, inbox, lake, model_dir, version, max_files_per_batch=max_files
        )
