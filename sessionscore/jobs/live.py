"""The live streaming job: ingest event files and emit an action per session and minute."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.operators.lateness import drop_future_events
from sessionscore.sources.inbox import read_event_stream
from sessionscore.sources.models import DEFAULT_VERSION, Model, ModelStore
from sessionscore.sources.tables import PARQUET
from sessionscore.streaming.layers import (
    read_bronze_stream,
    write_bronze,
    write_gold,
    write_silver,
)
from sessionscore.streaming.runtime import Query, Source, query_group
from sessionscore.streaming.scoring import score_stream


@dataclass(frozen=True)
class Lakehouse:
    """Medallion and side table paths under one root, plus the medallion tables' file format."""

    root: str
    file_format: str = PARQUET

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def bronze(self) -> str:
        return self.table("bronze")

    @property
    def silver(self) -> str:
        return self.table("silver")

    @property
    def gold(self) -> str:
        return self.table("gold")

    @property
    def admitted(self) -> str:
        """Path to gold's scoring input and the events that arrived too late to be scored."""
        return self.table("admitted")


def filter_future_events(events: Source, max_ahead: timedelta | None) -> Source:
    """Drop events timestamped more than ``max_ahead`` after their arrival time."""
    if max_ahead is None:
        return events
    return events.transform(
        lambda df: drop_future_events(df, F.col("arrived_at"), max_ahead)
    )


def run_layers(
    event_stream: DataFrame,
    lake: Lakehouse,
    model: Model,
    demo: bool = False,
    interval: str | None = None,
    max_ahead: timedelta | None = None,
    throttled: bool = False,
) -> list[Query]:
    """Stream raw events through bronze, silver and gold, each with its own checkpoint.

    Without an ``interval``, block until all available events have reached every table. With one,
    return the running queries. If ``max_ahead`` is set, gold ignores events timestamped further
    than that into the future, so they cannot close open windows early. If the input is
    ``throttled``, silver and gold preserve bronze's batch boundaries instead of merging batches.

    Silver and gold both read from bronze. Gold therefore does not wait for silver or read its
    vectors, and it also sees the event times of unknown products.
    """
    spark = event_stream.sparkSession
    file_format = lake.file_format
    gold_sink = partial(
        write_gold, path=lake.gold, model_version=model.version, file_format=file_format
    )
    with query_group(wait=interval is None) as queries:
        queries.append(write_bronze(event_stream, lake.bronze, interval, file_format))
        bronze = read_bronze_stream(
            spark, lake.bronze, file_format, one_by_one=throttled
        )
        if interval is None:
            # Wait for bronze: a bounded query only processes the data available when it starts.
            queries[0].awaitTermination()
        scorable = filter_future_events(bronze, max_ahead)
        weights = model.weights.effective(demo)
        queries.append(
            score_stream(
                scorable, model.vectors, weights, gold_sink, lake.admitted, interval
            )
        )
        queries.append(
            write_silver(bronze, model.vectors, lake.silver, interval, file_format)
        )
    return queries


def run_medallion(
    spark: SparkSession,
    inbox: str,
    lake: Lakehouse,
    model_dir: str,
    version: str = DEFAULT_VERSION,
    demo: bool = False,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
    max_ahead: timedelta | None = None,
) -> list[Query]:
    """Load a saved model and process the inbox files with `run_layers`.

    To roll out another model, restart the job with its version. Open window state is preserved.
    """
    model = ModelStore(spark, model_dir).load(version)
    event_stream = read_event_stream(spark, inbox, max_files_per_batch)
    return run_layers(
        event_stream, lake, model, demo, interval, max_ahead, bool(max_files_per_batch)
    )
