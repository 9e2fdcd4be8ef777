"""Central routing of on-time and late events.

Late events go to a separate table, and on-time events are enriched with product energy for scoring.
Gold and its side tables all derive from these two outputs, which keeps them consistent. Routing
uses no Spark streaming state, so each batch can look up only the products it contains.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sessionscore.functions.times import ALLOWED_LATENESS, WINDOW, shift_timestamp
from sessionscore.operators.events import (
    attach_energy,
    drop_null_products,
    lookup_energies,
    events_with_valid_time,
)
from sessionscore.operators.features import is_known_product
from sessionscore.operators.lateness import is_late, event_window_end
from sessionscore.sources.schemas import BRONZE
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming.carry import (
    BatchStateStore,
    advance_event_clock,
    event_clock_to_timestamp,
)
from sessionscore.streaming.runtime import BatchHandler, Source, for_each_batch

# Scoring input schema. Events for unknown products have null energy and only advance the clock.
ADMITTED_EVENTS = (
    "event_ts timestamp, user_session string, event_type string, price_val float, "
    "product_energy double"
)


def _late_table(
    spark: SparkSession, path: str, event_schema: str = BRONZE
) -> BatchTable:
    schema = f"{event_schema}, window_end timestamp, cutoff timestamp"
    return BatchTable(spark, f"{path}/late", schema)


class LateEventRouter:
    """Batch handler for raw events that emits `ADMITTED_EVENTS` rows and stores late events.

    An event is late if its window ends at or before the watermark: the maximum event time of
    earlier batches minus ``lateness``. Unknown products also advance the watermark, so windows
    close at the same time for every model. ``schema`` may add event columns to the output. ``emit``
    must fully evaluate its input, because the event clock is collected through an `Observation`.
    """

    def __init__(
        self,
        vectors: DataFrame,
        path: str,
        size: timedelta = WINDOW,
        lateness: timedelta = ALLOWED_LATENESS,
        schema: str = ADMITTED_EVENTS,
    ):
        self._vectors = vectors
        self._late = _late_table(vectors.sparkSession, path)
        self._clock = BatchStateStore(vectors.sparkSession, f"{path}/clock")
        self._size, self._lateness = size, lateness
        self._columns = StructType.fromDDL(schema).names

    def __call__(
        self, batch: DataFrame, batch_id: int, emit: BatchHandler | None = None
    ) -> None:
        previous_clock = self._clock.notes(before=batch_id).get("clock")
        watermark = shift_timestamp(
            event_clock_to_timestamp(previous_clock), -self._lateness
        )
        is_late_event = is_late(watermark, self._size)
        events_df = events_with_valid_time(drop_null_products(batch))
        enriched_df = attach_energy(
            events_df, lookup_energies(batch, self._vectors), "left"
        )
        metric_exprs = advance_event_clock(previous_clock).alias("clock"), F.count_if(
            is_late_event
        ).alias("n_late")
        if emit:
            observation = Observation()
            emit(
                enriched_df.observe(observation, *metric_exprs)
                .filter(~is_late_event)
                .select(*self._columns),
                batch_id,
            )
            metrics = observation.get
        else:
            metrics = events_df.agg(*metric_exprs).first()

        if metrics["n_late"]:
            boundary_cols = event_window_end(self._size).alias(
                "window_end"
            ), watermark.alias("cutoff")
            late_df = enriched_df.filter(is_known_product() & is_late_event).select(
                *batch.columns, *boundary_cols
            )
            self._late.append(late_df, batch_id)
        self._clock.save(batch_id, clock=metrics["clock"])


def write_late_events(
    source: Source,
    vectors: DataFrame,
    path: str,
    interval: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Write a stream's late events without scoring the on-time events."""
    return for_each_batch(
        source, LateEventRouter(vectors, path, lateness=lateness), path, interval
    )


def read_late_events(
    spark: SparkSession, path: str, event_schema: str = BRONZE
) -> DataFrame:
    """Read late events with the ``event_schema`` columns plus ``window_end`` and ``cutoff``."""
    return _late_table(spark, path, event_schema).read().drop("batch_id")
