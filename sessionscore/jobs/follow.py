"""Lakehouse side tables: alerts, monitors and views derived from bronze or gold."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sessionscore.errors import MissingInputError
from sessionscore.functions.scoring import Weights
from sessionscore.jobs import upkeep
from sessionscore.jobs.live import Lakehouse, filter_future_events
from sessionscore.sources import files
from sessionscore.sources.models import DEFAULT_VERSION, Model, ModelStore
from sessionscore.sources.outcomes import read_outcome_stream
from sessionscore.streaming import (
    admission,
    alerts,
    attribution,
    layers,
    monitors,
    scoring,
    visits,
)
from sessionscore.streaming.runtime import BatchFeed, Query, query_group


@dataclass(frozen=True)
class SideTable:
    """A side table's writer and reader. ``write`` takes the named inputs, a path and an interval.

    If ``write`` is None, the live job maintains the table alongside the data it admits to gold.
    """

    write: Callable[..., Query] | None
    read: Callable[[SparkSession, str], DataFrame]
    inputs: Sequence[str] = ()


_MODEL = ("vectors", "weights")

SIDE_TABLES = {
    "abandoned_carts": SideTable(
        alerts.write_abandoned_cart_alerts,
        alerts.read_abandoned_cart_alerts,
        ["credible"],
    ),
    "attributions": SideTable(
        attribution.write_attributions,
        attribution.read_attributions,
        ["gold", "outcomes"],
    ),
    "bucket_mix": SideTable(
        monitors.write_bucket_mix, monitors.read_bucket_mix, ["gold"]
    ),
    "closed_decisions": SideTable(
        scoring.close_decisions, scoring.read_closed_decisions, ["admitted", "weights"]
    ),
    "decisions": SideTable(upkeep.write_decisions, upkeep.read_decisions, ["gold"]),
    "escalations": SideTable(
        alerts.write_escalation_alerts, alerts.read_escalation_alerts, ["gold"]
    ),
    "heavy_sessions": SideTable(
        monitors.write_heavy_sessions, monitors.read_heavy_sessions, ["bronze"]
    ),
    "late_events": SideTable(None, admission.read_late_events),
    "serving": SideTable(upkeep.write_serving, upkeep.read_serving, ["gold"]),
    "session_scores": SideTable(
        scoring.write_session_scores, scoring.read_session_scores, ["bronze", *_MODEL]
    ),
    "training_set": SideTable(
        upkeep.write_session_totals, upkeep.read_training_set, ["bronze", "vectors"]
    ),
    "visits": SideTable(
        visits.write_visit_decisions, visits.read_visit_decisions, ["credible", *_MODEL]
    ),
}


@dataclass
class _Inputs:
    """Lazily loaded side table inputs. An input only needs to exist if a table requests it."""

    spark: SparkSession
    lake: Lakehouse
    model_dir: str
    version: str
    demo: bool
    outcomes_path: str | None
    max_ahead: timedelta | None

    @cached_property
    def model(self) -> Model:
        return ModelStore(self.spark, self.model_dir).load(self.version)

    @property
    def vectors(self) -> DataFrame:
        return self.model.vectors

    @property
    def weights(self) -> Weights:
        return self.model.weights.effective(self.demo)

    @property
    def bronze(self) -> BatchFeed:
        return layers.read_bronze_stream(
            self.spark, self.lake.bronze, self.lake.file_format
        )

    @property
    def credible(self) -> BatchFeed:
        return filter_future_events(self.bronze, self.max_ahead)

    @property
    def gold(self) -> BatchFeed:
        files.require_path(
            self.spark, self.lake.gold, "gold table", "Run the live job first."
        )
        file_format = self.lake.file_format
        return BatchFeed(
            layers.gold_table(self.spark, self.lake.gold, file_format=file_format)
        )

    @property
    def admitted(self) -> BatchFeed:
        files.require_path(
            self.spark, self.lake.admitted, "scored traffic", "Run the live job first."
        )
        return scoring.read_admitted_stream(self.spark, self.lake.admitted)

    @property
    def outcomes(self) -> DataFrame:
        if self.outcomes_path is None:
            raise MissingInputError("Attribution needs a folder of outcome reports.")
        return read_outcome_stream(self.spark, self.outcomes_path)


def run_side_tables(
    spark: SparkSession,
    lake: Lakehouse,
    table_names: Sequence[str],
    model_dir: str,
    version: str = DEFAULT_VERSION,
    demo: bool = False,
    interval: str | None = None,
    outcomes_path: str | None = None,
    max_ahead: timedelta | None = None,
) -> list[Query]:
    """Update the named `SIDE_TABLES` once, or continuously if a trigger ``interval`` is given.

    ``max_ahead`` protects the ``abandoned_carts`` and ``visits`` watermarks from future-dated
    events, as it does for gold. ``closed_decisions`` and ``late_events`` use gold's watermark.
    """
    inputs = _Inputs(spark, lake, model_dir, version, demo, outcomes_path, max_ahead)
    with query_group(wait=interval is None) as queries:
        for name in table_names:
            if (table := SIDE_TABLES[name]).write:
                sources = (getattr(inputs, input_name) for input_name in table.inputs)
                queries.append(table.write(*sources, lake.table(name), interval))
    return queries


def read_side_table(spark: SparkSession, lake: Lakehouse, name: str) -> DataFrame:
    """Read the current rows of one of the `SIDE_TABLES`."""
    table = SIDE_TABLES[name]
    path = lake.table(name) if table.write else lake.admitted
    files.require_path(
        spark, path, f"table {name}", "Run the live job and follow it first."
    )
    return table.read(spark, path)
