"""A purchase model that keeps learning from outcome reports, with one version per day."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionscore.functions.scoring import Weights
from sessionscore.functions.times import utc_date
from sessionscore.learning.logistic import fit_models
from sessionscore.operators.changelog import latest_revisions
from sessionscore.operators.evaluation import is_purchase_outcome
from sessionscore.sources.models import ModelStore
from sessionscore.sources.schemas import WEIGHTS
from sessionscore.sources.scratch import materialize, create_small_df
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming.carry import BatchStateStore
from sessionscore.streaming.runtime import for_each_batch

DAILY_FITS = (
    f"report_date date, examples bigint, positives bigint, {WEIGHTS}, log_loss double"
)

# Maximum number of dates fitted together in shared scans when processing a backlog of reports.
_DATES_PER_SCAN = 8

_REPORTS = "user_session string, day date, bought boolean"


def _fits_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/fits", DAILY_FITS)


@dataclass(frozen=True)
class DailyModelStore:
    """Model versions named ``<base>-<date>``, with their own weights and the vectors of ``base``."""

    store: ModelStore
    base: str

    def weights_before(self, day: date) -> Weights | None:
        pattern = rf"{re.escape(self.base)}-\d{{4}}-\d\d-\d\d"
        daily_versions = (
            name for name in self.store.versions() if re.fullmatch(pattern, name)
        )
        prev_version = max(
            (name for name in daily_versions if name < f"{self.base}-{day}"),
            default=None,
        )
        return self.store.load_weights(prev_version) if prev_version else None

    def save(self, day: date, weights: Weights) -> None:
        self.store.save(f"{self.base}-{day}", weights=weights, vectors_of=self.base)


def _build_training_examples(reports: DataFrame, features: DataFrame) -> DataFrame:
    """Return each reported session's features, report dates (``days``) and first purchase date."""
    sessions = reports.groupBy("user_session").agg(
        F.collect_set("day").alias("days"),
        F.min(F.when(F.col("bought"), F.col("day"))).alias("bought_on"),
    )
    return sessions.join(
        features.select("user_session", "energy", "cart_value"), "user_session"
    )


def _publish_daily_models(
    examples: DataFrame, days_to_fit: list[date], models: DailyModelStore
) -> Iterator[dict]:
    """Fit and save a model per date on point-in-time data, warm-starting from the last saved one."""
    reported_days = {
        day for (day,) in examples.select(F.explode("days")).distinct().collect()
    }
    days_to_fit = sorted(reported_days.intersection(days_to_fit))
    for offset in range(0, len(days_to_fit), _DATES_PER_SCAN):
        days = days_to_fit[offset : offset + _DATES_PER_SCAN]
        point_in_time_df = (
            examples.select("*", F.posexplode(F.lit(days)).alias("model", "day"))
            .filter(F.array_min("days") <= F.col("day"))
            .withColumn(
                "label", F.when(F.col("bought_on") <= F.col("day"), 1).otherwise(0)
            )
        )
        fits = fit_models(
            point_in_time_df, len(days), start=models.weights_before(days[0])
        )
        for day, fit in zip(days, fits):
            if fit.weights:
                models.save(day, fit.weights)
            yield {"report_date": day, **fit.summary()}


def train_from_outcomes(
    outcomes: DataFrame,
    features: DataFrame,
    models: DailyModelStore,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Follow outcome reports by ascending date, and save a model for each date that has some.

    ``features`` is a stored table of session features under the base version's vectors; reports
    of other sessions are ignored. A batch only appends its own reports. A date is fitted when a
    later one begins or, without an ``interval``, when the reports at hand are worked off. A label
    can turn positive days later, so a fit goes over all examples, from the last saved weights.
    """
    spark = outcomes.sparkSession
    reports = BatchTable(spark, f"{path}/reports", _REPORTS)
    state = BatchStateStore(spark, f"{path}/unfitted")

    def update_models(batch_df: DataFrame, batch_id: int) -> None:
        by_day = batch_df.filter(F.isnotnull("outcome")).groupBy(
            "user_session", utc_date("reported_at").alias("day")
        )
        reports.append(
            by_day.agg(F.bool_or(is_purchase_outcome()).alias("bought")), batch_id
        )
        pending_days = list(
            map(date.fromisoformat, state.notes(before=batch_id).get("days", []))
        )
        batch_days = (
            reports.read_batches([batch_id]).agg(F.collect_set("day")).first()[0]
        )
        days = sorted({*pending_days, *batch_days})
        completed_days = days[:-1] if days[-1:] != pending_days[-1:] else []
        days_to_fit = days if interval is None else completed_days
        if days_to_fit:
            examples = materialize(
                _build_training_examples(reports.read(), features), "examples"
            )
            summaries = create_small_df(
                spark, _publish_daily_models(examples, days_to_fit, models), DAILY_FITS
            )
            _fits_table(spark, path).append(summaries, batch_id)
        state.save(batch_id, days=list(map(str, days[len(days_to_fit) :])))

    return for_each_batch(outcomes, update_models, path, interval)


def read_daily_fits(spark: SparkSession, path: str) -> DataFrame:
    """Return the example counts, weights and log loss of each daily model."""
    return latest_revisions(_fits_table(spark, path).read(), ("report_date",)).drop(
        "batch_id"
    )
