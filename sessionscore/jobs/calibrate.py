"""Calibration of a model's logged scores against observed purchase outcomes."""

from pyspark.sql import DataFrame

from sessionscore.learning.calibration import fit_calibration
from sessionscore.operators.evaluation import score_histogram
from sessionscore.sources.models import ModelStore


def run_calibration(
    decision_log: DataFrame, outcomes: DataFrame, store: ModelStore, version: str
) -> DataFrame:
    """Fit a score-to-purchase-rate mapping, save it with the model version, and reload it."""
    store.save_calibration(
        version, fit_calibration(score_histogram(decision_log, outcomes))
    )
    return store.load_calibration(version)
