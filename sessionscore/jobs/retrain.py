"""Jobs that retrain either a model's weights or its vectors, leaving the other unchanged.

Each job saves a complete version that the live job can load, without modifying other versions.
If the examples do not contain both classes, no model is fitted or saved.
"""

import logging

from pyspark.sql import DataFrame

from sessionscore.functions.scoring import Weights
from sessionscore.learning import intent
from sessionscore.learning.embeddings import refresh_embeddings
from sessionscore.learning.logistic import WINDOW_TERMS, FitResult, fit_model
from sessionscore.operators.features import (
    session_features,
    training_examples,
    window_examples,
)
from sessionscore.sources.models import ModelStore
from sessionscore.sources.schemas import WEIGHTS
from sessionscore.sources.scratch import materialize, create_small_df

logger = logging.getLogger(__name__)

_COUNTS_SCHEMA = "examples bigint, positives bigint"
WINDOW_SUMMARY_SCHEMA = f"{_COUNTS_SCHEMA}, depth_w double, {WEIGHTS}, log_loss double"
REFIT_SUMMARY_SCHEMA = f"{_COUNTS_SCHEMA}, old_loss double, new_loss double, {WEIGHTS}"


def _save_if_fitted(
    store: ModelStore, version: str, vectors: DataFrame, fit: FitResult
) -> None:
    if fit.weights:
        store.save(version, vectors, fit.weights)
    else:
        logger.warning(
            "The examples lack one of the two labels; version %s is not saved", version
        )


def run_retraining(
    history: DataFrame, vectors: DataFrame, store: ModelStore, version: str
) -> DataFrame:
    """Fit new weights on the given vectors and return training sessions with their predictions."""
    examples = materialize(
        training_examples(history, vectors).drop("depth"), "examples"
    )
    fit = intent.train_intent_model(examples)
    _save_if_fitted(store, version, vectors, fit)
    return intent.with_probability(examples, fit.weights).select(
        "user_session",
        "energy",
        "cart_value",
        "label",
        "probability",
        *intent.weight_columns(fit.weights),
    )


def run_window_training(
    history: DataFrame, vectors: DataFrame, store: ModelStore, version: str
) -> DataFrame:
    """Fit weights on the one-minute serving features, including depth, and return a summary."""
    examples = materialize(window_examples(history, vectors), "examples")
    fit = fit_model(examples, terms=WINDOW_TERMS)
    _save_if_fitted(store, version, vectors, fit)
    return create_small_df(history.sparkSession, [fit.summary()], WINDOW_SUMMARY_SCHEMA)


def run_refit(
    raw_events: DataFrame,
    outcomes: DataFrame,
    vectors: DataFrame,
    old_weights: Weights | None,
    store: ModelStore,
    version: str,
) -> DataFrame:
    """Fit weights on live sessions with reported outcomes and summarize old and new log loss."""
    examples = intent.label_with_outcomes(
        session_features(raw_events, vectors), outcomes
    )
    examples = materialize(examples.drop("user_session"), "examples")
    fit = fit_model(examples)
    _save_if_fitted(store, version, vectors, fit)
    old_loss = (
        intent.mean_log_loss(examples, old_weights)
        if old_weights and fit.weights
        else None
    )
    summary = fit.summary() | {"old_loss": old_loss, "new_loss": fit.log_loss}
    return create_small_df(raw_events.sparkSession, [summary], REFIT_SUMMARY_SCHEMA)


def run_refresh(
    raw_events: DataFrame,
    vectors: DataFrame,
    weights: Weights | None,
    store: ModelStore,
    version: str,
) -> DataFrame:
    """Fine-tune the vectors on new events, save them with the existing weights and return them."""
    refreshed = refresh_embeddings(raw_events, vectors)
    store.save(version, refreshed, weights)
    return refreshed
