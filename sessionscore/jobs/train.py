"""Train a model offline from the history CSV and save it."""

from pyspark.sql import DataFrame, SparkSession

from sessionscore.learning.embeddings import train_embeddings
from sessionscore.learning.intent import train_intent_model
from sessionscore.operators.events import clean_history
from sessionscore.operators.features import training_examples
from sessionscore.sources.history import read_event_csv
from sessionscore.sources.models import DEFAULT_VERSION, ModelStore
from sessionscore.sources.schemas import WEIGHTS
from sessionscore.sources.scratch import materialize, create_small_df

SUMMARY_SCHEMA = f"vocabulary_size bigint, examples bigint, positives bigint, {WEIGHTS}, log_loss double"


def run_training(
    spark: SparkSession,
    history_csv: str,
    model_dir: str,
    version: str = DEFAULT_VERSION,
    multiline: bool = False,
) -> DataFrame:
    """Train product vectors, fit the purchase model on them, save both and return a summary row.

    Unless the history contains both purchasing and non-purchasing sessions, the version is saved
    without weights and cannot be used for scoring.
    """
    # Training reads the events several times, so materialize them to avoid costly CSV reparsing.
    events = materialize(
        clean_history(read_event_csv(spark, history_csv, multiline)), "history"
    )
    vectors = materialize(train_embeddings(events), "vectors")
    examples = training_examples(events, vectors).select(
        "energy", "cart_value", "label"
    )
    fit = train_intent_model(materialize(examples, "examples"))
    ModelStore(spark, model_dir).save(version, vectors, fit.weights)
    return create_small_df(
        spark, [{"vocabulary_size": vectors.count(), **fit.summary()}], SUMMARY_SCHEMA
    )
