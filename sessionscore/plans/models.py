"""Queries that train, publish and inspect product embeddings and purchase models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.jobs import retrain
from sessionscore.jobs.train import run_training
from sessionscore.learning import (
    alignment,
    clusters,
    embeddings,
    intent,
    neighbours,
    prediction,
)
from sessionscore.operators.features import training_examples
from sessionscore.plans import sql
from sessionscore.sources.models import DEFAULT_VERSION, ModelStore
from sessionscore.sources.recorded import (
    DEPLOYED,
    PROPOSED,
    VECTOR_TABLES,
    publish_recorded_models,
    read_table,
    read_tables,
    read_weights,
)
from sessionscore.sources.replay import replay_csv
from sessionscore.sources.schemas import VECTORS, WEIGHTS
from sessionscore.sources.scratch import (
    create_empty_df,
    materialize,
    create_scratch_dir,
)


def _create_scratch_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, create_scratch_dir(spark, "models"))


def _read_history_and_vectors(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "event_history", "product_vectors")


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the event history CSV and return its summary."""
    csv_path = replay_csv(read_table(spark, data_dir, "event_history"), "gzip")
    return run_training(
        spark, csv_path, _create_scratch_store(spark).path, multiline=True
    )


def train_product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train product embeddings on the event history and save them as a model version."""
    history = read_table(spark, data_dir, "event_history")
    vectors = materialize(embeddings.train_embeddings(history), "vectors")
    _create_scratch_store(spark).save(DEFAULT_VERSION, vectors)
    return vectors


def train_intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the weights on the deployed vectors and return each training session's probability."""
    history, vectors = _read_history_and_vectors(spark, data_dir)
    return retrain.run_retraining(
        history, vectors, _create_scratch_store(spark), f"{DEPLOYED}-retrained"
    )


def converged_intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase model's converged coefficients and their standard errors."""
    examples = training_examples(*_read_history_and_vectors(spark, data_dir)).select(
        "energy", "cart_value", "label"
    )
    return intent.coefficient_table(materialize(examples, "examples"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate with a time-based split: train on earlier sessions and test on later ones."""
    return intent.evaluate_holdout(*_read_history_and_vectors(spark, data_dir))


def tune_cart_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the cart event weight against alternative values."""
    return intent.tune_cart_weight(*_read_history_and_vectors(spark, data_dir))


def train_window_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save weights for the one-minute serving features, including depth."""
    history, vectors = _read_history_and_vectors(spark, data_dir)
    return retrain.run_window_training(
        history, vectors, _create_scratch_store(spark), f"{DEPLOYED}-window"
    )


def refit_from_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save weights on labelled live sessions and compare them with the deployed weights."""
    inputs = read_tables(
        spark, data_dir, "stream_events", "action_outcomes", "product_vectors"
    )
    deployed_weights = read_weights(spark, data_dir, DEPLOYED).get(DEPLOYED)
    return retrain.run_refit(
        *inputs, deployed_weights, _create_scratch_store(spark), f"{DEPLOYED}-refit"
    )


PUBLISH_MODEL_SQL = f"""
SELECT model_version, word, vector, {sql.l1_norm("vector")} AS energy, energy_w, cart_price_w, intercept
FROM (SELECT '{DEPLOYED}' AS model_version, * FROM product_vectors
      UNION ALL SELECT '{PROPOSED}', * FROM candidate_vectors)
JOIN model_weights USING (model_version)
"""


def publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deployed and proposed models and return their reloaded vectors and weights."""
    store = publish_recorded_models(spark, data_dir, DEPLOYED, PROPOSED)
    model_rows = create_empty_df(
        spark, f"model_version string, {VECTORS}, energy double, {WEIGHTS}"
    )
    for model in map(store.load, store.versions()):
        model_rows = model_rows.union(
            model.vectors.select(
                F.lit(model.version), "*", *intent.weight_columns(model.weights)
            )
        )
    return model_rows


def refresh_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the deployed embeddings on live events and save them as a new version."""
    raw_events, vectors = read_tables(
        spark, data_dir, "stream_events", "product_vectors"
    )
    return retrain.run_refresh(
        raw_events, vectors, None, _create_scratch_store(spark), f"{DEPLOYED}-refreshed"
    )


def cold_start_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build provisional embeddings for live products missing from the deployed model."""
    return embeddings.cold_start_vectors(
        *read_tables(spark, data_dir, "stream_events", "product_vectors")
    )


def embedding_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-product drift between the deployed and proposed embeddings."""
    return alignment.compute_version_drift(
        *read_tables(spark, data_dir, "product_vectors", "candidate_vectors")
    )


def next_product_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each embedding version's next-product accuracy with a popularity baseline."""
    vectors_by_version = {
        version: read_table(spark, data_dir, table)
        for version, table in VECTOR_TABLES.items()
    }
    stream_events, history = read_tables(
        spark, data_dir, "stream_events", "event_history"
    )
    return prediction.next_product_accuracy(stream_events, history, vectors_by_version)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's ten nearest neighbours using the deployed embeddings."""
    return neighbours.similar_products(read_table(spark, data_dir, "product_vectors"))


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into twenty clusters using the deployed embeddings."""
    return clusters.product_clusters(read_table(spark, data_dir, "product_vectors"))
