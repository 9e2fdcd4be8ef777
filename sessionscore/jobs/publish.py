"""Import an externally trained model into the model store."""

from pyspark.sql import SparkSession

from sessionscore.functions.scoring import Weights
from sessionscore.sources import files
from sessionscore.sources.models import DEFAULT_VERSION, ModelStore


def run_publish(
    spark: SparkSession,
    vectors_path: str,
    weights_path: str,
    model_dir: str,
    version: str = DEFAULT_VERSION,
) -> None:
    """Save a Parquet table of vectors and a JSON file of weights as a model version.

    The table needs ``word`` and ``vector`` columns, with vectors as arrays or in MLlib's Word2Vec
    export format.
    """
    files.require_path(spark, vectors_path, "vector table", "Check the path.")
    files.require_path(spark, weights_path, "file of weights", "Check the path.")
    weights = Weights(**files.read_json(spark, weights_path))
    ModelStore(spark, model_dir).save(
        version, spark.read.parquet(vectors_path), weights
    )
