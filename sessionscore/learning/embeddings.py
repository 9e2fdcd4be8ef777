"""Train and refresh product embeddings, and impute vectors for cold-start products."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.vectors import (
    cosine,
    l1_energy,
    l2_norm,
    scale_vector,
    vector_mean,
)
from sessionscore.learning.skipgram import run_gradient_descent, random_vector
from sessionscore.operators.catalogue import vector_width
from sessionscore.operators.events import (
    clean_history,
    drop_null_sessions,
    complete_events,
)
from sessionscore.operators.sequences import (
    CONTEXT_WINDOW,
    MIN_COUNT,
    product_links,
    product_vocabulary,
)
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.schemas import VECTORS
from sessionscore.sources.scratch import materialize, create_scratch_dir
from sessionscore.sources.tables import BatchTable

VECTOR_SIZE = 32
SEED = 17

# Epochs over all product links, for training from scratch and for fine-tuning.
PASSES = 8
REFRESH_PASSES = 3

# Update damping for new and deployed vectors, as an equivalent number of co-occurrences.
_NEW_INERTIA = 200.0
_DEPLOYED_INERTIA = 5_000.0

# Maximum step size: absolute for new vectors, a fraction of the L2 norm for deployed ones.
_NEW_MAX_STEP = 0.5
_DEPLOYED_MAX_STEP = 0.12


def train_embeddings(
    raw_events: DataFrame,
    vector_size: int = VECTOR_SIZE,
    context_window: int = CONTEXT_WINDOW,
    min_count: int = MIN_COUNT,
    passes: int = PASSES,
    seed: int = SEED,
) -> DataFrame:
    """Train skip-gram embeddings, treating sessions as sentences.

    The result has ``word``, ``events`` and ``vector`` columns. A vector's norm is also learned and
    grows with the evidence for its direction. The same events and seed produce the same vectors on
    any cluster, up to rounding. Runtime is linear in ``passes``.
    """
    vocabulary = materialize(product_vocabulary(raw_events, min_count), "vocabulary")
    initial_vectors = vocabulary.withColumn("vector", random_vector(vector_size, seed))
    update_limits = {"inertia": F.lit(_NEW_INERTIA), "max_step": F.lit(_NEW_MAX_STEP)}
    return materialize(
        run_gradient_descent(
            raw_events,
            initial_vectors.withColumns(update_limits),
            context_window,
            passes,
            seed,
        ),
        "vectors",
    )


def refresh_embeddings(
    raw_events: DataFrame,
    deployed_vectors: DataFrame,
    context_window: int = CONTEXT_WINDOW,
    min_count: int = MIN_COUNT,
    passes: int = REFRESH_PASSES,
    seed: int = SEED,
) -> DataFrame:
    """Fine-tune the deployed vectors on new events and add vectors for new products.

    The embedding space is preserved. To keep the deployed weights valid, known products retain
    their exact energy and new products get the mean energy of the known ones. ``status`` is
    ``added``, ``updated`` or ``unchanged`` (no new events); ``cosine_to_old`` is the cosine
    similarity between a known product's refreshed and deployed vectors.
    """
    dim = vector_width(deployed_vectors)
    mean_energy = deployed_vectors.agg(F.avg(l1_energy("vector"))).first()[0]
    if mean_energy is None:
        dim, mean_energy = VECTOR_SIZE, 1.0

    # Events with a null session are unrelated, so their order carries no co-occurrence signal.
    events = clean_history(drop_null_sessions(raw_events))
    is_known = F.isnotnull("old")
    products = materialize(
        deployed_vectors.select("word", F.col("vector").alias("old"))
        .join(product_vocabulary(events, 1), "word", "full")
        .filter(is_known | (F.col("events") >= min_count)),
        "products",
    )
    initial_vectors = products.withColumns(
        {
            "vector": F.coalesce("old", random_vector(dim, seed)),
            "inertia": F.when(is_known, _DEPLOYED_INERTIA).otherwise(_NEW_INERTIA),
            "max_step": F.when(is_known, _DEPLOYED_MAX_STEP * l2_norm("old")).otherwise(
                _NEW_MAX_STEP
            ),
        }
    )
    trained = run_gradient_descent(
        events, initial_vectors, context_window, passes, seed
    ).withColumn("energy", F.coalesce(l1_energy("old"), F.lit(mean_energy)))
    scale_factor = F.coalesce(
        F.try_divide(F.col("energy"), l1_energy("vector")), F.lit(1.0)
    )
    status = (
        F.when(~is_known, "added")
        .when(F.isnull("events"), "unchanged")
        .otherwise("updated")
    )
    refreshed = trained.select(
        "word",
        status.alias("status"),
        F.coalesce("events", F.lit(0)).alias("events"),
        scale_vector("vector", scale_factor).alias("vector"),
        "energy",
        cosine("vector", "old").alias("cosine_to_old"),
    )
    return materialize(refreshed, "vectors")


def _materialize_unresolved_links(links: DataFrame, resolved: DataFrame) -> DataFrame:
    """Materialize the links whose ``word`` is not in ``resolved``."""
    return materialize(
        lookup_join(links, resolved.select("word"), ["word"], "left_anti"), "links"
    )


def cold_start_vectors(raw_events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Impute provisional vectors for products that have none, using their session neighbours.

    Vectors propagate breadth-first. A product gets the link-weighted mean of its neighbours as soon
    as any of them has a vector; ``found_in_round`` records that hop. Only products resolved in the
    previous hop (the frontier) can contribute. Unreachable products get nulls.
    """
    spark = raw_events.sparkSession
    dim = vector_width(vectors)
    events = complete_events(raw_events)
    imputed_table = BatchTable(spark, create_scratch_dir(spark, "cold-start"), VECTORS)
    links = _materialize_unresolved_links(product_links(events, 1), vectors)
    frontier = vectors
    for hop in count(1):
        neighbour_vectors = frontier.select(F.col("word").alias("neighbour"), "vector")
        frontier_links = lookup_join(links, neighbour_vectors, ["neighbour"])
        means = frontier_links.groupBy("word").agg(
            vector_mean("vector", dim, "weight").alias("vector")
        )
        # Links are symmetric, so a revisited product was resolved at most two hops ago.
        recently_resolved = imputed_table.read_batches([hop - 2, hop - 1])
        if not imputed_table.append(
            means.join(recently_resolved, "word", "left_anti"), hop
        ):
            break
        frontier = imputed_table.read_batches([hop])
        # Most products are resolved early, so prune the links after 1, 2, 4, 8, ... hops.
        if hop.bit_count() == 1:
            links = _materialize_unresolved_links(links, imputed_table.read())

    products = events.select(F.col("product_id").alias("word")).distinct()
    cold_start_products = products.join(vectors, "word", "left_anti")
    return cold_start_products.join(imputed_table.read(), "word", "left").select(
        F.col("word").alias("product_id"),
        F.col("batch_id").cast("int").alias("found_in_round"),
        "vector",
        l1_energy("vector").alias("energy"),
    )
