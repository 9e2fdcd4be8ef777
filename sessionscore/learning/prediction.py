"""Evaluation of product embeddings on next-product prediction within sessions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.statistics import total
from sessionscore.functions.vectors import dot
from sessionscore.learning import kernels
from sessionscore.operators.catalogue import normalize_vectors
from sessionscore.operators.sequences import (
    product_transition_counts,
    product_vocabulary,
)
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.scratch import materialize, create_small_df

TOP_PRODUCTS = 10

# Sampling this many transitions keeps the standard error of the hit rate below 0.004.
EVAL_SAMPLE_SIZE = 20_000

_ACCURACY_SCHEMA = "model_version string, moves bigint, covered bigint, hit_rate double, baseline_rate double"
_HASH_RANGE = 2**40


def _estimate_hit_rate(
    covered: DataFrame, num_covered: int, unit_vectors: DataFrame, k: int, judged: int
) -> float:
    """Estimate hit rate at ``k`` by ranking each sampled transition's target among all products.

    Pairs are sampled with probability proportional to their transition count, then weighted by
    that count divided by the probability. With at most ``judged`` transitions, every pair is
    included and the result is exact.
    """
    sample_prob = F.least(F.col("moves") * (judged / num_covered), F.lit(1.0))
    is_sampled = (
        F.pmod(F.xxhash64("source", "target"), F.lit(_HASH_RANGE))
        < sample_prob * _HASH_RANGE
    )
    sample = covered.filter(is_sampled).withColumn(
        "weight", F.col("moves") / sample_prob
    )
    for join_key in ("source", "target"):
        sample = unit_vectors.toDF(join_key, f"{join_key}_vector").join(
            F.broadcast(sample), join_key
        )
    target_similarity = dot("source_vector", "target_vector").alias("bar")
    queries = sample.select("source_vector", target_similarity, "weight").toArrow()

    count_closer = partial(
        kernels.count_closer,
        queries=kernels.to_matrix(queries["source_vector"]),
        bars=queries["bar"].to_numpy(),
    )
    partial_counts = unit_vectors.select("vector").mapInArrow(
        count_closer, "query long, closer long"
    )
    num_closer = (
        partial_counts.groupBy("query")
        .sum("closer")
        .toArrow()
        .sort_by("query")
        .column(1)
        .to_numpy()
    )
    target_ranks = num_closer - kernels.exceeds_with_tolerance(
        1.0, queries["bar"].to_numpy()
    )
    weights = queries["weight"].to_numpy()
    return min(float(weights[target_ranks < k].sum() / weights.sum()), 1.0)


def next_product_accuracy(
    raw_events: DataFrame,
    history: DataFrame,
    vectors_by_version: Mapping[str, DataFrame],
    k: int = TOP_PRODUCTS,
    judged: int = EVAL_SAMPLE_SIZE,
) -> DataFrame:
    """Return the fraction of transitions to one of the ``k`` nearest products, per model version.

    A transition is covered if both its products have a non-zero vector; others count as misses.
    ``baseline_rate`` is the hit rate of predicting the ``k`` most frequent products in ``history``.
    The baseline and counts are exact; ``hit_rate`` is estimated from about ``judged`` transitions.
    """
    transitions = materialize(product_transition_counts(raw_events), "moves")
    top_products = (
        product_vocabulary(history, 1).orderBy(F.desc("events"), "word").take(k)
    )
    baseline_hits = F.when(
        F.col("target").isin([row.word for row in top_products]), F.col("moves")
    )
    num_transitions, num_baseline_hits = transitions.agg(
        total("moves"), total(baseline_hits)
    ).first()

    report = []
    for version, vectors in vectors_by_version.items():
        unit_vectors = materialize(
            normalize_vectors(vectors).select("word", "vector"), "units"
        )
        covered = transitions
        vocabulary = unit_vectors.select("word")
        for join_key in ("source", "target"):
            covered = lookup_join(
                covered, vocabulary.toDF(join_key), [join_key], "left_semi", transitions
            )
        num_covered = covered.agg(total("moves")).first()[0]
        hits = (
            num_covered
            * _estimate_hit_rate(covered, num_covered, unit_vectors, k, judged)
            if num_covered
            else 0
        )
        row = {
            "model_version": version,
            "moves": num_transitions,
            "covered": num_covered,
        }
        if num_transitions:
            row |= {
                "hit_rate": hits / num_transitions,
                "baseline_rate": num_baseline_hits / num_transitions,
            }
        report.append(row)
    return create_small_df(raw_events.sparkSession, report, _ACCURACY_SCHEMA)
