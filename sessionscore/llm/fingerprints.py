"""64-bit SimHash document fingerprints and near-duplicate search, in pure Spark SQL.

Each fingerprint bit is the IDF-weighted majority of that bit across the hashes of a text's distinct
words. The fraction of matching bits in two fingerprints estimates ``1 - angle / pi`` for the angle
between the texts (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002):
1 for identical texts and about 0.5 for unrelated ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscore.llm.components import distinct_fingerprints, fingerprint_classes
from sessionscore.llm.hamming import (
    BITS,
    BUCKET_ROWS,
    block_masks,
    find_close_pairs,
    hamming_distance,
)
from sessionscore.llm.rows import (
    lookup_table,
    select_exact,
    hash_slot,
    select_texts,
    split_words,
)
from sessionscore.llm.storage import materialize, working_tables
from sessionscore.operators.skew import lookup_join

RADIUS = 3
SLOT_BITS = 16


@dataclass(frozen=True)
class TermWeights:
    """Term weights for each of the ``2 ** bits`` hash slots."""

    bits: int
    weights: list[int]


def _hash_terms(text_col: str) -> Column:
    return F.array_distinct(
        F.transform(split_words(F.lower(text_col)), lambda word: F.xxhash64(word))
    )


def fit_term_weights(docs: DataFrame, bits: int = SLOT_BITS) -> TermWeights:
    """Compute base-2 IDF weights over all rows, rounded to integers with a minimum of 1.

    Terms are counted by hash slot, so at most ``2 ** bits`` totals are collected to the driver.
    Fingerprints are comparable only if they were computed with the same weights.
    """
    terms = select_texts(docs).select(F.explode(_hash_terms("text")).alias("term"))
    doc_freqs = dict(terms.groupBy(hash_slot("term", bits)).count().collect())
    n_docs = docs.count()
    inverse_freqs = (
        (n_docs + 1) / (doc_freqs.get(slot, 0) + 1) for slot in range(2**bits)
    )
    return TermWeights(
        bits, [max(round(math.log2(ratio)), 1) for ratio in inverse_freqs]
    )


def fingerprint_documents(
    docs: DataFrame, weights: TermWeights, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the small pass-through columns in ``carry`` and ``fingerprint`` per row.

    Hashing is case-insensitive. Tied bits are set to 0, so text that is null or has no words gets
    fingerprint 0. Duplicate rows and rows with null ids are preserved. Weights are aggregated
    map-side, so only their sums are shuffled.
    """
    passthrough_cols = [f"carried_{i}" for i in range(len(carry))]
    texts = select_texts(docs, *carry).toDF("doc_id", "text", *passthrough_cols)
    group_cols = ["doc_id", "text_hash", *passthrough_cols]
    terms = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .select(
            *group_cols, F.posexplode_outer(_hash_terms("text")).alias("place", "term")
        )
        .withColumn(
            "weight", lookup_table(weights.weights)[hash_slot("term", weights.bits)]
        )
    )
    bit_weights = [
        F.sum(F.getbit("term", F.lit(bit)) * F.col("weight"))
        for bit in reversed(range(BITS))
    ]
    # Duplicate rows scale all sums equally, so they do not affect the fingerprint.
    weight_sums = terms.groupBy(*group_cols).agg(
        F.array(*bit_weights).alias("ayes"),
        F.sum("weight").alias("cast"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("copies"),
    )
    fingerprint = F.aggregate(
        "ayes",
        F.lit(0).cast("long"),
        lambda acc, weight: F.shiftleft(acc, 1)
        + F.when(2 * weight > F.col("cast"), 1).otherwise(0),
    )
    return (
        weight_sums.withColumn("fingerprint", fingerprint)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", *passthrough_cols, "fingerprint")
        .toDF("doc_id", *carry, "fingerprint")
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints."""
    return 1 - hamming_distance(left, right) / BITS


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return the neighbour count and cluster id for each distinct ``fingerprint``.

    ``n_links`` is the number of other rows within the Hamming radius of a document with that
    fingerprint, including exact matches and duplicate rows. ``class_id`` is the minimum ``doc_id``
    in the connected component, or null if all its ids are null. Null fingerprints are dropped.
    """
    non_null_df = select_exact(fingerprints, "doc_id", "fingerprint").filter(
        F.isnotnull("fingerprint")
    )
    with working_tables(
        fingerprints.sparkSession, "fingerprint-links"
    ) as materialize_result:
        distinct_df = distinct_fingerprints(non_null_df)
        edges = materialize(
            find_close_pairs(distinct_df, radius, block_masks, bucket_rows), "links"
        )
        symmetric_edges = edges.union(edges.select("right", "left")).toDF(
            "fingerprint", "other"
        )
        copy_counts = distinct_df.select(F.col("fingerprint").alias("other"), "copies")
        neighbours = lookup_join(symmetric_edges, copy_counts, ["other"]).groupBy(
            "fingerprint"
        )
        neighbours = neighbours.agg(F.sum("copies").alias("near"))
        clusters = fingerprint_classes(distinct_df, edges)
        joined = distinct_df.join(neighbours, "fingerprint", "left").join(
            clusters, "fingerprint", "left"
        )
        return materialize_result(
            joined.select(
                "fingerprint",
                (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
                F.coalesce("class_id", "first_id").alias("class_id"),
            )
        )
