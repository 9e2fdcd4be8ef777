"""Build per-session product sequences and co-occurrence counts for embedding training.

Events in a session are ordered by timestamp (invalid timestamps first), then by product ID to
break ties within a second.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.operators.events import (
    clean_history,
    drop_null_products,
    complete_events,
)
from sessionscore.operators.skew import (
    Transform,
    lookup_join,
    collect_sorted_lists,
    with_lagged_values,
    with_running_aggregate,
)
from sessionscore.sources.scratch import materialize

# Embedding training defaults: minimum events per product and context window size.
MIN_COUNT = 2
CONTEXT_WINDOW = 5

_SESSION_KEY = ["user_session"]
_ORDER_COLUMNS = ["event_ts", "product_id"]
_PAIR_KEY = ["product_a", "product_b"]

# Two independent hashes form a composite session key that is much smaller than the session ID.
_SESSION_HASH_COLUMNS = ["session_high", "session_low"]


def _product_interactions(raw_events: DataFrame) -> DataFrame:
    return clean_history(raw_events).select(*_SESSION_KEY, *_ORDER_COLUMNS)


def product_vocabulary(raw_events: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Count ``events`` per product (``word``), keeping products with at least ``min_count``."""
    grouped = drop_null_products(raw_events).groupBy(F.col("product_id").alias("word"))
    return grouped.agg(F.count("*").alias("events")).filter(
        F.col("events") >= min_count
    )


def session_sequences(raw_events: DataFrame) -> DataFrame:
    """Return one row per session with its full product sequence and the sequence length.

    The sequence must fit in a single row. Training uses `indexed_links`, which has no such limit.
    """
    collected = collect_sorted_lists(
        _product_interactions(raw_events), _SESSION_KEY, _ORDER_COLUMNS
    )
    sequences = collected.withColumnRenamed("list", "product_seq")
    return sequences.withColumn("events", F.size("product_seq").cast("bigint"))


def running_sequences(raw_events: DataFrame) -> DataFrame:
    """Return the products added and the cumulative sequence length per session and second.

    Repeating the full sequence in every row would be quadratic in the session length.
    """
    interactions = _product_interactions(raw_events)
    per_second = collect_sorted_lists(
        interactions, [*_SESSION_KEY, "event_ts"], ["product_id"]
    )
    per_second = per_second.withColumnRenamed("list", "new_products")
    return with_running_aggregate(
        per_second,
        "seen_count",
        F.sum,
        F.size("new_products"),
        _SESSION_KEY,
        ["event_ts"],
        interactions,
    )


def _cooccurrence_pairs(
    raw_events: DataFrame, context_size: int, session_transform: Transform
) -> DataFrame:
    """Generate each session's co-occurring product pairs and apply ``session_transform`` to them.

    Each row pairs two different products 1 to ``context_size`` positions apart, with the smaller
    ID in ``product_a``. Each event yields at most ``context_size`` pairs.
    """

    def build_pairs(interactions: DataFrame) -> DataFrame:
        neighbours = interactions.select(
            *_SESSION_KEY, "product_id", F.explode("before").alias("other")
        )
        return session_transform(
            neighbours.filter(F.col("other") != F.col("product_id")).select(
                *_SESSION_KEY,
                F.least("product_id", "other").alias("product_a"),
                F.greatest("product_id", "other").alias("product_b"),
            )
        )

    return with_lagged_values(
        _product_interactions(raw_events),
        "before",
        "product_id",
        _SESSION_KEY,
        _ORDER_COLUMNS,
        context_size,
        raw_events,
        build_pairs,
    )


def product_links(raw_events: DataFrame, context_size: int) -> DataFrame:
    """Count co-occurrences (``weight``) per ``word`` and ``neighbour``, in both directions."""
    counts = (
        _cooccurrence_pairs(
            raw_events, context_size, lambda pairs: pairs.select(*_PAIR_KEY)
        )
        .groupBy(*_PAIR_KEY)
        .count()
    )
    directed_pairs = F.stack(F.lit(2), *_PAIR_KEY, *reversed(_PAIR_KEY))
    return counts.select(
        directed_pairs.alias("word", "neighbour"), F.col("count").alias("weight")
    )


def index_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Assign each ``word`` an index (``number``) in sort order and materialize the result."""
    words = vocabulary.select("word").distinct()
    indexed = with_running_aggregate(
        words, "number", F.sum, F.lit(1), [], ["word"], vocabulary
    )
    return materialize(
        indexed.withColumn("number", F.col("number").cast("int")), "numbers"
    )


def indexed_links(
    raw_events: DataFrame, vocabulary_index: DataFrame, context_size: int
) -> DataFrame:
    """Compute undirected `product_links` using the indices from `index_vocabulary`.

    Each link appears once, with ``source`` less than ``target``. Out-of-vocabulary products are
    dropped before pairing. Sorting and counting shuffle only numeric values.
    """
    hashes = (
        F.xxhash64(F.lit(name), *_SESSION_KEY).alias(name)
        for name in _SESSION_HASH_COLUMNS
    )
    interactions = _product_interactions(raw_events).select(
        *hashes, "event_ts", F.col("product_id").alias("word")
    )
    indexed = lookup_join(interactions, vocabulary_index, ["word"]).drop("word")
    order_cols = ["event_ts", "number"]
    lagged = with_lagged_values(
        indexed,
        "before",
        "number",
        _SESSION_HASH_COLUMNS,
        order_cols,
        context_size,
        interactions,
    )
    pairs = lagged.select("number", F.explode("before").alias("other")).filter(
        "number != other"
    )
    packed_key = F.shiftleft(F.least("number", "other").cast("long"), 32) + F.greatest(
        "number", "other"
    )
    counts = pairs.groupBy(packed_key.alias("link")).count()
    return counts.select(
        F.shiftright("link", 32).cast("int").alias("source"),
        (F.col("link") % 2**32).cast("int").alias("target"),
        F.col("count").alias("weight"),
    )


def product_transition_counts(raw_events: DataFrame) -> DataFrame:
    """Count direct in-session transitions (``moves``) from ``source`` to a different ``target``.

    Only events with a session, a product and a valid timestamp are included.
    """
    interactions = complete_events(raw_events).select(*_SESSION_KEY, *_ORDER_COLUMNS)
    lagged = with_lagged_values(
        interactions,
        "before",
        "product_id",
        _SESSION_KEY,
        _ORDER_COLUMNS,
        counted_in=raw_events,
    )
    pairs = lagged.select(
        F.get("before", 0).alias("source"), F.col("product_id").alias("target")
    )
    transitions = pairs.filter(F.col("source") != F.col("target"))
    return transitions.groupBy("source", "target").agg(F.count("*").alias("moves"))


def filter_to_vocabulary(raw_events: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep events whose product appears in the vocabulary's ``word`` column."""
    product_ids = vocabulary.select(F.col("word").alias("product_id"))
    return lookup_join(raw_events, product_ids, ["product_id"], "left_semi")


def product_context_pairs(
    raw_events: DataFrame,
    context_size: int = CONTEXT_WINDOW,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Count co-occurrences and distinct sessions for each pair of vocabulary products."""
    vocabulary = materialize(product_vocabulary(raw_events, min_count), "vocabulary")
    session_pair_counts = _cooccurrence_pairs(
        filter_to_vocabulary(raw_events, vocabulary),
        context_size,
        lambda pairs: pairs.groupBy(*_SESSION_KEY, *_PAIR_KEY).count(),
    )
    return session_pair_counts.groupBy(*_PAIR_KEY).agg(
        F.sum("count").alias("pairs"), F.count("*").alias("sessions")
    )
