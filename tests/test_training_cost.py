"""Embedding training builds links on integer indices, so ID length barely affects shuffle size."""

from pyspark.sql import functions as F

from sessionscore.learning.embeddings import refresh_embeddings
from sessionscore.operators import sequences
from sessionscore.sources.recorded import read_table
from tests import made_up
from tests.compare import rows
from tests.effort import measure_shuffle_bytes


def test_embedding_refresh_does_not_shuffle_string_ids_per_link(spark, vectors):
    num_events = 20_000
    template_df = made_up.table(spark, [made_up.event("10:00:00")])
    # Use synthetic SHA-512 digests to simulate long session and product IDs.
    id_exprs = {
        "user_session": F.col("id") % 1_000,
        "product_id": F.pmod(F.hash("id"), F.lit(1_000)),
    }
    raw_df = spark.range(num_events, numPartitions=1).crossJoin(
        F.broadcast(template_df)
    )
    raw_df = raw_df.withColumns(
        {name: F.sha2(expr.cast("string"), 512) for name, expr in id_exprs.items()}
    )

    def run_refresh():
        assert len(rows(refresh_embeddings(raw_df, vectors, passes=1))) == 1_002

    assert 0 < measure_shuffle_bytes(spark, run_refresh) < 250 * num_events


def test_indexed_links_match_in_vocabulary_product_links(spark, data_dir):
    raw_df = read_table(spark, data_dir, "event_history")
    vocabulary_df = sequences.product_vocabulary(raw_df)
    index_df = sequences.index_vocabulary(vocabulary_df)
    word_by_index = dict(rows(index_df, "number", "word"))
    actual_links = [
        (word_by_index[a], word_by_index[b], n)
        for a, b, n in rows(sequences.indexed_links(raw_df, index_df, 5))
    ]
    expected_df = sequences.product_links(
        sequences.filter_to_vocabulary(raw_df, vocabulary_df), 5
    )
    assert actual_links and sorted(actual_links) == sorted(
        rows(expected_df.filter("word < neighbour"))
    )
