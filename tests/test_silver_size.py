"""Test that product vectors repeated in silver do not take their full size on disk per row."""

import numpy as np

from sessionscore.sources.schemas import SILVER
from sessionscore.sources.tables import BatchTable
from sessionscore.streaming.layers import enrich_events
from tests import made_up


def test_repeated_vectors_compress_on_disk(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(2_000, 256))
    vectors_df = made_up.vector_table(
        spark, {str(i): row for i, row in enumerate(matrix)}
    )
    events = [made_up.event("10:00:00", product=str(i)) for i in range(len(matrix))] * 5
    silver = BatchTable(spark, str(tmp_path), SILVER)
    silver.append(
        enrich_events(made_up.table(spark, events).coalesce(1), vectors_df), 0
    )
    assert silver.read().count() == len(events)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
        < 2 * matrix.nbytes
    )
