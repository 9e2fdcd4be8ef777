"""Tests for the size of the Arrow batches passed to Python tasks."""

import pytest

from sessionscore.llm.tasks import TARGET_BATCH_BYTES, map_batches
from tests.compare import rows

TEXT_BYTES = 2**16


@pytest.mark.parametrize("chosen", [None, 4 * TARGET_BATCH_BYTES])
def test_batch_size_defaults_to_target_unless_configured(spark, configure, chosen):
    if chosen:
        configure("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        f"rpad(id, {TEXT_BYTES}, 'x') AS text"
    )
    counts_df = map_batches(
        texts_df, lambda batches: ({"n": [len(b)]} for b in batches), "n long"
    )
    sizes = [n * TEXT_BYTES for (n,) in rows(counts_df)]
    assert sum(sizes) == 200 * TEXT_BYTES
    assert max(sizes) == pytest.approx(chosen or TARGET_BATCH_BYTES, abs=TEXT_BYTES)
