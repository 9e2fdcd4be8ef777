"""Test that operators that shuffle return the same rows when executors lose their shuffle files."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from sessionscore.llm.byte_bpe import tokenizer_path
from sessionscore.llm.fingerprints import (
    fingerprint_documents,
    fit_term_weights,
    link_fingerprints,
)
from sessionscore.llm.language_model import score_documents, train_language_model
from sessionscore.llm.near_dedup import near_duplicate_groups
from sessionscore.llm.packing import pack_documents
from sessionscore.llm.queries import BYTE_BPE_FILE
from sessionscore.llm.substring_dedup import find_repeats
from sessionscore.llm.token_counts import count_tokens
from tests.compare import assert_same_rows, rows
from tests.llm import made_up

OPERATORS = {
    "token_counts": lambda df: count_tokens(df, tokenizer_path(BYTE_BPE_FILE), 500),
    "language_scores": lambda df: score_documents(df, train_language_model(df)),
    "near_duplicates": near_duplicate_groups,
    "repeats": find_repeats,
    "packing": lambda df: pack_documents(
        df, tokenizer_path(BYTE_BPE_FILE), 1, 256, 50_000
    ),
    "fingerprints": lambda df: link_fingerprints(
        fingerprint_documents(df, fit_term_weights(df))
    ),
}


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[set[int]]:
    """Repeatedly unregister all shuffle output. Yield a set filled with retried stage ids on exit.

    Each job loses its shuffle output at most once, so Spark never exhausts its stage attempts.
    """
    status_tracker = spark.sparkContext.statusTracker()
    retried_stage_ids = set()
    stop_event = Event()
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()

    def inject_shuffle_loss() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(0.002):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids |= active_job_ids | set(
                    status_tracker.getActiveJobsIds()
                )
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
    for job in filter(None, map(status_tracker.getJobInfo, future.result())):
        stages = filter(None, map(status_tracker.getStageInfo, job.stageIds))
        retried_stage_ids.update(
            stage.stageId for stage in stages if stage.currentAttemptId
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_file_loss(spark, as_if_huge, name):
    base_text = made_up.generate_text(7, 300)
    duplicate_texts = [base_text] * 60 + [
        f"{base_text} {number}" for number in range(20)
    ]
    docs_df = made_up.table(
        spark, made_up.edge_case_docs() + made_up.assign_doc_ids(duplicate_texts)
    )
    expected = rows(OPERATORS[name](docs_df))
    with losing_shuffle_files(spark) as retried_stage_ids:
        actual = rows(OPERATORS[name](docs_df))
    assert retried_stage_ids
    assert_same_rows(actual, expected)
