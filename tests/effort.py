"""Helpers for measuring Spark shuffle and input metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the local executor while ``action`` runs."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files across all stages that ``action`` runs."""
    sc = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        job = spark.sparkContext._jsc.parallelize([0], 1).countAsync()
        job.get()
        sc.listenerBus().waitUntilEmpty()
        return (
            spark.sparkContext.statusTracker().getJobInfo(job.jobIds()[0]).stageIds[0]
        )

    first_stage_id = run_marker_stage()
    action()
    stage_ids = range(first_stage_id, run_marker_stage())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
