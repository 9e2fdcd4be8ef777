"""Audit job for the gold table."""

from pyspark.sql import DataFrame, SparkSession

from sessionscore.operators.audit import audit_report
from sessionscore.operators.changelog import final_decisions
from sessionscore.sources.tables import PARQUET
from sessionscore.streaming.layers import read_gold


def run_audit(
    spark: SparkSession,
    gold_path: str,
    final_only: bool = False,
    file_format: str = PARQUET,
) -> DataFrame:
    """Report the bucket distribution, top leads and mean score by depth from one table snapshot.

    All revisions are included by default. Set ``final_only`` to exclude superseded ones.
    """
    gold_df = read_gold(spark, gold_path, file_format)
    return audit_report(final_decisions(gold_df) if final_only else gold_df)
