"""Bucket, lead and depth audit reports over all input rows, including revisions and duplicates."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.functions.scoring import SCORE_SCALE, score_to_fixed_point
from sessionscore.operators.decisions import filter_bucket
from sessionscore.operators.skew import with_running_aggregate
from sessionscore.sources.scratch import materialize

TOP_LEADS = 5


def _bucket_order() -> list[Column]:
    return [F.desc("row_count"), F.asc("intent_bucket")]


def _lead_order() -> list[Column]:
    tiebreakers = (
        "window_start",
        "user_session",
        "depth",
        "next_best_action",
        "window_end",
    )
    return [F.desc("intent_score"), *map(F.asc, tiebreakers)]


def _aggregate_totals(gold: DataFrame, *keys: str) -> DataFrame:
    fixed_point_sum = F.sum(score_to_fixed_point("intent_score")).alias("points")
    return gold.groupBy(*keys).agg(F.count("*").alias("row_count"), fixed_point_sum)


def _roll_up_totals(totals: DataFrame, key: str) -> DataFrame:
    return totals.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in ("row_count", "points"))
    )


def _mean_scores(depth_totals: DataFrame) -> DataFrame:
    """Compute mean scores with integer arithmetic, because exact rounding ties are common."""
    fixed_point_mean = F.expr("(2 * points + row_count) div (2 * row_count)")
    return depth_totals.select(
        "depth", (fixed_point_mean / SCORE_SCALE).alias("avg_score")
    )


def bucket_distribution(gold: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each intent bucket present in the input."""
    return _aggregate_totals(gold, "intent_bucket").drop("points")


def bucket_report(gold: DataFrame) -> DataFrame:
    """Return `bucket_distribution` sorted by descending row count."""
    return bucket_distribution(gold).orderBy(*_bucket_order())


def top_leads(gold: DataFrame, k: int = TOP_LEADS) -> DataFrame:
    """Return the ``k`` highest-scoring ``HIGH`` rows. A session may appear more than once."""
    leads = filter_bucket(gold).select(
        "window_start",
        "window_end",
        "user_session",
        "depth",
        "intent_score",
        "next_best_action",
    )
    return leads.orderBy(*_lead_order()).limit(k)


def score_by_depth(gold: DataFrame) -> DataFrame:
    """Return the mean score per depth, rounded half-up to four decimal places."""
    return _mean_scores(_aggregate_totals(gold, "depth"))


def depth_report(gold: DataFrame) -> DataFrame:
    """Return `score_by_depth` sorted by ascending depth."""
    return score_by_depth(gold).orderBy("depth")


def audit_report(gold: DataFrame) -> DataFrame:
    """Union all three reports, with ``place`` as the row number within each ``report``.

    The gold table is scanned twice: once for totals by bucket and depth, and once for the leads.
    """
    totals = materialize(
        _aggregate_totals(gold, "intent_bucket", "depth"), "audit-totals"
    )
    buckets = _roll_up_totals(totals, "intent_bucket").drop("points")
    buckets = buckets.withColumn(
        "place", F.row_number().over(Window.orderBy(*_bucket_order()))
    )
    leads = top_leads(gold).withColumn(
        "place", F.row_number().over(Window.orderBy(*_lead_order()))
    )
    depths = _mean_scores(_roll_up_totals(totals, "depth"))
    depths = with_running_aggregate(depths, "place", F.sum, F.lit(1), [], ["depth"])
    reports = {
        "buckets": buckets,
        "leads": leads.withColumnRenamed("intent_score", "score"),
        "depths": depths.withColumnRenamed("avg_score", "score"),
    }
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumn("report", F.lit(name)) for name, df in reports.items()),
    )
    return combined.select(*dict.fromkeys(["report", "place", *combined.columns]))
