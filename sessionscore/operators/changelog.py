"""Views of the gold changelog, which stores every revision of each per-minute decision.

A higher ``batch_id`` is a later revision. Rows with the same key and batch are duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.functions.scoring import (
    ACTIONS,
    BUCKETS,
    bucket_name,
    bucket_rank,
    intent_bucket,
    next_best_action,
)
from sessionscore.functions.statistics import fraction_of_total
from sessionscore.operators.decisions import DECISION_KEY
from sessionscore.operators.events import drop_null_sessions
from sessionscore.operators.skew import with_lagged_values

SESSION_DECISION_SCHEMA = (
    "user_session string, window_start timestamp, batch_id bigint, intent_score double, "
    "intent_bucket string, next_best_action string, peak_score double, first_window timestamp"
)
_CURRENT_DECISION_COLUMNS = (
    "window_start",
    "batch_id",
    "intent_score",
    "intent_bucket",
    "next_best_action",
)

_CATEGORICAL_VALUES = {"intent_bucket": BUCKETS, "next_best_action": ACTIONS}


def _last_value(column: str) -> Column:
    """Return the latest value, encoding categories as integers to avoid a sort aggregate."""
    if column not in _CATEGORICAL_VALUES:
        return F.max_by(column, "batch_id")
    categories = F.lit(list(_CATEGORICAL_VALUES[column]))
    position = F.max_by(
        F.array_position(categories, F.col(column)).cast("int"), "batch_id"
    )
    return F.get(categories, position - 1)


def latest_revisions(
    changelog: DataFrame, keys: tuple[str, ...], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``batch_id`` per key, with any ``extra_aggs`` appended."""
    latest_values = [
        _last_value(name).alias(name) for name in changelog.columns if name not in keys
    ]
    latest = changelog.groupBy(*keys).agg(*latest_values, *extra_aggs)
    return latest.select(*dict.fromkeys([*changelog.columns, *latest.columns]))


def final_decisions(changelog: DataFrame) -> DataFrame:
    """Return the latest decision for each minute and session."""
    return latest_revisions(changelog, DECISION_KEY)


def latest_decisions(changelog: DataFrame) -> DataFrame:
    """Return `final_decisions` with a ``revisions`` count. A retried batch counts once."""
    return latest_revisions(
        changelog, DECISION_KEY, F.count_distinct("batch_id").alias("revisions")
    )


def _with_bucket_rank(changelog: DataFrame) -> DataFrame:
    """Encode buckets as numeric ranks so Spark can use a hash aggregate instead of sorting."""
    return changelog.select(
        *DECISION_KEY, "batch_id", bucket_rank("intent_bucket").alias("rank")
    )


def as_session_decisions(changelog: DataFrame) -> DataFrame:
    """Convert each revision to a serving row, treating it as its session's only revision."""
    return drop_null_sessions(changelog).select(
        "user_session",
        *_CURRENT_DECISION_COLUMNS,
        F.col("intent_score").alias("peak_score"),
        F.col("window_start").alias("first_window"),
    )


def combine_session_decisions(rows: DataFrame) -> DataFrame:
    """Merge serving rows into one per session, with its current decision, peak and first window.

    The current decision is the latest revision of the most recent minute. Only min and max
    aggregates are used, so input order and duplicates do not affect the result.
    """
    return (
        rows.groupBy("user_session")
        .agg(
            F.max(F.struct(*_CURRENT_DECISION_COLUMNS)).alias("current"),
            F.max("peak_score").alias("peak_score"),
            F.min("first_window").alias("first_window"),
        )
        .select("user_session", "current.*", "peak_score", "first_window")
    )


def rule_violations(changelog: DataFrame) -> DataFrame:
    """Return one row per revision and violated rule. The result is empty for a valid changelog."""
    revision_key = [*DECISION_KEY, "batch_id"]
    revisions = changelog.groupBy(*revision_key).agg(
        F.bool_or(F.col("intent_bucket") != intent_bucket("intent_score")).alias(
            "wrong_bucket"
        ),
        F.bool_or(F.col("next_best_action") != next_best_action("intent_bucket")).alias(
            "wrong_action"
        ),
        F.max("depth").alias("depth"),
        F.count("*").alias("copies"),
    )
    revisions = with_lagged_values(
        revisions, "before", "depth", DECISION_KEY, ["batch_id"], 1, changelog
    )
    rules = {
        "wrong_bucket": F.col("wrong_bucket"),
        "wrong_action": F.col("wrong_action"),
        "depth_not_rising": F.col("depth") <= F.col("before")[0],
        "written_twice": F.col("copies") > 1,
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return revisions.select(
        *revision_key, F.explode(violations).alias("violation")
    ).filter(F.isnotnull("violation"))


def revision_bias(changelog: DataFrame) -> DataFrame:
    """Compute the bucket distribution of log rows, final decisions and sessions in one scan."""
    ranks = range(len(BUCKETS))
    rank = F.col("rank")
    by_decision = latest_revisions(
        _with_bucket_rank(changelog),
        DECISION_KEY,
        *(F.count_if(rank == r).alias(f"rows_{r}") for r in ranks),
    )
    by_session = by_decision.groupBy("user_session").agg(
        F.max(rank).alias("rank"),
        *(F.sum(f"rows_{r}").alias(f"rows_{r}") for r in ranks),
        *(F.count_if(rank == r).alias(f"finals_{r}") for r in ranks),
    )
    bucket_counts = [
        F.struct(F.lit(basis), F.lit(bucket), count)
        for r, bucket in enumerate(BUCKETS)
        for basis, count in (
            ("log_rows", F.sum(f"rows_{r}")),
            ("final_decisions", F.sum(f"finals_{r}")),
            ("sessions", F.count_if((rank == r) & F.isnotnull("user_session"))),
        )
    ]
    totals = by_session.agg(F.array(*bucket_counts).alias("cells")).select(
        F.inline("cells").alias("basis", "intent_bucket", "total")
    )
    return totals.filter(F.col("total") > 0).withColumn(
        "share", fraction_of_total("total", "basis")
    )


def bucket_transitions(changelog: DataFrame) -> DataFrame:
    """Count transitions from each bucket to the session's next active minute's bucket or ``END``."""
    # A session has at most 1,440 final decisions per day, regardless of its changelog row count.
    decisions = final_decisions(_with_bucket_rank(drop_null_sessions(changelog)))
    next_rank = F.lead("rank").over(
        Window.partitionBy("user_session").orderBy("window_start")
    )
    transitions = (
        decisions.select("rank", next_rank.alias("next"))
        .groupBy("rank", "next")
        .count()
    )
    return transitions.select(
        bucket_name("rank").alias("from_bucket"),
        F.coalesce(bucket_name("next"), F.lit("END")).alias("to_bucket"),
        F.col("count").alias("moves"),
        fraction_of_total("count", "rank").alias("probability"),
    )
