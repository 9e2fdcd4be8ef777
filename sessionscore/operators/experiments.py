"""A/B testing of interventions: arm assignment and per-arm metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.functions.statistics import hash_bucket, total
from sessionscore.operators.evaluation import is_purchase_outcome
from sessionscore.operators.events import drop_null_sessions
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.scratch import materialize

CONTROL = "control"
TRIALS = ("discount_trial", "email_trial")
TRIAL_ARMS = (CONTROL, "treatment")


def assign_arms(
    events: DataFrame,
    experiments: Sequence[str] = TRIALS,
    arms: Sequence[str] = TRIAL_ARMS,
) -> DataFrame:
    """Assign sessions to arms uniformly, deterministically and independently per experiment."""
    sessions = drop_null_sessions(events).select("user_session").distinct()
    arm_index = hash_bucket(F.col("experiment"), "user_session", len(arms))
    return sessions.select(
        F.explode(F.lit(list(experiments))).alias("experiment"), "user_session"
    ).withColumn("arm", F.get(F.lit(list(arms)), arm_index))


def enrolments(assignments: DataFrame) -> DataFrame:
    """Deduplicate assignments by experiment and session, keeping the earliest ``assigned_at``.

    Sessions assigned to multiple arms of an experiment are excluded from it, because their
    outcomes cannot be attributed to a single arm.
    """
    return (
        assignments.dropna(subset=["user_session", "arm"])
        .groupBy("experiment", "user_session")
        .agg(
            F.min("arm").alias("arm"),
            F.max("arm").alias("other_arm"),
            F.min("assigned_at").alias("assigned_at"),
        )
        .filter(F.col("arm") == F.col("other_arm"))
        .drop("other_arm")
    )


def with_outcomes(enrolled: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``bought`` and ``revenue`` to `enrolments`, based on purchases at or after assignment."""
    purchase_outcomes = drop_null_sessions(outcomes.filter(is_purchase_outcome()))
    purchases = purchase_outcomes.select(
        "outcome_id", "user_session", "outcome_time", "revenue"
    ).distinct()
    buyers = (
        lookup_join(purchases, enrolled, ["user_session"], counted_in=purchase_outcomes)
        .filter(F.col("outcome_time") >= F.col("assigned_at"))
        .groupBy("experiment", "user_session")
        .agg(total("revenue").alias("revenue"))
    )
    return enrolled.join(buyers, ["experiment", "user_session"], "left").withColumns(
        {"bought": F.isnotnull("revenue"), "revenue": F.coalesce("revenue", F.lit(0.0))}
    )


def control_value(column: str, *partition_cols: str) -> Column:
    """Return the control arm's value of ``column``, given one row per arm in each partition."""
    return F.max(F.when(F.col("arm") == CONTROL, F.col(column))).over(
        Window.partitionBy(*partition_cols)
    )


def experiment_report(assignments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute conversion, revenue, lift over control and the pooled z-score for each arm."""
    arm_metrics = (
        with_outcomes(materialize(enrolments(assignments), "enrolments"), outcomes)
        .groupBy("experiment", "arm")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("bought").alias("buyers"),
            (F.count_if("bought") / F.count("*")).alias("conversion"),
            F.sum("revenue").alias("revenue"),
        )
    )
    control_sessions, control_buyers = (
        control_value(name, "experiment") for name in ("sessions", "buyers")
    )
    lift = F.when(
        F.col("arm") != CONTROL, F.col("conversion") - control_buyers / control_sessions
    )
    pooled_rate = (F.col("buyers") + control_buyers) / (
        F.col("sessions") + control_sessions
    )
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / F.col("sessions") + 1 / control_sessions)
    )
    return arm_metrics.withColumns(
        {"lift": lift, "z_score": F.try_divide(lift, std_error)}
    )
