"""Last-touch attribution: each purchase is credited to the last action taken before it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.scoring import LOG_ONLY
from sessionscore.functions.times import shift_timestamp
from sessionscore.operators.evaluation import is_purchase_outcome
from sessionscore.operators.events import drop_null_sessions
from sessionscore.operators.skew import with_running_aggregate

# Maximum time between an action and a purchase attributed to it.
ATTRIBUTION_WINDOW = timedelta(minutes=60)

TIMELINE_SCHEMA = (
    "user_session string, at timestamp, outcome_id bigint, revenue double, action struct<"
    "batch_time: timestamp, batch_id: bigint, window_start: timestamp, "
    "next_best_action: string, intent_score: double>"
)
ATTRIBUTION_SCHEMA = (
    "outcome_id bigint, user_session string, outcome_time timestamp, revenue double, "
    "credited_action string, decided_at timestamp, intent_score double"
)


def session_timeline(changelog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Union actions and purchases into one batch or streaming DataFrame with event time ``at``.

    The field order of the ``action`` struct sets the precedence when comparing two actions.
    """
    action = F.struct(
        "batch_time", "batch_id", "window_start", "next_best_action", "intent_score"
    )
    actions = changelog.filter(F.col("next_best_action") != LOG_ONLY).select(
        "user_session", F.col("batch_time").alias("at"), action.alias("action")
    )
    purchases = outcomes.filter(
        is_purchase_outcome() & F.isnotnull("outcome_time")
    ).select("user_session", F.col("outcome_time").alias("at"), "outcome_id", "revenue")
    return drop_null_sessions(purchases.unionByName(actions, allowMissingColumns=True))


def attribute_purchases(
    timeline: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return one row per purchase, attributed to the latest action within ``lookback``, if any.

    The latest action is forward-filled within each session to avoid joining a purchase to every
    earlier action. On timestamp ties, actions sort first because their ``outcome_id`` is null.
    """
    forward_filled = with_running_aggregate(
        timeline,
        "latest",
        F.max,
        F.col("action"),
        ["user_session"],
        ["at", "outcome_id"],
    )
    credited = F.when(
        F.col("latest.batch_time") >= shift_timestamp("at", -lookback), F.col("latest")
    )
    return (
        forward_filled.filter(F.isnotnull("outcome_id"))
        .select(
            "outcome_id",
            "user_session",
            F.col("at").alias("outcome_time"),
            "revenue",
            credited["next_best_action"].alias("credited_action"),
            credited["batch_time"].alias("decided_at"),
            credited["intent_score"].alias("intent_score"),
        )
        .distinct()
    )
