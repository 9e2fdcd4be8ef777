"""What-if analysis: score the same events with different weights, windows, features or models.

Each comparison scans the events once, regardless of the number of alternatives.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.scoring import (
    PRESET_WEIGHTS,
    Weights,
    intent_bucket,
    intent_score,
)
from sessionscore.functions.times import window_start
from sessionscore.operators.catalogue import product_energies
from sessionscore.operators.decisions import score_from_features
from sessionscore.operators.events import (
    attach_energy,
    drop_null_sessions,
    events_with_valid_time,
    typed_events,
)
from sessionscore.operators.features import (
    feature_sums,
    is_feature_event,
    merged_feature_sums,
)
from sessionscore.operators.skew import estimate_size_bytes, lookup_join
from sessionscore.settings import SHUFFLE_PARTITIONS

WINDOW_MINUTES = (1, 5, 15, 60)
UNSCORED = "NONE"

# Target bytes of compressed event data per window aggregation task.
_EVENT_BYTES_PER_TASK = 4 * 2**20


def _bucket_or_none(score: Column) -> Column:
    return F.when(F.isnull(score), UNSCORED).otherwise(intent_bucket(score))


def _score_if_any(weights: Weights | None, prefix: str = "") -> Column:
    """Score the prefixed feature columns, returning null if there are no events or no weights."""
    if weights is None:
        return F.lit(None).cast("double")
    return F.when(F.col(f"{prefix}depth") > 0, score_from_features(weights, prefix))


def weight_mode_comparison(features: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Compute the intent bucket distribution per model version, with demo mode on and off."""
    modes = model_versions.withColumn(
        "demo", F.explode(F.lit([False, True]))
    ).withColumn(
        "overridden", F.col("demo") & (F.col("energy_w") < PRESET_WEIGHTS.energy_w)
    )

    def effective_weight(name: str) -> Column:
        return F.when(F.col("overridden"), getattr(PRESET_WEIGHTS, name)).otherwise(
            F.col(name)
        )

    logit = effective_weight("intercept") + F.col("cart_value") * effective_weight(
        "cart_price_w"
    )
    return (
        features.withColumn("modes", modes.agg(F.collect_list(F.struct("*"))).scalar())
        .select("cart_value", "energy", F.inline_outer("modes"))
        .filter(F.isnotnull("demo"))
        .withColumn(
            "score",
            intent_score(logit + F.col("energy") * effective_weight("energy_w")),
        )
        .withColumn("intent_bucket", intent_bucket("score"))
        .groupBy("model_version", "demo", "intent_bucket", "overridden")
        .agg(F.count("*").alias("decisions"), F.avg("score").alias("mean_score"))
    )


def window_size_comparison(
    minute_features: DataFrame,
    weights: Weights,
    window_minutes: Sequence[int] = WINDOW_MINUTES,
    events: DataFrame | None = None,
) -> DataFrame:
    """Count decisions, sessions and events per window size and intent bucket.

    One-minute features are shuffled once, by session and a span that is the least common multiple
    of the window sizes. All window sizes are then aggregated within those partitions. This needs
    far more memory than the shuffle size suggests, so Spark must not coalesce the partitions. If
    ``events``, the features' source table, is given, the partition count scales with its file size.
    """
    min_partitions = (
        0
        if events is None
        else math.ceil(estimate_size_bytes(events) / _EVENT_BYTES_PER_TASK)
    )
    num_partitions = max(
        min_partitions, SHUFFLE_PARTITIONS.get(minute_features.sparkSession)
    )
    span = window_start("window_start", timedelta(minutes=math.lcm(*window_minutes)))
    windows = [
        F.struct(
            F.lit(length).alias("window_minutes"),
            window_start("window_start", timedelta(minutes=length)).alias("start"),
        )
        for length in window_minutes
    ]
    return (
        minute_features.withColumn("span", span)
        .repartition(num_partitions, "user_session", "span")
        .select("*", F.inline(F.array(*windows)))
        .groupBy("user_session", "span", "window_minutes", "start")
        .agg(*merged_feature_sums())
        .withColumn("score", score_from_features(weights))
        .groupBy("window_minutes", intent_bucket("score").alias("intent_bucket"))
        .agg(
            F.count("*").alias("decisions"),
            F.count_distinct("user_session").alias("sessions"),
            F.sum("depth").alias("events"),
        )
    )


def model_swap_impact(
    raw_events: DataFrame,
    old_vectors: DataFrame,
    old_weights: Weights | None,
    new_vectors: DataFrame,
    new_weights: Weights | None,
) -> DataFrame:
    """Count decisions by their bucket under the old and new models (``NONE`` if unscored)."""
    energies = product_energies(old_vectors, "old").join(
        product_energies(new_vectors, "new"), "product_id", "full"
    )
    minute_scores = (
        events_with_valid_time(lookup_join(raw_events, energies, ["product_id"]))
        .groupBy(window_start("event_ts"), "user_session")
        .agg(
            *feature_sums(F.isnotnull("old"), "old_", of="old"),
            *feature_sums(F.isnotnull("new"), "new_", of="new"),
        )
        .select(
            "user_session",
            _score_if_any(old_weights, "old_").alias("old"),
            _score_if_any(new_weights, "new_").alias("new"),
        )
    )
    transitions = minute_scores.groupBy(
        _bucket_or_none(F.col("old")).alias("old_bucket"),
        _bucket_or_none(F.col("new")).alias("new_bucket"),
    ).agg(
        F.count(F.coalesce("old", "new")).alias("decisions"),
        F.count_distinct("user_session").alias("sessions"),
    )
    return transitions.filter(F.col("decisions") > 0)


def training_serving_skew(
    raw_events: DataFrame, vectors: DataFrame, weights: Weights
) -> DataFrame:
    """Count sessions by the buckets of their training score and peak one-minute serving score."""
    minute_features = (
        typed_events(attach_energy(drop_null_sessions(raw_events), vectors))
        .groupBy("user_session", window_start("event_ts").alias("window_start"))
        .agg(*feature_sums(), *feature_sums(is_feature_event(), "training_"))
    )
    serving_score = F.max(
        F.when(F.isnotnull("window_start"), score_from_features(weights))
    ).alias("served")
    sessions = minute_features.groupBy("user_session").agg(
        serving_score, *merged_feature_sums("training_")
    )
    return (
        sessions.withColumn("trained", _score_if_any(weights))
        .groupBy(
            _bucket_or_none(F.col("trained")).alias("training_bucket"),
            _bucket_or_none(F.col("served")).alias("serving_bucket"),
        )
        .agg(F.count("*").alias("sessions"))
    )
