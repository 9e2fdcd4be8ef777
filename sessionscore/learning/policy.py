"""A routing policy learnt from A/B tests: the best intervention for each score band."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionscore.functions.statistics import hash_bucket
from sessionscore.operators.experiments import (
    CONTROL,
    enrolments,
    control_value,
    with_outcomes,
)
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.scratch import materialize

# Lower bounds of the score bands. Bands are narrower at low scores, where most sessions fall.
BAND_STARTS = (0.0, 0.1, 0.2, 0.4, 0.7)

# One in this many sessions is held out of training for validation.
HOLDOUT_EVERY = 4

# Prior standard deviation of a band's true uplift around the intervention's overall uplift.
BAND_SPREAD = 0.05

# Interventions have a cost, so the expected purchase rate uplift must exceed this threshold.
MIN_UPLIFT = 0.01

NO_INTERVENTION = "none"

_SEGMENT_KEYS = ("experiment", "score_from")


def _band_start(score_col: str, band_starts: Sequence[float]) -> Column:
    """Return the lower bound of the score's band, or null if the score is null."""
    return F.array_max(
        F.array(*(F.when(F.col(score_col) >= start, start) for start in band_starts))
    )


def _get_enrolled_sessions(
    score_log: DataFrame, assignments: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return enrolled sessions with their outcome and their ``peak`` score up to enrolment.

    Later scores are affected by the intervention and not known when it is chosen.
    """
    enrolled = materialize(enrolments(assignments), "enrolments")
    peak_scores = (
        lookup_join(score_log, enrolled, ["user_session"])
        .filter(F.col("batch_time") <= F.col("assigned_at"))
        .groupBy("experiment", "user_session")
        .agg(F.max("intent_score").alias("peak"))
    )
    return with_outcomes(enrolled, outcomes).join(
        peak_scores, ["experiment", "user_session"], "left"
    )


def learn_action_policy(
    score_log: DataFrame,
    assignments: DataFrame,
    outcomes: DataFrame,
    band_starts: Sequence[float] = BAND_STARTS,
    min_uplift: float = MIN_UPLIFT,
) -> DataFrame:
    """Estimate purchase rate uplift, with one row per score band and tested intervention.

    ``score_from`` is the band's lower bound, or null for unscored sessions. ``observed_uplift``
    is the difference from the same experiment's control in that band. ``uplift`` shrinks it
    towards the intervention's overall uplift, more strongly for noisier estimates, and has a
    ``std_error``. ``chosen`` flags the band's best intervention if it exceeds ``min_uplift``.
    ``holdout_uplift`` is the uplift measured on the sessions held out of training.
    """
    is_holdout = hash_bucket(F.lit("policy"), "user_session", HOLDOUT_EVERY) == 0
    is_train = ~F.col("held_out")
    purchased = F.col("bought").cast("int")
    # Laplace smoothing (one extra buyer and non-buyer) prevents zero variance in small groups.
    smoothed_rate = (F.count_if(is_train & F.col("bought")) + 1) / (
        F.count_if(is_train) + 2
    )
    arm_stats = (
        _get_enrolled_sessions(score_log, assignments, outcomes)
        .withColumns(
            {"score_from": _band_start("peak", band_starts), "held_out": is_holdout}
        )
        .groupBy(*_SEGMENT_KEYS, "arm")
        .agg(
            F.count_if(is_train).alias("treated"),
            F.avg(F.when(is_train, purchased)).alias("rate"),
            (smoothed_rate * (1 - smoothed_rate) / (F.count_if(is_train) + 2)).alias(
                "variance"
            ),
            F.avg(F.when(~is_train, purchased)).alias("holdout_rate"),
        )
    )
    effects = arm_stats.select(
        "score_from",
        "experiment",
        F.col("arm").alias("intervention"),
        "treated",
        F.coalesce(control_value("treated", *_SEGMENT_KEYS), F.lit(0)).alias(
            "controls"
        ),
        (F.col("rate") - control_value("rate", *_SEGMENT_KEYS)).alias(
            "observed_uplift"
        ),
        (1 / (F.col("variance") + control_value("variance", *_SEGMENT_KEYS))).alias(
            "precision"
        ),
        (F.col("holdout_rate") - control_value("holdout_rate", *_SEGMENT_KEYS)).alias(
            "holdout_uplift"
        ),
    ).filter(F.col("intervention") != CONTROL)
    return _choose_interventions(_apply_shrinkage(effects), min_uplift)


def _apply_shrinkage(effects: DataFrame) -> DataFrame:
    """Add posterior ``uplift`` and ``std_error``, using a normal prior at the overall uplift."""
    intervention_window = Window.partitionBy("experiment", "intervention")
    observed_uplift = F.coalesce("observed_uplift", F.lit(0.0))
    precision = F.when(F.isnotnull("observed_uplift"), F.col("precision")).otherwise(
        0.0
    )
    overall_variance = F.try_divide(
        F.lit(1.0), F.sum(precision).over(intervention_window)
    )
    overall_uplift = (
        F.sum(observed_uplift * precision).over(intervention_window) * overall_variance
    )
    shrinkage = 1 / (1 + precision * BAND_SPREAD**2)
    return effects.withColumns(
        {
            "uplift": shrinkage * overall_uplift + (1 - shrinkage) * observed_uplift,
            "std_error": F.sqrt(
                shrinkage * BAND_SPREAD**2 + shrinkage**2 * overall_variance
            ),
        }
    ).drop("precision")


def _choose_interventions(effects: DataFrame, min_uplift: float) -> DataFrame:
    rank_window = Window.partitionBy("score_from").orderBy(
        F.desc("uplift"), "experiment", "intervention"
    )
    is_chosen = (F.col("uplift") > min_uplift) & (F.row_number().over(rank_window) == 1)
    return effects.withColumn("chosen", F.coalesce(is_chosen, F.lit(False)))


def apply_policy(
    decisions: DataFrame,
    policy: DataFrame,
    score_col: str = "intent_score",
    band_starts: Sequence[float] = BAND_STARTS,
) -> DataFrame:
    """Add the policy's ``intervention`` for each score, and its expected ``uplift``."""
    # Unscored sessions have a null band. Use a sentinel because null join keys never match.
    unscored_band = F.lit(-1.0)
    policy_lookup = policy.filter("chosen").select(
        F.coalesce("score_from", unscored_band).alias("_band"), "intervention", "uplift"
    )
    banded = decisions.withColumn(
        "_band", F.coalesce(_band_start(score_col, band_starts), unscored_band)
    )
    routed = lookup_join(banded, policy_lookup, ["_band"], "left").drop("_band")
    return routed.fillna({"intervention": NO_INTERVENTION, "uplift": 0.0})
