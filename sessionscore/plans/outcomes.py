"""Queries that compare decisions with observed outcomes: model evaluation and A/B tests."""

from pyspark.sql import DataFrame, SparkSession

from sessionscore.functions.scoring import intent_bucket, next_best_action
from sessionscore.jobs.calibrate import run_calibration
from sessionscore.learning import policy
from sessionscore.learning.calibration import apply_calibration
from sessionscore.operators import evaluation, experiments
from sessionscore.plans import sql
from sessionscore.sources.models import ModelStore
from sessionscore.sources.recorded import read_table, read_tables
from sessionscore.sources.scratch import materialize, create_scratch_dir

# Version name of the model that produced the recorded changelog.
LOGGED_VERSION = "logged"

_SESSIONS = """(
    SELECT user_session, max(intent_score) AS score,
           coalesce(user_session IN (
               SELECT user_session FROM action_outcomes WHERE outcome = 'purchase'
           ), false) AS bought
    FROM decision_log WHERE user_session IS NOT NULL GROUP BY user_session)"""


def _load_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_histogram(
        *read_tables(spark, data_dir, "decision_log", "action_outcomes")
    )


def _load_peak_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.peak_scores(read_table(spark, data_dir, "decision_log"))


CALIBRATION_REPORT_SQL = f"""
SELECT least((score * 10000)::INTEGER // 1000, 9) AS score_bin, count(*) AS sessions,
       count(*) FILTER (bought) AS positives, avg(score) AS mean_score,
       avg(bought::INTEGER) AS purchase_rate
FROM {_SESSIONS} GROUP BY score_bin
"""


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean logged score with the observed purchase rate in each score bin."""
    return evaluation.calibration_report(_load_score_histogram(spark, data_dir))


RANKING_QUALITY_SQL = f"""
SELECT count(*) AS sessions, count(*) FILTER (bought) AS positives,
       (avg(mid_rank) FILTER (bought) - (positives + 1) / 2) / nullif(sessions - positives, 0)
           AS auc,
       avg((score - bought::INTEGER) ** 2) AS brier,
       avg(-ln(if(bought, clipped, 1 - clipped))) AS log_loss
FROM (SELECT *, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mid_rank,
             least(greatest(score, 0.0001), 0.9999) AS clipped
      FROM {_SESSIONS})
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, Brier score and log loss for the logged scores."""
    return evaluation.ranking_quality(_load_score_histogram(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT pct::INTEGER AS threshold_pct, count(score) AS targeted, count(*) FILTER (bought) AS buyers,
       buyers / nullif(targeted, 0) AS precision,
       buyers / nullif((SELECT count(*) FROM {_SESSIONS} WHERE bought), 0) AS recall
FROM range(101) thresholds(pct) LEFT JOIN {_SESSIONS} ON (score * 10000)::INTEGER >= pct * 100
GROUP BY pct
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the targeted session count, precision and recall at each action threshold."""
    return evaluation.threshold_sweep(_load_score_histogram(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a monotonic calibration from logged scores to purchase rates."""
    decision_log, outcomes = read_tables(
        spark, data_dir, "decision_log", "action_outcomes"
    )
    store = ModelStore(spark, create_scratch_dir(spark, "models"))
    return run_calibration(decision_log, outcomes, store, LOGGED_VERSION)


def calibrated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged session's peak score and calibrated purchase probability."""
    return apply_calibration(
        _load_peak_scores(spark, data_dir), recalibrate_scores(spark, data_dir)
    )


ASSIGN_EXPERIMENT_ARMS_SQL = """
SELECT experiment, user_session,
       if(('0x' || sha256(experiment || ':' || user_session)[1:12])::BIGINT % 2 = 0,
          'control', 'treatment') AS arm
FROM (SELECT DISTINCT unnest(['discount_trial', 'email_trial']) AS experiment, user_session
      FROM stream_events WHERE user_session IS NOT NULL)
"""


def assign_experiment_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign live sessions to arms in both experiments and materialize the assignments."""
    assignments = experiments.assign_arms(read_table(spark, data_dir, "stream_events"))
    return materialize(assignments, "assignments")


EXPERIMENT_REPORT_SQL = f"""
WITH enrolled AS (
    SELECT experiment, user_session, min(arm) AS arm, min(assigned_at) AS since
    FROM (SELECT * REPLACE ({sql.to_utc("assigned_at")}) FROM experiment_arms)
    WHERE user_session IS NOT NULL AND arm IS NOT NULL
    GROUP BY experiment, user_session HAVING count(DISTINCT arm) = 1
), arms AS (
    SELECT experiment, arm, count(DISTINCT e.user_session) AS sessions,
           count(DISTINCT o.user_session) AS buyers, buyers / sessions AS conversion,
           coalesce(sum(o.revenue), 0) AS revenue
    FROM enrolled e LEFT JOIN {sql.OUTCOMES} o
      ON e.user_session = o.user_session AND outcome = 'purchase' AND outcome_time >= since
    GROUP BY experiment, arm)
SELECT * EXCLUDE (p) FROM (
    SELECT a.*, (a.buyers + c.buyers) / (a.sessions + c.sessions) AS p,
           a.conversion - c.conversion AS lift,
           lift / nullif(sqrt(p * (1 - p) * (1 / a.sessions + 1 / c.sessions)), 0) AS z_score
    FROM arms a LEFT JOIN arms c
      ON a.experiment = c.experiment AND c.arm = 'control' AND a.arm <> 'control')
"""


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion, revenue and lift over control for each A/B test arm."""
    return experiments.experiment_report(
        *read_tables(spark, data_dir, "experiment_arms", "action_outcomes")
    )


def learn_action_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tested intervention with the highest purchase uplift in each score band."""
    return policy.learn_action_policy(
        *read_tables(
            spark, data_dir, "decision_log", "experiment_arms", "action_outcomes"
        )
    )


def policy_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged session's action under the fixed thresholds and the learned policy."""
    action = next_best_action(intent_bucket("intent_score"))
    sessions = _load_peak_scores(spark, data_dir).withColumn("next_best_action", action)
    learned_policy = materialize(learn_action_policy(spark, data_dir), "policy")
    return policy.apply_policy(sessions, learned_policy)
