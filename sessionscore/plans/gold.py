"""Queries over the recorded gold changelog: audits, feeds and monitors."""

from pyspark.sql import DataFrame, SparkSession

from sessionscore.jobs.audit import run_audit
from sessionscore.operators import audit, changelog, decisions, monitoring
from sessionscore.plans import sql
from sessionscore.sources.recorded import read_table, table_path


def _read_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "decision_log")


BUCKET_REPORT_SQL = """
SELECT intent_bucket, count(*) AS row_count FROM decision_log
GROUP BY intent_bucket ORDER BY row_count DESC, intent_bucket
"""


def bucket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per intent bucket, in descending order."""
    return audit.bucket_report(_read_decision_log(spark, data_dir))


_BEST_FIRST = (
    "intent_score DESC, window_start, user_session NULLS FIRST, depth, next_best_action"
)
TOP_LEADS_SQL = f"""
SELECT window_start, window_end, user_session, depth, intent_score, next_best_action
FROM {sql.DECISION_LOG} WHERE intent_bucket = 'HIGH' ORDER BY {_BEST_FIRST} LIMIT 5
"""


def top_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five high-intent rows by score."""
    return audit.top_leads(_read_decision_log(spark, data_dir))


DEPTH_REPORT_SQL = """
SELECT depth,
       (2 * sum((intent_score * 10000)::BIGINT) + count(*)) // (2 * count(*)) / 10000 AS avg_score
FROM decision_log GROUP BY depth ORDER BY depth
"""


def depth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean intent score by depth."""
    return audit.depth_report(_read_decision_log(spark, data_dir))


AUDIT_GOLD_SQL = f"""
SELECT 'buckets' AS report, row_number() OVER (ORDER BY row_count DESC, intent_bucket) AS place, *
FROM ({BUCKET_REPORT_SQL})
UNION ALL BY NAME
SELECT 'leads' AS report, row_number() OVER (ORDER BY {_BEST_FIRST}) AS place,
       window_start, window_end, user_session, depth, intent_score AS score, next_best_action
FROM ({TOP_LEADS_SQL})
UNION ALL BY NAME
SELECT 'depths' AS report, row_number() OVER (ORDER BY depth) AS place, depth, avg_score AS score
FROM ({DEPTH_REPORT_SQL})
"""


def audit_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit job and return its three reports in one DataFrame."""
    return run_audit(spark, table_path(data_dir, "decision_log"))


_FEED_COLUMNS = """
{'start': window_start, 'end': window_end} AS time_window,
user_session, depth, intent_score, intent_bucket, next_best_action
"""
ACTIONABLE_LEADS_SQL = (
    f"SELECT {_FEED_COLUMNS} FROM {sql.DECISION_LOG} WHERE intent_bucket = 'HIGH'"
)


def actionable_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all high-intent revisions in the marketing feed schema."""
    return decisions.decision_feed(
        decisions.filter_bucket(_read_decision_log(spark, data_dir))
    )


DECISION_FEED_SQL = f"SELECT {_FEED_COLUMNS} FROM {sql.FINAL_DECISIONS}"


def decision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final decisions for all buckets in the marketing feed schema."""
    return decisions.decision_feed(
        changelog.final_decisions(_read_decision_log(spark, data_dir))
    )


DECISION_RULE_VIOLATIONS_SQL = f"""
FROM (
    SELECT window_start, user_session, batch_id, unnest(broken) AS violation
    FROM (
        SELECT *, [
            if(intent_bucket <> {sql.bucket("intent_score")}, 'wrong_bucket', NULL),
            if(next_best_action <> {sql.action("intent_bucket")}, 'wrong_action', NULL),
            if(depth <= lag(depth) OVER (PARTITION BY window_start, user_session ORDER BY batch_id),
               'depth_not_rising', NULL),
            if(copies > 1, 'written_twice', NULL)] AS broken
        FROM (SELECT *, count(*) AS copies FROM {sql.DECISION_LOG} GROUP BY ALL)))
WHERE violation IS NOT NULL
"""


def decision_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions that violate routing rules, are duplicated or indicate state loss."""
    return changelog.rule_violations(_read_decision_log(spark, data_dir))


REVISION_BIAS_SQL = f"""
SELECT basis, intent_bucket, count(*) AS total,
       count(*) / sum(count(*)) OVER (PARTITION BY basis) AS share
FROM (
    SELECT 'log_rows' AS basis, intent_bucket FROM decision_log
    UNION ALL SELECT 'final_decisions', intent_bucket FROM {sql.FINAL_DECISIONS}
    UNION ALL SELECT 'sessions',
                     arg_max(intent_bucket, list_position(['LOW', 'MEDIUM', 'HIGH'], intent_bucket))
              FROM {sql.FINAL_DECISIONS} WHERE user_session IS NOT NULL GROUP BY user_session)
GROUP BY basis, intent_bucket
"""


def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how counting revisions and retries biases the bucket distribution."""
    return changelog.revision_bias(_read_decision_log(spark, data_dir))


BUCKET_TRANSITIONS_SQL = f"""
SELECT from_bucket, to_bucket, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS probability
FROM (
    SELECT intent_bucket AS from_bucket,
           lead(intent_bucket, 1, 'END') OVER (PARTITION BY user_session ORDER BY window_start)
               AS to_bucket
    FROM {sql.FINAL_DECISIONS} WHERE user_session IS NOT NULL)
GROUP BY from_bucket, to_bucket
"""


def bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bucket transition probabilities between a session's consecutive active minutes."""
    return changelog.bucket_transitions(_read_decision_log(spark, data_dir))


_DAILY_SCORES = f"""(
    SELECT window_start::DATE AS score_date, intent_score FROM {sql.FINAL_DECISIONS})"""
SCORE_DRIFT_SQL = f"""
WITH shares AS (
    SELECT score_date, bin, count(*) AS decisions, avg(intent_score) AS mean_score,
           (count_if(least((intent_score * 10000)::INTEGER // 1000, 9) = bin) + 0.5)
               / (count(*) + 5) AS p
    FROM (SELECT *, unnest(range(10)) AS bin FROM {_DAILY_SCORES}) GROUP BY score_date, bin)
SELECT score_date, min(decisions) AS decisions, min(mean_score) AS mean_score,
       sum((p - q) * ln(p / q)) AS psi
FROM (SELECT *, first(p) OVER (PARTITION BY bin ORDER BY score_date) AS q FROM shares)
GROUP BY score_date
"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily score drift as the population stability index (PSI) against the first day."""
    return monitoring.score_drift(_read_decision_log(spark, data_dir))


SCORE_CUTOFFS_SQL = f"""
SELECT score_date, unnest(['MEDIUM', 'HIGH']) AS intent_bucket, decisions,
       unnest([scores[(decisions * percentile + 99) // 100] FOR percentile IN [94, 98]]) AS cutoff
FROM (SELECT score_date, count(*) AS decisions, list(intent_score ORDER BY intent_score) AS scores
      FROM {_DAILY_SCORES} GROUP BY score_date)
"""


def score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily thresholds that would yield 94% low, 4% medium and 2% high decisions."""
    return monitoring.score_cutoffs(_read_decision_log(spark, data_dir))
