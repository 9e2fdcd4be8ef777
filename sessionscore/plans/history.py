"""Queries that turn the event history into training data."""

from pyspark.sql import DataFrame, SparkSession

from sessionscore.jobs.export import run_export
from sessionscore.operators import events, features, sequences
from sessionscore.plans import sql
from sessionscore.sources import history
from sessionscore.sources.recorded import read_table, read_tables
from sessionscore.sources.replay import replay_csv
from sessionscore.sources.scratch import create_scratch_dir

_TOUCHES = f"(FROM {sql.typed('event_history')} WHERE product_id IS NOT NULL)"

READ_EVENT_CSV_SQL = f"FROM {sql.CSV_HISTORY}"


def read_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history CSV as the training job does, with string columns and empty fields as null."""
    csv_path = replay_csv(read_table(spark, data_dir, "event_history"))
    return history.read_event_csv(spark, csv_path, multiline=True)


CLEAN_HISTORY_SQL = f"""
SELECT user_session, event_ts, event_type, product_id, price_val
FROM {sql.typed(sql.CSV_HISTORY)} WHERE product_id IS NOT NULL
"""


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the history CSV columns for training and drop rows with a null product ID."""
    return events.clean_history(read_event_csv(spark, data_dir))


EXPORT_EVENT_FILES_SQL = READ_EVENT_CSV_SQL


def export_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history CSV as small JSON Lines files and read them back."""
    event_history = read_table(spark, data_dir, "event_history")
    inbox = f"{create_scratch_dir(spark, 'export')}/inbox"
    run_export(spark, replay_csv(event_history), inbox, multiline=True)
    return spark.read.schema(event_history.schema).json(inbox, recursiveFileLookup=True)


SESSION_SEQUENCES_SQL = f"""
SELECT user_session, list(product_id ORDER BY event_ts NULLS FIRST, product_id) AS product_seq,
       count(*) AS events
FROM {_TOUCHES} GROUP BY user_session
"""


def session_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's full product sequence, ordered by event time."""
    return sequences.session_sequences(read_table(spark, data_dir, "event_history"))


RUNNING_SEQUENCES_SQL = f"""
SELECT user_session, event_ts, list(product_id ORDER BY product_id) AS new_products,
       sum(count(*)) OVER (PARTITION BY user_session ORDER BY event_ts NULLS FIRST)::BIGINT
           AS seen_count
FROM {_TOUCHES} GROUP BY user_session, event_ts
"""


def running_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products appended to each session's sequence per second, with a running count."""
    return sequences.running_sequences(read_table(spark, data_dir, "event_history"))


PRODUCT_VOCABULARY_SQL = """
SELECT product_id AS word, count(*) AS events
FROM event_history WHERE product_id IS NOT NULL GROUP BY word HAVING count(*) >= 2
"""


def product_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products frequent enough to get an embedding during training."""
    return sequences.product_vocabulary(read_table(spark, data_dir, "event_history"))


PRODUCT_CONTEXT_PAIRS_SQL = f"""
WITH placed AS (
    SELECT user_session, product_id,
           row_number() OVER (PARTITION BY user_session ORDER BY event_ts NULLS FIRST, product_id)
               AS place
    FROM {_TOUCHES} WHERE product_id IN (SELECT word FROM ({PRODUCT_VOCABULARY_SQL})))
SELECT least(a.product_id, b.product_id) AS product_a,
       greatest(a.product_id, b.product_id) AS product_b,
       count(*) AS pairs, count(DISTINCT [a.user_session]) AS sessions
FROM (SELECT *, place + unnest(range(1, 6)) AS partner FROM placed) a
JOIN placed b ON a.user_session IS NOT DISTINCT FROM b.user_session AND a.partner = b.place
WHERE a.product_id <> b.product_id GROUP BY product_a, product_b
"""


def product_context_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of product pairs up to five positions apart in a session."""
    return sequences.product_context_pairs(read_table(spark, data_dir, "event_history"))


SESSION_LABELS_SQL = f"""
SELECT user_session, max(if(event_type = 'purchase', 1, 0)) AS label
FROM {_TOUCHES} GROUP BY user_session
"""


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each historical session by whether it contains a purchase."""
    return features.session_labels(read_table(spark, data_dir, "event_history"))


SESSION_FEATURES_SQL = f"""
SELECT user_session, depth, cart_value, energy FROM {sql.training_examples("stream_events")}
"""


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training features for live sessions, which are not yet labelled."""
    return features.session_features(
        *read_tables(spark, data_dir, "stream_events", "product_vectors")
    )


TRAINING_SET_SQL = f"""
SELECT user_session, energy AS weighted_energy, cart_value AS cart_price_sum, label,
       [energy, cart_value] AS features
FROM {sql.training_examples("event_history")}
"""


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training set for the purchase model."""
    inputs = read_tables(spark, data_dir, "event_history", "product_vectors")
    return features.assemble_features(
        features.training_set(features.session_totals(*inputs))
    )


PRE_PURCHASE_TRAINING_SET_SQL = f"""
WITH marked AS (
    SELECT *, min(event_ts) FILTER (event_type = 'purchase') OVER (PARTITION BY user_session)
                  AS bought_at,
           coalesce(event_ts < bought_at, true) AS kept
    FROM {sql.complete_events(sql.with_vectors("event_history"))})
SELECT user_session, count(*) FILTER (kept) AS depth,
       sum(l1 * weight) FILTER (kept) AS weighted_energy,
       sum(carted) FILTER (kept) AS cart_price_sum,
       (min(bought_at) IS NOT NULL)::INTEGER AS label, count(*) FILTER (NOT kept) AS leaked_events
FROM marked WHERE l1 IS NOT NULL AND event_type <> 'purchase'
GROUP BY user_session HAVING bool_or(kept)
"""


def pre_purchase_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set, excluding events at or after each session's first purchase."""
    return features.pre_purchase_training_set(
        *read_tables(spark, data_dir, "event_history", "product_vectors")
    )
