"""Building blocks of the DuckDB statements that stand beside the queries.

The statements expect each recorded table as a view of its name, and give times as plain UTC.
"""

EVENT_FIELDS = "event_time, event_type, product_id, price, user_session"
FEATURES = "count(*) AS depth, sum(carted) AS cart_value, sum(l1 * weight) AS energy"
DECISION = (
    "window_start, window_start + INTERVAL 1 MINUTE AS window_end, user_session, cart_value, "
    "depth, intent_score, intent_bucket, next_best_action"
)
PRESET_WEIGHTS = "(SELECT 0.05::DOUBLE AS energy_w, 0.005::DOUBLE AS cart_price_w, -3::DOUBLE AS intercept)"
SCORE = "round(1 / (1 + exp(-(intercept + cart_value * cart_price_w + energy * energy_w))), 4)"


def to_utc(*columns: str) -> str:
    """Select items that turn instants into plain UTC timestamps."""
    return ", ".join(f"make_timestamp(epoch_us({name})) AS {name}" for name in columns)


DECISION_LOG = f"(SELECT * REPLACE ({to_utc('window_start', 'window_end', 'batch_time')}) FROM decision_log)"
OUTCOMES = f"""(
    SELECT DISTINCT * REPLACE ({to_utc("outcome_time", "reported_at")}) FROM action_outcomes)"""
FINAL_DECISIONS = f"""(
    FROM {DECISION_LOG}
    QUALIFY row_number() OVER (
        PARTITION BY window_start, user_session ORDER BY batch_id DESC) = 1)"""

# The history as a CSV reader sees it.
CSV_HISTORY = "(SELECT nullif(COLUMNS(*), '') FROM event_history)"

# The non-blank feed lines with their event fields.
FEED = rf"""(
    SELECT *, {", ".join(f"object ->> '{name}' AS {name}" for name in EVENT_FIELDS.split(", "))}
    FROM (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{{')
                       THEN payload END AS object
        FROM feed_lines WHERE regexp_matches(payload, '\S')))"""


def l1_norm(vector: str) -> str:
    return f"list_sum([abs(x) FOR x IN {vector}])"


def bucket(score: str) -> str:
    return f"""CASE WHEN isnan({score}) THEN 'LOW' WHEN {score} >= 0.7 THEN 'HIGH'
                    WHEN {score} >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END"""


def action(of_bucket: str) -> str:
    return f"""CASE {of_bucket} WHEN 'HIGH' THEN 'PUSH_DISCOUNT'
                    WHEN 'MEDIUM' THEN 'EMAIL_NUDGE' ELSE 'LOG_ONLY' END"""


def weights(version: str) -> str:
    """A version's row of weights, if there is one."""
    return f"(FROM model_weights WHERE model_version = '{version}')"


def with_demo_override(weight_rows: str, demo: str = "true") -> str:
    """Weights after the demo override, with the flag ``overridden``."""
    return f"""(
        SELECT * REPLACE (if(overridden, 0.05, energy_w) AS energy_w,
                          if(overridden, 0.005, cart_price_w) AS cart_price_w,
                          if(overridden, -3, intercept) AS intercept)
        FROM (SELECT *, {demo} AND energy_w < 0.05 AS overridden FROM {weight_rows}))"""


def typed(events: str) -> str:
    """Events with their time, minute, price, carted value and action weight."""
    return rf"""(
        SELECT *,
               CASE WHEN regexp_full_match(event_time, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
                    THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS event_ts,
               date_trunc('minute', event_ts) AS window_start,
               coalesce(nullif(TRY_CAST(price AS FLOAT), 'NaN'::FLOAT), 0) AS price_val,
               if(event_type = 'cart', price_val::DOUBLE, 0) AS carted,
               if(event_type = 'cart', 5, 1)::DOUBLE AS weight
        FROM {events})"""


def with_vectors(events: str, vectors: str = "product_vectors") -> str:
    """Typed events with ``vector`` and its norm ``l1``; both are null for unknown products."""
    return f"""(
        FROM {typed(events)}
        LEFT JOIN (SELECT word AS product_id, vector, {l1_norm("vector")} AS l1 FROM {vectors})
        USING (product_id))"""


def complete_events(typed_events: str) -> str:
    """Typed events with a session, a product and a valid time."""
    return f"""(
        FROM {typed_events}
        WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL)"""


def scorable(events: str, vectors: str = "product_vectors") -> str:
    """Typed events with a vector and a valid time."""
    return f"(FROM {with_vectors(events, vectors)} WHERE l1 IS NOT NULL AND event_ts IS NOT NULL)"


def with_lateness(events: str) -> str:
    """Raw events with their delivery's ``cutoff`` and the flag ``late``."""
    return f"""(
        SELECT delivery, {EVENT_FIELDS}, cutoff,
               coalesce(window_start + INTERVAL 1 MINUTE <= cutoff, false) AS late
        FROM {typed(events)} JOIN (
            SELECT delivery,
                   max(max(event_ts) FILTER (product_id IS NOT NULL)) OVER (
                       ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                   ) - INTERVAL 10 MINUTE AS cutoff
            FROM {typed(events)} GROUP BY delivery) USING (delivery))"""


def on_time(events: str) -> str:
    """The raw events that are not late."""
    return f"(FROM {with_lateness(events)} WHERE NOT late)"


def minute_features(scorable_events: str, *extra: str) -> str:
    """Features, and any extra aggregates, per minute and session."""
    return f"""(
        SELECT {", ".join(["window_start", "user_session", FEATURES, *extra])}
        FROM {scorable_events} GROUP BY window_start, user_session)"""


def with_decision(features: str, weight_rows: str = PRESET_WEIGHTS) -> str:
    """Features with the score, bucket and action under each row of weights."""
    return f"""(
        SELECT *, {SCORE} AS intent_score, {bucket("intent_score")} AS intent_bucket,
               {action("intent_bucket")} AS next_best_action
        FROM {features}, {weight_rows})"""


def vector_sum(weight: str = "1", width: int = 32) -> str:
    return f"[{', '.join(f'sum(vector[{i + 1}] * {weight})' for i in range(width))}]"


def l2_norm(vector: str) -> str:
    return f"sqrt(list_dot_product({vector}, {vector}))"


def training_examples(events: str) -> str:
    """Whole-session features and the label."""
    return f"""(
        FROM (SELECT user_session, {FEATURES} FROM {with_vectors(events)}
              WHERE l1 IS NOT NULL AND event_type <> 'purchase' GROUP BY user_session)
        JOIN (SELECT user_session, max(if(event_type = 'purchase', 1, 0)) AS label FROM {events}
              WHERE product_id IS NOT NULL GROUP BY user_session) USING (user_session))"""


LIVE_EVENTS = scorable("stream_events")
LIVE_MINUTES = minute_features(LIVE_EVENTS)
