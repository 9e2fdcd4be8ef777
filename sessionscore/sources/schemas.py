"""Table schemas as Spark DDL strings."""

# Raw event fields. Producers send all of them as nullable strings.
EVENT_FIELDS = ("event_time", "event_type", "product_id", "price", "user_session")

BRONZE = ", ".join(f"{name} string" for name in EVENT_FIELDS)
LANDED = f"{BRONZE}, arrived_at timestamp"
SILVER = f"{BRONZE}, event_ts timestamp, price_val float, prod_vec array<double>"
DECISION = (
    "window_start timestamp, window_end timestamp, user_session string, cart_value double, "
    "depth bigint, intent_score double, intent_bucket string, next_best_action string"
)
GOLD = f"{DECISION}, energy double, model_version string, batch_time timestamp"
VECTORS = "word string, vector array<double>"
WEIGHTS = "energy_w double, cart_price_w double, intercept double"
CALIBRATION = (
    "intent_score double, sessions bigint, positives bigint, probability double"
)
OUTCOMES = (
    "outcome_id bigint, user_session string, outcome string, outcome_time timestamp, "
    "revenue double, reported_at timestamp"
)

# Schemas of the recorded tables read by the built-in queries.
RECORDED_SCHEMAS = {
    "event_history": f"{BRONZE}, category_code string, brand string",
    "stream_events": f"{BRONZE}, delivery int, arrived_at timestamp",
    "feed_lines": "file_name string, line_no bigint, delivery int, payload string",
    "product_vectors": VECTORS,
    "candidate_vectors": VECTORS,
    "model_weights": f"model_version string, {WEIGHTS}",
    "decision_log": f"{DECISION}, batch_time timestamp, batch_id bigint",
    "action_outcomes": OUTCOMES,
    "experiment_arms": "user_session string, experiment string, arm string, assigned_at timestamp",
}
