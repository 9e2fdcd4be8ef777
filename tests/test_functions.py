"""Edge case tests for column expressions."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sessionscore.functions import parsing, scoring, times
from sessionscore.functions import vectors as vector_functions
from sessionscore.functions.scoring import PRESET_WEIGHTS, Weights
from tests import made_up
from tests.compare import rows


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values, preserving input order."""

    def evaluate(column_fn, values, dtype="string"):
        df = made_up.table(
            spark, list(enumerate(values)), f"n int, value {dtype}"
        ).repartition(1)
        return [
            result for _, result in sorted(rows(df.select("n", column_fn("value"))))
        ]

    return evaluate


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_timestamps_in_exact_format(apply, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "2024-02-29 23:59:59 UTC": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00 UTC": datetime(2024, 3, 10, 2, 30),
        "1969-12-31 23:59:59 UTC": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        *(None, "", "nan", "2024-01-01 00:00:01", "2024-01-01 00:00:01.5 UTC"),
        *(
            "2023-02-29 00:00:00 UTC",
            "2024-01-01 24:00:00 UTC",
            "2024-01-01 00:00:60 UTC",
        ),
        *(
            "2024-1-01 00:00:01 UTC",
            " 2024-01-01 00:00:01 UTC",
            "2024-01-01 00:00:01 UTC\n",
        ),
        *("2024-01-01T00:00:01Z", "2024-01-01 00:00:01 utc", "0000-01-01 00:00:00 UTC"),
    ]
    assert apply(parsing.parse_event_time, valid) == list(valid.values())
    assert apply(parsing.parse_event_time, invalid) == [None] * len(invalid)


def test_prices_parse_as_float32_and_invalid_values_default_to_zero(apply):
    prices = {
        "19.99": float(np.float32(19.99)),
        "-5": -5.0,
        " +1.2e2 ": 120.0,
        "Infinity": math.inf,
        **dict.fromkeys([None, "", "NaN", "abc", "12,50", "€9.99"], 0.0),
    }
    parsed = apply(lambda text: parsing.zero_fill(parsing.parse_price(text)), prices)
    assert parsed == list(prices.values())


def test_parse_price_rejects_java_numeric_literals(apply):
    assert apply(parsing.parse_price, ["3f", "12D", "1.f", "0x1p3", "1e1"]) == [
        None
    ] * 4 + [10.0]


def test_zero_fill_preserves_double_precision(apply):
    assert apply(parsing.zero_fill, [0.1, math.nan, None], "double") == [0.1, 0.0, 0.0]


def test_action_weight_is_five_only_for_exact_cart_match(apply):
    event_types = ["cart", "Cart", "cart ", "purchase", None]
    assert apply(scoring.action_weight, event_types) == [5.0, 1.0, 1.0, 1.0, 1.0]


def test_scores_saturate_without_overflow(apply):
    assert apply(scoring.intent_score, [-1000.0, 0.0, 1000.0], "double") == [
        0.0,
        0.5,
        1.0,
    ]


def test_thresholds_are_inclusive_and_apply_after_rounding(apply):
    logits = [math.log(p / (1 - p)) for p in (0.39994, 0.39996, 0.69994, 0.69996)]
    buckets = apply(
        lambda z: scoring.intent_bucket(scoring.intent_score(z)),
        [*logits, None],
        "double",
    )
    assert buckets == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW"]


def test_nan_score_maps_to_log_only(apply):
    actions = apply(
        lambda s: scoring.next_best_action(scoring.intent_bucket(s)),
        [math.nan],
        "double",
    )
    assert actions == ["LOG_ONLY"]


def test_buckets_map_to_expected_actions(apply):
    actions = apply(scoring.next_best_action, ["HIGH", "MEDIUM", "LOW", "high", None])
    assert actions == [
        "PUSH_DISCOUNT",
        "EMAIL_NUDGE",
        "LOG_ONLY",
        "LOG_ONLY",
        "LOG_ONLY",
    ]


def test_score_bins_have_exact_decimal_edges(apply):
    scores = [0.0, 0.0999, 0.1, 0.29, 0.57, 0.58, 0.9999, 1.0]
    bins = apply(lambda score: scoring.score_bin(score, 100), scores, "double")
    assert bins == [0, 9, 10, 29, 57, 58, 99, 99]


def test_log_loss_stays_finite_for_extreme_logits(apply):
    losses = apply(
        lambda z: scoring.log_loss(z, F.lit(1)), [-5000.0, 0.0, 5000.0], "double"
    )
    assert losses == pytest.approx([5000.0, math.log(2), 0.0])


def test_demo_mode_replaces_only_weights_below_the_preset():
    below_preset = Weights(0.0499, 1.0, 1.0)
    at_preset = Weights(0.05, 1.0, 1.0)
    assert (below_preset.effective(True), below_preset.effective(False)) == (
        PRESET_WEIGHTS,
        below_preset,
    )
    assert at_preset.effective(True) == at_preset


def test_depth_affects_logit_only_when_weighted(spark):
    schema = "cart_value double, energy double, depth int"
    features_df = made_up.table(spark, [(100.0, 10.0, 4)], schema)
    models = (PRESET_WEIGHTS, Weights(0.05, 0.005, -3.0, depth_w=0.25))
    logits_df = features_df.select(
        F.array(*(scoring.intent_logit("cart_value", "energy", w) for w in models))
    )
    assert logits_df.first()[0] == pytest.approx([-2.0, -1.0])


def test_windows_and_dates_are_truncated_in_utc(apply):
    instants = [datetime(2024, 3, 10, 0, 59, 59), datetime(1969, 12, 31, 23, 59, 59)]
    hours = apply(
        lambda t: times.window_start(t, timedelta(hours=1)), instants, "timestamp"
    )
    assert hours == [datetime(2024, 3, 10), datetime(1969, 12, 31, 23)]
    assert apply(times.utc_date, instants, "timestamp") == [
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]


@pytest.mark.parametrize("size", [timedelta(0), timedelta(seconds=1.5)])
def test_windows_must_be_whole_seconds(size):
    with pytest.raises(ValueError, match="whole seconds"):
        times.window_start("event_ts", size)


def test_energy_of_mllib_vectors_is_l1_norm(apply):
    def compute_mllib_energy(array):
        return vector_functions.l1_energy(
            vector_functions.embedding_array(array_to_vector(array))
        )

    assert apply(compute_mllib_energy, [[3.0, -4.0], [0.0, 0.0]], "array<double>") == [
        7.0,
        0.0,
    ]


def test_zero_vectors_have_null_cosine_and_normalize_to_zero(apply):
    arrays = [[3.0, 4.0], [0.0, 0.0], None]
    x_axis = F.lit([1.0, 0.0])
    cosines = apply(
        lambda v: vector_functions.cosine(v, x_axis), arrays, "array<double>"
    )
    assert cosines == [0.6, None, None]
    assert apply(vector_functions.unit, arrays, "array<double>") == [
        (0.6, 0.8),
        (0.0, 0.0),
        None,
    ]
