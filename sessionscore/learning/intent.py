"""Training and validation of the purchase model.

Examples have ``energy``, ``cart_value`` and ``label`` columns. Every function here scans them
several times, so pass a materialized DataFrame.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.scoring import Weights, intent_logit, log_loss, sigmoid
from sessionscore.functions.statistics import area_under_curve, hash_bucket, total
from sessionscore.functions.vectors import array_literal, dot
from sessionscore.learning.logistic import (
    SESSION_TERMS,
    FitResult,
    fit_model,
    fit_models,
)
from sessionscore.operators.evaluation import is_purchase_outcome
from sessionscore.operators.events import is_type
from sessionscore.operators.features import is_feature_event, training_examples
from sessionscore.operators.skew import with_running_aggregate
from sessionscore.sources.scratch import materialize, create_small_df

MAX_ITERATIONS = 10
CART_WEIGHTS = (1, 2, 5, 10)
NUM_FOLDS = 3

# Sessions that start at or after this timestamp are held out for testing.
HOLDOUT_FROM = datetime(2024, 3, 1, tzinfo=UTC)


def _logit(weights: Weights | None) -> Column:
    return (
        intent_logit("cart_value", "energy", weights)
        if weights
        else F.lit(None).cast("double")
    )


def weight_columns(weights: Weights | None) -> list[Column]:
    """Return the three model weights as literal columns, which are null if there is no model."""
    return [
        F.lit(getattr(weights, name, None)).cast("double").alias(name)
        for name in (*SESSION_TERMS, "intercept")
    ]


def mean_log_loss(examples: DataFrame, weights: Weights) -> float | None:
    """Return the mean unclipped log loss (natural log), or None if there are no examples."""
    return examples.agg(F.avg(log_loss(_logit(weights), "label"))).first()[0]


def with_probability(examples: DataFrame, weights: Weights | None) -> DataFrame:
    """Add the unrounded purchase ``probability``, which is null if there is no model."""
    return examples.withColumn("probability", sigmoid(_logit(weights)))


def train_intent_model(
    examples: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> FitResult:
    """Fit an unregularised logistic regression in at most ``max_iterations`` iterations."""
    return fit_model(examples, max_steps=max_iterations)


def coefficient_table(examples: DataFrame) -> DataFrame:
    """Return the maximum-likelihood coefficients and their standard errors.

    Both are null if there is no unique finite solution.
    """
    fit = fit_model(examples, tolerance=1e-9)
    rows = [
        {
            "term": term,
            "estimate": getattr(fit.weights, term) if fit.std_errors else None,
            "std_error": fit.std_errors[term] if fit.std_errors else None,
            "examples": fit.examples,
        }
        for term in ("intercept", *SESSION_TERMS)
    ]
    schema = "term string, estimate double, std_error double, examples bigint"
    return create_small_df(examples.sparkSession, rows, schema)


def label_with_outcomes(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Label session features with reported outcomes, dropping sessions that have none."""
    labels = (
        outcomes.filter(F.isnotnull("outcome"))
        .groupBy("user_session")
        .agg(F.bool_or(is_purchase_outcome()).cast("int").alias("label"))
    )
    return features.join(labels, "user_session")


def evaluate_holdout(
    raw_events: DataFrame, vectors: DataFrame, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Train on sessions that start before ``holdout_from``; report log loss and AUC per split."""
    examples = training_examples(raw_events, vectors, F.min("event_ts").alias("began"))
    split = F.when(F.col("began") >= F.lit(holdout_from), "test").otherwise("train")
    examples = materialize(
        examples.select(split.alias("split"), "energy", "cart_value", "label"),
        "examples",
    )
    weights = fit_model(examples.filter(F.col("split") == "train")).weights

    label_counts = examples.groupBy("split", _logit(weights).alias("logit")).agg(
        F.sum("label").alias("positives"), F.sum(1 - F.col("label")).alias("negatives")
    )
    ranked = with_running_aggregate(
        label_counts,
        "so_far",
        F.sum,
        F.col("negatives"),
        ["split"],
        ["logit"],
        examples,
    )
    count = F.sum(F.col("positives") + F.col("negatives"))
    loss = F.col("positives") * log_loss("logit", F.lit(1))
    loss += F.col("negatives") * log_loss("logit", F.lit(0))
    auc = F.when(
        F.count("logit") > 0, area_under_curve("positives", "negatives", "so_far")
    )
    return ranked.groupBy("split").agg(
        count.alias("examples"),
        F.sum("positives").alias("positives"),
        *weight_columns(weights),
        (F.sum(loss) / count).alias("log_loss"),
        auc.alias("auc"),
    )


def tune_cart_weight(
    raw_events: DataFrame,
    vectors: DataFrame,
    cart_weights: Sequence[int] = CART_WEIGHTS,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return the training and cross-validated log loss for each candidate cart event weight.

    Energy is linear in the cart weight, so events are aggregated once into separate cart and
    non-cart sums. Each weight gets one model per held-out fold plus one trained on all sessions,
    and all models are fitted in the same scans.
    """
    energy_filters = {"cart_energy": is_type("cart"), "other_energy": ~is_type("cart")}
    energy_aggs = [
        total(F.when(is_feature_event() & condition, F.col("product_energy"))).alias(
            name
        )
        for name, condition in energy_filters.items()
    ]
    fold = hash_bucket(F.lit("fold"), "user_session", num_folds).alias("fold")
    sessions = training_examples(raw_events, vectors, *energy_aggs)

    param_grid = [
        (weight, fold_id) for weight in cart_weights for fold_id in range(num_folds + 1)
    ]
    variants = F.posexplode(array_literal(param_grid, 2)).alias("model", "variant")
    examples = (
        materialize(
            sessions.select(fold, *energy_filters, "cart_value", "label"), "examples"
        )
        .select("*", variants)
        .withColumns(
            {"cart_weight": F.col("variant")[0], "held_out": F.col("variant")[1]}
        )
        .withColumn(
            "energy",
            F.col("other_energy") + F.col("cart_weight") * F.col("cart_energy"),
        )
    )
    is_holdout = F.col("fold") == F.col("held_out")
    fits = fit_models(examples.filter(~is_holdout), len(param_grid))

    # A fold with only one class in its training data has no model, so it predicts 0.5.
    model_weights = [fit.weights or Weights(0.0, 0.0, 0.0) for fit in fits]
    coefficients = array_literal(
        [(w.intercept, w.cart_price_w, w.energy_w) for w in model_weights], 2
    )
    logit = dot(
        coefficients[F.col("model")], F.array(F.lit(1.0), "cart_value", "energy")
    )
    holdout = examples.filter(is_holdout).withColumn("logit", logit)
    cv_losses = dict(
        holdout.groupBy("cart_weight").agg(F.avg(log_loss("logit", "label"))).collect()
    )
    best_weight = min(
        sorted(cv_losses), key=lambda weight: round(cv_losses[weight], 12), default=None
    )

    rows = []
    for weight, fit in zip(cart_weights, fits[num_folds :: num_folds + 1]):
        row = {"cart_weight": weight, "examples": fit.examples}
        if fit.weights:
            row |= {
                "fit_loss": fit.log_loss,
                "cv_loss": cv_losses[weight],
                "best": weight == best_weight,
            }
        rows.append(row)
    schema = "cart_weight int, examples bigint, fit_loss double, cv_loss double, best boolean"
    return create_small_df(raw_events.sparkSession, rows, schema)
