"""Purchase model and routing rules: event weights, intent scores, buckets and actions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionscore.functions.columns import ColumnOrName, as_column

# Cart events weight their product's energy by 5; all other events weight it by 1.
CART_WEIGHT = 5.0

# Routing: buckets in ascending order of intent, their actions, and the top two's minimum scores.
BUCKETS = ("LOW", "MEDIUM", "HIGH")
ACTIONS = ("LOG_ONLY", "EMAIL_NUDGE", "PUSH_DISCOUNT")
MEDIUM_SCORE_THRESHOLD = 0.4
HIGH_SCORE_THRESHOLD = 0.7

LOW, MEDIUM, HIGH = BUCKETS
LOG_ONLY, EMAIL_NUDGE, PUSH_DISCOUNT = ACTIONS

# Scores have four decimal places, so there are only 10,001 distinct values.
SCORE_DECIMALS = 4
SCORE_SCALE = 10**SCORE_DECIMALS


@dataclass(frozen=True)
class Weights:
    """Purchase model coefficients. Only models trained on one-minute windows use ``depth_w``."""

    energy_w: float
    cart_price_w: float
    intercept: float
    depth_w: float = 0.0

    def overridden(self, demo: bool) -> bool:
        """Check whether demo mode overrides these weights as too small to reach all buckets."""
        return demo and self.energy_w < PRESET_WEIGHTS.energy_w

    def effective(self, demo: bool) -> "Weights":
        """Return the weights used for scoring in the given mode."""
        return PRESET_WEIGHTS if self.overridden(demo) else self


# Manually chosen weights for demo mode.
PRESET_WEIGHTS = Weights(energy_w=0.05, cart_price_w=0.005, intercept=-3.0)


def action_weight(
    event_type: ColumnOrName, cart: float = CART_WEIGHT, other: float = 1.0
) -> Column:
    """Return an event's energy weight. Only the exact type ``cart`` gets the cart weight."""
    return F.when(as_column(event_type) == "cart", float(cart)).otherwise(float(other))


def intent_logit(
    cart_value: ColumnOrName,
    energy: ColumnOrName,
    weights: Weights,
    depth: ColumnOrName = "depth",
) -> Column:
    """Compute the log-odds of a purchase. ``depth`` is read only if its weight is nonzero."""
    logit = F.lit(weights.intercept) + as_column(cart_value) * weights.cart_price_w
    logit += as_column(energy) * weights.energy_w
    return logit + as_column(depth) * weights.depth_w if weights.depth_w else logit


def sigmoid(logit: ColumnOrName) -> Column:
    return 1 / (1 + F.exp(-as_column(logit)))


def intent_score(logit: ColumnOrName) -> Column:
    """Return the purchase probability, rounded half-up to four decimal places."""
    return F.round(sigmoid(logit), SCORE_DECIMALS)


def log_loss(logit: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute one prediction's log loss (natural log), numerically stable for large logits."""
    neg_margin = as_column(logit) * (1 - 2 * as_column(label))
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))


def score_to_fixed_point(score: ColumnOrName) -> Column:
    """Convert a score to integer ten-thousandths so that sums and bin edges are exact."""
    return F.floor(as_column(score) * SCORE_SCALE + 0.5)


def score_bin(score: ColumnOrName, num_bins: int) -> Column:
    """Return a score's equal-width bin index. A score of 1 falls in the last bin."""
    bin_index = F.floor(score_to_fixed_point(score) * num_bins / SCORE_SCALE)
    return F.least(bin_index, F.lit(num_bins - 1)).cast("int")


def bucket_rank(bucket: ColumnOrName) -> Column:
    """Return a bucket's index in `BUCKETS`. Unknown values get the lowest rank."""
    bucket = as_column(bucket)
    return F.when(bucket == HIGH, 2).when(bucket == MEDIUM, 1).otherwise(0)


def bucket_name(rank: ColumnOrName) -> Column:
    """Return the bucket name for a rank; the inverse of `bucket_rank`."""
    return F.get(F.lit(list(BUCKETS)), as_column(rank))


def intent_bucket(
    score: ColumnOrName,
    high: float = HIGH_SCORE_THRESHOLD,
    medium: float = MEDIUM_SCORE_THRESHOLD,
) -> Column:
    """Map a rounded score to its bucket. Thresholds are inclusive; null and NaN map to ``LOW``."""
    score = F.nanvl(score, F.lit(None))
    thresholds_met = (score >= medium).cast("int") + (score >= high).cast("int")
    return bucket_name(F.coalesce(thresholds_met, F.lit(0)))


def next_best_action(bucket: ColumnOrName) -> Column:
    """Return the marketing action for a bucket. This is only a label; nothing is sent."""
    return F.get(F.lit(list(ACTIONS)), bucket_rank(bucket))
