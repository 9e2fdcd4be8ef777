"""A Newton solver that fits multiple logistic regression models to their exact optima at once.

A session id shared by many shoppers has features a million times larger than usual. MLlib's solver
scales by the standard deviation, which such an outlier dominates, and then stalls far from the
optimum. Newton's method is scale-invariant. Each iteration is one grouped aggregation over the
examples, so all folds and variants share the same scans. The solver is warm-started from the
optimum of a coarse histogram of the examples, so it needs only about three iterations.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.scoring import Weights
from sessionscore.functions.vectors import array_literal

# Maps each weight name to its feature column.
SESSION_TERMS = {"energy_w": "energy", "cart_price_w": "cart_value"}
WINDOW_TERMS = {"depth_w": "depth", **SESSION_TERMS}

# Iteration limits for the full dataset and for its histogram, where iterations are very cheap.
MAX_STEPS = 60
_MAX_HISTOGRAM_STEPS = 400

# Prices outside the float32 range are read as infinite and clamped back to that range.
_MAX_PRICE = float(np.finfo(np.float32).max)

# Each bin is two thirds wider than the last. The edge bins hold values below -27 and above 10**12.
_BINS_PER_E_FOLD = 2
_FIRST_BIN, _LAST_BIN = -9, 57

# The line search tries these multiples of the Newton step in one scan, until its relative size
# is small.
_STEP_SIZES = (1.0, 0.25, 4.0)
_NEAR_OPTIMUM = 0.02

# Convergence requires the relative change in every logit to be below this threshold.
_LOGIT_TOLERANCE = 1e-3

# A total loss below this means that the classes are separable.
_PERFECT_LOSS = 1e-7

# Scale factors applied to a separable histogram's weights to get candidate starting points.
_SEPARABLE_STEP_SIZES = tuple(4.0**-power for power in range(6))

# Relative tolerances for rounding error: one for losses, one for steps and eigenvalues.
_LOSS_TOLERANCE = 1e-11
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class FitResult:
    """A fitted model. ``weights`` and ``log_loss`` are None unless both classes are present.

    ``std_errors`` is set only if the weights are the unique finite maximum-likelihood estimate.
    """

    examples: int = 0
    positives: int = 0
    weights: Weights | None = None
    log_loss: float | None = None
    std_errors: Mapping[str, float] | None = None

    def summary(self) -> dict:
        """Return the counts, loss and weights as a flat dict for reporting."""
        fields = {
            "examples": self.examples,
            "positives": self.positives,
            "log_loss": self.log_loss,
        }
        return fields | (vars(self.weights) if self.weights else {})


@dataclass(frozen=True)
class _LossEvaluation:
    """The total loss, negative gradient (``slope``) and Hessian (``information``) at a point."""

    coefficients: np.ndarray
    loss: float
    slope: np.ndarray
    information: np.ndarray

    def covariance(self) -> tuple[np.ndarray, bool]:
        """Return the (pseudo-)inverse of the information matrix and whether it has full rank."""
        scale = np.sqrt(np.diag(self.information))
        scale_matrix = np.outer(*[np.where(scale > 0, scale, 1.0)] * 2)
        eigvals, eigvecs = np.linalg.eigh(self.information / scale_matrix)
        nonzero = eigvals > _ROUNDING_TOLERANCE
        return (eigvecs[:, nonzero] / eigvals[nonzero]) @ eigvecs[
            :, nonzero
        ].T / scale_matrix, bool(nonzero.all())

    def step(self) -> np.ndarray:
        return self.covariance()[0] @ self.slope


def _max_relative_change(changes: np.ndarray, values: np.ndarray) -> float:
    return float(np.max(np.abs(changes) / (1 + np.abs(values))))


@dataclass
class _Optimizer:
    """The state of a damped Newton solver for one model.

    ``trials`` are the coefficients to evaluate next. Steps are measured by their effect on typical
    ``inputs``, a measure that stays large if the classes are separable.
    """

    inputs: np.ndarray
    tolerance: float
    trials: list[np.ndarray]
    best: _LossEvaluation | None = None
    damping: float = 1.0
    converged: bool = False

    def advance(self, evaluations: Sequence[_LossEvaluation]) -> None:
        """Accept the trial with the lowest loss, or backtrack if all trials increase the loss."""
        min_loss = min(evaluation.loss for evaluation in evaluations)
        if self.best and min_loss > self.best.loss * (1 + _LOSS_TOLERANCE):
            self.damping /= 16
        else:
            self.best = next(
                e for e in evaluations if e.loss <= min_loss * (1 + _LOSS_TOLERANCE)
            )
            self.damping = 1.0
        coefficients = self.best.coefficients
        step = self.best.step()
        input_scale = np.abs(self.inputs).max(axis=0)
        change = _max_relative_change(step * input_scale, coefficients * input_scale)
        # An outlier's large terms can cancel out, so even a tiny step can still change its logit.
        logits_converged = (
            _max_relative_change(self.inputs @ step, self.inputs @ coefficients)
            < _LOGIT_TOLERANCE
        )
        self.converged = logits_converged and change < self.tolerance
        if (
            self.converged
            or change * self.damping < _ROUNDING_TOLERANCE
            or self.best.loss < _PERFECT_LOSS
        ):
            self.trials = []
        else:
            step_sizes = _STEP_SIZES[:1] if change < _NEAR_OPTIMUM else _STEP_SIZES
            self.trials = [
                coefficients + step * self.damping * size for size in step_sizes
            ]


@dataclass(frozen=True)
class _Histogram:
    """Binned examples for one model. Each bin has a class (1 or -1), a count and mean inputs."""

    sides: np.ndarray
    sizes: np.ndarray
    inputs: np.ndarray

    def counts(self) -> tuple[int, int]:
        """Return the total and positive example counts."""
        return int(self.sizes.sum()), int(self.sizes[self.sides > 0].sum())

    def evaluate(self, coefficients: np.ndarray) -> _LossEvaluation:
        margins = self.sides * (self.inputs @ coefficients)
        losses = np.logaddexp(0, -margins)
        weighted_errors = self.sizes * np.exp(-np.logaddexp(0, margins))
        neg_gradient = self.inputs.T @ (weighted_errors * self.sides)
        information = (self.inputs.T * weighted_errors * np.exp(-losses)) @ self.inputs
        return _LossEvaluation(
            coefficients, self.sizes @ losses, neg_gradient, information
        )

    def search(self, tolerance: float) -> _Optimizer:
        """Return an optimizer warm-started from this histogram's optimum, or else the base rate."""
        num_examples, num_positives = self.counts()
        intercept_only = np.zeros(self.inputs.shape[1])
        intercept_only[0] = math.log(num_positives / (num_examples - num_positives))
        coarse_optimizer = _Optimizer(self.inputs, tolerance, [intercept_only])
        for _ in range(_MAX_HISTOGRAM_STEPS):
            coarse_optimizer.advance(
                [self.evaluate(trial) for trial in coarse_optimizer.trials]
            )
            if not coarse_optimizer.trials:
                break
        # Bins can be separable even if the examples are not. Then only the direction is useful.
        scales = [1.0] if coarse_optimizer.converged else _SEPARABLE_STEP_SIZES
        warm_starts = [coarse_optimizer.best.coefficients * scale for scale in scales]
        return _Optimizer(self.inputs, tolerance, [intercept_only, *warm_starts])


def _build_design_matrix(examples: DataFrame, feature_cols: Iterable[str]) -> DataFrame:
    """Select ``model``, the signed label ``side`` (1 or -1) and finite inputs, with ``x0`` = 1."""
    input_exprs = (
        f"CASE WHEN isnan({name}) THEN 0D WHEN abs({name}) = double('inf') "
        f"THEN sign({name}) * {_MAX_PRICE} ELSE {name} END AS x{i}"
        for i, name in enumerate(feature_cols, start=1)
    )
    return examples.selectExpr(
        "model", "2D * label - 1 AS side", "1D AS x0", *input_exprs
    )


def _build_histograms(
    design_matrix: DataFrame, num_inputs: int
) -> dict[int, _Histogram]:
    """Aggregate each model's examples into a fixed grid of logarithmic bins in a single scan."""
    input_cols = [f"x{i}" for i in range(num_inputs)]
    positions = (f"asinh({name}) * {_BINS_PER_E_FOLD}" for name in input_cols[1:])
    bins = (
        F.expr(f"floor(least(greatest({pos}, {_FIRST_BIN}), {_LAST_BIN}))")
        for pos in positions
    )
    bin_stats = (
        design_matrix.groupBy("model", "side", *bins)
        .agg(
            F.count("*").alias("size"),
            *(F.avg(name).alias(name) for name in input_cols),
        )
        .select("model", "side", "size", *input_cols)
    )
    table = np.column_stack(
        [column.to_numpy() for column in bin_stats.toArrow().columns]
    )
    rows_by_model = {
        int(model): table[table[:, 0] == model] for model in np.unique(table[:, 0])
    }
    return {
        model: _Histogram(rows[:, 1], rows[:, 2], rows[:, 3:])
        for model, rows in rows_by_model.items()
    }


def _derivative_sums(num_inputs: int) -> list[Column]:
    """Build loss and derivative aggregates over ``x0``, ``x1``, ... and the signed ``margin``."""
    neg_gradient = (f"sum(residual * x{i})" for i in range(num_inputs))
    information = (
        f"sum(curvature * x{min(i, j)} * x{max(i, j)})"
        for i in range(num_inputs)
        for j in range(num_inputs)
    )
    return [
        F.expr("sum(greatest(-margin, 0D) + log1p(odds)) AS loss"),
        F.expr(f"array({', '.join(neg_gradient)}) AS slope"),
        F.expr(f"array({', '.join(information)}) AS information"),
    ]


def _evaluate(
    design_matrix: DataFrame, num_inputs: int, trials: Sequence[list]
) -> dict[int, list[_LossEvaluation]]:
    """Compute the loss and derivatives for every trial of every model in a single scan."""
    logit = " + ".join(f"b[{i}] * x{i}" for i in range(num_inputs))
    model_trials = array_literal(trials, 3)[F.col("model")]
    sums = (
        design_matrix.select("*", F.posexplode(model_trials).alias("trial", "b"))
        .selectExpr("*", f"side * ({logit}) AS margin", "exp(-abs(margin)) AS odds")
        .selectExpr(
            "*",
            "side * if(margin > 0, odds, 1D) / (1 + odds) AS residual",
            "odds / ((1 + odds) * (1 + odds)) AS curvature",
        )
        .groupBy("model", "trial")
        .agg(*_derivative_sums(num_inputs))
    )
    evaluations: dict[int, list[_LossEvaluation]] = {}
    for model, trial, loss, neg_gradient, information in sorted(sums.collect()):
        derivatives = np.array(neg_gradient), np.reshape(
            information, (num_inputs, num_inputs)
        )
        evaluations.setdefault(model, []).append(
            _LossEvaluation(trials[model][trial], loss, *derivatives)
        )
    return evaluations


def fit_models(
    examples: DataFrame,
    models: int,
    terms: Mapping[str, str] = SESSION_TERMS,
    start: Weights | None = None,
    tolerance: float = 1e-5,
    max_steps: int = MAX_STEPS,
) -> list[FitResult]:
    """Fit one unregularised model with an intercept per zero-based id in the ``model`` column.

    The examples need a 0/1 ``label`` and are scanned about four times, so they should be
    materialized. ``start`` is a warm start that saves scans if it is near the optimum. Fitting
    stops when no weight would change by more than the relative ``tolerance``, or after
    ``max_steps`` iterations.
    """
    names = ["intercept", *terms]
    design_matrix = _build_design_matrix(examples, terms.values())
    fits, optimizers = [FitResult()] * models, {}
    for model, histogram in _build_histograms(design_matrix, len(names)).items():
        fits[model] = FitResult(*histogram.counts())
        if 0 < fits[model].positives < fits[model].examples:
            optimizers[model] = histogram.search(tolerance)
            if start:
                optimizers[model].trials.append(
                    np.array([getattr(start, name) for name in names])
                )

    for _ in range(max_steps):
        trials = [
            optimizers[model].trials if model in optimizers else []
            for model in range(models)
        ]
        if not any(trials):
            break
        for model, evaluations in _evaluate(design_matrix, len(names), trials).items():
            optimizers[model].advance(evaluations)

    for model, optimizer in optimizers.items():
        covariance, full_rank = optimizer.best.covariance()
        std_errors = dict(zip(names, np.sqrt(np.diag(covariance)).tolist()))
        fits[model] = FitResult(
            fits[model].examples,
            fits[model].positives,
            Weights(**dict(zip(names, optimizer.best.coefficients.tolist()))),
            optimizer.best.loss / fits[model].examples,
            std_errors if optimizer.converged and full_rank else None,
        )
    return fits


def fit_model(examples: DataFrame, **options) -> FitResult:
    """Fit a single model on all examples. See `fit_models` for options."""
    return fit_models(examples.withColumn("model", F.lit(0)), 1, **options)[0]
