"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent vector. Each pair of features contributes the dot
product of their vectors, scaled by their values. These pairwise interactions sum to half of
``sum(v * x) ** 2 - sum((v * x) ** 2)``, so the cost of a row is linear in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sessionscore.llm.buffers import lengths_to_offsets, ragged_arange, reduce_between

_BATCH_ROWS = 64
_LEARNING_RATE = 0.05
_INIT_SCALE = 0.02

# Keeps a feature's first AdaGrad updates small when its gradients are small.
_INITIAL_ACCUMULATOR = 0.1


class SparseRows(NamedTuple):
    """Sparse rows in CSR format: feature indices, values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = np.repeat(self.offsets[indices], lengths) + ragged_arange(lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a bias and one parameter row per feature: linear weight, then latent vector."""

    bias: float
    parameters: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = reduce_between(np.add, terms, rows.offsets)
        sum_squares = reduce_between(np.add, terms * terms, rows.offsets)
        interactions = (sums * sums - sum_squares)[:, 1:].sum(axis=1, dtype=float) / 2
        return (
            terms,
            sums,
            (1 + np.tanh((self.bias + sums[:, 0] + interactions) / 2)) / 2,
        )

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(rows)[2]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features in the rows and the summed log loss gradient for each."""
        terms, sums, probabilities = self._forward(rows)
        lengths = np.diff(rows.offsets)
        grads = np.repeat(sums, lengths, axis=0) - terms
        grads[:, 0] = 1
        grads *= (np.repeat(probabilities - labels, lengths) * rows.values)[:, None]
        order = np.argsort(rows.features)
        features, starts = np.unique(rows.features[order], return_index=True)
        return features, np.add.reduceat(grads.take(order, axis=0), starts)


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int,
    decay: float,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit with mini-batch AdaGrad, with the bias fixed at the smoothed log-odds of label 1."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros((n_features, 1 + rank), np.float32)
    active_features = np.flatnonzero(np.bincount(rows.features, minlength=1))
    parameters[active_features, 1:] = rng.normal(
        0, _INIT_SCALE, (len(active_features), rank)
    )
    model = FactorisationMachine(
        float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), parameters
    )
    accumulator = np.full_like(parameters, _INITIAL_ACCUMULATOR)
    for _ in range(steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        features, grads = model.gradients(rows.take(batch), labels[batch])
        grads += decay * parameters[features]
        accumulator[features] += grads * grads
        parameters[features] -= _LEARNING_RATE * grads / np.sqrt(accumulator[features])
    return model
