"""Single-machine reference implementations of the statistics that the library computes on Spark."""

import numpy as np

from sessionscore.plans import sql
from tests.compare import run_sql

SESSION_WEIGHTS = ("intercept", "energy_w", "cart_price_w")


def fetch(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def load_vectors(
    data_dir: str, table_name: str = "product_vectors"
) -> dict[str, np.ndarray]:
    return {
        word: np.array(vector) for word, vector in fetch(data_dir, f"FROM {table_name}")
    }


def session_examples(
    data_dir: str, events_table: str = "event_history"
) -> dict[str, tuple]:
    """Return the energy, cart value and label of each training session."""
    examples = sql.training_examples(events_table)
    query = f"SELECT user_session, energy, cart_value, label FROM {examples}"
    return {session: tuple(values) for session, *values in fetch(data_dir, query)}


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


class LabeledExamples:
    """Feature rows with the label in the last column. The first weight is the intercept."""

    def __init__(self, rows):
        data = np.array(list(rows), dtype=float)
        self.inputs = np.column_stack([np.ones(len(data)), data[:, :-1]])
        self.labels = data[:, -1]

    def counts(self) -> tuple[int, int]:
        return len(self.labels), int(self.labels.sum())

    def probabilities(self, weights) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.inputs @ weights))

    def loss(self, weights) -> float:
        return np.logaddexp(0, (1 - 2 * self.labels) * (self.inputs @ weights)).mean()

    def constant_loss(self) -> float:
        base_rate = self.labels.mean()
        return -base_rate * np.log(base_rate) - (1 - base_rate) * np.log(1 - base_rate)

    def information(self, weights) -> np.ndarray:
        probs = self.probabilities(weights)
        return (self.inputs.T * probs * (1 - probs)) @ self.inputs

    def best_weights(self) -> np.ndarray:
        weights = np.zeros(self.inputs.shape[1])
        for _ in range(100):
            gradient = self.inputs.T @ (self.labels - self.probabilities(weights))
            step = np.linalg.lstsq(self.information(weights), gradient, rcond=1e-20)[0]
            while self.loss(weights + step) > self.loss(weights) + 1e-14:
                step /= 2
            weights += step
        return weights

    def least_loss(self) -> float:
        return self.loss(self.best_weights())

    def auc(self, weights) -> float:
        logits = self.inputs @ weights
        pairwise_diffs = np.subtract.outer(
            logits[self.labels == 1], logits[self.labels == 0]
        )
        return (np.sign(pairwise_diffs.round(12)).mean() + 1) / 2


def fit_isotonic(positives: list[int], totals: list[int]) -> list[float]:
    """Fit non-decreasing rates with the isotonic regression max-min formula over all ranges."""
    cum_positives, cum_totals = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (positives, totals)
    )

    def fit_rate(index: int) -> float:
        starts = slice(index + 1)
        ends = slice(index + 1, None)
        rates = (cum_positives[ends] - cum_positives[starts, None]) / (
            cum_totals[ends] - cum_totals[starts, None]
        )
        return rates.min(axis=1).max()

    return [fit_rate(index) for index in range(len(totals))]
