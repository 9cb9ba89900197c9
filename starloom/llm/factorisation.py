"""A second-order factorisation machine for binary classification (Rendle, ICDM 2010)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, ranges

_BATCH_ROWS = 64
_LEARNING_RATE = 0.03
_REG_PARAM = 1e-3


class SparseRows(NamedTuple):
    """Feature indices and values in compressed sparse row (CSR) format. Rows must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at ``indices``, in the given order."""
        sizes = np.diff(self.offsets)[indices]
        entries = ranges(self.offsets[indices], sizes)
        return SparseRows(
            self.features[entries], self.values[entries], sizes_to_offsets(sizes)
        )


class FactorisationMachine(NamedTuple):
    """Model parameters: a bias, plus a linear weight and a column of ``factors`` per feature.

    The interaction weight of two features is the dot product of their latent factors.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class log odds and the factor sums for each row.

        The pairwise interaction term is (square of the sum - sum of the squares) / 2, so the cost
        is linear in the number of entries.
        """
        starts = rows.offsets[:-1]
        scaled = self.factors.take(rows.features, axis=1) * rows.values
        factor_sums = np.add.reduceat(scaled, starts, axis=1)
        entry_terms = (
            self.weights[rows.features] * rows.values
            - np.square(scaled).sum(axis=0) / 2
        )
        return (
            self.bias
            + np.add.reduceat(entry_terms, starts)
            + np.square(factor_sums).sum(axis=0) / 2,
            factor_sums,
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.log_odds(rows)[0])

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean logistic loss with respect to bias, weights and factors."""
        log_odds, factor_sums = self.log_odds(rows)
        errors = (_sigmoid(log_odds) - labels) / len(labels)
        row_ids = offsets_to_segment_ids(rows.offsets)
        entry_grads = errors[row_ids] * rows.values

        def sum_by_feature(entries: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, entries, len(self.weights))

        all_pairs_grad = np.array(
            [
                sum_by_feature(entry_grads * factor_sum[row_ids])
                for factor_sum in factor_sums
            ]
        )
        self_pairs_grad = self.factors * sum_by_feature(entry_grads * rows.values)
        return [
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads),
            all_pairs_grad - self_pairs_grad,
        ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, num_features: int, rank: int, steps: int
) -> FactorisationMachine:
    """Minimise L2-regularised logistic loss with Adam. With no rows, the model predicts 0.5."""
    model = FactorisationMachine(
        np.zeros(1), np.zeros(num_features), np.zeros((rank, num_features))
    )
    if not len(labels):
        return model
    rng = np.random.default_rng(0)
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in model]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(0, len(labels), _BATCH_ROWS)
        grads = model.gradients(rows.take(batch_indices), labels[batch_indices])
        lr = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, grad, (exp_avg, exp_avg_sq) in zip(model, grads, moments):
            if param is not model.bias:
                grad += _REG_PARAM * param
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4)
            )
    return model
