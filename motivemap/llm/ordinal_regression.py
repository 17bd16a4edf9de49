"""Cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector maps each row to a latent score, and ordered thresholds bin it into a grade:
``P(grade <= k) = sigmoid(threshold[k] - score)``.
"""

from dataclasses import dataclass

import numpy as np

from motivemap.llm.training import SparseRows, sigmoid

STEPS = 600
LEARNING_RATE = 0.1
# L1 and L2 regularisation strengths, relative to the summed (not mean) log-likelihood.
LASSO, RIDGE = 0.02, 0.02


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model with shared ``weights`` and increasing thresholds between sorted ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, labels: np.ndarray, num_features: int
    ) -> "OrdinalModel":
        """Maximise the penalised likelihood with Adam, constraining weights to be non-negative.

        With only one distinct label, the model always predicts it. With no labels, it predicts 0.
        """
        grades, grade_indices = np.unique(labels, return_inverse=True)
        if len(grades) < 2:
            return cls(
                np.zeros(num_features),
                np.zeros(0),
                grades if len(grades) else np.zeros(1, int),
            )
        # Parameterise the thresholds as the first value followed by log gaps to keep them ordered.
        params = np.zeros(num_features + len(grades) - 1)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, STEPS + 1):
            grad = _gradient(
                params[:num_features], params[num_features:], features, grade_indices
            )
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
            )
            params -= LEARNING_RATE * min(1, 2 - 2 * step / STEPS) * update
            params[:num_features] = np.maximum(params[:num_features], 0)
        return cls(params[:num_features], _thresholds(params[num_features:]), grades)

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        scores = features.sum_rows(self.weights[features.columns] * features.values)
        return np.diff(sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[threshold_params[0], np.exp(threshold_params[1:])])


def _gradient(
    weights: np.ndarray,
    threshold_params: np.ndarray,
    features: SparseRows,
    grade_indices: np.ndarray,
) -> np.ndarray:
    """Return the loss gradient with respect to the weights and the threshold parameters."""
    edges = np.r_[-np.inf, _thresholds(threshold_params), np.inf]
    scores = features.sum_rows(weights[features.columns] * features.values)
    p_below = sigmoid(edges[grade_indices] - scores)
    p_above = sigmoid(scores - edges[grade_indices + 1])
    gap_term = 1 / np.expm1(np.diff(edges))[grade_indices]
    grad_terms = np.repeat(p_above - p_below, features.lengths) * features.values
    weight_grad = (
        np.bincount(features.columns, grad_terms, len(weights))
        + LASSO
        + RIDGE * weights
    )
    edge_grad = np.bincount(grade_indices, p_below + gap_term, len(edges))
    edge_grad -= np.bincount(grade_indices + 1, p_above + gap_term, len(edges))
    suffix_sums = np.cumsum(edge_grad[-2:0:-1])[::-1]
    return np.r_[weight_grad, suffix_sums * np.r_[1, np.exp(threshold_params[1:])]]
