"""A second-order factorisation machine for binary classification (Rendle, 2010).

Every feature has a weight and a short vector of latent factors, and the interaction weight of two
features is the dot product of their factors. The sum over all pairs equals half the difference
between the squared sum and the sum of squares, so a row is scored in time linear in its features.
"""

from dataclasses import dataclass

import numpy as np

from motivemap.llm.training import SparseRows, sigmoid

STEPS = 500
BATCH_SIZE = 32
LEARNING_RATE = 0.1
WEIGHT_DECAY = 0.002


@dataclass
class FactorisationMachine:
    """A model with a global ``bias`` and per-feature linear ``weights`` and latent ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        dim: int,
        rank: int,
        steps: int = STEPS,
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with AdaGrad, for at least ``steps`` steps and one epoch.

        Training is deterministic given the rows and their order. With no training rows, the model
        always predicts a probability of 0.5.
        """
        rng = np.random.default_rng(0)
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        model = cls(
            np.log(odds), np.zeros(dim, np.float32), np.zeros((dim, rank), np.float32)
        )
        if not len(labels):
            return model
        seen = np.bincount(features.columns, minlength=dim) > 0
        model.factors[seen] = rng.normal(0, 0.05, (seen.sum(), rank))
        epochs = -(-steps * BATCH_SIZE // len(labels))
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
        # Start the accumulators at one so a rare word doesn't take a full step on a tiny gradient.
        grad_sq_sum = np.ones((dim, 1 + rank), np.float32)
        bias_grad_sq_sum = 1.0
        for batch in np.array_split(order, len(order) // BATCH_SIZE):
            bias_grad, active, grads = model._gradient(
                features.take(batch), labels[batch]
            )
            grad_sq_sum[active] += grads**2
            bias_grad_sq_sum += bias_grad**2
            updates = LEARNING_RATE * grads / np.sqrt(grad_sq_sum[active])
            model.bias -= LEARNING_RATE * bias_grad / np.sqrt(bias_grad_sq_sum)
            model.weights[active] -= updates[:, 0]
            model.factors[active] -= updates[:, 1:]
        return model

    def logits(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return self._forward(features)[0]

    def _forward(
        self, features: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, the factors scaled by each stored value, and their per-row sums."""
        scaled = self.factors.take(features.columns, axis=0) * features.values[:, None]
        sums = features.sum_rows(scaled)
        sq_norms = np.einsum("ij,ij->i", scaled, scaled)
        unary = features.sum_rows(
            self.weights[features.columns] * features.values - sq_norms / 2
        )
        return (
            self.bias + unary + np.square(sums).sum(axis=1, dtype=np.float64) / 2,
            scaled,
            sums,
        )

    def _gradient(
        self, features: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the bias gradient, the active features, and their weight and factor gradients."""
        logits, scaled, sums = self._forward(features)
        errors = sigmoid(logits) - labels
        rows = features.rows
        weight_grads = errors[rows] * features.values
        active, inverse = np.unique(features.columns, return_inverse=True)
        entry_grads = [weight_grads, *(weight_grads * (sums[rows] - scaled).T)]
        grads = np.column_stack(
            [np.bincount(inverse, grad, len(active)) for grad in entry_grads]
        )
        params = np.column_stack([self.weights[active], self.factors[active]])
        return (
            errors.sum(),
            active,
            grads + WEIGHT_DECAY * np.bincount(inverse)[:, None] * params,
        )
