"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
BATCH_ROWS = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
CALIBRATION_EVERY = 5


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """A classifier with standardised inputs, a ReLU hidden layer and a temperature-scaled logit."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_steps: int = 3_000,
        seed: int = 0,
    ) -> "Network":
        """Train the network, holding out every fifth row for calibration.

        With no training rows, the model always predicts 0.5.
        """
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        network = cls(
            features.mean(axis=0) if len(labels) else np.zeros(n_features),
            features.std(axis=0) + 0.01 if len(labels) else np.ones(n_features),
            rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
            *(np.zeros(size) for size in (HIDDEN_UNITS, HIDDEN_UNITS, 1)),
        )
        is_holdout = np.arange(1, len(labels) + 1) % CALIBRATION_EVERY == 0
        if len(labels):
            network._train(features[~is_holdout], labels[~is_holdout], n_steps, rng)
        if not is_holdout.any():
            return network
        temperature = fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
        return replace(network, temperature=temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return uncalibrated logits. Each row's result is independent of the rest of the batch."""
        inputs = (features - self.mean) / self.scale
        weighted = np.einsum("rf,fh->rh", inputs, self.hidden_weights)
        hidden = np.maximum(weighted + self.hidden_bias, 0)
        return (hidden * self.output_weights).sum(axis=1) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def _train(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
        params = [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        standardised = (features - self.mean) / self.scale
        for step in range(1, n_steps + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
            hidden = np.maximum(
                standardised[batch_indices] @ self.hidden_weights + self.hidden_bias, 0
            )
            predicted = _sigmoid(hidden @ self.output_weights + self.output_bias)
            error = (predicted - labels[batch_indices]) / BATCH_ROWS
            hidden_error = np.outer(error, self.output_weights) * (hidden > 0)
            gradients = (
                standardised[batch_indices].T @ hidden_error
                + WEIGHT_DECAY * self.hidden_weights,
                hidden_error.sum(axis=0),
                hidden.T @ error + WEIGHT_DECAY * self.output_weights,
                error.sum(),
            )
            step_size = (
                LEARNING_RATE
                * (1 - step / n_steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                params, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss by grid search.

    Labels are smoothed as in Platt scaling, to avoid overconfidence on a small, error-free sample.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=log_loss))
