"""A two-layer network for binary classification, with temperature-calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 256
LEARNING_RATE = 0.01
# L2 regularisation strength for the whole training set, not per row.
WEIGHT_PENALTY = 1.0
CALIBRATION_FOLDS = 3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inputs = (features - self.centre) / self.spread
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return activations @ self.output + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
    """Fit on all rows and calibrate the temperature on out-of-fold logits.

    If the labels are constant, the model always predicts their smoothed mean (0.5 with no labels).
    """
    if len(np.unique(labels)) < 2:
        zeros = np.zeros(features.shape[1])
        n_positive = labels.sum()
        bias = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
        return MLPClassifier(
            zeros, zeros + 1, zeros[:, None], zeros[:1], zeros[:1], bias
        )
    folds = np.arange(len(labels)) % CALIBRATION_FOLDS
    oof_logits = np.zeros(len(labels))
    for fold in np.unique(folds):
        fold_model = _descend(features[folds != fold], labels[folds != fold])
        oof_logits[folds == fold] = fold_model.logits(features[folds == fold])
    return replace(
        _descend(features, labels), temperature=fit_temperature(oof_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search [0.25, 4] for the temperature that minimises cross-entropy."""

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - labels * logits / temperature
        )

    return float(min(np.geomspace(0.25, 4, 81), key=loss))


def _descend(features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
    """Minimise L2-regularised cross-entropy with Adam, using a fixed random seed."""
    rng, (n_rows, n_features) = np.random.default_rng(0), features.shape
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float) + 1e-3
    l2_penalty = WEIGHT_PENALTY / n_rows
    hidden = rng.normal(size=(n_features, HIDDEN_UNITS)) / np.sqrt(n_features)
    output = rng.normal(size=HIDDEN_UNITS) / np.sqrt(HIDDEN_UNITS)
    hidden_bias = np.zeros(HIDDEN_UNITS)
    output_bias = np.zeros(1)
    weights = hidden, hidden_bias, output, output_bias
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )

    for step in range(1, TRAINING_STEPS + 1):
        batch = (
            rng.integers(n_rows, size=BATCH_SIZE)
            if n_rows > BATCH_SIZE
            else np.arange(n_rows)
        )
        inputs = (features[batch] - mean) / std
        activations = np.maximum(inputs @ hidden + hidden_bias, 0)
        output_errors = (
            sigmoid(activations @ output + output_bias) - labels[batch]
        ) / len(batch)
        hidden_errors = np.outer(output_errors, output) * (activations > 0)
        grads = (
            inputs.T @ hidden_errors + l2_penalty * hidden,
            hidden_errors.sum(axis=0),
            output_errors @ activations + l2_penalty * output,
            output_errors.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return MLPClassifier(mean, std, *weights)
