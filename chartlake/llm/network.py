"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from chartlake.llm.training import sigmoid

_STEPS = 2000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-4
_TEMPERATURES = np.geomspace(0.2, 20, 201)


@dataclass(frozen=True)
class Network:
    """A ReLU hidden layer and a single output logit, which is divided by `temperature`."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        seed: int = 0,
    ):
        """Train with Adam on 80% of the rows and calibrate on the rest.

        If either class is missing, the network always predicts the smoothed prior of class 1.
        """
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        prior_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        weights = rng.normal(0, 0.3 / np.sqrt(n_features), (n_features, hidden_size))
        network = cls(
            weights, np.zeros(hidden_size), np.zeros(hidden_size), prior_logit
        )
        if len(np.unique(labels)) < 2:
            return network
        # Stratified split: hold out every fifth row per class so a rare class appears in both sets.
        holdout_idx = np.concatenate(
            [np.flatnonzero(labels == label)[4::5] for label in (0, 1)]
        )
        network._train(
            np.delete(inputs, holdout_idx, axis=0), np.delete(labels, holdout_idx), rng
        )
        temperature = fit_temperature(
            network.logits(inputs[holdout_idx]), labels[holdout_idx]
        )
        return replace(network, temperature=temperature)

    @classmethod
    def from_lists(cls, lists: list[list[float]]) -> "Network":
        """Deserialize a network from the output of `to_lists`."""
        weights, bias, *output_params, temperature = map(np.array, lists)
        return cls(
            weights.reshape(-1, len(bias)), bias, *output_params, temperature.item()
        )

    def to_lists(self) -> list[list[float]]:
        """Serialize each of the network's fields as a flat list."""
        parameters = (
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        )
        return [np.ravel(param).tolist() for param in (*parameters, self.temperature)]

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of class 1."""
        return self._activations(inputs) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of class 1."""
        return sigmoid(self.logits(inputs) / self.temperature)

    def _activations(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def _train(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        parameters = (
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
            gradients = self._gradients(inputs[batch_idx], labels[batch_idx])
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for param, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)

    def _gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        activations = self._activations(inputs)
        logits = activations @ self.output_weights + self.output_bias
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (activations > 0)
        return [
            inputs.T @ hidden_errors + _WEIGHT_DECAY * self.hidden_weights,
            hidden_errors.sum(axis=0),
            activations.T @ errors + _WEIGHT_DECAY * self.output_weights,
            errors.sum(keepdims=True),
        ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss. Return 1 for empty input.

    Labels are smoothed by half a row per class, so an optimum exists even for a perfect fit.
    """
    if not len(labels):
        return 1.0
    targets = labels + (0.5 - labels) / (len(labels) + 1)
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
    return float(_TEMPERATURES[losses.argmin()])
