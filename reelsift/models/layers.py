"""Mini-batch forward and backward passes for both neural networks. All parameters are views into one flat vector."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal, get_args

import numpy as np

from reelsift.models.base import logistic

NetworkKind = Literal["feedforward", "recurrent"]
FEEDFORWARD, RECURRENT = NETWORK_KINDS = get_args(NetworkKind)

# A layer's forward pass returns its output and a backward function that maps the output gradient to the input
# gradient. The backward function also writes the layer's weight gradient in place.
Backward = Callable[[np.ndarray], np.ndarray]

_NORM_EPSILON = 1e-5
_NORM_MOMENTUM = 0.1


class Layer:
    """Base class for layers. ``rng`` generates dropout masks during training and is None during inference."""

    shape: tuple[int, int] = (0, 0)
    weights: np.ndarray
    gradient: np.ndarray

    def initialize(self, rng: np.random.Generator) -> None:
        """Initialize the weights in place."""

    def forward(
        self, x: np.ndarray, rng: np.random.Generator | None
    ) -> tuple[np.ndarray, Backward]:
        raise NotImplementedError


class Linear(Layer):
    """Fully connected layer. The last row of the weights is the bias."""

    def __init__(self, n_inputs: int, n_outputs: int):
        self.shape = (n_inputs + 1, n_outputs)

    def initialize(self, rng):
        self.weights[:] = (2 * rng.random(self.shape, np.float32) - 1) / np.sqrt(
            self.shape[0]
        )

    def forward(self, x, rng):
        def backward(gradient):
            np.matmul(x.T, gradient, out=self.gradient[:-1])
            self.gradient[-1] = gradient.sum(axis=0)
            return gradient @ self.weights[:-1].T

        return x @ self.weights[:-1] + self.weights[-1], backward


class BatchNormReLU(Layer):
    """Batch normalization followed by ReLU. The weight rows are scale, shift, running mean and running variance."""

    def __init__(self, n_features: int):
        self.shape = (4, n_features)

    def initialize(self, rng):
        self.weights[:] = [[1], [0], [0], [1]]

    def forward(self, x, rng):
        scale, shift, mean, variance = self.weights
        if rng:
            mean, variance = x.mean(axis=0), x.var(axis=0)
            self.weights[2:] += _NORM_MOMENTUM * (
                np.stack([mean, variance]) - self.weights[2:]
            )
        std = np.sqrt(variance + _NORM_EPSILON)
        normalized = (x - mean) / std
        output = np.maximum(normalized * scale + shift, 0)

        def backward(gradient):
            gradient = gradient * (output > 0)
            self.gradient[0], self.gradient[1] = (gradient * normalized).sum(
                axis=0
            ), gradient.sum(axis=0)
            return (
                scale
                / std
                * (
                    gradient
                    - (self.gradient[1] + normalized * self.gradient[0]) / len(x)
                )
            )

        return output, backward


class LstmGates(Layer):
    """A single LSTM step from a zero state, so the forget gate and recurrent weights have no effect and are omitted."""

    def forward(self, x, rng):
        input_score, candidate_score, output_score = np.split(x, 3, axis=1)
        input_gate = logistic(input_score)
        candidate = np.tanh(candidate_score)
        output_gate = logistic(output_score)
        cell = np.tanh(input_gate * candidate)

        def backward(gradient):
            grad_candidate = gradient * output_gate * (1 - cell**2) * input_gate
            grad_input_score = grad_candidate * candidate * (1 - input_gate)
            grad_output_score = gradient * cell * output_gate * (1 - output_gate)
            return np.hstack(
                [
                    grad_input_score,
                    grad_candidate * (1 - candidate**2),
                    grad_output_score,
                ]
            )

        return output_gate * cell, backward


class Dropout(Layer):
    def __init__(self, rate: float):
        self.rate = rate

    def forward(self, x, rng):
        mask = (
            (rng.random(x.shape, np.float32) >= self.rate) / np.float32(1 - self.rate)
            if rng
            else 1
        )
        return x * mask, lambda gradient: gradient * mask


def build_layers(
    kind: str, n_features: int, hidden_dim: int, num_layers: int, dropout_rate: float
) -> list[Layer]:
    """Build the hidden layers and an output layer. The recurrent network applies dropout only between hidden layers."""
    if kind not in NETWORK_KINDS:
        raise ValueError(f"unknown network kind {kind!r}; choose from {NETWORK_KINDS}")
    layers: list[Layer] = []
    for n_inputs in [n_features] + [hidden_dim] * (num_layers - 1):
        if kind == FEEDFORWARD:
            layers += [
                Linear(n_inputs, hidden_dim),
                BatchNormReLU(hidden_dim),
                Dropout(dropout_rate),
            ]
        else:
            layers += [
                Linear(n_inputs, 3 * hidden_dim),
                LstmGates(),
                Dropout(dropout_rate),
            ]
    return [*(layers if kind == FEEDFORWARD else layers[:-1]), Linear(hidden_dim, 1)]


class Network:
    """Layers backed by a flat ``parameters`` vector (zeros by default) and a matching ``gradient`` vector."""

    def __init__(self, layers: list[Layer], parameters: np.ndarray | None = None):
        ends = np.cumsum([np.prod(layer.shape) for layer in layers])
        self.layers = layers
        self.parameters = (
            np.zeros(ends[-1], np.float32) if parameters is None else parameters
        )
        self.gradient = np.zeros(ends[-1], self.parameters.dtype)
        for layer, weights, gradient in zip(
            layers, np.split(self.parameters, ends), np.split(self.gradient, ends)
        ):
            layer.weights, layer.gradient = weights.reshape(
                layer.shape
            ), gradient.reshape(layer.shape)

    def logits(self, x: np.ndarray) -> np.ndarray:
        for layer in self.layers:
            x, _ = layer.forward(x, None)
        return x[:, 0]

    def backpropagate(
        self, x: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Store the gradient of the batch's mean log loss in ``self.gradient`` and return the batch's logits."""
        backward_fns = []
        for layer in self.layers:
            x, backward = layer.forward(x, rng)
            backward_fns.append(backward)
        gradient = (logistic(x) - labels[:, None].astype(x.dtype)) / len(x)
        for backward in reversed(backward_fns):
            gradient = backward(gradient)
        return x[:, 0]
