"""A small convolutional network for classifying byte windows, and its training loop.

The layers are a byte embedding, convolutional filter banks of several widths, global max pooling and a softmax output
(Kim, "Convolutional neural networks for sentence classification", 2014). With only 256 input values, the embedding
and filters can be fused into one lookup table per kernel position, so a convolution is a sum of lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Sized so that the activations of one batch fit in the CPU cache.
WINDOWS_PER_BATCH = 32
# Adam's moment decay rates (beta1, beta2) and its epsilon, which prevents division by zero (Kingma and Ba, 2015).
ADAM_PARAMS = (0.9, 0.999, 1e-8)

# Returns a batch of windows, one per row, and their class labels.
Sampler = Callable[[np.random.Generator], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NetworkConfig:
    """Model and training hyperparameters. More languages require more filters and steps."""

    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    dimensions: int = 16
    steps: int = 400
    learning_rate: float = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """The model weights. Each filter bank has shape (kernel width, embedding dimensions, filters)."""

    embedding: np.ndarray
    banks: tuple[np.ndarray, ...]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, config: NetworkConfig, n_classes: int, rng: np.random.Generator
    ) -> ByteNetwork:
        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)

        n_features = len(config.widths) * config.filters
        banks = (
            init_weights(
                width * config.dimensions, width, config.dimensions, config.filters
            )
            for width in config.widths
        )
        return cls(
            init_weights(config.dimensions, 256, config.dimensions),
            tuple(banks),
            np.zeros(n_features, np.float32),
            init_weights(n_features, n_features, n_classes),
            np.zeros(n_classes, np.float32),
        )

    @classmethod
    def trained(
        cls, config: NetworkConfig, n_classes: int, sampler: Sampler, seed: int = 0
    ) -> ByteNetwork:
        """Train a network by minimising cross-entropy with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        network, (beta1, beta2, epsilon) = (
            cls.untrained(config, n_classes, rng),
            ADAM_PARAMS,
        )
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights))
            for weights in network.weights
        ]
        for step in range(1, config.steps + 1):
            bias_correction = np.sqrt(1 - beta2**step) / (1 - beta1**step)
            step_size = float(
                config.learning_rate * (1 - (step - 1) / config.steps) * bias_correction
            )
            gradients = network.gradients(*sampler(rng))
            for weights, gradient, (first_moment, second_moment) in zip(
                network.weights, gradients, moments, strict=True
            ):
                first_moment += (1 - beta1) * (gradient - first_moment)
                second_moment += (1 - beta2) * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + epsilon)
        return network

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.banks, self.bias, self.output, self.output_bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        tables = self._tables()
        pooled = np.empty((len(windows), len(self.bias)), self.bias.dtype)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            pooled[batch] = np.hstack(
                [
                    feature_map.max(axis=0)
                    for feature_map in _convolve(tables, windows[batch])
                ]
            )
        return self._softmax(np.maximum(pooled + self.bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``weights``."""
        feature_maps = list(_convolve(self._tables(), windows))
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
            + self.bias,
            0,
        )
        grad_logits = self._softmax(features)
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)

        # Max pooling backpropagates a filter's gradient only to the bytes that produced its maximum activation.
        grad_embedding = np.zeros(self.embedding.shape)
        grad_banks = []
        for bank, feature_map, grad_output in zip(
            self.banks,
            feature_maps,
            np.hsplit(grad_pooled, len(self.banks)),
            strict=True,
        ):
            width, _, n_filters = bank.shape
            max_positions = feature_map.argmax(axis=0)
            grad_tables = np.zeros((width, 256, n_filters))
            for offset in range(width):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    grad_tables[offset],
                    (input_bytes, np.arange(n_filters)),
                    grad_output,
                )
            grad_banks.append(self.embedding.T @ grad_tables)
            grad_embedding += (grad_tables @ bank.transpose(0, 2, 1)).sum(axis=0)
        return [
            grad_embedding,
            *grad_banks,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _tables(self) -> list[np.ndarray]:
        """Return one lookup table per bank, holding each byte's contribution to each filter at each kernel position."""
        return [self.embedding @ bank for bank in self.banks]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features.astype(np.float64) @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(tables: list[np.ndarray], windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each bank's feature map, with shape (positions, windows, filters)."""
    by_position = np.ascontiguousarray(windows.T, np.intp)
    for table in tables:
        n_positions = len(by_position) - len(table) + 1
        feature_map = table[0].take(by_position[:n_positions], axis=0)
        for offset in range(1, len(table)):
            feature_map += table[offset].take(
                by_position[offset : offset + n_positions], axis=0
            )
        yield feature_map
