"""A small convolutional network over bytes: embeddings, filters of several widths, max pooling and softmax."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Id used to right-pad texts that are shorter than the window.
PADDING = 256

_WINDOWS_PER_BATCH = 32


class ByteNetwork:
    """A classifier for fixed-length windows of byte values and ``PADDING``.

    Filters are stored as columns of one matrix, with narrower filters zero-padded to the maximum
    width, so the whole convolution is a single matrix multiplication.
    """

    def __init__(
        self,
        num_classes: int,
        widths: Sequence[int] = (2, 3, 4),
        filters: int = 16,
        dimensions: int = 8,
    ):
        rng = np.random.default_rng(0)
        self._span = max(widths)
        self._in_use = np.arange(self._span * dimensions)[
            :, None
        ] < dimensions * np.repeat(widths, filters)
        num_features = self._in_use.shape[1]
        weights = {
            "embedding": rng.normal(size=(PADDING + 1, dimensions)),
            "filters": rng.normal(size=self._in_use.shape)
            * self._in_use
            / np.sqrt(self._in_use.sum(axis=0)),
            "filter_bias": np.zeros(num_features),
            "output": rng.normal(size=(num_features, num_classes)) / num_features,
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of pre-softmax class scores per window."""
        pooled = np.empty((len(windows), self._in_use.shape[1]), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch_slice] = self._convolve(windows[batch_slice])[2].max(axis=0)
        return self._classify(pooled)[1]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch_size: int = 64,
        lr: float = 0.02,
    ) -> None:
        """Minimize cross-entropy with Adam. About half of each batch is truncated to generalize to short texts."""
        rng = np.random.default_rng(0)
        avg, avg_sq = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        width = windows.shape[1]
        for step in range(1, steps + 1):
            indices = rng.integers(len(windows), size=batch_size)
            lengths = rng.integers(1, 2 * width, (batch_size, 1))
            inputs = np.where(np.arange(width) < lengths, windows[indices], PADDING)
            step_lr = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(inputs, labels[indices]).items():
                avg[name] += 0.1 * (gradient - avg[name])
                avg_sq[name] += 0.01 * (gradient**2 - avg_sq[name])
                self.weights[name] -= (
                    step_lr * avg[name] / (np.sqrt(avg_sq[name]) + 1e-8)
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. They flow only through each filter's argmax position."""
        byte_ids, patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        features, logits = self._classify(feature_maps.max(axis=0))

        d_logits = softmax(logits)
        d_logits[np.arange(len(windows)), labels] -= 1
        d_logits /= len(windows)
        d_features = d_logits @ self.weights["output"].T * (features > 0)
        d_embedding = np.zeros_like(self.weights["embedding"])
        d_patches = d_features[:, :, None] * self.weights["filters"].T
        np.add.at(
            d_embedding,
            byte_ids[max_indices].ravel(),
            d_patches.reshape(-1, d_embedding.shape[1]),
        )
        return {
            "embedding": d_embedding,
            "filters": np.einsum("wfp,wf->pf", patches[max_indices], d_features)
            * self._in_use,
            "filter_bias": d_features.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each patch's byte ids, embeddings and filter outputs, indexed by position and window."""
        padded = np.full(
            (windows.shape[1] + self._span - 1, len(windows)), PADDING, np.intp
        )
        padded[: windows.shape[1]] = windows.T
        byte_ids = sliding_window_view(padded, self._span, axis=0)
        patches = (
            self.weights["embedding"]
            .take(byte_ids, axis=0)
            .reshape(*byte_ids.shape[:2], -1)
        )
        feature_maps = patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        return byte_ids, patches, feature_maps.reshape(*byte_ids.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, features @ self.weights["output"] + self.weights["output_bias"]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
