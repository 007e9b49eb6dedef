"""A bidirectional LSTM for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from clickdex.llm.arrays import expand, sizes_to_offsets

_ROWS_PER_BATCH = 4096


class BlockNetwork:
    """A dense layer, a bidirectional LSTM, and a sigmoid classifier over their concatenated outputs.

    Sequences are concatenated into one byte matrix, with one row per timestep, and delimited by ``lengths``. They are
    packed rather than padded: each timestep processes all active sequences in both directions at once.
    """

    def __init__(self, num_features: int, width: int = 64, hidden: int = 24):
        rng = np.random.default_rng(0)
        weights = {
            "dense": rng.normal(size=(num_features, width)) / np.sqrt(num_features) * 2,
            "dense_bias": np.zeros(width),
            "input": rng.normal(size=(2, width, 4 * hidden)) / np.sqrt(width),
            "recurrent": rng.normal(size=(2, hidden, 4 * hidden)) / np.sqrt(hidden),
            # Gate order: input, forget, output, candidate. A forget bias of 1 helps retain state early in training.
            "gate_bias": np.tile(np.repeat([0, 1, 0, 0], hidden), (2, 1, 1)),
            "output": rng.normal(size=width + 2 * hidden) / (width + 2 * hidden),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``vectors``."""
        dense, (row_indices, step_offsets) = self._dense(
            vectors
        ), _pack_sequence_indices(lengths)
        return self._classify(
            dense, self._recur(dense[row_indices], step_offsets)[2], row_indices
        )[1]

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        steps: int,
        batch_size: int = 24,
        lr=0.012,
    ) -> None:
        """Minimize cross-entropy with Adam. Sequences are bucketed by length to reduce the timesteps per batch."""
        rng = np.random.default_rng(0)
        avg, avg_sq = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        lengths = np.array([len(seq_labels) for seq_labels in labels])
        pending_batches = []
        for step in range(1, steps + 1):
            if not pending_batches:
                length_order = np.argsort(lengths * rng.uniform(1, 1.5, len(lengths)))
                pending_batches = np.array_split(
                    length_order, -(-len(lengths) // batch_size)
                )
                rng.shuffle(pending_batches)
            indices = pending_batches.pop()
            vectors, targets = (
                np.concatenate([arrays[i] for i in indices])
                for arrays in (sequences, labels)
            )
            step_lr = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                vectors, lengths[indices], targets
            ).items():
                avg[name] += 0.1 * (gradient - avg[name])
                avg_sq[name] += 0.01 * (gradient**2 - avg_sq[name])
                self.weights[name] -= step_lr * (
                    avg[name] / (np.sqrt(avg_sq[name]) + 1e-5)
                    + 0.05 * self.weights[name]
                )

    def gradients(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        weights, dense, (row_indices, step_offsets) = (
            self.weights,
            self._dense(vectors),
            _pack_sequence_indices(lengths),
        )
        inputs = dense[row_indices]
        gates, cells, states = self._recur(inputs, step_offsets)
        features, probabilities = self._classify(dense, states, row_indices)
        d_logits = (probabilities - labels) / len(labels)
        d_dense, d_lstm_output = np.split(
            d_logits[:, None] * weights["output"], [dense.shape[1]], axis=1
        )
        d_states = np.stack(
            [
                grad[order]
                for grad, order in zip(np.split(d_lstm_output, 2, axis=1), row_indices)
            ]
        )

        (in_gate, forget_gate, out_gate, candidate), tanh_cells = np.split(
            gates, 4, axis=2
        ), np.tanh(cells)
        d_cells = np.zeros_like(cells)
        d_state_d_cell = out_gate * (1 - tanh_cells**2)
        gate_derivs = np.dstack(
            [
                *(gate * (1 - gate) for gate in (in_gate, forget_gate, out_gate)),
                1 - candidate**2,
            ]
        )
        d_gates = (
            np.dstack(
                [
                    candidate,
                    _previous_step_values(cells, step_offsets),
                    tanh_cells,
                    in_gate,
                ]
            )
            * gate_derivs
        )
        recurrent_transposed = weights["recurrent"].mT.copy()
        for t in reversed(range(len(step_offsets) - 1)):
            cur = slice(step_offsets[t], step_offsets[t + 1])
            d_cell = d_cells[:, cur] + d_states[:, cur] * d_state_d_cell[:, cur]
            d_gates[:, cur] *= np.concatenate(
                [d_cell, d_cell, d_states[:, cur], d_cell], axis=2
            )
            if t:
                prev = slice(step_offsets[t - 1], step_offsets[t - 1] + d_cell.shape[1])
                d_cells[:, prev] = d_cell * forget_gate[:, cur]
                d_states[:, prev] += d_gates[:, cur] @ recurrent_transposed

        for order, d_input in zip(row_indices, d_gates @ weights["input"].mT):
            d_dense[order] += d_input
        d_dense *= dense > 0
        return {
            "dense": vectors.T.astype(d_dense.dtype) @ d_dense / 255,
            "dense_bias": d_dense.sum(axis=0),
            "input": inputs.mT @ d_gates,
            "recurrent": _previous_step_values(states, step_offsets).mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_logits @ features,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _dense(self, vectors: np.ndarray) -> np.ndarray:
        weights = self.weights["dense"] / 255
        batches = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
        projected = np.vstack(
            [batch.astype(weights.dtype) @ weights for batch in batches]
        )
        return np.maximum(projected + self.weights["dense_bias"], 0)

    def _recur(
        self, inputs: np.ndarray, step_offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the LSTM in both directions and return its gates, cell states and hidden states in packed order."""
        recurrent = self.weights["recurrent"]
        gates = inputs @ self.weights["input"] + self.weights["gate_bias"]
        hidden = recurrent.shape[1]
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        cells, states = np.empty((2, *in_gate.shape), gates.dtype)
        # Sigmoid is a scaled and shifted tanh, so one tanh call computes all four activations.
        shift = np.repeat([0.5, 0.5, 0.5, 0], hidden).astype(gates.dtype)
        scale = 1 - shift
        cell = state = np.zeros_like(cells[:, : min(step_offsets[1:], default=0)])
        for start, end in zip(step_offsets, step_offsets[1:]):
            cur = slice(start, end)
            gates[:, cur] = (
                np.tanh((gates[:, cur] + state[:, : end - start] @ recurrent) * scale)
                * scale
                + shift
            )
            cell = cells[:, cur] = (
                forget_gate[:, cur] * cell[:, : end - start]
                + in_gate[:, cur] * candidate[:, cur]
            )
            state = states[:, cur] = out_gate[:, cur] * np.tanh(cell)
        return gates, cells, states

    def _classify(
        self, dense: np.ndarray, states: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = np.hstack(
            [
                dense,
                *(state[np.argsort(order)] for state, order in zip(states, indices)),
            ]
        )
        return features, 0.5 + 0.5 * np.tanh(
            (features @ self.weights["output"] + self.weights["output_bias"]) / 2
        )


def _pack_sequence_indices(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return row indices for each direction (time-major, longest sequence first) and the timestep offsets."""
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    t, length_ranks = expand(batch_sizes)
    seq_ids = np.argsort(-lengths, kind="stable")[length_ranks]
    offsets = sizes_to_offsets(lengths)
    return (
        np.stack([offsets[seq_ids] + t, offsets[seq_ids + 1] - 1 - t]),
        sizes_to_offsets(batch_sizes).tolist(),
    )


def _previous_step_values(values: np.ndarray, step_offsets: list[int]) -> np.ndarray:
    """Lag packed values by one timestep, filling the first timestep with zeros."""
    batch_sizes = np.diff(step_offsets)
    prev_indices = np.arange(step_offsets[1], step_offsets[-1]) - np.repeat(
        batch_sizes[:-1], batch_sizes[1:]
    )
    return np.concatenate(
        [np.zeros_like(values[:, : step_offsets[1]]), values[:, prev_indices]], axis=1
    )
