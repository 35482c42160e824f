"""Per-batch NumPy routines for the language classifier: feature extraction, scoring, training and calibration."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_WINDOW_CHARACTERS = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, sorted by row, with at least one entry per row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> SparseFeatures:
        """Convert counts to L2-normalized TF-IDF rows, using sublinear term frequency."""
        value = (1 + np.log(self.value)) * idf[self.column]
        return self._replace(
            value=value / np.sqrt(np.bincount(self.row, value * value))[self.row]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by the dense matrix ``weights``."""
        row_starts = np.flatnonzero(np.diff(self.row, prepend=-1))
        return np.add.reduceat(weights[self.column] * self.value[:, None], row_starts)


def ngram_counts(texts: pa.Array, max_n: int, hash_bits: int) -> SparseFeatures:
    """Count the hashed character n-grams of length 1 to ``max_n`` in at most ``2 ** (32 - hash_bits)`` texts.

    Texts are lowercased and padded with spaces at both ends. ASCII digits and punctuation are treated as spaces.
    """
    padding = " " * max(max_n - 1, 1)
    padded = [padding + (text or "").lower() + padding for text in texts.to_pylist()]
    joined = "".join(padded) + padding
    end_offsets = np.cumsum([len(text) for text in padded])
    row_keys = np.arange(len(padded), dtype=np.uint32) << np.uint32(hash_bits)
    keys, counts = None, None
    for start in range(0, end_offsets[-1], _WINDOW_CHARACTERS):
        char_rows = np.repeat(
            row_keys,
            np.diff(np.clip(end_offsets - start, 0, _WINDOW_CHARACTERS), prepend=0),
        )
        codes = np.frombuffer(
            joined[start : start + len(char_rows) + max_n - 1].encode("utf-32-le"),
            np.uint32,
        )
        codes = np.where(
            (codes > 127) | ((codes >= ord("a")) & (codes <= ord("z"))),
            codes,
            np.uint32(ord(" ")),
        )
        ngram_keys = np.empty((max_n, len(char_rows)), np.uint32)
        rolling_hash = np.uint32(0)
        for offset in range(max_n):
            rolling_hash = (
                rolling_hash + codes[offset : offset + len(char_rows)]
            ) * _HASH_MULTIPLIER
            np.bitwise_or(
                char_rows,
                rolling_hash >> np.uint32(32 - hash_bits),
                out=ngram_keys[offset],
            )
        new_keys, new_counts = np.unique(ngram_keys, return_counts=True)
        if start:
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        keys = new_keys.astype(np.int64)
        counts = new_counts
    return SparseFeatures(keys >> hash_bits, keys & ((1 << hash_bits) - 1), counts)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader with elastic-net penalties, as in McMahan et al., "Ad Click Prediction" (2013).

    ``state`` holds two (features, classes) matrices: the adjusted gradient sums and the sums of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights, which are exactly zero where the absolute adjusted gradient sum is at most ``l1``."""
        grad_sum, sq_grad_sum = state
        denominator = (self.beta + np.sqrt(sq_grad_sum)) / self.alpha + self.l2
        return (
            -np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0) / denominator
        )

    def step(
        self, state: np.ndarray, batch: SparseFeatures, labels: np.ndarray
    ) -> None:
        """Update ``state`` in place with the multinomial log loss gradient, only for features present in the batch."""
        active, column = np.unique(batch.column, return_inverse=True)
        inputs = np.zeros((len(labels), len(active)))
        inputs[batch.row, column] = batch.value
        weights = self.weights(state[:, active])
        sq_grad_sum = state[1, active]
        errors = softmax(inputs @ weights)
        errors[np.arange(len(labels)), labels] -= 1
        gradient = inputs.T @ errors
        state[0, active] += (
            gradient
            - weights
            * (np.sqrt(sq_grad_sum + gradient**2) - np.sqrt(sq_grad_sum))
            / self.alpha
        )
        state[1, active] += gradient**2


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimizes log loss, or return 1 if the logits are empty or uninformative.

    The loss is convex in the inverse temperature, so bisection finds the minimum. Labels are smoothed with Laplace's
    rule of succession so that a perfectly classified sample does not drive the probabilities to 0 and 1.
    """
    n_samples, n_classes = logits.shape
    if not n_samples or not np.ptp(logits, axis=1).any():
        return 1.0
    smoothing = 1 / (n_samples + 2)
    targets = np.where(
        labels[:, None] == np.arange(n_classes),
        1 - smoothing,
        smoothing / (n_classes - 1),
    )
    low, high = 1e-2, 1e2
    for _ in range(40):
        mid = np.sqrt(low * high)
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(high)
