"""Logistic regression on sparse rows, with a logit pairing penalty."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TRAINING_STEPS = 400
_INITIAL_LEARNING_RATE = 0.4


class SparseRows(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format, with a sample weight per row."""

    row: np.ndarray
    column: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ChunkedArray, weight: pa.ChunkedArray) -> SparseRows:
        lists = lists.combine_chunks()
        rows = pc.list_parent_indices(lists).to_numpy()
        return cls(rows, lists.flatten().to_numpy(), weight.to_numpy().astype(float))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], len(self.weight))

    def gradient(self, row_grads: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.column, (row_grads * self.weight)[self.row], num_features
        ).astype(float)

    def with_dropout(self, num_copies: int, seed: int) -> SparseRows:
        """Append ``num_copies`` copies of each row with 50% feature dropout.

        Each copy gets ``1 / num_copies`` of the row's weight, or zero if no features remain.
        """
        num_rows = len(self.weight)
        keep_mask = (
            np.random.default_rng(seed).random((num_copies, len(self.row))) < 0.5
        )
        copy_idx, entry_idx = np.nonzero(keep_mask)
        row = copy_idx * num_rows + self.row[entry_idx]
        weight = np.tile(self.weight / num_copies, num_copies) * (
            np.bincount(row, None, num_copies * num_rows) > 0
        )
        parts = zip(self, (num_rows + row, self.column[entry_idx], weight))
        return SparseRows(*map(np.concatenate, parts))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    ridge: np.ndarray,
    pairs: tuple[SparseRows, SparseRows],
    pairing: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with the Adam optimiser.

    The objective sums the logistic loss, ``ridge / 2`` times each squared weight, and
    ``pairing / 2`` times the squared logit difference between corresponding rows of ``pairs``.
    """
    before, after = pairs
    num_features = len(ridge)
    params, moment1, moment2 = np.zeros((3, num_features + 1))
    weights, bias = params[:-1], params[-1:]
    for step in range(1, _TRAINING_STEPS + 1):
        error = sigmoid(examples.times(weights) + bias) - labels
        pair_grad = pairing * (before.times(weights) - after.times(weights))
        grad = examples.gradient(error, num_features) + ridge * weights
        grad += before.gradient(pair_grad, num_features) - after.gradient(
            pair_grad, num_features
        )
        grad = np.r_[grad, error @ examples.weight]
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.05 * (grad**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-6)
        )
        params -= _INITIAL_LEARNING_RATE * (1 - step / _TRAINING_STEPS) ** 2 * direction
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
