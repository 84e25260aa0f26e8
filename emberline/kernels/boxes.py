"""Bounding-box k-d trees for proximity searches that avoid all-pairs comparisons."""

from __future__ import annotations

import numpy as np

from emberline.kernels.arrays import expand_ranges, group_offsets

# Maximum number of box pairs processed per search iteration, to bound memory usage.
PAIRS_PER_BATCH = 16_384


class BoxTree:
    """One k-d tree per contiguous group of items, where an item is a point or a box.

    Node ``i`` is the root of group ``i``. Each node stores its bounds (``low`` and ``high``), its
    longest scaled side (``width``), a representative ``item`` and its items' summed ``weights``.
    Its children are ``left`` and ``left + 1``; a leaf, whose items all coincide, has ``left`` -1.
    Bounds and weights have one row per axis or weight, and one column per item or node.
    """

    def __init__(
        self,
        low: np.ndarray,
        high: np.ndarray,
        sizes: np.ndarray,
        scale: np.ndarray | float = 1.0,
        weights: np.ndarray | None = None,
    ) -> None:
        items = np.arange(sizes.sum())
        levels = []
        num_nodes = 0
        weights = np.empty((0, len(items))) if weights is None else weights
        while len(sizes):
            starts = group_offsets(sizes)
            box_low = np.minimum.reduceat(low.take(items, axis=1), starts, axis=1)
            box_high = np.maximum.reduceat(high.take(items, axis=1), starts, axis=1)
            weight_sums = np.add.reduceat(weights.take(items, axis=1), starts, axis=1)
            sides = (box_high - box_low) * scale
            width = sides.max(axis=0)
            split = np.flatnonzero((sizes > 1) & (width > 0))
            num_nodes += len(sizes)
            left = np.full(len(sizes), -1)
            left[split] = num_nodes + 2 * np.arange(len(split))
            levels.append((box_low, box_high, weight_sums, width, left, items[starts]))

            # Order the items of every node along that node's widest axis in a single sort.
            sizes = sizes[split]
            axis = sides[:, split].argmax(axis=0)
            axis_min = box_low[axis, split]
            extent = (box_high - box_low)[axis, split]
            node_idx, position = expand_ranges(starts[split], sizes)
            items = items[position]
            relative_pos = (low[axis[node_idx], items] - axis_min[node_idx]) / extent[
                node_idx
            ]
            items = items[np.argsort(2 * node_idx + relative_pos)]
            sizes = np.column_stack((sizes // 2, sizes - sizes // 2)).ravel()
        fields = (np.concatenate(values, axis=-1) for values in zip(*levels))
        self.low, self.high, self.weights, self.width, self.left, self.item = fields

    def corners(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the low and high bounding-box corners of the given nodes."""
        return self.low.take(nodes, axis=1), self.high.take(nodes, axis=1)


def min_squared_distance(min_delta: np.ndarray, max_delta: np.ndarray) -> np.ndarray:
    """Return the minimum squared distance between boxes a and b.

    ``min_delta`` is ``b.low - a.high`` and ``max_delta`` is ``b.high - a.low``.
    """
    gap = np.maximum(np.maximum(min_delta, -max_delta), 0)
    return np.einsum("ij,ij->j", gap, gap)


def max_squared_distance(min_delta: np.ndarray, max_delta: np.ndarray) -> np.ndarray:
    """Return the maximum squared distance between two boxes; see ``min_squared_distance``."""
    span = np.maximum(max_delta, -min_delta)
    return np.einsum("ij,ij->j", span, span)


def split_into_batches(*columns: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Split equal-length arrays into batches of at most ``PAIRS_PER_BATCH`` elements."""
    offsets = range(0, len(columns[0]), PAIRS_PER_BATCH)
    return [
        tuple(values[i : i + PAIRS_PER_BATCH] for values in columns) for i in offsets
    ]
