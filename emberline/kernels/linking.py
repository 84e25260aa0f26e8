"""Single-linkage clustering of nearby points within spatiotemporal tiles.

Coordinates are in grid cells: cubes small enough that any two points in the same cell are linked,
so only links between neighbouring cells need to be found.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa

from emberline.kernels.arrays import (
    column,
    expand_ranges,
    columns_to_matrix,
    group_indices,
    group_offsets,
)
from emberline.kernels.boxes import (
    BoxTree,
    max_squared_distance,
    split_into_batches,
    min_squared_distance,
)
from emberline.kernels.graphs import merge_components

# Link distance in cells. It is just over a cell diagonal, so links span at most two cells per axis.
LINK_CELLS = 1.7321
REACH_CELLS = 2


def label_tiles(
    points: pa.RecordBatch, sizes: np.ndarray, period_gap: int
) -> pa.RecordBatch:
    """Cluster each tile's ``points``, located at ``_x``, ``_y``, ``_z`` with tolerance ``_slack``.

    Adds ``_label``, the smallest ``_node`` of the point's cluster in this tile; ``_leads``, true
    for the smallest node of each cell; and ``_doubtful``, true where the tolerance makes a link
    ambiguous.
    """
    centre = columns_to_matrix(points, ("_x", "_y", "_z"))
    cell_coords = np.column_stack(
        (column(points, "_period"), np.floor(centre).astype(np.int64))
    )
    point_keys, strides = _encode_cells(cell_coords, sizes, period_gap)
    order = np.argsort(point_keys, kind="stable")
    cell_keys, cell, cell_sizes = np.unique(
        point_keys, return_inverse=True, return_counts=True
    )

    tolerance = column(points, "_slack")[order, None]
    root, ambiguous = _link_cells(
        np.ascontiguousarray((centre[order] - tolerance).T),
        np.ascontiguousarray((centre[order] + tolerance).T),
        cell_sizes,
        *_neighbouring_cells(cell_keys, strides, period_gap),
    )

    node = column(points, "_node")
    cell_min_node = np.minimum.reduceat(node[order], group_offsets(cell_sizes))
    label = cell_min_node.copy()
    np.minimum.at(label, root, cell_min_node)
    is_ambiguous = np.zeros(len(points), bool)
    is_ambiguous[order[ambiguous]] = True
    return (
        points.append_column("_label", pa.array(label[root[cell]]))
        .append_column("_leads", pa.array(node == cell_min_node[cell]))
        .append_column("_doubtful", pa.array(is_ambiguous))
    )


def _encode_cells(
    cell_coords: np.ndarray, sizes: np.ndarray, period_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack (tile, period, x, y, z) into an integer key, padded so neighbour keys cannot collide."""
    tile = group_indices(sizes)
    local_coords = (
        cell_coords - np.minimum.reduceat(cell_coords, group_offsets(sizes))[tile]
    )
    extent = local_coords.max(axis=0) + 1 + max(REACH_CELLS, period_gap)
    strides = np.r_[np.cumprod(extent[::-1])[::-1], 1]
    return np.column_stack((tile, local_coords)) @ strides, strides[1:-1]


def _neighbouring_cells(
    cell_keys: np.ndarray, strides: np.ndarray, period_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs of occupied cells that are close enough to be linked."""
    axis_offsets = range(-REACH_CELLS, REACH_CELLS + 1)
    pairs = []
    for offset in product(range(period_gap + 1), axis_offsets, axis_offsets):
        if offset >= (0, 0, 0):
            shifted = cell_keys + strides @ offset
            start = np.searchsorted(
                cell_keys, np.maximum(shifted - REACH_CELLS, cell_keys + 1)
            )
            stop = np.searchsorted(cell_keys, shifted + REACH_CELLS, side="right")
            pairs.append(expand_ranges(start, stop - start))
    a, b = map(np.concatenate, zip(*pairs))
    return a, b


def _link_cells(
    low: np.ndarray,
    high: np.ndarray,
    cell_sizes: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's connected component and the items whose links remain ambiguous.

    Most pairs are confirmed by one representative item per side or pruned by their bounding boxes.
    Otherwise the wider box is split until the cells share a component or both nodes are leaves.
    """
    tree = BoxTree(low, high, cell_sizes)
    cell = group_indices(cell_sizes)[tree.item]
    split_priority = np.where(tree.left < 0, -1, tree.width)
    root = np.arange(len(cell_sizes))
    ambiguous_pairs = [np.empty((0, 2), int)]
    pending = split_into_batches(a, b)
    while pending:
        a, b = pending.pop()
        disjoint = root[cell[a]] != root[cell[b]]
        a, b = a[disjoint], b[disjoint]
        (a_low, a_high), (b_low, b_high) = tree.corners(a), tree.corners(b)
        in_range = min_squared_distance(b_low - a_high, b_high - a_low) <= LINK_CELLS**2
        a, b = a[in_range], b[in_range]

        p, q = tree.item[a], tree.item[b]
        max_dist_sq = max_squared_distance(
            low[:, q] - high[:, p], high[:, q] - low[:, p]
        )
        linked = max_dist_sq <= LINK_CELLS**2
        root = merge_components(root, cell[a[linked]], cell[b[linked]])
        a, b = a[~linked], b[~linked]

        a, b = np.where(split_priority[a] >= split_priority[b], (a, b), (b, a))
        is_leaf = tree.left[a] < 0
        ambiguous_pairs.append(np.column_stack((a[is_leaf], b[is_leaf])))
        left_children = tree.left[a[~is_leaf]]
        b = b[~is_leaf]
        pending += split_into_batches(
            np.r_[left_children, left_children + 1], np.r_[b, b]
        )
    endpoints = np.concatenate(ambiguous_pairs)
    unresolved = root[cell[endpoints[:, 0]]] != root[cell[endpoints[:, 1]]]
    return root, tree.item[endpoints[unresolved].ravel()]
