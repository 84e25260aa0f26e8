"""Connected components of graphs that fit in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from emberline.kernels.arrays import column, group_indices, group_offsets


def merge_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components joined by edges ``a``-``b`` using union-find.

    Both ``root`` and the result map each node to the smallest node in its component.
    """
    root = root.copy()
    while True:
        a, b = root[a], root[b]
        disjoint = a != b
        if not disjoint.any():
            return root
        a, b = a[disjoint], b[disjoint]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed


def label_edges(edges: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
    """Return (scope, node, root) for every non-root node in each scope's ``a``-``b`` edges."""
    ids, id_rank = np.unique(
        np.r_[column(edges, "a"), column(edges, "b")], return_inverse=True
    )
    nodes, endpoints = np.unique(
        np.tile(group_indices(sizes), 2) * len(ids) + id_rank, return_inverse=True
    )
    root = merge_components(np.arange(len(nodes)), *np.split(endpoints, 2))
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    scope, rank = np.divmod(nodes, len(ids))
    return pa.record_batch(
        {
            "scope": edges["scope"].take(group_offsets(sizes)[scope[non_roots]]),
            "node": ids[rank[non_roots]],
            "root": ids[rank[root[non_roots]]],
        }
    )
