"""Vectorized convex hulls for groups of nearby points on the unit sphere."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from emberline.kernels.arrays import (
    group_sizes,
    columns_to_matrix,
    group_indices,
    group_offsets,
)

_CORNERS = np.array([(-0.5, -0.5), (0.5, -0.5), (0.5, 0.5), (-0.5, 0.5)])
_MAX_BUFFERED_CORNERS = 100_000


def outer_corners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pixel corners in a partition that may lie on their fire's convex hull.

    The hull of partial hulls equals the hull of all their points. Each batch is therefore reduced
    on its own and again with the other batches, leaving few corners even for the largest fire.
    """
    partial_hulls: list[pa.RecordBatch] = []
    for pixels in filter(len, batches):
        partial_hulls.append(_select_hull_vertices(_pixel_corners(pixels)))
        if sum(map(len, partial_hulls)) > _MAX_BUFFERED_CORNERS:
            yield _select_hull_vertices(pa.concat_batches(partial_hulls))
            partial_hulls = []
    if partial_hulls:
        yield _select_hull_vertices(pa.concat_batches(partial_hulls))


def _pixel_corners(pixels: pa.RecordBatch) -> pa.RecordBatch:
    """Return the four corners of each pixel, given its ``width`` and ``height`` in radians."""
    centre = columns_to_matrix(pixels, "xyz")
    sides = np.stack(_tangent_basis(centre), axis=1)
    sides *= columns_to_matrix(pixels, ("width", "height"))[..., None]
    corners = pixels.select(["first_id", "day"]).take(np.arange(len(pixels)).repeat(4))
    for axis, values in zip(
        "xyz", (centre[:, None] + _CORNERS @ sides).reshape(-1, 3).T
    ):
        corners = corners.append_column(axis, pa.array(values))
    return corners


def _select_hull_vertices(corners: pa.RecordBatch) -> pa.RecordBatch:
    corners = corners.sort_by("first_id")
    ring, _, _ = _convex_hulls(
        columns_to_matrix(corners, "xyz"), group_sizes(corners, ["first_id"])
    )
    return corners.take(ring)


def outlines(corners: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
    """Compute each fire's closed, anticlockwise ``outline`` with its ``area`` and ``perimeter``."""
    points = columns_to_matrix(corners, "xyz")
    ring, ring_sizes, xy = _convex_hulls(points, sizes)
    starts = group_offsets(ring_sizes)
    next_vertex = np.arange(len(ring)) + 1
    next_vertex[starts + ring_sizes - 1] = starts
    (x0, y0), (x1, y1) = xy[ring].T, xy[ring[next_vertex]].T

    x, y, z = points[np.insert(ring, starts + ring_sizes, ring[starts])].T
    lon, lat = np.degrees([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))])
    vertices = pa.StructArray.from_arrays([lon, lat], ["lon", "lat"])
    rings = pa.ListArray.from_arrays(np.r_[0, (ring_sizes + 1).cumsum()], vertices)
    return (
        corners.select(["first_id", "day"])
        .take(group_offsets(sizes))
        .append_column("outline", rings)
        .append_column("area", pa.array(np.add.reduceat(x0 * y1 - x1 * y0, starts) / 2))
        .append_column(
            "perimeter", pa.array(np.add.reduceat(np.hypot(x1 - x0, y1 - y0), starts))
        )
    )


def _tangent_basis(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    longitude = np.arctan2(points[:, 1], points[:, 0])
    east = np.column_stack(
        (-np.sin(longitude), np.cos(longitude), np.zeros(len(points)))
    )
    return east, np.cross(points, east)


def _convex_hulls(
    points: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ordered hull vertex indices, the vertex count per group and all projected points.

    Uses a gnomonic projection onto the tangent plane at each group's centroid, which maps great
    circles to straight lines.
    """
    group = group_indices(sizes)
    centroid = np.add.reduceat(points, group_offsets(sizes))
    centroid /= np.linalg.norm(centroid, axis=1, keepdims=True)
    axes = (*_tangent_basis(centroid), centroid)
    local_coords = [np.einsum("ij,ij->i", points, axis[group]) for axis in axes]
    xy = np.column_stack(local_coords[:2]) / local_coords[2][:, None]

    order = np.lexsort((xy[:, 1], xy[:, 0], group))
    order = order[
        np.r_[True, np.diff(xy[order], axis=0).any(axis=1) | (np.diff(group) > 0)]
    ]
    chains = [_convex_chain(xy, group, indices) for indices in (order, order[::-1])]
    ring = np.concatenate(
        [chain[np.r_[np.diff(group[chain]) == 0, False]] for chain in chains]
    )
    ring = ring[np.argsort(group[ring], kind="stable")]
    return ring, np.bincount(group[ring]), xy


def _convex_chain(xy: np.ndarray, group: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Drop points from each group's part of the monotone ``chain`` until only left turns remain."""
    while True:
        (dx, dy), chain_group = np.diff(xy[chain], axis=0).T, group[chain]
        non_convex = (dx[:-1] * dy[1:] <= dy[:-1] * dx[1:]) & (
            chain_group[:-2] == chain_group[2:]
        )
        if not non_convex.any():
            return chain
        chain = chain[np.r_[True, ~non_convex, True]]
