"""Vectorized Arrow and NumPy helpers that avoid one Python call per group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def columns_to_matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a 2D array."""
    return np.column_stack([column(batch, name) for name in names])


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists to rows of ``width`` floats, with NaN for null or missing elements."""
    if not (pc.list_value_length(lists).fill_null(0).to_numpy() == width).all():
        non_null_lists = lists.fill_null(pa.scalar([], lists.type))
        lists = pc.list_slice(non_null_lists, 0, width, return_fixed_size_list=True)
    return (
        lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    )


def group_sizes(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the run lengths of equal ``keys``. Requires a non-empty batch and non-null keys."""
    key_changed = np.zeros(len(batch) - 1, bool)
    for key in keys:
        key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.diff(np.flatnonzero(np.r_[True, key_changed, True]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = len(batch) - group_sizes(batch, keys)[-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices of at most ``rows`` rows, preserving order."""
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def from_rows(
    rows: Iterator[dict], schema: pa.Schema, batch_size: int = 128
) -> Iterator[pa.RecordBatch]:
    """Convert large rows to small record batches, dropping fields that are not in ``schema``."""
    while chunk := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, given the sizes of consecutive groups."""
    return np.cumsum(sizes) - sizes


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and position of every element in the given ranges."""
    range_idx = group_indices(sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - group_offsets(sizes))[range_idx],
    )
