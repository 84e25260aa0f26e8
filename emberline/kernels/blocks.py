"""Pixel block kernels: burned patch labelling, fire features, stack medians and burn severity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from emberline.kernels.arrays import (
    column,
    slice_batches,
    lists_to_matrix,
    group_offsets,
)
from emberline.kernels.chips import BLOCK_SIDE, block_samples
from emberline.kernels.graphs import merge_components

BLOCK_STATISTICS = (
    "log_burned_pixels",
    "least_burn_ratio",
    "mean_burn_ratio",
    "burn_ratio_spread",
    "mean_vegetation_ratio",
    "peak_swir",
    "mean_nir",
    "mean_visible",
)

# Maximum number of blocks unpacked at once. Each takes 2 KB per band and per intermediate result.
BLOCKS_PER_BATCH = 256

_BLOCK_KEYS = ["scene_id", "block_x", "block_y"]


def burned_patches(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per 4-connected patch of burned pixels in each ``nir``/``swir`` block.

    Each row has the patch's pixel count, its bounding box, and a bitmask per block edge marking
    where the patch touches that edge. ``mask`` holds the patch itself as one bitmask per pixel row.
    """
    nir = block_samples(blocks, "nir")
    swir = block_samples(blocks, "swir")
    burned = (nir > 0) & (swir > nir)
    block_idx, y, x = np.nonzero(burned)
    pixel_ids = np.cumsum(burned).reshape(burned.shape) - 1
    adjacent_x = burned[:, :, 1:] & burned[:, :, :-1]
    adjacent_y = burned[:, 1:] & burned[:, :-1]
    roots = merge_components(
        np.arange(len(block_idx)),
        np.r_[pixel_ids[:, :, 1:][adjacent_x], pixel_ids[:, 1:][adjacent_y]],
        np.r_[pixel_ids[:, :, :-1][adjacent_x], pixel_ids[:, :-1][adjacent_y]],
    )
    first_idx, patch_idx, pixel_counts = np.unique(
        roots, return_inverse=True, return_counts=True
    )

    def reduce_by_patch(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        reduced = values[first_idx]
        ufunc.at(reduced, patch_idx, values)
        return reduced.astype(np.int32)

    scene_x = x + BLOCK_SIDE * column(blocks, "block_x")[block_idx]
    scene_y = y + BLOCK_SIDE * column(blocks, "block_y")[block_idx]
    max_coord = BLOCK_SIDE - 1
    mask = np.zeros((len(first_idx), BLOCK_SIDE), np.int32)
    np.add.at(mask, (patch_idx, y), (1 << x).astype(np.int32))
    return pa.record_batch(
        {
            **{key: blocks[key].take(block_idx[first_idx]) for key in _BLOCK_KEYS},
            "first_y": scene_y[first_idx].astype(np.int32),
            "first_x": scene_x[first_idx].astype(np.int32),
            "pixels": pixel_counts,
            "x_min": reduce_by_patch(np.minimum, scene_x),
            "x_max": reduce_by_patch(np.maximum, scene_x),
            "y_max": reduce_by_patch(np.maximum, scene_y),
            "west": reduce_by_patch(np.bitwise_or, (x == 0) << y),
            "east": reduce_by_patch(np.bitwise_or, (x == max_coord) << y),
            "north": reduce_by_patch(np.bitwise_or, (y == 0) << x),
            "south": reduce_by_patch(np.bitwise_or, (y == max_coord) << x),
            "mask": _matrix_to_lists(mask),
        }
    )


def block_statistics(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Compute ``BLOCK_STATISTICS`` for five-band blocks; each is null without valid samples."""
    blue, green, red, nir, swir = (
        np.ma.masked_invalid(lists_to_matrix(blocks[band], BLOCK_SIDE**2))
        for band in ("blue", "green", "red", "nir", "swir")
    )
    burn_ratio = (nir - swir) / (abs(nir) + abs(swir) + 1)
    statistics = (
        np.ma.log(((nir > 0) & (swir > nir)).sum(axis=1) + 1.0),
        burn_ratio.min(axis=1),
        burn_ratio.mean(axis=1),
        burn_ratio.std(axis=1),
        ((nir - red) / (abs(nir) + abs(red) + 1)).mean(axis=1),
        swir.max(axis=1),
        nir.mean(axis=1),
        (blue + green + red).mean(axis=1) / 3,
    )
    result = blocks.select(_BLOCK_KEYS)
    for name, values in zip(BLOCK_STATISTICS, statistics):
        result = result.append_column(
            name, pa.array(values.filled(np.nan), from_pandas=True)
        )
    return result


def stack_medians(
    blocks: pa.RecordBatch, sizes: np.ndarray, keep: Sequence[str]
) -> pa.RecordBatch:
    """Aggregate each group of blocks into one row with its ``keep`` columns, scene count
    (``scenes``) and per-pixel ``medians``."""
    samples = lists_to_matrix(blocks["samples"], BLOCK_SIDE**2)
    starts = group_offsets(sizes)
    medians = np.empty((len(sizes), BLOCK_SIDE**2))
    for depth in np.unique(sizes):
        group_idx = np.flatnonzero(sizes == depth)
        sorted_samples = np.sort(
            samples[starts[group_idx, None] + np.arange(depth)], axis=1
        )
        valid_counts = np.isfinite(sorted_samples).sum(axis=1, keepdims=True)
        median_idx = np.concatenate(
            ((valid_counts - 1) // 2, valid_counts // 2), axis=1
        )
        medians[group_idx] = np.take_along_axis(
            sorted_samples, median_idx, axis=1
        ).mean(axis=1)
    result = blocks.select(keep).take(starts).append_column("scenes", pa.array(sizes))
    return result.append_column("medians", _matrix_to_lists(medians))


def compute_burn_severities(
    batches: Iterator[pa.RecordBatch],
    location_keys: Sequence[str],
    max_age_ms: int,
    burn_threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Compute per-pixel burn severity (dNBR) for each target block, flagged by ``judged``.

    A pixel's baseline is its latest valid value from a preceding non-target block at the same
    location, at most ``max_age_ms`` earlier. Input must be sorted by ``location_keys``, then time.
    """
    current_location = baseline = baseline_ms = None
    for blocks in slice_batches(batches, BLOCKS_PER_BATCH):
        nir, swir = (
            lists_to_matrix(blocks[band], BLOCK_SIDE**2) for band in ("nir", "swir")
        )
        burn_ratios = (nir - swir) / np.where(
            (nir > 0) & (swir > 0), nir + swir, np.nan
        )
        severities = np.full_like(burn_ratios, np.nan)
        metadata = (
            blocks.select(["judged", "time_start_ms", *location_keys])
            .to_pydict()
            .values()
        )
        for row, (is_target, start_ms, *location) in enumerate(zip(*metadata)):
            if location != current_location:
                current_location, (baseline, baseline_ms) = location, np.full(
                    (2, BLOCK_SIDE**2), np.nan
                )
            if is_target:
                is_recent = start_ms - baseline_ms <= max_age_ms
                severities[row, is_recent] = (baseline - burn_ratios[row])[is_recent]
            else:
                is_valid = ~np.isnan(burn_ratios[row])
                baseline[is_valid], baseline_ms[is_valid] = (
                    burn_ratios[row, is_valid],
                    start_ms,
                )
        valid_idx = np.flatnonzero(np.isfinite(severities).any(axis=1))
        valid_severities = severities[valid_idx]
        counts = (
            mask.sum(1, np.int32)
            for mask in (
                np.isfinite(valid_severities),
                valid_severities >= burn_threshold,
            )
        )
        names = [*_BLOCK_KEYS, "severities", "compared_pixels", "burned_pixels"]
        yield pa.record_batch(
            [
                *blocks.select(_BLOCK_KEYS).take(valid_idx),
                _matrix_to_lists(valid_severities),
                *counts,
            ],
            names,
        )


def _matrix_to_lists(rows: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array, replacing NaN with null."""
    offsets = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel(), from_pandas=True))
