"""Assemble the stored blocks around points into sample windows or thumbnails.

A *tile* is a group of rows containing requests and the deduplicated blocks they need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa

from emberline.kernels.arrays import (
    column,
    from_rows,
    lists_to_matrix,
    columns_to_matrix,
    group_offsets,
)
from emberline.kernels.folders import ImageFolder
from emberline.kernels.png import PngEncoder

BLOCK_SIDE = 16
CHANNELS = ("red", "green", "blue")

# Maximum cells per side. Larger thumbnails count as failed because most viewers reject them.
MAX_SIDE = 65_535

_RESULTS_PER_BATCH = 128

# Returns the RGB samples at ascending row and column indices, with NaN for missing samples.
Reader = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Maps a request to its result columns, or to ``None`` to emit no row.
ChipKernel = Callable[[dict, Reader], dict | None]


def block_samples(blocks: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a list column to a (blocks, rows, columns) array, with NaN for missing samples."""
    return lists_to_matrix(blocks[name], BLOCK_SIDE**2).reshape(
        -1, BLOCK_SIDE, BLOCK_SIDE
    )


def gather(
    samples: np.ndarray, at: np.ndarray, ys: np.ndarray, xs: np.ndarray
) -> np.ndarray:
    """Gather the pixels at ascending rows ``ys`` and columns ``xs``.

    ``at`` holds the (y, x) index of each block in ``samples``.
    """
    window = np.full((len(ys), len(xs), *samples.shape[3:]), np.nan)
    top, bottom = np.searchsorted(
        ys, (at[:, 0] * BLOCK_SIDE, (at[:, 0] + 1) * BLOCK_SIDE)
    )
    left, right = np.searchsorted(
        xs, (at[:, 1] * BLOCK_SIDE, (at[:, 1] + 1) * BLOCK_SIDE)
    )
    for block in np.flatnonzero((top < bottom) & (left < right)):
        rows = slice(top[block], bottom[block])
        cols = slice(left[block], right[block])
        window[rows, cols] = samples[block][
            ys[rows, None] % BLOCK_SIDE, xs[cols] % BLOCK_SIDE
        ]
    return window


def crop_windows(
    tiles: pa.RecordBatch, sizes: np.ndarray, keep: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``keep`` columns, ``band`` and cropped ``samples`` per request and band.

    Bands with no samples in the request's window are skipped.
    """
    requests, blocks, spans = _split_tiles(tiles, sizes)
    layers = pa.RecordBatch.from_struct_array(blocks["layers"].flatten())
    block_indices = blocks["layers"].value_parent_indices().to_numpy()
    samples = block_samples(layers, "samples")
    bands = column(layers, "band")
    coords = columns_to_matrix(blocks, ("block_y", "block_x"))[block_indices]

    def iter_windows() -> Iterator[tuple]:
        bounds = columns_to_matrix(requests, ("y_min", "height", "x_min", "width"))
        for request_idx, (y, height, x, width) in enumerate(bounds):
            rows = np.arange(*np.searchsorted(block_indices, spans[request_idx]))
            for band in set(bands[rows]):
                band_rows = rows[bands[rows] == band]
                window = gather(
                    samples[band_rows],
                    coords[band_rows],
                    y + np.arange(height),
                    x + np.arange(width),
                )
                if not np.isnan(window).all():
                    yield request_idx, band, pa.array(
                        window.ravel(), from_pandas=True
                    ).cast(pa.int32())

    for request_indices, band, values in _batch_rows(iter_windows()):
        offsets = np.cumsum([0, *map(len, values)])
        sample_lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(values))
        selected = requests.select(keep).take(request_indices)
        yield selected.append_column("band", pa.array(band)).append_column(
            "samples", sample_lists
        )


def extract_chips(
    tiles: pa.RecordBatch, sizes: np.ndarray, kernel: ChipKernel, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to each request whose tile has blocks and merge the result into its row."""
    requests, blocks, spans = _split_tiles(tiles, sizes)
    samples = np.stack([block_samples(blocks, name) for name in CHANNELS], axis=-1)
    coords = columns_to_matrix(blocks, ("block_y", "block_x"))
    matched = np.flatnonzero(spans[:, 0] < spans[:, 1])

    def iter_results() -> Iterator[dict]:
        for (start, stop), request in zip(
            spans[matched], requests.take(matched).to_pylist()
        ):
            if result := kernel(
                request, partial(gather, samples[start:stop], coords[start:stop])
            ):
                yield request | result

    return from_rows(iter_results(), schema)


def display_levels(samples: np.ndarray, request: dict) -> np.ndarray:
    """Scale raw samples to 8 bits using the request's ``gain``, ``bias`` and ``stretch_max``."""
    normalized = (samples * request["gain"] + request["bias"]) / request["stretch_max"]
    return np.floor(255 * normalized.clip(0, 1) + 0.5).astype(np.uint8)


def to_rgba(samples: np.ndarray, mask: np.ndarray, request: dict) -> np.ndarray:
    """Convert samples to an RGBA image that is opaque where ``mask`` is true and zero elsewhere."""
    image = np.zeros((*mask.shape, 4), np.uint8)
    image[mask, :3], image[mask, 3] = display_levels(samples[mask], request), 255
    return image


class ThumbnailRenderer:
    """Render each request to a row with its ``keep`` columns, channel sums and ``png``.

    Requests missing a required sample are dropped. If ``folder`` is set, the image is written there
    under the request's ``file_name``, and a ``written`` success flag replaces the ``png`` column.
    """

    # Required request columns: the scene grid, display settings and chip definition.
    SETTINGS = "west south east north grid_size gain bias stretch_max chip cells file_name".split()

    def __init__(self, keep: Sequence[str], folder: str | None) -> None:
        self.keep, self.folder = list(keep), folder
        self._encoders: dict[int, PngEncoder] = {}

    def __call__(
        self, tiles: pa.RecordBatch, sizes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        requests, blocks, spans = _split_tiles(tiles, sizes)
        samples = np.stack([block_samples(blocks, name) for name in CHANNELS], axis=-1)
        coords = columns_to_matrix(blocks, ("block_y", "block_x"))
        folder = ImageFolder(self.folder) if self.folder else None

        def iter_images() -> Iterator[tuple]:
            matched = np.flatnonzero(spans[:, 0] < spans[:, 1])
            settings = requests.select(self.SETTINGS).take(matched)
            for row, request in zip(matched, settings.to_pylist()):
                block_slice = slice(*spans[row])
                if rendered := self._render(
                    request, samples[block_slice], coords[block_slice]
                ):
                    sums, png = rendered
                    yield row, *sums, (
                        folder.try_write(request["file_name"], png) if folder else png
                    )

        names = [*(f"{name}_sum" for name in CHANNELS), "written" if folder else "png"]
        for rows, *result_columns in _batch_rows(iter_images()):
            selected = requests.select(self.keep).take(rows)
            yield pa.record_batch(
                [*selected.columns, *result_columns], [*self.keep, *names]
            )
        if folder:
            folder.record()

    def _render(
        self, request: dict, samples: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, bytes] | None:
        cells = request["cells"]
        if not 0 < cells <= MAX_SIDE:
            return None
        (ys, heights), (xs, widths) = map(runs_of, cell_pixel_indices(request))
        if (
            min(ys.min(), xs.min()) < 0
            or max(ys.max(), xs.max()) >= request["grid_size"]
        ):
            return None
        unique_xs, inverse = np.unique(xs, return_inverse=True)
        window = gather(samples, at, ys, unique_xs)[:, inverse]
        if np.isnan(window).any():
            return None
        levels = display_levels(window, request)
        encoder = self._encoders.setdefault(cells, PngEncoder(cells))
        png = encoder.encode(levels.repeat(widths, axis=1), heights)
        return np.einsum("y,yxc,x->c", heights, levels, widths), png


def _split_tiles(
    tiles: pa.RecordBatch, sizes: np.ndarray
) -> tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]:
    """Return the requests, the blocks and the (start, stop) block range of each request's tile."""
    is_block = tiles["block_x"].is_valid().to_numpy(zero_copy_only=False)
    offsets = np.r_[0, np.cumsum(is_block)]
    starts = group_offsets(sizes)
    spans = np.column_stack((offsets[starts], offsets[starts + sizes])).repeat(
        sizes, axis=0
    )
    return tiles.filter(~is_block), tiles.filter(is_block), spans[~is_block]


def _batch_rows(rows: Iterator[tuple]) -> Iterator[list[list]]:
    """Group rows into batches and yield each batch as a list of columns."""
    while batch := list(islice(rows, _RESULTS_PER_BATCH)):
        yield list(map(list, zip(*batch)))


def cell_centres(request: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre latitude of each chip row and the centre longitude of each column."""
    chip, cells = request["chip"], request["cells"]
    centres = np.arange(cells) + 0.5
    latitude = chip["north"] - centres * (chip["north"] - chip["south"]) / cells
    longitude = (
        chip["west"] + centres * eastward_degrees(chip["west"], chip["east"]) / cells
    )
    longitude[longitude > 180] -= 360
    return latitude, longitude


def cell_pixel_indices(request: dict) -> tuple[np.ndarray, np.ndarray]:
    """Map the chip's cell rows and columns to pixel rows and columns in the scene."""
    latitude, longitude = cell_centres(request)
    y_frac = (request["north"] - latitude) / (request["north"] - request["south"])
    x_frac = eastward_degrees(request["west"], longitude) / eastward_degrees(
        request["west"], request["east"]
    )
    ys, xs = np.floor(np.array([y_frac, x_frac]) * request["grid_size"]).astype(
        np.int64
    )
    return ys, xs


def eastward_degrees(start: float, end: np.ndarray | float) -> np.ndarray | float:
    """Degrees from ``start`` eastward to ``end``, across the antimeridian if need be."""
    return end - start + 360 * (end < start)


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``values``, returning the value and length of each run."""
    edges = np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )
    return values[edges[:-1]], edges[1:] - edges[:-1]
