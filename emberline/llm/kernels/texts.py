"""Vectorized helpers for processing batches of texts as flat arrays of bytes, words or lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from emberline.kernels.arrays import group_indices

# Kernels use tens of bytes of memory per input byte, so text is processed in chunks of this size.
CHUNK_BYTES = 2 << 20


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def chunk_slices(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized value gets its own slice."""
    return slices_within_limit(np.r_[0, np.cumsum(byte_lengths(values))], max_bytes)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches by the byte size of ``column``, releasing unused memory after each.

    Workers outlive their tasks and would otherwise hold their peak memory while later work runs.
    """
    for batch in batches:
        for row_slice in chunk_slices(batch[column], max_bytes):
            yield batch[row_slice]
        del batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def slices_within_limit(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose ``offsets`` span at most ``limit``; an oversized item gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are counted in elements."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def count_bytes(texts: pa.Array, *classes: bytes) -> np.ndarray:
    """Count the bytes of each class in each text. The classes must be disjoint."""
    data, offsets = flat_bytes(texts)
    lookup_table = np.zeros(256, np.uint8)
    for class_id, members in enumerate(classes, 1):
        lookup_table[list(members)] = class_id
    class_ids = np.frombuffer(
        data.tobytes().translate(lookup_table.tobytes()), np.uint8
    )
    positions = np.flatnonzero(class_ids > 0)
    flat_indices = (
        group_indices(np.diff(np.searchsorted(positions, offsets))) * len(classes)
        + class_ids[positions]
        - 1
    )
    return (
        np.bincount(flat_indices, minlength=len(texts) * len(classes))
        .reshape(len(texts), -1)
        .T
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``numpy.unique``, but with a plain sort, which is several times faster."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    values = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class Parts(NamedTuple):
    """The words or lines of a batch of texts, in order, dictionary-encoded against ``distinct``."""

    text: np.ndarray
    code: np.ndarray
    distinct: pa.Array
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each part, deterministic across tasks."""
        return hash_values(self.distinct)[self.code]

    def lengths(self) -> np.ndarray:
        """Return the length of each part in code points."""
        return pc.utf8_length(self.distinct).to_numpy()[self.code]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per part, grouped by text."""
        prefix_sums = np.r_[0, np.cumsum(values, dtype=np.int64)]
        return np.diff(prefix_sums[np.r_[0, np.cumsum(self.counts)]])

    def remaining(self) -> np.ndarray:
        """Return the number of parts from each part to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.code)
        )


def split_words(texts: pa.Array) -> Parts:
    """Split texts into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    lists = pc.ascii_split_whitespace(texts)
    return _build_parts(lists, byte_lengths(lists.flatten()) > 0)


def split_runs(texts: pa.Array, char_class: str) -> Parts:
    """Extract maximal runs matching ``char_class``, a regex character class without brackets."""
    lists = pc.split_pattern_regex(texts, f"[^{char_class}]+")
    return _build_parts(lists, byte_lengths(lists.flatten()) > 0)


def split_lines(texts: pa.Array) -> Parts:
    """Split texts on line feeds, dropping blank lines."""
    lists = pc.split_pattern(texts, "\n")
    return _build_parts(
        lists, byte_lengths(pc.ascii_trim_whitespace(lists.flatten())) > 0
    )


def _build_parts(lists: pa.Array, keep_mask: np.ndarray) -> Parts:
    encoded = lists.flatten().dictionary_encode()
    text_ids = group_indices(pc.list_value_length(lists).to_numpy())[keep_mask]
    counts = np.bincount(text_ids, minlength=len(lists))
    return Parts(
        text_ids, encoded.indices.to_numpy()[keep_mask], encoded.dictionary, counts
    )
