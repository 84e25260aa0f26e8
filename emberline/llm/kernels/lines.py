"""Split, hash, drop and restore lines of text for line-level deduplication."""

from __future__ import annotations

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.kernels.arrays import group_indices, group_offsets


class Lines(NamedTuple):
    """The flattened ``lines`` of a batch, their ``text`` indices, and per-text line ``counts``.

    ``keyed`` holds the indices of the lines long enough to be hashed, aligned with ``digests``.
    """

    lines: pa.Array
    text: np.ndarray
    counts: np.ndarray
    keyed: np.ndarray
    digests: pa.Array


def split_keyed_lines(texts: pa.Array, min_chars: int) -> Lines:
    """Split texts on line feeds. A line's key is its trimmed, lowercased form (ASCII rules)."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    counts = lists.value_lengths().to_numpy().astype(np.int64)
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    keyed = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    values = keys.take(keyed).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = pa.array(
        [blake2b(key, digest_size=16).digest() for key in values], pa.binary()
    )
    return Lines(lines, group_indices(counts), counts, keyed, digests)


def distinct_references(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct (text index, line digest) pairs."""
    split = split_keyed_lines(texts, min_chars)
    codes = split.digests.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(
        split.text[split.keyed] * len(codes) + codes, return_index=True
    )
    return split.text[split.keyed[first_indices]], split.digests.take(first_indices)


def drop_lines(texts: pa.Array, unwanted: pa.Array, min_chars: int) -> list:
    """Drop the lines whose digest is in their text's ``unwanted`` list. For each text, return the
    remaining text, original line count, dropped count, and dropped lines with their positions.
    """
    split = split_keyed_lines(texts, min_chars)
    drop_digests = unwanted.flatten().cast(pa.binary())
    codes = (
        pa.concat_arrays([split.digests, drop_digests])
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_idx = np.r_[
        split.text[split.keyed], group_indices(unwanted.value_lengths().fill_null(0))
    ]
    line_keys, drop_keys = np.split(text_idx * len(codes) + codes, [len(split.keyed)])
    dropped = split.keyed[np.isin(line_keys, drop_keys)]

    keep_mask = np.ones(len(split.lines), bool)
    keep_mask[dropped] = False
    drop_counts = np.bincount(split.text[dropped], minlength=len(texts))
    kept_lines = pa.ListArray.from_arrays(
        _offsets(split.counts - drop_counts), split.lines.filter(keep_mask)
    )
    line_numbers = (dropped - group_offsets(split.counts)[split.text[dropped]]).astype(
        np.int32
    )
    dropped_lines = pa.StructArray.from_arrays(
        [line_numbers, split.lines.take(dropped)], ["number", "line"]
    )
    separator = pa.scalar("\n", split.lines.type)
    return [
        pc.binary_join(kept_lines, separator),
        split.counts,
        drop_counts,
        pa.ListArray.from_arrays(_offsets(drop_counts), dropped_lines),
    ]


def put_back_lines(texts: pa.Array, counts: pa.Array, dropped: pa.Array) -> list:
    """Reconstruct the original texts from the output of ``drop_lines``."""
    restored = []
    for text, count, records in zip(
        texts.to_pylist(), counts.to_pylist(), dropped.to_pylist()
    ):
        dropped_lines, kept_lines = {
            record["number"]: record["line"] for record in records or ()
        }, iter(text.split("\n"))
        lines = (
            dropped_lines[i] if i in dropped_lines else next(kept_lines)
            for i in range(count or 0)
        )
        restored.append("\n".join(lines) if dropped_lines else text)
    return [pa.array(restored, texts.type)]


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(sizes)].astype(np.int32)
