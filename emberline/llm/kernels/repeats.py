"""Detect repeated word n-grams and duplicate lines within each text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from emberline.llm.kernels.texts import Parts, mix64


class Repeats(NamedTuple):
    """Start positions of repeated items: all occurrences (``every``) and all but the first (``later``)."""

    every: np.ndarray
    later: np.ndarray


def repeated_lines(lines: Parts) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    is_duplicate = np.ones(len(lines.code), bool)
    is_duplicate[
        np.unique(lines.text * len(lines.distinct) + lines.code, return_index=True)[1]
    ] = False
    return is_duplicate


def find_repeated_ngrams(
    words: Parts, lengths: Iterable[int]
) -> Iterator[tuple[int, Repeats]]:
    """Yield each length in ascending order with the positions of n-grams repeated within a text.

    Hashes are extended incrementally from one length to the next. An n-gram can only repeat if its
    prefix does, so only the positions of repeated n-grams are carried forward.
    """
    codes = words.code.astype(np.uint64)
    remaining = words.remaining()
    starts = np.arange(len(codes))
    hashes = mix64(words.text.astype(np.uint64) + np.uint64(1))
    hashed_length = 0
    for length in sorted(set(lengths)):
        in_bounds = remaining[starts] >= length
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        for offset in range(hashed_length, length):
            hashes = mix64(hashes + codes[starts + offset])
        hashed_length = length

        order = np.argsort(hashes)
        equals_next = np.diff(hashes[order]) == 0
        order = order[
            (np.r_[equals_next, False] | np.r_[False, equals_next])[: len(order)]
        ]
        order = order[np.lexsort((starts[order], hashes[order]))]
        starts, hashes = starts[order], hashes[order]
        yield length, Repeats(starts, starts[1:][hashes[1:] == hashes[:-1]])


def ngram_coverage_mask(words: Parts, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the words covered by the n-grams at ``starts``."""
    is_covered = np.zeros(len(words.code), bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return is_covered
