"""Online bin packing of token sequences into fixed-size windows."""

from __future__ import annotations

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A contiguous span of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        doc_id, doc_tokens, start, ids = self
        return (
            Piece(doc_id, doc_tokens, start, ids[:length]),
            Piece(doc_id, doc_tokens, start + length, ids[length:]),
        )


class SumOfSquaresPacker:
    """Bin packer based on Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006.

    ``counts[level]`` is the number of open windows holding ``level`` tokens. Each piece is placed
    to minimise the sum of squared counts, with ties going to the fullest window. This keeps a few
    windows open at many fill levels, so most pieces can fill one exactly.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._open: defaultdict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level of the best window for ``size`` tokens, or 0 for a new window."""
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        cost_deltas = 2 * (target_counts - source_counts + 1)
        # Empty and full windows are not part of the sum.
        cost_deltas[0] -= 1
        cost_deltas[-1] -= 1
        cost_deltas[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece of at most ``capacity`` tokens and return its window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = [piece]
        if level:
            self.counts[level] -= 1
            window = self._open[level].pop() + window
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self.counts[level] += 1
        self._open[level].append(window)
        return None

    def close(self) -> list[list[Piece]]:
        """Flush and return all open windows, fullest first."""
        windows = [
            w for level in sorted(self._open, reverse=True) for w in self._open[level]
        ]
        self._open.clear()
        self.counts[:] = 0
        return windows


def fill_gaps(windows: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Fill the first windows with tokens from the last ones, leaving at most one partial window."""
    pending, filled = deque(windows), []
    while pending:
        window = pending.popleft()
        free_space = capacity - sum(len(piece.ids) for piece in window)
        while free_space and pending:
            moved, remainder = pending[-1].pop().cut(free_space)
            window.append(moved)
            free_space -= len(moved.ids)
            if len(remainder.ids):
                pending[-1].append(remainder)
            elif not pending[-1]:
                pending.pop()
        filled.append(window)
    return filled
