"""Sample lattice paths without replacement using the Gumbel-top-k trick.

The noise is drawn top-down (Maddison, Tarlow and Minka, "A* sampling", 2014): a partial path
carries the largest perturbed score of all its completions, which is an exact A* heuristic. Its best
child inherits that score and is distributed like an ordinary random step. The other children are
enqueued with Gumbel scores truncated at that score. All texts in a chunk are searched together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from emberline.kernels.arrays import expand_ranges
from emberline.llm.kernels.lattice import Lattice, PieceModel, uniform
from emberline.llm.kernels.texts import to_binary_array, flat_bytes, mix64

# Sum costs in fixed point so that a text's costs do not depend on the other texts in the batch.
_FIXED_POINT_UNIT = 2.0**-32
# Beyond this cost, a branch's share of its subtree's probability is below double precision.
_HORIZON = int(40 / _FIXED_POINT_UNIT)


class Samples(NamedTuple):
    """One entry per sampled path, ordered by ``text`` and ``rank``."""

    text: np.ndarray
    rank: np.ndarray
    ids: pa.Array
    log_prob: np.ndarray
    log_inclusion: np.ndarray


class _Branches(NamedTuple):
    """Partial paths that follow the path of rank ``parent`` to byte ``at``, then take ``edge``."""

    text: np.ndarray
    score: np.ndarray
    parent: np.ndarray
    at: np.ndarray
    edge: np.ndarray

    def pick(self, selector: np.ndarray) -> _Branches:
        return _Branches(*(values[selector] for values in self))

    def pop(self, num_texts: int) -> _Branches:
        """Return each text's best branch, if any, and mark it consumed with a score of -inf."""
        max_scores = np.full(num_texts, -np.inf)
        np.maximum.at(max_scores, self.text, self.score)
        tied = np.flatnonzero(
            (self.score == max_scores[self.text]) & (self.score > -np.inf)
        )
        selected = tied[np.unique(self.text[tied], return_index=True)[1]]
        best = self.pick(selected)
        self.score[selected] = -np.inf
        return best


def sample_paths(lattice: Lattice, keys: np.ndarray, k: int) -> Samples:
    """Sample up to ``k`` distinct paths per text, each with its log inclusion probability.

    Inclusion is conditional on the score of the next best path, so ``probability / inclusion``
    is an unbiased importance weight (Kool, van Hoof and Welling, "Stochastic beams", 2019).
    """
    (text, *results, _), thresholds = _search(lattice, keys, k, _gumbel(keys, 0))
    return Samples(text, *results, _log_inclusion(results[-1] - thresholds[text]))


def sample_long_text(
    model: PieceModel,
    text: pa.Array,
    key: np.ndarray,
    alpha: float,
    k: int,
    stretch_bytes: int,
) -> Samples:
    """Sample one text like ``sample_paths``, holding only one segment's lattice at a time.

    A partial path has the score of its best completion, so the top ``k + 1`` at the end of a
    segment include the prefixes of all the top ``k + 1`` complete paths.
    """
    paths, log_probs, scores = [()], np.zeros(1), _gumbel(key, 0)
    for segment in model.stretches(flat_bytes(model.prefixed(text))[0], stretch_bytes):
        lattice = Lattice(model, pa.array([segment] * len(paths)), alpha)
        key = mix64(~key)
        keys = mix64(key + np.arange(len(paths), dtype=np.uint64))
        (parent, _, ids, *results), _ = _search(
            lattice, keys, k + 1, scores - log_probs
        )
        results = np.array(results) + log_probs[parent]
        best = np.argsort(-results[1], kind="stable")[: k + 1]
        log_probs, scores = results[:, best]
        paths = [(*paths[parent[i]], ids[i].as_py()) for i in best]
    ranks, ids = np.arange(len(paths[:k])), pa.array(
        map(b"".join, paths[:k]), pa.large_binary()
    )
    log_inclusion = _log_inclusion(log_probs[:k] - scores[k:].max(initial=-np.inf))
    return Samples(np.zeros_like(ranks), ranks, ids, log_probs[:k], log_inclusion)


def _search(
    lattice: Lattice, keys: np.ndarray, k: int, scores: np.ndarray
) -> tuple[tuple, np.ndarray]:
    """Find the top ``k`` paths per text, given the ``scores`` of the best ones. Return their text,
    rank, ids, log probability and score, along with each text's next best score."""
    starts = lattice.bounds[:-1]
    ends = lattice.bounds[1:]
    costs = np.rint(-lattice.log_prob / _FIXED_POINT_UNIT).astype(np.int64)
    best = queue = _Branches(
        *(np.zeros(0, dtype) for dtype in (int, float, int, int, int))
    )
    origins, paths, results = starts, [], []
    for rank in range(k):
        keys = mix64(keys + np.uint64(1))
        new_path = lattice.walk(keys, origins)
        for parent, path in enumerate(paths):
            children = best.pick(best.parent == parent)
            _, prefix = expand_ranges(
                starts[children.text], children.at - starts[children.text]
            )
            new_path[prefix], new_path[children.at] = path[prefix], children.edge
        paths.append(new_path)

        pos = np.flatnonzero(new_path >= 0)
        edges = new_path[pos].astype(np.intp)
        step_bounds = np.searchsorted(pos, lattice.bounds)
        cum_cost = np.r_[0, np.cumsum(costs[edges])]
        active = np.flatnonzero(scores > -np.inf)
        ids = to_binary_array(lattice.piece[edges], step_bounds).take(active)
        log_prob = -_FIXED_POINT_UNIT * np.diff(cum_cost[step_bounds])[active]
        results.append(
            (ids, active, np.full(len(active), rank), log_prob, scores[active])
        )

        suffix_start = np.searchsorted(pos, origins)
        horizon = np.minimum(
            np.searchsorted(cum_cost, cum_cost[suffix_start] + _HORIZON),
            step_bounds[1:],
        )
        text, step = expand_ranges(suffix_start, horizon - suffix_start)
        node = lattice.node[edges[step]]
        branch_point, alt_edge = expand_ranges(
            lattice.first[node], lattice.degree[node] - 1
        )
        text = text[branch_point]
        step = step[branch_point]
        alt_edge += alt_edge >= edges[step]
        log_prob = -_FIXED_POINT_UNIT * (
            cum_cost[step] - cum_cost[step_bounds[text]] + costs[alt_edge]
        )
        noise = _gumbel(
            ~keys[text], (pos[step] - starts[text] << 16) + lattice.length[alt_edge]
        )
        truncated = -np.logaddexp(-scores[text], -(log_prob + noise))
        branches = (text, truncated, np.full(len(text), rank), pos[step], alt_edge)
        queue = _Branches(*map(np.concatenate, zip(queue, branches)))
        best = queue.pop(len(keys))

        scores = np.full(len(keys), -np.inf)
        origins = ends.copy()
        scores[best.text], origins[best.text] = (
            best.score,
            best.at + lattice.length[best.edge],
        )

    ids, *numeric_columns = zip(*results)
    order = np.argsort(np.concatenate(numeric_columns[0]), kind="stable")
    text, rank, *values = (np.concatenate(values)[order] for values in numeric_columns)
    return (text, rank, pa.concat_arrays(ids).take(order), *values), scores


def _log_inclusion(margin: np.ndarray) -> np.ndarray:
    return np.where(
        margin < -40, margin, np.log(-np.expm1(-np.exp(margin.clip(-40, 40))))
    )


def _gumbel(keys: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    return -np.log(-np.log(uniform(keys.view(np.int64) + counters)))
