"""Lattices of all possible text segmentations under a SentencePiece vocabulary."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from emberline.kernels.arrays import expand_ranges, group_indices, group_offsets
from emberline.llm.kernels.texts import to_binary_array, flat_bytes, mix64

# Words of up to this many bytes are processed in a vectorised batch, longer ones individually.
_LOCKSTEP_BYTES = 512


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Hash each 64-bit seed to a uniform value in (0, 1), uncorrelated for consecutive seeds."""
    bits = mix64(seeds.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


class PieceModel:
    """The UTF-8 encoded pieces and log probabilities of a model with byte fallback.

    Unigram models provide probabilities. BPE models only rank pieces, so Zipf's law is assumed.
    """

    def __init__(self, proto: bytes) -> None:
        model = SentencePieceProcessor(model_proto=proto)
        ids = list(range(model.get_piece_size()))
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError("The model needs byte fallback to spell every text")
        checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
        self._plain = np.flatnonzero(
            ~np.any([check(ids) for check in checks], axis=0)
        ).tolist()

        piece_bytes = [b""] * len(ids)
        for piece in self._plain:
            piece_bytes[piece] = model.id_to_piece(piece).replace("▁", " ").encode()
            if b" " in piece_bytes[piece].lstrip(b" "):
                raise ValueError("The model's pieces must not span words")
        for byte, piece in enumerate(self.byte_ids):
            piece_bytes[piece] = bytes([byte])
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.lengths = np.array(list(map(len, piece_bytes)), np.int16)
        self.prefix = " " if model.normalize("a").startswith("▁") else ""

        scores = np.array(model.get_score(self._plain))
        if (scores == scores.round()).all():
            scores = -np.log(np.arange(1, len(scores) + 1))
            scores -= np.logaddexp.reduce(scores)
        self.log_probs = np.full(len(ids), scores.min())
        self.log_probs[self._plain] = scores

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Each trie node's children by byte (0 if none) and terminal piece id (-1 if none)."""
        nodes, pieces = {b"": 0}, {}
        for piece, piece_bytes in zip(
            self._plain, self.spellings.take(self._plain).to_pylist()
        ):
            pieces[piece_bytes] = piece
            for length in range(len(piece_bytes)):
                nodes.setdefault(piece_bytes[: length + 1], len(nodes))
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        for path, node in list(nodes.items())[1:]:
            children[nodes[path[:-1]], path[-1]] = node
        return children, np.array([pieces.get(path, -1) for path in nodes], np.int32)

    @cached_property
    def _joins(self) -> np.ndarray:
        """A lookup table of the byte bigrams that occur within any piece."""
        data, bounds = flat_bytes(self.spellings)
        inner = np.setdiff1d(np.arange(len(data)), bounds)
        bigram_mask = np.zeros(1 << 16, bool)
        bigram_mask[data[inner - 1].astype(np.uint16) << 8 | data[inner]] = True
        return bigram_mask

    def is_gap(self, data: np.ndarray) -> np.ndarray:
        """Flag the bytes of ``data[1:]`` that start a piece in every segmentation."""
        return ~self._joins.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def stretches(self, data: np.ndarray, size: int) -> Iterator[bytes]:
        """Yield segments of about ``size`` bytes, each extended to a boundary no piece spans."""
        start = 0
        for pos in range(size, len(data), size):
            for offset in np.flatnonzero(self.is_gap(data[pos - 1 : pos + size]))[:1]:
                yield data[start : pos + offset].tobytes()
                start = pos + offset
        yield data[start:].tobytes()

    def prefixed(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's prefix to each non-empty text and cast to binary."""
        joined = pc.binary_join_element_wise(self.prefix, texts.cast(pa.string()), "")
        return pc.if_else(pc.equal(texts, ""), "", joined).cast(pa.large_binary())

    def spell(self, encoded: pa.Array) -> pa.Array:
        """Decode each id sequence to bytes, skipping control and unknown ids."""
        data, bounds = flat_bytes(encoded)
        ids = data.view("<u4")
        valid_ids = pa.array(ids, mask=ids >= len(self.spellings))
        decoded, piece_bounds = flat_bytes(self.spellings.take(valid_ids))
        return to_binary_array(decoded, piece_bounds[bounds // 4])


class Lattice:
    """The candidate pieces at each byte of a batch of texts, delimited by ``bounds``.

    Words are split at boundaries that no piece spans, so a text's lattice is a chain of word
    lattices, and identical words share one. Binary texts are segmented without adding the prefix.

    The nodes are the bytes of the distinct words. Edge ``e`` leaves ``node[e]`` with ``piece[e]``,
    and ``log_prob[e]`` is its log transition probability. Each node has ``degree`` contiguous
    outgoing edges, starting at index ``first``.
    """

    def __init__(self, model: PieceModel, texts: pa.Array, alpha: float) -> None:
        is_binary = pa.types.is_binary(texts.type)
        data, self.bounds = flat_bytes(texts if is_binary else model.prefixed(texts))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1], is_split[self.bounds] = model.is_gap(data), True
        self._cuts = np.flatnonzero(is_split)
        words = to_binary_array(data, self._cuts).dictionary_encode()
        word_bytes, word_bounds = flat_bytes(words.dictionary)
        self._to_node = word_bounds[words.indices.to_numpy()] - self._cuts[:-1]
        self._text = group_indices(np.diff(np.searchsorted(self._cuts, self.bounds)))

        self.degree, self.piece = _build_edges(model, word_bytes, word_bounds)
        self.first, self.node = group_offsets(self.degree), group_indices(self.degree)
        self.length = model.lengths.take(self.piece)
        self.log_prob = self._normalised(
            (alpha * model.log_probs).take(self.piece), word_bounds
        )
        self._chance = np.exp(self.log_prob)
        self._chance[self.first + self.degree - 1] = np.inf

    def _normalised(self, weights: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
        """Run the backward pass, weighting each edge by all paths from it to its word's end."""
        # The end of a word is the start of the next, whose own total is never needed and stays 0.
        log_beta = np.zeros(len(self.degree) + 1)
        target = self.node + self.length
        is_long = np.diff(word_bounds) > _LOCKSTEP_BYTES
        for word in np.flatnonzero(is_long):
            self._normalise_word(weights, *word_bounds[word : word + 2])
        starts = word_bounds[:-1][~is_long]
        nodes = word_bounds[1:][~is_long] - 1
        while len(nodes):
            group, edges = expand_ranges(self.first[nodes], self.degree[nodes])
            scores = weights[edges] + log_beta[target[edges]]
            total = np.full(len(nodes), -np.inf)
            np.maximum.at(total, group, scores)
            total += np.log(np.bincount(group, np.exp(scores - total[group])))
            weights[edges] = scores - total[group]
            inner = np.flatnonzero(nodes > starts)
            starts, nodes = starts[inner], nodes[inner]
            log_beta[nodes] = total[inner]
            nodes -= 1
        return weights

    def _normalise_word(self, weights: np.ndarray, start: int, stop: int) -> None:
        log_beta = deque([0.0], maxlen=np.iinfo(self.length.dtype).max)
        arrays = self.first, self.degree, self.length, weights
        first, degree, length, weight = map(memoryview, arrays)
        for node in reversed(range(start, stop)):
            edges = range(first[node], first[node] + degree[node])
            scores = [weight[edge] + log_beta[length[edge] - 1] for edge in edges]
            max_score = max(scores)
            log_beta.appendleft(
                max_score
                + math.log(sum(math.exp(score - max_score) for score in scores))
            )
            for edge, score in zip(edges, scores):
                weight[edge] = score - log_beta[0]

    def walk(self, keys: np.ndarray, origins: np.ndarray) -> np.ndarray:
        """Sample a path from each text's origin to its end. Return the edge at each byte, or -1."""
        path = np.full(self.bounds[-1], -1, np.int32)
        seeds = (keys.view(np.int64) - self.bounds[:-1])[self._text]
        pos = np.maximum(self._cuts[:-1], origins[self._text])
        ends = self._cuts[1:]
        to_node = self._to_node
        for word in np.flatnonzero(ends - pos > _LOCKSTEP_BYTES):
            offsets = np.arange(pos[word], ends[word])
            edges = self._draw(offsets + to_node[word], offsets + seeds[word])
            step, lengths = 0, memoryview(self.length[edges])
            while step < len(edges):
                path[offsets[step]] = edges[step]
                step += lengths[step]
            pos[word] = ends[word]
        while len(active := np.flatnonzero(pos < ends)):
            if len(active) < len(pos):
                pos = pos[active]
                ends = ends[active]
                seeds = seeds[active]
                to_node = to_node[active]
            path[pos] = edges = self._draw(pos + to_node, pos + seeds)
            pos += self.length[edges]
        return path

    def _draw(self, nodes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node according to the transition probabilities."""
        edge = self.first[nodes]
        residual = uniform(seeds) - self._chance[edge]
        active = np.flatnonzero(residual > 0)
        residual = residual[active]
        candidate = edge[active]
        while len(active):
            edge[active] = candidate = candidate + 1
            residual -= self._chance[candidate]
            pending = np.flatnonzero(residual > 0)
            active = active[pending]
            residual = residual[pending]
            candidate = candidate[pending]
        return edge


def _build_edges(
    model: PieceModel, word_bytes: np.ndarray, word_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of pieces starting at each byte and their ids, by byte, longest first."""
    children, terminal_pieces = model.trie
    has_next = np.ones(len(word_bytes), bool)
    has_next[word_bounds[1:] - 1] = False
    cursor = np.arange(len(word_bytes))
    state = np.zeros(len(word_bytes), np.intp)
    degree = np.zeros(len(word_bytes), np.int16)
    by_length = []
    while len(cursor):
        state = children.ravel()[(state << 8) + word_bytes[cursor]].astype(np.intp)
        piece = terminal_pieces[state]
        matches = np.flatnonzero(piece >= 0)
        starts = cursor[matches] - len(by_length)
        degree[starts] = rank = degree[starts] + 1
        by_length.append((starts, rank, piece[matches]))
        active = np.flatnonzero((state > 0) & has_next[cursor])
        cursor, state = cursor[active] + 1, state[active]
    unmatched = np.flatnonzero(degree == 0)
    by_length.append((unmatched, 1, model.byte_ids[word_bytes[unmatched]]))

    degree = np.maximum(degree, 1, dtype=np.intp)
    ends = np.cumsum(degree)
    pieces = np.zeros(degree.sum(), "<u4")
    for starts, rank, piece in by_length:
        pieces[ends[starts] - rank] = piece
    return degree, pieces
