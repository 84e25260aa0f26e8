"""Find word pairs at edit distance one by composing acceptor, edit transducer and acceptor.

The automata have one initial state per partition of the words, and every step is vectorised over
the arcs of all partitions.

The transducer reads the longer word and writes the shorter. For equal lengths, it reads the one
that sorts first. Insertions are thus covered by deletions, and each pair has exactly one path:

    UNEDITED  --x:x-->  UNEDITED
    UNEDITED  --x:y-->  EDITED      where x < y
    UNEDITED  --x:e-->  x           a dedicated state recording that x was deleted
    x         --y:y-->  EDITED      where y is not x, so only the last letter of a run is deleted
    EDITED    --y:y-->  EDITED

Words are terminated by the label ``END``, which can only be copied. ``EDITED`` is the final state.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.kernels.arrays import expand_ranges, group_indices, group_offsets
from emberline.llm.kernels.texts import to_binary_array, flat_bytes

# A letter's label is its code point plus one.
END, _LABELS = 0, 0x110001
UNEDITED, EDITED = _LABELS, _LABELS + 1

# The acceptor's only state with no outgoing arcs.
FINAL = 0


class Acceptor(NamedTuple):
    """A deterministic acyclic acceptor. Each state's arcs are contiguous and sorted by label.

    An arc's ``skip`` counts the words accepted through the earlier arcs of its state. The skips
    along a path thus sum to the word's index within its partition, even though states are shared.
    """

    initial: np.ndarray
    first_arc: np.ndarray
    label: np.ndarray
    target: np.ndarray
    skip: np.ndarray

    @property
    def states(self) -> int:
        return len(self.first_arc) - 1


class Layer(NamedTuple):
    """The arcs of the composed automaton at one input position, sorted by ``source``.

    States are numbered within their layer. The skips come from the left and right acceptor arcs.
    """

    source: np.ndarray
    target: np.ndarray
    accepts: np.ndarray
    left_skip: np.ndarray
    right_skip: np.ndarray


def minimal_acceptor(words: pa.Array, sizes: np.ndarray) -> Acceptor:
    """Build the minimal acceptor with one initial state per partition of sorted, distinct words.

    Trie nodes are visited bottom-up, and nodes with identical arcs are merged into one state
    (Revuz, "Minimisation of acyclic deterministic automata in linear time", 1992).
    """
    lengths = pc.utf8_length(words).to_numpy()
    labels = np.full((len(words), lengths.max() + 1), END, np.int32)
    code_points = np.frombuffer(
        flat_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    labels[np.arange(labels.shape[1]) < lengths[:, None]] = code_points + 1

    # A word adds a trie node for each prefix that it does not share with the previous word.
    is_new = np.zeros((len(words), labels.shape[1] + 1), bool)
    is_new[group_offsets(sizes), 0], is_new[1:, 1:] = True, labels[1:] != labels[:-1]
    is_new = np.logical_or.accumulate(is_new, axis=1)

    register = {b"": FINAL}
    state = np.full(len(words), FINAL)
    for depth in reversed(range(labels.shape[1])):
        children = np.flatnonzero(is_new[:, depth + 1] & (lengths >= depth))
        bounds = np.r_[np.flatnonzero(is_new[children, depth]), len(children)]
        nodes = children[bounds[:-1]]
        skips = children - nodes.repeat(np.diff(bounds))
        arcs = np.column_stack(
            [labels[children, depth], state[children], skips]
        ).astype(np.int32)
        signatures = to_binary_array(arcs.ravel(), 3 * bounds).dictionary_encode()
        ids = [
            register.setdefault(key, len(register))
            for key in signatures.dictionary.to_pylist()
        ]
        state[nodes] = np.array(ids)[signatures.indices]
    arcs = np.frombuffer(b"".join(register), np.int32).reshape(-1, 3).T.astype(np.int64)
    first_arc = np.cumsum([0, *map(len, register)]) // 12
    return Acceptor(state[group_offsets(sizes)], first_arc, *arcs)


def compose(acceptor: Acceptor) -> list[Layer]:
    """Compose acceptor, transducer and acceptor, keeping only the arcs on accepting paths.

    Each state is a triple of component states. The first layer has one initial state per partition.
    """
    fan_out = np.diff(acceptor.first_arc)
    arc_keys = group_indices(fan_out) * _LABELS + acceptor.label
    shape = acceptor.states, EDITED + 1, acceptor.states
    left = acceptor.initial
    edit = np.full(len(acceptor.initial), UNEDITED)
    right = acceptor.initial
    layers = []
    while len(left):
        source, arc = expand_ranges(acceptor.first_arc[left], fan_out[left])
        label = acceptor.label[arc]
        edit = edit[source]
        right = right[source]
        lookup_keys = right * _LABELS + label
        match = np.searchsorted(arc_keys, lookup_keys)

        copy = np.flatnonzero(
            (arc_keys.take(match, mode="clip") == lookup_keys) & (edit != label)
        )
        delete = np.flatnonzero((edit == UNEDITED) & (label != END))
        num_later_arcs = acceptor.first_arc[right[delete] + 1] - match[delete] - 1
        replace, replacement_arcs = expand_ranges(match[delete] + 1, num_later_arcs)
        moves = np.r_[copy, delete[replace], delete]
        out_arcs = np.r_[match[copy], replacement_arcs]
        copy_states = np.where(edit[copy] == UNEDITED, UNEDITED, EDITED)
        left = acceptor.target[arc[moves]]
        edit = np.r_[copy_states, np.full(len(replace), EDITED), label[delete]]
        right = np.r_[acceptor.target[out_arcs], right[delete]]

        triples = np.ravel_multi_index((left, edit, right), shape)
        next_states, target = np.unique(triples, return_inverse=True)
        skips = (
            acceptor.skip[arc[moves]],
            np.r_[acceptor.skip[out_arcs], np.zeros_like(delete)],
        )
        layer = Layer(source[moves], target, (left == FINAL) & (edit == EDITED), *skips)
        layers.append(layer)
        left, edit, right = np.unravel_index(next_states, shape)
    return _trim(layers)


def _trim(layers: list[Layer]) -> list[Layer]:
    trimmed, live_states = [], np.zeros(0, np.int64)
    for layer in reversed(layers):
        live_arcs = np.flatnonzero(
            layer.accepts | np.isin(layer.target, live_states, kind="table")
        )
        live_arcs = live_arcs[np.argsort(layer.source[live_arcs], kind="stable")]
        trimmed.append(Layer(*(values[live_arcs] for values in layer)))
        live_states = trimmed[-1].source
    return trimmed[::-1]


def find_accepted_pairs(
    words: pa.Array, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input and output word indices of every accepting path in each partition.

    A word of length n over an alphabet of size k appears in fewer than ``2k(n + 1)`` pairs.
    """
    state = np.arange(len(sizes))
    left = group_offsets(sizes)
    right = group_offsets(sizes)
    pairs = []
    for layer in compose(minimal_acceptor(words, sizes)):
        starts, stops = np.searchsorted(layer.source, (state, state + 1))
        path, arc = expand_ranges(starts, stops - starts)
        left = left[path] + layer.left_skip[arc]
        right = right[path] + layer.right_skip[arc]
        state = layer.target[arc]
        pairs.append((left[layer.accepts[arc]], right[layer.accepts[arc]]))
    return tuple(np.concatenate(side) for side in zip(*pairs))
