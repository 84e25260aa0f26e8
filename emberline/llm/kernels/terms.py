"""Extract terms from texts: lowercased words and prefix stems of the longer words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.kernels.arrays import group_offsets
from emberline.llm.kernels.texts import (
    Parts,
    to_binary_array,
    flat_bytes,
    sorted_distinct,
    split_words,
)

# A stem is this many leading characters of a word, followed by "*".
STEM_LETTERS = 5

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–— "


def find_terms(
    texts: pa.Array, known: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the sorted, distinct (text id, term id) pairs as two arrays, plus the vocabulary.

    If ``known`` is given, only those terms are matched.
    """
    words, term_ids, vocabulary = _map_words_to_terms(texts, known)
    pair_keys = sorted_distinct(
        (words.text * len(vocabulary) + term_ids)[term_ids >= 0]
    )
    return *np.divmod(pair_keys, max(len(vocabulary), 1)), vocabulary


def max_window_weights(
    texts: pa.Array, known: pa.Array, weights: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum sliding-window weight and its number of windows.

    A window's weight is the total weight of its distinct terms. Windows have ``width`` words,
    overlap by half and cover the whole text.
    """
    words, term_ids, _ = _map_words_to_terms(texts, known)
    stride = width // 2
    positions = np.nonzero(term_ids >= 0)[1]
    n_windows = np.maximum((words.counts - 1) // stride, 1)
    text_ids = words.text[positions]
    stride_ids = (positions - group_offsets(words.counts)[text_ids]) // stride
    window_offsets = group_offsets(n_windows)
    window_ids = window_offsets[text_ids] + np.clip(
        [stride_ids - 1, stride_ids], 0, n_windows[text_ids] - 1
    )
    pair_keys = sorted_distinct(
        (window_ids * len(known) + term_ids[term_ids >= 0]).ravel()
    )
    pair_windows, pair_terms = np.divmod(pair_keys, max(len(known), 1))
    return (
        np.maximum.reduceat(
            np.bincount(pair_windows, weights[pair_terms], n_windows.sum()),
            window_offsets,
        ),
        n_windows,
    )


def _map_words_to_terms(
    texts: pa.Array, known: pa.Array | None
) -> tuple[Parts, np.ndarray, pa.Array]:
    """Return the words, their full-word and stem term ids (-1 if absent), and the vocabulary."""
    data, offsets = flat_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    words = split_words(to_binary_array(normalized, offsets).cast(pa.string()))
    full_words = pc.utf8_trim(pc.utf8_lower(words.distinct), _UNICODE_PUNCTUATION)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(full_words, 0, STEM_LETTERS), "*", ""
    )
    word_lengths = pc.utf8_length(full_words)
    terms = pa.concat_arrays(
        [
            pc.if_else(pc.greater(word_lengths, 0), full_words, None),
            pc.if_else(pc.greater_equal(word_lengths, STEM_LETTERS), stems, None),
        ]
    )
    vocabulary = terms.drop_null().unique() if known is None else known
    term_ids = (
        pc.index_in(terms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(2, len(full_words))
    )
    return words, term_ids[:, words.code], vocabulary
