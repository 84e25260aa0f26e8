"""Language-independent writing style features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm.kernels.repeats import (
    ngram_coverage_mask,
    repeated_lines,
    find_repeated_ngrams,
)
from emberline.llm.kernels.texts import (
    byte_lengths,
    count_bytes,
    split_lines,
    split_words,
)

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*<>\\^|~",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "bare_marks",
    "stutters",
    "repeated_phrases",
    "repeated_lines",
    "lines",
    "word_length",
    "length",
)

# Smooth ratios with this many extra plain words so that very short texts are not outliers.
_PRIOR_WORDS = 8
_PRIOR_BYTES = 6 * _PRIOR_WORDS


def style_features(texts: pa.Array) -> list[pa.Array]:
    """Compute each text's feature vector in ``FEATURES`` order, with values between 0 and 1."""
    words = split_words(texts)
    lines = split_lines(texts)
    n_words = words.counts + _PRIOR_WORDS
    n_bytes = byte_lengths(texts) + _PRIOR_BYTES
    is_punctuation = (
        byte_lengths(pc.ascii_trim(words.distinct, string.punctuation)) == 0
    )
    equals_next_word = (words.code == np.roll(words.code, -1)) & (words.remaining() > 1)
    ((length, repeats),) = find_repeated_ngrams(words, [3])
    repeated_ngram_ratio = (
        words.total(ngram_coverage_mask(words, repeats.later, length)) / n_words
    )
    repeated_line_ratio = lines.total(lines.lengths() * repeated_lines(lines)) / n_bytes
    ratios = [
        *(count_bytes(texts, *_CHARACTER_CLASSES.values()) / n_bytes),
        words.total(is_punctuation[words.code]) / n_words,
        words.total(equals_next_word) / n_words,
        np.maximum(repeated_ngram_ratio - repeated_line_ratio, 0),
        repeated_line_ratio,
        lines.counts / n_words,
    ]
    length_features = np.minimum([n_bytes / n_words / 20, np.log(n_words) / 20], 1)
    features = np.column_stack([*np.sqrt(ratios), *length_features]).astype(np.float32)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return [pa.ListArray.from_arrays(offsets, features.ravel())]
