"""Quality rules based on repetition within a document."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import apply_text_kernel, sanitize_text, with_fields
from emberline.llm.kernels.repeats import (
    ngram_coverage_mask,
    repeated_lines,
    find_repeated_ngrams,
)
from emberline.llm.kernels.texts import count_bytes, split_lines, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Maximum fraction of characters in duplicate n-grams, by n (Rae et al., "Scaling language
# models", 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition rules. A value equal to its threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Add repetition metrics and rule results to each row, in one pass without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: lines that duplicate an earlier line. ``line_coverage`` is the fraction of
      line characters in those duplicates. Both ignore lines with no words.
    - ``n_repeat_words``: words in repeated trigrams, including the first occurrence.
    - ``ngram_coverage_{n}``: the fraction of word characters in n-grams that occurred earlier in
      the text. Characters in overlapping n-grams count once.
    - ``base_failed``: too few words, or too many repeated words. ``failed_rules`` lists every
      violated rule, and ``kept`` is true if there are none.

    Null and empty texts get all-zero metrics and fail ``min_words``. Rows are evaluated
    independently, so duplicates get the same result. Ids may be null, and empty input gives empty
    output.
    """
    rules = rules or RepetitionRules()
    limits = {"line_coverage": rules.max_line_coverage} | {
        f"ngram_coverage_{n}": limit
        for n, limit in sorted(rules.max_ngram_coverage.items())
    }
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    schema = ", ".join([count_fields, *(f"{name} double" for name in limits)])
    kernel = partial(
        _compute_repetition_metrics, lengths=sorted(rules.max_ngram_coverage)
    )

    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    violations = {"min_words": too_short, "repeat_words": too_repetitive} | {
        name: F.col(name) > limit for name, limit in limits.items()
    }
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return (
        with_fields(docs, apply_text_kernel(kernel, schema, sanitize_text()))
        .withColumns(
            {"base_failed": too_short | too_repetitive, "failed_rules": failed_rules}
        )
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def _compute_repetition_metrics(
    texts: pa.Array, lengths: list[int]
) -> list[np.ndarray]:
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = words.lengths()
    line_lengths = lines.lengths()
    word_chars = words.total(word_lengths)
    is_duplicate_line = repeated_lines(lines)
    repeats = dict(find_repeated_ngrams(words, [REPEAT_WINDOW, *lengths]))
    repeated_chars = (
        words.total(word_lengths * ngram_coverage_mask(words, repeats[n].later, n))
        for n in lengths
    )
    return [
        words.counts,
        word_chars,
        *count_bytes(texts, SYMBOLS),
        lines.total(is_duplicate_line),
        words.total(
            ngram_coverage_mask(words, repeats[REPEAT_WINDOW].every, REPEAT_WINDOW)
        ),
        lines.total(line_lengths * is_duplicate_line)
        / np.maximum(lines.total(line_lengths), 1),
        *(chars / np.maximum(word_chars, 1) for chars in repeated_chars),
    ]
