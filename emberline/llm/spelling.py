"""Group spelling variants under a canonical form using finite-state composition.

The vocabulary's minimised acceptor is composed with a one-edit transducer and with itself. The
accepting paths of the result are the word pairs at edit distance 1. No task holds the whole
automaton. A path that edits a letter within a given range copies the prefix and suffix around it
unchanged, so that prefix and suffix identify an initial state, whose paths involve only the words
that share them. Each such partition is minimised, composed and enumerated locally.

The initial edit ranges are the two halves of a word. An oversized partition, as when a third of
the words share a prefix, has its range bisected until it is small enough. Every pair is found in
exactly one partition, which emits only a neighbour count and the best neighbour for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from emberline.kernels.arrays import column, group_indices
from emberline.llm.frames import join_lookup, materialize_coalesced, sanitize_text
from emberline.llm.kernels.automata import find_accepted_pairs
from emberline.llm.kernels.texts import chunk_batches, slices_within_limit, split_runs
from emberline.operators.grouping import map_groups
from emberline.session import broadcast_if_small, materialize_with_count

# ASCII and Latin-1 letters, as the body of a regex character class.
LATIN_LETTERS = "A-Za-zÀ-ÿ"

# Maximum number of words per partition, and of letters in its edit range.
PARTITION_WORDS = 2_000
_SEGMENT_LETTERS = 32

# Batch sizes within a task: words per automaton composition, and text bytes per word count.
_WORDS_PER_AUTOMATON = 8_000
_CHUNK_BYTES = 8 << 20

_NEIGHBOUR_SCHEMA = "word string, n_near long, near string, near_n long"


@dataclass(frozen=True)
class WordRule:
    """Tokenization settings. A word is a maximal run of ``letters``, with A-Z lowercased, that has
    at least ``min_letters`` code points and occurs at least ``min_count`` times."""

    letters: str = LATIN_LETTERS
    min_letters: int = 5
    min_count: int = 3


def count_words(docs: DataFrame, rule: WordRule = WordRule()) -> DataFrame:
    """Build the vocabulary: each ``word`` with its occurrence count ``n``.

    Null and empty texts have no words. Long texts and words are not truncated, and duplicate rows
    each count. Ids and other columns are ignored. Empty input gives empty output.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            tokens = split_runs(pc.ascii_lower(chunk["text"]), rule.letters)
            counts = np.bincount(tokens.code, minlength=len(tokens.distinct))
            is_long_enough = pc.utf8_length(tokens.distinct).to_numpy() >= max(
                rule.min_letters, 1
            )
            yield pa.record_batch({"word": tokens.distinct, "n": counts}).filter(
                is_long_enough
            )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "word string, n long"
    )
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= rule.min_count)
    )


def group_variants(
    vocabulary: DataFrame, ratio: int = 2, partition_words: int = PARTITION_WORDS
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per vocabulary word.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is a word's neighbour count. ``form`` is its most frequent neighbour, with ties
    broken by code-point order, if that is at least ``ratio`` times as frequent. Otherwise ``form``
    and ``form_n`` are null. ``root`` is the end of the chain of forms, possibly the word itself.

    Counts for duplicate words are summed. Rows with a null word or a null or non-positive count
    are dropped. Other columns are ignored. Empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or chains would not end"
        )
    valid_words = vocabulary.filter("word IS NOT NULL AND n > 0").withColumn(
        "word", sanitize_text("word")
    )
    words = materialize_coalesced(
        valid_words.groupBy("word").agg(F.expr("sum(bigint(n)) AS n"))
    )
    neighbours = map_groups(
        partition_paths(words, partition_words),
        ["state"],
        _find_neighbours,
        _NEIGHBOUR_SCHEMA,
    )
    best_neighbours = neighbours.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best"),
    )
    form = F.when(F.expr(f"best.near_n >= {ratio} * CAST(n AS dec(20))"), F.col("best"))
    word_forms = materialize_coalesced(
        words.join(best_neighbours.hint("merge"), "word", "left")
        .withColumn("best", form)
        .selectExpr(
            "word",
            "n",
            "nvl(n_near, 0) AS n_near",
            "best.near form",
            "best.near_n form_n",
        )
    )
    with_roots = word_forms.join(
        _resolve_form_roots(word_forms).hint("merge"), "form", "left"
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def partition_paths(words: DataFrame, most_words: int = PARTITION_WORDS) -> DataFrame:
    """Emit a row per word and initial ``state`` whose paths may have it as input or output.

    Such a path takes an input word of length ``longer`` and edits one letter in ``[start, stop)``.
    ``stretch`` is that segment of the word and ``beyond`` is the next letter. Each state has at
    most ``most_words`` words or, if its range cannot be split, the alphabet size plus one.
    """
    rows = words.selectExpr(
        "word", "n", "explode(array(len(word), len(word) + 1)) AS longer"
    )
    rows = rows.selectExpr("*", "0 AS start", "longer AS stop")
    completed = []
    while True:
        rows = _split_edit_ranges(rows)
        oversized, n_oversized = materialize_with_count(
            rows.filter("stop - start > 1")
            .groupBy("tag")
            .agg(
                F.count("*").alias("words"),
                F.max(F.expr("stop - start")).alias("letters"),
            )
            .filter(
                f"words > {most_words} OR words > 1 AND letters > {_SEGMENT_LETTERS}"
            )
        )
        if not n_oversized:
            break
        oversized = broadcast_if_small(oversized, n_oversized)
        completed.append(rows.join(oversized, "tag", "left_anti"))
        rows = materialize_coalesced(
            rows.join(oversized, "tag", "left_semi").drop("state")
        )
    # A segment that is still too long is the only one in its state, so it cannot form a pair.
    all_rows = reduce(DataFrame.unionByName, completed, rows)
    return all_rows.filter(f"stop - start <= {_SEGMENT_LETTERS}").selectExpr(
        *("state", "word", "n", "len(word) = longer AS is_read"),
        "substr(word, start + 1, stop - start - longer + len(word)) AS stretch",
        "left(right(word, longer - stop), 1) AS beyond",
    )


def _split_edit_ranges(rows: DataFrame) -> DataFrame:
    midpoint = "int((start + stop) div 2)"
    halves = f"stack(2, start, {midpoint}, {midpoint}, stop) AS (start, stop)"
    state = "concat_ws(':', longer, start, stop, left(word, start), right(word, longer - stop))"
    return (
        rows.selectExpr("word", "n", "longer", halves)
        .filter("start < stop")
        .withColumn("state", F.expr(state))
        .withColumn("tag", F.xxhash64("state"))
    )


def _find_neighbours(
    rows: pa.RecordBatch, sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each word's neighbour count and most frequent neighbour within each partition."""
    rows = rows.filter(sizes.repeat(sizes) > 1)
    sizes = sizes[sizes > 1]
    bounds = np.r_[0, np.cumsum(sizes)]
    for group_slice in slices_within_limit(bounds, _WORDS_PER_AUTOMATON):
        batch = rows[bounds[group_slice.start] : bounds[group_slice.stop]]
        batch = batch.append_column(
            "partition", pa.array(group_indices(sizes[group_slice]))
        )
        batch = batch.sort_by([("partition", "ascending"), ("stretch", "ascending")])
        src, dst = find_accepted_pairs(batch["stretch"], sizes[group_slice])

        # Attribute a deletion in a run of equal letters to the last one, which may be in the next
        # segment.
        extended_segments = pc.binary_join_element_wise(
            batch["stretch"], batch["beyond"], ""
        )
        is_local_edit = pc.not_equal(
            batch["stretch"].take(src), extended_segments.take(dst)
        )
        is_owned = column(batch, "is_read")[src] & np.asarray(is_local_edit)
        word_indices = np.r_[src[is_owned], dst[is_owned]]
        neighbour_indices = np.r_[dst[is_owned], src[is_owned]]

        order = pc.sort_indices(
            batch, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        best_ranks = np.full(len(batch), len(batch))
        counts = np.bincount(word_indices, minlength=len(batch))
        np.minimum.at(best_ranks, word_indices, np.argsort(order)[neighbour_indices])
        matched = np.flatnonzero(counts)
        best_neighbours = batch.select(["word", "n"]).take(order[best_ranks[matched]])
        columns = [
            batch["word"].take(matched),
            counts[matched],
            *best_neighbours.columns,
        ]
        yield pa.record_batch(columns, ["word", "n_near", "near", "near_n"])


def _resolve_form_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that itself maps to another form.

    Uses pointer jumping, so each iteration halves the length of every chain.
    """
    links = word_forms.dropna(subset="form").selectExpr("word AS form", "form AS root")
    links = materialize_coalesced(
        links.join(
            word_forms.select("form").dropna().hint("merge"), "form", "left_semi"
        )
    )
    while True:
        key_counts = links.groupBy(F.col("root").alias("key")).agg(
            F.count("*").alias("uses")
        )
        lookup = key_counts.join(
            links.toDF("key", "value").hint("merge"), "key", "left"
        )
        observation = Observation()
        links = materialize_coalesced(
            join_lookup(links, F.col("root"), lookup, "onward")
            .observe(observation, F.count("onward").alias("moved"))
            .selectExpr("form", "nvl(onward, root) AS root")
        )
        if not observation.get["moved"]:
            return links
