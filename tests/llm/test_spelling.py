"""Test that spelling groups match a brute-force comparison regardless of path partitioning."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberline.llm.kernels.automata import find_accepted_pairs, minimal_acceptor
from emberline.llm.spelling import (
    WordRule,
    count_words,
    group_variants,
    partition_paths,
)
from emberline.sources.tables import create_literal_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

WORD_SETS = st.lists(
    st.sets(st.text("ab\x00é🔥", max_size=5), min_size=1), min_size=1, max_size=3
)


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def as_partitions(word_sets: list[set[str]]) -> tuple[list[str], np.ndarray]:
    return [w for words in word_sets for w in sorted(words)], np.array(
        list(map(len, word_sets))
    )


@settings(deadline=None)
@given(WORD_SETS)
def test_acceptor_has_one_state_per_distinct_suffix_set(word_sets):
    words, sizes = as_partitions(word_sets)
    suffix_sets = {
        frozenset(other[i:] for other in word_set if other.startswith(word[:i]))
        for word_set in word_sets
        for word in word_set
        for i in range(len(word) + 1)
    }
    assert minimal_acceptor(pa.array(words), sizes).states == len(suffix_sets) + 1


@settings(deadline=None, max_examples=300)
@given(WORD_SETS)
def test_composition_accepts_each_single_edit_pair_once_per_partition(word_sets):
    words, sizes = as_partitions(word_sets)
    partition_ids = np.arange(len(sizes)).repeat(sizes)
    actual = sorted(
        tuple(sorted(pair))
        for pair in zip(*find_accepted_pairs(pa.array(words), sizes))
    )
    pairs = combinations(range(len(words)), 2)
    assert actual == [
        (a, b)
        for a, b in pairs
        if partition_ids[a] == partition_ids[b]
        and is_one_edit_apart(words[a], words[b])
    ]


@pytest.mark.parametrize("partition_words", [5, 2000])
def test_groups_match_brute_force(spark, partition_words):
    rng = random.Random(3)
    # Synthetic data: dense variants, a shared prefix, long near-duplicates, and a twelve-form chain.
    dense_variants = [
        "".join(rng.choices("abé", k=rng.randrange(7))) for _ in range(500)
    ]
    words = [
        *dense_variants,
        *(f"inter{word}" for word in dense_variants[:200]),
        "x" * 150,
        "x" * 149,
        "y" * 9000,
    ]
    rows = [(word, rng.choice([1, 2, 3, 6, 40])) for word in words]
    rows += [("q" * (step + 3), 2**step) for step in range(13)]
    counts = sum((Counter({word: n}) for word, n in rows), Counter())
    words_df = create_literal_df(
        spark, [*rows, (None, 5), ("no", None), ("nil", 0)], "word string, n int"
    )
    grouped_df = group_variants(
        with_conflicting_columns(words_df, "form", "state"),
        partition_words=partition_words,
    )
    assert sorted(map(tuple, grouped_df.collect())) == reference_groups(counts)


def test_shared_prefix_and_suffix_do_not_skew_partitions(spark):
    words_df = spark.range(1000, 4000).selectExpr(
        "concat('common', id, 'ending') AS word", "id AS n"
    )
    sizes_df = partition_paths(words_df, most_words=100).groupBy("state").count()
    max_size, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_size <= 100 and total_rows <= 8 * 3000


def test_count_words_handles_edge_case_long_and_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        LONG_TEXT,
        "Straße×ÉCOLE ĀĀabcdeĀ abcde_ABCDE9 Straße×École",
    ]
    words = re.findall("[A-Za-zÀ-ÿ]{3,}", " ".join(filter(None, texts)))
    counts = Counter(
        re.sub("[A-Z]+", lambda match: match[0].lower(), word) for word in words
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "word", "n"
    )
    actual = (
        count_words(docs_df, WordRule(min_letters=3, min_count=2)).toArrow().to_pydict()
    )
    assert dict(zip(*actual.values())) == {
        word: n for word, n in counts.items() if n >= 2
    }


def test_empty_input_returns_no_groups(spark):
    assert group_variants(count_words(documents(spark, []))).count() == 0
