"""Tests that collocation mining matches brute-force counts regardless of stripe pruning and bucketing."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from emberline.llm import collocations, queries
from emberline.llm.collocations import PhraseRule, mine_collocations, top_collocations
from emberline.llm.kernels import stripes
from emberline.sources.tables import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    run_sql,
    with_conflicting_columns,
)


def count_phrases(rows, max_words: int) -> Counter:
    counts = Counter()
    for text, lang in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\x0a-\x0d]", lowercased):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:stop])
                    ] += 1
    return counts


def reference_collocations(rows, rule: PhraseRule) -> list[tuple]:
    counts = count_phrases(rows, rule.max_words)
    results = []
    candidates = [
        (*key, freq)
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= rule.min_count
    ]
    for lang, words, freq in candidates:
        if not any(
            (
                lang == other_lang
                and len(other_words) > len(words)
                and 100 * other_freq >= rule.subsumed_percent * freq
            )
            and f" {' '.join(words)} " in f" {' '.join(other_words)} "
            for other_lang, other_words, other_freq in candidates
        ):
            split_points = range(1, len(words))
            split_counts = (
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            )
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * freq // sum(pair)
            )
            score = 2_000_000 * freq // (left + right)
            results.append(
                (lang, " ".join(words), freq, left, right, counts[lang, ()], score)
            )
    return sorted(results)


def generate_corpus(seed: int, count: int) -> list[tuple]:
    """Generate (text, lang) rows from a small vocabulary, skewed toward a single bigram."""
    rng = random.Random(seed)
    vocabulary = ["of the"] * 6 + [
        "New York city hall",
        "A",
        "a",
        "É",
        "é",
        "b c",
        "x",
        "🔥",
        "\x00",
    ]
    separators = [" "] * 8 + ["\t", "  ", ". ", "\r", "\x0b", "?"]
    word_lists = (rng.choices(vocabulary, k=rng.randrange(40)) for _ in range(count))
    texts = [
        "".join(word + rng.choice(separators) for word in words) for words in word_lists
    ]
    return [
        (text, rng.choice(["en", "en", "", "und", None]))
        for text in [*texts, *EDGE_CASE_TEXTS]
    ]


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.collocations(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql("collocations", data_dir))


@pytest.mark.parametrize("rule", [PhraseRule(5, 4, 50), PhraseRule(2, 1, 100)])
def test_edge_case_long_and_duplicate_texts_match_reference(spark, monkeypatch, rule):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 2000)
    rows = [*generate_corpus(1, 150), *generate_corpus(1, 5), ("ha " * 5000, "en")]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, "text string, lang string"), "phrase", "a", "n"
    )
    actual = mine_collocations(docs, rule).collect()
    assert sorted(map(tuple, actual)) == reference_collocations(rows, rule)


def test_empty_input_without_lang_column_returns_no_phrases(spark):
    assert (
        top_collocations(
            mine_collocations(documents(spark, []), PhraseRule(2)), 5
        ).count()
        == 0
    )


def test_ties_are_broken_by_frequency_then_byte_order(spark):
    rows = [
        ("en", "é b", 9, 5),
        ("en", "z b", 9, 5),
        ("en", "zz", 10, 5),
        ("de", "a b", 1, 1),
    ]
    phrases = create_literal_df(
        spark, rows, "lang string, phrase string, a long, score long"
    )
    ranked = sorted(row[:3] for row in top_collocations(phrases, 2).collect())
    assert ranked == [("de", 1, "a b"), ("en", 1, "zz"), ("en", 2, "z b")]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    freq = 2**62 + 1
    left = 2**63 - 1
    right = 2**62 + 3
    candidates = create_literal_df(
        spark, [("en", "x y", freq)], "lang string, phrase string, a long"
    )
    counts = [("en", "x", left), ("en", "y", right)]
    totals = create_literal_df(spark, counts, "lang string, phrase string, total long")
    (scored,) = collocations._score_weakest_splits(candidates, totals).collect()
    assert scored.score == 2_000_000 * freq // (left + right)


def test_hot_stripe_is_split_across_buckets_and_summed_across_batches(monkeypatch):
    monkeypatch.setattr(stripes, "_MERGE_BYTES", 1)
    texts = pa.array([" ".join(f"the w{n % 50}" for n in range(500))])
    langs = pa.array(["en"])
    partial_counts = stripes.count_stripes(texts, langs, 1, stripes.PassPlan(buckets=4))
    sorted_batches = (
        pa.Table.from_batches([partial_counts] * 3).sort_by("bucket").to_batches(2)
    )
    merged = (
        stripes.frequent_entries(bucket, 1)
        for bucket in stripes.merge_stripes(sorted_batches)
    )
    parts = [
        row for rows in merged for row in rows.to_pylist() if row["prefix"] == "en the"
    ]
    assert len(parts) == 4 and sum(part["total"] for part in parts) == 1500
    assert [entry["a"] for part in parts for entry in part["extensions"]] == [30] * 50
