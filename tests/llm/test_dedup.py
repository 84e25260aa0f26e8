"""Tests that exact and near deduplication match brute-force pairwise comparison."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberline.llm import near_dedup
from emberline.llm.exact_dedup import (
    drop_exact_copies,
    find_exact_copies,
    find_frequent_duplicates,
)
from emberline.llm.frames import join_lookup
from emberline.llm.kernels import minhash
from emberline.llm.near_dedup import (
    SimilarityRule,
    drop_near_copies,
    find_near_duplicates,
    star_edges,
)
from emberline.session import get_shared_folder
from emberline.sources.files import Storage
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_sorted_dicts,
    with_conflicting_columns,
    split_words,
)


@pytest.mark.parametrize("support", [1e-4, 0.2, 1.0])
def test_exact_dedup_is_independent_of_support_threshold(spark, support):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a\t\n b",
        " a b",
        "A b",
        LONG_TEXT,
        LONG_TEXT + "!",
        LONG_TEXT,
    ]
    texts += ["hot  text", "hot\ntext"] * 10
    normalized = [re.sub(r"[\x20\x09-\x0d]+", " ", text or "") for text in texts]
    docs = with_conflicting_columns(documents(spark, texts), "kept", "text_sha256")
    assert collect_sorted_dicts(find_exact_copies(docs, support)) == [
        {
            "doc_id": doc_id,
            "keep_id": normalized.index(text),
            "group_size": normalized.count(text),
            "kept": normalized.index(text) == doc_id,
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in enumerate(normalized)
    ]
    deduped = drop_exact_copies(docs, support)
    assert deduped.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted_dicts(deduped)] == sorted(
        set(map(normalized.index, normalized))
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest_expr = "CASE WHEN id % 3 = 2 THEN 'hot' WHEN id % 50 = 7 THEN 'mild' ELSE string(id) END"
    digests = spark.range(3000, numPartitions=6).selectExpr(
        "id doc_id", f"{digest_expr} text_sha256"
    )
    assert find_frequent_duplicates(digests, 3000, support=0.05).collect() == [
        ("hot", 2, 1000)
    ]


def test_exact_dedup_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, ["a", "a", "a", "b", "b"], ids=[4, 4, None, None, None])
    assert Counter(drop_exact_copies(docs).collect()) == {(4, "a"): 1, (None, "b"): 1}
    assert Counter(find_exact_copies(docs).drop("text_sha256").collect()) == {
        (4, 4, 3, True): 2,
        (None, 4, 3, False): 1,
        (None, None, 2, True): 2,
    }


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_dedup(texts: list, width: int) -> list[dict]:
    shingle_sets, component_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": label,
            "kept": label == n,
        }
        for n, label in enumerate(component_ids)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "slice_bytes"), [(2, 1 << 23), (5, 1 << 18)])
def test_near_duplicates_match_brute_force(spark, width, slice_bytes):
    rng = random.Random(width)
    # Variants fall on both sides of the similarity threshold, and some match only each other.
    variants = [
        apply_random_edits(prose(1, 200), rng.randint(0, 30 // width), rng)
        for _ in range(120)
    ]
    variants += [apply_random_edits(text, 2, rng) for text in variants[:40]]
    chain = [prose(2, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    texts = [
        *variants,
        *chain,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *map(prose, range(10, 30)),
    ]
    texts += [LONG_TEXT, LONG_TEXT + " and more", LONG_TEXT[: len(LONG_TEXT) // 2]]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "fingerprint", "component_id"
    )
    actual = find_near_duplicates(docs, SimilarityRule(width), slice_bytes)
    assert collect_sorted_dicts(actual) == brute_force_dedup(texts, width)


def test_similar_leaves_are_linked_when_star_centre_is_dissimilar(spark):
    # With a single MinHash bin, the common prefix puts nearly all of these in the same bucket.
    rng, prefix = random.Random(0), prose(3, 300)
    originals = [f"{prefix} {prose(seed, 100)}" for seed in range(40, 52)]
    texts = [*originals, *(f"{text} {rng.random()}" for text in originals)]
    actual = find_near_duplicates(
        documents(spark, texts), SimilarityRule(2, bands=1, rows=1), 1 << 16
    )
    assert collect_sorted_dicts(actual) == brute_force_dedup(texts, 2)
    assert actual.filter("kept").count() == len(originals)


def test_pages_sharing_only_a_template_skip_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_args):
        raise AssertionError("strays were compared")

    monkeypatch.setattr(minhash, "link_strays", fail_if_called)
    texts = [f"{prose(4, 140)} {prose(seed, 60)}" for seed in range(100, 700)]
    assert (
        find_near_duplicates(documents(spark, texts), SimilarityRule(2))
        .filter("kept")
        .count()
        == 600
    )


def fill_template(template: str, page_id: int, num_words: int) -> str:
    return " ".join([template, *(f"slot{page_id}-{n}" for n in range(num_words))])


def test_cluster_just_below_threshold_skips_pairwise_comparison(spark, monkeypatch):
    row_counts, original = [], near_dedup._stray_cells

    def record_row_count(unresolved, slice_bytes):
        cells = original(unresolved, slice_bytes)
        row_counts.append(cells.count())
        return cells

    monkeypatch.setattr(near_dedup, "_stray_cells", record_row_count)
    # Each pair shares 139 of 175 shingles, a Jaccard similarity of 79.4%.
    texts = [
        fill_template(fill_template("", -1, 140), page_id, 18)
        for page_id in range(1500)
    ]
    assert (
        find_near_duplicates(documents(spark, texts), SimilarityRule(2))
        .filter("kept")
        .count()
        == 1500
    )
    assert row_counts == [0]


def test_leaf_pruning_preserves_components_for_any_centre(spark, monkeypatch):
    def build_star_per_cluster(sets):
        min_doc_id = F.min("doc_id").over(Window.partitionBy(F.expr("doc_id div 6")))
        return sets.select(min_doc_id.alias("centre"), "doc_id").filter(
            "centre <> doc_id"
        )

    monkeypatch.setattr(near_dedup, "star_edges", build_star_per_cluster)
    rng, texts = random.Random(0), []
    for page_id in range(900):
        template = " ".join(
            f"{page_id // 6}-{n}" for n in range(12) if rng.random() < 0.88
        )
        texts.append(fill_template(template, page_id, rng.randint(0, 2)))
    actual = find_near_duplicates(documents(spark, texts), SimilarityRule(1), 1 << 16)
    assert collect_sorted_dicts(actual) == brute_force_dedup(texts, 1)


def generate_template_pages(count: int) -> list[str]:
    """Generate pages from a 200-word template with 40 slots, each filled with one of two words."""
    rng = random.Random(count)
    return [
        " ".join(f"w{n}-{rng.randrange(2) if n % 5 == 1 else 0}" for n in range(200))
        for _ in range(count)
    ]


@pytest.fixture
def dealt_rows(monkeypatch) -> Counter:
    """Count the rows assigned to comparison cells, keyed by partitioning function name."""
    row_counts = Counter()
    for name in ("_random_cells", "_stray_cells"):

        def record_row_count(*args, name=name, original=getattr(near_dedup, name)):
            cells = original(*args)
            row_counts[name] += cells.count()
            return cells

        monkeypatch.setattr(near_dedup, name, record_row_count)
    return row_counts


def test_random_partitioning_of_template_cluster_preserves_components(
    spark, dealt_rows
):
    texts = generate_template_pages(700)
    actual = find_near_duplicates(documents(spark, texts), SimilarityRule(2), 1 << 20)
    assert collect_sorted_dicts(actual) == brute_force_dedup(texts, 2)
    assert dealt_rows["_random_cells"] > 0


def test_large_template_cluster_has_bounded_row_replication(spark, dealt_rows):
    actual = find_near_duplicates(
        documents(spark, generate_template_pages(8000)), SimilarityRule(2)
    )
    assert actual.filter("kept").count() == 1
    assert dealt_rows.total() <= 6 * 8000


def test_chain_of_small_stars_is_not_merged(spark):
    extra_columns = "explode(array(true, false)) AS is_stray", "1 AS bytes"
    chain = spark.range(100).selectExpr(
        "id + 1000 AS centre", "explode(array(id, id + 1)) doc_id"
    )
    dense_cluster = spark.range(60).selectExpr(
        "id div 6 + 2000 AS centre", "id % 6 + 500 AS doc_id"
    )
    unresolved = chain.union(dense_cluster).selectExpr(
        "*", "doc_id AS component_id", *extra_columns
    )
    sizes = Counter(
        row.centre for row in near_dedup._merge_connected_stars(unresolved, 8).collect()
    )
    assert sizes == {500: 12} | dict.fromkeys(range(1000, 1100), 4)


def test_intermediate_tables_are_cleaned_up(spark):
    def list_tables() -> list[str]:
        return Storage(spark).find(
            get_shared_folder(spark), "{_staging,sketches,sets,cand,leaves}*"
        )

    tables_before = list_tables()
    actual = find_near_duplicates(documents(spark, ["a b", "a b"]))
    assert list_tables() == tables_before
    assert [row["kept"] for row in collect_sorted_dicts(actual)] == [True, False]


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    texts = [
        "a b c d e",
        "a b c d",
        "p q r s",
        "p q r",
        "same",
        "same",
        "same",
        None,
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 2, 3, 4, 5, 5, None, 6, 7]), "kept", "rows"
    )
    deduped = drop_near_copies(docs, SimilarityRule(1))
    assert deduped.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted_dicts(deduped)] == [
        1,
        3,
        4,
        5,
        6,
        7,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    for operator in (find_exact_copies, drop_exact_copies, drop_near_copies):
        assert operator(empty_docs).count() == 0


def test_bucket_produces_one_edge_per_leaf(spark):
    sets = spark.range(2000).selectExpr(
        "id AS doc_id", "array(-1L, -2L, id) AS buckets"
    )
    edge_counts = star_edges(sets).groupBy("centre").count()
    assert edge_counts.collect() == [(0, 1999)]


@pytest.mark.parametrize("words", [3, 30, 3000])
def test_minhash_signatures_estimate_jaccard_similarity(words):
    word_lists = [[f"{seed}-{n}" for n in range(words)] for seed in range(60)]
    texts = [
        " ".join(part)
        for seq in word_lists
        for part in (seq[: 2 * words // 3], seq[words // 3 :])
    ]
    signatures = minhash.minhash_signatures(
        minhash.shingle_sets(pa.array(texts), 1), 256
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        1 / 3, abs=0.02
    )


@pytest.mark.parametrize("hot_keys", [1, 4, 1000])
def test_lookup_join_matches_hot_rare_and_null_keys(spark, hot_keys):
    df = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup = df.filter("id <> 4").groupBy("key").agg(F.count("*"), F.min("id"))
    actual = join_lookup(
        df, F.col("key"), lookup.toDF("key", "uses", "value"), "first", hot_keys
    )
    expected = [None if n == 4 else (0, n, 2)[n % 3] for n in range(300)]
    assert [row["first"] for row in collect_sorted_dicts(actual)] == expected
