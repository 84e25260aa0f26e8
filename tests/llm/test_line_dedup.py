"""Tests that line deduplication with an incrementally updated index matches a full rebuild."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from emberline.llm import queries
from emberline.llm.kernels.cuckoo import CuckooFilter, ShardedFilter
from emberline.llm.line_dedup import (
    LineIndex,
    LineRule,
    drop_common_lines,
    restore_lines,
)
from emberline.sources.versioned import SnapshotTable
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_dicts,
    run_sql,
    with_conflicting_columns,
)

RULE = LineRule(shards=3)
FOOTER = "All rights reserved, and then some"


def reference_line_dedup(texts: dict[int, str | None], indexed_ids) -> dict[int, str]:
    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id in indexed_ids:
        for line in (texts[doc_id] or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    return {
        doc_id: "\n".join(
            line
            for line in (text or "").split("\n")
            if keep_ids.get(normalize(line), doc_id) == doc_id
        )
        for doc_id, text in texts.items()
    }


def corpus(spark, texts: dict, ids):
    return documents(spark, [texts[doc_id] for doc_id in ids], list(ids))


def run_line_dedup(index: LineIndex, texts: dict, **options) -> dict[int, str]:
    rows = collect_sorted_dicts(
        index.clean(corpus(index.spark, texts, texts), **options)
    )
    return {row["doc_id"]: row["text"] for row in rows}


def digests(seed: int, count: int) -> pa.Array:
    rng = random.Random(seed)
    return pa.array([rng.randbytes(16) for _ in range(count)])


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.deduplicated_lines(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql("deduplicated_lines", data_dir))


def test_cuckoo_filter_supports_lookup_and_removal_near_capacity():
    first_batch = digests(1, 2000)
    second_batch = digests(2, 1650)
    unseen_keys = digests(3, 50_000)
    cuckoo = CuckooFilter.of(first_batch)
    assert len(cuckoo.to_bytes()) == 8192 and cuckoo.insert(second_batch)
    cuckoo.remove(first_batch[:1000])
    might_contain = ShardedFilter.of({0: cuckoo.to_bytes()}, 1).may_hold
    assert might_contain(first_batch[1000:]).all() and might_contain(second_batch).all()
    assert (
        might_contain(first_batch[:1000]).sum() <= 2
        and might_contain(unseen_keys).sum() <= 20
    )
    assert not cuckoo.insert(unseen_keys)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(5)
    shared_lines = [f"Made-up shared line number {n}" for n in range(150)]
    formatters = str, str.upper, "\t {} \r".format
    sampled_lines = (
        [rng.choice(formatters)(line) for line in rng.choices(shared_lines, k=8)]
        for _ in range(90)
    )
    texts = dict(enumerate(map("\n".join, sampled_lines)))
    index = LineIndex(spark, str(tmp_path), RULE)
    indexed_ids = set()
    steps = [
        ("insert", range(15)),
        ("insert", range(10, 90)),
        ("delete", [*range(40, 90), 3, 3]),
    ]
    for operation, ids in [*steps, ("insert", [3, 70, 71])]:
        getattr(LineIndex(spark, str(tmp_path)), operation)(corpus(spark, texts, ids))
        indexed_ids = (
            indexed_ids | set(ids) if operation == "insert" else indexed_ids - set(ids)
        )
        assert run_line_dedup(index, texts) == reference_line_dedup(texts, indexed_ids)
    num_common_lines = index.counts().filter("documents >= 3").count()
    assert (
        sum(row["keys"] for row in collect_sorted_dicts(index.filters()))
        == num_common_lines
        > 0
    )
    assert run_line_dedup(index, texts, filter_bytes=300) == reference_line_dedup(
        texts, indexed_ids
    )


def test_compaction_purges_deleted_documents_and_supports_resharding(spark, tmp_path):
    rng = random.Random(7)
    shared_lines = [f"Made-up shared line number {n}" for n in range(60)]
    texts = {doc_id: "\n".join(rng.choices(shared_lines, k=8)) for doc_id in range(40)}
    index = LineIndex(spark, f"{tmp_path}/old", RULE)
    index.insert(corpus(spark, texts, range(35)))
    index.delete(corpus(spark, texts, range(25, 35)))
    compacted = index.compact(f"{tmp_path}/new", LineRule(shards=7))

    stored_rows = collect_sorted_dicts(spark.read.parquet(f"{tmp_path}/new/references"))
    assert {(row["doc_id"], row["version"]) for row in stored_rows} == {
        (n, 0) for n in range(25)
    }
    assert compacted.filters().count() == 7
    compacted.insert(corpus(spark, texts, [0, *range(35, 40)]))
    assert (
        run_line_dedup(compacted, texts)
        == reference_line_dedup(texts, [*range(25), *range(35, 40)])
        != texts
    )
    with pytest.raises(FileExistsError):
        index.compact(f"{tmp_path}/old")
    with pytest.raises(ValueError, match="needs the texts"):
        index.compact(f"{tmp_path}/other", LineRule(min_chars=5))


def test_failed_insert_is_not_committed_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    texts = dict.fromkeys(range(3), FOOTER)
    index = LineIndex(spark, str(tmp_path), RULE)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotTable, "write", lambda *_: 1 / 0)
        index.insert(corpus(spark, texts, texts))
    assert index.counts().count() == 0
    index.insert(corpus(spark, texts, texts))
    assert run_line_dedup(index, texts) == {0: "", 1: "", 2: FOOTER}
    with pytest.raises(ValueError, match="was made with"):
        LineIndex(spark, str(tmp_path), LineRule(min_chars=5))


def test_edge_case_long_and_duplicate_rows_are_cleaned_and_restored(spark, tmp_path):
    edge_cases = [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        f" {FOOTER}",
        f"\n{FOOTER}\n\n{FOOTER}\n",
        FOOTER,
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *edge_cases] * 3 + [f"{LONG_TEXT}\n{FOOTER}", FOOTER]
        )
    )
    ids = [*texts, 17, 17]
    docs = corpus(spark, texts, ids).union(documents(spark, [FOOTER], [None]))
    result = drop_common_lines(
        with_conflicting_columns(docs, "n_lines", "digest", "_holder"), str(tmp_path)
    )
    rows = collect_sorted_dicts(result)
    expected = reference_line_dedup(texts, texts)
    assert [row["text"] for row in rows] == [
        *(expected[n] for n in sorted(ids)),
        FOOTER,
    ]
    assert [row["n_lines"] for row in rows[:2]] == [1, 1] and rows[16]["n_dropped"] == 2
    assert {row["digest"] for row in rows} == {"extra"}
    restored = [row["text"] for row in collect_sorted_dicts(restore_lines(result))]
    assert restored == [*(texts[n] or "" for n in sorted(ids)), FOOTER]


def test_empty_input_and_unindexed_delete_are_no_ops(spark, tmp_path):
    assert drop_common_lines(documents(spark, []), str(tmp_path)).count() == 0
    index = LineIndex(spark, str(tmp_path))
    index.delete(documents(spark, ["never inserted"]))
    assert index.counts().count() == index.filters().count() == 0
