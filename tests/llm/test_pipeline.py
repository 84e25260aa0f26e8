"""Tests for the predefined queries and the end-to-end corpus pipeline."""

from __future__ import annotations

import html
import re
import zlib

import pytest

import corpus_pipeline
from emberline.llm import presets, queries
from emberline.sources.tables import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    prose,
    collect_sorted_dicts,
    run_sql,
    token_ids,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "repetition_rules"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, data_dir).toArrow(), run_sql(name, data_dir)
    )


def test_main_texts_match_article_elements(spark, data_dir):
    pages = collect_sorted_dicts(presets.read_table(spark, data_dir, "pages"))
    for page, row in zip(
        pages, collect_sorted_dicts(queries.main_texts(spark, data_dir)), strict=True
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert row["text"] == "\n".join(filter(None, blocks))


def test_checksums_match_tokenizer_output(spark, data_dir):
    docs = collect_sorted_dicts(presets.read_table(spark, data_dir, "documents"))
    tokens_by_doc = dict(
        zip((doc["doc_id"] for doc in docs), token_ids([doc["text"] for doc in docs]))
    )

    def checksum(ids: list[int]) -> int:
        return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))

    offset = 0
    for row in collect_sorted_dicts(queries.bit_packed_tokens(spark, data_dir)):
        assert (row["start"], row["ids_crc32"]) == (
            offset,
            checksum(tokens_by_doc[row["doc_id"]]),
        )
        offset += row["n_tokens"]
    chunks = queries.packed_sequences(spark, data_dir).collect()
    assert (
        sum(chunk.length for chunk in chunks)
        == offset
        == sum(map(len, tokens_by_doc.values()))
    )
    assert all(
        c.ids_crc32 == checksum(tokens_by_doc[c.doc_id][c.start :][: c.length])
        for c in chunks
    )


def test_all_urls_are_classified_and_all_segmentations_round_trip(spark, data_dir):
    verdicts = [row.verdict for row in queries.url_verdicts(spark, data_dir).collect()]
    assert len(verdicts) == presets.read_table(spark, data_dir, "pages").count()
    assert set(verdicts) == {"allow", "block"}
    samples = queries.sampled_segmentations(spark, data_dir)
    summary = samples.selectExpr(
        "bool_and(round_trip)", "count(DISTINCT doc_id)"
    ).first()
    assert summary == (True, presets.read_table(spark, data_dir, "documents").count())


def test_stages_drop_expected_documents_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch
):
    clean = [prose(seed, 200) for seed in range(100)]
    # "blorf" is a placeholder for a toxic word.
    toxic = [f"{prose(seed)} blorf" for seed in range(100, 120)]
    low_quality = [prose(seed).replace(" ", "### ") for seed in range(120, 140)]
    exact_dups = [text.replace(" ", "  ", 1) for text in clean[:5]]
    near_dups = [f"{text} Added." for text in clean[5:10]]
    docs = documents(
        spark,
        [*clean, *toxic, *low_quality, *exact_dups, *near_dups, clean[20]],
        [*range(150), 20],
    )
    docs = with_conflicting_columns(docs, "score", "kept")
    labels = [
        (n, int(not 120 <= n < 140), int(100 <= n < 120)) for n in range(140) if n % 10
    ]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = create_literal_df(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path / "output")
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2])
    corpus_pipeline.run(spark, str(tmp_path), output_dir)
    completed_stages = [(name, None) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    chunks = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    expected = {
        "toxicity": [*range(100), *range(120, 150), 20],
        "quality": [*range(100), *range(140, 150), 20],
        "exact_dedup": [*range(100), *range(145, 150)],
        "near_dedup": [*range(100)],
    }
    for name, expected_ids in expected.items():
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        assert stage_df.columns == docs.columns
        assert [row["doc_id"] for row in collect_sorted_dicts(stage_df)] == sorted(
            expected_ids
        )
    token_counts = dict(chunks.groupBy("doc_id").sum("length").collect())
    assert token_counts == dict(enumerate(map(len, token_ids(clean))))


def test_completed_stages_are_recomputed_when_input_changes(
    spark, tmp_path, monkeypatch
):
    stages = [
        (name, lambda _spark, docs, _data_dir: docs) for name in ("first", "second")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    spark.range(1).write.parquet(str(tmp_path / "labels.parquet"))
    for expected_count in (1, 2):
        documents(spark, ["more"]).write.parquet(
            str(tmp_path / "documents.parquet"), "append"
        )
        assert (
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output").count()
            == expected_count
        )


def test_classifier_stages_train_on_edge_case_inputs_with_both_classes(spark, tmp_path):
    # "blorf" is a placeholder for a toxic word.
    toxic = [f"{prose(seed)} blorf" for seed in range(40, 52)]
    low_quality = [prose(seed).replace(" ", "### ") for seed in range(52, 64)]
    texts = [
        *map(prose, range(40)),
        *toxic,
        *low_quality,
        None,
        "",
        prose(0, 50_000),
        prose(99),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts * 2, [*range(67), None] * 2), "label", "features"
    )
    labels = [(n, int(not 52 <= n < 66), int(40 <= n < 52)) for n in range(67)]
    edge_case_labels = [(0, None, None), (None, 0, 1), (500, 0, 1), labels[1]]
    labels_df = create_literal_df(
        spark, labels + edge_case_labels, "doc_id long, quality int, toxic int"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, str(tmp_path))
    retained_ids = [row["doc_id"] for row in collect_sorted_dicts(docs)]
    assert retained_ids == [*sorted([*range(40), 66] * 2), None, None]
