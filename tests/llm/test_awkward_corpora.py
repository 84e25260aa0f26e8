"""Test every query and the full pipeline on empty and edge-case Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import corpus_pipeline
from emberline.llm import queries
from emberline.sources.tables import create_literal_df
from tests.llm.corpora import LONG_TEXT, prose, with_conflicting_columns

# Synthetic data with nulls in every column, duplicate rows, and ties between identical texts.
TABLES = {
    "documents": (
        "doc_id long, text string, lang string",
        [
            *[(1, prose(1), "en")] * 2,
            (2, prose(1), None),
            (3, None, "en"),
            (4, "", "en"),
            (5, LONG_TEXT[:300_000], "en"),
            (None, prose(6), "en"),
            (None, None, None),
        ],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(1, 1, 0), (1, 1, 0), (3, None, None), (4, 1, 0), (99, 0, 1), (None, 0, 1)],
    ),
    "pages": (
        "page_id long, url string, html string",
        [*[(1, "http://a.net/", "<p>a")] * 2, (2, "", ""), (None, None, None)],
    ),
}
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "ids",
    "start",
    "host",
    "label",
    "held_out",
    "features",
    "n_shingles",
)

# Expected number of output rows matching each predicate, per job, for the tables above.
EXPECTED = {
    queries.near_duplicates: {"kept": 7, "NOT kept": 1},
    queries.exact_duplicates: {"kept": 5, "NOT kept": 3},
    queries.main_texts: {"text = 'a'": 2, "text = ''": 2},
    queries.url_verdicts: {"verdict = 'block'": 2, "verdict = 'allow'": 2},
    queries.sampled_segmentations: {"sample_rank = 0": 8, "round_trip": 18},
    queries.quality_scores: {"predicted = 1": 8},
    queries.toxicity_scores: {"predicted = 0": 8},
    queries.repetition_rules: {"kept": 5, "base_failed": 3},
    queries.packed_sequences: {"start = 0": 8, "doc_tokens = 1": 3},
    queries.bit_packed_tokens: {"n_tokens > 1": 5, "n_tokens = 1": 3},
    queries.collocations: {"a >= 30": 0},
    queries.deduplicated_lines: {"n_lines = 1": 8, "n_dropped = 0": 8},
    corpus_pipeline.run: {"start = 0": 4, "doc_tokens = 1": 1},
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[tuple, Future]]:
    """Run the selected jobs in a thread pool, since a single job leaves most cores idle."""
    root = tmp_path_factory.mktemp("corpora")
    for name, (schema, rows) in TABLES.items():
        for dataset, dataset_rows in {"awkward": rows, "empty": []}.items():
            df = with_conflicting_columns(
                create_literal_df(spark, dataset_rows, schema), *CONFLICTING_COLUMNS
            )
            df.write.parquet(f"{root}/{dataset}/{name}.parquet")

    def run_job(job, dataset: str) -> list[int]:
        count_exprs = (f"count_if({predicate})" for predicate in EXPECTED[job])
        return list(job(spark, f"{root}/{dataset}").selectExpr(*count_exprs).first())

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["job"], item.callspec.params["data"]) for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_row_counts(results, job, data):
    expected = [count if data == "awkward" else 0 for count in EXPECTED[job].values()]
    assert results[job, data].result() == expected
