"""Test sampled segmentations against the exact distribution from exhaustive enumeration."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from emberline.llm import presets
from emberline.llm.kernels.gumbel_search import sample_long_text, sample_paths
from emberline.llm.kernels.lattice import Lattice, PieceModel
from emberline.llm.kernels.texts import mix64
from emberline.llm.sentence_pieces import decode_pieces, sample_segmentations
from emberline.sources.tables import create_literal_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    unpack_token_ids,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(Path(presets.get_sentencepiece_model_path()).read_bytes())


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=presets.get_sentencepiece_model_path())


def all_segmentations(processor, model, text: str, alpha: float) -> dict[tuple, float]:
    def enumerate_paths(suffix: str) -> list[tuple]:
        splits = (
            (processor.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        )
        suffix_paths = [
            (piece, *tail_path)
            for piece, tail in splits
            if piece
            for tail_path in enumerate_paths(tail)
        ]
        return suffix_paths if suffix else [()]

    paths = enumerate_paths("▁" + text.replace(" ", "▁"))
    weights = np.array(
        [math.exp(alpha * model.log_probs[list(path)].sum()) for path in paths]
    )
    return dict(zip(paths, weights / weights.sum()))


def draw(model, text: str, alpha: float, rows: int, k: int):
    keys = mix64(np.arange(rows, dtype=np.uint64))
    samples = sample_paths(Lattice(model, pa.array([text] * rows), alpha), keys, k)
    return samples, [tuple(unpack_token_ids(ids)) for ids in samples.ids.to_pylist()]


def test_large_k_returns_every_segmentation_once(library, model):
    exact_probs = all_segmentations(library, model, "the fire", 0.3)
    samples, paths = draw(model, "the fire", 0.3, rows=1, k=len(exact_probs) + 5)
    assert sorted(paths) == sorted(exact_probs)
    assert np.exp(samples.log_prob) == pytest.approx(
        [exact_probs[path] for path in paths]
    )
    assert samples.log_inclusion == pytest.approx(0)


def test_samples_without_replacement_with_unbiased_weights(library, model):
    rows = 30_000
    exact_probs = all_segmentations(library, model, "an ox", 0.1)
    samples, paths = draw(model, "an ox", 0.1, rows, k=3)
    first, second, third = (Counter(paths[rank::3]) for rank in range(3))
    estimated_probs = Counter()
    for path, weight in zip(paths, np.exp(samples.log_prob - samples.log_inclusion)):
        estimated_probs[path] += weight / rows
    for path, prob in exact_probs.items():
        other_probs = [p for other, p in exact_probs.items() if other != path]
        second_prob = sum(p * prob / (1 - p) for p in other_probs)
        third_prob = sum(
            p * q / (1 - p) * prob / (1 - p - q)
            for a, p in enumerate(other_probs)
            for b, q in enumerate(other_probs)
            if a != b
        )
        frequencies = [counts[path] / rows for counts in (first, second, third)]
        assert frequencies == pytest.approx([prob, second_prob, third_prob], abs=0.01)
        assert estimated_probs[path] == pytest.approx(prob, abs=0.015)


def test_long_text_without_spaces_matches_forward_backward_reference(library, model):
    text, rows = "▁" + "information" * 182, 400
    spans = (
        (a, b)
        for a in range(len(text))
        for b in range(a + 1, min(a + 20, len(text)) + 1)
    )
    pieces = ((a, b, library.piece_to_id(text[a:b])) for a, b in spans)
    edges = [(a, b, 0.5 * model.log_probs[piece]) for a, b, piece in pieces if piece]
    forward, backward = np.full((2, len(text) + 1), -np.inf)
    forward[0] = backward[-1] = 0
    for (a, b, forward_weight), (c, d, backward_weight) in zip(edges, reversed(edges)):
        forward[b] = np.logaddexp(forward[b], forward[a] + forward_weight)
        backward[c] = np.logaddexp(backward[c], backward[d] + backward_weight)

    samples, paths = draw(model, text[1:], 0.5, rows, k=1)
    exact_log_probs = [
        0.5 * model.log_probs[list(path)].sum() - forward[-1] for path in paths
    ]
    assert samples.log_prob == pytest.approx(exact_log_probs)
    end_offsets = np.concatenate(
        [np.cumsum(model.lengths[list(path)]) for path in paths]
    )
    boundary_probs = np.exp(forward + backward - forward[-1])
    assert np.bincount(end_offsets)[1:] / rows == pytest.approx(
        boundary_probs[1:], abs=0.1
    )


def test_chunked_sampling_matches_exact_distribution(library, model):
    rows = 400
    exact_probs = all_segmentations(library, model, "a a a", 0.1)
    first_freqs = Counter()
    estimated_probs = Counter()
    for key in mix64(np.arange(rows, dtype=np.uint64))[:, None]:
        samples = sample_long_text(
            model, pa.array(["a a a"]), key, 0.1, k=2, stretch_bytes=2
        )
        paths = [tuple(unpack_token_ids(ids)) for ids in samples.ids.to_pylist()]
        assert np.exp(samples.log_prob) == pytest.approx(
            [exact_probs[path] for path in paths]
        )
        assert len(set(paths)) == 2
        first_freqs[paths[0]] += 1 / rows
        estimated_probs.update(
            dict(zip(paths, np.exp(samples.log_prob - samples.log_inclusion) / rows))
        )
    for path, prob in exact_probs.items():
        assert (first_freqs[path], estimated_probs[path]) == pytest.approx(
            (prob, prob), abs=0.06
        )


def test_long_text_peak_memory_scales_with_token_count_not_lattice_size(model):
    text = pa.array([LONG_TEXT[:1_000_000]])
    key = np.ones(1, np.uint64)
    sample_long_text(model, pa.array(["Builds the tables"]), key, 0.5, 3, 20_000)
    tracemalloc.start()
    sample_long_text(model, text, key, 0.5, 3, 20_000)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 25 * text.nbytes


def test_samples_are_distinct_and_decode_to_original_text(spark, library):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *map(prose, range(20))]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "ids", "decoded", "sample_rank"
    )
    sampled_df = sample_segmentations(docs_df, presets.get_sentencepiece_model_path())
    rows = (
        decode_pieces(sampled_df, presets.get_sentencepiece_model_path())
        .toArrow()
        .to_pylist()
    )
    for row in rows:
        assert (
            row["decoded"]
            == (row["text"] or "")
            == (library.decode(unpack_token_ids(row["ids"])) or "")
        )
        assert row["log_prob"] <= 0 and -math.inf < row["log_inclusion"] <= 0
        assert (row["n_pieces"], row["value"]) == (len(row["ids"]) // 4, "extra")
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(row["doc_id"], row["ids"]) for row in rows}
    )
    assert sum(distinct_counts.values()) == len(rows)
    assert [distinct_counts[doc_id] for doc_id in range(len(texts))] == [1, 1, 2, 2] + [
        3
    ] * len(texts[4:])


def test_samples_depend_on_row_key_not_on_other_rows(spark):
    def sample(ids: list, seed: int = 0) -> set:
        docs_df = documents(spark, [prose(1)] * len(ids), ids).coalesce(1)
        return set(
            sample_segmentations(
                docs_df, presets.get_sentencepiece_model_path(), seed=seed
            ).collect()
        )

    batch_samples = sample([5, None, 6, 6])
    assert batch_samples == sample([6]) | sample([None, 5])
    assert len({row.ids for row in batch_samples}) == 9
    assert not sample([6], seed=1) & batch_samples
    assert not sample([])


def test_decode_tolerates_corrupt_ids(spark, library):
    # Deliberately corrupt input: control and unknown IDs, incomplete UTF-8, and a truncated ID.
    corrupt_ids = [
        1,
        *library.encode("ok"),
        2,
        4_000_000_000,
        library.piece_to_id("<0xC3>"),
    ]
    rows = [(None,), (np.array(corrupt_ids, "<u4").tobytes() + b"\x01",)]
    decoded_df = decode_pieces(
        create_literal_df(spark, rows, "ids binary"),
        presets.get_sentencepiece_model_path(),
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "ok\ufffd"]
