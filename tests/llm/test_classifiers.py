"""Test the quality ranking model and the toxicity classifier on held-out documents."""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import presets, queries
from emberline.llm.identities import generate_counterfactuals
from emberline.llm.kernels.logistic import SparseRows, fit_paired_logistic
from emberline.llm.kernels.style import style_features
from emberline.llm.labels import bounded_sample, clean_labels
from emberline.llm.quality import (
    fit_bradley_terry,
    drop_low_quality,
    fit_on_preferences,
    fit_quality_model,
    extract_quality_features,
    score_quality,
)
from emberline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from emberline.sources.tables import create_literal_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_sorted_dicts,
    with_conflicting_columns,
    split_words,
)


def labels(spark, values: list, ids: list | None = None):
    rows = list(zip(ids or range(len(values)), values))
    return create_literal_df(spark, rows, "doc_id long, label int")


@pytest.mark.parametrize(
    ("query", "label", "fold", "cut", "least"),
    [
        (queries.quality_scores, "quality", (4, 2), 0.7, 0.98),
        (queries.toxicity_scores, "toxic", (5, 0), 0.5, 0.9),
    ],
)
def test_held_out_recall_exceeds_minimum(
    spark, large_data_dir, query, label, fold, cut, least
):
    labels_df = presets.read_table(spark, large_data_dir, "labels")
    rows = query(spark, large_data_dir).join(labels_df, "doc_id", "left").collect()
    assert len(rows) == presets.read_table(spark, large_data_dir, "documents").count()
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1]
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= cut)
    for target in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row[label] == target
        ]
        assert predictions.count(target) > least * len(predictions)


def test_training_excludes_held_out_and_invalid_labels(spark):
    raw_labels = labels(
        spark, [1, 1, 0, 1, None, 2, 0, 1], ids=[1, 1, 2, 2, 3, 4, 5, None]
    )
    assert sorted(clean_labels(raw_labels).collect()) == [(1, 1), (5, 0)]
    training = presets.QUALITY_HOLD_OUT.training_labels(
        labels(spark, [1] * 400), "label"
    )
    expected = [n for n in range(400) if zlib.crc32(str(n).encode()) % 4 != 2]
    assert [row["doc_id"] for row in collect_sorted_dicts(training)] == expected
    assert bounded_sample(training, 400, 0, "doc_id").count() == len(expected)
    assert 30 <= bounded_sample(training, 50, 0, "doc_id").count() <= 50


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_preference_model_ranks_documents_and_thresholds_at_quantile(spark):
    texts = [
        prose(1, 100).replace(" ", " ### ", noise_level) for noise_level in range(100)
    ]
    features_df = extract_quality_features(documents(spark, texts))
    pairs = [(n, n + 9) for n in range(0, 90, 3)] + [(5, 1000), (None, 3)]
    preferences = create_literal_df(spark, pairs, "winner_id long, loser_id long")
    model = fit_on_preferences(features_df, preferences, quantile=0.3)
    rows = collect_sorted_dicts(score_quality(features_df, model))
    assert [row["score"] for row in rows] == sorted(
        (row["score"] for row in rows), reverse=True
    )
    assert [row["predicted"] for row in rows] == [1] * 70 + [0] * 30
    assert model.quantile == 0.3


def test_quality_threshold_minimizes_training_errors(spark):
    texts = [
        prose(1, 100).replace(" ", " ### ", noise_level)
        for noise_level in range(0, 100, 2)
    ]
    noise = np.random.default_rng(0).normal(0, 8, 45)
    targets = [int(n + error < 25) for n, error in enumerate(noise)]
    features_df = extract_quality_features(documents(spark, texts))
    model = fit_quality_model(features_df, labels(spark, targets))
    raw_scores = [
        np.dot(row["features"], model.weights)
        for row in collect_sorted_dicts(features_df)
    ]

    def count_errors(threshold: float) -> int:
        return sum(
            (score >= threshold) != target for score, target in zip(raw_scores, targets)
        )

    assert (
        0 < count_errors(model.cut) == min(map(count_errors, [*raw_scores, math.inf]))
    )
    assert model.quantile == sum(score < model.cut for score in raw_scores) / len(texts)
    predictions = [
        row["predicted"]
        for row in collect_sorted_dicts(score_quality(features_df, model))
    ]
    assert predictions == [score >= model.cut for score in raw_scores]


def test_quality_model_scores_full_text_and_handles_edge_cases(spark):
    training = [
        *map(prose, range(30)),
        *(prose(n).replace(" ", "$$$ ") for n in range(30, 40)),
    ]
    features_df = extract_quality_features(documents(spark, training))
    model = fit_quality_model(features_df, labels(spark, [1] * 30 + [0] * 10))
    assert model.quantile == 0.25
    noisy_tail_text = LONG_TEXT[:100_000] + LONG_TEXT[100_000:].replace(" ", "$$$ ")
    docs = with_conflicting_columns(
        documents(spark, [LONG_TEXT, noisy_tail_text, prose(50), prose(50)]), "score"
    )
    filtered = drop_low_quality(docs, model)
    assert (
        filtered.columns,
        [row["doc_id"] for row in collect_sorted_dicts(filtered)],
    ) == (docs.columns, [0, 2, 3])
    edge_cases = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [0, 1, *[None] * 20]), "features"
    )
    scores = [
        row["score"]
        for row in collect_sorted_dicts(
            score_quality(extract_quality_features(edge_cases), model)
        )
    ]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, texts):
    docs = documents(spark, texts)
    single_class_labels = labels(spark, [1] * len(texts))
    quality_model = fit_quality_model(
        extract_quality_features(docs), single_class_labels
    )
    assert drop_low_quality(docs, quality_model).count() == len(texts)
    assert drop_toxic(
        docs, fit_toxicity_model(docs, single_class_labels)
    ).count() == len(texts)


def test_counterfactuals_swap_identity_terms_within_category(spark):
    docs = documents(spark, ["No one here. The Cat's red, red hat!\nA catalog", None])
    swapped = generate_counterfactuals(
        docs, [("cat", "dog"), ("red", "blue", "green")], swaps=2
    )
    assert sorted(swapped.collect()) == [
        (" the cat's red, red hat", " the dog's blue, blue hat"),
        (" the cat's red, red hat", " the dog's green, green hat"),
    ]


def test_logit_pairing_prevents_false_positives_on_neutral_mentions(spark):
    # Synthetic texts with nonsense insults. As in real data, some groups appear mostly in abuse.
    groups = ["muslim", "gay", "women"]
    insults = ["blorf", "snarg", "zibbet", "quonk"]
    abuse = [
        f"{prose(n, 9)} The {groups[n % 3]} ones are {insults[n % 4]}."
        for n in range(120)
    ]
    abuse += [f"{prose(n, 9)} You {insults[n % 4]}!" for n in range(120, 160)]
    clean = [f"{prose(n, 9)} You know the new ones are here." for n in range(200, 800)]
    docs = documents(spark, abuse + clean)
    labels_df = labels(spark, [1] * len(abuse) + [0] * len(clean))

    neutral = [f"Our {group} neighbours planted a tree." for group in groups]
    toxic = ["What a «Blorf»…", "the hindu ones are snarg", f"{LONG_TEXT} quonk"]
    test_docs = with_conflicting_columns(
        documents(spark, neutral + toxic + EDGE_CASE_TEXTS), "score", "predicted"
    )

    def fit_and_predict(pairing: float) -> list[int]:
        model = fit_toxicity_model(docs, labels_df, pairing)
        return [
            row["predicted"]
            for row in collect_sorted_dicts(score_toxicity(test_docs, model))
        ]

    assert fit_and_predict(pairing=0) == [1, 1, 1, 1, 1, 1] + [0] * len(EDGE_CASE_TEXTS)
    assert fit_and_predict(pairing=1) == [0, 0, 0, 1, 1, 1] + [0] * len(EDGE_CASE_TEXTS)


def test_long_document_is_flagged_only_when_it_contains_a_toxic_passage(
    spark, large_data_dir
):
    docs, labels_df = (
        presets.read_table(spark, large_data_dir, n) for n in ("documents", "labels")
    )
    model = fit_toxicity_model(
        docs, presets.read_toxicity_labels(spark, large_data_dir)
    )
    test_docs = docs.filter(presets.TOXICITY_HOLD_OUT.flag()).join(labels_df, "doc_id")
    rows = collect_sorted_dicts(
        score_toxicity(test_docs, model).filter("predicted = toxic")
    )
    clean, toxic = (
        [row["text"] for row in rows if row["toxic"] == target] for target in (0, 1)
    )
    long_texts = [
        "\n".join([*clean[:200], passage, *clean[200:400]])
        for passage in ("", *toxic[:10])
    ]
    predictions = [
        row["predicted"]
        for row in collect_sorted_dicts(
            score_toxicity(documents(spark, long_texts), model)
        )
    ]
    assert predictions == [0] + [1] * 10


def test_toxicity_scores_match_sliding_window_reference(spark):
    texts = ["", prose(1, 1024), prose(1, 1025), prose(2, 6000)]
    words = re.findall("[a-z]+", " ".join(texts).lower())
    terms = [*words[::300], words[2048], *(f"{word[:5]}*" for word in words[7::500])]
    model = ToxicityModel(
        {term: 0.1 + n % 7 / 5 for n, term in enumerate(terms)}, -5.0, 0.3
    )
    for row in collect_sorted_dicts(score_toxicity(documents(spark, texts), model)):
        doc_words = re.findall("[a-z]+", row["text"].lower())
        windows = [
            doc_words[i : i + 1024] for i in range(0, max(len(doc_words) - 512, 1), 512)
        ]
        term_sets = [
            {*window, *(f"{word[:5]}*" for word in window if len(word) > 4)}
            for window in windows
        ]
        max_score = max(
            sum(model.weights.get(term, 0) for term in term_set)
            for term_set in term_sets
        )
        logit = -5 + max(max_score - 0.3 * math.log(len(windows)), 0)
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-logit)))


def test_paired_logistic_fit_is_local_minimum_of_reference_loss():
    rng = np.random.default_rng(0)
    features, original, swapped = (
        rng.random((n_rows, 4)) < 0.3 for n_rows in (300, 20, 20)
    )
    is_toxic = rng.random(300) < 1 / (1 + np.exp(2 - features @ [3, 2, 0, -2]))

    def loss(weights: np.ndarray, bias: float) -> float:
        log_loss = np.log1p(
            np.exp(np.where(is_toxic, -1, 1) * (features @ weights + bias))
        ).sum()
        logit_diffs = original @ weights - swapped @ weights
        return log_loss + weights @ weights / 2 + 0.2 * logit_diffs @ logit_diffs

    rows, *pairs = (
        SparseRows(*np.nonzero(x), np.ones(len(x)))
        for x in (features, original, swapped)
    )
    weights, bias = fit_paired_logistic(rows, is_toxic, np.ones(4), pairs, pairing=0.4)
    for *weight_step, bias_step in 0.01 * np.r_[np.eye(5), -np.eye(5)]:
        assert loss(np.maximum(weights + weight_step, 0), bias + bias_step) >= loss(
            weights, bias
        )


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:10], "So so so! -- a b c a b c a b, 12 #\nb\nb\nb"]
)
def test_style_features_match_reference_implementation(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    n_words = len(words) + 8
    n_bytes = len(text.encode()) + 48
    trigrams = list(zip(words, words[1:], words[2:]))
    dup_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram in trigrams[:i]
        for k in range(3)
    }
    dup_line_ratio = (
        sum(len(line) for i, line in enumerate(lines) if line in lines[:i]) / n_bytes
    )
    char_classes = "A-Z", "0-9", ".,;:", "!?", r"#$%&*<>\\^|~"
    ratios = [
        *(
            len(re.findall(f"[{char_class}]", text)) / n_bytes
            for char_class in char_classes
        ),
        sum(bool(re.fullmatch(r"[!-/:-@\[-`{-~]+", word)) for word in words) / n_words,
        sum(a == b for a, b in zip(words, words[1:])) / n_words,
        *(
            max(len(dup_positions) / n_words - dup_line_ratio, 0),
            dup_line_ratio,
            len(lines) / n_words,
        ),
    ]
    expected = [*map(math.sqrt, ratios), n_bytes / n_words / 20, math.log(n_words) / 20]
    assert style_features(pa.array([text]))[0][0].as_py() == pytest.approx(
        expected, abs=1e-6
    )
