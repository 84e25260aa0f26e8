"""A toxicity classifier trained to be insensitive to identity terms.

The model is a logistic regression on term presence. Each term counts once and weights are
non-negative, so surrounding clean text does not dilute an insult. Abuse often names the group it
targets, which leads a naive classifier to flag neutral mentions too. To counter this, training
swaps the identity terms in labelled sentences and penalises any change in score (Garg et
al., "Counterfactual fairness in text classification through robustness", 2019).

Long texts are scored by their most toxic window, so weak signals do not accumulate with length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from emberline.llm.frames import select_id_and_text, apply_text_kernel, sanitize_text
from emberline.llm.identities import IDENTITY_TERMS, generate_counterfactuals
from emberline.llm.kernels.logistic import SparseRows, fit_paired_logistic, sigmoid
from emberline.llm.kernels.terms import STEM_LETTERS, find_terms, max_window_weights
from emberline.llm.kernels.texts import chunk_batches
from emberline.llm.labels import bounded_sample, clean_labels
from emberline.session import materialize, materialize_parquet

# Maximum size of the training sample.
MAX_EXAMPLES = 50_000
TOXIC_SCORE = 0.5
WINDOW_WORDS = 1024

_RIDGE = 0.01
_DROPOUT_COPIES = 4
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose logit is ``bias`` plus the largest window sum of distinct term weights.

    ``noise`` is the mean total weight of clean texts that contain weighted terms. By chance alone,
    the maximum over n windows exceeds a single window by about ``noise * log(n)``, so that amount
    is subtracted.
    """

    weights: dict[str, float]
    bias: float
    noise: float = 0.0

    def score(self) -> Column:
        """Return the probability that each row's ``text`` is toxic."""
        terms = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))
        bias = self.bias
        noise = self.noise

        def kernel(texts: pa.Array) -> list[np.ndarray]:
            max_weights, n_windows = max_window_weights(
                texts, terms, weights, WINDOW_WORDS
            )
            return [
                sigmoid(bias + np.maximum(max_weights - noise * np.log(n_windows), 0))
            ]

        return apply_text_kernel(kernel, "score double", sanitize_text())["score"]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted`` (1 if ``score >= TOXIC_SCORE``) without a shuffle.

    Scores depend only on the text. Null and empty texts get the model's minimum score. Every window
    of a long text is scored, and length alone never makes a text toxic. Duplicate rows get the same
    prediction. Ids may be null. Empty input gives empty output.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows predicted to be toxic, preserving all columns."""
    return docs.filter(model.score() < TOXIC_SCORE)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pair_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, where ``label`` 1 is toxic.

    ``pair_weight`` is the weight of a counterfactual pair relative to a labelled text. Duplicate
    examples count once. If either class is missing, the model predicts every text as non-toxic.
    """
    sampled_labels = bounded_sample(
        materialize(clean_labels(labels)), max_examples, seed, "doc_id"
    )
    texts = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
    examples = materialize_parquet(texts.distinct(), "examples")
    n_toxic, n_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel({}, -math.log(n_clean + 2))

    term_scores = _select_predictive_terms(examples, n_toxic / n_clean)
    kernel = partial(_extract_term_ids, known=pa.array(list(term_scores), pa.string()))

    def encode_terms(name: str) -> Column:
        return apply_text_kernel(kernel, "terms array<int>", F.col(name))[
            "terms"
        ].alias(name)

    rows = _count_distinct_rows(examples.select(encode_terms("text"), "label"))
    counterfactuals = generate_counterfactuals(examples, identity_terms)
    pairs = _count_distinct_rows(
        counterfactuals.select(encode_terms("sentence"), encode_terms("swapped"))
    )
    features = SparseRows.from_lists(rows["text"], rows["count"])
    weights, bias = fit_paired_logistic(
        # Toxic terms tend to co-occur. Dropout trains the model to flag each one on its own.
        features.with_dropout(_DROPOUT_COPIES, seed),
        np.tile(rows["label"].to_numpy(), _DROPOUT_COPIES + 1),
        _RIDGE / np.array(list(term_scores.values())) ** 4,
        tuple(
            SparseRows.from_lists(pairs[name], pairs["count"])
            for name in counterfactuals.columns
        ),
        pair_weight,
    )
    sums = features.times(weights)
    noise_weights = features.weight * (
        (rows["label"].to_numpy() == 0) & (sums > 0) & (sums < -bias)
    )
    noise = float(sums @ noise_weights / max(noise_weights.sum(), 1))
    return ToxicityModel(
        {t: w for t, w in zip(term_scores, weights.tolist()) if w > 0}, bias, noise
    )


def _select_predictive_terms(
    examples: DataFrame, prior_odds: float
) -> dict[str, float]:
    """Select terms that, with high confidence, at least double the ``prior_odds`` of toxicity.

    Each term maps to the Wilson lower bound on the toxic fraction of the texts that contain it.
    """
    n_toxic = F.col("toxic")
    n_texts = F.col("texts")
    z = _STANDARD_ERRORS
    margin = z * F.sqrt(n_toxic * (n_texts - n_toxic) / n_texts + z * z / 4)
    wilson_bound = (n_toxic + z * z / 2 - margin) / (n_texts + z * z)
    candidates: list[Row] = (
        examples.mapInArrow(_count_terms, "term string, toxic long, texts long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .withColumn("share", wilson_bound)
        .filter(
            (n_toxic > 1) & (F.col("share") > 2 * prior_odds / (1 + 2 * prior_odds))
        )
        .collect()
    )
    candidates.sort(key=lambda row: (-row.share, row.term))
    # A stem observed in only one word provides no evidence about other words with that prefix.
    redundant_stems = {
        (f"{row.term[:STEM_LETTERS]}*", row.toxic)
        for row in candidates
        if row.term[-1] != "*"
    }
    return {
        row.term: row.share
        for row in candidates
        if (row.term, row.toxic) not in redundant_stems
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        text_indices, term_ids, terms = find_terms(chunk["text"])
        toxic_term_ids = term_ids[chunk["label"].to_numpy()[text_indices] == 1]
        counts = (
            np.bincount(ids, minlength=len(terms)) for ids in (toxic_term_ids, term_ids)
        )
        yield pa.record_batch([terms, *counts], ["term", "toxic", "texts"])


def _extract_term_ids(texts: pa.Array, known: pa.Array) -> list[pa.Array]:
    text_indices, term_ids, _ = find_terms(texts, known)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return [
        pa.ListArray.from_arrays(offsets.astype(np.int32), term_ids.astype(np.int32))
    ]


def _count_distinct_rows(rows: DataFrame) -> pa.Table:
    """Collect the distinct rows with their ``count``, in a deterministic order."""
    counts = (
        rows.groupBy(*rows.columns)
        .count()
        .withColumn("order", F.xxhash64(*rows.columns))
    )
    return counts.toArrow().sort_by("order")
