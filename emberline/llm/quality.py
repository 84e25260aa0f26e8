"""Document quality scoring with a Bradley-Terry model and a corpus quantile threshold.

A document's strength is linear in its features, and document A is preferred to B with probability
``sigmoid(strength_a - strength_b)``. The weights minimise the logistic loss of that prediction
on pairwise preferences. Scores depend only on the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.kernels.arrays import lists_to_matrix
from emberline.llm.frames import apply_text_kernel, sanitize_text
from emberline.llm.kernels.style import FEATURES, style_features
from emberline.llm.labels import bounded_sample, clean_labels
from emberline.session import materialize, materialize_parquet

# Maximum number of training pairs, and of labelled documents per class to sample them from.
MAX_PAIRS = 50_000
# Score of a document whose strength equals the threshold.
PASS_SCORE = 0.7

_RIDGE = 1e-4
# Strength histogram: bins per unit of strength, and the absolute value strengths are clipped to.
_BINS_PER_UNIT = 1000
_MAX_STRENGTH = 50


@dataclass(frozen=True)
class QualityModel:
    """Weights for ``FEATURES``, the minimum passing strength (``cut``) and its corpus quantile."""

    weights: tuple[float, ...]
    cut: float = -_MAX_STRENGTH
    quantile: float = 0.0

    def strength(self, features: Column) -> Column:
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def score(self, features: Column) -> Column:
        """Return the win probability against a baseline set so ``cut`` scores ``PASS_SCORE``."""
        baseline = self.cut - math.log(PASS_SCORE / (1 - PASS_SCORE))
        return 1 / (1 + F.exp(baseline - self.strength(features)))


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Scan the texts once and materialize each row's ``doc_id`` and ``features``."""
    return materialize_parquet(
        docs.select("doc_id", _features_column().alias("features")), "features"
    )


def fit_quality_model(
    features_df: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = 0
) -> QualityModel:
    """Fit a model that ranks ``label`` 1 above ``label`` 0, and select its threshold.

    The threshold is the corpus quantile that misclassifies the fewest documents in the full
    labelled set. Ties are broken by the widest strength margin. If either class is missing, all
    weights are zero and every document passes.
    """
    labelled = materialize(features_df.join(clean_labels(labels), "doc_id"))
    positives, negatives = (
        _to_feature_matrix(
            bounded_sample(rows, max_pairs, seed, "doc_id").toArrow()["features"]
        )
        for rows in (labelled.filter("label = 1"), labelled.filter("label = 0"))
    )
    if not len(positives) or not len(negatives):
        return QualityModel((0.0,) * len(FEATURES))
    rng = np.random.default_rng(seed)
    model = QualityModel(
        fit_bradley_terry(
            rng.choice(positives, max_pairs) - rng.choice(negatives, max_pairs)
        )
    )

    counts = _count_by_strength(
        features_df.unionByName(labelled, allowMissingColumns=True), model
    )
    errors = counts.good + counts.bad[-1] - counts.bad
    return counts.cut(model, np.lexsort((-counts.gaps, errors))[0])


def fit_on_preferences(
    features_df: DataFrame,
    preferences: DataFrame,
    quantile: float,
    max_pairs: int = MAX_PAIRS,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on (``winner_id``, ``loser_id``) pairs and set its threshold at ``quantile``.

    Pairs that reference an unknown document are dropped. Duplicate pairs each count.
    """
    sample = bounded_sample(preferences, max_pairs, seed, "winner_id", "loser_id")
    pairs = (
        sample.select("winner_id", "loser_id")
        .join(features_df.toDF("winner_id", "winner"), "winner_id")
        .join(features_df.toDF("loser_id", "loser"), "loser_id")
        .limit(max_pairs)
        .toArrow()
    )
    model = QualityModel(
        fit_bradley_terry(
            _to_feature_matrix(pairs["winner"]) - _to_feature_matrix(pairs["loser"])
        )
    )
    return set_quantile_threshold(model, features_df, quantile)


def set_quantile_threshold(
    model: QualityModel, features_df: DataFrame, quantile: float
) -> QualityModel:
    """Return a model that rejects the lowest ``quantile`` of rows. Ties at the threshold pass."""
    if not 0 <= quantile <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {quantile}")
    counts = _count_by_strength(
        features_df.withColumn("label", F.lit(None).cast("int")), model
    )
    return counts.cut(
        model, np.searchsorted(counts.all, quantile * counts.all[-1], "right") - 1
    )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= PASS_SCORE``).

    Null and empty texts are scored as texts with no words. Identical texts get identical scores,
    so duplicate rows get the same prediction. Ids may be null. Empty input gives empty output.
    """
    scored = features_df.select("doc_id", model.score(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Drop rows that score below ``PASS_SCORE``. Preserves all columns and needs no shuffle."""
    return docs.filter(model.score(_features_column()) >= PASS_SCORE)


def fit_bradley_terry(differences: np.ndarray) -> tuple[float, ...]:
    """Fit weights by Newton's method, minimising logistic loss on winner-minus-loser features."""
    n_pairs = max(len(differences), 1)
    n_features = differences.shape[1]
    weights = np.zeros(n_features)
    for _ in range(100):
        p_error = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _RIDGE * weights - p_error @ differences / n_pairs
        hessian = (
            _RIDGE * np.eye(n_features)
            + (differences.T * p_error * (1 - p_error)) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


@dataclass(frozen=True)
class _ThresholdCandidates:
    """Candidate thresholds, their margins, and the cumulative document counts below each."""

    places: np.ndarray
    gaps: np.ndarray
    all: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    def cut(self, model: QualityModel, index: int) -> QualityModel:
        quantile = self.all[index] / max(self.all[-1], 1)
        return replace(model, cut=float(self.places[index]), quantile=float(quantile))


def _count_by_strength(rows: DataFrame, model: QualityModel) -> _ThresholdCandidates:
    """Build cumulative strength histograms for the corpus (null ``label``) and for each class."""
    strength = model.strength(F.col("features"))
    clipped = F.greatest(F.lit(-_MAX_STRENGTH), F.least(F.lit(_MAX_STRENGTH), strength))
    histogram = (
        rows.groupBy(F.floor(clipped * _BINS_PER_UNIT).alias("bin"))
        .agg(*(F.count_if(F.col("label").eqNullSafe(label)) for label in (None, 1, 0)))
        .toArrow()
        .sort_by("bin")
    )
    bins, *counts = (values.to_numpy() for values in histogram.columns)
    outer_bound = 2 * _MAX_STRENGTH
    thresholds = np.r_[
        -outer_bound, (bins[:-1] + 1 + bins[1:]) / (2 * _BINS_PER_UNIT), outer_bound
    ]
    gaps = np.r_[0, np.diff(bins), 0]
    return _ThresholdCandidates(
        thresholds, gaps, *(np.r_[0, np.cumsum(values)] for values in counts)
    )


def _features_column() -> Column:
    return apply_text_kernel(style_features, "features array<float>", sanitize_text())[
        "features"
    ]


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return lists_to_matrix(features.combine_chunks(), len(FEATURES))
