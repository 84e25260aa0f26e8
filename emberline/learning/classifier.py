"""Logistic regression: fitted with MLlib, saved as a small table, scored as a column expression."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.tables import create_literal_df
from emberline.sources.versioned import SnapshotTable

log = logging.getLogger(__name__)

# Examples on or after this date are held out of training and used for evaluation.
HOLDOUT_START_DATE = date(2022, 1, 1)


@dataclass(frozen=True)
class Classifier:
    """A logistic model with per-feature weights and the training means used to impute nulls."""

    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float]

    _SCHEMA = "intercept double, weights map<string,double>, means map<string,double>"

    @classmethod
    def fit(
        cls, examples: DataFrame, label: str, features: Sequence[str]
    ) -> Classifier:
        """Fit a model for the boolean ``label``. Single-class data yields a constant score."""
        total, positives, *averages = examples.agg(
            F.count("*"), F.count_if(label), *map(F.avg, features)
        ).first()
        if positives in (0, total):
            return cls(math.log((positives + 1) / (total - positives + 1)), {}, {})
        means = {name: average or 0.0 for name, average in zip(features, averages)}
        vector = array_to_vector(
            F.array(*(F.nvl(name, F.lit(means[name])) for name in features))
        )
        training = examples.select(F.col(label).cast("double"), vector).toDF(
            "label", "features"
        )
        model = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4).fit(training)
        weights = dict(zip(features, model.coefficients.toArray().tolist()))
        return cls(model.intercept, weights, means)

    def score(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        sorted_weights = sorted(self.weights.items())
        terms = (
            F.nvl(name, F.lit(self.means[name])) * weight
            for name, weight in sorted_weights
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version in ``model_dir``, retaining earlier versions."""
        table = SnapshotTable(spark, model_dir, self._SCHEMA)
        row = (self.intercept, list(self.weights.items()), list(self.means.items()))
        table.write(create_literal_df(spark, [row], self._SCHEMA), table.next_version())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Classifier:
        """Load the latest model version from ``model_dir``."""
        row = SnapshotTable(spark, model_dir, cls._SCHEMA).read().first()
        if row is None:
            raise FileNotFoundError(f"No model has been saved in {model_dir}")
        return cls(**row.asDict())


@dataclass(frozen=True)
class TrainingResult:
    """All examples with their ``score``, the fitted model and its holdout ROC AUC."""

    scored: DataFrame
    model: Classifier
    held_out_auc: float | None


def train_and_score(
    examples: DataFrame, label: str, features: Sequence[str], model_dir: str
) -> TrainingResult:
    """Fit on labelled examples that are not ``held_out``, save the model and score all examples."""
    labelled = examples.dropna(subset=label)
    model = Classifier.fit(labelled.filter("NOT held_out"), label, features)
    model.save(examples.sparkSession, model_dir)
    scored = examples.withColumn("score", model.score())
    auc = area_under_roc(scored.dropna(subset=label).filter("held_out"), label)
    log.info(
        "Saved the %s model in %s; held-out area under ROC: %s", label, model_dir, auc
    )
    return TrainingResult(scored, model, auc)


def area_under_roc(scored: DataFrame, label: str) -> float | None:
    """Return the ROC AUC, or ``None`` if either class is missing."""
    predictions = scored.select("score", F.col(label).cast("double").alias("label"))
    if not predictions.select(F.min("label") < F.max("label")).first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        predictions
    )
