"""Classify flares, volcanoes and other static heat sources using only sensor readings."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import lookup
from emberline.functions.times import acquisition_day
from emberline.learning.classifier import (
    HOLDOUT_START_DATE,
    Classifier,
    TrainingResult,
    train_and_score,
)

# Maps the VIIRS confidence levels (low, nominal, high) to percentages.
_CONFIDENCE_LEVELS = {"l": 20.0, "n": 55.0, "h": 90.0}


def detection_features() -> dict[str, Column]:
    """Return the model's feature columns by name. Non-finite values become null."""
    confidence_pct = F.col("confidence").try_cast("double")
    level_pct = lookup("confidence", _CONFIDENCE_LEVELS)
    features = {
        "_brightness": F.col("brightness"),
        "_background": F.col("background"),
        "_log_power": F.log1p("frp"),
        "_pixel_area": F.col("scan_km") * F.col("track_km"),
        "_confidence": F.coalesce(level_pct, confidence_pct),
        "_at_night": (F.col("daynight") == "N").cast("double"),
        "_is_modis": (F.col("firms_sensor") == "modis").cast("double"),
    }
    return {
        name: F.when(F.abs(value) < math.inf, value) for name, value in features.items()
    }


def train_static_sources(
    detections: DataFrame, model_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> TrainingResult:
    """Train an ``is_static`` classifier on the provider's labels and score all dated detections."""
    hotspot_type = F.col("hotspot_type")
    features = detection_features()
    examples = detections.withColumns(
        {
            "is_static": F.when(hotspot_type.between(0, 3), hotspot_type > 0),
            "held_out": acquisition_day() >= F.lit(holdout_start),
            **features,
        }
    )
    dated_examples = examples.dropna(subset="held_out")
    return train_and_score(dated_examples, "is_static", list(features), model_dir)


def score_static_sources(detections: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``score`` column using the saved model. Higher means more likely a static source."""
    features = detection_features()
    model = Classifier.load(detections.sparkSession, model_dir)
    return (
        detections.withColumns(features)
        .withColumn("score", model.score())
        .drop(*features)
    )
