"""Queries that train a model and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.learning import forecast, regimes
from emberline.learning.fire_blocks import train_fire_blocks
from emberline.learning.static_sources import train_static_sources
from emberline.operators.blocks import BLOCK_KEYS
from emberline.session import new_workspace
from emberline.sources.tables import read_table, read_tables


def classify_fire_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fire classifier on pre-2022 imagery and score every stored block."""
    inputs = read_tables(spark, data_dir, "scene_blocks", "scenes", "detections")
    training_result = train_fire_blocks(
        *inputs, new_workspace(spark, "fire-block-model")
    )
    return training_result.scored.select(*BLOCK_KEYS, "has_fire", "held_out", "score")


def classify_static_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a static heat source classifier on pre-2022 data and score every detection."""
    detections = read_table(spark, data_dir, "detections")
    training_result = train_static_sources(
        detections, new_workspace(spark, "static-source-model")
    )
    return training_result.scored.select(
        "detection_id", "is_static", "held_out", "score"
    )


def fire_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster one-degree grid cells into six fire regimes by seasonal profile."""
    return regimes.fire_regime_clusters(read_table(spark, data_dir, "detections"))


def forecast_monthly_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's detection counts per country and month."""
    return forecast.forecast_monthly_detections(
        read_table(spark, data_dir, "detections")
    )
