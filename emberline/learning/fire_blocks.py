"""Classify Sentinel-2 blocks as fire or no fire, using detections as labels."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.pixels import block_index, pixel_x, pixel_y
from emberline.functions.times import utc_day
from emberline.kernels.arrays import slice_batches
from emberline.kernels.blocks import (
    BLOCK_STATISTICS,
    BLOCKS_PER_BATCH,
    block_statistics,
)
from emberline.learning.classifier import (
    HOLDOUT_START_DATE,
    Classifier,
    TrainingResult,
    train_and_score,
)
from emberline.operators.blocks import BLOCK_KEYS, select_bands, stack_blocks
from emberline.operators.detections import usable_detections
from emberline.operators.grouping import extend_schema
from emberline.operators.matching import hours_to_ms
from emberline.operators.rasters import BURN_BANDS
from emberline.operators.scene_join import VIEW_KEYS, join_scene_candidates
from emberline.operators.scenes import flatten_scenes
from emberline.profiles import SENTINEL_2
from emberline.session import materialize
from emberline.settings import MAX_HOURS

_BANDS = {"blue": "B2", "green": "B3", **BURN_BANDS}


def block_features(blocks: DataFrame) -> DataFrame:
    """Compute sample statistics for each block position that has all five bands."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(block_statistics, slice_batches(batches, BLOCKS_PER_BATCH))

    statistics_ddl = ", ".join(f"{name} double" for name in BLOCK_STATISTICS)
    schema = extend_schema(blocks.select(*BLOCK_KEYS), statistics_ddl)
    return select_bands(stack_blocks(blocks, _BANDS.values()), _BANDS).mapInArrow(
        compute_statistics, schema
    )


def blocks_with_fire(detections: DataFrame, flat_scenes: DataFrame) -> DataFrame:
    """Return the distinct blocks containing a detection within ``MAX_HOURS`` of the scene time."""
    join_keys = [*VIEW_KEYS, "grid_size"]
    points = usable_detections(detections)
    views = flat_scenes.select(*join_keys).distinct()
    pairs = join_scene_candidates(points, views, [SENTINEL_2], hours_to_ms(MAX_HOURS))
    fire_blocks = pairs.select(
        *join_keys,
        block_index(pixel_x()).alias("block_x"),
        block_index(pixel_y()).alias("block_y"),
    )
    return flat_scenes.join(fire_blocks.distinct(), join_keys).select(*BLOCK_KEYS)


def train_fire_blocks(
    blocks: DataFrame,
    scenes: DataFrame,
    detections: DataFrame,
    model_dir: str,
    held_out_from: date = HOLDOUT_START_DATE,
) -> TrainingResult:
    """Train a ``has_fire`` classifier on scenes before ``held_out_from`` and score every block."""
    flat_scenes = flatten_scenes(scenes, [SENTINEL_2]).dropna(subset=VIEW_KEYS)
    held_out = (utc_day("time_start_ms") >= F.lit(held_out_from)).alias("held_out")
    scene_splits = flat_scenes.select("scene_id", held_out)
    features = materialize(block_features(blocks).join(scene_splits, "scene_id"))
    scenes_with_features = flat_scenes.join(
        features.select("scene_id").distinct(), "scene_id"
    )
    fire_blocks = blocks_with_fire(detections, scenes_with_features)
    examples = features.join(
        fire_blocks.withColumn("has_fire", F.lit(True)), BLOCK_KEYS, "left"
    )
    labelled = materialize(examples.fillna(False, subset="has_fire"))
    return train_and_score(labelled, "has_fire", BLOCK_STATISTICS, model_dir)


def score_fire_blocks(blocks: DataFrame, model_dir: str) -> DataFrame:
    """Score each block position of new scenes with the saved model."""
    model = Classifier.load(blocks.sparkSession, model_dir)
    return block_features(blocks).select(*BLOCK_KEYS, model.score().alias("score"))
