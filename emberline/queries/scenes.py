"""Queries on the scene catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import scenes as operators
from emberline.plans.catalog import SceneStore, publish_flat_catalog
from emberline.queries._inputs import INITIAL_LOAD_CUTOFF
from emberline.session import new_workspace
from emberline.sources import tables


def _read_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_scenes(spark, f"{data_dir}/scenes.parquet")


def flatten_scene_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog as a flat table with precomputed cloud and band checks."""
    satellites = tables.read_satellites(spark, data_dir)
    output_dir = new_workspace(spark, "catalog")
    return publish_flat_catalog(
        _read_scenes(spark, data_dir), output_dir, satellites
    ).drop(*operators.BOX_COLUMNS)


def upsert_scene_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial scenes, upsert later ones and return each acquisition's current version."""
    scenes = _read_scenes(spark, data_dir)
    is_initial_load = F.col("published_at") < INITIAL_LOAD_CUTOFF
    store = SceneStore(spark, new_workspace(spark, "scenes"))
    store.merge(scenes.filter(is_initial_load))
    store.merge(scenes.filter(~is_initial_load))
    return store.read().select(
        *operators.ACQUISITION_KEYS, "scene_id", "published_at", "replaced_ids"
    )


def scene_usability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scenes that pass the cloud filter and band checks, per satellite and year."""
    satellites = tables.read_satellites(spark, data_dir)
    return operators.scene_usability(_read_scenes(spark, data_dir), satellites)


def scene_revisit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revisit intervals between clear scenes for each ground tile."""
    satellites = tables.read_satellites(spark, data_dir)
    return operators.scene_revisit_gaps(_read_scenes(spark, data_dir), satellites)
