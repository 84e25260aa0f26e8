"""Queries on distinct fires in the image dataset and the raw detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import fire_events, fires
from emberline.plans.detections import publish_fire_catalog
from emberline.session import new_workspace
from emberline.sources.tables import read_table, read_tables


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_features")


def _read_feature_locations(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    features = _read_features(spark, data_dir)
    return features.select(
        "row_order", "latitude", "longitude", "firms_date", *extra_columns
    )


def _read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def assign_fire_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day and sequential fire ID for each dataset row."""
    return fires.assign_fire_ids(_read_feature_locations(spark, data_dir)).select(
        "row_order", "day", "fire_id"
    )


def fire_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one world map point per fire in the dataset."""
    clustered = fires.group_into_fires(
        _read_feature_locations(spark, data_dir, "country")
    )
    return fires.fire_map_points(fires.number_fires(clustered))


def country_fire_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare images and distinct fires per country, as counts and percentages."""
    clustered = fires.group_into_fires(
        _read_feature_locations(spark, data_dir, "country")
    )
    return fires.country_shares(fires.country_total_vs_unique(clustered))


def unique_fire_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report breakdowns for both distinct fires and images."""
    return fires.unique_fire_profile(_read_features(spark, data_dir))


def best_image_per_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best image of each fire by cloud cover and time lag."""
    return fires.best_image_per_fire(_read_features(spark, data_dir))


def fire_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct fires across a range of clustering distances."""
    return fires.fire_radius_sweep(_read_features(spark, data_dir))


def daily_fire_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all detections into a daily fire catalog, then write and return it."""
    return publish_fire_catalog(
        _read_detections(spark, data_dir), new_workspace(spark, "fires")
    )


def multi_day_fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link fires across consecutive days so that a multi-day fire counts as one event."""
    return fire_events.multi_day_fire_events(_read_detections(spark, data_dir))


def fire_event_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the newly burned area and extent of each multi-day fire per day."""
    return fire_events.fire_event_growth(_read_detections(spark, data_dir))


def cross_border_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fires that would be double-counted by runs for two countries."""
    return fire_events.cross_border_fires(_read_detections(spark, data_dir))


def fire_imagery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of daily fires with at least one image, by country and year."""
    return fire_events.fire_imagery_coverage(
        *read_tables(spark, data_dir, "detections", "scenes")
    )


def fire_perimeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boundary, area and perimeter of each daily fire."""
    return fire_events.fire_perimeters(_read_detections(spark, data_dir))
