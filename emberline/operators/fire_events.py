"""Cluster raw detections into daily fires and multi-day events, and compute fire perimeters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.geo import EARTH_RADIUS_KM, haversine_km, grid_cell, sphere_xyz
from emberline.functions.numbers import nan_to_null
from emberline.kernels.hulls import outer_corners, outlines
from emberline.operators.clustering import cluster_points
from emberline.operators.detections import is_in_mission, usable_detections
from emberline.operators.fires import LINK_KM
from emberline.operators.grouping import map_groups
from emberline.operators.matching import match_scenes
from emberline.session import materialize_lookup, materialize
from emberline.settings import MatchSettings

# Nadir pixel sizes in km, used as defaults for detections that report no size.
MODIS_PIXEL_KM, VIIRS_PIXEL_KM = 1.0, 0.375


def cluster_detections(
    points: DataFrame, max_km: float = LINK_KM, day_gap: int = 0
) -> DataFrame:
    """Cluster usable detections into fires, adding each fire's minimum id as ``first_id``.

    With a ``day_gap`` of 1, fires on consecutive days are merged into multi-day events.
    """
    return cluster_points(points, "detection_id", max_km, F.unix_date("day"), day_gap)


def daily_fire_catalog(detections: DataFrame, max_km: float = LINK_KM) -> DataFrame:
    """Return each daily fire's first reported location, size, time span and peak power (FRP)."""
    points = usable_detections(detections, "country", "firms_sensor", "frp")
    location_columns = ["latitude", "longitude", "country"]
    return (
        cluster_detections(points, max_km)
        .groupBy(F.col("first_id").alias("first_detection_id"), "day")
        .agg(
            *(F.min_by(name, "detection_id").alias(name) for name in location_columns),
            F.count("*").alias("detections"),
            F.count_distinct("firms_sensor").alias("sensors"),
            F.timestamp_millis(F.min("time_ms")).alias("first_seen"),
            F.timestamp_millis(F.max("time_ms")).alias("last_seen"),
            F.max(nan_to_null("frp")).alias("max_frp"),
        )
    )


def multi_day_fire_events(detections: DataFrame, max_km: float = LINK_KM) -> DataFrame:
    """Return one row per event with its date range, detection count and countries."""
    points = usable_detections(detections, "country").drop("time_ms")
    return (
        cluster_detections(points, max_km, day_gap=1)
        .groupBy(F.col("first_id").alias("event_id"))
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("detections"),
            F.sort_array(F.collect_set("country")).alias("countries"),
        )
    )


def fire_event_growth(
    detections: DataFrame, max_km: float = LINK_KM, cells_per_degree: int = 100
) -> DataFrame:
    """Compute the daily growth of each multi-day event: the number of new grid cells and the
    running maximum distance from its earliest detection."""
    clustered = materialize(
        cluster_detections(usable_detections(detections), max_km, day_gap=1)
    )
    origins = (
        clustered.groupBy("first_id")
        .agg(
            F.expr("min(struct(time_ms, detection_id, latitude, longitude)) AS origin"),
            F.expr("max(day) > min(day) AS lasts"),
        )
        .filter("lasts")
        .selectExpr(
            "first_id",
            "origin.latitude AS origin_lat",
            "origin.longitude AS origin_lon",
        )
    )
    distance = haversine_km("origin_lat", "origin_lon", "latitude", "longitude")
    event_id = F.col("first_id").alias("event_id")
    # Count cells separately from the join so a large event's cells are spread across all tasks.
    new_cell_counts = (
        clustered.groupBy(event_id, *grid_cell(cells_per_degree))
        .agg(F.min("day").alias("day"))
        .groupBy("event_id", "day")
        .agg(F.count("*").alias("new_cells"))
    )
    # Each window partition has only one row per day, regardless of event size.
    cumulative_window = Window.partitionBy("event_id").orderBy("day")
    return (
        clustered.join(materialize_lookup(origins), "first_id")
        .groupBy(event_id, "day")
        .agg(F.count("*").alias("detections"), F.max(distance).alias("farthest_km"))
        .join(new_cell_counts.hint("merge"), ["event_id", "day"], "left")
        .fillna(0, "new_cells")
        .withColumn("total_cells", F.sum("new_cells").over(cumulative_window))
        .withColumn("reach_km", F.max("farthest_km").over(cumulative_window))
        .drop("farthest_km")
    )


def cross_border_fires(detections: DataFrame, max_km: float = LINK_KM) -> DataFrame:
    """Count shared daily fires, and their detections in each country, by year and country pair."""
    points = usable_detections(detections, "country").drop("time_ms")
    return (
        cluster_detections(points, max_km)
        .groupBy("first_id", F.year("day").alias("year"), "country")
        .count()
        .groupBy("first_id", "year")
        .agg(F.expr("sort_array(collect_list(struct(country, count))) AS countries"))
        .filter("size(countries) > 1")
        .selectExpr("year", "countries", "posexplode(countries) AS (position, a)")
        .selectExpr(
            "year", "a", "explode(slice(countries, position + 2, size(countries))) AS b"
        )
        .groupBy(
            "year", F.expr("a.country AS country_a"), F.expr("b.country AS country_b")
        )
        .agg(
            F.count("*").alias("shared_fires"),
            F.sum("a.count").alias("detections_a"),
            F.sum("b.count").alias("detections_b"),
        )
    )


def fire_imagery_coverage(
    detections: DataFrame,
    scenes: DataFrame,
    settings: MatchSettings = MatchSettings(),
    max_km: float = LINK_KM,
) -> DataFrame:
    """Count daily fires, and those a run would match to an image, by country and year."""
    satellites = [settings.profile()]
    points = usable_detections(detections, "country").filter(is_in_mission(satellites))
    clustered = cluster_detections(points, max_km)
    matches = match_scenes(clustered, scenes, satellites, settings)
    return (
        clustered.filter("detection_id = first_id")
        .join(matches.groupBy("first_id").count(), "first_id", "left")
        .groupBy("country", F.year("day").alias("year"))
        .agg(
            F.expr("count(*) AS fires"),
            F.expr("count(count) AS imaged_fires"),
            F.expr("sum(coalesce(count, 0)) AS images"),
        )
        .withColumn("imaged_share", F.expr("imaged_fires / fires"))
    )


def fire_perimeters(detections: DataFrame, max_km: float = LINK_KM) -> DataFrame:
    """Compute the convex hull (``outline``), area and perimeter of each daily fire's pixels.

    A pixel measures ``scan_km`` (west to east) by ``track_km``, so even a single detection has an
    area. The hull includes unburned concavities, so the area is an upper estimate. Each task
    reduces its pixels to hull vertices before the shuffle to limit shuffle size for large fires.
    """
    points = usable_detections(detections, "firms_sensor", "scan_km", "track_km")
    nadir_km = F.when(F.col("firms_sensor") == "modis", MODIS_PIXEL_KM).otherwise(
        VIIRS_PIXEL_KM
    )
    angular_sizes = (
        (
            F.when((km > 0) & (km < math.inf), km).otherwise(nadir_km) / EARTH_RADIUS_KM
        ).alias(name)
        for name, km in (("width", F.col("scan_km")), ("height", F.col("track_km")))
    )
    with_sizes = points.select(
        "detection_id", "latitude", "longitude", "day", *angular_sizes
    )
    pixels = cluster_detections(with_sizes, max_km).withColumns(
        dict(zip("xyz", sphere_xyz(1.0)))
    )
    key_ddl = "first_id bigint, day date"
    vertices = pixels.select("first_id", "day", *"xyz", "width", "height").mapInArrow(
        outer_corners, f"{key_ddl}, x double, y double, z double"
    )
    schema = f"{key_ddl}, outline array<struct<lon:double,lat:double>>, area double, perimeter double"
    return map_groups(vertices, ["first_id"], outlines, schema).select(
        F.col("first_id").alias("first_detection_id"),
        "day",
        "outline",
        (F.col("area") * EARTH_RADIUS_KM**2).alias("area_km2"),
        (F.col("perimeter") * EARTH_RADIUS_KM).alias("perimeter_km"),
    )
