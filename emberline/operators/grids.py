"""Aggregate detections by grid cell and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.geo import has_valid_coordinates, grid_cell
from emberline.functions.numbers import nan_to_null
from emberline.functions.times import acquisition_day
from emberline.operators.detections import usable_detections
from emberline.operators.proximity import RADIUS_KM, keep_near_points
from emberline.session import materialize

CELL_KEYS = ["cell_y", "cell_x"]


def fire_density_grid(
    detections: DataFrame, resolutions: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Compute detection counts, fire days and total fire radiative power per grid cell, at each
    resolution (in cells per degree)."""
    resolution = F.col("cells_per_degree")
    return (
        usable_detections(detections, "frp")
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .groupBy(resolution, *grid_cell(resolution), "day")
        .agg(F.count("*").alias("detections"), F.sum(nan_to_null("frp")).alias("frp"))
        .groupBy(resolution, *CELL_KEYS)
        .agg(
            F.sum("detections").alias("detections"),
            F.count("*").alias("fire_days"),
            F.max("day").alias("last_day"),
            F.sum("frp").alias("total_frp"),
        )
    )


def find_busiest_cells(
    detections: DataFrame, min_share: float = 0.001, cells_per_degree: int = 10
) -> DataFrame:
    """Return counts for grid cells with at least ``min_share`` of all geolocated detections.

    The grid size bounds each task's shuffle output, so exact counts cost no more than a sketch.
    """
    counts = materialize(
        detections.filter(has_valid_coordinates())
        .groupBy(*grid_cell(cells_per_degree))
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total * min_share).withColumnRenamed(
        "count", "detections"
    )


def find_persistent_hotspots(
    detections: DataFrame,
    known_locations: DataFrame,
    min_months: int = 6,
    cells_per_degree: int = 100,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Find grid cells active in at least ``min_months`` months; flag those near known locations."""
    hotspots = materialize(
        usable_detections(detections)
        .groupBy(*grid_cell(cells_per_degree), F.trunc("day", "month"))
        .count()
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("active_months"), F.sum("count").alias("detections"))
        .filter(F.col("active_months") >= min_months)
    )
    centres = hotspots.selectExpr(
        *CELL_KEYS,
        f"(cell_y + 0.5D) / {cells_per_degree} AS latitude",
        f"(cell_x + 0.5D) / {cells_per_degree} AS longitude",
    )
    known_cells = keep_near_points(centres, known_locations, radius_km).selectExpr(
        *CELL_KEYS, "true AS listed"
    )
    return hotspots.join(known_cells, CELL_KEYS, "left").fillna(False)


def count_monthly_detections(detections: DataFrame, *group_keys: str) -> DataFrame:
    """Count detections by ``group_keys``, ``year`` and ``month``, excluding undated rows."""
    day = acquisition_day()
    monthly = detections.groupBy(
        *group_keys, F.year(day).alias("year"), F.month(day).alias("month")
    )
    return monthly.agg(F.count("*").alias("detections")).dropna(subset="year")


def fire_season_anomalies(detections: DataFrame, baseline_years: int = 5) -> DataFrame:
    """Compare monthly counts per country and sensor with that month's mean in preceding years."""
    group_keys = ["country", "firms_sensor"]
    group_window = Window.partitionBy(*group_keys)
    # Fill gaps: each group's first row also emits a zero count for every month in its year range.
    zero_fill_sql = """flatten(transform(sequence(year, last_year), y ->
        transform(sequence(1, 12), m -> struct(y AS year, m AS month, 0L AS detections))))"""
    baseline_window = (
        Window.partitionBy(*group_keys, "month")
        .orderBy("year")
        .rowsBetween(-baseline_years, -1)
    )
    return (
        count_monthly_detections(detections, *group_keys)
        .withColumn(
            "is_first", F.row_number().over(group_window.orderBy("year", "month")) == 1
        )
        .withColumn("last_year", F.max("year").over(group_window))
        .withColumn("zeros", F.expr(f"if(is_first, {zero_fill_sql}, array())"))
        .selectExpr(
            *group_keys, "inline(array_append(zeros, struct(year, month, detections)))"
        )
        .groupBy(*group_keys, "year", "month")
        .agg(F.sum("detections").alias("detections"))
        .withColumn("baseline", F.avg("detections").over(baseline_window))
        .withColumn("ratio", F.try_divide("detections", "baseline"))
    )
