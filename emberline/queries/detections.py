"""Queries that prepare and summarise raw detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.numbers import replace_nan_with_null
from emberline.operators import detections as operators
from emberline.operators import grids, proximity
from emberline.operators.runs import SOURCE_KEYS
from emberline.plans import detections as plans
from emberline.profiles import LANDSAT_8
from emberline.queries._inputs import INITIAL_LOAD_CUTOFF, export_table_csv
from emberline.schemas import DETECTION_CORE
from emberline.session import new_workspace
from emberline.sources import csv_tables
from emberline.sources.files import Storage
from emberline.sources.tables import read_table, read_tables


def _read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def filter_detections_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a CSV export of the detections to the default sector; return the rows written."""
    csv_path = export_table_csv(spark, data_dir, "detections")
    sector = plans.extract_sector(spark, csv_path, new_workspace(spark, "sector"))
    return csv_tables.scan_detections(spark, sector.path).select(
        "detection_id", *SOURCE_KEYS, *DETECTION_CORE, "brightness", "confidence", "frp"
    )


def hourly_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly detection distributions across sensors, using one CSV table per sensor."""
    csv_dir = new_workspace(spark, "sensors")
    csv_tables.write_csv(
        _read_detections(spark, data_dir), csv_dir, by=["firms_sensor"]
    )
    return plans.compare_sensor_hours(
        spark, Storage(spark).partitions(csv_dir, "firms_sensor")
    )


def validate_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined detections; return their timestamps and validation results."""
    output_dir = new_workspace(spark, "validated")
    validated = plans.validate_detections(
        _read_detections(spark, data_dir), output_dir
    ).judged
    return validated.select("detection_id", "detected_at", "verdict")


def upsert_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial detections, upsert later arrivals and return the stored observations."""
    detections = _read_detections(spark, data_dir)
    is_initial_load = F.col("landed_at") < INITIAL_LOAD_CUTOFF
    store = plans.DetectionStore(spark, new_workspace(spark, "observations"))
    store.merge(detections.filter(is_initial_load))
    store.merge(detections.filter(~is_initial_load))
    value_columns = ["detection_id", "country", "frp", "product_version"]
    return replace_nan_with_null(
        store.read().select(
            *operators.OBSERVATION_KEYS, *value_columns, "deliveries", "first_landed_at"
        )
    )


def index_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each source's detections since the landsat-8 launch, newest first."""
    detections = _read_detections(spark, data_dir).select(
        "detection_id", *SOURCE_KEYS, "acq_date", "acq_time"
    )
    work_lists, _ = plans.prepare_work_lists(detections, LANDSAT_8.name)
    return work_lists.select(
        "detection_id", *SOURCE_KEYS, "point_idx", "acq_date", "acq_time"
    )


def exclude_near_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out detections within 3 km of an exclusion point, such as a flare or volcano."""
    detections, exclusion_points = read_tables(
        spark, data_dir, "detections", "exclusion_points"
    )
    projected = detections.select("detection_id", *SOURCE_KEYS, *DETECTION_CORE)
    filtered, _ = plans.exclude_places(projected, exclusion_points)
    return filtered.select("detection_id", *SOURCE_KEYS, "acq_date", "acq_time")


def cross_sensor_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each MODIS detection to VIIRS detections within 3 km and ten hours."""
    return proximity.cross_sensor_confirmation(_read_detections(spark, data_dir))


def fire_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per grid cell at three zoom levels."""
    return grids.fire_density_grid(_read_detections(spark, data_dir))


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exclusion list candidates: locations with detections in at least six months."""
    detections, exclusion_points = read_tables(
        spark, data_dir, "detections", "exclusion_points"
    )
    return grids.find_persistent_hotspots(detections, exclusion_points)


def fire_season_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's monthly detections with the same month of the previous five years."""
    return grids.fire_season_anomalies(_read_detections(spark, data_dir))


def approx_burning_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct burned grid cells per country and year from stored sketches."""
    return plans.append_fire_cell_sketches(
        _read_detections(spark, data_dir), new_workspace(spark, "sketches")
    )


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: grid cells with at least 0.1% of all detections."""
    heavy_hitters = grids.find_busiest_cells(_read_detections(spark, data_dir))
    return heavy_hitters.withColumnRenamed("detections", "estimated_detections")
