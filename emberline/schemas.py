"""Schemas of the input tables and of the logs that the jobs write."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


COORDINATES: Schema = {"latitude": "double", "longitude": "double"}

# Columns that a detection file must have for matching.
DETECTION_CORE: Schema = {**COORDINATES, "acq_date": "string", "acq_time": "int"}

DETECTIONS: Schema = {
    "detection_id": "bigint",
    "firms_sensor": "string",
    "country": "string",
    **DETECTION_CORE,
    "brightness": "double",
    "background": "double",
    "scan_km": "double",
    "track_km": "double",
    "platform": "string",
    "confidence": "string",
    "product_version": "string",
    "frp": "double",
    "daynight": "string",
    "hotspot_type": "int",
    "landed_at": "timestamp",
}

# Typed columns parsed from the yearly files. The brightness column's name varies by sensor.
ARCHIVE_READINGS: Schema = {
    **DETECTION_CORE,
    "brightness": "double",
    "bright_ti4": "double",
    "confidence": "string",
    "frp": "double",
}

# Run log schema. The "detecion_source" typo is kept for compatibility with existing logs.
LOG: Schema = {
    "latitude": "double",
    "longitude": "double",
    "firms_date": "string",
    "image_date": "string",
    "date_diff_hours": "double",
    "cloud_pct": "double",
    "thumbnail_file": "string",
    "satellite_image_source": "string",
    "detecion_source": "string",
}

FEATURES: Schema = {
    "row_order": "bigint",
    **LOG,
    "firms_sensor": "string",
    "country": "string",
}

NO_FIRE_LOG: Schema = {
    "latitude": "double",
    "longitude": "double",
    "image_date": "string",
    "thumbnail_file": "string",
    "satellite_image_source": "string",
    "country": "string",
    "firms_sensor": "string",
}

SCENES: Schema = {
    "scene_id": "bigint",
    "satellite": "string",
    "tile_code": "string",
    "properties": "struct<time_start:bigint,cloudy_pixel_percentage:double,cloud_cover:double>",
    "bands": "array<struct<id:string>>",
    "west": "double",
    "south": "double",
    "east": "double",
    "north": "double",
    "footprint": "array<struct<lon:double,lat:double>>",
    "grid_size": "int",
    "published_at": "timestamp",
}

BLOCKS: Schema = {
    "scene_id": "bigint",
    "band": "string",
    "block_x": "int",
    "block_y": "int",
    "samples": "array<int>",
}

FILE_LISTING: Schema = {
    "file_name": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}

TABLES: Mapping[str, Schema] = {
    "detections": DETECTIONS,
    "archive_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "header_line": "string",
        "fetched_at": "timestamp",
    },
    "archive_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
    "exclusion_points": {"point_id": "bigint", **COORDINATES},
    "satellites": {
        "satellite": "string",
        "mission_start": "date",
        "cloud_property": "string",
        "required_bands": "array<string>",
        "rgb_bands": "array<string>",
        "gain": "double",
        "bias": "double",
        "stretch_max": "double",
        "buffer_m": "int",
    },
    "scenes": SCENES,
    "scene_blocks": BLOCKS,
    "run_scenes": SCENES,
    "run_blocks": BLOCKS,
    "runs": {
        "run_id": "bigint",
        "run_dir": "string",
        "config_json": "string",
        "job_completed": "boolean",
    },
    "feature_log": {"log_id": "bigint", "run_id": "bigint", **LOG},
    "run_files": {"run_id": "bigint", **FILE_LISTING},
    "fire_features": FEATURES,
    "no_fire_log": {"negative_id": "bigint", **NO_FIRE_LOG},
}
