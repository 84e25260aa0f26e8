"""Queries that read raster data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.columns import lookup_profile, with_column_once
from emberline.functions.geo import buffer_bounds
from emberline.operators import burns, chips, footprints, imagery, rasters, sketches
from emberline.operators.blocks import filter_blocks_by_position
from emberline.operators.detections import is_in_mission, usable_detections
from emberline.operators.matching import match_scenes
from emberline.operators.pruning import prefilter
from emberline.operators.scene_join import explode_satellites
from emberline.plans.bulk_runs import match_every_satellite, render_every_satellite
from emberline.plans.campaign import run_campaign
from emberline.plans.match_runs import run_match
from emberline.plans.mosaic_runs import collect_mosaics, fill_thumbnails
from emberline.plans.previews import build_overviews, write_previews
from emberline.plans.sensor_audit import audit_sensors
from emberline.profiles import SENTINEL_2
from emberline.queries._inputs import ALL_SATELLITES_SETTINGS
from emberline.session import materialize, new_workspace, run_concurrently
from emberline.settings import MatchSettings
from emberline.sources.tables import (
    read_satellites,
    read_table,
    read_tables,
    write_table,
)


def _read_input_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "detections", "scenes", "scene_blocks")


def _read_imagery_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "scene_blocks", "scenes")


def _match_with_defaults(detections: DataFrame, scenes: DataFrame) -> DataFrame:
    """Match scenes with default settings, skipping the indexing that only thumbnail names need."""
    points = usable_detections(detections).filter(is_in_mission([SENTINEL_2]))
    return match_scenes(points, scenes, [SENTINEL_2])


def _match_all_satellites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches for every satellite, with its ``buffer_m`` and without thumbnail names."""
    detections, scenes = read_tables(spark, data_dir, "detections", "scenes")
    satellites = read_satellites(spark, data_dir)
    points = explode_satellites(usable_detections(detections), satellites)
    matches = match_scenes(
        points.filter(is_in_mission(satellites)),
        scenes,
        satellites,
        ALL_SATELLITES_SETTINGS,
    )
    buffer_m = lookup_profile(satellites, lambda satellite: satellite.buffer_m).cast(
        "int"
    )
    return materialize(matches.withColumn("buffer_m", buffer_m))


def collect_fire_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match scenes and write PNG thumbnails; return each match's status and channel sums."""
    detections, scenes, blocks = _read_input_tables(spark, data_dir)
    run = run_match(detections, scenes, new_workspace(spark, "run"), blocks=blocks)
    outcome_columns = ["thumbnail_file", "ok", *rasters.CHANNEL_SUMS]
    return run.matches.select("detection_id", "scene_id", *outcome_columns)


def detections_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a file-based campaign end to end; return image and fire counts per country."""
    output_dir = new_workspace(spark, "campaign")
    return run_campaign(
        *_read_input_tables(spark, data_dir), output_dir, MatchSettings(thumb_size=256)
    )


def render_all_satellite_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render PNG thumbnails for each satellite using its own radius, bands and stretch."""
    satellites = read_satellites(spark, data_dir)
    images, _ = render_every_satellite(
        *_read_input_tables(spark, data_dir), ALL_SATELLITES_SETTINGS, satellites
    )
    return images


def mosaic_fire_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build mosaic thumbnails per satellite; return each match's source scenes and channel sums."""
    output_dir = new_workspace(spark, "mosaics")
    satellites = read_satellites(spark, data_dir)
    return collect_mosaics(
        *_read_input_tables(spark, data_dir),
        output_dir,
        ALL_SATELLITES_SETTINGS,
        satellites,
    ).select(
        *("satellite", "thumbnail_file", "detection_id", "scene_id"),
        *("source_ids", "source_cells", "filled_cells", *rasters.CHANNEL_SUMS),
    )


def fill_edge_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run standard matching, backfill failed thumbnails with mosaics and return their sources."""
    (detections, scenes, blocks), run_dir = _read_input_tables(
        spark, data_dir
    ), new_workspace(spark, "run")
    run_match(detections, scenes, run_dir, MatchSettings(thumb_size=256), blocks)
    return fill_thumbnails(scenes, blocks, run_dir).drop("written")


def build_scene_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an overview pyramid of all scenes, halving the resolution at each level."""
    return build_overviews(
        *_read_imagery_tables(spark, data_dir), new_workspace(spark, "overviews")
    )


def render_wide_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a preview of the 30 km around each match from the overviews; return its mean values."""
    detections, scenes, blocks = _read_input_tables(spark, data_dir)
    output_dir = new_workspace(spark, "previews")
    satellites = read_satellites(spark, data_dir)
    matches, overviews = run_concurrently(
        spark,
        lambda: match_every_satellite(
            detections, scenes, ALL_SATELLITES_SETTINGS, satellites
        ),
        lambda: build_scene_overviews(spark, data_dir),
    )
    return write_previews(matches, blocks, overviews, output_dir, satellites).drop(
        "written"
    )


def chip_imaged_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chip coverage by the scene's bounding box and footprint for every satellite match."""
    matches = _match_all_satellites(spark, data_dir)
    key_columns = ["satellite", "detection_id", "image_rank"]
    scenes = read_table(spark, data_dir, "scenes")
    return footprints.imaged_shares(matches, scenes, key_columns, F.col("buffer_m"))


def extract_chip_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the blocks that overlap any matched chip to a table sufficient to render the chips."""
    bounds = buffer_bounds(F.col("buffer_m"))
    output_path = new_workspace(spark, "chip-blocks")
    blocks = read_table(spark, data_dir, "scene_blocks")
    matches = prefilter(
        _match_all_satellites(spark, data_dir), blocks.select("scene_id")
    )
    chip_requests = with_column_once(matches, "chip", bounds).dropna(subset="chip")
    block_spans = chips.with_block_spans(
        chip_requests.withColumn("pixels", F.col("grid_size"))
    )
    write_table(
        filter_blocks_by_position(blocks, chips.each_block(block_spans)), output_path
    )
    return spark.read.parquet(output_path)


def chip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geographic bounding box of each image in the dataset."""
    features = read_table(spark, data_dir, "fire_features")
    return rasters.chip_bounds(features, read_satellites(spark, data_dir))


def crop_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw samples around each matched detection, per band."""
    detections, scenes, blocks = _read_input_tables(spark, data_dir)
    return rasters.crop_chips(
        materialize(_match_with_defaults(detections, scenes)), blocks, ["detection_id"]
    )


def missing_block_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the blocks that must be fetched to render every matched detection."""
    detections, scenes, blocks = _read_input_tables(spark, data_dir)
    return rasters.missing_block_plan(_match_with_defaults(detections, scenes), blocks)


def burn_ratio_at_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the burn and vegetation indices at each matched detection's pixel."""
    detections, scenes, blocks = _read_input_tables(spark, data_dir)
    return rasters.burn_ratios(
        materialize(_match_with_defaults(detections, scenes)), blocks, ["detection_id"]
    )


def stretch_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all stored blocks to contrast-stretched RGB for display."""
    return rasters.stretch_rgb(
        *_read_imagery_tables(spark, data_dir), read_satellites(spark, data_dir)
    )


def burn_scars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of burned pixels in the stored sentinel-2 imagery."""
    return imagery.find_burn_scars(*_read_imagery_tables(spark, data_dir))


def burn_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's decrease in burn ratio from imagery taken 30 to 420 days earlier."""
    return burns.burn_severity(*_read_imagery_tables(spark, data_dir))


def scar_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the undetected burn scars; return each sensor's detection rate by scar size."""
    detections, scenes, blocks = _read_input_tables(spark, data_dir)
    return audit_sensors(
        blocks, scenes, detections, new_workspace(spark, "sensor-audit")
    )


def yearly_median_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a largely cloud-free median composite for each tile and year."""
    return imagery.yearly_median_composite(*_read_imagery_tables(spark, data_dir))


def approx_stretch_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each band's contrast stretch limits and how much the fixed stretch clips."""
    return sketches.stretch_limits(
        *_read_imagery_tables(spark, data_dir), read_satellites(spark, data_dir)
    )
