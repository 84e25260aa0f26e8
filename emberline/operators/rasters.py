"""Read stored pixels at matched points to produce windows, thumbnails and band ratios.

A *match* is a point with the ``satellite``, ``scene_id``, bounding box and ``grid_size`` of its
scene. Matches are read more than once, so materialize them first. Chips are cropped per tile:
matches of the same fire overlap the same blocks, which are shuffled once per tile rather than
once per match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import lookup, lookup_profile, with_column_once
from emberline.functions.geo import buffer_bounds, has_valid_coordinates
from emberline.functions.pixels import (
    block_index,
    display_level,
    is_within_grid,
    pixel_x,
    pixel_y,
)
from emberline.kernels.chips import (
    BLOCK_SIDE,
    CHANNELS,
    ThumbnailRenderer,
    crop_windows,
)
from emberline.operators.blocks import (
    BLOCK_KEYS,
    TILE_KEYS,
    assign_tiles,
    fetch_tile_blocks,
    fetch_blocks,
    select_bands,
    select_satellite_scenes,
    stack_scenes,
)
from emberline.operators.grouping import extend_schema, map_groups
from emberline.operators.pruning import prefilter
from emberline.profiles import DEFAULT_BUFFER_M, SENTINEL_2, Satellite

CHANNEL_SUMS = [f"{channel}_sum" for channel in CHANNELS]

# Sentinel-2 red, near-infrared and short-wave infrared bands.
BURN_BANDS = {"red": "B4", "nir": "B8", "swir": "B12"}


def chip_bounds(features: DataFrame, satellites: Sequence[Satellite]) -> DataFrame:
    """Return the buffer radius and bounding box of each image with valid coordinates."""
    radius = lookup(
        "satellite_image_source", {sat.name: sat.buffer_m for sat in satellites}
    )
    return (
        features.filter(has_valid_coordinates())
        .withColumn("buffer_m", F.coalesce(radius, F.lit(DEFAULT_BUFFER_M)))
        .withColumn("chip", buffer_bounds(F.col("buffer_m")))
        .select("row_order", "buffer_m", "chip.*")
    )


def rgb_bands(satellites: Sequence[Satellite]) -> dict[str, Column]:
    """Map each colour channel to its band name for the row's satellite."""
    bands = lookup_profile(satellites, lambda sat: F.lit(list(sat.rgb_bands)))
    bands = bands.cast("array<string>")
    return {channel: F.get(bands, index) for index, channel in enumerate(CHANNELS)}


def display_settings(satellites: Sequence[Satellite]) -> dict[str, Column]:
    """Look up the ``gain``, ``bias`` and ``stretch_max`` of each row's satellite."""
    return {
        "gain": lookup_profile(satellites, lambda sat: float(sat.gain)),
        "bias": lookup_profile(satellites, lambda sat: float(sat.bias)),
        "stretch_max": lookup_profile(satellites, lambda sat: float(sat.stretch_max)),
    }


def display_bands(satellites: Sequence[Satellite]) -> set[str]:
    """Return the union of the satellites' RGB bands."""
    return {band for sat in satellites for band in sat.rgb_bands}


def stretch_rgb(
    blocks: DataFrame, scenes: DataFrame, satellites: Sequence[Satellite]
) -> DataFrame:
    """Convert samples to display levels at each block position that has all three RGB bands."""
    stacked = stack_scenes(
        blocks, select_satellite_scenes(scenes, satellites), display_bands(satellites)
    )
    settings = display_settings(satellites)
    levels = (
        F.transform(channel, lambda v: display_level(v, *map(F.col, settings))).alias(
            channel
        )
        for channel in CHANNELS
    )
    return (
        select_bands(stacked, rgb_bands(satellites))
        .withColumns(settings)
        .select(*BLOCK_KEYS, *levels)
    )


def with_chip_window(matches: DataFrame, buffer_m: Column) -> DataFrame:
    """Add the ``chip`` bounds, their pixel coordinates and the window clipped to the grid."""
    edges = {
        "centre_x": pixel_x(),
        "west_x": pixel_x("chip.west"),
        "east_x": pixel_x("chip.east"),
        "north_y": pixel_y("chip.north"),
        "south_y": pixel_y("chip.south"),
    }
    # Pixel x increases eastward and wraps around the globe, so it is very large just west of
    # the scene.
    return (
        matches.withColumn("chip", buffer_bounds(buffer_m))
        .withColumns(edges)
        .selectExpr(
            "*",
            "int(if(west_x > centre_x, 0, west_x)) AS x_min",
            "int(if(north_y < 0, 0, north_y)) AS y_min",
            "int(if(east_x >= grid_size OR east_x < centre_x, grid_size - 1, east_x)) AS x_max",
            "int(if(south_y >= grid_size, grid_size - 1, south_y)) AS y_max",
        )
    )


def _explode_window_blocks(windows: DataFrame, wrap: bool = False) -> DataFrame:
    """Explode each window into one row per overlapping block. With ``wrap``, include the blocks
    where the chip wraps around to the opposite edge of a global scene."""

    def block_range_expr(first: str, last: str) -> str:
        blocks = (
            f"sequence(int({first} div {BLOCK_SIDE}), int(({last}) div {BLOCK_SIDE}))"
        )
        return f"if({first} <= {last}, {blocks}, array())"

    x_blocks = block_range_expr("x_min", "x_max")
    if wrap:
        sides = block_range_expr("west_x", "grid_size - 1"), block_range_expr(
            "0", "least(east_x, grid_size - 1)"
        )
        x_blocks = f"if(west_x > east_x, array_union({', '.join(sides)}), {x_blocks})"
    return windows.selectExpr("*", f"explode({x_blocks}) AS block_x").selectExpr(
        "*", f"explode({block_range_expr('y_min', 'y_max')}) AS block_y"
    )


def _prefilter_by_stored_scene(matches: DataFrame, blocks: DataFrame) -> DataFrame:
    return prefilter(matches, blocks.select("scene_id"))


def _build_tiled_windows(
    matches: DataFrame, blocks: DataFrame, keys: Sequence[str], buffer_m: Column
) -> DataFrame:
    windows = with_chip_window(_prefilter_by_stored_scene(matches, blocks), buffer_m)
    # Evaluate separately, or Spark would inline the chip's trigonometry at every use of the window.
    flagged = with_column_once(
        windows, "_usable", F.expr("x_min <= x_max AND y_min <= y_max")
    )
    return assign_tiles(flagged.filter("_usable"), keys)


def crop_chips(
    matches: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    buffer_m: int = DEFAULT_BUFFER_M,
) -> DataFrame:
    """Return the chip window's raw ``samples`` in row-major order, per match and stored band."""
    windows = _build_tiled_windows(matches, blocks, keys, F.lit(buffer_m))
    extent_exprs = [
        "x_min",
        "y_min",
        "x_max - x_min + 1 AS width",
        "y_max - y_min + 1 AS height",
    ]
    stacks = fetch_tile_blocks(_explode_window_blocks(windows), blocks)
    tiles = windows.selectExpr(*keys, *TILE_KEYS, *extent_exprs).unionByName(
        stacks, allowMissingColumns=True
    )
    window_cols = ["scene_id", "x_min", "y_min", "width", "height"]
    schema = extend_schema(
        tiles.select(*keys, *window_cols), "band string, samples array<int>"
    )
    cropped = map_groups(
        tiles, TILE_KEYS, partial(crop_windows, keep=[*keys, *window_cols]), schema
    )
    return cropped.select(*keys, "band", *window_cols, "samples")


def render_thumbnails(
    matches: DataFrame,
    blocks: DataFrame,
    satellites: Sequence[Satellite],
    keys: Sequence[str],
    size: int | Column,
    carry: Sequence[str] = (),
    folder: str | None = None,
    buffer_m: Column | None = None,
    unwritten: bool = False,
) -> DataFrame:
    """Render each match's chip as a ``size`` x ``size`` RGB image by nearest-neighbour resampling.

    Returns the ``keys``, the ``carry`` columns, the channel sums and the ``png`` of each rendered
    match. Matches with no chip or with a required sample missing are dropped. The chip radius is
    ``buffer_m``, which defaults to the satellite's.

    If a fully qualified ``folder`` is given, evaluating the result writes each image there under
    the match's ``file_name`` instead of returning it. Failed writes are dropped too, unless
    ``unwritten`` is set, in which case they are returned with ``written`` set to false.
    """
    if buffer_m is None:
        buffer_m = lookup_profile(satellites, lambda sat: sat.buffer_m)
    windows = _build_tiled_windows(matches, blocks, keys, buffer_m)
    keep_cols = [*keys, *carry]
    file_name = F.col("file_name") if folder else F.lit("")
    settings = {
        "file_name": file_name,
        "cells": F.lit(size),
        **display_settings(satellites),
    }
    columns = dict.fromkeys([*keep_cols, *TILE_KEYS, *ThumbnailRenderer.SETTINGS])
    requests = windows.withColumns(settings).select(*columns)

    required_blocks = _explode_window_blocks(windows, wrap=True)
    stacks = fetch_tile_blocks(
        required_blocks, blocks, display_bands(satellites), carry=["satellite"]
    )
    channels = select_bands(stacks, rgb_bands(satellites))
    tiles = requests.unionByName(channels, allowMissingColumns=True)
    result_field = "written boolean" if folder else "png binary"
    extra_fields = ", ".join(
        [*(f"{name} bigint" for name in CHANNEL_SUMS), result_field]
    )
    schema = extend_schema(tiles.select(*keep_cols), extra_fields)
    rendered = map_groups(
        tiles, TILE_KEYS, ThumbnailRenderer(keep_cols, folder), schema
    )
    return (
        rendered.filter("written").drop("written")
        if folder and not unwritten
        else rendered
    )


def with_thumbnail_outcome(
    matches: DataFrame, rendered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``ok`` flag and the channel sums (null if rendering failed) to every match."""
    outcome = rendered.select(*keys, *CHANNEL_SUMS)
    return matches.join(outcome, list(keys), "left").withColumn(
        "ok", F.isnotnull("red_sum")
    )


def missing_block_plan(
    matches: DataFrame, blocks: DataFrame, satellite: Satellite = SENTINEL_2
) -> DataFrame:
    """List required blocks that are missing an RGB band, with the number of matches needing each.

    Only the block keys are read, never the samples.
    """
    bands = sorted(satellite.rgb_bands)
    required_blocks = (
        _explode_window_blocks(with_chip_window(matches, F.lit(satellite.buffer_m)))
        .groupBy(*BLOCK_KEYS)
        .agg(F.count("*").alias("waiting_matches"))
    )
    stored_bands = (
        blocks.filter(F.col("band").isin(bands))
        .groupBy(*BLOCK_KEYS)
        .agg(
            F.array(*(F.when(F.bool_or(F.col("band") == b), b) for b in bands)).alias(
                "stored"
            )
        )
    )
    missing_bands = F.array_except(F.lit(bands), F.coalesce("stored", F.array()))
    return (
        required_blocks.join(stored_bands, BLOCK_KEYS, "left")
        .select(*BLOCK_KEYS, missing_bands.alias("missing_bands"), "waiting_matches")
        .filter("size(missing_bands) > 0")
    )


def burn_ratios(
    matches: DataFrame, blocks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the normalised burn ratio (NBR) and NDVI at each Sentinel-2 match's pixel."""
    pixel_coords = {"pixel_x": pixel_x(), "pixel_y": pixel_y()}
    pixels = _prefilter_by_stored_scene(matches, blocks).withColumns(pixel_coords)
    valid_pixels = pixels.filter(
        is_within_grid("pixel_x") & is_within_grid("pixel_y")
    ).select(
        *keys,
        "scene_id",
        F.expr("int(pixel_x) AS pixel_x"),
        F.expr("int(pixel_y) AS pixel_y"),
        block_index("pixel_x").alias("block_x"),
        block_index("pixel_y").alias("block_y"),
    )
    sample_index = F.expr(
        f"pixel_y % {BLOCK_SIDE} * {BLOCK_SIDE} + pixel_x % {BLOCK_SIDE}"
    )
    return (
        select_bands(
            fetch_blocks(valid_pixels, blocks, BURN_BANDS.values()), BURN_BANDS
        )
        .withColumns(
            {name: F.get(name, sample_index).cast("double") for name in BURN_BANDS}
        )
        .dropna(subset=list(BURN_BANDS))
        .selectExpr(
            *keys,
            "scene_id",
            "pixel_x",
            "pixel_y",
            "try_divide(nir - swir, nir + swir) AS burn_ratio",
            "try_divide(nir - red, nir + red) AS vegetation_ratio",
        )
    )
