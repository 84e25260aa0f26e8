"""Derive burn scars and cloud-free composites from all stored imagery."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import utc_day
from emberline.kernels.blocks import burned_patches, stack_medians
from emberline.kernels.chips import BLOCK_SIDE
from emberline.operators.blocks import (
    BLOCK_KEYS,
    select_bands,
    get_block_positions,
    select_satellite_scenes,
    stack_blocks,
    stack_scenes,
)
from emberline.operators.components import connected_components, replace_by_root
from emberline.operators.grouping import extend_schema, map_groups
from emberline.operators.rasters import BURN_BANDS
from emberline.operators.scenes import filter_cloud, flatten_scenes
from emberline.profiles import SENTINEL_2, Satellite
from emberline.session import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_with_count,
)
from emberline.settings import CLOUD_LIMIT

# Maximum blocks per position and year for an in-memory median in one task (about 10 MB of samples).
TASK_STACK = 10_000

INFRARED_BANDS = {name: BURN_BANDS[name] for name in ("nir", "swir")}

_POSITION_KEYS = ["tile_code", "year", "block_x", "block_y"]
_STACK_KEYS = ["tile_code", "year", "band", "block_x", "block_y"]

_PATCH_SCHEMA = """scene_id bigint, block_x int, block_y int, first_y int, first_x int, pixels bigint,
    x_min int, x_max int, y_max int, west int, east int, north int, south int, mask array<int>"""


def find_burn_scars(blocks: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return the first pixel, size and extent of each 4-connected burn scar in Sentinel-2 scenes.

    A pixel is burned if its SWIR reflectance exceeds its NIR reflectance. Patches are found per
    block and merged across block boundaries, so no task holds an entire scene or scar.
    """
    return summarize_scars(label_scar_patches(blocks, scenes)).drop("scar")


def label_scar_patches(blocks: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return each block's burned patches, labelled with a per-scene ``scar`` component id."""
    stacked = stack_scenes(
        blocks, select_satellite_scenes(scenes, [SENTINEL_2]), INFRARED_BANDS.values()
    )

    def find_patches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(burned_patches, batches)

    patches = materialize(
        select_bands(stacked, INFRARED_BANDS).mapInArrow(find_patches, _PATCH_SCHEMA)
    )
    patches = patches.withColumn(
        "scar", F.expr("shiftleft(bigint(first_y), 32) + first_x")
    )
    boundary_aliases = "(seam_x, seam_y, upright, {bits})"
    east_south_edges = patches.selectExpr(
        "scene_id AS scope",
        "scar AS a",
        "stack(2, block_x + 1, block_y, true, east, block_x, block_y + 1, false, south) AS "
        + boundary_aliases.format(bits="bits_a"),
    )
    west_north_edges = patches.selectExpr(
        "scene_id AS scope",
        "scar AS b",
        "stack(2, block_x, block_y, true, west, block_x, block_y, false, north) AS "
        + boundary_aliases.format(bits="bits_b"),
    )
    adjacent_pairs = (
        east_south_edges.filter("bits_a <> 0")
        .join(
            west_north_edges.filter("bits_b <> 0").hint("merge"),
            ["scope", "seam_x", "seam_y", "upright"],
        )
        .filter("bits_a & bits_b <> 0")
    )
    roots = materialize_lookup(connected_components(adjacent_pairs))
    return replace_by_root(patches, "scar", roots, scope="scene_id")


def summarize_scars(patches: DataFrame) -> DataFrame:
    """Aggregate the output of ``label_scar_patches`` to one row per scene and ``scar``."""
    return patches.groupBy("scene_id", "scar").agg(
        F.min("first_y").alias("first_y"),
        F.expr("int(scar - shiftleft(bigint(min(first_y)), 32)) AS first_x"),
        F.sum("pixels").alias("pixels"),
        F.min("x_min").alias("x_min"),
        F.max("x_max").alias("x_max"),
        F.max("y_max").alias("y_max"),
    )


def yearly_median_composite(
    blocks: DataFrame,
    scenes: DataFrame,
    satellite: Satellite = SENTINEL_2,
    cloud_limit: float = CLOUD_LIMIT,
    task_stack: int = TASK_STACK,
) -> DataFrame:
    """Compute exact per-pixel medians over clear scenes by tile, year, RGB band and block.

    Stacks of more than ``task_stack`` blocks are aggregated per pixel instead of in a single task.
    """
    clear_scenes = filter_cloud(flatten_scenes(scenes, [satellite]), cloud_limit)
    scene_years = clear_scenes.select(
        "scene_id", "tile_code", F.year(utc_day("time_start_ms")).alias("year")
    )
    positions = materialize(get_block_positions(blocks, scene_years.dropna()))
    stacked = stack_blocks(blocks, satellite.rgb_bands).join(
        positions.hint("merge"), BLOCK_KEYS
    )
    layers = stacked.select(*_POSITION_KEYS, F.inline("layers"))
    hot_keys, hot_key_count = materialize_with_count(
        positions.groupBy(*_POSITION_KEYS).count().filter(F.col("count") > task_stack)
    )
    if not hot_key_count:
        return _medians_by_stack(layers)
    hot_keys = broadcast_if_small(hot_keys, hot_key_count)
    small_stack_medians = _medians_by_stack(
        layers.join(hot_keys, _POSITION_KEYS, "left_anti")
    )
    return small_stack_medians.unionByName(
        _medians_by_pixel(layers.join(hot_keys, _POSITION_KEYS, "left_semi"))
    )


def _medians_by_stack(layers: DataFrame) -> DataFrame:
    schema = extend_schema(
        layers.select(*_STACK_KEYS), "scenes bigint, medians array<double>"
    )
    return map_groups(
        layers, _STACK_KEYS, partial(stack_medians, keep=_STACK_KEYS), schema
    )


def _medians_by_pixel(layers: DataFrame) -> DataFrame:
    """Compute per-pixel medians with Spark's ``median`` aggregate.

    It keeps one count per distinct value, so memory use is bounded by the sensor's bit depth.
    """
    return (
        layers.withColumn("pixel", F.expr(f"explode(sequence(0, {BLOCK_SIDE**2 - 1}))"))
        .groupBy(*_STACK_KEYS, "pixel")
        .agg(
            F.expr("count(*) AS scenes"),
            F.expr("median(get(samples, pixel)) AS median"),
        )
        .groupBy(*_STACK_KEYS, "scenes")
        .agg(
            F.expr("sort_array(collect_list(struct(pixel, median))).median AS medians")
        )
    )
