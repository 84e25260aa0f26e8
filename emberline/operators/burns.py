"""Burn severity from imagery, and the rates at which sensors detect burn scars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.pixels import block_index, pixel_x, pixel_y
from emberline.functions.times import DAY_MS, utc_day
from emberline.kernels.blocks import compute_burn_severities
from emberline.kernels.chips import BLOCK_SIDE
from emberline.operators.blocks import BLOCK_KEYS, select_bands, stack_scenes
from emberline.operators.detections import usable_detections
from emberline.operators.imagery import (
    INFRARED_BANDS,
    label_scar_patches,
    summarize_scars,
)
from emberline.operators.matching import hours_to_ms
from emberline.operators.scene_join import VIEW_KEYS, join_scene_candidates
from emberline.operators.scenes import filter_cloud, flatten_scenes
from emberline.profiles import INSTRUMENTS, SENSOR_CODES, SENTINEL_2
from emberline.session import materialize_lookup, materialize
from emberline.settings import CLOUD_LIMIT, MAX_HOURS

# Minimum decrease in burn ratio for a pixel to count as burned.
BURNED_SEVERITY = 0.27


def burn_severity(
    blocks: DataFrame,
    scenes: DataFrame,
    baseline_days: tuple[int, int] = (30, 420),
    cloud_limit: float = CLOUD_LIMIT,
) -> DataFrame:
    """Compute each pixel's burn ratio drop since its latest baseline, per clear Sentinel-2 block.

    A baseline is the same pixel in a clear scene of the tile that is ``baseline_days`` older, both
    bounds inclusive; ties go to the smallest scene id. Each block position is scanned in time
    order within time buckets, keeping only the latest baseline per pixel in memory.
    """
    min_age_ms, max_age_ms = (days * DAY_MS for days in baseline_days)
    clear_scenes = filter_cloud(flatten_scenes(scenes, [SENTINEL_2]), cloud_limit)
    dated = clear_scenes.select("scene_id", "tile_code", "time_start_ms").dropna()
    stacks = select_bands(
        stack_scenes(blocks, dated, INFRARED_BANDS.values()), INFRARED_BANDS
    )

    def to_bucket(time: Column) -> Column:
        return F.floor(time / (4 * max_age_ms + 1))

    def build_event(bucket: Column, time: Column, is_target: bool) -> Column:
        return F.struct(
            bucket.alias("stretch"), time.alias("at"), F.lit(is_target).alias("judged")
        )

    # Emit a target event at the block's start, and a baseline event per bucket it is eligible in.
    start = F.col("time_start_ms")
    valid_from, valid_to = (
        F.try_add(start, F.lit(age)) for age in (min_age_ms, max_age_ms)
    )
    buckets = F.sequence(to_bucket(valid_from), to_bucket(valid_to))
    baseline_events = F.transform(
        buckets, lambda bucket: build_event(bucket, valid_from, is_target=False)
    )
    target_event = build_event(to_bucket(start), start, is_target=True)
    events = stacks.select("*", F.inline(F.array_append(baseline_events, target_event)))
    partition_keys = ["tile_code", "block_x", "block_y", "stretch"]
    schema = """scene_id bigint, block_x int, block_y int, severities array<double>,
        compared_pixels int, burned_pixels int"""
    return (
        events.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "at", "judged", F.desc("scene_id"))
        .mapInArrow(
            lambda batches: compute_burn_severities(
                batches, partition_keys, max_age_ms, BURNED_SEVERITY
            ),
            schema,
        )
    )


def count_scar_hits(
    blocks: DataFrame,
    scenes: DataFrame,
    detections: DataFrame,
    max_hours: float = MAX_HOURS,
) -> DataFrame:
    """Return burn scars with their ``year`` and per-sensor ``hits``.

    Only scenes with a start time and a bounding box are included. A detection hits the scar at its
    pixel in any scene that covers it within ``max_hours``.
    """
    patches = materialize(label_scar_patches(blocks, scenes))
    flat_scenes = flatten_scenes(scenes, [SENTINEL_2])
    valid_scenes = flat_scenes.select("scene_id", *VIEW_KEYS, "grid_size").dropna()
    scar_scenes = materialize(
        valid_scenes.join(patches.select("scene_id").distinct(), "scene_id")
    )

    points = usable_detections(detections, "firms_sensor")
    sensor_counts = [
        F.count_if(F.col("firms_sensor") == code).alias(code) for code in SENSOR_CODES
    ]
    pixel_hits = (
        join_scene_candidates(points, scar_scenes, [SENTINEL_2], hours_to_ms(max_hours))
        .groupBy("scene_id", pixel_x().alias("x"), pixel_y().alias("y"))
        .agg(*sensor_counts)
        .withColumns({"block_x": block_index("x"), "block_y": block_index("y")})
    )
    in_patch = (
        f"bit_get(mask[int(pmod(y, {BLOCK_SIDE}))], int(pmod(x, {BLOCK_SIDE}))) = 1"
    )
    codes = F.lit(list(SENSOR_CODES))
    hits_by_sensor = F.map_from_arrays(codes, F.array(*map(F.sum, SENSOR_CODES)))
    hits = (
        pixel_hits.join(patches, BLOCK_KEYS)
        .filter(in_patch)
        .groupBy("scene_id", "scar")
        .agg(hits_by_sensor.alias("hits"))
    )
    years = materialize_lookup(
        scar_scenes.select("scene_id", F.year(utc_day("time_start_ms")).alias("year"))
    )
    zero_hits = F.map_from_arrays(codes, F.lit([0] * len(SENSOR_CODES)))
    return (
        summarize_scars(patches)
        .join(hits, ["scene_id", "scar"], "left")
        .join(years, "scene_id")
        .withColumn("hits", F.coalesce("hits", zero_hits.cast("map<string, bigint>")))
        .drop("scar")
    )


def scar_detection_rates(scars: DataFrame) -> DataFrame:
    """Aggregate ``count_scar_hits`` output into detection rates and hit counts per sensor and size
    class, excluding scars that predate the sensor's first year."""
    first_years = ", ".join(
        f"'{sensor.code}', {sensor.first_year}" for sensor in INSTRUMENTS
    )
    return (
        scars.selectExpr(
            "*", f"explode(map({first_years})) AS (firms_sensor, first_year)"
        )
        .filter("year >= first_year")
        .groupBy(
            "firms_sensor",
            F.expr("shiftleft(1L, length(bin(pixels)) - 1) AS min_pixels"),
        )
        .agg(
            F.expr("count(*) AS scars"),
            F.expr("count_if(hits[firms_sensor] > 0) AS seen_scars"),
            F.expr("count_if(hits[firms_sensor] > 0) / count(*) AS seen_share"),
            F.expr("sum(hits[firms_sensor]) AS hits"),
        )
    )
