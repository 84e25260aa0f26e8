"""Diagnose and tune scene matching before starting a long run."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import has_valid_coordinates
from emberline.functions.rings import footprint_edges, ring_holds
from emberline.functions.times import HOUR_MS
from emberline.operators.detections import (
    is_in_mission,
    usable_detections,
    with_detection_time,
)
from emberline.operators.matching import hours_to_ms
from emberline.operators.scene_join import (
    group_by_point,
    deduplicate_views,
    explode_satellites,
    join_scene_candidates,
)
from emberline.operators.scenes import filter_cloud, flatten_scenes, is_clear
from emberline.profiles import SENTINEL_2, Satellite
from emberline.settings import CLOUD_LIMIT, MAX_HOURS
from emberline.sources.tables import create_literal_df


def scene_candidates(
    detections: DataFrame,
    scenes: DataFrame,
    satellite: Satellite = SENTINEL_2,
    max_hours: float = MAX_HOURS,
) -> DataFrame:
    """Return all detection-scene pairs that match in space and time, before quality filtering."""
    flat_scenes = flatten_scenes(scenes, [satellite])
    points = usable_detections(detections)
    return join_scene_candidates(
        points, flat_scenes, [satellite], hours_to_ms(max_hours)
    ).selectExpr("detection_id", "scene_id", "time_start_ms - time_ms AS offset_ms")


def match_by_footprint(
    detections: DataFrame,
    scenes: DataFrame,
    satellites: Sequence[Satellite],
    max_hours: float = MAX_HOURS,
    cloud_limit: float = CLOUD_LIMIT,
) -> DataFrame:
    """For each detection and satellite, count the clear scenes that cover it by bounding box and
    by actual footprint, and select the earliest footprint match."""
    clear_scenes = filter_cloud(flatten_scenes(scenes, satellites), cloud_limit)
    views = deduplicate_views(clear_scenes, per=["footprint"]).withColumn(
        "edges", footprint_edges()
    )
    points = usable_detections(detections)
    return (
        join_scene_candidates(points, views, satellites, hours_to_ms(max_hours))
        .withColumn("held", ring_holds(F.col("edges")))
        .groupBy("detection_id", "satellite")
        .agg(
            F.expr("sum(copies) AS box_scenes"),
            F.expr("sum(if(held, copies, 0)) AS ring_scenes"),
            F.expr(
                "min(if(held, struct(time_start_ms, scene_id), NULL)).scene_id AS scene_id"
            ),
        )
    )


def match_funnel(
    detections: DataFrame,
    scenes: DataFrame,
    satellites: Sequence[Satellite],
    max_hours: float = MAX_HOURS,
    cloud_limit: float = CLOUD_LIMIT,
) -> DataFrame:
    """Count the detections dropped at each stage, or ``matched``, by satellite and sensor.

    Every eligible detection is first counted as ``no_scene``; those with a candidate scene are
    then reassigned to their actual outcome. This keeps the many unmatched detections out of the
    join output.
    """
    group_keys = ["satellite", "firms_sensor", "outcome"]
    before_mission = ~is_in_mission(satellites)
    is_valid = F.coalesce(
        has_valid_coordinates() & F.isnotnull("time_ms"), F.lit(False)
    )
    initial_outcomes = explode_satellites(
        with_detection_time(detections), satellites
    ).withColumn(
        "outcome",
        F.when(F.isnull("day"), "undated")
        .when(before_mission, "before_mission")
        .when(~is_valid, "unusable")
        .otherwise("no_scene"),
    )
    points = explode_satellites(
        usable_detections(detections, "firms_sensor"), satellites
    )
    flat_scenes = flatten_scenes(scenes, satellites).withColumn(
        "clear", is_clear(cloud_limit)
    )
    views = deduplicate_views(flat_scenes, "has_bands", per=["clear"])
    has_bands = F.expr(
        "min(if(clear, struct(time_start_ms, scene_id, has_bands), NULL)).has_bands"
    )
    outcome = (
        F.when(has_bands, "matched")
        .when(~has_bands, "missing_bands")
        .otherwise("cloudy")
    )
    count_deltas = (
        join_scene_candidates(
            points.filter(~before_mission), views, satellites, hours_to_ms(max_hours)
        )
        .groupBy("detection_id", "satellite", "firms_sensor")
        .agg(outcome.alias("outcome"))
        .selectExpr("satellite", "firms_sensor", "stack(2, outcome, 1, 'no_scene', -1)")
    )
    return (
        initial_outcomes.selectExpr(*group_keys, "1 AS change")
        .union(count_deltas)
        .groupBy(*group_keys)
        .agg(F.sum("change").alias("detections"))
        .filter("detections > 0")
    )


def match_parameter_sweep(
    detections: DataFrame,
    scenes: DataFrame,
    satellite: Satellite = SENTINEL_2,
    hours: Sequence[int] = (1, 4, 10, 24, 72),
    cloud_limits: Sequence[int] = (10, 30, 60, 85),
) -> DataFrame:
    """Compute single-image match statistics for each combination of time window and cloud limit.

    All combinations are evaluated from one join using the most permissive settings.
    """
    param_grid = list(product(hours, cloud_limits))
    min_passing_limit = F.coalesce(
        *(F.when(is_clear(limit), limit) for limit in sorted(cloud_limits))
    )
    clear_scenes = filter_cloud(flatten_scenes(scenes, [satellite]), max(cloud_limits))
    binned_scenes = clear_scenes.withColumn("clear_under", min_passing_limit)
    views = deduplicate_views(binned_scenes, "has_bands", per=["clear_under"])
    points = usable_detections(detections).filter(is_in_mission([satellite]))
    pairs = join_scene_candidates(points, views, [satellite], hours_to_ms(max(hours)))
    earliest_scenes_sql = ", ".join(
        _earliest_scene_expr(*params) for params in param_grid
    )
    selection_mask = F.expr(
        "transform(choices.scene_id, id -> id <=> chosen.scene_id) AS wins"
    )
    # The same scene is usually selected under many settings, so aggregate it once for all of them.
    selected_scenes = (
        group_by_point(
            pairs.withColumn("offset_ms", F.expr("time_start_ms - time_ms")),
            "detection_id",
        )
        .agg(F.expr(f"array({earliest_scenes_sql}) AS choices"))
        .withColumn("chosen", F.explode_outer(F.array_distinct("choices")))
        .filter("chosen.has_bands")
        .groupBy(F.expr("chosen.scene_id AS scene_id"), selection_mask)
        .agg(
            F.expr("count(*) AS n"),
            F.sum(F.abs("chosen.offset_ms") / HOUR_MS).alias("hours"),
        )
    )
    match_stats = (
        selected_scenes.selectExpr("*", "posexplode(wins) AS (setting, won)")
        .filter("won")
        .groupBy("setting")
        .agg(
            F.sum("n").alias("matches"),
            F.count_distinct("scene_id").alias("scenes_used"),
            (F.sum("hours") / F.sum("n")).alias("mean_abs_hours"),
        )
    )
    grid_rows = [(index, *params) for index, params in enumerate(param_grid)]
    grid_df = create_literal_df(
        scenes.sparkSession, grid_rows, "setting int, max_hours int, cloud_limit int"
    )
    results = grid_df.join(match_stats, "setting", "left").drop("setting")
    return results.fillna(0, subset=["matches", "scenes_used"])


def _earliest_scene_expr(max_hours: int, cloud_limit: int) -> str:
    """Build a SQL aggregate that selects a detection's earliest scene within the given limits."""
    window_ms = max_hours * HOUR_MS
    predicate = f"clear_under <= {cloud_limit} AND offset_ms >= {-window_ms} AND offset_ms < {window_ms}"
    return f"min(struct(offset_ms, scene_id, has_bands)) FILTER (WHERE {predicate})"
