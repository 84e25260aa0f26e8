"""Match points to the scenes that cover them, and format the matches as log rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.names import thumbnail_name
from emberline.functions.pixels import eastward_degrees
from emberline.functions.times import HOUR_MS, date_diff_hours, epoch_millis_to_iso
from emberline.operators.scene_index import SceneIndex
from emberline.operators.scene_join import (
    CELL_KEY,
    VIEW_KEYS,
    group_by_point,
    deduplicate_views,
    join_earliest_scenes,
    join_scene_candidates,
)
from emberline.operators.scenes import (
    BOX_COLUMNS,
    filter_cloud,
    filter_required_bands,
    flatten_scenes,
)
from emberline.profiles import SENTINEL_2, Satellite
from emberline.session import materialize_lookup
from emberline.settings import CLOUD_LIMIT, MAX_HOURS, MatchSettings

# Maximum days between a no-fire sample's date and its scene, in either direction.
NEAREST_DAYS = 7

# The settings that may differ between runs which are matched together.
RUN_LIMITS = ["max_hours", "cloud_limit", "max_images"]

# Upper bound on the time window: it covers every scene, and a larger value would overflow.
_ALL_TIME_HOURS = 10**9

# The columns of a clear scene that matching uses or includes in its output.
SCENE_COLUMNS = [*VIEW_KEYS, "scene_id", "grid_size", "cloud_pct", "has_bands"]


def match_scenes(
    points: DataFrame,
    scenes: DataFrame | SceneIndex,
    satellites: Sequence[Satellite],
    settings: MatchSettings = MatchSettings(),
    keys: Sequence[str] = ("detection_id",),
) -> DataFrame:
    """Match each point, identified by ``keys``, to its earliest clear scenes per satellite.

    Adds the scene columns, ``image_rank`` and ``n_images``. Bands are checked after ranking, so a
    scene with missing bands counts towards the limit and leaves a gap in the ranks.
    """
    return filter_required_bands(
        rank_scenes(points, scenes, satellites, settings, keys)
    )


def rank_scenes(
    points: DataFrame,
    scenes: DataFrame | SceneIndex,
    satellites: Sequence[Satellite],
    settings: MatchSettings = MatchSettings(),
    keys: Sequence[str] = ("detection_id",),
) -> DataFrame:
    """Return the ranked point-scene pairs for ``match_scenes``, before the band check."""

    def select_candidates(flat_scenes: DataFrame, *partition_keys: str) -> DataFrame:
        clear_scenes = filter_cloud(flat_scenes, settings.cloud_limit).select(
            *SCENE_COLUMNS, *partition_keys
        )
        return _prune_duplicate_scenes(
            clear_scenes, settings.max_images, partition_keys
        )

    window_ms = int(settings.max_hours * HOUR_MS)
    if isinstance(scenes, SceneIndex):
        pairs = scenes.join(
            points,
            select_candidates(scenes.listed(satellites), CELL_KEY),
            satellites,
            window_ms,
        )
    else:
        flat_scenes = flatten_scenes(scenes, satellites)
        join_args = points, select_candidates(flat_scenes), satellites, window_ms
        # Packing the catalog is only worth the cost when matching against multiple satellites.
        if len(satellites) > 1:
            if (
                ranked := join_earliest_scenes(
                    *join_args, settings.max_images, flat_scenes
                )
            ) is not None:
                return ranked
        pairs = join_scene_candidates(*join_args, source=flat_scenes)
    rank_keys = [*keys, "satellite"] if len(satellites) > 1 else keys
    return earliest_k_scenes(pairs, rank_keys, settings.max_images)


def match_scenes_per_run(
    points: DataFrame,
    scenes: DataFrame,
    satellites: Sequence[Satellite],
    runs: DataFrame,
) -> DataFrame:
    """Match points from multiple runs as in ``match_scenes``, using the limits of each ``run_id``.

    ``runs`` must have the ``satellite`` and ``RUN_LIMITS`` columns. Runs with identical limits
    share their candidate scenes.
    """
    limits = materialize_lookup(runs.select("run_id", "satellite", *RUN_LIMITS))
    global_max_images = limits.agg(F.max("max_images")).first()[0] or 1
    distinct_limits = materialize_lookup(limits.drop("run_id").distinct())
    flat_scenes = flatten_scenes(scenes, satellites).join(distinct_limits, "satellite")
    clear_scenes = filter_cloud(flat_scenes, F.col("cloud_limit")).select(
        *SCENE_COLUMNS, *RUN_LIMITS
    )
    pairs = join_scene_candidates(
        points.join(limits, "run_id"),
        _prune_duplicate_scenes(clear_scenes, global_max_images, RUN_LIMITS),
        satellites,
        F.expr(f"least(greatest(max_hours, 0), {_ALL_TIME_HOURS}) * {HOUR_MS}L"),
        on=RUN_LIMITS,
    )
    ranked = earliest_k_scenes(pairs, ["run_id", "detection_id"], global_max_images)
    within_limit = ranked.filter("image_rank <= max_images").withColumn(
        "n_images", F.least("n_images", "max_images").cast("int")
    )
    return filter_required_bands(within_limit).drop(*RUN_LIMITS)


def hours_to_ms(hours: float) -> Column:
    """Convert a time window's half-width from hours to a literal in whole milliseconds."""
    return F.lit(int(hours * HOUR_MS)).cast("bigint")


def _prune_duplicate_scenes(
    flat_scenes: DataFrame, k: int, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the ``k`` lowest scene ids per bounding box and start time.

    The other duplicates can never rank in any point's top ``k``.
    """
    rank = F.row_number().over(
        Window.partitionBy(*partition_keys, *VIEW_KEYS).orderBy("scene_id")
    )
    return flat_scenes.withColumn("_copy", rank).filter(f"_copy <= {k}").drop("_copy")


def earliest_k_scenes(pairs: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Keep each point's ``k`` earliest pairs, with their ``image_rank`` and count ``n_images``."""
    window = Window.partitionBy(*keys)
    rank = F.row_number().over(window.orderBy("time_start_ms", "scene_id"))
    top_k = pairs.withColumn("image_rank", rank).filter(f"image_rank <= {k}")
    return top_k.withColumn(
        "n_images", F.lit(1) if k == 1 else F.count("*").over(window).cast("int")
    )


def project_features(matches: DataFrame) -> DataFrame:
    """Add the remaining log columns to matches that have ``point_idx`` and ``detecion_source``."""
    return matches.withColumns(
        {
            "firms_date": epoch_millis_to_iso("time_ms"),
            "image_date": epoch_millis_to_iso("time_start_ms"),
            "date_diff_hours": date_diff_hours("time_start_ms", "time_ms"),
            "thumbnail_file": thumbnail_name("point_idx", "image_rank", "n_images"),
            "satellite_image_source": F.col("satellite"),
        }
    )


def find_nearest_scene(
    points: DataFrame,
    scenes: DataFrame,
    satellite: Satellite = SENTINEL_2,
    max_days: float = NEAREST_DAYS,
    how: str = "inner",
) -> DataFrame:
    """Add each point's nearest scene in time that has RGB bands, and the ``candidates`` count.

    ``points`` must include a unique id column. Cloud cover is ignored, and ties are broken by
    earliest start time, then smallest scene id. With ``how="left"``, unmatched points are kept
    with null scene columns.
    """
    rgb_scenes = filter_required_bands(
        flatten_scenes(scenes, [satellite]), satellite.rgb_bands
    )
    views = deduplicate_views(rgb_scenes, "grid_size")
    window_ms = hours_to_ms(24 * max_days)
    pairs = join_scene_candidates(
        points, views, [satellite], window_ms, source=rgb_scenes, sparse=True
    )
    if how == "left":
        pairs = _add_placeholder_rows(pairs, points)
    time_diff = F.expr("abs(time_start_ms - time_ms) AS _distance_ms")
    sort_key = F.struct(
        time_diff, "time_start_ms", "scene_id", "satellite", *BOX_COLUMNS, "grid_size"
    )
    sort_key = F.when(F.isnotnull("scene_id"), sort_key)
    return (
        pairs.groupBy(*points.columns)
        .agg(F.min(sort_key).alias("nearest"), F.sum("copies").alias("candidates"))
        .select(*points.columns, "nearest.*", "candidates")
        .drop("_distance_ms")
    )


def _add_placeholder_rows(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Append one row per point with null scene columns to preserve unmatched points.

    An outer join would prevent splitting a skewed cell's scenes across tasks.
    """
    return pairs.unionByName(points, allowMissingColumns=True)


def find_before_after_scenes(
    points: DataFrame,
    scenes: DataFrame,
    key: str,
    satellite: Satellite = SENTINEL_2,
    skip_hours: float = MAX_HOURS,
    max_days: float = 30,
    cloud_limit: float = CLOUD_LIMIT,
) -> DataFrame:
    """Find the nearest usable scenes before and after each point, with their offsets in hours.
    Scenes within ``skip_hours`` are excluded because they show the active fire."""
    usable_scenes = filter_required_bands(
        filter_cloud(flatten_scenes(scenes, [satellite]), cloud_limit)
    )
    views = deduplicate_views(usable_scenes)
    window_ms = hours_to_ms(24 * max_days)
    pairs = join_scene_candidates(
        points, views, [satellite], window_ms, source=usable_scenes, sparse=True
    )
    offset = F.expr("time_start_ms - time_ms")
    skip_ms = hours_to_ms(skip_hours)
    is_before = offset < -skip_ms
    is_after = offset >= skip_ms
    # Pack the time difference and id into one exact decimal; a struct would force a sort aggregate.
    sort_key = F.expr(
        f"CAST(abs(time_start_ms - time_ms) AS decimal(17)) * {2**64} + scene_id"
    )
    return (
        _add_placeholder_rows(pairs, points)
        .groupBy(key)
        .agg(
            F.min_by("scene_id", F.when(is_before, sort_key)).alias("before_scene_id"),
            (F.max(F.when(is_before, offset)) / HOUR_MS).alias("before_hours"),
            F.min_by("scene_id", F.when(is_after, sort_key)).alias("after_scene_id"),
            (F.min(F.when(is_after, offset)) / HOUR_MS).alias("after_hours"),
        )
    )


def find_highest_resolution_scenes(
    points: DataFrame, scenes: DataFrame, key: str, max_hours: float = MAX_HOURS
) -> DataFrame:
    """Return the scene count and highest-resolution scene per point covered within ``max_hours``.

    Scenes of any satellite or quality are ranked by pixel width, then start time, then id. Tiles,
    swaths and full discs are matched in a single join, each using its own grid cell size.
    """
    # Relabel all scenes as one satellite so they share its finest cells as a common grid.
    flat_scenes = scenes.filter("grid_size > 0").select(
        *("scene_id", *BOX_COLUMNS, F.expr("properties.time_start AS time_start_ms")),
        (eastward_degrees("west", "east") / F.col("grid_size")).alias("pixel_degrees"),
        F.col("satellite").alias("owner"),
        F.lit(SENTINEL_2.name).alias("satellite"),
    )
    views = deduplicate_views(flat_scenes, "owner", per=["pixel_degrees"])
    sort_key = F.struct("pixel_degrees", "time_start_ms", "scene_id", "owner")
    return (
        group_by_point(
            join_scene_candidates(points, views, [SENTINEL_2], hours_to_ms(max_hours)),
            key,
        )
        .agg(F.sum("copies").alias("scenes"), F.min(sort_key).alias("best"))
        .selectExpr(
            key,
            "scenes",
            "best.scene_id",
            "best.owner AS satellite",
            "best.pixel_degrees",
        )
    )
