"""Scene catalog flattening, cloud and band checks, and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.columns import all_of, lookup_profile
from emberline.functions.numbers import nan_to_null
from emberline.functions.times import HOUR_MS, epoch_millis_to_iso, utc_day
from emberline.profiles import Satellite
from emberline.settings import CLOUD_LIMIT

BOX_COLUMNS = ["west", "south", "east", "north"]

# Scenes with equal values in these columns are versions of the same acquisition.
ACQUISITION_KEYS = ["satellite", "tile_code", "time_start_ms"]


def has_bands(bands: Sequence[str]) -> Column:
    """Return true for flattened scenes that have all of ``bands``; never null."""
    band_ids = F.col("band_ids")
    return F.coalesce(
        all_of(F.array_contains(band_ids, band) for band in bands), F.lit(False)
    )


def is_clear(limit: float | Column = CLOUD_LIMIT) -> Column:
    """Return true for flattened scenes whose cloud cover is strictly below ``limit`` or whose
    satellite does not report it. Return null if cloud cover is expected but missing."""
    return ~F.col("filters_cloud") | (F.col("cloud") < limit)


def flatten_scenes(scenes: DataFrame, satellites: Sequence[Satellite]) -> DataFrame:
    """Select the scenes of ``satellites`` and flatten their nested metadata into top-level columns.

    ``cloud`` is the satellite-specific property used for filtering, whereas ``cloud_pct``, the
    value written to logs, is ``cloudy_pixel_percentage`` for every satellite.
    """

    def get_cloud_cover(satellite: Satellite) -> Column:
        field = f"properties.{satellite.cloud_property}"
        return F.expr(field if satellite.filters_cloud else "double(NULL)")

    flat_scenes = scenes.filter(
        F.col("satellite").isin([sat.name for sat in satellites])
    ).withColumns(
        {
            "time_start_ms": F.col("properties.time_start"),
            "cloud_pct": nan_to_null("properties.cloudy_pixel_percentage"),
            "cloud": lookup_profile(satellites, get_cloud_cover),
            "filters_cloud": lookup_profile(satellites, lambda sat: sat.filters_cloud),
            "band_ids": F.col("bands.id"),
        }
    )
    has_required_bands = lookup_profile(
        satellites, lambda sat: has_bands(sat.required_bands)
    )
    return flat_scenes.withColumn("has_bands", has_required_bands).drop(
        "properties", "bands"
    )


def filter_cloud(
    flat_scenes: DataFrame, limit: float | Column = CLOUD_LIMIT
) -> DataFrame:
    """Keep the flattened scenes that pass the cloud cover check for ``limit``."""
    return flat_scenes.filter(is_clear(limit))


def filter_required_bands(
    flat_scenes: DataFrame, bands: Sequence[str] | None = None
) -> DataFrame:
    """Keep the flattened scenes that have ``bands``, by default their satellite's required bands."""
    return flat_scenes.filter("has_bands" if bands is None else has_bands(bands))


def scene_catalog(
    scenes: DataFrame, satellites: Sequence[Satellite], cloud_limit: float = CLOUD_LIMIT
) -> DataFrame:
    """Build the catalog for publishing: one flat row per scene, with a non-null flag per check."""
    non_null_band_ids = F.coalesce(
        F.array_compact("band_ids"), F.array().cast("array<string>")
    )
    return flatten_scenes(scenes, satellites).select(
        "scene_id",
        "satellite",
        "time_start_ms",
        epoch_millis_to_iso("time_start_ms").alias("image_date"),
        nan_to_null("cloud").alias("cloud_pct"),
        F.sort_array(F.array_distinct(non_null_band_ids)).alias("band_ids"),
        is_clear(cloud_limit).eqNullSafe(True).alias("is_clear"),
        "has_bands",
        (nan_to_null("west") > nan_to_null("east"))
        .eqNullSafe(True)
        .alias("crosses_antimeridian"),
        *BOX_COLUMNS,
    )


def scene_usability(
    scenes: DataFrame, satellites: Sequence[Satellite], cloud_limit: float = CLOUD_LIMIT
) -> DataFrame:
    """Count the scenes that pass the cloud filter and the band checks, per satellite and year."""
    clear = is_clear(cloud_limit)
    complete = F.col("has_bands")
    renderable = lookup_profile(satellites, lambda sat: has_bands(sat.rgb_bands))
    return (
        flatten_scenes(scenes, satellites)
        .filter("time_start_ms IS NOT NULL")
        .groupBy("satellite", F.year(utc_day("time_start_ms")).alias("year"))
        .agg(
            F.count("*").alias("scenes"),
            F.count_if(clear).alias("clear_scenes"),
            F.count_if(complete).alias("complete_scenes"),
            F.count_if(clear & complete).alias("matchable_scenes"),
            F.count_if(clear & complete & ~renderable).alias("unrenderable_scenes"),
        )
    )


def scene_revisit_gaps(
    scenes: DataFrame,
    satellites: Sequence[Satellite],
    cloud_limit: float = CLOUD_LIMIT,
    long_gap_days: int = 14,
) -> DataFrame:
    """Compute each tile's clear pass count, median and maximum revisit gaps, and long gap count.

    Gaps are computed within hourly buckets, then each bucket's first pass is compared with the last
    pass of the previous bucket. Both windows' partition sizes are thus bounded by time, even for hot
    tiles.
    """
    tile_keys = ["satellite", "tile_code"]
    hour_window = Window.partitionBy(
        *tile_keys, F.floor(F.col("time_start_ms") / HOUR_MS)
    )
    passes = (
        filter_cloud(flatten_scenes(scenes, satellites), cloud_limit)
        .select(*ACQUISITION_KEYS)
        .dropna()
        .distinct()
        .withColumn(
            "previous_ms",
            F.lag("time_start_ms").over(hour_window.orderBy("time_start_ms")),
        )
        .withColumn("stretch_end_ms", F.max("time_start_ms").over(hour_window))
    )
    tile_window = Window.partitionBy(*tile_keys).orderBy("time_start_ms")
    first_passes = passes.filter("previous_ms IS NULL").withColumn(
        "previous_ms", F.lag("stretch_end_ms").over(tile_window)
    )
    gap_hours = (F.col("time_start_ms") - F.col("previous_ms")) / HOUR_MS
    return (
        passes.filter("previous_ms IS NOT NULL")
        .union(first_passes)
        .groupBy(*tile_keys)
        .agg(
            F.count("*").alias("passes"),
            F.median(gap_hours).alias("median_gap_hours"),
            F.max(gap_hours).alias("max_gap_hours"),
            F.count_if(gap_hours > 24 * long_gap_days).alias("long_gaps"),
        )
    )


def as_acquisitions(scenes: DataFrame) -> DataFrame:
    """Add ``time_start_ms`` and an empty ``replaced_ids`` array to newly published scenes."""
    return scenes.selectExpr(
        "*",
        "properties.time_start AS time_start_ms",
        "CAST(array() AS array<bigint>) AS replaced_ids",
    )


def get_latest_versions(acquisitions: DataFrame) -> DataFrame:
    """Return each acquisition's latest published scene, with superseded IDs in ``replaced_ids``.

    This is idempotent, and can be applied incrementally to its own result plus new or replayed scenes.
    """
    order_columns = ["published_at", "scene_id"]
    value_columns = [
        name
        for name in acquisitions.columns
        if name not in (*ACQUISITION_KEYS, *order_columns)
    ]
    value_columns.remove("replaced_ids")
    all_ids = F.flatten(
        F.collect_set(F.array_append("replaced_ids", F.col("scene_id")))
    )
    replaced_ids = F.sort_array(F.array_except("every_id", F.array("latest.scene_id")))
    return (
        acquisitions.groupBy(*ACQUISITION_KEYS)
        .agg(
            F.max(F.struct(*order_columns, *value_columns)).alias("latest"),
            all_ids.alias("every_id"),
        )
        .select(*ACQUISITION_KEYS, "latest.*", replaced_ids.alias("replaced_ids"))
    )
