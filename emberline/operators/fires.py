"""Cluster the image dataset into distinct fires.

A fire is a single-linkage cluster of nearby rows from the same UTC day. It is represented by its
first row, the one with the smallest ``row_order``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.geo import has_valid_coordinates
from emberline.functions.numbers import nan_to_null, percentage, replace_nan_with_null
from emberline.functions.times import calendar_parts
from emberline.operators.clustering import cluster_points
from emberline.operators.logs import filter_usable_rows, with_log_time
from emberline.operators.numbering import number_rows
from emberline.session import materialize_lookup
from emberline.sources.tables import create_literal_df

# Linkage distance: rows at most this far apart belong to the same fire.
LINK_KM = 3.0

# Sentinel id for rows with invalid coordinates or timestamps, which count as a single fire.
UNPLACED_FIRE = -1


def _cluster(rows: DataFrame, max_km: float) -> DataFrame:
    return cluster_points(rows, "row_order", max_km, F.unix_date("day"))


def group_into_fires(features: DataFrame, max_km: float = LINK_KM) -> DataFrame:
    """Add ``day`` and ``first_id``, the id of the fire's first row (null for invalid rows)."""
    with_time = with_log_time(features).drop("time_ms")
    is_valid = (has_valid_coordinates() & F.isnotnull("day")).eqNullSafe(True)
    clustered = _cluster(with_time.filter(is_valid), max_km)
    return clustered.unionByName(with_time.filter(~is_valid), allowMissingColumns=True)


def number_fires(clustered: DataFrame) -> DataFrame:
    """Add a zero-based ``fire_id`` to clustered rows, ordered by day and then by first row."""
    fires = clustered.filter("row_order = first_id").select("day", "first_id")
    fire_ids = number_rows(fires, "fire_id", ["day", "first_id"]).drop("day")
    numbered = clustered.join(materialize_lookup(fire_ids), "first_id", "left")
    return numbered.select(*clustered.columns, "fire_id").fillna(
        UNPLACED_FIRE, subset="fire_id"
    )


def assign_fire_ids(features: DataFrame, max_km: float = LINK_KM) -> DataFrame:
    """Add each row's ``day`` and consecutive ``fire_id``."""
    return number_fires(group_into_fires(features, max_km)).drop("first_id")


def first_row_per_fire(clustered: DataFrame) -> DataFrame:
    """Deduplicate clustered rows, keeping each fire's first row and the first invalid row."""
    first_invalid = clustered.filter("first_id IS NULL").orderBy("row_order").limit(1)
    return clustered.filter("row_order = first_id").union(first_invalid)


def fire_map_points(numbered: DataFrame) -> DataFrame:
    """Return one point per fire in the output of ``number_fires``, located at its first row."""
    columns = ["fire_id", "row_order", "day", "longitude", "latitude", "country"]
    return replace_nan_with_null(first_row_per_fire(numbered).select(columns))


def country_total_vs_unique(clustered: DataFrame) -> DataFrame:
    """Count rows and fires per country, attributing each fire to its first row's country."""
    return (
        clustered.selectExpr("country", "false AS is_fire")
        .union(first_row_per_fire(clustered).selectExpr("country", "true"))
        .dropna()
        .groupBy("country")
        .agg(
            F.expr("count_if(NOT is_fire) count_total"),
            F.expr("count_if(is_fire) count_unique"),
        )
    )


def country_shares(counts: DataFrame) -> DataFrame:
    """Add percentage columns to the output of ``country_total_vs_unique`` (one row per country)."""
    window = Window.partitionBy()
    return counts.withColumns(
        {
            "percentage_total": percentage(
                "count_total", F.sum("count_total").over(window)
            ),
            "percentage_unique": percentage(
                "count_unique", F.sum("count_unique").over(window)
            ),
            "unique_over_total": percentage("count_unique", "count_total"),
        }
    )


def unique_fire_profile(features: DataFrame, max_km: float = LINK_KM) -> DataFrame:
    """Compute image counts, fire counts and the fires' mean cloud cover by year, month, hour,
    sensor and satellite."""
    labels = {"sensor": "firms_sensor", "satellite": "satellite_image_source"}
    rows = _cluster(
        filter_usable_rows(features, "row_order", "cloud_pct", *labels.values()), max_km
    )
    date_parts = calendar_parts("time_ms")
    dimensions = {
        **{name: date_parts[name].cast("string") for name in ("year", "month", "hour")},
        **{name: F.col(column) for name, column in labels.items()},
    }
    is_first_row = F.expr("row_order = first_id")
    return (
        rows.withColumns(dimensions)
        .unpivot(
            ["row_order", "first_id", "cloud_pct"],
            list(dimensions),
            "dimension",
            "bucket",
        )
        .dropna(subset="bucket")
        .groupBy("dimension", "bucket")
        .agg(
            F.count("*").alias("images"),
            F.count_if(is_first_row).alias("fires"),
            F.avg(F.when(is_first_row, nan_to_null("cloud_pct"))).alias(
                "fire_cloud_mean"
            ),
        )
    )


def best_image_per_fire(features: DataFrame, max_km: float = LINK_KM) -> DataFrame:
    """Select each fire's least cloudy image, breaking ties by smallest lag from its detection."""
    extra_columns = ["thumbnail_file", "detecion_source"]
    rows = replace_nan_with_null(
        filter_usable_rows(
            features, "row_order", "cloud_pct", "date_diff_hours", *extra_columns
        )
    )
    lag = F.abs("date_diff_hours")
    sort_key = F.struct(
        F.isnull("cloud_pct"),
        "cloud_pct",
        F.isnull(lag),
        lag,
        "row_order",
        *extra_columns,
    )
    return (
        _cluster(rows, max_km)
        .groupBy("first_id")
        .agg(F.count("*").alias("images"), F.min(sort_key).alias("best"))
        .selectExpr(
            "first_id AS first_row",
            "images",
            "best.row_order AS best_row",
            *(f"best.{name}" for name in (*extra_columns, "cloud_pct")),
        )
    )


def fire_radius_sweep(
    features: DataFrame, radii_km: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Compute fire counts and sizes for each linkage distance.

    All distances are clustered in one pass. Each uses its own period keys, so clusters for
    different distances never merge.
    """
    trials = filter_usable_rows(features, "row_order").select(
        "*", F.posexplode(F.lit(list(radii_km))).alias("trial", "max_km")
    )
    period = F.unix_date("day") * len(radii_km) + F.col("trial")
    cluster_stats = (
        cluster_points(trials.drop("time_ms"), "row_order", F.col("max_km"), period)
        .groupBy("max_km", "first_id")
        .count()
        .groupBy("max_km")
        .agg(
            F.expr("count(*) AS fires"),
            F.expr("count_if(count = 1) AS single_row_fires"),
            F.expr("max(count) AS largest_fire_rows"),
        )
    )
    radii = create_literal_df(
        features.sparkSession, [(km,) for km in radii_km], "max_km int"
    )
    return radii.join(cluster_stats, "max_km", "left").fillna(0)
