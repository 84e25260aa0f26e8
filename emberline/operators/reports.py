"""Counts and statistics for the dataset's charts. Counts are of images, not distinct fires."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.numbers import nan_to_null, round_half_even_scaled
from emberline.functions.times import (
    acquisition_hour,
    calendar_parts,
    iso_to_epoch_millis,
)
from emberline.profiles import SENSOR_CODES
from emberline.sources.tables import create_literal_df


def row_count_audit(rows: DataFrame, keep: Column, *group_keys: str) -> DataFrame:
    """Count a filter's input, kept and dropped rows, overall or by ``group_keys``."""
    counts = rows.groupBy(*group_keys).agg(
        F.count("*").alias("rows_in"), F.count_if(keep).alias("kept")
    )
    return counts.withColumn("dropped", F.expr("rows_in - kept"))


def country_counts(features: DataFrame) -> DataFrame:
    """Count images per country, with ``position`` as the rank by descending count.

    The window has only one row per country, so it needs no partitioning.
    """
    counts = (
        features.dropna(subset="country")
        .groupBy("country")
        .agg(F.count("*").alias("images"))
    )
    rank_window = Window.orderBy(F.desc("images"), "country")
    return counts.withColumn("position", F.row_number().over(rank_window))


def cloud_stats(features: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation and mean +/- std of cloud cover."""
    cloud = nan_to_null("cloud_pct")
    stats = features.agg(
        F.count(cloud).alias("value_count"),
        F.avg(cloud).alias("cloud_mean"),
        F.stddev_samp(cloud).alias("cloud_std"),
    )
    bounds = (
        "cloud_mean - cloud_std AS lower_line",
        "cloud_mean + cloud_std AS upper_line",
    )
    return stats.selectExpr("*", *bounds)


def cloud_histogram(features: DataFrame, bins: int = 10) -> DataFrame:
    """Count images in equal-width bins from minimum to maximum cloud cover.

    The last bin includes its upper edge.
    """
    cloud = nan_to_null("cloud_pct")
    low, high = features.agg(F.min(cloud), F.max(cloud)).first()
    if low is None:
        schema = "bin int, bin_start double, bin_end double, images bigint"
        return create_literal_df(features.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [*(low + i * ((high - low) / bins) for i in range(bins)), high]
    # Compare directly against the edges so that a value on an edge never falls in the lower bin.
    bin_structs = (
        F.struct(
            F.lit(i).alias("bin"),
            F.lit(start).alias("bin_start"),
            F.lit(end).alias("bin_end"),
            F.count_if((cloud >= start) & ((cloud < end) | (i == bins - 1))).alias(
                "images"
            ),
        )
        for i, (start, end) in enumerate(pairwise(edges))
    )
    return features.agg(F.array(*bin_structs).alias("bars")).select(F.inline("bars"))


def _count_images_by(features: DataFrame, *units: str) -> DataFrame:
    parts = calendar_parts(iso_to_epoch_millis("firms_date"))
    dated = features.select(*(parts[unit].alias(unit) for unit in units)).dropna()
    return dated.groupBy(*units).agg(F.count("*").alias("images"))


def monthly_counts(features: DataFrame) -> DataFrame:
    """Count images per calendar month across all years."""
    return _count_images_by(features, "month").orderBy("month")


def year_month_counts(features: DataFrame) -> DataFrame:
    """Count images per year and month."""
    return _count_images_by(features, "year", "month").orderBy("year", "month")


def hourly_counts(features: DataFrame) -> DataFrame:
    """Count images for each of the 24 UTC hours."""
    return fill_missing_hours(_count_images_by(features, "hour"))


def hourly_by_sensor(detections: DataFrame) -> DataFrame:
    """Count detections for each of the 24 hours, with one column per sensor."""
    sensor = F.col("firms_sensor")
    columns = (
        F.count_if(sensor == code).alias(code.replace("-", "_"))
        for code in SENSOR_CODES
    )
    return fill_missing_hours(
        detections.groupBy(acquisition_hour().alias("hour")).agg(*columns)
    )


def fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Return counts for exactly the ``hour`` values 0 to 23, filling missing hours with zero."""
    hours = create_literal_df(
        counts.sparkSession, [(hour,) for hour in range(24)], "hour int"
    )
    return hours.join(counts, "hour", "left").fillna(0).orderBy("hour")


def summary_metrics(grouped: DataFrame) -> DataFrame:
    """Compute the four summary metrics of rows grouped into fires, as (metric, value) rows."""
    cloud = nan_to_null("cloud_pct")
    metrics = {
        "images_count": F.count("*"),
        "cloud_pct_mean": round_half_even_scaled(F.avg(cloud), 3),
        "cloud_pct_std": round_half_even_scaled(F.stddev_samp(cloud), 3),
        "unique_wildfires": count_unique_fires(),
    }
    values = grouped.agg(
        *(value.cast("double").alias(name) for name, value in metrics.items())
    )
    return values.unpivot([], list(metrics), "metric", "value")


def count_unique_fires() -> Column:
    """Return an aggregate that counts fires in grouped rows. All unusable rows count as one."""
    return F.expr(
        "count_if(row_order = first_id) + least(count_if(first_id IS NULL), 1)"
    )
