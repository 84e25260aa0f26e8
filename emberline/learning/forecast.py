"""Forecast a year of detection counts by country and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.grids import count_monthly_detections
from emberline.session import materialize

# Fraction of a month's weight spread to each adjacent month, to allow for small seasonal shifts.
_SEASON_SMOOTHING = 0.1


def forecast_monthly_detections(
    detections: DataFrame, year: int | None = None, recent_years: int = 5
) -> DataFrame:
    """Forecast monthly detections per country for ``year`` (default: the year after the data ends).

    Counts are skewed, so two estimates are returned. ``likely_detections`` models a typical year
    and is robust to a single extreme one: it averages the month's median over the recent years and
    its seasonal share of their median annual total. ``budget_detections`` is that share of their
    mean annual total, which accounts for large fires; sum this column for capacity planning.
    ``recent_min`` and ``recent_max`` give the month's range.
    """
    counts = count_monthly_detections(detections, "country")
    prior_counts = counts if year is None else counts.filter(F.col("year") < year)
    history = materialize(
        prior_counts.selectExpr("country", "year * 12 + month - 1 serial", "detections")
    )
    first_month, last_month = history.agg(
        F.expr("nvl(min(serial), 0)"), F.expr("nvl(max(serial), 0)")
    ).first()
    lookback_years = min(recent_years, max((last_month - first_month + 1) // 12, 1))
    return _with_season_share(
        _summarize_months(history, last_month, lookback_years)
    ).selectExpr(
        "country",
        f"{year or last_month // 12 + 1} AS year",
        "month",
        "(month_median + share * median_total) / 2 AS likely_detections",
        "share * mean_total AS budget_detections",
        "recent_min",
        "recent_max",
    )


def _summarize_months(
    history: DataFrame, last_month: int, lookback_years: int
) -> DataFrame:
    """Compute the seasonal weight and recent statistics of all twelve months for each country.

    Years are counted back from ``last_month``, the last with data, so a partial year does not lower
    the totals. Each is weighted by the square root of its total so that no single year dominates.
    """
    month_spine = f"explode(sequence({last_month - 12 * lookback_years + 1}, {last_month})) AS serial"
    zero_counts = (
        history.select("country").distinct().selectExpr("country", month_spine, "0L")
    )
    recent_filter = f"FILTER (WHERE age < {lookback_years})"
    return (
        history.union(zero_counts)
        .selectExpr(
            "*",
            f"({last_month} - serial) div 12 AS age",
            "pmod(serial, 12) + 1 AS month",
        )
        .groupBy("country", "age", "month")
        .agg(F.sum("detections").alias("detections"))
        .withColumn(
            "total", F.sum("detections").over(Window.partitionBy("country", "age"))
        )
        .groupBy("country", "month")
        .agg(
            F.expr("sum(detections / sqrt(greatest(total, 1))) AS weight"),
            F.expr(f"median(total) {recent_filter} AS median_total"),
            F.expr(f"avg(total) {recent_filter} AS mean_total"),
            F.expr(f"median(detections) {recent_filter} AS month_median"),
            F.expr(f"min(detections) {recent_filter} AS recent_min"),
            F.expr(f"max(detections) {recent_filter} AS recent_max"),
        )
    )


def _with_season_share(monthly_stats: DataFrame) -> DataFrame:
    country_window = Window.partitionBy("country")
    weights = F.map_from_entries(
        F.collect_list(F.struct("month", "weight")).over(country_window)
    )
    neighbours = (
        weights[F.expr("month % 12 + 1")] + weights[F.expr("(month + 10) % 12 + 1")]
    )
    smoothed = (
        F.col("weight") * (1 - 2 * _SEASON_SMOOTHING) + neighbours * _SEASON_SMOOTHING
    )
    return monthly_stats.withColumn(
        "share", smoothed / F.sum("weight").over(country_window)
    )
