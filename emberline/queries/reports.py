"""Queries for the merged dataset's report and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import reports, sketches
from emberline.plans.report import write_report
from emberline.queries._inputs import export_table_csv
from emberline.session import new_workspace
from emberline.sources.csv_tables import scan_features
from emberline.sources.tables import read_table


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_features")


def dataset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report directory and return its four summary metrics."""
    features = scan_features(spark, export_table_csv(spark, data_dir, "fire_features"))
    return write_report(features, new_workspace(spark, "report"))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per country, in descending order of count."""
    return reports.country_counts(_read_features(spark, data_dir))


def cloud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and dispersion of image cloud cover."""
    return reports.cloud_stats(_read_features(spark, data_dir))


def cloud_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of image cloud cover with ten equal-width bins."""
    return reports.cloud_histogram(_read_features(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per month of the year."""
    return reports.monthly_counts(_read_features(spark, data_dir))


def year_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per year and month."""
    return reports.year_month_counts(_read_features(spark, data_dir))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per UTC hour."""
    return reports.hourly_counts(_read_features(spark, data_dir))


def approx_cloud_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of cloud cover and detection-to-image lag per source."""
    return sketches.cloud_lag_quantiles(_read_features(spark, data_dir))
