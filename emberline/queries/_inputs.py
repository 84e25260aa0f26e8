"""Helpers that convert a data directory's tables to the input formats the jobs expect."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from emberline.operators.archive import Archive
from emberline.plans.bulk_runs import run_every_satellite
from emberline.session import new_workspace
from emberline.settings import MatchSettings
from emberline.sources.archive import write_archive
from emberline.sources.csv_tables import write_csv
from emberline.sources.run_folders import RunCollection
from emberline.sources.tables import read_satellites, read_table, read_tables

# Upsert queries first load the rows that arrived before this timestamp, then merge in the rest.
INITIAL_LOAD_CUTOFF = datetime(2020, 9, 10, tzinfo=timezone.utc)

# Settings for queries that collect images from all satellites at once.
ALL_SATELLITES_SETTINGS = MatchSettings(max_images=3, thumb_size=256)


def read_archive_tables(spark: SparkSession, data_dir: str) -> Archive:
    """Read the archive from its two tables in the data directory."""
    return Archive(*read_tables(spark, data_dir, "archive_files", "archive_lines"))


def export_archive_files(spark: SparkSession, data_dir: str) -> str:
    """Export the archive in its raw download layout and return the output directory."""
    download_dir = new_workspace(spark, "downloads")
    write_archive(read_archive_tables(spark, data_dir), download_dir)
    return download_dir


def export_table_csv(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table as CSV and return its path."""
    path = f"{new_workspace(spark, 'export')}/{table_name}.csv"
    write_csv(read_table(spark, data_dir, table_name), path)
    return path


def create_satellite_runs(spark: SparkSession, data_dir: str) -> RunCollection:
    """Create a run with thumbnails for each satellite and return the run collection."""
    *inputs, blocks = read_tables(
        spark, data_dir, "detections", "scenes", "scene_blocks"
    )
    runs_dir = new_workspace(spark, "runs")
    satellites = read_satellites(spark, data_dir)
    run_every_satellite(*inputs, runs_dir, ALL_SATELLITES_SETTINGS, satellites, blocks)
    return RunCollection(spark, runs_dir)
