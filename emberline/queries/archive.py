"""Queries on the downloaded yearly archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import archive as operators
from emberline.plans.archive_campaign import run_archive_campaign
from emberline.plans.archives import match_archive, merge_archives
from emberline.queries._inputs import export_archive_files, read_archive_tables
from emberline.schemas import ARCHIVE_READINGS, LOG
from emberline.session import materialize, new_workspace, scratch_folder
from emberline.settings import MatchSettings
from emberline.sources import archive as sources
from emberline.sources.tables import read_satellites, read_table, read_tables


def merge_yearly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the readable yearly files into one CSV per sensor and country; return their rows."""
    archive_dir = export_archive_files(spark, data_dir)
    merged = merge_archives(spark, archive_dir, f"{archive_dir}/merged")
    return merged.detections.select(*operators.YEARLY_FILE_KEYS, *ARCHIVE_READINGS)


def match_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the yearly files and run scene matching for each source; return all log rows."""
    scenes = read_table(spark, data_dir, "scenes")
    output_dir = new_workspace(spark, "archive-runs")
    return match_archive(
        export_archive_files(spark, data_dir), scenes, output_dir
    ).select(*LOG)


def resume_archive_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an all-satellite archive campaign, resume with new settings and return all logs.

    The interruption leaves a third of the runs complete, a third half done and a third not started.
    Saved settings and exclusion points take precedence, so the logs match an uninterrupted campaign.
    """
    scenes, exclusion_points = read_tables(
        spark, data_dir, "scenes", "exclusion_points"
    )
    campaign_args = (
        export_archive_files(spark, data_dir),
        scenes,
        new_workspace(spark, "campaign"),
    )
    satellites = read_satellites(spark, data_dir)
    settings = MatchSettings(max_images=3)
    run_archive_campaign(
        *campaign_args,
        settings,
        exclusion_points,
        satellites=satellites,
        shares=(1, 0.5, 0),
    )
    campaign = run_archive_campaign(
        *campaign_args, MatchSettings(max_hours=2), satellites=satellites
    )
    return campaign.runs.logs().select(*LOG)


def scan_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded file; return its row count or the reason a merge would skip it."""
    with scratch_folder(spark) as scratch_dir:
        archive = sources.scan_archive(
            spark, export_archive_files(spark, data_dir), scratch=scratch_dir
        )
        validated_files = materialize(operators.validate_files(archive))
    return validated_files.select(
        "file_name", *operators.YEARLY_FILE_KEYS, "row_count", "problem"
    )


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected yearly file is present, empty, unreadable or missing."""
    return operators.archive_coverage(read_archive_tables(spark, data_dir))


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's added, dropped and reordered columns across years, with fill rates."""
    return operators.archive_schema_drift(read_archive_tables(spark, data_dir))
