"""Queries on past runs: their settings, logs and files, and the dataset merged from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import logs
from emberline.operators import runs as operators
from emberline.plans import dataset, repairs
from emberline.plans.bulk_runs import resume_runs
from emberline.schemas import LOG
from emberline.session import new_workspace
from emberline.sources.run_folders import RunCollection
from emberline.sources.tables import read_satellites, read_tables


def _cast_run_id(rows: DataFrame) -> DataFrame:
    """Cast ``run_id`` back to bigint, since these queries use it as the run directory name."""
    return rows.withColumn("run_id", F.col("run_id").cast("bigint"))


def resolve_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's settings and resolve its source and workload size."""
    runs, detections = read_tables(spark, data_dir, "runs", "detections")
    return operators.resolve_run_configs(
        runs, read_satellites(spark, data_dir), detections
    )


def pending_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interrupted run's unprocessed detections with their original point indexes."""
    runs, detections, feature_log = read_tables(
        spark, data_dir, "runs", "detections", "feature_log"
    )
    settings = operators.read_settings(runs, read_satellites(spark, data_dir))
    projected = detections.select(
        "detection_id", *operators.SOURCE_KEYS, "acq_date", "acq_time"
    )
    pending = operators.find_pending_detections(settings, projected, feature_log)
    return pending.select("run_id", "point_idx", "detection_id")


def resume_interrupted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the directories of incomplete runs and resume them; return the appended rows."""
    runs, feature_log = read_tables(spark, data_dir, "runs", "feature_log")
    collection = RunCollection(spark, new_workspace(spark, "runs"))
    collection.restore(runs.filter("NOT job_completed"), feature_log)
    inputs = read_tables(spark, data_dir, "detections", "scenes")
    resumed = resume_runs(*inputs, collection.path, read_satellites(spark, data_dir))
    return _cast_run_id(resumed.appended).select(
        "run_id",
        "point_idx",
        "image_rank",
        "detection_id",
        "scene_id",
        "thumbnail_file",
    )


def run_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's log rows retained after cleaning and its missing or unlogged images."""
    return logs.run_status_audit(
        *read_tables(spark, data_dir, "runs", "feature_log", "run_files")
    )


def thumbnail_repair_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List thumbnails to refetch and orphaned thumbnails with no matching log row."""
    return logs.thumbnail_repair_list(
        *read_tables(spark, data_dir, "feature_log", "run_files")
    )


def repair_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render missing and empty thumbnails into their run directories; return each one's status."""
    runs, feature_log, run_files = read_tables(
        spark, data_dir, "runs", "feature_log", "run_files"
    )
    imagery_tables = read_tables(spark, data_dir, "run_scenes", "run_blocks")
    satellites = read_satellites(spark, data_dir)
    runs_dir = new_workspace(spark, "runs")
    valid_settings = operators.read_settings(runs, satellites).filter("sound")
    return repairs.repair_thumbnails(
        feature_log, run_files, valid_settings, *imagery_tables, runs_dir, satellites
    ).images


def compact_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the logs without duplicates caused by restarts; return the deduplicated rows."""
    (feature_log,) = read_tables(spark, data_dir, "feature_log")
    return dataset.compact_run_logs(
        feature_log, new_workspace(spark, "compacted")
    ).select(
        *logs.IMAGE_KEYS,
        "log_id",
        "point_idx",
        "image_rank",
        "firms_date",
        "image_date",
        "copies",
    )


def build_clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs to run directories and merge the rows whose thumbnail exists into a dataset."""
    feature_log, run_files = read_tables(spark, data_dir, "feature_log", "run_files")
    output_dir = new_workspace(spark, "dataset")
    RunCollection(spark, f"{output_dir}/runs").append_logs(feature_log)
    clean_dataset = dataset.build_clean_dataset(
        spark, f"{output_dir}/runs", output_dir, run_files
    )
    return _cast_run_id(clean_dataset.rows).select(
        "run_id", *LOG, *operators.SOURCE_KEYS
    )


def refresh_merged_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the merged dataset, overwrite the re-collected sources and return the result."""
    features, feature_log, run_files = read_tables(
        spark, data_dir, "fire_features", "feature_log", "run_files"
    )
    store = dataset.DatasetStore(spark, new_workspace(spark, "dataset"))
    store.load(features)
    store.refresh(feature_log, run_files)
    return store.read()
