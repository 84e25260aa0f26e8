"""Queries that replay the input tables through the streaming jobs and return their output.

Each table is split into several batches, and the job is stopped and restarted between them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.geo import has_valid_coordinates
from emberline.functions.numbers import replace_nan_with_null
from emberline.operators.archive import Archive
from emberline.operators.detections import OBSERVATION_KEYS
from emberline.queries._inputs import read_archive_tables
from emberline.schemas import DETECTION_CORE
from emberline.session import new_workspace, run_concurrently
from emberline.sources.archive import write_archive
from emberline.sources.tables import read_table
from emberline.streaming.archive import ArchiveIngest
from emberline.streaming.detections import DetectionDeduplicator, HourlySensorCounts
from emberline.streaming.feeds import Replay, delivery_number, run_replays
from emberline.streaming.fires import BurnSessions, DailyFires
from emberline.streaming.matching import ImageryAlerts, LiveMatcher
from emberline.streaming.thumbnails import ThumbnailReconciler


def _create_replay(df: DataFrame, arrival_order: Column) -> tuple[Replay, DataFrame]:
    replay = Replay(df.sparkSession, new_workspace(df.sparkSession, "feed"))
    return replay, replay.feed(df, arrival_order)


def _create_detection_replay(
    spark: SparkSession, data_dir: str
) -> tuple[Replay, DataFrame]:
    columns = [
        "detection_id",
        "firms_sensor",
        "country",
        *DETECTION_CORE,
        "frp",
        "landed_at",
    ]
    detections = read_table(spark, data_dir, "detections").select(*columns)
    return _create_replay(detections, F.unix_micros("landed_at"))


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yearly files incrementally and return row counts per source and date."""
    files, lines = read_archive_tables(spark, data_dir)
    replay = Replay(spark, new_workspace(spark, "landing"))
    batch_col = delivery_number(files, F.unix_micros("fetched_at"))

    def stage_batch(index: int) -> None:
        batch = Archive(files.filter(batch_col == index), lines)
        write_archive(batch, replay.waiting_folder(index))

    run_concurrently(
        spark, *(partial(stage_batch, index) for index in range(replay.deliveries))
    )
    job = ArchiveIngest(spark, replay.watched, new_workspace(spark, "ingest"))
    run_replays(job, replay)
    return (
        job.detections.read()
        .groupBy("firms_sensor", "country", "acq_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_valid_coordinates()).alias("located_rows"),
        )
    )


def stream_dedupe_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the detection stream, keeping the first record received for each observation."""
    replay, stream = _create_detection_replay(spark, data_dir)
    job = DetectionDeduplicator(stream, new_workspace(spark, "first-deliveries"))
    run_replays(job, replay)
    return replace_nan_with_null(
        job.table.read().select("detection_id", *OBSERVATION_KEYS, "frp", "landed_at")
    )


def stream_match_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the detection stream against the static scene catalog."""
    replay, stream = _create_detection_replay(spark, data_dir)
    job = LiveMatcher(
        stream, read_table(spark, data_dir, "scenes"), new_workspace(spark, "matches")
    )
    run_replays(job, replay)
    return job.table.read()


def stream_imagery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts emitted by matching the detection stream with the scene stream."""
    catalog = read_table(spark, data_dir, "scenes").drop("footprint")
    detection_replay, detections = _create_detection_replay(spark, data_dir)
    scene_replay, scenes = _create_replay(catalog, F.unix_micros("published_at"))
    job = ImageryAlerts(detections, scenes, new_workspace(spark, "alerts"))
    run_replays(job, detection_replay, scene_replay)
    return job.table.read()


def stream_hourly_sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of on-time and late detections per sensor and clock hour."""
    replay, stream = _create_detection_replay(spark, data_dir)
    job = HourlySensorCounts(stream, new_workspace(spark, "hourly"))
    run_replays(job, replay)
    return job.table.read()


def stream_burn_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize detections per grid cell and return both closed and open burn sessions."""
    replay, stream = _create_detection_replay(spark, data_dir)
    job = BurnSessions(stream, new_workspace(spark, "sessions"))
    run_replays(job, replay)
    job.report_dropped()
    return job.read()


def stream_reconcile_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows emitted once their thumbnail files arrive."""
    log_replay, log = _create_replay(
        read_table(spark, data_dir, "feature_log"), F.col("log_id")
    )
    listing = read_table(spark, data_dir, "run_files")
    file_replay, files = _create_replay(listing, F.unix_micros("modified_at"))
    job = ThumbnailReconciler(log, files, new_workspace(spark, "reconciled"))
    run_replays(job, log_replay, file_replay)
    return job.released.read().select(
        "log_id", "run_id", "thumbnail_file", "size_bytes"
    )


def stream_daily_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fires table, updated incrementally from the detection stream."""
    replay, stream = _create_detection_replay(spark, data_dir)
    job = DailyFires(stream, new_workspace(spark, "daily-fires"))
    run_replays(job, replay)
    return job.table.read()
