"""Tests for streaming jobs, fed file by file with simulated crashes before micro-batch commits.

Each input file is dated a year before the previous one, since files moved into a source
directory can have out-of-order modification times.
"""

from __future__ import annotations

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emberline.schemas import TABLES, to_ddl
from emberline.sources.versioned import AppendTable
from emberline.streaming.archive import ArchiveIngest
from emberline.streaming.detections import DetectionDeduplicator, HourlySensorCounts
from emberline.streaming.feeds import read_parquet_stream
from emberline.streaming.fires import BurnSessions, DailyFires
from emberline.streaming.matching import ImageryAlerts, LiveMatcher
from emberline.streaming.thumbnails import ThumbnailReconciler
from tests.builders import (
    at,
    detection,
    feature,
    collect_sorted,
    scene,
    spark_settings,
    table,
)


def backdate(path: Path, years: int) -> None:
    timestamp = time.time() - years * 365 * 86400
    os.utime(path, (timestamp, timestamp))


class Feed:
    """A Parquet file stream source for one table."""

    def __init__(self, spark, folder: Path, name: str, **options) -> None:
        self.spark = spark
        self.folder = folder / name
        self.name = name
        self.deliveries = 0
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), to_ddl(TABLES[name]), **options
        )

    def deliver(self, *rows: dict) -> None:
        staging_path = self.folder / ".draft"
        pq.write_table(table(self.spark, self.name, rows).toArrow(), staging_path)
        backdate(staging_path, self.deliveries)
        self.deliveries += 1
        staging_path.rename(self.folder / f"{self.deliveries}.parquet")


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path, "detections")


def process_available(job):
    query = job.start()
    query.awaitTermination()
    return query


def process_and_replay_last_batch(job) -> None:
    """Process new rows, then delete the latest checkpoint commit and replay that batch."""
    process_available(job)
    commits_dir = Path(job.job_dir, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for commit_file in (
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ):
        commit_file.unlink()
    process_available(job)


def test_files_are_ingested_or_skipped_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    job = ArchiveIngest(spark, str(landing), f"{tmp_path}/job")
    (landing / "modis_2020_Mu.csv").write_text(
        "latitude,longitude,acq_date,acq_time\n1,2,x,5\n"
    )
    (landing / "modis_2021_Mu.csv").touch()
    process_available(job)
    (landing / "modis_2022_Mu.csv").write_text(
        "acq_time,acq_date,longitude,latitude\n6,y,4,3\n"
    )
    (landing / "modis_Mu.csv").write_text(
        "latitude,longitude,acq_date,acq_time\n1,2,x,5\n"
    )
    backdate(landing / "modis_2022_Mu.csv", 1)
    process_and_replay_last_batch(job)
    assert collect_sorted(job.detections.read(), "latitude", "acq_time") == [
        (1.0, 5),
        (3.0, 6),
    ]
    assert collect_sorted(job.skipped.read(), "file_name", "problem") == [
        ("modis_2021_Mu.csv", "no header"),
        ("modis_Mu.csv", "not a yearly file"),
    ]


def test_deduplication_keeps_only_first_occurrence_regardless_of_lateness(
    feed, tmp_path
):
    job = DetectionDeduplicator(feed.stream, f"{tmp_path}/job")
    feed.deliver(detection(2), detection(1), detection(3, hours=5000))
    process_available(job)
    late_arrival = {"landed_at": at(9000)}
    feed.deliver(
        detection(4, acq_date="2021-6-15", **late_arrival),
        detection(5, hours=-9000, **late_arrival),
    )
    process_and_replay_last_batch(job)
    assert collect_sorted(job.table.read(), "detection_id") == [1, 3, 5]


def test_job_runs_with_processing_time_trigger(feed, tmp_path):
    job = DetectionDeduplicator(feed.stream, f"{tmp_path}/job")
    query = job.start(every="1 second")
    try:
        for detection_id, latitude in enumerate([10.0, 10.0, 11.0]):
            feed.deliver(detection(detection_id, latitude))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.table.read(), "detection_id") == [0, 2]


def test_matches_are_appended_once(spark, feed, tmp_path):
    job = LiveMatcher(
        feed.stream, table(spark, "scenes", [scene(7, -10)]), f"{tmp_path}/job"
    )
    feed.deliver(detection(1, latitude=None))
    process_available(job)
    feed.deliver(detection(2), detection(3, hours=1))
    process_and_replay_last_batch(job)
    assert collect_sorted(job.table.read(), "detection_id", "scene_id") == [(2, 7)]


def test_alerts_buffer_both_streams_and_evict_expired_state(spark, feed, tmp_path):
    catalog = Feed(spark, tmp_path, "scenes")
    job = ImageryAlerts(feed.stream, catalog.stream, f"{tmp_path}/job")
    feed.deliver(detection(1, landed_at=at(1)))
    process_available(job)
    catalog.deliver(scene(7, published_at=at(2)))
    process_available(job)
    assert collect_sorted(job.table.read(), "detection_id", "scene_id") == [(1, 7)]

    feed.deliver(detection(2, landed_at=at(74)), detection(3, 50.0, hours=900))
    catalog.deliver(
        scene(8, published_at=at(73)), scene(9, published_at=at(73.01)), scene(6, 900)
    )
    process_and_replay_last_batch(job)
    pairs = collect_sorted(job.table.read(), "detection_id", "scene_id")
    assert pairs == [(1, 7), (1, 8), (2, 7), (2, 8), (2, 9)]
    assert collect_sorted(job.waiting.read(), "detection_id", "scene_id") == [
        (3, None),
        (None, 6),
    ]


def test_late_row_updates_its_event_time_hour(feed, tmp_path):
    job = HourlySensorCounts(feed.stream, f"{tmp_path}/job")
    feed.deliver(
        detection(1, landed_at=at(24)),
        detection(2, hours=100),
        detection(3, hours=9000),
    )
    process_available(job)
    feed.deliver(detection(4, hours=0.5, landed_at=at(9999)))
    process_and_replay_last_batch(job)
    counts = [
        row[1:]
        for row in collect_sorted(job.table.read(), "hour_start", "on_time", "late")
    ]
    assert counts == [(1, 1), (1, 0), (1, 0)]


def test_out_of_order_row_merges_two_sessions(feed, tmp_path):
    job = BurnSessions(feed.stream, f"{tmp_path}/job")
    other_cell_detection = detection(3, 50.0, hours=96, landed_at=at(96))
    feed.deliver(detection(1), detection(2, hours=48), other_cell_detection)
    process_available(job)
    assert (job.finished().count(), job.read().count()) == (0, 3)

    feed.deliver(
        detection(4, hours=24, landed_at=at(96), frp=7.0),
        detection(5, hours=23, landed_at=at(96)),
        detection(6, hours=300),
    )
    process_and_replay_last_batch(job)
    assert job.report_dropped() == {"too_late": 1, "too_early": 0}
    closed_sessions = collect_sorted(job.finished(), "cell_y", "detections", "max_frp")
    assert closed_sessions == [(105, 3, 7.0), (500, 1, None)]
    assert collect_sorted(job.read(), "detections") == [1, 1, 3]


def test_late_detection_merges_two_fires(feed, tmp_path):
    job = DailyFires(feed.stream, f"{tmp_path}/job")
    feed.deliver(detection(1, 10.0), detection(2, 10.04), detection(3, hours=24))
    process_available(job)
    assert collect_sorted(job.table.read(), "first_detection_id") == [1, 2, 3]
    feed.deliver(detection(4, 10.02, landed_at=at(5000)))
    process_and_replay_last_batch(job)
    assert collect_sorted(job.table.read(), "first_detection_id", "detections") == [
        (1, 3),
        (3, 1),
    ]


def test_log_rows_reconcile_with_files_in_either_arrival_order(spark, tmp_path):
    def make_log_row(log_id, run_id, name):
        return feature(0, log_id=log_id, run_id=run_id, thumbnail_file=name)

    log_feed = Feed(spark, tmp_path, "feature_log")
    file_feed = Feed(spark, tmp_path, "run_files")
    job = ThumbnailReconciler(log_feed.stream, file_feed.stream, f"{tmp_path}/job")
    log_feed.deliver(
        make_log_row(1, 1, "a.png"),
        make_log_row(2, 2, "a.png"),
        make_log_row(3, 1, None),
    )
    file_feed.deliver({"run_id": 1, "file_name": "b.png", "size_bytes": 0})
    process_available(job)
    assert job.released.read().isEmpty()

    log_feed.deliver(make_log_row(4, 1, "b.png"), make_log_row(5, 1, "b.png"))
    file_feed.deliver({"run_id": 1, "file_name": "a.png", "size_bytes": 9})
    process_and_replay_last_batch(job)
    assert collect_sorted(job.released.read(), "log_id", "size_bytes") == [
        (1, 9),
        (4, 0),
        (5, 0),
    ]
    assert collect_sorted(job.waiting.read(), "log_id") == [2]


def test_dropped_row_counts_accumulate_across_restarts_and_batches(spark, tmp_path):
    feed = Feed(spark, tmp_path, "detections", batch_bytes=1)
    with spark_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "1"}):
        for total in (2, 4):
            for _ in range(2):
                feed.deliver(
                    detection(1, landed_at=at(73)), detection(2, landed_at=at(-1))
                )
            job = BurnSessions(feed.stream, f"{tmp_path}/job")
            assert job.report_dropped() == {"too_late": total, "too_early": total}
    assert len(list(tmp_path.glob("job/dropped/totals/version=*"))) == 4


@pytest.mark.parametrize("make_job", [DetectionDeduplicator, DailyFires])
def test_batch_reads_and_rewrites_only_affected_month_partition(
    spark, tmp_path, monkeypatch, make_job
):
    feed = Feed(spark, tmp_path, "detections", batch_bytes=1)
    job = make_job(feed.stream, f"{tmp_path}/job")
    for month in range(3):
        feed.deliver(detection(month, hours=730 * month))
    process_available(job)

    partitions_read = []
    original_scan = AppendTable._scan

    def scan_spy(table, folders):
        df = original_scan(table, folders)
        partitions_read.extend(Path(file).parent.name for file in df.inputFiles())
        return df

    monkeypatch.setattr(AppendTable, "_scan", scan_spy)
    feed.deliver(detection(9, 50.0))
    process_available(job)
    partitions_written = [path.name for path in tmp_path.glob("job/*/version=3/part=*")]
    assert partitions_read == partitions_written and set(partitions_read) == {
        "part=2021-06"
    }
    assert job.table.read().count() == 4
