"""Tests for jobs that write tables: output contents, idempotency and failure recovery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberline.plans.catalog import SceneStore, publish_flat_catalog
from emberline.plans.detections import (
    DetectionStore,
    UpsertResult,
    prepare_work_lists,
    publish_fire_catalog,
    validate_detections,
)
from emberline.plans.report import write_report
from emberline.sources.csv_tables import scan_csv, scan_detections, write_csv
from emberline.sources.versioned import CompactingTable, PartitionedTable
from tests.builders import at, detection, feature, collect_sorted, scene, table


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a runner that interrupts an action after it writes a table version, before the commit."""

    def write_without_commit(self, df, version):
        writer = df.withColumn("part", self.partition).write.partitionBy("part")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(f"{self.path}/version={version}")
        raise InterruptedError

    def run(action):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(PartitionedTable, "write", write_without_commit)
            action()

    return run


def log_row(log_id: int, run_id: int, file_name: str | None, **overrides) -> dict:
    return feature(
        0, log_id=log_id, run_id=run_id, thumbnail_file=file_name, **overrides
    )


def test_write_csv_overwrites_only_on_success_and_archives_previous_table(
    spark, tmp_path
):
    path = f"{tmp_path}/numbers.csv"
    write_csv(spark.range(1), path)
    with pytest.raises(Exception, match="made-up failure"):
        write_csv(
            spark.range(1).selectExpr("string(raise_error('made-up failure')) id"), path
        )
    assert collect_sorted(scan_csv(spark, path), "id") == ["0"]

    write_csv(spark.range(1, 2), path)
    assert collect_sorted(scan_csv(spark, path), "id") == ["1"]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "_replaced",
        "numbers.csv",
    ]
    (archived_path,) = (tmp_path / "_replaced").iterdir()
    assert collect_sorted(scan_csv(spark, str(archived_path)), "id") == ["0"]


def test_validation_quarantines_invalid_rows_and_overwrites_outputs(spark, tmp_path):
    validate_detections(
        table(spark, "detections", [detection(9, country="Mu")]), str(tmp_path)
    )
    rows = [detection(1), detection(2, latitude=91.0), detection(3, acq_time=1260)]
    result = validate_detections(table(spark, "detections", rows), str(tmp_path))

    assert (result.rows_in, result.kept) == (3, 1)
    assert (
        tmp_path / "accepted/firms_sensor=modis/country=Atlantis/year=2021"
    ).is_dir()
    assert collect_sorted(spark.read.parquet(result.path), "detection_id") == [1]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    rejection_reasons = collect_sorted(quarantine, "acq_time", "verdict")
    assert rejection_reasons == [(1200, "bad_position"), (1260, "bad_time")]


def test_work_lists_count_rows_dropped_by_mission_filter(spark):
    rows = [
        detection(1),
        detection(2, acq_date="2013-02-10"),
        detection(3, acq_date=""),
    ]
    for satellite, expected_count, expected_dropped in (
        ("landsat-8", 1, 1),
        ("hubble", 3, 0),
    ):
        indexed, pre_mission_count = prepare_work_lists(
            table(spark, "detections", rows), satellite
        )
        assert (indexed.count(), pre_mission_count) == (
            expected_count,
            expected_dropped,
        )


def test_detection_upsert_handles_overlaps_retries_and_failures(
    spark, tmp_path, stop_before_commit
):
    initial_rows = [
        detection(1, frp=1.0),
        detection(2, hours=-9000),
        detection(3, acq_time=None),
    ]
    revised_row = detection(4, acq_date="2021-6-15", frp=None, landed_at=at(50))
    updates = table(
        spark, "detections", [initial_rows[0], revised_row, detection(5, 11.0)]
    )
    store = DetectionStore(spark, str(tmp_path), period="month")

    assert store.merge(table(spark, "detections", initial_rows)) == UpsertResult(
        2, 0, rejected=1
    )
    stop_before_commit(lambda: store.merge(updates))
    assert collect_sorted(store.read(), "detection_id") == [1, 2]
    assert store.merge(updates) == UpsertResult(inserted=1, updated=1, rejected=0)
    assert store.merge(updates) == UpsertResult(0, 0, 0)
    stored_rows = collect_sorted(store.read(), "detection_id", "frp", "deliveries")
    assert stored_rows == [(2, None, 1), (4, None, 2), (5, None, 1)]
    rewritten_partitions = (tmp_path / "observations/version=1").glob("part=*")
    assert [path.name for path in rewritten_partitions] == ["part=2021-06"]


def test_files_without_ids_are_merged_exactly_once(spark, tmp_path):
    store = DetectionStore(spark, f"{tmp_path}/store")
    results = []
    header = "latitude,longitude,acq_date,acq_time"
    for latitudes in ((1, 2), (3, 4), (1, 2)):
        lines = (f"\n{latitude},20,2021-06-15,1200" for latitude in latitudes)
        (tmp_path / "modis_Mu.csv").write_text(header + "".join(lines))
        results.append(store.merge(scan_detections(spark, f"{tmp_path}/modis_Mu.csv")))
    assert results == [
        UpsertResult(2, 0, 0),
        UpsertResult(2, 0, 0),
        UpsertResult(0, 0, 0),
    ]
    assert collect_sorted(store.read(), "latitude", "deliveries") == [
        (n, 1) for n in (1, 2, 3, 4)
    ]


def test_compaction_limits_file_count_of_growing_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(CompactingTable, "FAN_IN", 2)
    target_table = CompactingTable(spark, str(tmp_path), F.expr("id = 2"), "id bigint")
    file_counts = []
    for version in range(7):
        target_table.write(
            spark.range(version, version + 1), target_table.next_version()
        )
        file_counts.append(len(target_table.read(only=["false"]).inputFiles()))
    assert file_counts == [1, 1, 1, 2, 1, 2, 2]
    assert collect_sorted(target_table.read(), "id") == list(range(7))
    assert collect_sorted(target_table.read(before=4), "id") == list(range(4))


def test_scene_upsert_keeps_latest_version(spark, tmp_path, stop_before_commit):
    newer = table(
        spark, "scenes", [scene(1, cloud=5.0, published_at=at(99)), scene(7, 24)]
    )
    older = table(spark, "scenes", [scene(3), scene(2), scene(8, tile_code=None)])
    store = SceneStore(spark, str(tmp_path))
    store.merge(newer)
    stop_before_commit(lambda: store.merge(older))
    store.merge(older)
    store.merge(older)
    cloud_column = "properties.cloudy_pixel_percentage"
    current_rows = collect_sorted(
        store.read(), "scene_id", cloud_column, "replaced_ids"
    )
    assert current_rows == [(1, 5.0, [2, 3]), (7, 10.0, [])]
    assert collect_sorted(store.quarantine.read(), "scene_id") == [8]


def test_catalogs_are_partitioned_by_satellite_and_by_year(spark, tmp_path):
    scenes = table(spark, "scenes", [scene(1), scene(2, satellite="aqua")])
    publish_flat_catalog(scenes, str(tmp_path), only="aqua")
    flat_scenes = spark.read.parquet(f"{tmp_path}/flat_scenes/satellite=aqua")
    assert collect_sorted(flat_scenes, "scene_id", "west") == [(2, 20.0)]
    with pytest.raises(ValueError, match="Unknown satellite"):
        publish_flat_catalog(scenes, str(tmp_path), only="hubble")

    publish_fire_catalog(
        table(spark, "detections", [detection(1), detection(2)]), str(tmp_path)
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/daily_fires/year=2021"), "detections"
    ) == [2]


def test_report_tables_are_consistent(spark, tmp_path):
    rows = [feature(n, 10 + n // 2, cloud_pct=n / 10) for n in range(11)]
    write_report(
        table(spark, "fire_features", [*rows, feature(11, None)]), str(tmp_path)
    )
    report = {path.stem: scan_csv(spark, str(path)) for path in tmp_path.iterdir()}

    assert dict(collect_sorted(report["metrics"], "metric", "value")) == {
        "images_count": "12.0",
        "cloud_pct_mean": "0.5",
        "cloud_pct_std": "0.332",
        "unique_wildfires": "7.0",
    }
    points = set(collect_sorted(report["fire_map_points"], "row_order", "fire_id"))
    assert len(points) == 7
    assert points < set(
        collect_sorted(report["firms_with_fire_id"], "row_order", "fire_id")
    )
    bins = collect_sorted(report["cloud_histogram"], "bin", "images")
    assert "".join(image_count for _, image_count in bins) == "1120121012"
    assert collect_sorted(report["country_counts"], "count_total", "count_unique") == [
        ("12", "7")
    ]
    row_counts = [
        report[f"images_per_{dimension}"].count()
        for dimension in ("country", "month", "hour")
    ]
    assert row_counts == [1, 1, 24]
