"""Test run folder outputs and resuming interrupted runs."""

from __future__ import annotations

import json

import pytest

from emberline.kernels.folders import SharedFolder
from emberline.operators.logs import find_pending_points
from emberline.plans.match_runs import InputChangedError, run_match
from emberline.schemas import LOG
from emberline.settings import MatchSettings
from emberline.sources.run_folders import RunFolder
from tests.builders import (
    decode_png,
    detection,
    make_grey_blocks,
    collect_sorted,
    scene,
    spark_settings,
    table,
)

THUMBNAIL_NAMES = [f"point_{index}.png" for index in range(5)]


@pytest.fixture
def detections(spark):
    matched = [detection(n, 10.1 + n / 10, hours=-n) for n in range(4)]
    on_boundary = detection(4, 10.0, hours=-4)
    dropped = [detection(5, acq_date="2014-01-01"), detection(6, acq_date=None)]
    return table(spark, "detections", [*matched, on_boundary, *dropped])


@pytest.fixture
def scenes(spark):
    return table(spark, "scenes", [scene(1, 0.5)])


def stop(*_args, **_kwargs):
    raise InterruptedError


def test_run_writes_settings_log_thumbnails_and_marker(
    spark, detections, scenes, tmp_path
):
    blocks = table(spark, "scene_blocks", make_grey_blocks(1))
    settings = MatchSettings(thumb_size=8, buffer_m=500, max_hours=6)
    run = run_match(detections, scenes, str(tmp_path), settings, blocks)

    assert (run.logged, run.failed_thumbnails, run.before_mission, run.undated) == (
        5,
        1,
        1,
        1,
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        *("_manifest", "_matched", "_numbered"),
        *("config.json", "firms_features.csv", "job_completed"),
        *THUMBNAIL_NAMES[:4],
    ]
    assert MatchSettings.from_json((tmp_path / "config.json").read_text()) == settings
    image = decode_png((tmp_path / "point_0.png").read_bytes())
    assert image.shape == (8, 8, 3) and (image == 128).all()
    assert collect_sorted(run.folder.read_log(), *LOG)[1] == (
        *(10.1, 20.5, "2021-06-15T12:00:00", "2021-06-15T12:30:00", 0.5, 10.0),
        *("point_0.png", "sentinel-2", "modis_Atlantis"),
    )
    for part in (tmp_path / "firms_features.csv").glob("part-*"):
        assert part.read_text().startswith(",".join(LOG))


def test_run_reads_each_detection_once(spark, detections, scenes, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    run = run_match(
        detections.mapInArrow(count_rows, detections.schema), scenes, str(tmp_path)
    )
    assert (run.logged, rows_read.value) == (5, 7)


def test_run_without_detections_completes_with_empty_log(spark, scenes, tmp_path):
    run = run_match(table(spark, "detections", []), scenes, str(tmp_path))
    assert (run.logged, run.before_mission, run.undated) == (0, 0, 0)
    assert run.folder.is_complete() and run.folder.read_log().isEmpty()


def test_unknown_satellite_is_rejected_before_any_write(detections, scenes, tmp_path):
    with pytest.raises(ValueError, match="Unknown satellite"):
        run_match(detections, scenes, str(tmp_path), MatchSettings(satellite="hubble"))
    assert not any(tmp_path.iterdir())


def test_interrupted_run_resumes_with_saved_settings(
    detections, scenes, tmp_path, monkeypatch
):
    new_settings = MatchSettings(satellite="landsat-8", max_hours=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunFolder, "append_log", stop)
        run_match(detections, scenes, str(tmp_path))
    names = sorted(path.name for path in tmp_path.iterdir())
    assert names == ["_manifest", "_matched", "_numbered", "config.json"]

    partial_run = run_match(detections, scenes, str(tmp_path), new_settings, share=0.4)
    assert partial_run.logged == 2 and not partial_run.folder.is_complete()
    parts = {
        part: part.read_bytes() for part in tmp_path.glob("firms_features.csv/part-*")
    }
    with pytest.raises(InputChangedError):
        run_match(detections.replace(10.1, 10.11), scenes, str(tmp_path))

    assert (
        run_match(detections.repartition(3), scenes, str(tmp_path), new_settings).logged
        == 3
    )
    rerun = run_match(detections, scenes, str(tmp_path), new_settings)
    assert rerun.logged == 0 and rerun.folder.is_complete()
    assert collect_sorted(rerun.folder.read_log(), "thumbnail_file") == THUMBNAIL_NAMES
    assert all(part.read_bytes() == content for part, content in parts.items())


def test_log_excludes_uncommitted_part_files_from_killed_job(
    detections, scenes, tmp_path
):
    uncommitted_part = (
        tmp_path / "firms_features.csv/_temporary/0/task_1_m_0/part-0.csv"
    )
    uncommitted_part.parent.mkdir(parents=True)
    uncommitted_part.write_text(f"{','.join(LOG)}\n,,,,,,point_0.png,,\n")
    (tmp_path / "config.json").write_text(MatchSettings().to_json())
    log = run_match(detections, scenes, str(tmp_path)).folder.read_log()
    assert collect_sorted(log, "thumbnail_file") == THUMBNAIL_NAMES


def test_single_file_log_is_backfilled_without_modifying_original(
    detections, scenes, tmp_path
):
    lines = [",".join(LOG), *(f",,,,,,point_{index}.png,," for index in (0, 3, 1))]
    (tmp_path / "firms_features.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "config.json").write_text(
        json.dumps({"BUFFER_METERS": {"default": 2000}})
    )
    run = run_match(detections, scenes, str(tmp_path))
    assert collect_sorted(run.matches, "point_idx") == [2, 4]
    assert collect_sorted(run.folder.read_log(), "thumbnail_file") == THUMBNAIL_NAMES
    assert (tmp_path / "firms_features.csv").read_text().splitlines() == lines


def test_zero_padded_point_index_does_not_count_as_logged(spark):
    names = [
        "point_0.png",
        "point_001.png",
        "point_2_01.png",
        "point_00_1.png",
        "point_3.PNG",
    ]
    log = table(spark, "feature_log", [{"thumbnail_file": name} for name in names])
    assert collect_sorted(
        find_pending_points(spark.range(4).toDF("point_idx"), log), "point_idx"
    ) == [1, 3]


def test_large_single_file_log_is_split_into_partitions(spark, tmp_path):
    lines = [",".join(LOG), *(f",,,,,,point_{index}.png,," for index in range(2000))]
    (tmp_path / "firms_features.csv").write_text("\n".join(lines))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        log = (
            RunFolder(spark, str(tmp_path))
            .read_log()
            .selectExpr("spark_partition_id() AS task")
        )
        partition_ids = collect_sorted(log, "task")
    assert len(partition_ids) == 2000 and len(set(partition_ids)) > 10


def test_single_thumbnail_write_failure_does_not_abort_run(
    spark, detections, scenes, tmp_path
):
    (tmp_path / "point_1.png/in the way").mkdir(parents=True)
    blocks = table(spark, "scene_blocks", make_grey_blocks(1))
    run = run_match(
        detections, scenes, str(tmp_path), MatchSettings(thumb_size=4), blocks
    )
    assert (run.logged, run.failed_thumbnails, run.folder.is_complete()) == (5, 2, True)
    assert collect_sorted(run.matches.filter("ok"), "point_idx") == [0, 2, 3]
    assert not list(tmp_path.glob(".*"))
    with pytest.raises(OSError):
        SharedFolder(f"file:{tmp_path}/config.json").try_write("point_0.png", b"")


def test_settings_use_satellite_specific_buffer_radius():
    radii = {"default": 1, "aqua": 2}
    config = {"IMAGES_SATELLITE": "aqua", "BUFFER_METERS": radii, "CSV_PATH": "NULL"}
    assert MatchSettings.from_json(json.dumps(config)) == MatchSettings(
        "aqua", buffer_m=2
    )
    assert MatchSettings("aqua").profile().buffer_m == 30000
    with pytest.raises(ValueError, match="max_images"):
        MatchSettings(max_images=0)
