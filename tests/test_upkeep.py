"""Tests for maintenance jobs: repairs, incremental updates, resumed runs and thumbnail refresh."""

from __future__ import annotations
from pathlib import Path

import pytest

from emberline.functions.times import DAY_MS
from emberline.plans.archive_campaign import run_archive_campaign
from emberline.plans.match_runs import InputChangedError, run_match
from emberline.plans.repairs import repair_run_folders
from emberline.plans.run_updates import PERIOD_DAYS, update_run
from emberline.plans.thumbnail_updates import refresh_thumbnails
from emberline.profiles import AQUA, SENTINEL_2
from emberline.settings import MatchSettings
from emberline.sources.files import Storage
from emberline.sources.run_folders import RunCollection, RunFolder
from tests.builders import (
    at,
    decode_png,
    detection,
    make_grey_blocks,
    to_epoch_millis,
    collect_sorted,
    scene,
    table,
)


def snapshot(folder: Path) -> dict[Path, tuple]:
    files = filter(Path.is_file, folder.rglob("*"))
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


def test_repair_backfills_thumbnails_as_blocks_arrive(spark, tmp_path):
    detections = table(
        spark, "detections", [detection(n, hours=-24 * n) for n in range(4)]
    )
    scenes = table(spark, "scenes", [scene(n, -24 * n) for n in range(4)])

    def make_blocks(*scene_ids: int):
        return table(
            spark, "scene_blocks", [b for n in scene_ids for b in make_grey_blocks(n)]
        )

    run_match(
        detections,
        scenes,
        f"{tmp_path}/a run",
        MatchSettings(thumb_size=6),
        make_blocks(0, 1),
    )
    (tmp_path / "a run/point_1.png").write_bytes(b"")
    (tmp_path / "a run/orphan.png").write_bytes(b"")
    before = snapshot(tmp_path)
    del before[tmp_path / "a run/point_1.png"]

    result = repair_run_folders(str(tmp_path), scenes, make_blocks(0, 1, 2))
    assert (result.repaired, result.lacking) == ({"a run": 2}, {"a run": 1})
    assert collect_sorted(
        result.images, "thumbnail_file", "problem", "outcome", "red_sum"
    ) == [
        ("point_1.png", "empty", "repaired", 36 * 128),
        ("point_2.png", "missing", "repaired", 36 * 128),
        ("point_3.png", "missing", "no_pixels", None),
    ]
    assert decode_png((tmp_path / "a run/point_1.png").read_bytes()).shape == (6, 6, 3)
    assert (after := snapshot(tmp_path)).items() > before.items()

    assert repair_run_folders(
        str(tmp_path), scenes, make_blocks(0, 1, 2, 3)
    ).lacking == {"a run": 0}
    manifest_path, image_path = sorted(
        path for path, _ in snapshot(tmp_path).items() - after.items()
    )
    assert (manifest_path.parent.name, image_path.name) == ("_manifest", "point_3.png")


def test_update_corrects_matches_and_preserves_file_names(spark, tmp_path, monkeypatch):
    old_detections = table(
        spark, "detections", [detection(n, hours=-24 * n) for n in range(4)]
    )
    # The new IDs collide with the run's existing IDs, as they would in a second CSV file.
    new_detections = table(
        spark, "detections", [detection(0, hours=1), detection(1, None, hours=2)]
    )
    catalog = [scene(n, -24 * n) for n in range(3)]
    initial_scenes = table(spark, "scenes", catalog)
    catalog += [scene(11, -25), scene(12, -49, bands=[]), scene(13, -72)]
    updated_scenes = table(spark, "scenes", catalog)
    run_match(old_detections, initial_scenes, str(tmp_path), MatchSettings(max_hours=2))

    def read_logged_files() -> list[str]:
        return collect_sorted(
            RunFolder(spark, str(tmp_path)).read_log(), "thumbnail_file"
        )

    def interrupt_log_swap(storage, source, target, original_move=Storage.move):
        if source.endswith("/log"):
            raise InterruptedError
        original_move(storage, source, target)

    result = update_run(new_detections, updated_scenes, str(tmp_path))
    assert (result.added, result.replaced, result.removed, result.kept) == (2, 1, 1, 1)
    assert collect_sorted(
        result.changes, "point_idx", "old_scene_id", "scene_id", "change"
    ) == [
        (0, 0, 0, "kept"),
        (1, 1, 11, "replaced"),
        (2, 2, None, "removed"),
        (3, None, 13, "added"),
        (5, None, 0, "added"),
    ]
    assert read_logged_files() == [f"point_{n}.png" for n in (0, 1, 3, 5)]
    before = snapshot(tmp_path)
    assert (
        update_run(new_detections, updated_scenes, str(tmp_path)).kept == 4
        and snapshot(tmp_path) == before
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "move", interrupt_log_swap)
        update_run(new_detections, initial_scenes, str(tmp_path))
    assert read_logged_files() == [f"point_{n}.png" for n in (0, 1, 3, 5)]
    update_run(new_detections, initial_scenes, str(tmp_path))
    assert read_logged_files() == [f"point_{n}.png" for n in (0, 1, 2, 5)]


def test_update_reprocesses_only_affected_periods(spark, tmp_path):
    # Point 0 is at 23:00 on the last day of a period; the others precede it at 50-day intervals.
    days_left = PERIOD_DAYS - 1 - to_epoch_millis(at(0)) // DAY_MS % PERIOD_DAYS
    hours = [11 + 24 * (days_left - 50 * n) for n in range(6)]
    points = [detection(n, hours=offset) for n, offset in enumerate(hours)]
    catalog = {n: scene(n, hours[n]) for n in range(1, 6)}

    def make_inputs(*detections: dict) -> tuple:
        return table(spark, "detections", detections), table(
            spark, "scenes", catalog.values()
        )

    def apply_update(*detections: dict) -> tuple:
        result = update_run(*make_inputs(*detections), f"{tmp_path}/run")
        return (
            result.examined,
            result.added,
            result.replaced,
            result.removed,
            result.kept,
        )

    def read_log_rows(run_id: str) -> list:
        log_df = RunFolder(spark, f"{tmp_path}/{run_id}").read_log()
        return collect_sorted(log_df, "firms_date", "image_date", "cloud_pct")

    run_match(*make_inputs(*points), f"{tmp_path}/run")
    points.append(detection(6, hours=hours[1] + 1))
    assert apply_update(points[-1]) == (1, 1, 0, 0, 5)
    # Add a scene in the next period, correct a cloud cover, remove a scene and add a cloudy one.
    catalog |= {
        0: scene(0, hours[0] + 2),
        2: scene(2, hours[2], 20.0),
        4: scene(9, hours[5], 90.0),
    }
    assert apply_update() == (3, 1, 0, 1, 5)
    assert apply_update(*points) == (0, 0, 0, 0, 6)
    versions = sorted(tmp_path.glob("run/_points/version=*"))
    assert [len(list(version.glob("part=*"))) for version in versions] == [6, 1, 3]
    run_match(*make_inputs(*points), f"{tmp_path}/afresh")
    assert read_log_rows("run") == read_log_rows("afresh")


def test_update_examines_all_points_of_incomplete_run(spark, tmp_path):
    points = table(
        spark, "detections", [detection(n, hours=-2400 * n) for n in range(2)]
    )
    scenes = table(spark, "scenes", [scene(n, -2400 * n) for n in range(2)])
    run_match(points, scenes, str(tmp_path), share=0.5)
    result = update_run(points, scenes, str(tmp_path))
    assert (result.examined, result.added, result.kept) == (2, 1, 1)


def test_update_without_stored_indexes_rejects_changed_input(spark, tmp_path):
    RunFolder(spark, str(tmp_path)).save_config(
        MatchSettings().to_json(INPUT_FINGERPRINT="7-AB")
    )
    inputs = table(spark, "detections", [detection(0)]), table(
        spark, "scenes", [scene(0)]
    )
    with pytest.raises(InputChangedError):
        update_run(*inputs, str(tmp_path))


def test_reads_backup_log_after_interrupted_swap(spark, tmp_path):
    folder = RunFolder(spark, f"{tmp_path}/run")
    for name in ("older.png", "old.png"):
        folder.append_log(table(spark, "feature_log", [{"thumbnail_file": name}]))
        folder.storage.set_aside(folder.log_folder())
    logs = RunCollection(spark, str(tmp_path)).logs()
    assert collect_sorted(logs, "run_id", "thumbnail_file") == [("run", "old.png")]
    folder.append_log(table(spark, "feature_log", [{"thumbnail_file": "new.png"}]))
    assert collect_sorted(folder.read_log(), "thumbnail_file") == ["new.png"]


def test_refresh_after_update_leaves_no_stale_thumbnails(spark, tmp_path, monkeypatch):
    detections = table(
        spark, "detections", [detection(n, hours=-24 * n) for n in range(5)]
    )
    catalog = [scene(n, -24 * n) for n in range(4)]
    initial_scenes = table(spark, "scenes", catalog)
    # Point 1 matches a brighter scene, 2 becomes unmatched, 3 matches a scene without pixel data,
    # and 4 gets its first match.
    catalog += [
        scene(11, -25),
        scene(12, -49, bands=[]),
        scene(13, -73),
        scene(14, -96),
    ]
    updated_scenes = table(spark, "scenes", catalog)
    white_blocks = [
        {**block, "samples": [6000] * 256} for block in make_grey_blocks(11)
    ]
    grey_blocks = [block for n in (0, 1, 2, 3, 14) for block in make_grey_blocks(n)]
    blocks = table(spark, "scene_blocks", white_blocks + grey_blocks)
    run_dir = str(tmp_path)

    def read_max_pixel_values(pattern: str) -> dict[str, int]:
        return {
            path.stem: decode_png(path.read_bytes()).max()
            for path in tmp_path.glob(pattern)
        }

    def interrupt_write(*_args):
        raise InterruptedError

    run_match(
        detections,
        initial_scenes,
        run_dir,
        MatchSettings(max_hours=2, thumb_size=4),
        blocks,
    )
    with pytest.raises(ValueError, match="never been updated"):
        refresh_thumbnails(initial_scenes, blocks, run_dir)
    update_run(detections, initial_scenes, run_dir)
    update_run(detections, updated_scenes, run_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "write_text", interrupt_write)
        refresh_thumbnails(updated_scenes, blocks, run_dir)

    refresh_thumbnails(updated_scenes, blocks, run_dir)
    assert read_max_pixel_values("*.png") == {
        "point_0": 128,
        "point_1": 255,
        "point_4": 128,
    }
    assert read_max_pixel_values("_replaced/*/*.png") == {
        "point_1": 128,
        "point_2": 128,
        "point_3": 128,
    }
    before = snapshot(tmp_path)
    rerun = refresh_thumbnails(updated_scenes, blocks, run_dir)
    assert (rerun.set_aside, rerun.rendered, rerun.failed) == (0, 0, 1)
    assert collect_sorted(rerun.images, "thumbnail_file", "scene_id", "ok") == [
        ("point_3.png", 13, False)
    ]
    assert snapshot(tmp_path) == before


def test_campaign_resumes_with_saved_settings_and_exclusions(spark, tmp_path):
    header = "latitude,longitude,acq_date,acq_time\n"
    csv_text = header + "".join(f"10.{n},20.5,2021-06-15,{n}00\n" for n in (5, 6, 7))
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads/modis_2021_A.csv").write_text(csv_text)
    (tmp_path / "downloads/modis_2021_C.csv").write_text(csv_text)
    (tmp_path / "work/merged").mkdir(parents=True)
    (tmp_path / "work/merged/modis_B.csv").write_text(csv_text)
    (tmp_path / "flares.csv").write_text("name,longitude,latitude\nflare,20.5,10.6\n")
    scenes = [scene(1), scene(2, bands=AQUA.required_bands, satellite="aqua")]
    job_args = (
        f"{tmp_path}/downloads",
        table(spark, "scenes", scenes),
        f"{tmp_path}/work",
    )

    options = {"places": f"{tmp_path}/flares.csv", "satellites": [AQUA, SENTINEL_2]}
    interrupted = run_archive_campaign(
        *job_args, **options, shares=(1, 0.5, 0.5, 1, 0, 0)
    )
    assert (interrupted.excluded, interrupted.runs.logs().count()) == (3, 6)
    before = snapshot(tmp_path / "work/runs")
    (tmp_path / "work/merged/modis_B.csv").write_text(
        csv_text + "10.9,20.5,2021-06-15,900\n"
    )

    resumed = run_archive_campaign(
        *job_args, MatchSettings(max_hours=2), places=[(10.5, 20.5)]
    )
    assert resumed.report.skipped == ["modis_A_aqua", "modis_B_sentinel-2"]
    assert resumed.report.continued == ["modis_A_sentinel-2"]
    assert resumed.report.started == ["modis_C_aqua", "modis_C_sentinel-2"]
    assert resumed.report.refused == {"modis_B_aqua": "its input has changed"}
    assert snapshot(tmp_path / "work/runs").items() > before.items()
    assert collect_sorted(
        resumed.runs.runs().filter("NOT job_completed"), "run_id"
    ) == ["modis_B_aqua"]
    log_rows = collect_sorted(resumed.runs.logs(), "thumbnail_file", "latitude")
    assert log_rows == [("point_0.png", 10.7)] * 6 + [("point_1.png", 10.5)] * 5


def test_changed_yearly_file_rejects_only_dependent_incomplete_runs(spark, tmp_path):
    csv_text = (
        "latitude,longitude,acq_date,acq_time\n" + "10.5,20.5,2021-06-15,1200\n" * 4
    )
    (tmp_path / "downloads").mkdir()
    for country in "AB":
        (tmp_path / f"downloads/modis_2021_{country}.csv").write_text(csv_text)
    job_args = (
        f"{tmp_path}/downloads",
        table(spark, "scenes", [scene(1)]),
        f"{tmp_path}/work",
    )
    run_archive_campaign(*job_args, satellites=[SENTINEL_2], shares=[0.5])
    (tmp_path / "downloads/modis_2021_A.csv").write_text(
        csv_text + "10.9,20.5,2021-06-15,900\n"
    )

    resumed = run_archive_campaign(*job_args)
    assert resumed.report.refused == {"modis_A_sentinel-2": "its input has changed"}
    assert (
        collect_sorted(resumed.runs.logs(), "detecion_source")
        == ["modis_A"] * 2 + ["modis_B"] * 4
    )
