"""Tests that no-fire sample folders never lose or duplicate samples when the dataset changes."""

from __future__ import annotations

import pytest

from emberline.plans.negatives import refresh_no_fire_samples, sample_no_fire_images
from emberline.sources import sample_folders
from emberline.sources.csv_tables import scan_csv
from emberline.sources.sample_folders import NO_FIRE_LOG_NAME
from tests.builders import feature, make_grey_blocks, collect_sorted, scene, table
from tests.test_upkeep import snapshot


@pytest.fixture
def job(spark, tmp_path):
    """Return a job runner whose input has one fire image per latitude, all with the same file name."""
    scenes = table(spark, "scenes", [scene(n, -24 * 13 * n) for n in range(34)])
    blocks = table(
        spark,
        "scene_blocks",
        [block for n in range(34) for block in make_grey_blocks(n)],
    )

    def run_job(job_fn, *latitudes: float, first: int = 0):
        rows = [
            feature(n, latitude, thumbnail_file="a.png")
            for n, latitude in enumerate(latitudes, first)
        ]
        return job_fn(
            table(spark, "fire_features", rows), scenes, str(tmp_path), blocks, size=4
        )

    return run_job


def logged_latitudes(spark, folder) -> list[float]:
    """Assert that log rows map one-to-one to images, then return the sorted latitudes."""
    rows = collect_sorted(
        scan_csv(spark, str(folder / NO_FIRE_LOG_NAME)), "thumbnail_file", "latitude"
    )
    assert [name for name, _ in rows] == sorted(
        path.name for path in folder.glob("*.png")
    )
    return sorted(float(latitude) for _, latitude in rows)


def images(folder) -> dict:
    return {
        path: state for path, state in snapshot(folder).items() if path.suffix == ".png"
    }


def test_datasets_share_folder_and_renumbering_adds_no_duplicates(spark, job, tmp_path):
    assert (
        job(sample_no_fire_images, 10.3).logged
        == job(sample_no_fire_images, 10.7).logged
        == 1
    )
    images_before = images(tmp_path)
    rerun = job(sample_no_fire_images, 10.7, 10.3, first=7)
    assert rerun.logged == 0 and collect_sorted(rerun.rows, "row_order", "ok") == [
        (7, True),
        (8, True),
    ]
    assert images(tmp_path) == images_before and logged_latitudes(spark, tmp_path) == [
        10.3,
        10.7,
    ]


def test_refresh_keeps_adds_and_archives_samples_after_failure(
    spark, job, tmp_path, monkeypatch
):
    # The two rows at 10.3 straddle a boundary between the row ranges used to count duplicates.
    job(sample_no_fire_images, 10.3, 10.3, 10.5, 50.0, first=2**20 - 1)
    images_before = images(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(sample_folders, "set_aside_files", lambda *_: 1 / 0)
        job(refresh_no_fire_samples, 10.7, 10.3, 10.5)

    result = job(refresh_no_fire_samples, 10.3, 10.7, 10.7)
    assert (result.kept, result.added, result.removed) == (2, 1, 1)
    assert logged_latitudes(spark, tmp_path) == [10.3, 10.7, 10.7]
    assert len(images(tmp_path).items() & images_before.items()) == 1
    archive_folders = sorted(tmp_path.glob("_replaced/samples-*"))
    assert [logged_latitudes(spark, folder) for folder in archive_folders] == [
        [10.3],
        [10.5],
    ]

    refreshed_snapshot = snapshot(tmp_path)
    assert job(refresh_no_fire_samples, 10.7, 10.3, 10.7, first=9).kept == 3
    assert snapshot(tmp_path) == refreshed_snapshot
