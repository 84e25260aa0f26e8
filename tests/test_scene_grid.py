"""Tests that grid joins match brute-force joins for any bounding box size, with or without an index."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from emberline.functions.geo import buffer_bounds
from emberline.functions.times import HOUR_MS
from emberline.operators import scene_index
from emberline.operators.detections import usable_detections
from emberline.operators.matching import match_scenes
from emberline.operators.scene_index import SceneIndex
from emberline.operators.scene_join import (
    SceneGrid,
    join_overlapping_scenes,
    join_scene_candidates,
)
from emberline.operators.scenes import flatten_scenes
from emberline.profiles import AQUA, SATELLITES, SENTINEL_2
from emberline.settings import MatchSettings
from emberline.sources.files import Storage
from emberline.sources.tables import read_tables
from tests.builders import box, detection, collect_sorted, scene, table
from tests.test_cli import run
from tests.test_scaling import explain_plan

WINDOW_MS = 10 * HOUR_MS


@pytest.fixture(scope="module")
def world(spark):
    """Return synthetic points and scenes, with scene widths from 0.1 degrees to the whole globe."""
    rng = Random(1)
    scenes = [scene(0, **box(-180.0, -90.0, 180.0, 90.0))]
    for scene_id in range(1, 400):
        width = rng.choice([0.1, 2, 9.9, 10.1, 79, 81, 359.9])
        west = rng.choice([rng.uniform(-180, 180), 178.0])
        south = rng.uniform(-30, 10)
        bounds = west, south, (west + width + 180) % 360 - 180, min(south + width, 90.0)
        scenes.append(scene(scene_id, rng.uniform(-30, 30), **box(*bounds)))
    longitudes = (
        rng.choice([rng.uniform(-180, 180), 179.9, -180.0, 178.0]) for _ in range(300)
    )
    points = [
        detection(n, rng.uniform(-30, 30), x, n % 7) for n, x in enumerate(longitudes)
    ]
    flat_scenes = flatten_scenes(table(spark, "scenes", scenes), [SENTINEL_2])
    return usable_detections(table(spark, "detections", points)), flat_scenes


def stretches(west: float, east: float) -> list[tuple[float, float]]:
    return [(west, east)] if west <= east else [(west, 180), (-180, east)]


def brute_force_pairs(points, flat_scenes, get_bounds) -> list[tuple[int, int]]:
    pairs, scenes = [], flat_scenes.collect()
    for point in points.collect():
        west, south, east, north = get_bounds(point)
        for scene_row in scenes:
            interval_pairs = [
                (a, b)
                for a in stretches(west, east)
                for b in stretches(scene_row.west, scene_row.east)
            ]
            if (
                -WINDOW_MS <= scene_row.time_start_ms - point.time_ms < WINDOW_MS
                and max(south, scene_row.south) <= min(north, scene_row.north)
                and any(max(a[0], b[0]) <= min(a[1], b[1]) for a, b in interval_pairs)
            ):
                pairs.append((point.detection_id, scene_row.scene_id))
    return sorted(pairs)


def test_cell_count_per_scene_is_bounded(world):
    scene_cells = SceneGrid.of([SENTINEL_2], WINDOW_MS).list_scenes(world[1])
    cell_counts = dict(scene_cells.groupBy("scene_id").count().collect())
    assert (
        cell_counts[0] <= 16
        and max(cell_counts.values()) <= 96
        and len(cell_counts) == 400
    )


def test_points_join_each_covering_scene_once(world):
    pairs = join_scene_candidates(*world, [SENTINEL_2], WINDOW_MS)
    expected = brute_force_pairs(
        *world, lambda point: (point.longitude, point.latitude) * 2
    )
    assert collect_sorted(pairs, "detection_id", "scene_id") == expected


def test_chips_join_each_overlapping_scene_once(world):
    radius = F.expr("pow(10, 3 + detection_id % 4)")
    chip_columns = {"chip": buffer_bounds(radius), "satellite": F.lit(SENTINEL_2.name)}
    chips = world[0].withColumns(chip_columns)
    flat_scenes = world[1]
    pairs = join_overlapping_scenes(chips, flat_scenes, [SENTINEL_2], WINDOW_MS)
    assert collect_sorted(pairs, "detection_id", "scene_id") == brute_force_pairs(
        chips, flat_scenes, lambda p: p.chip
    )


def test_index_returns_same_matches_without_shuffling_scenes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    detections, scenes = read_tables(spark, awkward_dir, "detections", "scenes")
    points = usable_detections(detections)
    path = f"{tmp_path}/it's an index"
    with pytest.raises(ValueError, match="built without sentinel-2"):
        match_scenes(points, SceneIndex.build(scenes, path, [AQUA]), [SENTINEL_2])
    SceneIndex.build(scenes, path, max_hours=24, buckets=3)
    index = SceneIndex(spark, path)
    settings = MatchSettings(max_images=2, cloud_limit=30)
    with pytest.raises(ValueError, match="up to 24"):
        match_scenes(points, index, SATELLITES, MatchSettings(max_hours=25))

    baseline, indexed = (
        match_scenes(points, source, SATELLITES, settings) for source in (scenes, index)
    )
    expected = collect_sorted(baseline, *baseline.columns)
    scene_plan = explain_plan(indexed).split("\n\n")[0].rpartition(":")[2]
    assert (
        re.search("Scan parquet .*scene_index", scene_plan)
        and "Exchange" not in scene_plan
    )
    assert collect_sorted(indexed, *baseline.columns) == expected != []

    monkeypatch.setattr(scene_index, "BUSY_POINTS", 20)
    assert (
        collect_sorted(
            match_scenes(points, index, SATELLITES, settings), *baseline.columns
        )
        == expected
    )


def collect_index_rows(index: SceneIndex) -> list[tuple]:
    index_df = index.listed([SENTINEL_2])
    return collect_sorted(index_df, *sorted(index_df.columns))


def test_index_update_is_idempotent_and_joins_without_shuffling_scenes(
    spark, tmp_path, monkeypatch
):
    initial_scenes = [
        scene(1, 2),
        scene(2, cloud=None),
        scene(3, cloud=float("nan")),
        scene(4, west=None),
    ]
    new_scenes = [scene(5, 1), scene(6, 3, **box(-180.0, -90.0, 180.0, 90.0))]
    path = str(tmp_path)
    updates = table(spark, "scenes", initial_scenes + new_scenes * 2)
    old_index = SceneIndex.build(
        table(spark, "scenes", initial_scenes), path, [SENTINEL_2]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Storage, "write_text", lambda *_: 1 / 0)
        old_index.update(updates)
    assert SceneIndex(spark, path).versions == range(1)

    index = old_index.update(updates)
    assert index.update(updates).versions == range(2)
    assert set(collect_sorted(spark.read.parquet(f"{path}/version=1"), "scene_id")) == {
        5,
        6,
    }
    assert set(collect_sorted(old_index.listed([SENTINEL_2]), "scene_id")) == {1, 2, 3}
    points = usable_detections(
        table(spark, "detections", [detection(0), detection(1, -40, 100)])
    )
    matches = match_scenes(points, index, [SENTINEL_2])
    scene_plan = explain_plan(matches).split("\n\n")[0].rpartition(":")[2]
    assert (
        re.search("Scan parquet .*scene_index", scene_plan)
        and "Exchange" not in scene_plan
    )
    assert collect_sorted(matches, "detection_id", "scene_id") == [(0, 5), (1, 6)]
    with pytest.raises(ValueError, match="changed since it was opened"):
        old_index.update(updates)


def test_index_matches_full_rebuild_after_updates_deletes_and_compaction(
    spark, tmp_path, monkeypatch
):
    moved_scene = scene(2, 30, **box(50.0, 50.0, 51.0, 51.0))
    path = f"{tmp_path}/index"
    SceneIndex.build(table(spark, "scenes", map(scene, range(4))), path)
    updates_path = tmp_path / "delivery"
    withdrawn_path = tmp_path / "withdrawn.json"
    table(spark, "scenes", [scene(1), moved_scene, scene(3, west=None)]).write.parquet(
        str(updates_path)
    )
    withdrawn_path.write_text('{"scene_id": 1}')
    run("update-index", index=path, scenes=updates_path, withdrawn=withdrawn_path)
    monkeypatch.setattr(scene_index, "MOST_DELIVERIES", 1)
    index = SceneIndex(spark, path).update(table(spark, "scenes", [scene(9)]))

    catalog = table(spark, "scenes", [scene(0), moved_scene, scene(9)])
    assert (
        collect_index_rows(index)
        == collect_index_rows(SceneIndex.build(catalog, f"{tmp_path}/fresh"))
        != []
    )
    assert list(index.versions) == [2]
    with pytest.raises(ValueError, match="needs the settings of aqua"):
        index.update(catalog, [SENTINEL_2])
