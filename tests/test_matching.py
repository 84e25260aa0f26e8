"""Test matching detection points to scenes."""

from __future__ import annotations

from math import nan

import pytest

from emberline.operators.detections import (
    Sector,
    filter_bbox,
    filter_mission_start,
    index_detections,
    sort_newest_first,
    usable_detections,
)
from emberline.operators.match_analysis import match_by_footprint, scene_candidates
from emberline.operators.matching import match_scenes, find_nearest_scene
from emberline.operators.scenes import filter_cloud, flatten_scenes
from emberline.profiles import SATELLITES, SENTINEL_2
from emberline.settings import MatchSettings
from tests.builders import box, detection, collect_sorted, scene, table


@pytest.fixture
def point(spark):
    return usable_detections(table(spark, "detections", [detection(1)]))


def chosen(point, scenes, k):
    catalog = table(point.sparkSession, "scenes", scenes)
    matches = match_scenes(point, catalog, [SENTINEL_2], MatchSettings(max_images=k))
    return collect_sorted(matches, "image_rank", "scene_id", "n_images")


def test_time_window_includes_start_and_excludes_end(spark):
    scenes = table(spark, "scenes", [scene(1, -10), scene(2, 10), scene(3, -10.001)])
    pairs = scene_candidates(table(spark, "detections", [detection(1)]), scenes)
    assert collect_sorted(pairs, "scene_id", "offset_ms") == [(1, -36_000_000)]


def test_earliest_scene_is_preferred_over_nearest(point):
    assert chosen(point, [scene(1, 1 / 60), scene(3, -9), scene(2, -9)], k=1) == [
        (1, 2, 1)
    ]


def test_scene_with_missing_bands_counts_towards_max_images(point):
    scenes = [scene(1, -2, bands=("B2", "B3", "B4", "B8")), scene(2, -1)]
    assert chosen(point, scenes, k=1) == []
    assert chosen(point, scenes, k=3) == [(2, 2, 2)]


def test_cloud_cover_must_be_known_and_below_threshold_if_satellite_reports_it(spark):
    scenes = [
        scene(base_id + index, cloud=cloud, satellite=satellite)
        for base_id, satellite in ((0, "sentinel-2"), (10, "aqua"), (20, "landsat-8"))
        for index, cloud in enumerate([84.99, 85.0, None, nan])
    ]
    filtered = filter_cloud(flatten_scenes(table(spark, "scenes", scenes), SATELLITES))
    assert collect_sorted(filtered, "scene_id") == [0, 10, 11, 12, 13]


def test_nearest_scene_requires_rgb_bands(spark, point):
    without_blue = scene(2, 1, bands=("B3", "B4"))
    scenes = [scene(1, -48), without_blue, scene(3, 24, cloud=99.0), scene(4, 24)]
    nearest = find_nearest_scene(point, table(spark, "scenes", scenes))
    assert collect_sorted(nearest, "scene_id", "candidates") == [(3, 3)]


def test_footprint_covers_interior_and_boundary_across_antimeridian(spark):
    vertices = [(179.0, 0.0), (-179.0, 0.0), (-179.0, 2.0), (179.0, 0.0)]
    ring = [{"lon": lon, "lat": lat} for lon, lat in vertices]
    scenes = table(
        spark, "scenes", [scene(7, footprint=ring, **box(179.0, 0.0, -179.0, 2.0))]
    )
    points = [
        (0.5, -179.5),
        (1.0, 180.0),
        (1.0 + 1e-10, -180.0),
        (1.000001, 180.0),
        (1.5, 179.5),
    ]
    detections = table(
        spark, "detections", [detection(n, *coords) for n, coords in enumerate(points)]
    )
    matches = collect_sorted(
        match_by_footprint(detections, scenes, SATELLITES), "detection_id", "scene_id"
    )
    assert matches == [(0, 7), (1, 7), (2, 7), (3, None), (4, None)]


def test_bbox_filter_includes_boundary(spark):
    points = [
        (-27.5, -50.0),
        (-33.8, -57.5),
        (-30.0, -49.0),
        (-30.0, -48.999),
        (None, -50.0),
    ]
    points += [(0.0, 179.5), (0.0, -179.5), (0.0, nan)]
    detections = table(
        spark, "detections", [detection(n, *coords) for n, coords in enumerate(points)]
    )
    assert collect_sorted(filter_bbox(detections), "detection_id") == [0, 1, 2]
    antimeridian_bbox = Sector(north=1, south=-1, east=-179, west=179)
    assert collect_sorted(
        filter_bbox(detections, antimeridian_bbox), "detection_id"
    ) == [5, 6]


def test_mission_filter_keeps_all_rows_for_unknown_satellite(spark):
    dates = ["2015-06-30", "2015-07-01", "2020-02-30"]
    detections = table(
        spark, "detections", [detection(n, acq_date=d) for n, d in enumerate(dates)]
    )
    assert collect_sorted(
        filter_mission_start(detections, "sentinel-2"), "acq_date"
    ) == ["2015-07-01"]
    assert (
        collect_sorted(filter_mission_start(detections, "hubble"), "acq_date") == dates
    )


def test_detection_dates_are_sorted_lexicographically(spark):
    order = [
        ("2020-1-5", 5),
        ("2020-09-30", 1200),
        ("2020-09-30", 930),
        ("2020-09-30", None),
    ]
    rows = [
        detection(9 - n, acq_date=day, acq_time=hhmm)
        for n, (day, hhmm) in enumerate(order)
    ]
    detections = table(spark, "detections", reversed(rows))
    indexed = collect_sorted(
        index_detections(detections), "point_idx", "acq_date", "acq_time"
    )
    assert indexed == [(position, *entry) for position, entry in enumerate(order)]
    assert [row.detection_id for row in sort_newest_first(detections).collect()] == [
        9,
        8,
        7,
        6,
    ]
