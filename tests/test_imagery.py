"""Test thumbnails and other raster outputs against per-pixel reference implementations."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.kernels.png import PngEncoder
from emberline.operators.detections import usable_detections
from emberline.operators.imagery import find_burn_scars, yearly_median_composite
from emberline.operators.matching import match_scenes
from emberline.operators.rasters import CHANNEL_SUMS, render_thumbnails
from emberline.plans.negatives import render_no_fire_thumbnails, sample_no_fire_images
from emberline.profiles import SENTINEL_2
from emberline.queries.imagery import render_all_satellite_thumbnails
from emberline.schemas import NO_FIRE_LOG
from emberline.sources.csv_tables import scan_csv
from emberline.sources.tables import read_tables
from tests.builders import (
    make_band_blocks,
    box,
    decode_png,
    detection,
    feature,
    make_grey_blocks,
    collect_sorted,
    scene,
    table,
)
from tests.comparison import assert_same_rows, run_sql


@settings(deadline=None, derandomize=True)
@given(st.integers(1, 70), st.lists(st.integers(1, 400), min_size=1, max_size=8))
def test_png_scanlines_round_trip(width, repeats):
    scanlines = (
        np.random.default_rng(width)
        .choice([0, 7, 255], (len(repeats), width, 3))
        .astype("u1")
    )
    png = PngEncoder(width).encode(scanlines, np.array(repeats))
    assert np.array_equal(decode_png(png), scanlines.repeat(repeats, axis=0))


@pytest.mark.parametrize(
    ("edges", "latitude", "longitude"),
    [
        ((20.0, 10.0, 21.0, 11.0), 10.47, 20.52),
        ((179.5, -17.0, -179.5, -16.0), -16.53, -179.98),
        ((-180.0, -1.0, 180.0, 1.0), 0.01, 179.9),
    ],
    ids=["plain", "across the antimeridian", "around the globe"],
)
def test_thumbnails_use_nearest_neighbour_resampling(spark, edges, latitude, longitude):
    size = 24
    satellite = replace(SENTINEL_2, buffer_m=30000)
    grids = np.random.default_rng(0).integers(-500, 7000, (3, 32, 32))
    blocks = [
        b
        for band, grid in zip(satellite.rgb_bands, grids)
        for b in make_band_blocks(1, band, grid)
    ]
    points = usable_detections(
        table(spark, "detections", [detection(1, latitude, longitude)])
    )
    matches = match_scenes(
        points, table(spark, "scenes", [scene(1, **box(*edges))]), [satellite]
    )
    blocks_df = table(spark, "scene_blocks", blocks * 2)
    (image,) = render_thumbnails(
        matches, blocks_df, [satellite], ["detection_id"], size
    ).collect()

    west, south, east, north = edges
    angle = 30000 / 6371008.8
    half_width = math.degrees(
        math.asin(math.sin(angle) / math.cos(math.radians(latitude)))
    )
    expected = np.empty((size, size, 3))
    for row, column in np.ndindex(size, size):
        lat = latitude + math.degrees(angle) * (1 - (2 * row + 1) / size)
        lon = longitude - half_width * (1 - (2 * column + 1) / size)
        x = int((lon - west) % 360 / ((east - west) % 360 or 360) * 32)
        y = int((north - lat) / (north - south) * 32)
        expected[row, column] = np.floor(
            255 * np.clip(grids[:, y, x] / 6000, 0, 1) + 0.5
        )
    assert np.array_equal(decode_png(bytes(image.png)), expected)
    assert [image[name] for name in CHANNEL_SUMS] == expected.sum(axis=(0, 1)).tolist()


def test_burn_scars_connect_across_blocks_but_not_diagonally(spark):
    swir = np.zeros((32, 32))
    swir[10:20, 3] = swir[19, 3:21] = swir[8:20, 20] = swir[20, 21] = swir[
        30, 14:19
    ] = 900
    swir[30, 16] = np.nan
    blocks = make_band_blocks(1, "B8", np.full((32, 32), 500)) + make_band_blocks(
        1, "B12", swir
    )
    scars = find_burn_scars(
        table(spark, "scene_blocks", blocks), table(spark, "scenes", [scene(1)])
    )
    assert collect_sorted(scars, *scars.columns[1:]) == [
        (8, 20, 38, 3, 20, 19),
        (20, 21, 1, 21, 21, 20),
        (30, 14, 2, 14, 15, 30),
        (30, 17, 2, 17, 18, 30),
    ]


def test_median_composite_matches_sql_when_stack_exceeds_task_limit(spark, awkward_dir):
    inputs = read_tables(spark, awkward_dir, "scene_blocks", "scenes")
    composite = yearly_median_composite(*inputs, task_stack=2).toArrow()
    assert (
        min(composite["scenes"].to_pylist()) <= 2 < max(composite["scenes"].to_pylist())
    )
    assert_same_rows(composite, run_sql("yearly_median_composite", awkward_dir))


@pytest.fixture
def weekly_imagery(spark):
    weeks = range(62)
    scenes = table(spark, "scenes", [scene(week, -168 * week) for week in weeks])
    return scenes, table(
        spark, "scene_blocks", [b for week in weeks for b in make_grey_blocks(week)]
    )


def test_no_fire_images_with_duplicate_names_get_separate_files(
    spark, weekly_imagery, tmp_path
):
    scenes, blocks = weekly_imagery
    duplicates = [feature(index, thumbnail_file="point_1.png") for index in (1, 2)]
    features = table(
        spark, "fire_features", [*duplicates, feature(3, 10.0), feature(4, 50.0)]
    )

    sample = sample_no_fire_images(
        features, scenes, f"{tmp_path}/a", blocks, seed=5, size=4
    )
    assert (sample.logged, sample.failed_thumbnails, sample.without_scene) == (2, 1, 1)
    rerun = sample_no_fire_images(
        features, scenes, f"{tmp_path}/a", blocks, seed=5, size=4
    )
    assert (rerun.logged, rerun.failed_thumbnails) == (0, 1)
    log = scan_csv(spark, f"{tmp_path}/a/no_fire_images.csv")
    assert log.columns == list(NO_FIRE_LOG)
    files = sorted(
        path.name for path in tmp_path.glob("a/no_fire_Atlantis_point_1.*.png")
    )
    assert collect_sorted(log, "thumbnail_file") == files and len(files) == 2

    unrendered = sample_no_fire_images(
        features.repartition(3), scenes, f"{tmp_path}/b", seed=5
    )
    assert unrendered.logged == 3
    columns = ("row_order", "image_date")
    assert collect_sorted(unrendered.rows, *columns) == collect_sorted(
        sample.rows, *columns
    )


def test_logged_samples_with_null_file_names_are_rendered(
    spark, weekly_imagery, tmp_path
):
    image_date = "2021-03-01T00:00:00"
    samples = [
        {
            **feature(0, latitude, thumbnail_file=None),
            "negative_id": i,
            "image_date": image_date,
        }
        for i, latitude in enumerate([10.5, 10.5, 10.0])
    ]
    log = table(spark, "no_fire_log", samples)
    written, failed_count = render_no_fire_thumbnails(
        log, *weekly_imagery, str(tmp_path), size=4
    )
    assert failed_count == 1
    names = sorted(path.name for path in tmp_path.iterdir())
    assert names == ["_manifest", "image.0.png", "image.1.png"]
    for name, red_sum in collect_sorted(written, "file_name", "red_sum"):
        assert (
            decode_png((tmp_path / name).read_bytes())[..., 0].sum()
            == red_sum
            == 16 * 128
        )
