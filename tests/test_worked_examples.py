"""Test queries against hand-computed results on small synthetic datasets.

Rows default to noon on 2021-06-15 at (10.5, 20.5), the corner shared by the four blocks of a
32-pixel scene.
"""

from __future__ import annotations

import json
from datetime import date
from math import nan

import numpy as np
import pytest

from emberline.queries import all_queries
from tests.builders import (
    make_band_blocks,
    detection,
    feature,
    collect_sorted,
    scene,
    write_data_dir,
)

CORE_HEADER = "latitude,longitude,acq_date,acq_time"
JUNE_15 = date(2021, 6, 15)
JUNE_16 = date(2021, 6, 16)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that returns sorted rows, with sentinel-2 as the only satellite."""

    def run_query(name: str, **tables: list[dict]) -> list[tuple]:
        result_df = all_queries()[name](
            spark, write_data_dir(spark, tmp_path, **tables)
        )
        return collect_sorted(result_df, *result_df.columns)

    return run_query


def block(scene_id: int, band: str, *samples: int | None, x: int = 0) -> dict:
    padded = [*samples, *[None] * (256 - len(samples))]
    return {
        "scene_id": scene_id,
        "band": band,
        "block_x": x,
        "block_y": 0,
        "samples": padded,
    }


def test_schema_drift_uses_first_occurrence_of_duplicate_column(run):
    headers = {
        2020: f"{CORE_HEADER},frp",
        2021: f"frp,{CORE_HEADER},frp",
        2022: CORE_HEADER,
        2023: "<html>",
    }
    files = [
        {"file_id": year, "file_name": f"modis_{year}_Mu.csv", "header_line": header}
        for year, header in headers.items()
    ]
    raw_lines = [
        (2020, "1,2,d,3,NaN"),
        (2020, "1,,d"),
        (2020, "  "),
        (2021, ",1,2,d,3,9"),
    ]
    lines = [
        dict(line_id=n, file_id=year, line_text=text)
        for n, (year, text) in enumerate(raw_lines)
    ]
    assert run("archive_schema_drift", archive_files=files, archive_lines=lines) == [
        ("modis", "acq_date", 3, 0, 2020, 2022, 2, 3),
        ("modis", "acq_time", 3, 0, 2020, 2022, 2, 2),
        ("modis", "frp", 2, 1, 2020, 2021, 2, 1),
        ("modis", "latitude", 3, 0, 2020, 2022, 2, 3),
        ("modis", "longitude", 3, 0, 2020, 2022, 2, 2),
    ]


def test_density_grid_floors_negative_latitudes(run):
    rows = [detection(1, -0.1, 0.3, frp=2.0), detection(2, -0.2, 0.3, 24, frp=nan)]
    assert run(
        "fire_density_grid", detections=[*rows, detection(3, acq_time=2400)]
    ) == [
        (1, -1, 0, 2, 2, JUNE_16, 2.0),
        (4, -1, 1, 2, 2, JUNE_16, 2.0),
        (16, -4, 4, 1, 1, JUNE_16, None),
        (16, -2, 4, 1, 1, JUNE_15, 2.0),
    ]


def test_seasonal_baseline_includes_years_without_detections(run):
    dates = ["2019-03-01"] * 2 + ["2021-3-9"] * 3 + ["2021-04-01", "2022-13-01"]
    rows = run(
        "fire_season_anomalies",
        detections=[detection(0, None, acq_date=d) for d in dates],
    )
    assert len(rows) == 36
    assert [row[2:] for row in rows if row[4] or row[5]] == [
        (2019, 3, 2, None, None),
        (2020, 3, 0, 2.0, 0.0),
        (2021, 3, 3, 1.0, 3.0),
        (2021, 4, 1, 0.0, None),
    ]


def test_busiest_cells_threshold_is_one_thousandth_of_geolocated_rows(run):
    coordinates = (
        [(10.55, 20.55)] * 1997 + [(-0.05, -0.05)] * 2 + [(5.0, 5.0), (95.0, 5.0)]
    )
    rows = [
        detection(n, *lat_lon, acq_date=None) for n, lat_lon in enumerate(coordinates)
    ]
    assert run("approx_busiest_cells", detections=rows) == [
        (-1, -1, 2),
        (105, 205, 1997),
    ]


def test_stretch_limits_deduplicate_blocks(run):
    red_block = block(1, "B4", *[-1] * 10, *[100] * 200, *[6000] * 20, *[6001] * 20)
    blocks = [red_block, red_block, block(1, "B3"), block(9, "B4", 5)]
    limits = run("approx_stretch_limits", scene_blocks=blocks, scenes=[scene(1)])
    assert limits == [("sentinel-2", "B4", 250, 30, -1, 100, 6001)]


def test_scene_missing_display_band_is_still_matchable(run):
    scenes = [
        *(scene(n, cloud=cloud_pct) for n, cloud_pct in enumerate([10.0, 85.0, None])),
        scene(3, bands=["B3", "B4", "B8", "B12"]),
        scene(4, bands=None),
        scene(5, properties=None),
    ]
    assert run("scene_usability", scenes=scenes) == [
        ("sentinel-2", 2021, 5, 3, 4, 2, 1)
    ]


def test_long_revisit_gap_must_exceed_two_weeks(run):
    scenes = [scene(n, hours) for n, hours in enumerate([0, 0, 1, 337, 674, 677])]
    scenes += [
        scene(7, 100, cloud=90.0),
        scene(8, tile_code="T2"),
        scene(9, tile_code=None),
    ]
    assert run("scene_revisit_gaps", scenes=scenes) == [
        ("sentinel-2", "T1", 5, 169.5, 337.0, 1),
        ("sentinel-2", "T2", 1, None, None, 0),
    ]


def test_config_validation_accepts_large_integers_and_duplicate_keys(run):
    base_config = {
        "IMAGES_SATELLITE": "sentinel-2",
        "FIRMS_INSTRUMENT": "MODIS",
        "COUNTRY": "New Mu",
        "MAX_IMAGES_PER_POINT": 3_000_000_000,
        "MAX_TIME_DIFF_HOURS": 10,
        "CLOUD_FILTER_PERCENTAGE": 85,
    }
    buffer_json = '{"sentinel-2": null, "default": 1, "default": 7}'
    duplicate_entries = (
        f'"NUM_THREADS": 1, "NUM_THREADS": 2, "BUFFER_METERS": {buffer_json}'
    )
    configs = [
        json.dumps(
            base_config
            | {"CSV_PATH": "NULL", "BUFFER_METERS": {"sentinel-2": 5, "default": 7}}
        ),
        f'{{"COUNTRY": null, {duplicate_entries}, {json.dumps(base_config)[1:]}',
        json.dumps(base_config | {"CSV_PATH": "a.csv/b.csv_c.csv"}),
        json.dumps(base_config | {"MAX_TIME_DIFF_HOURS": 1.5}),
        json.dumps(base_config | {"MAX_TIME_DIFF_HOURS": "10"}),
        json.dumps(base_config | {"COUNTRY": 7}),
        json.dumps([base_config]),
        json.dumps(base_config) + "}",
        json.dumps(base_config)[:-1],
    ]
    runs = [
        {"run_id": n, "config_json": config_json}
        for n, config_json in enumerate(configs)
    ]
    dates = ["2015-07-01", "2015-7-1", "2015-06-30", None]
    detections = [detection(0, None, country="New_Mu", acq_date=d) for d in dates]
    start_date = date(2015, 7, 1)
    assert run("resolve_run_configs", runs=runs, detections=detections) == [
        (0, True, "sentinel-2", start_date, 5, "modis_New_Mu", 2),
        (1, True, "sentinel-2", start_date, 7, "modis_New_Mu", 2),
        (2, True, "sentinel-2", start_date, None, "b_c", None),
        *((n, False, None, None, None, None, None) for n in range(3, 9)),
    ]


def test_file_name_matching_is_case_sensitive_and_scoped_to_run(run):
    logged_files = ["a.png", "a.png", "b.png", "c.png", None]
    file_sizes = {"a.png": 5, "b.PNG": 6, "c.png": 0, "sub/b.png": 8, "x.jpg": 9}
    tables = {
        "runs": [{"run_id": n, "job_completed": n == 1} for n in (1, 2)],
        "feature_log": [{"run_id": 1, "thumbnail_file": name} for name in logged_files],
        "run_files": [
            *(
                {"run_id": 1, "file_name": name, "size_bytes": n}
                for name, n in file_sizes.items()
            ),
            {"run_id": 3, "file_name": "b.png", "size_bytes": 4},
        ],
    }
    assert run("run_status_audit", **tables) == [
        (1, True, 5, 3, 2, 3, 11, 1, 2),
        (2, False, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert run("thumbnail_repair_list", **tables) == [
        (1, "b.PNG", "orphan", 0, 6),
        (1, "b.png", "missing", 1, None),
        (1, "c.png", "empty", 1, 0),
        (3, "b.png", "orphan", 0, 4),
    ]


def test_chip_spans_blocks_and_is_clipped_to_scene_bounds(run):
    three_blocks = make_band_blocks(
        1, "B8", np.add.outer(100 * np.arange(32), np.arange(32))
    )[:3]
    inputs = {
        "detections": [detection(1), detection(2, 11.0, 20.0)],
        "scenes": [scene(1)],
    }
    assert run(
        "crop_chips", scene_blocks=[*three_blocks * 2, block(1, "B2", 7)], **inputs
    ) == [
        (1, "B8", 1, 15, 15, 2, 2, [1515, 1516, 1615, None]),
        (2, "B2", 1, 0, 0, 1, 1, [7]),
        (2, "B8", 1, 0, 0, 1, 1, [0]),
    ]


def test_block_plan_lists_blocks_missing_display_bands(run):
    blocks = [block(1, "B2"), block(1, "B3"), block(1, "B4"), block(1, "B2", x=1)]
    inputs = {"detections": [detection(1), detection(2)], "scenes": [scene(1)]}
    assert run("missing_block_plan", scene_blocks=blocks, **inputs) == [
        (1, 0, 1, ["B2", "B3", "B4"], 2),
        (1, 1, 0, ["B3", "B4"], 2),
        (1, 1, 1, ["B2", "B3", "B4"], 2),
    ]


def test_band_ratios_use_raw_samples_and_require_all_three_bands(run):
    blocks = [block(1, "B8", 300, 1), block(1, "B12", 100, 1), block(1, "B4", -300)]
    detections = [detection(1, 10.99, 20.01), detection(2, 10.99, 20.04)]
    inputs = {"detections": detections, "scenes": [scene(1)], "scene_blocks": blocks}
    assert run("burn_ratio_at_detections", **inputs) == [(1, 1, 0, 0, 0.5, None)]


def test_composite_computes_per_pixel_median(run):
    scene_samples = {1: (10, 1), 2: (21, 9), 3: (None, 2), 4: (99, 99, 99)}
    blocks = [block(n, "B4", *samples) for n, samples in scene_samples.items()] + [
        block(1, "B8", 5)
    ]
    scenes = [scene(1), scene(2), scene(3, 24), scene(4, cloud=85.0)]
    assert run(
        "yearly_median_composite", scene_blocks=blocks + blocks[:1], scenes=scenes
    ) == [("T1", 2021, "B4", 0, 0, 3, [15.5, 2.0] + [None] * 254)]


def test_burn_severity_uses_latest_baseline_per_pixel(run):
    day_offsets = {1: 0, 2: -30, 3: -30, 4: -420, 5: -29.9, 6: -420.1}
    nir = {1: (1, 3, 1, 1), 2: (3, 0), 3: (9, 1), 4: (9, 9, 7)}
    nir |= {5: (None, None, None, 9), 6: (None, None, None, 9)}
    blocks = [
        b
        for n in day_offsets
        for b in (block(n, "B8", *nir[n]), block(n, "B12", 1, 1, 1, 1))
    ]
    scenes = [scene(n, 24 * offset) for n, offset in day_offsets.items()]
    rows = run("burn_severity", scene_blocks=blocks, scenes=scenes)
    assert rows[0] == (1, 0, 0, [0.5, -0.5, 0.75] + [None] * 253, 3, 2)
    assert [row[0] for row in rows] == [1, 2, 3, 5]


def test_scar_detection_rates_count_only_detections_within_scar(run):
    blocks = [block(1, "B8", *[5] * 6), block(1, "B12", 9, 9, 9, 1, 9, 1)]
    pixel_sensors = [
        (0, "modis"),
        (2, "modis"),
        (3, "viirs-snpp"),
        (4, "viirs-jpss1"),
        (4, "goes"),
    ]
    detections = [
        detection(0, 10.99, 20.01 + x / 32, firms_sensor=sensor)
        for x, sensor in pixel_sensors
    ]
    inputs = {"detections": detections, "scenes": [scene(1)], "scene_blocks": blocks}
    assert run("scar_detection_rates", **inputs) == [
        ("modis", 1, 1, 0, 0.0, 0),
        ("modis", 2, 1, 1, 1.0, 2),
        ("viirs-jpss1", 1, 1, 1, 1.0, 1),
        ("viirs-jpss1", 2, 1, 0, 0.0, 0),
        ("viirs-snpp", 1, 1, 0, 0.0, 0),
        ("viirs-snpp", 2, 1, 0, 0.0, 0),
    ]


# Rows 1 to 3 are spaced 2.2 km apart in a line, and row 4 is 4.4 km beyond row 3.
CHAINED_FEATURES = [
    feature(1, 10.00, cloud_pct=nan),
    feature(2, 10.02, cloud_pct=5.0, date_diff_hours=-3.0, firms_sensor="viirs-snpp"),
    feature(3, 10.04, cloud_pct=5.0, date_diff_hours=2.0, hours=1),
    feature(4, 10.08, cloud_pct=40.0, satellite_image_source=None),
    feature(5, None),
]


def test_fire_profile_uses_first_row_per_fire(run):
    assert run("unique_fire_profile", fire_features=CHAINED_FEATURES) == [
        ("hour", "12", 3, 2, 40.0),
        ("hour", "13", 1, 0, None),
        ("month", "6", 4, 2, 40.0),
        ("satellite", "sentinel-2", 3, 1, None),
        ("sensor", "modis", 3, 2, 40.0),
        ("sensor", "viirs-snpp", 1, 0, None),
        ("year", "2021", 4, 2, 40.0),
    ]


def test_best_image_ranks_by_cloud_cover_then_time_difference(run):
    assert run("best_image_per_fire", fire_features=CHAINED_FEATURES) == [
        (1, 3, 3, "point_3.png", "modis_Atlantis", 5.0),
        (4, 1, 4, "point_4.png", "modis_Atlantis", 40.0),
    ]


def test_fires_merge_as_clustering_radius_increases(run):
    expected = [(1, 4, 4, 1), (3, 2, 1, 3), (5, 1, 0, 4), (10, 1, 0, 4)]
    assert run("fire_radius_sweep", fire_features=CHAINED_FEATURES) == expected


def test_event_growth_is_measured_from_earliest_detection(run):
    observations = [(10.025, 1), (10.005, 0), (10.005, 24), (10.015, 24), (10.005, 72)]
    detections = [
        detection(n, lat, hours=hours) for n, (lat, hours) in enumerate(observations)
    ]
    max_distance_km = pytest.approx(2.2239016, abs=1e-6)
    assert run("fire_event_growth", detections=detections) == [
        (0, JUNE_15, 2, 2, 2, max_distance_km),
        (0, JUNE_16, 2, 1, 3, max_distance_km),
    ]


def test_cross_border_fire_counts_toward_each_country_pair(run):
    observations = [
        ("A", 0),
        ("A", 0),
        ("B", 0),
        ("a", 0),
        ("A", 24),
        ("B", 24),
        ("B", 48),
    ]
    detections = [
        detection(n, hours=h, country=name) for n, (name, h) in enumerate(observations)
    ]
    assert run("cross_border_fires", detections=detections) == [
        (2021, "A", "B", 2, 3, 2),
        (2021, "A", "a", 1, 2, 1),
        (2021, "B", "a", 1, 1, 1),
    ]


def test_imagery_coverage_counts_fires_with_any_matched_detection(run):
    detections = [
        detection(1, hours=-11, country="Mu"),
        *(detection(n) for n in (2, 3)),
        detection(4, hours=24, country="Mu"),
        detection(5, acq_date="2015-06-30"),
    ]
    coverage = run("fire_imagery_coverage", detections=detections, scenes=[scene(1)])
    assert coverage == [("Mu", 2021, 2, 1, 2, 0.5)]


def test_monthly_counts_use_utc_and_omit_empty_months(run):
    timestamps = ["2020-12-31T23:59:59.5", "2021-03-01T00:00:00", "2021-03-31T23:00:00"]
    timestamps += ["2021-02-30T00:00:00", None]
    features = [
        feature(n, None, firms_date=timestamp) for n, timestamp in enumerate(timestamps)
    ]
    assert run("year_month_counts", fire_features=features) == [
        (2020, 12, 1),
        (2021, 3, 2),
    ]
