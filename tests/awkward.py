"""Generate a synthetic dataset in which nearly every row is an edge case.

Points lie on bounding box edges, at the poles and on the antimeridian. Scenes start exactly on
time window boundaries and tie with each other. Many values are deliberately missing or malformed.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from math import nan
from pathlib import Path
from random import Random

import numpy as np
from pyspark.sql import SparkSession

from emberline.profiles import SATELLITES, SENSOR_CODES
from tests.builders import (
    ALL_BANDS,
    at,
    make_band_blocks,
    box,
    detection,
    feature,
    to_epoch_millis,
    scene,
    write_data_dir,
)

EDGE_CASE_COORDINATES = [
    (10.5, 20.5),
    (10.0, 20.0),
    (11.0, 21.0),
    (10.99, 20.01),
    (-16.5, 180.0),
    (-16.5, -180.0),
    (-16.4, 179.99),
    (-30.0, -49.0),
    (0.0, 0.0),
    (90.0, 10.0),
    (-89.99, 100.0),
]
INVALID_COORDINATES = [
    (None, 20.5),
    (10.5, None),
    (nan, 20.5),
    (10.5, nan),
    (95.0, 20.5),
    (10.5, 380.5),
]
BOUNDING_BOXES = [
    (20.0, 10.0, 21.0, 11.0),
    (20.0, 10.0, 21.0, 11.0),
    (20.4, 10.4, 21.5, 11.5),
    (179.5, -17.0, -179.4, -16.0),
    (-180.0, -90.0, 180.0, 90.0),
    (-1.0, -1.0, 0.0, 0.0),
    (None, 10.0, 21.0, 11.0),
    (nan, 10.0, 21.0, nan),
    (20.0, 11.0, 21.0, 10.0),
]
HOUR_OFFSETS = [
    0,
    0,
    0,
    1,
    10,
    -10,
    11.99,
    12,
    24,
    34,
    48,
    72,
    168,
    -168,
    720,
    -720,
    -5400,
    9000,
]
BAD_DATES = [
    None,
    "",
    "2021-02-30",
    "15/06/2021",
    "2021-6-15",
    " 2021-06-15",
    "2015-6-30",
]
BAD_TIMESTAMPS = [
    None,
    "NaT",
    "2021-02-30T10:00:00",
    "2021-06-15 12:00:00",
    "2021-06-15T24:00:00",
]
COUNTRIES = ["Atlantis", "New_Atlantis", "Côte_d'Or"]
THUMBNAIL_NAMES = [
    None,
    "point_1.png",
    "point_1.PNG",
    "point_2_1.png",
    "point_2_2.png",
    "point_7.png",
]


def write_edge_case_tables(spark: SparkSession, folder: Path, seed: int = 0) -> None:
    """Generate all input tables and write them to ``folder``."""
    rng = Random(seed)
    scenes = [_scene(rng, scene_id) for scene_id in range(260)]
    files, lines = _random_archive(rng)
    tables = {
        "satellites": [
            {**asdict(profile), "satellite": profile.name} for profile in SATELLITES
        ],
        "detections": [
            _random_detection(rng, i) for i in rng.sample(range(-50, 5000), 400)
        ],
        "scenes": scenes,
        "scene_blocks": [
            block for row in scenes[::2] for block in _random_blocks(rng, row)
        ],
        "exclusion_points": [
            {"point_id": i, "latitude": latitude, "longitude": longitude}
            for i, (latitude, longitude) in enumerate(
                [
                    *EDGE_CASE_COORDINATES[3:6],
                    EDGE_CASE_COORDINATES[3],
                    *INVALID_COORDINATES,
                ]
            )
        ],
        "fire_features": [
            _random_feature(rng, i) for i in rng.sample(range(5000), 300)
        ],
        "no_fire_log": [
            {**_random_feature(rng, i), "negative_id": i} for i in range(150)
        ],
        "feature_log": [
            {**_random_feature(rng, i), "log_id": i, "run_id": rng.randrange(14)}
            for i in range(120)
        ],
        "run_files": [
            dict(
                run_id=run_id,
                file_name=name,
                size_bytes=size,
                modified_at=at(run_id % 5 + size),
            )
            for run_id in range(2, 16)
            for size, name in enumerate(
                rng.sample([*THUMBNAIL_NAMES[1:], "a/point_7.png", "x.jpg"], 4)
            )
        ],
        "runs": [_random_run(rng, run_id) for run_id in range(13)],
        "archive_files": files,
        "archive_lines": lines,
    }
    write_data_dir(
        spark, folder, **tables, run_scenes=scenes, run_blocks=tables["scene_blocks"]
    )


def _random_coordinates(rng: Random) -> tuple:
    if rng.random() < 0.08:
        return rng.choice(INVALID_COORDINATES)
    latitude, longitude = rng.choice(EDGE_CASE_COORDINATES)
    if rng.random() < 0.5:
        latitude = latitude + rng.gauss(0, 0.02)
        longitude = longitude + rng.gauss(0, 0.02)
    return latitude, longitude


def _random_overrides(rng: Random, **choices: list) -> dict:
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < 0.12
    }


def _random_detection(rng: Random, detection_id: int) -> dict:
    hours = rng.choice(HOUR_OFFSETS)
    return detection(
        detection_id,
        *_random_coordinates(rng),
        hours,
        firms_sensor=rng.choice([*SENSOR_CODES, *SENSOR_CODES, "goes"]),
        country=rng.choice(COUNTRIES),
        frp=rng.choice([None, nan, 1.5, 20.25]),
        brightness=rng.choice([None, nan, 300.0, 340.0]),
        scan_km=rng.choice([None, nan, 0.0, 0.5, 2.0]),
        confidence=rng.choice([None, "", "h", " 50", 'a,"b"']),
        hotspot_type=rng.choice([None, 0, 0, 2, 9]),
        landed_at=at(hours + rng.choice([-1, 0, 1, 1, 24, 25, 72, 73, 77, 2000])),
        **_random_overrides(
            rng, acq_date=BAD_DATES, acq_time=[None, -1, 5, 1260, 2359, 2400, 12345]
        ),
    )


def _scene(rng: Random, scene_id: int) -> dict:
    satellite = rng.choice([SATELLITES[0]] * 4 + list(SATELLITES))
    bands = sorted({*satellite.required_bands, *satellite.rgb_bands})
    hours, (west, south, east, north) = rng.choice(HOUR_OFFSETS), rng.choice(
        BOUNDING_BOXES
    )
    corners = [(west, south), (east, south), (east, north), (west, south)]
    ring = [{"lon": lon, "lat": lat} for lon, lat in corners]
    cloud_pcts = [0.0, 10.0, 29.5, 60.0, 84.99, 85.0, None, nan]
    properties = {
        "time_start": to_epoch_millis(at(hours))
        + rng.choice([0, 0, 0, -1, 1, 18_000, -450_000]),
        "cloudy_pixel_percentage": rng.choice(cloud_pcts),
        "cloud_cover": rng.choice(cloud_pcts),
    }
    overrides = {
        "satellite": rng.choice([satellite.name] * 20 + ["Sentinel-2"]),
        "properties": rng.choice([properties] * 20 + [None, {}]),
        "tile_code": rng.choice(["T1", "T2", None]),
        "footprint": rng.choice(
            [ring, ring, ring, None, ring[:3], [*ring[:3], {"lon": 1.0}]]
        ),
        **box(west, south, east, north),
    }
    band_lists = [bands] * 6 + [
        None,
        [],
        bands[1:],
        bands[:-1],
        [*bands, None, bands[0]],
    ]
    return scene(scene_id, hours, bands=rng.choice(band_lists), **overrides)


def _random_blocks(rng: Random, scene_row: dict) -> list[dict]:
    bands_by_satellite = {profile.name: profile.rgb_bands for profile in SATELLITES[1:]}
    pixel_rng = np.random.default_rng(scene_row["scene_id"])
    blocks = []
    for band in bands_by_satellite.get(scene_row["satellite"], ALL_BANDS):
        grid = pixel_rng.choice([-5.0, 0, 5, 3000, 4500, 7000, 12000], (32, 32))
        grid[pixel_rng.random((32, 32)) < 0.01] = nan
        for block in make_band_blocks(scene_row["scene_id"], band, grid):
            blocks += [block] * rng.choice([0, 2, *[1] * 12])
    return blocks


def _random_feature(rng: Random, row_order: int) -> dict:
    row = feature(
        row_order,
        *_random_coordinates(rng),
        rng.choice(HOUR_OFFSETS),
        cloud_pct=rng.choice([None, nan, 0.0, 0.3, 0.7, 1.0]),
        date_diff_hours=rng.choice([None, nan, -2.5, 2.5, 1.0]),
        thumbnail_file=rng.choice(THUMBNAIL_NAMES),
        satellite_image_source=rng.choice(
            ["sentinel-2", "sentinel-2", "aqua", "hubble", None]
        ),
        detecion_source=rng.choice(
            ["modis_New_Atlantis", "modis", " a, b_c ", "", None]
        ),
        country=rng.choice([*COUNTRIES, "New Atlantis", "", None]),
        **_random_overrides(
            rng, firms_date=[*BAD_TIMESTAMPS, "2021-06-15T12:00:00.250"]
        ),
    )
    return {**row, "image_date": row["firms_date"]}


def _random_run(rng: Random, run_id: int) -> dict:
    config = {
        "IMAGES_SATELLITE": rng.choice(
            ["sentinel-2", "sentinel-2", "aqua", "landsat-8"]
        ),
        "COUNTRY": rng.choice([*COUNTRIES, "New Atlantis"]),
        "FIRMS_INSTRUMENT": rng.choice(["MODIS", "VIIRS S-NPP"]),
        "CSV_PATH": rng.choice([None, "", "Null", None, "a/b.csv/c.csv.csv"]),
        "BUFFER_METERS": rng.choice(
            [{"default": 100}, {"aqua": 7, "default": 9}, {}, None]
        ),
        "MAX_IMAGES_PER_POINT": rng.choice([1, 2, 5]),
        "MAX_TIME_DIFF_HOURS": rng.choice([0, 1, 10, 24, 24]),
        "CLOUD_FILTER_PERCENTAGE": rng.choice([60, 85]),
        "THUMB_SIZE": [4, 7, -1, 16, 2.5][run_id % 5],
    }
    invalid_configs = [
        None,
        "[1]",
        json.dumps(config)[:-1],
        json.dumps({**config, "MAX_IMAGES_PER_POINT": None}),
        json.dumps({**config, "FIRMS_INSTRUMENT": "modis"}),
    ]
    text = (
        invalid_configs[run_id] if run_id < len(invalid_configs) else json.dumps(config)
    )
    return {
        "run_id": run_id,
        "run_dir": "run",
        "config_json": text,
        "job_completed": run_id == 5,
    }


def _random_archive(rng: Random) -> tuple[list[dict], list[dict]]:
    headers = [
        "latitude,longitude,acq_date,acq_time,frp",
        "acq_time,frp,longitude,FRP,latitude,acq_date,frp,country,a.b",
        "longitude,latitude,acq_date,acq_time,brightness,",
    ] * 3 + ["Latitude,longitude,acq_date,acq_time", "<html>", "", None]
    years = ["2011_", "2020_", "2021_", "2030_", ""]
    names = [
        f"{s}_{year}{c}.csv"
        for s in SENSOR_CODES[:2]
        for year in years
        for c in COUNTRIES
    ]
    files, lines = [], []
    for file_id, name in enumerate(names):
        header = rng.choice(headers)
        metadata = {
            "folder": "some where",
            "file_name": name,
            "fetched_at": at(file_id % 7),
        }
        files.append({"file_id": file_id, "header_line": header, **metadata})
        for _ in range(rng.choice([0, 12, 12, 12])):
            row = _random_detection(rng, 0)
            fields = (row.get(column) for column in (header or "").split(","))
            text = ",".join("" if field is None else str(field) for field in fields)
            text = rng.choice(
                [text] * 40 + ["", "  ", text[:9], header or "", ",,", f"{text},1"]
            )
            lines.append(
                {"line_id": 9000 - len(lines), "file_id": file_id, "line_text": text}
            )
    return files, lines
