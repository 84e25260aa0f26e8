"""Builders for small test tables. All rows, locations and names are synthetic."""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from emberline.profiles import SENTINEL_2
from emberline.schemas import TABLES, to_ddl
from emberline.sources.tables import create_literal_df

NOON = datetime(2021, 6, 15, 12, tzinfo=timezone.utc)
ALL_BANDS = ("B2", "B3", "B4", "B8", "B12")


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``NOON``, the default detection time."""
    return NOON + timedelta(hours=hours)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, timezone.utc)) // timedelta(
        milliseconds=1
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of table ``name``; omitted columns are null."""
    schema = TABLES[name]
    return create_literal_df(
        spark, [tuple(map(row.get, schema)) for row in rows], to_ddl(schema)
    )


def write_data_dir(
    spark: SparkSession, folder: Path, **tables: Iterable[Mapping]
) -> str:
    """Write the tables to ``folder`` as Parquet. ``satellites`` defaults to sentinel-2 only."""
    tables.setdefault(
        "satellites", [{**asdict(SENTINEL_2), "satellite": SENTINEL_2.name}]
    )
    for name, rows in tables.items():
        # Disable Parquet statistics: they exclude NaN, so DuckDB would assume there are no NaNs.
        arrow_table = table(spark, name, rows).toArrow()
        pq.write_table(arrow_table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def detection(
    number: int, latitude=10.5, longitude=20.5, hours: float = 0, **others
) -> dict:
    detected_at = at(hours)
    return {
        "detection_id": number,
        "firms_sensor": "modis",
        "country": "Atlantis",
        "latitude": latitude,
        "longitude": longitude,
        "acq_date": f"{detected_at:%Y-%m-%d}",
        "acq_time": detected_at.hour * 100 + detected_at.minute,
        "landed_at": at(hours + 1),
        **others,
    }


def scene(number: int, hours: float = 0, cloud=10.0, bands=ALL_BANDS, **others) -> dict:
    return {
        "scene_id": number,
        "satellite": "sentinel-2",
        "tile_code": "T1",
        "properties": {
            "time_start": to_epoch_millis(at(hours)),
            "cloudy_pixel_percentage": cloud,
        },
        "bands": None if bands is None else [{"id": band} for band in bands],
        **box(20.0, 10.0, 21.0, 11.0),
        "grid_size": 32,
        "published_at": at(hours + 5),
        **others,
    }


def box(*bounds: float | None) -> dict:
    return dict(zip(("west", "south", "east", "north"), bounds))


def feature(
    number: int, latitude=10.5, longitude=20.5, hours: float = 0, **others
) -> dict:
    return {
        "row_order": number,
        "latitude": latitude,
        "longitude": longitude,
        "firms_date": f"{at(hours):%Y-%m-%dT%H:%M:%S}",
        "thumbnail_file": f"point_{number}.png",
        "satellite_image_source": "sentinel-2",
        "detecion_source": "modis_Atlantis",
        "firms_sensor": "modis",
        "country": "Atlantis",
        **others,
    }


def make_band_blocks(scene_id: int, band: str, grid: np.ndarray) -> list[dict]:
    """Split a band's grid into 16x16 blocks, converting NaN samples to null."""
    return [
        {
            "scene_id": scene_id,
            "band": band,
            "block_x": x // 16,
            "block_y": y // 16,
            "samples": [
                None if np.isnan(v) else int(v)
                for v in grid[y : y + 16, x : x + 16].flat
            ],
        }
        for y in range(0, grid.shape[0], 16)
        for x in range(0, grid.shape[1], 16)
    ]


def make_grey_blocks(scene_id: int) -> list[dict]:
    """Build all RGB band blocks for a ``scene`` at half brightness."""
    grid = np.full((32, 32), 3000)
    return [
        block
        for band in ("B2", "B3", "B4")
        for block in make_band_blocks(scene_id, band, grid)
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls last."""
    rows = sorted(
        df.select(*columns).collect(), key=lambda r: [(v is None, v) for v in r]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance between two (latitude, longitude) points."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371.0088
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def decode_png(data: bytes, channels: int = 3) -> np.ndarray:
    """Decode an 8-bit RGB or RGBA PNG into a pixel array, verifying each chunk's CRC."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(data):
        end = offset + 8 + int.from_bytes(data[offset : offset + 4], "big")
        assert zlib.crc32(data[offset + 4 : end]) == int.from_bytes(
            data[end : end + 4], "big"
        )
        chunks[data[offset + 4 : offset + 8]] = data[offset + 8 : end]
        offset = end + 4
    width, height, *format_fields = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    assert format_fields == [8, {3: 2, 4: 6}[channels], 0, 0, 0] and b"IEND" in chunks
    scanlines = (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .copy()
    )
    for previous, current in zip(scanlines, scanlines[1:]):
        assert current[0] in (0, 2)
        current[1:] += previous[1:] * (current[0] == 2)
    return scanlines[:, 1:].reshape(height, width, channels)


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
