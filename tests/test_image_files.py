"""Test manifest-based thumbnail listing, content validation and near-duplicate grouping."""

from __future__ import annotations

import struct
import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from emberline.plans.match_runs import run_match
from emberline.settings import MatchSettings
from emberline.sources.files import Storage
from emberline.sources.run_folders import RunCollection
from tests.builders import detection, make_grey_blocks, scene, table
from tests.test_cli import run

# Adam7 interlace pass number for each pixel of an 8x8 tile, from the PNG specification.
ADAM7_PATTERN = (
    "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777".split()
)


def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(
    pixels: np.ndarray, colour_type=2, depth=8, interlaced=False, palette=b""
) -> bytes:
    """Encode a PNG with two IDAT chunks, cycling through all five scanline filters."""
    data = bytearray()
    bpp = max(1, pixels.shape[2] * depth // 8)
    for pass_id in "1234567" if interlaced else "*":
        prev_line = bytes(pixels[0].size * 2)
        for y, row in enumerate(pixels.tolist()):
            pass_pixels = [
                p
                for x, p in enumerate(row)
                if pass_id in ("*", ADAM7_PATTERN[y % 8][x % 8])
            ]
            bits = "".join(
                f"{value:0{depth}b}" for pixel in pass_pixels for value in pixel
            )
            line = bytes(
                int(bits[i : i + 8].ljust(8, "0"), 2) for i in range(0, len(bits), 8)
            )
            data += bytes([y % 5] if line else [])
            for i, value in enumerate(line):
                a, c = (line[i - bpp], prev_line[i - bpp]) if i >= bpp else (0, 0)
                b = prev_line[i]
                paeth = min((a, b, c), key=lambda neighbour: abs(a + b - c - neighbour))
                data.append((value - (0, a, b, (a + b) // 2, paeth)[y % 5]) % 256)
            prev_line = line or prev_line
    header = struct.pack(
        ">IIBBBBB", *pixels.shape[1::-1], depth, colour_type, 0, 0, interlaced
    )
    compressed = zlib.compress(data)
    chunks = [
        (b"IHDR", header),
        (b"PLTE", palette),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
    ]
    return (
        b"\x89PNG\r\n\x1a\n"
        + b"".join(encode_chunk(*chunk) for chunk in chunks if chunk[1])
        + encode_chunk(b"IEND", b"")
    )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Create a run with deliberately corrupted files and a synthetic run from an external tool."""
    root = tmp_path_factory.mktemp("runs")
    detections = table(spark, "detections", map(detection, range(40)))
    scenes = table(spark, "scenes", [scene(0)])
    blocks = table(spark, "scene_blocks", make_grey_blocks(0))
    run_match(detections, scenes, f"{root}/a run", MatchSettings(thumb_size=16), blocks)
    grey_png = (root / "a run/point_0.png").read_bytes()
    gradient = np.arange(192).reshape(8, 8, 3)
    for index, content in enumerate(
        [b"", grey_png[:60], b"<html>Busy</html>", encode_png(gradient)]
    ):
        (root / f"a run/point_{index}.png").write_bytes(content)
    (root / "a run/point_4.png").unlink()
    (root / "other").mkdir()
    (root / "other/x.PNG").write_bytes(encode_png(np.full((16, 16, 3), 128)))
    logged_names = ["x.PNG", "x.PNG", "../a run/point_9.png", "", "n" * 300 + ".png"]
    lines = [",".join("abcdefghi"), *(f",,,,,,{name},," for name in logged_names)]
    (root / "other/firms_features.csv").write_text("\n".join(lines))
    return root


def test_manifest_listing_spans_partitions_and_matches_filesystem(spark, runs):
    collection = RunCollection(spark, str(runs))
    assert collection.manifests(["a run"]).count() == 40
    listed = (
        collection.list_thumbnails()
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [
        (p.parent.name, p.name, p.stat().st_size) for p in runs.glob("*/*.[pP][nN][gG]")
    ]
    assert sorted(row[:3] for row in listed) == sorted(expected) and len(expected) == 40
    assert len({row.task for row in listed if row.run_id == "a run"}) == 4


def test_external_folder_manifest_is_read_in_parallel_without_relisting(
    spark, tmp_path, monkeypatch
):
    # Dummy files with thumbnail names but no valid image data.
    external_dir = tmp_path / "50% of a=run"
    collection = RunCollection(spark, str(tmp_path))
    external_dir.mkdir()
    (tmp_path / "empty").mkdir()
    for size, name in enumerate(
        [*(f"point_{n}.png" for n in range(30)), "x.PNG", "notes.txt"]
    ):
        (external_dir / name).write_bytes(bytes(size))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Storage, "write_text", lambda *_: 1 / 0)
        collection.record_manifests()
    run("manifest", runs=tmp_path)
    assert collection.manifests([external_dir.name, "empty"]).count() == 31

    (external_dir / "by hand.png").write_bytes(bytes(3))
    (external_dir / "point_7.png").unlink()
    assert (
        collection.record_manifests(),
        collection.record_manifests([external_dir.name]),
    ) == (0, 1)
    monkeypatch.setattr(
        RunCollection, "files", lambda *_: pytest.fail("A folder was listed")
    )
    listed = (
        collection.list_thumbnails()
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [
        (external_dir.name, p.name, p.stat().st_size)
        for p in external_dir.glob("*.[pP][nN][gG]")
    ]
    assert sorted(row[:3] for row in listed) == sorted(expected) and len(expected) == 31
    assert len({row.task for row in listed}) == 4
