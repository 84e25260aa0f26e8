"""Test reading and writing yearly archives and detection tables on disk."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from emberline.operators.archive import Archive, archive_coverage
from emberline.plans.archives import match_archive, merge_archives
from emberline.plans.detections import compare_sensor_hours, extract_sector
from emberline.session import get_shared_folder
from emberline.settings import MatchSettings
from emberline.sources.archive import scan_archive, write_archive
from emberline.sources.csv_tables import scan_detections
from emberline.sources.run_folders import RunCollection
from emberline.sources.tables import read_tables
from emberline.streaming.archive import ArchiveIngest
from tests.builders import collect_sorted, scene, spark_settings, table

CORE_HEADER = "latitude,longitude,acq_date,acq_time"

# Synthetic downloads, some deliberately malformed.
FILES = {
    "modis_2020_Atlantis.csv": f"{CORE_HEADER},frp\n10.5,20.5,2020-01-01,0005,n/a\n\n10.6,20.6\n",
    "modis_2021_Atlantis.csv": "acq_time,orbit,acq_date,longitude,latitude\r\n"
    "1200,77,2021-06-15,20.5,10.7\r\n",
    "modis_2017_Atlantis.csv": f"{CORE_HEADER}\n1,2,2017-01-01,1\n1,2,2017-01-01,1,2\n",
    "modis_2018_Atlantis.csv": "<html>Try again later</html>\n",
    "modis_2019_Atlantis.csv": "",
    "modis_Atlantis.csv": f"{CORE_HEADER}\n9,9,2020-01-01,1\n",
    "viirs-snpp_2021_Côte_d'Or.csv": f"﻿{CORE_HEADER}\n10.8,20.5,2021-06-15,1100",
    "viirs-jpss1_2021_Atlantis.csv": f"{CORE_HEADER}\n",
}


@pytest.fixture
def downloads(tmp_path) -> str:
    (tmp_path / "downloads" / "any").mkdir(parents=True)
    for name, text in FILES.items():
        (tmp_path / "downloads" / "any" / name).write_bytes(text.encode())
    return str(tmp_path / "downloads")


def records(folder: str) -> list[dict]:
    parts = (
        part.read_text().splitlines() for part in sorted(Path(folder).glob("part-*"))
    )
    return [record for lines in parts for record in csv.DictReader(lines)]


def test_merge_aligns_columns_skips_malformed_files_and_is_idempotent(spark, downloads):
    for _ in range(2):
        result = merge_archives(spark, downloads, f"{downloads}/merged")
    assert (result.files, result.rows) == (4, 4)
    assert result.skipped == {
        "modis_2017_Atlantis.csv": "line wider than header",
        "modis_2018_Atlantis.csv": "lacks columns",
        "modis_2019_Atlantis.csv": "no header",
    }
    output_rows = records(f"{downloads}/merged/modis_Atlantis.csv")
    assert sorted(
        (r["latitude"], r["acq_time"], r["frp"], r["orbit"]) for r in output_rows
    ) == [
        ("10.5", "0005", "n/a", ""),
        ("10.6", "", "", ""),
        ("10.7", "1200", "", "77"),
    ]
    assert scan_detections(
        spark, f"{downloads}/merged/viirs-jpss1_Atlantis.csv"
    ).isEmpty()
    non_ascii_df = scan_detections(
        spark, f"{downloads}/merged/viirs-snpp_Côte_d'Or.csv"
    )
    assert collect_sorted(non_ascii_df, "latitude", "country") == [(10.8, "Côte_d'Or")]


def test_merge_filters_by_instrument_and_rejects_unknown_instrument(
    spark, downloads, tmp_path
):
    assert (
        merge_archives(spark, downloads, f"{tmp_path}/merged", "VIIRS S-NPP").rows == 1
    )
    with pytest.raises(ValueError, match="Unknown instrument"):
        merge_archives(spark, downloads, f"{tmp_path}/merged", "AVHRR")


def test_coverage_filters_by_instrument_and_last_year(spark, downloads):
    coverage_df = archive_coverage(
        scan_archive(spark, downloads), "VIIRS NOAA-20", last_year=2021
    )
    statuses = collect_sorted(
        coverage_df.filter("country = 'Atlantis'"), "file_year", "status"
    )
    assert statuses == [
        (2018, "missing"),
        (2019, "missing"),
        (2020, "missing"),
        (2021, "empty"),
    ]


def test_match_archive_merges_only_unmerged_sources(spark, downloads, tmp_path):
    merge_archives(spark, downloads, f"{tmp_path}/merged", "MODIS")
    existing_parts = set((tmp_path / "merged").rglob("part-*"))
    for expected_count in (2, 0):
        matches_df = match_archive(
            downloads, table(spark, "scenes", [scene(1)]), str(tmp_path)
        )
        assert matches_df.count() == expected_count

    assert existing_parts < set((tmp_path / "merged").rglob("part-*"))
    runs = RunCollection(spark, f"{tmp_path}/runs")
    assert collect_sorted(runs.runs(), "job_completed") == [True] * 3
    assert collect_sorted(runs.logs(), "detecion_source", "thumbnail_file") == [
        ("modis_Atlantis", "point_0.png"),
        ("viirs-snpp_Côte_d'Or", "point_0.png"),
    ]


def test_match_archive_uses_externally_merged_file_as_is(spark, downloads, tmp_path):
    (tmp_path / "merged").mkdir()
    lines = (f"{latitude},20.5,2021-06-15,1200\n" for latitude in (10.9, 10.1))
    (tmp_path / "merged/modis_Atlantis.csv").write_text(
        f"{CORE_HEADER}\n{''.join(lines)}"
    )
    scenes_df = table(spark, "scenes", [scene(1)])
    settings = MatchSettings(instrument="MODIS")
    matches_df = match_archive(downloads, scenes_df, str(tmp_path), settings)
    assert collect_sorted(matches_df, "point_idx", "latitude") == [(0, 10.9), (1, 10.1)]


def test_line_order_is_preserved_across_part_files_and_input_splits(
    spark, data_dir, tmp_path
):
    def collect_contents(archive: Archive) -> list[tuple]:
        lines_df = archive.files.join(archive.lines, "file_id", "left")
        sorted_rows = collect_sorted(
            lines_df, "file_name", "line_id", "header_line", "line_text"
        )
        return [(name, *texts) for name, _, *texts in sorted_rows]

    source_archive = Archive(
        *read_tables(spark, data_dir, "archive_files", "archive_lines")
    )
    write_archive(source_archive, str(tmp_path), part_lines=128)
    assert any(tmp_path.rglob("part-*"))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "5000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with spark_settings(spark, small_split_conf):
        assert collect_contents(scan_archive(spark, str(tmp_path))) == collect_contents(
            source_archive
        )


def test_part_files_are_split_by_line_count_with_sparse_ids(spark, tmp_path):
    file = {"file_id": 1, "folder": "a", "file_name": "b.csv", "header_line": "head"}
    lines = [{"file_id": 1, "line_id": n * 1000, "line_text": str(n)} for n in range(5)]
    archive = Archive(
        table(spark, "archive_files", [file]), table(spark, "archive_lines", lines)
    )
    write_archive(archive, str(tmp_path), part_lines=3)
    parts = [
        part.read_text().split() for part in sorted(tmp_path.glob("a/b.csv/part-*"))
    ]
    assert parts == [["head", "0", "1", "2"], ["head", "3", "4"]]


def test_only_decimal_strings_are_parsed_as_numbers(spark, tmp_path):
    cases = {
        "12d": None,
        "7F": None,
        "inf": None,
        "NaN": None,
        "0x1p3": None,
        "-Infinity": None,
    }
    cases |= {"0930": 930, " -5. ": -5, "+.1e2": 10}
    (tmp_path / "modis_2020_Mu.csv").write_text(
        CORE_HEADER + "".join(f"\n{f},0,x{f},{f}" for f in cases)
    )
    merged_df = merge_archives(spark, str(tmp_path), f"{tmp_path}/merged").detections
    expected = [(f"x{text}", number, number) for text, number in sorted(cases.items())]
    assert collect_sorted(merged_df, "acq_date", "latitude", "acq_time") == expected


def test_extract_sector_preserves_raw_column_values(spark, tmp_path):
    path = tmp_path / "modis_Atlantis.csv"
    path.write_text(
        f'note,{CORE_HEADER}\n" a, ""b"" ",-30.50,-50,x,0005\nout,0,0,x,1\nbad,n/a,-50,x,1\n'
    )
    for _ in range(2):
        sector = extract_sector(spark, str(path), str(tmp_path))
    assert (sector.rows_in, sector.kept, sector.dropped) == (3, 1, 2)
    (output_row,) = records(sector.path)
    assert list(output_row.values()) == [' a, "b" ', "-30.50", "-50", "x", "0005"]
    assert records(extract_sector(spark, sector.path, str(tmp_path)).path) == records(
        sector.path
    )


def test_scan_detections_assigns_ids_in_line_order_and_infers_source_from_filename(
    spark, tmp_path
):
    path = tmp_path / "viirs-snpp_New_Atlantis.csv"
    path.write_text(
        f"{CORE_HEADER}\n" + "".join(f"1,2,2020-01-01,{n}.0\n" for n in range(2000))
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        detections_df = scan_detections(spark, str(path))
    assert collect_sorted(detections_df, "detection_id", "acq_time") == [
        (n, n) for n in range(2000)
    ]
    assert set(collect_sorted(detections_df, "firms_sensor", "country")) == {
        ("viirs-snpp", "New_Atlantis")
    }

    path.write_text("latitude,longitude\n1,2\n")
    with pytest.raises(ValueError, match="acq_date, acq_time"):
        scan_detections(spark, str(path))


def test_missing_sensor_file_yields_zero_counts(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("acq_time\n5\n0930\n975\n2400\n")
    paths = {"modis": f"{tmp_path}/a.csv", "viirs-snpp": f"{tmp_path}/absent.csv"}
    counts = [tuple(row) for row in compare_sensor_hours(spark, paths).collect()]
    assert counts == [(hour, {0: 1, 9: 2}.get(hour, 0), 0, 0) for hour in range(24)]
    assert "viirs-snpp" in caplog.text and "viirs-jpss1" in caplog.text


def test_merge_and_streaming_ingest_clean_up_staging_data(spark, downloads, tmp_path):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))

    def list_staging_paths() -> set[Path]:
        return {*shared_dir.glob("lines-*"), *shared_dir.glob("_staging-*")}

    initial_paths = list_staging_paths()
    merge_result = merge_archives(spark, downloads, f"{tmp_path}/merged")
    job = ArchiveIngest(spark, downloads, f"{tmp_path}/job", batch_bytes=200)
    job.start().awaitTermination()
    assert list_staging_paths() == initial_paths and job.detections.next_version() > 1
    assert merge_result.detections.count() == job.detections.read().count() == 4


def test_scan_detections_reads_quoted_newlines_in_multi_line_mode(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'note,{CORE_HEADER}\n"two\nlines",1,2,2020-01-01,5\n'
    )
    detections_df = scan_detections(spark, f"{tmp_path}/a.csv", multi_line=True)
    assert collect_sorted(detections_df, "note", "acq_time") == [("two\nlines", 5)]
