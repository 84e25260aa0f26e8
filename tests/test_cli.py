"""End-to-end CLI tests, from downloaded files to report generation."""

from __future__ import annotations

import json

import pytest

from emberline.cli import main
from emberline.sources.csv_tables import scan_csv
from tests.builders import make_grey_blocks, collect_sorted, scene, table


def run(command: str, **options: object) -> None:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main([*command.split(), *flags])


def make_yearly_csv(*latitudes: float) -> str:
    """Return synthetic yearly CSV content with one detection per latitude."""
    lines = (f"{latitude},20.5,2021-06-15,1300\n" for latitude in latitudes)
    return "latitude,longitude,acq_date,acq_time\n" + "".join(lines)


def test_pipeline_from_downloads_to_report(spark, tmp_path):
    scenes_path = tmp_path / "scenes.json"
    blocks_path = tmp_path / "blocks"
    config_path = tmp_path / "run.json"
    weeks = range(62)
    table(spark, "scenes", [scene(week, -168 * week) for week in weeks]).write.json(
        str(scenes_path)
    )
    table(spark, "scene_blocks", make_grey_blocks(0)).write.parquet(str(blocks_path))
    (tmp_path / "downloads").mkdir()
    csv_text = make_yearly_csv(10.0, 10.5, 10.51, 10.8)
    (tmp_path / "downloads/viirs-snpp_2021_New_Atlantis.csv").write_text(csv_text)
    settings = {
        "COUNTRY": "New Atlantis",
        "FIRMS_INSTRUMENT": "VIIRS S-NPP",
        "THUMB_SIZE": 8,
    }
    inputs = {
        "config": config_path,
        "scenes": scenes_path,
        "blocks": blocks_path,
        "output": tmp_path,
    }

    config_path.write_text(
        json.dumps({**settings, "OLD_RUN_DIR": f"{tmp_path}/absent"})
    )
    run("match", archive=tmp_path / "downloads", **inputs)
    (run_dir,) = (tmp_path / "runs").iterdir()
    assert run_dir.name.startswith("viirs-snpp_New_Atlantis_sentinel-2_")
    config_path.write_text(json.dumps({"OLD_RUN_DIR": str(run_dir)}))
    run("match", **inputs)
    assert list((tmp_path / "runs").iterdir()) == [run_dir]

    dataset_path = tmp_path / "firms_features_merged.csv"
    run("clean", runs=tmp_path / "runs", output=tmp_path)
    run(
        "no-fire",
        dataset=dataset_path,
        scenes=scenes_path,
        output=tmp_path / "no-fire",
        seed=3,
    )
    run("report", dataset=dataset_path, output=tmp_path / "report")
    negatives_df = scan_csv(spark, f"{tmp_path}/no-fire/no_fire_images.csv")
    assert collect_sorted(negatives_df, "country") == ["New_Atlantis"] * 3
    metrics = dict(
        collect_sorted(
            scan_csv(spark, f"{tmp_path}/report/metrics.csv"), "metric", "value"
        )
    )
    assert (metrics["images_count"], metrics["unique_wildfires"]) == ("3.0", "2.0")


def test_detection_preprocessing_and_campaign_commands(spark, tmp_path):
    scenes_path, blocks_path, places_path = (
        tmp_path / name for name in ("scenes", "blocks", "places")
    )
    table(spark, "scenes", [scene(0)]).write.parquet(str(scenes_path))
    table(spark, "scene_blocks", make_grey_blocks(0)).write.parquet(str(blocks_path))
    flare = {"latitude": 10.8, "longitude": 20.5}
    table(spark, "exclusion_points", [flare]).write.parquet(str(places_path))
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads/modis_2021_Mu.csv").write_text(
        make_yearly_csv(10.2, 10.5, 10.8, 30.0)
    )
    (tmp_path / "run.json").write_text('{"THUMB_SIZE": 4}')

    run("merge", archive=tmp_path / "downloads", output=tmp_path, country="Mu")
    run(
        "sector --box 11 -1 21 -1",
        detections=tmp_path / "modis_Mu.csv",
        output=tmp_path,
    )
    filtered_path = tmp_path / "modis_Mu_filtered.csv"
    run(
        "exclude --place 10.2 20.5",
        detections=filtered_path,
        places=places_path,
        output=tmp_path,
    )
    inputs = {
        "detections": tmp_path / "modis_Mu_filtered_cleaned.csv",
        "scenes": scenes_path,
    }
    run("sensor-hours", modis=inputs["detections"], output=tmp_path)
    run(
        "campaign",
        config=tmp_path / "run.json",
        blocks=blocks_path,
        output=tmp_path,
        **inputs,
    )
    run("resume", runs=tmp_path / "runs", **inputs)
    run("update", folder=tmp_path / "runs/fire", **inputs)
    (tmp_path / "runs/fire/point_0.png").write_bytes(b"")
    run("repair", runs=tmp_path / "runs", scenes=scenes_path, blocks=blocks_path)
    assert (tmp_path / "runs/fire/point_0.png").stat().st_size > 0

    hourly_df = scan_csv(spark, f"{tmp_path}/hourly_by_sensor.csv").filter(
        "modis <> '0'"
    )
    assert collect_sorted(hourly_df, "hour", "modis") == [("13", "1")]
    assert collect_sorted(
        scan_csv(spark, f"{tmp_path}/country_report.csv"), "count_total"
    ) == ["1"]


def test_indexed_match_mosaic_preview_and_audit_commands(spark, tmp_path):
    catalog = {"scenes": tmp_path / "scenes"}
    imagery = {**catalog, "blocks": tmp_path / "blocks"}
    inputs = {
        **imagery,
        "config": tmp_path / "run.json",
        "detections": tmp_path / "modis_Mu.csv",
    }
    table(spark, "scenes", [scene(0)]).write.parquet(str(inputs["scenes"]))
    table(spark, "scene_blocks", make_grey_blocks(0)).write.parquet(
        str(inputs["blocks"])
    )
    inputs["detections"].write_text(make_yearly_csv(10.0, 10.5))
    inputs["config"].write_text(
        f'{{"THUMB_SIZE": 4, "CSV_PATH": "{inputs["detections"]}"}}'
    )

    run("index", output=tmp_path / "index", **catalog)
    run(
        "match --indexed",
        config=inputs["config"],
        scenes=tmp_path / "index",
        output=tmp_path,
    )
    run("mosaic", output=tmp_path / "runs", **inputs)
    run("overviews", output=tmp_path / "overviews", **imagery)
    run(
        "previews",
        overviews=tmp_path / "overviews",
        output=tmp_path / "previews",
        **inputs,
    )
    run("audit", runs=tmp_path / "runs", output=tmp_path)
    assert len(list(tmp_path.glob("previews/sentinel-2/*.png"))) == 2
    filtered_paths = sorted(tmp_path.glob("runs/*/firms_features_filtered.csv"))
    assert [scan_csv(spark, str(path)).count() for path in filtered_paths] == [
        0,
        0,
        0,
        0,
        2,
    ]


def test_query_command_runs_query_by_name(spark, data_dir, tmp_path):
    run("query hourly_counts", data=data_dir, output=tmp_path / "hours")
    assert spark.read.parquet(f"{tmp_path}/hours").count() == 24
    with pytest.raises(SystemExit):
        run("query unheard_of", data=data_dir)
