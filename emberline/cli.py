"""Match satellite fire detections to imagery and report on the results."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.detections import DEFAULT_SECTOR, Sector
from emberline.operators.fires import LINK_KM
from emberline.operators.proximity import RADIUS_KM
from emberline.operators.scene_index import SceneIndex
from emberline.plans import (
    archives,
    bulk_runs,
    dataset,
    detections,
    match_runs,
    negatives,
)
from emberline.plans.archive_campaign import run_archive_campaign
from emberline.plans.campaign import run_campaign
from emberline.plans.image_audit import audit_thumbnails
from emberline.plans.mosaic_runs import collect_mosaics, fill_thumbnails
from emberline.plans.previews import (
    PREVIEW_RADIUS_M,
    PREVIEW_SIZE,
    build_overviews,
    read_overviews,
    write_previews,
)
from emberline.plans.repairs import repair_run_folders
from emberline.plans.report import write_report
from emberline.plans.run_updates import update_run
from emberline.plans.thumbnail_updates import refresh_thumbnails
from emberline.profiles import (
    ALL_INSTRUMENTS,
    SATELLITES,
    SENSOR_CODES,
    SENTINEL_2,
    Satellite,
)
from emberline.queries import all_queries
from emberline.session import build_session
from emberline.settings import MAX_HOURS, THUMB_SIZE, MatchSettings
from emberline.sources.csv_tables import (
    scan_detections,
    scan_features,
    scan_locations,
    table_name,
    write_csv,
)
from emberline.sources.run_folders import RunCollection, RunFolder
from emberline.sources.tables import scan_parquet, scan_scenes

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(
        f"emberline {args.command}", conf=conf
    )
    args.run(spark, args)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge downloaded yearly files into one CSV table per sensor and country."""
    archives.merge_archives(
        spark, args.archive, args.output, args.instrument, args.country
    )


def _filter_sector(spark: SparkSession, args: Namespace) -> None:
    """Filter a detection CSV to a latitude/longitude bounding box."""
    detections.extract_sector(spark, args.detections, args.output, Sector(*args.box))


def _exclude(spark: SparkSession, args: Namespace) -> None:
    """Drop detections near excluded locations, such as flares and volcanoes."""
    places = _load_places(spark, args)
    filtered_df, _ = detections.exclude_places(
        _load_detections(spark, args.detections), places, args.radius_km
    )
    write_csv(filtered_df, f"{args.output}/{table_name(args.detections)}_cleaned.csv")


def _match(spark: SparkSession, args: Namespace) -> None:
    """Start a matching run from a config file, or resume the run in its OLD_RUN_DIR."""
    config = Path(args.config).read_text(encoding="utf-8")
    run_dir = json.loads(config).get("OLD_RUN_DIR")
    saved_config = RunFolder(spark, run_dir).saved_config() if run_dir else None
    if run_dir and saved_config is None:
        log.warning("There is no run in %s; starting a new one", run_dir)
    settings = MatchSettings.from_json(saved_config or config)
    satellite = settings.profile()
    path = archives.resolve_detections_path(
        spark, settings, args.archive, f"{args.output}/merged"
    )
    if saved_config is None:
        run_dir = f"{args.output}/runs/{match_runs.generate_run_name(table_name(path), satellite.name)}"
    scenes = (
        SceneIndex(spark, args.scenes)
        if args.indexed
        else scan_scenes(spark, args.scenes)
    )
    match_runs.run_match(
        _load_detections(spark, path),
        scenes,
        run_dir,
        settings,
        _load_blocks(spark, args),
    )


def _index(spark: SparkSession, args: Namespace) -> None:
    """Build a bucketed scene index that matching runs can read without a shuffle."""
    scenes = scan_scenes(spark, args.scenes)
    SceneIndex.build(
        scenes, args.output, max_hours=args.max_hours, buckets=args.buckets
    )


def _update_index(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of scenes into an existing index and delete withdrawn scenes."""
    withdrawn = scan_scenes(spark, args.withdrawn) if args.withdrawn else None
    SceneIndex(spark, args.index).update(
        scan_scenes(spark, args.scenes), withdrawn=withdrawn
    )


def _mosaic(spark: SparkSession, args: Namespace) -> None:
    """Create one run per satellite, with thumbnails mosaicked from neighbouring scenes."""
    inputs = _load_detections(spark, args.detections), scan_scenes(spark, args.scenes)
    collect_mosaics(
        *inputs, _load_blocks(spark, args), args.output, *_load_satellite_settings(args)
    )


def _fill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a run's missing thumbnails, such as those at a scene's edge, with mosaics."""
    fill_thumbnails(
        scan_scenes(spark, args.scenes), _load_blocks(spark, args), args.folder
    )


def _build_overviews(spark: SparkSession, args: Namespace) -> None:
    """Build overview pyramids for all scenes, halving the resolution at each level."""
    build_overviews(
        _load_blocks(spark, args), scan_scenes(spark, args.scenes), args.output
    )


def _render_previews(spark: SparkSession, args: Namespace) -> None:
    """Render small wide-area previews of every satellite's matches."""
    inputs = _load_detections(spark, args.detections), scan_scenes(spark, args.scenes)
    matches = bulk_runs.match_every_satellite(*inputs, *_load_satellite_settings(args))
    pixel_tables = _load_blocks(spark, args), read_overviews(spark, args.overviews)
    write_previews(
        matches, *pixel_tables, args.output, radius_m=args.radius_m, size=args.size
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Validate the contents of all logged thumbnails and list corrupt files and near-duplicates."""
    audit_thumbnails(spark, args.runs, args.output)


def _manifest(spark: SparkSession, args: Namespace) -> None:
    """Write a manifest for each run that lacks one, so later jobs can skip file listing."""
    added_count = RunCollection(spark, args.runs).record_manifests(args.only)
    log.info("Recorded %d thumbnails", added_count)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Resume all interrupted runs in a folder, each with its saved settings."""
    inputs = _load_detections(spark, args.detections), scan_scenes(spark, args.scenes)
    bulk_runs.resume_runs(*inputs, args.runs, blocks=_load_blocks(spark, args))


def _update(spark: SparkSession, args: Namespace) -> None:
    """Add detections to a completed run; update its matches and, with --blocks, its thumbnails."""
    scenes = scan_scenes(spark, args.scenes)
    update_run(_load_detections(spark, args.detections), scenes, args.folder)
    if args.blocks:
        refresh_thumbnails(scenes, _load_blocks(spark, args), args.folder)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Re-render thumbnails that are logged but missing, for all runs in a folder."""
    repair_run_folders(
        args.runs, scan_scenes(spark, args.scenes), _load_blocks(spark, args)
    )


def _match_archive(spark: SparkSession, args: Namespace) -> None:
    """Start or resume matching every source in an archive against every satellite."""
    settings = MatchSettings.from_json(Path(args.config).read_text(encoding="utf-8"))
    campaign_args = args.archive, scan_scenes(spark, args.scenes), args.output, settings
    run_archive_campaign(
        *campaign_args,
        _load_places(spark, args),
        args.radius_km,
        blocks=_load_blocks(spark, args),
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Merge all run logs into one dataset, keeping only rows whose thumbnail exists."""
    dataset.build_clean_dataset(spark, args.runs, args.output)


def _collect_no_fire(spark: SparkSession, args: Namespace) -> None:
    """Collect negative samples: an earlier image of the same location for each dataset image."""
    collect_samples = (
        negatives.refresh_no_fire_samples
        if args.refresh
        else negatives.sample_no_fire_images
    )
    collect_samples(
        scan_features(spark, args.dataset),
        scan_scenes(spark, args.scenes),
        args.output,
        _load_blocks(spark, args),
        seed=args.seed,
        size=args.size,
        satellite=replace(SENTINEL_2, buffer_m=args.buffer_m),
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Cluster a dataset's detections into fires and write the report."""
    write_report(scan_features(spark, args.dataset), args.output, args.max_km).show()


def _sensor_hours(spark: SparkSession, args: Namespace) -> None:
    """Count each sensor's detections by hour of the day."""
    paths = {code: path for code in SENSOR_CODES if (path := getattr(args, code))}
    write_csv(
        detections.compare_sensor_hours(spark, paths),
        f"{args.output}/hourly_by_sensor.csv",
    )


def _campaign(spark: SparkSession, args: Namespace) -> None:
    """Run the match, render, clean and report stages end to end, skipping completed stages."""
    settings = MatchSettings.from_json(Path(args.config).read_text(encoding="utf-8"))
    inputs = _load_detections(spark, args.detections), scan_scenes(spark, args.scenes)
    run_campaign(*inputs, _load_blocks(spark, args), args.output, settings).show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder and show the first rows or write to Parquet."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _load_detections(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return scan_parquet(spark, path, "detections")
    return scan_detections(spark, path)


def _load_satellite_settings(args: Namespace) -> tuple[MatchSettings, list[Satellite]]:
    """Load the shared settings and every satellite profile with its configured buffer radius."""
    config = json.loads(Path(args.config).read_text(encoding="utf-8"))
    json_configs = (
        json.dumps({**config, "IMAGES_SATELLITE": satellite.name})
        for satellite in SATELLITES
    )
    all_settings = [
        MatchSettings.from_json(json_config) for json_config in json_configs
    ]
    return replace(all_settings[0], buffer_m=None), [
        settings.profile() for settings in all_settings
    ]


def _load_places(spark: SparkSession, args: Namespace) -> DataFrame:
    inline_places = scan_locations(spark, args.place)
    return (
        inline_places.union(scan_locations(spark, args.places))
        if args.places
        else inline_places
    )


def _load_blocks(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return scan_parquet(spark, args.blocks, "scene_blocks") if args.blocks else None


_PATH_ARG_HELP = {
    "archive": "folder of downloaded yearly files",
    "blocks": "Parquet table of pixel blocks, from which thumbnails are rendered",
    "config": "local JSON file with the run's settings",
    "data": "folder of Parquet tables",
    "dataset": "merged dataset, as CSV",
    "detections": "detections, as CSV or as a table whose name ends in .parquet",
    "folder": "folder of one run",
    "index": "folder that the index command has stored",
    "output": "folder for the results",
    "overviews": "table that the overviews command has stored",
    "places": "latitudes and longitudes to exclude, as CSV or Parquet",
    "runs": "folder of run folders",
    "scenes": "scene catalog, as Parquet or as JSON lines",
    "withdrawn": "the scene_id of each scene to remove, as Parquet or as JSON lines",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="emberline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for path_arg in (*required.split(), *optional.split()):
            subparser.add_argument(
                f"--{path_arg}",
                required=path_arg in required.split(),
                help=_PATH_ARG_HELP[path_arg],
            )
        return subparser

    merge = add_command("merge", _merge, "archive output")
    merge.add_argument("--instrument", default=ALL_INSTRUMENTS)
    merge.add_argument("--country")
    sector = add_command("sector", _filter_sector, "detections output")
    bound_names = ("NORTH", "SOUTH", "EAST", "WEST")
    sector.add_argument(
        "--box",
        nargs=4,
        type=float,
        default=astuple(DEFAULT_SECTOR),
        metavar=bound_names,
    )
    for exclusion_parser in (
        add_command("exclude", _exclude, "detections output", optional="places"),
        add_command(
            "match-archive",
            _match_archive,
            "config archive scenes output",
            "places blocks",
        ),
    ):
        exclusion_parser.add_argument("--radius-km", type=float, default=RADIUS_KM)
        exclusion_parser.add_argument(
            "--place",
            nargs=2,
            type=float,
            action="append",
            default=[],
            metavar=("LAT", "LON"),
        )
    match = add_command(
        "match", _match, "config scenes output", optional="blocks archive"
    )
    match.add_argument(
        "--indexed", action="store_true", help="--scenes names a stored index"
    )
    index = add_command("index", _index, "scenes output")
    index.add_argument("--max-hours", type=float, default=MAX_HOURS)
    index.add_argument("--buckets", type=int)
    add_command("update-index", _update_index, "index scenes", optional="withdrawn")
    add_command("mosaic", _mosaic, "config detections scenes blocks output")
    add_command("fill", _fill, "folder scenes blocks")
    add_command("overviews", _build_overviews, "scenes blocks output")
    previews = add_command(
        "previews", _render_previews, "config detections scenes blocks overviews output"
    )
    previews.add_argument("--radius-m", type=float, default=PREVIEW_RADIUS_M)
    previews.add_argument("--size", type=int, default=PREVIEW_SIZE)
    add_command("audit", _audit, "runs output")
    manifest = add_command("manifest", _manifest, "runs")
    manifest.add_argument(
        "--only", nargs="+", metavar="RUN", help="list these, manifest or not"
    )
    add_command("resume", _resume, "runs detections scenes", optional="blocks")
    add_command("update", _update, "folder detections scenes", optional="blocks")
    add_command("repair", _repair, "runs scenes blocks")
    add_command("clean", _clean, "runs output")
    no_fire = add_command(
        "no-fire", _collect_no_fire, "dataset scenes output", optional="blocks"
    )
    no_fire.add_argument(
        "--refresh", action="store_true", help="set aside samples of other rows"
    )
    no_fire.add_argument("--seed", type=int, default=0)
    no_fire.add_argument("--size", type=int, default=THUMB_SIZE)
    no_fire.add_argument("--buffer-m", type=int, default=SENTINEL_2.buffer_m)
    report = add_command("report", _report, "dataset output")
    report.add_argument("--max-km", type=float, default=LINK_KM)
    sensor_hours = add_command("sensor-hours", _sensor_hours, "output")
    for code in SENSOR_CODES:
        sensor_hours.add_argument(f"--{code}", dest=code, metavar="CSV")
    add_command("campaign", _campaign, "config detections scenes blocks output")
    query = add_command("query", _query, "data", optional="output")
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    return parser
