"""A resumable job that matches an entire archive against every satellite."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emberline.operators.proximity import RADIUS_KM
from emberline.plans.archives import (
    archive_fingerprints,
    ensure_merged,
    run_sources,
    scan_merged,
)
from emberline.plans.bulk_runs import RunReport
from emberline.plans.detections import exclude_places
from emberline.profiles import ALL_INSTRUMENTS, SATELLITES, Satellite, find_satellite
from emberline.settings import MatchSettings
from emberline.sources.csv_tables import LocationSource, scan_locations
from emberline.sources.files import Storage
from emberline.sources.run_folders import RunCollection
from emberline.sources.tables import write_table

log = logging.getLogger(__name__)

SETTINGS_NAME = "campaign.json"
FINGERPRINTS_NAME = "input_fingerprints.json"
PLACES_NAME = "exclusion_points.parquet"


@dataclass(frozen=True)
class ArchiveCampaign:
    """A campaign's run folders, the report for one invocation, and the excluded detection count."""

    runs: RunCollection
    report: RunReport
    excluded: int


def run_archive_campaign(
    archive_dir: str,
    scenes: DataFrame,
    campaign_dir: str,
    settings: MatchSettings = MatchSettings(),
    places: LocationSource = (),
    radius_km: float = RADIUS_KM,
    satellites: Sequence[Satellite] = SATELLITES,
    blocks: DataFrame | None = None,
    shares: Sequence[float] = (1.0,),
) -> ArchiveCampaign:
    """Start or resume a run per archive source and satellite, excluding detections near ``places``.

    The first call persists the settings, places, radius and satellite selection. These override the
    arguments of later calls, even for runs that have not started, so calling this again resumes an
    interrupted campaign. ``shares`` can stop it early; see ``advance_runs``.

    If a source's yearly files have changed since they were merged, its unfinished runs are rejected
    and reported, while all other runs continue.
    """
    spark = scenes.sparkSession
    storage = Storage(spark)
    settings_path = f"{campaign_dir}/{SETTINGS_NAME}"
    places_path = f"{campaign_dir}/{PLACES_NAME}"
    if not storage.exists(settings_path):
        write_table(scan_locations(spark, places), places_path)
        config = {
            "SATELLITES": [sat.name for sat in satellites],
            "EXCLUSION_RADIUS_KM": radius_km,
        }
        storage.write_text(settings_path, settings.to_json(**config))
    saved_json = storage.read_text(settings_path)
    settings, config = MatchSettings.from_json(saved_json), json.loads(saved_json)
    satellites = [find_satellite(name, satellites) for name in config["SATELLITES"]]

    source_filters = settings.instrument or ALL_INSTRUMENTS, settings.country
    fingerprints = archive_fingerprints(spark, archive_dir, *source_filters)
    changed_sources = _find_changed_sources(storage, campaign_dir, fingerprints)
    paths = ensure_merged(spark, archive_dir, f"{campaign_dir}/merged", *source_filters)
    detections, excluded_count = exclude_places(
        scan_merged(spark, list(paths.values())),
        scan_locations(spark, places_path),
        config["EXCLUSION_RADIUS_KM"],
    )
    runs = RunCollection(spark, f"{campaign_dir}/runs")
    run_args = detections, paths, scenes, runs.path, settings, satellites
    return ArchiveCampaign(
        runs, run_sources(*run_args, blocks, shares, changed_sources), excluded_count
    )


def _find_changed_sources(
    storage: Storage, campaign_dir: str, fingerprints: Mapping[str, str]
) -> set[str]:
    """Return the merged sources whose fingerprint changed, and save those of unmerged sources."""
    path = f"{campaign_dir}/{FINGERPRINTS_NAME}"
    saved = json.loads(storage.read_text(storage.latest(path) or path) or "{}")
    merged_sources = {
        name.removesuffix(".csv")
        for name in storage.find(f"{campaign_dir}/merged", "*.csv")
    }
    pinned = {
        source: fingerprint
        for source, fingerprint in saved.items()
        if source in merged_sources
    }
    if {**fingerprints, **pinned} != saved:
        with storage.replacing(path) as target:
            storage.write_text(target, json.dumps({**fingerprints, **pinned}, indent=2))
    return {
        source
        for source, fingerprint in pinned.items()
        if fingerprints.get(source) != fingerprint
    }
