"""Incrementally update a completed run as new detections and scenes arrive.

A run's points are partitioned by period and stored with digests of the catalog they were matched
against. An update matches only new points and the partitions a changed scene could affect, and
rewrites only the partitions whose rows changed.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import row_hash
from emberline.functions.names import thumbnail_name
from emberline.functions.times import DAY_MS, HOUR_MS
from emberline.operators.catalog_changes import CatalogChanges, compute_daily_digests
from emberline.operators.detections import (
    is_in_mission,
    index_detections,
    filter_usable_detections,
)
from emberline.operators.matching import match_scenes, project_features
from emberline.plans.match_runs import (
    DIGESTS_NAME,
    MATCHED_NAME,
    NUMBERED_SCHEMA,
    NUMBERED_NAME,
    InputChangedError,
    fingerprint,
    with_content_hash,
    select_work_columns,
)
from emberline.schemas import LOG, to_ddl
from emberline.session import materialize, run_concurrently
from emberline.settings import FINGERPRINT_KEY, MatchSettings
from emberline.sources.csv_tables import write_csv
from emberline.sources.files import glob_escape
from emberline.sources.run_folders import RESUMED_LOG_NAME, LOG_NAME, RunFolder
from emberline.sources.versioned import AppendTable, PartitionedTable

log = logging.getLogger(__name__)

# Table in the run folder that holds the indexed points, each with its matched scene, if any.
POINTS_NAME = "_points"

# Number of days per partition of the points table.
PERIOD_DAYS = 30

_MATCH_SCHEMA = {"scene_id": "bigint", "time_start_ms": "bigint", "cloud_pct": "double"}
_CHANGE_TYPES = ("added", "replaced", "removed", "kept")


@dataclass(frozen=True)
class RunUpdateResult:
    """All previously or currently matched points with their ``change`` type, plus a count per type.

    ``examined`` is the number of points, new or existing, that were checked against the catalog.
    """

    changes: DataFrame
    added: int
    replaced: int
    removed: int
    kept: int
    examined: int


def points_table(folder: RunFolder) -> PartitionedTable:
    """Return the versioned table of the run's indexed points and their matched scenes."""
    partition_expr = F.expr(f"floor(unix_date(day) / {PERIOD_DAYS})")
    schema = to_ddl(NUMBERED_SCHEMA | _MATCH_SCHEMA)
    return PartitionedTable(
        folder.spark, f"{folder.path}/{POINTS_NAME}", partition_expr, schema
    )


def update_run(
    detections: DataFrame,
    scenes: DataFrame,
    run_dir: str,
    settings: MatchSettings = MatchSettings(),
) -> RunUpdateResult:
    """Add ``detections`` to the run in ``run_dir`` and refresh its matches from the current catalog.

    A run created by ``run_match`` or an earlier update uses its saved settings; if no run exists,
    one is created. Existing detections may be passed again and keep their index, so no image is
    renamed, and new ones are indexed after them. To migrate a run created elsewhere, which has no
    stored indexes, first call this with exactly its original detections.

    The points are committed as a new version before the entire log is replaced, so an interrupted
    update is safe to retry. Thumbnails are handled separately by ``refresh_thumbnails``.
    """
    folder = RunFolder(detections.sparkSession, run_dir)
    work_df = select_work_columns(detections)
    table = points_table(folder)
    version = table.next_version()
    has_stored_indexes = folder.storage.is_committed(_numbering_path(folder))
    settings = _open_run(
        folder, settings, work_df, is_numbered=version > 0 or has_stored_indexes
    )
    if has_stored_indexes and not version:
        _bootstrap_points_table(folder, table)
        version += 1
    satellites = [settings.profile()]

    new_points, digests = run_concurrently(
        folder.spark,
        lambda: _number_new_points(table, work_df.filter(is_in_mission(satellites))),
        lambda: compute_daily_digests(scenes, satellites, settings.cloud_limit),
    )
    previous_digests = json.loads(
        folder.storage.read_text(_digests_path(table, version - 1)) or "null"
    )
    catalog_changes = CatalogChanges(previous_digests, digests)
    periods = table.partitions()
    stale_periods = {
        period
        for period in periods
        if catalog_changes.any_between(*_scene_time_bounds(period, settings))
    }
    candidate_scenes = _filter_scenes_by_periods(
        scenes, stale_periods | table.partitions_of(new_points), settings
    )
    rematched = materialize(
        _rematch(table.read(only=stale_periods), new_points, candidate_scenes, settings)
    )
    columns = "detection_id", "point_idx", "old_scene_id", "scene_id"
    unchanged = table.read(only=periods - stale_periods).withColumn(
        "old_scene_id", F.col("scene_id")
    )
    changes = _classify_changes(
        rematched.select(*columns).union(unchanged.select(*columns))
    )

    count_exprs = (
        F.count_if(F.col("change") == change_type) for change_type in _CHANGE_TYPES
    )
    changed_periods_expr = F.collect_set(F.when(F.col("differs"), table.partition))
    counts, (examined_count, changed_periods) = run_concurrently(
        folder.spark,
        changes.select(*count_exprs).first,
        rematched.select(F.count("*"), changed_periods_expr).first,
    )
    if changed_periods or not version:
        retained = table.read(only=set(changed_periods) - stale_periods)
        updated = rematched.filter(table.partition.isin(changed_periods)).select(
            *retained.columns
        )
        table.write(updated.union(retained), version)
        version += 1
    if not folder.storage.exists(_digests_path(table, version - 1)):
        folder.storage.write_text(
            _digests_path(table, version - 1), json.dumps(digests)
        )
    _publish_log(folder, table, settings, version - 1)
    log.info(
        "Updated %s, examining %d points: %s",
        run_dir,
        examined_count,
        dict(zip(_CHANGE_TYPES, counts)),
    )
    return RunUpdateResult(changes, *counts, examined_count)


def _numbering_path(folder: RunFolder) -> str:
    return f"{folder.path}/{NUMBERED_NAME}"


def _digests_path(table: PartitionedTable, version: int) -> str:
    """Return the path to the digests of a catalog for which all of this version's matches are valid."""
    return f"{table.path}/_catalog-{version}.json"


def _bootstrap_points_table(folder: RunFolder, table: PartitionedTable) -> None:
    """Initialise the table with the points indexed by ``run_match`` and the latest match for each.

    An interrupted run may have used several catalogs or skipped points, so it gets no digests.
    """
    points = folder.spark.read.schema(to_ddl(NUMBERED_SCHEMA)).parquet(
        glob_escape(_numbering_path(folder))
    )
    schema = f"point_idx bigint, attempt int, {to_ddl(_MATCH_SCHEMA)}"
    match_table = AppendTable(folder.spark, f"{folder.path}/{MATCHED_NAME}", schema)
    latest_exprs = (F.max_by(name, "attempt").alias(name) for name in _MATCH_SCHEMA)
    latest_matches = match_table.read().groupBy("point_idx").agg(*latest_exprs)
    table.write(points.join(latest_matches.hint("merge"), "point_idx", "left"), 0)
    digests = folder.storage.read_text(f"{folder.path}/{DIGESTS_NAME}")
    if digests and match_table.next_version() == 1:
        folder.storage.write_text(_digests_path(table, 0), digests)


def _open_run(
    folder: RunFolder, settings: MatchSettings, work_df: DataFrame, is_numbered: bool
) -> MatchSettings:
    """Check that the run can be updated and return its settings, saving them if the run is new."""
    saved_config = folder.saved_config()
    settings = (
        settings if saved_config is None else MatchSettings.from_json(saved_config)
    )
    if settings.max_images != 1:
        raise ValueError(
            "Only a run with one image per point can be updated without renaming any"
        )
    if not is_numbered:
        (input_fingerprint,) = work_df.select(fingerprint()).first()
        if saved_config is None:
            resolved = replace(settings, buffer_m=settings.profile().buffer_m)
            folder.save_config(resolved.to_json(**{FINGERPRINT_KEY: input_fingerprint}))
        elif (
            json.loads(saved_config).get(FINGERPRINT_KEY, input_fingerprint)
            != input_fingerprint
        ):
            raise InputChangedError(
                f"First update {folder.path} with the input it was made of"
            )
    return settings


def _number_new_points(table: PartitionedTable, work_df: DataFrame) -> DataFrame:
    """Return the rows of ``work_df`` not yet in the table, indexed after the existing points."""
    existing = table.read(only=table.partitions_of(work_df))
    new_points = with_content_hash(work_df).join(
        existing, ["detection_id", "content"], "left_anti"
    )
    offset_idx = F.col("point_idx") + table.read().count()
    return (
        index_detections(new_points)
        .withColumn("point_idx", offset_idx)
        .select(*NUMBERED_SCHEMA)
    )


def _scene_time_bounds(period: str, settings: MatchSettings) -> tuple[int, int]:
    """Return the range of scene start times (epoch ms) that can match a point in the period."""
    start_ms = int(period) * PERIOD_DAYS * DAY_MS
    window_ms = int(settings.max_hours * HOUR_MS)
    return start_ms - window_ms, start_ms + PERIOD_DAYS * DAY_MS + window_ms


def _filter_scenes_by_periods(
    scenes: DataFrame, periods: set[str], settings: MatchSettings
) -> DataFrame:
    """Filter scenes to a single time range spanning all ``periods``, allowing predicate pushdown."""
    bounds = [
        bound for period in periods for bound in _scene_time_bounds(period, settings)
    ] or [0]
    return scenes.filter(
        F.col("properties.time_start").between(min(bounds), max(bounds))
    )


def _rematch(
    known: DataFrame, new_points: DataFrame, scenes: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Match existing and new points, adding ``old_scene_id`` and a ``differs`` change flag."""
    previous = known.withColumns(
        {"old_scene_id": F.col("scene_id"), "old_match": row_hash(*_MATCH_SCHEMA)}
    )
    points = previous.drop(*_MATCH_SCHEMA).unionByName(
        new_points, allowMissingColumns=True
    )
    usable_points = filter_usable_detections(points, "point_idx")
    matches = match_scenes(
        usable_points, scenes, [settings.profile()], settings, keys=["point_idx"]
    )
    rematched = points.join(
        matches.select("point_idx", *_MATCH_SCHEMA), "point_idx", "left"
    )
    return rematched.withColumn(
        "differs", ~F.col("old_match").eqNullSafe(row_hash(*_MATCH_SCHEMA))
    )


def _classify_changes(points: DataFrame) -> DataFrame:
    """Return previously or currently matched points with their thumbnail name and ``change`` type."""
    change_type = (
        F.when(F.isnull("old_scene_id"), "added")
        .when(F.isnull("scene_id"), "removed")
        .when(F.expr("scene_id <> old_scene_id"), "replaced")
        .otherwise("kept")
    )
    file_name = thumbnail_name("point_idx", F.lit(1), F.lit(1)).alias("thumbnail_file")
    return points.dropna("all", subset=["old_scene_id", "scene_id"]).select(
        "detection_id",
        "point_idx",
        file_name,
        "old_scene_id",
        "scene_id",
        change_type.alias("change"),
    )


def _publish_log(
    folder: RunFolder, table: PartitionedTable, settings: MatchSettings, version: int
) -> None:
    """Rebuild the log from the latest table version, unless its version marker is already current."""
    storage = folder.storage
    path = f"{folder.path}/{LOG_NAME}"
    version_marker = f"_version-{version}"
    if not storage.exists(f"{path}/{version_marker}"):
        single_image_columns = {"image_rank": F.lit(1), "n_images": F.lit(1)}
        matched = (
            table.read().dropna(subset="scene_id").withColumns(single_image_columns)
        )
        log_rows = project_features(
            matched.withColumn("satellite", F.lit(settings.satellite))
        )
        with storage.staging(folder.path) as staging_dir:
            write_csv(log_rows.select(*LOG), f"{staging_dir}/log")
            storage.write_text(f"{staging_dir}/log/{version_marker}", "")
            storage.replace(f"{staging_dir}/log", path)
    storage.set_aside(f"{folder.path}/{RESUMED_LOG_NAME}")
    if not folder.is_complete():
        folder.mark_complete()
