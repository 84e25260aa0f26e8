"""Match detections against a scene catalog and write the log and thumbnails to a run folder."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from emberline.functions.columns import row_hash
from emberline.functions.names import source_name
from emberline.operators.catalog_changes import compute_daily_digests
from emberline.operators.detections import (
    is_in_mission,
    index_detections,
    filter_usable_detections,
    with_detection_time,
)
from emberline.operators.logs import find_pending_points
from emberline.operators.matching import match_scenes, project_features
from emberline.operators.rasters import render_thumbnails, with_thumbnail_outcome
from emberline.operators.scene_index import SceneIndex
from emberline.profiles import SATELLITES, Satellite
from emberline.schemas import DETECTION_CORE, COORDINATES
from emberline.session import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    run_concurrently,
)
from emberline.settings import FINGERPRINT_KEY, MatchSettings
from emberline.sources.run_folders import RunFolder
from emberline.sources.tables import write_table
from emberline.sources.versioned import AppendTable

log = logging.getLogger(__name__)

_INPUT_COLUMNS = ["detection_id", *DETECTION_CORE, "detecion_source"]

# Work list columns that must be carried through matching to build a log row.
POINT_COLUMNS = ["detection_id", "point_idx", "detecion_source"]

# Tables in the run folder that persist point indexes and matched scenes for later updates.
NUMBERED_NAME = "_numbered"
MATCHED_NAME = "_matched"
# Digests of the catalog used for matching, written only if a single call processed all points.
DIGESTS_NAME = f"{MATCHED_NAME}/_catalog.json"
NUMBERED_SCHEMA = {
    "detection_id": "bigint",
    "content": "bigint",
    "point_idx": "bigint",
    **COORDINATES,
    "day": "date",
    "time_ms": "bigint",
    "detecion_source": "string",
}


class InputChangedError(ValueError):
    """Raised when the detections differ from the run's original input, invalidating its indexes."""


@dataclass(frozen=True)
class MatchRun:
    """Result of a ``run_match`` call. ``matches`` is ``None`` if the run was already complete."""

    folder: RunFolder
    settings: MatchSettings
    matches: DataFrame | None = None
    before_mission: int = 0
    undated: int = 0
    logged: int = 0
    failed_thumbnails: int = 0


def generate_run_name(source: str, satellite: str) -> str:
    """Build a run folder name from the source, satellite and current UTC timestamp."""
    return f"{source}_{satellite}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S}"


def select_work_columns(detections: DataFrame) -> DataFrame:
    """Select a run's input columns, adding detection time and, if missing, ``detecion_source``."""
    if "detecion_source" not in detections.columns:
        detections = detections.withColumn("detecion_source", source_name())
    return with_detection_time(detections.select(*_INPUT_COLUMNS))


def fingerprint() -> Column:
    """Return an aggregate checksum of ``select_work_columns`` output, independent of row order."""
    checksum = F.bit_xor(F.xxhash64(*_INPUT_COLUMNS))
    return F.concat_ws("-", F.count("*"), F.hex(checksum)).alias("fingerprint")


def with_content_hash(work_df: DataFrame) -> DataFrame:
    """Add a ``content`` hash to ``select_work_columns`` output to distinguish rows sharing an id."""
    return work_df.withColumn("content", row_hash(*_INPUT_COLUMNS, "day", "time_ms"))


def run_match(
    detections: DataFrame,
    scenes: DataFrame | SceneIndex,
    run_dir: str,
    settings: MatchSettings = MatchSettings(),
    blocks: DataFrame | None = None,
    satellites: Sequence[Satellite] = SATELLITES,
    share: float = 1.0,
) -> MatchRun:
    """Start a run in ``run_dir``, or resume the existing one with its saved settings.

    Thumbnails are written if pixel ``blocks`` are given, always before their log rows, so an
    interrupted run never logs unfinished work. The completion marker is written last. A ``share``
    below 1 processes only that fraction of the work list, newest first, and leaves the run
    incomplete.
    """
    folder = RunFolder(detections.sparkSession, run_dir)
    saved_config = folder.saved_config()
    if saved_config is not None:
        settings = MatchSettings.from_json(saved_config)
    satellite = settings.profile(satellites)
    if folder.is_complete():
        log.info("The run in %s is already complete", run_dir)
        return MatchRun(folder, settings)

    eligible, metrics = _read_input(detections, satellite)
    log.info(
        "Matching %d detections; dropped %d older than the %s mission and %d undated",
        *(metrics.points, metrics.before_mission, satellite.name, metrics.undated),
    )
    if saved_config is None:
        resolved = replace(settings, buffer_m=satellite.buffer_m)
        folder.save_config(resolved.to_json(**{FINGERPRINT_KEY: metrics.fingerprint}))
    elif (
        json.loads(saved_config).get(FINGERPRINT_KEY, metrics.fingerprint)
        != metrics.fingerprint
    ):
        raise InputChangedError(f"The input of the run in {run_dir} has changed")

    pending = indexed = index_detections(eligible)
    if saved_config is not None:
        pending = find_pending_points(pending, folder.read_log())
    if share < 1:
        pending = pending.filter(F.col("point_idx") < share * metrics.points)
    points = filter_usable_detections(pending, *POINT_COLUMNS)
    should_write_digests = pending is indexed and isinstance(scenes, DataFrame)
    matches, _, digests = run_concurrently(
        folder.spark,
        lambda: _store_matches(
            folder, match_scenes(points, scenes, [satellite], settings)
        ),
        lambda: _store_numbering(folder, indexed),
        lambda: should_write_digests
        and compute_daily_digests(scenes, [satellite], settings.cloud_limit),
    )
    if should_write_digests:
        folder.storage.write_text(f"{folder.path}/{DIGESTS_NAME}", json.dumps(digests))

    result_df, written_count = matches, None
    if blocks is not None:
        result_df, written_count = _write_thumbnails(
            matches, blocks, satellite, settings, folder
        )
    logged_count = folder.append_log(matches)
    failed_count = 0 if written_count is None else logged_count - written_count
    if share >= 1:
        folder.mark_complete()
    log.info(
        "Logged %d matches in %s; %d thumbnails failed",
        logged_count,
        run_dir,
        failed_count,
    )
    return MatchRun(
        folder,
        settings,
        result_df,
        metrics.before_mission,
        metrics.undated,
        logged_count,
        failed_count,
    )


def _read_input(detections: DataFrame, satellite: Satellite) -> tuple[DataFrame, Row]:
    """Return the detections within the mission, plus row counts and a fingerprint of the input.

    This is the run's only scan of its input, so indexing and fingerprinting use the same snapshot.
    """
    metrics = Observation()
    flagged = select_work_columns(detections).withColumn(
        "kept", is_in_mission([satellite])
    )
    observed = flagged.observe(
        metrics,
        F.expr("count_if(kept) AS points"),
        F.expr("count_if(NOT kept) AS before_mission"),
        F.expr("count_if(kept IS NULL) AS undated"),
        fingerprint(),
    )
    return materialize(observed.filter("kept").drop("kept")), Row(**metrics.get)


def _store_matches(folder: RunFolder, pairs: DataFrame) -> DataFrame:
    """Persist this attempt's matches in the run folder and read them back."""
    matches = project_features(pairs)
    table = AppendTable(folder.spark, f"{folder.path}/{MATCHED_NAME}", matches.schema)
    version = table.next_version()
    table.write(matches.withColumn("attempt", F.lit(version)), version)
    return table.only(version)


def _store_numbering(folder: RunFolder, indexed: DataFrame) -> None:
    path = f"{folder.path}/{NUMBERED_NAME}"
    if not folder.storage.is_committed(path):
        write_table(with_content_hash(indexed).select(*NUMBERED_SCHEMA), path)


def _write_thumbnails(
    matches: DataFrame,
    blocks: DataFrame,
    satellite: Satellite,
    settings: MatchSettings,
    folder: RunFolder,
) -> tuple[DataFrame, int]:
    """Write the thumbnails; return the matches with their outcome, and the number written."""
    join_keys = ["detection_id", "image_rank"]
    named_matches = matches.withColumn("file_name", F.col("thumbnail_file"))
    output_uri = folder.storage.qualified(folder.path)
    rendered, written_count = materialize_with_count(
        render_thumbnails(
            named_matches,
            blocks,
            [satellite],
            join_keys,
            settings.thumb_size,
            folder=output_uri,
        )
    )
    return (
        with_thumbnail_outcome(
            matches, broadcast_if_small(rendered, written_count), join_keys
        ),
        written_count,
    )
