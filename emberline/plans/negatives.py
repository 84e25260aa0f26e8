"""Jobs that collect no-fire images (negative samples).

Base file names collide across runs, so each file name also includes its sample id.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.names import unique_png_name
from emberline.functions.times import epoch_millis_to_iso
from emberline.operators.matching import find_nearest_scene
from emberline.operators.negatives import (
    project_negatives,
    redraw_negatives_near_fires,
    match_negative_scenes,
)
from emberline.operators.pruning import prefilter
from emberline.operators.rasters import render_thumbnails, with_thumbnail_outcome
from emberline.profiles import SENTINEL_2, Satellite
from emberline.schemas import NO_FIRE_LOG, COORDINATES
from emberline.session import broadcast_if_small, materialize, materialize_with_count
from emberline.settings import THUMB_SIZE
from emberline.sources.csv_tables import write_csv
from emberline.sources.files import Storage
from emberline.sources.sample_folders import NO_FIRE_LOG_NAME, SampleFolder

log = logging.getLogger(__name__)

QUARANTINE_NAME = "no_quiet_date.csv"


@dataclass(frozen=True)
class NoFireSampleResult:
    """All samples with their scene and ``ok`` flag, plus logged, unmatched and failed counts."""

    rows: DataFrame
    logged: int
    without_scene: int
    failed_thumbnails: int


def sample_no_fire_images(
    features: DataFrame,
    scenes: DataFrame,
    output_dir: str,
    blocks: DataFrame | None = None,
    seed: int = 0,
    size: int = THUMB_SIZE,
    satellite: Satellite = SENTINEL_2,
) -> NoFireSampleResult:
    """Sample an earlier date for each fire image and collect the nearest image of that location.

    Rows with a successful thumbnail (or, without ``blocks``, with a matched scene) are appended to
    the folder's log under their file name. Existing samples are not rendered or logged again,
    regardless of row order, and samples from other datasets are preserved.
    """
    folder = SampleFolder(features.sparkSession, output_dir)
    render_args = scenes, blocks, folder, size, satellite
    samples = project_negatives(features, seed, satellite)
    existing = folder.samples()
    if folder.is_new():
        result_df, *failure_counts = _render_samples(samples, *render_args)
        folder.record(result_df)
        return NoFireSampleResult(folder.samples(), folder.publish(), *failure_counts)
    completed = existing.filter("ok").select("sample_id", "scene_id", "ok")
    samples = materialize(samples.join(completed, "sample_id", "left"))
    new_df, *failure_counts = _render_samples(
        samples.filter("ok IS NULL").drop("scene_id", "ok"), *render_args
    )
    folder.record(new_df.unionByName(existing.join(new_df, "sample_id", "left_anti")))
    return NoFireSampleResult(
        new_df.union(samples.filter("ok").select(new_df.columns)),
        folder.publish(),
        *failure_counts,
    )


@dataclass(frozen=True)
class NoFireRefreshResult:
    """All previous and current samples with their ``change`` type, plus a count per type.

    ``row_order`` refers to the new dataset, or to the original dataset for removed samples.
    """

    rows: DataFrame
    kept: int = 0
    added: int = 0
    removed: int = 0


def refresh_no_fire_samples(
    features: DataFrame,
    scenes: DataFrame,
    output_dir: str,
    blocks: DataFrame | None = None,
    seed: int = 0,
    size: int = THUMB_SIZE,
    satellite: Satellite = SENTINEL_2,
) -> NoFireRefreshResult:
    """Sync the folder's samples for this ``seed`` with an updated dataset.

    Rows still in the dataset keep their date, scene, image and log row, regardless of row order.
    New rows are sampled. The images and log rows of removed rows are archived under ``_replaced``.
    The refresh is idempotent and safe to retry after an interruption.
    """
    folder = SampleFolder(features.sparkSession, output_dir)
    samples = materialize(project_negatives(features, seed, satellite))
    existing = folder.samples()
    new_samples = samples.join(existing, "sample_id", "left_anti")
    added, *_ = _render_samples(new_samples, scenes, blocks, folder, size, satellite)
    row_positions = samples.selectExpr(
        "sample_id", "row_order AS new_order", "'kept' AS change"
    )
    previous = existing.filter(F.col("seed") == seed).join(
        row_positions, "sample_id", "left"
    )
    previous = previous.withColumn(
        "row_order", F.coalesce("new_order", "row_order")
    ).drop("new_order")
    combined = previous.fillna("removed", "change").unionByName(
        added.withColumn("change", F.lit("added"))
    )
    changes = materialize(combined)
    counts = dict(changes.groupBy("change").count().collect())
    if counts.keys() - {"kept"} or folder.is_new():
        current = changes.filter("change <> 'removed'").drop("change")
        other_seed_samples = existing.filter(F.col("seed") != seed)
        folder.record(
            current.unionByName(other_seed_samples),
            removed=changes.filter("change = 'removed'"),
        )
        folder.publish()
    log.info("Refreshed the samples in %s: %s", output_dir, counts)
    return NoFireRefreshResult(changes, **counts)


def _render_samples(
    samples: DataFrame,
    scenes: DataFrame,
    blocks: DataFrame | None,
    folder: SampleFolder,
    size: int,
    satellite: Satellite,
) -> tuple[DataFrame, int, int]:
    """Match samples to scenes and, if ``blocks`` are given, write their thumbnails.

    Returns all samples with ``scene_id`` and ``ok``, the number without a scene, and the number
    of failed thumbnails.
    """
    samples, total = materialize_with_count(samples)
    points = samples.select("sample_id", *COORDINATES, "time_ms")
    join_keys = ["sample_id"]
    matches, match_count = materialize_with_count(
        find_nearest_scene(points, scenes, satellite)
    )
    joined = samples.join(
        broadcast_if_small(matches.drop(*COORDINATES, "time_ms"), match_count),
        join_keys,
        "left",
    )
    if blocks is None:
        joined = joined.withColumn("ok", F.isnotnull("scene_id"))
        ok_count = match_count
    else:
        output_uri = folder.storage.qualified(folder.path)
        # Rendering reads the matches several times, so materialize the file name join once.
        renderable = prefilter(matches, blocks.select("scene_id"))
        file_names = prefilter(
            samples.select(*join_keys, "file_name"), renderable.select(*join_keys)
        )
        render_args = (
            materialize(renderable.join(file_names, join_keys)),
            blocks,
            [satellite],
            join_keys,
            size,
        )
        rendered, ok_count = materialize_with_count(
            render_thumbnails(*render_args, folder=output_uri)
        )
        joined = with_thumbnail_outcome(
            joined, broadcast_if_small(rendered, ok_count), join_keys
        )
    log.info(
        "Drew %d samples; %d had no scene, %d failed",
        total,
        total - match_count,
        match_count - ok_count,
    )
    result_df = joined.select(*samples.drop("time_ms").columns, "scene_id", "ok")
    return result_df, total - match_count, match_count - ok_count


def render_no_fire_thumbnails(
    no_fire_log: DataFrame,
    scenes: DataFrame,
    blocks: DataFrame,
    output_dir: str,
    size: int = 256,
    satellite: Satellite = SENTINEL_2,
) -> tuple[DataFrame, int]:
    """Write a thumbnail for each logged sample; return the rendered rows and the failure count."""
    matches, total = materialize_with_count(
        match_negative_scenes(
            no_fire_log, scenes, "thumbnail_file", satellite=satellite
        )
    )
    rendered, written_count = materialize_with_count(
        render_thumbnails(
            matches.withColumn(
                "file_name", unique_png_name("thumbnail_file", "negative_id")
            ),
            blocks,
            [satellite],
            keys=["negative_id"],
            size=size,
            carry=["scene_id", "thumbnail_file", "file_name"],
            folder=Storage(scenes.sparkSession).qualified(output_dir),
        )
    )
    log.info(
        "Wrote %d no-fire thumbnails to %s; %d failed",
        written_count,
        output_dir,
        total - written_count,
    )
    return rendered, total - written_count


@dataclass(frozen=True)
class ResampleResult:
    """Samples that were near a fire, with their new date and scene, plus log row counts."""

    rows: DataFrame
    unchanged: int
    resampled: int
    set_aside: int


def resample_negatives_near_fires(
    no_fire_log: DataFrame,
    detections: DataFrame,
    scenes: DataFrame,
    output_dir: str,
    seed: int = 0,
    satellite: Satellite = SENTINEL_2,
) -> ResampleResult:
    """Rewrite the log with a fire-free date for each sample that was near a fire.

    Samples whose location had a fire on every candidate date go to a quarantine table.
    """
    resampled = redraw_negatives_near_fires(no_fire_log, detections, seed)
    resampled = resampled.withColumn("new_date", epoch_millis_to_iso("time_ms"))
    flagged, flagged_count = materialize_with_count(resampled)
    date_updates = broadcast_if_small(
        flagged.select("negative_id", "old_date", "new_date"), flagged_count
    )
    joined = no_fire_log.join(date_updates, "negative_id", "left")
    has_no_valid_date = F.expr("old_date IS NOT NULL AND new_date IS NULL")
    corrected = joined.filter(~has_no_valid_date).withColumn(
        "image_date", F.coalesce("new_date", "image_date")
    )
    quarantined_count = write_csv(
        joined.filter(has_no_valid_date).select(*NO_FIRE_LOG),
        f"{output_dir}/{QUARANTINE_NAME}",
    )
    written_count = write_csv(
        corrected.select(*NO_FIRE_LOG), f"{output_dir}/{NO_FIRE_LOG_NAME}"
    )

    counts = (
        written_count - flagged_count + quarantined_count,
        flagged_count - quarantined_count,
        quarantined_count,
    )
    log.info("Left %d samples unchanged, resampled %d and set aside %d", *counts)
    result_df = find_nearest_scene(flagged, scenes, satellite, how="left").selectExpr(
        *("negative_id", "latitude", "longitude", "old_date"),
        *("new_date IS NOT NULL AS resampled", "new_date AS image_date", "scene_id"),
    )
    return ResampleResult(result_df, *counts)
