"""Re-render logged thumbnails that are missing or empty."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.names import is_thumbnail
from emberline.operators.logs import (
    IMAGE_KEYS,
    get_latest_log_rows,
    thumbnail_repair_list,
    filter_usable_rows,
)
from emberline.operators.rasters import CHANNEL_SUMS, render_thumbnails
from emberline.operators.runs import read_settings
from emberline.operators.scene_join import deduplicate_views, join_scene_candidates
from emberline.operators.scenes import BOX_COLUMNS, flatten_scenes
from emberline.profiles import SATELLITES, Satellite
from emberline.schemas import COORDINATES
from emberline.session import materialize_lookup, materialize
from emberline.sources.files import Storage
from emberline.sources.run_folders import RunCollection

log = logging.getLogger(__name__)

_RENDER_SETTINGS = ["satellite", "thumb_size", "buffer_m"]


@dataclass(frozen=True)
class RepairResult:
    """Missing or empty images with their ``outcome``, plus repaired and unrepaired counts per run."""

    images: DataFrame
    repaired: dict[str, int]
    lacking: dict[str, int]


def repair_run_folders(
    runs_dir: str,
    scenes: DataFrame,
    blocks: DataFrame,
    satellites: Sequence[Satellite] = SATELLITES,
) -> RepairResult:
    """Repair the runs in ``runs_dir``, complete or not, based on their current folder contents.

    A run need not specify its source, since rendering needs only a satellite, size and radius.
    """
    collection = RunCollection(scenes.sparkSession, runs_dir)
    settings = read_settings(collection.runs(), satellites).dropna(
        subset="mission_start"
    )
    inventory = collection.logs(ordered=True), collection.list_thumbnails(), settings
    return repair_thumbnails(*inventory, scenes, blocks, runs_dir, satellites)


def repair_thumbnails(
    feature_log: DataFrame,
    files: DataFrame,
    settings: DataFrame,
    scenes: DataFrame,
    blocks: DataFrame,
    runs_dir: str,
    satellites: Sequence[Satellite] = SATELLITES,
) -> RepairResult:
    """Render each logged image that is missing or empty in ``files``, using its run's ``settings``.

    Each image is written under its logged name in its ``run_id`` folder; no other file is modified.
    The latest log row for that name supplies the point, and its exact image time identifies the
    scene. ``outcome`` is the first applicable value of ``bad_settings``, ``bad_name``,
    ``no_scene``, ``no_pixels``, ``not_written`` (the storage write failed) and ``repaired``.
    """
    valid_settings = settings.filter("thumb_size > 0 AND buffer_m > 0")
    latest_rows = get_latest_log_rows(
        feature_log.select(*IMAGE_KEYS, "log_id", *COORDINATES, "image_date")
    )
    to_repair = materialize(
        thumbnail_repair_list(feature_log, files)
        .join(latest_rows, IMAGE_KEYS)
        .join(
            materialize_lookup(valid_settings.select("run_id", *_RENDER_SETTINGS)),
            "run_id",
            "left",
        )
    )
    configured = to_repair.dropna(subset="satellite")
    flat_scenes = flatten_scenes(scenes, satellites)
    matches = materialize(
        with_logged_scene(
            configured, flat_scenes, satellites, [*IMAGE_KEYS, *_RENDER_SETTINGS]
        )
    )
    valid_matches = matches.filter(is_thumbnail("thumbnail_file"))
    rendered = render_thumbnails(
        valid_matches.withColumn("file_name", F.concat_ws("/", *IMAGE_KEYS)),
        blocks,
        satellites,
        IMAGE_KEYS,
        size=F.col("thumb_size"),
        folder=Storage(scenes.sparkSession).qualified(runs_dir),
        buffer_m=F.col("buffer_m"),
        unwritten=True,
    )
    outcome = (
        F.when(F.isnull("satellite"), "bad_settings")
        .when(~is_thumbnail("thumbnail_file"), "bad_name")
        .when(F.isnull("scene_id"), "no_scene")
        .when(F.isnull("written"), "no_pixels")
        .when(~F.col("written"), "not_written")
        .otherwise("repaired")
    )
    channel_sums = (
        F.when(F.col("written"), F.col(name)).alias(name) for name in CHANNEL_SUMS
    )
    images = materialize(
        to_repair.join(matches.select(*IMAGE_KEYS, "scene_id"), IMAGE_KEYS, "left")
        .join(rendered.hint("merge"), IMAGE_KEYS, "left")
        .select(
            *IMAGE_KEYS, "problem", "scene_id", outcome.alias("outcome"), *channel_sums
        )
    )

    repaired_by_run, unrepaired_by_run = {}, {}
    run_counts = images.groupBy("run_id").agg(F.count("red_sum"), F.count("*"))
    for run_id, repaired_count, total in run_counts.collect():
        repaired_by_run[run_id], unrepaired_by_run[run_id] = (
            repaired_count,
            total - repaired_count,
        )
        log.info(
            "Run %s: repaired %d thumbnails; %d are still lacking",
            run_id,
            repaired_count,
            total - repaired_count,
        )
    return RepairResult(images, repaired_by_run, unrepaired_by_run)


def with_logged_scene(
    rows: DataFrame,
    flat_scenes: DataFrame,
    satellites: Sequence[Satellite],
    keep: Sequence[str],
) -> DataFrame:
    """Join each row to the scene from its satellite that covers it at its exact image time.

    Unmatched rows are dropped, and ties are broken by the lowest ``scene_id``.
    """
    ms_precision_rows = rows.filter(~F.col("image_date").rlike(r"\.\d{3}0*[1-9]"))
    points = filter_usable_rows(ms_precision_rows, *keep, time="image_date")
    views = deduplicate_views(flat_scenes, "grid_size")
    return (
        join_scene_candidates(points, views, satellites, window_ms=1)
        .filter("time_start_ms = time_ms")
        .groupBy(*points.columns)
        .agg(F.min(F.struct("scene_id", *BOX_COLUMNS, "grid_size")).alias("scene"))
        .select(*points.columns, "scene.*")
    )
