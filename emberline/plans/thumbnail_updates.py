"""Synchronize the thumbnails of an updated run with its log.

An update can match a point to a different scene without changing its thumbnail file name. Without
a refresh, the stale image would enter the dataset with the new scene's date and cloud cover.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from emberline.functions.names import thumbnail_name
from emberline.operators.rasters import render_thumbnails, with_thumbnail_outcome
from emberline.operators.scenes import BOX_COLUMNS, flatten_scenes
from emberline.plans.run_updates import points_table
from emberline.schemas import COORDINATES
from emberline.session import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_with_count,
)
from emberline.settings import MatchSettings
from emberline.sources.images import set_aside_files
from emberline.sources.run_folders import RunFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The stale or missing images, with counts of moved, rendered and failed thumbnails."""

    images: DataFrame
    set_aside: int
    rendered: int
    failed: int


def refresh_thumbnails(
    scenes: DataFrame, blocks: DataFrame, run_dir: str
) -> RefreshResult:
    """Archive stale thumbnails and render missing ones after ``update_run``.

    An image is stale if its point has been matched to a scene other than its current one since the
    last completed refresh, so updates can accumulate and an interrupted refresh is safe to rerun.
    Stale images are moved under ``_replaced``. A match whose pixel data is not yet available has no
    image and is retried on the next refresh.
    """
    folder = RunFolder(scenes.sparkSession, run_dir)
    table = points_table(folder)
    marker_paths = [
        f"{table.path}/_rendered-{version}" for version in range(table.next_version())
    ]
    if not marker_paths:
        raise ValueError(f"The run in {run_dir} has never been updated")
    latest_version = len(marker_paths) - 1
    refreshed_version = next(
        (
            v
            for v in range(latest_version, 0, -1)
            if folder.storage.exists(marker_paths[v])
        ),
        0,
    )

    observation = Observation()
    metrics = F.count_if("set_aside").alias("outdated"), F.count("scene_id").alias(
        "wanted"
    )
    pending = _find_stale_or_missing_images(
        table.read(), table.history(refreshed_version), folder.list_thumbnails()
    )
    pending = materialize(pending.observe(observation, *metrics))
    stale_count = observation.get["outdated"]
    expected_count = observation.get["wanted"]
    if stale_count:
        backup_dir = f"_replaced/thumbnails-before-{latest_version}"
        set_aside_files(
            pending.filter("set_aside"),
            folder.path,
            F.col("thumbnail_file"),
            backup_dir,
        )
    rendered, rendered_count = materialize_with_count(
        _render(pending, scenes, blocks, folder)
    )
    if not folder.storage.exists(marker_paths[latest_version]):
        folder.storage.write_text(marker_paths[latest_version], "")

    log.info(
        "Set aside %d images and rendered %d of %d in %s",
        stale_count,
        rendered_count,
        expected_count,
        run_dir,
    )
    images = with_thumbnail_outcome(
        pending, broadcast_if_small(rendered, rendered_count), ["point_idx"]
    )
    return RefreshResult(
        images.drop(*COORDINATES),
        stale_count,
        rendered_count,
        expected_count - rendered_count,
    )


def _find_stale_or_missing_images(
    points: DataFrame, history: DataFrame, files: DataFrame
) -> DataFrame:
    """Return points with a stale image (flagged ``set_aside``) or with a scene but no image."""
    history_by_point = history.dropna(subset="scene_id").groupBy("point_idx")
    scene_id_bounds = history_by_point.agg(
        F.min("scene_id").alias("least"), F.max("scene_id").alias("greatest")
    )
    images = files.filter("size_bytes > 0").selectExpr(
        "file_name AS thumbnail_file", "size_bytes"
    )
    is_unchanged = F.expr("scene_id <=> least AND scene_id <=> greatest")
    return (
        points.join(scene_id_bounds, "point_idx")
        .withColumn("thumbnail_file", thumbnail_name("point_idx", F.lit(1), F.lit(1)))
        # Force a sort-merge join: Spark underestimates the listing's size from its single source row.
        .join(images.hint("merge"), "thumbnail_file", "left")
        .withColumn("set_aside", F.isnotnull("size_bytes") & ~is_unchanged)
        .filter("set_aside OR size_bytes IS NULL AND scene_id IS NOT NULL")
        .select(
            "point_idx",
            "detection_id",
            "thumbnail_file",
            "scene_id",
            "set_aside",
            *COORDINATES,
        )
    )


def _render(
    pending: DataFrame, scenes: DataFrame, blocks: DataFrame, folder: RunFolder
) -> DataFrame:
    settings = MatchSettings.from_json(folder.saved_config())
    satellites = [settings.profile()]
    scene_grids = flatten_scenes(scenes, satellites).select(
        "scene_id", "satellite", *BOX_COLUMNS, "grid_size"
    )
    return render_thumbnails(
        pending.join(materialize_lookup(scene_grids), "scene_id").withColumnRenamed(
            "thumbnail_file", "file_name"
        ),
        blocks,
        satellites,
        ["point_idx"],
        settings.thumb_size,
        folder=folder.storage.qualified(folder.path),
    )
