"""Tests for the physical plan properties that determine how jobs scale on large, skewed data."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from emberline import session
from emberline.operators.blocks import assign_tiles, fetch_tile_blocks, fetch_blocks
from emberline.operators.detections import usable_detections
from emberline.operators.matching import match_scenes
from emberline.profiles import SENTINEL_2
from emberline.queries import all_queries
from emberline.sources.tables import read_tables
from tests.builders import (
    NOON,
    make_grey_blocks,
    to_epoch_millis,
    scene,
    spark_settings,
    table,
)

# Lower the AQE thresholds so that a partition of a few thousand rows counts as skewed.
TINY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_matching_uses_equi_join_with_column_pruning_and_filter_pushdown(
    spark, data_dir
):
    detections, scenes = read_tables(spark, data_dir, "detections", "scenes")
    plan = explain_plan(
        match_scenes(usable_detections(detections), scenes, [SENTINEL_2])
    )
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|Arrow", plan
    )
    assert "WindowGroupLimit" in plan
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert (
        "EqualTo(satellite,sentinel-2)" in pushed_filters
        and "LessThanOrEqual(latitude,90.0)" in pushed_filters
    )
    assert "LessThan(properties.cloudy_pixel_percentage,85.0)" in pushed_filters
    assert not re.search("ReadSchema: .*(footprint|cloud_cover|brightness)", plan)


def test_missing_block_plan_prunes_samples_column(spark, data_dir):
    assert "samples" not in explain_plan(
        all_queries()["missing_block_plan"](spark, data_dir)
    )


def test_skew_join_splits_hot_grid_cell(spark):
    points = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS detection_id",
        "if(id % 3 = 0, 10.5D, id % 89 - 90) AS latitude",
        "if(id % 3 = 0, 20.5D, id % 179) AS longitude",
        f"{to_epoch_millis(NOON)} AS time_ms",
    )
    scenes = table(spark, "scenes", [scene(scene_id) for scene_id in range(500)])
    with spark_settings(spark, TINY_PARTITIONS):
        counts_by_scene = (
            match_scenes(points, scenes, [SENTINEL_2]).groupBy("scene_id").count()
        )
        assert counts_by_scene.collect() == [(0, 20_000)]
    assert "skew=true" in explain_plan(counts_by_scene)


def test_skew_join_splits_hot_block(spark):
    block_requests = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id) AS scene_id",
        "int(id % 1) block_x",
        "int(id % 1) block_y",
    )
    with spark_settings(spark, TINY_PARTITIONS):
        fetched = fetch_blocks(
            block_requests, table(spark, "scene_blocks", make_grey_blocks(0) * 3)
        )
        totals = fetched.agg(F.count("id"), F.max("id"), F.max(F.size("layers")))
        assert totals.collect() == [(20_000, 59_997, 3)]
    assert "skew=true" in explain_plan(totals)


def test_chips_at_same_location_share_salted_block_copies(spark):
    windows = spark.range(1000).selectExpr(
        "id", "0L scene_id", "3 x_min", "3 y_min", "0 block_x", "0 block_y"
    )
    blocks = table(spark, "scene_blocks", make_grey_blocks(0))
    salted_blocks = fetch_tile_blocks(assign_tiles(windows, ["id"]), blocks)
    assert sorted(row.salt for row in salted_blocks.collect()) == [0, 1, 2, 3]


def test_lookup_table_is_broadcast_only_within_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 10)
    for row_count, strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        assert strategy in explain_plan(
            spark.range(100).join(
                session.materialize_lookup(spark.range(row_count)), "id"
            )
        )


def test_output_root_is_configurable():
    spark = SimpleNamespace(conf={session.OUTPUT_DIR: "hdfs:///results"})
    assert session.new_workspace(spark, "run").startswith("hdfs:///results/run-")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
