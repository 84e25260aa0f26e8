"""Test scan-time pruning of large tables, including key sets too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from emberline import session
from emberline.operators import blocks, pruning
from emberline.operators.pruning import prefilter
from tests.builders import spark_settings
from tests.test_scaling import explain_plan


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, no_broadcasts):
    df = spark.range(-500_000, 500_000).selectExpr("int(id) AS id")
    filtered = prefilter(df, spark.range(-500_000, 500_000, 10))
    true_positives, false_positives = filtered.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 <> 0)"
    ).first()
    assert true_positives == 100_000 and false_positives < 0.003 * 900_000
    assert "SortMergeJoin" not in explain_plan(
        filtered
    ) and "Python" not in explain_plan(filtered)


def test_saturated_bloom_filter_stays_bounded_and_prunes_by_coarser_key(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(pruning, "MOST_BLOCKS", 8)
    df = spark.range(100_000).selectExpr("id div 1000 AS scene", "id % 1000 AS block")
    keys = df.filter("scene < 10 AND block % 2 = 0")
    assert pruning.BloomFilter.of(keys, F.xxhash64("block"), 10**9).table.count() <= 8
    filtered = prefilter(df, keys)
    assert keys.exceptAll(filtered).isEmpty() and filtered.count() <= 11_000


def test_unrequested_blocks_of_requested_scenes_are_pruned_before_shuffle(
    spark, no_broadcasts, monkeypatch
):
    scene_blocks = spark.range(40_000).selectExpr(
        *("id div 400 AS scene_id", "'B4' AS band", "int(id % 20) AS block_x"),
        *("int(id div 20 % 20) AS block_y", "array(int(id)) AS samples"),
    )
    requested_blocks = scene_blocks.filter("block_x = 3 AND block_y < 5").selectExpr(
        *blocks.BLOCK_KEYS, "0 AS tile_x", "0 AS tile_y", "0 AS salt"
    )
    observation = Observation()
    original_stack_blocks = blocks.stack_blocks

    def spy_stack_blocks(df, *args):
        return original_stack_blocks(
            df.observe(observation, F.count("*").alias("shuffled")), *args
        )

    monkeypatch.setattr(blocks, "stack_blocks", spy_stack_blocks)
    assert (
        len(blocks.fetch_tile_blocks(requested_blocks, scene_blocks).collect()) == 500
    )
    assert 500 <= observation.get["shuffled"] < 700
