"""Tests for the shuffle volume, sort count and memory usage of jobs. All data is synthetic."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import buffer_bounds
from emberline.functions.times import HOUR_MS
from emberline.kernels.blocks import block_statistics, compute_burn_severities
from emberline.learning.fire_blocks import block_features
from emberline.operators.detections import index_for_each_satellite, usable_detections
from emberline.operators.fire_events import fire_event_growth
from emberline.operators.match_analysis import match_parameter_sweep
from emberline.operators.matching import (
    find_before_after_scenes,
    match_scenes,
    find_highest_resolution_scenes,
)
from emberline.operators.rasters import render_thumbnails
from emberline.operators.scene_join import (
    join_overlapping_scenes,
    join_scene_candidates,
)
from emberline.operators.scenes import flatten_scenes
from emberline.plans.match_runs import run_match, select_work_columns
from emberline.plans.negatives import sample_no_fire_images
from emberline.profiles import SATELLITES, SENTINEL_2
from emberline.settings import MatchSettings
from emberline.sources.images import repartition_files
from tests.builders import (
    box,
    detection,
    feature,
    make_grey_blocks,
    collect_sorted,
    scene,
    table,
)
from tests.test_scaling import explain_plan


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by all shuffles that include ``column``."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    for node in nodes:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange" and column in list(node.schema().fieldNames()):
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        nodes.extend(children.apply(i) for i in range(children.size()))
    return row_count


def test_chips_without_nearby_scenes_are_not_shuffled(spark):
    points = table(
        spark, "detections", [detection(n, hours=240 * n) for n in range(100)]
    )
    chips = usable_detections(points).withColumns(
        {"chip": buffer_bounds(F.lit(2000)), "satellite": F.lit(SENTINEL_2.name)}
    )
    flat_scenes = flatten_scenes(table(spark, "scenes", [scene(7)]), [SENTINEL_2])
    pairs = join_overlapping_scenes(chips, flat_scenes, [SENTINEL_2], 10 * HOUR_MS)
    assert count_shuffled_rows(pairs, "chip") == 1
    assert collect_sorted(pairs, "detection_id", "scene_id") == [(0, 7)]


def test_block_features_limits_batch_size(spark, monkeypatch):
    def size_limited_statistics(batch):
        if len(batch) > 256:
            raise MemoryError(f"{len(batch)} blocks at once")
        return block_statistics(batch)

    monkeypatch.setattr(
        "emberline.learning.fire_blocks.block_statistics", size_limited_statistics
    )
    blocks = spark.range(2000).selectExpr(
        *(
            "id AS scene_id",
            "0 AS block_x",
            "0 AS block_y",
            "array(int(id)) AS samples",
        ),
        "explode(array('B2', 'B3', 'B4', 'B8', 'B12')) AS band",
    )
    assert collect_sorted(block_features(blocks), "scene_id", "mean_nir") == [
        (n, n) for n in range(2000)
    ]


def test_repartition_files_shuffles_once(spark):
    assert (
        count_shuffled_rows(
            repartition_files(spark.range(100).selectExpr("hex(id) name")), "name"
        )
        == 100
    )


def test_single_sort_indexes_all_satellites_with_unpadded_dates(spark):
    # "2015-12-01" sorts before "2015-6-30" as a string; of the 2015 dates, only June predates sentinel-2.
    dates = ["2015-7-1", "2015-6-30", "2015-6-30", "2015-12-01", "1999-01-01", None]
    points = table(
        spark, "detections", [detection(n, acq_date=d) for n, d in enumerate(dates)]
    )
    indexed = index_for_each_satellite(select_work_columns(points), SATELLITES)
    assert collect_sorted(indexed, "satellite", "detection_id", "point_idx") == [
        *((name, n, n) for name in ("aqua", "landsat-8") for n in range(4)),
        *[("sentinel-2", 0, 0), ("sentinel-2", 3, 1)],
    ]


def test_multi_satellite_match_shuffles_pairs_only_for_dense_cells(spark, monkeypatch):
    points = usable_detections(
        table(spark, "detections", [detection(0), detection(1, hours=-10)])
    )
    start_hours = {1: 0, 2: -10, 3: -11, 4: 1, 5: 10}
    catalog = table(
        spark,
        "scenes",
        [*map(scene, start_hours, start_hours.values()), scene(0, bands=[])],
    )

    def count_extra_shuffled_rows() -> int:
        matches = match_scenes(points, catalog, SATELLITES, MatchSettings(max_images=3))
        actual = collect_sorted(
            matches, "detection_id", "image_rank", "scene_id", "n_images"
        )
        assert actual == [(0, 1, 2, 3), (0, 3, 1, 3), (1, 1, 3, 2), (1, 2, 2, 2)]
        return count_shuffled_rows(matches, "detection_id") - 2

    assert count_extra_shuffled_rows() == 0
    monkeypatch.setattr("emberline.operators.scene_join.CELL_SCENES", 2)
    assert count_extra_shuffled_rows() > 0


def test_burn_severity_peak_memory_is_bounded_for_large_batch():
    count = 10_000
    offsets = np.arange(count + 1) * 256
    is_evaluated = np.arange(count) > 0
    batch = pa.record_batch(
        {
            **dict.fromkeys(["block_x", "block_y"], np.zeros(count, np.int32)),
            **dict.fromkeys(["scene_id", "time_start_ms"], np.arange(count)),
            "judged": is_evaluated,
            "nir": pa.ListArray.from_arrays(
                offsets, np.where(is_evaluated, 100, 300).repeat(256)
            ),
            "swir": pa.ListArray.from_arrays(offsets, np.full(count * 256, 100)),
        }
    )
    # Warm up first so that lazy imports are excluded from the measurement.
    list(compute_burn_severities(iter([batch[:2]]), ["block_x"], count, 0.5))
    tracemalloc.start()
    try:
        results = compute_burn_severities(iter([batch]), ["block_x"], count, 0.5)
        burned_pixels = sum(
            sum(result["burned_pixels"].to_pylist()) for result in results
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert burned_pixels == (count - 1) * 256
    assert peak_bytes < 10_000_000


def count_sorts_by(df: DataFrame, column: str) -> int:
    """Count the sorts in the physical plan of ``df`` whose only sort key is ``column``."""
    return len(
        re.findall(rf"Arguments: \[{column}#\w+ ASC NULLS FIRST\]", explain_plan(df))
    )


def test_parameter_sweep_sorts_pairs_once_before_expanding_parameters(spark):
    points = table(spark, "detections", map(detection, range(3)))
    sweep = match_parameter_sweep(
        points, table(spark, "scenes", [scene(1, 2), scene(2, -30)])
    )
    assert count_sorts_by(sweep, "detection_id") == 1
    match_stats = collect_sorted(
        sweep.filter("cloud_limit = 30"), "max_hours", "matches", "mean_abs_hours"
    )
    assert match_stats == [
        (1, 0, None),
        (4, 3, 2.0),
        (10, 3, 2.0),
        (24, 3, 2.0),
        (72, 3, 30.0),
    ]


def test_highest_resolution_scene_is_selected_in_one_sort(spark):
    points = usable_detections(table(spark, "detections", map(detection, range(2))))
    catalog = table(
        spark, "scenes", [scene(1), scene(2, grid_size=64), scene(3, 1, grid_size=64)]
    )
    selected = find_highest_resolution_scenes(points, catalog, "detection_id")
    assert count_sorts_by(selected, "detection_id") == 1
    assert collect_sorted(selected, "detection_id", "scenes", "scene_id") == [
        (0, 3, 2),
        (1, 3, 2),
    ]


def test_fire_event_growth_uses_no_window_over_cells(spark):
    observations = [(10.505, 0), (10.505, 24), (10.505, 48), (10.515, 48)]
    points = [
        detection(n, latitude, hours=hours)
        for n, (latitude, hours) in enumerate(observations)
    ]
    growth = fire_event_growth(table(spark, "detections", points))
    assert not re.search(r"windowspecdefinition\([^)]*cell_x", explain_plan(growth))
    daily_growth = growth.orderBy("day").select(
        "detections", "new_cells", "total_cells"
    )
    assert daily_growth.collect() == [(1, 1, 1), (1, 0, 1), (2, 1, 2)]


def test_no_fire_samples_are_joined_with_file_names_once(spark, tmp_path, monkeypatch):
    plans = []

    def render_spy(matches, *args, **kwargs):
        plans.append(explain_plan(matches))
        return render_thumbnails(matches, *args, **kwargs)

    monkeypatch.setattr("emberline.plans.negatives.render_thumbnails", render_spy)
    catalog = table(spark, "scenes", [scene(n, -240 * n) for n in range(50)])
    blocks = table(
        spark,
        "scene_blocks",
        [block for n in range(50) for block in make_grey_blocks(n)],
    )
    features = table(spark, "fire_features", map(feature, range(3)))
    assert (
        sample_no_fire_images(features, catalog, str(tmp_path), blocks, size=4).logged
        == 3
    )
    assert len(plans) == 1 and "Join" not in plans[0]


def test_scenes_far_from_sparse_points_are_not_shuffled(spark):
    points = usable_detections(table(spark, "detections", [detection(0)]))
    catalog = table(spark, "scenes", [scene(n, 240 * n) for n in range(50)])
    flat_scenes = flatten_scenes(catalog, [SENTINEL_2])
    pairs = join_scene_candidates(
        points, flat_scenes, [SENTINEL_2], HOUR_MS, sparse=True
    )
    assert count_shuffled_rows(pairs, "scene_id") == 1 and collect_sorted(
        pairs, "scene_id"
    ) == [0]


def test_before_after_scene_selection_is_exact_without_sorting_pairs(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    start_hours = {
        max_long: -11,
        max_long - 1: -11,
        min_long: -11 - 1 / HOUR_MS,
        min_long + 2: 10,
        min_long + 1: 10,
    }
    scene_specs = (
        (n, hours, box(20.0, 10.0, 21.0 + n % 2, 11.0))
        for n, hours in start_hours.items()
    )
    catalog = table(
        spark, "scenes", [scene(n, hours, **bounds) for n, hours, bounds in scene_specs]
    )
    points = usable_detections(
        table(spark, "detections", [detection(0), detection(1, 50.5)])
    )
    selected = find_before_after_scenes(points, catalog, "detection_id")
    assert count_sorts_by(selected, "detection_id") == 0
    assert sorted(selected.collect()) == [
        (0, max_long - 1, -11.0, min_long + 1, 10.0),
        (1, *[None] * 4),
    ]
