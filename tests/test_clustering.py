"""Test row numbering, connected components and clustering against brute-force references."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberline.kernels.arrays import rebatch_by_group
from emberline.kernels.linking import LINK_CELLS, label_tiles
from emberline.operators import fires
from emberline.operators.clustering import Tiling, cluster_points
from emberline.operators.components import connected_components
from emberline.operators.numbering import number_rows
from emberline.sources.tables import create_literal_df
from tests.builders import distance_km, feature, collect_sorted, spark_settings, table

DEGREES_PER_KM = 1 / 111.19508


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def cluster(spark, points, **options) -> dict:
    points_df = create_literal_df(
        spark, points, "id bigint, latitude double, longitude double, day int"
    )
    clustered_df = cluster_points(points_df, "id", 3.0, F.col("day"), **options)
    assert collect_sorted(clustered_df, *points_df.columns) == sorted(points)
    return dict(collect_sorted(clustered_df, "id", "first_id"))


def test_number_rows_handles_skewed_group_spanning_partitions(spark):
    rng = Random(1)
    ids = rng.sample(range(9000), 900)
    rows = [(rng.choice("aaaabc"), rng.choice([0, 0, 0, 1]), n) for n in ids]
    df = create_literal_df(spark, rows, "letter string, rank int, id bigint")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        per_letter_df = number_rows(df, "n", [F.desc("rank"), "id"], per=["letter"])
        global_df = number_rows(df, "n", ["id"])
    for letter in "abc":
        expected = sorted(
            (-rank, n) for row_letter, rank, n in rows if row_letter == letter
        )
        actual = collect_sorted(
            per_letter_df.filter(F.col("letter") == letter), "n", "id"
        )
        assert actual == [(position, n) for position, (_, n) in enumerate(expected)]
    assert collect_sorted(global_df, "n", "id") == list(
        enumerate(sorted(n for *_, n in rows))
    )


@pytest.mark.parametrize("task_edges", [10_000, 40])
def test_connected_components_on_path_star_and_random_graphs(spark, task_edges):
    rng = Random(2)
    graphs = {
        0: [(n, n + 1) for n in range(200)],
        1: [(7, n) for n in range(-100, 100)],
        2: [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
    }
    edges = [(scope, *edge) for scope, graph in graphs.items() for edge in graph]
    edges_df = create_literal_df(spark, edges, "scope bigint, a bigint, b bigint")
    roots_df = connected_components(edges_df, task_edges)
    assert collect_sorted(roots_df, "scope", "node", "root") == sorted(
        (scope, node, root)
        for scope, graph in graphs.items()
        for node, root in reference_components(sum(graph, ()), graph).items()
        if node != root
    )


@pytest.mark.parametrize("day_gap", [0, 1])
@pytest.mark.parametrize(
    "tiling",
    [Tiling(), Tiling(cells=3, periods=2), Tiling(cells=8, periods=2, task_rows=10)],
    ids=["one tile", "many tiles", "crowded tiles"],
)
def test_clusters_match_brute_force(spark, tiling, day_gap):
    rng, points = Random(3), []
    for point_id in rng.sample(range(-500, 5000), 600):
        latitude, longitude, spread = rng.choice(
            [(0, 0, 1), (-16, 180, 1), (89.95, 0, 900)]
        )
        latitude = min(90.0, latitude + rng.gauss(0, 0.08))
        longitude = (longitude + rng.gauss(0, 0.08) * spread + 180) % 360 - 180
        points.append((point_id, latitude, longitude, rng.choice([-1, 0, 1, 3])))
    points += [(n + 9000, lat - 0.001, lon, day) for n, lat, lon, day in points[:300]]
    edges = (
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if abs(a[3] - b[3]) <= day_gap and distance_km(a[1:3], b[1:3]) <= 3
    )
    expected = reference_components([point[0] for point in points], edges)
    assert cluster(spark, points, period_gap=day_gap, tiling=tiling) == expected


@pytest.mark.parametrize(("gap_km", "fire_count"), [(2.9999, 1), (3.0001, 2)])
def test_dense_clusters_merge_by_nearest_point_distance(spark, gap_km, fire_count):
    rng = Random(4)
    offsets_km = [0.0, 0.0] + [rng.uniform(0.001, 0.5) for _ in range(1500)]
    west = [
        (n, offset * rng.uniform(-1, 1) * DEGREES_PER_KM, -offset * DEGREES_PER_KM, 0)
        for n, offset in enumerate(offsets_km)
    ]
    east = [
        (n + 9000, latitude, gap_km * DEGREES_PER_KM - longitude, 0)
        for n, latitude, longitude, _ in west
    ]
    labels = cluster(spark, west + east, tiling=Tiling(task_rows=100))
    assert len(set(labels.values())) == fire_count


def test_fires_link_transitively_but_not_across_dates(spark):
    shuffled_steps = Random(5).sample(range(500), 500)
    chain_rows = [
        feature(100 + n, 0.0, 0.02 * step) for n, step in enumerate(shuffled_steps)
    ]
    edge_case_rows = [
        feature(1, 5.0, 5.0, hours=12.02),
        feature(2, 5.0, 5.0, hours=11.98),
        feature(3, 0.0, 179.995),
        feature(4, 0.0, -179.995),
        feature(5, None, 5.0),
        feature(6, firms_date="NaT"),
    ]
    fires_df = fires.assign_fire_ids(
        table(spark, "fire_features", chain_rows + edge_case_rows)
    )
    ids = [fire_id for _, fire_id in collect_sorted(fires_df, "row_order", "fire_id")]
    assert ids == [3, 0, 1, 1, -1, -1] + [2] * 500


def test_fire_is_attributed_to_country_of_first_row(spark):
    rows = [feature(2, country="Lemuria"), feature(1, 10.54, country="Atlantis")]
    grouped_df = fires.group_into_fires(table(spark, "fire_features", rows), max_km=5)
    shares_df = fires.country_shares(fires.country_total_vs_unique(grouped_df))
    assert collect_sorted(shares_df, *shares_df.columns) == [
        ("Atlantis", 1, 1, 50.0, 100.0, 100.0),
        ("Lemuria", 1, 0, 50.0, 0.0, 0.0),
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), *[st.integers(-40, 40)] * 3),
        min_size=1,
        max_size=60,
    ),
    st.integers(0, 1),
)
def test_tile_labels_match_brute_force(points, period_gap):
    periods = np.array(points)[:, 0]
    coords = np.array(points)[:, 1:] / 10
    columns = {
        "_period": periods,
        "_node": np.arange(len(points)),
        "_slack": np.zeros(len(points)),
    }
    batch = pa.record_batch({**columns, **dict(zip(("_x", "_y", "_z"), coords.T))})
    edges = (
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if abs(periods[a] - periods[b]) <= period_gap
        and np.linalg.norm(coords[a] - coords[b]) <= LINK_CELLS
    )
    labelled = label_tiles(batch, np.array([len(points)]), period_gap)
    assert labelled["_label"].to_pylist() == [
        *reference_components(range(len(points)), edges).values()
    ]
    assert not any(labelled["_doubtful"].to_pylist())


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9))
def test_groups_are_not_split_across_batches(keys, batch_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
