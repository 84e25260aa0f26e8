"""Single-linkage clustering of points in space and time.

Space and time are partitioned into tiles, and points near a tile's boundary are replicated to
adjacent tiles. One shuffle groups each tile's points, a task clusters them, and clusters that share
a replicated point are then merged. Pairs of points are never enumerated.

A tile with too many points for one task is first aggregated into *subcells* (the ``_spot_*``
columns): one row per small cube of points, so that geometry bounds the row count. Subcells that are
too coarse to determine a link are re-aggregated on a finer grid. The result is exact either way.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import EARTH_RADIUS_KM, sphere_xyz
from emberline.kernels.linking import LINK_CELLS, REACH_CELLS, label_tiles
from emberline.operators.components import (
    TASK_EDGES,
    connected_components,
    replace_by_root,
)
from emberline.operators.grouping import extend_schema, map_groups
from emberline.session import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_with_count,
)

_AXES = ("_period", "_x", "_y", "_z")
_TILE_KEYS = [f"_tile{axis}" for axis in _AXES]
_SUBCELL_KEYS = ["_period", "_spot_x", "_spot_y", "_spot_z"]

# Initial subcells per cell side in a dense tile, and the refinement factor for each further pass.
_FIRST_GRAIN, _REFINEMENT = 4, 16

# Subcells narrower than this many cells (a few nanometres) are treated as single points.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Tiling:
    """Settings for partitioning the clustering across tasks. They never affect the result.

    A tile is ``cells`` cells wide, where a cell is 0.58 of the link distance, and spans ``periods``
    periods if links can cross periods. Above ``task_rows`` points it is aggregated into subcells.
    """

    cells: int = 64
    periods: int = 16
    task_rows: int = 200_000
    task_edges: int = TASK_EDGES


def cluster_points(
    points: DataFrame,
    id_column: str,
    max_km: float | Column,
    period: Column,
    period_gap: int = 0,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Add ``first_id``: the smallest ``id_column`` in each point's cluster.

    Two points are linked if their great-circle distance is at most ``max_km`` and their integer
    ``period`` differs by at most ``period_gap``. All points must have a valid ``latitude`` and
    ``longitude``. The result is materialized, so it can be reused; pass only the columns that are
    needed.
    """
    if not isinstance(max_km, Column) and not 0 < max_km <= 10_000:
        raise ValueError(f"max_km must be above 0 and at most 10000, not {max_km}")
    clusterer = _TileClusterer(tiling, period_gap)
    radius_in_cells = LINK_CELLS / 2 / F.sin(F.lit(max_km) / (2 * EARTH_RADIUS_KM))
    projected = points.withColumns(
        {
            "_node": F.col(id_column).cast("bigint"),
            "_slack": F.lit(0.0),
            **dict(zip(_AXES, (period.cast("bigint"), *sphere_xyz(radius_in_cells)))),
        }
    )
    dense_tiles, dense_tile_count = materialize_with_count(
        clusterer.with_home(projected)
        .groupBy(*_TILE_KEYS)
        .count()
        .filter(f"count > {tiling.task_rows}")
    )
    if dense_tile_count:
        dense_tiles = broadcast_if_small(dense_tiles, dense_tile_count)
        labelled, edges = _label_with_subcells(projected, dense_tiles, clusterer)
    else:
        replicas = clusterer.label(projected)
        labelled = replicas.filter("_home")
        edges = _build_cross_tile_edges(replicas)
    roots = materialize_lookup(connected_components(edges, tiling.task_edges))
    merged = replace_by_root(labelled, "_label", roots, scope="_scope")
    return merged.select(*points.columns, F.col("_label").alias("first_id"))


class _TileClusterer:
    """Assigns points to tiles and clusters each tile."""

    def __init__(self, tiling: Tiling, period_gap: int) -> None:
        self.period_gap = period_gap
        self.sides = (
            max(tiling.periods, period_gap) if period_gap else 1,
            *[tiling.cells] * 3,
        )
        self.reaches = (period_gap, *[REACH_CELLS] * 3)

    def with_home(self, points: DataFrame) -> DataFrame:
        """Add the keys of the tile that contains each point."""
        exprs = (
            f"floor({axis} / {side}) AS _tile{axis}"
            for axis, side in zip(_AXES, self.sides)
        )
        return points.selectExpr("*", *exprs)

    def label(self, points: DataFrame) -> DataFrame:
        """Cluster each tile, including replicas of the points in a halo beyond its upper bounds.

        Two linked points are then co-located in the tile of their lower coordinates. ``_home``
        flags the original of each point, and ``_shared`` the points that are in multiple tiles.
        """
        home_checks, shared_checks = [], []
        for axis, side, halo in zip(_AXES, self.sides, self.reaches):
            home = f"floor({axis} / {side})"
            lowest = f"floor((floor({axis}) - {halo}) / {side})"
            tile_indexes = (
                f"if({lowest} = {home}, array({home}), array({lowest}, {home}))"
            )
            points = points.selectExpr("*", f"explode({tile_indexes}) AS _tile{axis}")
            home_checks.append(f"_tile{axis} = {home}")
            shared_checks.append(f"{lowest} < {home}")
        replicas = points.selectExpr(
            "*",
            f"{' AND '.join(home_checks)} AS _home",
            f"{' OR '.join(shared_checks)} AS _shared",
        )
        labelled = map_groups(
            replicas,
            _TILE_KEYS,
            partial(label_tiles, period_gap=self.period_gap),
            extend_schema(replicas, "_label bigint, _leads boolean, _doubtful boolean"),
        )
        scope = F.expr("0L" if self.period_gap else "_period")
        return materialize(labelled.drop(*_TILE_KEYS, "_slack")).withColumn(
            "_scope", scope
        )


def _build_cross_tile_edges(replicas: DataFrame) -> DataFrame:
    """Build edges between the labels that different tiles (at most 16) assigned to one cell."""
    return (
        replicas.filter("_shared AND _leads")
        .groupBy("_scope", "_node")
        .agg(F.collect_set("_label").alias("labels"))
        .selectExpr("_scope AS scope", "array_min(labels) AS a", "explode(labels) AS b")
    )


def _with_subcell(points: DataFrame, resolution: int) -> DataFrame:
    return points.withColumns(
        {f"_spot{axis}": F.expr(f"floor({axis} * {resolution})") for axis in _AXES[1:]}
    )


def _aggregate_subcells(points: DataFrame, resolution: int) -> DataFrame:
    """Reduce each subcell, ``1 / resolution`` cells wide, to its minimum node and bounding cube."""
    width = f"greatest({', '.join(f'max({axis}) - min({axis})' for axis in _AXES[1:])})"
    return (
        _with_subcell(points, resolution)
        .groupBy(*_SUBCELL_KEYS)
        .agg(
            F.expr("min(_node) AS _node"),
            F.expr(f"if({width} < {_EPSILON}, 0, {width} / 2) AS _slack"),
            *(
                F.expr(f"(min({axis}) + max({axis})) / 2 AS {axis}")
                for axis in _AXES[1:]
            ),
        )
    )


def _label_with_subcells(
    projected: DataFrame, dense_tiles: DataFrame, clusterer: _TileClusterer
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled points and the edges between labels when some tiles are dense."""
    tiled = clusterer.with_home(projected)
    sparse = tiled.join(dense_tiles, _TILE_KEYS, "left_anti").drop(*_TILE_KEYS)
    dense = tiled.join(dense_tiles, _TILE_KEYS, "left_semi").drop(*_TILE_KEYS)
    resolution = _FIRST_GRAIN
    replicas = clusterer.label(
        sparse.unionByName(
            _aggregate_subcells(dense, resolution), allowMissingColumns=True
        )
    )
    subcell_labels = replicas.filter("_home AND _spot_x IS NOT NULL").select(
        *_SUBCELL_KEYS, "_scope", "_label"
    )
    dense = (
        _with_subcell(dense, resolution)
        .join(materialize_lookup(subcell_labels), _SUBCELL_KEYS)
        .drop("_slack")
    )
    labelled = (
        replicas.filter("_home AND _spot_x IS NULL").select(dense.columns).union(dense)
    )

    edges = _build_cross_tile_edges(replicas)
    while not (ambiguous := replicas.filter("_doubtful")).isEmpty():
        ambiguous_subcells = materialize_lookup(
            _with_subcell(ambiguous, resolution).select(*_SUBCELL_KEYS).distinct()
        )
        to_refine = _with_subcell(labelled, resolution).join(
            ambiguous_subcells, _SUBCELL_KEYS, "left_semi"
        )
        resolution *= _REFINEMENT
        replicas = clusterer.label(
            _aggregate_subcells(
                to_refine.withColumn("_node", F.col("_label")), resolution
            )
        )
        edges = edges.union(replicas.select("_scope", "_node", "_label").distinct())
    return labelled, edges
