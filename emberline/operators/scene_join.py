"""Spatiotemporal joins of points and chips to the scenes that cover them.

These are equi-joins. A point belongs to one grid cell and one time bucket, and a scene is exploded
to every cell and bucket that it can match, so each pair is produced once. Adaptive query execution
splits the skewed partitions of hot cells.

The grid has levels of increasing cell size. A scene is indexed at the finest level where it spans
only a few cells, so even a global bounding box produces a bounded number of rows. Points, the larger
side, are replicated only to the coarser cells that actually contain a scene.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F

from emberline.functions.columns import lookup, with_column_once
from emberline.operators.pruning import prefilter, prune
from emberline.operators.scenes import BOX_COLUMNS
from emberline.profiles import Satellite
from emberline.session import materialize_with_count

# Join key that encodes the satellite, level, grid cell and time bucket as one integer.
CELL_KEY = "_cell"

# Scenes with equal values in these columns match exactly the same points.
VIEW_KEYS = ["satellite", *BOX_COLUMNS, "time_start_ms"]

# Number of levels, cell width ratio between consecutive levels, and maximum scene span in cells.
_LEVELS, _LEVEL_FACTOR, _SPAN = 3, 8, 5

# Maximum number of scenes per cell to collect into a single row.
CELL_SCENES = 512

# NaN sorts above every number, so it must be excluded explicitly. Bounding the start time to about
# 30,000 years keeps the time arithmetic from overflowing on invalid data.
_VALID_BOX_PREDICATE = """
    NOT (isnan(west) OR isnan(east) OR isnan(north)) AND west IS NOT NULL AND east IS NOT NULL
    AND south <= north AND time_start_ms BETWEEN -1000000000000000 AND 1000000000000000
"""

_TEMP_COLUMNS = [
    "_number",
    "_degrees",
    "_window_ms",
    "_level",
    "_cell_x",
    "_cell_y",
    "_bucket",
]


@dataclass(frozen=True)
class SceneGrid:
    """Spatiotemporal grid for time windows of up to ``window_ms`` in either direction. ``degrees``
    maps each satellite to its finest cell width, which must be at least one degree."""

    degrees: Mapping[str, float]
    window_ms: int | Column

    @classmethod
    def of(cls, satellites: Sequence[Satellite], window_ms: int | Column) -> SceneGrid:
        return cls({sat.name: 2 * sat.scene_degrees for sat in satellites}, window_ms)

    def list_scenes(self, flat_scenes: DataFrame) -> DataFrame:
        """Explode each flattened scene to one row per ``CELL_KEY`` that it can match."""
        first = _bucket("time_start_ms - _window_ms")
        last = _bucket("time_start_ms + _window_ms")
        cells = _explode_box_cells(self._levelled(flat_scenes))
        return _numbered(
            cells.selectExpr("*", f"explode(sequence({first}, {last})) AS _bucket")
        )

    def levels_of(self, flat_scenes: DataFrame) -> list[int]:
        """Return the finest level plus any coarser levels at which these scenes are indexed."""
        if flat_scenes.isStreaming:
            return list(range(_LEVELS))
        coarse = self._levelled(flat_scenes).filter("_level > 0").select("_level")
        metrics = Observation()
        observed = coarse.observe(
            metrics, F.expr("nvl(bit_or(shiftleft(1, _level)), 0) | 1 AS bits")
        )
        observed.write.format("noop").mode("append").save()
        return [level for level in range(_LEVELS) if metrics.get["bits"] >> level & 1]

    def place_points(self, points: DataFrame, levels: Sequence[int]) -> DataFrame:
        """Return one row per point and level, with its ``CELL_KEY``."""
        cell_exprs = (
            f"{_cell('longitude', 180)} AS _cell_x",
            f"{_cell('latitude', 90)} AS _cell_y",
        )
        return _numbered(self._timed(points, levels).selectExpr("*", *cell_exprs))

    def place_chips(self, chips: DataFrame, levels: Sequence[int]) -> DataFrame:
        """Return one row per cell that a ``chip`` intersects, with ``CELL_KEY`` and its components."""
        return _explode_box_cells(self._timed(chips, levels), "chip.").withColumn(
            CELL_KEY, _cell_key()
        )

    def _with_settings(self, df: DataFrame) -> DataFrame:
        satellite_ids = {name: index for index, name in enumerate(self.degrees)}
        return df.withColumns(
            {
                "_number": lookup("satellite", satellite_ids).cast("int"),
                "_degrees": lookup("satellite", self.degrees).cast("double"),
                "_window_ms": F.lit(self.window_ms).cast("bigint"),
            }
        )

    def _levelled(self, flat_scenes: DataFrame) -> DataFrame:
        span = "greatest(east - west + if(west > east, 360, 0), north - south)"
        limits = (_SPAN * _LEVEL_FACTOR**level for level in range(_LEVELS - 1))
        level = " + ".join(f"int({span} > {limit} * _degrees)" for limit in limits)
        return self._with_settings(flat_scenes.filter(_VALID_BOX_PREDICATE)).withColumn(
            "_level", F.expr(level)
        )

    def _timed(self, df: DataFrame, levels: Sequence[int]) -> DataFrame:
        level = F.lit(levels[0]) if len(levels) == 1 else F.explode(F.lit(list(levels)))
        bucketed = self._with_settings(df).withColumn(
            "_bucket", F.expr(_bucket("time_ms"))
        )
        return bucketed.withColumn("_level", level)


def explode_satellites(points: DataFrame, satellites: Sequence[Satellite]) -> DataFrame:
    """Replicate each row once per satellite, adding its name as ``satellite``."""
    names = [sat.name for sat in satellites]
    satellite_col = (
        F.lit(names[0])
        if len(names) == 1
        else F.explode(F.lit(names).cast("array<string>"))
    )
    return points.withColumn("satellite", satellite_col)


def join_scene_candidates(
    points: DataFrame,
    flat_scenes: DataFrame,
    satellites: Sequence[Satellite],
    window_ms: int | Column,
    on: Sequence[str] = (),
    source: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Join each point to the scenes whose bounding box covers it and that start in its time window.

    ``points`` must have ``latitude``, ``longitude`` and ``time_ms``; the window is ``[time_ms -
    window_ms, time_ms + window_ms)``. Points match scenes of their ``satellite``, or of all
    ``satellites`` if that column is absent. ``on`` lists extra join keys. Either side may be a
    stream. The bounding boxes are scanned twice, so pass ``source`` if ``flat_scenes`` derives from
    a cheaper DataFrame. Set ``sparse`` if most cells have no points: the points are then scanned
    twice to filter out those cells before the shuffle.
    """
    if "satellite" not in points.columns:
        points = explode_satellites(points, satellites)
    grid = SceneGrid.of(satellites, window_ms)
    scene_cells = grid.list_scenes(flat_scenes)
    levels = grid.levels_of(flat_scenes if source is None else source)
    point_cells = grid.place_points(points, levels)
    candidates = (
        prefilter(scene_cells, point_cells.select(CELL_KEY)) if sparse else scene_cells
    )
    if len(levels) > 1 and not scene_cells.isStreaming:
        point_cells = prefilter(point_cells, scene_cells.select(CELL_KEY))
    return pair_in_cells(point_cells, _disable_broadcast(candidates), window_ms, on)


def pair_in_cells(
    point_cells: DataFrame,
    scene_cells: DataFrame,
    window_ms: int | Column,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join as in ``join_scene_candidates``, for points and scenes that already have ``CELL_KEY``."""
    covers = f"latitude >= south AND latitude <= north AND {_covers_longitude_expr('longitude')}"
    return _join_cells(point_cells, scene_cells, covers, window_ms, on)


def join_earliest_scenes(
    points: DataFrame,
    flat_scenes: DataFrame,
    satellites: Sequence[Satellite],
    window_ms: int,
    k: int,
    source: DataFrame,
) -> DataFrame | None:
    """Return each point's first ``k`` matches from ``join_scene_candidates``, ordered by start time
    and scene ID, with their ``image_rank`` and count ``n_images``.

    Each cell's scenes are collected into one array, so a point selects its matches within a single
    row and no pairs are shuffled or sorted. Returns ``None`` if this is not possible because coarser
    levels are in use or a cell has more than ``CELL_SCENES`` scenes.
    """
    grid = SceneGrid.of(satellites, window_ms)
    if len(levels := grid.levels_of(source)) > 1:
        return None
    columns = flat_scenes.drop("satellite").columns
    scene = F.struct(*dict.fromkeys(["time_start_ms", "scene_id", *columns]))
    within_limit = F.count("*").over(Window.partitionBy(CELL_KEY)) <= CELL_SCENES
    cells, cell_count = materialize_with_count(
        grid.list_scenes(flat_scenes)
        .select(CELL_KEY, F.when(within_limit, scene).alias("scene"))
        .groupBy(CELL_KEY)
        .agg(F.expr("sort_array(collect_list(scene)) AS _scenes"))
    )
    if not cells.filter("size(_scenes) = 0").isEmpty():
        return None
    if "satellite" not in points.columns:
        points = explode_satellites(points, satellites)
    point_cells = prune(
        grid.place_points(points, levels), cells, cell_count, [CELL_KEY]
    )
    match_predicate = f"""
        s.time_start_ms >= time_ms - {window_ms}L AND s.time_start_ms < time_ms + {window_ms}L
        AND latitude >= s.south AND latitude <= s.north AND {_covers_longitude_expr("longitude", "s.")}
    """
    earliest = F.expr(
        f"slice(filter(_scenes, s -> {match_predicate}), 1, {min(k, CELL_SCENES)})"
    )
    return (
        with_column_once(
            point_cells.join(cells.hint("merge"), CELL_KEY), "_earliest", earliest
        )
        .selectExpr("*", "posexplode(_earliest) AS (_rank, _scene)")
        .select(
            *points.columns,
            *(f"_scene.{name}" for name in columns),
            F.expr("_rank + 1 AS image_rank"),
            F.expr("size(_earliest) AS n_images"),
        )
    )


def join_overlapping_scenes(
    chips: DataFrame,
    flat_scenes: DataFrame,
    satellites: Sequence[Satellite],
    window_ms: int | Column,
) -> DataFrame:
    """Join each row to the scenes of its ``satellite`` and time window that intersect its ``chip``.

    Two bounding boxes may share several cells. They match only in the cell containing the south-west
    corner of their intersection, so the result needs no deduplication. Chips in cells without any
    scene are dropped before the shuffle.
    """
    grid = SceneGrid.of(satellites, window_ms)
    corner_x = _cell(f"if({_covers_longitude_expr('chip.west')}, chip.west, west)", 180)
    overlaps = f"""
        chip.south <= north AND chip.north >= south
        AND ({_covers_longitude_expr("chip.west")} OR {_covers_longitude_expr("west", "chip.")})
        AND _cell_x = {corner_x} AND _cell_y = {_cell("greatest(chip.south, south)", 90)}
    """
    chip_cells = grid.place_chips(chips, grid.levels_of(flat_scenes))
    scene_cells = grid.list_scenes(flat_scenes)
    chip_cells = prefilter(chip_cells, scene_cells.select(CELL_KEY))
    return _join_cells(
        chip_cells, _disable_broadcast(scene_cells), overlaps, window_ms
    ).drop(*_TEMP_COLUMNS)


def group_by_point(pairs: DataFrame, key: str) -> GroupedData:
    """Group pairs by their point's ``key``, for aggregates that select one struct per group.

    These require sort-based aggregation. By default, Spark would sort all pairs in the tasks that
    also hold both sides of the join, then sort the partial aggregates again. Repartitioning first
    sorts the pairs only once, in tasks that adaptive query execution sizes by the actual join output.
    """
    return pairs.repartition(key).groupBy(key)


def deduplicate_views(
    flat_scenes: DataFrame, *columns: str, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate reprocessed scenes, which share a bounding box and start time, before a join.

    Each result row has the smallest ``scene_id``, that scene's ``columns`` and the number of
    ``copies``. ``per`` lists additional deduplication keys.
    """
    return flat_scenes.groupBy(*VIEW_KEYS, *per).agg(
        F.min("scene_id").alias("scene_id"),
        F.count("*").alias("copies"),
        *(F.min_by(name, "scene_id").alias(name) for name in columns),
    )


def _disable_broadcast(scene_cells: DataFrame) -> DataFrame:
    """Force a sort-merge join, since Spark's broadcast size estimate ignores the exploded rows."""
    return scene_cells if scene_cells.isStreaming else scene_cells.hint("merge")


def _join_cells(
    left_cells: DataFrame,
    scene_cells: DataFrame,
    predicate: str,
    window_ms: int | Column,
    on: Sequence[str] = (),
) -> DataFrame:
    key_aliases = {key: f"_scene_{key}" for key in (CELL_KEY, *on)}
    keys_match = " AND ".join(
        f"{left_key} = {right_key}" for left_key, right_key in key_aliases.items()
    )
    start = F.col("time_start_ms")
    time = F.col("time_ms")
    condition = (
        F.expr(f"{keys_match} AND {predicate}")
        & (start >= time - window_ms)
        & (start < time + window_ms)
    )
    scenes = scene_cells.drop("satellite").withColumnsRenamed(key_aliases)
    return left_cells.join(scenes, condition).drop(CELL_KEY, *key_aliases.values())


def _covers_longitude_expr(longitude: str, prefix: str = "") -> str:
    from_west = f"{longitude} >= {prefix}west"
    to_east = f"{longitude} <= {prefix}east"
    return f"if({prefix}west <= {prefix}east, {from_west} AND {to_east}, {from_west} OR {to_east})"


def _cell(coordinate: str, limit: int) -> str:
    cell_size = f"_degrees * pow({_LEVEL_FACTOR}, _level)"
    return (
        f"int(floor(least(greatest({coordinate}, -{limit}), {limit}) / ({cell_size})))"
    )


def _bucket(millis: str) -> str:
    """Return SQL for the time bucket. Buckets span two windows, so half the scenes need only one."""
    return f"floor(({millis}) / greatest(4 * _window_ms, 1))"


def _explode_box_cells(df: DataFrame, prefix: str = "") -> DataFrame:
    """Return one row per grid cell that a bounding box intersects; ``prefix`` qualifies its columns."""
    west = _cell(f"{prefix}west", 180)
    east = _cell(f"{prefix}east", 180)
    south = _cell(f"{prefix}south", 90)
    north = _cell(f"{prefix}north", 90)
    min_x = _cell("-180", 180)
    max_x = _cell("180", 180)
    wrapped = f"array_union(sequence({west}, {max_x}), sequence({min_x}, {east}))"
    x_expr = f"explode(if({prefix}west <= {prefix}east, sequence({west}, {east}), {wrapped})) AS _cell_x"
    y_expr = f"explode(sequence({south}, {north})) AS _cell_y"
    return df.selectExpr("*", x_expr).selectExpr("*", y_expr)


def _cell_key() -> Column:
    """Build the join key. Colliding buckets are too far apart for any pair to pass the time filter."""
    spatial_key = (
        f"((_number * {_LEVELS}L + _level) * 361 + _cell_x + 180) * 181 + _cell_y + 90"
    )
    return F.expr(f"shiftleft({spatial_key}, 32) + pmod(_bucket, {2**32})")


def _numbered(cells: DataFrame) -> DataFrame:
    return cells.withColumn(CELL_KEY, _cell_key()).drop(*_TEMP_COLUMNS)
