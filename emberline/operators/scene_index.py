"""A persisted, bucketed scene catalog that runs can join without shuffling it again."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import HOUR_MS
from emberline.operators.pruning import prune
from emberline.operators.scene_join import (
    CELL_KEY,
    VIEW_KEYS,
    SceneGrid,
    explode_satellites,
    pair_in_cells,
)
from emberline.operators.scenes import flatten_scenes
from emberline.profiles import SATELLITES, Satellite
from emberline.session import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_with_count,
)
from emberline.settings import MAX_HOURS
from emberline.sources.files import Storage
from emberline.sources.versioned import next_version

INDEX_NAME = "_scene_index.json"

# Skew threshold: cells with more points bypass the single task that reads their bucket.
BUSY_POINTS = 1_000_000

# Maximum number of active versions in an index, and therefore of files per bucket.
MOST_DELIVERIES = 32

_INDEX_COLUMNS = [
    *VIEW_KEYS,
    "scene_id",
    "grid_size",
    "cloud_pct",
    "cloud",
    "filters_cloud",
    "has_bands",
]


class SceneIndex:
    """Flattened scenes indexed by grid cell, in a table bucketed and sorted by cell.

    Opening the index registers it in the session catalog so that Spark knows its bucketing. It
    supports any cloud limit and any time window up to the one it was built for.

    Each batch of scenes is a ``version=N`` partition, committed once its metadata file exists.
    Stored files are immutable, so an open index is a stable snapshot. Use one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        storage = Storage(spark)
        if not (num_versions := next_version(storage, path, INDEX_NAME)):
            raise FileNotFoundError(f"There is no complete scene index in {path}")
        metadata = json.loads(
            storage.read_text(f"{path}/version={num_versions - 1}/{INDEX_NAME}")
        )
        self.grid = SceneGrid(metadata["degrees"], metadata["window_ms"])
        self.levels = metadata["levels"]
        self.path = storage.qualified(path)
        self.buckets = metadata["buckets"]
        self.versions = range(metadata["since"], num_versions)
        table_name = (
            f"scene_index_{uuid.uuid5(uuid.UUID(metadata['build']), self.path).hex}"
        )
        escaped_path = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({metadata["columns"]}, version int) USING parquet
            PARTITIONED BY (version)
            CLUSTERED BY ({CELL_KEY}) SORTED BY ({CELL_KEY}) INTO {self.buckets} BUCKETS
            LOCATION '{escaped_path}'"""
        )
        partitions = " ".join(
            f"PARTITION (version = {version})" for version in self.versions
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions}")
        self._table = spark.table(table_name).drop("version")

    @classmethod
    def build(
        cls,
        scenes: DataFrame,
        path: str,
        satellites: Sequence[Satellite] = SATELLITES,
        max_hours: float = MAX_HOURS,
        buckets: int | None = None,
    ) -> SceneIndex:
        """Build and write the index, superseding any earlier one. Joins run one task per bucket,
        and ``buckets`` defaults to the session's number of shuffle partitions."""
        grid = SceneGrid.of(satellites, int(max_hours * HOUR_MS))
        buckets = buckets or int(
            scenes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        flattened = flatten_scenes(scenes, satellites).select(*_INDEX_COLUMNS)
        return cls._store(
            grid.list_scenes(flattened), path, grid, grid.levels_of(flattened), buckets
        )

    def update(
        self,
        scenes: DataFrame,
        satellites: Sequence[Satellite] = SATELLITES,
        withdrawn: DataFrame | None = None,
    ) -> SceneIndex:
        """Upsert ``scenes`` by ID, delete the ``withdrawn`` scene IDs and return the updated index.

        New scenes are appended without shuffling or rewriting existing ones, and upserting an
        unchanged scene is a no-op. All rows are rewritten as a single version only when a scene is
        modified or deleted, or when an append would exceed ``MOST_DELIVERIES``. Scenes from
        satellites that the index was not built for are ignored.
        """
        supported = [sat for sat in satellites if sat.name in self.grid.degrees]
        if missing := sorted(set(self.grid.degrees) - {sat.name for sat in supported}):
            raise ValueError(
                f"Updating the scene index needs the settings of {', '.join(missing)}"
            )
        incoming = flatten_scenes(scenes, supported).select(*_INDEX_COLUMNS)
        ids = scenes.select("scene_id")
        levels = sorted({*self.levels, *self.grid.levels_of(incoming)})
        if withdrawn is not None:
            deleted_ids = withdrawn.select("scene_id")
            incoming = incoming.join(deleted_ids.hint("merge"), "scene_id", "left_anti")
            ids = ids.union(deleted_ids)
        ids, id_count = materialize_with_count(ids.distinct())
        affected_ids = broadcast_if_small(ids, id_count)
        candidates = (
            prune(self._table, ids, id_count, ["scene_id"])
            .select(*_INDEX_COLUMNS)
            .distinct()
        )
        existing = materialize(
            candidates.join(affected_ids, "scene_id", "left_semi").select(
                *_INDEX_COLUMNS
            )
        )
        incoming = incoming.select(*_INDEX_COLUMNS)
        layout = (self.path, self.grid, levels, self.buckets)

        if existing.subtract(incoming).isEmpty():
            added, added_count = materialize_with_count(
                self.grid.list_scenes(incoming.subtract(existing))
            )
            if not added_count:
                return self
            if len(self.versions) < MOST_DELIVERIES:
                return self._store(added, *layout, self.versions)
        unaffected = self._table.join(affected_ids, "scene_id", "left_anti")
        entries = self.grid.list_scenes(incoming.distinct()).unionByName(unaffected)
        return self._store(
            entries, *layout, range(self.versions.stop, self.versions.stop)
        )

    @classmethod
    def _store(
        cls,
        entries: DataFrame,
        path: str,
        grid: SceneGrid,
        levels: Sequence[int],
        buckets: int,
        kept: range | None = None,
    ) -> SceneIndex:
        """Write the next version, retaining the ``kept`` versions and superseding all others."""
        spark = entries.sparkSession
        build_id = uuid.uuid4().hex
        storage = Storage(spark)
        version = next_version(storage, path, INDEX_NAME)
        if kept is not None and kept.stop != version:
            raise ValueError(
                f"The scene index in {path} has changed since it was opened"
            )
        metadata = {
            "build": build_id,
            "since": version if kept is None else kept.start,
            "buckets": buckets,
            "columns": entries.schema.toNullable().toDDL(),
            "degrees": grid.degrees,
            "window_ms": grid.window_ms,
            "levels": levels,
        }
        with storage.replacing(f"{path}/version={version}") as target:
            writer = (
                entries.repartition(buckets, CELL_KEY)
                .write.bucketBy(buckets, CELL_KEY)
                .sortBy(CELL_KEY)
            )
            writer.saveAsTable(
                f"draft_{build_id}", "parquet", path=storage.qualified(target)
            )
            # The table is external, so dropping it removes only the catalog entry.
            spark.sql(f"DROP TABLE draft_{build_id}")
            storage.write_text(f"{target}/{INDEX_NAME}", json.dumps(metadata, indent=2))
        return cls(spark, path)

    def listed(self, satellites: Sequence[Satellite]) -> DataFrame:
        """Return the satellites' index entries. Filters and per-cell windows preserve bucketing."""
        names = [sat.name for sat in satellites]
        if missing := [name for name in names if name not in self.grid.degrees]:
            raise ValueError(f"The scene index was built without {', '.join(missing)}")
        return self._table.filter(F.col("satellite").isin(names))

    def join(
        self,
        points: DataFrame,
        entries: DataFrame,
        satellites: Sequence[Satellite],
        window_ms: int,
    ) -> DataFrame:
        """Like ``join_scene_candidates``, but against index ``entries``, shuffling only the points.

        Adaptive query execution cannot split a bucket, so points in skewed cells skip that shuffle
        and are joined with a copy of their cell's scenes. ``points`` is read multiple times.
        """
        if window_ms > self.grid.window_ms:
            raise ValueError(
                f"The scene index serves up to {self.grid.window_ms / HOUR_MS} hours"
            )
        if "satellite" not in points.columns:
            points = explode_satellites(points, satellites)
        cell_points = self.grid.place_points(points, self.levels)
        cell_counts = cell_points.groupBy(CELL_KEY).count()
        skewed_cells, count = materialize_with_count(
            cell_counts.filter(F.col("count") > BUSY_POINTS).select(CELL_KEY)
        )
        if not count:
            return pair_in_cells(cell_points, entries.hint("merge"), window_ms)
        skewed_cells = broadcast_if_small(skewed_cells, count)
        regular_pairs = pair_in_cells(
            cell_points.join(skewed_cells, CELL_KEY, "left_anti"),
            entries.hint("merge"),
            window_ms,
        )
        skewed_entries = materialize_lookup(
            entries.join(skewed_cells, CELL_KEY, "left_semi").repartition("scene_id")
        )
        skewed_pairs = pair_in_cells(
            cell_points.join(skewed_cells, CELL_KEY, "left_semi"),
            skewed_entries,
            window_ms,
        )
        return regular_pairs.unionByName(skewed_pairs)
