"""Versioned Parquet tables with atomic commits, so an interrupted write cannot corrupt them.

Each version is a ``version=N`` folder, numbered consecutively from 0 and committed once its marker
file exists. Earlier versions are never modified or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline.sources.files import Storage, glob_escape
from emberline.sources.tables import create_literal_df, write_table


def next_version(storage: Storage, path: str, marker: str = "_SUCCESS") -> int:
    """Count the committed versions under ``path``, using exponential search to avoid a listing."""

    def is_uncommitted(version: int) -> bool:
        return not storage.exists(f"{path}/version={version}/{marker}")

    upper_bound = 0
    while not is_uncommitted(upper_bound):
        upper_bound = 2 * upper_bound + 1
    return bisect_left(range(upper_bound), True, key=is_uncommitted)


class AppendTable:
    """An append-only table whose contents are the union of all its versions."""

    _MARKER = "_SUCCESS"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.storage = Storage(spark)

    def next_version(self) -> int:
        return next_version(self.storage, self.path, self._MARKER)

    def write(self, rows: DataFrame, version: int) -> int:
        """Write ``rows`` as ``version``, overwriting any earlier attempt. Return the row count."""
        return write_table(rows, self._folder(version))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._scan(map(self._folder, self._versions(before)))

    def only(self, version: int) -> DataFrame:
        """Read only the rows written in ``version``."""
        return self._scan([self._folder(version)])

    def _versions(self, before: int | None) -> range:
        return range(self.next_version() if before is None else before)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [glob_escape(folder) for folder in folders]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class SnapshotTable(AppendTable):
    """A table in which each version is a full snapshot that supersedes the previous one."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one prior to version ``before``."""
        return self._scan(map(self._folder, self._versions(before)[-1:]))


class PartitionedTable(AppendTable):
    """A table with dynamic partition overwrite: a version replaces only the partitions it writes.

    Each version's commit marker is an index from partitions to their folders, so reading one
    partition never scans the others, regardless of the number of versions.
    """

    _MARKER = "_index.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column,
        schema: StructType | str,
    ) -> None:
        """``partition`` computes the partition key, which must be non-null and path-safe."""
        super().__init__(spark, path, schema)
        self.partition = partition.cast("string")

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition keys of ``rows``."""
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def write(self, rows: DataFrame, version: int, also: Collection[str] = ()) -> int:
        """Atomically overwrite the partitions present in ``rows`` and return the row count.

        Partitions listed in ``also`` are truncated if ``rows`` has no data for them.
        """
        row_count, written_partitions = self._write_parts(rows, version)
        index = {
            name: entries
            for name, entries in self._index(version).items()
            if name not in also
        }
        self._commit(
            version, index | {name: [(version, 1)] for name in written_partitions}
        )
        return row_count

    def read(
        self, before: int | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        Pass ``only`` to restrict the scan to those partitions.
        """
        index = self._index(before)
        return self._scan_parts(
            index if only is None else {name: index.get(name, []) for name in only}
        )

    def partitions(self) -> set[str]:
        """Return the keys of all non-empty partitions."""
        return set(self._index(None))

    def history(self, start_version: int) -> DataFrame:
        """Read all rows present in the table at ``start_version`` or any later version."""
        indexes = (
            self._index(version + 1) for version in self._versions(None)[start_version:]
        )
        locations = {
            (version, name)
            for index in indexes
            for name in index
            for version, _ in index[name]
        }
        return self._scan(
            f"{self._folder(version)}/part={name}"
            for version, name in sorted(locations)
        )

    def _index(self, before: int | None) -> dict[str, list]:
        """Load the index that maps each partition to its ``(version, write_count)`` entries."""
        for latest_version in self._versions(before)[-1:]:
            return json.loads(
                self.storage.read_text(f"{self._folder(latest_version)}/{self._MARKER}")
            )
        return {}

    def _scan_parts(self, index: dict[str, list]) -> DataFrame:
        locations = ((version, name) for name in index for version, _ in index[name])
        return self._scan(
            f"{self._folder(version)}/part={name}" for version, name in locations
        )

    def _write_parts(
        self, rows: DataFrame, version: int
    ) -> tuple[int, Collection[str]]:
        folder = self._folder(version)
        row_count = write_table(
            rows.withColumn("part", self.partition), folder, ["part"]
        )
        return row_count, self.storage.partitions(folder, "part")

    def _commit(self, version: int, index: dict[str, list]) -> None:
        self.storage.write_text(
            f"{self._folder(version)}/{self._MARKER}", json.dumps(index)
        )


class CompactingTable(PartitionedTable):
    """An append-only partitioned table with tiered compaction.

    Every ``FAN_IN`` writes to a partition are compacted into one folder, as are every ``FAN_IN`` of
    those folders, and so on. This keeps both the folder count and write amplification low.
    """

    FAN_IN = 8

    def write(self, rows: DataFrame, version: int) -> int:
        """Append ``rows`` as ``version`` and return the row count, including compacted rows."""
        index = self._index(version)
        to_compact = {
            name: tail
            for name, entries in index.items()
            if (tail := self._to_merge(entries))
        }
        if to_compact:
            to_compact = {
                name: to_compact[name]
                for name in to_compact.keys() & self.partitions_of(rows)
            }
            rows = rows.unionByName(self._scan_parts(to_compact))
        row_count, written_partitions = self._write_parts(rows, version)
        for name in written_partitions:
            compacted = to_compact.get(name, [])
            retained = [
                entry for entry in index.get(name, []) if entry not in compacted
            ]
            index[name] = [
                *retained,
                (version, 1 + sum(write_count for _, write_count in compacted)),
            ]
        self._commit(version, index)
        return row_count

    def _to_merge(self, entries: list) -> list:
        """Return a partition's trailing index entries to compact on its next write."""
        start = len(entries)
        tier_size = 1
        entries_per_tier = self.FAN_IN - 1
        while (
            start >= entries_per_tier
            and entries[start - entries_per_tier][1] == tier_size
        ):
            start = start - entries_per_tier
            tier_size = tier_size * self.FAN_IN
        return entries[start:]
