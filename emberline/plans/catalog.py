"""Jobs that publish the scene catalog and keep it current."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import period_label, utc_day
from emberline.operators.scenes import (
    as_acquisitions,
    get_latest_versions,
    scene_catalog,
)
from emberline.profiles import SATELLITES, Satellite, find_satellite
from emberline.schemas import SCENES, to_ddl
from emberline.session import run_concurrently
from emberline.sources.tables import write_table
from emberline.sources.versioned import AppendTable, PartitionedTable

log = logging.getLogger(__name__)


def publish_flat_catalog(
    scenes: DataFrame,
    output_dir: str,
    satellites: Sequence[Satellite] = SATELLITES,
    only: str | None = None,
) -> DataFrame:
    """Overwrite the ``flat_scenes`` table, partitioned by satellite, and return it.

    ``only`` names a single satellite to publish; an unknown name raises an error.
    """
    catalog = scene_catalog(
        scenes, satellites if only is None else [find_satellite(only, satellites)]
    )
    row_count = write_table(catalog, f"{output_dir}/flat_scenes", by=["satellite"])
    log.info("Published %d scenes in %s", row_count, output_dir)
    return catalog


class SceneStore:
    """A persistent catalog of the latest version of each acquisition, with the full nested schema.

    Batches may arrive out of order or be replayed. A merge rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "month") -> None:
        """``period`` is ``year``, ``month`` or ``day``, and must not change for a given ``path``."""
        partition = F.coalesce(
            period_label(utc_day("time_start_ms"), period), F.lit("other")
        )
        schema = f"{to_ddl(SCENES)}, time_start_ms bigint, replaced_ids array<bigint>"
        self.current = PartitionedTable(spark, f"{path}/current", partition, schema)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", to_ddl(SCENES))

    def read(self) -> DataFrame:
        """Return the current version of every acquisition."""
        return self.current.read()

    def merge(self, scenes: DataFrame) -> None:
        """Upsert acquisitions, and quarantine scenes that lack a tile code or start time."""
        has_keys = F.expr("tile_code IS NOT NULL AND properties.time_start IS NOT NULL")
        written_count, quarantined_count = run_concurrently(
            scenes.sparkSession,
            lambda: self._upsert(
                as_acquisitions(scenes.select(*SCENES).filter(has_keys))
            ),
            lambda: self._set_aside(scenes.filter(~has_keys)),
        )
        log.info(
            "Wrote %d acquisitions; quarantined %d scenes",
            written_count,
            quarantined_count,
        )

    def _upsert(self, updates: DataFrame) -> int:
        existing = self.current.read(only=self.current.partitions_of(updates))
        merged = get_latest_versions(existing.unionByName(updates))
        return self.current.write(merged, self.current.next_version())

    def _set_aside(self, scenes: DataFrame) -> int:
        new_scenes = scenes.join(self.quarantine.read(), "scene_id", "left_anti")
        return self.quarantine.write(new_scenes, self.quarantine.next_version())
