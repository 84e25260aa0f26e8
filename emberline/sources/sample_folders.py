"""Storage for no-fire samples: images, a CSV log and a snapshot table of all drawn samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.schemas import NO_FIRE_LOG, to_ddl
from emberline.sources.csv_tables import append_csv, scan_csv, write_csv
from emberline.sources.files import Storage
from emberline.sources.images import set_aside_files
from emberline.sources.versioned import SnapshotTable

NO_FIRE_LOG_NAME = "no_fire_images.csv"

_SAMPLE_SCHEMA = {
    "sample_id": "string",
    "seed": "bigint",
    "row_order": "bigint",
    **NO_FIRE_LOG,
    "file_name": "string",
    "scene_id": "bigint",
    "ok": "boolean",
}


class SampleFolder:
    """A sample folder whose changes are first committed atomically to a snapshot table.

    Publishing then updates the log and archives the images of removed samples. Opening the folder
    completes any pending or interrupted publish.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.storage = Storage(spark)
        schema = f"{to_ddl(_SAMPLE_SCHEMA)}, is_removed boolean"
        self._record = SnapshotTable(spark, f"{self.path}/_samples", schema)
        self.publish()

    def is_new(self) -> bool:
        return not self._record.next_version()

    def samples(self) -> DataFrame:
        """Return all active samples, including those missing a scene or image (``ok`` is false)."""
        return self._record.read().filter("NOT is_removed").drop("is_removed")

    def record(self, samples: DataFrame, removed: DataFrame | None = None) -> None:
        """Commit a snapshot of ``samples``, with tombstones for the ``removed`` samples.

        The images for ``samples`` must already be written.
        """
        snapshot = samples.selectExpr(*_SAMPLE_SCHEMA, "false AS is_removed")
        if removed is not None:
            snapshot = snapshot.union(removed.selectExpr(*_SAMPLE_SCHEMA, "true"))
        self._record.write(snapshot, self._record.next_version())

    def publish(self) -> int:
        """Sync the log and images with the latest snapshot and return the appended row count."""
        version = self._record.next_version() - 1
        marker_path = f"{self._record.path}/_published-{version}"
        if version < 0 or self.storage.exists(marker_path):
            return 0
        log_path = f"{self.path}/{NO_FIRE_LOG_NAME}"
        backup_dir = f"_replaced/samples-{version}"
        ok_samples = (
            self._record.read()
            .filter("ok")
            .withColumn("thumbnail_file", F.col("file_name"))
        )
        entries = ok_samples.filter("NOT is_removed")
        removed = ok_samples.filter("is_removed").select(*NO_FIRE_LOG)
        if not removed.isEmpty():
            write_csv(removed, f"{self.path}/{backup_dir}/{NO_FIRE_LOG_NAME}")
            if old_log_path := self.storage.latest(log_path):
                retained = scan_csv(self.spark, old_log_path).join(
                    removed, "thumbnail_file", "left_anti"
                )
                write_csv(retained.select(*NO_FIRE_LOG), log_path)
            set_aside_files(removed, self.path, F.col("thumbnail_file"), backup_dir)
        if self.storage.exists(log_path):
            entries = entries.join(
                scan_csv(self.spark, log_path), "thumbnail_file", "left_anti"
            )
        appended_count = append_csv(entries.select(*NO_FIRE_LOG), log_path)
        self.storage.write_text(marker_path, "")
        return appended_count
