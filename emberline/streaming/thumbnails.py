"""Build the clean dataset incrementally while runs are still writing logs and thumbnails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline.operators.grouping import extend_schema
from emberline.operators.logs import IMAGE_KEYS, select_thumbnail_files
from emberline.session import materialize, run_concurrently
from emberline.sources.versioned import AppendTable, CompactingTable, PartitionedTable
from emberline.streaming.feeds import StreamingJob


class ThumbnailReconciler(StreamingJob):
    """Appends each log row to ``released`` once both the row and its thumbnail have arrived.

    Either may arrive first, with any delay, so a stream-stream join would keep every row in state
    indefinitely. This job stores only file metadata in ``thumbnails`` and unmatched log rows in
    ``waiting``. Both are partitioned by run, and a micro-batch touches only the runs it contains.
    """

    def __init__(
        self, feature_log: DataFrame, run_files: DataFrame, job_dir: str
    ) -> None:
        super().__init__(feature_log.sparkSession, job_dir)
        log_rows = feature_log.dropna(subset="thumbnail_file")
        images = select_thumbnail_files(run_files)
        self.log_columns = log_rows.columns
        self.arrivals = log_rows.unionByName(images, allowMissingColumns=True)
        partition_key = F.col("run_id")
        self.thumbnails = CompactingTable(
            self.spark, f"{job_dir}/thumbnails", partition_key, images.schema
        )
        self.waiting = PartitionedTable(
            self.spark, f"{job_dir}/waiting", partition_key, log_rows.schema
        )
        self.released = AppendTable(
            self.spark,
            f"{job_dir}/released",
            extend_schema(log_rows, "size_bytes bigint"),
        )

    def _writer(self) -> DataStreamWriter:
        return self.arrivals.writeStream.foreachBatch(self._release)

    def _release(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_images = batch_df.filter("size_bytes IS NOT NULL").select(
            *IMAGE_KEYS, "size_bytes"
        )
        new_log_rows = batch_df.filter("size_bytes IS NULL").select(*self.log_columns)
        run_ids = self.waiting.partitions_of(batch_df)
        images = new_images.union(self.thumbnails.read(before=batch_id, only=run_ids))
        log_rows = new_log_rows.union(self.waiting.read(before=batch_id, only=run_ids))
        joined = materialize(log_rows.join(images, IMAGE_KEYS, "left"))
        run_concurrently(
            self.spark,
            lambda: self.thumbnails.write(new_images, batch_id),
            lambda: self.waiting.write(
                joined.filter("size_bytes IS NULL"), batch_id, also=run_ids
            ),
            lambda: self.released.write(
                joined.filter("size_bytes IS NOT NULL"), batch_id
            ),
        )
