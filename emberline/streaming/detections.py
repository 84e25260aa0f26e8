"""Streaming jobs for the live detection feed: deduplication and hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline.functions.times import HOUR_MS, period_label, utc_day
from emberline.operators.detections import (
    OBSERVATION_KEYS,
    deliveries,
    first_deliveries,
    with_detection_time,
)
from emberline.session import materialize
from emberline.sources.versioned import CompactingTable, PartitionedTable
from emberline.streaming.feeds import StreamingJob, batch_days_filter


class DetectionDeduplicator(StreamingJob):
    """Deduplicates observations, appending only the first delivery of each to ``table``.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict state. Instead, each
    batch is anti-joined against the stored table, reading only the days present in the batch.
    """

    def __init__(
        self, detections: DataFrame, job_dir: str, period: str = "month"
    ) -> None:
        super().__init__(detections.sparkSession, job_dir)
        self.usable = deliveries(detections)
        path = f"{job_dir}/first_deliveries"
        partition = period_label("day", period)
        self.table = CompactingTable(self.spark, path, partition, self.usable.schema)

    def _writer(self) -> DataStreamWriter:
        return self.usable.writeStream.foreachBatch(self._pass_on)

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(first_deliveries(batch_df))
        existing_df = self.table.read(
            before=batch_id, only=self.table.partitions_of(deduped_df)
        )
        new_df = deduped_df.join(
            existing_df.filter(batch_days_filter(deduped_df)),
            OBSERVATION_KEYS,
            "left_anti",
        )
        self.table.write(new_df, batch_id)


class HourlySensorCounts(StreamingJob):
    """Upserts on-time and late detection counts per sensor and clock hour into ``table``.

    State is only one row per sensor and hour, so old windows can stay open for late data.
    """

    def __init__(
        self,
        detections: DataFrame,
        job_dir: str,
        late_hours: float = 24,
        period: str = "year",
    ) -> None:
        super().__init__(detections.sparkSession, job_dir)
        time_ms = F.col("time_ms")
        is_late = F.col("landed_at") > F.timestamp_millis(
            time_ms + int(late_hours * HOUR_MS)
        )
        hour_start = F.timestamp_millis(time_ms - F.pmod(time_ms, F.lit(HOUR_MS)))
        self.counts = (
            with_detection_time(detections)
            .filter(time_ms.isNotNull())
            .groupBy(hour_start.alias("hour_start"), "firms_sensor")
            .agg(
                F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late")
            )
        )
        partition = period_label(utc_day(F.unix_millis("hour_start")), period)
        self.table = PartitionedTable(
            self.spark, f"{job_dir}/counts", partition, self.counts.schema
        )

    def _writer(self) -> DataStreamWriter:
        return self.counts.writeStream.outputMode("update").foreachBatch(self._update)

    def _update(self, updates_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(updates_df)
        existing_df = self.table.read(
            before=batch_id, only=self.table.partitions_of(updates_df)
        )
        unchanged_df = existing_df.join(
            updates_df, ["hour_start", "firms_sensor"], "left_anti"
        )
        self.table.write(unchanged_df.unionByName(updates_df), batch_id)
