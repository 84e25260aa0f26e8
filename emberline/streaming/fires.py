"""Streaming jobs for fire tracking: burn sessions per grid cell and daily fire clusters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline.functions.geo import grid_cell
from emberline.functions.numbers import nan_to_null
from emberline.functions.times import period_label
from emberline.operators.detections import usable_detections
from emberline.operators.fire_events import cluster_detections
from emberline.operators.fires import LINK_KM
from emberline.session import materialize
from emberline.sources.files import Storage
from emberline.sources.versioned import CompactingTable, PartitionedTable, SnapshotTable
from emberline.streaming.feeds import StreamingJob, batch_days_filter

log = logging.getLogger(__name__)

_CELL_KEYS = ["cell_y", "cell_x"]


class _RunningTotals(StreamingJob):
    """Maintains a single-row streaming aggregate in ``table``."""

    def __init__(self, totals: DataFrame, job_dir: str) -> None:
        super().__init__(totals.sparkSession, job_dir)
        self.totals = totals
        self.table = SnapshotTable(self.spark, f"{job_dir}/totals", totals.schema)

    def _writer(self) -> DataStreamWriter:
        return self.totals.writeStream.outputMode("complete").foreachBatch(
            self.table.write
        )


class BurnSessions(StreamingJob):
    """Groups each grid cell's detections into sessions with gaps of at most ``gap_hours``.

    A session is written once the watermark closes it. Rows that arrive before their event time, or
    more than ``late_hours`` after it, are dropped; ``report_dropped`` counts them.
    """

    def __init__(
        self,
        detections: DataFrame,
        job_dir: str,
        gap_hours: int = 24,
        late_hours: int = 72,
        cells_per_degree: int = 10,
    ) -> None:
        super().__init__(detections.sparkSession, job_dir)
        self.path = f"{job_dir}/sessions"
        delay_sql = "unix_micros(landed_at) - time_ms * 1000"
        too_early = F.expr(f"{delay_sql} < 0")
        too_late = F.expr(f"{delay_sql} > {late_hours} * 3600e6")
        drop_aggs = F.count_if(too_late).alias("too_late"), F.count_if(too_early).alias(
            "too_early"
        )
        # Event times are whole minutes, so one extra second only makes both limits inclusive.
        session_window = F.session_window("detected_at", f"{gap_hours} hours 1 second")
        valid_df = usable_detections(detections, "frp", "landed_at")
        self._dropped = _RunningTotals(valid_df.agg(*drop_aggs), f"{job_dir}/dropped")
        self.sessions = (
            valid_df.filter(~too_early & ~too_late)
            .withColumn("detected_at", F.timestamp_millis("time_ms"))
            .select(*grid_cell(cells_per_degree), "detected_at", "frp")
            .withWatermark("detected_at", f"{late_hours} hours 1 second")
            .groupBy(*_CELL_KEYS, session_window)
            .agg(
                F.min("detected_at").alias("first_seen"),
                F.max("detected_at").alias("last_seen"),
                F.count("*").alias("detections"),
                F.max(nan_to_null("frp")).alias("max_frp"),
            )
            .drop("session_window")
        )

    def _writer(self) -> DataStreamWriter:
        return self.sessions.writeStream.format("parquet").option("path", self.path)

    def report_dropped(self) -> dict[str, int]:
        """Log and return cumulative counts of rows dropped for arriving too late or too early.

        The counts are persisted, so each call reads only data that arrived since the last call.
        """
        self._dropped.start().awaitTermination()
        totals = self._dropped.table.read().first()
        dropped_counts = totals.asDict() if totals else {"too_late": 0, "too_early": 0}
        log.info("Rows dropped from burn sessions: %s", dropped_counts)
        return dropped_counts

    def finished(self) -> DataFrame:
        """Read the closed sessions."""
        return self.spark.read.schema(self.sessions.schema).parquet(self.path)

    def read(self) -> DataFrame:
        """Read closed sessions plus open ones from the state store. The job must be stopped."""
        checkpoint_dir = f"{self.job_dir}/progress"
        if not Storage(self.spark).find(f"{checkpoint_dir}/commits", "[0-9]*"):
            return self.finished()
        state = materialize(self.spark.read.format("statestore").load(checkpoint_dir))
        open_sessions = (
            state.select("value.*").drop("session_window").toDF(*self.sessions.columns)
        )
        return self.finished().union(open_sessions)


class DailyFires(StreamingJob):
    """Maintains one row per daily fire in ``table``, regardless of how late detections arrive.

    Fires never span days, so each batch reclusters only the days it contains. The results overwrite
    the existing fires for those days, which also removes any that have since merged.
    """

    def __init__(
        self,
        detections: DataFrame,
        job_dir: str,
        max_km: float = LINK_KM,
        period: str = "month",
    ) -> None:
        super().__init__(detections.sparkSession, job_dir)
        self.max_km = max_km
        self.usable = usable_detections(detections)
        partition = period_label("day", period)
        self.points = CompactingTable(
            self.spark, f"{job_dir}/points", partition, self.usable.schema
        )
        schema = "first_detection_id bigint, day date, detections bigint, last_seen timestamp"
        self.table = PartitionedTable(self.spark, f"{job_dir}/fires", partition, schema)

    def _writer(self) -> DataStreamWriter:
        return self.usable.writeStream.foreachBatch(self._update)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_affected_day = batch_days_filter(batch_df)
        partitions = self.table.partitions_of(batch_df)
        self.points.write(batch_df, batch_id)
        points = batch_df.union(
            self.points.read(before=batch_id, only=partitions).filter(is_affected_day)
        )
        fires = (
            cluster_detections(points, self.max_km)
            .groupBy(F.col("first_id").alias("first_detection_id"), "day")
            .agg(
                F.expr("count(*) detections"),
                F.expr("timestamp_millis(max(time_ms)) last_seen"),
            )
        )
        existing_df = self.table.read(before=batch_id, only=partitions)
        self.table.write(fires.union(existing_df.filter(~is_affected_day)), batch_id)
