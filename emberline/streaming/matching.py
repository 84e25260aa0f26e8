"""Streaming jobs that match detections to satellite scenes."""

from __future__ import annotations

import operator
from functools import reduce
from heapq import nlargest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline.functions.times import DAY_MS, HOUR_MS
from emberline.operators.detections import is_in_mission, usable_detections
from emberline.operators.matching import hours_to_ms, match_scenes
from emberline.operators.scene_join import VIEW_KEYS, join_scene_candidates
from emberline.operators.scenes import (
    filter_cloud,
    filter_required_bands,
    flatten_scenes,
)
from emberline.session import materialize, run_concurrently
from emberline.settings import MatchSettings
from emberline.sources.versioned import AppendTable, SnapshotTable
from emberline.streaming.feeds import StreamingJob

# Maximum number of time ranges in the catalog scan predicate.
_SCAN_RANGES = 32


class LiveMatcher(StreamingJob):
    """Matches a detection stream to a static scene catalog and appends the matches to ``table``."""

    def __init__(
        self,
        detections: DataFrame,
        scenes: DataFrame,
        job_dir: str,
        settings: MatchSettings = MatchSettings(),
    ) -> None:
        super().__init__(detections.sparkSession, job_dir)
        self.scenes = scenes
        self.settings = settings
        self.satellites = [settings.profile()]
        self.points = usable_detections(detections).filter(
            is_in_mission(self.satellites)
        )
        schema = """detection_id bigint, scene_id bigint, detected_at timestamp,
            scene_time timestamp, cloud_pct double"""
        self.table = AppendTable(self.spark, f"{job_dir}/matches", schema)

    def _writer(self) -> DataStreamWriter:
        return self.points.writeStream.foreachBatch(self._match)

    def _match(self, points: DataFrame, batch_id: int) -> None:
        points = materialize(points)
        scenes = self.scenes.filter(self._in_reach_of(points))
        matches = match_scenes(points, scenes, self.satellites, self.settings)
        pairs = matches.selectExpr(
            "detection_id",
            "scene_id",
            "timestamp_millis(time_ms) AS detected_at",
            "timestamp_millis(time_start_ms) AS scene_time",
            "cloud_pct",
        )
        self.table.write(pairs, batch_id)

    def _in_reach_of(self, points: DataFrame) -> Column:
        """Build a scan predicate for scenes near the points' dates, skipping the largest gaps."""
        days = sorted(
            row[0] for row in points.select(F.unix_date("day")).distinct().collect()
        )
        gaps = sorted(
            nlargest(_SCAN_RANGES - 1, zip(days, days[1:]), lambda gap: gap[1] - gap[0])
        )
        bounds = [*days[:1], *(day for gap in gaps for day in gap), *days[-1:]]
        start = F.col("properties.time_start")
        window_ms = int(self.settings.max_hours * HOUR_MS)
        range_filters = (
            start.between(first * DAY_MS - window_ms, (last + 1) * DAY_MS + window_ms)
            for first, last in zip(bounds[::2], bounds[1::2])
        )
        return reduce(operator.or_, range_filters, F.lit(False))


class ImageryAlerts(StreamingJob):
    """Appends an alert to ``table`` once a detection and a usable matching scene have both arrived.

    Either may arrive first, but pairs that arrive more than ``max_delay_hours`` apart are dropped.
    A row is therefore evicted from state once the other stream has advanced past it by that delay
    plus ``out_of_order_hours``, the tolerance for rows delivered out of arrival order.

    State is kept in the ``waiting`` table instead of a stream-stream join. Each micro-batch is then
    a regular batch join, which can split skewed grid cells, and each scene is stored only once.
    """

    _POINT = ["detection_id", "latitude", "longitude", "time_ms", "landed_at"]
    _SCENE = ["scene_id", *VIEW_KEYS, "published_at"]

    def __init__(
        self,
        detections: DataFrame,
        scenes: DataFrame,
        job_dir: str,
        settings: MatchSettings = MatchSettings(),
        max_delay_hours: float = 72,
        out_of_order_hours: float = 1,
    ) -> None:
        super().__init__(detections.sparkSession, job_dir)
        self.settings = settings
        self.satellites = [settings.profile()]
        self.patience_us = int(max_delay_hours * HOUR_MS * 1000)
        self.memory_us = int((max_delay_hours + out_of_order_hours) * HOUR_MS * 1000)
        flat_scenes = flatten_scenes(scenes, self.satellites)
        usable_scenes = filter_required_bands(
            filter_cloud(flat_scenes, settings.cloud_limit)
        ).select(self._SCENE)
        points = usable_detections(detections, "landed_at").select(self._POINT)
        self.arrivals = points.unionByName(usable_scenes, allowMissingColumns=True)
        self.waiting = SnapshotTable(
            self.spark, f"{job_dir}/waiting", self.arrivals.schema
        )
        schema = "detection_id bigint, scene_id bigint, available_at timestamp"
        self.table = AppendTable(self.spark, f"{job_dir}/alerts", schema)

    def _writer(self) -> DataStreamWriter:
        return self.arrivals.writeStream.foreachBatch(self._announce)

    def _announce(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_state = self.waiting.read(before=batch_id).withColumn(
            "is_new", F.lit(False)
        )
        rows = (
            materialize(batch_df)
            .withColumn("is_new", F.lit(True))
            .union(previous_state)
        )
        run_concurrently(
            self.spark,
            lambda: self.table.write(self._new_pairs(rows), batch_id),
            lambda: self.waiting.write(self._still_waiting(rows), batch_id),
        )

    def _new_pairs(self, rows: DataFrame) -> DataFrame:
        points = rows.dropna(subset="detection_id").selectExpr(
            *self._POINT, "is_new AS new_point"
        )
        scenes = rows.dropna(subset="scene_id").selectExpr(
            *self._SCENE, "is_new AS new_scene"
        )
        window_ms = hours_to_ms(self.settings.max_hours)
        return (
            join_scene_candidates(points, scenes, self.satellites, window_ms)
            .filter("new_point OR new_scene")
            .filter(
                f"abs(unix_micros(published_at) - unix_micros(landed_at)) <= {self.patience_us}"
            )
            .withColumn("available_at", F.greatest("landed_at", "published_at"))
            .select("detection_id", "scene_id", "available_at")
        )

    def _still_waiting(self, rows: DataFrame) -> DataFrame:
        landed = F.unix_micros("landed_at")
        published = F.unix_micros("published_at")
        max_landed, max_published = rows.agg(F.max(landed), F.max(published)).first()
        lag_us = F.coalesce(max_published - landed, max_landed - published, F.lit(0))
        return rows.filter(lag_us <= self.memory_us).drop("is_new")
