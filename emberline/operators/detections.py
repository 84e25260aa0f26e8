"""Validation, filtering, indexing and deduplication of fire detections."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.columns import lookup_profile, with_column_once
from emberline.functions.geo import has_valid_coordinates
from emberline.functions.numbers import nan_to_null
from emberline.functions.times import acquisition_day, day_millis, minute_of_day
from emberline.operators.numbering import number_rows
from emberline.operators.scene_join import explode_satellites
from emberline.profiles import SATELLITES, Satellite
from emberline.session import materialize_lookup

# Deduplication key: deliveries that match on these columns report the same observation.
OBSERVATION_KEYS = ["firms_sensor", "latitude", "longitude", "detected_at"]


@dataclass(frozen=True)
class Sector:
    """A latitude/longitude bounding box with inclusive bounds."""

    north: float
    south: float
    east: float
    west: float

    def contains(self) -> Column:
        """True for rows inside the box, which crosses the antimeridian if west exceeds east.

        The coordinate columns may still be strings.
        """
        latitude, longitude = (
            F.col(name).try_cast("double") for name in ("latitude", "longitude")
        )
        within_west = longitude >= self.west
        within_east = longitude <= self.east
        in_wrapped_range = (within_west & ~F.isnan(longitude)) | within_east
        in_lon_range = (
            within_west & within_east if self.west <= self.east else in_wrapped_range
        )
        return latitude.between(self.south, self.north) & in_lon_range


# Default bounding box to filter by, in degrees.
DEFAULT_SECTOR = Sector(north=-27.5, south=-33.8, east=-49.0, west=-57.5)


def filter_bbox(detections: DataFrame, sector: Sector = DEFAULT_SECTOR) -> DataFrame:
    """Keep the rows inside ``sector``."""
    return detections.filter(sector.contains())


def with_detection_time(detections: DataFrame) -> DataFrame:
    """Add each detection's ``day`` and ``time_ms``; each is null if invalid."""
    dated = with_column_once(detections, "day", acquisition_day())
    return dated.withColumn("time_ms", day_millis("day", minute_of_day()))


def usable_detections(detections: DataFrame, *columns: str) -> DataFrame:
    """Return detections with a valid location and time, selecting ``detection_id``, coordinates,
    ``day``, ``time_ms`` and the additional ``columns``."""
    return filter_usable_detections(
        with_detection_time(detections), "detection_id", *columns
    )


def filter_usable_detections(detections: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with valid coordinates, ``day`` and ``time_ms``; select those and ``columns``."""
    usable = detections.filter(has_valid_coordinates() & F.isnotnull("time_ms"))
    return usable.select(*columns, "latitude", "longitude", "day", "time_ms")


def with_detection_verdict(detections: DataFrame) -> DataFrame:
    """Add ``detected_at`` and a ``verdict``: ``ok``, or the first error that prevents matching."""
    verdict = (
        F.when(
            nan_to_null("latitude").isNull() | nan_to_null("longitude").isNull(),
            "no_position",
        )
        .when(~has_valid_coordinates(), "bad_position")
        .when(F.isnull("day"), "bad_date")
        .when(F.isnull("time_ms"), "bad_time")
        .otherwise("ok")
    )
    return (
        with_detection_time(detections)
        .withColumns({"detected_at": F.timestamp_millis("time_ms"), "verdict": verdict})
        .drop("day", "time_ms")
    )


def is_in_mission(satellites: Sequence[Satellite]) -> Column:
    """True if ``day`` is on or after the satellite's mission start; null for undated rows."""
    return F.col("day") >= lookup_profile(
        satellites, lambda profile: F.lit(profile.mission_start)
    )


def filter_mission_start(
    detections: DataFrame, satellite: str, satellites: Sequence[Satellite] = SATELLITES
) -> DataFrame:
    """Drop detections that are undated or predate the mission; a no-op for an unknown satellite."""
    start = next(
        (profile.mission_start for profile in satellites if profile.name == satellite),
        None,
    )
    return (
        detections
        if start is None
        else detections.filter(acquisition_day() >= F.lit(start))
    )


def newest_first_order() -> list[Column]:
    """Return the work list order. Dates sort as strings, which existing thumbnail names rely on."""
    return [F.desc("acq_date"), F.desc_nulls_last("acq_time"), F.asc("detection_id")]


def sort_newest_first(detections: DataFrame) -> DataFrame:
    """Sort detections into work list order, newest first."""
    return detections.orderBy(*newest_first_order())


def index_detections(detections: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add ``point_idx``, a zero-based row number within each ``per`` group, newest first."""
    return number_rows(detections, "point_idx", newest_first_order(), per)


def index_for_each_satellite(
    detections: DataFrame, satellites: Sequence[Satellite]
) -> DataFrame:
    """Build each ``satellite``'s work list by indexing detections whose ``day`` is in its mission.

    The detections are sorted once for all satellites. Since dates sort as strings, a detection that
    predates a mission may precede others that do not; their indexes are shifted to close the gap.
    """
    earliest_start = min(
        (profile.mission_start for profile in satellites), default=None
    )
    indexed = index_detections(detections.filter(F.col("day") >= F.lit(earliest_start)))
    in_mission = is_in_mission(satellites)
    cumulative_window = Window.partitionBy("satellite").orderBy(F.desc("acq_date"))
    gaps = (
        explode_satellites(indexed.groupBy("acq_date", "day").count(), satellites)
        .withColumn(
            "_gap", F.sum(F.when(~in_mission, F.col("count"))).over(cumulative_window)
        )
        .filter(in_mission & F.isnotnull("_gap"))
        .select("satellite", "acq_date", "_gap")
    )
    return (
        explode_satellites(indexed, satellites)
        .filter(in_mission)
        .join(materialize_lookup(gaps), ["satellite", "acq_date"], "left")
        .withColumn("point_idx", F.expr("point_idx - nvl(_gap, 0)"))
        .drop("_gap")
    )


def deliveries(detections: DataFrame) -> DataFrame:
    """Return the usable detections with all their columns, plus ``day`` and ``detected_at``."""
    usable = with_detection_time(detections).filter(
        has_valid_coordinates() & F.isnotnull("time_ms")
    )
    return usable.withColumn("detected_at", F.timestamp_millis("time_ms")).drop(
        "time_ms"
    )


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Deduplicate ``deliveries``, keeping the earliest row per observation by ``landed_at``."""
    return _deduplicate_observations(rows, F.min)


def get_latest_deliveries(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate ``deliveries``, keeping the latest row per observation by ``landed_at``, and add
    ``aggregates`` computed over all of that observation's deliveries."""
    return _deduplicate_observations(rows, F.max, **aggregates)


def _deduplicate_observations(
    rows: DataFrame, agg_func: Callable[[Column], Column], **aggregates: Column
) -> DataFrame:
    sort_keys = ["landed_at", "detection_id"]
    value_columns = [
        name
        for name in rows.columns
        if name not in (*OBSERVATION_KEYS, *sort_keys, *aggregates)
    ]
    return (
        rows.groupBy(*OBSERVATION_KEYS)
        .agg(
            agg_func(F.struct(*sort_keys, *value_columns)).alias("picked"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*OBSERVATION_KEYS, "picked.*", *aggregates)
    )
