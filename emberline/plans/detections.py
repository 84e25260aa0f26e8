"""Jobs that filter, validate, summarise and upsert detection tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emberline.functions.columns import row_hash
from emberline.functions.times import acquisition_day, period_label, utc_day
from emberline.operators import fire_events, reports, sketches
from emberline.operators.detections import (
    DEFAULT_SECTOR,
    Sector,
    filter_bbox,
    filter_mission_start,
    index_detections,
    with_detection_verdict,
    get_latest_deliveries,
)
from emberline.operators.proximity import RADIUS_KM, exclude_near_points
from emberline.operators.runs import SOURCE_KEYS
from emberline.profiles import SENSOR_CODES
from emberline.schemas import DETECTIONS, to_ddl
from emberline.session import (
    observe_row_count,
    materialize,
    materialize_with_count,
    run_concurrently,
    materialize_parquet,
)
from emberline.sources.csv_tables import (
    try_parse,
    scan_csv,
    table_name,
    union_by_name,
    write_csv,
)
from emberline.sources.files import Storage
from emberline.sources.tables import create_literal_df, write_table
from emberline.sources.versioned import AppendTable, CompactingTable, PartitionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FilterResult:
    """Output path of a filter job, with its input and output row counts."""

    path: str
    rows_in: int
    kept: int

    @property
    def dropped(self) -> int:
        return self.rows_in - self.kept


def extract_sector(
    spark: SparkSession, csv_path: str, output_dir: str, sector: Sector = DEFAULT_SECTOR
) -> FilterResult:
    """Copy the rows of ``{name}.csv`` inside ``sector`` to ``{output_dir}/{name}_filtered.csv``.

    Field values are copied verbatim, and any existing output is overwritten.
    """
    path = f"{output_dir}/{table_name(csv_path)}_filtered.csv"
    raw_df, get_input_count = observe_row_count(scan_csv(spark, csv_path))
    output_count = write_csv(filter_bbox(raw_df, sector), path)
    log.info("Kept %d of %d detections in %s", output_count, get_input_count(), path)
    return FilterResult(path, get_input_count(), output_count)


@dataclass(frozen=True)
class ValidationResult(FilterResult):
    """A ``FilterResult`` that also holds every input row with ``detected_at`` and ``verdict``."""

    judged: DataFrame


def validate_detections(detections: DataFrame, output_dir: str) -> ValidationResult:
    """Validate detections and overwrite the ``accepted`` and ``quarantine`` tables.

    ``accepted`` is partitioned by sensor, country and year.
    """
    validated = materialize_parquet(with_detection_verdict(detections), "judged")
    year = F.year(utc_day(F.unix_millis("detected_at")))
    accepted = (
        validated.filter("verdict = 'ok'").drop("verdict").withColumn("year", year)
    )
    quarantined = validated.filter("verdict <> 'ok'").drop("detected_at")
    path = f"{output_dir}/accepted"
    valid_count, invalid_count = run_concurrently(
        detections.sparkSession,
        lambda: write_table(accepted, path, by=[*SOURCE_KEYS, "year"]),
        lambda: write_table(quarantined, f"{output_dir}/quarantine"),
    )
    log.info(
        "Read %d detections: kept %d, quarantined %d",
        valid_count + invalid_count,
        valid_count,
        invalid_count,
    )
    return ValidationResult(path, valid_count + invalid_count, valid_count, validated)


def prepare_work_lists(detections: DataFrame, satellite: str) -> tuple[DataFrame, int]:
    """Drop detections that predate the satellite's mission and index the rest per source.

    Returns the indexed detections and the dropped count, which is zero for an unknown satellite.
    """
    daily_counts = (
        detections.groupBy("acq_date").count().filter(acquisition_day().isNotNull())
    )

    def count_dropped() -> int:
        materialized_counts = materialize(daily_counts)
        before_mission = materialized_counts.exceptAll(
            filter_mission_start(materialized_counts, satellite)
        )
        return before_mission.agg(F.sum("count")).first()[0] or 0

    indexed, dropped_count = run_concurrently(
        detections.sparkSession,
        lambda: index_detections(
            filter_mission_start(detections, satellite), per=SOURCE_KEYS
        ),
        count_dropped,
    )
    log.info("Dropped %d detections older than %s", dropped_count, satellite)
    return indexed, dropped_count


def exclude_places(
    detections: DataFrame, places: DataFrame, radius_km: float = RADIUS_KM
) -> tuple[DataFrame, int]:
    """Drop detections near any of ``places``; return the remaining rows and the dropped count."""
    detections, get_input_count = observe_row_count(detections)
    remaining, remaining_count = materialize_with_count(
        exclude_near_points(detections, places, radius_km)
    )
    log.info(
        "Excluded %d of %d detections",
        get_input_count() - remaining_count,
        get_input_count(),
    )
    return remaining, get_input_count() - remaining_count


def compare_sensor_hours(
    spark: SparkSession, csv_paths: Mapping[str, str]
) -> DataFrame:
    """Count detections per hour and sensor, given a CSV path for each sensor code."""
    storage = Storage(spark)
    sensor_dfs = [create_literal_df(spark, [], "firms_sensor string, acq_time int")]
    for code in SENSOR_CODES:
        if code not in csv_paths or not storage.exists(csv_paths[code]):
            log.warning("There is no detection file for %s; its counts are zero", code)
            continue
        acq_time = try_parse(F.col("acq_time"), "int").alias("acq_time")
        columns = F.lit(code).alias("firms_sensor"), acq_time
        sensor_dfs.append(scan_csv(spark, csv_paths[code]).select(*columns))
    return reports.hourly_by_sensor(union_by_name(sensor_dfs))


def publish_fire_catalog(detections: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``daily_fires`` table, partitioned by year, and return the catalog."""
    catalog, fire_count = materialize_with_count(
        fire_events.daily_fire_catalog(detections)
    )
    write_table(
        catalog.withColumn("year", F.year("day")),
        f"{output_dir}/daily_fires",
        by=["year"],
    )
    log.info("Catalogued %d daily fires in %s", fire_count, output_dir)
    return catalog


def append_fire_cell_sketches(detections: DataFrame, summaries_dir: str) -> DataFrame:
    """Append sketches of new detections and return the rollup of all stored sketches."""
    new_sketches = sketches.build_fire_cell_sketches(detections)
    table = AppendTable(detections.sparkSession, summaries_dir, new_sketches.schema)
    table.write(new_sketches, table.next_version())
    return sketches.rollup_fire_cell_sketches(table.read())


@dataclass(frozen=True)
class UpsertResult:
    """Counts of table rows inserted and updated by an upsert, and of input rows rejected."""

    inserted: int
    updated: int
    rejected: int


class DetectionStore:
    """A persisted table with one row per observation, holding the values of its latest delivery.

    A merge rewrites only the affected partitions. A ledger of processed deliveries keeps merges
    idempotent across repeated and overlapping batches. It is keyed on the detection id and a hash
    of all columns, because the ids generated for files without them collide across files.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "month") -> None:
        """Open the store at ``path``, partitioned by ``period``.

        ``period`` is ``year``, ``month`` or ``day``, and must not change for a given ``path``.
        """
        partition_expr = period_label(utc_day(F.unix_millis("detected_at")), period)
        metadata_schema = (
            "detected_at timestamp, deliveries bigint, first_landed_at timestamp"
        )
        schema = f"{to_ddl(DETECTIONS)}, {metadata_schema}"
        self.table = PartitionedTable(
            spark, f"{path}/observations", partition_expr, schema
        )
        ledger_schema = "detection_id bigint, content bigint, detected_at timestamp"
        self.ledger = CompactingTable(
            spark, f"{path}/ledger", partition_expr, ledger_schema
        )

    def read(self) -> DataFrame:
        """Return the current observations."""
        return self.table.read()

    def merge(self, detections: DataFrame) -> UpsertResult:
        """Upsert ``detections``, inserting new observations and updating existing ones."""
        version = self.table.next_version()
        partition_expr = self.table.partition
        validated = with_detection_verdict(detections.select(*DETECTIONS))
        is_valid = F.expr("verdict = 'ok'")
        partition_counts = dict(
            validated.groupBy(F.when(is_valid, partition_expr)).count().collect()
        )
        rejected_count = partition_counts.pop(None, 0)

        valid_df = validated.filter(is_valid).withColumn(
            "content", row_hash(*DETECTIONS)
        )
        processed = self.ledger.read(before=version, only=partition_counts)
        new_deliveries = materialize(
            valid_df.join(processed, ["detection_id", "content"], "left_anti")
        )
        # The ledger is written first, but takes effect only once the table commits this version.
        self.ledger.write(new_deliveries.select(*processed.columns), version)

        incoming = new_deliveries.drop("verdict", "content").selectExpr(
            "*",
            "1L AS deliveries",
            "landed_at AS first_landed_at",
            "false AS was_stored",
        )
        existing = self.table.read(only=partition_counts).withColumn(
            "was_stored", F.lit(True)
        )
        metrics = Observation()
        merged = get_latest_deliveries(
            incoming.unionByName(existing),
            deliveries=F.sum("deliveries"),
            first_landed_at=F.min("first_landed_at"),
            was_stored=F.expr("max(was_stored)"),
            has_news=F.expr("max(NOT was_stored)"),
        ).observe(
            metrics,
            F.expr("count_if(NOT was_stored) AS inserted"),
            F.expr("count_if(was_stored AND has_news) AS updated"),
        )
        self.table.write(merged.drop("was_stored", "has_news"), version)
        result = UpsertResult(rejected=rejected_count, **metrics.get)
        log.info("Merged deliveries into %s: %s", self.table.path, result)
        return result
