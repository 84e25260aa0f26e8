"""Clean run logs and reconcile them with the thumbnails on disk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import with_column_once
from emberline.functions.names import (
    is_thumbnail,
    split_source,
    thumbnail_index,
    thumbnail_rank,
)
from emberline.functions.times import iso_to_epoch_millis, utc_day
from emberline.operators.detections import filter_usable_detections

# Join keys between a log row and its image. File names are not unique across runs.
IMAGE_KEYS = ["run_id", "thumbnail_file"]


def with_log_time(rows: DataFrame, time_column: str = "firms_date") -> DataFrame:
    """Parse ``time_column`` into ``time_ms`` and ``day``; both are null for invalid timestamps."""
    with_time = with_column_once(rows, "time_ms", iso_to_epoch_millis(time_column))
    return with_time.withColumn("day", utc_day("time_ms"))


def filter_usable_rows(
    rows: DataFrame, *columns: str, time: str = "firms_date"
) -> DataFrame:
    """Keep log or dataset rows with valid coordinates and timestamps, selecting ``columns``, the
    coordinates, ``day`` and ``time_ms``."""
    return filter_usable_detections(with_log_time(rows, time), *columns)


def select_thumbnail_files(files: DataFrame) -> DataFrame:
    """Select the run id, name (as ``thumbnail_file``) and size of thumbnails in a file listing."""
    return files.filter(is_thumbnail()).selectExpr(
        "run_id", "file_name AS thumbnail_file", "size_bytes"
    )


def reconcile_thumbnails(log: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the log rows whose thumbnail exists in the same run's file listing."""
    return log.join(select_thumbnail_files(files), IMAGE_KEYS, "left_semi").select(
        *log.columns
    )


def label_sources(log: DataFrame) -> DataFrame:
    """Add ``firms_sensor`` and ``country``, parsed from each row's detection source."""
    return log.withColumns(split_source())


def find_pending_points(
    points: DataFrame, log: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the indexed points with no log row, including gaps between logged indices.

    Runs never write zero-padded indices, so file names containing one are ignored.
    """
    unpadded = log.filter(~F.col("thumbnail_file").rlike("^point_0[0-9]"))
    logged_points = (
        unpadded.select(*per, thumbnail_index().alias("point_idx")).dropna().distinct()
    )
    return points.join(logged_points, [*per, "point_idx"], "left_anti")


def _aggregate_by_file_name(log: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate ``log_rows``, thumbnail ``size_bytes`` and ``other_files`` by run and file name.

    Aggregating the union of both tables replaces a full outer join and combines duplicates before
    the shuffle.
    """
    log_entries = log.selectExpr(*IMAGE_KEYS, "1 AS log_rows")
    file_entries = files.select(
        "run_id",
        F.col("file_name").alias("thumbnail_file"),
        F.when(is_thumbnail(), F.col("size_bytes")).alias("size_bytes"),
        F.when(~is_thumbnail(), 1).alias("other_files"),
    )
    return (
        log_entries.unionByName(file_entries, allowMissingColumns=True)
        .groupBy(*IMAGE_KEYS)
        .agg(
            F.count("log_rows").alias("log_rows"),
            F.max("size_bytes").alias("size_bytes"),
            F.count("other_files").alias("other_files"),
        )
    )


def run_status_audit(runs: DataFrame, log: DataFrame, files: DataFrame) -> DataFrame:
    """Count, per run, the log rows retained by cleaning and the missing or unlogged files."""
    metrics = {
        "log_rows": "sum(log_rows)",
        "kept_rows": "sum(log_rows) FILTER (WHERE size_bytes IS NOT NULL)",
        "dropped_rows": "sum(log_rows) FILTER (WHERE size_bytes IS NULL)",
        "thumbnails": "count(size_bytes)",
        "thumbnail_bytes": "sum(size_bytes)",
        "unlogged_thumbnails": "count(size_bytes) FILTER (WHERE log_rows = 0)",
        "other_files": "sum(other_files)",
    }
    agg_exprs = (F.expr(sql).alias(name) for name, sql in metrics.items())
    run_metrics = _aggregate_by_file_name(log, files).groupBy("run_id").agg(*agg_exprs)
    audit = runs.select("run_id", "job_completed").join(run_metrics, "run_id", "left")
    return audit.fillna(0, subset=list(metrics))


def thumbnail_repair_list(log: DataFrame, files: DataFrame) -> DataFrame:
    """List thumbnails that are ``missing`` (logged, no file), ``empty`` or ``orphan`` (unlogged)."""
    problem = (
        F.when(F.expr("log_rows > 0 AND size_bytes IS NULL"), "missing")
        .when(F.expr("log_rows = 0 AND size_bytes IS NOT NULL"), "orphan")
        .when(F.expr("size_bytes = 0"), "empty")
    )
    return (
        _aggregate_by_file_name(
            log.dropna(subset="thumbnail_file"), files.filter(is_thumbnail())
        )
        .select(*IMAGE_KEYS, problem.alias("problem"), "log_rows", "size_bytes")
        .dropna(subset="problem")
    )


def get_latest_log_rows(log: DataFrame) -> DataFrame:
    """Return the latest row per run and thumbnail name, since its image overwrote earlier ones.

    Adds the row count as ``copies``, plus ``point_idx`` and ``image_rank`` parsed from the name.
    """
    value_columns = [
        name for name in log.columns if name not in (*IMAGE_KEYS, "log_id")
    ]
    return (
        log.dropna(subset="thumbnail_file")
        .groupBy(*IMAGE_KEYS)
        .agg(
            F.max_by(F.struct("log_id", *value_columns), "log_id").alias("last"),
            F.count("*").alias("copies"),
        )
        .select(*IMAGE_KEYS, "last.*", "copies")
        .withColumns({"point_idx": thumbnail_index(), "image_rank": thumbnail_rank()})
    )
