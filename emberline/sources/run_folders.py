"""Read and write run folders, each with a config, a log, thumbnails and a completion marker."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.names import is_thumbnail
from emberline.functions.numbers import replace_nan_with_null
from emberline.kernels.folders import MANIFEST_NAME, SharedFolder
from emberline.schemas import LOG, to_ddl
from emberline.session import run_concurrently
from emberline.sources.csv_tables import (
    CSV_OPTIONS,
    append_csv,
    union_by_name,
    write_csv_per_key,
)
from emberline.sources.files import Storage, decoded, glob_escape
from emberline.sources.images import with_file_metadata, repartition_files
from emberline.sources.tables import create_literal_df, write_table

# File names of the config, completion marker and log within a run folder.
CONFIG_NAME = "config.json"
MARKER_NAME = "job_completed"
LOG_NAME = "firms_features.csv"

# Spark appends by adding part files to a folder, so appends to a single-file log go here instead.
RESUMED_LOG_NAME = "firms_features.resumed.csv"

# Marks a manifest as complete: it predates the first image or was backfilled from a listing.
_MANIFEST_COMPLETE_MARKER = f"{MANIFEST_NAME}/_whole"

# Up to this many logs are written in one pass each, which avoids a shuffle and a sort.
SMALL_RUN_COUNT = 8

_LOG_GLOB = f"{{{LOG_NAME},{RESUMED_LOG_NAME}}}"
_REPLACED_PATH_PATTERN = r"_replaced/[^/]*$"
_LOG_SUFFIX_PATTERN = rf"/(_replaced/[0-9_]*)?({LOG_NAME}|{RESUMED_LOG_NAME})(/[^/]*)?$"


class RunFolder:
    """The output folder of a single matching run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.storage = Storage(spark)

    def saved_config(self) -> str | None:
        """Return the saved config as text, or ``None`` if the run has not started."""
        return self.storage.read_text(f"{self.path}/{CONFIG_NAME}")

    def save_config(self, config_json: str) -> None:
        """Initialize the run by saving its config. Fails if the folder already contains a run."""
        if not self.storage.find(self.path, "*"):
            self.storage.write_text(f"{self.path}/{_MANIFEST_COMPLETE_MARKER}", "")
        self.storage.write_text(f"{self.path}/{CONFIG_NAME}", config_json)

    def is_complete(self) -> bool:
        return self.storage.exists(f"{self.path}/{MARKER_NAME}")

    def mark_complete(self) -> None:
        self.storage.write_text(f"{self.path}/{MARKER_NAME}", "")

    def log_folder(self) -> str:
        """Return the folder that new log part files are written to."""
        log_path = f"{self.path}/{LOG_NAME}"
        return (
            f"{self.path}/{RESUMED_LOG_NAME}"
            if self.storage.is_file(log_path)
            else log_path
        )

    def append_log(self, rows: DataFrame) -> int:
        """Append the log columns of ``rows`` as new part files and return the row count."""
        return append_csv(rows.select(*LOG), self.log_folder())

    def read_log(self) -> DataFrame:
        """Read the nine log columns. The result is empty if nothing has been logged."""
        return _scan_logs(self.spark, self.path, _LOG_GLOB).select(*LOG)

    def list_thumbnails(self) -> DataFrame:
        """Return the name, size and modification time of each thumbnail in this run."""
        parent, run_id = posixpath.split(self.storage.qualified(self.path))
        return (
            RunCollection(self.spark, parent).list_thumbnails([run_id]).drop("run_id")
        )


class RunCollection:
    """A parent folder of runs. In its DataFrames, ``run_id`` is the run's folder name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.storage = Storage(spark)

    def folder(self, run_id: str) -> RunFolder:
        return RunFolder(self.spark, f"{self.path}/{run_id}")

    def run_ids(self) -> list[str]:
        names = self.storage.find(self.path, "*", folders_only=True)
        return [name for name in names if not name.startswith(("_", "."))]

    def runs(self) -> DataFrame:
        """Return one row per run folder, with its ``config_json`` and ``job_completed`` flag."""
        completed_ids = set(self._having(MARKER_NAME))
        rows = [(run_id, run_id in completed_ids) for run_id in self.run_ids()]
        runs = create_literal_df(
            self.spark, rows, "run_id string, job_completed boolean"
        )
        if not self._having(CONFIG_NAME):
            return runs.selectExpr(
                "run_id", "string(NULL) AS config_json", "job_completed"
            )
        raw_configs = self.spark.read.text(
            f"{glob_escape(self.path)}/*/{CONFIG_NAME}", wholetext=True
        )
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        configs = raw_configs.select(decoded(folder), "value").toDF(
            "run_id", "config_json"
        )
        return runs.join(configs, "run_id", "left").select(
            *configs.columns, "job_completed"
        )

    def _having(self, name: str) -> list[str]:
        return [
            path.split("/")[0] for path in self.storage.find(self.path, f"*/{name}")
        ]

    def logs(
        self, run_ids: Iterable[str] | None = None, ordered: bool = False
    ) -> DataFrame:
        """Read the logs of the given runs (default: all), skipping runs without a log.

        If ``ordered`` is set, include a ``log_id`` column that sorts rows in append order.
        """
        selected_ids = set(self.run_ids() if run_ids is None else run_ids)
        logs_df = _scan_logs(self.spark, self.path, f"*/{_LOG_GLOB}", selected_ids)
        return logs_df if ordered else logs_df.drop("log_id")

    def files(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """List the top-level files of the given runs (default: all), including empty files.

        Each row has a file's name, size and modification time. Listing runs on the executors
        because the full thumbnail listing would not fit on one machine.
        """
        root = self.storage.qualified(self.path)
        column_names = ("file_name", "size_bytes", "modified_at")

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run_id in (
                name for batch in batches for name in batch["run_id"].to_pylist()
            ):
                files = SharedFolder(f"{root}/{run_id}").files()
                while page := list(islice(files, 10_000)):
                    columns = dict(zip(column_names, zip(*page)))
                    yield pa.record_batch({"run_id": [run_id] * len(page), **columns})

        selected_ids = self.run_ids() if run_ids is None else run_ids
        folders = create_literal_df(
            self.spark, [(name,) for name in selected_ids], "run_id string"
        )
        schema = (
            "run_id string, file_name string, size_bytes bigint, modified_at bigint"
        )
        listing = folders.mapInArrow(list_folders, schema)
        return listing.withColumn("modified_at", F.timestamp_micros("modified_at"))

    def list_thumbnails(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """Return current file metadata for the thumbnails of the given runs (default: all).

        A folder listing cannot be split across tasks, so runs with a complete manifest are not
        listed. Instead, the files named in the manifest and log are looked up in parallel. This
        detects deleted and modified images and misses only unlogged ones that were added manually.
        """
        selected_ids = set(self.run_ids() if run_ids is None else run_ids)
        indexed_ids = selected_ids & set(self._having(_MANIFEST_COMPLETE_MARKER))
        listings = (
            [self.files(sorted(selected_ids - indexed_ids))]
            if selected_ids - indexed_ids or not selected_ids
            else []
        )
        if indexed_ids:
            logged_files = self.logs(indexed_ids).select("run_id", "thumbnail_file")
            candidates = (
                self.manifests(indexed_ids)
                .drop("size_bytes")
                .union(logged_files)
                .filter(is_thumbnail())
            )
            files = with_file_metadata(
                repartition_files(candidates),
                self.path,
                F.concat_ws("/", *candidates.columns),
            )
            listings.append(files.dropna(subset="size_bytes"))
        return union_by_name(listings).filter(is_thumbnail())

    def manifests(self, run_ids: Iterable[str]) -> DataFrame:
        """Read the runs' manifests: one ``file_name`` and ``size_bytes`` entry per image write."""
        paths = [
            glob_escape(f"{self.path}/{run_id}/{MANIFEST_NAME}") for run_id in run_ids
        ]
        entries = self.spark.read.schema("file_name string, size_bytes bigint").parquet(
            *paths
        )
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 1
        )
        return entries.select(decoded(folder).alias("run_id"), "*")

    def record_manifests(self, run_ids: Iterable[str] | None = None) -> int:
        """Backfill manifests from a folder listing and return the number of thumbnails added.

        Later lookups within each run can then be parallelized. Defaults to runs without a complete
        manifest, such as those from another tool; pass a run ID to pick up manually added images.
        A manifest takes effect only once complete, so an interrupted call is safe to retry.
        """
        indexed_ids = set(self._having(_MANIFEST_COMPLETE_MARKER))
        selected_ids = (
            set(self.run_ids()) - indexed_ids if run_ids is None else set(run_ids)
        )
        if not selected_ids:
            return 0
        entries = (
            self.files(sorted(selected_ids)).filter(is_thumbnail()).drop("modified_at")
        )
        if ids_with_manifest := selected_ids & set(self._having(MANIFEST_NAME)):
            entries = entries.join(
                self.manifests(ids_with_manifest).hint("merge"),
                entries.columns,
                "left_anti",
            )
        with self.storage.staging(self.path) as staging:
            added_count = write_table(entries, f"{staging}/entries", by=["run_id"])
            for run_id, parts_dir in self.storage.partitions(
                f"{staging}/entries", "run_id"
            ).items():
                self.storage.add_parts(
                    parts_dir, f"{self.path}/{run_id}/{MANIFEST_NAME}"
                )
        for run_id in selected_ids - indexed_ids:
            self.storage.write_text(
                f"{self.path}/{run_id}/{_MANIFEST_COMPLETE_MARKER}", ""
            )
        return added_count

    def append_logs(
        self,
        rows: DataFrame,
        run_ids: Iterable[str] = (),
        is_materialized: bool = False,
    ) -> int:
        """Append each row to the log for its ``run_id`` and return the total row count.

        Every run in ``run_ids`` gets a log, even if it is header-only. The write uses a single job,
        unless the input ``is_materialized`` and has few runs, in which case it is read once per run.
        """

        def append_run_log(run_id: str) -> int:
            return self.folder(run_id).append_log(
                rows.filter(F.col("run_id") == run_id)
            )

        selected_ids = set(run_ids)
        if is_materialized:
            selected_ids |= {
                run_id
                for (run_id,) in rows.select("run_id")
                .distinct()
                .take(SMALL_RUN_COUNT + 1)
            }
            if len(selected_ids) <= SMALL_RUN_COUNT:
                return sum(
                    run_concurrently(
                        self.spark,
                        *(partial(append_run_log, run_id) for run_id in selected_ids),
                    )
                )
        rebalanced = rows.select("run_id", *LOG).hint("rebalance", "run_id")
        return write_csv_per_key(
            rebalanced, "run_id", self.path, self._add_parts, selected_ids
        )

    def _add_parts(self, run_id: str, parts_dir: str) -> None:
        self.storage.add_parts(parts_dir, self.folder(run_id).log_folder())

    def restore(self, runs: DataFrame, logs_df: DataFrame) -> None:
        """Rebuild the folders for ``runs`` from their config and log tables."""
        self.append_logs(logs_df.join(runs, "run_id", "left_semi"))
        for run in runs.select(
            "run_id", "config_json", "job_completed"
        ).toLocalIterator():
            folder = self.folder(str(run.run_id))
            self.storage.make_folder(folder.path)
            if run.config_json is not None:
                folder.save_config(run.config_json)
            if run.job_completed:
                folder.mark_complete()


def _scan_logs(
    spark: SparkSession, root: str, pattern: str, run_ids: Collection[str] | None = None
) -> DataFrame:
    """Read logs. Only part files allow multiline fields, as single files are split across tasks."""
    storage = Storage(spark)
    backup_pattern = pattern.replace(_LOG_GLOB, f"_replaced/*[0-9]_{LOG_NAME}")
    # Fall back to the backup log if an update was killed between its two renames.
    resolved_paths = {
        re.sub(_REPLACED_PATH_PATTERN, LOG_NAME, path): path
        for path in storage.find(root, backup_pattern)
    }
    resolved_paths |= {path: path for path in storage.find(root, pattern)}
    log_paths = [
        path
        for path in resolved_paths.values()
        if run_ids is None or path.split("/")[0] in run_ids
    ]
    multipart_paths = {
        p
        for glob in (pattern, backup_pattern)
        for p in storage.find(root, glob, folders_only=True)
    }
    run_path = F.regexp_replace("_metadata.file_path", _LOG_SUFFIX_PATTERN, "")
    run_id = decoded(F.substring_index(run_path, "/", -1)).alias("run_id")
    modified_at = F.unix_micros("_metadata.file_modification_time")
    log_id = F.array(
        modified_at, "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    scans = [
        create_literal_df(
            spark, [], f"run_id string, {to_ddl(LOG)}, log_id array<bigint>"
        )
    ]
    for is_multipart in (True, False):
        if paths := [
            glob_escape(f"{root}/{path}")
            for path in log_paths
            if (path in multipart_paths) == is_multipart
        ]:
            df = spark.read.csv(
                paths, schema=to_ddl(LOG), multiLine=is_multipart, **CSV_OPTIONS
            )
            scans.append(df.select(run_id, "*", log_id.alias("log_id")))
    return replace_nan_with_null(union_by_name(scans))
