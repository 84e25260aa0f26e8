"""Spark session setup and helpers for materializing intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emberline.sources.files import Storage

# Maximum row count for broadcasting a lookup table, equivalent to tens of megabytes.
BROADCAST_ROWS = 300_000

# Config key for the directory where the built-in queries write runs, reports and models.
OUTPUT_DIR = "spark.emberline.output.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split join partitions skewed by a very large fire or scene, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep streaming state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One job exceeds the default cache of 100 classes, so a stream would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "emberline",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``SESSION_DEFAULTS`` and any overrides in ``conf``."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out. It gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="emberline-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's ``OUTPUT_DIR``, or the shared directory if unset."""
    return _unique_path(
        spark.conf.get(OUTPUT_DIR, None) or get_shared_folder(spark), prefix
    )


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a shared scratch directory and deletes it on exit."""
    return Storage(spark).staging(get_shared_folder(spark))


def materialize_parquet(
    df: DataFrame, prefix: str, by: Sequence[str] = (), scratch: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet partitioned on ``by``, for column and partition pruning.

    The files last as long as ``scratch`` if given, otherwise as long as the shared directory.
    """
    spark = df.sparkSession
    path = _unique_path(scratch or get_shared_folder(spark), prefix)
    df.write.parquet(path, partitionBy=list(by))
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed ``df`` and a function that gets its row count after it is written."""
    observation = Observation()
    return (
        df.observe(observation, F.expr("count(*) AS rows")),
        lambda: observation.get["rows"],
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    observed_df, get_row_count = observe_row_count(df)
    return materialize(observed_df), get_row_count()


def materialize_lookup(df: DataFrame, free_text: str | None = None) -> DataFrame:
    """Materialize a narrow lookup table and mark it for broadcast if it is small enough.

    If ``free_text`` names a column, every 100 bytes in it count as one extra row.
    """
    if free_text is None:
        return broadcast_if_small(*materialize_with_count(df))
    observation = Observation()
    size = F.expr(f"count(*) + nvl(sum(octet_length({free_text})), 0) div 100 AS rows")
    return broadcast_if_small(
        materialize(df.observe(observation, size)), observation.get["rows"]
    )


def is_broadcastable(rows: int) -> bool:
    """Return whether a narrow table with this row count is within the broadcast threshold."""
    return rows <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join if ``rows`` is within the threshold, otherwise a sort-merge join."""
    return F.broadcast(df) if is_broadcastable(rows) else df.hint("merge")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
