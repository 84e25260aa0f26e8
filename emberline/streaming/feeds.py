"""File-based streaming sources (feeds), the base streaming job and replay utilities."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from emberline.sources.files import Storage, glob_escape

DEFAULT_DELIVERIES = 3

# A backlog is processed in micro-batches of about this size, oldest files first.
BATCH_BYTES = 32 << 30

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def create_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Create a recursive file stream reader that processes each file once, regardless of age."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="3650000d")
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subfolders."""
    return (
        create_stream_reader(spark, batch_bytes)
        .schema(schema)
        .parquet(glob_escape(folder))
    )


class StreamingJob(ABC):
    """Base class for jobs that store their checkpoint, state and tables in ``job_dir``."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.job_dir = job_dir
        self.progress_dir = f"{job_dir}/progress"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, process all available data, and stop.

        Pass a trigger interval as ``every``, such as "5 minutes", to keep the query running.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer().option("checkpointLocation", self.progress_dir)
        with _default_state_partitions(self.spark):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the job's stream writer with its sink configured."""


@contextmanager
def _default_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Default to one state partition per core at query start, unless shuffle partitions are set.

    Adaptive execution cannot repartition state, so Spark's default of 200 rarely fits a cluster.
    """
    configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    if configured_partitions is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if configured_partitions is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS)


def batch_days_filter(batch_df: DataFrame) -> Column:
    """Build a filter for the ``day`` values in ``batch_df`` that can be pushed down to Parquet."""
    days = ", ".join(
        f"DATE '{row.day}'" for row in batch_df.select("day").distinct().collect()
    )
    return F.expr(f"day IN ({days})" if days else "false")


def delivery_number(
    df: DataFrame, arrival: Column, deliveries: int = DEFAULT_DELIVERIES
) -> Column:
    """Bucket rows by numeric ``arrival`` into deliveries of roughly equal size, numbered from 0.

    Rows with the same ``arrival`` value are assigned to the same delivery.
    """
    quantiles = [i / deliveries for i in range(1, deliveries)]
    boundaries = (
        df.select(F.percentile_approx(arrival, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return sum(
        ((arrival > boundary).cast("int") for boundary in boundaries or ()), F.lit(0)
    )


class Replay:
    """Replays historical data into a watched folder to backfill or test a job."""

    def __init__(
        self, spark: SparkSession, folder: str, deliveries: int = DEFAULT_DELIVERIES
    ) -> None:
        self.spark = spark
        self.deliveries = deliveries
        self.storage = Storage(spark)
        self.watched = f"{folder}/watched"
        self.waiting = f"{folder}/waiting"
        self.storage.make_folder(self.watched)

    def waiting_folder(self, delivery_id: int) -> str:
        """Return the staging folder for a delivery."""
        return f"{self.waiting}/delivery={delivery_id}"

    def feed(self, df: DataFrame, arrival: Column) -> DataFrame:
        """Stage ``df`` as deliveries in ``arrival`` order and return the stream that reads them."""
        bucketed_df = df.withColumn(
            "delivery", delivery_number(df, arrival, self.deliveries)
        )
        bucketed_df.write.partitionBy("delivery").parquet(self.waiting)
        # Files within a delivery are unordered, so they must be read in a single micro-batch.
        return read_parquet_stream(
            self.spark, self.watched, df.schema, batch_bytes=None
        )

    def deliver(self, delivery_id: int) -> None:
        """Atomically move a delivery's files into the watched folder."""
        if self.storage.exists(self.waiting_folder(delivery_id)):
            self.storage.move(
                self.waiting_folder(delivery_id),
                f"{self.watched}/delivery-{delivery_id}",
            )


def run_replays(job: StreamingJob, *replays: Replay) -> list[StreamingQuery]:
    """Run a job after each delivery, as a scheduler would, and return the finished queries."""
    queries = []
    for delivery_id in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            replay.deliver(delivery_id)
        queries.append(job.start())
        queries[-1].awaitTermination()
    return queries
