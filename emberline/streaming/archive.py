"""Streaming ingestion of yearly detection files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline.operators.archive import Archive, validate_files
from emberline.plans.archives import parse_readings
from emberline.schemas import ARCHIVE_READINGS, to_ddl
from emberline.session import materialize, run_concurrently, scratch_folder
from emberline.sources.archive import extract_file_name, scan_lines, split_headers
from emberline.sources.files import glob_escape
from emberline.sources.versioned import AppendTable
from emberline.streaming.feeds import StreamingJob, create_stream_reader


class ArchiveIngest(StreamingJob):
    """Appends the rows of each valid yearly file to ``detections``, exactly once.

    Files must be moved into the landing folder atomically. ``batch_bytes`` splits a backlog into
    micro-batches; omit it if inputs are folders of part files, which must be validated together.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        job_dir: str,
        batch_bytes: int | None = None,
    ) -> None:
        super().__init__(spark, job_dir)
        self.landing_dir = landing_dir
        self.batch_bytes = batch_bytes
        source_ddl = (
            "firms_sensor string, country string, file_year int, detection_id bigint"
        )
        self.detections = AppendTable(
            spark, f"{job_dir}/detections", f"{source_ddl}, {to_ddl(ARCHIVE_READINGS)}"
        )
        self.skipped = AppendTable(
            spark, f"{job_dir}/skipped", "file_name string, problem string"
        )

    def _writer(self) -> DataStreamWriter:
        lines = scan_lines(
            create_stream_reader(self.spark, self.batch_bytes), self.landing_dir
        )
        return lines.writeStream.foreachBatch(self._ingest)

    def _ingest(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark) as scratch_dir:
            self._append(*split_headers(batch_df, scratch_dir), batch_id)

    def _append(self, files: DataFrame, lines: DataFrame, batch_id: int) -> None:
        empty_files = self._names_in(lines.sparkSession, batch_id).join(
            files, "file_name", "left_anti"
        )
        archive = Archive(
            files.unionByName(empty_files, allowMissingColumns=True), lines
        )
        validated_files = materialize(validate_files(archive))
        skipped_files = validated_files.select("file_name", "problem").filter(
            F.isnotnull("problem")
        )
        run_concurrently(
            self.spark,
            lambda: self.detections.write(
                parse_readings(archive, validated_files), batch_id
            ),
            lambda: self.skipped.write(skipped_files, batch_id),
        )

    def _names_in(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read a batch's file names from the checkpoint, since empty files produce no rows."""
        source_log_glob = f"{glob_escape(self.progress_dir)}/sources/0/{{{batch_id},{batch_id}.compact}}"
        entries = spark.read.schema("path string, batchId bigint").json(source_log_glob)
        file_names = entries.filter(F.col("batchId") == batch_id).select(
            extract_file_name().alias("file_name")
        )
        return file_names.distinct()
