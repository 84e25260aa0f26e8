"""Read and write the archive, a directory tree of downloaded yearly detection files.

Each file has its own column order and is validated as a whole, which Spark's CSV reader cannot do
in one scan. The files are therefore read as text lines and parsed with their own headers later.
Like any CSV table here, a file may also be a directory of part files that each have a header.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from emberline.kernels.folders import write_text_files
from emberline.operators.archive import Archive
from emberline.operators.numbering import number_rows
from emberline.session import (
    broadcast_if_small,
    materialize_lookup,
    materialize_with_count,
    run_concurrently,
    materialize_parquet,
)
from emberline.sources.files import Storage, decoded, glob_escape
from emberline.sources.tables import create_literal_df

# Files with more lines than this are split into part files so they can be written in parallel.
PART_LINES = 1_000_000

_PART_SUFFIX_PATTERN = r"(?<=\.csv)/part-[^/]*$"


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all lines under ``folder`` with their source ``path`` and ``block`` (split offset)."""
    raw_df = reader.option("recursiveFileLookup", True).text(glob_escape(folder))
    return raw_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def extract_file_name(path_col: str = "path") -> Column:
    """Extract the file name from a path, using the parent directory's name for a part file."""
    path_suffix = F.regexp_replace(
        F.substring_index(path_col, "/", -2), _PART_SUFFIX_PATTERN, ""
    )
    return decoded(F.substring_index(path_suffix, "/", -1))


def source_partition_id(file_name: Column) -> Column:
    """Return a partition ID shared by all yearly files of the same sensor and country."""
    return F.hash(F.regexp_replace(file_name, "_[0-9]{4}_", "_"))


def split_headers(raw_df: DataFrame, scratch: str | None = None) -> Archive:
    """Split the output of ``scan_lines`` into file headers and numbered data lines.

    The lines are materialized once and partitioned by ``shelf``, so filtering on it prunes other
    sources. If ``scratch`` is given, they are stored in that directory and deleted with it.
    """
    extra_cols = {
        "row": F.monotonically_increasing_id(),
        "shelf": source_partition_id(extract_file_name()),
    }
    raw_df = materialize_parquet(
        raw_df.withColumns(extra_cols), "lines", by=["shelf"], scratch=scratch
    )
    file_window = Window.partitionBy(F.regexp_replace("path", _PART_SUFFIX_PATTERN, ""))
    name_window = Window.partitionBy("file_name").orderBy("path", "block")
    blocks, block_count = materialize_with_count(
        raw_df.groupBy("path", "block")
        .agg(
            F.expr("min(row) AS first_row"),
            F.expr("count(*) AS lines"),
            F.expr("min_by(line_text, row) AS first_line"),
        )
        .withColumn("file_name", extract_file_name())
        .withColumn("file_id", F.min("first_row").over(file_window))
        .withColumn("lines_before", F.sum("lines").over(name_window) - F.col("lines"))
    )
    files = (
        blocks.filter("block = 0")
        .groupBy("file_id", "file_name")
        .agg(F.expr("min_by(first_line, path) AS header_line"))
    )
    offsets = broadcast_if_small(blocks.drop("first_line", "file_name"), block_count)
    lines = (
        raw_df.join(offsets, ["path", "block"])
        .filter("block > 0 OR row > first_row")
        .selectExpr(
            "file_id", "lines_before + row - first_row AS line_id", "line_text", "shelf"
        )
    )
    return Archive(files, lines)


def list_archive(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct ``file_name`` values under ``folder`` without reading the files."""
    paths = {
        re.sub(_PART_SUFFIX_PATTERN, "", path)
        for path in scan_lines(spark.read, folder).inputFiles()
    }
    names = sorted({(path.rpartition("/")[2],) for path in paths})
    return create_literal_df(spark, names, "path string").select(
        extract_file_name().alias("file_name")
    )


def scan_archive(
    spark: SparkSession,
    folder: str,
    file_filter: Column | None = None,
    scratch: str | None = None,
) -> Archive:
    """Read only the files under ``folder`` whose ``file_name`` satisfies ``file_filter``."""
    file_filter = F.lit(True) if file_filter is None else file_filter
    raw_df = scan_lines(spark.read, folder).withColumn("file_name", extract_file_name())
    # Empty files produce no lines, so they only appear in the file listing.
    (files, lines), listing = run_concurrently(
        spark,
        lambda: split_headers(raw_df.filter(file_filter).drop("file_name"), scratch),
        lambda: list_archive(spark, folder).filter(file_filter),
    )
    return Archive(listing.join(files, "file_name", "left"), lines)


def write_archive(archive: Archive, folder: str, part_lines: int = PART_LINES) -> None:
    """Write the archive tables as files, each in the subdirectory given by its ``folder`` column."""
    line_counts = archive.lines.groupBy("file_id").count()
    copy_number = F.row_number().over(
        Window.partitionBy("folder", "file_name").orderBy("file_id")
    )
    duplicate_dir = F.when(copy_number > 1, F.expr("concat('copy-', file_id)"))
    header = F.expr(
        "if(header_line IS NULL AND count IS NULL, '', nvl(header_line, '') || '\n')"
    )
    files = materialize_lookup(
        archive.files.join(line_counts, "file_id", "left").select(
            "file_id",
            F.concat_ws("/", "folder", duplicate_dir, "file_name").alias("path"),
            header.alias("head"),
            "count",
        ),
        free_text="head",
    )
    lines = archive.lines.join(files, "file_id")
    is_large = F.col("count") > part_lines
    if not files.filter(is_large).isEmpty():
        numbered = number_rows(
            lines.filter(is_large), "number", ["line_id"], per=["file_id"]
        )
        part_path = F.expr(f"printf('%s/part-%019d', path, number div {part_lines})")
        lines = lines.filter(~is_large).unionByName(
            numbered.withColumn("path", part_path).drop("number")
        )
    lines = lines.selectExpr("path", "head", "line_id", "line_text || '\n' AS line")
    empty_files = files.filter("count IS NULL").selectExpr(
        "path", "head", "0L AS line_id", "'' AS line"
    )
    storage = Storage(archive.files.sparkSession)
    storage.make_folder(folder)
    write_partition = partial(write_text_files, folder=storage.qualified(folder))
    sorted_df = (
        lines.union(empty_files)
        .repartition("path")
        .sortWithinPartitions("path", "line_id")
    )
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
