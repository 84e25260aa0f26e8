"""Write, read and move image files on executors, using file names from a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from emberline.kernels.folders import ImageFolder, SharedFolder
from emberline.kernels.image_checks import judge_image
from emberline.sources.files import Storage


def write_images(images: DataFrame, folder: str, file_name: Column) -> DataFrame:
    """Atomically write each ``png`` to ``file_name`` in ``folder`` when the result is evaluated.

    The result replaces the ``png`` column with a ``written`` success flag.
    """
    root = Storage(images.sparkSession).qualified(folder)

    def write_batch(names: pa.Array, contents: pa.Array) -> pa.Array:
        target = ImageFolder(root)
        written = list(map(target.try_write, names.to_pylist(), contents.to_pylist()))
        target.record()
        return pa.array(written, pa.bool_())

    is_written = F.arrow_udf(write_batch, "boolean").asNondeterministic()(
        file_name, "png"
    )
    return images.withColumn("written", is_written).drop("png")


def repartition_files(df: DataFrame) -> DataFrame:
    """Deduplicate and spread rows over all shuffle partitions, as each is small but expensive."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *df.columns).distinct()


def with_file_metadata(rows: DataFrame, folder: str, file_name: Column) -> DataFrame:
    """Add ``size_bytes`` and ``modified_at`` for each row's file, or null if it is missing."""
    metadata_df = _map_files(
        rows, folder, file_name, SharedFolder.describe, "size_bytes long, micros long"
    )
    return metadata_df.withColumn("modified_at", F.timestamp_micros("micros")).drop(
        "micros"
    )


def validate_image_files(rows: DataFrame, folder: str, file_name: Column) -> DataFrame:
    """Validate each file's contents, adding a ``status`` and, if valid, a ``fingerprint``."""

    def validate_file(source: SharedFolder, name: str) -> tuple[str, str | None]:
        return judge_image(source.read(name))

    return _map_files(
        rows, folder, file_name, validate_file, "status string, fingerprint string"
    )


def set_aside_files(
    rows: DataFrame, folder: str, file_name: Column, subdir: str
) -> None:
    """Move each row's file, if it still exists, to ``subdir`` under ``folder``."""

    def move(source: SharedFolder, name: str) -> tuple[bool]:
        return (source.set_aside(name, subdir),)

    _map_files(rows, folder, file_name, move, "moved boolean").write.format(
        "noop"
    ).mode("append").save()


def _map_files(
    rows: DataFrame, folder: str, file_name: Column, func: Callable, schema: str
) -> DataFrame:
    """Add the ``schema`` columns from ``func(folder, name)``. Tasks process one file at a time."""
    root = Storage(rows.sparkSession).qualified(folder)
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        source = SharedFolder(root)
        for names in batches:
            yield pa.array(
                [func(source, name or "") for name in names.to_pylist()], arrow_type
            )

    result_col = F.arrow_udf(process_batches, schema).asNondeterministic()(file_name)
    return rows.withColumn("_file", result_col).select("*", "_file.*").drop("_file")
