"""Consecutive row numbering that scales to large tables and skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.columns import ColumnOrName
from emberline.session import materialize_lookup, materialize

# Duplicates are numbered within buckets of this many positions.
_POSITION_BUCKET_SIZE = 1 << 20


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number, sorted by ``order_by`` within each non-null ``per`` group.

    ``row_number`` would sort each group in a single task. Range partitioning instead spreads a
    large group over many partitions, each offset by the group's row count in earlier partitions.
    Only those counts go through a window: one row per group and partition.
    """
    positioned = materialize(
        df.repartitionByRange(*per, *order_by)
        .sortWithinPartitions(*per, *order_by)
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS _position",
            "spark_partition_id() AS _slice",
            "true AS _whole",
        )
    )
    group_keys = list(per) or ["_whole"]
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_keys).orderBy("_slice")
    )
    offsets = (
        positioned.groupBy(*group_keys, "_slice")
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_position) + 1 AS _end"))
        .select(*group_keys, "_slice", (running_count - F.col("_end")).alias("_shift"))
    )
    return (
        positioned.join(materialize_lookup(offsets), [*group_keys, "_slice"])
        .withColumn(output_col, F.expr("_position + _shift"))
        .drop("_position", "_slice", "_whole", "_shift")
    )


def number_repeats(
    df: DataFrame, output_col: str, key: str, position_col: str
) -> DataFrame:
    """Add a zero-based row number per ``key``, sorted by the unique ``position_col``.

    Intended for keys that are mostly unique. Each window covers only one bucket of positions, so
    even a heavily skewed key is spread over many tasks. ``df`` is read twice.
    """
    group_keys = [key, "_stretch"]
    bucketed = df.withColumn(
        "_stretch", F.expr(f"{position_col} div {_POSITION_BUCKET_SIZE}")
    )
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("_stretch"))
    counts = (
        bucketed.groupBy(*group_keys)
        .count()
        .withColumn("_shift", running_count - F.col("count"))
    )
    offsets = counts.drop("count").filter("_shift > 0")
    row_in_bucket = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(position_col)
    )
    return (
        bucketed.join(offsets.hint("merge"), group_keys, "left")
        .withColumn(output_col, row_in_bucket - 1 + F.expr("nvl(_shift, 0)"))
        .drop("_stretch", "_shift")
    )
