"""DataFrame helpers shared by the LLM operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emberline.llm.kernels.texts import CHUNK_BYTES, chunk_batches
from emberline.session import materialize_with_count

# Maximum number of hot keys per join, which also caps the number of broadcast rows.
HOT_KEYS = 10_000

_ROWS_PER_TASK = 200_000

T = TypeVar("T")


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as a string, replacing null with empty and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid conflicts with other columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, overwriting any column of the same name."""
    struct_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def apply_text_kernel(
    kernel: Callable[..., Sequence],
    schema: str,
    text: Column,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` as an Arrow UDF and return a struct column.

    The kernel must return one array per field of ``schema``. Arrow batches are chunked by byte
    size, so the kernel's memory usage does not depend on row length.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_batches(
            map(pa.RecordBatch.from_struct_array, batches), "_0", chunk_bytes
        ):
            yield pa.StructArray.from_arrays(kernel(*chunk.columns), field_names)

    kernel_udf = F.arrow_udf(apply, schema)
    field_names = kernel_udf.returnType.names
    return kernel_udf(
        F.struct(
            *(column.alias(f"_{i}") for i, column in enumerate((text, *extra_cols)))
        )
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *settings: Any
) -> Callable[[], T]:
    """Broadcast fixed ``settings`` and return a getter that tasks call for ``factory(*settings)``.

    The object is built once per Python worker, so its tables and caches are reused across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"settings": settings})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["settings"])
        return state["built"]

    return get_or_create


def materialize_coalesced(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of narrow rows and coalesce its partitions based on row count."""
    materialized, num_rows = materialize_with_count(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return materialized.coalesce(max(parallelism, num_rows // _ROWS_PER_TASK))


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    max_hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Left join ``lookup_df`` on ``key``, adding its ``value`` as ``output_col`` (null if unmatched).

    ``lookup_df`` has one row per ``key``, which may be null, and a ``uses`` column counting the rows
    that reference it. Keys with over ``1 / max_hot_keys`` of all uses are hot, so there are fewer
    than ``max_hot_keys`` of them. To avoid skew, hot keys use a broadcast join and only the
    remaining rows are shuffled. ``df`` is scanned twice and should be cheap to read.
    """
    observation = Observation()
    lookup_df = materialize_coalesced(
        lookup_df.observe(observation, F.sum("uses").alias("uses"))
    )
    is_hot = F.col("uses") > (observation.get["uses"] or 0) // max_hot_keys
    key_col = unique_column_name(df, "key")
    columns = F.col("key").alias(key_col), F.col("value").alias(output_col)
    hot_lookup = lookup_df.filter(is_hot).select(*columns)
    join_condition = key.eqNullSafe(F.col(key_col))
    broadcast_joined = df.join(F.broadcast(hot_lookup), join_condition)
    shuffle_joined = df.join(
        F.broadcast(hot_lookup.select(key_col)), join_condition, "left_anti"
    ).join(
        lookup_df.filter(~is_hot).select(*columns).hint("merge"), join_condition, "left"
    )
    return broadcast_joined.union(shuffle_joined).drop(key_col)
