"""Apply a NumPy kernel to many small groups in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from emberline.kernels.arrays import group_sizes, rebatch_by_group

GroupKernel = Callable[
    [pa.RecordBatch, np.ndarray], pa.RecordBatch | Iterator[pa.RecordBatch]
]


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: GroupKernel, schema: StructType | str
) -> DataFrame:
    """Repartition by non-null ``keys`` and call ``kernel(batch, group_sizes)`` on complete groups.

    Unlike ``applyInArrow``, this passes thousands of groups per call, reducing overhead when most
    groups are small. Each group is held in memory, so the caller must bound its size.
    """
    keys = list(keys)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, keys):
            result = kernel(batch, group_sizes(batch, keys))
            yield from [result] if isinstance(result, pa.RecordBatch) else result

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_kernel, schema)
    )


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns declared in ``columns_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
