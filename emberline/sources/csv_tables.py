"""Read and write CSV tables: a single file, or a directory of part files that each have a header."""

from __future__ import annotations

import csv
import io
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.names import split_source
from emberline.operators.numbering import number_rows
from emberline.schemas import (
    DETECTION_CORE,
    DETECTIONS,
    FEATURES,
    COORDINATES,
    Schema,
    to_ddl,
)
from emberline.session import observe_row_count, run_concurrently
from emberline.sources.files import Storage, glob_escape
from emberline.sources.tables import create_literal_df

# A DataFrame, the path of a CSV or Parquet table, or (latitude, longitude) pairs.
LocationSource = DataFrame | str | Iterable[tuple[float, float]]

# Escape quotes inside a field by doubling them, as spreadsheets and pandas expect.
CSV_OPTIONS = {"header": True, "escape": '"'}

# A plain cast would also accept "12d", "0x1p3" and "inf" as numbers.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d+)?\s*\z"


def table_name(path: str) -> str:
    """Return the base name of a table's path, without ``.csv``."""
    return path.rstrip("/").rpartition("/")[2].replace(".csv", "")


def _write_parts(df: DataFrame, output_path: str, by: Sequence[str] = ()) -> int:
    df, get_row_count = observe_row_count(df)
    df.write.partitionBy(*by).csv(
        output_path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        **CSV_OPTIONS,
    )
    return get_row_count()


def write_csv(df: DataFrame, path: str, by: Sequence[str] = ()) -> int:
    """Write a CSV table, replacing any existing one, and return its row count."""
    with Storage(df.sparkSession).replacing(path) as target:
        return _write_parts(df, target, by)


def append_csv(df: DataFrame, path: str) -> int:
    """Append part files to a CSV table and return the number of rows added.

    The files are staged first, because appending in place would also commit any task output left
    behind by an earlier job that was killed.
    """
    storage = Storage(df.sparkSession)
    with storage.staging(storage.parent(path)) as staging:
        row_count = _write_parts(df, f"{staging}/parts")
        storage.add_parts(f"{staging}/parts", path)
    return row_count


def write_csv_per_key(
    df: DataFrame,
    key: str,
    folder: str,
    commit: Callable[[str, str], None],
    expected_values: Iterable[str] = (),
) -> int:
    """Write one CSV table per value of column ``key`` in one job and return the total row count.

    The tables are staged in ``folder``, and ``commit(value, table_path)`` must move each to its
    destination. Any of the ``expected_values`` with no rows gets a header-only table.
    """
    storage = Storage(df.sparkSession)
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.drop(key).columns)
    with storage.staging(folder) as staging:
        row_count = _write_parts(df, f"{staging}/parts", by=[key])
        table_paths = storage.partitions(f"{staging}/parts", key)
        for index, value in enumerate(set(expected_values) - set(table_paths)):
            table_paths[value] = f"{staging}/empty-{index}"
            storage.write_text(
                f"{table_paths[value]}/part-{uuid.uuid4()}.csv", header.getvalue()
            )
        for value, table_path in table_paths.items():
            commit(value, table_path)
    return row_count


def scan_csv(spark: SparkSession, *paths: str, multi_line: bool = False) -> DataFrame:
    """Read CSV tables with the same header as string columns. Unquoted empty fields become null.

    Quoted fields in part files may contain line breaks. For a single file this requires
    ``multi_line``, which makes the file unsplittable, so one task reads all of it.
    """
    return spark.read.csv(
        [glob_escape(path) for path in paths],
        multiLine=multi_line or not Storage(spark).is_file(paths[0]),
        nullValue="\0",
        **CSV_OPTIONS,
    )


def scan_grouped_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> list[DataFrame]:
    """Read tables whose columns may differ, with one scan for each distinct header."""
    paths_by_header = defaultdict(list)
    dfs = run_concurrently(spark, *(partial(scan_csv, spark, path) for path in paths))
    for path, df in zip(paths, dfs):
        paths_by_header[tuple(df.columns)].append(path)
    return [scan_csv(spark, *group_paths) for group_paths in paths_by_header.values()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def try_parse(text: Column, dtype: str) -> Column:
    """Cast a string column to ``dtype``, or null if invalid. Numbers must be in decimal notation."""
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    if dtype == "int":
        # Tools that represent missing values as NaN write integers as "930.0".
        return F.coalesce(
            text.try_cast(dtype), F.when(number % 1 == 0, number.try_cast(dtype))
        )
    return number if dtype == "double" else text.try_cast(dtype)


def cast_to_schema(
    raw_df: DataFrame, schema: Schema, required: Iterable[str] = ()
) -> DataFrame:
    """Cast columns to ``schema``. Missing optional columns become null; extra ones are unchanged."""
    input_cols = {name.lower() for name in raw_df.columns}
    if missing := [name for name in required if name not in input_cols]:
        raise ValueError(f"The CSV input lacks the columns {', '.join(missing)}")
    return raw_df.withColumns(
        {
            name: (
                try_parse(F.col(name), dtype)
                if name in input_cols
                else F.expr(f"CAST(NULL AS {dtype})")
            )
            for name, dtype in schema.items()
        }
    )


def with_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` as a row number in file order, unless the column already exists."""
    if output_col in df.columns:
        return df
    order_cols = ["_file", "_block", "_line"]
    indexed_df = df.selectExpr(
        "*",
        "_metadata.file_name AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _line",
    )
    return number_rows(indexed_df, output_col, order_cols).drop(*order_cols)


def scan_detections(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a detection table, preserving any extra columns.

    When missing, ``detection_id`` is the row's position in the file, and ``firms_sensor``,
    ``country`` and ``detecion_source`` are derived from the file name, e.g. ``modis_Kembara.csv``.
    """
    raw_df = with_file_order(
        scan_csv(spark, path, multi_line=multi_line), "detection_id"
    )
    if not {"firms_sensor", "country"} <= set(raw_df.columns):
        source_name = F.lit(table_name(path))
        defaults = {"detecion_source": source_name, **split_source(source_name)}
        raw_df = raw_df.withColumns(
            {k: v for k, v in defaults.items() if k not in raw_df.columns}
        )
    return cast_to_schema(raw_df, DETECTIONS, required=DETECTION_CORE)


def scan_features(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a merged dataset. A missing ``row_order`` defaults to the row's position in the file."""
    raw_df = with_file_order(scan_csv(spark, path, multi_line=multi_line), "row_order")
    return cast_to_schema(
        raw_df, FEATURES, required=("latitude", "longitude", "firms_date")
    )


def scan_locations(spark: SparkSession, locations: LocationSource) -> DataFrame:
    """Load any ``LocationSource`` as a DataFrame of ``latitude`` and ``longitude``."""
    if isinstance(locations, str) and locations.rstrip("/").lower().endswith(".csv"):
        locations = cast_to_schema(
            scan_csv(spark, locations), COORDINATES, required=COORDINATES
        )
    elif isinstance(locations, str):
        locations = spark.read.parquet(locations)
    elif not isinstance(locations, DataFrame):
        locations = create_literal_df(spark, list(locations), to_ddl(COORDINATES))
    return locations.select(
        *(F.col(name).cast(dtype) for name, dtype in COORDINATES.items())
    )
