"""Read and write the Parquet tables in a data folder."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.profiles import Satellite
from emberline.schemas import TABLES, to_ddl
from emberline.session import observe_row_count
from emberline.sources.files import Storage

# Satellite settings are inlined as literals in query plans, so their table must stay small.
MAX_SATELLITES = 256


def scan_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of the table ``name``."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``{data_dir}/{name}.parquet``."""
    return scan_parquet(spark, f"{data_dir}/{name}.parquet", name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str, by: Sequence[str] = ()) -> int:
    """Overwrite a Parquet table, partitioned on the ``by`` columns, and return its row count.

    Rebalancing writes one file per small partition and splits very large ones across tasks.
    """
    df, get_row_count = observe_row_count(df.hint("rebalance", *by) if by else df)
    with Storage(df.sparkSession).replacing(path) as target:
        df.write.parquet(target, partitionBy=list(by))
    return get_row_count()


def scan_scenes(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a nested scene catalog as ``parquet`` or ``json`` lines.

    By default, the format is inferred from the file extension.
    """
    if file_format is None:
        file_format = (
            "json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet"
        )
    if file_format not in ("parquet", "json"):
        raise ValueError(f"A scene catalog is parquet or json, not {file_format!r}")
    return spark.read.load(path, format=file_format, schema=to_ddl(TABLES["scenes"]))


def read_satellites(spark: SparkSession, data_dir: str) -> list[Satellite]:
    """Load satellite settings from the ``satellites`` table, sorted by name."""
    rows = read_table(spark, data_dir, "satellites").take(MAX_SATELLITES + 1)
    if len(rows) > MAX_SATELLITES:
        raise ValueError(f"The satellites table has more than {MAX_SATELLITES} rows")
    satellites = []
    for fields in (row.asDict() for row in rows):
        bands = {
            name: tuple(fields.pop(name)) for name in ("required_bands", "rgb_bands")
        }
        satellites.append(Satellite(name=fields.pop("satellite"), **bands, **fields))
    return sorted(satellites, key=lambda satellite: satellite.name)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
