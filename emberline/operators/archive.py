"""Validation, parsing and profiling of the raw yearly detection files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import ColumnOrName, all_of
from emberline.profiles import ALL_INSTRUMENTS, SENSOR_CODES, find_instruments
from emberline.schemas import DETECTION_CORE
from emberline.session import materialize_lookup, materialize

LAST_YEAR = 2024

# The year in the name distinguishes downloads from merged output, which must never be re-ingested.
YEARLY_NAME_PATTERN = rf"^({'|'.join(SENSOR_CODES)})_([0-9]{{4}})_(.+)\.csv$"

YEARLY_FILE_KEYS = ["firms_sensor", "country", "file_year"]


class Archive(NamedTuple):
    """``files`` (file_id, file_name, header_line) and the ``lines`` after their headers (file_id,
    line_id, line_text). Fields are comma-separated and never quoted."""

    files: DataFrame
    lines: DataFrame

    def records(self) -> DataFrame:
        """Return the non-blank lines, split into ``fields``."""
        non_blank = self.lines.filter("trim(line_text) <> ''")
        return non_blank.selectExpr(
            "file_id", "line_id", "split(line_text, ',') AS fields"
        )


def parse_yearly_file_name(file_name: ColumnOrName = "file_name") -> dict[str, Column]:
    """Extract the sensor, country and year from a yearly file name; nulls for any other name."""
    sensor, year, country = (
        F.nullif(F.regexp_extract(file_name, YEARLY_NAME_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    return {"firms_sensor": sensor, "country": country, "file_year": year.cast("int")}


def validate_files(archive: Archive) -> DataFrame:
    """Add each file's parsed name parts, ``header``, ``row_count`` and ``problem``: the reason
    the whole file must be skipped, or null if it is valid."""
    file_stats = (
        archive.records()
        .groupBy("file_id")
        .agg(F.expr("count(*) AS row_count"), F.expr("max(size(fields)) AS widest"))
    )
    problem = (
        F.when(F.isnull("firms_sensor"), "not a yearly file")
        .when(F.expr("coalesce(header_line, '') = ''"), "no header")
        .when(
            ~all_of(F.array_contains("header", name) for name in DETECTION_CORE),
            "lacks columns",
        )
        .when(F.expr("widest > size(header)"), "line wider than header")
    )
    return (
        archive.files.join(file_stats, "file_id", "left")
        .withColumns(
            {**parse_yearly_file_name(), "header": F.split("header_line", ",")}
        )
        .withColumns(
            {"row_count": F.expr("coalesce(row_count, 0)"), "problem": problem}
        )
        .drop("header_line", "widest")
    )


def union_archives(
    archive: Archive, validated: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Union the records of the readable ``validated`` files, aligned by each file's own header.

    ``columns`` maps output names to exact header names; a missing or empty field is null.
    ``detection_id`` orders the rows of a sensor and country by year, then line.
    """
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in columns.values())
    )
    files = validated.filter("problem IS NULL").select(
        "file_id", *YEARLY_FILE_KEYS, positions.alias("places")
    )
    fields = (
        F.expr(f"nullif(get(fields, places[{index}] - 1), '')").alias(name)
        for index, name in enumerate(columns)
    )
    detection_id = F.expr("file_year * 100000000000000 + line_id AS detection_id")
    records = archive.records().join(materialize_lookup(files), "file_id")
    return records.select(*YEARLY_FILE_KEYS, detection_id, *fields)


def disambiguate_column_names(columns: Sequence[str]) -> dict[str, str]:
    """Map case-insensitively unique output names to the required columns, then ``columns``."""
    used_names = {"", "source", "detection_id", *YEARLY_FILE_KEYS}
    mapping = {}
    for column in dict.fromkeys([*DETECTION_CORE, *columns]):
        name = column
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        mapping[name] = column
    return mapping


def archive_coverage(
    archive: Archive, instrument: str = ALL_INSTRUMENTS, last_year: int = LAST_YEAR
) -> DataFrame:
    """Report the ``status`` and ``row_count`` of each file expected for the archive's countries."""
    first_years = ", ".join(
        f"'{i.code}', {i.first_year}" for i in find_instruments(instrument)
    )
    expected = (
        archive.files.select(parse_yearly_file_name()["country"].alias("country"))
        .dropna()
        .distinct()
        .selectExpr(
            "country", f"explode(map({first_years})) AS (firms_sensor, first_year)"
        )
        .filter(F.col("first_year") <= last_year)
        .withColumn("file_year", F.explode(F.sequence("first_year", F.lit(last_year))))
    )
    actual = (
        validate_files(archive)
        .groupBy(*YEARLY_FILE_KEYS)
        .agg(
            F.count("*").alias("files"),
            F.expr("sum(row_count) FILTER (WHERE problem IS NULL) AS rows"),
        )
    )
    status = (
        F.when(F.isnull("files"), "missing")
        .when(F.isnull("rows"), "unreadable")
        .when(F.col("rows") == 0, "empty")
        .otherwise("present")
    )
    return expected.join(actual, YEARLY_FILE_KEYS, "left").select(
        "country",
        "firms_sensor",
        "file_year",
        status.alias("status"),
        F.expr("coalesce(rows, 0) AS row_count"),
    )


def archive_schema_drift(archive: Archive) -> DataFrame:
    """Report each column's presence, positions and non-empty count in readable files, by sensor."""
    files = materialize(validate_files(archive).filter("problem IS NULL"))
    non_empty_counts = (
        archive.records()
        .selectExpr("file_id", "posexplode(fields) AS (position, field)")
        .filter("field <> ''")
        .groupBy("file_id", "position")
        .count()
    )
    column_stats = (
        files.selectExpr("*", "posexplode(header) AS (position, column_name)")
        .filter("array_position(header, column_name) = position + 1")
        .join(non_empty_counts, ["file_id", "position"], "left")
        .groupBy("firms_sensor", "column_name")
        .agg(
            F.count("*").alias("files_with"),
            F.min("file_year").alias("first_year"),
            F.max("file_year").alias("last_year"),
            F.count_distinct("position").alias("positions"),
            F.expr("sum(coalesce(count, 0)) AS filled_values"),
        )
    )
    return column_stats.join(
        files.groupBy("firms_sensor").count(), "firms_sensor"
    ).selectExpr(
        "firms_sensor",
        "column_name",
        "files_with",
        "count - files_with AS files_without",
        "first_year",
        "last_year",
        "positions",
        "filled_values",
    )
