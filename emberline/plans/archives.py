"""Jobs that merge yearly files into one detection table per sensor and country, then run matching."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emberline.functions.names import source_label, source_name, split_source
from emberline.operators.archive import (
    Archive,
    disambiguate_column_names,
    validate_files,
    union_archives,
    parse_yearly_file_name,
)
from emberline.operators.scene_join import explode_satellites
from emberline.plans.bulk_runs import RunReport, advance_runs
from emberline.plans.match_runs import select_work_columns
from emberline.profiles import ALL_INSTRUMENTS, Satellite, find_instruments
from emberline.schemas import ARCHIVE_READINGS, DETECTION_CORE, to_ddl
from emberline.session import materialize, run_concurrently, scratch_folder
from emberline.settings import MatchSettings
from emberline.sources.archive import (
    extract_file_name,
    scan_archive,
    scan_lines,
    source_partition_id,
)
from emberline.sources.csv_tables import (
    CSV_OPTIONS,
    scan_grouped_by_header,
    cast_to_schema,
    union_by_name,
    with_file_order,
    write_csv_per_key,
)
from emberline.sources.files import Storage, glob_escape
from emberline.sources.tables import create_literal_df

log = logging.getLogger(__name__)

_MERGED_SCHEMA = {
    "firms_sensor": "string",
    "country": "string",
    "file_year": "int",
    "detection_id": "bigint",
    **ARCHIVE_READINGS,
}


@dataclass(frozen=True)
class MergedArchive:
    """Merge result: the typed rows written, file and row counts, and the reason for each skipped file."""

    detections: DataFrame
    files: int
    rows: int
    skipped: dict[str, str]


def parse_readings(archive: Archive, validated_files: DataFrame) -> DataFrame:
    """Return the records of the readable files, with the standard reading columns parsed."""
    columns = {name: name for name in ARCHIVE_READINGS}
    return cast_to_schema(
        union_archives(archive, validated_files, columns), ARCHIVE_READINGS
    )


def merge_archives(
    spark: SparkSession,
    archive_dir: str,
    merged_dir: str,
    instrument: str = ALL_INSTRUMENTS,
    country: str | None = None,
    leave: Collection[str] = (),
) -> MergedArchive:
    """Write all rows and columns of each source's yearly files to ``{sensor}_{country}.csv``.

    Merging a source again overwrites its table; sources named in ``leave`` are not touched.
    Unreadable files are reported and skipped. Only yearly files are opened, so earlier
    output is never read, even if ``merged_dir`` is inside ``archive_dir``.
    """
    with scratch_folder(spark) as scratch_dir:
        file_filter = _build_file_filter(instrument, country, leave)
        return _merge(
            scan_archive(spark, archive_dir, file_filter, scratch_dir), merged_dir
        )


def _merge(archive: Archive, merged_dir: str) -> MergedArchive:
    spark = archive.lines.sparkSession
    validated_files = materialize(validate_files(archive))
    invalid_files = validated_files.dropna(subset="problem").select(
        "file_name", "problem"
    )
    skipped, sources = run_concurrently(
        spark, invalid_files.collect, _summarize_sources(validated_files).collect
    )
    for name, problem in sorted(skipped):
        log.warning("Skipped %s: %s", name, problem)
    sources_by_schema = defaultdict(list)
    for source in sorted(sources):
        sources_by_schema[frozenset(source.columns)].append(source)

    def commit_table(source: str, staging_path: str) -> None:
        Storage(spark).replace(staging_path, f"{merged_dir}/{source}.csv")

    def write_group(group: list[Row]) -> int:
        names = [row.source for row in group]
        partition_ids = [row.shelf for row in group]
        group_archive = archive._replace(
            lines=archive.lines.filter(F.col("shelf").isin(partition_ids))
        )
        group_files = validated_files.filter(source_name().isin(names))
        aligned = union_archives(
            group_archive, group_files, disambiguate_column_names(group[0].columns)
        )
        labelled = aligned.withColumn("source", source_name()).drop(
            "firms_sensor", "country"
        )
        return write_csv_per_key(labelled, "source", merged_dir, commit_table, names)

    row_count = sum(
        run_concurrently(
            spark,
            *(partial(write_group, group) for group in sources_by_schema.values()),
        )
    )
    file_count = sum(source.files for source in sources)
    log.info("Merged %d rows of %d files into %s", row_count, file_count, merged_dir)
    merged_dfs = (
        _read_merged_tables(spark, merged_dir, group)
        for group in sources_by_schema.values()
    )
    detections = union_by_name(
        [create_literal_df(spark, [], to_ddl(_MERGED_SCHEMA)), *merged_dfs]
    )
    return MergedArchive(detections, file_count, row_count, dict(skipped))


def _read_merged_tables(
    spark: SparkSession, merged_dir: str, sources: list[Row]
) -> DataFrame:
    """Load typed readings from the merged tables of sources that have the same columns."""
    names = disambiguate_column_names(sources[0].columns)
    fields = [
        StructField(name, StringType())
        for name in ("file_year", "detection_id", *names)
    ]
    paths = [glob_escape(f"{merged_dir}/{row.source}.csv") for row in sources]
    raw_df = spark.read.csv(paths, StructType(fields), **CSV_OPTIONS)
    source_columns = split_source(
        source_label(extract_file_name("_metadata.file_path"))
    )
    readings = {
        header: F.col(name)
        for name, header in names.items()
        if header in ARCHIVE_READINGS
    }
    aliased = (value.alias(name) for name, value in (source_columns | readings).items())
    return cast_to_schema(
        raw_df.select("file_year", "detection_id", *aliased), _MERGED_SCHEMA
    ).select(*_MERGED_SCHEMA)


def archive_fingerprints(
    spark: SparkSession,
    archive_dir: str,
    instrument: str = ALL_INSTRUMENTS,
    country: str | None = None,
) -> dict[str, str]:
    """Return a checksum per source, computed over every line of its yearly files."""
    lines = scan_lines(spark.read, archive_dir).withColumn(
        "file_name", extract_file_name()
    )
    checksum = F.sum(F.xxhash64("file_name", "line_text").cast("decimal(28)")).alias(
        "content"
    )
    files = (
        lines.filter(_build_file_filter(instrument, country, ()))
        .groupBy("file_name")
        .agg(checksum)
    )
    sources = files.withColumns(parse_yearly_file_name()).groupBy(source_name())
    return dict(sources.agg(F.sum("content").cast("string")).collect())


def _summarize_sources(validated_files: DataFrame) -> DataFrame:
    """Return each source's partition ID, readable file count, and columns in first-seen order."""
    headers = F.sort_array(F.collect_list(F.struct("file_name", "header")))["header"]
    return (
        validated_files.filter("problem IS NULL")
        .groupBy(
            source_name().alias("source"),
            source_partition_id(F.col("file_name")).alias("shelf"),
        )
        .agg(
            F.count("*").alias("files"),
            F.array_distinct(F.flatten(headers)).alias("columns"),
        )
    )


def _build_file_filter(
    instrument: str, country: str | None, leave: Collection[str]
) -> Column:
    """Build a name filter for the yearly files to merge. The scan applies it before opening a file."""
    name = F.col("file_name")
    codes = "|".join(sensor.code for sensor in find_instruments(instrument))
    country_pattern = ".+" if country is None else re.escape(country.replace(" ", "_"))
    merged_name = F.regexp_replace(name, "^([^_]+)_[0-9]{4}", "$1")
    is_excluded = merged_name.isin([f"{source}.csv" for source in leave])
    return name.rlike(rf"^({codes})_[0-9]{{4}}_{country_pattern}\.csv$") & ~is_excluded


def ensure_merged(
    spark: SparkSession,
    archive_dir: str,
    merged_dir: str,
    instrument: str = ALL_INSTRUMENTS,
    country: str | None = None,
) -> dict[str, str]:
    """Return the merged table path of each requested source, creating any missing tables first."""

    def list_merged_sources() -> list[str]:
        country_glob = (
            "*" if country is None else glob_escape(country.replace(" ", "_"))
        )
        patterns = (
            f"{sensor.code}_{country_glob}.csv"
            for sensor in find_instruments(instrument)
        )
        names = (
            name
            for pattern in patterns
            for name in Storage(spark).find(merged_dir, pattern)
        )
        return [name.removesuffix(".csv") for name in names]

    merge_archives(
        spark, archive_dir, merged_dir, instrument, country, leave=list_merged_sources()
    )
    return {source: f"{merged_dir}/{source}.csv" for source in list_merged_sources()}


def resolve_detections_path(
    spark: SparkSession,
    settings: MatchSettings,
    archive_dir: str | None,
    merged_dir: str,
) -> str:
    """Return a run's input path: its ``csv_path`` if set, otherwise the merged table for its
    instrument and country, which is built from ``archive_dir`` if missing."""
    if settings.csv_path:
        return settings.csv_path
    if not settings.country or settings.instrument in (None, ALL_INSTRUMENTS):
        raise ValueError(
            "A run needs a detection file, or else a country and one instrument"
        )
    (instrument,) = find_instruments(settings.instrument)
    path = f"{merged_dir}/{instrument.code}_{settings.country.replace(' ', '_')}.csv"
    if archive_dir and not Storage(spark).exists(path):
        merge_archives(
            spark, archive_dir, merged_dir, settings.instrument, settings.country
        )
    if not Storage(spark).exists(path):
        raise FileNotFoundError(
            f"There is no {path}, nor readable yearly files to make it from"
        )
    return path


def match_archive(
    archive_dir: str,
    scenes: DataFrame,
    output_dir: str,
    settings: MatchSettings = MatchSettings(),
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Start or resume a run for each sensor and country, and return the logged matches.

    The settings' ``instrument`` and ``country`` filter the sources. Merged tables are stored in
    ``{output_dir}/merged`` and reused; run folders are written to ``{output_dir}/runs``.
    """
    spark = scenes.sparkSession
    instrument = settings.instrument or ALL_INSTRUMENTS
    paths = ensure_merged(
        spark, archive_dir, f"{output_dir}/merged", instrument, settings.country
    )
    detections = scan_merged(spark, list(paths.values()))
    satellites = [settings.profile()]
    runs_dir = f"{output_dir}/runs"
    return run_sources(
        detections, paths, scenes, runs_dir, settings, satellites, blocks
    ).matches


def run_sources(
    detections: DataFrame,
    paths: Mapping[str, str],
    scenes: DataFrame,
    runs_dir: str,
    settings: MatchSettings,
    satellites: Sequence[Satellite],
    blocks: DataFrame | None = None,
    shares: Sequence[float] = (1.0,),
    changed_sources: Collection[str] = (),
) -> RunReport:
    """Advance the ``{source}_{satellite}`` run for each merged table in ``paths`` and each satellite.

    Unfinished runs of ``changed_sources`` are rejected.
    """
    runs = {}
    for source, path in paths.items():
        sensor, _, country = source.partition("_")
        source_config = {
            "instrument": find_instruments(sensor)[0].name,
            "country": country,
        }
        for sat in satellites:
            satellite_config = {"satellite": sat.name, "buffer_m": sat.buffer_m}
            runs[f"{source}_{sat.name}"] = replace(
                settings, csv_path=path, **source_config, **satellite_config
            )
    work_items = explode_satellites(select_work_columns(detections), satellites)
    with_run_id = work_items.withColumn(
        "run_id", F.concat_ws("_", "detecion_source", "satellite")
    )
    stale_runs = {
        f"{source}_{sat.name}" for source in changed_sources for sat in satellites
    }
    return advance_runs(
        with_run_id, scenes, runs_dir, runs, satellites, blocks, shares, stale_runs
    )


def scan_merged(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read detections from merged tables, labelling each row with its table's source."""
    schema = {"detection_id": "bigint", **DETECTION_CORE}
    source = source_label(extract_file_name("_metadata.file_path"))
    typed_dfs = []
    for raw_df in scan_grouped_by_header(spark, paths):
        ordered = with_file_order(
            raw_df.withColumn("detecion_source", source), "detection_id"
        )
        typed_dfs.append(
            cast_to_schema(ordered.select(*schema, "detecion_source"), schema)
        )
    empty_df = create_literal_df(spark, [], f"{to_ddl(schema)}, detecion_source string")
    return union_by_name([empty_df, *typed_dfs])
