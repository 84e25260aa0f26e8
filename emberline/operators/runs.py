"""Parse saved run configs and find each run's pending detections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import all_of, lookup, with_column_once
from emberline.functions.names import source_label, source_name, spaces_to_underscores
from emberline.functions.times import acquisition_day
from emberline.operators.detections import index_detections, with_detection_time
from emberline.operators.logs import find_pending_points
from emberline.operators.matching import RUN_LIMITS
from emberline.profiles import INSTRUMENTS, Satellite
from emberline.session import broadcast_if_small, materialize_with_count
from emberline.settings import CONFIG_KEYS, FINGERPRINT_KEY, UNSET_PATHS

SOURCE_KEYS = ["firms_sensor", "country"]


def _parse_json_fields(json_text: Column, fields: Mapping[str, str]) -> Column:
    """Parse ``fields`` from a JSON object, using the last value of any duplicate key.

    The text is wrapped in an outer object so that trailing content makes parsing fail.
    """
    fields_ddl = ", ".join(
        f"`{name.replace('`', '``')}`: {dtype}" for name, dtype in fields.items()
    )
    wrapped = F.concat(F.lit('{"whole": '), json_text, F.lit(', "end": true}'))
    schema = f"whole struct<{fields_ddl}>, `end` boolean"
    parsed = F.from_json(wrapped, schema, {"allowSingleQuotes": "false"})
    return F.when(parsed["end"], parsed["whole"])


def _cast_variant(value: Column, type_pattern: str, dtype: str) -> Column:
    """Cast a variant to ``dtype`` if its schema matches ``type_pattern``, else return null."""
    return F.when(F.schema_of_variant(value).rlike(type_pattern), value.try_cast(dtype))


def _text(name: str) -> Column:
    return _cast_variant(
        F.col("config")[CONFIG_KEYS.get(name, name)], "^STRING", "string"
    )


def _cast_integer(value: Column, dtype: str = "bigint") -> Column:
    return _cast_variant(value, "^BIGINT|^DECIMAL.*,0.$", dtype)


def read_settings(runs: DataFrame, satellites: Sequence[Satellite]) -> DataFrame:
    """Replace each run's ``config_json`` with parsed settings and a ``sound`` validity flag.

    A valid config has a known satellite, a known instrument, a country and integer limits.
    ``csv_path`` is null if the run reads the detections for its sensor and country.
    """
    sensor_codes = {instrument.name: instrument.code for instrument in INSTRUMENTS}
    start_dates = {sat.name: F.lit(sat.mission_start) for sat in satellites}
    satellite = _text("satellite")
    path = _text("csv_path")
    sat_radius = lookup(satellite, {name: F.col("radii")[name] for name in start_dates})
    radius = F.coalesce(
        F.when(~F.is_variant_null(sat_radius), sat_radius), "radii.default"
    )
    settings = {
        "satellite": satellite,
        "mission_start": lookup(satellite, start_dates).cast("date"),
        "buffer_m": _cast_integer(radius, "int"),
        "firms_sensor": lookup(_text("instrument"), sensor_codes),
        "country": spaces_to_underscores(_text("country")),
        "csv_path": F.when(~F.lower(path).isin(*UNSET_PATHS), path),
        "fingerprint": _text(FINGERPRINT_KEY),
    } | {
        name: _cast_integer(F.col("config")[CONFIG_KEYS[name]])
        for name in (*RUN_LIMITS, "thumb_size")
    }
    is_valid = all_of(
        F.isnotnull(name) for name in ("mission_start", *SOURCE_KEYS, *RUN_LIMITS)
    )

    radii_key = CONFIG_KEYS["buffer_m"]
    fields = dict.fromkeys([*CONFIG_KEYS.values(), FINGERPRINT_KEY], "variant") | {
        radii_key: "string"
    }
    radii = _parse_json_fields(
        F.col("config")[radii_key], dict.fromkeys([*start_dates, "default"], "variant")
    )
    parsed = with_column_once(
        runs, "config", _parse_json_fields(F.col("config_json"), fields)
    )
    with_settings = parsed.withColumn("radii", radii).withColumns(settings)
    return with_settings.withColumn("sound", is_valid).drop(
        "config", "radii", "config_json"
    )


def resolve_run_configs(
    runs: DataFrame, satellites: Sequence[Satellite], detections: DataFrame
) -> DataFrame:
    """Resolve each run's satellite constants, detection source and detection count (``points``)."""
    day = F.col("day")
    count_entries = (
        expr
        for sat in satellites
        for expr in (F.lit(sat.name), F.count_if(day >= F.lit(sat.mission_start)))
    )
    source_counts = (
        detections.withColumn("day", acquisition_day())
        .groupBy(*SOURCE_KEYS)
        .agg(F.create_map(*count_entries).cast("map<string,bigint>").alias("points"))
    )
    resolved = {
        "satellite": F.col("satellite"),
        "mission_start": F.col("mission_start"),
        "buffer_m": F.col("buffer_m"),
        "detecion_source": F.coalesce(source_label("csv_path"), source_name()),
        "points": F.expr("if(csv_path IS NULL, coalesce(points[satellite], 0), NULL)"),
    }
    output_cols = (
        F.when(F.col("sound"), value).alias(name) for name, value in resolved.items()
    )
    settings = read_settings(runs, satellites)
    return settings.join(source_counts, SOURCE_KEYS, "left").select(
        "run_id", "sound", *output_cols
    )


def find_pending_detections(
    settings: DataFrame, detections: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each unfinished run's unlogged detections with their original ``point_idx``.

    Runs with invalid settings or a custom detection file are excluded. Runs with the same source
    and mission start share a work list, which is indexed only once.
    """
    group_keys = [*SOURCE_KEYS, "mission_start"]
    resumable = settings.filter("NOT job_completed AND sound AND csv_path IS NULL")
    run_keys, count = materialize_with_count(resumable.select("run_id", *group_keys))
    runs, groups = (
        broadcast_if_small(df, count)
        for df in (run_keys, run_keys.drop("run_id").distinct())
    )
    eligible = with_detection_time(detections.join(groups, SOURCE_KEYS)).filter(
        "day >= mission_start"
    )
    indexed = (
        index_detections(eligible, per=group_keys)
        .join(runs, group_keys)
        .drop("mission_start")
    )
    return find_pending_points(
        indexed, log.join(runs, "run_id", "left_semi"), per=["run_id"]
    )
