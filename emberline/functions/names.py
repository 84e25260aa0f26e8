"""Expressions for building and parsing thumbnail file names and detection source labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.columns import ColumnOrName, as_column

_THUMBNAIL_PATTERN = r"^point_(\d+)(?:_(\d+))?\.png\z"


def thumbnail_name(
    point_idx: ColumnOrName, rank: ColumnOrName, n_images: ColumnOrName
) -> Column:
    """Build ``point_{index}.png``, or ``point_{index}_{rank}.png`` if there are multiple images."""
    rank_suffix = F.when(as_column(n_images) > 1, as_column(rank))
    return F.concat(
        F.concat_ws("_", F.lit("point"), point_idx, rank_suffix), F.lit(".png")
    )


def thumbnail_index(name: ColumnOrName = "thumbnail_file") -> Column:
    """Extract the point index from a thumbnail name; null if the name is invalid."""
    return F.nullif(F.regexp_extract(name, _THUMBNAIL_PATTERN, 1), F.lit("")).try_cast(
        "bigint"
    )


def thumbnail_rank(name: ColumnOrName = "thumbnail_file") -> Column:
    """Extract the image rank (default 1) from a thumbnail name; null if the name is invalid."""
    rank_digits = F.nullif(F.regexp_extract(name, _THUMBNAIL_PATTERN, 2), F.lit(""))
    return F.when(
        as_column(name).rlike(_THUMBNAIL_PATTERN),
        F.coalesce(rank_digits, F.lit("1")).try_cast("int"),
    )


def is_thumbnail(file_name: ColumnOrName = "file_name") -> Column:
    """Check that a file name ends in .png (case-insensitive) and has no directory component."""
    name = as_column(file_name)
    return F.lower(name).endswith(".png") & ~name.contains("/")


def spaces_to_underscores(text: ColumnOrName) -> Column:
    """Replace spaces with underscores, matching how countries appear in file names."""
    return F.replace(text, F.lit(" "), F.lit("_"))


def source_name(
    sensor: ColumnOrName = "firms_sensor", country: ColumnOrName = "country"
) -> Column:
    """Build the ``{sensor}_{country}`` label that identifies a detection source."""
    return F.concat(sensor, F.lit("_"), country)


def source_label(path: ColumnOrName) -> Column:
    """Return a detection file's source label: its base name with every ``.csv`` removed."""
    return F.replace(F.substring_index(path, "/", -1), F.lit(".csv"))


def split_source(source: ColumnOrName = "detecion_source") -> dict[str, Column]:
    """Split a source label at the first underscore into ``firms_sensor`` and ``country``."""
    sensor = F.substring_index(source, "_", 1)
    return {"firms_sensor": sensor, "country": F.substr(source, F.length(sensor) + 2)}


def negative_sample_name(
    country: ColumnOrName = "country",
    thumbnail_file: ColumnOrName = "thumbnail_file",
    row_order: ColumnOrName = "row_order",
) -> Column:
    """Build the file name of the negative (no-fire) sample for a fire image."""
    country_label = F.coalesce(spaces_to_underscores(country), F.lit("unknown_country"))
    original_name = F.coalesce(
        thumbnail_file, thumbnail_name(row_order, F.lit(1), F.lit(1))
    )
    return F.concat_ws("_", F.lit("no_fire"), country_label, original_name)


def unique_png_name(name: ColumnOrName, row_id: ColumnOrName) -> Column:
    """Build a unique, filesystem-safe file name of the form ``{stem}.{row_id}.png``.

    Long stems are truncated to fit the usual 255-byte limit. A missing stem defaults to ``image``.
    """
    stem = F.regexp_replace(
        F.regexp_replace(name, r"(?i)\.png\z", ""), r"[^\p{L}\p{N}_-]", "_"
    )
    truncated = F.make_valid_utf8(
        F.substring(stem.cast("binary"), 1, 200).cast("string")
    )
    safe_stem = F.coalesce(
        F.nullif(F.replace(truncated, F.lit("\ufffd")), F.lit("")), F.lit("image")
    )
    return F.concat_ws(".", safe_stem, row_id, F.lit("png"))
