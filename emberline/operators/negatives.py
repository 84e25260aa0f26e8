"""Generate negative (no-fire) samples: each fire image's location at a random earlier date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import has_valid_coordinates
from emberline.functions.names import negative_sample_name, unique_png_name
from emberline.functions.times import (
    PAST_DAYS,
    PAST_MONTHS,
    epoch_millis_to_iso,
    past_date,
    random_past_date,
)
from emberline.operators.logs import filter_usable_rows
from emberline.operators.matching import find_nearest_scene
from emberline.operators.numbering import number_repeats
from emberline.operators.proximity import with_nearby_fires
from emberline.profiles import SENTINEL_2, Satellite
from emberline.session import materialize

# Nearly every sample gets a fire-free date within this many draws.
_INITIAL_DRAWS = 4

# Together with the coordinates, these columns identify a fire image regardless of row position.
_IMAGE_COLUMNS = [
    "firms_date",
    "thumbnail_file",
    "satellite_image_source",
    "detecion_source",
]


def assign_sample_ids(features: DataFrame, seed: int, *columns: str) -> DataFrame:
    """Return usable dataset rows with ``row_order``, the extra ``columns`` and a ``sample_id``.

    The ID is a hash of the seed, the row's content and its index among duplicates (``repeat``).
    It does not depend on row position, so it is stable when the dataset grows or is renumbered.
    """
    # Adding zero normalizes -0.0 to 0.0.
    coords = (F.expr(f"{name} + 0D AS {name}") for name in ("latitude", "longitude"))
    usable = filter_usable_rows(features, "row_order", *_IMAGE_COLUMNS, *columns)
    hashed = usable.withColumn(
        "sample_id", F.md5(F.to_json(F.struct(*coords, *_IMAGE_COLUMNS)))
    )
    numbered = number_repeats(hashed, "repeat", "sample_id", "row_order")
    unique_id = F.md5(F.concat_ws(":", "sample_id", "repeat", F.lit(seed)))
    return numbered.withColumns(
        {"sample_id": unique_id, "seed": F.lit(seed).cast("bigint")}
    )


def project_negatives(
    features: DataFrame, seed: int, satellite: Satellite = SENTINEL_2
) -> DataFrame:
    """Build a no-fire log row for each usable dataset row, with its ``row_order``, ``sample_id``,
    sampled ``time_ms`` and a unique ``file_name``.

    ``image_date`` is the sampled time, not a scene's acquisition time. Like the ID, it does not
    depend on row position.
    """
    samples = assign_sample_ids(features, seed, "country", "firms_sensor")
    coords = (F.floor(F.col(name) * 1e9) for name in ("latitude", "longitude"))
    sampled_time = random_past_date(
        "time_ms", F.concat_ws(":", *coords, *_IMAGE_COLUMNS, "repeat"), seed
    )
    negatives = samples.withColumn("time_ms", sampled_time).withColumns(
        {
            "image_date": epoch_millis_to_iso("time_ms"),
            "thumbnail_file": negative_sample_name(),
            "file_name": unique_png_name(
                negative_sample_name(row_order=F.lit(None)), "sample_id"
            ),
            "satellite_image_source": F.lit(satellite.name),
        }
    )
    return negatives.drop("day", "repeat", "firms_date", "detecion_source")


def match_negative_scenes(
    no_fire_log: DataFrame,
    scenes: DataFrame,
    *columns: str,
    satellite: Satellite = SENTINEL_2,
) -> DataFrame:
    """Match each logged negative sample to its scene, keeping its ID and the extra ``columns``."""
    samples = filter_usable_rows(
        no_fire_log, "negative_id", *columns, time="image_date"
    )
    return find_nearest_scene(samples.drop("day"), scenes, satellite)


def redraw_negatives_near_fires(
    no_fire_log: DataFrame, detections: DataFrame, seed: int = 0
) -> DataFrame:
    """Resample the date of each negative sample that is near a fire.

    Returns those samples with their ``old_date`` and an earlier fire-free ``time_ms``, or null if
    there is none.

    All candidate dates are ordered by a hash of the seed and sample ID, and the first fire-free
    one is selected, which is equivalent to rejection sampling. The remaining candidates are only
    checked for samples whose initial draws all fail, so at most two passes are needed.
    """
    logged = no_fire_log.withColumn("old_date", F.col("image_date"))
    samples = filter_usable_rows(
        logged, "negative_id", "old_date", time="image_date"
    ).drop("day")
    flagged = with_nearby_fires(samples, detections, how="inner")
    near_fire = materialize(flagged.select(samples.columns))

    num_draws = PAST_MONTHS * PAST_DAYS
    sort_key = f"struct(md5(concat_ws(':', {seed}, negative_id, draw)) AS turn, draw)"
    ordered_draws = F.expr(
        f"sort_array(transform(sequence(0L, {num_draws - 1}), draw -> {sort_key})).draw"
    )
    sampled_time = past_date(
        "time_ms", F.expr(f"draw div {PAST_DAYS} + 1"), F.col("draw") % PAST_DAYS
    )

    def find_fire_free_date(df: DataFrame, start: int, count: int) -> DataFrame:
        draws = F.slice(ordered_draws, start, count)
        candidates = df.select("*", F.posexplode(draws).alias("turn", "draw"))
        checked = with_nearby_fires(
            materialize(candidates.withColumn("time_ms", sampled_time)), detections
        )
        fire_free = checked.filter("nearby_detections = 0").groupBy("negative_id")
        return materialize(fire_free.agg(F.min_by("time_ms", "turn").alias("time_ms")))

    resolved = find_fire_free_date(near_fire, 1, _INITIAL_DRAWS)
    unresolved = near_fire.join(resolved, "negative_id", "left_anti")
    if not unresolved.isEmpty():
        resolved = resolved.union(
            find_fire_free_date(unresolved, _INITIAL_DRAWS + 1, num_draws)
        )
    return near_fire.drop("time_ms").join(resolved, "negative_id", "left")


def negative_name_collisions(features: DataFrame) -> DataFrame:
    """Find negative sample names shared by multiple rows, with location and source counts."""
    has_coords = has_valid_coordinates()
    coords = {
        name: F.when(has_coords, F.col(name)) for name in ("latitude", "longitude")
    }
    return (
        features.withColumns({"negative_file": negative_sample_name(), **coords})
        .groupBy("negative_file")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_order").alias("first_row"),
            F.count_distinct("latitude", "longitude").alias("places"),
            F.count_distinct("detecion_source").alias("sources"),
        )
        .filter("row_count > 1")
    )
