"""Grouping and fetching stored pixel blocks by position.

Pixels are the bulk of the data. Their bands are grouped in a shuffle by block position: that key
distributes a large scene evenly, and blocks are deduplicated map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.pruning import BloomFilter, prune
from emberline.profiles import Satellite
from emberline.session import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_with_count,
)

BLOCK_KEYS = ["scene_id", "block_x", "block_y"]
TILE_KEYS = ["scene_id", "tile_x", "tile_y", "salt"]

# Tile side length in pixels, and the approximate number of windows sharing one copy of its blocks.
TILE_PIXELS = 512
TILE_WINDOWS = 256


def stack_blocks(
    blocks: DataFrame,
    bands: Iterable[str] | None = None,
    keys: Sequence[str] = BLOCK_KEYS,
) -> DataFrame:
    """Group blocks by position, collecting the distinct ``layers`` (band, samples) of ``bands``."""
    selected = (
        blocks if bands is None else blocks.filter(F.col("band").isin(list(bands)))
    )
    return selected.groupBy(*keys).agg(
        F.expr("collect_set(struct(band, samples)) AS layers")
    )


def select_bands(
    stacked: DataFrame, bands: Mapping[str, str | Column], how: str = "any"
) -> DataFrame:
    """Add a samples column per band; drop stacks missing ``any`` or ``all`` of ``bands``."""
    samples = {
        name: F.get(
            "layers", F.array_position("layers.band", band).cast("int") - 1
        ).samples
        for name, band in bands.items()
    }
    return stacked.withColumns(samples).dropna(how, subset=list(bands)).drop("layers")


def get_block_positions(blocks: DataFrame, scenes: DataFrame) -> DataFrame:
    """Join the distinct stored block positions to ``scenes``, without reading any samples."""
    return (
        blocks.select(*BLOCK_KEYS)
        .distinct()
        .join(materialize_lookup(scenes), "scene_id")
    )


def stack_scenes(
    blocks: DataFrame, scenes: DataFrame, bands: Iterable[str] | None = None
) -> DataFrame:
    """Stack the blocks of ``scenes`` and add the scene columns, which should be few and narrow.

    The join on scene is skewed by uneven scene sizes, so it moves only block positions.
    """
    return stack_blocks(blocks, bands).join(
        get_block_positions(blocks, scenes), BLOCK_KEYS
    )


def select_satellite_scenes(
    scenes: DataFrame, satellites: Sequence[Satellite]
) -> DataFrame:
    """Return the ``scene_id`` and ``satellite`` of the scenes from ``satellites``."""
    is_selected = F.col("satellite").isin([profile.name for profile in satellites])
    return scenes.filter(is_selected).select("scene_id", "satellite")


def fetch_blocks(
    requests: DataFrame, blocks: DataFrame, bands: Iterable[str] | None = None
) -> DataFrame:
    """Join ``layers`` to ``requests`` by block position, dropping rows with no stored block.

    The required stacks are materialized so that the join reshuffles them, which lets adaptive
    query execution split the skewed partition of a frequently requested block.
    """
    positions, row_count = materialize_with_count(
        requests.select(*BLOCK_KEYS).distinct()
    )
    stacks = materialize(
        stack_blocks(prune(blocks, positions, row_count, BLOCK_KEYS), bands)
    )
    return requests.join(stacks.hint("merge"), BLOCK_KEYS)


def assign_tiles(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``TILE_KEYS`` of the tile each window starts in, salting skewed tiles by ``keys``."""
    join_keys = TILE_KEYS[:-1]
    tiled = windows.withColumns(
        {f"tile_{a}": F.expr(f"{a}_min div {TILE_PIXELS}") for a in "xy"}
    )
    num_salts = F.ceil(F.count("*") / TILE_WINDOWS).alias("_salts")
    skewed_tiles = materialize_lookup(
        tiled.groupBy(*join_keys).agg(num_salts).filter("_salts > 1")
    )
    salt = F.coalesce(F.pmod(F.xxhash64(*keys), "_salts"), F.lit(0))
    return (
        tiled.join(skewed_tiles, join_keys, "left")
        .withColumn("salt", salt)
        .drop("_salts")
    )


def fetch_tile_blocks(
    requests: DataFrame,
    blocks: DataFrame,
    bands: Iterable[str] | None = None,
    carry: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one copy of each stored block's ``layers`` per ``TILE_KEYS`` group that requests it.

    Other positions are pruned before any pixels are shuffled. ``carry`` names scene columns to
    pass through, and ``per`` names additional join keys on which a block must match the request.
    """
    keys = ["scene_id", *per, *BLOCK_KEYS[1:]]
    positions, row_count = materialize_with_count(
        requests.select(*TILE_KEYS, *keys[1:], *carry).distinct()
    )
    stacks = stack_blocks(prune(blocks, positions, row_count, keys), bands, keys)
    return stacks.join(broadcast_if_small(positions, row_count), keys)


def filter_blocks_by_position(blocks: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the deduplicated blocks, of any band, whose position is in ``positions``.

    Intended for extracts, which have far too many positions to broadcast: a Bloom filter drops
    nearly all other blocks during the scan, so the exact join processes only the remainder.
    """
    distinct_positions, row_count = materialize_with_count(
        positions.select(*BLOCK_KEYS).distinct()
    )
    bloom = BloomFilter.of(distinct_positions, F.xxhash64(*BLOCK_KEYS), row_count)
    stacks = stack_blocks(bloom.keep(blocks, F.xxhash64(*BLOCK_KEYS)))
    matched = stacks.join(distinct_positions.hint("merge"), BLOCK_KEYS, "left_semi")
    return matched.selectExpr(*BLOCK_KEYS, "inline(layers)").select(*blocks.columns)
