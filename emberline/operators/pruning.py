"""Prefilter a large table by join key so that unmatched rows are dropped before the shuffle.

Small key sets are broadcast directly. Larger ones are summarised in a Bloom filter of bounded
size, so the large table is pruned at scan time regardless of the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import all_of
from emberline.session import is_broadcastable, materialize_with_count

# A block has eight 64-bit words, and a key sets one bit in each.
LANES = [f"_lane_{lane}" for lane in range(8)]

# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

# Caps the filter at 64 MB. The false positive rate reaches 3% at 67 million keys.
MOST_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter of 64-bit hashes, as a ``table`` of ``_block`` and ``LANES``.

    All bits of a key are in one block, selected by its hash modulo ``blocks`` (Putze, Sanders and
    Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Building the filter is
    therefore an aggregation and probing it a broadcast join, and both run in Spark's generated
    code.
    """

    table: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys: DataFrame, key_hash: Column, num_keys: int) -> BloomFilter:
        """Build a filter from the ``key_hash`` values of ``keys``, sized for ``num_keys``."""
        # An odd modulus makes the block depend on all bits of the hash.
        num_blocks = min(num_keys // KEYS_PER_BLOCK, MOST_BLOCKS - 1) | 1
        words = (
            F.expr(f"bit_or({_lane_mask_expr(i)}) AS {lane}")
            for i, lane in enumerate(LANES)
        )
        hashes = keys.select(key_hash.alias("_hash"))
        return cls(
            hashes.groupBy(F.expr(f"pmod(_hash, {num_blocks}) AS _block")).agg(*words),
            num_blocks,
        )

    def keep(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Filter ``df`` by ``key_hash`` without shuffling it. False positives may remain."""
        in_block = F.expr(f"pmod(_hash, {self.blocks}) = _block")
        bits_set = (
            F.expr(f"({lane} & {_lane_mask_expr(i)}) <> 0")
            for i, lane in enumerate(LANES)
        )
        return (
            df.withColumn("_hash", key_hash)
            .join(F.broadcast(self.table), in_block & all_of(bits_set), "left_semi")
            .drop("_hash")
        )


def _lane_mask_expr(lane: int) -> str:
    return f"shiftleft(1L, int(shiftrightunsigned(_hash, {6 * lane}) & 63))"


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match ``keys`` on all of its columns. False positives may remain."""
    return prune(df, *materialize_with_count(keys.distinct()), keys.columns)


def prune(df: DataFrame, keys: DataFrame, rows: int, on: Sequence[str]) -> DataFrame:
    """Like ``prefilter``, for the ``on`` columns of materialized ``keys`` with row count ``rows``.

    List the coarsest column first: if the keys would saturate the Bloom filter, ``df`` is also
    prefiltered without the last column.
    """
    if is_broadcastable(rows):
        return df.join(F.broadcast(keys), list(on), "left_semi")
    if len(on) > 1 and rows > 2 * KEYS_PER_BLOCK * MOST_BLOCKS:
        df = prefilter(df, keys.select(*on[:-1]))
    # Cast to the key types, because equal numbers of different widths hash differently.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(keys.schema[name].dataType) for name in on)
    )
    return BloomFilter.of(keys, key_hash, rows).keep(df, key_hash)
