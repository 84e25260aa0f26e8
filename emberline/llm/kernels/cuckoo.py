"""Cuckoo filters of 128-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter:
practically better than Bloom", 2014).

A filter is a table of buckets, each with four slots for 16-bit fingerprints. A fingerprint has two
candidate buckets, each computable from the other, so it can be relocated and later deleted without
storing its digest. The false positive rate is about 1 in 10,000.
"""

from __future__ import annotations

from collections.abc import Mapping
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from emberline.llm.kernels.texts import flat_bytes

SLOTS_PER_BUCKET = 4
SLOT_BYTES = 2

_EMPTY_SLOT = 0
_MAX_KICKS = 500
_HASH_MULTIPLIER = 0x5BD1E995


def split_digests(digests: pa.Array) -> np.ndarray:
    """Split each digest into two non-negative hashes: one picks the shard, one is used within it."""
    return np.frombuffer(flat_bytes(digests)[0].tobytes(), "<i8").reshape(-1, 2) & (
        2**63 - 1
    )


def assign_shards(digests: pa.Array, num_shards: int) -> np.ndarray:
    return (split_digests(digests)[:, 0] % num_shards).astype(np.int32)


def _fingerprints_and_buckets(
    digests: pa.Array, num_buckets: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return each digest's fingerprint and two buckets. ``num_buckets`` must be a power of two."""
    quotient, fingerprint = np.divmod(split_digests(digests)[:, 1], 0xFFFF)
    primary = quotient % num_buckets
    fingerprint = fingerprint + 1
    return fingerprint, primary, _alternate_bucket(primary, fingerprint, num_buckets)


def _alternate_bucket(bucket, fingerprint, num_buckets):
    return (bucket ^ (fingerprint * _HASH_MULTIPLIER >> 8)) % num_buckets


class CuckooFilter:
    """A mutable filter for one shard. The same operations always produce the same bytes."""

    def __init__(self, table: bytes) -> None:
        self._buckets = (
            np.frombuffer(table, "<u2").reshape(-1, SLOTS_PER_BUCKET).tolist()
        )

    @classmethod
    def of(cls, digests: pa.Array) -> CuckooFilter:
        """Build a filter from the digests with a load factor of at most 0.5."""
        num_buckets = 1 << (2 * len(digests) // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo := cls(bytes(num_buckets * SLOTS_PER_BUCKET * SLOT_BYTES))
        ).insert(digests):
            num_buckets *= 2
        return cuckoo

    def to_bytes(self) -> bytes:
        return np.array(self._buckets, "<u2").tobytes()

    def insert(self, digests: pa.Array) -> bool:
        """Insert digests. Return False if one does not fit; the filter must then be rebuilt."""
        rng = Random(0)
        entries = _fingerprints_and_buckets(digests, len(self._buckets))
        return all(
            self._settle(*entry, rng) for entry in np.column_stack(entries).tolist()
        )

    def remove(self, digests: pa.Array) -> None:
        """Remove digests, which must have been inserted previously."""
        entries = np.column_stack(
            _fingerprints_and_buckets(digests, len(self._buckets))
        ).tolist()
        for fingerprint, primary, alternate in entries:
            slots = self._buckets[
                primary if fingerprint in self._buckets[primary] else alternate
            ]
            slots[slots.index(fingerprint)] = _EMPTY_SLOT

    def _settle(
        self, fingerprint: int, primary: int, alternate: int, rng: Random
    ) -> bool:
        bucket = primary if _EMPTY_SLOT in self._buckets[primary] else alternate
        for _ in range(_MAX_KICKS):
            slots = self._buckets[bucket]
            slot = (
                slots.index(_EMPTY_SLOT)
                if _EMPTY_SLOT in slots
                else rng.randrange(SLOTS_PER_BUCKET)
            )
            fingerprint, slots[slot] = slots[slot], fingerprint
            if fingerprint == _EMPTY_SLOT:
                return True
            bucket = _alternate_bucket(bucket, fingerprint, len(self._buckets))
        return False


class ShardedFilter(NamedTuple):
    """All shard filters in one lookup ``table``, with per-shard offsets in ``starts`` and bucket
    counts in ``buckets``. A shard whose filter is ``absent`` matches every digest routed to it.
    """

    table: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray
    absent: np.ndarray

    @classmethod
    def of(cls, tables: Mapping[int, bytes | None], num_shards: int) -> ShardedFilter:
        """Combine shard filters. Shards not in ``tables`` are empty; ``None`` marks one absent."""
        buffers = [
            tables.get(shard) or bytes(SLOTS_PER_BUCKET * SLOT_BYTES)
            for shard in range(num_shards)
        ]
        bucket_counts = np.array(
            [len(table) // (SLOTS_PER_BUCKET * SLOT_BYTES) for table in buffers]
        )
        absent = np.array(
            [tables.get(shard, b"") is None for shard in range(num_shards)]
        )
        table = np.frombuffer(b"".join(buffers), "<u2").reshape(-1, SLOTS_PER_BUCKET)
        return cls(
            table, np.cumsum(bucket_counts) - bucket_counts, bucket_counts, absent
        )

    def may_hold(self, digests: pa.Array) -> np.ndarray:
        """Test each digest for membership, with rare false positives but no false negatives."""
        shard = assign_shards(digests, len(self.starts))
        fingerprint, *buckets = _fingerprints_and_buckets(digests, self.buckets[shard])
        slots = np.hstack(
            [self.table[self.starts[shard] + bucket] for bucket in buckets]
        )
        return (slots == fingerprint[:, None]).any(axis=1) | self.absent[shard]
