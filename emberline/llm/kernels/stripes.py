"""N-gram counting with the stripes pattern: each word prefix maps to counts of its next words.

Each prefix starts with a language tag. A stripe's ``END_TOKEN`` entry counts occurrences of the
prefix with no counted next word, so the entries sum to the prefix count. Hashes are only used for
partitioning and pruning. Prefixes and words are compared by their text, so all counts are exact.

Stripes are serialized into compressed blocks, one per bucket of prefixes, as lines such as
``656e of the:world,12 day,3 rest``. Words never contain any of these delimiters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.kernels.arrays import group_indices
from emberline.llm.kernels.texts import (
    to_binary_array,
    flat_bytes,
    hash_values,
    mix64,
    split_words,
)

BLOCK_SCHEMA = "bucket int, size long, packed binary"

END_TOKEN = "."

# Characters that mark a phrase boundary.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_TO_LINE_FEEDS = bytes.maketrans(_PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS))

# Merge buffered blocks into a bucket's running aggregate once they reach this many bytes.
_MERGE_BYTES = 16 << 20


class PassPlan(NamedTuple):
    """Plan for partitioning a pass's prefixes into ``buckets``, using two Bloom filters of keys.

    Only ``frequent`` prefixes get a stripe. The stripe of a ``hot`` prefix is salted by next word
    to spread it across all buckets. A filter of ``None`` matches every key.
    """

    buckets: int
    frequent: np.ndarray | None = None
    hot: np.ndarray | None = None


class Stripes(NamedTuple):
    """A columnar batch of stripes: their ``prefixes``, ``sizes`` and flattened entries."""

    prefixes: pa.Array
    sizes: np.ndarray
    words: pa.Array
    counts: np.ndarray


def count_stripes(
    texts: pa.Array, tags: pa.Array, length: int, plan: PassPlan
) -> pa.RecordBatch:
    """Count the next words of frequent ``length``-word prefixes and return blocks of stripes.

    A next word gets its own entry only if the n-gram minus its first word may also be frequent.
    """
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    delimited = np.frombuffer(data.tobytes().translate(_TO_LINE_FEEDS), np.uint8)
    segments = pc.split_pattern(
        to_binary_array(delimited, offsets).cast(pa.large_string()), "\n"
    )
    words = split_words(segments.flatten())
    tags = tags.dictionary_encode()
    tag_ids = tags.indices.to_numpy()[segments.value_parent_indices()][words.text]
    vocabulary = pa.concat_arrays(
        [words.distinct.cast(pa.string()), pa.array([END_TOKEN])]
    )
    hashes = hash_values(vocabulary)
    codes = words.code
    remaining = words.remaining()

    keys = mix64(hash_values(tags.dictionary))[tag_ids]
    for i in range(length):
        keys = mix64(keys + np.roll(hashes[codes], -i))
    starts = np.flatnonzero((remaining >= length) & _might_contain(plan.frequent, keys))
    has_next = (remaining[starts] > length) & (
        (np.diff(starts, append=-1) == 1) | (length == 0)
    )
    next_codes = np.where(
        has_next, codes.take(starts + length, mode="clip"), len(words.distinct)
    )

    prefix_ids = tag_ids[starts].astype(np.int64)
    for i in range(length):
        encoded = pa.array(
            prefix_ids * len(vocabulary) + codes[starts + i]
        ).dictionary_encode()
        prefix_ids = encoded.indices.to_numpy().astype(np.int64)
    prefix_starts = np.zeros(prefix_ids.max(initial=-1) + 1, np.int64)
    prefix_starts[prefix_ids] = starts
    entry_keys, counts = np.unique(
        prefix_ids * len(vocabulary) + next_codes, return_counts=True
    )
    prefix_ids, next_codes = np.divmod(entry_keys, len(vocabulary))
    salted_keys = (
        keys[prefix_starts][prefix_ids]
        + hashes[next_codes] * _might_contain(plan.hot, keys[prefix_starts])[prefix_ids]
    )
    buckets = (salted_keys % np.uint64(plan.buckets)).astype(
        np.min_scalar_type(-plan.buckets)
    )

    order = np.argsort(buckets, kind="stable")
    buckets, starts = buckets[order].astype(np.int32), prefix_starts[prefix_ids[order]]
    stripe_offsets = np.flatnonzero(
        (np.diff(buckets, prepend=-1) != 0) | (np.diff(starts, prepend=-1) != 0)
    )
    prefix_words = (
        vocabulary.take(codes[starts[stripe_offsets] + i]) for i in range(length)
    )
    prefixes = pc.binary_join_element_wise(
        tags.dictionary.take(tag_ids[starts[stripe_offsets]]), *prefix_words, " "
    )
    sizes = np.diff(stripe_offsets, append=len(order))
    next_words = vocabulary.take(next_codes[order])
    return _pack(
        Stripes(prefixes, sizes, next_words, counts[order]), buckets[stripe_offsets]
    )


def merge_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[Stripes]:
    """Yield each bucket's stripes with counts summed per entry. Input must be sorted by bucket."""
    blocks = (block for batch in batches for block in zip(*batch.to_pydict().values()))
    for _, bucket_blocks in groupby(blocks, key=lambda block: block[0]):
        merged, buffer = [], bytearray()
        for _, size, compressed in bucket_blocks:
            if len(buffer) >= _MERGE_BYTES:
                merged = [_sum_stripes(*merged, _unpack(buffer))]
                buffer = bytearray()
            buffer += pa.decompress(compressed, size, "zstd", asbytes=True)
        yield _sum_stripes(*merged, _unpack(buffer))


def frequent_entries(stripes: Stripes, min_count: int) -> pa.RecordBatch:
    """Return each merged stripe's ``total`` and its ``extensions`` that reach ``min_count``."""
    prefixes, sizes, words, counts = stripes
    frequent = np.flatnonzero(
        (counts >= min_count) & np.asarray(pc.not_equal(words, END_TOKEN))
    )
    stripe_ids = group_indices(sizes)[frequent]
    words = words.take(frequent)
    keys = _hash_phrases(
        pc.binary_join_element_wise(prefixes.take(stripe_ids), words, " ")
    )
    extensions = pa.StructArray.from_arrays(
        [words, counts[frequent], keys], ["word", "a", "key"]
    )
    totals = np.add.reduceat(counts, np.cumsum(sizes) - sizes)
    extension_lists = _to_list_array(
        np.bincount(stripe_ids, minlength=len(sizes)), extensions
    )
    return pa.record_batch(
        [prefixes, totals, extension_lists], ["prefix", "total", "extensions"]
    )


def _might_contain(bloom: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Test ``keys`` against a split-block Bloom filter with one row of 64-bit words per block."""
    matches = np.ones(len(keys), np.int64)
    keys = keys.view(np.int64)
    if bloom is not None:
        block_offsets = keys % len(bloom) * bloom.shape[1]
        for lane in range(bloom.shape[1]):
            matches &= bloom.take(block_offsets + lane) >> ((keys >> 6 * lane) & 63)
    return matches > 0


def _hash_phrases(phrases: pa.Array) -> np.ndarray:
    """Hash language-tagged phrases to the same keys that ``count_stripes`` computes."""
    words = pc.split_pattern(phrases, " ")
    sizes = words.value_lengths().to_numpy()
    hashes = hash_values(words.flatten())
    keys = np.zeros(len(phrases), np.uint64)
    starts = np.cumsum(sizes) - sizes
    for i in range(sizes.max(initial=0)):
        keys = mix64(keys + hashes[starts + i])
    return keys.view(np.int64)


def _pack(stripes: Stripes, buckets: np.ndarray) -> pa.RecordBatch:
    counts = pa.array(stripes.counts, mask=stripes.counts == 1).cast(pa.string())
    entries = pc.binary_join_element_wise(
        stripes.words, counts, ",", null_handling="skip"
    )
    joined_entries = pc.binary_join(_to_list_array(stripes.sizes, entries), " ")
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(stripes.prefixes, ":", joined_entries, "\n", "")
    )
    buckets, bucket_starts = np.unique(buckets, return_index=True)
    offsets = offsets[np.r_[bucket_starts, len(joined_entries)]]
    codec = pa.Codec("zstd", compression_level=5)
    compressed = [
        codec.compress(data[start:end], asbytes=True)
        for start, end in zip(offsets, offsets[1:])
    ]
    columns = buckets, np.diff(offsets), pa.array(compressed, pa.binary())
    return pa.record_batch(list(columns), ["bucket", "size", "packed"])


def _unpack(data: bytearray) -> Stripes:
    lines = pc.split_pattern(pa.array([bytes(data)], pa.string()), "\n").flatten()[:-1]
    line_fields = pc.split_pattern(lines, ":")
    entries = pc.split_pattern(pc.list_element(line_fields, 1), " ")
    encoded = entries.flatten().dictionary_encode()
    entry_fields = pc.split_pattern(
        pc.binary_join_element_wise(encoded.dictionary, "1", ","), ","
    )
    words = pc.list_element(entry_fields, 0)
    counts = pc.list_element(entry_fields, 1).cast(pa.int64())
    return Stripes(
        pc.list_element(line_fields, 0),
        entries.value_lengths().to_numpy(),
        words.take(encoded.indices),
        counts.take(encoded.indices).to_numpy(),
    )


def _sum_stripes(*partials: Stripes) -> Stripes:
    prefixes, sizes, words, counts = zip(*partials)
    prefixes, words = (
        pa.concat_arrays(arrays).dictionary_encode() for arrays in (prefixes, words)
    )
    stripe_ids = (
        prefixes.indices.to_numpy().astype(np.int64).repeat(np.concatenate(sizes))
    )
    entry_keys = stripe_ids * len(words.dictionary) + words.indices.to_numpy()
    entry_keys, inverse = np.unique(entry_keys, return_inverse=True)
    sums = np.zeros(len(entry_keys), np.int64)
    np.add.at(sums, inverse, np.concatenate(counts))
    stripe_ids, codes = np.divmod(entry_keys, len(words.dictionary))
    return Stripes(
        prefixes.dictionary, np.bincount(stripe_ids), words.dictionary.take(codes), sums
    )


def _to_list_array(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)
