"""Shingle sets and MinHash signatures using one-permutation hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from emberline.kernels.arrays import group_indices, group_offsets
from emberline.llm.kernels.texts import mix64, sorted_distinct, split_words

_EMPTY_BIN = np.uint64(2**64 - 1)
_PROBES_PER_BATCH = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words becomes a single
    shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    remaining = words.remaining()
    shingles = mix64(hashes)
    for offset in range(1, width):
        shingles = np.where(
            remaining > offset, mix64(shingles + np.roll(hashes, -offset)), shingles
        )
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    spans = zip(group_offsets(words.counts).tolist(), sizes.tolist())
    return [sorted_distinct(shingles[start : start + size]) for start, size in spans]


def minhash_signatures(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return one signature row per set, with the minimum hash in each of ``n_bins`` bins.

    Each empty bin probes the others in its own pseudo-random order and copies the first non-empty
    one (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017). The
    probability that two signatures match in a bin then equals the sets' Jaccard similarity.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    hashes = np.concatenate(sets)
    min_hashes = np.full(len(sets) * n_bins, _EMPTY_BIN)
    flat_indices = group_indices(sizes) * n_bins + (hashes % np.uint64(n_bins)).astype(
        np.int64
    )
    np.minimum.at(min_hashes, flat_indices, hashes >> np.uint64(1))

    is_filled = min_hashes != _EMPTY_BIN
    empty_indices = np.flatnonzero(~is_filled & np.repeat(sizes > 0, n_bins))
    attempt = 0
    while len(empty_indices):
        n_attempts = min(n_bins, max(1, _PROBES_PER_BATCH // len(empty_indices)))
        seeds = np.arange(
            attempt * n_bins, (attempt + n_attempts) * n_bins, dtype=np.uint64
        )
        order = (
            (mix64(seeds) % np.uint64(n_bins))
            .astype(np.int64)
            .reshape(n_attempts, n_bins)
            .T
        )
        bin_ids = empty_indices % n_bins
        probes = order[bin_ids] + (empty_indices - bin_ids)[:, None]
        source_indices = probes[
            np.arange(len(empty_indices)), is_filled[probes].argmax(axis=1)
        ]
        min_hashes[empty_indices] = min_hashes[source_indices]
        empty_indices = empty_indices[~is_filled[source_indices]]
        attempt += n_attempts
    return min_hashes.reshape(-1, n_bins)


def sketch(texts: pa.Array, width: int, bands: int, rows: int) -> list:
    """Return each text's shingle count, 128-bit shingle set fingerprint and LSH bucket per band."""
    sets = shingle_sets(texts, width)
    signatures = minhash_signatures(sets, bands * rows).reshape(len(sets), bands, rows)
    buckets = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        buckets = mix64(buckets + signatures[:, :, row])
    offsets = np.arange(len(sets) + 1, dtype=np.int32) * bands
    return [
        pa.array(map(len, sets), pa.int64()),
        pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel()),
    ]


def intersection_and_union_sizes(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Return the sizes of the intersection and union of two sets."""
    intersection_size = len(np.intersect1d(a, b, assume_unique=True))
    return intersection_size, len(a) + len(b) - intersection_size


def differences(texts: pa.Array, others: pa.Array, width: int) -> list:
    """Compute the row-wise shingle set difference between ``texts`` and ``others``.

    Returns both set sizes and the shingles missing from the other text, as signed integers.
    ``others`` often contains duplicates, so each distinct value is shingled only once.
    """
    encoded = others.dictionary_encode()
    sets = shingle_sets(texts, width)
    dictionary_sets = shingle_sets(encoded.dictionary, width)
    other_sets = [dictionary_sets[index] for index in encoded.indices.to_pylist()]
    added = [
        np.setdiff1d(left, right, assume_unique=True)
        for left, right in zip(sets, other_sets)
    ]
    offsets = np.cumsum([0, *map(len, added)], dtype=np.int32)
    return [
        pa.array(map(len, sets), pa.int64()),
        pa.array(map(len, other_sets), pa.int64()),
        pa.ListArray.from_arrays(offsets, np.concatenate(added).view(np.int64)),
    ]


def link_strays(
    sets: list[np.ndarray], components: np.ndarray, is_centre: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Compare each centre with the non-centre sets and yield edges that merge components.

    An edge requires a Jaccard similarity of at least ``percent``. Each shingle flips one bit in its
    set's bitmap, so the Hamming distance between two bitmaps is a lower bound on the size of the
    symmetric difference. This prunes nearly all dissimilar pairs before the exact comparison, with
    no false negatives (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    n_words = int(sizes.mean()) // 8 + 1
    hashes = np.concatenate(sets)
    word_indices = group_indices(sizes) * n_words + (
        (hashes >> np.uint64(6)) % np.uint64(n_words)
    ).astype(np.int64)
    bitmaps = np.zeros((len(sets), n_words), np.uint64)
    np.bitwise_xor.at(
        bitmaps.ravel(), word_indices, np.uint64(1) << (hashes & np.uint64(63))
    )

    components = components.copy()
    leaves = np.flatnonzero(~is_centre)
    for centre in np.flatnonzero(is_centre):
        candidates = leaves[components[leaves] != components[centre]]
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[centre]).sum(
            axis=1, dtype=np.int64
        )
        max_distances = (
            (100 - percent) * (sizes[candidates] + sizes[centre]) // (100 + percent)
        )
        for leaf in candidates[distances <= max_distances]:
            if components[leaf] != components[centre]:
                intersection_size, union_size = intersection_and_union_sizes(
                    sets[centre], sets[leaf]
                )
                if 100 * intersection_size >= percent * union_size:
                    components[components == components[leaf]] = components[centre]
                    yield centre, leaf
