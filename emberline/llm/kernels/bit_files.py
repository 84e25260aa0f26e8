"""A file format for bit-packed, fixed-width token ids.

All numbers are little-endian, and those after the blocks are signed 64-bit integers:

    blocks         ``block_tokens`` ids each, least significant bit first; the last may be shorter
    block offsets  the byte offset of each block, plus the end of the last
    bounds         the token offset of each document, plus the end of the last
    doc ids        the non-null document ids; documents with an id are stored first
    footer         ``MAGIC``, bits, block_tokens, block count, document count, doc id count
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAGIC = b"TOKBITS1"
_FOOTER_FORMAT = "<8s5q"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def _iter_bit_offsets(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (id index, byte index, bit offset) for each overlap of eight ids in ``bits`` bytes."""
    for lane in range(8):
        for byte in range(lane * bits // 8, ((lane + 1) * bits + 7) // 8):
            yield lane, byte, lane * bits - 8 * byte


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each, zero-padded to a multiple of eight ids."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"Id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids.astype(np.uint32), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane, byte, shift in _iter_bit_offsets(bits):
        shifted = groups[:, lane] << shift if shift >= 0 else groups[:, lane] >> -shift
        packed[:, byte] |= shifted.astype(np.uint8)
    return packed.tobytes()


def unpack_bits(data: bytes, bits: int) -> np.ndarray:
    """Unpack the ids written by ``pack_bits``, including the padding."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits).astype(np.uint32)
    groups = np.zeros((len(packed), 8), "<u4")
    for lane, byte, shift in _iter_bit_offsets(bits):
        groups[:, lane] |= (
            packed[:, byte] >> shift if shift >= 0 else packed[:, byte] << -shift
        )
    return groups.ravel() & np.uint32(2**bits - 1)


def serialize_bit_file(
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: np.ndarray,
    bits: int,
    block_tokens: int,
) -> list[bytes]:
    """Serialize documents of ``lengths`` tokens into file parts. Null ``doc_ids`` must be last."""
    starts = range(0, len(ids), block_tokens)
    blocks = [pack_bits(ids[start : start + block_tokens], bits) for start in starts]
    non_null_ids = doc_ids.drop_null().to_numpy()
    index = np.r_[
        0, np.cumsum(list(map(len, blocks))), 0, np.cumsum(lengths), non_null_ids
    ]
    footer = struct.pack(
        _FOOTER_FORMAT,
        MAGIC,
        bits,
        block_tokens,
        len(blocks),
        len(doc_ids),
        len(non_null_ids),
    )
    return [*blocks, index.astype("<i8").tobytes(), footer]


class BitFile:
    """A token file reader that exposes the ``doc_ids`` and token ``bounds`` of its documents."""

    def __init__(self, source: pa.NativeFile) -> None:
        index_end = source.size() - _FOOTER_BYTES
        if index_end < 0 or not (
            footer := source.read_at(_FOOTER_BYTES, index_end)
        ).startswith(MAGIC):
            raise ValueError("Not a complete token file")
        _, self.bits, self._block_tokens, num_blocks, num_docs, num_doc_ids = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        index_size = 8 * (num_blocks + num_docs + num_doc_ids + 2)
        index = np.frombuffer(source.read_at(index_size, index_end - index_size), "<i8")
        self._offsets, self.bounds, doc_ids = np.split(
            index, [num_blocks + 1, num_blocks + num_docs + 2]
        )
        null_ids = pa.nulls(num_docs - num_doc_ids, pa.int64())
        self.doc_ids = pa.concat_arrays([pa.array(doc_ids), null_ids])
        self._source = source

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        first = start // self._block_tokens
        last = (stop - 1) // self._block_tokens
        offsets = self._offsets[first : last + 2].tolist()
        blocks = [
            unpack_bits(self._source.read_at(end - offset, offset), self.bits)[
                : self._block_tokens
            ]
            for offset, end in zip(offsets, offsets[1:])
        ]
        return np.concatenate(blocks)[start % self._block_tokens :][: stop - start]
