"""PNG encoding for 8-bit RGB and RGBA images."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_ZLIB_HEADER = b"\x78\x01"
_ADLER_MODULUS = 65521

# Each scanline starts with a filter type: None (raw bytes) or Up (delta from the previous line).
_AS_IS, _LIKE_ABOVE = b"\x00", b"\x02"


class PngEncoder:
    """PNG encoder for fixed-width images with repeated scanlines, such as upscaled chips.

    A repeated scanline is all zeros under the Up filter, regardless of its content. These runs are
    compressed once and cached, so cost scales with the distinct scanlines, not the image height.
    """

    def __init__(self, width: int, alpha: bool = False) -> None:
        self.width = width
        self.channels, self._colour_type = (4, 6) if alpha else (3, 2)
        self._stretches: dict[int, tuple[bytes, int, int]] = {}

    def encode(self, scanlines: np.ndarray, repeats: np.ndarray) -> bytes:
        """Encode ``scanlines`` (each width x channels) as PNG, repeating each ``repeats`` times."""
        compressor = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
        parts = [_ZLIB_HEADER]
        checksum = zlib.adler32(b"")
        for scanline, count in zip(scanlines, repeats.tolist()):
            data = _AS_IS + scanline.tobytes()
            parts.append(compressor.compress(data))
            checksum = zlib.adler32(data, checksum)
            if count > 1:
                compressed, run_checksum, length = self._stretch(count - 1)
                parts += compressor.flush(zlib.Z_FULL_FLUSH), compressed
                checksum = _combine_adler32(checksum, run_checksum, length)
        parts += compressor.flush(), struct.pack(">I", checksum)
        header = struct.pack(
            ">IIBBBBB", self.width, repeats.sum(), 8, self._colour_type, 0, 0, 0
        )
        chunks = (
            _encode_chunk(b"IHDR", header),
            _encode_chunk(b"IDAT", b"".join(parts)),
            _encode_chunk(b"IEND", b""),
        )
        return SIGNATURE + b"".join(chunks)

    def _stretch(self, count: int) -> tuple[bytes, int, int]:
        """Return the compressed bytes, checksum and raw length of ``count`` repeated scanlines."""
        if count not in self._stretches:
            data = (_LIKE_ABOVE + bytes(self.channels * self.width)) * count
            compressor = zlib.compressobj(6, wbits=-zlib.MAX_WBITS, strategy=zlib.Z_RLE)
            compressed = compressor.compress(data) + compressor.flush(zlib.Z_FULL_FLUSH)
            self._stretches[count] = compressed, zlib.adler32(data), len(data)
        return self._stretches[count]


def _combine_adler32(head: int, tail: int, tail_length: int) -> int:
    """Combine two byte strings' Adler-32 checksums into the checksum of their concatenation."""
    head_high, head_low = divmod(head, 1 << 16)
    tail_high, tail_low = divmod(tail, 1 << 16)
    low = (head_low + tail_low - 1) % _ADLER_MODULUS
    high = (head_high + tail_high + tail_length * (head_low - 1)) % _ADLER_MODULUS
    return high << 16 | low


def _encode_chunk(tag: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + tag
        + data
        + struct.pack(">I", zlib.crc32(tag + data))
    )
