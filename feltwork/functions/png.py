"""Minimal PNG codec: 8-bit RGB, a single IDAT chunk and no scanline filtering."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_SIZE_OFFSET, _DATA_OFFSET = 16, 41


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(image: np.ndarray) -> bytes:
    """Encode an RGB image as PNG bytes."""
    height, width, _ = image.shape
    scanlines = np.insert(image.reshape(height, 3 * width), 0, 0, axis=1)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (
        _SIGNATURE
        + _encode_chunk(b"IHDR", header)
        + _encode_chunk(b"IDAT", zlib.compress(scanlines.tobytes()))
        + _encode_chunk(b"IEND", b"")
    )


def decode_png(png_bytes: bytes) -> np.ndarray:
    """Decode PNG bytes produced by ``encode_png`` into an RGB image."""
    width, height = struct.unpack_from(">II", png_bytes, _SIZE_OFFSET)
    scanlines = np.frombuffer(
        zlib.decompressobj().decompress(png_bytes[_DATA_OFFSET:]), np.uint8
    )
    return scanlines.reshape(height, 1 + 3 * width)[:, 1:].reshape(height, width, 3)
