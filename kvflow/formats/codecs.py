"""SequenceFile compression codecs, identified by the class names stored in file headers."""

from __future__ import annotations

import bz2
import zlib
from bisect import bisect_left
from collections.abc import Callable
from functools import partial

import pyarrow as pa

CODEC_CLASSES = {
    "zlib": "org.apache.hadoop.io.compress.DefaultCodec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
    "lz4": "org.apache.hadoop.io.compress.Lz4Codec",
}
ALL_CODECS = tuple(CODEC_CLASSES)

# Codecs whose streams include checksums. Only these can be written; reading the others is opt-in.
CHECKSUMMED_CODECS = ("zlib", "gzip", "bzip2")

# Twice as fast as zlib's default level, at the cost of about 10% larger files.
_DEFLATE_LEVEL = 3

# Upper bound on the ratio of decompressed to compressed size for an LZ4 or Snappy block.
_MAX_EXPANSION_RATIO = 255


class CorruptStreamError(ValueError):
    """Raised when compressed data is not valid for its codec."""


def _deflate(data: bytes) -> bytes:
    if len(data) > 256:
        return zlib.compress(data, _DEFLATE_LEVEL)
    # Initializing the full window would take ten times as long as compressing a short value.
    compressor = zlib.compressobj(wbits=9, memLevel=1)
    return compressor.compress(data) + compressor.flush()


def _decompress_streams(new_decompressor: Callable, data: bytes) -> bytes:
    decompressed = b""
    while True:
        decompressor = new_decompressor()
        try:
            decompressed += decompressor.decompress(data)
        except (zlib.error, OSError) as error:
            raise CorruptStreamError(
                f"a compressed stream is broken: {error}"
            ) from None
        if not decompressor.eof:
            raise CorruptStreamError("a compressed stream is cut short")
        if not (data := decompressor.unused_data):
            return decompressed


def _decompress_frames(
    read_block: Callable[[bytes, int], bytes | None], data: bytes
) -> bytes:
    """Decompress frames: each is an uncompressed size, then length-prefixed blocks that fill it."""
    blocks, pos, remaining = [], 0, 0
    while remaining or pos < len(data):
        length = int.from_bytes(data[pos : pos + 4])
        pos = pos + 4
        if pos + (length if remaining else 0) > len(data):
            raise CorruptStreamError("a compressed stream is cut short")
        if not remaining:
            remaining = length
        elif block := read_block(
            data[pos : pos + length], min(remaining, _MAX_EXPANSION_RATIO * length)
        ):
            blocks.append(block)
            pos = pos + length
            remaining = remaining - len(block)
        else:
            raise CorruptStreamError("a compressed block is broken")
    return b"".join(blocks)


def _try_decompress(codec: str, block: bytes, size: int) -> bytes | None:
    try:
        return pa.decompress(block, size, codec, asbytes=True)
    except (OSError, pa.ArrowInvalid):
        return None


def _decompress_snappy_block(block: bytes, most: int) -> bytes | None:
    size = 0
    for i, byte in enumerate(block[:5]):
        size |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            break
    return _try_decompress("snappy", block, size) if size <= most else None


def _decompress_lz4_block(block: bytes, most: int) -> bytes | None:
    """Decompress a raw LZ4 block into at most ``most`` bytes, or return None on failure.

    The uncompressed size is not stored, so binary search for the smallest buffer that fits.
    """

    def fits(size: int) -> bool:
        return _try_decompress("lz4_raw", block, size) is not None

    size = bisect_left(range(most), True, key=fits) if most and fits(most - 1) else most
    return _try_decompress("lz4_raw", block, size)


COMPRESSORS = {
    "zlib": _deflate,
    "gzip": partial(zlib.compress, level=_DEFLATE_LEVEL, wbits=31),
    "bzip2": bz2.compress,
}
DECOMPRESSORS = {
    CODEC_CLASSES["zlib"]: partial(_decompress_streams, zlib.decompressobj),
    CODEC_CLASSES["gzip"]: partial(
        _decompress_streams, partial(zlib.decompressobj, wbits=31)
    ),
    CODEC_CLASSES["bzip2"]: partial(_decompress_streams, bz2.BZ2Decompressor),
    CODEC_CLASSES["snappy"]: partial(_decompress_frames, _decompress_snappy_block),
    CODEC_CLASSES["lz4"]: partial(_decompress_frames, _decompress_lz4_block),
}
