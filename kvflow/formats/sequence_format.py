"""Reader and writer for version 6 SequenceFiles: header, records, blocks and sync points.

Spark's own reader needs the key and value classes on the JVM classpath, and no Spark
distribution ships the typed-bytes class. Tasks therefore read and write the format directly.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kvflow.formats import cells
from kvflow.formats.codecs import (
    CODEC_CLASSES,
    COMPRESSORS,
    DECOMPRESSORS,
    CorruptStreamError,
)
from kvflow.formats.typed_bytes import Tag

# A column of keys and a column of values.
Records = tuple[pa.Array, pa.Array]

# Writable class names as stored in file headers.
TYPED_BYTES = "org.apache.hadoop.typedbytes.TypedBytesWritable"
TEXT = "org.apache.hadoop.io.Text"
BYTES_WRITABLE = "org.apache.hadoop.io.BytesWritable"
BOOLEAN_WRITABLE = "org.apache.hadoop.io.BooleanWritable"
INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
FLOAT_WRITABLE = "org.apache.hadoop.io.FloatWritable"
DOUBLE_WRITABLE = "org.apache.hadoop.io.DoubleWritable"
COMPRESSIONS = ("none", "record", "block")

_MAGIC = b"SEQ\x06"
_SYNC_ESCAPE = b"\xff\xff\xff\xff"
_SYNC_EVERY_BYTES = 100 << 10
_BATCH_BYTES = 1 << 20
_LENGTH = struct.Struct(">i")
_WIDE_SIZE = re.compile(rb"\x8f.|\x8e..|\x8d...|\x8c....|[\x80-\xff]", re.DOTALL)


class CorruptFileError(ValueError):
    """Raised when the data does not follow the SequenceFile format."""


class Header(NamedTuple):
    key_class: str
    value_class: str
    compression: str
    codec_class: str | None
    sync_point: bytes


def _encode_vints(sizes) -> pa.Array:
    """Encode sizes as Hadoop VInts: one byte if below 128, else the byte 144 - n, then n bytes."""
    sizes = np.asarray(sizes, np.int64)
    num_bytes = np.searchsorted([1 << 7, 1 << 8, 1 << 16, 1 << 24], sizes, side="right")
    prefixed = sizes | np.where(num_bytes, (144 - num_bytes) << 8 * num_bytes, 0)
    data, offsets = cells.to_offsets(cells.from_numbers(prefixed, ">q"))
    return cells.cut(data, offsets[1:] - num_bytes - 1, offsets[1:])


def _decode_vints(data: bytes) -> np.ndarray:
    sizes = np.frombuffer(data, np.uint8).astype(np.int64)
    for match in _WIDE_SIZE.finditer(data):
        if len(match[0]) == 1:
            raise CorruptFileError("a size is negative or cut short")
        sizes[match.start()] = int.from_bytes(match[0][1:])
        sizes[match.start() + 1 : match.end()] = -1
    return sizes[sizes >= 0]


def _strip_length_prefix(stored: pa.Array) -> pa.Array:
    data, offsets = cells.to_offsets(stored)
    starts = offsets[:-1]
    sizes = offsets[1:] - offsets[:-1] - 4
    if (sizes < 0).any() or (cells.read_numbers_at(data, starts, ">i") != sizes).any():
        raise CorruptFileError("a key or value is longer or shorter than it says")
    return pc.binary_replace_slice(stored, 0, 4, b"")


def _text_to_typed_bytes(stored: pa.Array) -> pa.Array:
    vint_pattern = rb"(?s)^(?:" + _WIDE_SIZE.pattern + rb"|.)"
    text = pc.replace_substring_regex(stored, vint_pattern, b"", max_replacements=1)
    if not cells.joined(_encode_vints(pc.binary_length(text)), text).equals(stored):
        raise CorruptFileError("a text is longer or shorter than it says")
    return cells.joined(bytes([Tag.STRING]), cells.add_length_prefix(text))


_AS_TYPED_BYTES = {
    TYPED_BYTES: _strip_length_prefix,
    TEXT: _text_to_typed_bytes,
    BYTES_WRITABLE: partial(cells.joined, bytes([Tag.BYTES])),
    BOOLEAN_WRITABLE: partial(cells.joined, bytes([Tag.BOOLEAN])),
    INT_WRITABLE: partial(cells.joined, bytes([Tag.INT])),
    LONG_WRITABLE: partial(cells.joined, bytes([Tag.LONG])),
    FLOAT_WRITABLE: partial(cells.joined, bytes([Tag.FLOAT])),
    DOUBLE_WRITABLE: partial(cells.joined, bytes([Tag.DOUBLE])),
}
READABLE_CLASSES = tuple(_AS_TYPED_BYTES)


class Reader:
    """Reads records by byte range from a seekable stream. The header is parsed on construction."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.size = stream.seek(0, os.SEEK_END)
        stream.seek(0)
        self.header = self._read_header()
        self._first_record = stream.tell()

    def read(self, start: int, stop: int) -> Iterator[Records]:
        """Yield batches of keys and values, converted from their Writable class to typed bytes.

        A split owns the records after each sync point that starts in it; the first split also owns
        those right after the header. Non-overlapping splits that cover the file therefore yield
        each record exactly once.
        """
        position = self._find_sync_point(start, stop) if start else self._first_record
        if position is None:
            return
        self._stream.seek(position)
        read = (
            self._read_blocks
            if self.header.compression == "block"
            else self._read_records
        )
        for keys, values in read(stop):
            yield (
                _AS_TYPED_BYTES[self.header.key_class](keys),
                _AS_TYPED_BYTES[self.header.value_class](values),
            )

    def _take(self, count: int) -> bytes:
        if count > self.size or len(data := self._stream.read(count)) < count:
            raise CorruptFileError("the file is cut short")
        return data

    def _take_size(self) -> int:
        (first_byte,) = self._take(1)
        if first_byte >= 128 and not 136 <= first_byte < 144:
            raise CorruptFileError("a size is negative")
        return (
            first_byte
            if first_byte < 128
            else int.from_bytes(self._take(144 - first_byte))
        )

    def _take_sized(self) -> bytes:
        return self._take(self._take_size())

    def _take_name(self) -> str:
        return self._take_sized().decode(errors="replace")

    def _read_header(self) -> Header:
        if self._stream.read(4) != _MAGIC:
            raise CorruptFileError("not a version 6 SequenceFile")
        key_class = self._take_name()
        value_class = self._take_name()
        compressed, block_compressed = self._take(2)
        codec_class = self._take_name() if compressed else None
        (num_metadata_pairs,) = _LENGTH.unpack(self._take(4))
        if num_metadata_pairs < 0:
            raise CorruptFileError("the metadata count is negative")
        for _ in range(2 * num_metadata_pairs):
            self._take_sized()
        compression = (
            ("block" if block_compressed else "record") if compressed else "none"
        )
        sync_point = _SYNC_ESCAPE + self._take(16)
        return Header(key_class, value_class, compression, codec_class, sync_point)

    def _find_sync_point(self, start: int, stop: int) -> int | None:
        sync_point = self.header.sync_point
        for offset in range(max(start, self._first_record), stop, _SYNC_EVERY_BYTES):
            self._stream.seek(offset)
            window = self._stream.read(
                min(_SYNC_EVERY_BYTES, stop - offset) + len(sync_point) - 1
            )
            if (index := window.find(sync_point)) >= 0:
                return offset + index
        return None

    def _check_sync_point(self, actual: bytes) -> None:
        if actual != self.header.sync_point:
            raise CorruptFileError("a sync point does not match the header")

    def _decompress(self, data: bytes) -> bytes:
        try:
            return DECOMPRESSORS[self.header.codec_class](data)
        except CorruptStreamError as error:
            raise CorruptFileError(str(error)) from None

    def _read_records(self, stop: int) -> Iterator[Records]:
        read_length = _LENGTH.unpack_from
        sync_size = len(self.header.sync_point)
        reached_stop = False
        while not reached_stop and (position := self._stream.tell()) < self.size:
            # Read ahead so any length prefix or sync point that starts in the batch is complete.
            chunk = self._stream.read(_BATCH_BYTES + sync_size)
            starts = []
            cursor = 0
            limit = min(_BATCH_BYTES, len(chunk) - 7)
            while cursor < limit:
                (length,) = read_length(chunk, cursor)
                if length >= 0:
                    starts.append(cursor)
                    cursor += 8 + length
                    continue
                self._check_sync_point(chunk[cursor : cursor + sync_size])
                if reached_stop := position + cursor >= stop:
                    break
                cursor += sync_size
            chunk += self._take(max(cursor, 8, len(chunk)) - len(chunk))
            self._stream.seek(position + cursor)
            if starts:
                yield self._cut_records(chunk, np.array(starts))

    def _cut_records(self, chunk: bytes, starts: np.ndarray) -> Records:
        ends = starts + 8 + cells.read_numbers_at(chunk, starts, ">I")
        key_ends = starts + 8 + cells.read_numbers_at(chunk, starts + 4, ">I")
        if (key_ends > ends).any():
            raise CorruptFileError("a key is longer than its record")
        keys = cells.cut(chunk, starts + 8, key_ends)
        values = cells.cut(chunk, key_ends, ends)
        if self.header.compression == "record":
            values = cells.map_distinct(self._decompress, values)
        return keys, values

    def _read_blocks(self, stop: int) -> Iterator[Records]:
        while (position := self._stream.tell()) < self.size:
            self._check_sync_point(self._take(len(self.header.sync_point)))
            if position >= stop:
                return
            count = self._take_size()
            yield self._read_block_column(count), self._read_block_column(count)

    def _read_block_column(self, count: int) -> pa.Array:
        sizes = _decode_vints(self._decompress(self._take_sized()))
        data = self._decompress(self._take_sized())
        if len(sizes) != count or sizes.sum() != len(data):
            raise CorruptFileError("the sizes in a block do not match its contents")
        return cells.from_offsets(data, cells.sizes_to_offsets(sizes))


class Writer:
    """Writes a typed-bytes SequenceFile, with sync points that make it splittable."""

    def __init__(
        self, stream: BinaryIO, compression: str, codec: str, block_bytes: int = 1 << 20
    ):
        self._stream = stream
        self._block_bytes = block_bytes
        self._compression = compression
        self._compress = COMPRESSORS[codec]
        self._sync_point = _SYNC_ESCAPE + os.urandom(16)

        compressed = compression != "none"
        header = [
            _MAGIC,
            _add_vint_prefix(TYPED_BYTES.encode()) * 2,
            bytes((compressed, compression == "block")),
            _add_vint_prefix(CODEC_CLASSES[codec].encode()) if compressed else b"",
            _LENGTH.pack(0),
            self._sync_point[4:],
        ]
        stream.write(b"".join(header))

    def write(
        self, keys: pa.Array, values: pa.Array
    ) -> list[tuple[int, int, pa.Array]]:
        """Append records whose keys and values are typed bytes.

        Returns one tuple per sync point written: its start offset, the end offset of its records,
        and their keys.
        """
        raw_keys = keys
        keys = cells.add_length_prefix(keys)
        values = cells.add_length_prefix(values)
        is_block = self._compression == "block"
        serialize = self._frame_block if is_block else self._frame_records
        record_offsets = (cells.to_offsets(keys)[1] + cells.to_offsets(values)[1])[:-1]
        sync_interval = (
            self._block_bytes if is_block else min(self._block_bytes, _SYNC_EVERY_BYTES)
        )
        segment_ids = record_offsets // sync_interval
        segments = []
        if self._compression == "record":
            values = cells.map_distinct(self._compress, values)
        for first, end in pairwise(
            [*np.flatnonzero(np.diff(segment_ids, prepend=-1)), len(keys)]
        ):
            start = self._stream.tell()
            self._stream.write(
                self._sync_point + serialize(keys[first:end], values[first:end])
            )
            segments.append((start, self._stream.tell(), raw_keys[first:end]))
        return segments

    def _frame_records(self, keys: pa.Array, values: pa.Array) -> bytes:
        payloads = cells.joined(keys, values)
        lengths = (
            cells.from_numbers(pc.binary_length(part), ">i")
            for part in (payloads, keys)
        )
        return cells.concat_to_bytes(cells.joined(*lengths, payloads))

    def _frame_block(self, keys: pa.Array, values: pa.Array) -> bytes:
        block = [cells.concat_to_bytes(_encode_vints([len(keys)]))]
        for column in (keys, values):
            for part in (_encode_vints(pc.binary_length(column)), column):
                block.append(
                    _add_vint_prefix(self._compress(cells.concat_to_bytes(part)))
                )
        return b"".join(block)


def _add_vint_prefix(data: bytes) -> bytes:
    return cells.concat_to_bytes(_encode_vints([len(data)])) + data
