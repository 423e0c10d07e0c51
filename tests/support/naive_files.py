"""A deliberately simple reference implementation of the SequenceFile format, sharing no code with kvflow."""

import bz2
import gzip
import struct
import zlib
from dataclasses import dataclass

import pyarrow as pa

TYPED_BYTES_WRITABLE = "org.apache.hadoop.typedbytes.TypedBytesWritable"
TEXT_WRITABLE = "org.apache.hadoop.io.Text"
INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
ZLIB = "org.apache.hadoop.io.compress.DefaultCodec"
GZIP = "org.apache.hadoop.io.compress.GzipCodec"
BZIP2 = "org.apache.hadoop.io.compress.BZip2Codec"
SNAPPY = "org.apache.hadoop.io.compress.SnappyCodec"
LZ4 = "org.apache.hadoop.io.compress.Lz4Codec"
CODECS = {ZLIB: zlib, GZIP: gzip, BZIP2: bz2}
SYNC_MARKER = bytes(range(100, 116))
SYNC = b"\xff" * 4 + SYNC_MARKER

_FIXED_WIDTH_FORMATS = {1: ">b", 2: ">?", 3: ">i", 4: ">q", 5: ">f", 6: ">d"}


@dataclass
class Map:
    """A typed bytes map, held as (key, value) entries in serialized order."""

    entries: list


@dataclass
class ParsedFile:
    status: str
    key_class: str = None
    value_class: str = None
    compression: str = None
    codec: str = None
    records: list = None


class Cursor:
    def __init__(self, data):
        self.data, self.at = data, 0

    def more(self):
        return self.at < len(self.data)

    def take(self, count):
        if count < 0 or self.at + count > len(self.data):
            raise ValueError("cut short")
        self.at += count
        return self.data[self.at - count : self.at]

    def count(self):
        (number,) = struct.unpack(">i", self.take(4))
        if number < 0:
            raise ValueError("negative")
        return number

    def size(self):
        (first_byte,) = self.take(1)
        return (
            first_byte
            if first_byte < 128
            else int.from_bytes(self.take(144 - first_byte))
        )

    def sized(self):
        return self.take(self.size())

    def skip(self, expected):
        matched = self.data.startswith(expected, self.at)
        self.at += len(expected) * matched
        return matched


def pack_int32(number):
    return struct.pack(">i", number)


def size(number):
    value_bytes = number.to_bytes(8).lstrip(b"\0")
    return (
        bytes([number])
        if number < 128
        else bytes([144 - len(value_bytes)]) + value_bytes
    )


def sized(data):
    return size(len(data)) + data


def _copy_back_reference(out, distance, length):
    for _ in range(length):
        out.append(out[-distance])


def _decompress_lz4(cursor):
    def read_length(nibble):
        extra = 255 * (nibble == 15)
        while extra == 255:
            (extra,) = cursor.take(1)
            nibble += extra
        return nibble

    out = bytearray()
    while cursor.more():
        (token,) = cursor.take(1)
        out += cursor.take(read_length(token >> 4))
        if cursor.more():
            _copy_back_reference(
                out,
                int.from_bytes(cursor.take(2), "little"),
                4 + read_length(token & 15),
            )
    return out


def _decompress_snappy(cursor):
    varint_bytes = [*cursor.take(1)]
    while varint_bytes[-1] > 127:
        varint_bytes += cursor.take(1)
    length = sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes))
    return pa.decompress(cursor.data, length, "snappy", asbytes=True)


@dataclass
class FramedCodec:
    """A Snappy or LZ4 codec that writes multiple frames per stream and multiple blocks per frame."""

    name: str

    def compress(self, data):
        out = pack_int32(0)
        for frame in (data[start : start + 250] for start in range(0, len(data), 250)):
            out += pack_int32(len(frame))
            for start in range(0, len(frame), 100):
                block = pa.compress(frame[start : start + 100], self.name, asbytes=True)
                out += pack_int32(len(block)) + block
        return out

    def decompress(self, data):
        decompress_block = (
            _decompress_snappy if self.name == "snappy" else _decompress_lz4
        )
        cursor, out = Cursor(data), b""
        while cursor.more():
            end = len(out) + cursor.count()
            while len(out) < end:
                out += decompress_block(Cursor(cursor.take(cursor.count())))
        return out


ALL_CODECS = CODECS | {SNAPPY: FramedCodec("snappy"), LZ4: FramedCodec("lz4_raw")}


def encode(value):
    if isinstance(value, bool):
        return bytes([2, value])
    if isinstance(value, int):
        tag = 3 if -(2**31) <= value < 2**31 else 4
        return bytes([tag]) + struct.pack(_FIXED_WIDTH_FORMATS[tag], value)
    if isinstance(value, float):
        return b"\x06" + struct.pack(">d", value)
    if isinstance(value, str):
        return b"\x07" + pack_int32(len(value.encode())) + value.encode()
    if isinstance(value, bytes):
        return b"\x00" + pack_int32(len(value)) + value
    if isinstance(value, Map):
        body = b"".join(encode(key) + encode(item) for key, item in value.entries)
        return b"\x0a" + pack_int32(len(value.entries)) + body
    return b"\x08" + pack_int32(len(value)) + b"".join(map(encode, value))


def decode(data):
    """Decode a single typed bytes value, raising ``ValueError`` if ``data`` is malformed."""
    cursor = Cursor(data)

    def read_value():
        (tag,) = cursor.take(1)
        if tag in _FIXED_WIDTH_FORMATS:
            return struct.unpack(
                _FIXED_WIDTH_FORMATS[tag],
                cursor.take(struct.calcsize(_FIXED_WIDTH_FORMATS[tag])),
            )[0]
        if tag in (0, 7):
            body = cursor.take(cursor.count())
            return body.decode() if tag else body
        if tag == 8:
            return [read_value() for _ in range(cursor.count())]
        if tag == 9:
            return [read_value() for _ in iter(lambda: cursor.skip(b"\xff"), True)]
        if tag == 10:
            return Map([(read_value(), read_value()) for _ in range(cursor.count())])
        raise ValueError("unknown tag")

    decoded = read_value()
    if cursor.more():
        raise ValueError("bytes left over")
    return decoded


def build_file_from_cells(
    cells,
    compression="none",
    codec=ZLIB,
    classes=(TYPED_BYTES_WRITABLE, TYPED_BYTES_WRITABLE),
    sync_interval=3,
):
    """Build a SequenceFile from already serialized (key, value) pairs."""
    compress = ALL_CODECS.get(codec, zlib).compress
    out = b"SEQ\x06" + sized(classes[0].encode()) + sized(classes[1].encode())
    out += bytes([compression != "none", compression == "block"])
    out += b"" if compression == "none" else sized(codec.encode())
    out += pack_int32(1) + sized(b"made by") + sized(b"a test" * 40) + SYNC_MARKER
    for start in range(0, len(cells), sync_interval):
        batch = cells[start : start + sync_interval]
        if compression == "block":
            out += SYNC + size(len(batch))
            for column in zip(*batch):
                out += sized(compress(b"".join(size(len(cell)) for cell in column)))
                out += sized(compress(b"".join(column)))
            continue
        out += SYNC if start else b""
        for key, value in batch:
            value = compress(value) if compression == "record" else value
            out += (
                pack_int32(len(key) + len(value)) + pack_int32(len(key)) + key + value
            )
    return out


def build_file_from_encoded(encoded_records, *args, **kwargs):
    cells = [
        tuple(pack_int32(len(field)) + field for field in record)
        for record in encoded_records
    ]
    return build_file_from_cells(cells, *args, **kwargs)


def build_sequence_file(records, *args, **kwargs):
    return build_file_from_encoded(
        [tuple(map(encode, record)) for record in records], *args, **kwargs
    )


def _decode_cell(cell, class_name):
    cursor = Cursor(cell)
    if class_name == TYPED_BYTES_WRITABLE:
        value = decode(cursor.take(cursor.count()))
    elif class_name == TEXT_WRITABLE:
        value = cursor.sized().decode()
    else:
        value = int.from_bytes(
            cursor.take({INT_WRITABLE: 4, LONG_WRITABLE: 8}[class_name]), signed=True
        )
    if cursor.more():
        raise ValueError("bytes left over")
    return value


def _iter_cells(cursor, sync, compression, decompress):
    while cursor.more():
        at_sync = cursor.skip(sync)
        if compression == "block":
            if not at_sync:
                raise ValueError("no sync point")
            count, columns = cursor.size(), []
            for _ in range(2):
                sizes, data = Cursor(decompress(cursor.sized())), Cursor(
                    decompress(cursor.sized())
                )
                columns.append([data.take(sizes.size()) for _ in range(count)])
            yield from zip(*columns)
        elif not at_sync:
            length = cursor.count()
            key_length = cursor.count()
            key = cursor.take(key_length)
            value = cursor.take(length - key_length)
            yield key, decompress(value) if compression == "record" else value


def parse(data, codecs=CODECS, decode_cell=_decode_cell) -> ParsedFile:
    cursor = Cursor(data)
    try:
        if not cursor.skip(b"SEQ\x06"):
            raise ValueError("no magic")
        classes = cursor.sized().decode(), cursor.sized().decode()
        compressed, block_compressed = cursor.take(2)
        codec = cursor.sized().decode() if compressed else None
        for _ in range(2 * cursor.count()):
            cursor.sized()
        sync = b"\xff" * 4 + cursor.take(16)
    except ValueError:
        return ParsedFile("no_header")

    compression = (
        "none" if not compressed else "block" if block_compressed else "record"
    )
    if compressed and codec not in codecs:
        return ParsedFile("unknown_codec", *classes, compression, codec)
    try:
        cells = _iter_cells(
            cursor, sync, compression, codecs.get(codec, zlib).decompress
        )
        records = [tuple(map(decode_cell, pair, classes)) for pair in cells]
    except (ValueError, KeyError, OSError, EOFError, zlib.error):
        records = None
    status = "damaged" if records is None else "sound"
    if classes != (TYPED_BYTES_WRITABLE, TYPED_BYTES_WRITABLE):
        status = "other_class"
    return ParsedFile(status, *classes, compression, codec, records)


def read_raw_records(data):
    """Return the undecoded typed bytes of every key and value, for any supported codec."""
    return parse(data, ALL_CODECS, lambda cell, _: cell[4:]).records


def is_valid_count_file(parsed: ParsedFile) -> bool:
    """Return whether the file is valid and contains only (string, integer) records."""
    return parsed.status == "sound" and all(
        type(key) is str and type(value) is int for key, value in parsed.records
    )
