"""Tests for value encoding and SequenceFile framing, without Spark. Corrupt data is synthetic."""

import io
import os
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kvflow.formats import sequence_format, typed_columns
from kvflow.formats.cells import CELL_TYPE
from kvflow.formats.codecs import (
    CHECKSUMMED_CODECS,
    CODEC_CLASSES,
    DECOMPRESSORS,
    CorruptStreamError,
)
from kvflow.formats.sequence_format import (
    COMPRESSIONS,
    CorruptFileError,
    Reader,
    Writer,
)
from tests.support import naive_files
from tests.support.naive_files import Map, encode

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

LONGS = st.integers(-(2**63), 2**63 - 1)
VALUES = st.recursive(
    st.booleans() | LONGS | st.floats(allow_nan=False) | st.text() | st.binary(),
    lambda inner: (
        st.lists(inner, max_size=4)
        | st.lists(st.tuples(inner, inner), max_size=3).map(Map)
    ),
    max_leaves=12,
)
SMALL_MAPS = st.dictionaries(st.text(), st.lists(LONGS, max_size=3), max_size=3)
LAYOUTS = [
    (compression, codec) for compression in COMPRESSIONS for codec in CHECKSUMMED_CODECS
]


def as_stored(value):
    if isinstance(value, Map):
        return [as_stored(item) for entry in value.entries for item in entry]
    return list(map(as_stored, value)) if isinstance(value, list) else value


def to_encoded_column(*values):
    return pa.array(map(encode, values), CELL_TYPE)


def read_range(content, start, stop):
    batches = Reader(io.BytesIO(content)).read(start, stop)
    return [
        record
        for keys, values in batches
        for record in zip(keys.tolist(), values.tolist())
    ]


def test_integers_are_encoded_as_int32_when_they_fit():
    column = pa.array([2**31 - 1, 2**31, -(2**31), -(2**31) - 1])
    assert [encoded[0] for encoded in typed_columns.encode_column(column).tolist()] == [
        3,
        4,
        3,
        4,
    ]


@thorough_settings
@given(st.lists(st.tuples(st.text(), LONGS, SMALL_MAPS), max_size=5))
def test_column_encoding_round_trip(rows):
    map_type = pa.map_(pa.string(), pa.list_(pa.int64()))
    column = pa.array(
        rows, pa.struct({"a": pa.string(), "b": pa.int64(), "c": map_type})
    )
    for array in (
        column,
        column[1:],
        pa.concat_arrays([column] * 40),
        *column.flatten(),
    ):
        decoded = typed_columns.decode_column(
            typed_columns.encode_column(array), array.type
        )
        assert decoded.to_pylist(maps_as_pydicts="strict") == array.to_pylist(
            maps_as_pydicts="strict"
        )


@pytest.mark.parametrize(
    ("value", "declared"),
    [
        (True, pa.int64()),
        (1.0, pa.int64()),
        (2**31, pa.int32()),
        (1, pa.string()),
        (b"a", pa.string()),
        ([1, "a"], pa.list_(pa.int64())),
        (Map([(1, 2)]), pa.list_(pa.int64())),
        ([1, 2], pa.map_(pa.int64(), pa.int64())),
        ([1, 2], pa.struct({"only": pa.int64()})),
    ],
)
def test_decode_rejects_mismatched_types(value, declared):
    with pytest.raises(typed_columns.TypeMismatchError):
        typed_columns.decode_column(to_encoded_column(value), declared)


@pytest.mark.parametrize(("compression", "codec"), LAYOUTS)
def test_each_record_is_read_once_for_any_split_size(compression, codec, monkeypatch):
    monkeypatch.setattr(sequence_format, "_BATCH_BYTES", 150)
    records = [(encode("k" * (n * 37 % 200)), encode(n)) for n in range(25)]
    content = naive_files.build_file_from_encoded(
        records, compression, CODEC_CLASSES[codec]
    )
    for split_size in (1, 19, 20, 21, 333, len(content)):
        starts = range(0, len(content), split_size)
        splits = [read_range(content, start, start + split_size) for start in starts]
        assert [record for split in splits for record in split] == records


@pytest.mark.parametrize(("compression", "codec"), LAYOUTS)
def test_written_files_are_valid_and_splittable(compression, codec):
    records = [(f"key {n}", "v" * (n * 7919 % 9000)) for n in range(700)]
    stream = io.BytesIO()
    writer = Writer(stream, compression, codec)
    for batch in (records[:1], [], records[1:]):
        writer.write(
            to_encoded_column(*(key for key, _ in batch)),
            to_encoded_column(*(text for _, text in batch)),
        )
    content = stream.getvalue()
    parsed = naive_files.parse(content)
    assert (parsed.status, parsed.compression, parsed.records) == (
        "sound",
        compression,
        records,
    )
    assert 0 < len(read_range(content, len(content) // 2, len(content))) < len(records)


@pytest.mark.parametrize("compression", COMPRESSIONS)
def test_file_is_corrupt_unless_truncated_at_record_boundary(compression):
    content = naive_files.build_sequence_file(
        [(f"k{n}", n) for n in range(7)], compression
    )
    for length in range(len(content)):
        expected = naive_files.parse(content[:length])
        if expected.status == "sound":
            assert len(read_range(content[:length], 0, length)) == len(expected.records)
        else:
            with pytest.raises(CorruptFileError):
                read_range(content[:length], 0, length)


@pytest.mark.parametrize("codec", [naive_files.SNAPPY, naive_files.LZ4])
def test_decompresses_complete_frames_and_rejects_corrupt_frames(codec):
    uncompressed = bytes(range(40)) * 6
    framed = naive_files.ALL_CODECS[codec].compress(uncompressed)
    assert DECOMPRESSORS[codec](framed * 2) == uncompressed * 2
    for corrupt in [
        *(framed[:end] for end in range(5, len(framed))),
        framed[:12] + b"\xff" * 200,
    ]:
        with pytest.raises(CorruptStreamError):
            DECOMPRESSORS[codec](corrupt)
