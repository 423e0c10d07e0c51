"""Parallel reader for key/value files (typed-bytes SequenceFiles).

A scan processes input *splits* (the ``pieces`` argument), given as a DataFrame or as
:class:`~kvflow.sources.inputs.InputSplits`. A split is either a byte range of a file
(``path, start, stop``) or a whole file held in a DataFrame row (``path, content``).
"""

from __future__ import annotations

import io
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kvflow.formats import shapes
from kvflow.formats.cells import CELL_TYPE
from kvflow.formats.codecs import CHECKSUMMED_CODECS, CODEC_CLASSES
from kvflow.formats.sequence_format import (
    TYPED_BYTES,
    CorruptFileError,
    Header,
    Reader,
    Records,
)
from kvflow.formats.typed_bytes import MalformedValue
from kvflow.formats.typed_columns import TypeMismatchError, check_column, decode_column
from kvflow.functions.types import Schema, pair_schema
from kvflow.session import BatchFunction, map_batches
from kvflow.sources import filesystem
from kvflow.sources.inputs import Paths, InputSplits, find_inputs

KeyFilter = Callable[[pa.Array], pa.BooleanArray]

RECORD_NUMBER = "record_number"

RAW_SCHEMA = "key binary, value binary"
_BATCH_BYTES = 1 << 20


class UnreadableFileError(ValueError):
    """Raised for corrupt or unsupported file content. ``status`` is a short code for ``reason``."""

    def __init__(
        self, path: str, status: str, reason: str, header: Header | None = None
    ):
        super().__init__(f"Cannot read {path} ({status}): {reason}")
        self.status = status
        self.reason = reason
        self.header = header


class AcceptedFormats(NamedTuple):
    """The key/value classes and codecs a scan accepts. Any other class or codec fails the scan."""

    classes: Collection[str] = (TYPED_BYTES,)
    codecs: Collection[str] = CHECKSUMMED_CODECS


class _RecordChunk(NamedTuple):
    """Consecutive undecoded records from a split. ``skipped`` is their record offset within it."""

    piece: dict
    skipped: int
    records: Records


@contextmanager
def _wrap_read_errors(
    path: str, header: Header | None = None, damage: str = "damaged"
) -> Iterator[None]:
    try:
        yield
    except (CorruptFileError, MalformedValue) as error:
        raise UnreadableFileError(path, damage, str(error), header) from None
    except TypeMismatchError as error:
        raise UnreadableFileError(path, "other_types", str(error), header) from None


@contextmanager
def open_piece(
    piece: dict, accepted: AcceptedFormats = AcceptedFormats()
) -> Iterator[tuple[Header, Iterator[Records]]]:
    """Open a split and yield its header and an iterator over its undecoded records.

    Content errors, including those inside the ``with`` block, raise :class:`UnreadableFileError`.
    I/O errors propagate unchanged, so Spark retries the task and a valid file is never reported
    as corrupt.
    """
    path = piece["path"]
    stream = (
        io.BytesIO(piece["content"])
        if "content" in piece
        else filesystem.open_input(path)
    )
    with stream:
        with _wrap_read_errors(path, damage="no_header"):
            reader = Reader(stream)
        header = reader.header
        if header.codec_class not in (
            None,
            *(CODEC_CLASSES[name] for name in accepted.codecs),
        ):
            raise UnreadableFileError(
                path, "unknown_codec", f"codec {header.codec_class}", header
            )
        for name in (header.key_class, header.value_class):
            if name not in accepted.classes:
                raise UnreadableFileError(path, "other_class", f"class {name}", header)
        with _wrap_read_errors(path, header):
            yield header, reader.read(
                piece.get("start", 0), piece.get("stop", reader.size)
            )


def _read_chunks(
    batches: Iterable[pa.RecordBatch], accepted: AcceptedFormats
) -> Iterator[list[_RecordChunk]]:
    """Yield a task's record chunks in groups, buffering small files to decode them together."""
    chunks, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_piece(split, accepted) as (_, record_batches):
            record_offset = 0
            for keys, values in record_batches:
                chunks.append(_RecordChunk(split, record_offset, (keys, values)))
                record_offset += len(keys)
                buffered_bytes += (
                    keys.get_total_buffer_size() + values.get_total_buffer_size()
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield chunks
                    chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def _decode_chunks(
    chunks: list[_RecordChunk],
    column_index: int,
    data_type: pa.DataType | None,
    raw: bool,
) -> pa.Array:
    """Decode the key or value column as ``data_type``, or only validate its encoding if None.

    With ``raw``, the column is still validated but the encoded bytes are returned.
    """
    decode = (
        check_column
        if data_type is None
        else partial(decode_column, data_type=data_type)
    )
    encoded = pa.concat_arrays([chunk.records[column_index] for chunk in chunks])
    try:
        decoded = decode(encoded)
    except (MalformedValue, TypeMismatchError):
        for chunk in chunks:
            with _wrap_read_errors(chunk.piece["path"]):
                decode(chunk.records[column_index])
        raise
    return encoded.cast(pa.binary()) if raw else decoded


def _build_passthrough_column(chunks: list[_RecordChunk], field: pa.Field) -> pa.Array:
    counts = [len(chunk.records[0]) for chunk in chunks]
    if field.name == RECORD_NUMBER:
        start_numbers = (chunk.piece[RECORD_NUMBER] + chunk.skipped for chunk in chunks)
        return pa.array(
            np.concatenate(
                [start + np.arange(n) for start, n in zip(start_numbers, counts)]
            )
        )
    chunk_values = pa.array([chunk.piece[field.name] for chunk in chunks], field.type)
    return chunk_values.take(np.repeat(np.arange(len(chunks)), counts))


def read_records(
    pieces: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    types: Sequence[pa.DataType | None],
    raw: bool = False,
    accepted: AcceptedFormats = AcceptedFormats(),
    key_filter: KeyFilter | None = None,
) -> Iterator[pa.RecordBatch]:
    """Read one task's splits. ``schema`` lists any passthrough columns, then the key and value."""
    *passthrough_fields, _, _ = schema
    for chunks in _read_chunks(pieces, accepted):
        columns = [
            _build_passthrough_column(chunks, field) for field in passthrough_fields
        ]
        columns += [
            _decode_chunks(chunks, i, data_type, raw)
            for i, data_type in enumerate(types)
        ]
        records = pa.record_batch(columns, schema)
        if key_filter:
            records = records.filter(
                key_filter(pa.concat_arrays([chunk.records[0] for chunk in chunks]))
            )
        yield records


def _map_splits(
    pieces: DataFrame | InputSplits, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    if isinstance(pieces, InputSplits):
        return pieces.map(func, schema)
    return map_batches(pieces, func, schema)


def scan_splits(
    pieces: DataFrame | InputSplits,
    schema: Schema | None = None,
    *,
    raw: bool = False,
    keep: Sequence[str] = (),
    key_filter: KeyFilter | None = None,
    **accepted: Collection[str],
) -> DataFrame:
    """Read each split's records, prefixed with its ``keep`` columns. See :func:`read_pairs`.

    If ``keep`` includes ``record_number``, it starts at the split's value and increments per
    record. ``key_filter`` takes the keys as typed bytes and returns a mask of records to keep.
    """
    accepted = AcceptedFormats(**accepted)
    if schema is None and not raw:
        schema = infer_schema(pieces, accepted)
    types = to_arrow_schema(pair_schema(schema)).types if schema else (None, None)
    record_schema = pair_schema(RAW_SCHEMA if raw else schema)
    output_schema = StructType(
        [pieces.schema[name] for name in keep] + record_schema.fields
    )
    options = {
        "schema": to_arrow_schema(output_schema),
        "types": types,
        "raw": raw,
        "accepted": accepted,
    }
    return _map_splits(
        pieces, partial(read_records, key_filter=key_filter, **options), output_schema
    )


def read_pairs(
    spark: SparkSession,
    paths: Paths,
    schema: Schema | None = None,
    *,
    raw: bool = False,
    file_columns: Sequence[Column] = (),
    recursive: bool = False,
    classes: Collection[str] = (TYPED_BYTES,),
    codecs: Collection[str] = CHECKSUMMED_CODECS,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read files, directories or globs into a DataFrame of ``key`` and ``value``.

    Every record is validated against ``schema``; a type mismatch or an unreadable file fails the
    job with an error naming the file. If no schema is given, one is inferred in an extra pass over
    all records. With ``raw``, keys and values are returned as the stored typed bytes, and may be
    of any type if no schema is given.

    ``file_columns`` are aliased expressions over a file's ``path``, evaluated once per split and
    prepended to each record. ``classes`` are the key and value classes to accept, a subset of
    :data:`~kvflow.formats.sequence_format.READABLE_CLASSES`. Add "snappy" or "lz4" to ``codecs``
    to read those too; they have no checksums, so corruption may go undetected. For ``recursive``
    and ``range_bytes``, see :mod:`kvflow.sources.inputs`.
    """
    splits = InputSplits(
        spark, find_inputs(spark, paths, recursive=recursive), range_bytes
    )
    extra_columns = []
    if file_columns:
        split_columns = ["path", "size", "start", "stop"]
        splits = splits.pieces().select(*split_columns, *file_columns)
        extra_columns = splits.columns[len(split_columns) :]
    return scan_splits(
        splits, schema, raw=raw, keep=extra_columns, classes=classes, codecs=codecs
    )


def infer_schema(
    pieces: DataFrame | InputSplits, accepted: AcceptedFormats = AcceptedFormats()
) -> StructType:
    """Infer the key and value types from all records. Each task returns only its merged shapes."""

    def merge_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = [shapes.UNSEEN, shapes.UNSEEN]
        for chunks in _read_chunks(batches, accepted):
            for column_index, current_shape in enumerate(merged):
                encoded = _decode_chunks(chunks, column_index, None, raw=True).cast(
                    CELL_TYPE
                )
                merged[column_index] = shapes.merge(
                    current_shape, shapes.infer_shape(encoded)
                )
        yield pa.record_batch({"shapes": [pickle.dumps(merged)]})

    shape_rows = _map_splits(pieces, merge_shapes, "shapes binary").distinct().collect()
    task_shapes = [pickle.loads(row.shapes) for row in shape_rows]
    schema = StructType()
    for column_index, name in enumerate(["key", "value"]):
        shape = reduce(
            shapes.merge,
            (merged[column_index] for merged in task_shapes),
            shapes.UNSEEN,
        )
        if (data_type := shapes.to_spark_type(shape)) is None:
            raise TypeError(f"The {name}s have no single type; read them with raw=True")
        schema.add(name, data_type)
    return schema
