"""Parallel reads of CSV files by byte range, with support for line breaks in quoted fields.

Spark reads a multiline CSV file in one task, because a task that starts mid-file cannot tell a
quoted line break from a record delimiter. Here, a first pass summarizes each split for both start
states (inside and outside quotes), and a window over the summaries resolves the actual state (Ge,
Li, Eilebrecht, Chandramouli and Kossmann, SIGMOD 2019). The second pass then reads each split from
its first record. Field data is never shuffled.
"""

from __future__ import annotations

import bz2
import gzip
import math
import posixpath
import zlib
from collections.abc import Iterator, Sequence
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from kvflow.formats import csv_format
from kvflow.formats.csv_format import Dialect, SplitSummary
from kvflow.session import map_batches
from kvflow.sources import filesystem
from kvflow.sources.inputs import Listing, deal_out

MAX_COLUMNS = 20_000

_DECOMPRESSORS = {".gz": gzip.open, ".bz2": bz2.open}
_RANGE_SUMMARY_TYPE = pa.struct(
    {"ends_quoted": pa.bool_(), "first": pa.int64(), "records": pa.int64()}
)
_BATCH_BYTES = 2 << 20

# A column is inferred as the first of these types that matches all of its non-empty fields.
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    LongType(): r"[+-]?[0-9]+",
    DecimalType(38): r"[+-]?[0-9]+",
    DoubleType(): r"[+-]?(?:[0-9.]+(?:[eE][+-]?[0-9]+)?|Inf(?:inity)?)|NaN",
    BooleanType(): r"(?i:true|false)",
    DateType(): _DATE_PATTERN,
    TimestampType(): rf"{_DATE_PATTERN}[T ][0-9:.]+(?:Z|[+-][0-9:]+)?",
}


def scan_csv(
    listing: Listing,
    dialect: Dialect = Dialect(),
    width: int | None = None,
    range_bytes: int | None = None,
    file_columns: Sequence[str] = ("path",),
) -> DataFrame:
    """Read the records of the listed files, each prefixed with its file's ``file_columns``.

    Each record has a 1-based ``record_number``, its starting ``byte_offset``, its ``fields`` as
    bytes, and ``bad`` as set by :func:`~kvflow.formats.csv_format.read_records`. The result does
    not depend on ``range_bytes``. A gzip or bzip2 file is streamed by a single task, and its
    offsets refer to the decompressed data.
    """
    range_bytes, num_tasks = listing.division(range_bytes)
    # Assign unique IDs so a file listed twice is not treated as one file with twice the splits.
    files = listing.files.withColumn("file", F.monotonically_increasing_id())
    splits = listing._replace(files=files).pieces(range_bytes)
    if listing.largest > range_bytes:
        splits = deal_out(
            _find_record_starts(_summarize_ranges(splits, dialect)), num_tasks
        )
    else:
        splits = splits.withColumn("record_number", F.lit(1))
    file_fields = [splits.schema[name] for name in file_columns]
    schema = StructType([*file_fields, *from_arrow_schema(csv_format.RECORDS)])

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split_indices, record_numbers, records in _read_small_files(
                batch.to_pylist(), dialect, width
            ):
                columns = [
                    *batch.select(file_columns).take(split_indices).columns,
                    *records.columns,
                    record_numbers,
                ]
                yield pa.record_batch(columns, names=schema.names)

    return map_batches(splits, read_splits, schema.add("record_number", "long"))


def _get_decompressor(path: str):
    return _DECOMPRESSORS.get(posixpath.splitext(path.lower())[1])


def _summarize_ranges(splits: DataFrame, dialect: Dialect) -> DataFrame:
    """Add each split's summaries as ``outlines``. Single-split files do not need to be read."""

    def summarize_split(split: dict) -> list[SplitSummary]:
        if (
            _get_decompressor(split["path"])
            or split["stop"] - split["start"] == split["size"]
        ):
            return [SplitSummary(False, None if split["start"] else 0)] * 2
        with filesystem.open_input(split["path"]) as stream:
            return csv_format.outline(stream, split["start"], split["stop"], dialect)

    def add_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = pa.array(
                list(map(summarize_split, batch.to_pylist())),
                pa.list_(_RANGE_SUMMARY_TYPE),
            )
            yield batch.append_column("outlines", summaries)

    summary_field = StructField(
        "outlines", ArrayType(from_arrow_type(_RANGE_SUMMARY_TYPE))
    )
    return map_batches(
        splits, add_summaries, StructType([*splits.schema, summary_field])
    )


def _find_record_starts(splits: DataFrame) -> DataFrame:
    """Return the splits where a record starts, with the first ``start`` and its ``record_number``.

    A split either resets the quote state, ending in the same state however it began, or propagates
    it, possibly flipped. A split therefore begins inside quotes if the number of flips since the
    last reset is odd.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_unquoted, end_if_quoted = (
        F.col("outlines")[state]["ends_quoted"] for state in (0, 1)
    )
    flips_at_reset = F.max(
        F.when(end_if_unquoted == end_if_quoted, F.col("flips"))
    ).over(preceding_window)
    start_state = (F.col("flips") - F.coalesce(flips_at_reset, F.lit(0))) % 2
    preceding_records = F.coalesce(
        F.sum("outline.records").over(preceding_window), F.lit(0)
    )
    return (
        splits.withColumn("flips", F.count_if(end_if_unquoted).over(preceding_window))
        .withColumn("outline", F.col("outlines")[start_state])
        .withColumn("record_number", preceding_records + 1)
        .withColumn("start", F.col("outline.first"))
        .where(F.col("start").isNotNull())
        .drop("outlines", "outline", "flips")
    )


def _read_split_records(
    split: dict, dialect: Dialect, width: int | None
) -> Iterator[pa.RecordBatch]:
    path = split["path"]
    start = split["start"]
    decompressor = _get_decompressor(split["path"])
    with filesystem.open_input(path) as raw_stream, (decompressor or nullcontext)(
        raw_stream
    ) as stream:
        raw_stream.seek(start)
        stop = math.inf if decompressor else split["stop"]
        try:
            yield from csv_format.read_records(stream, start, stop, dialect, width)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"Cannot read {path}: {error}") from None


def _read_small_files(
    splits: list[dict], dialect: Dialect, width: int | None
) -> Iterator[tuple]:
    """Yield (split indices, record numbers, records), coalescing small files into one batch."""

    def concat_buffered() -> tuple:
        split_indices, record_numbers, batches = zip(*buffered)
        rows = pa.concat_arrays([batch.to_struct_array() for batch in batches])
        return *map(
            np.concatenate, (split_indices, record_numbers)
        ), pa.RecordBatch.from_struct_array(rows)

    buffered, buffered_bytes = [], 0
    for split_index, split in enumerate(splits):
        record_number = split["record_number"]
        for records in _read_split_records(split, dialect, width):
            buffered.append(
                (
                    np.full(len(records), split_index),
                    record_number + np.arange(len(records)),
                    records,
                )
            )
            record_number = record_number + len(records)
            buffered_bytes = buffered_bytes + records.nbytes
            if buffered_bytes >= _BATCH_BYTES:
                yield concat_buffered()
                buffered, buffered_bytes = [], 0
    if buffered:
        yield concat_buffered()


def decode_utf8(field: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(field.cast("string"))


def infer_columns(
    records: DataFrame, header: bool, infer_types: bool = True
) -> StructType:
    """Infer a schema from all records returned by :func:`scan_csv`, without sampling.

    Columns are named ``_c0``, ``_c1``, etc., or from the ``header`` of the first file by path.
    """
    text = decode_utf8(F.col("field"))
    is_header = F.lit(header) & (F.col("record_number") == 1)

    def all_match_type(data_type: DataType) -> Column:
        matches_pattern = text.rlike(rf"\A\x20*(?:{_TYPE_PATTERNS[data_type]})\x20*\z")
        is_valid = (
            F.lit(infer_types) & matches_pattern & text.try_cast(data_type).isNotNull()
        )
        return F.bool_and(F.when(~is_header & (text != ""), is_valid))

    columns = (
        records.select(
            "path", "record_number", F.posexplode("fields").alias("place", "field")
        )
        .groupBy("place")
        .agg(
            F.min_by(text, F.when(is_header, F.col("path"))),
            *map(all_match_type, _TYPE_PATTERNS),
        )
        .orderBy("place")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"A record has more than {MAX_COLUMNS} fields")
    schema = StructType()
    for index, name, *type_matches in columns or [(0, None)]:
        candidates = (
            data_type
            for data_type, matches in zip(_TYPE_PATTERNS, type_matches)
            if matches
        )
        is_unique_name = name and name.lower() not in map(str.lower, schema.names)
        schema.add(
            name if is_unique_name else f"_c{index}", next(candidates, StringType())
        )
    return schema
