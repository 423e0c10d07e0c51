"""Export a table as a single CSV file, for tools that cannot read a directory of part files.

Records are formatted in the JVM and written as one part file per task. A cumulative sum of the part
sizes gives each part's offset, and tasks then copy the parts into the output file in parallel.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from kvflow.formats import cells
from kvflow.formats.csv_format import Dialect
from kvflow.session import for_each_row, map_batches, materialize, temporary_tables
from kvflow.sources import filesystem
from kvflow.sources.inputs import partition_file_ranges

_CAST_TO_STRING_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)
_SEPARATORS = ",;|\t"


def write_csv_file(
    df: DataFrame, path: str, order: Sequence[Column | str] = (), separator: str = ","
) -> str:
    """Write ``df``, sorted by ``order``, to a new UTF-8 CSV file and return its qualified path.

    There is no header, and records end in LF. Strings are always quoted and nulls are empty fields,
    so all values round-trip through :func:`~kvflow.sources.tables.read_table`. The file is
    published atomically, and an existing target raises ``FileExistsError``. On file systems that
    only support sequential writes, a single task concatenates the parts.
    """
    if Dialect(separator).separator not in _SEPARATORS:
        raise ValueError(
            f"The separator must be one of {_SEPARATORS!r}, which no number holds"
        )
    target = filesystem.qualify(df.sparkSession, path)
    filesystem.require_absent(target)
    sorted_df = df.orderBy(*order) if order else df
    renamed_df = sorted_df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    records = renamed_df.select(
        _record(df.schema, separator).cast("binary").alias("record")
    )

    with filesystem.scratch_beside(target) as scratch_dir, temporary_tables():
        draft = f"{scratch_dir}/draft"
        filesystem.write_bytes(draft, b"")
        parts = materialize(_write_parts(records, scratch_dir))
        (
            _write_parts_at_offsets
            if filesystem.writes_in_place(draft)
            else _append_parts
        )(parts, draft)
        filesystem.move(draft, target)
    return target


def _record(schema: StructType, separator: str) -> Column:
    def format_field(value: Column, field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return F.concat(
                F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
            )
        if isinstance(field.dataType, TimestampType):
            return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        if isinstance(field.dataType, _CAST_TO_STRING_TYPES):
            return value.cast("string")
        raise TypeError(f"CSV cannot hold {field.simpleString()}")

    fields = [
        format_field(F.col(f"_{index}"), field) for index, field in enumerate(schema)
    ]
    empty_line_error = F.raise_error(
        F.lit("A lone null would be an empty line, and so cannot be exported")
    )
    null_value = F.lit("") if len(fields) > 1 else empty_line_error
    return F.concat(
        F.concat_ws(separator, *(F.coalesce(f, null_value) for f in fields)),
        F.lit("\n"),
    )


def _write_parts(records: DataFrame, output_dir: str) -> DataFrame:
    """Write one part file per task, returning its ``path``, ``size`` and partition ``number``.

    Each task attempt uses a unique file name.
    """

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{output_dir}/{uuid.uuid4().hex}"
        with filesystem.open_output(path) as stream:
            size = sum(
                stream.write(cells.concat_to_bytes(b[0].cast(cells.CELL_TYPE)))
                for b in batches
            )
        yield pa.record_batch({"path": [path], "size": [size]})

    parts = map_batches(records, write_part, "path string, size long")
    return parts.withColumn("number", F.spark_partition_id())


def _write_parts_at_offsets(parts: DataFrame, draft: str) -> None:
    def copy_range(path: str, start: int, stop: int, offset: int) -> None:
        filesystem.write_at(
            draft, offset + start, filesystem.read_range(path, start, stop)
        )

    # An unpartitioned window is safe here because there is only one row per task.
    offset = F.sum("size").over(Window.orderBy("number")) - F.col("size")
    splits = partition_file_ranges(parts.withColumn("offset", offset))
    for_each_row(splits.select("path", "start", "stop", "offset"), copy_range)


def _append_parts(parts: DataFrame, draft: str) -> None:
    def concat_parts(sorted_parts: list[dict]) -> None:
        with filesystem.open_output(draft) as stream:
            for part in sorted_parts:
                stream.writelines(filesystem.read_range(part["path"], 0, part["size"]))

    all_parts = F.sort_array(F.collect_list(F.struct("number", "path", "size")))
    for_each_row(parts.agg(all_parts), concat_parts)
