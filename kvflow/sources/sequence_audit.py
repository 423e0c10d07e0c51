"""Validation and record counts for key/value files, and the readers that depend on them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kvflow.formats.sequence_format import Records
from kvflow.formats.typed_columns import check_column, decode_column
from kvflow.functions.types import Schema, as_struct_type, pair_schema
from kvflow.session import map_batches, materialize, write_new_table
from kvflow.sources import filesystem
from kvflow.sources.inputs import (
    Paths,
    deal_out,
    partition_input_ranges,
    partition_file_ranges,
)
from kvflow.sources.sequence_scan import (
    RECORD_NUMBER,
    UnreadableFileError,
    open_piece,
    scan_splits,
)

STATUS_SOUND = "sound"

_HEADER_COLUMNS = ("key_class", "value_class", "compression", "codec_class")
_AUDIT_SCHEMA = "status string, reason string, records long, " + ", ".join(
    f"{name} string" for name in _HEADER_COLUMNS
)


def audit_splits(
    splits_df: DataFrame, schema: Schema | None = None, keep_content: bool = False
) -> DataFrame:
    """Validate every split and append the audit columns, without failing on invalid splits.

    ``status`` is the first that applies of "no_header", "unknown_codec", "other_class", "damaged"
    or "other_types" (a record does not match ``schema``, if given), and "sound". Valid splits have
    a ``records`` count and invalid ones a ``reason``. ``key_class``, ``value_class``,
    ``compression`` and ``codec_class`` come from the header. A split's ``content`` is returned
    from the Python worker only if ``keep_content`` is set.
    """
    audit_schema = as_struct_type(_AUDIT_SCHEMA)
    audit_type = pa.struct(to_arrow_schema(audit_schema))
    passthrough_schema = (
        splits_df if keep_content else splits_df.drop("content")
    ).schema
    output_schema = StructType(passthrough_schema.fields + audit_schema.fields)
    types = schema and to_arrow_schema(pair_schema(schema)).types

    def validate_and_count(records: Records) -> int:
        for column_index, encoded in enumerate(records):
            if types:
                decode_column(encoded, types[column_index])
            else:
                check_column(encoded)
        return len(records[0])

    def audit_split(split: dict) -> dict:
        try:
            with open_piece(split) as (header, record_batches):
                result = {
                    "status": STATUS_SOUND,
                    "records": sum(map(validate_and_count, record_batches)),
                }
        except UnreadableFileError as error:
            header, result = error.header, {
                "status": error.status,
                "reason": error.reason,
            }
        return result | (header._asdict() if header else {})

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(list(map(audit_split, batch.to_pylist())), audit_type)
            columns = batch.select(passthrough_schema.names).columns + results.flatten()
            yield pa.record_batch(columns, names=output_schema.names)

    return map_batches(splits_df, audit_batches, output_schema)


def audit_files(
    spark: SparkSession,
    paths: Paths,
    schema: Schema | None = None,
    *,
    recursive: bool = False,
    range_bytes: int | None = None,
) -> DataFrame:
    """Return one row per file with ``path``, ``size`` and the results of :func:`audit_splits`.

    ``times_named`` is the number of input paths that match the file. Large files are validated
    split by split, and a file takes the status and reason of its first invalid split.
    """
    splits_df = audit_splits(
        partition_input_ranges(spark, paths, range_bytes, recursive=recursive), schema
    )
    split_error = F.when(
        F.col("status") != STATUS_SOUND, F.struct("start", "status", "reason")
    )
    files_df = splits_df.groupBy("path", "size", *_HEADER_COLUMNS).agg(
        F.min(split_error).alias("fault"),
        F.sum("records").alias("records"),
        F.count_if(F.col("start") == 0).alias("times_named"),
    )
    return files_df.select(
        "path",
        "size",
        "times_named",
        F.coalesce("fault.status", F.lit(STATUS_SOUND)).alias("status"),
        "fault.reason",
        F.when(F.col("fault").isNull(), F.expr("records div times_named")).alias(
            "records"
        ),
        *_HEADER_COLUMNS,
    )


def read_sound_pairs(
    spark: SparkSession,
    paths: Paths,
    schema: Schema,
    quarantine_path: str,
    *,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read ``path, key, value`` from valid files whose records all match ``schema``.

    Invalid files are skipped entirely, including any records before the error. Their ``path``,
    ``status`` and ``reason`` are written to a new Parquet table at ``quarantine_path``.
    """
    quarantine_path = filesystem.qualify(spark, quarantine_path)
    filesystem.require_absent(quarantine_path)
    audit_df = materialize(audit_files(spark, paths, schema, range_bytes=range_bytes))
    is_valid = F.col("status") == STATUS_SOUND
    write_new_table(
        audit_df.where(~is_valid).select("path", "status", "reason"), quarantine_path
    )
    repeated_path = F.explode(F.array_repeat("path", F.col("times_named").cast("int")))
    valid_df = audit_df.where(is_valid).select(repeated_path.alias("path"), "size")
    return scan_splits(
        partition_file_ranges(valid_df, range_bytes), schema, keep=["path"]
    )


def read_numbered_pairs(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read an output directory as ``file_number, record_number, key, value``.

    Record numbers start at 1 in each file. Large files are still read in splits: a first pass
    counts the records in all but the last split of each file, and only those counts are shuffled.
    """
    file_number = F.substring_index("path", "-", -1).try_cast("int")
    splits_df = partition_input_ranges(spark, path, range_bytes).withColumn(
        "file_number", file_number
    )
    is_last_split = F.col("stop") == F.col("size")
    numbered_df = splits_df.withColumn(RECORD_NUMBER, F.lit(1).cast("long"))
    if splits_df.where(~is_last_split).count():
        counts_df = audit_splits(numbered_df.where(~is_last_split))
        counts_df = counts_df.unionByName(
            numbered_df.where(is_last_split), allowMissingColumns=True
        )
        file_window = Window.partitionBy("path").orderBy("start")
        record_offset = F.sum("records").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        counts_df = counts_df.withColumn(
            RECORD_NUMBER, F.coalesce(record_offset + 1, RECORD_NUMBER)
        )
        numbered_df = deal_out(
            counts_df.select(numbered_df.columns), splits_df.rdd.getNumPartitions()
        )
    return scan_splits(numbered_df, schema, keep=["file_number", RECORD_NUMBER])
