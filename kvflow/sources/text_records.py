"""Strict reading of CSV, TSV, JSON and XML against a declared schema.

Files are first parsed into string fields. Types are then validated here, with the same rules for
all four formats, and for every field whether or not the caller selects it.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from kvflow.formats.csv_format import Dialect
from kvflow.functions.text import strip_trailing_cr
from kvflow.functions.types import quoted
from kvflow.sources.csv_scan import decode_utf8, infer_columns, scan_csv
from kvflow.sources.file_scan import SOURCE_PATH, FileScan

BAD_RECORD = "_bad_record"

# Columns that locate a CSV record in its file, mapped from public name to internal name.
POSITION_COLUMNS = {"record_number": "_record_number", "byte_offset": "_byte_offset"}

# U+FFFF is a noncharacter, reserved by Unicode for internal sentinels like this one. With it as
# the ``nullValue``, an empty field is null while a quoted empty field is the empty string.
_NULL_SENTINEL = "\uffffnull\uffff"

_TIME_FORMAT_OPTIONS = {
    DateType(): "dateFormat",
    TimestampType(): "timestampFormat",
    TimestampNTZType(): "timestampNTZFormat",
}
_RANGE_SCAN_OPTIONS = {
    *("sep", "quote", "escape", "header", "multiLine", "inferSchema", "range_bytes"),
    *_TIME_FORMAT_OPTIONS.values(),
}


def read_lines(scan: FileScan) -> DataFrame:
    """Read each line as ``value`` and ``SOURCE_PATH``. Lines end in LF or CRLF, not a lone CR."""
    lines = scan.load("text", None, {"lineSep": "\n"})
    return lines.withColumn("value", strip_trailing_cr(F.make_valid_utf8("value")))


def get_simple_dialect(options: dict) -> Dialect | None:
    """Return the dialect for CSV ``options``, or None if they require Spark's built-in parser."""
    quote = options.get("quote", '"')
    if options.keys() - _RANGE_SCAN_OPTIONS or options["escape"] not in (quote, '"'):
        return None
    special_chars = options["sep"] + quote
    return (
        Dialect(options["sep"], quote)
        if len(options["sep"]) == 1 and special_chars.isascii()
        else None
    )


def infer_csv_schema(scan: FileScan, options: dict) -> StructType:
    """Infer the schema of CSV files in a simple dialect, with partition columns last."""
    listing = scan.with_folder_columns()
    records = scan_csv(
        listing, get_simple_dialect(options), range_bytes=options.get("range_bytes")
    )
    data_fields = infer_columns(
        records,
        _is_option_enabled(options, "header"),
        _is_option_enabled(options, "inferSchema"),
    )
    return StructType([*data_fields, *_get_partition_schema(listing.files)])


def _is_option_enabled(options: dict, name: str) -> bool:
    return str(options.get(name)).lower() == "true"


def _get_partition_schema(files: DataFrame) -> StructType:
    return (
        files.schema["folders"].dataType if "folders" in files.columns else StructType()
    )


def read_records(
    scan: FileScan,
    source: str,
    schema: StructType,
    patterns: dict[str, str],
    options: dict,
) -> DataFrame:
    """Read and validate the columns of ``schema``, adding ``SOURCE_PATH`` and ``BAD_RECORD``.

    ``BAD_RECORD`` holds the text of an invalid record and is otherwise null. ``patterns`` maps
    columns to regular expressions that their non-empty fields must fully match. CSV in a simple
    dialect (see :func:`get_simple_dialect`) also includes the ``POSITION_COLUMNS``.
    """
    if source == "json" and not options.get("multiLine"):
        raw_df = _read_json_fields(scan, schema, options)
    elif source != "csv":
        raw_df = scan.load(
            source, _to_string_schema(schema), options | _permissive_options()
        )
    elif get_simple_dialect(options):
        raw_df = _read_delimited_fields(scan, schema, options)
    else:
        null_option = {"nullValue": _NULL_SENTINEL}
        raw_df = scan.load(
            source,
            _to_string_schema(schema),
            null_option | options | _permissive_options(),
        )

    values, violations = [], [F.lit(False)]
    for field in schema:
        text = value = F.col(quoted(field.name))
        if _needs_explicit_parsing(field.dataType):
            value = _parse_column(text, field.dataType, options)
            violations.append((text != "") & value.isNull())
        if field.name in patterns:
            violations.append(
                (text != "") & ~text.rlike(rf"\A(?:{patterns[field.name]})\z")
            )
        values.append(value.alias(field.name))
    raw_json = F.to_json(F.struct(*map(quoted, schema.names)))
    bad_record = F.coalesce(BAD_RECORD, F.when(reduce(or_, violations), raw_json))
    position_cols = (
        name for name in POSITION_COLUMNS.values() if name in raw_df.columns
    )
    return raw_df.select(
        *values, *position_cols, SOURCE_PATH, bad_record.alias(BAD_RECORD)
    )


def _needs_explicit_parsing(data_type: DataType) -> bool:
    is_temporal = data_type in _TIME_FORMAT_OPTIONS
    return is_temporal or isinstance(data_type, (NumericType, BooleanType))


def _parse_column(text: Column, data_type: DataType, options: dict) -> Column:
    if time_format := options.get(_TIME_FORMAT_OPTIONS.get(data_type)):
        return F.try_to_timestamp(text, F.lit(time_format)).cast(data_type)
    return text.try_cast(data_type)


def _to_string_schema(schema: StructType) -> StructType:
    fields = [
        StructField(
            f.name, StringType() if _needs_explicit_parsing(f.dataType) else f.dataType
        )
        for f in schema
    ]
    return StructType(fields).add(BAD_RECORD, StringType())


def _permissive_options() -> dict:
    return {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD_RECORD}


def _read_json_fields(scan: FileScan, schema: StructType, options: dict) -> DataFrame:
    """Parse exactly one JSON object per line.

    Spark's JSON source would ignore trailing content and expand a top-level array into rows.
    """
    lines = read_lines(scan).where(F.col("value").rlike(r"\S"))
    line, sentinel = F.col("value"), uuid.uuid4().hex
    # In the array [line, sentinel], the sentinel is second only if the line is a single JSON value.
    second_element = F.get_json_object(
        F.concat(F.lit("["), line, F.lit(f',"{sentinel}"]')), "$[1]"
    )
    is_single_object = line.rlike(r"\A\s*\{") & second_element.eqNullSafe(sentinel)
    json_options = {"allowSingleQuotes": False} | options | _permissive_options()
    parsed = F.from_json(
        F.when(is_single_object, line), _to_string_schema(schema), json_options
    )
    # Using a generator makes Spark parse each line once and in full, whichever fields are selected.
    records = lines.select("*", F.explode(F.array(parsed)).alias("_record"))
    record = F.col("_record")
    partition_cols = lines.drop("value").columns
    return records.select(
        *(
            (F.col(quoted(n)) if n in partition_cols else record[n]).alias(n)
            for n in schema.names
        ),
        F.when(record.isNull() | record[BAD_RECORD].isNotNull(), line).alias(
            BAD_RECORD
        ),
        SOURCE_PATH,
    )


def _read_delimited_fields(
    scan: FileScan, schema: StructType, options: dict
) -> DataFrame:
    listing = scan.with_folder_columns()
    partition_cols = _get_partition_schema(listing.files).names
    data_cols = [name for name in schema.names if name not in partition_cols]
    keep_cols = listing.files.drop("size").columns
    records = scan_csv(
        listing,
        get_simple_dialect(options),
        len(data_cols),
        options.get("range_bytes"),
        keep_cols,
    )

    def extract_field(field: StructField) -> Column:
        if field.name in partition_cols:
            return F.col("folders")[field.name].cast("string")
        return decode_utf8(F.get("fields", data_cols.index(field.name))).cast(
            field.dataType
        )

    if _is_option_enabled(options, "header"):
        records = records.where((F.col("record_number") > 1) | F.col("fields").isNull())
    return records.select(
        *(
            extract_field(field).alias(field.name)
            for field in _to_string_schema(schema)[:-1]
        ),
        *(
            F.col(name).alias(internal_name)
            for name, internal_name in POSITION_COLUMNS.items()
        ),
        decode_utf8(F.col("bad")).alias(BAD_RECORD),
        F.col("path").alias(SOURCE_PATH),
    )
