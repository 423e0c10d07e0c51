"""Read and write tables, inferring the format from the file extension."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from kvflow.functions import paths as path_functions
from kvflow.functions.types import Schema, as_struct_type, quoted
from kvflow.session import run_in_parallel, materialize, write_new_table
from kvflow.sources import filesystem
from kvflow.sources.file_scan import SOURCE_PATH, FileScan, scan_files
from kvflow.sources.inputs import WHOLE_FILE, Paths, qualify_all
from kvflow.sources.sequence_scan import scan_splits
from kvflow.sources.sequence_sink import write_pairs
from kvflow.sources.text_records import (
    BAD_RECORD,
    POSITION_COLUMNS,
    infer_csv_schema,
    get_simple_dialect,
    read_records,
)
from kvflow.sources.whole_files import read_contents


@dataclass(frozen=True)
class FormatSpec:
    """A format's extensions, Spark data source, and options for a lossless round trip."""

    extensions: tuple[str, ...]
    source: str | None = None
    read_options: dict = field(default_factory=dict)
    write_options: dict = field(default_factory=dict)


# By default Spark writes timestamps with only millisecond precision.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _delimited_format(extension: str, separator: str) -> FormatSpec:
    dialect = {"sep": separator, "escape": '"'}
    keep_whitespace = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return FormatSpec(
        (extension,),
        "csv",
        read_options=dialect | {"multiLine": True, "inferSchema": True},
        write_options=dialect
        | keep_whitespace
        | _LOSSLESS_TIMESTAMP_OPTIONS
        | {"extension": extension},
    )


FORMATS = {
    "csv": _delimited_format("csv", ","),
    "tsv": _delimited_format("tsv", "\t"),
    "json": FormatSpec(
        ("json", "jsonl"), "json", write_options=_LOSSLESS_TIMESTAMP_OPTIONS
    ),
    "xml": FormatSpec(
        ("xml",),
        "xml",
        read_options={"rowTag": "row", "ignoreSurroundingSpaces": False},
        write_options={"rowTag": "row", "rootTag": "rows"}
        | _LOSSLESS_TIMESTAMP_OPTIONS,
    ),
    "text": FormatSpec(("txt", "log"), "text"),
    "parquet": FormatSpec(("parquet",), "parquet"),
    "orc": FormatSpec(("orc",), "orc"),
    "binary": FormatSpec(("bin",)),
    "seq": FormatSpec(("seq",)),
}

_FORMAT_BY_EXTENSION = {
    ext: name for name, spec in FORMATS.items() for ext in spec.extensions
}
_COMPRESSION_SUFFIXES = ("", ".gz", ".bz2")
_TEXT_SOURCES = ("csv", "json", "xml")


def implied_format(path: str) -> str | None:
    """Infer the format from the extension, ignoring case and a ``.gz`` or ``.bz2`` suffix."""
    name = reduce(str.removesuffix, _COMPRESSION_SUFFIXES, path.rstrip("/").lower())
    _, dot, extension = posixpath.basename(name).rpartition(".")
    return _FORMAT_BY_EXTENSION.get(extension) if dot else None


def resolve_format(path: str, format: str | None = None) -> str:
    """Return the given or inferred format. Raise ``ValueError`` if it is not in ``FORMATS``."""
    format = format or implied_format(path)
    if format not in FORMATS:
        raise ValueError(f"Name one of the formats {sorted(FORMATS)} for {path}")
    return format


def read_table(
    spark: SparkSession,
    paths: Paths,
    format: str | None = None,
    schema: Schema | None = None,
    columns: Sequence[str] | None = None,
    *,
    suffixes: Sequence[str] | None = None,
    recursive: bool = False,
    include_hidden: bool = False,
    partitioned: bool = False,
    patterns: Mapping[str, str] | None = None,
    quarantine: str | None = None,
    format_options: Mapping[str, dict] | None = None,
    **options,
) -> DataFrame:
    """Read files, directories or globs. A missing path raises ``FileNotFoundError``.

    If ``format`` is omitted, it is inferred from the extension of the paths, or per file in
    mixed-format directories. ``suffixes`` filters files by suffix, ignoring case. ``columns``
    selects the output columns, which may include ``file_path`` and ``file_format``.

    A directory expands to the files directly inside it, or with ``recursive`` to all files below
    it. With ``partitioned`` it is read as one table, with partition columns taken from its
    ``name=value`` subdirectories.

    CSV and TSV have no header by default, and quoted fields may contain line breaks. Large files
    are still split across tasks, with the split size set by the ``range_bytes`` option, and
    ``columns`` may include each record's ``record_number`` and ``byte_offset``. ``options`` are
    Spark reader options, and ``format_options`` overrides them per format. CSV options other than
    ``sep``, ``quote``, ``header`` and the time formats fall back to Spark's built-in parser, with
    one task per file.

    With a ``schema``, a record is invalid if it cannot be parsed, does not match the types, or has
    a field that does not match its regular expression in ``patterns``. An invalid record fails the
    job or, if ``quarantine`` is set, is written with its ``file_path`` to a new Parquet table at
    that path. All records are validated regardless of downstream filters, so use ``paths`` to prune
    the partitions of a text table.
    """
    inputs = qualify_all(spark, paths)
    suffixes = suffixes or ("",)
    schema = schema and as_struct_type(schema)
    if quarantine:
        filesystem.require_absent(filesystem.qualify(spark, quarantine))

    listing_options = {
        "recursive": recursive or partitioned,
        "include_hidden": include_hidden,
    }
    scan = scan_files(spark, inputs, suffixes=suffixes, **listing_options)
    scans = _split_scan_by_format(scan, inputs, suffixes, format)
    if partitioned:
        if len(scans) > 1 or any(suffixes) or include_hidden:
            raise ValueError(
                "A partitioned table consists of all its visible files, in one format"
            )
        scans = dict.fromkeys(scans, replace(scan, tables=inputs))

    def read(name: str) -> DataFrame:
        read_options = (
            FORMATS[name].read_options | options | (format_options or {}).get(name, {})
        )
        df = _read_format(scans[name], name, schema, dict(patterns or {}), read_options)
        return df.withColumn("_format", F.lit(name))

    dfs = run_in_parallel(spark, read, list(scans))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    if BAD_RECORD in df.columns:
        df = _filter_valid_records(df, quarantine)

    metadata_cols = {
        "file_path": SOURCE_PATH,
        "file_format": "_format",
        **POSITION_COLUMNS,
    }
    if columns is None:
        return df.drop(*metadata_cols.values())
    source_cols = [
        name if name in df.columns else metadata_cols.get(name, name)
        for name in columns
    ]
    return df.select(*map(quoted, source_cols)).toDF(*columns)


def _split_scan_by_format(
    scan: FileScan, inputs: list[str], suffixes: Sequence[str], format: str | None
) -> dict[str, FileScan]:
    inferred = set(map(implied_format, inputs))
    if format or (len(inferred) == 1 and None not in inferred and not all(suffixes)):
        return {resolve_format(inputs[0], format): scan}
    suffixes = (
        suffixes
        if all(suffixes)
        else _detect_format_suffixes(scan.listing.files, inputs)
    )
    formats = {suffix: resolve_format(suffix) for suffix in suffixes}
    return {
        name: scan.narrowed_to(
            [suffix for suffix in formats if formats[suffix] == name]
        )
        for name in sorted(set(formats.values()))
    }


def _detect_format_suffixes(files: DataFrame, inputs: list[str]) -> list[str]:
    """Return the suffixes of the formats found in ``files``. Raise if a format is unknown."""
    base_path = F.regexp_replace(F.lower("path"), r"\.(gz|bz2)\z", "")
    extension = path_functions.extension(base_path)
    known_extension = F.when(extension.isin(*_FORMAT_BY_EXTENSION), extension)
    sample_paths = dict(files.groupBy(known_extension).agg(F.min("path")).collect())
    if None in sample_paths or not sample_paths:
        raise ValueError(f"Name a format for {sample_paths.get(None, inputs[0])}")
    return [
        f".{extension}{suffix}"
        for extension in sample_paths
        for suffix in _COMPRESSION_SUFFIXES
    ]


def _read_format(
    scan: FileScan,
    name: str,
    schema: StructType | None,
    patterns: dict[str, str],
    options: dict,
) -> DataFrame:
    source = FORMATS[name].source
    if source == "json" and not schema:
        schema = (
            scan.load(source, None, {"mode": "FAILFAST"} | options)
            .drop(SOURCE_PATH)
            .schema
        )
    if source == "csv" and not schema and get_simple_dialect(options):
        schema = infer_csv_schema(scan, options)
    if source in _TEXT_SOURCES and schema:
        return read_records(scan, source, schema, patterns, options)
    if source:
        return scan.load(source, schema, {"mode": "FAILFAST"} | options)
    if name == "seq":
        df = scan_splits(scan.listing.pieces(), schema, keep=["path"], **options)
        return df.toDF(SOURCE_PATH, *(schema.names if schema else ["key", "value"]))
    return read_contents(scan.listing.pieces(WHOLE_FILE)).toDF(SOURCE_PATH, "content")


def _filter_valid_records(df: DataFrame, quarantine: str | None) -> DataFrame:
    is_invalid = F.col(BAD_RECORD).isNotNull()
    if not quarantine:
        message = F.format_string(
            "Malformed record in %s: %.1000s", SOURCE_PATH, BAD_RECORD
        )
        return _raise_on_matching_rows(df, is_invalid, message).drop(BAD_RECORD)
    parsed_df = materialize(df)
    invalid_df = (
        parsed_df.where(is_invalid)
        .select(SOURCE_PATH, BAD_RECORD)
        .toDF("file_path", "record")
    )
    write_new_table(invalid_df, quarantine)
    return parsed_df.where(~is_invalid).drop(BAD_RECORD)


def _raise_on_matching_rows(
    df: DataFrame, condition: Column, message: Column
) -> DataFrame:
    """Add a check that raises on ``condition`` and that no later projection or filter can skip."""
    # The optimizer treats this as nondeterministic, so it pushes no filter below the check.
    always_true = F.spark_partition_id() >= 0
    return df.where(F.when(condition, F.raise_error(message)).otherwise(always_true))


def write_table(df: DataFrame, path: str, format: str | None = None, **options) -> str:
    """Write a table to the new directory ``path`` and return that path.

    If ``format`` is omitted, it is inferred from the extension. An existing target raises
    ``FileExistsError``. :func:`read_table` with the same schema returns the same rows; the write
    fails if the format cannot represent a value.
    """
    target = filesystem.qualify(df.sparkSession, path)
    name = resolve_format(target, format)
    if name == "seq":
        return write_pairs(df, target, **options)
    spec = FORMATS[name]
    if spec.source is None:
        raise ValueError("Binary content is one file per row: use write_files")
    codec = {".gz": "gzip", ".bz2": "bzip2"}.get(posixpath.splitext(target.lower())[1])
    write_options = (
        spec.write_options | ({"compression": codec} if codec else {}) | options
    )
    message = F.lit(f"A row cannot be exported as {name} without changing it")
    validated_df = _raise_on_matching_rows(
        df, _fails_round_trip(df.schema, spec.source), message
    )
    with filesystem.new_folder(target) as staging:
        validated_df.write.save(staging, spec.source, "append", **write_options)
    return target


def _fails_round_trip(schema: StructType, source: str) -> Column:
    """Return a predicate for rows that Spark writes without error but cannot read back unchanged.

    In CSV, these cases are a null in a single-column table (written as a blank line), a byte order
    mark at the start of a file, and a CR at the end of a record.
    """
    first_col = F.col(quoted(schema.names[0]))
    last_col = F.col(quoted(schema.names[-1]))
    if source == "text":
        return first_col.isNull() | first_col.rlike("[\r\n]")
    if source in ("csv", "xml") and any(
        isinstance(f.dataType, BinaryType) for f in schema
    ):
        return F.lit(True)
    conditions = [F.lit(False)]
    if source == "csv":
        if len(schema) == 1:
            conditions.append(first_col.isNull())
        if isinstance(schema[0].dataType, StringType):
            is_first_in_file = F.monotonically_increasing_id() % (1 << 33) == 0
            conditions.append(
                is_first_in_file & first_col.startswith("\N{BYTE ORDER MARK}")
            )
        if isinstance(schema[-1].dataType, StringType):
            conditions.append(last_col.endswith("\r"))
    return reduce(or_, conditions)
