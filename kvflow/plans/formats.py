"""Import user files and export tables in common file formats."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.paths import base_name
from kvflow.operators.copying import copy_tree
from kvflow.plans.datasets import restore_home_directories
from kvflow.plans.jobs import sum_per_key
from kvflow.session import run_in_parallel, work_path
from kvflow.sources import globs
from kvflow.sources.access_logs import read_access_logs
from kvflow.sources.catalog import load_table, repartition_to_cores
from kvflow.sources.csv_sink import write_csv_file
from kvflow.sources.sequence_sink import write_pairs
from kvflow.sources.tables import read_table, write_table
from kvflow.sources.whole_files import compute_byte_histograms, read_texts, write_files

log = logging.getLogger(__name__)

# Schema of the user tables, and the patterns that numeric fields in uploaded files must match.
TERM_SCHEMA = "term string, amount long, ratio double"
NUMBER_PATTERNS = {"amount": r"-?[0-9]+", "ratio": r"-?[0-9]+(\.[0-9]+)?"}

_TABLE_FOLDER_PATTERN = r"^/user/[^/]+/tables(/|\z)"

EXPORT_FORMATS = ("csv", "tsv", "json", "xml", "parquet", "orc")


def csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every CSV file in the home directories, quarantining malformed records."""
    tree = restore_home_directories(spark, data_dir, path_pattern=r"(?i)\.csv\z")
    records = read_table(
        spark,
        tree.glob("/"),
        schema=TERM_SCHEMA,
        columns=["file_path", "term", "amount", "ratio"],
        suffixes=[".csv"],
        recursive=True,
        include_hidden=True,
        patterns=NUMBER_PATTERNS,
        quarantine=work_path(spark, "quarantine"),
    )
    return records.withColumns(
        {
            "file_path": tree.archived_path("file_path"),
            "term": F.nullif("term", F.lit("")),
        }
    )


def import_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import term and amount from the CSV, TSV, JSON and XML files in users' table directories."""
    tree = restore_home_directories(spark, data_dir, path_pattern=_TABLE_FOLDER_PATTERN)
    records = read_table(
        spark,
        tree.glob("/user/*/tables"),
        schema=TERM_SCHEMA,
        columns=["file_path", "file_format", "term", "amount"],
        suffixes=[".csv", ".tsv", ".json", ".xml"],
        include_hidden=True,
        format_options={"tsv": {"quote": ""}},
    )
    return records.withColumns(
        {
            "file_path": tree.archived_path("file_path"),
            "term": F.nullif("term", F.lit("")),
        }
    )


def csv_in_csv_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert users' CSV tables to job input, sum amounts by term, and export the result as CSV."""
    tree = restore_home_directories(spark, data_dir, path_pattern=_TABLE_FOLDER_PATTERN)
    records = read_table(
        spark,
        tree.glob("/user/*/tables"),
        schema=TERM_SCHEMA,
        columns=["term", "amount"],
        suffixes=[".csv"],
        include_hidden=True,
    )
    pairs = records.where((F.col("term") != "") & F.col("amount").isNotNull())
    job = sum_per_key(
        spark, write_pairs(pairs, work_path(spark, "pairs")), work_path(spark, "totals")
    )
    export_path = write_table(job.read(), work_path(spark, "totals") + ".csv")
    return read_table(spark, export_path, schema="term string, total long")


def large_csv_export_import(
    spark: SparkSession, data_dir: str, range_bytes: int | None = None
) -> DataFrame:
    """Export the documents as one CSV file and read it back in splits, with record positions."""
    documents = load_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    path = write_csv_file(
        documents, work_path(spark, "documents") + ".csv", order=["doc_id"]
    )
    return read_table(
        spark,
        globs.escape(path),
        schema=documents.schema,
        columns=[*documents.columns, "record_number", "byte_offset"],
        range_bytes=range_bytes,
    )


def export_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip ``count_pairs`` through each export format and union the results."""
    table = load_table(spark, data_dir, "count_pairs")

    def round_trip(extension: str) -> DataFrame:
        path = write_table(table, f"{work_path(spark, 'pairs')}.{extension}")
        return read_table(
            spark, path, schema=table.schema, columns=["file_format", *table.columns]
        )

    return reduce(DataFrame.union, run_in_parallel(spark, round_trip, EXPORT_FORMATS))


def text_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each text file in the home directories as one string, with its length in code points."""
    tree = restore_home_directories(spark, data_dir, path_pattern=r"(?i)\.txt\z")
    texts = read_texts(
        spark, tree.glob("/"), suffixes=[".txt"], recursive=True, include_hidden=True
    )
    return texts.select(
        tree.archived_path("path"),
        F.col("text").alias("file_text"),
        F.char_length("text").cast("long").alias("char_count"),
    )


def binary_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of byte values for each ``.bin`` file in the home directories."""
    tree = restore_home_directories(spark, data_dir, path_pattern=r"(?i)\.bin\z")
    histograms = compute_byte_histograms(
        spark, tree.glob("/"), suffixes=[".bin"], recursive=True, include_hidden=True
    )
    return histograms.select(tree.archived_path("path"), "byte_value", "occurrences")


def text_export_copy_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each document as a text file, copy the directory, and import the copies."""
    documents = load_table(spark, data_dir, "documents").dropna(subset="text")
    files = documents.selectExpr(
        "concat('/', doc_id, '.txt') AS path", "text AS content"
    )
    export_dir = write_files(repartition_to_cores(files), work_path(spark, "documents"))
    copy_dir = copy_tree(spark, export_dir, work_path(spark, "copies"))
    return read_texts(spark, copy_dir).select(
        F.substring_index(base_name(F.col("path")), ".", 1)
        .cast("long")
        .alias("doc_id"),
        F.col("text").alias("file_text"),
        F.col("size").alias("byte_count"),
    )


def access_log_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import hits from users' access logs, quarantining malformed lines and logging line counts."""
    tree = restore_home_directories(spark, data_dir, path_pattern=r"\.log(\.gz)?\z")
    hits, counters = read_access_logs(
        spark, tree.glob("/"), work_path(spark, "quarantine")
    )
    log.info("Access log lines: %s", counters.rows())
    return hits.withColumn("file_path", tree.archived_path("file_path"))


EXPORT_BY_FORMAT_SQL = """
SELECT unnest(['csv', 'tsv', 'json', 'xml', 'parquet', 'orc']) AS file_format,
    pair_key, pair_value, load_day
FROM count_pairs
"""

BINARY_FILE_IMPORT_SQL = """
SELECT file_path, ('0x' || digits)::INTEGER AS byte_value, count(*) AS occurrences
FROM (
    SELECT file_path, unnest(regexp_extract_all(hex(file_bytes), '..')) AS digits
    FROM dfs_files WHERE kind = 'file' AND lower(file_path) LIKE '%.bin'
)
GROUP BY ALL
"""

TEXT_EXPORT_COPY_IMPORT_SQL = """
SELECT doc_id, text AS file_text, strlen(text) AS byte_count FROM documents WHERE text IS NOT NULL
"""

LARGE_CSV_EXPORT_IMPORT_SQL = """
SELECT doc_id, source, text, row_number() OVER in_file AS record_number,
    (sum(size) OVER in_file - size)::BIGINT AS byte_offset
FROM (
    SELECT *, strlen(concat(
        doc_id, ',', '"' || replace(source, '"', '""') || '"',
        ',', '"' || replace(text, '"', '""') || '"', chr(10))) AS size
    FROM documents
)
WINDOW in_file AS (ORDER BY doc_id)
"""
