"""Jobs that import, export, audit and compact SequenceFiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.formats.sequence_format import INT_WRITABLE, LONG_WRITABLE, TEXT
from kvflow.functions.maps import sorted_entries
from kvflow.functions.numbers import exact_sum
from kvflow.functions.paths import has_hidden_part, name_from_end
from kvflow.functions.web import is_error
from kvflow.operators.jobs import run_job
from kvflow.operators.maintenance import (
    compact_files,
    convert_to_typed_bytes,
    load_partitions,
)
from kvflow.operators.pairs import to_pairs
from kvflow.plans.datasets import (
    COUNT_FOLDERS,
    COUNT_SCHEMA,
    restore_count_folders,
    restore_job_files,
)
from kvflow.session import work_path
from kvflow.sources import globs
from kvflow.sources.catalog import load_table, repartition_to_cores
from kvflow.sources.inputs import Paths, input_files
from kvflow.sources.sequence_audit import audit_splits, read_sound_pairs
from kvflow.sources.sequence_scan import read_pairs
from kvflow.sources.sequence_sink import export_pairs, write_pairs

PROFILE_SCHEMA = (
    "key struct<term:string,slot:long>, "
    "value struct<active:boolean,score:double,amounts:array<long>,tags:map<string,long>>"
)
DAILY_TABLE_SCHEMA = "feed string, pair_key string, pair_value long, folder_day string"


def sequence_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all (term, count) records with their source file path, for any compression type."""
    restored = restore_job_files(spark, data_dir, "/data/counts")
    path_cols = [restored.archived_path("path")]
    records = read_pairs(
        spark, restored.glob(COUNT_FOLDERS), COUNT_SCHEMA, file_columns=path_cols
    )
    return records.toDF("file_path", "pair_key", "pair_value")


def sequence_file_import_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profiles and flatten their list keys and nested list/map values into columns."""
    restored = restore_job_files(spark, data_dir, "/data/profiles")
    profiles = read_pairs(spark, restored.glob("/data/profiles/*/*/"), PROFILE_SCHEMA)
    tags = sorted_entries(F.col("tags"), "tag", "amount")
    return profiles.select("key.*", "value.*").withColumn("tags", tags)


def sequence_file_import_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profiles with schema inference, returning the types and each record as JSON."""
    restored = restore_job_files(spark, data_dir, "/data/profiles")
    profiles = read_pairs(spark, restored.glob("/data/profiles/*/*/"))
    types = [
        F.lit(type_name).alias(f"{name}_type") for name, type_name in profiles.dtypes
    ]
    return profiles.select(
        *types, F.to_json(F.struct("key", "value")).alias("record_json")
    )


def sequence_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pairs with record compression, quarantining rows with nulls, and read them back."""
    pairs = load_table(spark, data_dir, "count_pairs").select("pair_key", "pair_value")
    path = export_pairs(
        repartition_to_cores(pairs),
        work_path(spark, "pairs"),
        set_aside=work_path(spark, "pairs-with-nulls"),
        compression="record",
    )
    return read_pairs(spark, path, COUNT_SCHEMA).toDF(*pairs.columns)


def sequence_file_export_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hits as records with list keys and nested values, and read them back."""
    hits = load_table(spark, data_dir, "web_hits").where(
        "cookie IS NOT NULL AND http_status IS NOT NULL AND load_ms IS NOT NULL"
    )
    params = F.filter(
        F.coalesce("params", F.array()),
        lambda param: param["param_name"].isNotNull()
        & param["param_value"].isNotNull(),
    )
    records = to_pairs(
        hits,
        key=F.struct("cookie", "hit_id"),
        value=F.struct(
            (~is_error()).alias("succeeded"), "load_ms", params.alias("params")
        ),
    )
    path = write_pairs(
        repartition_to_cores(records), work_path(spark, "requests"), compression="block"
    )
    return read_pairs(spark, path, records.schema).select("key.*", "value.*")


def encode_typed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pairs with nulls written as "Null", and return the serialized bytes as hex."""
    pairs = load_table(spark, data_dir, "count_pairs").select("pair_key", "pair_value")
    path = write_pairs(pairs, work_path(spark, "pairs"), null_text="Null")
    raw_pairs = read_pairs(spark, path, raw=True)
    return raw_pairs.selectExpr(
        "lower(hex(key)) AS key_hex", "lower(hex(value)) AS value_hex"
    )


def sequence_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each non-hidden archived file is readable, with the reason if it is not."""
    files = load_table(spark, data_dir, "seq_files").where(
        ~has_hidden_part(F.col("file_path"))
    )
    splits = repartition_to_cores(
        files.selectExpr("file_path AS path", "file_bytes AS content")
    )
    return audit_splits(splits).select(
        F.col("path").alias("file_path"),
        "status",
        "key_class",
        "value_class",
        "compression",
        "codec_class",
        "records",
    )


def sequence_file_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the uploaded records by key, quarantining an entire file if it has any error."""
    inbox = restore_job_files(spark, data_dir, "/data/inbox").glob("/data/inbox/")
    records = read_sound_pairs(
        spark, inbox, COUNT_SCHEMA, work_path(spark, "quarantine")
    )
    job = run_job(
        spark,
        "total the uploads",
        to_pairs(records, "key", F.struct("path", F.col("value").alias("count"))),
        work_path(spark, "upload-totals"),
        mapper=None,
        reducer=F.struct(
            F.count_distinct("value.path").alias("file_count"),
            F.count("*").alias("records"),
            exact_sum("value.count").alias("total"),
        ),
    )
    return job.read().selectExpr("key AS pair_key", "value.*")


def plain_writable_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy files with Text keys and integer values to typed bytes, and read them."""
    legacy_glob = restore_job_files(spark, data_dir, "/data/legacy").glob(
        "/data/legacy/*/*/"
    )
    converted_path = convert_to_typed_bytes(
        spark,
        legacy_glob,
        work_path(spark, "converted"),
        COUNT_SCHEMA,
        (TEXT, INT_WRITABLE, LONG_WRITABLE),
    )
    return read_pairs(spark, converted_path, COUNT_SCHEMA).toDF(
        "pair_key", "pair_value"
    )


def _folder_day() -> Column:
    """Extract the day from a file path of the form ``.../<day>/<feed>/<name>``."""
    return name_from_end(F.col("path"), 3).alias("folder_day")


def _summary_aggregates(key_col: str, value_col: str) -> list[Column]:
    return [
        F.count("*").alias("records"),
        F.count_distinct(key_col).alias("key_count"),
        exact_sum(value_col).alias("total"),
    ]


def load_days(spark: SparkSession, feed_dirs: Paths, table_path: str) -> None:
    """Load ``.../<day>/<feed>`` directories, overwriting only those days' table partitions."""
    path_cols = [_folder_day(), name_from_end(F.col("path"), 2).alias("feed")]
    records = read_pairs(spark, feed_dirs, COUNT_SCHEMA, file_columns=path_cols)
    load_partitions(
        records.toDF("folder_day", "feed", "pair_key", "pair_value"),
        table_path,
        "folder_day",
    )


def sequence_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days into a Parquet table, reload the latest, and aggregate by day and feed."""
    restored = restore_job_files(spark, data_dir, "/data/counts")
    table = work_path(spark, "daily")
    load_days(spark, restored.glob(COUNT_FOLDERS), table)
    (latest_day,) = (
        input_files(spark, restored.glob(COUNT_FOLDERS))
        .agg(F.max(_folder_day()))
        .first()
    )
    if latest_day is not None:
        load_days(
            spark, restored.glob(f"/data/counts/{globs.escape(latest_day)}/*/"), table
        )
    loaded = spark.read.schema(DAILY_TABLE_SCHEMA).parquet(table)
    return loaded.groupBy("folder_day", "feed").agg(
        *_summary_aggregates("pair_key", "pair_value")
    )


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each day's files, then report daily file counts and aggregates of the output."""
    inputs = restore_count_folders(spark, data_dir)
    output = compact_files(
        spark, inputs, work_path(spark, "compact"), _folder_day(), COUNT_SCHEMA
    )

    counts_before = (
        input_files(spark, inputs)
        .groupBy(_folder_day())
        .agg(F.count("*").alias("files_before"))
    )
    output_day = name_from_end(F.col("path"), 2).alias("folder_day")
    output_files = input_files(spark, output, recursive=True)
    counts_after = output_files.groupBy(output_day).agg(
        F.count("*").alias("files_after")
    )
    records = read_pairs(
        spark, output, COUNT_SCHEMA, file_columns=[output_day], recursive=True
    )
    daily_stats = records.groupBy("folder_day").agg(
        *_summary_aggregates("key", "value")
    )
    return counts_before.join(counts_after, "folder_day").join(
        daily_stats, "folder_day"
    )


SEQUENCE_FILE_EXPORT_SQL = """
SELECT pair_key, pair_value FROM count_pairs WHERE pair_key IS NOT NULL AND pair_value IS NOT NULL
"""

SEQUENCE_FILE_EXPORT_NESTED_SQL = """
SELECT cookie, hit_id, http_status < 400 AS succeeded, load_ms,
    [p FOR p IN coalesce(params, []) IF p.param_name IS NOT NULL AND p.param_value IS NOT NULL]
        AS params
FROM web_hits WHERE cookie IS NOT NULL AND http_status IS NOT NULL AND load_ms IS NOT NULL
"""

ENCODE_TYPED_PAIRS_SQL = """
SELECT lower('07' || lpad(hex(strlen(term)), 8, '0') || hex(encode(term))) AS key_hex,
    lower(CASE
        WHEN pair_value IS NULL THEN '0700000004' || hex(encode('Null'))
        WHEN pair_value BETWEEN -2147483648 AND 2147483647 THEN '03' || right(digits, 8)
        ELSE '04' || digits
    END) AS value_hex
FROM (
    SELECT coalesce(pair_key, 'Null') AS term, pair_value, lpad(hex(pair_value), 16, '0') AS digits
    FROM count_pairs
)
"""
