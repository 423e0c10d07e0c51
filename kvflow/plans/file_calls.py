"""Process users' file system calls in bulk against their home directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.paths import resolve_path
from kvflow.operators.copying import copy_files, copy_requests
from kvflow.operators.submissions import validate_submissions
from kvflow.plans.datasets import restore_home_directories
from kvflow.session import work_path
from kvflow.sources.catalog import load_table, repartition_to_cores
from kvflow.sources.filesystem import FILE
from kvflow.sources.listing import (
    contents_pattern,
    list_directories,
    list_files,
    list_matches,
    stat_paths,
)


def _load_calls(spark: SparkSession, data_dir: str, verb: str) -> DataFrame:
    return repartition_to_cores(
        load_table(spark, data_dir, "dfs_calls").where(F.col("verb") == verb)
    )


def _home_directory() -> Column:
    return F.concat(F.lit("/user/"), "user_name")


def _resolve_user_path(typed_path: Column) -> Column:
    return resolve_path(typed_path, _home_directory())


def list_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-wildcard directories of each "list" call, defaulting to the home directory."""
    source_paths = F.col("source_paths")
    sources = F.when(F.array_size(source_paths) > 0, source_paths).otherwise(
        F.lit(["."])
    )
    requests = (
        _load_calls(spark, data_dir, "list")
        .withColumn("source", F.explode(sources))
        .where(~F.col("source").contains("*"))
        .select(
            "call_id",
            "name_forms",
            _resolve_user_path(F.col("source")).alias("directory"),
        )
    )
    root = restore_home_directories(spark, data_dir).root
    entries = list_directories(requests, F.col("directory"), F.col("name_forms"), root)
    return entries.selectExpr(
        "call_id", "path AS file_path", "kind", "size AS byte_count"
    )


def list_globbed_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contents of the directories matched by each "list" call's ``*`` patterns."""
    requests = (
        _load_calls(spark, data_dir, "list")
        .withColumn("source", F.explode("source_paths"))
        .where(F.col("source").contains("*"))
        .select(
            "call_id",
            "name_forms",
            _resolve_user_path(contents_pattern(F.col("source"))).alias("glob"),
        )
    )
    root = restore_home_directories(spark, data_dir).root
    entries = list_matches(requests, F.col("glob"), F.col("name_forms"), root)
    return entries.selectExpr("call_id", "path AS file_path", "kind")


def path_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existence, kind, size, mtime and absolute path for every path in the "stat" calls."""
    requests = _load_calls(spark, data_dir, "stat").select(
        "call_id",
        "user_name",
        F.posexplode("source_paths").alias("path_index", "source"),
    )
    root = restore_home_directories(spark, data_dir, with_times=True).root
    statuses = stat_paths(requests, "source", root, _home_directory()).drop(
        "user_name", "source"
    )
    return statuses.withColumnsRenamed(
        {"exists": "path_exists", "size": "byte_count", "modified": "modified_at"}
    )


def copy_requested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each "copy" call under its own output root and report the results."""
    requests = _load_calls(spark, data_dir, "copy").select(
        F.col("call_id").alias("id"),
        _resolve_user_path(F.get("source_paths", 0)).alias("source"),
        _resolve_user_path(F.col("target_path")).alias("target"),
    )
    root = restore_home_directories(spark, data_dir).root
    reports = copy_requests(requests, work_path(spark, "copies"), root)
    return reports.withColumnRenamed("id", "call_id")


def collect_job_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the part files of all users' job outputs to ``/collected`` via a validated manifest."""
    root = restore_home_directories(spark, data_dir).root
    part_files = list_files(spark, "/user/*/out-*", "part-*", root).where(
        F.col("kind") == FILE
    )
    target = F.regexp_replace("path", "^/user/", "/collected/")
    manifest = part_files.select(F.col("path").alias("source"), target.alias("target"))
    return copy_files(manifest, root).selectExpr(
        "source", "target", "size AS byte_count"
    )


def job_submission_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the "job" calls and report the input size of each accepted job."""
    submissions = _load_calls(spark, data_dir, "job").select(
        F.col("call_id").alias("id"),
        F.transform("source_paths", _resolve_user_path).alias("inputs"),
        _resolve_user_path(F.col("target_path")).alias("output"),
    )
    root = restore_home_directories(spark, data_dir).root
    return validate_submissions(submissions, root).withColumnRenamed("id", "call_id")


COLLECT_JOB_OUTPUTS_SQL = """
SELECT file_path AS source, '/collected' || file_path[6:] AS target,
    coalesce(octet_length(file_bytes), 0) AS byte_count
FROM dfs_files
WHERE kind = 'file' AND regexp_full_match(file_path, '/user/[^/]+/out-[^/]*/part-[^/]*')
"""
