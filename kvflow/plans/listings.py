"""Reports and incremental copy plans built from file system listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions import paths
from kvflow.functions.numbers import sum_or_zero
from kvflow.operators.mirroring import KEEP, apply_plan, compare_listings, compare_trees
from kvflow.plans.datasets import restore_home_directories
from kvflow.session import work_path, write_new_table
from kvflow.sources.catalog import load_table
from kvflow.sources.filesystem import DIRECTORY, FILE, SUCCESS_MARKER
from kvflow.sources.listing import MISSING_KIND
from kvflow.sources.whole_files import compute_tree_checksums

_PART_NUMBER_PATTERN = r"/part-(?:r-)?([0-9]{5})\z"


def disk_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file and directory counts, bytes and latest file mtime for each listed directory.

    Totals are recursive. Entries are pre-aggregated by parent, so only one row per directory is
    exploded to its ancestors.
    """
    entries = load_table(spark, data_dir, "dfs_listing").distinct()
    is_file = F.col("kind") == FILE
    parent = paths.parent_path(F.col("file_path")).alias("parent")
    parent_totals = entries.groupBy("cluster_name", parent).agg(
        F.count_if(is_file).alias("files"),
        F.count_if(F.col("kind") == DIRECTORY).alias("directories"),
        F.sum(F.when(is_file, F.col("byte_count"))).alias("bytes"),
        F.max(F.when(is_file, F.col("modified_at"))).alias("newest"),
    )
    ancestor_subtotals = parent_totals.where(F.col("parent").isNotNull()).withColumn(
        "directory_path", F.explode(paths.path_and_ancestors(F.col("parent")))
    )
    listed_dirs = (
        load_table(spark, data_dir, "dfs_listing")
        .where(F.col("kind") == DIRECTORY)
        .selectExpr("cluster_name", "file_path AS directory_path", "true AS is_listed")
    )
    return (
        ancestor_subtotals.unionByName(listed_dirs, allowMissingColumns=True)
        .groupBy("cluster_name", "directory_path")
        .agg(
            sum_or_zero("files").alias("file_count"),
            sum_or_zero("directories").alias("directory_count"),
            sum_or_zero("bytes").alias("byte_total"),
            F.max("newest").alias("newest_file"),
            F.some("is_listed").alias("is_listed"),
        )
        .where("is_listed")
        .drop("is_listed")
    )


def backup_copy_plan(
    spark: SparkSession, data_dir: str, source: str = "live", target: str = "backup"
) -> DataFrame:
    """Write and return the manifest of actions needed to sync ``target`` with ``source``."""
    cluster = F.col("cluster_name")
    entries = (
        load_table(spark, data_dir, "dfs_listing")
        .where(cluster.isin(source, target))
        .withColumn("cluster_name", cluster == source)
        .toDF("path", "in_source", "kind", "size", "modified")
    )
    bytes_to_copy = "if(action IN ('copy', 'replace'), size, 0) AS bytes_to_copy"
    return _persist_manifest(
        compare_listings(entries).selectExpr(
            "path AS file_path", "action", bytes_to_copy
        )
    )


def _persist_manifest(comparison: DataFrame) -> DataFrame:
    path = work_path(comparison.sparkSession, "manifest")
    write_new_table(comparison.where(F.col("action") != KEEP), path)
    return comparison.sparkSession.read.schema(comparison.schema).parquet(path)


def apply_backup_copy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the backup of the home directories, then compare the two trees again to verify it.

    Returns each path's planned action, its state in the backup after the sync, and the action
    from the second comparison.
    """
    live = restore_home_directories(spark, data_dir, with_times=True)
    backup = restore_home_directories(
        spark, data_dir, with_times=True, table="backup_files"
    )
    initial_diff = compare_trees(spark, live.root, backup.root)
    apply_plan(
        _persist_manifest(initial_diff),
        live.root,
        backup.root,
        work_path(spark, "displaced"),
    )
    post_sync_diff = compare_trees(spark, live.root, backup.root)
    if not _persist_manifest(post_sync_diff).isEmpty():
        raise OSError(f"{backup.root} still differs from {live.root}")

    backup_checksums = compute_tree_checksums(spark, backup.root).select(
        backup.archived_path("path"),
        "kind",
        F.col("size").alias("byte_count"),
        "sha256",
    )
    post_sync_actions = post_sync_diff.selectExpr(
        "path AS file_path", "action AS second_action"
    )
    return (
        initial_diff.selectExpr("path AS file_path", "action")
        .join(backup_checksums, "file_path", "left")
        .join(post_sync_actions, "file_path", "left")
        .fillna(MISSING_KIND, "kind")
    )


def job_output_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each job output folder for a ``_SUCCESS`` marker and consecutive part files."""
    path = F.col("file_path")
    part_number = F.col("number")
    files = (
        load_table(spark, data_dir, "dfs_listing")
        .where(F.col("kind") == FILE)
        .where(path.rlike(_PART_NUMBER_PATTERN) | path.endswith(f"/{SUCCESS_MARKER}"))
        .where(~paths.has_hidden_part(paths.parent_path(path)))
        .select("cluster_name", "file_path", "byte_count")
        .distinct()
        .withColumn(
            "number", F.regexp_extract(path, _PART_NUMBER_PATTERN, 1).try_cast("long")
        )
    )
    folder_stats = files.groupBy(
        "cluster_name", paths.parent_path(path).alias("folder_path")
    ).agg(
        F.count(part_number).alias("data_files"),
        sum_or_zero(F.when(part_number.isNotNull(), F.col("byte_count"))).alias(
            "byte_total"
        ),
        F.coalesce(
            F.max(part_number) + 1 - F.count_distinct(part_number), F.lit(0)
        ).alias("missing_numbers"),
        F.some(part_number.isNull()).alias("has_success"),
    )
    return folder_stats.withColumn(
        "complete", F.expr("has_success AND data_files > 0 AND missing_numbers = 0")
    )


DISK_USAGE_ROLLUP_SQL = """
WITH entries AS (SELECT DISTINCT * FROM dfs_listing)
SELECT d.cluster_name, d.file_path AS directory_path,
    count(*) FILTER (e.kind = 'file') AS file_count,
    count(*) FILTER (e.kind = 'directory') AS directory_count,
    coalesce(sum(e.byte_count) FILTER (e.kind = 'file'), 0)::BIGINT AS byte_total,
    max(e.modified_at) FILTER (e.kind = 'file') AS newest_file
FROM entries d LEFT JOIN entries e
    ON e.cluster_name = d.cluster_name AND e.file_path <> d.file_path
    AND starts_with(e.file_path, rtrim(d.file_path, '/') || '/')
WHERE d.kind = 'directory' GROUP BY ALL
"""

BACKUP_COPY_PLAN_SQL = """
WITH live AS (SELECT DISTINCT * FROM dfs_listing WHERE cluster_name = 'live'),
backup AS (SELECT DISTINCT * FROM dfs_listing WHERE cluster_name = 'backup'),
compared AS (
    SELECT file_path, live.byte_count,
        CASE
            WHEN backup.kind IS NULL THEN if(live.kind = 'file', 'copy', 'create')
            WHEN live.kind IS NULL THEN 'extra'
            WHEN live.kind <> backup.kind THEN 'conflict'
            WHEN live.kind = 'file'
                AND (live.byte_count <> backup.byte_count OR backup.modified_at < live.modified_at)
                THEN 'replace'
        END AS action
    FROM live FULL JOIN backup USING (file_path)
)
SELECT file_path, action, if(action IN ('copy', 'replace'), byte_count, 0) AS bytes_to_copy
FROM compared WHERE action IS NOT NULL
"""

JOB_OUTPUT_COMPLETENESS_SQL = """
WITH files AS (
    SELECT DISTINCT cluster_name, file_path, byte_count,
        coalesce(nullif(regexp_replace(file_path, '/[^/]*$', ''), ''), '/') AS folder_path,
        try_cast(regexp_extract(file_path, '/part-(r-)?([0-9]{5})$', 2) AS BIGINT) AS number,
        ends_with(file_path, '/_SUCCESS') AS is_marker
    FROM dfs_listing WHERE kind = 'file'
), folders AS (
    SELECT cluster_name, folder_path, count(number) AS data_files,
        coalesce(sum(byte_count) FILTER (NOT is_marker), 0)::BIGINT AS byte_total,
        coalesce(max(number) + 1 - count(DISTINCT number), 0) AS missing_numbers,
        bool_or(is_marker) AS has_success
    FROM files
    WHERE (number IS NOT NULL OR is_marker) AND NOT regexp_matches(folder_path, '/[_.]')
    GROUP BY ALL
)
SELECT *, has_success AND data_files > 0 AND missing_numbers = 0 AS complete FROM folders
"""
