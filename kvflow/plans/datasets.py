"""Load and clean the input datasets shared by multiple jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.paths import strip_root
from kvflow.operators.pairs import to_pairs
from kvflow.session import work_path
from kvflow.sources import globs
from kvflow.sources.catalog import load_table, repartition_to_cores
from kvflow.sources.whole_files import write_files

COUNT_SCHEMA = "key string, value long"

# Completed outputs of upstream jobs, one directory per day and feed.
COUNT_FOLDERS = "/data/counts/*/*/"


@dataclass(frozen=True)
class RestoredTree:
    """A file tree extracted from an archive table into the ``root`` directory."""

    root: str

    def glob(self, pattern: str) -> str:
        """Convert a pattern over archived paths to a glob under ``root``."""
        return globs.escape(self.root) + pattern

    def archived_path(self, column: str) -> Column:
        """Strip ``root`` from a path column to get the archived path, aliased as ``file_path``."""
        return strip_root(F.col(column), self.root).alias("file_path")


def restore_job_files(
    spark: SparkSession, data_dir: str, directory: str, table: str = "seq_files"
) -> RestoredTree:
    """Extract the key/value files under ``directory`` from ``table``."""
    files = load_table(spark, data_dir, table).selectExpr(
        "file_path AS path", "file_bytes AS content"
    )
    matching_files = files.where(F.col("path").startswith(f"{directory}/"))
    return RestoredTree(
        write_files(repartition_to_cores(matching_files), work_path(spark, "tree"))
    )


def restore_count_folders(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived (term, count) outputs and return a glob for all days and feeds."""
    return restore_job_files(spark, data_dir, "/data/counts").glob(COUNT_FOLDERS)


def restore_home_directories(
    spark: SparkSession,
    data_dir: str,
    with_times: bool = False,
    table: str = "dfs_files",
    path_pattern: str = "",
) -> RestoredTree:
    """Extract the user files and directories in ``table`` that match the ``path_pattern`` regex."""
    matching_rows = load_table(spark, data_dir, table).where(
        F.col("file_path").rlike(path_pattern)
    )
    entries = matching_rows.selectExpr(
        "file_path AS path", "kind", "file_bytes AS content", "modified_at AS modified"
    )
    entries = entries if with_times else entries.drop("modified")
    return RestoredTree(
        write_files(repartition_to_cores(entries), work_path(spark, "tree"))
    )


def load_non_null_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``count_pairs`` as key/value pairs, dropping rows with a null key or value."""
    return to_pairs(
        load_table(spark, data_dir, "count_pairs"), "pair_key", "pair_value"
    ).dropna()


def load_distinct_hits(
    spark: SparkSession,
    data_dir: str,
    *columns: Column | str,
    where: Column | None = None,
) -> DataFrame:
    """Load ``hit_id`` and ``columns`` from ``web_hits``, deduplicating redelivered hits.

    Duplicates are identical in every column, so only the requested columns are read and shuffled.
    """
    hits = load_table(spark, data_dir, "web_hits")
    return (
        (hits if where is None else hits.where(where))
        .select("hit_id", *columns)
        .distinct()
    )
