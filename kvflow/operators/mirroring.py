"""Incremental sync: compare two directory trees and update the target to match the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.paths import parent_path
from kvflow.functions.times import as_instant
from kvflow.operators.copying import copy_entries, build_copy_manifest
from kvflow.session import for_each_row
from kvflow.sources import filesystem
from kvflow.sources.filesystem import DIRECTORY, FILE
from kvflow.sources.listing import list_tree
from kvflow.sources.whole_files import STORES_WITH_TIMES, set_modification_times

KEEP = "keep"


def compare_listings(entries: DataFrame) -> DataFrame:
    """Determine each path's sync ``action`` from ``path, in_source, kind, size, modified`` rows.

    The action is "copy", "create", "replace", "extra" (only in the target), "conflict" (a file on
    one side and a directory on the other) or "keep". A file is replaced if the sizes differ or the
    target is older. The returned ``kind``, ``size`` and ``modified`` come from the source. A single
    aggregation both deduplicates the rows and matches source entries with target entries.
    """

    def aggregate_entry(side_filter: Column) -> Column:
        def max_for_side(value: Column) -> Column:
            return F.max(F.when(side_filter, value))

        return F.struct(
            max_for_side(F.col("kind") == FILE).alias("is_file"),
            max_for_side(F.col("size")).alias("size"),
            max_for_side(F.col("modified")).alias("modified"),
        )

    source = F.col("ours")
    target = F.col("theirs")
    in_source = F.col("in_source")
    is_stale = (target["size"] != source["size"]) | (
        target["modified"] < source["modified"]
    )
    action = (
        F.when(
            target["is_file"].isNull(),
            F.when(source["is_file"], "copy").otherwise("create"),
        )
        .when(source["is_file"].isNull(), "extra")
        .when(source["is_file"] != target["is_file"], "conflict")
        .when(source["is_file"] & is_stale, "replace")
        .otherwise(KEEP)
    )
    kind = F.when(source["is_file"], FILE).when(~source["is_file"], DIRECTORY)
    return (
        entries.groupBy("path")
        .agg(
            aggregate_entry(in_source).alias("ours"),
            aggregate_entry(~in_source).alias("theirs"),
        )
        .select(
            "path",
            action.alias("action"),
            kind.alias("kind"),
            "ours.size",
            "ours.modified",
        )
    )


def compare_trees(spark: SparkSession, source: str, target: str) -> DataFrame:
    """List two directories recursively and compare them with :func:`compare_listings`."""
    source_df = list_tree(spark, source).withColumn("in_source", F.lit(True))
    target_df = list_tree(spark, target).withColumn("in_source", F.lit(False))
    return compare_listings(source_df.union(target_df).where(F.col("path") != "/"))


def apply_plan(plan: DataFrame, source: str, target: str, backup_dir: str) -> None:
    """Apply a stored plan from :func:`compare_trees`. If interrupted, rerun with the same plan.

    Nothing is deleted: extra, stale and conflicting entries are moved from ``target`` to the same
    relative path under ``backup_dir``, which must be outside both trees and on the target's file
    system. Modification times are preserved where the store supports it.
    """
    spark = plan.sparkSession
    source, target, backup_dir = (
        filesystem.qualify(spark, folder).rstrip("/")
        for folder in (source, target, backup_dir)
    )
    if f"{backup_dir}/".startswith((f"{source}/", f"{target}/")):
        raise ValueError(f"{backup_dir} must lie outside both trees")

    def move_to_backup(path: str) -> None:
        target_path = filesystem.below(target, path)
        backup_path = filesystem.below(backup_dir, path)
        if filesystem.status(backup_path) is None:
            filesystem.move(target_path, backup_path)

    action = F.col("action")
    to_move = plan.where(action.isin("extra", "conflict", "replace")).select("path")
    # Moving a directory also moves its contents, so skip paths whose parent is being moved.
    with_parent = to_move.withColumn("parent", parent_path(F.col("path")))
    for_each_row(
        with_parent.join(to_move.toDF("parent"), "parent", "anti").select("path"),
        move_to_backup,
    )

    to_copy = plan.where(action.isin("copy", "create", "conflict", "replace"))
    copy_entries(build_copy_manifest(to_copy, source, target), near=target)
    if filesystem.store_type(target) in STORES_WITH_TIMES:
        files = to_copy.where(F.col("kind") == FILE)
        set_modification_times(
            files.select("path", F.unix_millis(as_instant(F.col("modified")))), target
        )
