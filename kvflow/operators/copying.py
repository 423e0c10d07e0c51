"""Distributed byte-for-byte copying of files and directory trees.

Each file is written to a staging path and renamed once complete. Existing files are never
overwritten, but a target with identical content counts as already copied. This makes copies
idempotent, so Spark can retry tasks and users can resume an interrupted copy. If the target file
system supports concurrent writes to one file, large files are split across tasks by byte range.
"""

from __future__ import annotations

import hashlib
import posixpath
import shutil
import uuid
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions import paths
from kvflow.session import (
    for_each_row,
    materialize,
    materialize_with_metrics,
    create_local_df,
)
from kvflow.sources import filesystem
from kvflow.sources.filesystem import CHUNK_BYTES, DIRECTORY, FILE
from kvflow.sources.inputs import BYTES_PER_TASK, WHOLE_FILE, Listing
from kvflow.sources.listing import (
    UNLIMITED_DEPTH,
    expand_globs,
    list_tree,
    find_nearest_entries,
    home_directory_column,
    stat_paths,
    resolve_root,
)

COPIED = "copied"


def copy_entries(
    manifest: DataFrame, near: str, range_bytes: int = BYTES_PER_TASK
) -> None:
    """Copy each manifest entry (``source, target, kind, size``), staging files next to ``near``.

    A directory row only creates the directory. ``manifest`` is read more than once.
    """
    listing = Listing.of(manifest.select("source", "target", "kind", "size"))
    range_bytes = range_bytes if filesystem.writes_in_place(near) else WHOLE_FILE
    with filesystem.scratch_beside(near) as staging_dir:

        def get_staging_path(target: str) -> str:
            return f"{staging_dir}/{hashlib.sha256(target.encode()).hexdigest()}"

        def copy_split(
            source: str, target: str, kind: str, size: int, start: int, stop: int
        ) -> None:
            if kind == DIRECTORY:
                filesystem.make_folder(target)
            elif size > range_bytes:
                _copy_range(source, target, get_staging_path(target), size, start, stop)
            elif not filesystem.has_same_content(target, source):
                temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
                with filesystem.open_input(source) as src, filesystem.open_output(
                    temp_path
                ) as dst:
                    shutil.copyfileobj(src, dst, CHUNK_BYTES)
                filesystem.commit_file(temp_path, target)

        def commit_staged_file(target: str) -> None:
            if filesystem.status(get_staging_path(target)):
                filesystem.commit_file(get_staging_path(target), target)

        for_each_row(listing.pieces(range_bytes), copy_split)
        if listing.largest > range_bytes:
            for_each_row(
                manifest.where(F.col("size") > range_bytes).select("target"),
                commit_staged_file,
            )


def _copy_range(
    source: str, target: str, staging_path: str, size: int, start: int, stop: int
) -> None:
    """Write a byte range to ``staging_path``, or verify it against ``target`` if that exists."""
    if (
        source_status := filesystem.status(source)
    ) is None or source_status.size != size:
        raise OSError(f"{source} has changed since it was listed")
    source_chunks = filesystem.read_range(source, start, stop)
    if (target_status := filesystem.status(target)) is None:
        filesystem.write_at(staging_path, start, source_chunks)
        return
    chunk_pairs = zip_longest(source_chunks, filesystem.read_range(target, start, stop))
    if target_status.size != size or any(
        expected != actual for expected, actual in chunk_pairs
    ):
        raise FileExistsError(f"Refusing to overwrite {target}")


def list_source_entries(spark: SparkSession, source: str) -> DataFrame:
    """Recursively list ``path``, ``kind`` and ``size``. A file source gives one row with path ""."""
    if (source_status := filesystem.status(source)) is None:
        raise FileNotFoundError(f"There is nothing at {source}")
    if source_status.kind == DIRECTORY:
        return list_tree(spark, source)
    return create_local_df(
        spark, [("", FILE, source_status.size)], "path string, kind string, size long"
    )


def build_copy_manifest(entries: DataFrame, source: str, target: str) -> DataFrame:
    """Build a manifest that copies ``entries``, with paths relative to ``source``, to ``target``."""
    return entries.select(
        F.concat(F.lit(source), "path").alias("source"),
        F.concat(F.lit(target), "path").alias("target"),
        "kind",
        "size",
    )


def copy_tree(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    resume: bool = False,
    range_bytes: int = BYTES_PER_TASK,
) -> str:
    """Copy a file or directory, including hidden and empty entries, and return the destination.

    If ``target`` is an existing directory, the copy is created inside it. With ``resume``,
    ``target`` is instead the path of an interrupted copy, and only missing entries are copied. The
    two paths may be on different file systems. Files larger than ``range_bytes`` are split across
    tasks.
    """
    source, target = (
        filesystem.qualify(spark, path).rstrip("/") for path in (source, target)
    )
    if (source_status := filesystem.status(source)) is None:
        raise FileNotFoundError(f"Nothing to copy at {source}")
    if not resume and filesystem.is_directory(target):
        target = f"{target}/{posixpath.basename(source)}"
    target_status = filesystem.status(target)
    if target_status and not (resume and target_status.kind == source_status.kind):
        raise FileExistsError(f"Refusing to overwrite {target}")
    if f"{posixpath.normpath(target)}/".startswith(f"{posixpath.normpath(source)}/"):
        raise ValueError(f"Cannot copy {source} into itself")

    copy_entries(
        build_copy_manifest(list_source_entries(spark, source), source, target),
        target,
        range_bytes,
    )
    return target


def copy_files(manifest: DataFrame, root: str | None = None) -> DataFrame:
    """Copy each row's ``source`` file to its ``target``, and return the status of the targets.

    Paths are resolved under ``root``. Nothing is copied if any source is not a file, or if any
    target already exists or has conflicting sources.
    """
    root = resolve_root(manifest.sparkSession, root)
    home_dir = home_directory_column(manifest.sparkSession, root)
    resolved_paths = {
        name: paths.resolve_path(F.col(name), home_dir) for name in ("source", "target")
    }
    by_target = manifest.withColumns(resolved_paths).groupBy("target")
    by_target = by_target.agg(
        F.min("source").alias("source"),
        (F.min("source") != F.max("source")).alias("contested"),
    )
    has_conflict = (F.col("exists") | F.col("contested")).alias("taken")
    targets = stat_paths(by_target, "target", root).select(
        "source", "target", has_conflict
    )
    checked, metrics = materialize_with_metrics(
        stat_paths(targets, "source", root),
        unnamed=F.count_if(F.col("source").isNull() | F.col("target").isNull()),
        missing=F.min(F.when(~F.col("is_file"), F.col("source"))),
        taken=F.min(F.when(F.col("taken"), F.col("target"))),
        first=F.min("target"),
    )
    if metrics["unnamed"]:
        raise ValueError("Every row of a manifest needs a source and a target")
    if metrics["missing"] is not None:
        raise FileNotFoundError(f"No file to copy at {metrics['missing']}")
    if metrics["taken"] is not None:
        raise FileExistsError(f"Refusing to overwrite {metrics['taken']}")
    if metrics["first"] is not None:
        full_paths = {
            name: F.concat(F.lit(root), name) for name in ("source", "target")
        }
        copy_entries(checked.withColumns(full_paths), near=root + metrics["first"])
    return stat_paths(checked.select("source", "target"), "target", root)


def validate_copy_requests(requests: DataFrame, root: str | None = None) -> DataFrame:
    """Validate each request (``id, source, target``) independently against the current file tree.

    Returns ``id``, ``source``, ``destination`` (the target, or the source's base name under a
    target directory) and ``outcome``: "invalid" for a null path, "missing_source", "target_exists",
    "bad_target" for a destination under a file, under the source or with an invalid name, and
    otherwise "copied".
    """
    source = F.col("source")
    target = F.col("target")
    destination = F.col("destination")
    sources = stat_paths(
        requests.select("id", "source", "target"), source, root
    ).select("id", "source", "target", F.col("exists").alias("has_source"))
    path_in_target = paths.child_path(target, paths.base_name(source))
    destinations = stat_paths(sources, target, root).select(
        "id",
        "source",
        "has_source",
        F.when(F.col("is_directory"), path_in_target)
        .otherwise(target)
        .alias("destination"),
    )
    outcome = (
        F.when(source.isNull() | destination.isNull(), "invalid")
        .when(~F.col("has_source"), "missing_source")
        .when(F.col("depth") == 0, "target_exists")
        .when(
            (F.col("kind") == FILE) | paths.is_descendant(destination, source),
            "bad_target",
        )
        .when(~paths.is_valid_path(destination), "bad_target")
        .otherwise(COPIED)
    )
    return find_nearest_entries(destinations, destination, root).select(
        "id", "source", "destination", outcome.alias("outcome")
    )


def copy_requests(
    requests: DataFrame, output_root: str, root: str | None = None
) -> DataFrame:
    """Execute the requests accepted by :func:`validate_copy_requests` and report every outcome.

    Each copy is written under its own root, ``<output_root>/<id>``, to isolate requests. Returns
    ``id`` and ``outcome``, plus ``destination``, ``file_count``, ``directory_count`` and
    ``byte_total`` for completed copies.
    """
    spark = requests.sparkSession
    root = resolve_root(spark, root)
    output_root = resolve_root(spark, output_root)
    filesystem.require_absent(output_root)
    validated = materialize(validate_copy_requests(requests, root))
    is_accepted = F.col("outcome") == COPIED
    entries = expand_globs(
        validated.where(is_accepted),
        paths.escape_glob(F.col("source")),
        root,
        max_depth=UNLIMITED_DEPTH,
    )

    manifest = entries.select(
        F.concat(F.lit(root), "path").alias("source"),
        F.concat(
            F.lit(f"{output_root}/"), F.col("id").cast("string"), _destination_path()
        ).alias("target"),
        "kind",
        "size",
    )
    copy_entries(manifest, near=output_root)

    copied = entries.groupBy("id", "outcome", "destination").agg(
        F.count_if(F.col("kind") == FILE).alias("file_count"),
        F.count_if(F.col("kind") == DIRECTORY).alias("directory_count"),
        F.sum("size").alias("byte_total"),
    )
    rejected = validated.where(~is_accepted).select("id", "outcome")
    return copied.unionByName(rejected, allowMissingColumns=True)


def _destination_path() -> Column:
    return F.concat("destination", F.substr(F.col("path"), F.length("source") + 1))
