"""Directory listings and file status as DataFrames, with file system calls run on executors."""

from __future__ import annotations

import math
import posixpath
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kvflow.functions import paths
from kvflow.functions.types import as_struct_type
from kvflow.session import map_batches, materialize_with_metrics
from kvflow.sources import filesystem, globs
from kvflow.sources.filesystem import DIRECTORY, FILE, HIDDEN_PREFIXES, Entry

UNLIMITED_DEPTH = math.inf
MISSING_KIND = "none"

# Maximum directories a task lists per glob; the remaining work is redistributed to other tasks.
FOLDERS_PER_GLOB = 2_000

_ENTRY_SCHEMA = "path string, kind string, size long, modified timestamp_ntz, depth int"
_ENTRY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "size": pa.int64(),
        "modified": pa.timestamp("us"),
        "depth": pa.int32(),
    }
)
_ROWS_PER_BATCH = 20_000
_FOLDER_CACHE_SIZE = 64


class GlobSearch:
    """Breadth-first search for glob matches and their descendants, up to ``max_depth`` levels."""

    def __init__(
        self, max_depth: float, skip_hidden: bool, folders: float = FOLDERS_PER_GLOB
    ):
        self._max_depth = max_depth
        self._skip_hidden = skip_hidden
        self._folders = folders
        self._children = lru_cache(_FOLDER_CACHE_SIZE)(filesystem.children)

    def advance(
        self, glob: str, depth: int = 0
    ) -> tuple[list[tuple[Entry, int]], list[tuple[str, int]]]:
        """Search a bounded number of directories and return the matches and pending globs."""
        matches = []
        pending = deque([(glob, depth)])
        num_listed = 0
        while pending and num_listed < self._folders:
            num_listed += 1
            glob, depth = pending.popleft()
            entries, suffix = self._match_next_name(glob)
            for entry in entries:
                if suffix and entry.kind != DIRECTORY:
                    continue
                if suffix.strip("/"):
                    pending.append((globs.escape(entry.path) + suffix, depth))
                    continue
                matches.append((entry, depth))
                if entry.kind == DIRECTORY and depth < self._max_depth:
                    pending.append((globs.escape(entry.path) + "/*", depth + 1))
        return matches, list(pending)

    def _match_next_name(self, glob: str) -> tuple[list[Entry], str]:
        directory, pattern, suffix = globs.split_at_wildcard(glob)
        if pattern is None:
            path = directory.rstrip("/")
            entries, suffix = (
                filter(None, [filesystem.status(path)]),
                directory[len(path) :],
            )
        else:
            match_name = globs.name_regex(pattern).fullmatch
            entries = (
                entry
                for entry in self._children(directory)
                if match_name(_entry_name(entry))
            )
        if self._skip_hidden:
            entries = (
                entry
                for entry in entries
                if not _entry_name(entry).startswith(HIDDEN_PREFIXES)
            )
        return list(entries), suffix


def _entry_name(entry: Entry) -> str:
    return entry.path.rpartition("/")[2]


def _entry_to_row(entry: Entry, depth: int, root: str) -> tuple:
    path = entry.path[len(root) :] or "/"
    modified = None if path == "/" or entry.modified is None else entry.modified * 1000
    return path, entry.kind, entry.size, modified, depth


def _prepend_request_columns(
    requests: pa.RecordBatch, request_indices: list[int], rows: list[tuple]
):
    """Prefix each entry row with the columns of its request, looked up via ``request_indices``."""
    aligned_requests = requests.take(pa.array(request_indices, pa.int32()))
    columns = aligned_requests.columns + pa.array(rows, _ENTRY_TYPE).flatten()
    return pa.record_batch(columns, names=requests.schema.names + _ENTRY_TYPE.names)


def _schema_with_entry_columns(requests: DataFrame) -> StructType:
    if conflicts := set(requests.columns) & set(_ENTRY_TYPE.names):
        raise ValueError(
            f"Rename the columns {sorted(conflicts)}: a listing has its own"
        )
    return StructType(requests.schema.fields + as_struct_type(_ENTRY_SCHEMA).fields)


def resolve_root(spark: SparkSession, root: str | None) -> str:
    """Return the base URI for paths: the qualified ``root``, or the default file system if None."""
    if root is None:
        return filesystem.default_root(spark)
    return root and filesystem.qualify(spark, root).rstrip("/")


def home_directory_column(spark: SparkSession, root: str | None) -> Column:
    return F.lit(filesystem.home_directory(spark, resolve_root(spark, root)))


def expand_globs(
    requests: DataFrame,
    glob: Column,
    root: str | None = None,
    *,
    max_depth: float = 0,
    skip_hidden: bool = False,
    folders: int = FOLDERS_PER_GLOB,
) -> DataFrame:
    """Expand each request's ``glob`` under ``root``, returning one row per request and entry.

    Adds ``path``, ``kind``, ``size``, ``modified`` (UTC) and ``depth``, the number of levels below
    the match (0 for the match itself). A glob that ends in a slash matches only directories.

    Large trees are listed in multiple passes, with pending globs repartitioned across the cluster
    between passes. Each pass is materialized, so downstream retries see the same listing even if
    the tree has since changed.
    """
    spark = requests.sparkSession
    root = resolve_root(spark, root)
    schema = _schema_with_entry_columns(requests)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = GlobSearch(max_depth, skip_hidden, folders)
        for batch in batches:
            passthrough = batch.drop_columns(["path", "depth"])
            request_indices, rows = [], []
            for index, search_args in enumerate(
                zip(batch["path"].tolist(), batch["depth"].tolist())
            ):
                matches, pending = search.advance(*search_args)
                rows += [_entry_to_row(entry, depth, root) for entry, depth in matches]
                rows += [
                    (pending_glob, None, None, None, depth)
                    for pending_glob, depth in pending
                ]
                request_indices += [index] * (len(matches) + len(pending))
                if len(rows) >= _ROWS_PER_BATCH:
                    yield _prepend_request_columns(passthrough, request_indices, rows)
                    request_indices, rows = [], []
            yield _prepend_request_columns(passthrough, request_indices, rows)

    frontier_df = requests.where(glob.isNotNull()).withColumns(
        {"path": F.concat(F.lit(globs.escape(root)), glob), "depth": F.lit(0)}
    )
    is_pending = F.col("kind").isNull()
    result_dfs = []
    while True:
        pass_df, metrics = materialize_with_metrics(
            map_batches(frontier_df, search_batches, schema),
            branches=F.count_if(is_pending),
        )
        result_dfs.append(pass_df.where(~is_pending))
        if not metrics["branches"]:
            return reduce(DataFrame.union, result_dfs)
        num_partitions = min(
            metrics["branches"], 2 * spark.sparkContext.defaultParallelism
        )
        frontier_df = (
            pass_df.where(is_pending)
            .drop("kind", "size", "modified")
            .repartition(num_partitions)
        )


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the directory ``root``, including the directory itself as ``/``."""
    seed_df = spark.range(1, numPartitions=1)
    return expand_globs(seed_df, F.lit("/"), root, max_depth=UNLIMITED_DEPTH).drop("id")


def list_directories(
    requests: DataFrame, directory: Column, patterns: Column, root: str | None = None
) -> DataFrame:
    """List each request's ``directory`` non-recursively, including hidden and empty entries.

    A file path returns the file itself, and a missing path returns no rows. Entries are filtered
    by name against ``patterns``, an array of ``*`` wildcard patterns; null disables the filter.
    """
    entries_df = expand_globs(requests, paths.escape_glob(directory), root, max_depth=1)
    is_child_or_file = (F.col("depth") == 1) | (F.col("kind") == FILE)
    return _filter_by_name(entries_df.where(is_child_or_file), patterns)


def contents_pattern(directories: Column) -> Column:
    """Build a pattern for the contents of ``directories`` by appending ``/*`` if it is missing."""
    return F.when(directories.endswith("/*"), directories).otherwise(
        F.concat(directories, F.lit("/*"))
    )


def list_matches(
    requests: DataFrame, path_pattern: Column, patterns: Column, root: str | None = None
) -> DataFrame:
    """List the entries matching each request's ``path_pattern``, with ``*`` as the only wildcard.

    ``patterns`` filters entries by name, as in :func:`list_directories`.
    """
    return _filter_by_name(
        expand_globs(requests, paths.wildcard_to_glob(path_pattern), root), patterns
    )


def _filter_by_name(entries_df: DataFrame, patterns: Column) -> DataFrame:
    return entries_df.where(
        paths.matches_any(paths.base_name(F.col("path")), patterns)
    ).drop("depth")


def list_files(
    spark: SparkSession,
    directories: str | Sequence[str] = (),
    patterns: str | Sequence[str] = "*",
    root: str | None = None,
) -> DataFrame:
    """Return ``path, kind, size, modified`` for each entry in ``directories``.

    Defaults to the home directory. If a directory contains a ``*`` wildcard, the contents of all
    matching directories are listed.
    """
    directories = (
        [directories] if isinstance(directories, str) else list(directories) or ["."]
    )
    patterns = [patterns] if isinstance(patterns, str) else list(patterns)
    requests = spark.createDataFrame(pa.table({"directory": directories}))
    directory = F.col("directory")
    home = home_directory_column(spark, root)
    name_patterns = F.lit(patterns).cast("array<string>")
    literal_df = list_directories(
        requests.where(~directory.contains("*")),
        paths.resolve_path(directory, home),
        name_patterns,
        root,
    )
    path_pattern = paths.resolve_path(contents_pattern(directory), home)
    wildcard_df = list_matches(
        requests.where(directory.contains("*")), path_pattern, name_patterns, root
    )
    return literal_df.union(wildcard_df).drop("directory")


def find_nearest_entries(
    requests: DataFrame, path: Column, root: str | None = None
) -> DataFrame:
    """Add entry columns for each request's absolute ``path``, or its nearest existing ancestor.

    ``depth`` is the number of levels the path lies below that entry, so 0 means the path exists.
    All added columns are null for a null path.
    """
    root = resolve_root(requests.sparkSession, root)

    def find_nearest(path: str | None) -> tuple:
        depth = 0
        while path:
            if entry := filesystem.status(root + path):
                return _entry_to_row(entry, depth, root)
            path = path.rstrip("/") and posixpath.dirname(path)
            depth = depth + 1
        return (None,) * len(_ENTRY_TYPE)

    def stat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            requested_paths = batch["path"].tolist()
            row_by_path = {path: find_nearest(path) for path in set(requested_paths)}
            rows = [row_by_path[path] for path in requested_paths]
            yield _prepend_request_columns(
                batch.drop_columns(["path"]), list(range(len(rows))), rows
            )

    return map_batches(
        requests.withColumn("path", path),
        stat_batches,
        _schema_with_entry_columns(requests),
    )


def stat_paths(
    requests: DataFrame,
    path: Column | str,
    root: str | None = None,
    home: Column | None = None,
) -> DataFrame:
    """Add ``kind, exists, is_file, is_directory, absolute_path, size, modified`` to each request.

    ``path`` accepts any form supported by :func:`~kvflow.functions.paths.resolve_path`. Relative
    paths resolve against ``home``, which defaults to the caller's home directory. For a missing,
    null or empty path, ``kind`` is "none" and the last three columns are null.
    """
    path = F.col(path) if isinstance(path, str) else path
    home = home_directory_column(requests.sparkSession, root) if home is None else home
    resolved_path = paths.resolve_path(path, home).alias("wanted")
    nested_df = requests.select(F.struct("*").alias("request"), resolved_path)
    exists = F.col("depth").eqNullSafe(0)
    kind = F.when(exists, F.col("kind")).otherwise(MISSING_KIND)
    return find_nearest_entries(nested_df, F.col("wanted"), root).select(
        "request.*",
        kind.alias("kind"),
        exists.alias("exists"),
        (kind == FILE).alias("is_file"),
        (kind == DIRECTORY).alias("is_directory"),
        F.when(exists, F.col("path")).alias("absolute_path"),
        F.when(exists, F.col("size")).alias("size"),
        F.when(exists, F.col("modified")).alias("modified"),
    )
