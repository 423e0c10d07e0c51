"""Tables with one row per file: read whole files, and write rows as a directory tree."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.formats import cells
from kvflow.functions.times import as_instant
from kvflow.session import for_each_row, map_batches
from kvflow.sources import connections, filesystem
from kvflow.sources.filesystem import DIRECTORY
from kvflow.sources.inputs import (
    Paths,
    input_files,
    partition_input_ranges,
    repartition_by_file_size,
)
from kvflow.sources.listing import list_tree

STORES_WITH_TIMES = ("local", "hdfs")

_BATCH_BYTES = 16 << 20
_PARALLEL_CALLS = 32
_CALLS_AT_HAND = 10_000

# Spark sends a Python worker 10,000 rows per batch by default, which is about 5 MB of content.
_PIECE_BYTES = 512


def read_files(spark: SparkSession, paths: Paths, **reach) -> DataFrame:
    """Read the ``path`` and binary ``content`` of each file.

    Files are listed as in :func:`partition_input_ranges`. Unlike Spark's ``binaryFile`` source,
    this keeps empty files and can include hidden ones.
    """
    return read_contents(input_files(spark, paths, **reach))


def read_contents(files: DataFrame) -> DataFrame:
    """Return ``path`` and binary ``content`` for each row's ``path``, without repartitioning."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, contents, buffered_bytes = [], [], 0
        for path in (path for batch in batches for path in batch["path"].tolist()):
            paths.append(path)
            contents.append(filesystem.read_bytes(path))
            buffered_bytes += len(path) + len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"path": paths, "content": contents})
                paths, contents, buffered_bytes = [], [], 0
        if paths:
            yield pa.record_batch({"path": paths, "content": contents})

    return map_batches(files, read, "path string, content binary")


def read_texts(spark: SparkSession, paths: Paths, **reach) -> DataFrame:
    """Read each file's ``path``, ``size`` and UTF-8 ``text``. Invalid bytes become U+FFFD."""
    content = F.col("content")
    return read_files(spark, paths, **reach).select(
        "path",
        F.octet_length(content).cast("long").alias("size"),
        F.make_valid_utf8(content.cast("string")).alias("text"),
    )


def compute_byte_histograms(
    spark: SparkSession, paths: Paths, range_bytes: int | None = None, **reach
) -> DataFrame:
    """Count the byte values in files of any size, returning ``path, byte_value, occurrences``."""

    def count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with filesystem.open_input(split["path"]) as stream:
                stream.seek(split["start"])
                data = np.frombuffer(
                    stream.read(split["stop"] - split["start"]), np.uint8
                )
            values, counts = pc.value_counts(data).flatten()
            columns = [
                pa.repeat(split["path"], len(values)),
                values.cast(pa.int32()),
                counts,
            ]
            yield pa.record_batch(columns, names=["path", "byte_value", "count"])

    splits = partition_input_ranges(spark, paths, range_bytes, **reach)
    partial_counts = map_batches(
        splits, count_bytes, "path string, byte_value int, count long"
    )
    return partial_counts.groupBy("path", "byte_value").agg(
        F.sum("count").alias("occurrences")
    )


def compute_tree_checksums(spark: SparkSession, root: str) -> DataFrame:
    """List a tree with full ``path``, ``kind``, ``size``, ``modified`` and per-file ``sha256``."""
    root = filesystem.qualify(spark, root).rstrip("/")

    def compute_digest(path: str, kind: str) -> str | None:
        if kind == DIRECTORY:
            return None
        with filesystem.open_input(path) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = map(
                compute_digest, batch["path"].tolist(), batch["kind"].tolist()
            )
            yield batch.append_column("sha256", pa.array(digests, pa.string()))

    full_path = F.concat(F.lit(root), F.rtrim("path", F.lit("/"))).alias("path")
    entries = list_tree(spark, root).select(full_path, "kind", "size", "modified")
    schema = (
        "path string, kind string, size long, modified timestamp_ntz, sha256 string"
    )
    return map_batches(repartition_by_file_size(entries), add_digests, schema)


def write_files(entries: DataFrame, root: str) -> str:
    """Write rows as a file tree in the new directory ``root`` and return that directory.

    ``entries`` has a unique ``path`` relative to the root, with a leading slash, and binary or text
    ``content``, where null produces an empty file. An optional ``kind`` marks rows as "directory",
    and an optional ``modified`` sets modification times, which object stores do not support. The
    tree becomes visible only once it is complete. Contents are streamed through the Python workers
    in small chunks, so worker memory is independent of file size and file count.
    """
    root = filesystem.qualify(entries.sparkSession, root).rstrip("/")
    if (
        "modified" in entries.columns
        and filesystem.store_type(root) not in STORES_WITH_TIMES
    ):
        raise OSError(f"The store of {root} does not let modification times be set")
    is_folder = (
        F.col("kind") == DIRECTORY if "kind" in entries.columns else F.lit(False)
    )

    with (
        filesystem.new_folder(root, marker=False) as staging,
        filesystem.scratch_beside(staging) as scratch,
    ):

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (_, path, is_dir), file_chunks in groupby(
                _iter_content_chunks(batches), itemgetter(0)
            ):
                target = filesystem.below(staging, path)
                if is_dir:
                    filesystem.make_folder(target)
                    continue
                attempt_path = posixpath.join(scratch, uuid.uuid4().hex)
                with filesystem.open_output(attempt_path) as stream:
                    stream.writelines(content for _, content in file_chunks)
                filesystem.commit_file(attempt_path, target)
            return iter(())

        content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
        chunks = entries.select(
            "path", is_folder.alias("folder"), F.posexplode(_pieces(content))
        )
        map_batches(chunks, write, "done boolean").write.format("noop").mode(
            "append"
        ).save()

    # Set times in a second pass, because creating an entry updates its parent directory's mtime.
    if "modified" in entries.columns:
        mtimes = entries.select(
            "path", F.unix_millis(as_instant(F.col("modified")))
        ).dropna()
        set_modification_times(mtimes, root)
    return root


def _pieces(content: Column) -> Column:
    """Split ``content`` into an array of consecutive chunks. Empty input gives one empty chunk."""

    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(_PIECE_BYTES)
        )
        return F.transform(starts, lambda start: F.substring(data, start, _PIECE_BYTES))

    # Binding the content to a lambda argument copies it from the row once, not once per chunk.
    return F.transform(F.array(content), split_into_chunks)[0]


def _iter_content_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Yield ``((entry_number, path, is_dir), content)`` for each entry's portion of each batch."""
    entry_number = 0
    for paths, dir_flags, positions, chunks in batches:
        is_first = positions.to_numpy() == 0
        chunks = chunks.cast(cells.CELL_TYPE)
        for start, stop in pairwise(
            np.union1d(np.flatnonzero(is_first), [0, len(chunks)])
        ):
            entry_number += int(is_first[start])
            entry = entry_number, paths[start].as_py(), dir_flags[start].as_py()
            yield entry, cells.concat_to_bytes(chunks[start:stop])


def set_modification_times(mtimes: DataFrame, root: str) -> None:
    """Set modification times from rows of a path below ``root`` and milliseconds since 1970."""
    if filesystem.store_type(root) == "local":
        for_each_row(
            mtimes,
            lambda path, mtime: filesystem.set_local_modified(root + path, mtime),
        )
    else:
        _set_modification_times_via_hadoop(mtimes, root)


def _set_modification_times_via_hadoop(mtimes: DataFrame, root: str) -> None:
    """Set times concurrently via the driver JVM, as the tasks' filesystem clients cannot."""
    spark = mtimes.sparkSession
    rows = mtimes.toLocalIterator(prefetchPartitions=True)
    set_times = connections.resolve_hadoop_filesystem(spark, root)[0].setTimes
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        while batch := list(islice(rows, _CALLS_AT_HAND)):
            list(
                pool.map(
                    lambda row: set_times(hadoop_path(root + row[0]), row[1], -1), batch
                )
            )
