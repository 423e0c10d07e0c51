"""File listings stored as Parquet pages, from which each task computes its own input splits.

Listing tasks write the pages to a shared directory and return only per-page statistics. These map
all files onto one contiguous byte offset space, so a read task can derive its byte ranges from its
task index alone. Tasks are balanced without a shuffle, a retried task gets the same ranges even if
the directory tree has changed, and the Spark driver holds one row per page rather than per file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from kvflow.session import map_batches, create_task_df, work_path
from kvflow.sources import filesystem, globs
from kvflow.sources.filesystem import FILE
from kvflow.sources.listing import GlobSearch

ROWS_PER_PAGE = 20_000

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 64 << 10

FILES = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us")}
)
PIECES = pa.schema([*FILES, ("start", pa.int64()), ("stop", pa.int64())])

_BRANCHES = pa.schema({"input": pa.int64(), "glob": pa.string(), "depth": pa.int32()})
_PAGES = pa.list_(
    pa.struct(
        {
            "path": pa.string(),
            "rows": pa.int64(),
            "size": pa.int64(),
            "largest": pa.int64(),
        }
    )
)
_REPORT = pa.schema(
    {"matched": pa.list_(pa.int64()), "files": _PAGES, "branches": _PAGES}
)


class Page(NamedTuple):
    """A Parquet file that lists ``rows`` files, along with their total and maximum size."""

    path: str
    rows: int
    size: int
    largest: int

    def read(self) -> pa.Table:
        with filesystem.open_input(self.path) as stream:
            return pq.ParquetFile(stream).read(use_threads=False)


@dataclass(frozen=True)
class FileList:
    """A file listing stored as ``pages`` in the work directory ``folder``."""

    folder: str
    pages: Sequence[Page]

    @classmethod
    def of(cls, spark: SparkSession, sizes: dict[str, int]) -> FileList:
        """Build a file list from already known paths and sizes, e.g. after a commit."""
        folder = work_path(spark, "files")
        rows = [(path, size, None) for path, size in sizes.items()]
        return cls(folder, _write_pages(rows, FILES, folder))

    def totals(self) -> tuple[int, int, int]:
        """Return the file count, total size and maximum file size."""
        count = sum(page.rows for page in self.pages)
        size = sum(page.size for page in self.pages)
        return count, size, max((page.largest for page in self.pages), default=0)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the ``path``, ``size`` and ``modified`` of every file."""
        return _read_pages(spark, self.pages, FILES)

    def share(
        self, task_index: int, tasks: int, range_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the splits assigned to the task ``task_index``.

        The offset space is divided into ``tasks`` equal intervals, and each split belongs to the
        interval it starts in. Files are split at multiples of ``range_bytes``; an empty file
        produces one split.
        """
        bounds = np.cumsum(
            [0, *(page.size + page.rows * OPEN_COST_BYTES for page in self.pages)]
        )
        low, high = (int(bounds[-1]) * i // tasks for i in (task_index, task_index + 1))
        for page_index in np.flatnonzero((bounds[:-1] < high) & (bounds[1:] > low)):
            files = self.pages[page_index].read()
            page_offset = bounds[page_index]
            yield from _pieces(
                files, low - page_offset, high - page_offset, range_bytes
            )


def _pieces(
    files: pa.Table, low: int, high: int, range_bytes: int
) -> list[pa.RecordBatch]:
    sizes = files["size"].to_numpy()
    weights = sizes + OPEN_COST_BYTES
    file_offsets = np.cumsum(weights) - weights

    def count_splits_before(offset: int) -> np.ndarray:
        return -(
            -np.clip(offset - file_offsets, 0, np.maximum(sizes, 1)) // range_bytes
        )

    ends = count_splits_before(high)
    counts = ends - count_splits_before(low)
    file_indices = np.repeat(np.arange(len(sizes)), counts)
    starts = (
        np.arange(len(file_indices)) + (ends - np.cumsum(counts))[file_indices]
    ) * range_bytes
    stops = np.minimum(starts + range_bytes, sizes[file_indices])
    return pa.table(
        [*files.take(file_indices).columns, starts, stops], PIECES
    ).to_batches(ROWS_PER_PAGE)


def search_files(
    spark: SparkSession,
    inputs: Sequence[str],
    new_search: Callable[[], GlobSearch],
    suffixes: Sequence[str] = ("",),
) -> FileList:
    """List the files that match the globs in ``inputs`` and end in one of the ``suffixes``.

    Branches of a large tree that a task does not finish are redistributed across the cluster for
    another pass. Raises ``FileNotFoundError`` if an input matches no file or directory.
    """
    searcher = _Searcher(inputs, new_search, work_path(spark, "files"), suffixes)
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    initial_tasks = min(len(inputs), max_tasks)

    def get_initial_branches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (task_index,) in _rows(batches):
            yield from (
                (i, inputs[i], 0) for i in range(task_index, len(inputs), initial_tasks)
            )

    def run_pass(rows: DataFrame, get_branches: Callable) -> list:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                [[value] for value in searcher.run(get_branches(batches))], _REPORT
            )

        return map_batches(rows, search_partition, to_spark_schema(_REPORT)).collect()

    def run_next_pass(pending_pages: list[Page]) -> list:
        tasks = min(sum(page.rows for page in pending_pages), max_tasks)
        return run_pass(
            _read_pages(spark, pending_pages, _BRANCHES).repartition(tasks), _rows
        )

    return searcher.finish(
        run_pass(create_task_df(spark, initial_tasks), get_initial_branches),
        run_next_pass,
    )


def search_files_locally(
    glob: str, new_search: Callable[[], GlobSearch], folder: str
) -> FileList:
    """Like :func:`search_files`, but without a Spark session. Pages are written to ``folder``."""
    searcher = _Searcher([glob], new_search, folder)

    def run_next_pass(pending_pages: list[Page]) -> list:
        return [searcher.run(_rows(page.read().to_batches())) for page in pending_pages]

    return searcher.finish([searcher.run([(0, glob, 0)])], run_next_pass)


def to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


@dataclass(frozen=True)
class _Searcher:
    """A multi-pass file search. A *branch* is a tuple of input index, remaining glob and depth."""

    inputs: Sequence[str]
    new_search: Callable[[], GlobSearch]
    folder: str
    suffixes: Sequence[str] = ("",)

    def run(
        self, branches: Iterable[tuple]
    ) -> tuple[list[int], list[Page], list[Page]]:
        """Search ``branches`` and report matched inputs, file pages and pending branch pages."""
        search, matched = self.new_search(), set()
        lowercase_suffixes = tuple(suffix.lower() for suffix in self.suffixes)
        file_writer = _PageWriter(FILES, self.folder)
        branch_writer = _PageWriter(_BRANCHES, self.folder)
        for input_index, glob, depth in branches:
            found, pending = search.advance(glob, depth)
            if found:
                matched.add(input_index)
            file_writer.add(
                (path, size, modified and modified * 1000)
                for (path, kind, size, modified), _ in found
                if kind == FILE and path.lower().endswith(lowercase_suffixes)
            )
            branch_writer.add((input_index, *branch) for branch in pending)
        return list(matched), file_writer.flush(), branch_writer.flush()

    def finish(
        self, reports: list, run_next_pass: Callable[[list[Page]], list]
    ) -> FileList:
        """Merge the first pass's ``reports`` with further passes until no branches are pending."""
        unmatched = set(range(len(self.inputs)))
        pages = []
        while reports:
            pending_pages = []
            for matched, file_pages, branch_pages in reports:
                unmatched.difference_update(matched)
                pages += map(Page._make, file_pages)
                pending_pages += map(Page._make, branch_pages)
            reports = run_next_pass(pending_pages) if pending_pages else []
        if unmatched:
            raise FileNotFoundError(
                f"Nothing matches the input {self.inputs[min(unmatched)]}"
            )
        return FileList(self.folder, pages)


class _PageWriter:
    """Buffers rows and flushes them once there are enough to fill a page."""

    def __init__(self, schema: pa.Schema, folder: str):
        self._schema, self._folder = schema, folder
        self._rows: list[tuple] = []
        self._pages: list[Page] = []

    def add(self, rows: Iterable[tuple]) -> None:
        self._rows += rows
        if len(self._rows) >= ROWS_PER_PAGE:
            self.flush()

    def flush(self) -> list[Page]:
        """Write the buffered rows and return all pages written so far."""
        self._pages += _write_pages(self._rows, self._schema, self._folder)
        self._rows = []
        return self._pages


def _write_pages(rows: Sequence[tuple], schema: pa.Schema, folder: str) -> list[Page]:
    """Write pages under unique names, so output from discarded task attempts is never read."""
    pages = []
    for offset in range(0, len(rows), ROWS_PER_PAGE):
        page_rows = rows[offset : offset + ROWS_PER_PAGE]
        table = pa.table(list(zip(*page_rows)), schema)
        path = f"{folder}/{uuid.uuid4().hex}.parquet"
        filesystem.make_folder(folder)
        with filesystem.open_output(path) as stream:
            pq.write_table(table, stream)
        sizes = table["size"].to_pylist() if schema == FILES else [0]
        pages.append(Page(path, len(page_rows), sum(sizes), max(sizes)))
    return pages


def _read_pages(
    spark: SparkSession, pages: Sequence[Page], schema: pa.Schema
) -> DataFrame:
    paths = (globs.escape(page.path) for page in pages)
    return spark.read.schema(to_spark_schema(schema)).parquet(*paths)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.tolist() for column in batch.columns))
