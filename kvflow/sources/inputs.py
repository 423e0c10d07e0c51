"""Resolve a job's input paths, directories and globs into byte-range splits across its tasks."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial, reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kvflow.session import (
    BatchFunction,
    register_work_table,
    map_batches,
    create_task_df,
)
from kvflow.sources import filesystem
from kvflow.sources.file_lists import (
    OPEN_COST_BYTES,
    PIECES,
    FileList,
    search_files,
    to_spark_schema,
)
from kvflow.sources.listing import UNLIMITED_DEPTH, GlobSearch

Paths = str | os.PathLike | Sequence[str | os.PathLike]

BYTES_PER_TASK = 64 << 20
MIN_RANGE_BYTES = 1 << 20
WHOLE_FILE = 1 << 62


class Listing(NamedTuple):
    """A DataFrame of file ``path`` and ``size``, with upper bounds on the file count and sizes."""

    files: DataFrame
    count: int
    size: int
    largest: int = WHOLE_FILE

    @classmethod
    def of(cls, files: DataFrame) -> Listing:
        totals = files.agg(F.count("*"), F.sum("size"), F.max("size")).first()
        return cls(files, *(total or 0 for total in totals))

    def division(self, range_bytes: int | None = None) -> tuple[int, int]:
        """Return the split size and task count. The default split size keeps all cores busy."""
        return _plan_splits(self.files.sparkSession, self.count, self.size, range_bytes)

    def pieces(self, range_bytes: int | None = None) -> DataFrame:
        """Return one row per split (``start, stop``), distributed across tasks.

        An empty file produces one split.
        """
        range_bytes, tasks = self.division(range_bytes)
        splits_df = self.files.withColumn("start", F.explode(range_starts(range_bytes)))
        stop = F.least(F.col("start") + range_bytes, F.col("size"))
        return deal_out(splits_df.withColumn("stop", stop), tasks)


class InputSplits:
    """The splits of a stored file list. Each task computes its own splits without a shuffle."""

    def __init__(
        self, spark: SparkSession, files: FileList, range_bytes: int | None = None
    ):
        range_bytes, tasks = _plan_splits(spark, *files.totals()[:2], range_bytes)
        self._share = partial(files.share, tasks=tasks, range_bytes=range_bytes)
        self._tasks = register_work_table(
            _drop_size_statistics(create_task_df(spark, tasks)), files.folder
        )

    def map(self, func: BatchFunction, schema: StructType | str) -> DataFrame:
        """Apply ``func`` to the batches of :meth:`pieces` in the worker that computes them."""
        get_task_splits = self._share

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_ids = (
                task_id for batch in batches for task_id in batch["id"].tolist()
            )
            return func(
                splits for task_id in task_ids for splits in get_task_splits(task_id)
            )

        return map_batches(self._tasks, process_partition, schema)

    def pieces(self) -> DataFrame:
        """Return one row per split, with the columns ``path, size, modified, start, stop``."""
        return self.map(iter, to_spark_schema(PIECES))


def _plan_splits(
    spark: SparkSession, count: int, size: int, range_bytes: int | None
) -> tuple[int, int]:
    cores = spark.sparkContext.defaultParallelism
    range_bytes = range_bytes or min(
        BYTES_PER_TASK, max(MIN_RANGE_BYTES, size // cores // 4)
    )
    max_splits = count + size // range_bytes
    tasks_by_size = math.ceil((size + count * OPEN_COST_BYTES) / BYTES_PER_TASK)
    return range_bytes, max(1, min(max_splits, max(tasks_by_size, cores)))


def range_starts(range_bytes: int) -> Column:
    """Return an array column of split start offsets, computed from the ``size`` column."""
    last_byte = F.greatest(F.col("size") - 1, F.lit(0))
    return F.sequence(F.lit(0).cast("long"), last_byte, F.lit(range_bytes))


def qualify_all(spark: SparkSession, paths: Paths) -> list[str]:
    paths = [paths] if isinstance(paths, (str, os.PathLike)) else paths
    if not paths:
        raise ValueError("At least one input is needed")
    return [filesystem.qualify(spark, path) for path in paths]


def find_inputs(
    spark: SparkSession,
    paths: Paths,
    *,
    recursive: bool = False,
    include_hidden: bool = False,
    suffixes: Sequence[str] = ("",),
) -> FileList:
    """List the files matching ``paths`` on the executors, without collecting them to the driver.

    A matched directory expands to the files directly inside it, or to all files under it if
    ``recursive`` is set. A file is listed once for every input that matches it. Names starting with
    ``_`` or a dot are skipped unless ``include_hidden`` is set. Only files that end in one of the
    ``suffixes`` are kept, ignoring case. Raises ``FileNotFoundError`` if an input matches nothing.
    """
    search_factory = partial(
        GlobSearch, UNLIMITED_DEPTH if recursive else 1, not include_hidden
    )
    return search_files(spark, qualify_all(spark, paths), search_factory, suffixes)


def list_inputs(
    spark: SparkSession, paths: Paths, *, with_times: bool = False, **reach
) -> Listing:
    """Return the files from :func:`find_inputs` as a listing. ``with_times`` adds ``modified``."""
    file_list = find_inputs(spark, paths, **reach)
    files_df = register_work_table(file_list.table(spark), file_list.folder)
    return Listing(
        files_df if with_times else files_df.drop("modified"), *file_list.totals()
    )


def has_suffix(suffixes: Sequence[str]) -> Column:
    """Return a predicate for whether ``path`` ends in one of the ``suffixes``, ignoring case."""
    return reduce(
        or_, (F.lower("path").endswith(suffix.lower()) for suffix in suffixes)
    )


def partition_input_ranges(
    spark: SparkSession, paths: Paths, range_bytes: int | None = None, **reach
) -> DataFrame:
    """Distribute the files from :func:`find_inputs` as splits (``path, size, start, stop``).

    ``range_bytes`` sets the split size. By default, splits are as large as possible while still
    keeping all cores busy.
    """
    return (
        InputSplits(spark, find_inputs(spark, paths, **reach), range_bytes)
        .pieces()
        .drop("modified")
    )


def input_files(spark: SparkSession, paths: Paths, **reach) -> DataFrame:
    """Distribute the files from :func:`find_inputs` across tasks, unsplit, as ``path, size``."""
    return partition_input_ranges(spark, paths, WHOLE_FILE, **reach).select(
        "path", "size"
    )


def partition_file_ranges(
    files: DataFrame, range_bytes: int | None = None
) -> DataFrame:
    """Distribute ``files`` (``path, size``) across tasks as splits. An empty file is one split."""
    return Listing.of(files).pieces(range_bytes)


def repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Repartition ``files`` without splitting them, deriving the partition count from ``size``."""
    _, tasks = Listing.of(files).division(WHOLE_FILE)
    return deal_out(files, tasks)


def deal_out(splits_df: DataFrame, tasks: int, *partition_cols: str) -> DataFrame:
    """Repartition splits into ``tasks`` partitions, co-locating rows by ``partition_cols``."""
    return _drop_size_statistics(splits_df.repartition(tasks, *partition_cols))


def _drop_size_statistics(df: DataFrame) -> DataFrame:
    """Return the same rows and partitions without a size estimate for the optimizer.

    Spark estimates the size of the data that tasks read from this small list of splits, and could
    broadcast terabytes as a result. An RDD has no size estimate, and an empty one adds no tasks.
    """
    return df.union(_empty_rdd_dataframe(df.sparkSession, df.schema))


@lru_cache(maxsize=16)
def _empty_rdd_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)
