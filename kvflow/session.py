"""Spark session utilities: a shared work directory, and shipping this package to executors."""

from __future__ import annotations

import gc
import io
import operator
import posixpath
import sys
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kvflow.sources import connections, filesystem

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark would otherwise launch one listing task per explicitly named file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Capturing the Python call site of every Column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()
_materialized_tables: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar(
    "tables stored on the way to a result"
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("kvflow").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _shared_folder(spark: SparkSession) -> str:
    """Return the URI of the shared work directory.

    Like Spark, this resolves paths against the cluster's default file system, not the session's.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir and connections.URI.fullmatch(checkpoint_dir):
        return checkpoint_dir
    root = connections.cluster_root(spark)
    is_local = root.startswith("file:")
    if not checkpoint_dir and is_local and not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    home = filesystem.home_directory(spark, "" if is_local else root)
    path = posixpath.join(home, checkpoint_dir or f"/tmp/kvflow-{context.sparkUser()}")
    return ("file://" if is_local else root.rstrip("/")) + path


def work_path(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, below the shared folder named by ``spark.checkpoint.dir``.

    If that is not set, it lies below ``/tmp`` on the cluster's default file system.
    """
    shared_dir = filesystem.qualify(spark, _shared_folder(spark)).rstrip("/")
    return f"{shared_dir}/kvflow-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = pa.array(rows, pa.struct(to_arrow_schema(struct_type))).flatten()
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )


def create_task_df(spark: SparkSession, tasks: int) -> DataFrame:
    """Create a DataFrame of ``tasks`` single-row partitions, with the partition index as ``id``."""
    return spark.range(tasks, numPartitions=tasks)


def write_new_table(df: DataFrame, path: str) -> None:
    """Atomically write ``df`` as a Parquet table at ``path``, which must not exist."""
    with filesystem.new_folder(
        filesystem.qualify(df.sparkSession, path)
    ) as staging_dir:
        df.write.mode("append").parquet(staging_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in the shared directory and read it back, truncating its lineage.

    The table survives executor loss. Unlike a checkpoint, it gives the optimizer accurate size
    statistics, so estimation errors do not compound across loop iterations.
    """
    spark = df.sparkSession
    path = work_path(spark, "table")
    df.write.parquet(path)
    return register_work_table(spark.read.schema(df.schema).parquet(path), path)


def register_work_table(table: DataFrame, path: str) -> DataFrame:
    """Register ``table`` for :func:`release`. This run must have written it to a new work path."""
    _materialized_tables[table] = path
    _intermediate_tables.get([]).append(table)
    return table


def materialized_path(table: DataFrame) -> str:
    """Return the directory of a table returned by :func:`materialize`."""
    return _materialized_tables[table]


@contextmanager
def temporary_tables() -> Iterator[list[DataFrame]]:
    """Track tables materialized in the block and :func:`release` them on exit.

    Remove a table from the yielded list to keep it.
    """
    work_tables: list[DataFrame] = []
    token = _intermediate_tables.set(work_tables)
    try:
        yield work_tables
    finally:
        _intermediate_tables.reset(token)
        release(*work_tables)


def materialize_result(compute: Callable[..., DataFrame], *args) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and release its intermediate tables."""
    with temporary_tables() as work_tables:
        materialize(compute(*args))
        result = work_tables.pop()
    _intermediate_tables.get([]).append(result)
    return result


def release(*tables: DataFrame) -> None:
    """Delete the files of any ``tables`` returned by :func:`materialize`, ignoring the others.

    DataFrames derived from a released table must not be evaluated afterwards.
    """
    for table in tables:
        if path := _materialized_tables.pop(table, None):
            hadoop_fs, hadoop_path = connections.resolve_hadoop_filesystem(
                table.sparkSession, path
            )
            hadoop_fs.delete(hadoop_path, True)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` ``df`` and return it with the metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def run_in_parallel(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently."""
    # Each call gets its own copy of the caller's job group and other local properties.
    calls = [inheritable_thread_target(spark)(func) for _ in items]
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        return list(pool.map(operator.call, calls, items))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per Spark context."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # A package imported from an archive was already shipped with --py-files.
        if context in _contexts_with_package or not package_dir.is_dir():
            return
        path = work_path(spark, "package") + ".zip"
        hadoop_fs, hadoop_path = connections.resolve_hadoop_filesystem(spark, path)
        with closing(hadoop_fs.create(hadoop_path)) as stream:
            stream.write(_zip_package(package_dir))
        context.addPyFile(path)
        _contexts_with_package.add(context)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


@cache
def _exclude_modules_from_gc(loaded_modules: int) -> None:
    """Freeze the GC: workers collect after each task, and scanning libraries takes about 50 ms."""
    gc.freeze()


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with this package and the session's file system settings available."""
    ship_package(df.sparkSession)
    settings = connections.get_session_settings(df.sparkSession)

    def run_with_settings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _exclude_modules_from_gc(len(sys.modules))
        connections.active_settings.set(settings)
        return func(batches)

    return df.mapInArrow(run_with_settings, schema)


def for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` on the executors with each row's column values. It must be idempotent."""

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(column.tolist() for column in batch.columns)):
                action(*row)
        return iter(())

    renamed_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    map_batches(renamed_df, apply_action, "done boolean").write.format("noop").mode(
        "append"
    ).save()
