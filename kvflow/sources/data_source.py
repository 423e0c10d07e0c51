"""The ``typedbytes`` data source for key/value files, for ``spark.read``, ``write`` and SQL.

A data source lists its files in a single process and stores the listing in pages. For very large
file counts, :func:`~kvflow.sources.sequence_scan.read_pairs` is faster because it distributes the
listing across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, fields
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kvflow.functions.types import pair_schema, record_type
from kvflow.session import ship_package, work_path
from kvflow.sources import connections, filesystem
from kvflow.sources.file_lists import OPEN_COST_BYTES, FileList, search_files_locally
from kvflow.sources.inputs import BYTES_PER_TASK
from kvflow.sources.listing import GlobSearch
from kvflow.sources.sequence_scan import RAW_SCHEMA, read_records
from kvflow.sources.sequence_sink import FileLayout, commit_parts


def register_data_source(spark: SparkSession) -> None:
    TypedBytesSource.register(spark)


class SessionAwareSource(DataSource):
    """A data source bound to its session's file system settings and a shared work directory."""

    settings: connections.Settings = frozenset()
    work_folder: str

    @classmethod
    def register(cls, spark: SparkSession) -> None:
        ship_package(spark)
        session_settings = connections.get_session_settings(spark)
        work_dir = work_path(spark, "source")

        class Registered(cls):
            settings, work_folder = session_settings, work_dir

        spark.dataSource.register(Registered)


class TypedBytesSource(SessionAwareSource):
    """Data source for typed bytes key/value files.

    The ``path`` option is a full URI or an absolute path on a mounted disk.

    Reading requires a key/value schema or the ``raw`` option; ``range_bytes`` sets the partition
    size. Writing requires "append" mode, the only safe mode Spark allows a Python data source, but
    still fails if the target exists. The write options are the fields of :class:`FileLayout`.
    """

    @classmethod
    def name(cls) -> str:
        return "typedbytes"

    def schema(self) -> str:
        if not self._is_raw():
            raise ValueError(
                "Declare a schema or set raw=true; read_pairs can infer a schema"
            )
        return RAW_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        pair_schema(schema)
        range_bytes = int(self.options.get("range_bytes", BYTES_PER_TASK))
        connections.active_settings.set(self.settings)
        search_factory = partial(GlobSearch, max_depth=1, skip_hidden=True)
        files = search_files_locally(
            self.options["path"], search_factory, self.work_folder
        )
        return _Reader(
            self.settings, files, to_arrow_schema(schema), self._is_raw(), range_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        storage_schema = to_arrow_schema(record_type(pair_schema(schema), "record"))
        layout_options = {
            f.name: self.options[f.name]
            for f in fields(FileLayout)
            if f.name in self.options
        }
        layout = FileLayout(**layout_options | {"raw": self._is_raw()})
        target = self.options["path"]
        connections.active_settings.set(self.settings)
        filesystem.require_absent(target)
        return _Writer(
            self.settings,
            target,
            storage_schema,
            layout,
            filesystem.StagingDirectory(target),
        )

    def _is_raw(self) -> bool:
        return self.options.get("raw", "false").lower() == "true"


@dataclass
class FileSystemSettingsMixin:
    """Activates the session's file system settings in any process that creates or unpickles it."""

    settings: connections.Settings

    def __post_init__(self):
        connections.active_settings.set(self.settings)

    def __setstate__(self, state: dict):
        vars(self).update(state)
        self.__post_init__()


@dataclass
class _Reader(FileSystemSettingsMixin, DataSourceReader):
    files: FileList
    schema: pa.Schema
    raw: bool
    range_bytes: int

    @property
    def _tasks(self) -> int:
        num_files, total_bytes, _ = self.files.totals()
        tasks_by_cost = math.ceil(
            (total_bytes + num_files * OPEN_COST_BYTES) / self.range_bytes
        )
        return max(1, min(tasks_by_cost, num_files + total_bytes // self.range_bytes))

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, range(self._tasks)))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        splits = self.files.share(partition.value, self._tasks, self.range_bytes)
        types = (None, None) if self.raw else self.schema.types
        return read_records(splits, self.schema, types, self.raw)


@dataclass
class _CommitMessage(WriterCommitMessage):
    files: dict[str, str]


@dataclass
class _Writer(FileSystemSettingsMixin, DataSourceArrowWriter):
    target: str
    schema: pa.Schema
    layout: FileLayout
    attempts: filesystem.StagingDirectory

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _CommitMessage:
        cast_batches = (
            batch.rename_columns(self.schema.names).cast(self.schema)
            for batch in iterator
        )
        return _CommitMessage(
            self.layout.write_attempt(cast_batches, self.attempts.path)
        )

    def commit(self, messages: list[_CommitMessage]) -> None:
        with closing(self.attempts), filesystem.new_folder(self.target) as staging_dir:
            commit_parts(
                [part for message in messages for part in message.files.items()],
                staging_dir,
            )

    def abort(self, messages: list[_CommitMessage | None]) -> None:
        self.attempts.close()
