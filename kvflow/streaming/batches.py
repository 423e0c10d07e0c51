"""Exactly-once output for ``foreachBatch``.

After a restart, Spark replays the last micro-batch with the same id and the same rows. Each batch
is therefore written atomically to a directory named after its id, and is skipped if that directory
is already committed. Like Spark's own checkpoints, this requires a file system that supports rename.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kvflow.session import create_local_df, write_new_table
from kvflow.sources import filesystem, globs

_BATCH_PREFIX = "batch_id="


def for_each_batch(
    stream_df: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that caches each non-empty micro-batch and passes it to ``write_batch``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the whole batch exactly once: stateful operators commit their state as they
        # run, so even a replayed batch whose write is skipped must be computed.
        batch_df.persist()
        try:
            if batch_df.count():
                write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table with the given ``schema``, partitioned by ``batch_id``."""

    path: str
    schema: str

    def batch_ids(self, spark: SparkSession) -> list[int]:
        entries = filesystem.children(filesystem.qualify(spark, self.path))
        names = (posixpath.basename(entry.path) for entry in entries)
        return sorted(
            int(n.removeprefix(_BATCH_PREFIX))
            for n in names
            if n.startswith(_BATCH_PREFIX)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_dir = self._folder(df.sparkSession, batch_id)
        if not filesystem.is_complete(batch_dir):
            write_new_table(df, batch_dir)

    def read(
        self, spark: SparkSession, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        schema = f"{self.schema}, batch_id long"
        table_path = filesystem.qualify(spark, self.path)
        paths = (
            [table_path]
            if batch_ids is None
            else [self._folder(spark, n) for n in batch_ids]
        )
        if not paths or not filesystem.is_directory(table_path):
            return create_local_df(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*map(globs.escape, paths))
        )

    def _folder(self, spark: SparkSession, batch_id: int) -> str:
        return f"{filesystem.qualify(spark, self.path)}/{_BATCH_PREFIX}{batch_id}"


class UpsertTable:
    """A merge-on-read table whose upsert cost scales with the batch size, not the table size.

    Each batch appends only its changed rows, and reads return the latest row for each key. Every
    ``snapshot_every`` batches the table is compacted into a full snapshot, after which older
    partitions are no longer read.
    """

    def __init__(
        self, path: str, schema: str, keys: Sequence[str], snapshot_every: int = 24
    ):
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._changes = AppendTable(f"{path}/changes", f"{schema}, is_deleted boolean")
        self._snapshots = AppendTable(
            f"{path}/snapshots", f"{schema}, is_deleted boolean"
        )

    def writer(self, aggregated_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregation grouped by the table's keys."""

        def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
            if batch_id in self._changes.batch_ids(changes_df.sparkSession):
                # Already written before a restart, but the aggregation must run to commit its state.
                changes_df.write.format("noop").mode("append").save()
            self.upsert(changes_df, batch_id)

        writer = aggregated_df.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint
        )
        return writer.foreachBatch(upsert_batch)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key, or delete the key if the optional ``is_deleted`` column is true."""
        spark = df.sparkSession
        self._changes.append(df, batch_id)
        if len(self._live_batches(spark)[1]) >= self._snapshot_every:
            self._snapshots.append(self.read(spark), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the Parquet scan."""
        snapshot_ids, change_ids = self._live_batches(spark)
        versions_df = self._snapshots.read(spark, snapshot_ids).union(
            self._changes.read(spark, change_ids)
        )
        value_columns = [name for name in versions_df.columns if name not in self._keys]
        latest_df = versions_df.groupBy(*self._keys).agg(
            *(F.max_by(c, "batch_id").alias(c) for c in value_columns)
        )
        current_df = latest_df.where(~F.col("is_deleted").eqNullSafe(True))
        return current_df.select(versions_df.drop("is_deleted", "batch_id").columns)

    def _live_batches(self, spark: SparkSession) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batch_ids(spark)[-1:]
        return snapshot_ids, [
            n
            for n in self._changes.batch_ids(spark)
            if n > max(snapshot_ids, default=-1)
        ]
