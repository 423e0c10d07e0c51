"""Start streaming jobs and backfill them by replaying historical data in arrival order."""

from __future__ import annotations

import math
import threading
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kvflow.functions.types import quoted
from kvflow.sources import filesystem, globs

DELIVERY_BYTES = 64 << 30
FILE_BYTES = 128 << 20

# Files split only at row group boundaries, and a micro-batch may have fewer files than cores.
_ROW_GROUP_BYTES = 2 << 20

# Keep state on the executors' disks, and upload only the changes from each micro-batch.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


class StreamingJob(Protocol):
    """A streaming job that stores its checkpoint and tables in a dedicated directory."""

    def writer(self, stream: DataFrame, /) -> DataStreamWriter:
        """Return the writer for ``stream``. The caller sets a trigger and starts or restarts it."""

    def result(self, spark: SparkSession) -> DataFrame:
        """Return the output that the job has written so far."""


def start_job(job: StreamingJob, stream: DataFrame, **trigger) -> StreamingQuery:
    """Start or resume ``job``, using ``STATE_STORE_CONFIG`` for keys the session has not set."""
    conf = stream.sparkSession.conf
    writer = job.writer(stream)
    with _query_start_lock:
        # A query copies the session config on start, so the defaults can be unset afterwards.
        missing_keys = [
            key for key in STATE_STORE_CONFIG if conf.get(key, None) is None
        ]
        try:
            for key in missing_keys:
                conf.set(key, STATE_STORE_CONFIG[key])
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in missing_keys:
                conf.unset(key)


def backfill(
    job: StreamingJob,
    history: DataFrame,
    arrival_col: str,
    inbox: str,
    min_batches: int = 3,
    delivery_bytes: int = DELIVERY_BYTES,
    stop_between: bool = False,
) -> None:
    """Replay the stored table ``history`` to ``job`` through ``inbox``, in ``arrival_col`` order.

    Select only the columns that the job reads. The data is split into evenly sized micro-batches of
    at most about ``delivery_bytes``, even if many rows share a timestamp. The file source orders
    files only by modification time, so each batch's directory is moved into ``inbox`` only after
    the job has processed the previous one. The job can then continue with live files in other
    subdirectories of ``inbox``. With ``stop_between`` it runs like a scheduled job: it is stopped
    after each batch and resumed from its checkpoint for the next.
    """
    spark = history.sparkSession
    inbox = filesystem.qualify(spark, inbox)
    total_bytes = (
        history.agg(F.sum(_estimate_row_bytes(history.schema))).first()[0] or 1
    )
    num_batches = max(min_batches, math.ceil(total_bytes / delivery_bytes))
    files_per_batch = math.ceil(
        max(total_bytes / FILE_BYTES, spark.sparkContext.defaultParallelism)
        / num_batches
    )

    # Break ties by row position in the stored table, which is stable across task retries.
    staged = (
        history.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")
        )
        .repartitionByRange(
            num_batches * files_per_batch, F.col("row")[arrival_col], "place"
        )
        .select(
            "row.*",
            F.floor(F.spark_partition_id() / files_per_batch).alias("_delivery"),
        )
    )
    with filesystem.scratch_beside(inbox) as scratch:
        writer = staged.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.mode("append").partitionBy("_delivery").parquet(scratch)
        filesystem.make_folder(inbox)
        reader = spark.readStream.schema(history.schema).option(
            "recursiveFileLookup", True
        )
        stream = reader.parquet(globs.escape(inbox))
        query = start_job(job, stream)
        try:
            for batch_index in range(num_batches):
                if filesystem.is_directory(
                    batch_dir := f"{scratch}/_delivery={batch_index}"
                ):
                    filesystem.move(batch_dir, f"{inbox}/history-{batch_index:06d}")
                    query = (
                        query
                        if query.isActive or query.exception()
                        else start_job(job, stream)
                    )
                    _wait_for_next_batch(query)
                    if stop_between:
                        query.stop()
        finally:
            query.stop()


def _wait_for_next_batch(query: StreamingQuery) -> None:
    # The first call may return early if a directory listing started before the new files arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def _estimate_row_bytes(schema: StructType) -> Column:
    def estimate_field_bytes(field: StructField) -> Column:
        column = F.col(quoted(field.name))
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            column = column.cast("string")
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            return F.lit(8)
        return 8 + F.coalesce(F.octet_length(column), F.lit(0))

    return sum(map(estimate_field_bytes, schema), F.lit(0).cast("long"))
