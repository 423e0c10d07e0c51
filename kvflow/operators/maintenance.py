"""Maintenance of stored job outputs: compaction, conversion, daily loads and running totals."""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.formats.codecs import CHECKSUMMED_CODECS
from kvflow.formats.sequence_format import READABLE_CLASSES
from kvflow.functions.numbers import exact_sum
from kvflow.functions.types import Schema
from kvflow.operators.jobs import JobResult, run_job
from kvflow.operators.ordering import running_total
from kvflow.operators.pairs import to_pairs
from kvflow.session import materialize_with_metrics
from kvflow.sources import filesystem, globs
from kvflow.sources.file_lists import OPEN_COST_BYTES
from kvflow.sources.filesystem import DIRECTORY
from kvflow.sources.inputs import (
    BYTES_PER_TASK,
    Paths,
    deal_out,
    partition_input_ranges,
)
from kvflow.sources.sequence_scan import read_pairs, scan_splits
from kvflow.sources.sequence_sink import read_output_metadata, write_pairs

COMPACT_FILE_BYTES = 256 << 20
REPLACED_FOLDER = "_replaced"

# Delivery names are collected to the driver, so limit their number per merge.
MAX_DELIVERIES = 10_000

# Approximate limit on output files per task, since a task keeps all of them open.
_FILES_PER_TASK = 32

_TOTALS_SCHEMA = "key string, value struct<records:long,total:long,merge_action:string>"


def compact_files(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    folder: Column,
    schema: Schema | None = None,
    file_bytes: int = COMPACT_FILE_BYTES,
    codecs: Collection[str] = CHECKSUMMED_CODECS,
) -> str:
    """Compact small files into larger ones, with one subfolder of ``output`` per ``folder`` value.

    ``folder`` is an expression over each input file's ``path``. Each subfolder gets at most
    ``ceil(input bytes / file_bytes)`` files. Only split metadata is shuffled: the task that reads
    a record also writes it, and a large folder uses one task per output file. Small folders share
    a task, since task startup costs more than rewriting them.

    Keys and values are copied byte for byte; ``schema`` is used only for validation. The inputs
    may use any of the ``codecs``, and the output is block-compressed with zlib.
    """
    filesystem.require_absent(filesystem.qualify(spark, output))
    task_bytes = min(file_bytes, BYTES_PER_TASK)
    splits = partition_input_ranges(spark, inputs, task_bytes)
    splits = splits.withColumn("folder", folder)
    split_bytes = F.col("stop") - F.col("start")
    plan = running_total(splits, ["folder"], ["path", "start"], split_bytes)
    file_count = F.when(
        F.col("preceding") == 0, F.ceil(F.col("group_total") / file_bytes)
    )
    plan, metrics = materialize_with_metrics(
        plan.withColumn("file", F.expr(f"preceding div {file_bytes}")),
        files=F.sum(file_count),
        work_bytes=F.sum(split_bytes + OPEN_COST_BYTES),
    )
    num_files = metrics["files"] or 1
    num_tasks = max(
        math.ceil((metrics["work_bytes"] or 0) / task_bytes),
        math.ceil(num_files / _FILES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    partitioned = deal_out(plan, min(num_files, num_tasks), "folder", "file")
    records = scan_splits(partitioned, schema, raw=True, keep=["folder"], codecs=codecs)
    return write_pairs(records, output, raw=True, folder_column="folder")


def convert_to_typed_bytes(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    schema: Schema | None = None,
    classes: Collection[str] = READABLE_CLASSES,
) -> str:
    """Convert SequenceFiles to typed bytes for use in jobs, based on each header's classes."""
    filesystem.require_absent(filesystem.qualify(spark, output))
    records = read_pairs(spark, inputs, schema, raw=True, classes=classes)
    return write_pairs(records, output, raw=True)


def load_partitions(rows: DataFrame, table: str, partition_column: str) -> None:
    """Load ``rows`` into a Parquet table partitioned by ``partition_column``.

    Only the partitions present in ``rows`` are overwritten, and only after all of them have been
    staged. Replaced partitions are backed up under ``_replaced``, which readers of the table
    ignore, so that a bad load can be rolled back.
    """
    table = filesystem.qualify(rows.sparkSession, table).rstrip("/")
    backup_dir = f"{table}/{REPLACED_FOLDER}/{uuid.uuid4().hex}"
    with filesystem.scratch_beside(table) as staging_dir:
        # Rebalance to write few files per partition while splitting large ones across tasks.
        rows.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(f"{staging_dir}/load")
        filesystem.make_folder(table)
        for entry in filesystem.children(f"{staging_dir}/load"):
            if entry.kind == DIRECTORY:
                partition = posixpath.basename(entry.path)
                if filesystem.status(f"{table}/{partition}"):
                    filesystem.move(f"{table}/{partition}", f"{backup_dir}/{partition}")
                filesystem.move(entry.path, f"{table}/{partition}")


def merge_totals(
    deliveries: DataFrame, output: str, previous: str | None = None
) -> JobResult:
    """Merge ``key, value, delivery`` rows into the totals in ``previous`` and write ``output``.

    Each key's value holds its ``records`` count, their ``total``, and a ``merge_action`` of
    "inserted", "updated" or "kept". Delivery names, such as dates, are stored with the totals, and
    deliveries that have already been merged are skipped.
    """
    spark = deliveries.sparkSession
    delivery = F.col("delivery").cast("string")
    processed = read_output_metadata(spark, previous)["deliveries"] if previous else []
    incoming = {
        name
        for (name,) in deliveries.select(delivery).distinct().take(MAX_DELIVERIES + 1)
    }
    if None in incoming or len(incoming) > MAX_DELIVERIES:
        raise ValueError(
            f"Every row must name its delivery, one of at most {MAX_DELIVERIES}"
        )
    is_unprocessed = ~delivery.isin(sorted(incoming.intersection(processed)))

    def build_subtotal(records: Column, total: Column, is_new: bool) -> Column:
        return F.struct(
            records.alias("records"),
            total.alias("total"),
            F.lit(is_new).alias("is_new"),
        )

    one = F.lit(1).cast("long")
    inputs = [
        to_pairs(
            deliveries, "key", build_subtotal(one, F.col("value"), True), is_unprocessed
        )
    ]
    if previous:
        previous_totals = read_pairs(spark, globs.escape(previous), _TOTALS_SCHEMA)
        inputs.append(
            to_pairs(
                previous_totals,
                "key",
                build_subtotal(F.col("value.records"), F.col("value.total"), False),
            )
        )

    is_new = F.col("value.is_new")
    action = (
        F.when(F.every(is_new), "inserted")
        .when(F.some(is_new), "updated")
        .otherwise("kept")
    )
    totals = F.struct(
        F.sum("value.records").alias("records"),
        exact_sum("value.total").alias("total"),
        action.alias("merge_action"),
    )
    metadata = {"deliveries": sorted({*processed, *incoming})}
    return run_job(spark, "merge totals", inputs, output, None, totals, notes=metadata)
