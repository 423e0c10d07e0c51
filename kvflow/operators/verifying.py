"""Verify a copy against its source by byte range, and recopy only the damaged ranges.

Ranges are independent, so a large file is split across many tasks. Each range is compared by
SHA-256. Its CRC-32 is also reported, because range CRCs combine into the whole-file CRC used by
gzip and most storage systems, without any single task reading the entire file.
"""

from __future__ import annotations

import hashlib
import posixpath
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.formats.checksums import crc_contributions
from kvflow.operators.copying import list_source_entries
from kvflow.operators.joins import salted_join
from kvflow.session import for_each_row, map_batches, materialize, materialize_result
from kvflow.sources import filesystem
from kvflow.sources.filesystem import FILE
from kvflow.sources.inputs import (
    BYTES_PER_TASK,
    repartition_by_file_size,
    partition_file_ranges,
)

_RANGE_COLUMNS = ["path", "size", "start", "stop"]
_COMPARISON_SCHEMA = (
    "path string, size long, start long, stop long, "
    "damaged boolean, byte_count long, range_crc long, crc_share long"
)


def verify_copy(
    spark: SparkSession, source: str, copy: str, range_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Compare the file or directory tree at ``source`` with ``copy``, without modifying either.

    Returns one row per file and range (an empty file has one range), with ``path`` relative to the
    source, a 0-based ``range_index`` and a ``damaged`` flag. All ranges of a missing file are
    marked damaged, as is the last range of a file that is too long. ``byte_count``, ``range_crc``
    and ``file_crc`` describe the copy; ``file_crc`` is null if its length differs from the source.
    """
    return _report(spark, source, copy, range_bytes, lambda findings, *_: findings)


def repair_copy(
    spark: SparkSession, source: str, copy: str, range_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Run :func:`verify_copy`, then rewrite the damaged ranges in place and verify them again.

    The result describes the repaired copy, with ``recopied`` instead of ``damaged``. An interrupted
    repair can be resumed by rerunning it. Requires a file system that supports in-place writes.
    """
    if not filesystem.writes_in_place(filesystem.qualify(spark, copy)):
        raise OSError(f"The store of {copy} cannot change a part of a file")
    return _report(spark, source, copy, range_bytes, _repair_ranges).withColumnRenamed(
        "damaged", "recopied"
    )


def _report(
    spark: SparkSession,
    source: str,
    copy: str,
    range_bytes: int,
    postprocess: Callable[..., DataFrame],
) -> DataFrame:
    source, copy = (
        filesystem.qualify(spark, path).rstrip("/") for path in (source, copy)
    )
    if filesystem.status(copy) is None:
        raise FileNotFoundError(f"There is no copy at {copy}")

    def build_report() -> DataFrame:
        files = (
            list_source_entries(spark, source)
            .where(F.col("kind") == FILE)
            .select("path", "size")
        )
        ranges = postprocess(
            _compare_ranges(partition_file_ranges(files, range_bytes), source, copy),
            source,
            copy,
        )
        lengths_match = F.bool_and(
            F.col("byte_count") == F.col("stop") - F.col("start")
        )
        file_crc = F.when(lengths_match, F.bit_xor("crc_share")).alias("file_crc")
        joined = salted_join(
            ranges, ranges.groupBy("path").agg(file_crc), "path", spread_by="start"
        )
        range_index = F.expr(f"start div {range_bytes}").alias("range_index")
        return joined.select(
            "path", range_index, "damaged", "byte_count", "range_crc", "file_crc"
        )

    return materialize_result(build_report)


class _Checksums(NamedTuple):
    byte_count: int = 0
    crc: int = 0
    digest: bytes | None = None


def _compute_checksums(path: str, start: int, stop: int) -> _Checksums:
    if (entry := filesystem.status(path)) is None or entry.kind != FILE:
        return _Checksums()
    byte_count, crc, digest = 0, 0, hashlib.sha256()
    for chunk in filesystem.read_range(path, start, stop):
        byte_count = byte_count + len(chunk)
        crc = zlib.crc32(chunk, crc)
        digest.update(chunk)
    return _Checksums(byte_count, crc, digest.digest())


def _compare_ranges(ranges: DataFrame, source: str, copy: str) -> DataFrame:
    """Compare source and copy checksums for each range.

    The result is materialized because recomputing it after a repair would change it.
    """

    def compare_range(
        path: str, size: int, start: int, stop: int
    ) -> tuple[bool, int, int]:
        # Read one extra byte after the last range to detect a file that is too long.
        expected, actual = (
            _compute_checksums(root + path, start, stop + (stop == size))
            for root in (source, copy)
        )
        if expected.digest is None or expected.byte_count != stop - start:
            raise OSError(f"{source + path} has changed since it was listed")
        return actual != expected, actual.byte_count, actual.crc

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            damaged, byte_counts, crcs = map(
                np.array, zip(*(compare_range(**row) for row in batch.to_pylist()))
            )
            contributions = crc_contributions(
                crcs, batch["size"].to_numpy() - batch["stop"].to_numpy()
            )
            results = {"damaged": damaged, "byte_count": byte_counts, "range_crc": crcs}
            yield pa.record_batch(
                dict(
                    zip(_RANGE_COLUMNS, batch.columns),
                    **results,
                    crc_share=contributions,
                )
            )

    return materialize(
        map_batches(ranges.select(_RANGE_COLUMNS), compare_batches, _COMPARISON_SCHEMA)
    )


def _repair_ranges(findings: DataFrame, source: str, copy: str) -> DataFrame:
    def recopy_range(path: str, size: int, start: int, stop: int) -> None:
        filesystem.make_folder(posixpath.dirname(copy + path))
        content = filesystem.read_range(source + path, start, stop)
        filesystem.write_at(copy + path, start, content, ends_file=stop == size)

    damaged = findings.where("damaged").select(
        F.struct(*_RANGE_COLUMNS), F.col("stop") - F.col("start")
    )
    damaged = repartition_by_file_size(damaged.toDF("range", "size")).select("range.*")
    for_each_row(damaged, recopy_range)
    repaired = _compare_ranges(damaged, source, copy)
    if failed_range := repaired.where("damaged").first():
        raise OSError(
            f"{copy + failed_range.path} is still damaged after byte {failed_range.start}"
        )
    return findings.where("NOT damaged").union(
        repaired.withColumn("damaged", F.lit(True))
    )
