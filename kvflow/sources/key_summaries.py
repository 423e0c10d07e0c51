"""Key lookups over many unsorted key/value files, using Bloom filters for data skipping.

:func:`summarize_files` stores a summary (a Bloom filter of the keys) for each split of each file.
Spark pushes predicates on :class:`SummarizedPairs` down to a data source, whose tasks probe the
Bloom filters and open only the splits that may contain a requested key. Listing, matching and
probing all run on the cluster; the planner sees only one path per task.

A summary is valid only while the file's size, modification time and declared types are unchanged.
Files without a valid summary are always read, so a lookup never misses new or modified data.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.datasource import (
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema

from kvflow.formats import bloom
from kvflow.formats.typed_columns import decode_column, encode_column
from kvflow.functions.types import Schema, pair_schema
from kvflow.session import (
    map_batches,
    materialize,
    materialize_result,
    materialized_path,
    temporary_tables,
    write_new_table,
)
from kvflow.sources import filesystem, globs
from kvflow.sources.data_source import FileSystemSettingsMixin, SessionAwareSource
from kvflow.sources.filesystem import HIDDEN_PREFIXES
from kvflow.sources.inputs import Paths, list_inputs, range_starts
from kvflow.sources.sequence_scan import open_piece, read_records

_SUMMARY_SCHEMA = (
    "path string, size long, modified timestamp_ntz, types string, start long, stop long, "
    "summary binary"
)
_SPLITS_PER_BATCH = 256


def summarize_files(
    spark: SparkSession,
    paths: Paths,
    schema: Schema,
    target: str,
    *,
    previous: str | None = None,
    false_positive_rate: float = 0.001,
    range_bytes: int | None = None,
) -> str:
    """Write key summaries for ``paths`` to the new Parquet table ``target`` and return its path.

    Keys may be strings, bytes, integers or booleans. Every record is validated against ``schema``,
    so skipping a file later cannot hide an invalid record. Summaries in the table ``previous`` that
    are still valid are reused without reading their files. The input files are not modified.
    """
    if not 1e-12 <= false_positive_rate < 1:
        raise ValueError("The false positive rate must lie between 1e-12 and 1")
    target = filesystem.qualify(spark, target)
    types = to_arrow_schema(_validate_pair_schema(schema)).types
    filesystem.require_absent(target)

    def build_summary(split: dict) -> bytes:
        hashes = [np.empty(0, np.uint64)]
        with open_piece(split) as (_, encoded_batches):
            for encoded_columns in encoded_batches:
                keys, _ = map(decode_column, encoded_columns, types)
                hashes.append(_hash_keys(keys))
        return bloom.build_filter(np.concatenate(hashes), false_positive_rate)

    def fill_missing_summaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                split["summary"] or build_summary(split) for split in batch.to_pylist()
            ]
            yield batch.drop_columns("summary").append_column("summary", summaries)

    with temporary_tables():
        splits_df = _pieces(spark, paths, schema, previous, range_bytes)
        write_new_table(
            map_batches(splits_df, fill_missing_summaries, _SUMMARY_SCHEMA), target
        )
    return target


def _validate_pair_schema(schema: Schema) -> StructType:
    key_type = pair_schema(schema)["key"].dataType
    is_exact_type = key_type in (StringType(), BinaryType(), BooleanType())
    if not is_exact_type and not isinstance(key_type, IntegralType):
        raise TypeError(
            f"Keys of the type {key_type.simpleString()} cannot be summarized"
        )
    return pair_schema(schema)


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash the distinct keys, re-encoding them so an integer's stored width does not matter."""
    return bloom.hash_keys(encode_column(keys.unique()))


def _pieces(
    spark: SparkSession,
    paths: Paths,
    schema: Schema,
    summaries: str | None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Return the current splits of the files, each with its ``summary`` if a valid one exists."""
    listing = list_inputs(spark, paths, with_times=True)
    range_bytes, tasks = listing.division(range_bytes)
    files_df = listing.files.distinct().withColumn(
        "types", F.lit(_validate_pair_schema(schema).simpleString())
    )
    summary_paths = (
        [globs.escape(filesystem.qualify(spark, summaries))] if summaries else []
    )
    summaries_df = spark.read.schema(_SUMMARY_SCHEMA).parquet(*summary_paths)
    needs_summary = F.col("summary").isNull()
    starts = F.when(needs_summary, range_starts(range_bytes)).otherwise(
        F.array("start")
    )
    return (
        files_df.join(summaries_df, files_df.columns, "left")
        .withColumn("start", F.explode(starts))
        .withColumn(
            "stop", F.coalesce("stop", F.least(F.col("start") + range_bytes, "size"))
        )
        .repartition(tasks)
    )


class LookupResult(NamedTuple):
    """The matching records (``path, key, value``) and the number of files read and skipped."""

    records: DataFrame
    files_read: int
    files_skipped: int


class SummarizedPairs:
    """Key/value files that can be filtered using their ``summaries`` for data skipping.

    Files are listed on construction and deduplicated across ``paths``. Creating an instance enables
    filter pushdown to Python data sources for the whole session.
    """

    def __init__(
        self, spark: SparkSession, paths: Paths, schema: Schema, summaries: str
    ):
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        _KeySummaryDataSource.register(spark)
        self._schema = StructType(
            [StructField("path", StringType()), *_validate_pair_schema(schema)]
        )
        self._pieces = materialize_result(_pieces, spark, paths, schema, summaries)
        self._files = self._pieces.where("start = 0").count()

    def where(self, condition: Column | str) -> LookupResult:
        """Materialize the records that match a ``condition`` on ``path``, ``key`` and ``value``.

        Files can be skipped if it requires ``key`` to equal a literal or be in a list of literals.

        Spark reuses the filters last pushed down to a Python data source for later queries on the
        same DataFrame, which would drop rows. Each condition therefore gets its own scan.
        """
        spark = self._pieces.sparkSession
        splits_path = materialized_path(self._pieces)
        with filesystem.scratch_beside(splits_path) as staging_dir:
            filesystem.make_folder(reports_dir := f"{staging_dir}/reports")
            reader = spark.read.format(_KeySummaryDataSource.name()).schema(
                self._schema
            )
            records_df = materialize(
                reader.load(work=splits_path, reports=reports_dir).where(condition)
            )
            files_read = (
                spark.read.schema("path string")
                .json(globs.escape(reports_dir))
                .distinct()
                .count()
            )
        return LookupResult(records_df, files_read, self._files - files_read)


class _KeySummaryDataSource(SessionAwareSource):
    @classmethod
    def name(cls) -> str:
        return "summarized_typedbytes"

    def reader(self, schema: StructType) -> DataSourceReader:
        splits_path = self.options["work"]
        reports_dir = self.options["reports"]
        return _DataSkippingReader(
            self.settings, splits_path, reports_dir, to_arrow_schema(schema)
        )


@dataclass
class _DataSkippingReader(FileSystemSettingsMixin, DataSourceReader):
    """Reads one file of the splits table ``work`` per task, listing opened files in ``reports``."""

    work: str
    reports: str
    schema: pa.Schema
    wanted: np.ndarray | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for predicate in filters:
            if isinstance(
                predicate, (EqualTo, EqualNullSafe, In)
            ) and predicate.attribute == ("key",):
                keys = (
                    predicate.value if isinstance(predicate, In) else [predicate.value]
                )
                hashes = _hash_keys(
                    pa.array(keys, self.schema.field("key").type).drop_null()
                )
                self.wanted = (
                    hashes
                    if self.wanted is None
                    else np.intersect1d(self.wanted, hashes)
                )
        # Bloom filters only prune splits, so Spark still has to apply every filter to the rows.
        return filters

    def partitions(self) -> list[InputPartition]:
        paths = (entry.path for entry in filesystem.children(self.work))
        part_files = (
            p for p in paths if not posixpath.basename(p).startswith(HIDDEN_PREFIXES)
        )
        return list(map(InputPartition, part_files))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with filesystem.open_input(partition.value) as stream:
            batches = pq.ParquetFile(stream).iter_batches(
                _SPLITS_PER_BATCH, use_threads=False
            )
            candidate_splits = list(map(self._not_ruled_out, batches))
        self._report(
            partition,
            {path for batch in candidate_splits for path in batch["path"].tolist()},
        )
        return read_records(candidate_splits, self.schema, self.schema.types[1:])

    def _not_ruled_out(self, splits: pa.RecordBatch) -> pa.RecordBatch:
        may_match = [
            summary is None
            or self.wanted is None
            or bloom.might_contain_any(summary, self.wanted)
            for summary in splits["summary"].tolist()
        ]
        return splits.select(["path", "start", "stop"]).filter(may_match)

    def _report(self, partition: InputPartition, paths: set[str]) -> None:
        if paths:
            attempt_path = f"{self.reports}/.{uuid.uuid4().hex}"
            lines = (json.dumps({"path": path}) + "\n" for path in sorted(paths))
            filesystem.write_bytes(attempt_path, "".join(lines).encode())
            filesystem.commit_file(
                attempt_path,
                f"{self.reports}/{posixpath.basename(partition.value)}.json",
            )
