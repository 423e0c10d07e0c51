"""Directories of sorted key/value files with a sparse index for seek-based lookups.

The index has one row per *block* (the records between two sync points), with its byte range and its
minimum and maximum key. It is a Parquet table in the hidden ``_index`` directory, so jobs that read
the data ignore it, and it is written and queried on the cluster like any other table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from kvflow.formats import typed_bytes
from kvflow.formats.cells import CELL_TYPE
from kvflow.formats.sequence_format import Writer
from kvflow.formats.typed_columns import decode_column, encode_column
from kvflow.functions.types import as_pairs, normalize_types
from kvflow.operators.as_of import as_of_join
from kvflow.operators.python_values import to_arrow
from kvflow.session import (
    map_batches,
    materialize,
    materialize_with_metrics,
    materialize_result,
)
from kvflow.sources import filesystem, globs
from kvflow.sources.inputs import BYTES_PER_TASK, Listing, deal_out
from kvflow.sources.sequence_scan import RECORD_NUMBER, scan_splits
from kvflow.sources.sequence_sink import (
    PART_NAME,
    FileLayout,
    CommittedOutput,
    commit_parts,
    read_output_metadata,
    write_output_metadata,
)

BLOCK_BYTES = 256 << 10

# Length of the key prefix stored in the index. Truncation preserves order, so no key is missed.
_KEY_BYTES = 64
_INDEX_PATH = "_index/blocks"
_BLOCK_INDEX_SCHEMA = pa.schema(
    {
        "attempt": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        RECORD_NUMBER: pa.int64(),
        "low": pa.binary(),
        "high": pa.binary(),
    }
)


def write_indexed_pairs(
    pairs: DataFrame, path: str, *, block_bytes: int = BLOCK_BYTES, **layout_options
) -> str:
    """Like :func:`~kvflow.sources.sequence_sink.write_pairs`, but indexed for :class:`SortedPairs`.

    Lookups are always correct, but they are efficient only if ``pairs`` is ordered as by
    :func:`~kvflow.operators.sorting.sort_pairs`. Each block is about ``block_bytes`` uncompressed.
    """
    return commit_indexed_pairs(
        pairs, path, FileLayout(**layout_options), block_bytes
    ).path


def commit_indexed_pairs(
    pairs: DataFrame,
    path: str,
    layout: FileLayout,
    block_bytes: int = BLOCK_BYTES,
    notes: Callable[[], dict] = dict,
) -> CommittedOutput:
    """Write indexed pairs, store the metadata from ``notes``, and return the committed files."""
    spark = pairs.sparkSession
    target = filesystem.qualify(spark, path)
    records = as_pairs(normalize_types(pairs))
    with filesystem.new_folder(target) as staging, filesystem.scratch_beside(
        staging
    ) as attempts:
        write = partial(_write_file, attempts, layout, block_bytes)
        blocks = map_batches(records, write, from_arrow_schema(_BLOCK_INDEX_SCHEMA))
        blocks.withColumn("file_number", F.spark_partition_id()).write.parquet(
            f"{staging}/{_INDEX_PATH}"
        )
        # The index contains rows only from the task attempts that Spark committed.
        eof_rows = _read_block_index(spark, staging).where("low IS NULL")
        eof_rows = sorted(eof_rows.select("file_number", "attempt", "stop").collect())
        names = commit_parts(
            [("", f"{attempts}/{row.attempt}") for row in eof_rows], staging
        )
        write_output_metadata(
            staging,
            notes() | {"schema": None if layout.raw else records.schema.jsonValue()},
        )
    return CommittedOutput(
        target, {name: row.stop for name, row in zip(names, eof_rows)}
    )


def _write_file(
    attempts: str,
    layout: FileLayout,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a task's records and yield their index rows, ending with an empty block to mark EOF."""
    attempt_id, record_number = uuid.uuid4().hex, 1

    def to_index_batch(*blocks: tuple) -> pa.RecordBatch:
        rows = pa.array(
            [(attempt_id, *block) for block in blocks], pa.struct(_BLOCK_INDEX_SCHEMA)
        )
        return pa.RecordBatch.from_struct_array(rows)

    with filesystem.open_output(f"{attempts}/{attempt_id}") as stream:
        writer = Writer(stream, layout.compression, layout.codec, block_bytes)
        for batch in batches:
            blocks = []
            for start, stop, keys in writer.write(*map(layout.cells, batch.columns)):
                low, high = (
                    key[:_KEY_BYTES] for key in pc.min_max(keys).as_py().values()
                )
                blocks.append((start, stop, record_number, low, high))
                record_number += len(keys)
            yield to_index_batch(*blocks)
        size = stream.tell()
    yield to_index_batch((size, size, record_number, None, None))


def _read_block_index(spark: SparkSession, folder: str) -> DataFrame:
    schema = from_arrow_schema(_BLOCK_INDEX_SCHEMA).add("file_number", "integer")
    return spark.read.schema(schema).parquet(globs.escape(f"{folder}/{_INDEX_PATH}"))


class SortedPairs:
    """Reader for an indexed directory, such as the output of a job with ``total_order``.

    Keys are passed as Python values and compared by their typed bytes encoding: shorter strings and
    lists sort first, and negative numbers sort after positive ones. The record schema is stored
    with the index. Records of mixed types are returned as typed bytes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = filesystem.qualify(spark, path).rstrip("/")
        if not filesystem.is_directory(f"{self._path}/{_INDEX_PATH}"):
            raise FileNotFoundError(f"There is no key index in {self._path}")
        schema_json = read_output_metadata(spark, self._path)["schema"]
        self._schema = schema_json and StructType.fromJson(schema_json)
        self._index = _read_block_index(spark, self._path)

    def lookup(self, *keys: Any) -> DataFrame:
        """Return all records for ``keys``, reading only the blocks that may contain them."""
        encoded_keys = list(map(self._encoded, keys))
        prefixes = F.array(*(F.lit(key[:_KEY_BYTES]) for key in encoded_keys)).cast(
            "array<binary>"
        )
        may_contain = F.exists(
            prefixes, lambda prefix: prefix.between(F.col("low"), F.col("high"))
        )
        key_filter = partial(pc.is_in, value_set=pa.array(encoded_keys, CELL_TYPE))
        return self._scan(self._index.where(may_contain), key_filter=key_filter)

    def between(self, low: Any = None, high: Any = None) -> DataFrame:
        """Return all records with keys from ``low`` to ``high`` inclusive. None means unbounded."""
        lower = b"" if low is None else self._encoded(low)
        upper = b"\xff" if high is None else self._encoded(high)

        def is_in_range(keys: pa.Array) -> pa.Array:
            return pc.and_(pc.greater_equal(keys, lower), pc.less_equal(keys, upper))

        may_contain = (F.col("high") >= lower[:_KEY_BYTES]) & (
            F.col("low") <= upper[:_KEY_BYTES]
        )
        return self._scan(self._index.where(may_contain), key_filter=is_in_range)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Like :meth:`lookup`, for any number of keys, without collecting them to the driver.

        ``keys`` has one column of the stored key type, or of typed bytes for mixed types. Keys are
        deduplicated, and null keys match nothing.

        A block may contain a requested key if and only if the largest requested key at or below its
        maximum is at least its minimum. An as-of join can therefore select the blocks without
        pairing each key with every block it spans. Records are matched as bytes, and only the
        matches are decoded.
        """
        lookup_keys = materialize(self._encoded_table(keys).distinct())

        def find_candidate_blocks() -> DataFrame:
            prefixes = lookup_keys.select(
                F.substring("key", 1, _KEY_BYTES).alias("high")
            ).distinct()
            blocks = as_of_join(self._index, prefixes, [], "high", spread_by="start")
            return blocks.where(F.col("match.high") >= F.col("low")).drop("match")

        records = scan_splits(
            self._pieces(materialize_result(find_candidate_blocks)), raw=True
        )
        # The keys are materialized, so Spark knows their true size and can split skewed partitions.
        matched = records.join(lookup_keys, "key", "semi")
        if self._schema is None:
            return matched
        return map_batches(
            matched,
            partial(_decode_batches, to_arrow_schema(self._schema)),
            self._schema,
        )

    def ranked(self) -> DataFrame:
        """Return each record's ``file_number``, ``rank``, ``key`` and ``value`` without a shuffle.

        Ranks start at 1 and continue across files in file order.
        """
        # The unpartitioned window contains only one row per file.
        record_count = F.col(RECORD_NUMBER) - 1
        offset = (
            F.sum(record_count).over(Window.orderBy("file_number")) - record_count
        ).alias("earlier")
        file_offsets = self._index.where("low IS NULL").select("file_number", offset)
        blocks = self._index.where("low IS NOT NULL").join(file_offsets, "file_number")
        blocks = blocks.withColumn(
            RECORD_NUMBER, F.col(RECORD_NUMBER) + F.col("earlier")
        )
        records = self._scan(blocks, keep=["file_number", RECORD_NUMBER])
        return records.withColumnRenamed(RECORD_NUMBER, "rank")

    def _encoded(self, key: Any) -> bytes:
        if self._schema is None:
            return typed_bytes.encode_emitted(key)
        return encode_column(to_arrow([key], to_arrow_schema(self._schema).types[0]))[
            0
        ].as_py()

    def _encoded_table(self, keys: DataFrame) -> DataFrame:
        keys = normalize_types(keys)
        expected = (
            "binary"
            if self._schema is None
            else self._schema[0].dataType.simpleString()
        )
        if [dtype for _, dtype in keys.dtypes] != [expected]:
            raise TypeError(
                f"The keys must be one column of {expected}, not {keys.dtypes}"
            )
        keys = keys.toDF("key").where("key IS NOT NULL")
        return (
            keys
            if self._schema is None
            else map_batches(keys, _encode_keys, "key binary")
        )

    def _scan(
        self, blocks: DataFrame, keep: Sequence[str] = (), **options
    ) -> DataFrame:
        raw = self._schema is None
        return scan_splits(
            self._pieces(blocks), self._schema, raw=raw, keep=keep, **options
        )

    def _pieces(self, blocks: DataFrame) -> DataFrame:
        """Merge contiguous blocks into splits, limited in size to fit a task."""
        bucket_cols = ["file_number", F.expr(f"start div {BYTES_PER_TASK // 4}")]
        window = Window.partitionBy(*bucket_cols).orderBy("start")
        skipped_bytes = F.col("stop") - F.sum(F.col("stop") - F.col("start")).over(
            window
        )
        path = F.concat(
            F.lit(f"{self._path}/"), F.format_string(PART_NAME, "file_number")
        )
        bounds = (F.min("start"), F.max("stop"), F.min(RECORD_NUMBER))
        splits, metrics = materialize_with_metrics(
            blocks.withColumn("skipped", skipped_bytes)
            .groupBy(*bucket_cols, "skipped")
            .agg(*bounds)
            .toDF("file_number", "share", "skipped", "start", "stop", RECORD_NUMBER)
            .withColumn("path", path),
            count=F.count("*"),
            size=F.coalesce(F.sum(F.col("stop") - F.col("start")), F.lit(0)),
        )
        _, num_tasks = Listing(splits, **metrics).division(BYTES_PER_TASK)
        return deal_out(splits, num_tasks)


def _encode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"key": encode_column(batch[0]).cast(pa.binary())})


def _decode_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded_columns = (column.cast(CELL_TYPE) for column in batch.columns)
        yield pa.record_batch(
            list(map(decode_column, encoded_columns, schema.types)), schema
        )
