"""Compare two stored outputs as multisets of records, shuffling only the buckets that differ.

Records are bucketed by hash prefix. A bucket's digest is a signed sum of additional record hashes:
positive for one output and negative for the other. Sums are order-independent, so they can be
partially aggregated map-side, and buckets with a zero digest are pruned. Mismatched buckets are
split on longer prefixes, level by level, and only the records in the final mismatched buckets are
shuffled and counted.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kvflow.formats.cells import CELL_TYPE
from kvflow.formats.codecs import CHECKSUMMED_CODECS
from kvflow.formats.typed_columns import decode_column
from kvflow.formats.typed_levels import normal_forms
from kvflow.functions.numbers import sum_or_zero
from kvflow.functions.types import Schema, as_struct_type, pair_schema
from kvflow.session import map_batches, materialize, materialize_with_metrics, release
from kvflow.sources.inputs import Paths, partition_input_ranges
from kvflow.sources.sequence_scan import AcceptedFormats, read_records

# Maximum number of buckets per level, which bounds the size of the broadcast bucket list.
MAX_BUCKETS = 1 << 20

_RECORD_SCHEMA = "is_first boolean, key binary, value binary"

# A digest sums six slices of two hashes. At this width, trillions of slices can be summed without
# overflowing 64 bits.
_SLICE_BITS = 21


@dataclass(frozen=True)
class Comparison:
    """The differences between two record multisets, and the number of records shuffled.

    Keys and values are returned as normalized typed bytes unless a ``schema`` is given to decode
    them.
    """

    first_records: int
    second_records: int
    shared_records: int
    shuffled_records: int
    _first: DataFrame
    _differences: DataFrame

    def differences(self, schema: Schema | None = None) -> DataFrame:
        """Return ``key``, ``value``, ``first_copies`` and ``second_copies`` where counts differ."""
        return _decode_records(self._differences, schema)

    def added(self, schema: Schema | None = None) -> DataFrame:
        """Return ``key``, ``value`` and ``copies`` for the second multiset minus the first."""
        return _decode_records(
            self._with_copies("second_copies - first_copies"), schema
        )

    def dropped(self, schema: Schema | None = None) -> DataFrame:
        """Return ``key``, ``value`` and ``copies`` for the first multiset minus the second."""
        return _decode_records(
            self._with_copies("first_copies - second_copies"), schema
        )

    def shared(self, schema: Schema | None = None) -> DataFrame:
        """Return the intersection's ``key``, ``value`` and ``copies``. Rescans the first output."""
        first_counts = self._first.groupBy("key", "value").count()
        joined = first_counts.join(self._differences, ["key", "value"], "left")
        joined = joined.selectExpr(
            "key", "value", "least(count, second_copies) AS copies"
        )
        return _decode_records(joined.where("copies > 0"), schema)

    def _with_copies(self, count_expr: str) -> DataFrame:
        return self._differences.selectExpr(
            "key", "value", f"{count_expr} copies"
        ).where("copies > 0")


def compare_outputs(
    spark: SparkSession,
    first: Paths,
    second: Paths,
    *,
    codecs: Collection[str] = CHECKSUMMED_CODECS,
    top_buckets: int = 1 << 16,
) -> Comparison:
    """Compare the records in two directories of key/value files, with any key and value types.

    Record order, compression and file layout are ignored, as are encoding details such as numeric
    width and map entry order. ``1``, ``1.0`` and ``"1"`` are distinct. A missing directory raises
    ``FileNotFoundError``. Reported differences are exact counts of the underlying records; a
    difference is missed only if two 126-bit digests collide.
    """
    if not 2 <= top_buckets <= MAX_BUCKETS:
        raise ValueError(f"The first level has from 2 to {MAX_BUCKETS} buckets")
    first_df = _read_records(spark, first, True, codecs)
    second_df = _read_records(spark, second, False, codecs)
    candidates = first_df.union(second_df)
    prefix_bits = top_buckets.bit_length() - 1
    totals, temp_tables = None, []
    while True:
        buckets, metrics = _compare_bucket_digests(candidates, prefix_bits)
        totals = totals or metrics
        temp_tables = [*temp_tables, buckets, candidates]
        mismatched_buckets = F.broadcast(buckets.where("differs").select("bucket"))
        candidates = candidates.join(
            mismatched_buckets, _hash_bucket(prefix_bits) == F.col("bucket"), "semi"
        )
        # Another level is only worthwhile while buckets are large and most records are pruned.
        extra_bits = min(
            (MAX_BUCKETS // (metrics["buckets"] or 1)).bit_length() - 1,
            63 - prefix_bits,
        )
        is_shrinking = 2 * metrics["suspects"] <= metrics["first"] + metrics["second"]
        if not (
            extra_bits
            and is_shrinking
            and metrics["suspects"] > 16 * metrics["buckets"]
        ):
            break
        candidates = materialize(candidates)
        prefix_bits = prefix_bits + extra_bits

    first_copies = F.col("first_copies")
    second_copies = F.col("second_copies")
    differences, dropped_metrics = materialize_with_metrics(
        candidates.groupBy("key", "value")
        .agg(*_copy_counts())
        .where(first_copies != second_copies),
        records=sum_or_zero(F.greatest(first_copies - second_copies, F.lit(0))),
    )
    release(*temp_tables)
    record_counts = (
        totals["first"],
        totals["second"],
        totals["first"] - dropped_metrics["records"],
    )
    return Comparison(*record_counts, metrics["suspects"], first_df, differences)


def _read_records(
    spark: SparkSession, paths: Paths, is_first: bool, codecs: Collection[str]
) -> DataFrame:
    schema = to_arrow_schema(as_struct_type(_RECORD_SCHEMA))
    accepted_formats = AcceptedFormats(codecs=codecs)

    def read_splits(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for side, *key_value in read_records(
            splits, schema, (None, None), True, accepted_formats
        ):
            normalized = (
                normal_forms(column.cast(CELL_TYPE)).cast(pa.binary())
                for column in key_value
            )
            yield pa.record_batch([side, *normalized], schema)

    splits = partition_input_ranges(spark, paths).withColumn(
        "is_first", F.lit(is_first)
    )
    return map_batches(splits, read_splits, _RECORD_SCHEMA)


def _hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "key", "value")


def _hash_bucket(prefix_bits: int) -> Column:
    return F.shiftrightunsigned(_hash(0), 64 - prefix_bits)


def _copy_counts() -> list[Column]:
    first_count = F.count_if("is_first")
    second_count = F.count_if(~F.col("is_first"))
    return [first_count.alias("first_copies"), second_count.alias("second_copies")]


def _compare_bucket_digests(
    records: DataFrame, prefix_bits: int
) -> tuple[DataFrame, dict]:
    """Return a ``differs`` flag for each ``bucket`` at one level, and that level's metrics."""
    sign = F.when(F.col("is_first"), 1).otherwise(-1)
    mask = (1 << _SLICE_BITS) - 1
    slice_sums = [
        F.abs(
            F.sum(
                sign
                * F.shiftright(_hash(seed), slice_index * _SLICE_BITS).bitwiseAND(mask)
            )
        )
        for seed in (1, 2)
        for slice_index in range(3)
    ]
    differs = ((F.sum(sign) != 0) | (F.greatest(*slice_sums) > 0)).alias("differs")
    return materialize_with_metrics(
        records.groupBy(_hash_bucket(prefix_bits).alias("bucket")).agg(
            differs, *_copy_counts()
        ),
        first=sum_or_zero("first_copies"),
        second=sum_or_zero("second_copies"),
        buckets=F.count_if("differs"),
        suspects=sum_or_zero(F.expr("if(differs, first_copies + second_copies, 0)")),
    )


def _decode_records(records: DataFrame, schema: Schema | None) -> DataFrame:
    """Decode the typed bytes in the first two columns using ``schema``, if one is given."""
    if schema is None:
        return records
    output_schema = StructType([*pair_schema(schema), *records.schema[2:]])
    arrow_types = to_arrow_schema(pair_schema(schema)).types

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_value = (
                decode_column(batch[i].cast(CELL_TYPE), arrow_types[i]) for i in (0, 1)
            )
            yield pa.record_batch(
                [*key_value, *batch.columns[2:]], names=output_schema.names
            )

    return map_batches(records, decode_batches, output_schema)
