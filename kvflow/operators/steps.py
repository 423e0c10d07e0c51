"""Map and reduce steps written as Python generators and run over Arrow batches.

A user function emits a record with ``yield key, value``. The record is snapshotted when yielded,
so later mutations do not affect it. The function may reference helpers and variables from the
session that defined it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kvflow.functions.types import Schema, as_pairs, pair_schema
from kvflow.operators.counters import Counters, counting
from kvflow.operators.pairs import aggregate_pairs, key_order, partition_pairs
from kvflow.operators.python_values import snapshot, to_arrow, to_python
from kvflow.session import map_batches, materialize

Record = tuple[Any, Any]
MapFunction = Callable[[Any, Any], Iterable[Record] | None]
ReduceFunction = Callable[[Any, Iterator[Any]], Iterable[Record] | None]
Batches = Iterator[pa.RecordBatch]

_FIRST_BATCH_RECORDS = 64
_MAX_BATCH_RECORDS = 4096
_BATCH_BYTES = 8 << 20


def map_pairs(
    pairs: DataFrame,
    function: MapFunction,
    schema: Schema,
    counters: Counters | None = None,
) -> DataFrame:
    """Call ``function(key, value)`` for each record. ``schema`` describes the pairs it yields.

    An exception raised by the function fails the job.
    """

    def emit(batches: Batches) -> Iterator[Record]:
        return chain.from_iterable(
            function(key, value) or () for key, value in _iter_records(batches)
        )

    return _run_step(as_pairs(pairs), emit, pair_schema(schema), counters)


def try_map_pairs(
    pairs: DataFrame,
    function: MapFunction,
    schema: Schema,
    counters: Counters | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`map_pairs`, but catch exceptions per input record instead of failing the job.

    Returns the emitted pairs, including those yielded before an exception, and a DataFrame with
    the ``key`` and ``error`` of each failed record. The step is materialized eagerly, so both
    results come from the same function calls.
    """
    pairs = as_pairs(pairs)

    def emit(batches: Batches) -> Iterator[tuple]:
        for key, value in _iter_records(batches):
            original_key = snapshot(key)
            try:
                for record in function(key, value) or ():
                    yield record, None
            except MemoryError:
                raise
            except Exception as error:
                yield None, (original_key, f"{type(error).__name__}: {error}")

    failure_schema = (
        StructType().add("key", pairs.schema["key"].dataType).add("error", "string")
    )
    output_schema = (
        StructType().add("record", pair_schema(schema)).add("failure", failure_schema)
    )
    results = materialize(_run_step(pairs, emit, output_schema, counters))
    is_failure = F.col("failure").isNotNull()
    return results.where(~is_failure).select("record.*"), results.where(
        is_failure
    ).select("failure.*")


def reduce_pairs(
    pairs: DataFrame,
    function: ReduceFunction,
    schema: Schema,
    counters: Counters | None = None,
    *,
    combiner: ReduceFunction | Column | None = None,
    partitions: int | None = None,
    value_order: Sequence[Column | str] = (),
) -> DataFrame:
    """Call ``function(key, values)`` once per distinct key. ``schema`` describes what it yields.

    ``values`` is a single-pass iterator streamed from Spark's external sort, so neither a group
    nor its output has to fit in memory. Values are sorted by ``value_order`` (sort Columns over
    ``value``); otherwise their order is unspecified. The function may stop early, change the key
    or emit nothing.

    All values for a key still go through a single task. For skewed keys, pass a ``combiner`` to
    pre-aggregate them (see :func:`combine_pairs`).
    """
    pairs = (
        as_pairs(pairs)
        if combiner is None
        else combine_pairs(pairs, combiner, counters)
    )

    def emit(batches: Batches) -> Iterator[Record]:
        return _per_key(function, _iter_records(batches))

    grouped = partition_pairs(pairs, partitions, value_order)
    return _run_step(grouped, emit, pair_schema(schema), counters)


def combine_pairs(
    pairs: DataFrame,
    combiner: ReduceFunction | Column,
    counters: Counters | None = None,
) -> DataFrame:
    """Pre-aggregate each key's values on the map side, before the shuffle.

    ``combiner`` is an aggregate Column, or a reduce function that preserves the key and the value
    type. It sees every value exactly once, but in arbitrary subsets of a group, so the final
    result must not depend on how the group is split.
    """
    pairs = as_pairs(pairs)
    if isinstance(combiner, Column):
        return aggregate_pairs(pairs, combiner)

    def emit(batches: Batches) -> Iterator[Record]:
        return _per_key(combiner, _iter_records(_group_by_key_hash(batches)))

    hashed = pairs.withColumn("hash", F.xxhash64(*key_order(pairs)))
    return _run_step(hashed, emit, pair_schema(pairs.schema), counters)


def _group_by_key_hash(batches: Batches) -> Batches:
    """Buffer a few megabytes of pairs at a time and sort by key hash to cluster equal keys."""
    for first_batch in batches:
        buffer = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < _BATCH_BYTES and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        indices = pc.sort_indices(table["hash"])
        table = table.drop_columns("hash")
        # Yield small batches because records use far more memory once converted to Python objects.
        for start in range(0, len(indices), _MAX_BATCH_RECORDS):
            yield from table.take(
                indices[start : start + _MAX_BATCH_RECORDS]
            ).to_batches()
        del table


def _iter_records(batches: Batches) -> Iterator[Record]:
    return chain.from_iterable(zip(*map(to_python, batch.columns)) for batch in batches)


def _per_key(function: ReduceFunction, records: Iterator[Record]) -> Iterator[Record]:
    for key, group in groupby(records, itemgetter(0)):
        yield from function(snapshot(key), map(itemgetter(1), group)) or ()


def _run_step(
    pairs: DataFrame,
    emit: Callable[[Batches], Iterator[tuple]],
    output_schema: StructType,
    counters: Counters | None,
) -> DataFrame:
    arrow_schema = to_arrow_schema(output_schema)
    accumulator = counters and counters.accumulator
    step_id = uuid.uuid4().hex[:16]

    def process_partition(batches: Batches) -> Batches:
        with counting(accumulator, step_id):
            yield from batch_records(map(snapshot, emit(batches)), arrow_schema)

    return map_batches(pairs, process_partition, output_schema)


def batch_records(records: Iterator[tuple], schema: pa.Schema) -> Batches:
    """Yield bounded Arrow batches, sizing each from the previous batch's average record size."""
    batch_size = _FIRST_BATCH_RECORDS
    while chunk := list(islice(records, batch_size)):
        batch = pa.RecordBatch.from_struct_array(to_arrow(chunk, pa.struct(schema)))
        yield batch
        batch_size = min(
            _MAX_BATCH_RECORDS, 1 + len(chunk) * _BATCH_BYTES // (batch.nbytes + 1)
        )
