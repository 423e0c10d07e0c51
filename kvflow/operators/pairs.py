"""Map and reduce steps written as Column expressions, which run entirely in the JVM.

A *pair table* is a DataFrame with the two columns ``key`` and ``value``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.keys import typed_bytes_sort_columns
from kvflow.functions.types import Schema, as_pairs, normalize_types
from kvflow.sources.inputs import Paths
from kvflow.sources.sequence_scan import read_pairs

Inputs = Paths | DataFrame | Sequence[Paths | DataFrame]


def to_pairs(
    df: DataFrame, key: Column | str, value: Column | str, where: Column | None = None
) -> DataFrame:
    """Emit ``key`` and ``value`` for each row, optionally filtered by ``where``.

    Either may be a generator such as ``explode``, to emit any number of records per row.
    """
    return (
        (df if where is None else df.where(where))
        .select(key, value)
        .toDF("key", "value")
    )


def aggregate_pairs(
    pairs: DataFrame, aggregate: Column, having: Column | None = None
) -> DataFrame:
    """Aggregate each key's values with ``aggregate``, optionally filtering results by ``having``.

    Each task partially aggregates its records before the shuffle, so hot keys do not cause skew.
    """
    aggregated = as_pairs(pairs).groupBy("key").agg(aggregate.alias("value"))
    return aggregated if having is None else aggregated.where(having)


def group_pairs(pairs: DataFrame) -> DataFrame:
    """Collect each key's values, including duplicates and nulls, in ascending order with nulls last.

    Each list is a single value and must fit in memory. For keys with too many values, use
    :func:`~kvflow.operators.ordering.group_in_chunks` or a reduce function.
    """
    # Wrap values in a struct because collect_list drops nulls.
    item = F.struct(F.col("value").isNull().alias("is_null"), "value")
    items = F.collect_list(item)
    contains_maps = "map<" in as_pairs(pairs).schema["value"].dataType.simpleString()
    return aggregate_pairs(
        pairs, (items if contains_maps else F.sort_array(items))["value"]
    )


def key_order(pairs: DataFrame) -> list[Column]:
    return typed_bytes_sort_columns(F.col("key"), pairs.schema["key"].dataType)


def partition_pairs(
    pairs: DataFrame,
    num_partitions: int | None = None,
    value_order: Sequence[Column | str] = (),
) -> DataFrame:
    """Repartition by key and sort each partition in serialized key order.

    ``value_order`` defines a secondary sort, such as ``["value.time", F.desc("value.size")]``. It
    is part of the external sort that groups the keys, so it needs no extra shuffle or memory.
    """
    sort_keys = key_order(pairs)
    partitioned = (
        pairs.repartition(num_partitions, *sort_keys)
        if num_partitions
        else pairs.repartition(*sort_keys)
    )
    return partitioned.sortWithinPartitions(*sort_keys, *value_order)


def union_pairs(
    spark: SparkSession, inputs: Inputs, schema: Schema | None = None, **read_options
) -> DataFrame:
    """Union all records in ``inputs``, which may mix files, folders, globs and pair tables.

    Duplicates are kept. ``schema`` and ``read_options`` are passed to :func:`read_pairs`. The
    inputs must have the same types, apart from numeric width.
    """
    inputs = inputs if isinstance(inputs, (list, tuple)) else [inputs]
    tables = [as_pairs(source) for source in inputs if isinstance(source, DataFrame)]
    paths = [source for source in inputs if not isinstance(source, DataFrame)]
    if paths or not tables:
        tables.append(read_pairs(spark, paths, schema, **read_options))
    if len(_distinct_schemas(tables)) > 1:
        tables = [normalize_types(table) for table in tables]
    if len(schemas := _distinct_schemas(tables)) > 1:
        raise TypeError(f"The inputs hold different types: {sorted(schemas)}")
    return reduce(DataFrame.union, tables)


def _distinct_schemas(tables: list[DataFrame]) -> set[str]:
    return {table.schema.simpleString() for table in tables}
