"""Globally sort key/value pairs into balanced partitions, regardless of key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.functions.keys import typed_bytes_sort_columns
from kvflow.functions.types import as_pairs
from kvflow.operators.pairs import key_order
from kvflow.session import materialize, shuffle_partitions


def sort_pairs(
    pairs: DataFrame,
    partitions: int | None = None,
    value_order: Sequence[Column | str] = (),
    raw: bool = False,
) -> DataFrame:
    """Sort pairs globally into at most ``partitions`` range partitions.

    Keys are sorted in ascending typed bytes order; set ``raw`` if they are already encoded as
    typed bytes. Records with the same key are sorted by ``value_order``, or by ascending value by
    default.

    Range boundaries are sampled from whole records, with each record's position in a materialized
    table as the tiebreaker. A hot key, or even a single duplicated record, can therefore span as
    many partitions as it needs, and a retried task sends each duplicate to the same partition as
    before. Materializing ``pairs`` also avoids recomputing it for the sample.
    """
    materialized = materialize(as_pairs(pairs))
    value_type = materialized.schema["value"].dataType
    if not value_order:
        has_maps = "map<" in value_type.simpleString()
        value_order = (
            typed_bytes_sort_columns(F.col("value"), value_type)
            if has_maps
            else ["value"]
        )
    sort_cols = [*(["key"] if raw else key_order(materialized)), *value_order]
    metadata = materialized.metadataColumn("_metadata")
    return (
        materialized.withColumn(
            "copy", F.xxhash64(metadata["file_name"], metadata["row_index"])
        )
        .repartitionByRange(
            partitions or shuffle_partitions(pairs.sparkSession), *sort_cols, "copy"
        )
        .select("key", "value")
        .sortWithinPartitions(*sort_cols)
    )
