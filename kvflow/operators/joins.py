"""Skew-resistant joins for tables in which a single key holds a large share of the rows.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
That excludes the most common case here, a join to an aggregate on the same key, so these joins use
salting: a hot key's rows are spread over several salts, and the matching rows on the other side
are replicated for each salt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.session import materialize_with_metrics, release, shuffle_partitions

# A key with more rows than this is hot, and is salted into groups of about this size.
ROWS_PER_SALT = 20_000

# Caps the broadcast table of key hashes and salt counts. A hot key beyond this limit holds less
# than 1/MAX_HOT_KEYS of the rows and is joined without salting, like any other key.
MAX_HOT_KEYS = 50_000

MAX_LOOKUP_ROWS = 100_000
MAX_LOOKUP_BYTES = 32 << 20


def _find_hot_keys(sizes: DataFrame) -> DataFrame:
    """Return the hash and salt count of each hot key, given (key, row count, ...) rows."""
    key, row_count, *extra_cols = map(F.col, sizes.columns)
    max_salts = 4 * shuffle_partitions(sizes.sparkSession)
    num_salts = F.least(F.ceil(row_count / ROWS_PER_SALT), F.lit(max_salts)).cast("int")
    top_keys = (
        sizes.where(row_count > ROWS_PER_SALT)
        .orderBy(row_count.desc(), key)
        .limit(MAX_HOT_KEYS)
    )
    salts_by_hash = top_keys.groupBy(F.xxhash64(key)).agg(
        *map(F.max, [num_salts, *extra_cols])
    )
    return salts_by_hash.toDF("_hash", "_salts", *sizes.columns[2:])


def _add_salt(rows: DataFrame, key: str, hot: DataFrame, salt: Column) -> DataFrame:
    joined_df = rows.join(F.broadcast(hot), F.xxhash64(key) == F.col("_hash"), "left")
    return joined_df.fillna(1, "_salts").select(*rows.columns, salt.alias("_salt"))


def _hash_salt(spread_by: str) -> Column:
    # The salt is deterministic, so a recomputed task sends each row to the same partition.
    return F.pmod(F.hash(spread_by), F.col("_salts"))


def _all_salts() -> Column:
    return F.sequence(F.lit(0), F.col("_salts") - 1)


def _replicate_for_salts(
    other: DataFrame, rows: DataFrame, key: str, hot: DataFrame, salts: Column
):
    # Equal join keys with different type widths would hash differently and fail to match.
    if (
        other.schema[key].dataType.simpleString()
        != rows.schema[key].dataType.simpleString()
    ):
        raise TypeError(f"The two sides have different types of {key}")
    return _add_salt(other, key, hot, F.explode(salts))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join on ``key``, salting the hot keys of ``rows`` by a hash of ``spread_by``.

    ``sizes`` optionally supplies precomputed (key, row count) rows; a bound on the count also works.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how}")
    hot_keys = _find_hot_keys(rows.groupBy(key).count() if sizes is None else sizes)
    replicated_df = _replicate_for_salts(other, rows, key, hot_keys, _all_salts())
    salted_df = _add_salt(rows, key, hot_keys, _hash_salt(spread_by))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_spread_by: str,
    right_spread_by: str,
) -> DataFrame:
    """Inner-join tables in which a key may be hot on either side or in the join output.

    Each hot key is salted on the side where it has more rows and replicated on the other.
    """
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    join_cost = left_count.cast("double") * right_count + left_count + right_count
    hot_keys = _find_hot_keys(
        tagged_keys.groupBy(key).agg(
            join_cost.alias("work"), (left_count > right_count).alias("_left")
        )
    )

    def build_salts(is_salted_side: Column, spread_by: str) -> Column:
        return F.when(is_salted_side, F.array(_hash_salt(spread_by))).otherwise(
            _all_salts()
        )

    salted_left = _replicate_for_salts(
        left, right, key, hot_keys, build_salts(F.col("_left"), left_spread_by)
    )
    salted_right = _replicate_for_salts(
        right, left, key, hot_keys, build_salts(~F.col("_left"), right_spread_by)
    )
    return salted_left.join(salted_right, [key, "_salt"]).drop("_salt")


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that performs a :func:`salted_join` of ``rows`` with another table.

    ``rows`` is salted, shuffled and sorted once and then cached, so each loop iteration shuffles
    only the other side. Cached partitions lost with an executor are recomputed from lineage.
    """
    hot_keys, metrics = materialize_with_metrics(
        _find_hot_keys(rows.groupBy(key).count()), keys=F.count("*")
    )
    join_keys = [key, "_salt"] if metrics["keys"] else [key]
    prepared_df = (
        _add_salt(rows, key, hot_keys, _hash_salt(spread_by))
        if metrics["keys"]
        else rows
    )
    num_partitions = shuffle_partitions(rows.sparkSession)
    prepared_df = (
        prepared_df.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(other: DataFrame) -> DataFrame:
        replicated_df = (
            _replicate_for_salts(other, rows, key, hot_keys, _all_salts())
            if metrics["keys"]
            else other
        )
        return prepared_df.join(replicated_df, join_keys).drop("_salt")

    try:
        yield join
    finally:
        prepared_df.unpersist()
        release(hot_keys)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table, using a broadcast join if it is small and a salted join otherwise."""
    row_sizes = lookup_df.select(
        F.octet_length(F.to_json(F.struct("*"))).alias("width")
    )
    row_count, total_bytes = (
        row_sizes.limit(MAX_LOOKUP_ROWS + 1).agg(F.count("*"), F.sum("width")).first()
    )
    if row_count <= MAX_LOOKUP_ROWS and (total_bytes or 0) <= MAX_LOOKUP_BYTES:
        return rows.join(F.broadcast(lookup_df), key, "left")
    return salted_join(rows, lookup_df, key, spread_by, "left")
