"""Ordered operations within groups that are too large for a single task.

A window over a group runs in a single task. These operators first range-partition the rows into
*slices*: contiguous ranges of the sort order that are evenly sized regardless of group skew.
Windows then run within each slice, and the statistics needed across slice boundaries are
broadcast. Their size is bounded by the number of slices, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvflow.session import materialize, shuffle_partitions


def _slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices before anything depends on them.
    partitioned = df.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def _join_boundary_stats(
    sliced: DataFrame, stats: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Broadcast-join ``stats``, with one slice per task since hashing could co-locate several."""
    join_keys = [*group_by, "_slice"]
    stats = stats.withColumnsRenamed({key: f"_fact{key}" for key in join_keys})
    join_condition = [F.col(key).eqNullSafe(F.col(f"_fact{key}")) for key in join_keys]
    partitioned = sliced.repartitionById(
        shuffle_partitions(sliced.sparkSession), "_slice"
    )
    return partitioned.join(F.broadcast(stats), join_condition, "left")


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add ``preceding`` and ``group_total``: the sums of ``weight`` over a group's prior and all rows.

    ``weight`` defaults to 1, which gives the row's zero-based position and the group's size.
    """
    weight = F.lit(1) if weight is None else weight
    sliced = _slices(df, group_by, order_by)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    preceding_frame = (Window.unboundedPreceding, -1)

    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    boundary_stats = (
        sliced.groupBy(*group_by, "_slice")
        .agg(F.sum(weight).alias("_own"))
        .select(
            *group_by,
            "_slice",
            F.sum("_own")
            .over(group_window.rowsBetween(*preceding_frame))
            .alias("_before"),
            (
                F.sum("_own").over(group_window.rowsBetween(*full_frame))
                - F.col("_own")
            ).alias("_elsewhere"),
            F.count("*").over(group_window.rowsBetween(*full_frame)).alias("_slices"),
        )
        .where(F.col("_slices") > 1)
    )

    def sum_weights(frame: tuple[int, int], offset_column: str) -> Column:
        slice_window = (
            Window.partitionBy(*group_by, "_slice")
            .orderBy(*order_by)
            .rowsBetween(*frame)
        )
        return F.coalesce(F.sum(weight).over(slice_window), F.lit(0)) + F.coalesce(
            offset_column, F.lit(0)
        )

    return _join_boundary_stats(sliced, boundary_stats, group_by).select(
        *df.columns,
        sum_weights(preceding_frame, "_before").alias("preceding"),
        sum_weights(full_frame, "_elsewhere").alias("group_total"),
    )


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the group, or null for the first row.

    ``order_by`` must uniquely identify each row within a group.
    """
    row = F.struct(*group_by, *order_by, *df.drop(*group_by, *order_by).columns)
    sliced = _slices(df, group_by, order_by)
    # A lag over only the first and last row of each slice finds each first row's predecessor.
    group_window = Window.partitionBy(*group_by).orderBy("_slice", "_is_last")
    boundary_rows = (
        sliced.groupBy("_slice")
        .agg(F.array(F.min(row), F.max(row)).alias("_ends"))
        .select("_slice", F.posexplode("_ends").alias("_is_last", "_row"))
        .select("*", *(f"_row.{name}" for name in group_by))
        .withColumn("_carried", F.lag("_row").over(group_window))
        .where(F.col("_is_last") == 0)
    )
    slice_window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    return _join_boundary_stats(sliced, boundary_rows, group_by).select(
        *df.columns,
        F.coalesce(F.lag(row).over(slice_window), "_carried").alias("previous"),
    )


def fill_forward(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value in its group, if any."""
    sliced = _slices(df, group_by, order_by)
    sort_key = F.struct(*group_by, *order_by)
    non_null_key = F.when(F.col(column).isNotNull(), sort_key)
    # Only a slice's first group can inherit a value, and only its last non-null value propagates.
    slice_start = F.struct(F.min(sort_key).alias("_place"), F.lit(None).alias("_value"))
    last_value = F.max_by(column, non_null_key).alias("_value")
    slice_end = F.struct(F.max(non_null_key).alias("_place"), last_value)

    def last_non_null(
        value: str, partition_by: Sequence[str], sort_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.last(value, ignorenulls=True).over(window)

    boundary_values = (
        sliced.groupBy("_slice")
        .agg(F.array(slice_start, slice_end).alias("_ends"))
        .select("_slice", F.posexplode("_ends").alias("_is_last", "_end"))
        .select(
            "_slice",
            "_is_last",
            "_end._value",
            *(f"_end._place.{name}" for name in group_by),
        )
        .withColumn(
            "_carried", last_non_null("_value", group_by, ["_slice", "_is_last"])
        )
        .where(F.col("_is_last") == 0)
    )
    value = F.coalesce(
        last_non_null(column, [*group_by, "_slice"], order_by), "_carried"
    )
    filled = _join_boundary_stats(sliced, boundary_values, group_by).withColumn(
        column, value
    )
    return filled.select(*df.columns)


def group_in_chunks(df: DataFrame, key: str, value: str, chunk_size: int) -> DataFrame:
    """Collect each key's values in ascending order, as consecutive arrays of at most ``chunk_size``.

    Returns ``key``, a zero-based ``chunk_index``, ``values`` and ``group_total``. Nulls sort first.
    """
    return (
        running_total(df.select(key, value), [key], [value])
        .groupBy(
            key,
            F.expr(f"preceding div {chunk_size}").alias("chunk_index"),
            "group_total",
        )
        .agg(F.sort_array(F.collect_list(F.struct(value)))[value].alias("values"))
        .select(key, "chunk_index", "values", "group_total")
    )


def top_per_group(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[Column | str],
    limit: int,
    weight: Column,
) -> DataFrame:
    """Return each group's top ``limit`` rows, with ``rank`` and the ``group_total`` of ``weight``.

    For limits up to 1,000, Spark applies the per-group limit on the map side, so a hot group is
    never shuffled in full. Computing the totals in a window would prevent that, so they are joined.
    """
    rank = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    top_rows = df.withColumn("rank", rank).where(F.col("rank") <= limit)
    totals = df.groupBy(F.col(group_by).alias("_group")).agg(
        F.sum(weight).alias("group_total")
    )
    return top_rows.join(totals, F.col(group_by).eqNullSafe(F.col("_group"))).drop(
        "_group"
    )
