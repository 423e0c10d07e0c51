"""Test that a hot key with a third of all rows is split across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kvflow.operators import joins, ordering
from tests.support.tables import assert_same_rows, physical_plan

NUM_ROWS = 3000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 = 1 THEN NULL ELSE id % 400 END"
    )
    return spark.range(NUM_ROWS).selectExpr(f"{key_expr} AS key", "id")


@pytest.fixture
def partners(spark):
    return spark.range(600).selectExpr("id % 300 AS key", "id AS partner")


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join(skewed, partners, how):
    unsalted_df = skewed.join(partners, "key", how)
    salted_df = joins.salted_join(skewed, partners, "key", "id", how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        max_partition_fraction(salted_df)
        < 0.25
        < 1 / 3
        < max_partition_fraction(unsalted_df)
    )


def test_two_sided_salted_join_handles_skew_on_either_side(skewed, partners):
    for left_df, right_df in [(skewed, partners), (partners, skewed)]:
        joined_df = joins.two_sided_salted_join(
            left_df, right_df, "key", left_df.columns[1], right_df.columns[1]
        )
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert max_partition_fraction(joined_df) < 0.25


def test_hot_keys_beyond_broadcast_limit_are_still_joined(
    skewed, partners, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 7)
    assert_same_rows(
        joins.salted_join(skewed, partners, "key", "id"), skewed.join(partners, "key")
    )


def test_rejects_join_keys_of_different_integer_widths(skewed, partners):
    with pytest.raises(TypeError, match="key"):
        joins.salted_join(skewed, partners.withColumn("key", F.lit(0)), "key", "id")


@pytest.mark.parametrize("bound", [None, "MAX_LOOKUP_ROWS", "MAX_LOOKUP_BYTES"])
def test_lookup_table_is_broadcast_only_within_size_limits(
    skewed, partners, monkeypatch, bound
):
    if bound:
        monkeypatch.setattr(joins, bound, 599)
    joined_df = joins.lookup_join(skewed, partners, "key", "id")
    assert ("SortMergeJoin" in physical_plan(joined_df)) == bool(bound)
    assert_same_rows(joined_df, skewed.join(partners, "key", "left"))


def test_running_total(skewed):
    ordered_window = Window.partitionBy("key").orderBy("id")
    expected = skewed.select(
        "*",
        (F.sum("id").over(ordered_window) - F.col("id")).alias("preceding"),
        F.sum("id").over(Window.partitionBy("key")).alias("total"),
    )
    totals_df = ordering.running_total(skewed, ["key"], ["id"], weight=F.col("id"))
    assert_same_rows(totals_df, expected)
    assert max_partition_fraction(totals_df.where("preceding >= 0")) < 0.25


def test_with_previous_row(skewed):
    expected = skewed.select(
        "id", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    lagged_df = ordering.with_previous_row(skewed, ["key"], ["id"]).selectExpr(
        "id", "previous.id AS before"
    )
    assert_same_rows(lagged_df, expected)
    assert max_partition_fraction(lagged_df.dropna()) < 0.25


def test_chunks_span_slice_boundaries(skewed):
    hot_key_ids = sorted(row.id for row in skewed.where("key = 0").collect())
    expected = [
        (0, n // 300, hot_key_ids[n : n + 300], len(hot_key_ids))
        for n in range(0, len(hot_key_ids), 300)
    ]
    assert_same_rows(
        ordering.group_in_chunks(skewed, "key", "id", 300).where("key = 0"), expected
    )
