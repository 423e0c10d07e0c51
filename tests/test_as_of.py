"""Tests for the as-of join, checked against a brute-force reference."""

import random

import pytest
from pyspark.sql import functions as F

from kvflow import as_of_join
from kvflow.session import create_local_df
from tests.support.tables import assert_same_rows

SCHEMA = "key string, side int, time long, id long"


@pytest.mark.parametrize(
    ("strict", "tolerance"), [(True, None), (False, None), (False, 6)]
)
def test_matches_carry_forward_across_partitions(spark, as_if_large, strict, tolerance):
    rng = random.Random(1)

    def generate_rows(count):
        keys = [None, "a", "b", *["hot"] * 7]
        times = [None, *range(0, 60, 3)]
        return [(rng.choice(keys), n % 2, rng.choice(times), n) for n in range(count)]

    def find_match(key, side, time, _):
        candidates = [
            right_row
            for right_row in right_rows
            if None not in (key, time, right_row[2]) and right_row[:2] == (key, side)
            if strict <= time - right_row[2] <= (tolerance or 99)
        ]
        return max(candidates, default=None)

    left_rows = generate_rows(600)
    right_rows = generate_rows(25) + [("hot", 0, 30, 98), ("hot", 0, 30, 97)]
    dfs = (
        create_local_df(spark, rows, SCHEMA)
        for rows in (left_rows + left_rows[:9], right_rows)
    )
    options = {
        "spread_by": "id",
        "ties": ["id"],
        "strict": strict,
        "tolerance": tolerance,
    }
    joined_df = as_of_join(*dfs, ["key", "side"], "time", **options)
    assert_same_rows(
        joined_df, [(*row, find_match(*row)) for row in left_rows + left_rows[:9]]
    )


def test_skewed_key_with_single_timestamp_is_split_across_tasks(spark, as_if_large):
    left_df = spark.range(8000).selectExpr("'robot' AS key", "5 AS time", "id")
    right_df = spark.sql("SELECT 'robot' AS key, 1 AS time, map('a', 7) AS facts")
    joined_df = as_of_join(left_df, right_df, ["key"], "time", spread_by="id")
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id(), "match.facts.a").count().collect()
    )
    assert {fact for _, fact, _ in partition_counts} == {7}
    assert (
        sum(n for *_, n in partition_counts) == 8000
        and max(n for *_, n in partition_counts) < 2000
    )
