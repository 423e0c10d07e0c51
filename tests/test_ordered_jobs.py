"""Tests for secondary sort, total-order sort, and key index lookups."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kvflow import (
    SortedPairs,
    map_reduce,
    read_pairs,
    run_job,
    sort_pairs,
    write_indexed_pairs,
)
from kvflow.plans import ordered
from kvflow.session import create_local_df
from tests.support.naive_files import encode, parse
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)
from tests.support.trees import fail_first_task_attempt

COUNTS_SCHEMA = "key string, value long"


def read_records_per_file(output_dir):
    return [
        parse(path.read_bytes()).records for path in sorted(output_dir.glob("part-r-*"))
    ]


def test_secondary_sort_orders_values_with_one_shuffle(spark):
    values = [(2, "a"), (None, "b"), (1, "a"), (2, "b"), (1, None)]
    rows = [(key, value) for value in values for key in ("k", None)]
    pairs = create_local_df(spark, rows, "key string, value struct<n:long,t:string>")
    grouped_df = map_reduce(
        pairs,
        None,
        lambda key, values: [(key, list(values))],
        schema="key string, value array<struct<n:long,t:string>>",
        value_order=[F.desc_nulls_last("value.n"), "value.t"],
    )
    assert physical_plan(grouped_df).count("Exchange") == 1
    expected_values = [(2, "a"), (2, "b"), (1, None), (1, "a"), (None, "b")]
    assert_same_rows(grouped_df, [("k", expected_values), (None, expected_values)])


def test_secondary_sort_streams_hot_key_input_and_output(spark):
    def emit_deltas(key, values):
        import sys

        baseline_blocks = sys.getallocatedblocks()
        previous = next(values)
        for value in values:
            if value % 50_000 == 0:
                assert sys.getallocatedblocks() < baseline_blocks + 150_000
            yield key, previous - value
            previous = value

    pairs = spark.range(0, 600_000, 1, 8).selectExpr("'hot'", "id * 7919 % 600000")
    deltas_df = map_reduce(pairs, None, emit_deltas, value_order=[F.desc("value")])
    assert collect_rows(deltas_df.groupBy("value").count()) == [(1, 599_999)]


def test_secondary_sort_without_reducer_writes_sorted_values(spark, tmp_path):
    pairs = spark.range(40).selectExpr("id % 2", "id")
    order = [F.desc("value")]
    run_job(
        spark,
        "newest",
        pairs,
        tmp_path / "o",
        None,
        None,
        partitions=1,
        value_order=order,
    )
    assert read_records_per_file(tmp_path / "o") == [
        [(k, n + k) for k in (0, 1) for n in range(38, -1, -2)]
    ]
    with pytest.raises(TypeError, match="any order"):
        map_reduce(pairs, None, F.first("value"), value_order=order)


def test_sort_job_ranks_all_records_across_balanced_files(spark, data_dir):
    ranked = (
        ordered.sort_across_files_job(spark, data_dir).toArrow().sort_by("record_rank")
    )
    assert_matches_sql(
        ranked.drop_columns("file_number"), ordered.RANKED_PAIRS_SQL, data_dir
    )
    file_numbers = ranked["file_number"].to_pylist()
    assert file_numbers == sorted(file_numbers) and set(file_numbers) == set(range(32))
    assert max(Counter(file_numbers).values()) <= len(file_numbers) / 16


def test_duplicate_records_span_files_and_survive_task_retries(spark, tmp_path):
    records = [("hot", 1)] * 6000 + [
        ("é" * (n % 3) + str(n % 999), n % 7 - 3) for n in range(4000)
    ]
    pairs = create_local_df(spark, records, COUNTS_SCHEMA).repartition(5)
    path = write_indexed_pairs(
        fail_first_task_attempt(sort_pairs(pairs, 10)), tmp_path / "out"
    )
    assert os.listdir(tmp_path) == ["out"]
    files = read_records_per_file(tmp_path / "out")
    assert sum(files, []) == sorted(
        records, key=lambda record: (encode(record[0]), record[1])
    )
    assert len(files) == 10 and max(map(len, files)) < 1600
    assert SortedPairs(spark, path).lookup("hot").count() == 6000
    assert read_pairs(spark, path, COUNTS_SCHEMA, recursive=True).count() == len(
        records
    )


@pytest.mark.parametrize("compression", ["none", "record", "block"])
def test_lookup_skips_blocks_outside_key_range(spark, tmp_path, compression):
    pairs = sort_pairs(spark.range(6000).selectExpr("id div 2", "id"), 2)
    options = {"compression": compression, "block_bytes": 500}
    indexed = SortedPairs(
        spark, write_indexed_pairs(pairs, tmp_path / "out", **options)
    )
    # Deliberately corrupt the middle third of each file so that any read of it fails.
    for path in (tmp_path / "out").glob("part-r-*"):
        content = bytearray(path.read_bytes())
        third = len(content) // 3
        content[third : 2 * third] = b"\x7f" * third
        path.write_bytes(content)
    assert_same_rows(
        indexed.lookup(0, 2999, -1, 0), [(0, 0), (0, 1), (2999, 5998), (2999, 5999)]
    )
    assert_same_rows(indexed.between(20, 200), [(n // 2, n) for n in range(40, 402)])
    keys_df = spark.range(-7, 3010, 7).where("id < 300 OR id > 2800")
    expected_values = [
        n for n in range(6000) if n // 2 % 7 == 0 and not 300 <= n // 2 <= 2800
    ]
    assert_same_rows(indexed.fetch(keys_df), [(n // 2, n) for n in expected_values])
    with pytest.raises(Exception, match="damaged"):
        indexed.between(20).collect()


def test_lookup_handles_keys_with_long_common_prefix(spark, tmp_path):
    records = [(("x" * 100, n), {"n": n}) for n in range(200)]
    pairs = create_local_df(
        spark, records, "key struct<a:string,b:long>, value map<string,long>"
    )
    path = write_indexed_pairs(sort_pairs(pairs, 3), tmp_path / "out", block_bytes=1000)
    range_df = SortedPairs(spark, path).between(high=("x" * 100, 150))
    assert_same_rows(range_df.select("key.b", "value.n"), [(n, n) for n in range(151)])
    fetched_df = SortedPairs(spark, path).fetch(
        pairs.where("key.b % 50 = 0").select("key")
    )
    assert_same_rows(
        fetched_df.select("key.b", "value.n"), [(n, n) for n in range(0, 200, 50)]
    )


@pytest.mark.parametrize("is_sorted", [True, False])
def test_fetch_matches_full_scan(spark, tmp_path, as_if_large, is_sorted):
    records = [("hot", 1)] * 900 + [
        ("é" * (n % 3) + str(n % 700), n) for n in range(1800)
    ]
    pairs = create_local_df(spark, [*records, ("", 0)], COUNTS_SCHEMA)
    pairs = sort_pairs(pairs, 5) if is_sorted else pairs.repartition(5)
    indexed = SortedPairs(
        spark, write_indexed_pairs(pairs, tmp_path / "out", block_bytes=300)
    )
    lookup_keys = [
        "hot",
        "hot",
        None,
        "",
        "absent",
        "z" * 99,
        *(key for key, _ in records[900::41]),
    ]
    fetched_df = indexed.fetch(
        create_local_df(spark, [(key,) for key in lookup_keys], "`a.b` string")
    )
    assert_same_rows(
        fetched_df,
        [("", 0), *(record for record in records if record[0] in lookup_keys)],
    )
    with pytest.raises(TypeError, match="one column of string"):
        indexed.fetch(spark.range(1))


def test_mixed_type_reducer_output_is_sorted_by_encoded_bytes(spark, tmp_path):
    keys = ["long text", 1.0, 1, [1], "1", True]
    pairs = create_local_df(
        spark, [(encode(key), encode(1)) for key in keys * 2], "k binary, v binary"
    )
    options = {"mixed_types": True, "total_order": True, "partitions": 3}
    job = run_job(
        spark, "sum", pairs, tmp_path / "o", None, lambda k, v: [(k, sum(v))], **options
    )
    written_keys = [
        encode(key)
        for records in read_records_per_file(tmp_path / "o")
        for key, _ in records
    ]
    assert written_keys == sorted(map(encode, keys))
    assert collect_rows(SortedPairs(spark, job.path).lookup(1.0)) == [
        (encode(1.0), encode(2))
    ]
    keys_df = create_local_df(spark, [(encode(1),)], "key binary")
    assert collect_rows(SortedPairs(spark, job.path).fetch(keys_df)) == [
        (encode(1), encode(2))
    ]


def test_empty_input_and_missing_index(spark, tmp_path):
    empty_df = create_local_df(spark, [], COUNTS_SCHEMA)
    job = run_job(
        spark,
        "none",
        empty_df,
        tmp_path / "out",
        None,
        F.sum("value"),
        total_order=True,
    )
    indexed = SortedPairs(spark, job.path)
    assert (
        indexed.ranked().count()
        == indexed.lookup("a").count()
        == job.read().count()
        == 0
    )
    assert indexed.fetch(empty_df.select("key")).count() == 0
    with pytest.raises(FileNotFoundError, match="no key index"):
        SortedPairs(spark, tmp_path)
