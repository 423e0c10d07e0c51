"""Tests for map and reduce steps, end-to-end jobs, and counters."""

import math
import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

import kvflow
from kvflow import (
    Counters,
    increment_counter,
    map_pairs,
    map_reduce,
    reduce_pairs,
    run_job,
)
from kvflow.sources.sequence_sink import read_output_metadata
from tests.support.naive_files import Map, build_sequence_file, encode
from tests.support.tables import assert_same_rows, collect_rows
from tests.support.trees import fail_first_task_attempt, make_tree, snapshot_tree

COUNTS_SCHEMA = "key string, value long"
LETTER_COUNTS = [("a", 10), ("b", 7), ("c", 15), ("d", 11)]


@pytest.fixture
def letters(spark):
    return spark.createDataFrame(LETTER_COUNTS, COUNTS_SCHEMA)


@pytest.fixture
def letters_file(tmp_path):
    return (
        make_tree(
            tmp_path, {"letters.seq": build_sequence_file(LETTER_COUNTS, "record")}
        )
        / "letters.seq"
    )


@pytest.mark.parametrize("style", ["columns", "iterator", "list"])
def test_run_job_computes_global_sum_end_to_end(spark, letters_file, tmp_path, style):
    mapper, reducer = {
        "columns": ((F.lit("count"), "value"), F.sum("value")),
        "iterator": (
            lambda _, n: [("count", n)],
            lambda key, values: [(key, sum(values))],
        ),
        "list": (
            lambda _, n: [("count", n)],
            lambda key, values: [(key, sum(list(values)))],
        ),
    }[style]
    job = run_job(
        spark, "total", letters_file, tmp_path / "out", mapper, reducer, partitions=1
    )
    assert collect_rows(job.read()) == [("count", 43)]
    assert sorted(os.listdir(job.path)) == ["_SUCCESS", "_logs", "part-r-00000"]


def test_run_job_validates_paths_before_writing(spark, letters_file, tmp_path):
    before = snapshot_tree(tmp_path)
    with pytest.raises(FileNotFoundError, match="gone"):
        run_job(
            spark,
            "job",
            [letters_file, tmp_path / "gone*"],
            tmp_path / "out",
            None,
            None,
        )
    with pytest.raises(FileExistsError):
        run_job(spark, "job", letters_file, letters_file, None, None)
    assert snapshot_tree(tmp_path) == before


def test_failed_job_can_be_rerun(spark, letters_file, tmp_path):
    def fail_on_key_d(key, values):
        yield key, next(values) // (key != "d")

    def run(reducer):
        return run_job(
            spark, "job", letters_file, tmp_path / "out", None, reducer, partitions=3
        )

    with pytest.raises(PythonException, match="ZeroDivisionError"):
        run(fail_on_key_d)
    assert not (tmp_path / "out").exists()
    # Simulate the staging files left behind when an attempt's process is killed.
    make_tree(
        tmp_path,
        {".scratch-killed/draft/part-r-00000": build_sequence_file(LETTER_COUNTS)},
    )

    assert_same_rows(run(F.max("value")).read(), LETTER_COUNTS)
    committed_output = snapshot_tree(tmp_path / "out")
    with pytest.raises(FileExistsError):
        run(F.max("value"))
    assert snapshot_tree(tmp_path / "out") == committed_output


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_sum_fails_only_if_final_result_overflows(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    max_long = 2**63 - 1
    pairs = spark.createDataFrame(
        [("a", max_long), ("a", max_long), ("a", -max_long)], COUNTS_SCHEMA
    ).coalesce(1)
    assert collect_rows(kvflow.aggregate_pairs(pairs, kvflow.exact_sum("value"))) == [
        ("a", max_long)
    ]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        kvflow.aggregate_pairs(
            pairs.where("value > 0"), kvflow.exact_sum("value")
        ).collect()


def test_mapper_receives_native_python_values(spark):
    schema = "key struct<a:string,b:date>, value array<map<array<int>,decimal(4,1)>>"
    rows = [
        (("x", date(2024, 2, 29)), [{(1, None): Decimal("0.5")}, None, {}]),
        (None, None),
    ]
    pairs = spark.createDataFrame(rows, schema).coalesce(1)
    repr_df = map_pairs(
        pairs, lambda key, value: [(repr(key), repr(value))], "k string, v string"
    )
    assert collect_rows(repr_df) == [tuple(map(repr, row)) for row in rows]
    assert collect_rows(
        map_pairs(pairs, lambda *record: [record], schema)
    ) == collect_rows(pairs)


def test_mapper_can_emit_zero_or_many_records(letters):
    def repeat(key, value):
        return ((key, n) for n in range(50_000)) if value == 7 else None

    assert collect_rows(map_reduce(letters, repeat, F.count("*"))) == [("b", 50_000)]


@pytest.mark.parametrize(
    ("emitted", "schema"),
    [
        (("a", 2**63), COUNTS_SCHEMA),
        (("a", 1.5), COUNTS_SCHEMA),
        (("a", 1, 2), COUNTS_SCHEMA),
        ("ab", "key string, value string"),
        (("a", "bc"), "key string, value array<string>"),
        (("a", ({"x": [0.5]},)), "key string, value struct<m:map<string,array<long>>>"),
    ],
)
def test_output_schema_mismatch_fails_job(letters, emitted, schema):
    with pytest.raises(PythonException):
        map_pairs(letters.coalesce(1), lambda key, value: [emitted], schema).collect()


def test_stop_iteration_in_reducer_fails_task(letters):
    with pytest.raises(PythonException, match="StopIteration"):
        reduce_pairs(
            letters, lambda key, values: [(next(values), next(values))], COUNTS_SCHEMA
        ).collect()


def test_unconsumed_values_do_not_leak_into_next_key(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    pairs = spark.range(300).selectExpr("id % 3", "id % 3 AS same")

    def first_or_all(key, values):
        yield key, [next(values)] if key == 0 else list(values)

    reduced = reduce_pairs(
        pairs, first_or_all, "key long, value array<long>", partitions=1
    )
    assert collect_rows(reduced) == [(0, [0]), (1, [1] * 100), (2, [2] * 100)]


def test_reducer_is_not_called_on_empty_input(letters):
    assert (
        reduce_pairs(
            letters.where("value < 0"), lambda *_: 1 / 0, COUNTS_SCHEMA
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "keys",
    [
        "double('NaN'), double('NaN'), 1D",
        "0D, double('-0.0'), NULL",
        "array(double('NaN'), 0D), array(double('NaN'), double('-0.0')), array()",
        "map(1, 2, 3, 4), map(3, 4, 1, 2), map(1, 2)",
        "struct(map(1, map(1, 2, 3, 4))), struct(map(1, map(3, 4, 1, 2))), NULL",
        "struct(int(NULL)), struct(int(NULL)), NULL",
    ],
)
def test_python_and_column_reducers_agree_on_key_equality(spark, keys):
    pairs = spark.sql(f"SELECT explode(array({keys})), 1L").repartition(3)
    by_function = reduce_pairs(
        pairs, lambda _, values: [("", sum(values))], COUNTS_SCHEMA, partitions=5
    )
    by_column = kvflow.aggregate_pairs(pairs, F.sum("value"))
    for reduced in (by_function, by_column):
        assert_same_rows(reduced.select("value"), [(1,), (2,)])


def test_combiner_pre_aggregates_hot_key(spark):
    pairs = spark.range(0, 10_000, 1, 4).selectExpr("'hot'", "id")

    def collect_values(key, values):
        yield key, list(values)

    def sum_values(key, values):
        yield key, sum(values)

    reduced = reduce_pairs(
        pairs, collect_values, "key string, value array<long>", combiner=sum_values
    )
    ((_, partial_sums),) = reduced.collect()
    assert (len(partial_sums), sum(partial_sums)) == (4, sum(range(10_000)))


@pytest.mark.parametrize(
    ("key_type", "keys"),
    [
        ("string", ["", "b", "aa", "é", "ｚ", "abc", "\U0001f537", "B"]),
        ("long", [0, 5, -1, -7, 2**31, -(2**31), -(2**31) - 1, 2**31 - 1]),
        ("double", [0.0, 2.5, -1.0, -3.0, math.inf, -math.inf]),
        ("array<long>", [[], [9], [-1], [1, 2], [1, -2]]),
        (
            "struct<a:boolean,b:binary>",
            [(True, b""), (False, b"\xff"), (False, b"\x00\x00")],
        ),
        ("map<long,string>", [{}, {2: "a"}, {-1: "a"}, {2: "aa"}, {1: "z", 2: "z"}]),
    ],
)
def test_keys_are_sorted_by_encoded_bytes(spark, key_type, keys):
    def encode_key(key):
        return encode(Map(list(key.items())) if isinstance(key, dict) else key)

    pairs = spark.createDataFrame(
        [(key, encode_key(key)) for key in keys], f"key {key_type}, value binary"
    )
    encoded_keys = collect_rows(kvflow.partition_pairs(pairs, 1).select("value"))
    assert encoded_keys == sorted(encoded_keys)


def test_identity_job_preserves_duplicates_and_signed_zeros(spark):
    pairs = spark.range(140_000).selectExpr("'key'", "0D * (id - 3)")
    grouped = map_reduce(pairs, None, None, partitions=4).groupBy(
        F.col("value").cast("string")
    )
    assert_same_rows(grouped.count(), [("-0.0", 3), ("0.0", 139_997)])


@pytest.mark.parametrize("step", [map_pairs, reduce_pairs])
def test_emitted_record_is_unaffected_by_later_mutation(letters, step):
    def mutate_and_emit(*_):
        record = [None, ([], {"all": []})]
        for n in range(100):
            record[0] = n
            record[1][0].append(n)
            record[1][1]["all"].append(-n)
            yield record

    schema = "key long, value struct<seen:array<long>,named:map<string,array<long>>>"
    result_df = step(letters.limit(1), mutate_and_emit, schema).select(
        "key", "value.seen", "value.named.all"
    )
    assert_same_rows(
        result_df, [(n, [*range(n + 1)], [*range(0, -n - 1, -1)]) for n in range(100)]
    )


def test_combiner_counters_are_recorded(spark, letters):
    def counting_combiner(key, values):
        for value in values:
            increment_counter("combined")
            yield key, value

    counters = Counters(spark)
    map_reduce(
        letters, None, F.sum("value"), combiner=counting_combiner, counters=counters
    ).collect()
    assert counters.totals() == {("default", "combined"): 4}


def test_mapper_errors_fail_job_unless_quarantined(spark, letters, tmp_path):
    def fail_on_even_value(key, value):
        yield key, value
        yield key, value // (value % 2)

    def run(**options):
        source_df = fail_first_task_attempt(letters.coalesce(2))
        return run_job(
            spark,
            "job",
            source_df,
            tmp_path / "out",
            fail_on_even_value,
            F.count("*"),
            **options,
        )

    with pytest.raises(PythonException, match="ZeroDivisionError"):
        run()
    job = run(failures=tmp_path / "failed")
    assert_same_rows(job.read(), [("a", 1), ("b", 2), ("c", 2), ("d", 2)])
    assert (
        job.failed_records
        == read_output_metadata(spark, job.path)["failed_records"]
        == 1
    )
    ((key, error),) = spark.read.parquet(f"{tmp_path}/failed").collect()
    assert key == "a" and error.startswith("ZeroDivisionError")


def test_group_pairs_preserves_duplicates_and_nulls(spark):
    pairs = spark.sql("SELECT 1, explode(array(map(1, 2), NULL, map(1, 2)))")
    ((_, values),) = kvflow.group_pairs(pairs).collect()
    assert sorted(values, key=bool) == [None, {1: 2}, {1: 2}]


def test_union_pairs_widens_types_and_rejects_incompatible_ones(spark, letters_file):
    tinyint_df = spark.sql("SELECT 'e', 1Y")
    assert_same_rows(
        kvflow.union_pairs(spark, [tinyint_df, letters_file, tinyint_df]),
        LETTER_COUNTS + [("e", 1)] * 2,
    )
    with pytest.raises(TypeError, match="different types"):
        kvflow.union_pairs(spark, [letters_file, spark.sql("SELECT 1, 1")])


def test_normalize_types_is_recursive_and_idempotent(spark):
    df = spark.sql("SELECT map(1Y, array(struct(0.5F AS x, 1.25 AS y))) AS `a.b`")
    normalized_df = kvflow.normalize_types(df)
    assert normalized_df.dtypes == [
        ("a.b", "map<bigint,array<struct<x:double,y:double>>>")
    ]
    assert collect_rows(kvflow.normalize_types(normalized_df)) == [
        ([(1, [{"x": 0.5, "y": 1.25}])],)
    ]


@pytest.mark.parametrize(
    "value", ["current_date()", "localtimestamp()", "INTERVAL 1 DAY"]
)
def test_normalize_types_rejects_temporal_types(spark, value):
    with pytest.raises(TypeError, match="culprit"):
        kvflow.normalize_types(
            spark.sql(f"SELECT 1 AS fine, map(1, {value}) AS culprit")
        )


def test_counters_ignore_failed_attempts_and_recomputation(spark, letters):
    def counting_mapper(key, value):
        increment_counter("total", value)
        increment_counter(key, 7 - value, group="below seven")
        yield key, value
        if key == "b" and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    def counting_reducer(key, values):
        increment_counter("total")

    counters = Counters(spark)
    reduced = map_reduce(
        letters.coalesce(2),
        counting_mapper,
        counting_reducer,
        counters=counters,
        partitions=2,
    )
    assert reduced.count() == reduced.count() == 0
    expected = [("below seven", key, 7 - value) for key, value in LETTER_COUNTS] + [
        ("default", "total", 47)
    ]
    assert collect_rows(counters.to_df()) == expected


def test_counters_observe_column_aggregates(spark, letters):
    counters = Counters(spark)
    counters.observe(letters, "sizes", large=F.count_if(F.col("value") > 10)).collect()
    assert counters.totals() == {("sizes", "large"): 2}
