"""Tests for multiset comparison of stored outputs, checked against ``Counter``."""

from collections import Counter
from math import nan

import pytest

from kvflow import compare_outputs, write_pairs
from tests.support.naive_files import (
    Map,
    build_sequence_file,
    build_file_from_encoded,
    encode,
)
from tests.support.tables import assert_same_rows
from tests.support.trees import make_tree, snapshot_tree


def test_diff_is_exact_and_shuffles_only_differing_buckets(spark, tmp_path):
    common_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id)", "id % 3")
    first_extra_df = spark.sql("VALUES (1L, 1L), (1L, 1L), (-5L, 0L)")
    second_extra_df = spark.sql("VALUES (2L, 2L), (0L, -5L)")
    first = write_pairs(common_df.union(first_extra_df), tmp_path / "first")
    second = common_df.union(second_extra_df).repartition(3)
    second = write_pairs(
        second, tmp_path / "second", compression="record", codec="gzip"
    )
    comparison = compare_outputs(spark, first, second, top_buckets=64)
    expected = [(1, 1, 3, 1), (-5, 0, 1, 0), (2, 2, 1, 2), (0, -5, 0, 1)]
    assert_same_rows(comparison.differences("key long, value long"), expected)
    assert (comparison.first_records, comparison.second_records) == (60_003, 60_002)
    assert comparison.shared_records == 60_000 and comparison.shuffled_records < 20


def test_multiset_differences_and_intersection(spark, tmp_path):
    first, second = (
        Counter((letter, 1) for letter in word) for word in ("aaabcce", "abbccd")
    )
    files = {
        "first/a": build_sequence_file(list(first.elements())),
        "second/a": build_sequence_file(list(second.elements())),
    }
    before = snapshot_tree(make_tree(tmp_path, files))
    comparison = compare_outputs(
        spark, tmp_path / "first", tmp_path / "second", top_buckets=2
    )
    expected = {
        "added": second - first,
        "dropped": first - second,
        "shared": first & second,
    }
    for method_name, counts in expected.items():
        df = getattr(comparison, method_name)("key string, value long")
        assert_same_rows(df, [(*record, count) for record, count in counts.items()])
    assert comparison.shared_records == 4 and snapshot_tree(tmp_path) == before


def test_equivalent_encodings_match_but_different_types_do_not(spark, tmp_path):
    first = [encode(1), encode(Map([("a", 1), ("b", [nan])])), encode(0.0), encode(1)]
    second = [
        b"\x01\x01",
        encode(Map([("b", 0), ("b", [-nan]), ("a", 1)])),
        encode(-0.0),
    ]
    files = {"first/a": first, "second/a": [*second, encode(1.0)]}
    make_tree(
        tmp_path,
        {
            name: build_file_from_encoded([(v, v) for v in values])
            for name, values in files.items()
        },
    )
    diff_df = compare_outputs(
        spark, tmp_path / "first", tmp_path / "second"
    ).differences()
    assert_same_rows(diff_df.drop("value"), [(encode(1), 2, 1), (encode(1.0), 0, 1)])


def test_identical_outputs_have_empty_diff_and_missing_output_raises(spark, tmp_path):
    make_tree(tmp_path, {"a": build_sequence_file([("k", 1)] * 3)})
    result = compare_outputs(spark, tmp_path, tmp_path)
    assert (
        result.differences().count(),
        result.shared_records,
        result.shuffled_records,
    ) == (0, 3, 0)
    with pytest.raises(FileNotFoundError, match="rerun"):
        compare_outputs(spark, tmp_path, tmp_path / "rerun")
