"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from kvflow.plans import (
    estimates,
    reductions,
    sequence_files,
    text,
    traffic,
    typed_values,
    visits,
)
from tests.support.tables import assert_same_rows, physical_plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (reductions.rekey_pairs, 0),
        (typed_values.normalize_column_types, 0),
        (reductions.keyed_aggregates, 1),
        (reductions.reduce_top_values, 1),
        (typed_values.rules_to_map, 1),
        (typed_values.infer_pair_types, 1),
        (text.adjacent_word_counts, 1),
        (visits.visitor_sessions, 3),
    ],
)
def test_hash_shuffle_count(spark, odd_dir, job, shuffles):
    assert (
        physical_plan(job(spark, odd_dir)).count("Exchange hashpartitioning")
        == shuffles
    )


def test_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = physical_plan(reductions.filter_records_and_groups(spark, odd_dir))
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(http_status,400\)", plan
    )
    assert "ReadSchema: struct<hit_id:bigint,page_id:bigint,http_status:int>" in plan


def test_column_steps_use_partial_aggregation_without_python_workers(spark, odd_dir):
    plan = physical_plan(reductions.keyed_aggregates(spark, odd_dir))
    assert "partial_sum" in plan
    assert not re.search("Arrow|Python", plan)


def test_bigrams_are_aggregated_by_concatenated_key(spark, tmp_path):
    rows = [(1, "a bc\tab\r\nc"), (2, " a  bc "), (2, " a  bc "), (3, "é\u00a0x \0 😀")]
    rows += [(4, "alone"), (5, " "), (6, ""), (7, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    counts = text.adjacent_word_counts(spark, str(tmp_path))
    assert re.search(r"partial_sum.*\n.*Project \[concat_ws", physical_plan(counts))
    expected = [("a", "bc", 3), ("bc", "ab", 1), ("ab", "c", 1)]
    assert_same_rows(counts, [*expected, ("é\u00a0x", "\0", 1), ("\0", "😀", 1)])


def test_inverted_index_uses_no_python_workers(spark, tmp_path):
    long_text = " ".join(f"w{position % 20_000}" for position in range(60_000))
    rows = [(1, long_text), (2, "\tw7 W7\r\nw7 "), (3, " "), (4, ""), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    index = text.inverted_index(spark, str(tmp_path))
    assert not re.search("Arrow|Python", physical_plan(index))
    expected = [
        (f"w{n}", 1, [n, n + 20_000, n + 40_000], 1 + (n == 7)) for n in range(20_000)
    ]
    assert_same_rows(index, [*expected, ("w7", 2, [0, 2], 2), ("W7", 2, [1], 1)])


@pytest.mark.parametrize("common_words", [1, 2, 100])
def test_inverted_index_shuffles_only_uncommon_word_postings(
    spark, tmp_path, as_if_large, monkeypatch, common_words
):
    monkeypatch.setattr(text, "_MAX_COMMON_WORDS", common_words)
    long_word = "x" * 100
    rows = [(n, f"the {long_word} the") for n in range(8)]
    rows += [(8, "b a"), (8, "b a"), (None, "the once"), (9, " "), (10, ""), (11, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    index = text.inverted_index(spark, str(tmp_path))
    broadcast_plan, shuffle_plan = physical_plan(index).split("SortMergeJoin")
    assert re.search(r"BroadcastHashJoin \[word.* Inner", broadcast_plan)
    assert re.search(r"BroadcastHashJoin \[word.* LeftAnti", shuffle_plan)
    expected = [
        row for n in range(8) for row in [("the", n, [0, 2], 9), (long_word, n, [1], 8)]
    ]
    expected += 2 * [("b", 8, [0], 2), ("a", 8, [1], 2)]
    assert_same_rows(index, [*expected, ("the", None, [0], 9), ("once", None, [1], 1)])


def test_broadcast_words_are_limited_in_count_and_length(spark, monkeypatch):
    monkeypatch.setattr(text, "_MAX_COMMON_WORDS", 2)
    rows = [("é" * 33, 9), ("the", 8), ("b", 3), ("a", 3), ("once", 1)]
    counts = spark.createDataFrame(rows, "word string, document_count long")
    assert_same_rows(text._most_common_words(counts), [("the", 8), ("a", 3)])


@pytest.mark.parametrize(
    "job", [traffic.top_pages_per_day, estimates.sample_values_per_key]
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, job):
    assert re.search("WindowGroupLimit .* Partial", physical_plan(job(spark, odd_dir)))


def test_combiner_adds_no_extra_sort(spark, odd_dir):
    assert (
        physical_plan(reductions.reduce_top_values(spark, odd_dir)).count("Sort [") == 1
    )


def test_audit_udf_does_not_return_file_contents(spark, odd_dir):
    plan = physical_plan(sequence_files.sequence_file_audit(spark, odd_dir))
    input_columns, output_columns = re.search(
        r"MapInArrow \w+\((.*?)\)#\d+, \[(.*?)\]", plan
    ).groups()
    assert "content" in input_columns and "content" not in output_columns
