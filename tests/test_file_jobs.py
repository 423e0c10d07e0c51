"""Test jobs that read key/value files against brute-force results from the same files."""

import json
from collections import Counter

import pytest

from kvflow.plans import jobs, sequence_files
from tests.support import naive_files
from tests.support.stored_files import (
    COUNT_FILES_PATTERN,
    group_values_by_key,
    parse_matching_files,
    read_matching_records,
)
from tests.support.tables import assert_same_rows, collect_rows, read_table_rows


@pytest.fixture
def counts(data_dir):
    return [(key, value) for _, key, value in read_matching_records(data_dir)]


@pytest.fixture
def table_pairs(data_dir):
    return [
        row[:2] for row in read_table_rows(data_dir, "count_pairs") if None not in row
    ]


def summarize_pairs(pairs):
    return len(pairs), len(dict(pairs)), sum(value for _, value in pairs)


def test_grand_total(spark, data_dir, counts):
    total = sum(value for _, value in counts)
    assert_same_rows(jobs.grand_total_job(spark, data_dir), [("count", total)])


def test_file_is_read_once_per_matching_input(spark, data_dir):
    patterns = [
        "2024-02-[^/]*/[^/]+/[^/]+",
        "2024-03-0[12]/[^/]+/[^/]+",
        "[^/]+/[^/]+/part-r-00000",
    ]
    pairs = [
        row[1:]
        for pattern in patterns
        for row in read_matching_records(data_dir, f"/data/counts/{pattern}")
    ]
    expected = [
        (key, len(values), sum(values))
        for key, values in group_values_by_key(pairs).items()
    ]
    assert_same_rows(jobs.multi_input_job(spark, data_dir), expected)


def test_chained_jobs(spark, data_dir, counts):
    expected = Counter(map(len, group_values_by_key(counts).values()))
    assert_same_rows(jobs.chained_jobs(spark, data_dir), expected.items())


def test_user_defined_job(spark, data_dir, counts):
    rows = collect_rows(jobs.user_defined_job(spark, data_dir))
    assert len({row[:2] for row in rows}) == len(rows)
    assert sum(num_records for _, _, num_records, _ in rows) == len(counts)
    assert sum(total for *_, total in rows) == sum(value for _, value in counts)
    small_values = [value for _, value in counts if 1 <= value < 10]
    assert sum(total for _, bucket, _, total in rows if bucket == "under 10") == sum(
        small_values
    )
    non_alpha_keys = [key for key, _ in counts if not any(map(str.isalpha, key))]
    assert sum(
        num_records for script, _, num_records, _ in rows if script == "none"
    ) == len(non_alpha_keys)


def test_union_of_files_and_table_counts_duplicates(
    spark, data_dir, counts, table_pairs
):
    expected = [(*pair, count) for pair, count in Counter(counts + table_pairs).items()]
    assert_same_rows(jobs.union_files_and_table(spark, data_dir), expected)


def test_output_files_are_partitioned_and_sorted(spark, data_dir, table_pairs):
    rows = sorted(collect_rows(jobs.partition_and_sort_by_key(spark, data_dir)))
    assert_same_rows([row[2:] for row in rows], table_pairs)
    assert {file_index for file_index, *_ in rows} <= set(range(16))
    assert len({(file_index, key) for file_index, _, key, _ in rows}) == len(
        dict(table_pairs)
    )
    for records in group_values_by_key((row[0], row[1:]) for row in rows).values():
        assert [row_number for row_number, *_ in records] == list(
            range(1, len(records) + 1)
        )
        keys = [naive_files.encode(key) for _, key, _ in records]
        assert keys == sorted(keys)


def test_sequence_file_import(spark, data_dir):
    assert_same_rows(
        sequence_files.sequence_file_import(spark, data_dir),
        read_matching_records(data_dir),
    )


def test_nested_import(spark, data_dir):
    expected = [
        (
            *key,
            active,
            score,
            getattr(amounts, "entries", amounts),
            sorted(dict(tags.entries).items()),
        )
        for _, key, (active, score, amounts, tags) in read_matching_records(
            data_dir, "/data/profiles/.*"
        )
    ]
    assert_same_rows(
        sequence_files.sequence_file_import_nested(spark, data_dir), expected, 0
    )


def test_nested_import_infers_schema(spark, data_dir):
    rows = collect_rows(sequence_files.sequence_file_import_inferred(spark, data_dir))
    value_type = "struct<_1:boolean,_2:double,_3:array<bigint>,_4:map<string,bigint>>"
    assert {row[:2] for row in rows} == {("struct<_1:string,_2:bigint>", value_type)}
    keys = [tuple(json.loads(record)["key"].values()) for _, _, record in rows]
    assert_same_rows(
        keys,
        [key for _, key, _ in read_matching_records(data_dir, "/data/profiles/.*")],
    )


def test_plain_writables_are_converted(spark, data_dir):
    expected = [row[1:] for row in read_matching_records(data_dir, "/data/legacy/.*")]
    assert_same_rows(sequence_files.plain_writable_import(spark, data_dir), expected)


def test_sequence_file_audit(spark, data_dir):
    expected = [
        (path, f.status, f.key_class, f.value_class, f.compression, f.codec)
        + (len(f.records) if f.status == "sound" else None,)
        for path, f in parse_matching_files(data_dir).items()
    ]
    assert_same_rows(sequence_files.sequence_file_audit(spark, data_dir), expected)


def test_invalid_uploads_are_excluded(spark, data_dir):
    uploads = parse_matching_files(data_dir, "/data/inbox/[^/]+")
    rows_by_key = group_values_by_key(
        (key, (path, value))
        for path, parsed in uploads.items()
        if naive_files.is_valid_count_file(parsed)
        for key, value in parsed.records
    )
    expected = [
        (key, len(dict(rows)), len(rows), sum(n for _, n in rows))
        for key, rows in rows_by_key.items()
    ]
    assert_same_rows(
        sequence_files.sequence_file_quarantine_load(spark, data_dir), expected
    )


def test_daily_load_is_idempotent(spark, data_dir):
    pairs_by_partition = group_values_by_key(
        (tuple(row[0].split("/")[3:5]), row[1:])
        for row in read_matching_records(data_dir)
    )
    expected = [
        (*partition, *summarize_pairs(pairs))
        for partition, pairs in pairs_by_partition.items()
    ]
    assert_same_rows(sequence_files.sequence_files_to_table(spark, data_dir), expected)


def test_compaction_preserves_records_per_day(spark, data_dir):
    file_counts = Counter(
        path.split("/")[3]
        for path in parse_matching_files(data_dir, COUNT_FILES_PATTERN)
    )
    pairs_by_day = group_values_by_key(
        (row[0].split("/")[3], row[1:]) for row in read_matching_records(data_dir)
    )
    expected = [
        (day, file_counts[day], 1, *summarize_pairs(pairs))
        for day, pairs in pairs_by_day.items()
    ]
    assert_same_rows(sequence_files.compact_small_files(spark, data_dir), expected)
