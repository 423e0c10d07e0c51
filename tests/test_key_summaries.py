"""Test key lookups that skip files using Bloom filters. Corrupt files are synthetic test data."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kvflow import SummarizedPairs, summarize_files
from kvflow.formats import bloom
from kvflow.plans import ordered
from tests.support.naive_files import (
    build_sequence_file,
    build_file_from_encoded,
    encode,
)
from tests.support.stored_files import read_matching_records
from tests.support.tables import assert_same_rows, write_tables
from tests.support.trees import make_tree, snapshot_tree

COUNTS_SCHEMA = "key string, value long"
FILES = {f"part-{n}": [(f"k{n}", n), ("all", n), (f"k{n}", n)] for n in range(12)}


@pytest.fixture
def summarized(spark, tmp_path):
    contents = {
        name: build_sequence_file(records) for name, records in FILES.items()
    } | {"none": build_sequence_file([])}
    input_dir = make_tree(tmp_path / "in", contents)
    summaries = summarize_files(spark, input_dir, COUNTS_SCHEMA, tmp_path / "summaries")
    assert snapshot_tree(input_dir) == contents
    return input_dir, summaries


def corrupt_preserving_metadata(path):
    """Overwrite a file with zeros, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_lookup_matches_full_scan(spark, data_dir):
    expected = [
        record
        for record in read_matching_records(data_dir)
        if record[1] in ordered.WATCHED_TERMS
    ]
    assert expected
    assert_same_rows(ordered.lookup_keys_in_files(spark, data_dir), expected)


def test_directories_without_data_files_return_no_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, seq_files=[("/data/counts/day/feed/_SUCCESS", None, b"")]
    )
    assert ordered.lookup_keys_in_files(spark, input_dir).count() == 0


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    present_hashes, absent_hashes = (
        bloom.hash_keys(pa.array([f"{prefix}\0{n}".encode() for n in range(3000)]))
        for prefix in "ab"
    )
    bloom_filter = bloom.build_filter(present_hashes, 0.01)
    assert len(bloom_filter) < 1.3 * len(present_hashes)
    assert all(
        bloom.might_contain_any(bloom_filter, present_hashes[n : n + 1])
        for n in range(3000)
    )
    assert (
        sum(
            bloom.might_contain_any(bloom_filter, absent_hashes[n : n + 1])
            for n in range(3000)
        )
        < 45
    )


def test_each_predicate_returns_matching_rows_and_pruning_stats(spark, summarized):
    input_dir, summaries = summarized
    pairs = SummarizedPairs(spark, input_dir, COUNTS_SCHEMA, summaries)
    single_key = pairs.where("key = 'k3'")
    multi_key = pairs.where(
        F.col("key").isin("k4", "K5", "k6", None) & (F.col("value") > 4)
    )
    unpruned = pairs.where("key = 'k3' OR value = 7")
    assert [result[1:] for result in (single_key, multi_key, unpruned)] == [
        (1, 12),
        (2, 11),
        (13, 0),
    ]
    assert_same_rows(single_key.records, [(f"{input_dir}/part-3", "k3", 3)] * 2)
    assert_same_rows(multi_key.records.drop("path"), [("k6", 6)] * 2)
    assert_same_rows(unpruned.records.drop("path"), [("k3", 3)] * 2 + FILES["part-7"])


def test_reads_new_and_modified_files_and_skips_unchanged_files(
    spark, summarized, tmp_path
):
    input_dir, summaries = summarized
    corrupt_preserving_metadata(input_dir / "part-0")
    same_size_records = [("k3", 1), ("all", 1), ("k1", 1)]
    make_tree(
        input_dir,
        {
            "part-1": build_sequence_file(same_size_records),
            "new": build_sequence_file([("k3", 99)]),
        },
    )
    (input_dir / "part-3").unlink()
    expected = [("k3", 1), ("k3", 99)]
    result = SummarizedPairs(spark, input_dir, COUNTS_SCHEMA, summaries).where(
        "key = 'k3'"
    )
    assert_same_rows(result.records.drop("path"), expected)

    updated_summaries = summarize_files(
        spark, input_dir, COUNTS_SCHEMA, tmp_path / "newer", previous=summaries
    )
    assert SummarizedPairs(spark, input_dir, COUNTS_SCHEMA, updated_summaries).where(
        "key = 'k1'"
    )[1:] == (1, 12)


def test_lookup_handles_split_files_and_mixed_integer_widths(spark, tmp_path):
    records = [(b"\x04" + n.to_bytes(8), encode(n)) for n in range(300)]
    records.append((b"\x01\x07", encode(0)))
    input_dir = make_tree(tmp_path / "in", {"a": build_file_from_encoded(records)})
    schema = "key long, value long"
    summaries = summarize_files(
        spark, input_dir, schema, tmp_path / "summaries", range_bytes=500
    )
    result = SummarizedPairs(spark, input_dir, schema, summaries).where(
        "key IN (7, 150, -1)"
    )
    assert_same_rows(result.records.drop("path"), [(7, 7), (7, 0), (150, 150)])


def test_invalid_file_or_key_type_raises_without_writing_summaries(spark, tmp_path):
    input_dir = make_tree(tmp_path / "in", {"texts": build_sequence_file([("a", "b")])})
    with pytest.raises(Exception, match="texts .other_types"):
        summarize_files(spark, input_dir, COUNTS_SCHEMA, tmp_path / "summaries")
    with pytest.raises(TypeError, match="double"):
        summarize_files(
            spark, input_dir, "key double, value long", tmp_path / "summaries"
        )
    assert os.listdir(tmp_path) == ["in"]
