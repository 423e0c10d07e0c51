"""Tests for the ``typedbytes`` data source."""

import os

import pytest

from kvflow import register_data_source
from tests.support.naive_files import build_sequence_file, encode, parse
from tests.support.tables import assert_same_rows
from tests.support.trees import fail_first_task_attempt, make_tree, snapshot_tree

RECORDS = [(f"key {n}", n) for n in range(200)]


@pytest.fixture(scope="module", autouse=True)
def registered(spark):
    register_data_source(spark)


def test_reads_files_in_byte_ranges_and_via_sql(spark, tmp_path):
    make_tree(
        tmp_path,
        {"part-r-00000": build_sequence_file(RECORDS, "record"), "_SUCCESS": b""},
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW stored (term STRING, amount BIGINT) "
        f"USING typedbytes OPTIONS (path '{tmp_path}', range_bytes '2000')"
    )
    assert_same_rows(spark.sql("SELECT term, amount FROM stored"), RECORDS)
    assert spark.table("stored").rdd.getNumPartitions() > 1
    raw_df = spark.read.load(str(tmp_path), "typedbytes", raw=True)
    assert_same_rows(raw_df, [(encode(key), encode(value)) for key, value in RECORDS])


def test_write_commits_each_task_once_and_never_overwrites(spark, tmp_path):
    df = spark.range(0, 4, 1, 2).selectExpr("int(id)", "id * 0.5")
    output_dir = tmp_path / "out"
    fail_first_task_attempt(df.toDF("a", "b")).write.save(
        str(output_dir), "typedbytes", "append", compression="none"
    )
    assert os.listdir(tmp_path) == ["out"]
    written_files = snapshot_tree(output_dir)
    assert sorted(written_files) == ["_SUCCESS", "part-r-00000", "part-r-00001"]
    second_part = parse(written_files["part-r-00001"])
    assert (second_part.compression, second_part.records) == (
        "none",
        [(2, 1.0), (3, 1.5)],
    )
    with pytest.raises(Exception, match="Refusing to overwrite"):
        df.write.save(str(output_dir), "typedbytes", "overwrite")
    assert snapshot_tree(output_dir) == written_files
