"""Tests for reading and writing tables in each format. Malformed records and logs are synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan
from unittest.mock import Mock

import pytest

from kvflow import read_table, write_table
from kvflow.sources import inputs
from kvflow.sources.access_logs import read_access_logs
from tests.support.naive_files import build_sequence_file
from tests.support.odd_tables import EDGE_CASE_KEYS
from tests.support.tables import assert_same_rows, collect_rows
from tests.support.trees import make_tree, snapshot_tree

TERMS_SCHEMA = "term string, amount long"


def test_csv_round_trip_has_no_header_and_infers_numeric_types(spark, tmp_path):
    rows = [("a", 15), ("b", 10)]
    path = write_table(spark.createDataFrame(rows, TERMS_SCHEMA), tmp_path / "foo.csv")
    assert path == str(tmp_path / "foo.csv")
    assert_same_rows(read_table(spark, path), rows)


@pytest.mark.parametrize(
    "extension", ["csv", "TSV", "json", "xml", "parquet", "orc", "csv.gz"]
)
def test_primitive_types_round_trip(spark, tmp_path, extension):
    schema = "`a.b` string, x double, d decimal(9,3), day date, time timestamp_ntz, flag boolean"
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (key, 1e300, Decimal("-0.001"), date(2024, 2, 29), timestamp, True)
        for key in EDGE_CASE_KEYS
    ]
    rows += [
        (None,) * 6,
        ("a\rb", nan, *[None] * 4),
        ("\ufeffmark", -inf, *[None] * 3, False),
    ]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    path = write_table(df, tmp_path / f"table.{extension}")
    assert_same_rows(read_table(spark, path, schema=schema), rows)


@pytest.mark.parametrize(
    ("value", "extension"),
    [
        (r"'a\u0001'", "xml"),
        (r"'a\nb'", "txt"),
        (r"'a\r'", "tsv"),
        (r"'\ufeff'", "csv"),
        ("string(NULL)", "csv"),
        ("X'00'", "csv"),
    ],
)
def test_export_fails_on_value_unsupported_by_format(spark, tmp_path, value, extension):
    with pytest.raises(Exception, match="cannot be exported|Invalid white space"):
        write_table(
            spark.sql(f"SELECT {value} AS value"), tmp_path / f"out.{extension}"
        )
    assert not (tmp_path / f"out.{extension}").exists()


def test_rejects_existing_targets_missing_inputs_and_unknown_formats(spark, tmp_path):
    before = snapshot_tree(
        make_tree(tmp_path, {"old.csv": b"a,1", "mixed/photo.jpg": b"?"})
    )
    with pytest.raises(FileExistsError, match="old.csv"):
        write_table(spark.range(1), tmp_path / "old.csv")
    with pytest.raises(ValueError, match="new.unknown"):
        write_table(spark.range(1), tmp_path / "new.unknown")
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        read_table(spark, [tmp_path / "old.csv", tmp_path / "gone.csv"])
    with pytest.raises(ValueError, match="photo.jpg"):
        read_table(spark, tmp_path / "mixed")
    assert snapshot_tree(tmp_path) == before


def test_explicit_format_overrides_extension(spark, tmp_path):
    path = write_table(spark.sql("SELECT 'a', 1L"), tmp_path / "pairs.csv", "seq")
    assert collect_rows(read_table(spark, path, "seq")) == [("a", 1)]


def test_format_is_inferred_per_file_in_mixed_directory(spark, tmp_path):
    files = {
        "a.CSV": b"a,1",
        "b.jsonl.gz": gzip.compress(b'{"amount": 2}'),
        "c.seq": build_sequence_file([("c", 3)]),
    }
    df = read_table(
        spark,
        make_tree(tmp_path, files),
        schema=TERMS_SCHEMA,
        columns=["amount", "file_format"],
    )
    assert_same_rows(df, [(1, "csv"), (2, "json"), (3, "seq")])


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_partition_discovery_is_opt_in(spark, tmp_path, format):
    df = spark.sql("SELECT 1 AS n, 'x' AS part")
    df.write.save(f"{tmp_path}/table", format, partitionBy="part")
    assert collect_rows(read_table(spark, tmp_path / "table", partitioned=True)) == [
        (1, "x")
    ]
    assert collect_rows(read_table(spark, tmp_path / "table", recursive=True)) == [(1,)]
    assert collect_rows(read_table(spark, tmp_path / "table", format, "n int")) == []


def test_mixed_format_directory_is_listed_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "search_files", Mock(wraps=inputs.search_files))
    files = {"a.csv": b"a,1", "_b.tsv": b"b\t2", "c.json": b'{"amount": 3}'}
    files["d.seq"] = build_sequence_file([("d", 4)])
    df = read_table(
        spark, make_tree(tmp_path, files), schema=TERMS_SCHEMA, include_hidden=True
    )
    assert sorted(row.amount for row in df.collect()) == [1, 2, 3, 4]
    assert inputs.search_files.call_count == 1


def test_reads_text_and_binary_files(spark, tmp_path):
    make_tree(tmp_path, {"a.txt": b"one\ntwo", "b.bin": b"\xff"})
    assert_same_rows(read_table(spark, tmp_path / "a.txt"), [("one",), ("two",)])
    assert collect_rows(read_table(spark, tmp_path / "a.txt", wholetext=True)) == [
        ("one\ntwo",)
    ]
    assert collect_rows(read_table(spark, tmp_path / "b.bin")) == [(b"\xff",)]


BAD_FILES = {
    "short.csv": b"a,1\nb\n",
    "word.tsv": b"a\t1\nb\tmany\n",
    "cut.json": b'{"term": "a", "amount": 1}\n{"term": "b", "amo',
    "real.xml": (
        b"<r><row><term>a</term><amount>1</amount></row><row><amount>0.5</amount></row></r>"
    ),
}


@pytest.mark.parametrize("name", BAD_FILES)
def test_malformed_record_fails_job_even_when_column_is_pruned(spark, tmp_path, name):
    make_tree(tmp_path, BAD_FILES)
    with pytest.raises(Exception, match=f"Malformed record in .*{name}"):
        read_table(
            spark, tmp_path / name, schema=TERMS_SCHEMA, columns=["term"]
        ).collect()


def test_malformed_records_can_be_quarantined(spark, tmp_path):
    input_dir = make_tree(tmp_path / "in", BAD_FILES)
    valid_df = read_table(
        spark, input_dir, schema=TERMS_SCHEMA, quarantine=tmp_path / "bad"
    )
    assert collect_rows(valid_df) == [("a", 1)] * 4
    quarantined_df = spark.read.parquet(str(tmp_path / "bad")).where("record != ''")
    assert_same_rows(
        quarantined_df.select("file_path"),
        [(str(input_dir / name),) for name in BAD_FILES],
    )


def test_access_log_lines_are_counted_and_malformed_lines_quarantined(spark, tmp_path):
    log = b"#fields\n\n1 192.0.2.1 GET / 200 -\r\nnonsense\n"
    make_tree(tmp_path, {"logs/a.log": log, "logs/old/b.log.gz": gzip.compress(log)})
    hits_df, counters = read_access_logs(spark, tmp_path / "logs", tmp_path / "bad")
    assert hits_df.count() == 2
    assert counters.rows() == [
        ("lines", "bad", 2),
        ("lines", "good", 2),
        ("lines", "skipped", 4),
    ]
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "bad")).select("line"))
        == [("nonsense",)] * 2
    )


@pytest.mark.parametrize("ending", [b"", bytes(8)])
def test_corrupt_gzip_log_fails_job(spark, tmp_path, ending):
    make_tree(
        tmp_path,
        {"logs/a.log.gz": gzip.compress(b"1 a b c 200 5\n" * 99)[:-8] + ending},
    )
    with pytest.raises(Exception, match="a.log.gz"):
        read_access_logs(spark, tmp_path / "logs", tmp_path / "bad")
