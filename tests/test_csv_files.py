"""Tests for CSV byte-range I/O against a byte-by-byte parser. Malformed files are synthetic."""

import bz2
import io
import os
import random
from datetime import date, datetime, timezone
from decimal import Decimal
from math import inf

import pytest

from kvflow import read_table, write_csv_file
from kvflow.formats import csv_format
from kvflow.formats.csv_format import Dialect
from kvflow.plans import formats
from kvflow.session import create_local_df
from kvflow.sources import file_scan, filesystem
from kvflow.sources.csv_scan import scan_csv
from kvflow.sources.inputs import list_inputs
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_tables,
)
from tests.support.trees import fail_first_task_attempt, make_tree, snapshot_tree


def reference_parse_csv(data):
    """Return (offset, fields) for each record; ``fields`` is None for a malformed record."""
    records = []
    pos = 3 * data.startswith(b"\xef\xbb\xbf")
    data += b"\r\n"
    while pos < len(data):
        offset, fields, is_malformed = pos, [], False
        while not fields or data[pos - 1 : pos] == b",":
            value = None
            if data.startswith(b'"', pos):
                value, pos = b"", pos + 1
                while not data.startswith(b'"', pos) or data.startswith(b'""', pos):
                    if pos >= len(data):
                        return [*records, (offset, None)]
                    value = value + data[pos : pos + 1]
                    pos = pos + 1 + data.startswith(b'"', pos)
                pos += 1
                is_malformed |= not data.startswith((b",", b"\n", b"\r\n"), pos)
            while not data.startswith((b",", b"\n", b"\r\n"), pos):
                value = (value or b"") + data[pos : pos + 1]
                pos = pos + 1
            fields.append(value)
            pos += 1 + data.startswith(b"\r", pos)
        if fields != [None]:
            records.append((offset, None if is_malformed else fields))
    return records


def generate_random_files(count):
    rng = random.Random(3)
    tokens = [
        b'"',
        b'"',
        b'""',
        b",",
        b',"',
        b'"\n',
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        b"\xc3\xa9",
    ]
    prefixes = [b"", b"", b"\xef\xbb\xbf"]
    return [
        rng.choice(prefixes) + b"".join(rng.choices(tokens, k=rng.randint(0, 25)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("range_bytes", [1, 2, 7, 1000])
def test_scan_matches_reference_parser_for_any_range_size(spark, tmp_path, range_bytes):
    files = dict(
        enumerate([*generate_random_files(150), b'a,"' + b'"' * 9000 + b'\n",b\nc'])
    )
    make_tree(tmp_path, {str(name): content for name, content in files.items()})
    records_df = scan_csv(
        list_inputs(spark, tmp_path), range_bytes=range_bytes
    ).selectExpr(
        "path", "record_number", "byte_offset", "if(bad IS NULL, fields, NULL)"
    )
    expected = [
        (f"{tmp_path}/{name}", record_number, *record)
        for name, content in files.items()
        for record_number, record in enumerate(reference_parse_csv(content), 1)
    ]
    assert_same_rows(records_df, expected)


def test_reader_handles_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(csv_format, "_CHUNK_BYTES", 3)
    monkeypatch.setattr(csv_format, "_OVERHANG_BYTES", 2)
    for content in generate_random_files(300):
        expected = reference_parse_csv(content)
        batches = csv_format.read_records(io.BytesIO(content), 0, inf, Dialect())
        rows = [row.values() for batch in batches for row in batch.to_pylist()]
        assert [
            (offset, None if malformed else fields)
            for offset, fields, malformed in rows
        ] == expected
        summary, _ = csv_format.outline(io.BytesIO(content), 0, len(content), Dialect())
        assert summary[1:] == (expected[0][0] if expected else None, len(expected))


@pytest.mark.parametrize("schema", [None, "n long, a string, b string"])
@pytest.mark.parametrize("ending", [b"\n", b"\r\n"])
def test_line_endings_do_not_affect_values(spark, tmp_path, schema, ending):
    records = [b"1,x,", b'2,"x\r\ny",""', b"", b'3,5" disk,"z\r"', b""]
    make_tree(tmp_path, {"a.csv": ending.join(records)})
    expected = [(1, "x", None), (2, "x\r\ny", ""), (3, '5" disk', "z\r")]
    assert_same_rows(read_table(spark, tmp_path / "a.csv", schema=schema), expected)


def test_numeric_field_with_quoted_cr_is_rejected(spark, tmp_path):
    file_row = ("/user/a.csv", "file", datetime(2024, 3, 1), b'a,1,"2\r"\nb,1,2\r\n')
    records_df = formats.csv_import(spark, write_tables(tmp_path, dfs_files=[file_row]))
    assert collect_rows(records_df) == [("/user/a.csv", "b", 1, 2.0)]


@pytest.mark.parametrize("range_bytes", [4, None])
def test_unterminated_quote_fails_import(spark, tmp_path, range_bytes):
    make_tree(tmp_path, {"open.csv": b'1,"a"\n2,"b\n3,c\n'})
    df = read_table(
        spark, tmp_path, "csv", "n long, t string", ["n"], range_bytes=range_bytes
    )
    with pytest.raises(Exception, match="Malformed record in .*open.csv"):
        df.where("n = 1").collect()


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    header = b"n;x;flag;day;text;\n"
    files = {
        "a.csv": header + b"1;2;true;2024-02-29;7;\n" * 9,
        "b.csv.bz2": bz2.compress(header + b";0.5;FALSE;;'x;y';\n"),
    }
    paths = [make_tree(tmp_path, files), tmp_path / "a.csv"]
    df = read_table(
        spark, paths, "csv", header=True, sep=";", quote="'", range_bytes=20
    )
    expected_fields = "n:bigint,x:double,flag:boolean,day:date,text:string,_c5:string"
    assert df.schema.simpleString() == f"struct<{expected_fields}>"
    repeated_row = (1, 2.0, True, date(2024, 2, 29), "7", None)
    assert_same_rows(df, [repeated_row] * 18 + [(None, 0.5, False, None, "x;y", None)])


@pytest.mark.parametrize("schema", [None, "text string, n long, year int"])
def test_partition_directories_add_columns(spark, tmp_path, schema):
    make_tree(tmp_path, {"year=2024/a.csv": b'"x\r\ny",1\r\n'})
    df = read_table(spark, tmp_path, "csv", schema, partitioned=True)
    assert collect_rows(df) == [("x\r\ny", 1, 2024)]


def test_unsupported_dialects_fall_back_to_spark_parser(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_scan, "copy_entries", None)
    make_tree(tmp_path, {"at 12:00/a.csv": b"#note\n\xe9||1\n"})
    options = {"sep": "||", "comment": "#", "encoding": "ISO-8859-1", "recursive": True}
    assert collect_rows(
        read_table(spark, tmp_path, "csv", "t string, n long", **options)
    ) == [("é", 1)]


@pytest.mark.parametrize("in_place", [True, False])
def test_parallel_write_produces_single_sorted_file(
    spark, tmp_path, as_if_large, monkeypatch, in_place
):
    monkeypatch.setattr(filesystem, "writes_in_place", lambda _: in_place)
    texts = [None, "", ' é,"\\\r\n']
    serialized = ["", '""', '" é,""\\\r\n"']
    df = create_local_df(
        spark, [(n, texts[n % 3]) for n in range(300, -9, -1)], "n long, t string"
    )
    write_csv_file(fail_first_task_attempt(df), tmp_path / "a.csv", order=["n"])
    expected = "".join(f"{n},{serialized[n % 3]}\n" for n in range(-8, 301)).encode()
    assert snapshot_tree(tmp_path) == {"a.csv": expected}
    with pytest.raises(FileExistsError, match="a.csv"):
        write_csv_file(df, tmp_path / "a.csv")


def test_scalar_types_round_trip_through_single_file(spark, tmp_path):
    schema = "a string, x double, d decimal(9,3), day date, t timestamp, n timestamp_ntz, b string"
    naive_ts = datetime(2024, 11, 3, 4, 0, 0, 1)
    utc_ts = naive_ts.replace(tzinfo=timezone.utc)
    rows = [
        ("\ufeff", -inf, Decimal("-0.001"), naive_ts.date(), utc_ts, naive_ts, "\r"),
        (None,) * 7,
    ]
    path = write_csv_file(
        create_local_df(spark, rows, schema), tmp_path / "a.tsv", separator="\t"
    )
    assert_same_rows(read_table(spark, path, schema=schema), rows)


@pytest.mark.parametrize("value", ["string(NULL)", "X'00'", "array(1)"])
def test_values_that_cannot_round_trip_raise_and_leave_no_file(spark, tmp_path, value):
    with pytest.raises(Exception, match="cannot be exported|CSV cannot hold"):
        write_csv_file(spark.sql(f"SELECT {value}"), tmp_path / "a.csv")
    assert not os.listdir(tmp_path)


def test_fields_spanning_byte_ranges_are_read_in_parallel(spark, odd_dir):
    records_df = formats.large_csv_export_import(spark, odd_dir, range_bytes=5)
    assert records_df.rdd.getNumPartitions() > 1
    assert_matches_sql(records_df, formats.LARGE_CSV_EXPORT_IMPORT_SQL, odd_dir)
