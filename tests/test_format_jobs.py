"""Test file format import jobs against Python's standard library parsers."""

import csv
import gzip
import io
import json
import re
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pytest

from kvflow.plans import formats
from tests.support.stored_files import group_values_by_key
from tests.support.tables import assert_same_rows, read_table_rows, write_tables


def find_matching_files(data_dir, pattern):
    return [
        (path, content or b"")
        for path, kind, _, content in read_table_rows(data_dir, "dfs_files")
        if kind == "file" and re.fullmatch(pattern, path)
    ]


def split_nonempty_lines(content):
    return [line for line in re.split("\r?\n", content.decode()) if line]


def csv_records(content):
    return [row for row in csv.reader(io.StringIO(content.decode(), newline="")) if row]


PARSERS = {
    "csv": csv_records,
    "tsv": lambda content: [line.split("\t") for line in split_nonempty_lines(content)],
    "json": lambda content: [
        (r.get("term"), r.get("amount"))
        for r in map(json.loads, split_nonempty_lines(content))
    ],
    "xml": lambda content: [
        (row.findtext("term"), row.findtext("amount"))
        for row in (ElementTree.fromstring(content) if content else [])
    ],
}


def expected_table_records(data_dir, extension):
    return [
        (path, extension, term or None, None if amount in (None, "") else int(amount))
        for path, content in find_matching_files(
            data_dir, rf"/user/[^/]+/tables/[^/]*\.(?i:{extension})"
        )
        for term, amount, *_ in PARSERS[extension](content)
    ]


def test_csv_import_keeps_only_valid_records(spark, data_dir):
    def is_valid(fields):
        return (
            len(fields) == 3
            and re.fullmatch(r"(-?[0-9]+)?", fields[1])
            and -(2**63) <= int(fields[1] or 0) < 2**63
            and re.fullmatch(r"(-?[0-9]+(\.[0-9]+)?)?", fields[2])
        )

    expected = [
        (
            path,
            term or None,
            int(amount) if amount else None,
            float(ratio) if ratio else None,
        )
        for path, content in find_matching_files(data_dir, r"(?i).*\.csv")
        for term, amount, ratio in filter(is_valid, csv_records(content))
    ]
    assert_same_rows(formats.csv_import(spark, data_dir), expected)


def test_import_by_extension(spark, data_dir):
    expected = [
        row
        for extension in PARSERS
        for row in expected_table_records(data_dir, extension)
    ]
    assert_same_rows(formats.import_by_extension(spark, data_dir), expected)


def test_csv_in_csv_out(spark, data_dir):
    amounts_by_term = group_values_by_key(
        row[2:] for row in expected_table_records(data_dir, "csv") if None not in row
    )
    expected = [(term, sum(values)) for term, values in amounts_by_term.items()]
    assert_same_rows(formats.csv_in_csv_out_job(spark, data_dir), expected)


@pytest.mark.parametrize("record", [b",1,high", b"a,,high", b"a,many,1"])
def test_malformed_record_fails_job_even_if_it_emits_no_pair(spark, tmp_path, record):
    file_rows = [("/user/ann/tables/made up.csv", "file", datetime(2024, 1, 1), record)]
    with pytest.raises(Exception, match="Malformed record"):
        formats.csv_in_csv_out_job(spark, write_tables(tmp_path, dfs_files=file_rows))


@pytest.mark.parametrize(
    "line",
    [
        b'{"amount": 1} {}',
        b"{},{}",
        b"{} junk",
        b"{}]",
        b"[{}, {}]",
        b"[]",
        b"{'amount': 1}",
    ],
)
def test_json_line_must_be_exactly_one_object(spark, tmp_path, line):
    file_rows = [
        ("/user/ann/tables/made up.json", "file", datetime(2024, 1, 1), b"{}\n" + line)
    ]
    with pytest.raises(Exception, match="Malformed record"):
        formats.import_by_extension(
            spark, write_tables(tmp_path, dfs_files=file_rows)
        ).count()


def test_text_import(spark, data_dir):
    texts = {
        p: data.decode(errors="replace")
        for p, data in find_matching_files(data_dir, r"(?i).*\.txt")
    }
    expected = [(path, text, len(text)) for path, text in texts.items()]
    assert_same_rows(formats.text_import(spark, data_dir), expected)


def test_access_log_import(spark, data_dir):
    expected = []
    for path, content in find_matching_files(data_dir, r".*\.log(\.gz)?"):
        for line in split_nonempty_lines(
            gzip.decompress(content) if path.endswith(".gz") else content
        ):
            fields = line.split(" ")
            if len(fields) != 6 or not all(fields):
                continue
            epoch_seconds, address, method, url, status, bytes_sent = fields
            if re.fullmatch(
                r"[0-9]{1,10} [0-9]{3} ([0-9]{1,18}|-)",
                f"{epoch_seconds} {status} {bytes_sent}",
            ):
                timestamp = datetime(1970, 1, 1) + timedelta(seconds=int(epoch_seconds))
                size = None if bytes_sent == "-" else int(bytes_sent)
                expected.append(
                    (path, timestamp, address, method, url, int(status), size)
                )
    assert_same_rows(formats.access_log_import(spark, data_dir), expected)
