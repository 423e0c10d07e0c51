"""Test jobs on small sample datasets against manually calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from kvflow.plans import (
    file_calls,
    formats,
    jobs,
    links,
    listings,
    matrices,
    ordered,
    reductions,
    sequence_files,
    streams,
    text,
    traffic,
    typed_values,
    user_functions,
    visits,
)
from tests.support.tables import assert_same_rows, write_tables

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


def at(hour, minute=0, second=0):
    return datetime(2024, 3, 1) + timedelta(hours=hour, minutes=minute, seconds=second)


def make_hit(
    hit_id, cookie, event_time, site_id, platform, status, size, load_ms, params
):
    return (
        hit_id,
        cookie,
        event_time,
        at(48),
        site_id,
        1,
        platform,
        status,
        size,
        load_ms,
        params,
    )


TABLES = {
    "web_hits": [
        *[
            make_hit(
                1, "a", at(10), 1, " Phone ", 200, 100, 10.0, [("x", "1"), ("y", "2")]
            )
        ]
        * 2,
        make_hit(2, "a", at(10, 30), 1, "phone", 404, None, nan, None),
        make_hit(
            3,
            "a",
            at(11, 0, 1),
            1,
            "TV",
            200,
            300,
            30.0,
            [("y", "0"), ("x", "1"), ("y", "2")],
        ),
        make_hit(4, "-", at(10, 59, 59), 1, "tv", 400, 50, 20.0, [None]),
        make_hit(5, "b", at(23, 45), 2, "", None, 1000, inf, [(None, None)]),
        make_hit(6, "b", at(24, 10), None, None, 404, 7, None, []),
        make_hit(7, "a", at(24, 20), 9, "PHONE", 200, 1, 5.0, [("x", "1")]),
        make_hit(8, "c", None, 1, "tv", 200, 2, 1.0, [("x", "1")]),
    ],
    "edge_sites": [
        (1, "one", "west", -630, Decimal("2.5")),
        (2, "two", None, 30, Decimal("1")),
    ],
    "dfs_listing": [
        *(
            (path, "live", "directory", 0, at(0))
            for path in ("/a", "/a/b", "/a/bc", "/a/_tmp")
        ),
        *[("/a/b/part-00000", "live", "file", 10, at(1))] * 2,
        ("/a/b/part-r-00003", "live", "file", 20, at(2)),
        ("/a/b/_SUCCESS", "live", "file", 0, at(3)),
        ("/a/_tmp/part-00000", "live", "file", 5, at(4)),
        *((path, "backup", "directory", 0, at(-1)) for path in ("/a", "/a/b")),
        ("/a/b/part-00000", "backup", "file", 10, at(0)),
        ("/a/b/_SUCCESS", "backup", "file", 0, at(9)),
        ("/a/bc", "backup", "file", 3, at(5)),
        ("/a/part-000001", "backup", "file", 1, at(6)),
    ],
    "dfs_files": [
        *(
            (path, "directory", at(0), None)
            for path in ("/user", "/user/u", "/user/u/out-0")
        ),
        ("/user/u/out-0/part-r-00000", "file", at(1), b"abc"),
        ("/user/u/out-0/_SUCCESS", "file", at(1), None),
        ("/user/u/x.bin", "file", at(1), b"\xff\x00\xff"),
    ],
    "count_pairs": [
        *[("k", 9, FIRST)] * 2,
        ("k", 4, SECOND),
        ("k", 30, date(2024, 3, 5)),
        ("k", None, date(2024, 3, 6)),
        ("K", -1, FIRST),
        (None, 5, FIRST),
    ],
    "sample_vectors": [
        (n, features, None, None, None)
        for n, features in enumerate(
            [[-0.5, 2.0], [-0.25, nan, 7.0], None, [], [2.0**63], [None]]
        )
    ],
    "page_links": [(1, 2), (2, 1), (2, 3), (3, 1), (3, 3), (4, 3), (5, None), (6, 7)],
    "matrix_cells": [
        *[("a", 0, 1, 2.0), ("a", 0, 1, 1.0), ("a", 0, 2, 1.0)],
        *[("b", 1, 0, 4.0), ("b", 2, 0, -2.0)],
    ],
    "documents": [(1, "to be\nto be", "é"), (2, "be", ""), (3, None, None)],
}

EXPECTED = {
    traffic.hourly_traffic_bins: [
        (at(10), 1, 3, 2, 150, 1, 15.0),
        (at(11), 1, 1, 0, 300, 1, 30.0),
        (at(23), 2, 1, 0, 1000, 1, None),
        (at(24), None, 1, 1, 7, 1, None),
        (at(24), 9, 1, 0, 1, 1, 5.0),
    ],
    traffic.daily_platform_visitors: [
        ("phone", FIRST, 1, 2),
        ("phone", SECOND, 1, 1),
        ("phone", None, 1, 3),
        ("tv", FIRST, 1, 1),
        ("tv", None, 1, 1),
        ("unknown", FIRST, 1, 1),
        ("unknown", SECOND, 1, 1),
        ("unknown", None, 1, 2),
    ],
    traffic.map_with_session_lookup: [
        ("west", date(2024, 2, 29), 1, 100, 2.5e-7),
        ("west", FIRST, 3, 350, 8.75e-7),
        ("unknown", SECOND, 3, 1008, 1e-6),
    ],
    visits.session_starts_per_hour: [
        (at(10), 1, 1, 1),
        (at(11), 1, 1, 0),
        (at(23), 1, 1, 1),
        (at(24), 1, 1, 0),
    ],
    typed_values.group_by_map_key: [
        (200, [("x", "1"), ("y", "2")], 2, 400),
        (200, [("x", "1")], 2, 3),
        (400, [], 1, 50),
        (404, [], 2, 7),
        (None, [("Null", "Null")], 1, 1000),
    ],
    listings.disk_usage_rollup: [
        ("live", "/a", 4, 3, 35, at(4)),
        ("live", "/a/b", 3, 0, 30, at(3)),
        ("live", "/a/bc", 0, 0, 0, None),
        ("live", "/a/_tmp", 1, 0, 5, at(4)),
        ("backup", "/a", 4, 1, 14, at(9)),
        ("backup", "/a/b", 2, 0, 10, at(9)),
    ],
    listings.backup_copy_plan: [
        ("/a/_tmp", "create", 0),
        ("/a/_tmp/part-00000", "copy", 5),
        ("/a/b/part-00000", "replace", 10),
        ("/a/b/part-r-00003", "copy", 20),
        ("/a/bc", "conflict", 0),
        ("/a/part-000001", "extra", 0),
    ],
    listings.job_output_completeness: [
        ("live", "/a/b", 2, 30, 2, True, False),
        ("backup", "/a/b", 1, 10, 0, True, True),
    ],
    reductions.reduce_top_values: [
        ("k", 1, 30),
        ("k", 2, 9),
        ("k", 3, 9),
        ("K", 1, -1),
    ],
    user_functions.trend_per_key: [("k", 3, 3.0, 1)],
    user_functions.job_with_failing_records: [(0, -1, 2, 4), (1, 2, 1, 4)],
    links.link_triangles: [
        (1, 2, 1),
        (2, 2, 1),
        (3, 3, 1),
        (4, 1, 0),
        (6, 1, 0),
        (7, 1, 0),
    ],
    links.link_components: [
        *((n, 1, 4) for n in (1, 2, 3, 4)),
        (5, 5, 1),
        (6, 6, 2),
        (7, 6, 2),
    ],
    matrices.sparse_matrix_product: [(0, 0, 10.0)],
    text.adjacent_word_counts: [("to", "be", 2), ("be", "to", 1)],
    jobs.export_reduce_import_job: [("k", 52), ("K", -1)],
    jobs.word_count_job: [("to", 2), ("be", 3)],
    jobs.incremental_totals_merge: [("k", 4, 52, "updated"), ("K", 1, -1, "kept")],
    jobs.job_counters: [
        *[
            ("default", "records", 9),
            ("default", "bytes", 1560),
            ("default", "no_cookie", 1),
        ],
        *[
            ("status", "200", 5),
            ("status", "400", 1),
            ("status", "404", 2),
            ("status", "none", 1),
        ],
        *[("cookies", "single", 1), ("cookies", "multiple", 2)],
    ],
    jobs.compare_job_outputs: [(1, size, 0, 1, 3) for size in (50, 100, 300, 1000)],
    sequence_files.sequence_file_export: [
        ("k", 9),
        ("k", 9),
        ("k", 4),
        ("k", 30),
        ("K", -1),
    ],
    sequence_files.sequence_file_export_nested: [
        *[("a", 1, True, 10.0, [("x", "1"), ("y", "2")])] * 2,
        ("a", 2, False, nan, []),
        ("a", 3, True, 30.0, [("y", "0"), ("x", "1"), ("y", "2")]),
        ("-", 4, False, 20.0, []),
        ("a", 7, True, 5.0, [("x", "1")]),
        ("c", 8, True, 1.0, [("x", "1")]),
    ],
    formats.export_by_format: [
        (extension, *row)
        for extension in ("csv", "tsv", "json", "xml", "parquet", "orc")
        for row in TABLES["count_pairs"]
    ],
    sequence_files.encode_typed_pairs: [
        *(("07000000016b", f"03000000{value}") for value in ("09", "09", "04", "1e")),
        ("07000000016b", "07000000044e756c6c"),
        ("07000000014b", "03ffffffff"),
        ("07000000044e756c6c", "0300000005"),
    ],
    reductions.group_values_to_list: [
        *[(1, [2], 1), (2, [1, 3], 2), (3, [1, 3], 2)],
        *[(4, [3], 1), (5, [None], 1), (6, [7], 1)],
    ],
    formats.binary_file_import: [("/user/u/x.bin", 0, 1), ("/user/u/x.bin", 255, 2)],
    formats.text_export_copy_import: [(1, "to be\nto be", 11), (2, "be", 2)],
    formats.large_csv_export_import: [
        (1, "é", "to be\nto be", 1, 0),
        (2, "", "be", 2, 21),
        (3, None, None, 3, 31),
    ],
    file_calls.collect_job_outputs: [
        ("/user/u/out-0/part-r-00000", "/collected/u/out-0/part-r-00000", 3)
    ],
    ordered.reduce_ordered_values: [
        *[(1, "a", 1, 0), (2, "a", 2, 0), (3, "a", 3, 0), (7, "a", 4, 0)],
        *[(5, "b", 1, 0), (6, "b", 2, 0)],
    ],
    visits.latest_error_before_hit: [
        *((hit_id, None, None, None) for hit_id in (1, 2, 4, 5, 6, 8)),
        *((hit_id, 2, at(10, 30), 404) for hit_id in (3, 7)),
    ],
    streams.stream_key_totals: [("k", 4, 52, date(2024, 3, 5)), ("K", 1, -1, FIRST)],
    streams.stream_latest_hit_upsert: [
        ("a", at(10), at(24, 20), 7, 1, "PHONE"),
        ("b", at(23, 45), at(24, 10), 6, 1, None),
    ],
    streams.stream_export_pairs: [
        (hit_id, date(2024, 3, 3), size)
        for hit_id, size in enumerate([100, 0, 300, 50, 1000, 7, 1, 2], start=1)
    ],
}


def make_arrival(hit_id, cookie, event_time, logged_at, status, size):
    return hit_id, cookie, event_time, logged_at, 1, 1, None, status, size, None, None


# Hit 3 arrives too late for windowed aggregation but still merges two sessions. Hit 4 arrives
# exactly at the window lateness limit and exceeds the session gap by one second. Hit 5 exceeds
# the session lateness limit by one second.
ARRIVALS = [
    *[make_arrival(1, "a", at(10), at(10, 1), 200, 100)] * 2,
    make_arrival(2, "a", at(11), at(11), 500, None),
    make_arrival(3, "a", at(10, 30), at(30), 200, 7),
    make_arrival(4, "a", at(11, 30, 1), at(12, 30, 1), 200, 5),
    make_arrival(5, "b", at(10), at(34, 0, 1), 200, 9),
]

EXPECTED_STREAMING_RESULTS = {
    streams.stream_visitor_sessions: [
        ("a", at(10), at(11), 3),
        ("a", at(11, 30, 1), at(11, 30, 1), 1),
    ],
    streams.stream_windowed_traffic: [
        *((at(9, minute), 1, 0, 100) for minute in (15, 30, 45, 60)),
        *((at(10, minute), 1, 1, 0) for minute in (15, 30)),
        *((at(10, minute), 2, 1, 5) for minute in (45, 60)),
        *((at(11, minute), 1, 0, 5) for minute in (15, 30)),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, tables, job):
    assert_same_rows(job(spark, tables), EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED_STREAMING_RESULTS)
def test_streaming_job_handles_late_events(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, web_hits=ARRIVALS)
    assert_same_rows(job(spark, data_dir), EXPECTED_STREAMING_RESULTS[job])
