"""Small versions of all test tables, populated with edge cases.

All data is synthetic, including the logs and the deliberately corrupted files.
"""

import gzip
import posixpath
import random
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle
from math import inf, nan

from tests.support import naive_files as files
from tests.support.naive_files import Map, encode

# DST starts on this day in the test time zone: clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 10, 1, 30)

EDGE_CASE_KEYS = [
    *[
        "",
        " ",
        "a",
        "A",
        "a ",
        " a",
        "Null",
        "null",
        "007",
        "1.0",
        "#x",
        "\\",
        'q"u,o\\"te',
    ],
    *[
        "tab\t",
        "two\nlines",
        "cr\r\nlf",
        "<a&b>]]>",
        "\u00e9",
        "e\u0301",
        "\U0001f537",
        "\uff5a",
    ],
    "long " * 900,
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "count_pairs": _make_count_pairs(rng),
        "sweep_files": _make_sweep_files(),
        "backup_files": _make_backup_files(),
        "seq_files": _make_seq_files(rng),
        "typed_pairs": _make_typed_pairs(),
        "dfs_files": _make_dfs_files(),
        "dfs_calls": _make_dfs_calls(rng),
        "dfs_listing": _make_dfs_listing(),
        "web_hits": _make_web_hits(rng),
        "edge_sites": [
            (1, "one", "east", 345, Decimal("0.0875")),
            (2, "two", None, -600, Decimal("9999.9999")),
            (3, "three", "east", None, None),
        ],
        "page_links": _make_page_links(rng),
        "matrix_cells": _make_matrix_cells(rng),
        "sample_vectors": _make_sample_vectors(rng),
        "documents": list(zip(range(5, -99, -1), _TEXTS, cycle([None, "", 'a,"b"']))),
    }


_TEXTS = [
    *[None, "", " \t\r\n", "one", "the cat the cat the", "the cat the cat the"],
    *[
        " The\tcat,\r\nthe  cat\n",
        "no\u00a0break\x0bhere \u2028 \u00e9 e\u0301 \U0001f537",
    ],
    *['"', 'x"\n9,"site","looks like a record"\r\n\\"\r'],
    " ".join(f"the w{n % 7}" for n in range(300)),
]


def _make_count_pairs(rng):
    values = [None, 0, 1, 9, 9, -1, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1]
    rows = [
        (
            rng.choice([*EDGE_CASE_KEYS, None, *["hot"] * 11]),
            rng.choice(values),
            date(2024, 3, day),
        )
        for day in (1, 2, 3)
        for _ in range(70)
    ]
    return rows + [
        ("only null", None, date(2024, 3, 9)),
        ("only old", 5, date(2024, 3, 1)),
        ("only new", 0, date(2024, 3, 3)),
    ]


def _make_seq_files(rng):
    def make_counts(num_records):
        values = [1, -5, 70, 0, 2**40]
        return [
            (rng.choice([*EDGE_CASE_KEYS, *["hot"] * 9]), rng.choice(values))
            for _ in range(num_records)
        ]

    valid_file = files.build_sequence_file(make_counts(9))
    block_file = files.build_sequence_file(make_counts(9), "block")
    profile_key = b"\x09" + encode("t") + b"\x01\xfe\xff"
    tags = Map([("z", 1), ("\U0001f537", 2), ("\uff5a", 3), ("z", 4)])
    float32_prefix = (
        b"\x08" + files.pack_int32(4) + b"\x02\x07\x05" + struct.pack(">f", 0.1)
    )
    legacy_records = [
        (files.sized(key.encode()), value) for key, value in make_counts(8)
    ]
    contents = {
        "counts/2024-02-29/a b+c/part-r-00000": files.build_sequence_file(
            make_counts(20), "record"
        ),
        "counts/2024-02-29/a b+c/part-r-00001": files.build_sequence_file(
            make_counts(7), "block", files.GZIP
        ),
        "counts/2024-02-29/a b+c/_SUCCESS": b"",
        "counts/2024-02-29/a b+c/.part-r-00000.crc": b"crc",
        "counts/2024-02-29/a b+c/_temporary/part-r-00002": valid_file,
        "counts/2024-02-29/a b+c/deeper/part-r-00003": valid_file,
        "counts/2024-02-29/007/part-r-00000": files.build_file_from_encoded(
            [(encode("byte"), b"\x01\x80")]
        ),
        "counts/2024-03-01/[x]%41/part-r-00000": files.build_sequence_file(
            make_counts(11), "block", files.BZIP2
        ),
        "counts/2024-03-01/[x]%41/part-r-00001": files.build_sequence_file([]),
        "counts/2024-03-03/feed/part-r-00000": files.build_sequence_file(
            make_counts(5), "record", files.BZIP2
        ),
        "counts/2024-03-03/README": b"not inside a feed folder",
        "counts/2024-03-04/feed/part-r-00000": files.build_sequence_file([], "block"),
        "profiles/d/f/part-r-00000": files.build_sequence_file(
            [(["t", 1], [True, nan, [3, 3, 2**40], tags])] * 2
        ),
        "profiles/d/f/part-r-00001": files.build_file_from_encoded(
            [(profile_key, float32_prefix + encode(Map([])) * 2)]
        ),
        "legacy/d/f/part-r-00000": files.build_file_from_cells(
            [(key, struct.pack(">q", n)) for key, n in legacy_records],
            "block",
            classes=(files.TEXT_WRITABLE, files.LONG_WRITABLE),
        ),
        "legacy/d/f/part-r-00001": files.build_file_from_cells(
            [(key, files.pack_int32(-3)) for key, _ in legacy_records],
            classes=(files.TEXT_WRITABLE, files.INT_WRITABLE),
        ),
        "inbox/good.seq": valid_file,
        "inbox/same.seq": valid_file,
        "inbox/_hidden.seq": valid_file,
        "inbox/below/good.seq": valid_file,
        "inbox/no records.seq": files.build_sequence_file([]),
        "inbox/empty.seq": b"",
        "inbox/text.seq": b"hot\t1\n",
        "inbox/cut header.seq": valid_file[:120],
        "inbox/cut.seq": valid_file[:-1],
        "inbox/cut block.seq": block_file[:-2],
        "inbox/zeroed block.seq": block_file[:-3] + bytes(3),
        "inbox/zero tail.seq": valid_file + bytes(16),
        "inbox/snappy.seq": files.build_sequence_file(
            make_counts(2), "record", "org.example.SnappyCodec"
        ),
        "inbox/plain.seq": files.build_file_from_cells(
            [], classes=(files.TEXT_WRITABLE, files.TYPED_BYTES_WRITABLE)
        ),
        "inbox/bad tag.seq": files.build_file_from_encoded(
            [(encode("a"), b"\x32\x00")]
        ),
        "inbox/real at the end.seq": files.build_sequence_file(
            [*make_counts(7), ("a", 1.0)]
        ),
        "inbox/boolean.seq": files.build_sequence_file([("a", True)]),
        "inboxes/elsewhere.seq": valid_file,
    }
    return [
        (f"/data/{path}", START + timedelta(hours=rng.randrange(99)), content)
        for path, content in contents.items()
    ]


def _make_typed_pairs():
    int_one = encode(1)
    long_one = b"\x04" + (1).to_bytes(8)
    malformed = [
        b"",
        b"\x03\x00",
        b"\x0b",
        b"\xff",
        int_one + b"\x00",
        b"\x07\xff\xff\xff\xff",
    ]
    malformed += [
        b"\x07\x00\x00\x00\x01\xc3",
        b"\x09" + int_one,
        b"\x08\xff\xff\xff\xff",
    ]
    malformed += [
        b"\x07\x00\x00\x00\x03\xed\xa0\x80",
        b"\x0a\x00\x00\x00\x01" + int_one,
    ]
    datasets = {
        "integers": [
            int_one,
            long_one,
            b"\x01\x01",
            encode(-1),
            encode(2**31),
            int_one,
        ],
        "numbers": [
            int_one,
            encode(-0.0),
            b"\x05" + struct.pack(">f", 0.1),
            encode(nan),
            encode(-inf),
        ],
        "lists": [
            encode([1, 2.5]),
            encode(Map([])),
            b"\x09" + long_one + b"\xff",
            encode([]),
        ],
        "empty lists": [encode([]), b"\x09\xff"],
        "maps": [encode(Map([("b", [[]]), ("a", []), ("b", [2])])), encode(Map([]))],
        "equal keys": [
            b"\x0a"
            + files.pack_int32(2)
            + long_one
            + encode("x")
            + int_one
            + b"\x02\x05"
        ],
        "lost nan": [encode(Map([(1, nan), (1, 2)]))],
        "mixed": [
            encode([1]),
            encode(Map([(1, 1)])),
            encode("1"),
            encode([b"\x00\xff"]),
        ],
        "flags": [encode(True), b"\x02\x00"],
        "broken": malformed,
    }
    records = [
        (name, value, value) for name, values in datasets.items() for value in values
    ]
    records += [
        ("flags", malformed[1], encode("ignored")),
        ("integers", int_one, encode(7)),
    ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


_LOG_CONTENT = (
    b"#fields\n1710037800 192.0.2.1 GET /a+b%20c 200 -\r\n\n0 x y z 007 000123\n"
    b"1 a b c 200 5 extra\n12345678901 a b c 200 5\n1  b c 200 5\n 1 a b c 200 5\n \n"
    b"9999999999 a\rb \t \xc3\xa9 404 999999999999999999"
)

_HOME_FILES = {
    "ann/.lock": b"12345",
    "ann/tables/a b+c.csv": b'"x\r\ny",1,2.5\r\n\r\n"q""z, \\",,\r\n"",3,\r\n007,-4,1\r\n hot ,5,',
    "ann/tables/_hidden.CSV": b"hot,2,0.5\n#hash,1,\n,,\nnull,1,\n",
    "ann/tables/empty.csv": None,
    "ann/tables/t%41[1].tsv": b'"open\t1\t\r\n\t\t\n\n a\\\t-2\t0.5',
    "ann/tables/.t.json": (
        b'{"term": "", "amount": 1}\r\n\n{"term": "\\u00e9\\n"}\n{"term": "1.0"}\n{}'
    ),
    "ann/tables/t.XML": (
        b'<?xml version="1.0"?>\n<rows><row><term> a&amp;b </term><amount>3</amount></row>\r\n'
        b"<row><term/><amount></amount></row><row><term>007</term></row></rows>"
    ),
    "ann/tables/notes.md": b"not a table",
    "ann/tables/old/deeper.csv": b"deeper,1,1\n",
    "ann/uploads/bad.csv": (
        b"term,amount,ratio\nshort,1\nlong,1,2,\nplus,+1,\nspace, 1,\nexp,1,1e3\ndot,1,1.\n \n"
        b"big,9223372036854775808,\nfits,-9223372036854775808,-0.0\nreal,2.5,1\n"
    ),
    "ann/uploads/.old/v+ %2F.csv": b"below hidden,1,\n",
    "ann/notes/plain.txt": b"\xef\xbb\xbf a\r\nb\n",
    "ann/notes/.invalid.TXT": b"\xff\xf0\x9f\x94\xb7\xe2\x82 \xed\xa0\x80",
    "ann/notes/empty.txt": b"",
    "ann/logs/one.log": _LOG_CONTENT,
    "ann/logs/_two.log.gz": gzip.compress(_LOG_CONTENT),
    "ann/logs/three.log.gz": gzip.compress(_LOG_CONTENT),
    "ann/logs/upper.LOG": _LOG_CONTENT,
    "ann/out-0/_SUCCESS": b"",
    "ann/out-0/_logs/history": b"log",
    "ann/out-0/part-r-00000": b"12",
    "ann/out-0/part-r-00001": b"345",
    "bo/tables/t.json": b'{"term": "hot", "amount": null, "ratio": 1}\n',
    "bo/tables/12:30.csv": b"colon,1,2\n",
    "bo/tables/year=2024/below.csv": b"below,3,4\n",
    "bo/tables/folder.csv/inside.csv": b"inside,5,6\n",
    "bo/at 12:00/2024-03-01T12:00.log": _LOG_CONTENT,
    "bo/q?/{a,b}/x.BIN": bytes(range(256)) + b"\xff\x00",
    "bo/qq/empty.bin": None,
}
_EMPTY_FOLDERS = ["ann/scratch", "bo/folder.txt", "bo/tables/folder.csv"]


def _make_dfs_files():
    directories = {f"/user/{path}" for path in _EMPTY_FOLDERS}
    for path in [*directories, *(f"/user/{path}" for path in _HOME_FILES)]:
        while (path := posixpath.dirname(path)) != "/":
            directories.add(path)
    entries = [(path, "directory", None) for path in sorted(directories)]
    entries += [
        (f"/user/{path}", "file", content) for path, content in _HOME_FILES.items()
    ]
    return [
        (path, kind, START + timedelta(minutes=3 * index, milliseconds=index), content)
        for index, (path, kind, content) in enumerate(entries)
    ]


def _make_dfs_calls(rng):
    paths = [
        None,
        "",
        ".",
        "..",
        "/",
        "../../../..",
        "gone",
        "TABLES",
        "tables/",
        ".lock",
        "out-0",
    ]
    paths += [
        ".lock/below",
        "scratch",
        "hdfs://host:8020/user/ann//out-0/./_logs",
        "../bo/q?",
    ]
    paths += [
        "out-0/_logs/history",
        "tables/t%41[1].tsv",
        "gone/../notes",
        "x" * 300,
        "file:///user",
    ]
    globs = [
        "*",
        "*/*",
        "out-*/",
        "/user/*/t*s",
        "../bo/q?/*",
        "*/_logs",
        "*/*/*",
        "tables/*.csv",
    ]
    globs += ["gone*", "*/..", "/*", "out-*/part-*"]
    name_filters = [
        None,
        [],
        [None],
        ["*"],
        ["*.csv", None],
        ["_*", "*%*"],
        ["?", "*[1]*"],
        ["*+*", "*"],
    ]
    targets = [*paths, "new/deeper/name", "tables/old/new", "../bo"]

    calls = [
        ("stat", None, None, None),
        ("stat", [], None, None),
        ("stat", paths, None, None),
    ]
    calls += [
        ("list", sources, patterns, None)
        for sources in (None, [])
        for patterns in name_filters
    ]
    calls += [
        ("list", [*paths, *globs, "tables", "*"], patterns, None)
        for patterns in name_filters
    ]
    calls += [
        ("copy", [source], None, target)
        for source in paths
        for target in rng.sample(targets, 8)
    ]
    calls += [
        (operation, sources, None, "new")
        for operation in ("copy", "job")
        for sources in (None, [])
    ]
    calls += [("job", [source, "out-0"], None, "new") for source in paths + globs]
    calls += [("job", ["out-0"], None, target) for target in targets]
    rows = [(call_id, "ann", *call) for call_id, call in enumerate(calls)]
    return rows + [(-1, "nobody", "list", None, None, None)]


def _make_dfs_listing():
    later = START + timedelta(milliseconds=1)
    shared = [("/", "directory", 0), ("/s", "directory", 0), ("/s/a", "directory", 0)]
    shared += [
        ("/s/ab", "directory", 0),
        ("/s/ab/part-00002", "file", 5),
        ("/_SUCCESS", "file", 1),
    ]
    shared += [("/s/a/_SUCCESS", "file", 0), ("/s/a/part-00000", "file", 2)]
    shared += [("/s/a/part-r-00000", "file", 3), ("/s/a/part-000001", "file", 4)]
    shared += [
        ("/s/a/_tmp/part-00001", "file", 9),
        ("/s/un listed/\u00e9/part-r-00000", "file", 7),
    ]
    shared += [("/s/ab/part-00000", "directory", 0), ("/s/ab/part-00001\n", "file", 1)]
    rows = [
        (path, cluster, kind, size, START)
        for path, kind, size in shared
        for cluster in ("live", "backup")
    ]
    return (
        rows
        + rows[::3]
        + [
            ("/s/new", "live", "file", 4, later),
            ("/s/new", "third", "file", 4, later),
            ("/s/new folder", "live", "directory", 0, START),
            ("/s/extra", "backup", "file", 4, START),
            ("/s/clash", "live", "file", 4, START),
            ("/s/clash", "backup", "directory", 0, START),
            ("/s/stale", "live", "file", 4, later),
            ("/s/stale", "backup", "file", 4, START),
            ("/s/newer", "live", "file", 4, START),
            ("/s/newer", "backup", "file", 4, later),
            ("/s/short", "live", "file", 4, START),
            ("/s/short", "backup", "file", 3, later),
        ]
    )


def _make_web_hits(rng):
    hit_gaps = [0, 0, 1, 600, 1799, 1800, 1800.000001, 5000]
    log_delays = [-99999, 0, 1, 1, 1, 1, 1, 3600, 3600.5, 86400, 86401]
    params = [
        None,
        (None, None),
        ("Null", "x"),
        ("a", "1"),
        ("a", "2"),
        ("A", None),
        ("", ""),
    ]
    params += [("\uff5a", "z"), ("\U0001f537", "z")]
    last_seen = {"before 1970": datetime(1969, 12, 31, 22)}
    rows = []
    for hit_id in range(400):
        cookie = rng.choice(
            [None, "", "-", " ", "c", "C", "before 1970", *["robot"] * 4]
        )
        hit_time = last_seen[cookie] = last_seen.get(cookie, START) + timedelta(
            seconds=rng.choice(hit_gaps)
        )
        logged_at = max(
            hit_time + timedelta(seconds=rng.choice(log_delays)), datetime(2024, 1, 1)
        )
        attributes = (
            rng.choice([None, 1, 1, 2, 3, 99]),
            rng.choice([None, 0, 0, 0, *range(14), 500]),
            rng.choice(
                [None, "", "  ", " Phone ", "phone", "\tphone", "\u00c9BOOK", "unknown"]
            ),
            rng.choice([None, 200, 200, 399, 400, 500]),
            rng.choice([None, 0, 1, 1500, 2**33]),
            rng.choice([None, nan, inf, -inf, 0.0, 2.5, 2.5, rng.random()]),
            rng.choice([None, rng.choices(params, k=rng.randrange(5))]),
        )
        rows.append(
            (
                hit_id,
                cookie,
                None if hit_id % 37 == 0 else hit_time,
                logged_at,
                *attributes,
            )
        )
    return rows + rows[::9] + rows[5:6] * 150


def _make_page_links(rng):
    links = [
        (rng.randrange(30), rng.choice([0, 0, rng.randrange(30)])) for _ in range(110)
    ]
    chain = [(page + 1, page) for page in range(40, 45)] + [(40, 3)]
    special_links = [
        (60, 61),
        (61, 62),
        (62, 60),
        (70, 70),
        (80, None),
        (-5, 90),
        (3, 95),
        (3, None),
    ]
    return links + chain + special_links + [(0, page) for page in range(0, 30, 2)]


def _make_matrix_cells(rng):
    values = [None, nan, inf, 0.0, 0.5, 1.0, 2.25, 3.0]
    return [
        (
            name,
            rng.choice([0, rng.randrange(12)]),
            rng.choice([0, 1, rng.randrange(14)]),
            value,
        )
        for name in "aabbc"
        for value in rng.choices(values + [-1.5] * (name == "b"), k=45)
    ]


def _make_sample_vectors(rng):
    rows = []
    for sample_id in range(240):
        features = [
            rng.gauss(sample_id % 4 * (dim % 3), 1 + dim / 4) for dim in range(7)
        ]
        signal = features[0] - 2 * features[3] + rng.gauss(0, 1)
        response = rng.choice([None, nan, inf, *[signal + 5] * 9])
        outcome = rng.choice([None, 2, *[int(signal > 0)] * 9])
        rows.append(
            ([*features, 0.1], rng.choice([None, Decimal("0.10")]), response, outcome)
        )
    invalid_vectors = [
        None,
        [],
        [1.0] * 7,
        [1.0] * 9,
        *([1.0] * 7 + [x] for x in (None, nan, inf)),
    ]
    invalid_vectors.append([inf, -inf] * 4)
    rows += [(features, Decimal("-9999.99"), 1.0, 1) for features in invalid_vectors]
    return [(sample_id, *row) for sample_id, row in enumerate(rows)]


def _make_backup_files():
    """Build a home directory backup with stale, changed, newer, missing, extra and conflicting files."""
    delta, rows = timedelta(milliseconds=1), []
    for index, (path, kind, mtime, content) in enumerate(_make_dfs_files()):
        if path.startswith(("/user/ann/logs", "/user/bo/qq")):
            continue
        zeroed = bytes(len(content or b""))
        variants = [
            (mtime, zeroed),
            (mtime - delta, zeroed),
            (mtime + delta, zeroed),
            (mtime, zeroed + b"+"),
        ]
        rows.append(
            (
                path,
                kind,
                *(variants[index % 4] if kind == "file" else (mtime - delta, None)),
            )
        )
    rows = [row for row in rows if row[0] != "/user/bo/tables/t.json"]
    extra_dirs = ["/user/bo/tables/t.json", "/user/gone", "/user/gone/_empty"]
    extra_files = [
        "/user/ann/logs",
        "/user/bo/tables/t.json/inside",
        "/user/gone/.hidden",
    ]
    rows += [(path, "directory", START, None) for path in extra_dirs]
    return rows + [(path, "file", START, b"left over") for path in extra_files]


def _make_sweep_files():
    def encode_terminated_list(*items):
        return b"\x09" + b"".join(items) + b"\xff"

    noncanonical_nan = bytes.fromhex("06fff8000000000123")
    float32_value = b"\x05" + struct.pack(">f", 1.5)
    settings = [("b", 0.0), ("aa", nan)]
    keys = [
        encode(["m", [1.5, nan, 0.0], Map(settings)]),
        encode_terminated_list(
            encode("m"),
            encode_terminated_list(float32_value, noncanonical_nan, encode(-0.0)),
            encode(Map([("b", 9.0), ("aa", nan), ("b", -0.0)])),
        ),
        encode(["m", [nan, 1.5, 0.0], Map(settings)]),
        encode(["M", [], Map([])]),
        encode(["M", Map([]), Map([])]),
    ]
    scores = [nan, -0.0, nan, -inf, nan, -1.0]
    records = [
        (keys[n % 5], encode([50 - n, scores[n % 6], "log " * n])) for n in range(40)
    ]
    records.append((encode(["only NaN", [], Map([])]), encode([2**40, nan, ""])))
    layouts = [
        (compression, codec)
        for compression in ("record", "block")
        for codec in files.ALL_CODECS
    ]
    contents = {
        "s0/_temporary/part-0": b"junk",
        "s0/_SUCCESS": b"",
        "none/part-0": files.build_sequence_file([]),
    }
    for n, layout in enumerate(layouts):
        contents[f"s{n % 2}/part-{n}"] = files.build_file_from_encoded(
            records[n:], *layout
        )
    return [
        (f"/data/sweeps/{name}", START, content) for name, content in contents.items()
    ]
