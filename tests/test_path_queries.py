"""Tests for mixed-type variants against a reference decoder. Malformed values are synthetic."""

import random
from collections import Counter
from math import inf, nan

import pyarrow as pa
import pytest

from kvflow import as_variants, find_by_path
from kvflow.formats.cells import CELL_TYPE
from kvflow.plans import typed_values
from kvflow.session import create_local_df
from tests.support.naive_files import Map, decode, encode
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    write_tables,
)

# Each path step is either a list index, written as [index], or a bare map key.
STEPS_BY_QUERY = {
    "key": [],
    "key[0]": [[0]],
    "key{1}": [1],
    "value[0][1]": [[0], [1]],
    "value{drutrel}": ["drutrel"],
    "value[0]{drutrel}": [[0], "drutrel"],
}
SCALARS = [1, 1, 1.0, "1", True, False, b"1\xff", "drutrel", "drutrel", ""]
SCALARS += [-0.0, nan, inf, 2**62 + 1]


def generate_random_values(count, damaged_share=0.0):
    rng = random.Random(count)

    def generate_value(depth):
        elements = [
            generate_value(depth - 1)
            for _ in range(rng.choice([0, 2, 2, 4]) if depth else 0)
        ]
        lengths = len(elements).to_bytes(4), (len(elements) // 2).to_bytes(4)
        frames = [
            (b"\x08" + lengths[0], b""),
            (b"\x09", b"\xff"),
            (b"\x0a" + lengths[1], b""),
        ]
        scalar = rng.choice(
            [*map(encode, SCALARS), b"\x01\x01", b"\x05\x3d\xcc\xcc\xcd"]
        )
        return (
            scalar
            if rng.random() < 0.45
            else b"".join(elements).join(rng.choice(frames))
        )

    def corrupt(stored):
        offset = rng.randrange(len(stored))
        return (
            stored[:offset]
            + rng.choice([b"", b"\xff", b"\x09", b"\x00\x00"])
            + stored[offset + 1 :]
        )

    values = [generate_value(3) for _ in range(count)]
    return [
        corrupt(stored) if rng.random() < damaged_share else stored for stored in values
    ]


def decoded(stored):
    try:
        return decode(stored)
    except ValueError:
        return None


def follow(value, steps):
    for step in steps:
        if isinstance(step, list):
            matches = value[step[0] :][:1] if isinstance(value, list) else []
        else:
            entries = value.entries if isinstance(value, Map) else []
            matches = [
                item for key, item in entries if type(key) is type(step) and key == step
            ]
        value = matches[-1] if matches else None
    return value


def expected_match_columns(value):
    if isinstance(value, (list, Map)):
        is_map = isinstance(value, Map)
        return (
            "map" if is_map else "list",
            len(value.entries if is_map else value),
            None,
            None,
        )
    if isinstance(value, float):
        return "real", None, value + 0.0 if value == value else nan, None
    if isinstance(value, int):
        return (
            "boolean" if isinstance(value, bool) else "integer",
            int(value),
            None,
            None,
        )
    is_text = isinstance(value, str)
    return (
        "string" if is_text else "bytes",
        None,
        None,
        value if is_text else value.hex(),
    )


def assert_job_matches_brute_force(spark, data_dir):
    match_counts = Counter()
    for _, _, *encoded_pair in read_table_rows(data_dir, "typed_pairs"):
        key, value = map(decoded, encoded_pair)
        for query, steps in (
            STEPS_BY_QUERY.items() if key is not None and value is not None else ()
        ):
            if (
                matched := follow(key if query.startswith("key") else value, steps)
            ) is not None:
                match_counts[query, *expected_match_columns(matched)] += 1
    expected = [(*columns, count) for columns, count in match_counts.items()]
    assert_same_rows(
        typed_values.query_typed_values_by_path(spark, data_dir), expected, tolerance=0
    )


def test_path_query_job_matches_brute_force(spark, data_dir):
    assert_job_matches_brute_force(spark, data_dir)


@pytest.mark.parametrize("count", [0, 6000])
def test_random_nested_values(spark, tmp_path, count):
    values = generate_random_values(count, damaged_share=0.1)
    records = [
        (n, "any", *encoded_pair)
        for n, encoded_pair in enumerate(zip(values, reversed(values)))
    ]
    assert_job_matches_brute_force(spark, write_tables(tmp_path, typed_pairs=records))


def test_mixed_type_map_keys_and_deeply_nested_values(spark):
    entries = Map(
        [(1, "a"), (1.0, "b"), ("1", "c"), (True, "d"), ("x}[0]", "e"), (1, "f")]
    )
    deeply_nested = b"\x09" * 5000 + b"\xff" * 5000
    df = create_local_df(
        spark, [(7, encode(entries), deeply_nested)], "id int, key binary, value binary"
    )
    paths = ["key{1}", "key{1.0}", 'key{"1"}', "key{true}", 'key{"x}[0]"}']
    matches_df = find_by_path(
        df, [*paths, "key[0]", "key{keys}", "value{0}", "value[0]"]
    )
    expected = [
        (7, path, "string", None, None, text) for path, text in zip(paths, "fbcde")
    ]
    assert_same_rows(matches_df, [*expected, (7, "value[0]", "list", 1, None, None)])
    with pytest.raises(Exception, match="more than 200 levels"):
        as_variants(df).collect()
    with pytest.raises(ValueError, match="not a path"):
        find_by_path(df, ["key.name"])


def test_variants_work_with_builtin_spark_functions(spark):
    values = [(encode([1, "é", Map([(2.5, [True])])]),), (b"\x03",), (None,)]
    variants_df = as_variants(create_local_df(spark, values, "value binary"), ["value"])
    expected_json = '[1,"é",{"keys":[2.5],"values":[[true]]}]'
    assert collect_rows(variants_df.selectExpr("to_json(value)")) == [
        (expected_json,),
        (None,),
        (None,),
    ]
