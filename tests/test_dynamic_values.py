"""Test decoding, normalization and type inference of schemaless values against recursive oracles."""

import math
from collections import Counter

import pyarrow as pa
from kvflow.operators.dynamic_values import (
    explode_nodes,
    export_typed_pairs,
    normalize_values,
)
from kvflow.plans import typed_values, user_functions
from tests.support.naive_files import Map, decode, encode
from tests.support.stored_files import group_values_by_key
from tests.support.tables import assert_same_rows, collect_rows, read_table_rows

TYPE_NAMES = {
    bytes: "bytes",
    bool: "boolean",
    int: "integer",
    float: "real",
    str: "string",
}
TYPE_NAMES |= {list: "list", Map: "map", type(None): "malformed"}


def decoded(data):
    try:
        return decode(data)
    except ValueError:
        return None


def children(value):
    if isinstance(value, Map):
        return [part for entry in value.entries for part in entry]
    return value if isinstance(value, list) else []


def nodes(value, path="$"):
    yield path, value
    for index, child in enumerate(children(value)):
        yield from nodes(child, f"{path}.{index}")


def test_every_node_becomes_a_row(spark, data_dir):
    def to_columns(node):
        length = (
            len(getattr(node, "entries", node))
            if isinstance(node, (Map, list))
            else None
        )
        return (
            TYPE_NAMES[type(node)],
            int(node) if isinstance(node, int) else length,
            node if isinstance(node, float) else None,
            (
                node.hex()
                if isinstance(node, bytes)
                else node if isinstance(node, str) else None
            ),
        )

    expected = [
        (record_id, side, path, *to_columns(node))
        for record_id, _, key, value in read_table_rows(data_dir, "typed_pairs")
        for side, data in [("key", key), ("value", value)]
        for path, node in nodes(decoded(data))
    ]
    assert_same_rows(typed_values.decode_typed_values(spark, data_dir), expected, 0)


def test_normalizes_values(spark, data_dir):
    def normalize(value):
        if isinstance(value, Map):
            entries = {
                encode(normalize(k)): (normalize(k), normalize(v))
                for k, v in value.entries
            }
            return Map([entries[key] for key in sorted(entries)])
        return (
            (list(map(normalize, value)) or Map([]))
            if isinstance(value, list)
            else value
        )

    def expected_result(value):
        if value is None:
            return "malformed", None
        for _, node in nodes(value):
            if isinstance(node, bytes) or (
                isinstance(node, float) and not math.isfinite(node)
            ):
                return "unsupported", None
        return "ok", encode(normalize(value)).hex()

    expected = [
        (row[0], *expected_result(decoded(row[3])))
        for row in read_table_rows(data_dir, "typed_pairs")
    ]
    assert_same_rows(typed_values.normalize_typed_values(spark, data_dir), expected)


def test_infers_types_per_dataset(spark, data_dir):
    def infer_common_type(values):
        type_names = {TYPE_NAMES[type(value)] for value in values}
        if type_names == {"integer", "real"}:
            return "real"
        if type_names == {"list", "map"} and not any(
            isinstance(v, Map) and v.entries for v in values
        ):
            return "list"
        return "mixed" if len(type_names) > 1 else next(iter(type_names), None)

    datasets = group_values_by_key(
        (name, (decoded(key), decoded(value)))
        for _, name, key, value in read_table_rows(data_dir, "typed_pairs")
    )
    expected = []
    for name, records in datasets.items():
        valid_records = [record for record in records if None not in record]
        keys, values = [key for key, _ in valid_records], [
            value for _, value in valid_records
        ]
        item_slice = {"list": slice(None), "map": slice(1, None, 2)}.get(
            infer_common_type(values), slice(0)
        )
        items = [item for value in values for item in children(value)[item_slice]]
        expected.append(
            (
                name,
                len(records),
                len(records) - len(valid_records),
                *map(infer_common_type, (keys, values, items)),
            )
        )
    assert_same_rows(typed_values.infer_pair_types(spark, data_dir), expected)


def test_supports_nesting_beyond_python_recursion_limit(spark):
    nested_value = encode([0])[:5] * 3000 + encode(7)
    values_df = spark.createDataFrame([(nested_value,)], "stored binary")
    assert explode_nodes(values_df, "stored").count() == 3001
    assert collect_rows(normalize_values(values_df, "stored")) == [("ok", nested_value)]


def test_mixed_type_job(spark, data_dir):
    def canonicalize(value):
        if isinstance(value, Map):
            entries = {
                encode(canonicalize(k)): (canonicalize(k), canonicalize(v))
                for k, v in value.entries
            }
            return Map([entries[key] for key in sorted(entries)])
        if isinstance(value, float):
            return math.nan if math.isnan(value) else value + 0.0
        return (
            (list(map(canonicalize, value)) or Map([]))
            if isinstance(value, list)
            else value
        )

    records = [
        tuple(map(decoded, row[2:])) for row in read_table_rows(data_dir, "typed_pairs")
    ]
    records = [
        tuple(encode(canonicalize(side)).hex() for side in r)
        for r in records
        if None not in r
    ]
    counts = Counter((key, int(value[:2], 16)) for key, value in records)
    rows = collect_rows(user_functions.mixed_type_job(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*group, n) for group, n in counts.items()]
    )
    assert {(key, example) for key, _, _, example in rows} <= set(records)
    assert all(tag == int(example[:2], 16) for _, tag, _, example in rows)


def test_malformed_records_are_quarantined_intact(spark, tmp_path):
    rows = [
        (1, encode(1), encode([2])),
        (2, encode(1), b"\x07\0\0\0\x01\xff"),
        (3, None, b""),
    ]
    df = spark.createDataFrame(rows, "id long, k binary, v binary")
    export_typed_pairs(df, "k", "v", tmp_path / "out", set_aside=tmp_path / "bad")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/bad"), rows[1:])
