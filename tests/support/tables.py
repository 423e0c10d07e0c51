"""Helpers for building small test tables and comparing results regardless of row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_BYTES = pa.binary()

COLUMNS = {
    "count_pairs": {"pair_key": _TEXT, "pair_value": _LONG, "load_day": pa.date32()},
    "seq_files": {"file_path": _TEXT, "modified_at": _TIME, "file_bytes": _BYTES},
    "sweep_files": {"file_path": _TEXT, "modified_at": _TIME, "file_bytes": _BYTES},
    "typed_pairs": {
        "record_id": _LONG,
        "dataset_name": _TEXT,
        "key_bytes": _BYTES,
        "value_bytes": _BYTES,
    },
    "dfs_files": {
        "file_path": _TEXT,
        "kind": _TEXT,
        "modified_at": _TIME,
        "file_bytes": _BYTES,
    },
    "backup_files": {
        "file_path": _TEXT,
        "kind": _TEXT,
        "modified_at": _TIME,
        "file_bytes": _BYTES,
    },
    "dfs_calls": {
        "call_id": _LONG,
        "user_name": _TEXT,
        "verb": _TEXT,
        "source_paths": pa.list_(_TEXT),
        "name_forms": pa.list_(_TEXT),
        "target_path": _TEXT,
    },
    "dfs_listing": {
        "file_path": _TEXT,
        "cluster_name": _TEXT,
        "kind": _TEXT,
        "byte_count": _LONG,
        "modified_at": _TIME,
    },
    "web_hits": {
        "hit_id": _LONG,
        "cookie": _TEXT,
        "hit_time": _TIME,
        "logged_at": _TIME,
        "site_id": _LONG,
        "page_id": _LONG,
        "platform": _TEXT,
        "http_status": pa.int32(),
        "bytes_sent": _LONG,
        "load_ms": pa.float64(),
        "params": pa.list_(pa.struct({"param_name": _TEXT, "param_value": _TEXT})),
    },
    "edge_sites": {
        "site_id": _LONG,
        "site_name": _TEXT,
        "zone_name": _TEXT,
        "utc_offset_minutes": pa.int16(),
        "price_per_gb": pa.decimal128(8, 4),
    },
    "page_links": {"from_page": _LONG, "to_page": _LONG},
    "matrix_cells": {
        "matrix_name": _TEXT,
        "row_id": _LONG,
        "col_id": _LONG,
        "cell_value": pa.float64(),
    },
    "sample_vectors": {
        "sample_id": _LONG,
        "features": pa.list_(pa.float32()),
        "gain": pa.decimal128(6, 2),
        "response": pa.float64(),
        "outcome": pa.int32(),
    },
    "documents": {"doc_id": _LONG, "text": _TEXT, "source": _TEXT},
}


def write_tables(folder, **tables) -> str:
    """Write lists of tuples as Parquet tables and return the output directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        columns = pa.array(rows, pa.struct(COLUMNS[name])).flatten()
        pq.write_table(
            pa.table(columns, names=list(COLUMNS[name])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir, name) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(COLUMNS[name]))
    )


def collect_rows(table) -> list[tuple]:
    """Collect the rows of a DataFrame, Arrow table or iterable, converting structs to tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(map(_normalize_value, row)) for row in table]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, tuple(map(_sort_key, value))
    if value is None or value != value:
        return (0 if value is None else 1,)
    return 2, value


def _is_close(actual, expected, tolerance) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        same_length = len(actual) == len(expected)
        return same_length and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert got == want or _is_close(
            got, want, tolerance
        ), f"{got!r:.300} != {want!r:.300}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, sql, data_dir):
    """Assert that column names, scalar types and rows match DuckDB's result for ``sql``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for got, want in zip(actual.schema, expected.schema):
        assert pa.types.is_nested(got.type) or got.type == want.type, f"{got} != {want}"
    assert_same_rows(actual, expected)
