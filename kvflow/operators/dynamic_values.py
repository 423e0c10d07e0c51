"""Operators on tables of raw typed bytes, whose values are schemaless and may vary in type by row.

Parsing is vectorized per batch, one nesting level at a time. Only unusually deep nesting falls
back to a Python loop.

User functions in a mixed-type job receive booleans, integers, reals, strings, bytes, lists and
:class:`~kvflow.formats.typed_bytes.StoredMap`, since a dict would conflate the keys ``1``, ``1.0``
and ``True``. They may also emit tuples and dicts. Keys are grouped by their normalized encoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kvflow.formats import cells, typed_bytes, typed_walk
from kvflow.formats.cells import CELL_TYPE
from kvflow.formats.typed_bytes import CLASS_OF_TAG, TYPE_NAMES, StoredMap
from kvflow.formats.typed_columns import read_scalars
from kvflow.formats.typed_levels import MAX_VECTORIZED_DEPTH, normal_forms
from kvflow.functions.types import as_struct_type
from kvflow.operators.steps import MapFunction, Record, ReduceFunction
from kvflow.session import map_batches, materialize, release
from kvflow.sources import filesystem
from kvflow.sources.sequence_sink import write_pairs

_ROWS_PER_BATCH = 20_000

# Type sets are encoded as bitmasks so that Spark can union them with bit_or.
_TYPE_BITS = {
    name: 1 << bit for bit, name in enumerate([*TYPE_NAMES.values(), "empty map"])
}

# A type set resolves to the first entry that contains all of its types.
_MERGED_TYPES = {
    "bytes": ["bytes"],
    "boolean": ["boolean"],
    "integer": ["integer"],
    "real": ["integer", "real"],
    "string": ["string"],
    "map": ["map", "empty map"],
    "list": ["list", "empty map"],
}

_NODE_SCHEMA = (
    "node_path string, type_name string, int_value long, real_value double, text_value string, "
    "bytes_value binary"
)
_NODE_FIELDS = {bool: "int", int: "int", float: "real", str: "text", bytes: "bytes"}

# A batch of output rows: each row's source cell index, and arrays or constants by column name.
_RowBatch = tuple[np.ndarray, dict[str, Any]]


def _filter_well_formed(stored: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return a boolean mask of the well-formed cells, and the cells that it selects."""
    stored = stored.cast(CELL_TYPE).fill_null(b"")
    is_valid = typed_walk.is_well_formed(stored)
    return is_valid, stored.filter(is_valid)


def _replace_column(
    df: DataFrame,
    column: str,
    schema: str,
    parse: Callable[[pa.Array], Iterator[_RowBatch]],
    malformed_row: dict[str, Any],
) -> DataFrame:
    """Replace ``column`` with the columns produced by ``parse``. Omitted fields are null."""
    added_schema = as_struct_type(schema)
    output_schema = StructType([*df.drop(column).schema, *added_schema])
    fields = to_arrow_schema(added_schema)

    def build_batch(
        batch: pa.RecordBatch, row_ids: np.ndarray, columns: dict
    ) -> pa.RecordBatch:
        arrays = [array.take(row_ids) for array in batch.drop_columns(column).columns]
        for field in fields:
            if not isinstance(values := columns.get(field.name), pa.Array):
                values = pa.repeat(values, len(row_ids))
            arrays.append(values.cast(field.type))
        return pa.record_batch(arrays, names=output_schema.names)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_valid, values = _filter_well_formed(batch[column])
            yield build_batch(batch, np.flatnonzero(~is_valid), malformed_row)
            for row_ids, columns in parse(values):
                if len(row_ids):
                    yield build_batch(batch, np.flatnonzero(is_valid)[row_ids], columns)

    return map_batches(df, parse_batches, output_schema)


def _iter_node_batches(stored: pa.Array) -> Iterator[_RowBatch]:
    row_ids = np.arange(len(stored))
    paths = pa.repeat("$", len(stored))
    for _ in range(MAX_VECTORIZED_DEPTH):
        if not len(stored):
            return
        for value_type, (indices, values) in read_scalars(stored).items():
            yield row_ids[indices], _scalar_node(
                value_type, values, paths.take(indices)
            )
        indices, is_map, counts, stored = typed_walk.split_containers(stored)
        names, sizes = pc.if_else(is_map, "map", "list"), pa.array(counts >> is_map)
        yield row_ids[indices], {
            "node_path": paths.take(indices),
            "type_name": names,
            "int_value": sizes,
        }
        parents = np.repeat(indices, counts)
        positions = pa.array(
            np.arange(len(parents)) - parents.searchsorted(parents)
        ).cast(pa.string())
        row_ids = row_ids[parents]
        paths = pc.binary_join_element_wise(paths.take(parents), positions, ".")

    deep_values = zip(
        row_ids, paths.to_pylist(), map(typed_bytes.decode, stored.to_pylist())
    )
    nodes = (
        (row_id, node)
        for row_id, *subtree in deep_values
        for node in _walk_nodes(*subtree)
    )
    while chunk := list(islice(nodes, _ROWS_PER_BATCH)):
        names = {name for _, node in chunk for name in node}
        columns = {
            name: pa.array([node.get(name) for _, node in chunk]) for name in names
        }
        yield np.array([row_id for row_id, _ in chunk]), columns


def _scalar_node(value_type: type, value: Any, path: Any) -> dict:
    return {
        "node_path": path,
        "type_name": TYPE_NAMES[value_type],
        f"{_NODE_FIELDS[value_type]}_value": value,
    }


def _walk_nodes(path: str, value: Any) -> Iterator[dict]:
    """Yield every node of ``value``. Avoids recursion because nesting depth is unbounded."""
    stack = [(path, value)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, list):
            length = len(node) // 2 if isinstance(node, StoredMap) else len(node)
            yield {
                "node_path": path,
                "type_name": TYPE_NAMES[type(node)],
                "int_value": length,
            }
            stack += [
                (f"{path}.{position}", child) for position, child in enumerate(node)
            ]
        else:
            yield _scalar_node(
                type(node), int(node) if isinstance(node, bool) else node, path
            )


def explode_nodes(df: DataFrame, column: str) -> DataFrame:
    """Explode a typed bytes column into one row per node of each value, including containers.

    ``node_path`` is "$" for the root, and each child appends a dot and its position; a map's
    children alternate between keys and values. ``type_name`` determines which of ``int_value``
    (also booleans and container lengths), ``real_value`` and ``text_value`` (also hex-encoded
    bytes) is set. A malformed value produces a single row of type "malformed".
    """
    text_value = F.coalesce("text_value", F.lower(F.hex("bytes_value")))
    malformed_row = {"node_path": "$", "type_name": "malformed"}
    nodes_df = _replace_column(
        df, column, _NODE_SCHEMA, _iter_node_batches, malformed_row
    )
    return nodes_df.withColumn("text_value", text_value).drop("bytes_value")


def _normalize_batch(stored: pa.Array) -> Iterator[_RowBatch]:
    is_supported = np.ones(len(stored), bool)
    for row_ids, columns in _iter_node_batches(stored):
        if "bytes_value" in columns:
            is_supported[row_ids[np.flatnonzero(columns["bytes_value"].is_valid())]] = (
                False
            )
        if "real_value" in columns:
            is_supported[
                row_ids[~np.isfinite(columns["real_value"].fill_null(0.0).to_numpy())]
            ] = False
    yield np.flatnonzero(~is_supported), {"status": "unsupported"}
    normalized = normal_forms(stored.filter(is_supported), for_grouping=False)
    yield np.flatnonzero(is_supported), {"status": "ok", "normal_form": normalized}


def normalize_values(df: DataFrame, column: str) -> DataFrame:
    """Replace a typed bytes column with ``status`` and ``normal_form``, its canonical encoding.

    Integers use 32 bits if they fit and 64 otherwise, reals use 64, and an empty list becomes an
    empty map. Maps are sorted by key, keeping the last entry for duplicate keys. The status is
    "ok", "malformed", or "unsupported" for a value that contains raw bytes, NaN or an infinity.
    """
    schema = "status string, normal_form binary"
    return _replace_column(
        df, column, schema, _normalize_batch, {"status": "malformed"}
    )


def _type_bits(stored: pa.Array) -> np.ndarray:
    bits_by_tag = [
        _TYPE_BITS[TYPE_NAMES[value_type]]
        for _, value_type in sorted(CLASS_OF_TAG.items())
    ]
    bits = np.array(bits_by_tag, np.int32)[typed_walk.read_tags(stored)]
    bits[np.flatnonzero(pc.equal(stored, typed_bytes.encode_map([])))] = _TYPE_BITS[
        "empty map"
    ]
    return bits


def _extract_types(stored: pa.Array) -> pa.StructArray:
    """Return type bitmasks for each value (``own``) and its list items or map values (``items``)."""
    (is_valid, values), (own_bits, item_bits) = _filter_well_formed(stored), np.zeros(
        (2, len(stored)), np.int32
    )
    own_bits[is_valid] = _type_bits(values)
    containers, is_map, counts, members = typed_walk.split_containers(values)
    member_bits = _type_bits(members)
    member_bits[np.flatnonzero(np.repeat(is_map, counts))[::2]] = 0
    np.bitwise_or.at(
        item_bits, np.repeat(np.flatnonzero(is_valid)[containers], counts), member_bits
    )
    return pa.StructArray.from_arrays(
        [pa.array(own_bits, mask=~is_valid), item_bits], ["own", "items"]
    )


def _add_type_columns(
    df: DataFrame, key_col: str, value_col: str, kept: Column | str
) -> DataFrame:
    """Return ``kept`` along with the key and value types. ``own`` is null for malformed cells."""
    input_df = df.select(kept, key_col, value_col).toDF("kept", "key", "value")
    types_schema = as_struct_type("own int, items int")

    def extract_batch_types(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                batch["kept"],
                _extract_types(batch["key"]),
                _extract_types(batch["value"]),
            ]
            yield pa.record_batch(columns, names=batch.schema.names)

    return map_batches(
        input_df,
        extract_batch_types,
        input_df.schema[:1].add("key", types_schema).add("value", types_schema),
    )


def _is_well_formed() -> Column:
    return F.col("key.own").isNotNull() & F.col("value.own").isNotNull()


def _merged_type(type_mask: Column) -> Column:
    merged = F.when(F.coalesce(type_mask, F.lit(0)) == 0, None)
    for name, members in _MERGED_TYPES.items():
        allowed_mask = sum(_TYPE_BITS[member] for member in members)
        merged = merged.when(type_mask.bitwiseAND(~allowed_mask) == 0, name)
    return merged.otherwise("mixed")


def summarize_types(
    df: DataFrame, group_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Return ``records`` and ``malformed`` counts and the types of well-formed records per group.

    ``key_type`` and ``value_type`` merge the top-level types, and ``item_type`` merges the types
    inside lists or maps. Integers and reals merge to "real", lists and empty maps to "list", and
    other combinations to "mixed".
    """

    def aggregate_type(mask_col: str) -> Column:
        return _merged_type(F.bit_or(F.when(_is_well_formed(), F.col(mask_col))))

    value_type = aggregate_type("value.own")
    typed_df = _add_type_columns(df, key_col, value_col, kept=group_col)
    return typed_df.groupBy(F.col("kept").alias(group_col)).agg(
        F.count("*").alias("records"),
        F.count_if(~_is_well_formed()).alias("malformed"),
        aggregate_type("key.own").alias("key_type"),
        value_type.alias("value_type"),
        F.when(value_type.isin("list", "map"), aggregate_type("value.items")).alias(
            "item_type"
        ),
    )


def export_typed_pairs(
    df: DataFrame, key_col: str, value_col: str, path: str, set_aside: str
) -> str:
    """Write two typed bytes columns unchanged as key/value files in the new directory ``path``.

    Rows with a malformed or null key or value are quarantined, with all their columns, in a new
    Parquet table at ``set_aside``.
    """
    spark = df.sparkSession
    filesystem.require_absent(filesystem.qualify(spark, path))
    with filesystem.new_folder(filesystem.qualify(spark, set_aside)) as staging_dir:
        typed_df = materialize(
            _add_type_columns(df, key_col, value_col, kept=F.struct("*"))
        )
        typed_df.where(~_is_well_formed()).select("kept.*").write.mode(
            "append"
        ).parquet(staging_dir)
        valid_df = typed_df.where(_is_well_formed()).select(
            F.col("kept")[key_col], F.col("kept")[value_col]
        )
        output_path = write_pairs(valid_df, path, raw=True)
    release(typed_df)
    return output_path


def extract_list_members(df: DataFrame, column: str) -> DataFrame:
    """Replace a column of well-formed lists with ``members``, their items as typed bytes."""

    def split_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = cells.to_offsets(batch[column].cast(CELL_TYPE))
            starts, counts, _ = typed_walk.locate_members(data, offsets[:-1])
            items = cells.cut(
                data, starts, typed_walk.find_value_ends(data, starts)
            ).cast(pa.binary())
            members = pa.ListArray.from_arrays(cells.sizes_to_offsets(counts), items)
            yield batch.append_column("members", members).drop_columns(column)

    members_field = StructField("members", ArrayType(BinaryType()))
    return map_batches(
        df, split_lists, StructType([*df.drop(column).schema, members_field])
    )


def _encoded(records: Iterable[Record] | None) -> Iterator[Record]:
    for key, value in records or ():
        yield typed_bytes.encode_emitted(key), typed_bytes.encode_emitted(value)


def wrap_dynamic_mapper(func: MapFunction | None) -> MapFunction:
    """Wrap ``func`` as a mapper that reads and emits typed bytes. None is the identity mapper."""
    _require_function(func)

    def wrapper(*stored: bytes) -> Iterator[Record]:
        record = tuple(map(typed_bytes.decode, stored))
        return _encoded(func(*record) if func else [record])

    return wrapper


def wrap_dynamic_reducer(func: ReduceFunction | None) -> ReduceFunction | None:
    """Wrap ``func`` as a reducer or combiner that reads and emits typed bytes."""
    _require_function(func)

    def wrapper(key: bytes, values: Iterator[bytes]) -> Iterator[Record]:
        return _encoded(func(typed_bytes.decode(key), map(typed_bytes.decode, values)))

    return wrapper if func else None


def _require_function(step: Any) -> None:
    if isinstance(step, (Column, tuple)):
        raise TypeError(
            "A step over mixed types must be a function: Columns have one type"
        )
