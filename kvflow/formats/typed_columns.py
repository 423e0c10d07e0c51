"""Vectorized encoding and decoding between Arrow columns and typed bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kvflow.formats import cells, typed_bytes, typed_walk
from kvflow.formats.cells import CELL_TYPE
from kvflow.formats.typed_bytes import (
    CLASS_OF_TAG,
    LAYOUTS,
    TYPE_NAMES,
    MalformedValue,
    Tag,
)

# Tags accepted when decoding each declared type. The first is the default for encoding.
_TAGS_BY_CLASS = {
    bytes: [Tag.BYTES],
    str: [Tag.STRING],
    bool: [Tag.BOOLEAN],
    int: [Tag.LONG, Tag.INT, Tag.BYTE],
    float: [Tag.DOUBLE, Tag.FLOAT, Tag.LONG, Tag.INT, Tag.BYTE],
}


class TypeMismatchError(TypeError):
    """Raised when a well-formed value does not match the declared type."""


def _scalar_class(data_type: pa.DataType) -> type:
    if pa.types.is_integer(data_type):
        return int
    if pa.types.is_floating(data_type):
        return float
    if pa.types.is_boolean(data_type):
        return bool
    if data_type in (pa.string(), pa.large_string(), pa.null()):
        return str
    if data_type in (pa.binary(), pa.large_binary()):
        return bytes
    raise TypeError(f"Records cannot hold {data_type}")


def encode_column(column: pa.Array, null_value: bytes | None = None) -> pa.Array:
    """Encode each value as typed bytes, writing structs as lists.

    Nulls are replaced with ``null_value``, or raise ``ValueError`` if it is not set.
    """
    if column.null_count:
        if null_value is None:
            raise ValueError(
                "Records cannot hold null: filter such rows, or name a text for null"
            )
        nulls = pa.repeat(pa.scalar(null_value, CELL_TYPE), len(column))
        non_nulls = encode_column(column.drop_null(), null_value)
        return pc.replace_with_mask(nulls, column.is_valid(), non_nulls)
    if pa.types.is_struct(column.type):
        headers = _encode_tagged(
            Tag.VECTOR, np.full(len(column), column.type.num_fields)
        )
        return cells.joined(
            headers, *(encode_column(field, null_value) for field in column.flatten())
        )
    if pa.types.is_nested(column.type):
        return _encode_containers(column, null_value)

    tag = _TAGS_BY_CLASS[_scalar_class(column.type)][0]
    if tag not in LAYOUTS:
        payload = column.cast(CELL_TYPE)
        return cells.joined(_encode_tagged(tag, pc.binary_length(payload)), payload)
    values = column.to_numpy(zero_copy_only=False)
    if tag != Tag.LONG:
        return _encode_tagged(tag, values)
    fits_int32 = values == values.astype(np.int32)
    return pc.if_else(
        fits_int32, _encode_tagged(Tag.INT, values), _encode_tagged(Tag.LONG, values)
    )


def _encode_tagged(tag: int, numbers) -> pa.Array:
    """Encode the tag followed by a number, either the value itself or a length prefix."""
    return cells.joined(
        bytes([tag]), cells.from_numbers(numbers, LAYOUTS.get(tag, ">i"))
    )


def _encode_containers(column: pa.ListArray, null_value: bytes | None) -> pa.Array:
    offsets = column.offsets.to_numpy()
    counts = np.diff(offsets)
    members = column.values[offsets[0] : offsets[-1]]
    if pa.types.is_map(column.type):
        keys, values = (encode_column(field, null_value) for field in members.flatten())
        entries = pa.table(
            {"owner": np.repeat(np.arange(len(column)), counts), "key": keys}
        )
        sort_order = pc.sort_indices(
            entries, [("owner", "ascending"), ("key", "ascending")]
        )
        tag = Tag.MAP
        items = cells.joined(keys, values).take(sort_order)
    else:
        tag = Tag.VECTOR
        items = encode_column(members, null_value)
    data, item_offsets = cells.to_offsets(items)
    payloads = cells.from_offsets(data, item_offsets[offsets - offsets[0]])
    return cells.joined(_encode_tagged(tag, counts), payloads)


def decode_column(stored: pa.Array, data_type: pa.DataType) -> pa.Array:
    """Decode typed bytes into a column of ``data_type``, validating the type of every value.

    Empty maps and empty lists are interchangeable. Duplicate map keys keep their last value.
    """
    data, offsets = cells.to_offsets(stored)
    try:
        column, ends = _read_at(data, offsets[:-1], data_type)
        typed_walk.check_end_offsets(ends, offsets[1:])
    except (*typed_walk.DECODE_ERRORS, TypeMismatchError):
        check_column(stored)
        raise
    return column


def check_column(stored: pa.Array) -> None:
    """Raise ``MalformedValue`` unless every cell holds exactly one value of any type."""
    data, offsets = cells.to_offsets(stored)
    try:
        typed_walk.check_end_offsets(
            typed_walk.find_value_ends(data, offsets[:-1]), offsets[1:]
        )
    except typed_walk.DECODE_ERRORS:
        # Fall back to the per-value decoder, which can report the first error precisely.
        for cell in stored:
            typed_bytes.decode(cell.as_py())
        raise


def read_scalars(stored: pa.Array) -> dict[type, tuple[np.ndarray, pa.Array]]:
    """Return the row indices and decoded values of well-formed scalars, keyed by Python type."""
    data, offsets = cells.to_offsets(stored)
    tags = typed_walk.read_tags(stored)
    sizes = np.diff(offsets)
    is_valid = sizes == typed_walk.HEADER_SIZES[tags]
    varlen_rows = np.flatnonzero(np.isin(tags, [Tag.BYTES, Tag.STRING]) & (sizes >= 5))
    is_valid[varlen_rows] = (
        cells.read_numbers_at(data, offsets[varlen_rows] + 1, ">I")
        == sizes[varlen_rows] - 5
    )
    string_rows = np.flatnonzero(is_valid & (tags == Tag.STRING))
    payloads = cells.cut(data, offsets[string_rows] + 5, offsets[string_rows + 1])
    is_valid[string_rows] = cells.is_valid_utf8(payloads)

    scalars = {}
    for kind in _TAGS_BY_CLASS:
        matching_tags = [
            tag for tag, tag_class in CLASS_OF_TAG.items() if tag_class is kind
        ]
        rows = np.flatnonzero(is_valid & np.isin(tags, matching_tags))
        scalars[kind] = rows, _read_at(data, offsets[rows], pa.scalar(kind()).type)[0]
    return scalars


def _check_tags(is_valid: np.ndarray, tags: np.ndarray, data_type: pa.DataType) -> None:
    if not is_valid.all():
        if (tag := tags[is_valid.argmin()]) not in CLASS_OF_TAG:
            raise MalformedValue(f"unknown type tag {tag}")
        raise TypeMismatchError(
            f"found {TYPE_NAMES[CLASS_OF_TAG[tag]]} where {data_type} is declared"
        )


def _read_at(data: np.ndarray, positions: np.ndarray, data_type: pa.DataType):
    """Decode the values starting at ``positions`` and return them with their end offsets."""
    if pa.types.is_struct(data_type):
        return _read_structs_at(data, positions, data_type)
    if pa.types.is_nested(data_type):
        return _read_containers_at(data, positions, data_type)

    tags = data[positions]
    expected_class = _scalar_class(data_type)
    if expected_class in (bytes, str):
        _check_tags(tags == _TAGS_BY_CLASS[expected_class][0], tags, data_type)
        ends = positions + 5 + cells.read_numbers_at(data, positions + 1, ">I")
        return cells.cut(data, positions + 5, ends).cast(data_type), ends
    values = np.zeros(len(positions), expected_class)
    ends = positions.copy()
    for tag in _TAGS_BY_CLASS[expected_class]:
        rows = np.flatnonzero(tags == tag)
        with np.errstate(invalid="ignore"):
            values[rows] = numbers = cells.read_numbers_at(
                data, positions[rows] + 1, LAYOUTS[tag]
            )
        ends[rows] += 1 + numbers.itemsize
    _check_tags(ends > positions, tags, data_type)
    try:
        return pa.array(values, data_type), ends
    except pa.ArrowInvalid:
        raise TypeMismatchError(f"found an integer too wide for {data_type}") from None


def _read_structs_at(data: np.ndarray, positions: np.ndarray, data_type: pa.StructType):
    tags = data[positions]
    is_list = tags == Tag.LIST
    is_vector = tags == Tag.VECTOR
    _check_tags(is_list | is_vector, tags, data_type)
    counts = cells.read_numbers_at(data, positions[is_vector] + 1, ">I")
    _check_tags(counts == data_type.num_fields, tags[is_vector], data_type)
    fields = []
    positions = positions + typed_walk.HEADER_SIZES[tags]
    for field in data_type:
        _check_tags(
            data[positions[is_list]] != Tag.END_OF_LIST, tags[is_list], data_type
        )
        values, positions = _read_at(data, positions, field.type)
        fields.append(values)
    _check_tags(data[positions[is_list]] == Tag.END_OF_LIST, tags[is_list], data_type)
    return (
        pa.StructArray.from_arrays(fields, fields=list(data_type)),
        positions + is_list,
    )


def _read_containers_at(
    data: np.ndarray, positions: np.ndarray, data_type: pa.DataType
):
    tags = data[positions]
    is_map = pa.types.is_map(data_type)
    _check_tags(typed_walk.is_container(tags), tags, data_type)
    starts, counts, ends = typed_walk.locate_members(data, positions)
    _check_tags(((tags == Tag.MAP) == is_map) | (counts == 0), tags, data_type)
    if is_map:
        keys, _ = _read_at(data, starts[::2], data_type.key_type)
        items, _ = _read_at(data, starts[1::2], data_type.item_type)
        members = pa.StructArray.from_arrays([keys, items], ["key", "value"])
        counts = counts // 2
    else:
        members, _ = _read_at(data, starts, data_type.value_type)
    return _build_containers(members, counts, data_type), ends


def _build_containers(members: pa.Array, counts, data_type: pa.DataType) -> pa.Array:
    """Group consecutive members into lists or maps of sizes ``counts``, deduplicating map keys."""
    offsets = cells.sizes_to_offsets(counts)
    if not pa.types.is_map(data_type):
        return pa.ListArray.from_arrays(offsets, members, data_type)
    key_ids = encode_column(members.field(0)).dictionary_encode().indices.to_numpy()
    dedup_keys = np.repeat(np.arange(len(counts)), counts) * len(members) + key_ids
    last_indices = np.sort(
        len(members) - 1 - np.unique(dedup_keys[::-1], return_index=True)[1]
    )
    keys, values = members.take(last_indices).flatten()
    return pa.MapArray.from_arrays(
        np.searchsorted(last_indices, offsets), keys, values, data_type
    )
