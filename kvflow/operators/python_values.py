"""Conversion between Arrow columns and the Python values that user functions work with.

Structs map to tuples, arrays to lists and maps to dicts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from copy import deepcopy
from itertools import accumulate, chain, pairwise
from numbers import Integral
from operator import itemgetter
from types import NoneType
from typing import Any

import numpy as np
import pyarrow as pa

_SEQUENCE_TYPES = (list, tuple, np.ndarray)
_NUMPY_CONVERTIBLE_TYPES = (
    pa.string(),
    pa.binary(),
    pa.bool_(),
    pa.int32(),
    pa.int64(),
    pa.float64(),
)


def snapshot(value: Any) -> Any:
    """Deep-copy ``value`` to guard against later mutation. Hashable values are returned as is."""
    try:
        # Hashing is the fastest way to check that the value contains no list or dict.
        hash(value)
    except TypeError:
        return _copy(value)
    return value


def _copy(value: Any) -> Any:
    if isinstance(value, (list, tuple)):
        return (list if isinstance(value, list) else tuple)(map(snapshot, value))
    if isinstance(value, Mapping):
        return {key: snapshot(item) for key, item in value.items()}
    return deepcopy(value)


def to_python(column: pa.Array, hashable: bool = False) -> list:
    """Convert a column to Python values. With ``hashable``, arrays become tuples, for map keys."""
    data_type = column.type
    if pa.types.is_struct(data_type):
        fields = [to_python(field, hashable) for field in column.flatten()]
        values = list(zip(*fields)) if fields else [()] * len(column)
    elif pa.types.is_map(data_type):
        entries = list(zip(to_python(column.keys, True), to_python(column.items)))
        values = [
            dict(entries[start:end])
            for start, end in pairwise(to_python(column.offsets))
        ]
    elif pa.types.is_list(data_type):
        items = (tuple if hashable else list)(to_python(column.values, hashable))
        values = [
            items[start:end] for start, end in pairwise(to_python(column.offsets))
        ]
    elif data_type in _NUMPY_CONVERTIBLE_TYPES:
        # Fill nulls first, or integer columns that contain them would be converted to floats.
        filled = column.fill_null(0) if pa.types.is_integer(data_type) else column
        values = filled.to_numpy(zero_copy_only=False).tolist()
    elif data_type == pa.timestamp("us"):
        values = column.to_numpy(zero_copy_only=False).tolist()
        if int in set(map(type, values)):
            raise OverflowError("A timestamp lies outside the years 1 to 9999")
    else:
        values = column.to_pylist()
    if pa.types.is_floating(data_type):
        # Reuse one NaN object so that keys containing NaN compare equal in Python, as in Spark.
        values = [value if value == value else math.nan for value in values]
    if column.null_count:
        for index in np.flatnonzero(column.is_null()).tolist():
            values[index] = None
    return values


def to_arrow(values: list, data_type: pa.DataType) -> pa.Array:
    """Convert values emitted by a user function to an Arrow column, raising on type mismatches.

    Without validation, Arrow would coerce 1.5 to the integer 1 and a string to a character list.
    """
    if not pa.types.is_nested(data_type):
        if pa.types.is_integer(data_type):
            _validate_value_types(values, Integral, data_type)
        return pa.array(values, data_type)

    is_map = pa.types.is_map(data_type)
    is_struct = pa.types.is_struct(data_type)
    null_mask = None
    if NoneType in _validate_value_types(
        values, Mapping if is_map else _SEQUENCE_TYPES, data_type
    ):
        null_mask = pa.array([value is None for value in values])
        placeholder = (None,) * data_type.num_fields if is_struct else {}
        values = [placeholder if value is None else value for value in values]

    lengths = list(map(len, values))
    if is_struct:
        if lengths.count(data_type.num_fields) != len(values):
            raise TypeError(
                f"A step emitted a tuple of another length than {data_type}"
            )
        fields = [
            to_arrow(list(map(itemgetter(i), values)), f.type)
            for i, f in enumerate(data_type)
        ]
        return pa.StructArray.from_arrays(
            fields, fields=list(data_type), mask=null_mask
        )
    elements = chain.from_iterable(
        (value.items() for value in values) if is_map else values
    )
    elements = to_arrow(list(elements), data_type.field(0).type)
    offsets = pa.array(accumulate(lengths, initial=0), pa.int32())
    if is_map:
        return pa.MapArray.from_arrays(
            offsets, *elements.flatten(), data_type, mask=null_mask
        )
    return pa.ListArray.from_arrays(offsets, elements, data_type, mask=null_mask)


def _validate_value_types(
    values: list, allowed_types: type | tuple[type, ...], data_type: pa.DataType
) -> set:
    value_types = set(map(type, values))
    for value_type in value_types - {NoneType}:
        if not issubclass(value_type, allowed_types):
            raise TypeError(
                f"A step emitted a {value_type.__name__} where {data_type} is declared"
            )
    return value_types
