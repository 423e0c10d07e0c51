"""Schema inference: find a common Spark type for dynamically typed values by merging shapes."""

from __future__ import annotations

from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from kvflow.formats import cells
from kvflow.formats.typed_bytes import CLASS_OF_TAG, TYPE_NAMES, Tag
from kvflow.formats.typed_walk import is_container, locate_members

_SCALAR_TYPES = {
    "bytes": BinaryType(),
    "boolean": BooleanType(),
    "integer": LongType(),
    "real": DoubleType(),
    "string": StringType(),
    "unseen": StringType(),
}


class Shape(NamedTuple):
    """The inferred type structure shared by a set of values.

    ``parts`` holds the shape of a list's elements, or of a map's keys and values. ``positions``
    holds one shape per list index, provided all lists have the same length.
    """

    kind: str
    parts: tuple[Shape, ...] = ()
    positions: tuple[Shape, ...] = ()


UNSEEN = Shape("unseen")
_EMPTY = Shape("empty")
_MIXED = Shape("mixed")


def infer_shape(encoded: pa.Array) -> Shape:
    """Infer the merged shape of a column of well-formed typed-bytes values."""
    data, offsets = cells.to_offsets(encoded)
    return _infer_shape_at(data, offsets[:-1])


def _infer_shape_at(data: np.ndarray, offsets: np.ndarray) -> Shape:
    tags = data[offsets]
    shapes = [
        Shape(TYPE_NAMES[CLASS_OF_TAG[tag]])
        for tag in np.unique(tags[~is_container(tags)])
    ]
    if len(map_offsets := offsets[tags == Tag.MAP]):
        starts, counts, _ = locate_members(data, map_offsets)
        parts = _infer_shape_at(data, starts[::2]), _infer_shape_at(data, starts[1::2])
        shapes += _container_shapes(Shape("map", parts), counts)
    if len(list_offsets := offsets[is_container(tags) & (tags != Tag.MAP)]):
        starts, counts, _ = locate_members(data, list_offsets)
        length = counts[0] if counts.min() == counts.max() else 0
        positions = tuple(
            _infer_shape_at(data, starts[i::length]) for i in range(length)
        )
        element_shape = (
            reduce(merge, positions) if positions else _infer_shape_at(data, starts)
        )
        shapes += _container_shapes(Shape("list", (element_shape,), positions), counts)
    return reduce(merge, shapes, UNSEEN)


def _container_shapes(non_empty_shape: Shape, counts: np.ndarray) -> list[Shape]:
    return [
        non_empty_shape if has_members else _EMPTY
        for has_members in np.unique(counts > 0)
    ]


@lru_cache(maxsize=256)
def merge(first: Shape, second: Shape) -> Shape:
    """Return the narrowest shape that covers both inputs. Merge order does not matter."""
    if first == second or second == UNSEEN:
        return first
    if first == UNSEEN:
        return second
    kinds = {first.kind, second.kind}
    if kinds == {"integer", "real"}:
        return Shape("real")
    if kinds in ({"empty", "list"}, {"empty", "map"}):
        return (second if first == _EMPTY else first)._replace(positions=())
    if len(kinds) > 1:
        return _MIXED
    same_length = len(first.positions) == len(second.positions)
    positions = (
        tuple(map(merge, first.positions, second.positions)) if same_length else ()
    )
    return Shape(first.kind, tuple(map(merge, first.parts, second.parts)), positions)


def to_spark_type(shape: Shape) -> DataType | None:
    """Return the Spark type for a shape, or None if there is no compatible type.

    Fixed-length lists with mixed element types become structs.
    """
    if shape == _EMPTY:
        return ArrayType(StringType())
    child_types = [to_spark_type(part) for part in shape.parts]
    if child_types and None not in child_types:
        return MapType(*child_types) if shape.kind == "map" else ArrayType(*child_types)
    fields = [to_spark_type(position) for position in shape.positions]
    if fields and None not in fields:
        return StructType(
            [StructField(f"_{n}", field) for n, field in enumerate(fields, 1)]
        )
    return _SCALAR_TYPES.get(shape.kind)
