"""Column expressions for querying mixed-type values stored as variants.

Create these columns with :func:`~kvflow.operators.path_queries.as_variants`. All expressions run
in the JVM and distinguish between ``1``, ``1.0``, ``"1"`` and ``true``.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MapKey = bool | int | float | str

# Maps the prefix of a ``schema_of_variant`` result to the record type name.
_TYPE_NAMES = {
    "BINARY": "bytes",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "DOUBLE": "real",
    "STRING": "string",
    "ARRAY": "list",
    "OBJECT": "map",
}
_KEY_TYPES = {bool: "BOOLEAN", int: "BIGINT", float: "DOUBLE", str: "STRING"}

_PATH_STEP_PATTERN = r'\[([0-9]+)\]|\{("(?:[^"\\]|\\.)*"|[^"{}]*)\}'
_LITERAL = re.compile(
    r'".*"|true|false|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?', re.S
)


def list_item(value: Column, index: int) -> Column:
    """Return the item at zero-based ``index``, or null if absent or ``value`` is not a list."""
    return F.variant_get(value, f"$[{index}]", "variant")


def map_value(value: Column, key: MapKey) -> Column:
    """Return the last value stored for ``key``, or null if absent or ``value`` is not a map."""
    key_type = _KEY_TYPES[type(key)]

    def value_if_key_matches(entry_key: Column, entry_value: Column) -> Column:
        is_equal = F.try_variant_get(entry_key, "$", key_type) == key
        return F.when(
            is_equal & (F.schema_of_variant(entry_key) == key_type), entry_value
        )

    def find_last_match(entries: Column) -> Column:
        matches = F.array_compact(
            F.zip_with(entries["keys"], entries["values"], value_if_key_matches)
        )
        return F.try_element_at(matches, F.lit(-1))

    entries = F.try_variant_get(
        value, "$", "struct<keys:array<variant>,values:array<variant>>"
    )
    # Bind the entries to a lambda argument so that they are extracted only once.
    return F.transform(F.array(entries), find_last_match)[0]


def type_name(value: Column) -> Column:
    """Return the type name: "bytes", "boolean", "integer", "real", "string", "list" or "map"."""
    type_names = F.create_map(
        *(F.lit(name) for pair in _TYPE_NAMES.items() for name in pair)
    )
    return F.try_element_at(
        type_names, F.substring_index(F.schema_of_variant(value), "<", 1)
    )


def to_sortable_columns(value: Column, value_type: Column) -> dict[str, Column]:
    """Split a variant whose :func:`type_name` is ``value_type`` into groupable, sortable columns.

    ``int_value`` holds an integer, 1 or 0 for a boolean, or a container's number of stored items or
    entries. ``real_value`` has no negative zero. ``text_value`` is a string, or hex-encoded bytes.
    """

    def extract(data_type: str, path: str = "$") -> Column:
        return F.try_variant_get(value, path, data_type)

    return {
        "int_value": F.when(value_type == "integer", extract("long"))
        .when(value_type == "boolean", extract("boolean").cast("long"))
        .when(value_type == "list", F.size(extract("array<variant>")))
        .when(value_type == "map", F.size(extract("array<variant>", "$.keys"))),
        "real_value": F.when(value_type == "real", extract("double") + 0.0),
        "text_value": F.when(value_type == "string", extract("string")).when(
            value_type == "bytes", F.lower(F.hex(extract("binary")))
        ),
    }


class ValuePath(NamedTuple):
    """A column name and a path into its nested values, written like ``value[0]{name}{1}``.

    ``[n]`` applies :func:`list_item` and ``{key}`` applies :func:`map_value`. A key is parsed as a
    JSON number, ``true``, ``false`` or quoted string; anything else is taken as a literal string.
    """

    column: str
    steps: list[tuple]

    @classmethod
    def parse(cls, text: str) -> ValuePath:
        if not (
            match := re.fullmatch(rf"(\w+)((?:{_PATH_STEP_PATTERN})*)", text, re.DOTALL)
        ):
            raise ValueError(f"{text!r} is not a path like value[0]{{name}}")
        steps = [
            (
                (list_item, int(index))
                if index
                else (
                    map_value,
                    json.loads(key, strict=False) if _LITERAL.fullmatch(key) else key,
                )
            )
            for index, key in re.findall(_PATH_STEP_PATTERN, match[2], re.DOTALL)
        ]
        return cls(match[1], steps)

    def follow(self) -> Column:
        """Return the variant at this path, or null if any step has no match."""
        return reduce(
            lambda value, step: step[0](value, step[1]), self.steps, F.col(self.column)
        )
