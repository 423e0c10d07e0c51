"""Sort order of keys in job output files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)


def typed_bytes_sort_columns(key: Column, data_type: DataType) -> list[Column]:
    """Return sort columns that match the typed bytes order of keys, without encoding them.

    Shorter strings and lists come first, 32-bit integers before wider ones, and negative numbers
    after positive ones. Spark can neither sort nor hash maps, so they are compared by their sorted
    entries. This also makes the columns usable for partitioning by any key type.
    """
    if isinstance(data_type, (StringType, BinaryType)):
        return [F.octet_length(key), key]
    if isinstance(data_type, IntegralType):
        return [~key.between(-(2**31), 2**31 - 1), key < 0, key]
    if isinstance(data_type, FractionalType):
        return [key < 0, F.abs(key)]
    if isinstance(data_type, ArrayType):
        return [
            F.size(key),
            F.transform(
                key, lambda item: _nested_sort_key(item, data_type.elementType)
            ),
        ]
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        entries = F.transform(
            F.map_entries(key), lambda entry: _nested_sort_key(entry, entry_type)
        )
        return [F.size(key), F.sort_array(entries)]
    if isinstance(data_type, StructType):
        fields = [
            typed_bytes_sort_columns(key[field.name], field.dataType)
            for field in data_type
        ]
        return [key.isNotNull(), *(column for field in fields for column in field)]
    return [key]


def _nested_sort_key(key: Column, data_type: DataType) -> Column:
    columns = typed_bytes_sort_columns(key, data_type)
    return F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
