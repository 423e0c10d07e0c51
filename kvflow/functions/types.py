"""Supported record types and conversions from other Spark types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

Schema = StructType | str


def as_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def pair_schema(schema: Schema) -> StructType:
    """A schema of two fields, such as ``"key string, value long"``, named ``key`` and ``value``."""
    fields = as_struct_type(schema)
    if not isinstance(fields, StructType) or len(fields) != 2:
        raise ValueError(
            f"A record is exactly a key and a value, not {fields.simpleString()}"
        )
    return StructType().add("key", fields[0].dataType).add("value", fields[1].dataType)


def as_pairs(df: DataFrame) -> DataFrame:
    """Rename the columns of a two-column DataFrame to ``key`` and ``value``."""
    if len(df.columns) != 2:
        raise ValueError(f"A record is exactly a key and a value, not {df.columns}")
    return df.toDF("key", "value")


def record_type(data_type: DataType, column_name: str) -> DataType:
    """Return the record type for ``data_type``. ``column_name`` is only used in error messages."""
    if isinstance(data_type, IntegralType):
        return LongType()
    if isinstance(data_type, FractionalType):
        return DoubleType()
    if isinstance(data_type, (StringType, CharType, VarcharType)):
        return StringType()
    if isinstance(data_type, (BooleanType, BinaryType, NullType)):
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(record_type(data_type.elementType, column_name))
    if isinstance(data_type, MapType):
        return MapType(
            record_type(data_type.keyType, column_name),
            record_type(data_type.valueType, column_name),
        )
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    field.name,
                    record_type(field.dataType, f"{column_name}.{field.name}"),
                )
                for field in data_type
            ]
        )
    raise TypeError(
        f"Records cannot hold {data_type.simpleString()}: cast column {column_name} to text or a number"
    )


def normalize_types(df: DataFrame) -> DataFrame:
    """Widen integers to ``bigint`` and other numbers to ``double``, at any depth.

    Dates, times, intervals and variants are not supported in records and raise a ``TypeError``
    that names the column.
    """
    target_types = [record_type(field.dataType, field.name) for field in df.schema]
    # Select by position, since column names may be duplicated or contain dots.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(target_types))))
    cast_columns = [
        positional_df[i].cast(target_type) for i, target_type in enumerate(target_types)
    ]
    return positional_df.select(cast_columns).toDF(*df.columns)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"
