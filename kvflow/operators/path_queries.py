"""Path queries over schemaless records of mixed types.

Typed bytes are converted to Spark's ``variant`` type, one batch and nesting level at a time. Paths
are then evaluated in the JVM, and the built-in ``variant_get`` and ``variant_explode`` also work.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType
from pyspark.sql.pandas.types import to_arrow_type

from kvflow.formats import typed_walk, variant_format
from kvflow.formats.cells import CELL_TYPE
from kvflow.functions.variants import ValuePath, to_sortable_columns, type_name
from kvflow.session import map_batches

MAX_LEVELS = 200


def as_variants(
    df: DataFrame,
    columns: Sequence[str] = ("key", "value"),
    max_depth: int | None = None,
) -> DataFrame:
    """Convert typed-bytes ``columns`` to variants, with null for malformed values.

    Integers become ``bigint`` and floats become ``double``. A list becomes an array, and a map
    becomes an object with ``keys`` and ``values`` arrays in stored order. If ``max_depth`` is set,
    more deeply nested elements become variant nulls. Otherwise, a value nested deeper than
    ``MAX_LEVELS`` fails the job.
    """
    fields = list(to_arrow_type(VariantType()))

    def convert_column(encoded: pa.Array) -> pa.Array:
        encoded = encoded.cast(CELL_TYPE).fill_null(b"")
        is_valid = typed_walk.is_well_formed(encoded)
        values = variant_format.to_variants(
            encoded.filter(is_valid), max_depth or MAX_LEVELS, max_depth
        )
        values = values.take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        ).fill_null(b"")
        children = [
            values.cast(pa.binary()),
            pa.repeat(variant_format.METADATA, len(encoded)),
        ]
        return pa.StructArray.from_arrays(
            children, fields=fields, mask=pa.array(~is_valid)
        )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            arrays = [
                convert_column(batch[name]) if name in columns else batch[name]
                for name in names
            ]
            yield pa.record_batch(arrays, names=names)

    if missing := set(columns) - set(df.columns):
        raise ValueError(f"There are no columns {sorted(missing)}")
    variant_fields = {name: StructField(name, VariantType()) for name in columns}
    return map_batches(
        df,
        convert_batches,
        StructType([variant_fields.get(f.name, f) for f in df.schema]),
    )


def find_by_path(
    df: DataFrame, paths: Sequence[str], columns: Sequence[str] = ("key", "value")
) -> DataFrame:
    """Extract ``paths`` from typed-bytes ``columns``, returning one row per match.

    Paths use the :class:`~kvflow.functions.variants.ValuePath` syntax. In the result, ``columns``
    are replaced by ``path_name``, ``type_name`` and the columns from
    :func:`~kvflow.functions.variants.to_sortable_columns`. Rows in which any of the ``columns`` is
    malformed or null are dropped.
    """
    parsed_paths = {text: ValuePath.parse(text) for text in paths}
    if not parsed_paths or any(
        path.column not in columns for path in parsed_paths.values()
    ):
        raise ValueError(
            f"Name one or more paths, each starting at one of {list(columns)}"
        )
    max_depth = 1 + max(len(path.steps) for path in parsed_paths.values())
    matches = (
        F.struct(F.lit(text).alias("path_name"), path.follow().alias("_found"))
        for text, path in parsed_paths.items()
    )
    matched_value = F.col("_found")
    return (
        as_variants(df, columns, max_depth)
        .dropna(subset=list(columns))
        .select("*", F.inline(F.array(*matches)))
        .where(matched_value.isNotNull())
        .withColumn("type_name", type_name(matched_value))
        .withColumns(to_sortable_columns(matched_value, F.col("type_name")))
        .drop("_found", *columns)
    )
