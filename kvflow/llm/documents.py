"""Shared helpers for reading, keying and transforming the rows of a corpus."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kvflow.functions.types import quoted
from kvflow.llm.arrays import run_starts
from kvflow.session import map_batches
from kvflow.sources import filesystem

# Approximate amount of text a task processes at a time. A longer text is never split.
SLICE_BYTES = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with null or duplicate ids by content."""
    return F.struct("doc_id", F.xxhash64(text_or_empty(), *extra_cols).alias("content"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, nesting the original ones in a ``row`` struct to avoid name collisions."""
    return docs.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unpack(packed_df: DataFrame, text: Column) -> DataFrame:
    """Reverse :func:`pack`, replacing ``text`` and recomputing ``n_chars`` if present."""
    field_types = {
        field.name: field.dataType for field in packed_df.schema["row"].dataType
    }
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in field_types:
        row = row.withField("n_chars", F.length("text").cast(field_types["n_chars"]))
    return (
        packed_df.select("row", text.alias("text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def map_values(
    df: DataFrame,
    values: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to ``values`` and return its output columns alongside the ``keep`` columns.

    ``values`` must be a string, binary or array column, or a struct whose first field is one.
    ``func`` receives one size-bounded slice at a time and returns one sequence per field of
    ``schema``. A computed column replaces a ``keep`` column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(computed_schema).types
    keep_fields = [
        df.schema[name] for name in keep if name.lower() not in computed_schema.names
    ]
    output_schema = StructType([*keep_fields, *computed_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *passthrough, inputs in text_slices(batch):
                computed = map(_as_array, func(inputs), arrow_types)
                yield pa.record_batch(
                    [*passthrough, *computed], names=output_schema.names
                )

    input_df = df.select(*(quoted(field.name) for field in keep_fields), values)
    positional_df = input_df.toDF(*(f"_{i}" for i in range(len(keep_fields) + 1)))
    return map_batches(positional_df, process_batches, output_schema)


def _as_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def text_slices(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
    """Yield the columns of ``batch`` in slices with about ``SLICE_BYTES`` in the last column."""
    values = batch.columns[-1]
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    for start, end in pairwise(
        [*run_starts(cumulative_sizes // SLICE_BYTES), len(batch)]
    ):
        yield batch.slice(start, end - start).columns


def read_stored_batches(
    table_dir: str, columns: list[str] | None = None
) -> Iterator[pa.RecordBatch]:
    """Read a Parquet table directly within a task. A file with no rows yields one empty batch."""
    for path in sorted(entry.path for entry in filesystem.children(table_dir)):
        if not posixpath.basename(path).startswith(filesystem.HIDDEN_PREFIXES):
            with filesystem.open_input(path) as stream:
                table = pq.ParquetFile(stream).read(columns, use_threads=False)
            yield from table.to_batches() or [
                pa.RecordBatch.from_pylist([], table.schema)
            ]
