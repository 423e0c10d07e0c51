"""Convert typed bytes to the binary encoding of the Spark and Parquet ``variant`` type.

Lists become arrays. Variant objects require unique string keys, so a map becomes an object with
two arrays, ``keys`` and ``values``. The conversion is lossless, and all values share one metadata
dictionary of field names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kvflow.formats import cells
from kvflow.formats.cells import CELL_TYPE
from kvflow.formats.typed_levels import RewriteRules

# Layout: version (1), dictionary size (2), field name offsets, field names.
METADATA = bytes([1, 2, 0, 4, 10]) + b"keysvalues"

# Header byte for each value type. Containers use 4-byte offsets.
_NULL, _TRUE, _FALSE, _LONG, _DOUBLE, _BINARY, _STRING = (
    n << 2 for n in (0, 1, 2, 6, 7, 15, 16)
)
_OBJECT, _LARGE_ARRAY = 0x0E, 0x1F


def to_variants(stored: pa.Array, max_depth: int, truncate: bool) -> pa.Array:
    """Encode each well-formed value as a variant.

    Members deeper than ``max_depth`` become null if ``truncate`` is set, or raise ``ValueError``.
    """

    def truncate_or_raise(members: pa.Array) -> pa.Array:
        if not truncate:
            raise ValueError(f"A value nests more than {max_depth} levels deep")
        return cells.from_numbers(np.full(len(members), _NULL), "B")

    return RewriteRules(_encode_scalars, _encode_arrays, _encode_maps).apply(
        stored, max_depth, truncate_or_raise
    )


def _encode_scalars(kind: type, scalars: pa.Array) -> pa.Array:
    if kind in (str, bytes):
        header = bytes([_STRING if kind is str else _BINARY])
        return cells.joined(
            header, _encode_sizes(pc.binary_length(scalars)), scalars.cast(CELL_TYPE)
        )
    values = scalars.to_numpy(zero_copy_only=False)
    if kind is bool:
        return cells.from_numbers(np.where(values, _TRUE, _FALSE), "B")
    header, layout = (_LONG, "<q") if kind is int else (_DOUBLE, "<d")
    return cells.joined(bytes([header]), cells.from_numbers(values, layout))


def _encode_sizes(sizes) -> pa.Array:
    return cells.from_numbers(sizes, "<I")


def _encode_arrays(counts: np.ndarray, items: pa.Array) -> pa.Array:
    """Encode variant arrays: header, item count, item offsets (including the end), then items."""
    _, offsets = cells.to_offsets(items)
    parent_indices = np.repeat(np.arange(len(counts)), counts + 1)
    base_offsets = offsets[cells.sizes_to_offsets(counts)[parent_indices]]
    offset_tables = cells.concat_groups(
        _encode_sizes(
            offsets[np.arange(len(parent_indices)) - parent_indices] - base_offsets
        ),
        counts + 1,
    )
    return cells.joined(
        bytes([_LARGE_ARRAY]),
        _encode_sizes(counts),
        offset_tables,
        cells.concat_groups(items, counts),
    )


def _encode_maps(counts: np.ndarray, keys: pa.Array, values: pa.Array) -> pa.Array:
    """Encode maps as objects: header, field count (2), field IDs, offsets, then both arrays."""
    keys = _encode_arrays(counts, keys)
    payload = cells.joined(keys, _encode_arrays(counts, values))
    ends = (_encode_sizes(pc.binary_length(part)) for part in (keys, payload))
    return cells.joined(bytes([_OBJECT, 2, 0, 1]) + bytes(4), *ends, payload)
