"""Vectorized slicing and concatenation for Arrow arrays of byte strings (*cells*)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CELL_TYPE = pa.large_binary()

_EMPTY_BYTES = pa.scalar(b"", CELL_TYPE)

# Well-formed UTF-8 byte sequences, as listed in table 3-7 of the Unicode standard.
_UTF8_PATTERN = (
    r"^(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})*$"
)


def from_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(CELL_TYPE, len(offsets) - 1, buffers)


def to_offsets(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and its offsets: the start of each cell, then the end of the last."""
    _, offsets_buffer, data_buffer = cells.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(cells) + 1, cells.offset * 8)
    return np.frombuffer(data_buffer, np.uint8), offsets


def concat_to_bytes(cells: pa.Array) -> bytes:
    data, offsets = to_offsets(cells)
    return data[offsets[0] : offsets[-1]].tobytes()


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def cut(data: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Slice one cell per span. Raise ``IndexError`` if spans overlap or are out of bounds."""
    bounds = np.append(np.column_stack([starts, ends]), len(data))
    if (np.diff(bounds) < 0).any():
        raise IndexError("spans are out of order")
    return from_offsets(data, bounds).take(np.arange(0, 2 * len(starts), 2))


def read_numbers_at(
    data: bytes | np.ndarray, offsets: np.ndarray, dtype: str
) -> np.ndarray:
    """Read the number at each byte offset. Raise ``IndexError`` if a read is out of bounds."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=1)[offsets]


def from_numbers(numbers, dtype: str) -> pa.Array:
    """Encode each number as a fixed-width cell."""
    packed = np.ascontiguousarray(np.asarray(numbers).astype(dtype))
    return from_offsets(
        packed.view(np.uint8), np.arange(len(packed) + 1) * packed.itemsize
    )


def joined(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate ``parts`` element-wise."""
    columns = [
        pa.scalar(part, CELL_TYPE) if isinstance(part, bytes) else part
        for part in parts
    ]
    return pc.binary_join_element_wise(*columns, _EMPTY_BYTES)


def concat_groups(cells: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive cells into one cell per group, with group sizes from ``counts``."""
    data, offsets = to_offsets(cells)
    return from_offsets(data, offsets[sizes_to_offsets(counts)])


def is_valid_utf8(cells: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(cells, _UTF8_PATTERN).to_numpy(zero_copy_only=False)


def add_length_prefix(cells: pa.Array) -> pa.Array:
    """Prefix each cell with its length as a four-byte big-endian integer."""
    return joined(from_numbers(pc.binary_length(cells), ">i4"), cells)


def map_distinct(function: Callable[[bytes], bytes], cells: pa.Array) -> pa.Array:
    """Map ``function`` over the cells, calling it only once per distinct value."""
    encoded = cells.dictionary_encode()
    results = map(function, encoded.dictionary.to_numpy(zero_copy_only=False))
    return pa.array(results, CELL_TYPE).take(encoded.indices)
