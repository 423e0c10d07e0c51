"""Ragged arrays inside tasks: flat values with offsets, in NumPy and in Arrow."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

# Maps A-Z to a-z, and all other ASCII characters but letters and digits to zero.
_WORD_BYTE_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in range(256)
).lower()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with ``size`` entries for each start, all in one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def flatten_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``strings`` in one array, and their offsets in it."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """64 bits for each non-empty string: the sum of its bytes, each times a hash of its place."""
    data, offsets = flatten_bytes(strings)
    sizes = np.diff(offsets)
    factors = hash_array(np.arange(1, sizes.max(initial=0) + 1)).view(np.int64)
    return np.add.reduceat(
        factors[concat_ranges(0, sizes)] * (data + np.int64(1)), offsets[:-1]
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``values`` between ``offsets``, each as a byte string."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The stretches of ``values`` between ``offsets``, each as a list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


class TokenizedTexts(NamedTuple):
    """The words of several texts. Those of text ``i`` lie at ``offsets[i]:offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Runs of ASCII letters, digits and non-ASCII characters, as bytes with A-Z in lower case."""
    data, bounds = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_WORD_BYTE_TABLE), np.uint8)
    inside = data != 0
    is_edge = np.ones(len(data) + 1, bool)
    is_edge[1:-1] = inside[1:] != inside[:-1]
    is_edge[bounds] = True
    starts = np.flatnonzero(is_edge[:-1] & inside)
    ends = np.flatnonzero(is_edge[1:] & inside) + 1
    offsets = np.searchsorted(starts, bounds)
    origins = np.repeat(bounds[:-1], np.diff(offsets))
    values = binary_array(data[inside], sizes_to_offsets(ends - starts))
    return TokenizedTexts(values, offsets, starts - origins, ends - origins)
