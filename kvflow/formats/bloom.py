"""Bloom filters over binary columns, serialized as plain bytes so any table can store them.

The first byte is the number of probes. All bit positions for a key derive from one 64-bit hash.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

_HASH_KEY = "keys in one file"
_MIN_FILTER_BYTES = 16


def hash_keys(keys: pa.Array) -> np.ndarray:
    return hash_array(
        keys.to_numpy(zero_copy_only=False), hash_key=_HASH_KEY, categorize=False
    )


def build_filter(hashes: np.ndarray, false_positive_rate: float) -> bytes:
    """Build the smallest Bloom filter with approximately the given false positive rate."""
    hashes = np.unique(hashes)
    num_probes = math.ceil(-math.log2(false_positive_rate))
    num_bytes = max(
        _MIN_FILTER_BYTES, math.ceil(len(hashes) * num_probes / math.log(2) / 8)
    )
    bits = np.zeros(8 * num_bytes, bool)
    for probe in range(num_probes):
        bits[_places(hashes, probe, len(bits))] = True
    return bytes([num_probes]) + np.packbits(bits, bitorder="little").tobytes()


def might_contain_any(bloom_filter: bytes, hashes: np.ndarray) -> bool:
    """Return whether any of ``hashes`` may be in the filter. There are no false negatives."""
    packed = np.frombuffer(bloom_filter, np.uint8, offset=1)
    for probe in range(bloom_filter[0]):
        positions = _places(hashes, probe, 8 * len(packed))
        if not len(
            hashes := hashes[packed[positions >> 3] >> (positions & 7) & 1 == 1]
        ):
            return False
    return True


def _places(hashes: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
    return hash_array(hashes + np.uint64(probe)) % np.uint64(num_bits)
