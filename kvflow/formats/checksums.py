"""CRC-32 checksums of byte ranges that can be combined, in any order, into a whole-file CRC.

A CRC is a polynomial remainder over GF(2), so appending n bytes multiplies the CRC of the preceding
data by x^(8n). A file's CRC is therefore the XOR of its range CRCs, each shifted in this way.
"""

from __future__ import annotations

import numpy as np

# The CRC-32 polynomial and x^8 in reflected bit order (the highest bit is the lowest coefficient).
_POLYNOMIAL = np.uint32(0xEDB88320)
_BYTE_SHIFT_FACTOR = np.uint32(1 << 23)


def crc_contributions(crcs: np.ndarray, bytes_after: np.ndarray) -> np.ndarray:
    """Return each range's contribution to the file CRC, given the number of bytes after it."""
    shifted = crcs.astype(np.uint32)
    factor = _BYTE_SHIFT_FACTOR
    for bit in range(int(bytes_after.max(initial=0)).bit_length()):
        shifted = np.where(
            bytes_after >> bit & 1, _gf2_multiply(shifted, factor), shifted
        )
        factor = _gf2_multiply(factor, factor)
    return shifted.astype(np.int64)


def _gf2_multiply(values: np.ndarray, factor: np.uint32) -> np.ndarray:
    product = np.uint32(0)
    for bit in reversed(range(32)):
        product = product ^ (values >> bit & 1) * factor
        factor = factor >> 1 ^ (factor & 1) * _POLYNOMIAL
    return product
