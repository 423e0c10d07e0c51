"""Split texts into pieces by minimizer so that equal byte windows can be grouped together.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* (a minimizer) is the minimum hash
over its substrings of half that length, so equal windows have equal anchors and adjacent windows
usually share one. A *piece* is the text spanned by a run of windows with the same anchor, and its
*owner* is the id of its document. A piece has at most ``length`` windows, so its duplicate windows
always form one contiguous byte range, its *covered range*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from kvflow.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from kvflow.llm.deep_shallow import sort_suffixes

MIN_LENGTH = 16
MAX_OWNER_ID = np.iinfo(np.int64).max

_SENTINEL_OFFSET = 1 << 40
_CHUNK_BYTES = 1 << 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WindowRuns(NamedTuple):
    """Runs of consecutive windows: start offset, window count, anchor and owner id for each."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    owners: np.ndarray

    def take(self, selection: np.ndarray) -> WindowRuns:
        return WindowRuns(*(column[selection] for column in self))

    def cut(self, max_windows: np.ndarray | int) -> tuple[WindowRuns, np.ndarray]:
        """Split into runs of at most ``max_windows`` windows; also return their parent indices."""
        max_windows = np.broadcast_to(max_windows, self.starts.shape)
        counts = -(-self.windows // max_windows)
        parents = np.repeat(np.arange(len(counts)), counts)
        runs = self.take(parents)
        shifts = concat_ranges(0, counts) * max_windows[parents]
        windows = np.minimum(runs.windows - shifts, max_windows[parents])
        return runs._replace(starts=runs.starts + shifts, windows=windows), parents

    def pieces(self, data: np.ndarray, length: int) -> pa.Array:
        """Return the bytes spanned by each run. Runs must have at most ``length`` windows."""
        sizes = self.windows + length - 1
        padded_view = sliding_window_view(
            np.append(data, np.zeros(2 * length, np.uint8)), 2 * length
        )
        parts = [np.empty(0, np.uint8)]
        for chunk_start in range(0, len(sizes), _CHUNK_BYTES):
            chunk = slice(chunk_start, chunk_start + _CHUNK_BYTES)
            parts.append(
                padded_view[self.starts[chunk]][
                    np.arange(2 * length) < sizes[chunk, None]
                ]
            )
        return binary_array(np.concatenate(parts), sizes_to_offsets(sizes))


class CoveredRanges(NamedTuple):
    """The covered byte range ``low:high`` of each piece. A range is empty if ``low >= high``."""

    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def around(
        n_pieces: int, piece_indices: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> CoveredRanges:
        """Return, for each piece, the smallest range enclosing all of its input ranges."""
        ranges = CoveredRanges(
            np.full(n_pieces, _SENTINEL_OFFSET), np.full(n_pieces, -_SENTINEL_OFFSET)
        )
        np.minimum.at(ranges.low, piece_indices, low.astype(np.int64))
        np.maximum.at(ranges.high, piece_indices, high.astype(np.int64))
        return ranges


class PieceCombiner:
    """Combiner that deduplicates pieces, keeping the smallest owner id for each distinct piece."""

    def __init__(self, pieces: pa.Array, owners: np.ndarray):
        encoded = pieces.dictionary_encode()
        self.pieces = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.owners = np.full(len(self.pieces), MAX_OWNER_ID)
        np.minimum.at(self.owners, self.numbers, owners)
        self._is_later = owners > self.owners[self.numbers]

    def pick(self, values: np.ndarray) -> np.ndarray:
        """Return one value per distinct piece. Equal pieces must have equal ``values``."""
        distinct_values = np.empty(len(self.pieces), values.dtype)
        distinct_values[self.numbers] = values
        return distinct_values

    def spread(self, ranges: CoveredRanges) -> CoveredRanges:
        """Map the covered ranges of the distinct pieces back to all input pieces."""
        sizes = pc.binary_length(self.pieces).to_numpy()
        return CoveredRanges(
            np.where(self._is_later, 0, ranges.low[self.numbers]),
            np.where(self._is_later, sizes[self.numbers], ranges.high[self.numbers]),
        )


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, length: int
) -> WindowRuns:
    """Group windows into runs by anchor, excluding any that cross a text boundary in ``offsets``."""
    n_windows = max(len(data) - length + 1, 0)
    boundaries = np.unique(np.append(offsets, offsets - length + 1))
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_windows, _CHUNK_BYTES):
        min_hashes = _sliding_min_hashes(
            data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1], length
        )
        is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(min_hashes)]
                    )
                )
            ]
            - chunk_start
        ] = True
        positions = np.flatnonzero(is_run_start)
        starts.append(chunk_start + positions)
        anchors.append(_mix_hash(min_hashes[positions]))
    starts = np.concatenate(starts)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    runs = WindowRuns(
        starts,
        np.diff(starts, append=n_windows),
        np.concatenate(anchors),
        owners[doc_indices],
    )
    return runs.take(starts + length <= offsets[doc_indices + 1])


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return values ^ values >> 32


def _sliding_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's anchor, computing both hashes and sliding minima by width doubling."""
    values = _mix_hash(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    width = 8
    while step := min(width, length // 2 - width):
        values = values[:-step] * _GOLDEN_RATIO ^ values[step:]
        width = width + step
    hashes_per_window, width = length - width + 1, 1
    while step := min(width, hashes_per_window - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def find_repeated_ranges(
    pieces: pa.Array, owners: np.ndarray, length: int
) -> CoveredRanges:
    """Return the ranges covered by windows that also occur in a piece with a smaller owner id.

    All occurrences of a window are adjacent in the suffix array of the pieces.
    """
    data, offsets = flatten_bytes(pieces)
    sizes = np.diff(offsets)
    suffixes, ties = sort_suffixes(
        data, concat_ranges(offsets[:-1], sizes - length + 1), length
    )
    piece_indices = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)[suffixes]
    min_owners = np.minimum.reduceat(owners[piece_indices], np.flatnonzero(~ties))[
        np.cumsum(~ties) - 1
    ]
    is_duplicate = owners[piece_indices] > min_owners
    piece_indices = piece_indices[is_duplicate]
    low = suffixes[is_duplicate] - offsets[piece_indices]
    return CoveredRanges.around(len(pieces), piece_indices, low, low + length)
