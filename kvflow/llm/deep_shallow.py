"""Deep-shallow suffix sorting for one bucket of a distributed suffix array.

Based on Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm"
(Algorithmica 2004): a radix pass on two bytes, multikey quicksort down to a shallow depth, and a
blind trie for each group that still shares a prefix at that depth. Every step is vectorized across
all groups with NumPy.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kvflow.llm.arrays import sizes_to_offsets, concat_ranges, run_starts

SHALLOW_DEPTH = 16

# Quicksort continues past the shallow depth until a group has at most this many suffixes.
MAX_TRIE_LEAVES = 32

_KEY_BYTES = 8


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Each suffix must be at least that long, and ``depth`` must be at least 2. Returns the suffix
    array and a mask of the entries that share all ``depth`` bytes with the previous entry.
    """
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    radix_keys = padded[starts].astype(np.uint16) << 8 | padded[starts + 1]
    radix_order = np.argsort(radix_keys, kind="stable")
    suffixes = starts[radix_order]
    ties = np.zeros(len(starts), bool)
    group_starts, sizes = _shallow_sort(
        padded, suffixes, ties, run_starts(radix_keys[radix_order]), depth
    )

    positions = concat_ranges(group_starts, sizes)
    ranks, is_tie = _BlindTries(padded, suffixes[positions], sizes, depth).leaf_order()
    sorted_positions = np.repeat(group_starts, sizes) + ranks
    suffixes[sorted_positions], ties[sorted_positions] = suffixes[positions], is_tie
    return suffixes, ties


def _shallow_sort(
    data: np.ndarray,
    suffixes: np.ndarray,
    ties: np.ndarray,
    group_starts: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run multikey quicksort in place and return the start and size of each group left unsorted."""
    key_view = np.ndarray(len(data) - _KEY_BYTES + 1, ">u8", data, strides=(1,))
    sizes, prefix_lengths = np.diff(group_starts, append=len(suffixes)), np.full(
        len(group_starts), 2
    )
    unsorted_groups = [(group_starts[:0], sizes[:0])]
    while len(group_starts):
        is_equal = prefix_lengths >= depth
        is_deep = (
            ~is_equal & (prefix_lengths >= SHALLOW_DEPTH) & (sizes <= MAX_TRIE_LEAVES)
        )
        ties[concat_ranges(group_starts[is_equal] + 1, sizes[is_equal] - 1)] = True
        unsorted_groups.append((group_starts[is_deep], sizes[is_deep]))
        is_active = ~(is_equal | is_deep)
        group_starts, sizes, prefix_lengths = (
            group_starts[is_active],
            sizes[is_active],
            prefix_lengths[is_active],
        )

        active_suffixes = suffixes[concat_ranges(group_starts, sizes)]
        keys = key_view[active_suffixes + np.repeat(prefix_lengths, sizes)].astype(
            np.uint64
        )
        if (excess_bytes := np.maximum(prefix_lengths + _KEY_BYTES - depth, 0)).any():
            keys >>= np.repeat(8 * excess_bytes.astype(np.uint64), sizes)
        offsets = sizes_to_offsets(sizes)[:-1]
        pivots = np.repeat(
            _median_of_three(*(keys[offsets + sizes * n // 4] for n in (1, 2, 3))),
            sizes,
        )

        partitions = []
        for mask, step in (
            (keys < pivots, 0),
            (keys == pivots, _KEY_BYTES),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            suffixes[concat_ranges(group_starts, counts)] = active_suffixes.compress(
                mask
            )
            needs_sort = counts > 1
            partitions.append(
                (
                    group_starts[needs_sort],
                    counts[needs_sort],
                    prefix_lengths[needs_sort] + step,
                )
            )
            group_starts = group_starts + counts
        group_starts, sizes, prefix_lengths = map(np.concatenate, zip(*partitions))
    return tuple(map(np.concatenate, zip(*unsorted_groups)))


def _median_of_three(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return np.clip(third, np.minimum(first, second), np.maximum(first, second))


class _BlindTries:
    """Binary blind tries, one for each contiguous group of suffixes.

    A node stores only the bit position at which its two subtrees differ. A suffix is inserted by
    following those bits to a leaf, comparing it with that leaf alone, and branching at the first
    differing bit. The node created for suffix ``i`` is node ``i``; a link to its leaf is ``~i``.
    """

    def __init__(
        self, data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
    ):
        n_suffixes = len(suffixes)
        group_starts = sizes_to_offsets(sizes)[:-1]
        self._data = data
        self._suffixes = suffixes
        self._depth = depth
        self._branch_bits = np.zeros(n_suffixes, np.int64)
        self._links = np.append(np.zeros(2 * n_suffixes, np.int64), ~group_starts)
        self._roots = 2 * n_suffixes + np.repeat(np.arange(len(sizes)), sizes)
        self._twins = np.zeros(n_suffixes, np.int64)
        self._twin_numbers = np.zeros(n_suffixes, np.int64)
        for offset in range(1, sizes.max(initial=0)):
            self._insert(group_starts[sizes > offset] + offset)

    def _bit(self, suffix_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._data[self._suffixes[suffix_ids] + (bits >> 3)] >> (7 - (bits & 7)) & 1
        )

    def _descend(self, suffix_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return each suffix's first link to a leaf or a node branching at or past ``stop_bits``."""
        slots = self._roots[suffix_ids]
        active = np.arange(len(suffix_ids))
        while len(active):
            nodes = self._links[slots[active]]
            should_descend = (nodes >= 0) & (
                self._branch_bits[nodes] < stop_bits[active]
            )
            active = active[should_descend]
            nodes = nodes[should_descend]
            slots[active] = 2 * nodes + self._bit(
                suffix_ids[active], self._branch_bits[nodes]
            )
        return slots

    def _insert(self, suffix_ids: np.ndarray) -> None:
        """Insert a batch of suffixes, at most one per trie."""
        leaves = ~self._links[
            self._descend(suffix_ids, np.full(len(suffix_ids), 8 * self._depth))
        ]
        prefixes = sliding_window_view(self._data, self._depth)
        differences = (
            prefixes[self._suffixes[suffix_ids]] ^ prefixes[self._suffixes[leaves]]
        )
        lcp_lengths = (differences != 0).argmax(axis=1)
        first_diffs = differences[np.arange(len(suffix_ids)), lcp_lengths]

        is_duplicate = first_diffs == 0
        self._twins[leaves[is_duplicate]] += 1
        self._twin_numbers[suffix_ids[is_duplicate]] = self._twins[leaves[is_duplicate]]

        bit_lengths = np.frexp(first_diffs)[1]
        suffix_ids = suffix_ids[~is_duplicate]
        bits = (8 * lcp_lengths + 8 - bit_lengths)[~is_duplicate]
        slots = self._descend(suffix_ids, bits)
        sides = self._bit(suffix_ids, bits)
        self._branch_bits[suffix_ids] = bits
        self._links[2 * suffix_ids + sides] = ~suffix_ids
        self._links[2 * suffix_ids + 1 - sides] = self._links[slots]
        self._links[slots] = suffix_ids

    def leaf_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's rank within its trie and whether it ties with the previous suffix."""
        ranks = self._twin_numbers.copy()
        suffix_ids = np.arange(len(self._suffixes))
        nodes = self._links[self._roots]
        while (is_internal := nodes >= 0).any():
            suffix_ids = suffix_ids[is_internal]
            nodes = nodes[is_internal]
            sides = self._bit(suffix_ids, self._branch_bits[nodes])
            left_subtree_sizes = np.bincount(nodes[sides == 0], minlength=len(ranks))
            ranks[suffix_ids] += sides * left_subtree_sizes[nodes]
            nodes = self._links[2 * nodes + sides]
        return ranks, self._twin_numbers > 0
