"""An Aho-Corasick automaton for large alphabets, stored in three flat arrays (16 bytes per state).

Each trie edge packs its source state and symbol into one integer. States are numbered breadth
first, so the edge array is sorted and an edge's index is its target state. A state depends only on
the last few symbols, so a long text is split into overlapping lanes that advance together in
vectorized steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kvflow.llm.arrays import sizes_to_offsets

_LANE_LENGTH_FACTOR = 4


class WordAutomaton:
    """Matches patterns defined as slices of ``symbols`` with the given ``starts`` and ``lengths``.

    Symbols are positive integers; 0 represents any symbol that appears in no pattern.
    ``accepting`` holds each pattern's accepting state, which duplicate patterns share.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._depth = int(lengths.max(initial=1))
        self.accepting = np.zeros(len(starts), np.int64)
        levels = [np.array([-1])]
        for depth in range(self._depth):
            active = np.flatnonzero(lengths > depth)
            edges = self.accepting[active] << 32 | symbols[starts[active] + depth]
            edges, edge_indices = np.unique(edges, return_inverse=True)
            self.accepting[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        level_offsets = sizes_to_offsets(list(map(len, levels)))
        self._edges = np.concatenate([*levels, [np.iinfo(np.int64).max]])
        del levels

        # Each state's failure link (longest proper suffix in the trie) and output link (longest
        # suffix that is an accepting state).
        self._failures, self._outputs = np.zeros((2, level_offsets[-1]), np.int32)
        self._outputs[self.accepting] = self.accepting
        for start, end in pairwise(level_offsets[2:]):
            edges = self._edges[start:end]
            outputs = self._outputs[start:end]
            self._failures[start:end] = self._step(
                self._failures[edges >> 32], edges & 0xFFFFFFFF
            )
            np.maximum(outputs, self._outputs[self._failures[start:end]], out=outputs)

    def matches(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and accepting states of matches, longest first per position."""
        overlap = self._depth - 1
        stride = _LANE_LENGTH_FACTOR * self._depth
        lanes = sliding_window_view(
            np.pad(symbols, (overlap, stride)), overlap + stride
        )[::stride]
        states = np.zeros(len(lanes), np.int32)
        state_history = []
        for column in lanes.T:
            states = self._step(states, column)
            state_history.append(states)
        match_states = self._outputs[np.column_stack(state_history[overlap:]).ravel()]
        positions = np.arange(len(match_states))
        while len(positions := positions[match_states > 0]):
            match_states = match_states[match_states > 0]
            yield positions, match_states
            match_states = self._outputs[self._failures[match_states]]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links when no edge matches."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | symbols[pending]
            edge_indices = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges[edge_indices] == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self._failures[states[needs_fallback]]
        return next_states
