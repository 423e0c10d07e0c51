"""Rewrite columns of mixed-type typed bytes, one nesting level at a time.

The top-down pass extracts the members of all containers at a level in one batch. The bottom-up
pass rewrites each level's scalars by type and rebuilds its containers from the level below.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kvflow.formats import cells, typed_bytes, typed_walk
from kvflow.formats.typed_bytes import Tag
from kvflow.formats.typed_columns import encode_column, read_scalars

# Deeper nesting is rare enough that those values are better processed individually.
MAX_VECTORIZED_DEPTH = 8


class RewriteRules(NamedTuple):
    """Callbacks that encode scalars of one type, lists and maps as cells."""

    of_scalars: Callable[[type, pa.Array], pa.Array]
    of_lists: Callable[[np.ndarray, pa.Array], pa.Array]
    of_maps: Callable[[np.ndarray, pa.Array, pa.Array], pa.Array]

    def apply(
        self, stored: pa.Array, max_depth: int, fallback: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Rewrite well-formed values down to ``max_depth``, passing deeper ones to ``fallback``."""
        if not len(stored):
            return stored
        if not max_depth:
            return fallback(stored)
        container_rows, is_map, counts, members = typed_walk.split_containers(stored)
        members = self.apply(members, max_depth - 1, fallback)

        in_map = np.repeat(is_map, counts)
        keys, values = (
            members.take(np.flatnonzero(in_map)[start::2]) for start in (0, 1)
        )
        rows = [container_rows[~is_map], container_rows[is_map]]
        rewritten = [
            self.of_lists(counts[~is_map], members.filter(~in_map)),
            self.of_maps(counts[is_map] // 2, keys, values),
        ]
        for kind, (scalar_rows, scalars) in read_scalars(stored).items():
            rows.append(scalar_rows)
            rewritten.append(self.of_scalars(kind, scalars))
        return pa.concat_arrays(rewritten).take(
            np.argsort(np.concatenate(rows), kind="stable")
        )


def _normalize_scalars(kind: type, scalars: pa.Array) -> pa.Array:
    return encode_column(scalars)


def _normalize_grouping_scalars(kind: type, scalars: pa.Array) -> pa.Array:
    if kind is float:
        scalars = pc.if_else(pc.is_nan(scalars), np.nan, pc.add(scalars, 0.0))
    return encode_column(scalars)


def _encode_with_counts(
    tags: np.ndarray, counts: np.ndarray, members: pa.Array
) -> pa.Array:
    headers = cells.from_numbers(tags, "B"), cells.from_numbers(counts, ">i")
    return cells.joined(*headers, cells.concat_groups(members, counts))


def _normalize_lists(counts: np.ndarray, items: pa.Array) -> pa.Array:
    return _encode_with_counts(np.where(counts, Tag.VECTOR, Tag.MAP), counts, items)


def _normalize_maps(counts: np.ndarray, keys: pa.Array, values: pa.Array) -> pa.Array:
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    dedup_keys = parent_indices << 32 | pc.rank(
        keys, tiebreaker="dense"
    ).to_numpy().astype(np.int64)
    last_indices = len(keys) - 1 - np.unique(dedup_keys[::-1], return_index=True)[1]
    counts = np.bincount(parent_indices[last_indices], minlength=len(counts))
    return _encode_with_counts(
        np.full(len(counts), Tag.MAP),
        counts,
        cells.joined(keys, values).take(last_indices),
    )


def normal_forms(stored: pa.Array, for_grouping: bool = True) -> pa.Array:
    """Return the canonical encoding of each well-formed value.

    With ``for_grouping``, NaNs and signed zeros are also normalized.
    """
    encode = typed_bytes.encode_emitted if for_grouping else typed_bytes.encode
    fallback = partial(
        cells.map_distinct, lambda cell: encode(typed_bytes.decode(cell))
    )
    normalize_scalars = (
        _normalize_grouping_scalars if for_grouping else _normalize_scalars
    )
    return RewriteRules(normalize_scalars, _normalize_lists, _normalize_maps).apply(
        stored, MAX_VECTORIZED_DEPTH, fallback
    )
