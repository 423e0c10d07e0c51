"""Vectorized scanning for the boundaries of typed bytes values and their members.

Positions are ascending offsets into a single byte array. Malformed input raises one of
:data:`DECODE_ERRORS`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kvflow.formats import cells
from kvflow.formats.typed_bytes import LAYOUTS, MalformedValue, Tag, decode_at

DECODE_ERRORS = (MalformedValue, IndexError, pa.ArrowInvalid)

# Header size in bytes, indexed by tag: the tag plus any length, count or fixed-width value.
HEADER_SIZES = np.full(256, -1)
HEADER_SIZES[[Tag.BYTES, Tag.STRING, Tag.VECTOR, Tag.LIST, Tag.MAP]] = 5, 5, 5, 1, 5
HEADER_SIZES[list(LAYOUTS)] = [
    1 + np.dtype(layout).itemsize for layout in LAYOUTS.values()
]

# One vectorized NumPy step costs about as much as scanning this many values individually.
VALUES_PER_STEP = 16

_MAX_RECURSION = 64


def read_tags(stored: pa.Array) -> np.ndarray:
    """Return each cell's first byte. Empty cells get ``END_OF_LIST``, which starts no value."""
    data, offsets = cells.to_offsets(stored)
    tags = np.full(len(stored), Tag.END_OF_LIST, np.uint8)
    is_nonempty = np.diff(offsets) > 0
    tags[is_nonempty] = data[offsets[:-1][is_nonempty]]
    return tags


def is_container(tags: np.ndarray) -> np.ndarray:
    return (tags >= Tag.VECTOR) & (tags <= Tag.MAP)


def check_end_offsets(ends: np.ndarray, expected: np.ndarray) -> None:
    if not np.array_equal(ends, expected):
        raise MalformedValue("a value is longer or shorter than it says")


def find_value_ends(
    data: np.ndarray, positions: np.ndarray, depth: int = 0
) -> np.ndarray:
    """Return the end offsets of the values starting at ``positions``, regardless of type."""
    tags = data[positions]
    if tags.max(initial=0) > Tag.MAP:
        raise MalformedValue(f"unknown type tag {tags.max()}")
    ends = positions + HEADER_SIZES[tags]
    for tag, payload_type in (
        (Tag.BYTES, cells.CELL_TYPE),
        (Tag.STRING, pa.large_string()),
    ):
        if len(rows := np.flatnonzero(tags == tag)):
            ends[rows] += cells.read_numbers_at(data, positions[rows] + 1, ">I")
            cells.cut(data, positions[rows] + 5, ends[rows]).cast(payload_type)
    if len(rows := np.flatnonzero(tags >= Tag.VECTOR)):
        ends[rows] = locate_members(data, positions[rows], depth + 1)[2]
    return ends


def locate_members(
    data: np.ndarray, positions: np.ndarray, depth: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member offsets, member counts and end offsets of the containers at ``positions``.

    A map's members are its alternating keys and values. Each step advances every unfinished
    container by one member. The last few, much longer than the rest, are scanned individually.
    """
    tags = data[positions]
    limits = np.append(positions[1:], len(data))
    remaining = np.full(len(positions), -1)
    has_count = tags != Tag.LIST
    remaining[has_count] = cells.read_numbers_at(data, positions[has_count] + 1, ">I")
    remaining[tags == Tag.MAP] *= 2
    ends = positions + HEADER_SIZES[tags]
    rows = np.flatnonzero(remaining)
    start_chunks = [positions[:0]]
    while len(rows) >= VALUES_PER_STEP and depth < _MAX_RECURSION:
        if (ends[rows] >= limits[rows]).any():
            raise MalformedValue("a value is cut short")
        is_list_end = (remaining[rows] < 0) & (data[ends[rows]] == Tag.END_OF_LIST)
        ends[rows[is_list_end]] += 1
        rows = rows[~is_list_end]
        start_chunks.append(ends[rows])
        ends[rows] = find_value_ends(data, start_chunks[-1], depth)
        remaining[rows] -= 1
        rows = rows[remaining[rows] != 0]
    for row in rows:
        *starts, ends[row] = _scan_members(
            memoryview(data), int(ends[row]), int(remaining[row])
        )
        start_chunks.append(np.array(starts, np.int64))
    starts = np.sort(np.concatenate(start_chunks))
    return starts, np.diff(np.searchsorted(starts, positions), append=len(starts)), ends


def split_containers(
    stored: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Flatten the containers in a column of well-formed values by one level.

    Return their row indices, a mask of which are maps, their member counts and the members.
    """
    data, offsets = cells.to_offsets(stored)
    tags = data[offsets[:-1]]
    container_rows = np.flatnonzero(is_container(tags))
    starts, counts, ends = locate_members(data, offsets[container_rows])
    # A member ends at the start of the next member or at the end of its container's payload.
    limits = np.repeat(ends - (tags[container_rows] == Tag.LIST), counts)
    members = cells.cut(
        data, starts, np.minimum(np.append(starts, len(data))[1:], limits)
    )
    return container_rows, tags[container_rows] == Tag.MAP, counts, members


def is_well_formed(stored: pa.Array) -> np.ndarray:
    """Return whether each cell holds exactly one value, without raising on malformed input."""
    data, offsets = cells.to_offsets(stored)
    return _find_validated_ends(data, offsets[:-1], offsets[1:]) == offsets[1:]


def _find_validated_ends(
    data: np.ndarray, positions: np.ndarray, limits: np.ndarray, depth: int = 0
) -> np.ndarray:
    """Like :func:`find_value_ends`, but return -1 if a value is malformed or exceeds its limit."""
    tags = np.full(len(positions), Tag.END_OF_LIST)
    tags[positions < limits] = data[positions[positions < limits]]
    ends = positions + HEADER_SIZES[tags]
    tags[ends > limits] = Tag.END_OF_LIST
    declared_sizes = np.where(tags == Tag.LIST, -1, 0)
    has_size = np.isin(tags, [Tag.BYTES, Tag.STRING, Tag.VECTOR, Tag.MAP])
    declared_sizes[has_size] = cells.read_numbers_at(
        data, positions[has_size] + 1, ">I"
    )
    ends += np.where(is_container(tags), 0, declared_sizes)
    ends[(tags > Tag.MAP) | (ends > limits)] = -1
    if len(string_rows := np.flatnonzero((tags == Tag.STRING) & (ends >= 0))):
        payloads = cells.cut(data, positions[string_rows] + 5, ends[string_rows])
        try:
            payloads.cast(pa.large_string())
        except pa.ArrowInvalid:
            ends[string_rows[~cells.is_valid_utf8(payloads)]] = -1

    remaining = np.where(is_container(tags), declared_sizes << (tags == Tag.MAP), 0)
    rows = np.flatnonzero(remaining)
    while len(rows) >= VALUES_PER_STEP and depth < _MAX_RECURSION:
        is_end_marker = data[np.minimum(ends[rows], len(data) - 1)] == Tag.END_OF_LIST
        is_list_end = (
            is_end_marker & (remaining[rows] < 0) & (ends[rows] < limits[rows])
        )
        ends[rows[is_list_end]] += 1
        rows = rows[~is_list_end]
        ends[rows] = _find_validated_ends(data, ends[rows], limits[rows], depth + 1)
        remaining[rows] -= 1
        rows = rows[(remaining[rows] != 0) & (ends[rows] >= 0)]
    for row in rows:
        try:
            bounded_view = memoryview(data)[: limits[row]]
            ends[row] = _scan_members(
                bounded_view, int(ends[row]), int(remaining[row])
            )[-1]
        except DECODE_ERRORS:
            ends[row] = -1
    return ends


def _scan_members(data: memoryview, position: int, remaining: int) -> list[int]:
    """Return the start offsets of a container's remaining members, followed by its end offset."""
    starts = []
    while len(starts) < remaining or (
        remaining < 0 and data[position] != Tag.END_OF_LIST
    ):
        starts.append(position)
        position = decode_at(data, position)[1]
    return [*starts, position + (remaining < 0)]
