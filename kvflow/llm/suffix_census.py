"""Classify the anchors in each block of a corpus as unique, shared or hot.

Anchors are hash-partitioned into *count partitions* (the ``census`` column). An anchor present in
every block would overload its partition, so counts are aggregated in two stages. A *relay*
pre-aggregates the counts that ``fan_in`` blocks report to a subset of the partitions, and later
routes the classifications back. For any one anchor, a relay receives at most ``fan_in`` records,
and a count partition receives one record per ``fan_in`` blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.llm.arrays import binary_array, flatten_bytes, run_starts

UNIQUE, SHARED, HOT = range(3)

REPORT_SCHEMA = "census long, tags binary, repeats binary, block long"

_PARTIAL_COUNTS_SCHEMA = "census long, tags binary, repeats binary, relay long"
_RELAY_RESPONSE_SCHEMA = "relay long, census long, kinds binary"
_BLOCK_RESPONSE_SCHEMA = "block long, census long, kinds binary"
_MAX_REPEATS = np.iinfo(np.uint32).max


def relay_id(partition_col: str, fan_in: int) -> Column:
    """Return the id of the relay from a row's ``block`` to the partition in ``partition_col``."""
    return F.expr(f"block div {fan_in} * {fan_in} + {partition_col} % {fan_in}")


def anchor_count_keys(anchors: np.ndarray, n_partitions: int) -> np.ndarray:
    """Encode each anchor as a count partition id and a 32-bit tag.

    Anchors with colliding keys are counted together, so collisions never hide a duplicate.
    """
    return ((anchors >> 32) % n_partitions << 32 | anchors & 0xFFFFFFFF).astype(
        np.int64
    )


def count_block_anchors(block_id: pa.Scalar, keys: np.ndarray) -> pa.Table:
    """Return a block's anchor tags and their repeat counts, with one row per count partition."""
    counts = _group_by_partition(*np.unique(keys, return_counts=True))
    return counts.append_column("block", pa.repeat(block_id, len(counts)))


def classify_block_anchors(
    reports: DataFrame, hot_repeats: int, fan_in: int
) -> DataFrame:
    """Return ``block``, ``census`` and ``kinds`` (the class of each anchor) for each report."""

    def group_by_relay():
        return reports.withColumn("relay", relay_id("census", fan_in)).groupBy("relay")

    partial_counts = (
        group_by_relay().applyInArrow(sum_up, _PARTIAL_COUNTS_SCHEMA).groupBy("census")
    )
    relay_kinds = partial_counts.applyInArrow(
        lambda table: classify_relay_anchors(table, hot_repeats), _RELAY_RESPONSE_SCHEMA
    )
    return (
        group_by_relay()
        .cogroup(relay_kinds.groupBy("relay"))
        .applyInArrow(hand_back, _BLOCK_RESPONSE_SCHEMA)
    )


def sum_up(reports: pa.Table) -> pa.Table:
    """Pre-aggregate a relay's reports into partial counts, with one row per count partition."""
    keys, counts, _, _ = _aggregate_counts(reports)
    partial_counts = _group_by_partition(keys, counts)
    return partial_counts.append_column(
        "relay", pa.repeat(reports["relay"][0], len(partial_counts))
    )


def classify_relay_anchors(partial_counts: pa.Table, hot_repeats: int) -> pa.Table:
    """Classify each relay's anchors by their total counts, preserving input order."""
    _, counts, key_indices, offsets = _aggregate_counts(partial_counts)
    kinds = np.select([counts - 1 > hot_repeats, counts > 1], [HOT, SHARED], UNIQUE)
    kinds = binary_array(kinds.astype(np.uint8)[key_indices], offsets)
    return partial_counts.select(["relay", "census"]).append_column("kinds", kinds)


def hand_back(reports: pa.Table, verdicts: pa.Table) -> pa.Table:
    """Map a relay's anchor classifications (``verdicts``) back to the per-block reports."""
    _, _, key_indices, offsets = _aggregate_counts(reports)
    kinds = binary_array(
        flatten_bytes(verdicts.sort_by("census")["kinds"])[0][key_indices], offsets
    )
    return reports.select(["block", "census"]).append_column("kinds", kinds)


def _group_by_partition(keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    starts = run_starts(keys >> 32)
    offsets = np.append(starts, len(keys))
    repeats = np.minimum(counts - 1, _MAX_REPEATS)
    return pa.table(
        {
            "census": keys[starts] >> 32,
            "tags": binary_array(keys.astype(np.uint32), offsets),
            "repeats": binary_array(repeats.astype(np.uint32), offsets),
        }
    )


def _aggregate_counts(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, their total counts, each entry's key index and the row offsets."""
    tags, byte_offsets = flatten_bytes(table["tags"])
    offsets = byte_offsets // 4
    entries = np.repeat(table["census"].to_numpy() << 32, np.diff(offsets)) | tags.view(
        np.uint32
    )
    keys, key_indices, counts = np.unique(
        entries, return_inverse=True, return_counts=True
    )
    repeats = np.bincount(
        key_indices, flatten_bytes(table["repeats"])[0].view(np.uint32)
    )
    return keys, counts + repeats.astype(np.int64), key_indices, offsets
