"""Remove passages that also occur in an earlier document, using a distributed suffix array.

The corpus is partitioned into *blocks* of whole documents, and its suffixes into *buckets* by
anchor (see :mod:`kvflow.llm.suffix_pieces`). Equal windows land in the same bucket, so suffixes
only need to be sorted within each bucket.

1. Blocks emit four bytes per anchor, and :mod:`kvflow.llm.suffix_census` determines which anchors
   occur more than once. A suffix with a unique anchor has no duplicates, so most text skips step 2.
2. Blocks send the pieces for the remaining anchors as one compressed payload (``parcel``) per
   *sort partition* (``shelf``), which is a group of buckets. Each bucket is sorted with
   :mod:`kvflow.llm.deep_shallow` to find the duplicate byte ranges.
3. Blocks remove those ranges.

Each block deduplicates its pieces before sending them. To limit skew, the windows of a hot anchor
are hashed individually across all buckets and routed through a *relay*, which forwards only the
earliest of any equal windows. If a passage occurs in each of n blocks, no task receives more than
about sqrt(n) records for it.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    run_starts,
    struct_array,
)
from kvflow.llm.documents import text_or_empty
from kvflow.llm.suffix_census import (
    HOT,
    REPORT_SCHEMA,
    UNIQUE,
    classify_block_anchors,
    count_block_anchors,
    anchor_count_keys,
    relay_id,
)
from kvflow.llm.suffix_pieces import (
    MAX_OWNER_ID,
    MIN_LENGTH,
    CoveredRanges,
    PieceCombiner,
    WindowRuns,
    find_anchored_runs,
    find_repeated_ranges,
)
from kvflow.session import ship_package

_BLOCKS_PER_COUNT_PARTITION = 4
_BLOCKS_PER_SORT_PARTITION = 6
_BUCKETS_PER_SORT_PARTITION = 16

# Payload layout: one metadata record per piece, followed by the concatenated piece bytes.
_PIECE_METADATA_DTYPE = np.dtype(
    [("number", "<i4"), ("owner", "<i8"), ("size", "<i4"), ("bucket", "u1")]
)

_PAYLOAD_SCHEMA = "shelf long, is_hot boolean, block long, pieces long, parcel binary"
_COVERAGE_SCHEMA = "block long, number int, low int, high int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = 4 << 20,
    hot_repeats: int = 20_000,
    fan_in: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes per row.

    A byte is removed if it is part of a ``length``-byte substring that also occurs in a document
    with a smaller ``doc_id``. Substrings never cross document boundaries and are matched against
    the original input. ``kept`` is binary because a span may end inside a UTF-8 character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last.

    ``block_bytes`` is the amount of text a task holds at a time, although longer documents can
    exceed it. An anchor is hot if it repeats more than ``hot_repeats`` times in the corpus. Each
    relay serves ``fan_in`` blocks, or the square root of the block count if that is larger. These
    three tuning parameters do not affect the result.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"Passages must have at least {MIN_LENGTH} bytes")
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.length("text") + F.lit(8).cast("long"))).first()[0] or 0
    )
    n_blocks = max(
        total_bytes // block_bytes + 1,
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_count_partitions = n_blocks // _BLOCKS_PER_COUNT_PARTITION + 1
    n_sort_partitions = n_blocks // _BLOCKS_PER_SORT_PARTITION + 1
    fan_in = max(fan_in, math.isqrt(n_blocks))

    def group_by_block():
        # Spark shuffles the texts once and reuses the exchange in all three steps.
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
        return texts.withColumn("block", block_id).groupBy("block")

    def count_anchors(rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, length, n_count_partitions)
        return count_block_anchors(block.number, block.keys)

    def build_payloads(rows: pa.Table, anchor_kinds: pa.Table) -> pa.Table:
        return _CandidatePieces(
            _DocumentBlock(rows, length, n_count_partitions), anchor_kinds
        ).parcels(n_sort_partitions)

    def remove_duplicates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, length, n_count_partitions)
        has_kinds = pc.field("kinds").is_valid()
        candidates = _CandidatePieces(block, responses.filter(has_kinds))
        return block.without(*candidates.stretches(responses.filter(~has_kinds)))

    anchor_kinds = classify_block_anchors(
        group_by_block().applyInArrow(count_anchors, REPORT_SCHEMA), hot_repeats, fan_in
    )
    payloads = (
        group_by_block()
        .cogroup(anchor_kinds.groupBy("block"))
        .applyInArrow(build_payloads, _PAYLOAD_SCHEMA)
    )
    responses = anchor_kinds.unionByName(
        _find_duplicate_ranges(payloads, length, fan_in), allowMissingColumns=True
    )
    return (
        group_by_block()
        .cogroup(responses.groupBy("block"))
        .applyInArrow(remove_duplicates, _RESULT_SCHEMA)
    )


def _find_duplicate_ranges(parcels: DataFrame, length: int, fan_in: int) -> DataFrame:
    """Find the duplicate byte range of each piece.

    Relays emit the ranges for the pieces they filter out, and sort partitions emit the rest.
    """

    def group_by_destination():
        # Relays use negative keys so that they can share one shuffle with the sort partitions.
        destination = F.when(F.col("is_hot"), -1 - relay_id("shelf", fan_in)).otherwise(
            F.col("shelf")
        )
        return parcels.withColumn("station", destination).groupBy("station")

    def find_duplicates(direct: pa.Table, relayed: pa.Table) -> pa.Table:
        return _find_partition_duplicates(
            pa.concat_tables([direct.select(relayed.column_names), relayed]), length
        )

    forwarded = (
        group_by_destination()
        .applyInArrow(_combine_hot_payloads, _PAYLOAD_SCHEMA)
        .groupBy("shelf")
    )
    return (
        group_by_destination()
        .cogroup(forwarded)
        .applyInArrow(find_duplicates, _COVERAGE_SCHEMA)
    )


class _DocumentBlock:
    """A block of documents and their anchors, sorted deterministically regardless of input order."""

    def __init__(self, rows: pa.Table, length: int, n_censuses: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0]
        self.doc_ids = rows["doc_id"]
        self.length = length
        self.data, self.offsets = flatten_bytes(rows["text"])
        owners = self.doc_ids.fill_null(MAX_OWNER_ID).to_numpy()
        self.runs = find_anchored_runs(self.data, self.offsets, owners, length)
        self.keys = anchor_count_keys(self.runs.anchors, n_censuses)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Return the result rows with the given byte ranges removed. Ranges must be ascending."""
        doc_indices = np.searchsorted(self.offsets, starts, "right") - 1
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        span_offsets = np.searchsorted(starts, self.offsets)

        boundaries = np.column_stack([starts, ends]).ravel()
        sizes = np.diff(boundaries, prepend=0, append=len(self.data))
        kept_bytes = self.data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.offsets),
                "spans": list_array(
                    struct_array(
                        start=starts - self.offsets[doc_indices[is_span_start]],
                        end=ends - self.offsets[doc_indices[is_span_start]],
                    ),
                    span_offsets,
                ),
                "kept": binary_array(
                    kept_bytes,
                    self.offsets - sizes_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


class _CandidatePieces:
    """A block's pieces with non-unique anchors, and their deduplicated form for the shuffle."""

    def __init__(self, block: _DocumentBlock, anchor_kinds: pa.Table):
        length = block.length
        kinds = flatten_bytes(anchor_kinds.sort_by("census")["kinds"])[0]
        kinds = kinds[np.unique(block.keys, return_inverse=True)[1]]
        self._block = block
        self._runs, run_indices = block.runs.take(kinds != UNIQUE).cut(length)
        self._whole = PieceCombiner(
            self._runs.pieces(block.data, length), self._runs.owners
        )

        is_hot = self._whole.pick(kinds[kinds != UNIQUE][run_indices] == HOT)
        data, offsets = flatten_bytes(self._whole.pieces)
        anchors = self._whole.pick(self._runs.anchors)
        distinct_runs = WindowRuns(
            offsets[:-1], np.diff(offsets) - length + 1, anchors, self._whole.owners
        )
        split_runs, self._parents = distinct_runs.cut(np.where(is_hot, 1, length))
        self._shifts = split_runs.starts - offsets[self._parents]
        self._sent = PieceCombiner(split_runs.pieces(data, length), split_runs.owners)
        self._anchors = self._sent.pick(split_runs.anchors)
        self._is_hot = self._sent.pick(is_hot[self._parents])

    def parcels(self, n_sort_partitions: int) -> pa.Table:
        """Pack the pieces into payloads for the sort partitions.

        Pieces with a hot anchor are single windows, partitioned by content hash instead of anchor.
        """
        hashes = self._anchors.copy()
        hot_pieces = self._sent.pieces.filter(self._is_hot).to_pylist()
        hashes[self._is_hot] = np.fromiter(
            map(xxhash.xxh64_intdigest, hot_pieces), np.uint64
        )
        partitions, buckets = np.divmod(
            hashes % (n_sort_partitions * _BUCKETS_PER_SORT_PARTITION),
            _BUCKETS_PER_SORT_PARTITION,
        )
        routing_keys = 2 * partitions.astype(np.int64) + self._is_hot
        # Keep pieces with the same anchor adjacent to improve compression.
        order = np.lexsort((hashes, routing_keys))
        pieces = self._sent.pieces.take(order)
        payload_starts = run_starts(routing_keys[order])
        sizes = pc.binary_length(pieces).to_numpy()
        metadata = np.rec.fromarrays(
            [order, self._sent.owners[order], sizes, buckets[order]],
            _PIECE_METADATA_DTYPE,
        )
        headers = {
            "shelf": routing_keys[order[payload_starts]] // 2,
            "is_hot": self._is_hot[order[payload_starts]],
            "block": pa.repeat(self._block.number, len(payload_starts)),
        }
        return _pack_payloads(pa.table(headers), metadata, pieces, payload_starts)

    def stretches(self, coverage: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Map the covered ranges of the shuffled pieces back to duplicate ranges in the block."""
        columns = (coverage[name].to_numpy() for name in ("number", "low", "high"))
        low, high = self._sent.spread(
            CoveredRanges.around(len(self._anchors), *columns)
        )
        n_pieces = len(self._whole.pieces)
        shifts = self._shifts
        merged = CoveredRanges.around(
            n_pieces, self._parents, low + shifts, high + shifts
        )
        low, high = self._whole.spread(merged)
        return (self._runs.starts + low)[low < high], (self._runs.starts + high)[
            low < high
        ]


def _pack_payloads(
    headers: pa.Table,
    metadata: np.ndarray,
    pieces: pa.Array,
    payload_starts: np.ndarray,
) -> pa.Table:
    """Build one compressed payload per ``headers`` row, splitting pieces at ``payload_starts``."""
    data, offsets = flatten_bytes(pieces)
    compress = zstandard.ZstdCompressor().compress
    payloads = [
        compress(
            metadata[start:end].tobytes()
            + data[offsets[start] : offsets[end]].tobytes()
        )
        for start, end in pairwise([*payload_starts, len(metadata)])
    ]
    with_counts = headers.append_column(
        "pieces", pa.array(np.diff(payload_starts, append=len(metadata)))
    )
    return with_counts.append_column("parcel", pa.array(payloads, pa.binary()))


def _unpack_payloads(parcels: pa.Table) -> tuple[np.ndarray, pa.Array]:
    metadata, data = bytearray(), bytearray()
    for payload, n_pieces in zip(parcels["parcel"], parcels["pieces"].to_pylist()):
        content = zstandard.decompress(payload.as_py())
        metadata += content[: n_pieces * _PIECE_METADATA_DTYPE.itemsize]
        data += content[n_pieces * _PIECE_METADATA_DTYPE.itemsize :]
    metadata = np.frombuffer(metadata, _PIECE_METADATA_DTYPE)
    return metadata, binary_array(
        np.frombuffer(data, np.uint8), sizes_to_offsets(metadata["size"])
    )


def _combine_hot_payloads(parcels: pa.Table) -> pa.Table:
    """Return a group's hot payloads, dropping windows found in an earlier document in the group."""
    parcels = parcels.filter(parcels["is_hot"])
    metadata, pieces = _unpack_payloads(parcels)
    combiner = PieceCombiner(pieces, metadata["owner"])
    earliest = np.flatnonzero(metadata["owner"] == combiner.owners[combiner.numbers])
    payload_indices = np.repeat(np.arange(len(parcels)), parcels["pieces"].to_numpy())[
        earliest
    ]
    payload_starts = run_starts(payload_indices)
    headers = parcels.select(["shelf", "is_hot", "block"]).take(
        payload_indices[payload_starts]
    )
    return _pack_payloads(
        headers, metadata[earliest], pieces.take(earliest), payload_starts
    )


def _find_partition_duplicates(parcels: pa.Table, length: int) -> pa.Table:
    """Find the covered ranges of a partition's pieces, building one suffix array per bucket."""
    metadata, pieces = _unpack_payloads(parcels)
    low, high = np.zeros((2, len(metadata)), np.int64)
    for bucket in range(_BUCKETS_PER_SORT_PARTITION):
        indices = np.flatnonzero(metadata["bucket"] == bucket)
        combiner = PieceCombiner(pieces.take(indices), metadata["owner"][indices])
        ranges = find_repeated_ranges(combiner.pieces, combiner.owners, length)
        low[indices], high[indices] = combiner.spread(ranges)
    block_ids = np.repeat(parcels["block"].to_numpy(), parcels["pieces"].to_numpy())
    columns = [
        block_ids,
        metadata["number"].copy(),
        low.astype(np.int32),
        high.astype(np.int32),
    ]
    return pa.table(columns, names=["block", "number", "low", "high"]).filter(
        low < high
    )
