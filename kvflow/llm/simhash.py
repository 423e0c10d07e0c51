"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

If two fingerprints are within Hamming distance d, they are within d / 2 on at least one of their
two 32-bit segments. Each fingerprint therefore probes a small Hamming ball around each segment,
and candidates are verified against the full distance (Norouzi, Punjani and Fleet, CVPR 2012).
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvflow.llm.documents import map_values, pack, text_or_empty
from kvflow.operators.graphs import connected_components
from kvflow.operators.joins import lookup_join, salted_join
from kvflow.session import materialize, materialize_with_metrics, create_local_df

# Hamming balls grow rapidly with radius; this limit caps the broadcast mask table at 100,000 rows.
MAX_DISTANCE = 4

_SEED = 42
_SEGMENT_BITS = 32
_SHINGLES_PER_BATCH = 50_000


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` (``bigint``) for each row.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes, counting duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text with no words has
    fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list:
        return [[_simhash(text, shingle_words) for text in texts.to_pylist()]]

    return map_values(
        docs, text_or_empty().cast("binary"), fingerprint_batch, "fingerprint long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_cell: int = 256
) -> DataFrame:
    """Return all pairs of ``fingerprints`` within ``max_distance`` bits, as ``source < target``.

    The input must be deduplicated. A cell is the index bucket of fingerprints that share a value
    for one segment. Near-duplicates skew toward a few cells, so a cell with more than ``max_cell``
    entries is never joined in full. Instead, its probes are expanded over the other segment and
    matched by exact lookup. This bounds the work per fingerprint without missing any pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits")
    probes = _generate_probes(
        fingerprints.select(F.col("fingerprint").alias("source")), max_distance
    )
    cell_sizes = (
        probes.where("flips = 0").groupBy("cell").agg(F.count("*").alias("crowd"))
    )
    hot_cells, metrics = materialize_with_metrics(
        cell_sizes.where(F.col("crowd") > max_cell), cells=F.count("*")
    )
    probes = lookup_join(probes, hot_cells, "cell", spread_by="source")

    cold_probes = probes.where("crowd IS NULL")
    index_entries = cold_probes.where("flips = 0").selectExpr(
        "cell", "source AS target"
    )
    pairs = cold_probes.join(index_entries, "cell").select("source", "target")
    if metrics["cells"]:
        pairs = pairs.union(
            _expand_probes(probes.where("crowd > 0"), fingerprints, max_distance)
        )
    distance = F.bit_count(F.col("source").bitwiseXOR(F.col("target")))
    near_pairs = pairs.where(distance.between(1, max_distance))
    ordered_cols = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return near_pairs.selectExpr(*ordered_cols).distinct()


def _hamming_ball_masks(segment: int, radius: int) -> list[int]:
    """Return all signed 64-bit XOR masks that flip at most ``radius`` bits of a segment."""
    positions = range(segment * _SEGMENT_BITS, (segment + 1) * _SEGMENT_BITS)
    bits = [-(1 << 63) if position == 63 else 1 << position for position in positions]
    return [
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _segment_radius(segment: int, max_distance: int) -> int:
    """Return a segment's search radius. Pairs outside both radii exceed ``max_distance``."""
    return (max_distance - segment) // 2


def _cell_key(fingerprint: Column) -> Column:
    shifted = F.call_function(
        "shiftright", fingerprint, F.col("segment") * _SEGMENT_BITS
    )
    return 2 * shifted.bitwiseAND((1 << _SEGMENT_BITS) - 1) + F.col("segment")


def _generate_probes(sources: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per probe: ``source``, ``segment``, XOR mask ``flips`` and target ``cell``."""
    masks_sql = ", ".join(
        f"({segment}, {mask}L)"
        for segment in (0, 1)
        for mask in _hamming_ball_masks(segment, _segment_radius(segment, max_distance))
    )
    probes = sources.selectExpr(
        "source", f"inline(array({masks_sql})) AS (segment, flips)"
    )
    probes = probes.withColumn(
        "cell", _cell_key(F.col("source").bitwiseXOR(F.col("flips")))
    )
    # Matches are symmetric, so neighbouring cells only need to be probed in one direction.
    return probes.where(F.col("cell") <= _cell_key(F.col("source")))


def _expand_probes(
    probes: DataFrame, fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    masks = [
        (segment, n_flipped, mask)
        for segment in (0, 1)
        for n_flipped in range(_segment_radius(segment, max_distance) + 1)
        for mask in _hamming_ball_masks(1 - segment, max_distance - n_flipped)
    ]
    masks = create_local_df(
        probes.sparkSession, masks, "segment int, spent int, rest long"
    )
    candidates = (
        probes.withColumn("spent", F.bit_count("flips"))
        .join(F.broadcast(masks), ["segment", "spent"])
        .selectExpr("source", "source ^ flips ^ rest AS target")
    )
    targets = fingerprints.select(F.col("fingerprint").alias("target"))
    return candidates.join(targets, "target", "semi").select("source", "target")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are connected if their fingerprints (see :func:`compute_fingerprints`) differ in at
    most ``max_distance`` bits, and ``component_id`` is the smallest id in the connected component.
    Fingerprints are deduplicated before the search. Texts with no words share fingerprint 0 and
    are matched like any others. Rows with a null id also form edges but never supply the
    ``component_id``, which is null for a component containing only such rows.
    """
    doc_fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        materialize(find_near_pairs(distinct, max_distance))
    )
    members = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("component", F.coalesce("component", "fingerprint"))
        .drop("component_size")
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = salted_join(members, component_ids, "component", spread_by="fingerprint")
    labeled = labeled.select("fingerprint", "component_id")
    grouped = salted_join(doc_fingerprints, labeled, "fingerprint", spread_by="doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id
    cannot be identified as duplicates and are always kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.where("doc_id = component_id").select("doc_id")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = pack(docs, doc_id=F.col("doc_id")).join(
        canonical_ids, "doc_id", "semi"
    )
    deduplicated = (
        deduplicated.withColumn("place", row_number).where("place = 1").select("row.*")
    )
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))
