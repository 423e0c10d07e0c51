"""Partition a corpus into size-bounded shards using extendible hashing.

A bucket contains the documents whose hashes start with its bit prefix. It splits on the next bit
if and only if it exceeds the size limit (Fagin, Nievergelt, Pippenger and Strong, TODS 1979). As a
corpus grows, shards that still fit therefore keep their names and their documents.

The directory maps each slot (a hash prefix of the global depth) to the local depth of its bucket.
An oversized slot points to a deeper directory page, so that a few very large documents do not
repeatedly double the entire directory.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.llm.documents import pack, text_or_empty
from kvflow.operators.joins import lookup_join
from kvflow.session import materialize_with_metrics
from kvflow.sources import filesystem

MAX_SHARD_BYTES = 32 << 20

_HASH_BITS = 62
_MANIFEST_DIR = "manifest"
_SHARDS_DIR = "shards"


class DirectoryPage(NamedTuple):
    """Mapping from each ``slot`` (a ``depth``-bit hash prefix) to its bucket's ``local_depth``."""

    depth: int
    slots: DataFrame


class Directory(NamedTuple):
    """Directory pages, plus the ``hash`` and ``n_bytes`` of the documents they were built from."""

    pages: list[DirectoryPage]
    sizes: DataFrame
    max_bytes: int

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column (``s`` followed by the bucket's bit prefix) based on ``hash``."""
        resolved = df.withColumn("bits", F.lit(None).cast("int"))
        for page in self.pages:
            resolved = _join_page(resolved, page).withColumn(
                "bits", F.coalesce("bits", "local_depth")
            )
            resolved = resolved.select(*df.columns, "bits")
        prefix = F.left(F.lpad(F.bin("hash"), _HASH_BITS, "0"), F.col("bits"))
        return resolved.select(*df.columns, F.concat(F.lit("s"), prefix).alias("shard"))

    def manifest(self) -> DataFrame:
        """Return ``local_depth``, ``n_docs``, ``n_bytes`` and ``oversized`` for each ``shard``."""
        return (
            self.look_up(self.sizes)
            .groupBy("shard", (F.length("shard") - 1).alias("local_depth"))
            .agg(F.count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes"))
            .withColumn("oversized", F.col("n_bytes") > self.max_bytes)
        )


def plan_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> Directory:
    """Build a directory by splitting buckets until each has at most ``max_bytes`` of UTF-8 text.

    Rows are hashed by ``doc_id``, or by text if the id is null; null text is treated as empty. Rows
    with the same hash cannot be split, so a document over the limit (including any rows with the
    same id) gets its own shard, flagged as oversized in the manifest. Empty buckets produce no
    shards.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    sizes, metrics = materialize_with_metrics(
        docs.select(
            _hash().alias("hash"), F.octet_length(text_or_empty()).alias("n_bytes")
        ),
        largest=F.coalesce(F.sum("n_bytes"), F.lit(0)),
    )
    pages, pending, depth = [], sizes, 0
    while metrics["largest"] is not None:
        next_depth = min(
            depth + (metrics["largest"] // max_bytes).bit_length() + 1, _HASH_BITS
        )
        slots, metrics = materialize_with_metrics(
            _split(pending, depth, next_depth, max_bytes),
            largest=F.max(F.when(F.col("local_depth").isNull(), F.col("slot_bytes"))),
        )
        depth = next_depth
        pages.append(DirectoryPage(depth, slots.drop("slot_bytes")))
        pending = (
            _join_page(pending, pages[-1])
            .where("local_depth IS NULL")
            .select(sizes.columns)
        )
    return Directory(pages, sizes, max_bytes)


def assign_shards(docs: DataFrame, directory: Directory) -> DataFrame:
    """Add or replace the ``shard`` column. ``directory`` must have been planned for ``docs``."""
    assigned = directory.look_up(pack(docs.drop("shard"), hash=_hash()))
    return assigned.select("row.*", "shard")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write each shard from :func:`plan_shards` as one Parquet file and return the manifest.

    ``path`` must not exist and is created atomically. All input columns are preserved, except that
    an existing ``shard`` column is replaced.
    """
    spark = docs.sparkSession
    path = filesystem.qualify(spark, path)
    directory = plan_shards(docs, max_bytes)
    with filesystem.new_folder(path) as staging_dir:
        directory.manifest().write.parquet(f"{staging_dir}/{_MANIFEST_DIR}")
        n_shards = spark.read.parquet(f"{staging_dir}/{_MANIFEST_DIR}").count()
        # Use twice as many partitions as shards so that few tasks write more than one shard.
        sharded = assign_shards(docs, directory).repartition(2 * n_shards + 1, "shard")
        writer = sharded.sortWithinPartitions("shard", "doc_id").write
        # Empty input has no partitions, so only an unpartitioned write preserves the schema.
        writer.parquet(
            f"{staging_dir}/{_SHARDS_DIR}", partitionBy="shard" if n_shards else None
        )
    return spark.read.parquet(f"{path}/{_MANIFEST_DIR}")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_shards`. Filters on ``shard`` use partition pruning."""
    return spark.read.parquet(f"{path}/{_SHARDS_DIR}")


def _hash() -> Column:
    hashed = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), text_or_empty()))
    return F.shiftrightunsigned(hashed, 64 - _HASH_BITS)


def _slot(depth: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - depth).alias("slot")


def _join_page(df: DataFrame, page: DirectoryPage) -> DataFrame:
    return lookup_join(
        df.select("*", _slot(page.depth)), page.slots, "slot", spread_by="hash"
    )


def _split(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """For each ``max_depth``-bit slot, find the first depth >= ``min_depth`` needing no split."""
    slots = sizes.groupBy(_slot(max_depth)).agg(
        F.sum("n_bytes").alias("slot_bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    prefixes = slots.withColumn(
        "bits", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    prefixes = prefixes.withColumn(
        "bucket", F.expr(f"shiftright(slot, {max_depth} - bits)")
    )
    is_leaf = (F.sum("slot_bytes") <= max_bytes) | (F.min("low") == F.max("high"))
    buckets = prefixes.groupBy("bits", "bucket").agg(is_leaf.alias("stays"))
    # The deepest buckets are the slots themselves, so the join retains every slot.
    candidates = prefixes.join(
        buckets.where(f"stays OR bits = {max_depth}"), ["bits", "bucket"]
    )
    local_depth = F.min(F.when(F.col("stays"), F.col("bits")))
    return candidates.groupBy("slot", "slot_bytes").agg(
        local_depth.alias("local_depth")
    )
