"""Merkle manifest of a dataset: a root hash covering all rows, plus per-row inclusion proofs.

Rows are the leaves of one tree per source, and the per-source roots (*subroots*) are the leaves of
a top-level tree. Each level is built by a self-join on computed sibling indices, so a source of any
size is distributed across the cluster. Proofs are then propagated down from the root, one join per
level. Because proofs are large, they are shuffled once per sibling group rather than once per row.

All digests are lowercase hex SHA-256. A parent is the hash of its children's concatenated digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.types import quoted
from kvflow.operators.joins import salted_join
from kvflow.operators.ordering import running_total
from kvflow.session import materialize, materialize_result, release
from kvflow.sources import filesystem, globs
from kvflow.sources.sequence_sink import read_output_metadata, write_output_metadata

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_CHARS = 64
_PROOF_TYPE = "array<struct<left:string,right:string>>"


def leaf_digest(columns: Sequence[str] = DOCUMENT_COLUMNS) -> Column:
    """Hash a row, encoding each value as ``<byte length>:<text>``, or as ``-`` if it is null."""

    def encode_value(name: str) -> Column:
        text = F.col(quoted(name)).cast("string")
        length_prefixed = F.concat(
            F.octet_length(text).cast("string"), F.lit(":"), text
        )
        return F.coalesce(length_prefixed, F.lit("-"))

    return F.sha2(F.concat(*map(encode_value, columns)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from ``leaf`` and ``proof`` alone, without reading the dataset."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["left"], node, step["right"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and then left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


@dataclass(frozen=True)
class _MerkleForest:
    """The materialized levels of a set of Merkle trees, leaf level first.

    Each node has a ``tree`` key, an ``index`` among the ``width`` nodes of its level, and a
    ``digest``. Internal nodes also have ``children``, their concatenated child digests.
    """

    levels: list[DataFrame]
    fanout: int

    @classmethod
    def grow(
        cls, leaves: DataFrame, order_by: Sequence[str], fanout: int
    ) -> _MerkleForest:
        def index_leaves() -> DataFrame:
            ranked = running_total(leaves, ["tree"], order_by)
            return ranked.withColumnsRenamed(
                {"preceding": "index", "group_total": "width"}
            )

        levels = [materialize_result(index_leaves)]
        max_width = levels[0].agg(F.max("width")).first()[0] or 0
        while fanout ** (len(levels) - 1) < max_width:
            levels.append(materialize(_parents(levels[-1].where("width > 1"), fanout)))
        return cls(levels, fanout)

    def tops(self) -> DataFrame:
        """Return the ``tree``, ``digest`` and ``height`` of each tree's root node."""
        roots_by_level = (
            level.where("width = 1").select(
                "tree", "digest", F.lit(height).alias("height")
            )
            for height, level in enumerate(self.levels)
        )
        return reduce(DataFrame.union, roots_by_level)

    def hand_down(self, roots: DataFrame, leaves: DataFrame) -> DataFrame:
        """Propagate each root's ``path`` to ``leaves``, adding one ``proof`` step per level."""
        slot = F.col("index") % self.fanout
        sibling_digests = F.col("run")
        path = F.col("path")
        step = F.struct(
            F.left(sibling_digests, slot * _DIGEST_CHARS).alias("left"),
            F.substr(sibling_digests, (slot + 1) * _DIGEST_CHARS + 1).alias("right"),
        )
        extended_path = path.withField("proof", F.array_prepend(path["proof"], step))
        sibling_groups = None
        for height, level in reversed(list(enumerate([leaves, *self.levels[1:]]))):
            level_roots = roots.where(F.col("height") == height)
            parents = level_roots.selectExpr(
                "tree", "0L AS parent", "string(NULL) AS run", "path"
            )
            # Avoid a broadcast join: paths are far larger than the stored levels' sizes suggest.
            parents = (
                parents if sibling_groups is None else parents.union(sibling_groups)
            ).hint("merge")
            nodes = (
                level.withColumn("parent", F.expr(f"index div {self.fanout}"))
                .join(parents, ["tree", "parent"], "left")
                .withColumn(
                    "path",
                    F.when(sibling_digests.isNull(), path).otherwise(extended_path),
                )
            )
            if height:
                sibling_groups = nodes.select("tree", "index", "children", "path")
        return nodes


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build the parent level by joining each first child to its siblings and hashing the group."""
    index = F.col("index")
    if fanout == 2:
        sibling_indices = F.array(index.bitwiseXOR(1))
    else:
        sibling_indices = F.sequence(index + 1, index + fanout - 1)
    first_children = nodes.where(index % fanout == 0).select(
        "tree", "index", "width", "digest"
    )
    exploded = first_children.select("*", F.explode(sibling_indices).alias("sibling"))
    # Keep the first child's digest on only one exploded row to reduce shuffle size.
    exploded = exploded.withColumn(
        "digest", F.when(F.col("sibling") == index + 1, F.col("digest"))
    )
    siblings = nodes.selectExpr("tree", "index AS sibling", "digest AS other")
    sorted_digests = F.sort_array(F.collect_list(F.struct("sibling", "other")))["other"]
    return (
        exploded.join(siblings, ["tree", "sibling"], "left")
        .groupBy("tree", "index", "width")
        .agg(
            F.concat(
                F.any_value("digest", True), F.array_join(sorted_digests, "")
            ).alias("children")
        )
        .selectExpr(
            "tree",
            f"index div {fanout} AS index",
            f"(width + {fanout - 1}) div {fanout} AS width",
            "sha2(children, 256) AS digest",
            "children",
        )
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle trees, as returned by :func:`build_manifest` and :func:`read_manifest`.

    A ``proof`` has one step per level, from the leaf through the subroot to the root. Each step
    holds the concatenated digests of the ``left`` siblings and of the ``right`` siblings.
    """

    columns: Sequence[str]
    per_source: _MerkleForest
    overall: _MerkleForest

    def root(self) -> str | None:
        """Return the root hash of the dataset, or None if the dataset is empty."""
        root_row = self.overall.tops().first()
        return root_row and root_row["digest"]

    def subroots(self) -> DataFrame:
        """Return each ``source`` and its ``subroot``, for detecting which sources have changed."""
        return self.overall.levels[0].selectExpr(
            "string(source.name) source", "digest subroot"
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every row."""
        return self._proven(self.per_source.levels[0]).selectExpr(
            "doc_id", "digest leaf", "path.*"
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify that rows belong to the dataset, returning one :meth:`proofs` row per input row.

        ``folded_root`` is the root recomputed from the input row and its proof, and ``verified`` is
        true if it equals the manifest's root. Each row is matched to the first leaf with the same
        digest, falling back to the first leaf with the same id (null-safe). If the id is unknown,
        ``verified`` is false and the remaining columns are null.
        """
        leaves = self.per_source.levels[0]
        first_leaf = F.min(F.struct("tree", "index", "digest"))
        join_key = F.struct(F.col("doc_id").cast("long")).alias("key")
        by_digest = leaves.groupBy(F.col("digest").alias("given")).agg(
            first_leaf.alias("same")
        )
        by_id = leaves.groupBy(join_key).agg(first_leaf.alias("first"))
        hashed = materialize(
            df.select("doc_id", join_key, leaf_digest(self.columns).alias("given"))
        )
        hashed = hashed.withColumn(
            "spread", hashed.metadataColumn("_metadata")["row_index"]
        )
        key_counts = hashed.groupBy("key").count()
        matched = salted_join(hashed, by_digest, "given", "spread", "left")
        matched = salted_join(matched, by_id, "key", "spread", "left", key_counts)
        matched = matched.select(
            "doc_id", "given", F.coalesce("same", "first").alias("place")
        )
        computed_root = compute_root_from_proof(
            F.col("given"), F.col("path.proof")
        ).alias("folded_root")
        return (
            self._proven(matched.select("doc_id", "given", "place.*"))
            .select("doc_id", F.col("digest").alias("leaf"), "path.*", computed_root)
            .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Diff two versions, returning ``source``, ``doc_id``, ``n_added`` and ``n_removed``.

        Rows are compared as multisets: an updated row counts as one removal and one addition, and
        a new duplicate as one addition. Sources and ids are compared null-safely. No document text
        is read, and sources with matching subroots are skipped.
        """
        if self.columns != previous.columns:
            raise ValueError("The two manifests digest different columns")
        new, old = self.per_source, previous.per_source
        unchanged = materialize(
            new.tops().join(old.tops(), ["tree", "digest"]).select("tree")
        )

        def get_signed_leaves(forest: _MerkleForest, sign: int) -> DataFrame:
            leaves = (
                forest.levels[0]
                .join(unchanged, "tree", "anti")
                .withColumn("sign", F.lit(sign))
            )
            return leaves.selectExpr(
                "string(tree.name) AS source", "doc_id", "digest", "sign"
            )

        net_change = F.col("surplus")
        return (
            get_signed_leaves(new, 1)
            .union(get_signed_leaves(old, -1))
            .groupBy("source", "doc_id", "digest")
            .agg(F.sum("sign").alias("surplus"))
            .where(net_change != 0)
            .groupBy("source", "doc_id")
            .agg(
                F.sum(F.greatest(net_change, F.lit(0))).alias("n_added"),
                F.sum(F.greatest(-net_change, F.lit(0))).alias("n_removed"),
            )
        )

    def write(self, path: str) -> str:
        """Atomically write the trees to the new directory ``path``; return its qualified path."""
        target = filesystem.qualify(self.overall.levels[0].sparkSession, path)
        forests = {"per_source": self.per_source, "overall": self.overall}
        with filesystem.new_folder(target) as staging_dir:
            for name, forest in forests.items():
                for height, level in enumerate(forest.levels):
                    level.write.parquet(f"{staging_dir}/{name}/level-{height}")
            metadata = {
                "root": self.root(),
                "columns": self.columns,
                "fanout": self.overall.fanout,
            }
            level_counts = {
                name: len(forest.levels) for name, forest in forests.items()
            }
            write_output_metadata(staging_dir, metadata | {"levels": level_counts})
        return target

    def _proven(self, leaves: DataFrame) -> DataFrame:
        empty_proof = F.array().cast(_PROOF_TYPE).alias("proof")
        path = F.struct(
            F.lit("").alias("subroot"), F.col("digest").alias("root"), empty_proof
        )
        root = self.overall.tops().withColumn("path", path)
        subroots = self.overall.hand_down(root, self.overall.levels[0]).select(
            F.col("source").alias("tree"),
            "height",
            F.col("path").withField("subroot", F.col("digest")).alias("path"),
        )
        return self.per_source.hand_down(materialize(subroots), leaves)


def build_manifest(
    docs: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, fanout: int = 16
) -> Manifest:
    """Hash the ``columns`` of every row and build the Merkle trees over the resulting leaves.

    Within a ``source``, leaves are sorted by ``doc_id``. Each group of ``fanout`` consecutive nodes
    gets a parent until one node remains; the last group may be smaller, even a single node. If a
    source has only one leaf, that leaf is its subroot. Subroots are sorted by the UTF-8 bytes of
    their source.

    Null sources and ids sort first, and ties on id are broken by leaf digest. Duplicate rows each
    get a leaf, and null hashes differently from an empty value. Empty input has no root or proofs.
    """
    if fanout < 2:
        raise ValueError("A parent needs room for at least two children")
    # Wrap the source in a struct to make the join key null-safe.
    tree_key = F.struct(
        F.col("source").cast("string").cast("binary").alias("name")
    ).alias("tree")
    leaves = materialize(
        docs.select(tree_key, "doc_id", leaf_digest(columns).alias("digest"))
    )
    per_source = _MerkleForest.grow(leaves, ["doc_id", "digest"], fanout)
    release(leaves)
    subroots = per_source.tops().selectExpr(
        "0 AS tree", "tree AS source", "height", "digest"
    )
    return Manifest(
        tuple(columns), per_source, _MerkleForest.grow(subroots, ["source"], fanout)
    )


def read_manifest(
    spark: SparkSession, path: str, trusted_root: str | None = None
) -> Manifest:
    """Load a manifest written to ``path`` by :meth:`Manifest.write`, possibly in another session.

    An attacker who can modify the data may also be able to replace its manifest, so pass a
    ``trusted_root`` that was stored separately. A root mismatch raises ``ValueError``, and since
    every proof must resolve to that root, tampering with lower levels cannot make a row verify.
    """
    manifest_dir = filesystem.qualify(spark, path).rstrip("/")
    if not filesystem.is_complete(manifest_dir):
        raise FileNotFoundError(f"There is no complete manifest at {manifest_dir}")
    metadata = read_output_metadata(spark, manifest_dir)

    def read_forest(name: str) -> _MerkleForest:
        paths = (
            f"{manifest_dir}/{name}/level-{height}"
            for height in range(metadata["levels"][name])
        )
        return _MerkleForest(
            [spark.read.parquet(globs.escape(path)) for path in paths],
            metadata["fanout"],
        )

    manifest = Manifest(
        tuple(metadata["columns"]), read_forest("per_source"), read_forest("overall")
    )
    if trusted_root is not None and (root := manifest.root()) != trusted_root:
        raise ValueError(
            f"The manifest at {manifest_dir} has the root {root}, not {trusted_root}"
        )
    return manifest
