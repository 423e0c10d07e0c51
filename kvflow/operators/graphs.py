"""Graph algorithms, run as chained jobs over (``source``, ``target``) pairs of ``bigint`` node IDs.

A graph's nodes are all of its sources and targets; a pair with a null target declares a node
without adding an edge. Every iteration is materialized, so losing an executor costs at most one
iteration. Intermediate tables are deleted once a loop no longer needs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.operators import joins
from kvflow.operators.joins import repeated_join, salted_join
from kvflow.session import map_batches, materialize, materialize_with_metrics, release

# Maximum number of edges that a task holds in memory.
EDGES_PER_CHUNK = 2_000_000

_MAX_LEVELS_BETWEEN_PRUNES = 16
_PATHS_PER_BATCH = 1 << 18


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("target").isNotNull())


def _distinct_nodes(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(F.explode(F.array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )


def compute_page_rank(
    pairs: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score``. Dangling nodes spread their score evenly."""
    pairs = materialize(pairs.distinct())
    has_out_edges = F.col("degree") > 0
    endpoints = pairs.selectExpr(
        "stack(2, source, target IS NOT NULL, target, false) AS (node, leaves)"
    )
    degrees, counts = materialize_with_metrics(
        endpoints.dropna().groupBy("node").agg(F.count_if("leaves").alias("degree")),
        nodes=F.count("*"),
        dead_ends=F.count_if(~has_out_edges),
    )
    num_nodes = max(counts["nodes"], 1)
    scores = degrees.withColumn("score", F.lit(1 / num_nodes))
    dangling_mass = counts["dead_ends"] / num_nodes

    with repeated_join(_edges(pairs), "source", spread_by="target") as join_out_edges:
        for _ in range(iterations):
            shares = scores.where(has_out_edges).selectExpr(
                "node AS source", "score / degree AS share"
            )
            contributions = join_out_edges(shares).selectExpr("target", "0L", "share")
            base_score = (1 - damping + damping * dangling_mass) / num_nodes
            score = base_score + damping * F.sum("share")
            previous_scores = scores
            # Use a union instead of an outer join to keep nodes that receive no contributions.
            scores, metrics = materialize_with_metrics(
                degrees.withColumn("share", F.lit(0.0))
                .union(contributions)
                .groupBy("node")
                .agg(F.max("degree").alias("degree"), score.alias("score")),
                stranded=F.sum(F.when(~has_out_edges, F.col("score"))),
            )
            dangling_mass = metrics["stranded"] or 0.0
            release(previous_scores)
    release(pairs)
    return scores.select("node", "score")


def compute_shortest_paths(pairs: DataFrame, goals: DataFrame) -> DataFrame:
    """Return each ``node``, its minimum ``hops`` to any node in ``goals``, and its ``next_node``.

    The next node is the smallest neighbour one hop closer. Both are null if no goal is reachable.

    Runs a breadth-first search with no depth limit. The outgoing edges of visited nodes are pruned
    periodically, so the cost of a long, narrow tail depends only on its own edges.
    """
    edges, edge_metrics = materialize_with_metrics(
        _edges(pairs).distinct(), edges=F.count("*")
    )
    frontier = materialize(
        goals.selectExpr("node", "0 AS hops", "bigint(NULL) AS next_node")
    )
    results = [frontier]
    while True:
        levels, has_more = _expand_frontier(edges, edge_metrics["edges"], frontier)
        if not has_more:
            release(edges)
            return _distinct_nodes(pairs).join(
                reduce(DataFrame.union, results + levels), "node", "left"
            )
        reached, hop_metrics = materialize_with_metrics(
            reduce(DataFrame.union, levels), hops=F.max("hops")
        )
        visited = frontier.union(reached).selectExpr("node AS source", "hops")
        edges_with_hops = salted_join(
            edges, visited, "source", spread_by="target", how="left"
        )
        pruned_edges, edge_metrics = materialize_with_metrics(
            edges_with_hops.where("hops IS NULL").drop("hops"), edges=F.count("*")
        )
        release(edges, *levels)
        results.append(reached)
        edges = pruned_edges
        frontier = reached.where(F.col("hops") == hop_metrics["hops"])


def _expand_frontier(
    edges: DataFrame, num_edges: int, frontier: DataFrame
) -> tuple[list[DataFrame], bool]:
    """Return the non-empty BFS levels up to the next pruning, and whether more may follow.

    The result excludes ``frontier``. Each level is anti-joined against all levels since the last
    pruning. Pruning is due once those joins have read more rows than pruning itself would.
    """
    levels = [frontier]
    num_reached = 0
    rows_rescanned = 0
    with repeated_join(edges, "target", spread_by="source") as join_in_edges:
        while len(levels) <= _MAX_LEVELS_BETWEEN_PRUNES and rows_rescanned <= num_edges:
            level, metrics = materialize_with_metrics(
                join_in_edges(
                    levels[-1].selectExpr("node AS target", "hops + 1 AS hops")
                )
                .groupBy(F.col("source").alias("node"))
                .agg(F.min("hops").alias("hops"), F.min("target").alias("next_node"))
                .join(reduce(DataFrame.union, levels), "node", "anti"),
                nodes=F.count("*"),
            )
            if not metrics["nodes"]:
                release(level)
                return levels[1:], False
            levels.append(level)
            num_reached, rows_rescanned = (
                num_reached + metrics["nodes"],
                rows_rescanned + num_reached,
            )
    return levels[1:], True


def count_triangles(
    pairs: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Count ``neighbours`` and ``triangles`` for each non-isolated ``node``, ignoring direction.

    Each edge is oriented towards its higher-degree endpoint. This bounds every out-degree by
    sqrt(2 * number of edges), even for hubs, and each triangle is found exactly once, in the
    intersection of two short adjacency lists. Nodes are hashed into buckets whose lists fit in a
    task (the build side). Each list is also sent once to every bucket that holds any of its
    entries (the probe side). Hubs are replicated to several buckets to spread their probe load.
    """
    source, target = F.col("source"), F.col("target")
    edges, metrics = materialize_with_metrics(
        pairs.where(source != target)
        .select(
            F.least(source, target).alias("a"), F.greatest(source, target).alias("b")
        )
        .distinct(),
        edges=F.count("*"),
    )
    degrees = materialize(
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    for end, other_end in ("ab", "ba"):
        edges = salted_join(
            edges, degrees.toDF(end, f"degree_{end}"), end, other_end, sizes=degrees
        )

    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    endpoints = [
        F.struct(F.col(f"degree_{e}").alias("degree"), F.col(e).alias("node"))
        for e in "ab"
    ]
    oriented_edges = edges.select(
        F.least(*endpoints).alias("tail"), F.greatest(*endpoints).alias("head")
    )
    bucketed = _partition_adjacency_lists(
        oriented_edges,
        buckets=max(metrics["edges"] // edges_per_chunk + 1, parallelism),
    )
    partial_counts = map_batches(
        bucketed, _count_bucket_triangles, "node long, triangles long"
    )
    triangle_counts = partial_counts.groupBy("node").agg(
        F.sum("triangles").alias("triangles")
    )
    return (
        degrees.toDF("node", "neighbours")
        .join(triangle_counts, "node", "left")
        .fillna(0, "triangles")
    )


def _partition_adjacency_lists(oriented_edges: DataFrame, buckets: int) -> DataFrame:
    """Partition adjacency lists by bucket, with build rows sorted before probe rows.

    Build rows hold the lists of the bucket's own nodes. Probe rows hold the lists that reference
    those nodes, with the referenced nodes in ``seconds``.
    """

    def num_replicas(endpoint: Column) -> Column:
        return F.least(F.ceil(endpoint["degree"] / joins.ROWS_PER_SALT), F.lit(buckets))

    def bucket_id(endpoint: Column, replica: Column) -> Column:
        return F.pmod(
            F.hash(endpoint["node"]) + replica.cast("long"), F.lit(buckets)
        ).cast("int")

    tail = F.col("tail")
    head = F.col("head")
    links = F.col("links")
    head_bucket = bucket_id(head, F.pmod(F.hash(tail["node"]), num_replicas(head)))
    link = F.struct("head.node", head_bucket.alias("bucket"))
    adjacency_lists = oriented_edges.groupBy("tail").agg(
        F.collect_list(link).alias("links")
    )
    tail_buckets = F.transform(
        F.sequence(F.lit(0), num_replicas(tail) - 1), lambda n: bucket_id(tail, n)
    )
    build_df = adjacency_lists.withColumn("bucket", F.explode(tail_buckets))
    probe_df = (
        adjacency_lists.where(F.size(links) > 1)
        .withColumn("bucket", F.explode(F.array_distinct(links["bucket"])))
        .withColumn(
            "seconds", F.filter(links, lambda x: x["bucket"] == F.col("bucket"))["node"]
        )
    )
    return (
        build_df.unionByName(probe_df, allowMissingColumns=True)
        .selectExpr("bucket", "tail.node AS first", "links.node AS ahead", "seconds")
        .repartitionById(buckets, "bucket")
        .sortWithinPartitions(F.col("seconds").isNotNull())
    )


def _count_bucket_triangles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count one bucket's triangles, buffering the build rows and streaming the probe rows."""
    build_batches, build_nodes = [], None
    for batch in batches:
        build_batches.append(batch.filter(batch["seconds"].is_null()))
        if len(probe_batch := batch.filter(batch["seconds"].is_valid())):
            if build_nodes is None:
                table = pa.Table.from_batches(build_batches).sort_by("first")
                build_nodes = table["first"].to_numpy()
                build_lists = table["ahead"].combine_chunks()
            build_batches.clear()
            if len(build_nodes):
                yield from _count_closed_wedges(probe_batch, build_nodes, build_lists)


def _count_closed_wedges(
    probe_batch: pa.RecordBatch, build_nodes: np.ndarray, build_lists: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    """Enumerate two-edge paths from the probe nodes and count, per node, those in a triangle."""

    def explode_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()

    def binary_search(
        sorted_values: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.minimum(
            sorted_values.searchsorted(queries), len(sorted_values) - 1
        )
        return indices, sorted_values[indices] == queries

    probe_rows, neighbours = explode_lists(probe_batch["ahead"])
    heads, head_indices = np.unique(neighbours, return_inverse=True)
    edge_keys = np.sort(probe_rows << 32 | head_indices)
    probe_rows, second_nodes = explode_lists(probe_batch["seconds"])
    build_rows, is_matched = binary_search(build_nodes, second_nodes)
    probe_rows = probe_rows[is_matched]
    build_rows = build_rows[is_matched]
    batch_ids = (
        np.cumsum(build_lists.value_lengths().take(build_rows).to_numpy())
        // _PATHS_PER_BATCH
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(build_rows)]
    ):
        edge_indices, third_nodes = explode_lists(
            build_lists.take(build_rows[start:end])
        )
        head_indices, is_head = binary_search(heads, third_nodes)
        is_closed = (
            is_head
            & binary_search(
                edge_keys, probe_rows[start + edge_indices] << 32 | head_indices
            )[1]
        )
        edge_indices = start + edge_indices[is_closed]
        vertices = [
            probe_batch["first"].to_numpy()[probe_rows[edge_indices]],
            build_nodes[build_rows[edge_indices]],
            third_nodes[is_closed],
        ]
        nodes, counts = np.unique(np.concatenate(vertices), return_counts=True)
        yield pa.record_batch({"node": nodes, "triangles": counts})


def connected_components(
    pairs: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node``, ``component`` (its smallest node) and ``component_size``, ignoring direction.

    Each task acts as a combiner: it reduces a chunk of edges to a leader (component representative)
    per node. When chunks assign a node different leaders, those leaders are connected in the next,
    much smaller graph. A hub is shuffled once per chunk rather than once per edge, and the edge
    count never grows. Once no edges remain, leaders are propagated back through the iterations.
    """

    def find_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield _find_local_components(chunk)

    edges = pairs.select("source", F.coalesce("target", "source").alias("target"))
    assignments = []
    while True:
        # Sort so that a recomputed task builds the same chunks and picks the same leaders.
        edges = edges.sortWithinPartitions("source", "target")
        # Pick leaders by hash: by ID, a chain of ascending IDs would shrink one node at a time.
        hashed_edges = edges.withColumns(
            {f"{end}_hash": F.xxhash64(end) for end in edges.columns}
        )
        candidates = F.sort_array(
            F.collect_set(F.struct(F.xxhash64("leader"), "leader"))
        )
        assignment, metrics = materialize_with_metrics(
            map_batches(hashed_edges, find_leaders, "node long, leader long")
            .groupBy("node")
            .agg(candidates["leader"].alias("leaders")),
            disputed=F.count_if(F.size("leaders") > 1),
        )
        assignments.append(assignment)
        if not metrics["disputed"]:
            break
        leader_edges = assignment.selectExpr(
            "leaders[0] AS source", "explode(leaders) AS target"
        )
        edges = leader_edges.where("source != target").distinct()

    last_materialized = assignments.pop()
    labels = last_materialized.selectExpr("node", "leaders[0] AS leader")
    for prior_assignment in reversed(assignments):
        prior_labels = prior_assignment.selectExpr("node", "leaders[0] AS leader")
        joined = salted_join(
            prior_labels, labels.toDF("leader", "later"), "leader", "node", "left"
        )
        labels = materialize(
            joined.select("node", F.coalesce("later", "leader").alias("leader"))
        )
        release(last_materialized, prior_assignment)
        last_materialized = labels
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(labels, components, "leader", "node").drop("leader")


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer:
        yield buffer


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to its leader, the lowest-hash node in its local component."""
    ids = np.concatenate([edges["source"], edges["target"]])
    hashes = np.concatenate([edges["source_hash"], edges["target_hash"]])
    nodes, first_indices, endpoints = np.unique(
        ids, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices], kind="stable")
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return pa.record_batch({"node": nodes, "leader": nodes[parent]})
