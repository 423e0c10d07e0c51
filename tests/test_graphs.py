"""Test graph jobs that iterate until convergence."""

import random
import re
from itertools import combinations

import pytest

from kvflow.operators import graphs
from kvflow.plans import links, matrices
from kvflow.session import work_path
from kvflow.sources import filesystem
from tests.support.stored_files import group_values_by_key
from tests.support.tables import (
    assert_same_rows,
    physical_plan,
    read_table_rows,
    write_tables,
)


def expected_clicks_to_hub(data_dir):
    edges = set(read_table_rows(data_dir, "page_links"))
    pages = {page for edge in edges for page in edge} - {None}
    in_neighbors = group_values_by_key(
        (target, source) for source, target in edges if source != target
    )
    hub = min(pages, key=lambda page: (-len(in_neighbors[page]), page))
    visited, frontier = {hub: (0, None)}, [hub]
    while frontier:
        current_level, frontier = sorted(frontier), []
        for page in current_level:
            for source in set(in_neighbors[page]) - visited.keys():
                visited[source] = (visited[page][0] + 1, page)
                frontier.append(source)
    return [(page, *visited.get(page, (None, None))) for page in pages]


def test_distance_to_hub(spark, data_dir):
    assert_same_rows(
        links.link_distance_to_hub(spark, data_dir), expected_clicks_to_hub(data_dir)
    )


def test_distance_with_salted_hub(spark, odd_dir, as_if_large):
    assert_same_rows(
        links.link_distance_to_hub(spark, odd_dir), expected_clicks_to_hub(odd_dir)
    )


def make_ladder_graph(length):
    """Return the edges of two chains with cross and back links, where page 0 is the hub."""
    edges = [(page + step, page) for page in range(2 * length) for step in (1, 2)]
    return (
        edges + [(page, page + 7) for page in range(0, length, 5)] + [(-1, 0), (-2, 0)]
    )


def test_distance_on_long_path_spanning_multiple_pruning_rounds(spark, tmp_path):
    ladder_dir = write_tables(tmp_path, page_links=make_ladder_graph(40))
    distances_df = links.link_distance_to_hub(spark, ladder_dir)
    assert_same_rows(distances_df, expected_clicks_to_hub(ladder_dir))
    assert not re.search("SinglePartition|Arrow", physical_plan(distances_df))


@pytest.mark.parametrize("job", [links.page_rank, matrices.matrix_power_iteration])
def test_iterative_job_does_not_leak_intermediate_tables(spark, odd_dir, job):
    work_dir = work_path(spark, "any").rpartition("/")[0]
    num_tables_before = len(filesystem.children(work_dir))
    assert job(spark, odd_dir).count() > 0
    assert len(filesystem.children(work_dir)) <= num_tables_before + 2


@pytest.mark.parametrize(("hub_degree", "buckets_visited"), [(600, 1), (10**9, 4)])
def test_adjacency_list_is_sent_once_per_bucket_and_hub_spans_buckets(
    spark, hub_degree, buckets_visited
):
    def assign_buckets(tail_expr, head_expr, head_degree):
        endpoints = [(tail_expr, 2, "tail"), (head_expr, head_degree, "head")]
        directed_edges_df = spark.range(500).selectExpr(
            *(
                f"struct({n}L AS degree, {node} AS node) AS {name}"
                for node, n, name in endpoints
            )
        )
        return graphs._partition_adjacency_lists(directed_edges_df, buckets=4).where(
            "seconds IS NOT NULL"
        )

    assert assign_buckets("-1L", "id", 2).count() == 4
    hub_assignments_df = assign_buckets("id div 2", "-1L", hub_degree)
    assert hub_assignments_df.select("bucket").distinct().count() == buckets_visited


def test_counts_clique_triangles_across_buckets(spark):
    edges_df = spark.createDataFrame(
        list(combinations(range(30), 2)), "source long, target long"
    )
    expected = [(node, 29, 29 * 28 // 2) for node in range(30)]
    assert_same_rows(graphs.count_triangles(edges_df, edges_per_chunk=30), expected)


def test_hub_is_smallest_page_id_when_there_are_no_links(spark, tmp_path):
    isolated_pages_dir = write_tables(tmp_path, page_links=[(5, 5), (3, None)])
    assert_same_rows(
        links.link_distance_to_hub(spark, isolated_pages_dir),
        [(3, 0, None), (5, None, None)],
    )


def test_connected_components_of_long_chains_split_across_tasks(spark):
    edges = [(node, node + 1) for node in range(3000) if node != 999]
    random.Random(1).shuffle(edges)
    edges_df = spark.createDataFrame(edges, "source long, target long")
    expected = [
        (node, 0, 1000) if node < 1000 else (node, 1000, 2001) for node in range(3001)
    ]
    assert_same_rows(
        graphs.connected_components(edges_df, edges_per_chunk=200), expected
    )
