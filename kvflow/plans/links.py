"""Jobs over the page link graph, which is skewed by a few high-degree hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.operators import graphs
from kvflow.operators.ordering import group_in_chunks
from kvflow.sources.catalog import load_table, repartition_to_cores


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "page_links").toDF("source", "target")


def reverse_link_lists(
    spark: SparkSession, data_dir: str, chunk_size: int = 1000
) -> DataFrame:
    """Return each page's inbound links as sorted lists, chunked to bound row size for hubs."""
    links = _links(spark, data_dir).dropna().distinct()
    return group_in_chunks(links, "target", "source", chunk_size).selectExpr(
        "target AS to_page",
        "int(chunk_index) AS chunk_index",
        "values AS from_pages",
        "group_total AS in_links",
    )


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbour count and triangle count of each page."""
    return graphs.count_triangles(_links(spark, data_dir)).toDF(
        "page_id", "neighbours", "triangles"
    )


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's PageRank score after ten iterations."""
    return graphs.compute_page_rank(_links(spark, data_dir), iterations=10).toDF(
        "page_id", "score"
    )


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's connected component ID (its minimum page ID) and component size."""
    components = graphs.connected_components(
        repartition_to_cores(_links(spark, data_dir))
    )
    return components.toDF("page_id", "component_id", "component_size")


def link_distance_to_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's shortest-path distance and next hop to the highest in-degree page."""
    links = _links(spark, data_dir)
    endpoints = links.distinct().selectExpr(
        "stack(2, source, 0, target, int(source != target)) AS (node, vote)"
    )
    in_degrees = endpoints.dropna().groupBy("node").agg(F.sum("vote").alias("votes"))
    hub = in_degrees.orderBy(F.desc("votes"), "node").limit(1)
    return graphs.compute_shortest_paths(links, hub).toDF(
        "page_id", "hops", "next_page"
    )


REVERSE_LINK_LISTS_SQL = """
SELECT to_page, (place // 1000)::INTEGER AS chunk_index,
    list(from_page ORDER BY from_page) AS from_pages, in_links
FROM (
    SELECT *, row_number() OVER (PARTITION BY to_page ORDER BY from_page) - 1 AS place,
        count(*) OVER (PARTITION BY to_page) AS in_links
    FROM (SELECT DISTINCT * FROM page_links WHERE to_page IS NOT NULL)
)
GROUP BY ALL
"""

_GRAPH_SQL = """
pages AS (
    SELECT from_page AS page_id FROM page_links
    UNION SELECT to_page FROM page_links WHERE to_page IS NOT NULL
), links AS (SELECT DISTINCT * FROM page_links WHERE to_page IS NOT NULL),
neighbours(a, b) AS (
    SELECT from_page, to_page FROM links WHERE from_page <> to_page
    UNION SELECT to_page, from_page FROM links WHERE from_page <> to_page
)"""

LINK_TRIANGLES_SQL = f"""
WITH {_GRAPH_SQL}, corners AS (
    SELECT x.a, count(*) AS triangles
    FROM neighbours x JOIN neighbours y ON y.a = x.a AND x.b < y.b
        JOIN neighbours z ON z.a = x.b AND z.b = y.b
    GROUP BY x.a
)
SELECT a AS page_id, count(*) AS neighbours, coalesce(any_value(triangles), 0) AS triangles
FROM neighbours LEFT JOIN corners USING (a) GROUP BY a
"""

PAGE_RANK_SQL = f"""
WITH RECURSIVE {_GRAPH_SQL},
weighted AS (SELECT *, 1 / count(*) OVER (PARTITION BY from_page) AS weight FROM links),
scores(step, page_id, score) AS (
    SELECT 0, page_id, 1 / count(*) OVER () FROM pages
    UNION ALL
    SELECT step + 1, page_id,
        (0.15 + 0.85 * sum(if(page_id IN (SELECT from_page FROM links), 0, score)) OVER ())
            / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM scores LEFT JOIN (
        SELECT to_page AS page_id, sum(score * weight) AS received
        FROM scores JOIN weighted ON from_page = page_id GROUP BY to_page
    ) USING (page_id)
    WHERE step < 10
)
SELECT page_id, score FROM scores WHERE step = 10
"""

LINK_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH_SQL}, reached(page_id, origin) AS (
    SELECT page_id, page_id FROM pages WHERE page_id NOT IN (SELECT a FROM neighbours WHERE b < a)
    UNION SELECT b, origin FROM reached JOIN neighbours ON a = page_id WHERE origin < b
)
SELECT page_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY page_id
"""
