"""Basic map and reduce patterns, each applied to a real table."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.numbers import exact_sum
from kvflow.functions.times import HOUR, period_number
from kvflow.functions.web import is_error
from kvflow.operators.pairs import aggregate_pairs, group_pairs, to_pairs
from kvflow.operators.steps import reduce_pairs
from kvflow.plans.datasets import COUNT_SCHEMA, load_non_null_pairs, load_distinct_hits
from kvflow.sources.catalog import load_table


def rekey_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key every request by its site and hour, with its size in KiB as the value."""
    key = F.struct(
        "site_id", period_number(F.col("hit_time"), HOUR).alias("hour_number")
    )
    pairs = to_pairs(
        load_table(spark, data_dir, "web_hits"), key, F.col("bytes_sent") / 1024
    )
    return pairs.toDF("pair_key", "pair_value")


def filter_records_and_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests and server errors for each page with at least two failures."""
    is_failure = is_error() & F.col("page_id").isNotNull()
    failures = load_distinct_hits(
        spark, data_dir, "page_id", "http_status", where=is_failure
    )
    counts = F.struct(
        F.count("*").alias("failures"),
        F.count_if(F.col("value") >= 500).alias("server_failures"),
    )
    pages = aggregate_pairs(
        to_pairs(failures, "page_id", "http_status"),
        counts,
        having=F.col("value.failures") >= 2,
    )
    return pages.selectExpr("key AS page_id", "value.*")


def keyed_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, exact sum, min, max, mean and sample standard deviation per key."""
    pairs = to_pairs(
        load_table(spark, data_dir, "count_pairs"), "pair_key", "pair_value"
    )
    summary = F.struct(
        F.count("*").alias("records"),
        F.count("value").alias("value_count"),
        exact_sum("value").alias("total"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
        F.try_divide(exact_sum("value"), F.count("value")).alias("mean"),
        F.stddev_samp("value").alias("std_dev"),
    )
    return aggregate_pairs(pairs, summary).selectExpr("key AS pair_key", "value.*")


def group_values_to_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each page's outgoing links into a sorted list, keeping duplicates and nulls."""
    adjacency_lists = group_pairs(
        to_pairs(load_table(spark, data_dir, "page_links"), "from_page", "to_page")
    )
    return adjacency_lists.selectExpr(
        "key AS from_page", "value AS to_pages", "bigint(size(value)) AS link_count"
    )


def reduce_top_values(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the top ``count`` values per key, using a single-pass reducer with a bounded heap."""

    def keep_top_values(key, values):
        for value in heapq.nlargest(count, values):
            yield key, value

    def rank_top_values(key, values):
        for rank, value in enumerate(heapq.nlargest(count, values), start=1):
            yield key, (rank, value)

    ranked = reduce_pairs(
        load_non_null_pairs(spark, data_dir),
        rank_top_values,
        "key string, value struct<value_rank:int,pair_value:long>",
        combiner=keep_top_values,
    )
    return ranked.selectExpr("key AS pair_key", "value.*")


def reduce_stop_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one negative count per key that has any; the reducer stops at the first match."""

    def emit_first_negative_or_zero(key, values):
        yield key, next((value for value in values if value < 0), 0)

    def emit_first_negative(key, values):
        for value in values:
            if value < 0:
                yield key, value
                return

    pairs = load_non_null_pairs(spark, data_dir)
    negative_pairs = reduce_pairs(
        pairs, emit_first_negative, COUNT_SCHEMA, combiner=emit_first_negative_or_zero
    )
    return negative_pairs.toDF("pair_key", "witness")


REKEY_PAIRS_SQL = """
SELECT {'site_id': site_id, 'hour_number': floor(epoch(hit_time) / 3600)::BIGINT} AS pair_key,
    bytes_sent / 1024 AS pair_value
FROM web_hits
"""

FILTER_RECORDS_AND_GROUPS_SQL = """
SELECT page_id, count(*) AS failures, count(*) FILTER (http_status >= 500) AS server_failures
FROM (SELECT DISTINCT ON (hit_id) * FROM web_hits)
WHERE page_id IS NOT NULL AND http_status >= 400 GROUP BY page_id HAVING count(*) >= 2
"""

KEYED_AGGREGATES_SQL = """
SELECT pair_key, count(*) AS records, count(pair_value) AS value_count,
    sum(pair_value)::BIGINT AS total, min(pair_value) AS smallest, max(pair_value) AS largest,
    avg(pair_value) AS mean, stddev_samp(pair_value) AS std_dev
FROM count_pairs GROUP BY pair_key
"""

GROUP_VALUES_TO_LIST_SQL = """
SELECT from_page, list(to_page ORDER BY to_page NULLS LAST) AS to_pages, count(*) AS link_count
FROM page_links GROUP BY from_page
"""

REDUCE_TOP_VALUES_SQL = """
SELECT pair_key,
    (row_number() OVER (PARTITION BY pair_key ORDER BY pair_value DESC))::INTEGER AS value_rank,
    pair_value
FROM count_pairs WHERE pair_key IS NOT NULL AND pair_value IS NOT NULL QUALIFY value_rank <= 3
"""
