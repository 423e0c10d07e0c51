"""Total-order and secondary sort jobs, and key lookups that use data skipping."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.times import as_instant
from kvflow.functions.web import is_valid_visit
from kvflow.operators.jobs import run_job
from kvflow.operators.pairs import to_pairs
from kvflow.plans.datasets import (
    COUNT_FOLDERS,
    COUNT_SCHEMA,
    load_non_null_pairs,
    restore_job_files,
)
from kvflow.session import temporary_tables, work_path
from kvflow.sources.catalog import load_table
from kvflow.sources.key_summaries import SummarizedPairs, summarize_files
from kvflow.sources.sorted_files import SortedPairs

log = logging.getLogger(__name__)

# Edge-case terms that an import could misread as missing, null or numeric, or conflate.
WATCHED_TERMS = ("", "Null", "007", "1.0", "zoél", "no such key")


def sort_across_files_job(
    spark: SparkSession, data_dir: str, num_files: int = 32
) -> DataFrame:
    """Globally sort the pairs into evenly sized, indexed files and rank every record.

    Validates the index by looking up the most frequent key, which spans several files.
    """
    pairs = load_non_null_pairs(spark, data_dir)
    output = work_path(spark, "sorted")
    run_job(
        spark,
        "total order",
        pairs,
        output,
        None,
        None,
        total_order=True,
        partitions=num_files,
    )
    sorted_pairs = SortedPairs(spark, output)
    with temporary_tables():
        for key, expected in (
            pairs.groupBy("key").count().orderBy(F.desc("count"), "key").take(1)
        ):
            if (actual := sorted_pairs.lookup(key).count()) != expected:
                raise RuntimeError(
                    f"The index finds {actual} of the {expected} records of {key!r}"
                )
    return sorted_pairs.ranked().selectExpr(
        "rank AS record_rank", "key AS pair_key", "value AS pair_value", "file_number"
    )


def fetch_corrected_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all records of each term with a negative count from a sorted archive, for auditing.

    The set of lookup keys grows with the data, so it is joined to the archive's index.
    """
    pairs = load_non_null_pairs(spark, data_dir)
    archive_path = work_path(spark, "archive")
    run_job(spark, "sorted archive", pairs, archive_path, None, None, total_order=True)
    corrected_keys = pairs.where(F.col("value") < 0).select("key")
    return (
        SortedPairs(spark, archive_path)
        .fetch(corrected_keys)
        .toDF("pair_key", "pair_value")
    )


def reduce_ordered_values(
    spark: SparkSession, data_dir: str, wait_seconds: int = 60
) -> DataFrame:
    """Throttle each visitor to one request per ``wait_seconds``, using a secondary sort."""

    def throttle_hits(cookie, hits):
        admitted_id = previous_id = next_allowed_time = None
        admitted_count = throttled_count = 0
        for time, hit_id in hits:
            # Duplicate hits are adjacent in sort order, so deduplicating needs no extra shuffle.
            if hit_id == previous_id:
                continue
            previous_id = hit_id
            if admitted_count and time < next_allowed_time:
                throttled_count += 1
                continue
            if admitted_count:
                yield admitted_id, (cookie, admitted_count, throttled_count)
            admitted_id = hit_id
            next_allowed_time = time + wait_seconds * 1_000_000
            admitted_count = admitted_count + 1
            throttled_count = 0
        yield admitted_id, (cookie, admitted_count, throttled_count)

    hit = F.struct(F.unix_micros(as_instant(F.col("hit_time"))).alias("time"), "hit_id")
    job = run_job(
        spark,
        "one request a minute",
        to_pairs(
            load_table(spark, data_dir, "web_hits"),
            "cookie",
            hit,
            where=is_valid_visit(),
        ),
        work_path(spark, "admitted"),
        mapper=None,
        reducer=throttle_hits,
        value_order=["value.time", "value.hit_id"],
        schema="key long, value struct<cookie:string,admitted_number:long,held_back:long>",
    )
    return job.read().selectExpr("key AS hit_id", "value.*")


def lookup_keys_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-file key summaries, then look up ``WATCHED_TERMS`` while skipping most files."""
    tree = restore_job_files(spark, data_dir, "/data/counts")
    files = tree.glob(COUNT_FOLDERS)
    summaries = summarize_files(
        spark, files, COUNT_SCHEMA, work_path(spark, "summaries")
    )
    pairs = SummarizedPairs(spark, files, COUNT_SCHEMA, summaries)
    result = pairs.where(F.col("key").isin(*WATCHED_TERMS))
    log.info(
        "The lookup read %d files and skipped %d",
        result.files_read,
        result.files_skipped,
    )
    records = result.records.select(tree.archived_path("path"), "key", "value")
    return records.toDF("file_path", "pair_key", "pair_value")


# File boundaries are unspecified, so this query omits ``file_number``.
RANKED_PAIRS_SQL = """
SELECT row_number() OVER (ORDER BY strlen(pair_key), encode(pair_key), pair_value) AS record_rank,
    pair_key, pair_value
FROM count_pairs WHERE pair_key IS NOT NULL AND pair_value IS NOT NULL
"""

FETCH_CORRECTED_TERMS_SQL = """
SELECT pair_key, pair_value FROM count_pairs
WHERE pair_value IS NOT NULL AND pair_key IN (SELECT pair_key FROM count_pairs WHERE pair_value < 0)
"""

REDUCE_ORDERED_VALUES_SQL = """
WITH RECURSIVE visits AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY cookie ORDER BY hit_time, hit_id) AS place,
        count(*) OVER (PARTITION BY cookie) + 1 AS beyond,
        hit_time + INTERVAL 60 SECOND AS reopens_at
    FROM (SELECT DISTINCT hit_id, cookie, hit_time FROM web_hits)
    WHERE cookie NOT IN ('', '-') AND hit_time IS NOT NULL
), moments AS (
    SELECT cookie, hit_time, min(place) AS place FROM visits GROUP BY ALL
), links AS MATERIALIZED (
    SELECT hit_id, visits.cookie, visits.place, coalesce(moments.place, beyond) AS next_place
    FROM visits ASOF LEFT JOIN moments
        ON visits.cookie = moments.cookie AND visits.reopens_at <= moments.hit_time
), admitted AS (
    SELECT *, 1::BIGINT AS admitted_number FROM links WHERE place = 1
    UNION ALL
    SELECT links.*, admitted_number + 1
    FROM admitted JOIN links ON links.cookie = admitted.cookie AND links.place = admitted.next_place
)
SELECT hit_id, cookie, admitted_number, next_place - place - 1 AS held_back FROM admitted
"""
