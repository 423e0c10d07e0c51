"""MapReduce jobs that read and write key/value files."""

from __future__ import annotations

import unicodedata
import uuid
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.numbers import exact_sum
from kvflow.functions.paths import has_hidden_name
from kvflow.functions.text import words
from kvflow.functions.times import DAY, seconds
from kvflow.functions.web import NO_COOKIE
from kvflow.operators.comparing import compare_outputs
from kvflow.operators.counters import increment_counter
from kvflow.operators.jobs import JobResult, run_job
from kvflow.operators.maintenance import merge_totals
from kvflow.operators.pairs import Inputs, to_pairs, union_pairs
from kvflow.plans.datasets import (
    COUNT_FOLDERS,
    COUNT_SCHEMA,
    load_non_null_pairs,
    restore_count_folders,
    load_distinct_hits,
    restore_job_files,
)
from kvflow.session import run_in_parallel, shuffle_partitions, work_path
from kvflow.sources import globs
from kvflow.sources.catalog import load_table, repartition_to_cores
from kvflow.sources.connections import as_uri
from kvflow.sources.filesystem import FILE
from kvflow.sources.listing import list_files
from kvflow.sources.sequence_audit import read_numbered_pairs
from kvflow.sources.sequence_sink import write_pairs
from kvflow.sources.tables import read_table, write_table


def sum_per_key(spark: SparkSession, inputs: Inputs, output: str) -> JobResult:
    """Sum the integer values for each string key."""
    total = exact_sum("value")
    return run_job(
        spark, "sum per key", inputs, output, None, total, input_schema=COUNT_SCHEMA
    )


def summarize_keys(spark: SparkSession, inputs: Inputs, output: str) -> JobResult:
    """Compute the count (``records``), min (``smallest``) and max (``largest``) per string key."""
    summary = F.struct(
        F.count("*").alias("records"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )
    return run_job(
        spark,
        "summarize keys",
        inputs,
        output,
        None,
        summary,
        input_schema=COUNT_SCHEMA,
    )


def grand_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every stored record to the one key "count" and add up the values."""
    job = run_job(
        spark,
        "grand total",
        restore_count_folders(spark, data_dir),
        work_path(spark, "grand-total"),
        mapper=(F.lit("count"), "value"),
        reducer=exact_sum("value"),
        input_schema=COUNT_SCHEMA,
    )
    return job.read().toDF("pair_key", "pair_value")


def export_reduce_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pairs to files, sum them per key, and import the job's output."""
    export_path = write_pairs(
        load_non_null_pairs(spark, data_dir), work_path(spark, "pairs")
    )
    job = sum_per_key(spark, export_path, work_path(spark, "totals"))
    return job.read().toDF("pair_key", "pair_value")


def multi_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum per key over three input globs; a file matched by two is counted twice."""
    tree = restore_job_files(spark, data_dir, "/data/counts")
    inputs = [
        tree.glob("/data/counts/2024-02-*/*"),
        tree.glob("/data/counts/2024-03-0[12]/*"),
        tree.glob("/data/counts/*/*/part-r-00000"),
    ]
    job = run_job(
        spark,
        "totals over several inputs",
        inputs,
        work_path(spark, "totals"),
        mapper=None,
        reducer=F.struct(
            F.count("*").alias("records"), exact_sum("value").alias("total")
        ),
        input_schema=COUNT_SCHEMA,
    )
    return job.read().selectExpr("key AS pair_key", "value.*")


def chained_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per key, then run a second job on that output to count keys per count."""
    records_per_key = run_job(
        spark,
        "records per key",
        restore_count_folders(spark, data_dir),
        work_path(spark, "records-per-key"),
        mapper=None,
        reducer=F.count("*"),
        input_schema=COUNT_SCHEMA,
    )
    keys_per_count = run_job(
        spark,
        "keys per count",
        records_per_key.path,
        work_path(spark, "keys-per-count"),
        mapper=("value", "key"),
        reducer=F.count("*"),
        input_schema=records_per_key.schema,
    )
    return keys_per_count.read().toDF("records", "key_count")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as key/value files and count their words."""
    documents = to_pairs(
        load_table(spark, data_dir, "documents"), "doc_id", "text"
    ).dropna()
    job = run_job(
        spark,
        "word count",
        write_pairs(repartition_to_cores(documents), work_path(spark, "texts")),
        work_path(spark, "word-counts"),
        mapper=(F.explode(words(F.col("value"))), F.lit(1)),
        reducer=F.sum("value"),
        input_schema=documents.schema,
    )
    return job.read().toDF("word", "occurrences")


def job_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per cookie and return the counters recorded by the mapper and reducer."""

    def map_request(cookie, request):
        status, bytes_sent = request
        increment_counter("records")
        increment_counter("bytes", bytes_sent or 0)
        increment_counter("none" if status is None else str(status), group="status")
        if cookie is None or cookie in NO_COOKIE:
            increment_counter("no_cookie")
        else:
            yield cookie, 1

    def sum_cookie_counts(cookie, counts):
        row_count = sum(counts)
        increment_counter("single" if row_count == 1 else "multiple", group="cookies")
        yield cookie, row_count

    hits = load_table(spark, data_dir, "web_hits")
    job = run_job(
        spark,
        "rows per cookie",
        repartition_to_cores(
            to_pairs(hits, "cookie", F.struct("http_status", "bytes_sent"))
        ),
        work_path(spark, "rows-per-cookie"),
        mapper=map_request,
        map_schema=COUNT_SCHEMA,
        combiner=F.sum("value"),
        reducer=sum_cookie_counts,
    )
    return job.counters.to_df()


def user_defined_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored counts by the term's Unicode script and the value's size bucket.

    This is a notebook-style job in plain Python: the steps capture helpers and variables from
    the enclosing scope, build a composite key, and run a combiner before the shuffle.
    """
    bucket_boundaries = [0, 1, 10, 100, 2**31]
    bucket_labels = ["negative", "zero", "under 10", "under 100", "32 bits", "64 bits"]

    def detect_script(term):
        letter = next(filter(str.isalpha, term), None)
        return (
            unicodedata.name(letter, "unnamed").split()[0].lower() if letter else "none"
        )

    def classify(term, count):
        yield (
            detect_script(term),
            bucket_labels[bisect_right(bucket_boundaries, count)],
        ), (1, count)

    def sum_partials(key, partials):
        record_count = total = 0
        for partial_count, partial_total in partials:
            record_count += partial_count
            total += partial_total
        yield key, (record_count, total)

    job = run_job(
        spark,
        "counts by script and size",
        restore_count_folders(spark, data_dir),
        work_path(spark, "profile"),
        mapper=classify,
        map_schema=(
            "key struct<script:string,size_band:string>, value struct<records:long,total:long>"
        ),
        combiner=sum_partials,
        reducer=sum_partials,
        input_schema=COUNT_SCHEMA,
    )
    return job.read().select("key.*", "value.*")


def job_with_connection_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, sum and export the stored counts on a file system defined only by session config.

    A separate session uses a ViewFS mount table as its default file system. Paths are then written
    as they are on the cluster, and executors resolve them through the same config. The export is
    read back in the caller's session, so the result keeps the caller's path resolution.
    """
    tree = restore_job_files(spark, data_dir, "/data/counts")
    mount_table = f"counts{uuid.uuid4().hex}"
    viewfs_session = spark.newSession()
    viewfs_session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions(spark))
    viewfs_session.conf.set("fs.defaultFS", f"viewfs://{mount_table}")
    mounts = {"/data": f"{tree.root}/data", "/out": work_path(spark, "out")}
    for mount, folder in mounts.items():
        viewfs_session.conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link.{mount}", as_uri(folder)
        )

    entries = list_files(viewfs_session, "/data/counts/*/*/*")
    file_count = entries.where(
        (F.col("kind") == FILE) & ~has_hidden_name(F.col("path"))
    ).count()
    job = sum_per_key(viewfs_session, COUNT_FOLDERS, "/out/totals")
    write_table(job.read().toDF("pair_key", "total"), "/out/totals.parquet")
    exported_df = read_table(spark, globs.escape(f"{mounts['/out']}/totals.parquet"))
    return exported_df.withColumn("listed_files", F.lit(file_count).cast("long"))


def union_files_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored files with the pairs table and count the occurrences of each pair."""
    inputs = [
        restore_count_folders(spark, data_dir),
        load_non_null_pairs(spark, data_dir),
    ]
    pair_counts = (
        union_pairs(spark, inputs, COUNT_SCHEMA).groupBy("key", "value").count()
    )
    return pair_counts.toDF("pair_key", "pair_value", "copies")


def partition_and_sort_by_key(
    spark: SparkSession, data_dir: str, num_files: int = 16
) -> DataFrame:
    """Write the pairs to ``num_files`` sorted files and return each record with its position."""
    pairs = load_non_null_pairs(spark, data_dir)
    output = work_path(spark, "sorted")
    job = run_job(spark, "sort by key", pairs, output, None, None, partitions=num_files)
    records = read_numbered_pairs(spark, job.path, job.schema)
    return records.withColumnsRenamed({"key": "pair_key", "value": "pair_value"})


def incremental_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals of all earlier batches, then upsert the latest batch into them."""
    pairs = (
        load_table(spark, data_dir, "count_pairs")
        .dropna()
        .toDF("key", "value", "delivery")
    )
    (latest_batch,) = pairs.agg(F.max("delivery")).first()
    baseline = merge_totals(
        pairs.where(F.col("delivery") < latest_batch), work_path(spark, "totals")
    )
    merged = merge_totals(
        pairs.where(F.col("delivery") == latest_batch),
        work_path(spark, "totals"),
        previous=baseline.path,
    )
    return merged.read().selectExpr("key AS pair_key", "value.*")


def compare_job_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a run that missed late-arriving hits and kept duplicates against a corrected rerun."""
    is_late = F.col("logged_at") > F.col("hit_time") + seconds(DAY)
    first_run = load_table(spark, data_dir, "web_hits").where(~is_late.eqNullSafe(True))
    second_run = load_distinct_hits(spark, data_dir, "page_id", "bytes_sent")

    def write_run(hits: DataFrame) -> str:
        return write_pairs(
            hits.select("page_id", "bytes_sent").dropna(), work_path(spark, "run")
        )

    comparison = compare_outputs(
        spark, *run_in_parallel(spark, write_run, [first_run, second_run])
    )
    return (
        comparison.differences("key long, value long")
        .withColumnsRenamed({"key": "page_id", "value": "bytes_sent"})
        .withColumn("shared_records", F.lit(comparison.shared_records).cast("long"))
    )


EXPORT_REDUCE_IMPORT_JOB_SQL = """
SELECT pair_key, sum(pair_value)::BIGINT AS pair_value
FROM count_pairs WHERE pair_key IS NOT NULL AND pair_value IS NOT NULL GROUP BY pair_key
"""

WORD_COUNT_JOB_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\r\n]+')) AS word FROM documents) GROUP BY word
"""

JOB_COUNTERS_SQL = """
WITH increments(counter_group, counter_name, amount) AS (
    SELECT 'default', 'records', 1 FROM web_hits
    UNION ALL SELECT 'default', 'bytes', coalesce(bytes_sent, 0) FROM web_hits
    UNION ALL SELECT 'status', coalesce(http_status::VARCHAR, 'none'), 1 FROM web_hits
    UNION ALL SELECT 'default', 'no_cookie', 1 FROM web_hits WHERE coalesce(cookie, '') IN ('', '-')
    UNION ALL SELECT 'cookies', if(count(*) = 1, 'single', 'multiple'), 1
        FROM web_hits WHERE cookie NOT IN ('', '-') GROUP BY cookie
)
SELECT counter_group, counter_name, sum(amount)::BIGINT AS total FROM increments GROUP BY ALL
"""

INCREMENTAL_TOTALS_MERGE_SQL = """
WITH pairs AS (
    SELECT *, load_day = max(load_day) OVER () AS is_new
    FROM count_pairs WHERE pair_key IS NOT NULL AND pair_value IS NOT NULL
)
SELECT pair_key, count(*) AS records, sum(pair_value)::BIGINT AS total,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS merge_action
FROM pairs GROUP BY pair_key
"""

COMPARE_JOB_OUTPUTS_SQL = """
SELECT page_id, bytes_sent,
    count(*) FILTER (hit_time IS NULL OR logged_at <= hit_time + INTERVAL 24 HOUR) AS first_copies,
    count(DISTINCT hit_id) AS second_copies,
    (sum(least(first_copies, second_copies)) OVER ())::BIGINT AS shared_records
FROM web_hits WHERE page_id IS NOT NULL AND bytes_sent IS NOT NULL
GROUP BY page_id, bytes_sent QUALIFY first_copies != second_copies
"""
