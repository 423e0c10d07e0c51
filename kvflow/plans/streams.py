"""Streaming jobs, each backfilled over the full history of its source table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kvflow.functions.web import has_cookie
from kvflow.operators.folding import Fold
from kvflow.session import work_path
from kvflow.sources.catalog import load_table
from kvflow.streaming.backfill import StreamingJob, backfill
from kvflow.streaming.files import DailyPairExport, FileIngest
from kvflow.streaming.folds import FoldJob, estimate_key_groups
from kvflow.streaming.totals import KeyTotals
from kvflow.streaming.traffic import LatestHits, VisitorSessions, WindowedTraffic


def _run_backfill(
    job_factory: Callable[[str], StreamingJob],
    history: DataFrame,
    arrival_col: str,
    **options,
) -> DataFrame:
    work_dir = work_path(history.sparkSession, "stream")
    job = job_factory(f"{work_dir}/job")
    backfill(job, history, arrival_col, inbox=f"{work_dir}/inbox", **options)
    return job.result(history.sparkSession)


def stream_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each key's record count, total and latest day as daily batches arrive."""
    return _run_backfill(
        KeyTotals, load_table(spark, data_dir, "count_pairs"), "load_day"
    )


def stream_sequence_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest SequenceFiles into a table as they arrive, and report what each file added."""
    job_factory = partial(FileIngest, source_folders=["/data/counts", "/data/inbox"])
    return _run_backfill(
        job_factory, load_table(spark, data_dir, "seq_files"), "modified_at"
    )


def stream_export_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export incoming hits to SequenceFiles partitioned by day, and read them back."""
    hits = load_table(spark, data_dir, "web_hits").select(*DailyPairExport.COLUMNS)
    return _run_backfill(DailyPairExport, hits, "logged_at")


def stream_windowed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming hits over sliding one-hour windows."""
    return _run_backfill(
        WindowedTraffic, load_table(spark, data_dir, "web_hits"), "logged_at"
    )


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's hits, handling out-of-order arrival."""
    return _run_backfill(
        VisitorSessions, load_table(spark, data_dir, "web_hits"), "logged_at"
    )


def stream_latest_hit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest hit per visitor; late or duplicate hits never overwrite a newer one."""
    hits = load_table(spark, data_dir, "web_hits").select(*LatestHits.COLUMNS)
    return _run_backfill(LatestHits, hits, "logged_at")


def make_bundle_fold(
    flush_bytes: int = 100_000, ttl: timedelta = timedelta(hours=1)
) -> Fold:
    """Build a fold that bundles hits by cookie until a bundle reaches ``flush_bytes`` or expires."""

    def add_hit(hit, state):
        if state.value is None:
            state.value = hit["hit_id"], hit["cookie"], hit["logged_at"], 0, 0
            state.deadline = hit["logged_at"] + ttl
        *header, hit_count, byte_total = state.value
        state.value = *header, hit_count + 1, byte_total + (hit["bytes_sent"] or 0)
        if state.value[-1] >= flush_bytes:
            yield *state.value, "full"
            state.clear()

    def on_timeout(cookie, bundle):
        yield *bundle, "expired"

    schema = (
        "first_hit_id long, cookie string, opened_at timestamp_ntz, hits long, byte_total long, "
        "closed_as string"
    )
    return Fold("cookie", "logged_at", "hit_id", add_hit, on_timeout, schema)


def stream_user_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle each visitor's incoming hits in a stateful job that is stopped and resumed."""
    hits = load_table(spark, data_dir, "web_hits").where(has_cookie())
    hits = hits.select("hit_id", "cookie", "logged_at", "bytes_sent")
    fold = make_bundle_fold()
    job_factory = partial(
        FoldJob,
        fold=fold,
        schema=hits.schema,
        key_groups=estimate_key_groups(hits, fold),
    )
    return _run_backfill(job_factory, hits, "logged_at", stop_between=True)


STREAM_KEY_TOTALS_SQL = """
SELECT pair_key, count(*) AS records, sum(pair_value)::BIGINT AS total, max(load_day) AS last_day
FROM count_pairs WHERE pair_key IS NOT NULL AND pair_value IS NOT NULL GROUP BY pair_key
"""

STREAM_EXPORT_PAIRS_SQL = """
SELECT DISTINCT hit_id, logged_at::DATE AS log_day, coalesce(bytes_sent, 0) AS bytes_sent
FROM web_hits
"""

STREAM_WINDOWED_TRAFFIC_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, hit_time) - to_minutes(lead) AS window_start,
    count(*) AS hits, count(*) FILTER (http_status >= 400) AS errors,
    coalesce(sum(bytes_sent), 0)::BIGINT AS byte_total
FROM (SELECT *, unnest([0, 15, 30, 45]) AS lead FROM (SELECT DISTINCT ON (hit_id) * FROM web_hits))
WHERE logged_at <= hit_time + INTERVAL 1 HOUR GROUP BY 1
"""

STREAM_VISITOR_SESSIONS_SQL = """
WITH visits AS (
    SELECT DISTINCT hit_id, cookie, hit_time FROM web_hits
    WHERE cookie NOT IN ('', '-') AND logged_at <= hit_time + INTERVAL 24 HOUR
), marked AS (
    SELECT *, coalesce(hit_time > lag(hit_time) OVER w + INTERVAL 1800 SECOND, true) AS is_start
    FROM visits WINDOW w AS (PARTITION BY cookie ORDER BY hit_time, hit_id)
), numbered AS (
    SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY cookie ORDER BY hit_time, hit_id) AS number
    FROM marked
)
SELECT cookie, min(hit_time) AS session_start, max(hit_time) AS session_end, count(*) AS hits
FROM numbered GROUP BY cookie, number
"""

STREAM_LATEST_HIT_UPSERT_SQL = """
SELECT cookie, min(hit_time) OVER (PARTITION BY cookie) AS first_seen, hit_time AS last_seen,
    hit_id, page_id, platform
FROM web_hits WHERE hit_time IS NOT NULL AND cookie NOT IN ('', '-')
QUALIFY row_number() OVER (PARTITION BY cookie ORDER BY hit_time DESC, hit_id DESC) = 1
"""

STREAM_USER_FOLD_SQL = """
WITH RECURSIVE hits AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY cookie ORDER BY logged_at, hit_id) AS place
    FROM (SELECT DISTINCT hit_id, cookie, logged_at, coalesce(bytes_sent, 0) AS size FROM web_hits)
    WHERE cookie NOT IN ('', '-')
), folded(cookie, place, first_hit_id, opened_at, byte_total) AS (
    SELECT cookie, place, hit_id, logged_at, size FROM hits WHERE place = 1
    UNION ALL
    SELECT cookie, place, if(joins, first_hit_id, hit_id), if(joins, opened_at, logged_at),
        if(joins, byte_total, 0) + size
    FROM (
        SELECT hits.*, first_hit_id, opened_at, byte_total,
            byte_total < 100000 AND logged_at < opened_at + INTERVAL 1 HOUR AS joins
        FROM folded JOIN hits ON hits.cookie = folded.cookie AND hits.place = folded.place + 1
    )
)
SELECT first_hit_id, cookie, opened_at, count(*) AS hits, arg_max(byte_total, place) AS byte_total,
    if(max(byte_total) >= 100000, 'full', 'expired') AS closed_as
FROM folded GROUP BY first_hit_id, cookie, opened_at
"""
