"""Jobs over each visitor's time-ordered requests. The data may be heavily skewed by cookie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.numbers import sum_or_zero
from kvflow.functions.times import HOUR, period_start, seconds
from kvflow.functions.web import (
    SESSION_GAP_SECONDS,
    has_cookie,
    is_error,
    is_valid_visit,
)
from kvflow.operators.as_of import as_of_join
from kvflow.operators.joins import salted_join
from kvflow.operators.ordering import with_previous_row
from kvflow.operators.sessions import (
    merge_spans,
    number_sessions,
    build_session_fragments,
)
from kvflow.plans.datasets import load_distinct_hits
from kvflow.session import materialize
from kvflow.sources.catalog import load_table


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cookie and session: time span, hits, bytes, and entry and exit pages."""
    visits = load_distinct_hits(
        spark,
        data_dir,
        "cookie",
        "hit_time",
        "page_id",
        "bytes_sent",
        where=is_valid_visit(),
    )
    hit = F.struct("hit_time", "hit_id", "page_id")
    fragments = build_session_fragments(
        visits,
        "cookie",
        "hit_time",
        SESSION_GAP_SECONDS,
        F.count("*").alias("hits"),
        F.sum("bytes_sent").alias("bytes"),
        F.min(hit).alias("first_hit"),
        F.max(hit).alias("last_hit"),
    )
    return merge_spans(
        fragments,
        "cookie",
        SESSION_GAP_SECONDS,
        F.sum("hits").alias("hits"),
        sum_or_zero("bytes").alias("byte_total"),
        F.min("first_hit")["page_id"].alias("entry_page"),
        F.max("last_hit")["page_id"].alias("exit_page"),
    )


def session_starts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, distinct visitors and first-time sessions by session start hour.

    Deduplication is unnecessary: a redelivered hit has the same timestamp, so it cannot change a
    session start.
    """
    visits = load_table(spark, data_dir, "web_hits").where(is_valid_visit())
    fragments = build_session_fragments(
        visits, "cookie", "hit_time", SESSION_GAP_SECONDS
    )
    starts = number_sessions(fragments, "cookie", SESSION_GAP_SECONDS).where(
        "starts_session"
    )
    return starts.groupBy(
        period_start(F.col("session_start"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("cookie").alias("visitors"),
        F.count_if(F.col("session_number") == 1).alias("first_sessions"),
    )


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition probabilities within visitor sessions."""
    is_page_visit = is_valid_visit() & F.col("page_id").isNotNull()
    visits = load_distinct_hits(
        spark, data_dir, "cookie", "hit_time", "page_id", where=is_page_visit
    )
    within_gap = F.col("hit_time") <= F.col("previous.hit_time") + seconds(
        SESSION_GAP_SECONDS
    )
    transitions = materialize(
        with_previous_row(visits, ["cookie"], ["hit_time", "hit_id"])
        .where(within_gap)
        .selectExpr("previous.page_id", "page_id AS next_page")
        .groupBy("page_id", "next_page")
        .agg(F.count("*").alias("transitions"))
    )
    page_totals = transitions.groupBy("page_id").agg(
        F.sum("transitions").alias("leaving")
    )
    return salted_join(
        transitions, page_totals, "page_id", spread_by="next_page"
    ).selectExpr(
        "page_id", "next_page", "transitions", "transitions / leaving AS probability"
    )


def latest_error_before_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its visitor's latest earlier error, breaking ties by highest hit ID."""
    cookie = F.when(has_cookie(), F.col("cookie")).alias("cookie")
    hits = load_distinct_hits(spark, data_dir, cookie, "hit_time")
    # Duplicate errors produce the same match, so they need no deduplication.
    errors = load_table(spark, data_dir, "web_hits").where(
        is_error() & is_valid_visit()
    )
    errors = errors.select("hit_id", "cookie", "hit_time", "http_status")
    joined = as_of_join(
        hits,
        errors,
        ["cookie"],
        "hit_time",
        spread_by="hit_id",
        ties=["hit_id"],
        strict=True,
    )
    return joined.selectExpr(
        "hit_id",
        "match.hit_id AS error_hit_id",
        "match.hit_time AS error_time",
        "match.http_status AS error_status",
    )


_SESSIONS_SQL = """
WITH visits AS (
    SELECT DISTINCT ON (hit_id) * FROM web_hits
    WHERE hit_time IS NOT NULL AND cookie NOT IN ('', '-')
), marked AS (
    SELECT *, coalesce(hit_time > lag(hit_time) OVER w + INTERVAL 1800 SECOND, true) AS is_start
    FROM visits WINDOW w AS (PARTITION BY cookie ORDER BY hit_time, hit_id)
), numbered AS (
    SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY cookie ORDER BY hit_time, hit_id) AS number
    FROM marked
), sessions AS (
    SELECT cookie, number, min(hit_time) AS session_start, max(hit_time) AS session_end,
        count(*) AS hits, coalesce(sum(bytes_sent), 0)::BIGINT AS byte_total,
        first(page_id ORDER BY hit_time, hit_id) AS entry_page,
        last(page_id ORDER BY hit_time, hit_id) AS exit_page
    FROM numbered GROUP BY cookie, number
)
"""

VISITOR_SESSIONS_SQL = f"""{_SESSIONS_SQL}
SELECT * EXCLUDE (number) FROM sessions
"""

SESSION_STARTS_PER_HOUR_SQL = f"""{_SESSIONS_SQL}
SELECT date_trunc('hour', session_start) AS hour_start, count(*) AS sessions,
    count(DISTINCT cookie) AS visitors, count(*) FILTER (number = 1) AS first_sessions
FROM sessions GROUP BY 1
"""

NEXT_PAGE_MODEL_SQL = """
WITH steps AS (
    SELECT page_id, hit_time, lead(page_id) OVER w AS next_page, lead(hit_time) OVER w AS next_time
    FROM (SELECT DISTINCT ON (hit_id) * FROM web_hits)
    WHERE hit_time IS NOT NULL AND page_id IS NOT NULL AND cookie NOT IN ('', '-')
    WINDOW w AS (PARTITION BY cookie ORDER BY hit_time, hit_id)
)
SELECT page_id, next_page, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS probability
FROM steps WHERE next_time <= hit_time + INTERVAL 1800 SECOND GROUP BY page_id, next_page
"""

LATEST_ERROR_BEFORE_HIT_SQL = """
WITH errors AS (
    SELECT cookie, hit_time AS error_time, max(hit_id) AS error_hit_id,
        arg_max(http_status, hit_id) AS error_status
    FROM web_hits WHERE http_status >= 400 AND cookie NOT IN ('', '-') GROUP BY cookie, hit_time
)
SELECT hit_id, error_hit_id, error_time, error_status
FROM web_hits LEFT JOIN errors ON web_hits.cookie = errors.cookie AND error_time < hit_time
QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY error_time DESC) = 1
"""
