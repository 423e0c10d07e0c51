"""Reports on web traffic by time, site, page and platform."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.numbers import is_finite, sum_or_zero
from kvflow.functions.times import HOUR, period_start, seconds
from kvflow.functions.web import has_cookie, is_error, is_valid_visit
from kvflow.operators.joins import lookup_join, salted_join
from kvflow.operators.ordering import running_total, top_per_group
from kvflow.operators.pairs import aggregate_pairs, to_pairs
from kvflow.plans.datasets import load_distinct_hits
from kvflow.session import materialize
from kvflow.sources.catalog import load_table

PERCENTILES = (50, 90, 99)
BYTES_PER_GB = 1e9


def _hit_day() -> Column:
    return F.col("hit_time").cast("date").alias("hit_day")


def hourly_traffic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits, errors, bytes, distinct visitors and mean load time by hour and site."""
    hits = load_distinct_hits(
        spark,
        data_dir,
        period_start(F.col("hit_time"), HOUR).alias("hour_start"),
        "site_id",
        "cookie",
        "http_status",
        "bytes_sent",
        "load_ms",
        where=F.col("hit_time").isNotNull(),
    )
    return hits.groupBy("hour_start", "site_id").agg(
        F.count("*").alias("hits"),
        F.count_if(is_error()).alias("errors"),
        sum_or_zero("bytes_sent").alias("byte_total"),
        F.count_distinct(F.when(has_cookie(), F.col("cookie"))).alias("visitors"),
        F.avg(F.when(is_finite(F.col("load_ms")), F.col("load_ms"))).alias(
            "mean_load_ms"
        ),
    )


def daily_platform_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact visitor and hit counts by platform and day; a null day marks the rollup row."""
    normalized = F.translate(F.trim("platform"), ascii_uppercase, ascii_lowercase)
    platform = F.coalesce(F.nullif(normalized, F.lit("")), F.lit("unknown")).alias(
        "platform"
    )
    visits = load_distinct_hits(
        spark, data_dir, platform, _hit_day(), "cookie", where=is_valid_visit()
    )
    return visits.groupingSets(
        [["platform", "hit_day"], ["platform"]], "platform", "hit_day"
    ).agg(F.count_distinct("cookie").alias("visitors"), F.count("*").alias("hits"))


def top_pages_per_day(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` pages by hits, with their share of the daily total."""
    has_time_and_page = F.col("hit_time").isNotNull() & F.col("page_id").isNotNull()
    hits = load_distinct_hits(
        spark, data_dir, _hit_day(), "page_id", where=has_time_and_page
    )
    pages = hits.groupBy("hit_day", "page_id").agg(F.count("*").alias("hits"))
    top = top_per_group(
        pages, "hit_day", [F.desc("hits"), "page_id"], count, weight=F.col("hits")
    )
    return top.selectExpr(
        "hit_day", "rank AS page_rank", "page_id", "hits", "hits / group_total AS share"
    )


def exact_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 load times per site using the nearest-rank method.

    Builds a histogram, then computes cumulative counts without forcing each site into one task.
    """
    hits = load_distinct_hits(
        spark, data_dir, "site_id", "load_ms", where=is_finite(F.col("load_ms"))
    )
    histogram = hits.groupBy("site_id", "load_ms").count()
    cumulative = running_total(
        histogram, ["site_id"], ["load_ms"], weight=F.col("count")
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (F.col("preceding") + F.col("count")) * 100 >= F.col(
            "group_total"
        ) * percent
        return F.min(F.when(reaches_rank, F.col("load_ms"))).alias(f"p{percent}")

    return cumulative.groupBy("site_id").agg(
        F.sum("count").alias("hits"), *map(percentile, PERCENTILES)
    )


def map_with_session_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich hits with a site lookup, then aggregate hits, bytes and cost by zone and local day."""
    sites = load_table(spark, data_dir, "edge_sites").drop("site_name")
    hits = load_distinct_hits(
        spark,
        data_dir,
        "site_id",
        "hit_time",
        "bytes_sent",
        where=F.col("hit_time").isNotNull(),
    )
    local_time = F.col("hit_time") + seconds(60) * F.coalesce(
        "utc_offset_minutes", F.lit(0)
    )
    charges = to_pairs(
        lookup_join(hits, sites, "site_id", spread_by="hit_id"),
        key=F.struct(
            F.coalesce("zone_name", F.lit("unknown")).alias("zone_name"),
            local_time.cast("date").alias("local_day"),
        ),
        value=F.struct(
            "bytes_sent", (F.col("bytes_sent") * F.col("price_per_gb")).alias("priced")
        ),
    )
    totals = F.struct(
        F.count("*").alias("hits"),
        sum_or_zero("value.bytes_sent").alias("byte_total"),
        (sum_or_zero("value.priced").cast("double") / BYTES_PER_GB).alias("cost"),
    )
    return aggregate_pairs(charges, totals).select("key.*", "value.*")


def join_hits_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's traffic, in-degree, out-degree and total hits of pages linking to it.

    The per-page contributions of each input are unioned and summed in a single aggregation.
    """
    hits = load_distinct_hits(
        spark, data_dir, "page_id", "bytes_sent", where=F.col("page_id").isNotNull()
    )
    traffic = materialize(
        hits.groupBy("page_id").agg(
            F.count("*").alias("hits"), F.sum("bytes_sent").alias("byte_total")
        )
    )
    links = load_table(spark, data_dir, "page_links")
    weighted_links = salted_join(
        links.distinct(),
        traffic.selectExpr("page_id AS from_page", "hits"),
        "from_page",
        spread_by="to_page",
        how="left",
        sizes=links.groupBy("from_page").count(),
    )
    link_metrics = weighted_links.selectExpr("""stack(2,
            from_page, int(to_page IS NOT NULL), 0, 0L,
            to_page, 0, 1, hits
        ) AS (page_id, out_links, in_links, inbound_hits)""")
    metric_cols = ["hits", "byte_total", "out_links", "in_links", "inbound_hits"]
    return (
        traffic.unionByName(
            link_metrics.dropna(subset="page_id"), allowMissingColumns=True
        )
        .groupBy("page_id")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
    )


HOURLY_TRAFFIC_BINS_SQL = """
SELECT date_trunc('hour', hit_time) AS hour_start, site_id, count(*) AS hits,
    count(*) FILTER (http_status >= 400) AS errors,
    coalesce(sum(bytes_sent), 0)::BIGINT AS byte_total,
    count(DISTINCT cookie) FILTER (cookie NOT IN ('', '-')) AS visitors,
    avg(load_ms) FILTER (isfinite(load_ms)) AS mean_load_ms
FROM (SELECT DISTINCT ON (hit_id) * FROM web_hits) WHERE hit_time IS NOT NULL GROUP BY ALL
"""

DAILY_PLATFORM_VISITORS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT hit_id, cookie, hit_time::DATE AS hit_day,
        coalesce(nullif(
            translate(trim(platform, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), ''),
            'unknown') AS platform
    FROM web_hits WHERE hit_time IS NOT NULL AND cookie NOT IN ('', '-')
)
SELECT platform, hit_day, count(DISTINCT cookie) AS visitors, count(*) AS hits
FROM visits GROUP BY platform, hit_day
UNION ALL
SELECT platform, NULL, count(DISTINCT cookie), count(*) FROM visits GROUP BY platform
"""

TOP_PAGES_PER_DAY_SQL = """
SELECT hit_day,
    (row_number() OVER (PARTITION BY hit_day ORDER BY hits DESC, page_id))::INTEGER AS page_rank,
    page_id, hits, hits / sum(hits) OVER (PARTITION BY hit_day) AS share
FROM (
    SELECT hit_time::DATE AS hit_day, page_id, count(DISTINCT hit_id) AS hits
    FROM web_hits WHERE hit_time IS NOT NULL AND page_id IS NOT NULL GROUP BY ALL
)
QUALIFY page_rank <= 10
"""

EXACT_LOAD_QUANTILES_SQL = """
SELECT site_id, hits, loads[(hits * 50 + 99) // 100] AS p50, loads[(hits * 90 + 99) // 100] AS p90,
    loads[(hits * 99 + 99) // 100] AS p99
FROM (
    SELECT site_id, count(*) AS hits, list(load_ms ORDER BY load_ms) AS loads
    FROM (SELECT DISTINCT ON (hit_id) * FROM web_hits) WHERE isfinite(load_ms) GROUP BY site_id
)
"""

MAP_WITH_SESSION_LOOKUP_SQL = """
SELECT coalesce(zone_name, 'unknown') AS zone_name,
    (hit_time + to_minutes(coalesce(utc_offset_minutes, 0)))::DATE AS local_day,
    count(*) AS hits, coalesce(sum(bytes_sent), 0)::BIGINT AS byte_total,
    coalesce(sum(bytes_sent * price_per_gb::DOUBLE), 0) / 1e9 AS cost
FROM (SELECT DISTINCT ON (hit_id) * FROM web_hits) LEFT JOIN edge_sites USING (site_id)
WHERE hit_time IS NOT NULL GROUP BY 1, 2
"""

JOIN_HITS_AND_LINKS_SQL = """
WITH traffic AS (
    SELECT page_id, count(*) AS hits, sum(bytes_sent) AS byte_total
    FROM (SELECT DISTINCT ON (hit_id) * FROM web_hits) GROUP BY page_id
), links AS (SELECT DISTINCT * FROM page_links),
outgoing AS (SELECT from_page AS page_id, count(to_page) AS out_links FROM links GROUP BY 1),
incoming AS (
    SELECT to_page AS page_id, count(*) AS in_links, sum(hits) AS inbound_hits
    FROM links LEFT JOIN traffic ON traffic.page_id = from_page GROUP BY 1
)
SELECT page_id, coalesce(hits, 0) AS hits, coalesce(byte_total, 0)::BIGINT AS byte_total,
    coalesce(out_links, 0) AS out_links, coalesce(in_links, 0) AS in_links,
    coalesce(inbound_hits, 0)::BIGINT AS inbound_hits
FROM traffic FULL JOIN outgoing USING (page_id) FULL JOIN incoming USING (page_id)
WHERE page_id IS NOT NULL
"""
