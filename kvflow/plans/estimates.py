"""Approximate aggregations and sampling, using summaries of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.web import is_valid_visit
from kvflow.operators.ordering import top_per_group
from kvflow.operators.resampling import bootstrap_means
from kvflow.plans.datasets import load_distinct_hits
from kvflow.plans.traffic import PERCENTILES
from kvflow.session import materialize
from kvflow.sources.catalog import load_table

# 2^14 registers: about 8 KiB per sketch, with a standard error of 0.8%.
SKETCH_LG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# The frequent-items sketch overcounts by less than 3.5 / TRACKED_KEYS of all records.
TRACKED_KEYS = 20_000
_SKETCH_MERGE_GROUPS = 256


def daily_visitor_sketches(hits: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of cookies per ``hit_day``, mergeable across any days."""
    return (
        hits.where(is_valid_visit())
        .groupBy(F.col("hit_time").cast("date").alias("hit_day"))
        .agg(F.hll_sketch_agg("cookie", SKETCH_LG_REGISTERS).alias("sketch"))
    )


def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Estimate distinct visitors per day and per trailing week from materialized sketches."""
    sketches = materialize(
        daily_visitor_sketches(load_table(spark, data_dir, "web_hits"))
    )
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("hit_day", F.col("age")).alias("hit_day"))
        .agg(
            F.max(daily_estimate).alias("day_visitors"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_visitors"),
        )
        .where(F.col("day_visitors").isNotNull())
    )


def approx_byte_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per HTTP status."""
    has_size = F.col("bytes_sent").isNotNull()
    hits = load_distinct_hits(
        spark, data_dir, "http_status", "bytes_sent", where=has_size
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("bytes_sent", probabilities, QUANTILE_ACCURACY)
    return hits.groupBy("http_status").agg(
        F.count("*").alias("hits"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(PERCENTILES)
        ),
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters (keys with at least 1 / ``one_in`` of all records) without a key shuffle.

    The sketch never undercounts, so there are no false negatives. Sketches are merged in two
    stages so that a scan with many partitions does not send all of them to a single task.
    """
    pairs = load_table(spark, data_dir, "count_pairs").dropna(subset="pair_key")
    partial_sketches = (
        pairs.withColumn("merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair_key, {TRACKED_KEYS})").alias(
                "sketch"
            ),
            F.count("*").alias("records"),
        )
    )
    # Group by a constant because Spark 4.1 fails on a global combine with no input sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS})").alias("sketch"),
        F.sum("records").alias("all_records"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {TRACKED_KEYS}))", "all_records"
        )
        .toDF("pair_key", "estimated_records", "all_records")
        .where(F.col("estimated_records") * one_in >= F.col("all_records"))
    )


def sample_values_per_key(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample each site's hits uniformly by keeping the smallest hashes of seed and hit ID."""
    hits = load_distinct_hits(spark, data_dir, "site_id", "bytes_sent")
    hashed = hits.withColumn("lot", F.xxhash64(F.lit(seed), "hit_id"))
    sample = top_per_group(hashed, "site_id", ["lot", "hit_id"], size, weight=F.lit(1))
    return sample.selectExpr(
        "hit_id", "site_id", "bytes_sent", "group_total AS group_size"
    )


def bootstrap_means_job(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Bootstrap each site's mean load time to quantify its uncertainty."""
    hits = load_distinct_hits(spark, data_dir, "site_id", "load_ms")
    means = bootstrap_means(hits, "site_id", "load_ms", resamples, seed)
    return means.toDF("site_id", "resample", "hits", "mean_load_ms")
