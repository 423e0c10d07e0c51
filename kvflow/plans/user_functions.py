"""Jobs that need Python functions for mixed types, per-record errors or whole time series."""

from __future__ import annotations

import math
from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.formats.typed_bytes import emitted_tag
from kvflow.functions.numbers import exact_sum
from kvflow.operators.dynamic_values import export_typed_pairs, extract_list_members
from kvflow.operators.jobs import run_job
from kvflow.operators.pairs import to_pairs
from kvflow.session import work_path
from kvflow.sources.catalog import load_table, repartition_to_cores


def mixed_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export schemaless records unchanged, and count each key's values by top-level type tag."""

    def identity_mapper(key, value):
        yield key, value

    def merge_counts(key, partial_counts):
        totals = {}
        for tag, record_count, example in partial_counts:
            totals.setdefault(tag, [tag, 0, example])[1] += record_count
        for total in totals.values():
            yield key, total

    def count_by_tag(key, values):
        return merge_counts(key, ((emitted_tag(value), 1, value) for value in values))

    records = load_table(spark, data_dir, "typed_pairs")
    export_path = export_typed_pairs(
        repartition_to_cores(records),
        "key_bytes",
        "value_bytes",
        work_path(spark, "mixed"),
        set_aside=work_path(spark, "malformed"),
    )
    job = run_job(
        spark,
        "values per key and tag",
        export_path,
        work_path(spark, "tags"),
        mapper=identity_mapper,
        combiner=count_by_tag,
        reducer=merge_counts,
        mixed_types=True,
    )
    tag_expr, count_expr = (
        f"conv(hex(substr(members[{index}], 2)), 16, 10)" for index in (0, 1)
    )
    return extract_list_members(job.read(), "value").selectExpr(
        "lower(hex(key)) AS key_hex",
        f"int({tag_expr}) AS value_tag",
        f"bigint({count_expr}) AS records",
        "lower(hex(members[2])) AS example_hex",
    )


def job_with_failing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the readings using a mapper that raises on values it cannot bin."""

    def bin_readings(sample_id, readings):
        for feature_index, reading in enumerate(readings):
            if not -(2**63) <= (lower_edge := math.floor(reading)) < 2**63:
                raise OverflowError(f"{reading} has no bin")
            yield (feature_index, lower_edge), 1

    samples = to_pairs(
        load_table(spark, data_dir, "sample_vectors"), "sample_id", "features"
    )
    job = run_job(
        spark,
        "histogram of readings",
        repartition_to_cores(samples),
        work_path(spark, "histogram"),
        mapper=bin_readings,
        map_schema="key struct<feature_index:int,bin:long>, value long",
        reducer=F.sum("value"),
        failures=work_path(spark, "failed-samples"),
    )
    return job.read().selectExpr(
        "int(key.feature_index) AS feature_index",
        "key.bin",
        "value AS readings",
        f"{job.failed_records}L AS failed_records",
    )


def trend_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a robust trend for each term's daily totals: Theil-Sen slope and Kendall's score.

    Totals are pre-aggregated, so the reducer receives only one value per day even for a hot key.
    """

    def fit_trend(term, daily_totals):
        series = sorted(daily_totals)
        point_pairs = combinations(series, 2)
        slopes = [(y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in point_pairs]
        if slopes:
            yield term, (
                len(series),
                median(slopes),
                sum((s > 0) - (s < 0) for s in slopes),
            )

    totals = (
        load_table(spark, data_dir, "count_pairs")
        .dropna()
        .groupBy("pair_key", F.unix_date("load_day").alias("day"))
        .agg(exact_sum("pair_value").alias("total"))
    )
    job = run_job(
        spark,
        "trend per term",
        to_pairs(totals, "pair_key", F.struct("day", "total")),
        work_path(spark, "trends"),
        mapper=None,
        reducer=fit_trend,
        schema="key string, value struct<day_count:long,slope:double,trend_score:long>",
    )
    return job.read().selectExpr("key AS pair_key", "value.*")


JOB_WITH_FAILING_RECORDS_SQL = """
WITH readings AS (
    SELECT sample_id, unnest(features)::DOUBLE AS reading,
        generate_subscripts(features, 1)::INTEGER - 1 AS feature_index
    FROM sample_vectors
), judged AS (
    SELECT *, bool_and(coalesce(reading >= -(2 ** 63) AND reading < 2 ** 63, false))
        OVER (PARTITION BY sample_id ORDER BY feature_index) AS is_emitted
    FROM readings
)
SELECT feature_index, floor(reading)::BIGINT AS bin, count(*) AS readings,
    (SELECT count(DISTINCT sample_id) FROM judged WHERE NOT is_emitted)
        + (SELECT count(*) FROM sample_vectors WHERE features IS NULL) AS failed_records
FROM judged WHERE is_emitted GROUP BY 1, 2
"""

TREND_PER_KEY_SQL = """
WITH totals AS (
    SELECT pair_key, load_day, sum(pair_value) AS total,
        count(*) OVER (PARTITION BY pair_key) AS days
    FROM count_pairs WHERE pair_key IS NOT NULL AND pair_value IS NOT NULL GROUP BY 1, 2
)
SELECT a.pair_key, a.days AS day_count,
    median((b.total - a.total)::DOUBLE / (b.load_day - a.load_day)) AS slope,
    sum(sign(b.total - a.total))::BIGINT AS trend_score
FROM totals a JOIN totals b ON a.pair_key = b.pair_key AND a.load_day < b.load_day GROUP BY 1, 2
"""
