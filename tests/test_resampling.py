"""Tests for bootstrap resampling: standard error, exact resample sizes, and reproducibility."""

import math
from collections import Counter
from statistics import fmean, pstdev

import pytest

from kvflow import bootstrap_means
from kvflow.plans import estimates
from kvflow.session import create_local_df
from tests.support.stored_files import group_values_by_key
from tests.support.tables import collect_rows, read_table_rows


def test_stddev_of_bootstrap_means_matches_standard_error(spark, data_dir):
    hits = {
        row[0]: (row[4], row[9]) for row in read_table_rows(data_dir, "web_hits")
    }.values()
    groups = group_values_by_key(
        hit for hit in hits if hit[1] is not None and math.isfinite(hit[1])
    )
    rows = collect_rows(estimates.bootstrap_means_job(spark, data_dir))
    results = group_values_by_key((site, rest) for site, *rest in rows)
    assert results.keys() == groups.keys()
    for site, values in groups.items():
        resample_ids, sizes, means = zip(*sorted(results[site]))
        assert resample_ids == tuple(range(1, 201)) and set(sizes) == {len(values)}
        assert min(values) <= min(means) and max(means) <= max(values)
        standard_error = pstdev(values) / math.sqrt(len(values))
        assert fmean(means) == pytest.approx(fmean(values), abs=0.4 * standard_error)
        assert pstdev(means) == pytest.approx(standard_error, rel=0.3)


def test_draws_across_blocks_sum_to_group_size(spark):
    # The values are powers of ten, so each digit of a resample's sum is one value's draw count.
    df = create_local_df(
        spark, [("g", 10.0**n) for n in range(7)], "g string, x double"
    )
    means_df = bootstrap_means(df, "g", "x", resamples=3000, seed=1, block_size=2)
    draw_counts = [
        list(map(int, f"{round(7 * row.mean):07}")) for row in means_df.collect()
    ]
    assert {sum(counts) for counts in draw_counts} == {7}
    for counts in zip(*draw_counts):
        assert fmean(counts) == pytest.approx(1, abs=0.07)
        assert Counter(counts)[0] / 3000 == pytest.approx((6 / 7) ** 7, abs=0.04)


def test_bootstrap_means_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(900).selectExpr(
        "nullif(id % 3, 0) AS g", "if(g = 1, 0.1D, sqrt(id)) AS x"
    )

    def collect_means(input_df, seed):
        return set(
            collect_rows(bootstrap_means(input_df, "g", "x", 20, seed, block_size=16))
        )

    baseline = collect_means(df, -1)
    assert baseline == collect_means(df.repartition(5), -1) != collect_means(df, 2)
    assert {mean for group, _, _, mean in baseline if group == 1} == {0.1}
