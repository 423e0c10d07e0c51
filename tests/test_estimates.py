"""Test that estimates stay within their error bounds and arbitrarily selected rows are valid."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from kvflow.plans import estimates, reductions
from tests.support.stored_files import group_values_by_key
from tests.support.tables import (
    COLUMNS,
    assert_same_rows,
    collect_rows,
    read_table_rows,
    write_tables,
)


def load_hits(data_dir):
    rows = {row[0]: row for row in read_table_rows(data_dir, "web_hits")}.values()
    return [dict(zip(COLUMNS["web_hits"], row)) for row in rows]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables whose cardinality is too high for the sketches to stay exact."""
    start = datetime(2024, 1, 1)
    hits = [
        (
            n,
            f"c{n % 40_009}",
            start + timedelta(days=n % 5 * 3),
            start,
            1,
            1,
            "",
            200,
            n * n,
            0,
            [],
        )
        for n in range(90_000)
    ]
    keys = [f"rare {n}" for n in range(150_000)]
    keys += [f"near {n}" for n in range(100, 200) for _ in range(n)]
    random.Random(3).shuffle(keys)
    pairs = [(key, 1, date(2024, 1, 1)) for key in keys]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), web_hits=hits, count_pairs=pairs
    )


def check_distinct_visitors(spark, data_dir):
    visits = [
        h
        for h in load_hits(data_dir)
        if h["hit_time"] and h["cookie"] not in (None, "", "-")
    ]
    cookies_by_day = group_values_by_key(
        (hit["hit_time"].date(), hit["cookie"]) for hit in visits
    )
    rows = collect_rows(estimates.approx_distinct_visitors(spark, data_dir))
    assert sorted(day for day, _, _ in rows) == sorted(cookies_by_day)
    for day, *approx_counts in rows:
        for window_days, estimate in zip((1, 7), approx_counts):
            exact = len(
                {
                    c
                    for offset in range(window_days)
                    for c in cookies_by_day.get(day - timedelta(offset), [])
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def check_byte_quantiles(spark, data_dir):
    hits_with_size = [
        hit for hit in load_hits(data_dir) if hit["bytes_sent"] is not None
    ]
    sizes = group_values_by_key(
        (hit["http_status"], hit["bytes_sent"]) for hit in hits_with_size
    )
    rows = collect_rows(estimates.approx_byte_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows], [(key, len(group)) for key, group in sizes.items()]
    )
    for status, count, *approx_quantiles in rows:
        sorted_sizes = sorted(sizes[status])
        for probability, estimate in zip((0.5, 0.9, 0.99), approx_quantiles):
            assert estimate in sorted_sizes
            assert (
                bisect_left(sorted_sizes, estimate) <= (probability + 0.005) * count + 1
            )
            assert (
                bisect_right(sorted_sizes, estimate)
                >= (probability - 0.005) * count - 1
            )


def check_heavy_keys(spark, data_dir):
    counts = Counter(
        key for key, *_ in read_table_rows(data_dir, "count_pairs") if key is not None
    )
    rows = collect_rows(estimates.approx_heavy_keys(spark, data_dir))
    num_records = counts.total()
    heavy_hitters = {
        key for key, count in counts.items() if count * 1000 >= num_records
    }
    assert heavy_hitters <= {key for key, _, _ in rows}
    for key, estimate, total in rows:
        assert total == num_records
        assert counts[key] >= 0.0008 * total
        assert abs(estimate - counts[key]) <= math.ceil(0.0002 * total)


SKETCH_CHECKS = [check_distinct_visitors, check_byte_quantiles, check_heavy_keys]


@pytest.mark.parametrize("check", SKETCH_CHECKS)
def test_error_bounds(spark, data_dir, check):
    check(spark, data_dir)


@pytest.mark.parametrize("check", SKETCH_CHECKS)
def test_error_bounds_at_high_cardinality(spark, crowded_dir, check):
    check(spark, crowded_dir)


@pytest.mark.parametrize("check", SKETCH_CHECKS)
def test_empty_input_returns_no_estimates(spark, tmp_path, check):
    check(spark, write_tables(tmp_path, web_hits=[], count_pairs=[]))


def test_samples_are_unbiased_and_reproducible(spark, data_dir):
    hits = sorted(load_hits(data_dir), key=lambda hit: hit["hit_id"])
    hits_by_site = group_values_by_key(
        (hit["site_id"], (hit["hit_id"], hit["bytes_sent"])) for hit in hits
    )
    rows = collect_rows(estimates.sample_values_per_key(spark, data_dir))
    assert len(set(rows)) == len(rows)
    assert Counter(row[1] for row in rows) == {
        site: min(20, len(g)) for site, g in hits_by_site.items()
    }
    assert all(size == len(hits_by_site[site]) for _, site, _, size in rows)
    relative_ranks = [
        (hits_by_site[site].index((hit_id, bytes_sent)) + 0.5) / size
        for hit_id, site, bytes_sent, size in rows
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )
    assert_same_rows(estimates.sample_values_per_key(spark, data_dir), rows)
    assert set(
        collect_rows(estimates.sample_values_per_key(spark, data_dir, seed=1))
    ) != set(rows)


def test_early_stopping_reduce_returns_one_negative_value_per_key(spark, data_dir):
    pairs = [
        row[:2] for row in read_table_rows(data_dir, "count_pairs") if None not in row
    ]
    negatives_by_key = group_values_by_key(
        (key, value) for key, value in pairs if value < 0
    )
    rows = collect_rows(reductions.reduce_stop_early(spark, data_dir))
    assert sorted(key for key, _ in rows) == sorted(negatives_by_key)
    assert all(value in negatives_by_key[key] for key, value in rows)
