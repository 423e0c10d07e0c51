"""Test that every job with a reference SQL query returns the same rows as DuckDB."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from kvflow.plans import find_jobs, links, matrices, text, traffic, typed_values, visits
from tests.support.tables import COLUMNS, assert_matches_sql, write_tables

SQL_BY_JOB = {
    job: sql
    for name, job in find_jobs().items()
    if (sql := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}
JOBS_THAT_SPLIT_HOT_KEYS = [
    links.link_components,
    links.link_triangles,
    links.page_rank,
    links.reverse_link_lists,
    matrices.sparse_matrix_product,
    text.inverted_index,
    traffic.exact_load_quantiles,
    traffic.join_hits_and_links,
    typed_values.group_by_raw_key,
    visits.next_page_model,
]


def run_selected_jobs(request, spark, data_dir):
    """Return a future for each job under test. Small jobs mostly wait, so run them concurrently."""
    jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in jobs
        }


@pytest.fixture(scope="session")
def job_results(request, spark, data_dir):
    return run_selected_jobs(request, spark, data_dir)


@pytest.fixture(scope="session")
def results_without_input(request, spark, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(COLUMNS, [])
    )
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(job_results, data_dir, job):
    assert_matches_sql(job_results[job].result(), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize("job", JOBS_THAT_SPLIT_HOT_KEYS)
def test_splitting_hot_keys_preserves_results(spark, odd_dir, as_if_large, job):
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_empty_input_returns_no_rows(results_without_input, job):
    assert len(results_without_input[job].result()) == 0
