"""Test that persisted file lists assign each byte range to exactly one task and balance load."""

from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kvflow.session import temporary_tables, work_path
from kvflow.sources import file_lists
from kvflow.sources.file_lists import (
    OPEN_COST_BYTES,
    FileList,
    search_files,
    search_files_locally,
)
from kvflow.sources.inputs import (
    WHOLE_FILE,
    InputSplits,
    find_inputs,
    partition_input_ranges,
    list_inputs,
)
from kvflow.sources.listing import UNLIMITED_DEPTH, GlobSearch
from kvflow.sources.sequence_scan import read_pairs
from kvflow.sources.sequence_sink import write_pairs
from tests.support.tables import assert_same_rows, physical_plan


def expected_ranges(sizes, range_bytes):
    return [
        (path, start, min(start + range_bytes, size))
        for path, size in sizes.items()
        for start in range(0, max(size, 1), range_bytes)
    ]


def get_task_ranges(file_list, task_index, tasks, range_bytes):
    rows = (
        row
        for batch in file_list.share(task_index, tasks, range_bytes)
        for row in batch.to_pylist()
    )
    return [(row["path"], row["start"], row["stop"]) for row in rows]


@pytest.fixture
def tree(tmp_path):
    sizes = {}
    for n in range(60):
        path = (
            tmp_path / f"d{n % 5}" / f"e [{n % 3}]" / f"{n}.{'CSV' if n % 2 else 'bin'}"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        sizes[str(path)] = path.write_bytes(bytes(n * 7))
    (tmp_path / "d0" / "_SUCCESS").touch()
    return sizes


@settings(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.sampled_from([0, 1, 50_000, 100_000]) | st.integers(0, 900_000), max_size=12
    ),
    st.integers(1, 20),
    st.sampled_from([50_000, 77_777, WHOLE_FILE]),
)
def test_ranges_are_assigned_exactly_once_in_order(
    spark, monkeypatch, sizes, tasks, range_bytes
):
    monkeypatch.setattr(file_lists, "ROWS_PER_PAGE", 5)
    sizes = {f"/files/{n}": size for n, size in enumerate(sizes)}
    file_list = FileList.of(spark, sizes)
    task_ranges = [
        get_task_ranges(file_list, task_index, tasks, range_bytes)
        for task_index in range(tasks)
    ]
    assert sum(task_ranges, []) == expected_ranges(sizes, range_bytes)
    assert file_list.totals() == (
        len(sizes),
        sum(sizes.values()),
        max(sizes.values(), default=0),
    )


def test_load_is_balanced_with_skewed_file_sizes_at_100_tb(spark):
    sizes = {f"/tiny/{n}": n % 100 for n in range(50_000)} | {"/giant": 100 << 40}
    file_list = FileList.of(spark, sizes)
    tasks = 400_000
    range_bytes = 64 << 20
    mean_load = (sum(sizes.values()) + len(sizes) * OPEN_COST_BYTES) / tasks
    assert len(file_list.pages) == 3
    for task_index in (0, 7, 11, 12, 200_000, tasks - 1):
        ranges = get_task_ranges(file_list, task_index, tasks, range_bytes)
        load = sum(
            stop - start + (0 if start else OPEN_COST_BYTES)
            for _, start, stop in ranges
        )
        assert abs(load - mean_load) <= range_bytes + OPEN_COST_BYTES


@pytest.mark.parametrize("folders", [2, 1000])
def test_recursive_listing_is_complete_regardless_of_pass_count(
    spark, tmp_path, tree, folders
):
    inputs = [str(tmp_path), f"{tmp_path}/*/*/1.*"]
    file_list = search_files(
        spark, inputs, partial(GlobSearch, UNLIMITED_DEPTH, True, folders), [".csv"]
    )
    expected = [(path, size) for path, size in tree.items() if path.endswith(".CSV")]
    expected += [(path, size) for path, size in expected if path.endswith("/1.CSV")]
    assert_same_rows(file_list.table(spark).select("path", "size"), expected)


def test_local_search_lists_all_files_without_spark_session(spark, tmp_path, tree):
    search_factory = partial(GlobSearch, UNLIMITED_DEPTH, skip_hidden=True, folders=2)
    file_list = search_files_locally(
        str(tmp_path), search_factory, work_path(spark, "files")
    )
    assert_same_rows(file_list.table(spark).select("path", "size"), tree.items())


def test_lists_more_inputs_than_tasks_and_rejects_unmatched_glob(spark, tmp_path, tree):
    inputs = [f"{tmp_path}/*/*/{Path(path).name}" for path in tree]
    assert_same_rows(list_inputs(spark, inputs).files, tree.items())
    with pytest.raises(FileNotFoundError, match="absent"):
        find_inputs(spark, [*inputs, f"{tmp_path}/*/absent"])


def test_empty_directory_has_no_files_or_ranges(spark, tmp_path):
    assert (
        list_inputs(spark, tmp_path).files.count()
        == partition_input_ranges(spark, tmp_path).count()
        == 0
    )


def test_ranges_ignore_files_added_after_listing(spark, tmp_path, tree):
    ranges_df = partition_input_ranges(spark, tmp_path, 100, recursive=True).select(
        "path", "start", "stop"
    )
    (tmp_path / "late.bin").write_bytes(b"late")
    assert_same_rows(ranges_df, expected_ranges(tree, 100))


def test_file_list_pages_are_cleaned_up_with_temporary_tables(spark, tmp_path, tree):
    with temporary_tables():
        file_list = find_inputs(spark, tmp_path, recursive=True)
        assert InputSplits(spark, file_list).pieces().count() == len(tree)
    assert not Path(file_list.folder).exists() and all(
        Path(path).exists() for path in tree
    )


def test_scan_has_no_shuffle_and_is_not_auto_broadcast(spark, tmp_path):
    path = write_pairs(
        spark.range(50).selectExpr("id", "id * 2"), str(tmp_path / "pairs")
    )
    pairs_df = read_pairs(spark, path, "key long, value long")
    joined_df = pairs_df.join(read_pairs(spark, path, "key long, value long"), "key")
    assert "Exchange" not in physical_plan(
        pairs_df
    ) and "Broadcast" not in physical_plan(joined_df)
