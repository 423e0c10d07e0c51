"""Test setting file modification times from tasks and through the Hadoop client fallback."""

import pytest

from kvflow.session import create_local_df
from kvflow.sources import filesystem, whole_files


@pytest.fixture(params=["local", "hdfs"], autouse=True)
def store(request, monkeypatch):
    monkeypatch.setattr(filesystem, "store_type", lambda path: request.param)
    monkeypatch.setattr(whole_files, "_CALLS_AT_HAND", 40)


def test_sets_modification_time_per_file(spark, tmp_path):
    mtimes = {f"/file {n}": 1_700_000_000_000 + 1001 * n for n in range(100)}
    for path in mtimes:
        (tmp_path / path[1:]).touch()
    mtimes_df = create_local_df(spark, list(mtimes.items()), "path string, time long")
    whole_files.set_modification_times(mtimes_df, str(tmp_path))
    assert {
        f"/{f.name}": f.stat().st_mtime_ns // 10**6 for f in tmp_path.iterdir()
    } == mtimes


def test_missing_file_raises(spark, tmp_path):
    mtimes_df = create_local_df(spark, [("/absent", 1000)], "path string, time long")
    with pytest.raises(Exception, match="absent"):
        whole_files.set_modification_times(mtimes_df, str(tmp_path))
