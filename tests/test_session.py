"""Tests for the shared work directory and for running jobs in the user's process and session."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

import kvflow
from kvflow.__main__ import main
from kvflow.session import (
    run_in_parallel,
    materialize,
    materialize_result,
    release,
    work_path,
)
from kvflow.sources import connections, filesystem
from tests.support.tables import collect_rows


def mock_cluster_session(conf):
    sc = SimpleNamespace(
        master="yarn",
        applicationId="app",
        getCheckpointDir=lambda: None,
        sparkUser=lambda: "ann",
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


@pytest.mark.parametrize(
    ("settings", "folder"),
    [({"spark.checkpoint.dir": "/shared/"}, "shared"), ({}, "tmp/kvflow-ann")],
)
def test_work_path_uses_cluster_filesystem(monkeypatch, settings, folder):
    monkeypatch.setattr(filesystem, "default_root", lambda _: "hdfs://of-the-session")
    monkeypatch.setattr(connections, "cluster_root", lambda _: "hdfs://head:8020")
    path = work_path(mock_cluster_session(settings), "label")
    assert path.startswith(f"hdfs://head:8020/{folder}/kvflow-app/label-")


def test_work_path_does_not_fall_back_to_local_directory_on_cluster(monkeypatch):
    monkeypatch.setattr(connections, "cluster_root", lambda _: "file:///")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_path(mock_cluster_session({}), "label")


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize(input_df)
    files = materialized_df.inputFiles()
    release(input_df, materialized_df.select("id"))
    assert materialized_df.count() == 3
    release(materialized_df)
    assert input_df.count() == 3 and not any(map(filesystem.status, files))


def test_materialize_result_releases_intermediate_tables_but_not_input(spark):
    intermediate_files = []

    def double_ids(df, times):
        intermediate_df = (
            materialize_result(double_ids, df, times - 1)
            if times > 1
            else materialize(df)
        )
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.selectExpr("2 * id AS id")

    input_df = materialize(spark.range(3))
    result_df = materialize_result(double_ids, input_df, 2)
    assert intermediate_files and not any(map(filesystem.status, intermediate_files))
    assert (
        sorted(collect_rows(result_df)) == [(0,), (4,), (8,)] and input_df.count() == 3
    )


def test_run_in_parallel_inherits_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "mine")
    try:
        job_groups = run_in_parallel(
            spark, sc.getLocalProperty, ["spark.jobGroup.id"] * 2
        )
        assert job_groups == ["mine", "mine"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_cli_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "grand_total_job\n      Send every stored record" in capsys.readouterr().out


def test_job_runs_without_package_installed_on_executors(spark, odd_dir, tmp_path):
    repo_root = Path(kvflow.__file__).parent.parent
    script = f"import sys; sys.path.append({str(repo_root)!r}); import kvflow.__main__ as m; m.main()"
    subprocess.run(
        [
            sys.executable,
            "-c",
            script,
            "grand_total_job",
            odd_dir,
            "--output",
            "total.json",
        ],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        check=True,
        timeout=300,
    )
    exported_df = kvflow.read_table(
        spark, tmp_path / "total.json", columns=["pair_key"]
    )
    assert collect_rows(exported_df) == [("count",)]
