"""Tests that a session's Hadoop config reaches executor clients. All endpoints and keys are fake."""

import os
from datetime import datetime

import pyarrow as pa
import pytest
from pyarrow import fs as arrow_fs

import kvflow
from kvflow.plans import jobs
from kvflow.session import map_batches, create_local_df
from kvflow.sources import connections, filesystem
from tests.support.stored_files import group_values_by_key, read_matching_records
from tests.support.tables import assert_same_rows, collect_rows
from tests.support.trees import make_tree


def make_session(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def test_executor_s3_client_receives_endpoint_and_credentials(spark, tmp_path):
    make_tree(tmp_path, {"logs/a.txt": b"stored"})
    settings = {
        "fs.s3a.endpoint": "store.example.org:9000",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.access.key": "general key",
        "fs.s3a.secret.key": "general secret",
        "fs.s3a.bucket.logs.secret.key": "secret of the bucket",
    }

    def read_with_s3_stub(batches):
        options = {}
        original_s3_class = arrow_fs.S3FileSystem

        def s3_stub(**kwargs):
            options.update(kwargs)
            return arrow_fs.SubTreeFileSystem(str(tmp_path), arrow_fs.LocalFileSystem())

        arrow_fs.S3FileSystem = s3_stub
        try:
            options["content"] = filesystem.read_bytes("s3a://logs/a.txt").decode()
        finally:
            arrow_fs.S3FileSystem = original_s3_class
        yield pa.record_batch({"name": list(options), "value": list(options.values())})

    single_partition_df = make_session(spark, settings).range(1, numPartitions=1)
    captured_df = map_batches(
        single_partition_df, read_with_s3_stub, "name string, value string"
    )
    assert dict(captured_df.collect()) == {
        "endpoint_override": "store.example.org:9000",
        "scheme": "http",
        "access_key": "general key",
        "secret_key": "secret of the bucket",
        "content": "stored",
    }


def test_hdfs_client_receives_nameservice_config(spark, monkeypatch):
    monkeypatch.setattr(
        arrow_fs, "HadoopFileSystem", lambda *args, extra_conf: (args, extra_conf)
    )
    session = make_session(
        spark, {"fs.defaultFS": "hdfs://main", "dfs.nameservices": "main"}
    )
    (address, conf), path = connections.resolve_filesystem(
        filesystem.qualify(session, "/data")
    )
    assert (address, conf["dfs.nameservices"], path) == (
        ("hdfs://main", 0),
        "main",
        "/data",
    )


def test_viewfs_mount_table_is_session_scoped(spark, tmp_path):
    mount_conf = {
        "fs.viewfs.mounttable.tests.link./out": connections.as_uri(f"{tmp_path}/a b")
    }
    session = make_session(spark, mount_conf)
    path = "viewfs://tests/out/pairs"
    kvflow.write_pairs(session.sql("SELECT 'a', 1L"), path)
    assert (tmp_path / "a b/pairs/_SUCCESS").exists()
    kvflow.register_data_source(session)
    assert collect_rows(
        session.read.load(path, "typedbytes", "key string, value long")
    ) == [("a", 1)]
    with pytest.raises(Exception, match="has no link"):
        kvflow.read_pairs(spark, path)


def test_job_runs_end_to_end_on_configured_default_filesystem(
    spark, data_dir, tmp_path
):
    values_by_key = group_values_by_key(
        record[1:] for record in read_matching_records(data_dir)
    )
    job_df = jobs.job_with_connection_settings(spark, data_dir)
    assert job_df.sparkSession is spark
    job_df.write.parquet(f"{tmp_path}/totals")
    totals_df = spark.read.parquet(f"{tmp_path}/totals").where("listed_files > 0")
    assert_same_rows(
        totals_df.drop("listed_files"),
        [(key, sum(v)) for key, v in values_by_key.items()],
    )


@pytest.fixture
def timed_file(spark):
    row = ("/a", b"", datetime(1970, 1, 2, microsecond=7000))
    return create_local_df(
        spark, [row], "path string, content binary, modified timestamp_ntz"
    )


def test_mtime_is_set_via_hadoop_when_tasks_cannot_set_it(
    timed_file, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "store_type", lambda _: "hdfs")
    kvflow.write_files(timed_file, tmp_path / "tree")
    assert os.stat(tmp_path / "tree/a").st_mtime_ns == 86_400_007_000_000


def test_store_without_mtime_support_is_rejected_before_writing(
    timed_file, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "store_type", lambda _: "s3")
    with pytest.raises(OSError, match="modification times"):
        kvflow.write_files(timed_file, tmp_path / "tree")
    assert not os.listdir(tmp_path)
