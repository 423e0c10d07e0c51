import os
from pathlib import Path

import pytest

from kvflow import build_session
from kvflow.operators import joins
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import write_tables

# Set TEST_TABLES to a comma-separated list of TEST_DATA_DIR subdirectories to use other datasets.
TEST_DATASETS = os.environ.get("TEST_TABLES", "sf0.001").split(",")


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the session time zone, so test with an unusual UTC offset.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=["handmade", *TEST_DATASETS])
def data_dir(request, odd_dir):
    """Return a directory with all tables, parametrized over the edge-case and stored datasets."""
    if request.param == "handmade":
        return odd_dir
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table query plans on small data: many partitions, shuffle joins and salting."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
