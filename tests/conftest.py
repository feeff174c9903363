import os

import pytest

from reelsift.operators import joins
from reelsift.session import build_session
from tests import odd_tables

TEST_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def pytest_collection_modifyitems(items):
    """Run the modules that train full-size models last, since they dominate the runtime."""
    items.sort(
        key=lambda item: item.path.name in ("test_jobs.py", "test_model_queries.py")
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_dir_for_scale(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.ROWS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.ROWS, [])
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-table code paths on small data: no broadcast joins, salted keys, no partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
