"""Shared fixtures for the Spark session and the raw table directories."""

from __future__ import annotations

import os

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tillhouse import limits
from tillhouse.session import build_session
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.runs import StreamRun

pytest.register_assert_rewrite("tests.comparing")

# These limits let a few hundred rows exercise the code paths used for billions of rows on a cluster.
TINY_LIMITS = {
    limits.MAX_EDGES_IN_MEMORY.name: 20,
    limits.HOT_KEY_ROWS.name: 20,
    limits.MAX_PAIRS_PER_ROW.name: 2,
    limits.TILE_ROWS.name: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "2",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Jakarta",
        "spark.driver.memory": "4g",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir}",
    }
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with auto-broadcast disabled and limits low enough to cause hot keys and oversized blocks."""
    session = spark.newSession()
    for name, value in TINY_LIMITS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def any_scale(request):
    """Parametrize a test over both sessions, for results that must not depend on the query plan."""
    return request.getfixturevalue(request.param)


def _sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def table_sets(spark, strained, medium_dir, odd_dir, empty_dir):
    """Return the session and directory for each dataset used to check queries against their reference SQL."""
    return {
        "sample": (spark, medium_dir),
        "odd": (strained, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def once(tmp_path):
    """Return a stream config that processes the available data and stops. Reusing it resumes from the checkpoint."""
    return StreamRun(str(tmp_path / "progress"), interval=None)
