"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tabknn.runtime import CONFIG_PREFIX
from tabknn.session import create_session_builder
from tests import made_up
from tests.compare import check_report

# Low limits that force a few hundred rows onto the plans meant for billions: no broadcasts, salted keys, nested cells.
TIGHT_LIMITS = {
    "broadcast_bytes": 0,
    "key_rows": 20,
    "sort_rows": 8,
    "cell_rows": 32,
    "cell_fanout": 4,
    "tile_queries": 20,
    "scan_queries": 3,
    "rewrite_bytes": 0,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session that uses the default limits and retries a failed task once."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Short jobs finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use an unusual time zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        create_session_builder("tabknn-tests")
        .master("local[*, 2]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def create_session_with_limits(spark: SparkSession, **limits: int) -> SparkSession:
    """Create a separate session with the given limits overridden."""
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(CONFIG_PREFIX + name, value)
    return session


@pytest.fixture(scope="session")
def tight(spark: SparkSession) -> SparkSession:
    """Return a session configured with ``TIGHT_LIMITS``."""
    return create_session_with_limits(spark, **TIGHT_LIMITS)


@pytest.fixture(scope="session")
def nested(spark: SparkSession) -> SparkSession:
    """Return a session with small nested cells. Broadcasts stay enabled, so it is faster than ``tight``."""
    return create_session_with_limits(spark, cell_rows=32, cell_fanout=4)


@pytest.fixture(params=["spark", "tight"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the ``spark`` and ``tight`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the directory of the smallest provided dataset (scale factor 0.001)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the directory of the provided dataset with ten times as many rows (scale factor 0.01)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with missing values, extreme values, ties and duplicates."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def lone_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of tables that produce a single record, which leaves the training set empty."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("lone"), made_up.make_single_row_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", autouse=True)
def sql_comparisons(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Start the selected comparisons of reports against their reference SQL and yield the futures by test id.

    There are hundreds, and each mostly waits on short Spark jobs, so they run in a thread pool alongside other tests.
    """
    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if marker := item.get_closest_marker("compares"):
            report, sql, *fixtures = marker.args
            futures[item.nodeid] = pool.submit(
                check_report, report, sql, *map(request.getfixturevalue, fixtures)
            )
    yield futures
    pool.shutdown(cancel_futures=True)
