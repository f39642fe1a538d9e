"""Shared Spark session and dataset fixtures."""

import pytest

from marketvane.runtime import create_session
from tests import odd_tables
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark():
    # Use an unusual time zone to expose jobs whose results depend on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write_input_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session configs for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so that even small inputs span several partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
