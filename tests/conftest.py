"""Shared fixtures: the Spark session, sample tables, and small tables of edge-case rows."""

import contextlib
import os

import pytest

from shelfsort import build_session
from shelfsort.sources.catalog import Catalog
from tests import made_up
from tests.expected import ExpectedResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Mimic a cluster: start from a temp directory so that workers cannot import the package, and
    # retry failed tasks once.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    made_up.write_tables(folder, made_up.generate_tables())
    return str(folder)


@pytest.fixture(scope="session")
def catalog(spark, odd_tables):
    return Catalog(spark, odd_tables)


@pytest.fixture(scope="session")
def taxonomy(catalog):
    return catalog.taxonomy()


@pytest.fixture(scope="session")
def expected(odd_tables):
    return ExpectedResults(odd_tables)


@pytest.fixture
def set_conf(spark):
    """Yield a setter for otherwise unset Spark conf options, and unset them after the test."""
    changed_keys = []

    def set_option(name, value):
        changed_keys.append(name)
        spark.conf.set(name, str(value))

    yield set_option
    for name in changed_keys:
        spark.conf.unset(name)
