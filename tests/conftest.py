"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from meterline.session import build_session, session_settings
from tests import awkward_tables
from tests.helpers import NO_BROADCAST


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir}",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # This zone has DST transitions within the trip dates, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest folder of sample tables."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def training_dir():
    """A folder of sample tables large enough to learn from."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the small edge-case tables to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all(data_dir)
    return str(data_dir)


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to simulate the large lookup tables of a full-scale run."""
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    """Run a test once per lookup join strategy: broadcast and salted."""
    if request.param == "salted":
        request.getfixturevalue("no_broadcast")
