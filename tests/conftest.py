"""Shared Spark session and dataset fixtures."""

import os

import pytest

from subtrail.session import start_session
from subtrail.settings import ROWS_PER_SALT, overridden
from subtrail.sources.scratch import scratch_scope
from tests.helpers import write_dataset
from tests.odd_data import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the session time zone, so test with a non-UTC one.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def clean_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def as_if_large(spark):
    """Exercise large-data code paths on small inputs: disable broadcast joins and salt keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        ROWS_PER_SALT: "20",
    }
    with overridden(spark, overrides):
        yield


@pytest.fixture(scope="session")
def datasets():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dataset(datasets):
    return f"{datasets}/sf0.001"


@pytest.fixture(scope="session")
def medium_dataset(datasets):
    return f"{datasets}/sf0.01"


@pytest.fixture(scope="session")
def large_dataset(datasets):
    return f"{datasets}/sf0.1"


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())
