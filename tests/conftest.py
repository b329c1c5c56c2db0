import os
from pathlib import Path

import pytest

from cohortwise.session import build_session
from cohortwise.storage import generate_unique_name
from tests.odd_bank import write_edge_case_warehouse

pytest.register_assert_rewrite("tests.comparison", "tests.query_checks")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd_bank")
    write_edge_case_warehouse(folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so that small test data stays in multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def without_jobs(spark):
    """Return a function that runs a callable, asserts that it triggers no Spark jobs, and returns its result."""
    sc = spark.sparkContext

    def assert_no_jobs(func):
        job_group = generate_unique_name("step")
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = func()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        assert not sc.statusTracker().getJobIdsForGroup(job_group)
        return result

    return assert_no_jobs
