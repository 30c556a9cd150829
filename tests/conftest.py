"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_tables
from wakeline.limits import Limit
from wakeline.session import build_session

# Each example runs a Spark job, so use a small, deterministic set of examples.
hypothesis_settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=[*HealthCheck],
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    return build_session("local[8, 2]", conf)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to a dataset with about 45 labelled vessels."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset with about 440 labelled vessels, enough to measure accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset with 4,000+ labelled vessels and 400+ labelled track files."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables covering many edge cases and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def set_limit(spark: SparkSession) -> Iterator[Callable[[Limit, int], None]]:
    """Override size limits for one test so small inputs exercise the large-data query plans."""
    overridden_limits = []

    def override_limit(limit: Limit, value: int) -> None:
        overridden_limits.append(limit)
        spark.conf.set(limit.setting, str(value))

    yield override_limit
    for limit in overridden_limits:
        spark.conf.unset(limit.setting)
