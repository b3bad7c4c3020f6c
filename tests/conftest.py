"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from faultline import limits
from faultline.session import local_session
from tests.helpers import settings
from tests.odd_fleet import generate_edge_case_tables, write_tables

# Low thresholds that let a few rows exercise every operator's large-data code path.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES.key: "-1",
    limits.GROUP_ROWS.key: "40",
    limits.PAIRS_PER_TASK.key: "3",
    limits.SPLIT_BYTES.key: "500",
    limits.GZIP_BYTES.key: "500",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session in a time zone far from UTC with daylight saving time, which must not affect any result."""
    session = local_session(
        4,
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_fleet(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd_fleet"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_fleet"), {})


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["sample_fleet", "odd_fleet"])
def fleet(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample dataset with default limits and the edge-case dataset with tight limits."""
    if request.param == "odd_fleet":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param)
