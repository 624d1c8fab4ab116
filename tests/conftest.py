"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from meteolake.session import build_session, setting
from tests.odd_lake import write_edge_case_lake


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC, with a half-hour offset and DST, to expose time zone dependencies.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        # Some tests lose shuffle outputs far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "20",
    }
    session = build_session("meteolake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_lake(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory) -> str:
    return write_edge_case_lake(tmp_path_factory.mktemp("odd-lake"))


@pytest.fixture(params=["sample_lake", "odd_lake"])
def lake(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling auto-broadcast joins and partition coalescing and shrinking Arrow batches."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"),
    ):
        yield


@pytest.fixture
def in_waves(spark):
    """Use more shuffle partitions than cores, so that some tasks finish before others start."""
    with (
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(2 * spark.sparkContext.defaultParallelism + 1),
        ),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield
