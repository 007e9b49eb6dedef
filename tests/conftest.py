"""Shared Spark session and data directory fixtures for all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickdex.session import local_builder
from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a non-UTC time zone to expose results that depend on the session time zone."""
    session = (
        local_builder(cores=4, memory="6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs: use seven shuffle partitions and disable coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    yield from _override_conf(spark, settings)


@pytest.fixture
def two_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use two shuffle partitions, since a stream commits every partition's state in every batch, however small."""
    yield from _override_conf(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
