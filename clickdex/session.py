"""Spark session builders for the CLI and local mode.

The jobs do not depend on these settings and can run in any session.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession


def session_builder(app_name: str = "clickdex") -> SparkSession.Builder:
    """Return a builder that leaves the master and resource settings to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the Python call site of every expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Jobs with many steps overflow the default 100-class codegen cache, causing repeated compilation.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def local_builder(cores: int, memory: str = "8g") -> SparkSession.Builder:
    """Return a builder for a local session with ``cores`` threads."""
    return (
        session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.ui.showConsoleProgress", "false")
    )


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly."""
    with ExitStack() as stack:
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(value))
            stack.callback(spark.conf.unset, name)
        yield
