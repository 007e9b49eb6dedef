"""Storage for intermediate results that survives executor loss.

All results are written to the shared directory set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from clickdex.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZED_DIRS: weakref.WeakKeyDictionary[DataFrame, filesystem.TemporaryFolder] = (
    weakref.WeakKeyDictionary()
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = _get_process_temp_dir()
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return filesystem.qualify_path(spark, shared_dir)


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="clickdex-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/clickdex-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back for reuse. ``options`` are passed to the writer.

    Parquet allows column pruning on each read and gives Spark accurate size statistics for broadcast
    join decisions. The files are kept until :func:`release` is called or the application exits.
    """
    spark = df.sparkSession
    temp_dir = filesystem.TemporaryFolder(spark, get_shared_dir(spark))
    df.write.options(**options).parquet(f"{temp_dir.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{temp_dir.path}/rows")
    _MATERIALIZED_DIRS[materialized_df] = temp_dir
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` itself was returned by :func:`materialize`."""
    return df in _MATERIALIZED_DIRS


def release(*dfs: DataFrame) -> None:
    """Delete the files behind :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if temp_dir := _MATERIALIZED_DIRS.pop(df, None):
            temp_dir.remove()


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``df``, for the state of an iterative algorithm.

    A checkpoint retains Spark's size estimate. If an iteration uses the state twice, that estimate
    is squared each time and soon stalls the planner, so use :func:`materialize` in that case.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
