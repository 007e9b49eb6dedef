"""Read directories of text files and write sorted key/value reports.

A path may be a file, a directory or a glob pattern. Directories are read recursively, files and
subdirectories whose name starts with ``_`` or ``.`` are skipped, and compression is inferred from the file
extension. Lines may be terminated by LF, CRLF or CR.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickdex.functions.text import is_hidden
from clickdex.operators.ordering import sort_stored_table
from clickdex.session import default_setting
from clickdex.sources import filesystem

_SPLIT_ROWS = "_split/rows"
_LISTING_TASKS_PER_CORE = 4


def scan_files(
    spark: SparkSession, file_format: str, paths: Sequence[str], **options: str
) -> DataFrame:
    """Load the non-hidden files under ``paths`` with the given Spark data source."""
    # By default Spark runs one listing task per directory, up to 10,000, so task overhead exceeds the listing cost.
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_tasks
    ):
        files = spark.read.load(
            list(paths), file_format, recursiveFileLookup="true", **options
        )
    # Spark's file listing does not filter out some hidden names, such as _metadata and _key=value.
    return files.filter(~is_hidden(F.col("_metadata.file_name")))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the files under ``paths`` into a ``line_text`` column, one row per line."""
    return scan_files(spark, "text", paths).toDF("line_text")


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or modified."""
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")
    file_count, hash_sum = (
        scan_files(spark, "binaryFile", paths)
        .agg(F.count("*"), F.sum(file_hash))
        .first()
    )
    return f"{file_count}-{int(hash_sum or 0) % 2**64:016x}"


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists")


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory path and publish it to ``path`` on success. ``path`` must not exist."""
    require_path_absent(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f"_{name}.draft-{uuid.uuid4().hex}")
    yield staging_path
    filesystem.publish(spark, staging_path, path)


def write_report(
    df: DataFrame,
    key: str,
    value: str,
    path: str,
    tie_breaker: str | None = None,
    line_feeds_in_key: bool = False,
) -> None:
    """Write unquoted ``key<TAB>value`` lines, globally sorted by key across the part files.

    The output directory must not exist and only appears once it is complete. For a stored table with duplicate
    numeric keys, a ``tie_breaker`` column lets the rows of one key be split across tasks. With
    ``line_feeds_in_key``, multiline rows are also written to a hidden sidecar table for :func:`read_report`.
    """
    with drafted(df.sparkSession, path) as staging_path:
        sorted_df = (
            df.orderBy(key)
            if tie_breaker is None
            else sort_stored_table(df, key, tie_breaker)
        )
        line = F.concat_ws("\t", key, value).alias("value")
        observation = Observation()
        is_multiline = F.col(key).contains("\n")
        if line_feeds_in_key:
            sorted_df = sorted_df.observe(
                observation, F.count_if(is_multiline).alias("split")
            )
        sorted_df.select(line).write.text(staging_path)
        if line_feeds_in_key and observation.get["split"]:
            df.filter(is_multiline).select(line).write.parquet(
                f"{staging_path}/{_SPLIT_ROWS}"
            )


def read_report(
    spark: SparkSession, path: str, key: str, value: str, tabs_in_key: bool = False
) -> DataFrame:
    """Read a report as two string columns, split at the first tab, or at the last if ``tabs_in_key`` is set."""
    lines = spark.read.text(path, lineSep="\n")
    if filesystem.exists(spark, f"{path}/{_SPLIT_ROWS}"):
        multiline_rows = spark.read.parquet(f"{path}/{_SPLIT_ROWS}")
        lines = lines.exceptAll(
            multiline_rows.select(F.explode(F.split("value", "\n")))
        ).union(multiline_rows)
    pattern = r"(?s)^(.*)\t(.*)" if tabs_in_key else r"(?s)^([^\t]*)\t(.*)"
    return lines.select(
        *(
            F.regexp_extract("value", pattern, idx).alias(name)
            for idx, name in ((1, key), (2, value))
        )
    )
