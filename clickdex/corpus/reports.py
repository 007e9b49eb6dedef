"""End-to-end index and offset jobs that read directories of text files and write sorted text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.corpus.index import aggregate_postings
from clickdex.sources import fileranges, textfiles
from clickdex.sources.inputfiles import small_file_scan_settings
from clickdex.sources.longlines import FRAGMENT_BYTES, write_long_lines
from clickdex.sources.scratch import materialize, release


def write_index_report(
    spark: SparkSession,
    source: str,
    output: str,
    fragment_bytes: int = FRAGMENT_BYTES,
    doc: Column | None = None,
) -> None:
    """Write ``term<TAB>postings`` for the text files at ``source`` to the new directory ``output``.

    Each term gets one line of unbounded length, written in chunks of ``fragment_bytes``. The document
    key is the file's base name or, if given, ``doc``, an expression over the ``file_name`` column.
    """
    textfiles.require_path_absent(spark, output)
    lines = fileranges.read_lines_with_file_names(spark, source).withColumn(
        "doc", F.col("file_name") if doc is None else doc
    )
    with small_file_scan_settings(spark):
        postings = aggregate_postings(lines, column="line_text")
        write_long_lines(postings.toDF("key", "item", "count"), output, fragment_bytes)


def read_index_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an index report into a DataFrame."""
    return textfiles.read_report(spark, path, "term", "postings_text")


def write_offset_report(spark: SparkSession, source: str, output: str) -> None:
    """Write ``offset<TAB>line`` for the text files at ``source`` to the new directory ``output``."""
    textfiles.require_path_absent(spark, output)
    # Materialize so that the sort samples the computed offsets and each file is read and decoded only once.
    with small_file_scan_settings(spark):
        lines = materialize(fileranges.read_lines_with_offsets(spark, source))
    # Every file has a line at offset 0; breaking ties by file number spreads that hot key across partitions.
    textfiles.write_report(
        lines, "byte_offset", "line_text", output, tie_breaker="file_no"
    )
    release(lines)


def read_offset_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an offset report into a DataFrame."""
    report = textfiles.read_report(spark, path, "byte_offset", "line_text")
    return report.withColumn("byte_offset", F.col("byte_offset").cast("long"))
