"""Queries that locate lines by byte offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickdex.corpus import offsets
from clickdex.plans import inputs


def offset_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every corpus line, sorted by its byte offset within its file."""
    return offsets.offset_listing(offsets.file_lines(inputs.files(spark, data_dir)))


def large_file_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the byte offset of each line in the files that are shipped line by line."""
    return offsets.line_offsets(inputs.load_shipped_lines(spark, data_dir))


def numbered_offset_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the shipped lines across all files in byte offset order."""
    return offsets.numbered_listing(large_file_offsets(spark, data_dir))


def line_seek_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each 4 KB block of a shipped file to the lines that start in it."""
    return offsets.seek_index(inputs.load_shipped_lines(spark, data_dir))


def missing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing line ranges that need to be resent."""
    return offsets.missing_lines(inputs.load_shipped_lines(spark, data_dir))
