"""Byte offsets of lines, for files stored as a single row and for files ingested line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickdex.functions import text
from clickdex.functions.clock import floor_div
from clickdex.operators.ordering import (
    number_rows,
    with_prefix_sums_by_position,
    with_next_value,
)

LINE_COLUMNS = ("file_path", "line_no", "line_text", "line_end")


def line_bytes() -> Column:
    """Return the UTF-8 byte length of ``line_text`` plus its nullable terminator ``line_end``."""
    return F.octet_length("line_text").cast("long") + F.coalesce(
        F.octet_length("line_end"), F.lit(0)
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Split each ``file_text`` into rows of ``file_path``, ``line_no``, ``byte_offset`` and ``line_text``."""
    running_window = (
        Window.partitionBy("file_path")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines = files.repartition("file_path").select(
        "file_path",
        F.posexplode(text.terminated_lines("file_text")).alias("index", "line"),
    )
    return lines.select(
        "file_path",
        (F.col("index").cast("long") + 1).alias("line_no"),
        (
            F.sum(F.octet_length("line")).over(running_window) - F.octet_length("line")
        ).alias("byte_offset"),
        text.strip_terminator("line").alias("line_text"),
    )


def line_offsets(lines: DataFrame) -> DataFrame:
    """Deduplicate ingested lines and add ``byte_offset``. A large file's prefix sum is split across tasks."""
    deduplicated = lines.select(*LINE_COLUMNS).distinct()
    with_offsets = with_prefix_sums_by_position(
        deduplicated, ["file_path"], "line_no", {"byte_offset": line_bytes()}
    )
    return with_offsets.select("file_path", "line_no", "byte_offset", "line_text")


def offset_listing(lines_with_offsets: DataFrame) -> DataFrame:
    """Sort the lines of all files by byte offset, then by text, keeping duplicates."""
    # The origin hash salts the sort key, avoiding skew when many files have the same line at the same offset.
    lines = lines_with_offsets.select(
        "byte_offset", "line_text", F.hash("file_path", "line_no").alias("origin")
    )
    return lines.orderBy(*lines.columns).drop("origin")


def numbered_listing(lines_with_offsets: DataFrame) -> DataFrame:
    """Return the rows of :func:`offset_listing` with a 1-based ``listing_no`` for pagination."""
    numbered = number_rows(
        lines_with_offsets,
        ["byte_offset", "line_text", "file_path", "line_no"],
        "listing_no",
    )
    return numbered.select("listing_no", "byte_offset", "line_text")


def seek_index(lines: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Summarize the whole lines that start in each byte block of each file, without shuffling any text."""
    sizes = lines.select("file_path", "line_no", line_bytes().alias("bytes")).distinct()
    with_offsets = with_prefix_sums_by_position(
        sizes, ["file_path"], "line_no", {"byte_offset": F.col("bytes")}
    )
    return with_offsets.groupBy(
        "file_path", floor_div(F.col("byte_offset"), block_bytes).alias("block_no")
    ).agg(
        F.min("line_no").alias("first_line_no"),
        F.min("byte_offset").alias("first_offset"),
        F.count("*").alias("line_count"),
        F.sum("bytes").alias("byte_count"),
    )


def missing_lines(lines: DataFrame) -> DataFrame:
    """Find gaps in each file's line numbers, between 1 and the highest line number received.

    The offsets of all lines after a gap are too low.
    """
    numbers = lines.select(
        "file_path",
        F.explode(F.array(F.lit(0), F.greatest("line_no", F.lit(0)))).alias("line_no"),
    )
    with_next = with_next_value(
        numbers.distinct(), ["file_path"], ["line_no"], "line_no", "next_line_no"
    )
    return with_next.filter(F.col("next_line_no") - 1 > F.col("line_no")).select(
        "file_path",
        (F.col("line_no") + 1).alias("first_line_no"),
        (F.col("next_line_no") - 1).alias("last_line_no"),
    )
