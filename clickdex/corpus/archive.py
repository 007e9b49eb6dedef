"""Ingest directories of plain and compressed text files into a line-level table, quarantining corrupt files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickdex.operators.joins import broadcast_if_small, measure_key_table
from clickdex.sources.codecs import file_suffix
from clickdex.sources.fileranges import SPLIT_BYTES, read_line_columns
from clickdex.sources.inputfiles import (
    InputFiles,
    file_metadata_columns,
    small_file_scan_settings,
)
from clickdex.sources.scratch import materialize, release
from clickdex.sources.store import COMMIT_COLUMN, Table, TableStore, newest

_LINES = Table(
    "lines",
    "file_path string, line_no bigint, suffix string, byte_offset bigint, line_text string, line_end string",
)
_FILES = Table(
    "files",
    "path string, size bigint, modified bigint, damage string",
    keys=("path",),
    fold=newest,
)


class TextArchive:
    """Stores the lines of the latest version of each ingested file.

    Loads are atomic: an interrupted load publishes nothing, and no file is ever partially loaded or duplicated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def load(self, source: str, split_bytes: int = SPLIT_BYTES) -> None:
        """Ingest the files matching a path or glob, replacing any whose size or modification time has changed.

        Hidden and empty files are skipped. Files older than the oldest new or changed file are not opened, and
        nothing is written if there are no new or changed files.
        """
        with small_file_scan_settings(self.store.spark):
            self._load(InputFiles(self.store.spark, source), split_bytes)

    def lines(self) -> DataFrame:
        """Return one row per ``file_path`` and ``line_no``.

        Each row has ``suffix``, ``byte_offset``, ``line_text`` and a nullable ``line_end``. Concatenating a file's
        lines and terminators in order reproduces its uncompressed content.
        """
        lines = self.store.parts(_LINES)
        if len(self.store.current(_LINES)) > 1:
            versions = self.store.parts(_FILES).withColumn(
                "last", F.max(COMMIT_COLUMN).over(Window.partitionBy("path"))
            )
            superseded = versions.filter(F.col(COMMIT_COLUMN) < F.col("last")).select(
                F.col("path").alias("file_path"), COMMIT_COLUMN
            )
            superseded = broadcast_if_small(
                superseded, measure_key_table(superseded, "file_path")[1]
            )
            lines = lines.join(superseded, ["file_path", COMMIT_COLUMN], "left_anti")
        return lines.select(*_LINES.columns)

    def quarantine(self) -> DataFrame:
        """Return the ``file_path`` and ``reason`` for each file that failed to decode. These files have no lines."""
        return (
            self.store.read(_FILES)
            .select("path", "damage")
            .dropna()
            .toDF("file_path", "reason")
        )

    def _load(self, files: InputFiles, split_bytes: int) -> None:
        listings = [
            files.strays,
            (
                None
                if files.ordinary is None
                else files.ordinary.select(file_metadata_columns())
            ),
        ]
        if not (listings := [df for df in listings if df is not None]):
            return
        listing = reduce(DataFrame.union, listings)
        min_modified = (
            listing.join(self.store.read(_FILES), listing.columns, "left_anti")
            .agg(F.min("modified"))
            .first()[0]
        )
        if min_modified is None:
            release(*listings)
            return

        file_filter = F.col("modified") >= min_modified
        columns = [
            "path",
            "start",
            "line_no",
            "byte_offset",
            "line_text",
            "line_end",
            "damage",
        ]
        raw_lines = materialize(
            read_line_columns(files, columns, split_bytes, file_filter)
        )
        lines = _renumber_lines_by_file(raw_lines.filter(F.col("damage").isNull()))
        with self.store.commit("load") as commit:
            commit.write(
                _LINES,
                lines.withColumns(
                    {"file_path": F.col("path"), "suffix": file_suffix("path")}
                ),
            )
            commit.write(
                _FILES,
                listing.filter(file_filter).join(
                    raw_lines.select("path", "damage").dropna(), "path", "left"
                ),
            )
        release(raw_lines, *listings)


def _renumber_lines_by_file(lines: DataFrame) -> DataFrame:
    """Convert split-relative line numbers to file-relative ones by adding the line counts of preceding splits."""
    later_split_lines = lines.filter("start > 0")
    if later_split_lines.isEmpty():
        return lines
    split_counts = lines.groupBy("path", "start").agg(F.max("line_no").alias("lines"))
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("path").orderBy("start")
    ) - F.col("lines")
    line_offsets = materialize(
        split_counts.select("path", "start", preceding_lines.alias("earlier")).filter(
            "start > 0"
        )
    )
    line_offsets = broadcast_if_small(
        line_offsets, measure_key_table(line_offsets, "path")[1]
    )
    later_split_lines = later_split_lines.join(line_offsets, ["path", "start"])
    later_split_lines = later_split_lines.withColumn(
        "line_no", F.col("line_no") + F.col("earlier")
    ).drop("earlier")
    return lines.filter("start = 0").unionByName(later_split_lines)
