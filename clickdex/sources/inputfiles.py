"""Input file discovery for the text jobs: every file under a path whose base name does not start with ``_`` or ``.``.

Spark lists and reads most of these files, on any file system configured for the session. However, it skips hidden
directories and names ending in ``._COPYING_``, and cannot open a local file with a colon in its name. If tasks have
direct file system access, they list these skipped files as ``InputFiles.strays``. Otherwise only Spark's listing is used.

Spark keeps its listing on the driver and plans each scan file by file. So if the direct listing finds very many files
that Python tasks will process anyway, Spark's listing is bypassed and all files are reported in ``strays``.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickdex.session import default_setting
from clickdex.sources import filesystem
from clickdex.sources.direct import DirectFolder, direct_folder
from clickdex.sources.scratch import materialize
from clickdex.sources.textfiles import scan_files

_GLOB_METACHARACTER = r"[\\*?\[\]{}]"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "is_suspect": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 4096

# Maximum number of files to read with Spark's binary source when tasks could read them directly instead.
_FEW_FILES = 10_000

# The direct listing is repartitioned after each directory level, down to this depth.
_PARALLEL_LISTING_LEVELS = 2


def file_metadata_columns() -> list[Column]:
    """Return the ``path``, ``size`` and ``modified`` (epoch milliseconds) columns for each row's source file."""
    return [
        url_decode_path("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.unix_millis("_metadata.file_modification_time").alias("modified"),
    ]


def url_decode_path(name: str) -> Column:
    """URL-decode a ``_metadata`` path or file name column, preserving literal plus signs."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def small_file_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let scans pack up to about 500 small files into a task, instead of Spark's default of 32."""
    return default_setting(spark, "spark.sql.files.openCostInBytes", "256k")


class InputFiles:
    """The input files at ``path``, which is a file, a directory (read recursively) or, failing that, a glob pattern."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "binaryFile"):
        self.spark = spark
        self._base = self._pattern = filesystem.qualify_path(spark, path)
        if filesystem.exists(spark, path):
            self._pattern = re.sub(_GLOB_METACHARACTER, r"\\\g<0>", self._base)
            self._below = ""
        else:
            self._base = (
                re.split(_GLOB_METACHARACTER, self._pattern)[0].rpartition("/")[0] + "/"
            )
            self._below = self._pattern.removeprefix(self._base)
        self.folder = direct_folder(spark, self._base)
        skip_spark_listing = (
            file_format == "binaryFile"
            and self.folder is not None
            and self._counts.files > _FEW_FILES
        )
        try:
            self.ordinary = None if skip_spark_listing else self.scan(file_format)
        except IllegalArgumentException:
            # Hadoop cannot glob a directory in which any name contains a colon, so read all files directly.
            if self.folder is None:
                raise
            self.ordinary = None

    def scan(self, file_format: str, **options: str) -> DataFrame:
        """Scan the input with a Spark data source, excluding the files that Spark skips or cannot open."""
        files_df = scan_files(self.spark, file_format, [self._pattern], **options)
        return (
            files_df
            if self.folder is None
            else files_df.filter(~F.col("_metadata.file_name").contains(":"))
        )

    @cached_property
    def strays(self) -> DataFrame | None:
        """The :func:`file_metadata_columns` of non-empty files not covered by Spark's scan, or None if there are none."""
        if self.folder is None or not (
            self._counts.files if self.ordinary is None else self._counts.suspects
        ):
            return None
        files_df = self._search()
        if self.ordinary is not None:
            files_df = files_df.filter("is_suspect").join(
                self.scan("binaryFile").select(file_metadata_columns()),
                "path",
                "left_anti",
            )
        skipped_df = materialize(files_df.drop("is_suspect"))
        return skipped_df if skipped_df.count() else None

    @cached_property
    def _counts(self) -> Row:
        return (
            self._search()
            .agg(
                F.count("*").alias("files"), F.count_if("is_suspect").alias("suspects")
            )
            .first()
        )

    def _search(self) -> DataFrame:
        """List non-empty files in parallel on the executors. ``is_suspect`` flags those that Spark may skip."""
        glob = _GlobPattern(
            self.folder, filesystem.glob_to_segment_regexes(self.spark, self._below)
        )
        entries_df = self.spark.createDataFrame(
            pa.Table.from_pylist([{"path": self.folder.path}], _ENTRY_SCHEMA)
        )
        for _ in range(_PARALLEL_LISTING_LEVELS):
            entries_df = entries_df.mapInArrow(
                partial(glob.open_folders, False), entries_df.schema
            )
            entries_df = entries_df.repartition(
                self.spark.sparkContext.defaultParallelism
            )
        return entries_df.mapInArrow(
            partial(glob.open_folders, True), entries_df.schema
        )


@dataclass(frozen=True)
class _GlobPattern:
    """A glob relative to ``folder``. For each glob alternative, ``steps`` holds one regex per path segment."""

    folder: DirectFolder
    steps: list[list[str]]

    def open_folders(
        self, recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Expand directory entries (those with a null size) into their matching files and subdirectories."""
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            pending_dirs = [
                self.folder.location_of(entry["path"])
                for entry in batch.to_pylist()
                if entry["size"] is None
            ]
            while pending_dirs:
                matches = [
                    info
                    for info in self._list(pending_dirs.pop())
                    if self._matters(info)
                ]
                if recursive:
                    pending_dirs += (info.path for info in matches if not info.is_file)
                entries = (
                    self._entry(info)
                    for info in matches
                    if info.is_file or not recursive
                )
                while chunk := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, batch.schema)

    def _list(self, location: str) -> list[FileInfo]:
        info = self.folder.system.get_file_info(location)
        return (
            [info]
            if info.is_file
            else self.folder.system.get_file_info(FileSelector(location))
        )

    def _inside(self, info: FileInfo) -> str:
        return info.path.removeprefix(self.folder.location).strip("/")

    def _matters(self, info: FileInfo) -> bool:
        if info.type != FileType.Directory and (
            not info.size or info.base_name.startswith(("_", "."))
        ):
            return False
        segments = self._inside(info).split("/")
        candidates = (
            regexes
            for regexes in self.steps
            if len(regexes) <= len(segments) or not info.is_file
        )
        return any(
            all(re.fullmatch(*pair, re.DOTALL) for pair in zip(regexes, segments))
            for regexes in candidates
        )

    def _entry(self, info: FileInfo) -> dict:
        mtime_ms = info.mtime_ns // 1_000_000 if info.is_file else None
        may_be_skipped = bool(
            re.search(r"(^|/)[_.]|\._COPYING_|:", self._inside(info) or info.base_name)
        )
        return {
            "path": self.folder.path_of(info.path),
            "size": info.size,
            "modified": mtime_ms,
            "is_suspect": may_be_skipped,
        }
