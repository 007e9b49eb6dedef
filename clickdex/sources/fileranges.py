"""Read text lines with their position in the file, which Spark's text source does not expose.

Files are planned into a DataFrame of *splits*, and tasks parse each split into lines:

- A small file is one split, loaded by Spark's binary source. If there are very many files, tasks read them directly.
- A large uncompressed file is a ``sequence`` of byte ranges, and a large compressed file is a single stream. Tasks
  read both directly.
- Without direct file system access, large uncompressed files are loaded in batches of lines by Spark's text source,
  and compressed files by its binary source, which is limited to 2 GB per file.

Lines end at LF, CRLF or CR. Offsets count uncompressed bytes, and a byte-order mark (BOM) stays in the first line.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickdex.functions.text import base_name
from clickdex.sources import codecs
from clickdex.sources.direct import DirectFolder
from clickdex.sources.inputfiles import (
    InputFiles,
    file_metadata_columns,
    url_decode_path,
)
from clickdex.sources.scratch import materialize

SPLIT_BYTES = 128 * 1024 * 1024

# Columns available for each line. ``line_no`` is 1-based within the split that begins at ``start``.
LINE_COLUMNS = {
    "path": pa.string(),
    "file_no": pa.int64(),
    "start": pa.int64(),
    "line_no": pa.int64(),
    "byte_offset": pa.int64(),
    "line_text": pa.binary(),
    "line_end": pa.string(),
    "damage": pa.string(),
}

_SMALL_BYTES = 16 * 1024 * 1024
_FILES_PER_TASK = 10_000
_LINES_PER_RUN = 1024
_BYTE_ORDER_MARK = "\ufeff".encode()
_LF, _CR = b"\n\r"


def read_lines_with_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_name`` and ``line_text`` of each line under ``path``. Only files Spark skips go through Python."""
    files = InputFiles(spark, path, "text")
    line_dfs = []
    if files.ordinary is not None:
        line_dfs.append(
            files.ordinary.select(url_decode_path("_metadata.file_name"), "value")
        )
    if files.strays is not None or not line_dfs:
        lines_df = _cut(
            files,
            _plan_file_splits(spark, [files.strays], SPLIT_BYTES),
            ["path", "line_text"],
        )
        line_dfs.append(lines_df.select(base_name("path"), "line_text"))
    return reduce(DataFrame.union, line_dfs).toDF("file_name", "line_text")


def read_lines_with_offsets(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``byte_offset``, ``line_text`` and ``file_no`` (a hash of the file path) of each line under ``path``."""
    return read_line_columns(
        InputFiles(spark, path), ["byte_offset", "line_text", "file_no"], split_bytes
    )


def read_line_columns(
    files: InputFiles,
    columns: Sequence[str],
    split_bytes: int = SPLIT_BYTES,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read the selected ``LINE_COLUMNS`` for each line, with about ``split_bytes`` of input per task.

    ``file_filter`` is a predicate on :func:`file_metadata_columns`; files that fail it are not opened. A corrupt file
    fails the job unless ``damage`` is selected, in which case it yields one row with the error instead of its lines.
    """
    file_filter = F.lit(True) if file_filter is None else file_filter
    split_dfs = []
    direct_listings = [] if files.strays is None else [files.strays.where(file_filter)]
    if files.ordinary is not None:
        files_df = files.ordinary.select(*file_metadata_columns(), "content").where(
            file_filter
        )
        use_binary_source = F.col("size") <= min(split_bytes, _SMALL_BYTES)
        if files.folder is None:
            use_binary_source |= codecs.is_compressed("path")
            split_dfs.append(_read_line_runs(files, file_filter & ~use_binary_source))
        else:
            direct_listings.append(files_df.where(~use_binary_source).drop("content"))
        split_dfs.append(
            _pieces(
                files_df.where(use_binary_source), F.lit(0), content=F.col("content")
            )
        )
    split_dfs.append(_plan_file_splits(files.spark, direct_listings, split_bytes))
    return _cut(files, reduce(DataFrame.union, split_dfs), columns)


def _pieces(
    df: DataFrame,
    start: Column,
    end: Column | None = None,
    content: Column | None = None,
) -> DataFrame:
    """Build splits for lines starting in ``[start, end)``. ``end`` is optional; ``content`` is the bytes from ``start``."""
    bounds = start.cast("long").alias("start"), F.lit(end).cast("long").alias("end")
    return df.select("path", *bounds, F.lit(content).cast("binary").alias("content"))


def _plan_file_splits(
    spark: SparkSession, listings: Sequence[DataFrame | None], split_bytes: int
) -> DataFrame:
    """Plan splits for files that tasks read directly, with a partition count based on total size and file count."""
    empty_df = (
        spark.range(0).selectExpr("'' AS path", "id AS size", "id AS modified").limit(0)
    )
    files_df = reduce(
        DataFrame.union, (df for df in listings if df is not None), empty_df
    )
    total_bytes, file_count = files_df.agg(F.sum("size"), F.count("*")).first()
    if not total_bytes:
        return _pieces(empty_df, F.lit(0))
    step = min(
        split_bytes,
        max(
            -(-total_bytes // spark.sparkContext.defaultParallelism), codecs.CHUNK_BYTES
        ),
    )
    is_splittable = ~codecs.is_compressed("path")
    start_offsets = F.sequence(
        F.lit(0), F.when(is_splittable, F.col("size") - 1).otherwise(0), F.lit(step)
    )
    ranges_df = files_df.withColumn("start", F.explode(start_offsets))
    num_partitions = max(
        -(-total_bytes // max(step, codecs.CHUNK_BYTES)),
        -(-file_count // _FILES_PER_TASK),
    )
    return _pieces(
        ranges_df, F.col("start"), F.when(is_splittable, F.col("start") + step)
    ).repartition(num_partitions)


def _read_line_runs(files: InputFiles, file_filter: Column) -> DataFrame:
    """Read uncompressed files with Spark's text source, splitting on LF only, and reconstruct their original bytes.

    The text source strips the BOM and does not report a trailing newline. Both are inferred from the file size.
    """
    block_start = F.col("_metadata.file_block_start").alias("split")
    lines_df = (
        files.scan("text", lineSep="\n")
        .select(*file_metadata_columns(), block_start, "value")
        .where(file_filter)
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("place", F.col("value").cast("binary").alias("value")))
    )
    batches_df = materialize(
        lines_df.withColumn("place", F.monotonically_increasing_id())
        .groupBy(
            "path", "size", "split", F.expr(f"place DIV {_LINES_PER_RUN}").alias("run")
        )
        .agg(
            F.concat(
                F.array_join(sorted_lines["value"].cast("array<string>"), "\n"),
                F.lit("\n"),
            ).alias("content")
        )
        .withColumns(
            {
                "content": F.col("content").cast("binary"),
                "bytes": F.octet_length("content"),
            }
        )
    )
    file_window = Window.partitionBy("path")
    preceding_bytes = F.sum("bytes").over(file_window.orderBy("split", "run")) - F.col(
        "bytes"
    )
    bom = F.when(
        F.sum("bytes").over(file_window) < F.col("size"), _BYTE_ORDER_MARK
    ).otherwise(b"")
    offsets_df = batches_df.select(
        "path", "split", "run", preceding_bytes.alias("before"), bom.alias("mark")
    )

    is_first = F.col("before") == 0
    start = F.when(is_first, 0).otherwise(F.col("before") + F.length("mark"))
    content = F.when(is_first, F.concat("mark", "content")).otherwise(F.col("content"))
    truncated = F.substr(
        content, F.lit(1), F.least(F.col("size") - start, F.length(content)).cast("int")
    )
    return _pieces(
        batches_df.join(offsets_df.hint("merge"), ["path", "split", "run"]),
        start,
        content=truncated,
    )


def _cut(files: InputFiles, splits_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    file_cols = {
        "file_no": F.xxhash64("path"),
        "suffix": F.when(codecs.is_compressed("path"), codecs.file_suffix("path")),
    }
    schema = pa.schema((name, LINE_COLUMNS[name]) for name in columns)
    lines_df = splits_df.withColumns(file_cols).mapInArrow(
        _LineSplitter(files.folder, schema).lines, from_arrow_schema(schema)
    )
    return lines_df.withColumn("line_text", F.col("line_text").cast("string"))


@dataclass(frozen=True)
class _LineSplitter:
    folder: DirectFolder | None
    schema: pa.Schema

    def lines(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for split in _iter_splits(batches):
            chunks = self._chunks(split)
            if split["suffix"] and "damage" in self.schema.names:
                chunks, decode_error = self._tested(split)
                if decode_error:
                    yield pa.RecordBatch.from_pylist(
                        [split | {"damage": decode_error}], self.schema
                    )
            line_no = 1
            for offset, block in _iter_line_blocks(
                chunks, _read_start_offset(split), split["start"], split["end"] or 2**62
            ):
                buffer.append(
                    (
                        split["path"],
                        split["file_no"],
                        split["start"],
                        line_no,
                        offset,
                        block,
                    )
                )
                if "line_no" in self.schema.names:
                    line_no += (
                        block.count(_LF) + block.count(_CR) - block.count(b"\r\n")
                    )
                if (
                    buffered_bytes := buffered_bytes + len(block)
                ) >= codecs.CHUNK_BYTES:
                    yield self._split(*zip(*buffer))
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield self._split(*zip(*buffer))

    def _chunks(self, split: dict, decode: bool = True) -> Iterator[bytes]:
        if split["content"] is None:
            stream = self.folder.system.open_input_file(
                self.folder.location_of(split["path"])
            )
            stream.seek(_read_start_offset(split))
        else:
            stream = pa.BufferReader(split["content"])
        with stream:
            try:
                yield from codecs.read_decompressed(
                    stream, decode and split["suffix"] or ""
                )
            except OSError as error:
                raise OSError(f"{split['path']}: {error}") from error

    def _tested(self, split: dict) -> tuple[Iterable[bytes], str | None]:
        """Validate a compressed file, returning ``(chunks, None)``, or ``([], error)`` if it is corrupt.

        A file too large to buffer is decompressed twice.
        """
        buffer, total_bytes = [], 0
        try:
            for chunk in self._chunks(split):
                if (total_bytes := total_bytes + len(chunk)) <= 2 * _SMALL_BYTES:
                    buffer.append(chunk)
        except OSError as error:
            # Storage errors are not corruption. Rereading the raw bytes raises them again, so Spark retries the task.
            sum(map(len, self._chunks(split, decode=False)))
            return [], str(error.__cause__)
        return buffer if total_bytes <= 2 * _SMALL_BYTES else self._chunks(split), None

    def _split(self, *block_fields: Sequence) -> pa.RecordBatch:
        paths, file_numbers, split_starts, line_numbers, offsets, blocks = block_fields
        data = np.frombuffer(b"".join(blocks), np.uint8)
        bounds = np.cumsum([0, *map(len, blocks)])
        is_lf, is_cr = data == _LF, data == _CR
        is_line_start = np.append(True, is_lf | (is_cr & ~np.append(is_lf[1:], False)))
        is_line_start[bounds] = True
        starts = np.flatnonzero(is_line_start)
        block_idx = np.searchsorted(bounds, starts[:-1], "right") - 1

        eol_bytes_before = np.searchsorted(np.flatnonzero(is_lf | is_cr), starts)
        buffers = [
            None,
            pa.py_buffer(starts - eol_bytes_before),
            pa.py_buffer(data[~(is_lf | is_cr)]),
        ]
        column_builders: dict[str, Callable] = {
            "path": lambda: pa.array(paths).take(block_idx),
            "file_no": lambda: np.array(file_numbers)[block_idx],
            "start": lambda: np.array(split_starts)[block_idx],
            "line_no": lambda: np.arange(len(block_idx))
            + (line_numbers - np.searchsorted(starts, bounds[:-1]))[block_idx],
            "byte_offset": lambda: starts[:-1] + (offsets - bounds[:-1])[block_idx],
            "line_text": lambda: pa.Array.from_buffers(
                pa.large_binary(), len(block_idx), buffers
            ).cast(pa.binary()),
            "line_end": lambda: pa.array([None, "\n", "\r\n", "\r"]).take(
                np.diff(eol_bytes_before) + 2 * is_cr[starts[1:] - 1]
            ),
            "damage": lambda: pa.nulls(len(block_idx), pa.string()),
        }
        return pa.record_batch(
            {name: column_builders[name]() for name in self.schema.names}
        )


def _iter_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each split as a dict, lazily copying its ``content`` out of the Arrow batch."""
    for batch in batches:
        for split, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            yield split | {"content": content.as_py()}


def _read_start_offset(split: dict) -> int:
    """Return the offset to read from. A byte range is read from one byte earlier to detect a line boundary at its start."""
    return max(split["start"] - (split["content"] is None), 0)


def _iter_line_blocks(
    chunks: Iterable[bytes], position: int, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, block)`` pairs covering the lines that start in ``[start, end)``. ``chunks`` begins at ``position``."""
    eol_pattern = re.compile(rb"\r\n?|\n|\Z")
    buffer = bytearray()
    for chunk in itertools.chain(filter(None, chunks), [b""]):
        buffer += chunk
        search_start = max(len(buffer) - len(chunk) - 1, 0)
        complete_bytes = (
            max(buffer.rfind(_LF, search_start), buffer.rfind(_CR, search_start, -1))
            + 1
            if chunk
            else len(buffer)
        )
        block_start = (
            eol_pattern.search(buffer, 0, complete_bytes).end()
            if position < start
            else 0
        )
        block_end = eol_pattern.search(
            buffer, min(end - position - 1, complete_bytes), complete_bytes
        ).end()
        if block_start < block_end:
            yield position + block_start, bytes(buffer[block_start:block_end])
        del buffer[:complete_bytes]
        if (position := position + complete_bytes) >= end:
            return
