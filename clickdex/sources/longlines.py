"""Write reports whose lines may exceed Spark's row size limit: one line per key, with each item repeated by its count.

Only the unexpanded rows are shuffled. They are range-partitioned and sorted by key and item, and each task expands
its partition while writing. A partition's first and last lines may span other partitions, so they are written as
fragment files, which a second stage concatenates. Each line therefore ends up in a single part file. If tasks lack
direct file system access, Spark's text writer produces the same bytes, but each line must then fit in a row.
"""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.sources.direct import direct_folder
from clickdex.sources.filesystem import TemporaryFolder
from clickdex.sources.textfiles import drafted

FRAGMENT_BYTES = 16 * 1024 * 1024


def write_long_lines(
    df: DataFrame, path: str, fragment_bytes: int = FRAGMENT_BYTES
) -> None:
    """Write ``key<TAB>items`` lines from rows of ``key``, ``item`` and ``count``, sorted across the output part files.

    Each item is followed by a space. A task buffers about ``fragment_bytes`` of expanded text at a time;
    this setting does not affect the output.
    """
    spark = df.sparkSession
    with drafted(spark, path) as staging_path:
        fragment_dir = TemporaryFolder(spark, staging_path)
        if direct_dir := direct_folder(spark, fragment_dir.path):
            _write_fragmented_lines(
                df,
                _FragmentWriter(direct_dir.system, direct_dir.location, fragment_bytes),
            )
        else:
            _build_full_lines(df).write.mode("append").text(staging_path)
        fragment_dir.remove()


def _write_fragmented_lines(df: DataFrame, writer: _FragmentWriter) -> None:
    counts_df = df.select(
        F.col("key").cast("binary"),
        F.col("item").cast("binary"),
        F.col("count").cast("long"),
    )
    sorted_df = counts_df.repartitionByRange("key", "item").sortWithinPartitions(
        "key", "item"
    )
    sorted_df = sorted_df.withColumn("item", F.concat("item", F.lit(b" ")))
    # Each partition writes at most two fragment files, which bounds the size of the collected lists.
    fragments_df = sorted_df.mapInArrow(
        writer.write_slice, "key binary, name string"
    ).groupBy("key")
    fragments_df = fragments_df.agg(F.sort_array(F.collect_list("name")).alias("names"))
    repartitioned_df = fragments_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned_df.mapInArrow(writer.join_pieces, "key binary").write.format(
        "noop"
    ).mode("append").save()


def _build_full_lines(df: DataFrame) -> DataFrame:
    items = F.sort_array(
        F.collect_list(F.struct("item", F.col("count").cast("int").alias("count")))
    )
    repeated_items = F.transform(
        items, lambda x: F.repeat(F.concat(x["item"], F.lit(" ")), x["count"])
    )
    lines_df = df.groupBy("key").agg(F.array_join(repeated_items, "").alias("items"))
    return lines_df.orderBy("key").select(F.concat_ws("\t", "key", "items"))


@dataclass(frozen=True)
class _FragmentWriter:
    system: FileSystem
    piece_folder: str
    fragment_bytes: int

    def write_slice(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for section, group in itertools.groupby(
            _split_boundary_keys(batches), key=lambda pair: pair[0]
        ):
            name = f"part-{TaskContext.get().partitionId():08d}-{section}.txt"
            section_batches = (batch for _, batch in group)
            if section == 1:
                self._write(
                    posixpath.dirname(self.piece_folder),
                    name,
                    self._lines(section_batches),
                )
            else:
                first_batch = next(section_batches)
                fragments = (
                    self._expand(batch["item"], batch["count"])
                    for batch in itertools.chain([first_batch], section_batches)
                )
                self._write(
                    self.piece_folder, name, itertools.chain.from_iterable(fragments)
                )
                yield pa.record_batch({"key": first_batch["key"][:1], "name": [name]})

    def join_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, file_names in zip(*batch.to_pydict().values()):
                line = itertools.chain(
                    [key, b"\t"], *map(self._read_piece, file_names), [b"\n"]
                )
                self._write(posixpath.dirname(self.piece_folder), file_names[0], line)
            yield batch.select(["key"])

    def _lines(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        """Yield the bytes of complete lines. Each line's key prefix is prepended as an extra item with a count of 1."""
        prev_key = None
        for keys, items, counts in (batch.columns for batch in batches):
            if prev_key is None:
                prev_key = keys[:1]
                yield keys[0].as_py() + b"\t"
            key_starts = pc.indices_nonzero(
                pc.not_equal(keys, pa.concat_arrays([prev_key, keys[:-1]]))
            )
            prefixes = pc.binary_join_element_wise(
                b"\n", keys.take(key_starts), b"\t", b""
            )
            order = np.insert(
                np.arange(len(keys)),
                key_starts.to_numpy().astype(int),
                len(keys) + np.arange(len(prefixes)),
            )
            counts = np.append(counts, np.ones(len(prefixes), int))
            yield from self._expand(
                pa.concat_arrays([items, prefixes]).take(order), counts[order]
            )
            prev_key = keys[-1:]
        yield b"\n"

    def _expand(
        self, items: pa.Array, counts: pa.Array | np.ndarray
    ) -> Iterator[bytes]:
        counts = np.asarray(counts)
        end_offsets, start = np.cumsum(pc.binary_length(items).to_numpy() * counts), 0
        while start < len(items):
            stop = np.searchsorted(
                end_offsets,
                self.fragment_bytes + (end_offsets[start - 1] if start else 0),
                "right",
            )
            if stop > start:
                repeated = pc.binary_repeat(items[start:stop], counts[start:stop])
                yield pc.binary_join(
                    pa.ListArray.from_arrays([0, len(repeated)], repeated), b""
                )[0].as_buffer()
            else:
                item, stop = items[start].as_py(), start + 1
                step = max(self.fragment_bytes // len(item), 1)
                yield from (
                    item * min(step, remaining)
                    for remaining in range(counts[start], 0, -step)
                )
            start = stop

    def _read_piece(self, name: str) -> Iterator[bytes]:
        with self.system.open_input_stream(f"{self.piece_folder}/{name}") as stream:
            yield from iter(lambda: stream.read(self.fragment_bytes), b"")

    def _write(self, target_dir: str, name: str, fragments: Iterable[bytes]) -> None:
        """Write to a temporary file and rename it when complete, so failed or duplicate task attempts are safe."""
        temp_path = f"{self.piece_folder}/{uuid.uuid4().hex}"
        with self.system.open_output_stream(temp_path) as stream:
            for fragment in fragments:
                stream.write(fragment)
        self.system.move(temp_path, f"{target_dir}/{name}")


def _split_boundary_keys(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a sorted partition into ``(section, batch)`` pairs: 0 for the first key, 2 for the last, 1 for the rest."""
    first_key, pending_batches = None, []
    for batch in filter(len, batches):
        keys = batch["key"]
        first_key = keys[0] if first_key is None else first_key
        if first_key_end := pc.equal(keys, first_key).true_count:
            yield 0, batch[:first_key_end]
        if first_key_end == len(batch):
            continue
        if pending_batches and pending_batches[0]["key"][0] != keys[-1]:
            yield from ((1, pending) for pending in pending_batches)
            pending_batches = []
        last_key_start = len(batch) - pc.equal(keys, keys[-1]).true_count
        if first_key_end < last_key_start:
            yield 1, batch[first_key_end:last_key_start]
        pending_batches.append(batch[last_key_start:])
    yield from ((2, batch) for batch in pending_batches)
