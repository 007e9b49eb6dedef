"""Streaming text jobs: an append-only inverted index, an incremental term dictionary and line byte offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.corpus.documents import visible_files
from clickdex.corpus.index import build_postings
from clickdex.corpus.maintenance import IncrementalIndex
from clickdex.corpus.offsets import LINE_COLUMNS, line_bytes
from clickdex.functions.clock import floor_div
from clickdex.operators.ordering import SLICE_POSITIONS, with_prefix_sums_by_position
from clickdex.operators.sizing import tasks_for_texts
from clickdex.sources.scratch import materialize, release
from clickdex.sources.store import Table, newest, summed
from clickdex.streaming.job import StreamingJob, cached


class GrowingIndex(StreamingJob):
    """Build an inverted index of new files. Each batch appends a segment of counts without reading older ones."""

    POSTINGS = Table(
        "postings",
        "term string, doc string, occurrences bigint, file_count bigint",
        keys=("term", "doc"),
        fold=summed,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return visible_files(stream)

    def process(self, batch: DataFrame, label: str) -> None:
        num_partitions = tasks_for_texts(batch)
        file_postings = build_postings(
            batch.repartition(num_partitions, "file_path"), "doc", "file_path"
        )
        repartitioned = file_postings.repartition(num_partitions, "term", "doc")
        segment = repartitioned.groupBy("term", "doc").agg(
            F.sum("occurrences").alias("occurrences"), F.count("*").alias("file_count")
        )
        with self.store.commit(label) as commit:
            commit.write(self.POSTINGS, segment)
        self.store.compact(self.POSTINGS)

    def result(self) -> DataFrame:
        return self.store.read(self.POSTINGS)


class LiveDictionary(StreamingJob):
    """Maintain the term dictionary of a corpus from updates and deletes that may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.index = IncrementalIndex(spark, path)

    def seed(self, files: DataFrame) -> None:
        """Index the initial snapshot of visible files. This is a no-op once the job has started."""
        self.index.build(files, with_dictionary=True)

    def process(self, batch: DataFrame, label: str) -> None:
        self.index.apply(batch, label)

    def result(self) -> DataFrame:
        return self.index.dictionary()


class LineSequencer(StreamingJob):
    """Emit each line with its byte offset as soon as all preceding lines of its file have arrived.

    Lines after a gap are buffered in a table rather than in one state value per file, so the buffer has
    no size limit. They are only reprocessed in a batch that can fill their gap.
    """

    RELEASED = Table(
        "released",
        "file_path string, line_no bigint, byte_offset bigint, line_text string",
    )
    PROGRESS = Table(
        "progress",
        "file_path string, lines_done bigint, bytes_done bigint",
        keys=("file_path",),
        fold=newest,
    )
    WAITING = Table(
        "waiting",
        "file_path string, line_no bigint, line_text string, line_end string",
        keys=("file_path", "line_no"),
        fold=newest,
        live="line_text IS NOT NULL",
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*LINE_COLUMNS).filter(F.col("line_no") >= 1)

    def process(self, batch: DataFrame, label: str) -> None:
        files = self._files_in(batch)
        pending = _join_file_progress(self._with_woken_lines(batch, files), files)
        with_offsets = _place(pending)
        ready = with_offsets.filter("is_ready")
        progress = ready.groupBy("file_path").agg(
            F.max("line_no").alias("lines_done"),
            F.max(F.col("byte_offset") + line_bytes()).alias("bytes_done"),
        )
        # Buffer new lines that are not ready. Delete buffered lines that are ready with a tombstone (null line_text).
        buffer_changes = with_offsets.filter(F.col("is_ready") == F.col("was_waiting"))
        buffer_upserts = buffer_changes.withColumn(
            "line_text", F.when(~F.col("is_ready"), F.col("line_text"))
        )
        with cached(pending, with_offsets), self.store.commit(label) as commit:
            commit.write(self.RELEASED, ready)
            commit.write(self.PROGRESS, progress)
            commit.write(self.WAITING, buffer_upserts)
        release(files)
        self.store.compact(self.RELEASED, self.PROGRESS, self.WAITING)

    def result(self) -> DataFrame:
        return self.store.read(self.RELEASED)

    def waiting(self) -> DataFrame:
        """Return the buffered lines that are waiting for an earlier line to arrive."""
        return self.store.read(self.WAITING)

    def _files_in(self, batch: DataFrame) -> DataFrame:
        batch_files = batch.groupBy("file_path").agg(F.min("line_no").alias("lowest"))
        progress = self.store.read(
            self.PROGRESS, matching=batch_files.select("file_path")
        )
        return materialize(batch_files.join(progress, "file_path", "left").fillna(0))

    def _with_woken_lines(self, batch: DataFrame, files: DataFrame) -> DataFrame:
        unblocked = files.filter(F.col("lowest") <= F.col("lines_done") + 1).select(
            "file_path"
        )
        buffered = self.store.read(self.WAITING, matching=unblocked).withColumn(
            "was_waiting", F.lit(True)
        )
        lines = batch.withColumn("was_waiting", F.lit(False)).unionByName(buffered)
        return lines.groupBy(*LINE_COLUMNS).agg(
            F.bool_or("was_waiting").alias("was_waiting")
        )


def _join_file_progress(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join each file's progress to its lines and drop the lines already emitted.

    The join key includes a line-number bucket, so a large file is split across tasks.
    """
    bucketed = lines.withColumn("stretch", floor_div(F.col("line_no"), SLICE_POSITIONS))
    progress = (
        bucketed.select("file_path", "stretch").distinct().join(files, "file_path")
    )
    return bucketed.join(progress, ["file_path", "stretch"]).filter(
        F.col("line_no") > F.col("lines_done")
    )


def _place(pending: DataFrame) -> DataFrame:
    """Add ``is_ready`` and ``byte_offset``. The offset is only valid for lines that are ready."""
    increments = {"lines_before": F.lit(1), "bytes_before": line_bytes()}
    return with_prefix_sums_by_position(
        pending, ["file_path"], "line_no", increments
    ).select(
        *LINE_COLUMNS,
        "was_waiting",
        (F.col("line_no") == F.col("lines_done") + F.col("lines_before") + 1).alias(
            "is_ready"
        ),
        (F.col("bytes_done") + F.col("bytes_before")).alias("byte_offset"),
    )
