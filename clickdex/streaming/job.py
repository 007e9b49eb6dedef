"""Shared base for streaming jobs: table storage, checkpointing and exactly-once batch processing."""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickdex.sources import filesystem
from clickdex.sources.store import TableStore

_BATCH_LABEL_PREFIX = "batch-"


@contextmanager
def cached(*steps: DataFrame) -> Iterator[None]:
    """Persist DataFrames, given in dependency order, and unpersist them on exit. Lost blocks are recomputed."""
    for df in steps:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(steps):
            df.unpersist()


class StreamingJob(ABC):
    """Base class for jobs that process streams into stored tables.

    After a restart, Spark replays the last batch with the same batch id. Each batch is a single commit
    labelled with that id, so a replay is idempotent: it either completes the commit or skips it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        ``every`` is the trigger interval, such as ``"1 minute"``. If it is omitted, the job processes
        all available input and then stops.
        """
        checkpoint = f"{self.store.path}/_checkpoint"
        has_batches = self.store.note_of(f"{_BATCH_LABEL_PREFIX}0") is not None
        if has_batches and not filesystem.exists(self.store.spark, checkpoint):
            raise FileNotFoundError(
                f"{checkpoint} is gone, so it is unknown which input the tables already hold"
            )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        combined = self.combine(
            functools.reduce(DataFrame.unionByName, map(self.prepare, streams))
        )
        writer = combined.writeStream.option("checkpointLocation", checkpoint)
        return (
            writer.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(self._process_once)
            .start()
        )

    def finish(self, *streams: DataFrame) -> None:
        """Drain inputs that have ended, so that :meth:`result` is final."""
        self.start(*streams).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform one input stream. A watermark set here advances with the slowest input."""
        return stream

    def combine(self, df: DataFrame) -> DataFrame:
        """Transform the union of the prepared input streams."""
        return df

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Write the output of a batch as a single commit labelled ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def _process_once(self, batch: DataFrame, batch_id: int) -> None:
        label = f"{_BATCH_LABEL_PREFIX}{batch_id}"
        if self.store.note_of(label) is None:
            self.process(batch, label)
        else:
            # Spark only commits the state of a batch once the batch has been fully consumed.
            batch.write.format("noop").mode("append").save()
