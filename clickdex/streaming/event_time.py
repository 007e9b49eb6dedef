"""Event-time handling for log streams ordered by ``received_at``.

Only on-time records are counted. All other lines still advance the watermark using their arrival time,
so blank heartbeat lines can keep an idle stream progressing.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickdex.ads.records import ON_TIME_MS, parse_lines, timeliness
from clickdex.functions.clock import SECOND_MS
from clickdex.sources import filesystem
from clickdex.streaming.job import StreamingJob

# One record's event time may be an hour ahead of its arrival time, and the next record's an hour behind.
MAX_OUT_OF_ORDER_MS = 2 * ON_TIME_MS + SECOND_MS

_MAX_EVENT_TIME = datetime.datetime(9000, 1, 1, tzinfo=datetime.timezone.utc)
_CLOSING = "closing"


def parse_with_event_time(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``ts`` and ``fields``, adding ``on_time`` and ``event_ms`` (``ts`` if on time, else the arrival time)."""
    records = parse_lines(lines, ["ts", *fields]).withColumn(
        "on_time", timeliness() == "on_time"
    )
    return records.withColumn(
        "event_ms",
        F.when(F.col("on_time"), F.col("ts")).otherwise(F.unix_millis("received_at")),
    )


def with_watermark(records: DataFrame, extra_delay_ms: int = 0) -> DataFrame:
    """Add ``event_time`` with a watermark delay long enough that no on-time record is dropped as late."""
    timestamped = records.withColumn("event_time", F.timestamp_millis("event_ms"))
    return timestamped.withWatermark(
        "event_time", f"{MAX_OUT_OF_ORDER_MS + extra_delay_ms} milliseconds"
    )


class WindowedJob(StreamingJob):
    """A job that emits each result once the watermark passes it, or when :meth:`finish` is called.

    Spark only advances the watermark on new data. Each input is therefore unioned with a stream from a
    job-owned directory, which stays empty until :meth:`finish` writes blank far-future sentinel rows to it.
    """

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.store.note_of(_CLOSING) is not None:
            raise ValueError(
                f"the input of {self.store.path} has been declared ended, so the job can only finish"
            )
        return self._start(streams, every)

    def finish(self, *streams: DataFrame) -> None:
        """Drain inputs that have ended and flush all pending results. If interrupted, call it again.

        Lines that arrive after the input is declared ended cannot be counted and raise a ``ValueError``.
        """
        if self.store.note_of(_CLOSING) is None:
            self._start(streams).awaitTermination()
            with self.store.commit(_CLOSING):
                pass
        # The second sentinel closes the window of the first, whose end time signals that no more data can follow.
        received_at = F.lit(_MAX_EVENT_TIME) + F.make_dt_interval(
            F.col("id").cast("int")
        )
        sentinels = self.store.spark.range(2, numPartitions=1).select(
            received_at.alias("received_at")
        )
        sentinels.write.mode("append").parquet(self._closing_folder())
        query = self._start(streams)
        query.awaitTermination()
        input_metrics = (
            metrics
            for progress in query.recentProgress
            for metrics in progress.observedMetrics.values()
        )
        if any(metrics["count"] for metrics in input_metrics):
            raise ValueError(
                f"lines arrived after the input of {self.store.path} was declared ended"
            )

    def _start(
        self, streams: Sequence[DataFrame], every: str | None = None
    ) -> StreamingQuery:
        def with_sentinel_rows(index: int, stream: DataFrame) -> DataFrame:
            sentinels = self.store.spark.readStream.schema(
                "received_at timestamp"
            ).parquet(self._closing_folder())
            observed_stream = stream.observe(
                f"input-{index}", F.count("*").alias("count")
            )
            return observed_stream.unionByName(sentinels, allowMissingColumns=True)

        return super().start(
            *(with_sentinel_rows(*item) for item in enumerate(streams)), every=every
        )

    def _closing_folder(self) -> str:
        sentinel_dir = f"{self.store.path}/closing-lines"
        if not filesystem.exists(self.store.spark, sentinel_dir):
            filesystem.write_text(self.store.spark, f"{sentinel_dir}/_empty", "")
        return sentinel_dir
