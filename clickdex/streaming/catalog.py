"""Registry of streaming jobs, with helpers to run them by name on Parquet landing directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickdex.sources.tables import stream_table
from clickdex.streaming import clicks, rates, texts, traffic

# Job name -> (job class, table that defines its input schema). Both ad logs share the same schema.
JOBS = {
    "click-rates": (rates.LiveRates, "impression_log"),
    "distinct-events": (traffic.EventDeduplicator, "impression_log"),
    "hourly-traffic": (traffic.HourlyTraffic, "impression_log"),
    "frequency-caps": (traffic.FrequencyCaps, "impression_log"),
    "attribution": (clicks.LiveAttribution, "impression_log"),
    "click-floods": (clicks.ClickFloodDetector, "impression_log"),
    "index": (texts.GrowingIndex, "corpus_files"),
    "dictionary": (texts.LiveDictionary, "corpus_changes"),
    "line-offsets": (texts.LineSequencer, "text_lines"),
}


def start_job(
    spark: SparkSession,
    name: str,
    path: str,
    inboxes: Sequence[str],
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume the job ``name``, reading files from ``inboxes`` and storing its tables at ``path``."""
    job_cls, table = JOBS[name]
    streams = (
        stream_table(spark, input_dir, table, files_per_batch) for input_dir in inboxes
    )
    return job_cls(spark, path).start(*streams, every=every)


def run_job_to_completion(
    spark: SparkSession,
    name: str,
    path: str,
    inboxes: Sequence[str],
    files_per_batch: int | None = None,
) -> None:
    """Run the job ``name`` to completion, assuming no more files will arrive in ``inboxes``."""
    job_cls, table = JOBS[name]
    job_cls(spark, path).finish(
        *(
            stream_table(spark, input_dir, table, files_per_batch)
            for input_dir in inboxes
        )
    )
