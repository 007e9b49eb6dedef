"""Command-line interface for batch reports, ingestion, predefined queries and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from clickdex.ads.ingest import LogWarehouse
from clickdex.ads.records import MALFORMED_POLICIES
from clickdex.ads.report import write_rate_report
from clickdex.corpus.archive import TextArchive
from clickdex.corpus.reports import write_index_report, write_offset_report
from clickdex.plans.catalog import discover_queries
from clickdex.session import session_builder
from clickdex.sources.tables import read_logs
from clickdex.sources.textfiles import require_path_absent
from clickdex.streaming.catalog import JOBS, run_job_to_completion, start_job


def _write_query(
    spark: SparkSession, name: str, data_dir: str, output: str, store: str | None
) -> None:
    query = discover_queries()[name]
    if store is not None and "path" not in inspect.signature(query).parameters:
        raise ValueError(f"{name} stores nothing, so it takes no --store")
    require_path_absent(spark, output)
    result = (
        query(spark, data_dir) if store is None else query(spark, data_dir, path=store)
    )
    result.write.parquet(output)


def _ingest(spark: SparkSession, data_dir: str, path: str, strict: bool) -> None:
    LogWarehouse(spark, path).load(read_logs(spark, data_dir), strict)


def _archive(spark: SparkSession, source: str, path: str) -> None:
    archive = TextArchive(spark, path)
    archive.load(source)
    if quarantined_count := archive.quarantine().count():
        print(f"clickdex: files in quarantine: {quarantined_count}", file=sys.stderr)


def _run_stream(spark: SparkSession, every: str | None, final: bool, **options) -> None:
    if final:
        run_job_to_completion(spark, **options)
    else:
        start_job(spark, every=every, **options).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickdex", description="Ad-log analytics and text indexing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., None], description: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        for path in path_args:
            subparser.add_argument(path)
        return subparser

    rates = add_command(
        "click-rate",
        write_rate_report,
        "report click rates",
        "first_log",
        "second_log",
        "output",
    )
    rates.add_argument(
        "--attribution-path", help="where to save the per-impression table"
    )
    rates.add_argument("--on-malformed", choices=MALFORMED_POLICIES, default="keep")

    add_command(
        "index",
        write_index_report,
        "report the files of each token",
        "source",
        "output",
    )
    add_command(
        "offsets",
        write_offset_report,
        "list all lines by byte offset",
        "source",
        "output",
    )
    add_command(
        "archive",
        _archive,
        "load text files into a table of lines, and quarantine damaged ones",
        "source",
        "path",
    )

    ingest = add_command(
        "ingest",
        _ingest,
        "load the log tables into typed daily tables",
        "data_dir",
        "path",
    )
    ingest.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line and publish nothing",
    )

    query = add_command(
        "query", _write_query, "write the result of a ready-made query as Parquet"
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument("output")
    query.add_argument(
        "--store", help="where to keep the tables or the model that the query builds"
    )

    stream = add_command(
        "stream",
        _run_stream,
        "keep tables current from folders in which Parquet files land",
    )
    stream.add_argument("name", choices=JOBS)
    stream.add_argument("path", help="the folder of the job's tables and checkpoint")
    stream.add_argument("inboxes", nargs="+")
    trigger_group = stream.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", help='keep running, with a batch every so often, such as "1 minute"'
    )
    trigger_group.add_argument(
        "--final",
        action="store_true",
        help="no more files will land: close all that is still open",
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    try:
        job(
            SparkSession.getActiveSession() or session_builder().getOrCreate(),
            **options,
        )
    except (OSError, ValueError, PySparkException, Py4JError) as error:
        print(f"clickdex: {error}", file=sys.stderr)
        return 1
    return 0
