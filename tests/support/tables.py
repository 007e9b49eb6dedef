"""Build small input tables from Python rows."""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clickdex.corpus.documents import visible_files
from clickdex.sources.tables import SCHEMAS

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000

# Monday, 3 March 2025, 00:00 UTC.
START_MS = 1_740_960_000_000

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def millis_to_datetime(millis: int) -> datetime.datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime.datetime(
        1970, 1, 1, tzinfo=datetime.timezone.utc
    ) + datetime.timedelta(milliseconds=millis)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows; ``schema`` is an input table name or a flat Spark DDL string."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name]) for name, type_name in columns
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def impression(
    impression_id: object, referrer: object = "r", ad_id: object = "a", **keys: object
) -> str:
    """Build a JSON log line for an impression."""
    return json.dumps(
        {"impressionId": impression_id, "referrer": referrer, "adId": ad_id, **keys}
    )


def make_click_line(impression_id: object, **keys: object) -> str:
    """Build a JSON log line for a click."""
    return json.dumps({"impressionId": impression_id, **keys})


def make_log_rows(
    lines: Iterable[str | tuple[int, str]], log_file: str = "test.log"
) -> list[tuple]:
    """Build log table rows from lines or ``(received_ms, line)`` pairs."""
    timestamped = (
        (START_MS, line) if isinstance(line, str) else line for line in lines
    )
    return [
        (log_file, line_no, millis_to_datetime(received_ms), line)
        for line_no, (received_ms, line) in enumerate(timestamped, 1)
    ]


def make_log_df(
    spark: SparkSession, lines: Iterable[str | tuple[int, str]]
) -> DataFrame:
    """Build a log DataFrame using :func:`make_log_rows`."""
    return make_df(spark, make_log_rows(lines), "impression_log")


def make_corpus_df(spark: SparkSession, texts: dict[str, str | None]) -> DataFrame:
    """Build a corpus DataFrame from a path-to-text mapping, excluding hidden files."""
    return visible_files(make_df(spark, texts.items(), "corpus_files"))
