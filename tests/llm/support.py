"""Helpers for building and checking small DataFrames of synthetic text."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.llm.definitions import get_query_sql
from tests.support.tables import make_df

# Names that collide with the operators' internal columns, plus two that require quoting.
CLASHING_COLUMNS = (
    "text_key",
    "hash",
    "rows",
    "size",
    "node",
    "offset",
    "start",
    "bucket",
    "place",
    "count",
    "a.b",
    "a b",
)


def words(seed: object, count: int) -> list[str]:
    """Generate deterministic random words that are unlikely to overlap across seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def random_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns)),
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, with extra columns that operators must preserve."""
    return with_clashing_columns(
        make_df(spark, rows, "doc_id bigint, text string"), *extra_columns
    )


def make_benchmark_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (item_id, text) pairs, with extra columns to test name collisions."""
    return with_clashing_columns(
        make_df(spark, rows, "item_id bigint, text string"), "doc_id"
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, asserting that the extra columns are unchanged."""
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)
    assert len(set(df.columns)) == len(df.columns)
    return Counter(tuple(row[name] for name in columns) for row in rows)


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        return conn.sql(get_query_sql(query_name)).to_arrow_table()
