"""Null-safe and skew-aware equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 4096
HOT_WEIGHT = 256
BROADCAST_BYTES = 32 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 96


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def measure_key_table(df: DataFrame, key: str) -> tuple[int, int]:
    """Return the row count and the estimated size in bytes of a table of the string ``key`` and a few numeric columns."""
    row_count, key_bytes = df.agg(F.count("*"), F.sum(F.octet_length(key))).first()
    return row_count, (key_bytes or 0) + row_count * _ROW_OVERHEAD_BYTES


def broadcast_if_small(
    df: DataFrame, size_bytes: int, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is at most ``max_bytes``, and a sort-merge join otherwise."""
    return F.broadcast(df) if size_bytes <= max_bytes else df.hint("merge")


def skew_aware_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    max_hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Left-join ``df`` to a lookup ``table`` with one row per key, handling skewed join keys.

    ``weight`` names the table column that gives each key's frequency. Up to ``max_hot_keys`` of the most
    frequent entries are broadcast, and rows that match them are salted across partitions instead of being
    partitioned by key. Every other key has a weight below ``HOT_WEIGHT``, or below ``1 / max_hot_keys``
    of the total. Adaptive query execution is not enough here, because it does not split a skewed
    join whose input is an aggregation.

    The table is read twice, so it should be cheap to compute. The salt is a hash of the whole row,
    so duplicates should be collapsed into counts first. Null keys match each other.
    """
    value_cols = [name for name in table.columns if name not in keys]
    entries = table.select(*keys, F.struct(*value_cols).alias("_entry"))
    most_frequent = (
        table.filter(F.col(weight) >= HOT_WEIGHT)
        .orderBy(F.desc(weight), *keys)
        .limit(max_hot_keys)
    )
    hot_entries = most_frequent.select(*keys, F.struct(*value_cols).alias("_hot"))

    salt = F.when(F.col("_hot").isNull(), F.xxhash64(*keys)).otherwise(
        F.xxhash64(*df.columns)
    )
    salted = join_null_safe(df, F.broadcast(hot_entries), keys, "left").withColumn(
        "_route", salt
    )
    joined = join_null_safe(
        salted,
        entries.withColumn("_route", F.xxhash64(*keys)),
        ["_route", *keys],
        "left",
    )
    entry = F.coalesce("_hot", "_entry")
    return joined.select(*df.columns, *(entry[name].alias(name) for name in value_cols))
