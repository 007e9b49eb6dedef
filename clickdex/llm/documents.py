"""Document keys, and helpers for joining operator results back to document rows.

Ids may be null or duplicated, so a document's key is its ``doc_id`` together with ``text_key``, a hash
of its text. The hash only distinguishes rows with the same id; no operator compares it across ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickdex.operators.joins import BROADCAST_BYTES
from clickdex.operators.ordering import with_prefix_sums
from clickdex.sources.scratch import materialize, release

DOC_KEY = ("doc_id", "text_key")
DOC_KEY_SCHEMA = "doc_id bigint, text_key bigint"
HASH_JOIN_MAX_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 32


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the document key and ``text`` of each row."""
    text = text_or_empty()
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_key"),
        text.alias("text"),
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join hint based on the estimated size of ``df``, which should be cheap to scan and hold numbers or numeric arrays.

    Small tables are broadcast. If each shuffle partition fits in memory, a shuffle hash join avoids sorting the
    texts on the other side. A hash table cannot spill, so anything larger uses a sort-merge join.
    """
    array_sizes = (
        F.coalesce(F.array_size(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    )
    estimated_bytes = (
        df.agg(F.sum(sum(array_sizes, F.lit(len(df.columns))))).first()[0] or 0
    ) * _BYTES_PER_FIELD
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if estimated_bytes <= BROADCAST_BYTES:
        return df.hint("broadcast")
    return df.hint(
        "shuffle_hash"
        if estimated_bytes <= n_partitions * HASH_JOIN_MAX_BYTES
        else "merge"
    )


def join_on_doc_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to a table with one row per document key. Its non-key columns replace same-named columns of ``docs``."""
    left_key, right_id, right_key = (temp_column_name() for _ in range(3))
    value_columns = [name for name in lookup_df.columns if name not in DOC_KEY]
    left = docs.drop(*value_columns).withColumn(left_key, F.xxhash64(text_or_empty()))
    right = lookup_df.withColumnsRenamed({"doc_id": right_id, "text_key": right_key})
    join_condition = F.col("doc_id").cast("long").eqNullSafe(F.col(right_id)) & (
        F.col(left_key) == F.col(right_key)
    )
    return left.join(right, join_condition, how).drop(left_key, right_id, right_key)


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents that are not ``kept``, and deduplicate each ``repeated`` document to one row.

    Documents without a decision are unchanged. Among duplicate rows, the one that sorts first as a string is kept.
    """
    unchanged = join_on_doc_key(
        docs,
        with_join_hint(
            decisions.filter(~F.col("kept") | F.col("repeated")).select(*DOC_KEY)
        ),
        "left_anti",
    )
    duplicate_keys = decisions.filter(F.col("kept") & F.col("repeated")).select(
        *DOC_KEY
    )
    if duplicate_keys.isEmpty():
        return unchanged
    rank_column = temp_column_name()
    window = Window.partitionBy("doc_id", F.xxhash64(text_or_empty())).orderBy(
        F.struct("*").cast("string")
    )
    ranked = join_on_doc_key(
        docs, with_join_hint(duplicate_keys), "left_semi"
    ).withColumn(rank_column, F.row_number().over(window))
    return unchanged.union(ranked.filter(F.col(rank_column) == 1).drop(rank_column))


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield the distinct ``item_id`` and ``text`` pairs of the search items in one or more blocks.

    No block exceeds ``block_bytes`` by more than its last item, which bounds the data sent to every task.
    """

    def collect_batch(df: DataFrame) -> pa.RecordBatch:
        table = df.toArrow()
        return pa.record_batch(
            {name: table[name].combine_chunks() for name in ("item_id", "text")}
        )

    item_bytes = F.octet_length("text") + 16
    items = items.select(
        F.col("item_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield collect_batch(items)
        return
    items_with_offsets = materialize(
        with_prefix_sums(items, [], ["item_id", "text"], {"offset": item_bytes})
    )
    for start in range(0, total_bytes, block_bytes):
        if len(
            block := collect_batch(
                items_with_offsets.filter(
                    F.col("offset").between(start, start + block_bytes - 1)
                )
            )
        ):
            yield block
    release(items_with_offsets)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"
