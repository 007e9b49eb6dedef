"""Task count estimates that keep per-task memory bounded as the input grows.

Spark sizes tasks by compressed bytes, but text and postings use many times more memory in a sort or hash table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 1_000_000
TASK_TEXT_BYTES = 12 * 1024 * 1024


def tasks_for_rows(df: DataFrame) -> int:
    """Estimate the task count for a table of narrow rows. Triggers a count, so ``df`` should be materialized."""
    return _tasks(df, df.count(), TASK_ROWS)


def tasks_for_texts(texts: DataFrame, column: str = "file_text") -> int:
    """Estimate the task count for processing a text column's tokens. Scans the column once to measure its size."""
    return _tasks(
        texts, texts.agg(F.sum(F.octet_length(column))).first()[0] or 0, TASK_TEXT_BYTES
    )


def _tasks(df: DataFrame, total_size: int, size_per_task: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-total_size // size_per_task)
    )
