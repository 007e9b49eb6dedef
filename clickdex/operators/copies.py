"""Deduplication with counts, so that a large group of duplicates costs no more to process than a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def restore_copies(counted_df: DataFrame, step: int = 1024) -> DataFrame:
    """Undo :func:`count_copies`. Large counts are split into chunks of at most ``step`` and exploded in parallel."""
    chunks = counted_df.withColumn(
        "copies", F.explode(F.sequence("copies", F.lit(1), F.lit(-step)))
    )
    copy_number = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(step))))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("copies", copy_number)
        .drop("copies")
    )
