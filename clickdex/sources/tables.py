"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_TABLES = ("impression_log", "click_log")

_LOG_SCHEMA = "log_file string, line_no bigint, received_at timestamp, raw_line string"

SCHEMAS = {
    "impression_log": _LOG_SCHEMA,
    "click_log": _LOG_SCHEMA,
    "ad_catalog": "ad_id string, campaign_id bigint, advertiser_id bigint, keyword_text string",
    "corpus_files": "file_path string, file_text string",
    "corpus_changes": (
        "change_id bigint, file_path string, change_kind string, file_text string, received_at timestamp"
    ),
    "text_lines": "file_path string, line_no bigint, line_text string, line_end string",
    "saved_searches": "search_id bigint, query_text string, exclude_text string",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the impression and click logs, recording each row's table name in ``source_log``."""
    impressions_df, clicks_df = (
        read_table(spark, data_dir, table_name).withColumn(
            "source_log", F.lit(table_name)
        )
        for table_name in LOG_TABLES
    )
    return ensure_min_partitions(impressions_df.unionByName(clicks_df))


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in ``input_dir``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions; otherwise return it unchanged.

    Parsing and tokenizing cost far more than reading, so the shuffle pays off for small inputs.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
