"""Queries that parse, load and audit the ad logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.ads import quality, sketches
from clickdex.ads.ingest import LogWarehouse, outcome
from clickdex.ads.records import FIELDS
from clickdex.functions.payloads import extract_prefix
from clickdex.plans import inputs
from clickdex.sources.scratch import new_scratch_path
from clickdex.sources.tables import read_logs


def parse_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of both logs into a typed row with its prefix, record type and malformed flag."""
    prefix = extract_prefix(F.col("raw_line")).alias("prefix_text")
    return inputs.records(spark, data_dir).select(
        "log_file", "line_no", prefix, "is_impression", "malformed", *FIELDS
    )


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed lines with the failure reason and the record type they count as in click rates."""
    malformed = (
        inputs.records(spark, data_dir, fields=())
        .filter("malformed")
        .withColumn("outcome", outcome())
    )
    return malformed.select(
        "source_log", "log_file", "line_no", "outcome", "is_impression", "raw_line"
    )


def ingest_ad_logs(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the logs into typed daily tables and a quarantine table, and return the row counts."""
    warehouse = LogWarehouse(spark, path or new_scratch_path(spark, "warehouse"))
    warehouse.load(read_logs(spark, data_dir))
    return warehouse.summary()


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, misrouted, duplicate, missing-timestamp and late-arriving lines per log file."""
    return quality.file_quality(inputs.records(spark, data_dir, ["ts"]))


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types in the logs, including when they appeared."""
    return quality.field_profile(inputs.records(spark, data_dir, fields=()))


def log_lookup_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user to the log files that contain their records."""
    return quality.user_file_index(inputs.records(spark, data_dir, ["user_id"]))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles per day and record type."""
    return sketches.arrival_lag(inputs.records(spark, data_dir, ["ts"]))
