"""Data quality checks and profiling for ad logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.ads.records import record_kind, timeliness, valid_records
from clickdex.functions import payloads
from clickdex.functions.clock import utc_date


def file_quality(records: DataFrame) -> DataFrame:
    """Count each log file's lines by record type, plus those that are duplicated, missing a timestamp or late.

    Distinct line numbers are counted in bitmaps, so a file shuffles one row per 32,768 lines.
    """
    is_valid = ~F.col("malformed")
    is_impression = F.col("is_impression")
    metrics = {
        "line_count": F.lit(True),
        "impressions": is_valid & is_impression,
        "clicks": is_valid & ~is_impression,
        "malformed": ~is_valid,
        "untimed": F.col("timeliness") == "untimed",
        "late": F.col("timeliness") == "late",
    }
    per_bucket = (
        records.withColumn("timeliness", timeliness())
        .groupBy("source_log", "log_file", F.bitmap_bucket_number("line_no"))
        .agg(
            F.bitmap_count(
                F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))
            ).alias("numbers"),
            *(F.count_if(condition).alias(name) for name, condition in metrics.items()),
        )
    )
    per_file = per_bucket.groupBy("source_log", "log_file").agg(
        *(F.sum(name).alias(name) for name in metrics),
        (F.sum("line_count") - F.sum("numbers")).alias("repeated"),
    )
    return per_file.select(
        "source_log",
        "log_file",
        "line_count",
        "impressions",
        "clicks",
        "malformed",
        "repeated",
        "untimed",
        "late",
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Profile the top-level JSON keys and types of valid records, with counts and first and last dates seen.

    Records are pre-aggregated by schema (their list of keys and types), which has low cardinality.
    """
    schemas = (
        valid_records(records)
        .groupBy(
            record_kind().alias("record_kind"),
            payloads.key_initials(F.col("payload")).alias("shape"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
        .withColumn("shape", F.reverse("shape"))
    )
    keys = F.col("shape.key")
    last_entry_per_key = F.filter(
        "shape", lambda entry, index: F.array_position(keys, entry["key"]) == index + 1
    )
    return (
        schemas.select(
            "record_kind", "records", "first", "last", F.inline(last_entry_per_key)
        )
        .groupBy(
            "record_kind",
            F.col("key").alias("json_key"),
            payloads.json_type_from_initial(F.col("initial")).alias("json_type"),
        )
        .agg(
            F.sum("records").alias("record_count"),
            utc_date(F.min("first")).alias("first_day"),
            utc_date(F.max("last")).alias("last_day"),
        )
    )


def user_file_index(records: DataFrame) -> DataFrame:
    """Build an index from each user to the log files that contain their records.

    Records are pre-aggregated by user and file, so list size scales with file count rather than line count.
    """
    per_file = (
        valid_records(records)
        .dropna(subset="user_id")
        .groupBy("user_id", "log_file")
        .agg(
            F.count("*").alias("records"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return per_file.groupBy("user_id").agg(
        F.sort_array(F.collect_list("log_file")).alias("log_files"),
        F.sum("records").alias("record_count"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )
