"""Queries for click attribution and click analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickdex.ads import attribution, fraud, rates, timing
from clickdex.ads.records import RATE_FIELDS
from clickdex.plans import inputs
from clickdex.sources.scratch import new_scratch_path


def attribute_clicks(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Full outer join clicks to impressions and save one row per impression id."""
    path = path or new_scratch_path(spark, "attribution")
    attribution.save_attribution(
        inputs.load_attributed_impressions(spark, data_dir), path
    )
    return attribution.load_attribution(spark, path)


def sampled_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute clicks for a deterministic 10% sample of impression ids."""
    sample = attribution.sample_by_impression_id(
        inputs.records(spark, data_dir, RATE_FIELDS), share=0.1
    )
    return attribution.attribute_clicks(sample).drop("has_impression")


def clicks_per_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per impression id."""
    return attribution.clicks_per_impression(
        inputs.records(spark, data_dir, ["impression_id"])
    )


def dedupe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate impressions by id and report conflicts between duplicates."""
    return attribution.dedupe_impressions(inputs.records(spark, data_dir, RATE_FIELDS))


def orphan_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impression ids that have clicks but no matching impression."""
    return attribution.orphan_clicks(
        inputs.records(spark, data_dir, ["impression_id", "user_id"])
    )


def orphan_click_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each orphan click to the user's latest impression within the lookback window."""
    return attribution.recover_orphans(
        inputs.records(spark, data_dir, [*RATE_FIELDS, "ts", "user_id"])
    )


def click_ad_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks whose ad id differs from that of their impression."""
    return attribution.click_ad_mismatches(inputs.records(spark, data_dir, RATE_FIELDS))


def repeat_click_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of clicks per impression, including unclicked impressions."""
    return rates.repeat_click_histogram(
        inputs.impressions(spark, data_dir, through="referrer")
    )


def click_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the delay from impression to first click, per referrer."""
    return timing.delay_percentiles(
        inputs.records(spark, data_dir, [*RATE_FIELDS, "ts"])
    )


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with ten or more clicks within a minute."""
    return fraud.click_bursts(
        inputs.records(spark, data_dir, ["impression_id", "ts", "user_id"])
    )


def click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clicking users linked by shared IP addresses."""
    return fraud.click_rings(inputs.records(spark, data_dir, ["user_id", "ip"]))


def invalid_click_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each click is to be automated, and report the reasons."""
    return fraud.invalid_click_scores(
        inputs.records(spark, data_dir, [*RATE_FIELDS, "ts", "user_id", "ip"])
    )
