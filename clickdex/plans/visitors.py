"""Queries for audience analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickdex.ads import audience, sketches, touches
from clickdex.plans import inputs
from clickdex.sources.scratch import new_scratch_path


def _seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.impressions(spark, data_dir, through="user_id")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's impressions and report session length, entry site and clicks."""
    return audience.sessionize(_seen(spark, data_dir))


def ad_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's exact reach, frequency and number of users who clicked."""
    return audience.reach_and_frequency(_seen(spark, data_dir))


def ad_fatigue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how click probability changes with a user's repeated exposure to the same ad."""
    return audience.fatigue_curve(_seen(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split click credit among the referrers that served the ad to the user in a 7-day lookback window."""
    return touches.touch_credits(_seen(spark, data_dir))


def referrer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct user transitions between referrers."""
    return audience.referrer_transitions(_seen(spark, data_dir))


def referrer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each referrer's PageRank on the graph of user transitions."""
    return audience.referrer_rank(_seen(spark, data_dir))


def approx_ad_reach(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store user sketches per ad and day, and use them to estimate rolling 7-day reach."""
    summaries = sketches.ReachSummaries(spark, path or new_scratch_path(spark, "reach"))
    summaries.rebuild(_seen(spark, data_dir))
    return summaries.week_reach()


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap among the top 50 referrers by traffic."""
    return sketches.audience_overlap(_seen(spark, data_dir))
