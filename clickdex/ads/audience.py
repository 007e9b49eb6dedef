"""Audience metrics: sessions, reach, ad fatigue and referrer transitions.

Every function takes deduplicated impressions that include ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.ads.rates import click_totals
from clickdex.functions.clock import MINUTE_MS, floor_div
from clickdex.operators.graph import page_rank
from clickdex.operators.ordering import with_prefix_sums, with_next_value
from clickdex.operators.timeline import number_runs

SESSION_GAP_MS = 30 * MINUTE_MS

_EVENT_ORDER = ("ts", "impression_id")


def sessionize(impressions: DataFrame, max_gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Group each user's impressions into sessions, splitting on gaps longer than ``max_gap_ms``."""
    spans = (
        impressions.dropna(subset=["user_id", "ts"])
        .groupBy("user_id", floor_div(F.col("ts"), max_gap_ms + 1).alias("period"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.min(F.struct(*_EVENT_ORDER, "referrer")).alias("entry"),
            F.count("*").alias("impressions"),
            F.sum("clicks").alias("clicks"),
        )
    )
    return (
        number_runs(spans, ["user_id"], max_gap_ms)
        .groupBy("user_id", F.col("run_no").alias("session_no"))
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.min("entry")["referrer"].alias("entry_referrer"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
        )
    )


def reach_and_frequency(impressions: DataFrame) -> DataFrame:
    """Compute exact reach, frequency and the number of clicking users for each ad."""
    user_totals = click_totals(impressions.dropna(subset="user_id"), "ad_id", "user_id")
    return (
        user_totals.withColumnRenamed("impressions", "seen")
        .groupBy("ad_id")
        .agg(
            F.sum("seen").alias("impressions"),
            F.count("*").alias("reach"),
            F.count_if(F.col("seen") >= 3).alias("reach_3_plus"),
            F.count_if(F.col("clicked") > 0).alias("clicking_users"),
            F.avg("seen").alias("mean_frequency"),
            F.max("seen").alias("max_frequency"),
        )
    )


def fatigue_curve(impressions: DataFrame) -> DataFrame:
    """Compute the share of clicked impressions by exposure number (a user's nth view of an ad)."""
    partition_keys = ["user_id", "ad_id"]
    exposures = impressions.select(*partition_keys, *_EVENT_ORDER, "clicks").dropna()
    numbered = with_prefix_sums(
        exposures, partition_keys, _EVENT_ORDER, {"seen_before": F.lit(1)}
    )
    return click_totals(
        numbered, (F.col("seen_before") + 1).alias("exposure_no")
    ).select(
        "exposure_no",
        "impressions",
        "clicked",
        (F.col("clicked") / F.col("impressions")).alias("clicked_share"),
    )


def _with_next_referrer(impressions: DataFrame) -> DataFrame:
    events = impressions.select("user_id", *_EVENT_ORDER, "referrer").dropna()
    return with_next_value(
        events, ["user_id"], _EVENT_ORDER, "referrer", "next_referrer"
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    transitions = events.filter(F.col("referrer") != F.col("next_referrer"))
    return transitions.groupBy("referrer", "next_referrer").agg(
        F.count("*").alias("moves")
    )


def referrer_transitions(impressions: DataFrame) -> DataFrame:
    """Count referrer changes between a user's consecutive impressions, per ordered pair of referrers."""
    return _count_transitions(_with_next_referrer(impressions))


def referrer_rank(impressions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each referrer in the :func:`referrer_transitions` graph."""
    events = _with_next_referrer(impressions)
    nodes = events.select(F.col("referrer").alias("node")).distinct()
    ranks = page_rank(
        nodes, _count_transitions(events).toDF("source", "target", "weight"), iterations
    )
    return ranks.withColumnRenamed("node", "referrer")
