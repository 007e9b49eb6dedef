"""Metrics based on impression-to-click delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickdex.ads.attribution import (
    ATTRIBUTION_WINDOW_MS,
    resolve_impression_ids,
    join_impression_fields,
)
from clickdex.ads.rates import click_totals
from clickdex.ads.records import valid_clicks
from clickdex.functions import stats
from clickdex.functions.clock import SECOND_MS
from clickdex.operators.copies import count_copies
from clickdex.operators.joins import join_null_safe, skew_aware_lookup
from clickdex.operators.ordering import with_prefix_sums_by_position
from clickdex.sources.scratch import materialize

DOUBLE_CLICK_MS = 10 * SECOND_MS


def _click_delays(
    records: DataFrame, resolved_ids: DataFrame, group_col: str
) -> DataFrame:
    """Count clicks (``copies``) per impression and non-negative ``delay``, keeping the impression's ``group_col``."""
    click_counts = count_copies(
        valid_clicks(records)
        .select("impression_id", F.col("ts").alias("click_ts"))
        .dropna()
    )
    return (
        join_impression_fields(click_counts, resolved_ids, group_col, "ts")
        .select(
            "impression_id",
            group_col,
            (F.col("click_ts") - F.col("ts")).alias("delay"),
            "copies",
        )
        .filter(F.col("delay") >= 0)
    )


def filtered_rates(
    records: DataFrame,
    window_ms: int = ATTRIBUTION_WINDOW_MS,
    double_click_ms: int = DOUBLE_CLICK_MS,
) -> DataFrame:
    """Compute each ad's click rate excluding double clicks and out-of-window clicks, and report both counts."""
    resolved_ids = materialize(
        resolve_impression_ids(records, through="ts").drop("referrer")
    )
    in_window_clicks = _click_delays(records, resolved_ids, "ad_id").filter(
        F.col("delay") <= window_ms
    )
    # Skew is bounded: even a hot impression has at most one row per millisecond of the attribution window.
    gap = F.col("delay") - F.lag("delay").over(
        Window.partitionBy("impression_id").orderBy("delay")
    )
    click_counts = (
        in_window_clicks.withColumn("gap", gap)
        .groupBy("ad_id")
        .agg(
            F.sum("copies").alias("inside"),
            F.count_if(F.col("gap").isNull()).alias("first_clicks"),
            F.count_if(F.col("gap").isNull() | (F.col("gap") > double_click_ms)).alias(
                "counted_clicks"
            ),
        )
    )
    unfiltered_totals = click_totals(resolved_ids.filter("has_impression"), "ad_id")
    totals = join_null_safe(unfiltered_totals, click_counts, ["ad_id"], "left").fillna(
        0
    )
    unclicked = F.col("impressions") - F.col("first_clicks")
    return totals.select(
        "ad_id",
        "impressions",
        "counted_clicks",
        (F.col("inside") - F.col("counted_clicks")).alias("double_clicks"),
        (F.col("clicks") - F.col("inside")).alias("outside_clicks"),
        unclicked.alias("unclicked"),
        stats.click_rate(F.col("counted_clicks"), unclicked).alias("rate"),
    )


def delay_percentiles(
    records: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the delay from impression to first click, per referrer."""
    clicked_ids = materialize(
        resolve_impression_ids(records, through="ts").filter(F.col("clicks") > 0)
    )
    histogram = materialize(
        _click_delays(records, clicked_ids, "referrer")
        .groupBy("impression_id", "referrer")
        .agg(F.min("delay").alias("delay"))
        .groupBy("referrer", "delay")
        .agg(F.count("*").alias("equal"))
    )
    ranked = with_prefix_sums_by_position(
        histogram, ["referrer"], "delay", {"shorter": F.col("equal")}
    )
    referrer_totals = histogram.groupBy("referrer").agg(F.sum("equal").alias("delays"))
    cumulative_count = F.col("shorter") + F.col("equal")
    percentiles = (
        F.min(
            F.when(cumulative_count * 100 >= F.col("delays") * percent, F.col("delay"))
        ).alias(f"p{percent}_ms")
        for percent in percents
    )
    return (
        skew_aware_lookup(ranked, referrer_totals, ["referrer"], weight="delays")
        .groupBy("referrer", "delays")
        .agg(*percentiles, F.max("delay").alias("max_ms"))
    )
