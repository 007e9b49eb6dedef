"""Click rates by referrer, ad, site, campaign, placement and day.

Every function takes one row per impression id with its ``clicks`` count, as produced by
:mod:`clickdex.ads.attribution`, and aggregates it before any join or window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickdex.ads.attribution import PAIR_KEYS
from clickdex.functions import stats
from clickdex.functions.clock import utc_date_from_millis
from clickdex.functions.urls import extract_host
from clickdex.operators.joins import join_null_safe
from clickdex.operators.ranking import top_per_group

_RATE_COUNTS = ("impressions", "clicks", "unclicked")


def click_totals(impressions: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``impressions``, ``clicks``, and ``clicked`` and ``unclicked`` impressions per group."""
    return impressions.groupBy(*keys).agg(
        F.count("*").alias("impressions"),
        F.count_if(F.col("clicks") > 0).alias("clicked"),
        F.count_if(F.col("clicks") == 0).alias("unclicked"),
        F.sum("clicks").alias("clicks"),
    )


def rate_column() -> Column:
    """Build the ``rate`` column from ``clicks`` and ``unclicked``."""
    return stats.click_rate(F.col("clicks"), F.col("unclicked")).alias("rate")


def _sums(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def _day_range_window(key: str, start_offset: int, end_offset: int) -> WindowSpec:
    """Build a range window in calendar days around ``event_day``. Partitions are small: one row per day."""
    return (
        Window.partitionBy(key)
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(start_offset, end_offset)
    )


def click_rates(impressions: DataFrame) -> DataFrame:
    """Compute the click rate of each (referrer, ad) pair."""
    return click_totals(impressions, *PAIR_KEYS).select(
        *PAIR_KEYS, "clicks", "unclicked", rate_column()
    )


def rate_rollup(impressions: DataFrame) -> DataFrame:
    """Compute totals by pair, referrer, ad and overall. The cube expands pair totals rather than individual ids."""
    grains = F.array(*map(F.lit, ("pair", "referrer", "ad", "all")))
    cube = click_totals(impressions, *PAIR_KEYS).cube(*PAIR_KEYS)
    totals = cube.agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        *_sums("clicked", *_RATE_COUNTS),
    )
    return totals.select(
        "grain",
        *PAIR_KEYS,
        F.col("impressions").alias("ids"),
        "clicks",
        "unclicked",
        rate_column(),
        (F.col("clicked") / F.col("impressions")).alias("clicked_share"),
    )


def repeat_click_histogram(impressions: DataFrame) -> DataFrame:
    """Build a histogram of clicks per impression.

    ``n`` clicks yield at most ``sqrt(2n) + 1`` distinct counts, so an unpartitioned window is safe.
    """
    histogram = impressions.groupBy("clicks").agg(F.count("*").alias("impressions"))
    cumulative_window = Window.orderBy("clicks").rowsBetween(
        Window.unboundedPreceding, 0
    )
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    clicks = F.sum(F.col("clicks") * F.col("impressions"))
    return histogram.select(
        "clicks",
        "impressions",
        (F.col("impressions") / F.sum("impressions").over(global_window)).alias(
            "impression_share"
        ),
        stats.safe_divide(
            clicks.over(cumulative_window), clicks.over(global_window)
        ).alias("cumulative_click_share"),
    )


def campaign_rates(impressions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute rates per advertiser and campaign, even without impressions, plus one row for ads not in the catalog."""
    catalog_ads = catalog.select(
        "ad_id", "advertiser_id", "campaign_id", F.lit(True).alias("listed")
    )
    return (
        click_totals(impressions, "ad_id")
        .join(catalog_ads, "ad_id", "full")
        .groupBy(
            F.col("listed").isNotNull().alias("listed"), "advertiser_id", "campaign_id"
        )
        .agg(*_sums(*_RATE_COUNTS))
        .select("*", rate_column())
    )


def catalog_rates(impressions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each ad's ``rate`` to the catalog, using 0.0 for ads with no impressions."""
    return catalog.join(click_totals(impressions, "ad_id"), "ad_id", "left").select(
        *catalog.columns, rate_column()
    )


def host_rates(impressions: DataFrame) -> DataFrame:
    """Compute rates per host, extracting the host only once per distinct referrer."""
    return (
        click_totals(impressions, "referrer")
        .groupBy(extract_host("referrer").alias("host"))
        .agg(F.count("referrer").alias("spellings"), *_sums(*_RATE_COUNTS))
        .select("*", rate_column())
    )


def top_ads(impressions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each referrer's top ads by Wilson lower bound, which penalizes ads with few impressions."""
    pairs = click_totals(impressions.dropna(subset=PAIR_KEYS), *PAIR_KEYS).filter(
        F.col("clicked") > 0
    )
    scored = pairs.withColumn(
        "score", stats.wilson_lower_bound(F.col("clicked"), F.col("impressions"))
    )
    ranked = top_per_group(
        scored, ["referrer"], [stats.round_for_ranking("score").desc(), "ad_id"], top_n
    )
    return ranked.select(
        "referrer", "place", "ad_id", "impressions", "clicked", "score"
    )


def _daily_totals(impressions: DataFrame, key: str) -> DataFrame:
    return click_totals(
        impressions.dropna(subset="ts"),
        key,
        utc_date_from_millis(F.col("ts")).alias("event_day"),
    )


def daily_ad_rates(impressions: DataFrame) -> DataFrame:
    """Compute each ad's daily and trailing seven-day rates for every day on which it has impressions."""
    week_window = _day_range_window("ad_id", -6, 0)
    week_rate = stats.click_rate(
        F.sum("clicks").over(week_window), F.sum("unclicked").over(week_window)
    )
    return _daily_totals(impressions, "ad_id").select(
        "ad_id", "event_day", *_RATE_COUNTS, rate_column(), week_rate.alias("week_rate")
    )


def rate_shifts(
    impressions: DataFrame, min_baseline_impressions: int = 30, min_z: float = 3.0
) -> DataFrame:
    """Compare each referrer's daily share of clicked impressions with the previous seven days using a z-test."""
    baseline_window = _day_range_window("referrer", -7, -1)
    daily_totals = _daily_totals(
        impressions.dropna(subset="referrer"), "referrer"
    ).select(
        "referrer",
        "event_day",
        "impressions",
        "clicked",
        F.sum("impressions").over(baseline_window).alias("base_impressions"),
        F.sum("clicked").over(baseline_window).alias("base_clicked"),
    )
    z_score = stats.two_proportion_z(
        *map(F.col, ("clicked", "impressions", "base_clicked", "base_impressions"))
    )
    return (
        daily_totals.filter(F.col("base_impressions") >= min_baseline_impressions)
        .withColumn("z_score", z_score)
        .withColumn("shifted", F.round(F.abs("z_score"), 6) >= min_z)
    )


def placement_adjusted_lift(impressions: DataFrame) -> DataFrame:
    """Compute each ad's lift: clicked impressions divided by the number expected from its slots and devices."""
    placement_keys = ["slot", "device"]
    ad_totals = click_totals(impressions, "ad_id", *placement_keys)
    baselines = ad_totals.groupBy(*placement_keys).agg(
        (F.sum("clicked") / F.sum("impressions")).alias("share")
    )
    return (
        join_null_safe(ad_totals, baselines, placement_keys, "left")
        .groupBy("ad_id")
        .agg(
            *_sums("impressions", "clicked"),
            F.sum(F.col("impressions") * F.col("share")).alias("expected"),
        )
        .withColumn("lift", F.try_divide("clicked", "expected"))
    )
