"""Queries for ad and referrer performance, covering observed and modelled click rates."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.ads import rates, report, timing
from clickdex.ads.ledger import RATES, RateLedger
from clickdex.ads.records import RATE_FIELDS
from clickdex.models import click_model, effects, recommend, smoothing
from clickdex.plans import clicks, inputs
from clickdex.sources.scratch import materialize, new_scratch_path
from clickdex.sources.tables import read_logs, read_table

BACKTEST_START = datetime.datetime(2025, 3, 24, tzinfo=datetime.timezone.utc)


def click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate of each (referrer, ad) pair from the raw logs."""
    return rates.click_rates(inputs.load_attributed_impressions(spark, data_dir))


def rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted click-rate report, reading the log tables instead of text files."""
    return report.rate_report(
        inputs.load_attributed_impressions(spark, data_dir)
    ).orderBy("pair_label")


def click_rate_rollup(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Save the attribution table and aggregate it by (referrer, ad) pair, referrer, ad and overall."""
    return rates.rate_rollup(clicks.attribute_clicks(spark, data_dir, path))


def click_rate_weekly_merge(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Merge the logs into stored tables in weekly batches and return the rates changed by each batch."""
    ledger = RateLedger(spark, path or new_scratch_path(spark, "ledger"))
    ledger.merge_weeks(read_logs(spark, data_dir))
    return ledger.rate_changes().select(
        F.to_date("load").alias("load_week"), *RATES.columns
    )


def campaign_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click rates by advertiser and campaign, including unserved campaigns and ads not in the catalog."""
    catalog = read_table(spark, data_dir, "ad_catalog")
    return rates.campaign_rates(
        inputs.impressions(spark, data_dir, through="ad_id"), catalog
    )


def host_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click rates per normalized referrer host."""
    return rates.host_rates(inputs.impressions(spark, data_dir, through="referrer"))


def filtered_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's click rate, excluding double clicks and clicks outside the attribution window."""
    return timing.filtered_rates(inputs.records(spark, data_dir, [*RATE_FIELDS, "ts"]))


def top_ads_per_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three ads with the most reliably high click rates on each referrer."""
    return rates.top_ads(inputs.impressions(spark, data_dir, through="ad_id"))


def daily_ad_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's daily and rolling 7-day click rates."""
    return rates.daily_ad_rates(inputs.impressions(spark, data_dir, through="ts"))


def referrer_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a referrer's share of clicked impressions spikes or drops relative to the previous week."""
    return rates.rate_shifts(inputs.impressions(spark, data_dir, through="ts"))


def slot_adjusted_ad_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's lift in clicked impressions over the baseline for its slot and device mix."""
    return rates.placement_adjusted_lift(inputs.impressions(spark, data_dir))


def smoothed_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each (referrer, ad) pair's share of clicked impressions toward a prior fitted on all pairs."""
    return smoothing.smoothed_shares(
        inputs.impressions(spark, data_dir, through="ad_id")
    )


def referrer_ad_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one factor per referrer and per ad to separate site effects from ad effects."""
    return effects.fit_effects(
        effects.PairTable(inputs.impressions(spark, data_dir, through="ad_id"))
    ).as_table()


def recommend_ads_for_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five ads not yet served on each referrer."""
    return recommend.recommend_ads(inputs.impressions(spark, data_dir, through="ad_id"))


def click_prediction(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    split: datetime.datetime = BACKTEST_START,
) -> DataFrame:
    """Train and save a click model on the impressions before ``split``, and score the later ones."""
    impressions = materialize(inputs.impressions(spark, data_dir).drop("user_id"))
    return click_model.backtest(
        impressions,
        int(split.timestamp() * 1000),
        path or new_scratch_path(spark, "click-model"),
    )
