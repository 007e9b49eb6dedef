"""Sketch-based approximate metrics: reach, audience overlap and arrival lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickdex.ads.records import record_kind, valid_records
from clickdex.functions.clock import utc_date, utc_date_from_millis
from clickdex.functions.distinct import (
    SKETCH_LOG_SIZE,
    checksum_agg,
    estimate_cardinality,
    hll_sketch,
)
from clickdex.sources.scratch import materialize, release
from clickdex.sources.store import Table, TableStore


def _user_sketch_key() -> Column:
    """Hash the user ID, because sketches ignore empty strings and an empty ID is valid here."""
    return F.xxhash64("user_id").alias("user")


def _summarize(impressions: DataFrame) -> DataFrame:
    by_ad_day = impressions.dropna(subset=["user_id", "ts"]).groupBy(
        "ad_id", utc_date_from_millis(F.col("ts")).alias("event_day")
    )
    checksum = checksum_agg("user_id", "ts").alias("checksum")
    return by_ad_day.agg(
        F.count("*").alias("impressions"),
        hll_sketch(_user_sketch_key()).alias("users"),
        checksum,
    )


def _merge_summaries(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.hll_union_agg("users").alias("users"),
    )


DAILY_REACH = Table(
    "daily_reach",
    "ad_id string, event_day date, impressions bigint, users binary",
    keys=("ad_id", "event_day"),
    fold=_merge_summaries,
)


class ReachSummaries:
    """Stores one HyperLogLog sketch of users (at most 16 KB) per ad and day."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def add(self, impressions: DataFrame, load_id: str) -> None:
        """Add a batch of new, deduplicated impressions under ``load_id``.

        Replaying a load is a no-op. Reusing a load ID with different impressions raises ``ValueError``.
        """
        summaries = materialize(_summarize(impressions))
        checksum = summaries.agg(checksum_agg("ad_id", "checksum")).first()[0]
        stored_checksum = self.store.note_of(load_id)
        if stored_checksum is None:
            with self.store.commit(load_id, checksum) as commit:
                commit.write(DAILY_REACH, summaries)
            self.store.compact(DAILY_REACH)
        release(summaries)
        if stored_checksum not in (None, checksum):
            raise ValueError(f"the load {load_id} was added with other impressions")

    def rebuild(self, impressions: DataFrame) -> None:
        """Recompute and overwrite all summaries from ``impressions``, which must cover every previous load."""
        with self.store.commit("rebuild") as commit:
            commit.write(DAILY_REACH, _summarize(impressions), replace=True)

    def week_reach(self) -> DataFrame:
        """Estimate distinct users per ad and day over a rolling 7-day window ending on that day."""
        week_window = (
            Window.partitionBy("ad_id")
            .orderBy(F.unix_date("event_day"))
            .rangeBetween(-6, 0)
        )
        rolling_sketches = self.store.read(DAILY_REACH).withColumn(
            "users", F.hll_union_agg("users").over(week_window)
        )
        return rolling_sketches.select(
            "ad_id",
            "event_day",
            "impressions",
            estimate_cardinality("users").alias("week_reach"),
        )


def audience_overlap(impressions: DataFrame, referrer_count: int = 50) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of top referrers.

    Theta sketches are built only for the top referrers, so pair generation processes ``referrer_count``
    rows of bounded size regardless of audience size.
    """
    visits = materialize(
        impressions.dropna(subset=["referrer", "user_id"]).select(
            "referrer", _user_sketch_key()
        )
    )
    top_referrers = (
        visits.groupBy("referrer")
        .count()
        .orderBy(F.desc("count"), "referrer")
        .limit(referrer_count)
    )
    audiences = (
        visits.join(F.broadcast(top_referrers), "referrer", "left_semi")
        .groupBy("referrer")
        .agg(F.theta_sketch_agg("user", SKETCH_LOG_SIZE).alias("users"))
        .agg(
            F.sort_array(F.collect_list(F.struct("referrer", "users"))).alias(
                "audiences"
            )
        )
    )
    pairs = audiences.select(
        "audiences", F.posexplode("audiences").alias("index", "a")
    ).select(
        "a",
        F.explode(F.slice("audiences", F.col("index") + 2, referrer_count)).alias("b"),
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", SKETCH_LOG_SIZE)
    )
    return pairs.select(
        F.col("a.referrer").alias("referrer_a"),
        F.col("b.referrer").alias("referrer_b"),
        F.least(intersection_size, union_size).alias("shared_users"),
        union_size.alias("either_users"),
    )


def arrival_lag(
    records: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of event-to-arrival lag per arrival date and record kind."""
    lag_ms = F.unix_millis("received_at") - F.col("ts")
    quantiles = F.percentile_approx(
        lag_ms, [percent / 100 for percent in percents], int(1 / rank_error)
    )
    return (
        valid_records(records)
        .dropna(subset="ts")
        .groupBy(
            utc_date("received_at").alias("received_day"),
            record_kind().alias("record_kind"),
        )
        .agg(
            F.count("*").alias("record_count"),
            *(
                quantiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ),
        )
    )
