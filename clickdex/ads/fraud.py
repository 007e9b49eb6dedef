"""Click fraud detection: bursts, click rings and per-click scoring."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickdex.ads.attribution import resolve_impression_ids, join_impression_fields
from clickdex.ads.records import valid_clicks
from clickdex.functions.clock import MINUTE_MS
from clickdex.operators.copies import count_copies, restore_copies
from clickdex.operators.graph import connected_components
from clickdex.operators.joins import skew_aware_lookup
from clickdex.operators.timeline import sliding_sum
from clickdex.sources.scratch import materialize

MIN_HUMAN_CLICK_DELAY_MS = 400


def click_bursts(
    records: DataFrame, window_ms: int = MINUTE_MS, min_clicks: int = 10
) -> DataFrame:
    """Find users with at least ``min_clicks`` distinct clicks within ``window_ms`` and report their peak window."""
    clicks = (
        valid_clicks(records)
        .select("user_id", "impression_id", "ts")
        .dropna()
        .distinct()
    )
    clicks_per_ts = clicks.groupBy("user_id", "ts").agg(F.count("*").alias("clicks"))
    window_counts = sliding_sum(
        clicks_per_ts, ["user_id"], "ts", "clicks", (0, window_ms - 1), "in_window"
    )
    peak = F.max(F.struct("in_window", (-F.col("ts")).alias("earliness")))
    return (
        window_counts.groupBy("user_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            peak["in_window"].alias("peak_clicks"),
            (-peak["earliness"]).alias("peak_ts"),
        )
        .filter(F.col("peak_clicks") >= min_clicks)
    )


def click_rings(records: DataFrame) -> DataFrame:
    """Assign each clicking user to a ring: a connected component of users linked by shared IP addresses."""
    user_ips = materialize(
        count_copies(valid_clicks(records).select("user_id", "ip").dropna())
    )
    user_node = F.concat(F.lit("u"), "user_id")
    ip_node = F.concat(F.lit("a"), "ip")
    components = connected_components(
        user_ips.select(user_node.alias("a"), ip_node.alias("b"))
    )
    users = (
        user_ips.groupBy("user_id")
        .agg(F.sum("copies").alias("clicks"))
        .withColumn("node", user_node)
    )
    members = materialize(
        users.join(components, "node").select("user_id", "clicks", "component")
    )
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        F.count("*").alias("ring_users"),
        F.sum("clicks").alias("ring_clicks"),
    )
    return skew_aware_lookup(members, rings, ["component"], weight="ring_users").drop(
        "clicks", "component"
    )


def invalid_click_scores(records: DataFrame) -> DataFrame:
    """Give each valid click record a fraud score from 0 (no signals) towards 1, and list the ``reasons``.

    The logs have no training labels, so signals are combined with a noisy-OR: each strength is treated as
    the probability that the signal alone detects fraud, and the score is the probability that at least one does.
    """
    ids = materialize(
        resolve_impression_ids(records, through="user_id")
        .filter(F.col("clicks") > 0)
        .withColumnsRenamed({"ts": "shown_ts", "user_id": "shown_to"})
    )
    click_records = valid_clicks(records).select(
        "log_file", "line_no", "impression_id", "user_id", "ip", "ts"
    )
    clicks = materialize(count_copies(click_records))
    ip_stats = (
        clicks.dropna(subset="ip")
        .groupBy("ip")
        .agg(
            F.sum("copies").alias("address_clicks"),
            F.count_distinct("user_id").alias("address_users"),
        )
    )
    enriched = join_impression_fields(clicks, ids, "shown_ts", "shown_to")
    enriched = skew_aware_lookup(enriched, ip_stats, ["ip"], weight="address_clicks")
    for key in ("user_id", "ip"):
        enriched = skew_aware_lookup(
            enriched, _click_velocity(clicks, key), [key, "ts"], weight="at_once"
        ).drop("at_once")

    signals = {
        name: F.coalesce(strength, F.lit(0.0))
        for name, strength in _fraud_signals().items()
    }
    miss_prob = functools.reduce(
        operator.mul, (1 - strength for strength in signals.values())
    )
    reasons = F.array_compact(
        F.array(*(F.when(strength > 0, name) for name, strength in signals.items()))
    )
    return restore_copies(
        enriched.select(
            *clicks.columns, (1 - miss_prob).alias("score"), reasons.alias("reasons")
        )
    )


def _click_velocity(clicks: DataFrame, key: str) -> DataFrame:
    """Count clicks per ``key`` within one minute before or after each timestamp."""
    clicks_per_ts = (
        clicks.dropna(subset=[key, "ts"])
        .groupBy(key, "ts")
        .agg(F.sum("copies").alias("at_once"))
    )
    return sliding_sum(
        clicks_per_ts, [key], "ts", "at_once", (-MINUTE_MS, MINUTE_MS), f"{key}_pace"
    )


def _excess_score(count_col: str, usual: int, telling: int) -> Column:
    """Map a count to a saturating score: 0 up to ``usual``, 0.5 at ``telling``, then approaching 1."""
    excess = F.greatest(F.col(count_col) - usual, F.lit(0))
    return excess / (excess + (telling - usual))


def _fraud_signals() -> dict[str, Column]:
    delay = F.col("ts") - F.col("shown_ts")
    return {
        "user_burst": 0.95 * _excess_score("user_id_pace", usual=3, telling=6),
        "address_burst": 0.8 * _excess_score("ip_pace", usual=4, telling=10),
        "repeated_impression": 0.9 * _excess_score("clicks", usual=2, telling=6),
        "too_fast": F.when(delay.between(0, MIN_HUMAN_CLICK_DELAY_MS), 0.7),
        "before_impression": F.when(delay < 0, 0.35),
        "other_user": F.when(F.col("user_id") != F.col("shown_to"), 0.5),
        "no_impression": F.when(~F.col("has_impression"), 0.3),
        "shared_address": 0.3 * _excess_score("address_users", usual=4, telling=20),
        "anonymous": F.when(
            F.col("user_id").isNull() | F.col("ip").isNull() | F.col("ts").isNull(), 0.1
        ),
    }
