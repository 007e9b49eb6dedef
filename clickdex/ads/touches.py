"""Multi-touch attribution: split credit for a click across the referrers that showed the ad to the user.

An attribution *path* is a clicked impression plus the earlier impressions for the same user and ad within the lookback
window. Paths overlap, so enumerating their impressions would take quadratic time for a high-volume user. Instead,
impressions and paths are each indexed sequentially per user and ad. A path then maps to a range of impressions and an
impression to a range of paths, so every metric reduces to prefix sums, which run in parallel even for a single user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickdex.functions.clock import DAY_MS
from clickdex.operators.joins import skew_aware_lookup
from clickdex.operators.ordering import (
    with_prefix_sums,
    with_prefix_sums_by_position,
    with_next_value,
)
from clickdex.sources.scratch import materialize

LOOKBACK_MS = 7 * DAY_MS

_TOUCH_KEYS = ("user_id", "ad_id")

# Tie-break order for events with the same timestamp.
_PATH_OPENS, _SHOWN, _FORGOTTEN = range(3)


def touch_credits(impressions: DataFrame, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Compute four attribution metrics from deduplicated ``impressions`` for each referrer that appears on a path.

    ``first_touch`` and ``last_touch`` count the paths the referrer starts and ends. ``assists`` counts those it is on
    but does not end. ``shared_credit`` is linear attribution: each path splits 1 evenly across its impressions.
    Impressions are ordered by timestamp, then ID. A clicked impression with a null user, ad or timestamp forms its
    own single-touch path.
    """
    projected = materialize(
        impressions.selectExpr(
            "impression_id", "referrer", *_TOUCH_KEYS, "ts", "clicks > 0 AS clicked"
        )
    )
    touches = materialize(
        _index_touches(projected.dropna(subset=[*_TOUCH_KEYS, "ts"]), lookback_ms)
    )
    null_key_credits = projected.filter(
        "clicked AND (user_id IS NULL OR ad_id IS NULL OR ts IS NULL)"
    ).selectExpr(
        "referrer", "1L AS begins", "1L AS ends", "1L AS paths", "1BD AS credit"
    )
    all_credits = (
        _position_credits(touches)
        .unionByName(_count_distinct_paths(touches), True)
        .unionByName(null_key_credits)
    )
    return all_credits.groupBy("referrer").agg(
        F.sum("begins").alias("first_touch"),
        F.sum("ends").alias("last_touch"),
        (F.sum("paths") - F.sum("ends")).alias("assists"),
        F.sum("credit").cast("double").alias("shared_credit"),
    )


def _index_touches(impressions: DataFrame, lookback_ms: int) -> DataFrame:
    """Return each impression on a path with its position (``place``) and path range ``[from_path, to_path)``.

    Clicked impressions also get ``first_place``, the start position of their own path.
    """
    ts = F.col("ts")
    click_ts = F.when(F.col("clicked"), F.col("ts"))
    time_bounds = impressions.groupBy(*_TOUCH_KEYS).agg(
        F.count("*").alias("shown"),
        (F.min(click_ts) - lookback_ms).alias("since"),
        F.max(click_ts).alias("until"),
    )
    candidates = skew_aware_lookup(
        impressions, time_bounds.dropna(), _TOUCH_KEYS, "shown"
    ).filter(ts.between(F.col("since"), F.col("until")))

    def make_event(event_ts: Column, kind: int) -> Column:
        return F.struct(event_ts.alias("time"), F.lit(kind).alias("kind"))

    def count_at_event(kind: int, count_col: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(count_col)))

    path_start = F.when(F.col("clicked"), make_event(ts - lookback_ms, _PATH_OPENS))
    events = F.inline(
        F.array_compact(
            F.array(
                path_start,
                make_event(ts, _SHOWN),
                make_event(ts + lookback_ms, _FORGOTTEN),
            )
        )
    )
    is_impression = F.col("kind") == _SHOWN
    touch_cols = [*_TOUCH_KEYS, "impression_id", "referrer", "clicked"]
    increments = {
        "shown": is_impression.cast("long"),
        "ended": (is_impression & F.col("clicked")).cast("long"),
    }
    running_counts = with_prefix_sums(
        candidates.select(*touch_cols, events),
        _TOUCH_KEYS,
        ["time", "kind", "impression_id"],
        increments,
    )
    indexed = running_counts.groupBy(*touch_cols).agg(
        count_at_event(_SHOWN, "shown").alias("place"),
        count_at_event(_PATH_OPENS, "shown").alias("first_place"),
        count_at_event(_SHOWN, "ended").alias("from_path"),
        count_at_event(_FORGOTTEN, "ended").alias("to_path"),
    )
    return indexed.filter("from_path < to_path").drop("impression_id")


def _position_credits(touches: DataFrame) -> DataFrame:
    """Compute each impression's linear ``credit`` and the number of paths it ``begins`` and ``ends``.

    A path's per-impression share is added to a running sum at its first position and subtracted after its last.
    Decimal arithmetic ensures the two cancel exactly.
    """
    path_length = (F.col("place") - F.col("first_place") + 1).cast("decimal(15, 0)")
    share = (F.lit(1).cast("decimal(21, 20)") / path_length).cast("decimal(25, 24)")
    start_deltas = touches.filter("clicked").select(
        *_TOUCH_KEYS, F.col("first_place").alias("place"), share.alias("opened")
    )
    end_deltas = touches.select(
        *_TOUCH_KEYS, "place", "referrer", (-share).alias("closed")
    )
    position_deltas = materialize(
        end_deltas.unionByName(start_deltas, allowMissingColumns=True)
        .groupBy(*_TOUCH_KEYS, "place")
        .agg(
            F.max("referrer").alias("referrer"),
            F.count("opened").alias("begins"),
            F.count("closed").alias("ends"),
            F.sum(F.coalesce("opened", F.lit(0))).alias("opened"),
            F.sum(F.coalesce("opened", "closed", F.lit(0))).alias("change"),
        )
    )
    running_totals = with_prefix_sums_by_position(
        position_deltas, _TOUCH_KEYS, "place", {"running": F.col("change")}
    )
    return running_totals.select(
        "referrer",
        "begins",
        "ends",
        (F.col("running") + F.col("opened")).alias("credit"),
    )


def _count_distinct_paths(touches: DataFrame) -> DataFrame:
    """Count the ``paths`` on which each impression is its referrer's last, so a path counts once per referrer."""
    path_ranges = touches.select(
        *_TOUCH_KEYS, "referrer", "place", "from_path", "to_path"
    )
    with_next = with_next_value(
        path_ranges,
        [*_TOUCH_KEYS, "referrer"],
        ["place"],
        "from_path",
        "next_from_path",
    )
    return with_next.select(
        "referrer",
        (F.least("to_path", "next_from_path") - F.col("from_path")).alias("paths"),
    )
