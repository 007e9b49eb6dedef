"""Sessionization, sliding-window sums and as-of joins over keyed events.

Timestamps are integers. Events are pre-aggregated by timestamp or by period (a fixed-width time bucket),
and each window covers one period or one key's list of periods. Work per task is therefore bounded by
the time range rather than the event count, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickdex.functions.clock import floor_div
from clickdex.operators.joins import skew_aware_lookup
from clickdex.sources.scratch import materialize

_PERIOD = "_period"
_WINDOWS_PER_PERIOD = 16


def number_runs(intervals: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Assign a ``run_no``, starting at 1 per key, to intervals defined by ``start_ts`` and ``end_ts``.

    An interval starts a new run if it begins more than ``max_gap`` after all earlier intervals have ended.
    Events within a period of length ``max_gap`` always share a run, so callers pre-aggregate each period
    into one interval.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    gap = F.col("start_ts") - F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(gap > max_gap, F.lit(True)).cast("long")
    run_no = F.sum("_opens_run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return intervals.withColumn("_opens_run", is_run_start).select(
        *intervals.columns, run_no.alias("run_no")
    )


def sliding_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    bounds: tuple[int, int],
    output_col: str,
) -> DataFrame:
    """Add the per-key sliding-window sum of ``value_col`` as ``output_col``.

    ``df`` must have one row per key and timestamp. ``bounds`` holds the window's inclusive offsets from
    ``time_col``, and that range must contain zero. Rows near a period boundary are replicated to the
    adjacent period. The sum is the difference of two cumulative sums, which takes linear time where
    a sliding frame would take quadratic time.
    """
    lower, upper = bounds
    period_width = _WINDOWS_PER_PERIOD * (upper - lower + 1)
    ts = F.col(time_col)
    replicated = df.withColumn(
        _PERIOD,
        F.explode(
            F.sequence(
                floor_div(ts - upper, period_width), floor_div(ts - lower, period_width)
            )
        ),
    )
    window = Window.partitionBy(*keys, _PERIOD).orderBy(time_col)

    def sum_up_to(offset: int) -> Column:
        return F.coalesce(
            F.sum(value_col).over(
                window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    summed = replicated.withColumn(output_col, sum_up_to(upper) - sum_up_to(lower - 1))
    return summed.filter(F.col(_PERIOD) == floor_div(ts, period_width)).drop(_PERIOD)


def as_of_join(
    probes: DataFrame, events: DataFrame, key: str, time_col: str, tolerance: int
) -> DataFrame:
    """Left-join each probe row to the latest event with the same key that occurred 0 to ``tolerance`` earlier.

    Timestamp ties resolve to the greatest event, comparing the remaining columns in order. Null keys and
    timestamps never match. To avoid a range join, events and probes are sorted together within each period,
    and each probe searches its own period and the previous one. ``probes`` is scanned more than once.
    """
    value_cols = [name for name in events.columns if name not in (key, time_col)]
    period = floor_div(F.col(time_col), tolerance + 1)

    probe_counts = probes.groupBy(key, time_col).agg(F.count("*").alias("_probes"))
    probes_by_period = probe_counts.withColumn(
        _PERIOD, F.explode(F.array(period, period - 1))
    )
    candidate_events = (
        events.withColumn(_PERIOD, period)
        .join(probes_by_period, [key, _PERIOD], "left_semi")
        .groupBy(key, _PERIOD, time_col)
        .agg(F.max(F.struct(time_col, *value_cols)).alias("_event"))
    )
    window = (
        Window.partitionBy(key, _PERIOD)
        .orderBy(time_col, F.col("_probes").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    event_within_tolerance = F.when(
        F.col(time_col) - F.col("_event")[time_col] <= tolerance, F.col("_event")
    )
    matches = (
        probes_by_period.unionByName(candidate_events, allowMissingColumns=True)
        .withColumn("_event", F.last("_event", ignorenulls=True).over(window))
        .filter(F.col("_probes").isNotNull())
        .groupBy(key, time_col, "_probes")
        .agg(F.max(event_within_tolerance).alias("_event"))
    )
    joined = skew_aware_lookup(
        probes, materialize(matches), [key, time_col], weight="_probes"
    )
    return joined.select(
        *probes.columns, *(F.col("_event")[name].alias(name) for name in value_cols)
    )
