"""Streaming jobs that finalize results once the watermark passes: click attribution and click flood alerts.

Both start with a windowed aggregation in append mode. It combines duplicates map-side, spreads a
hot impression id or IP address over many state keys, and emits each window once, when it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickdex.ads.attribution import ATTRIBUTION_WINDOW_MS, PAIR_KEYS
from clickdex.ads.records import RATE_FIELDS
from clickdex.functions.clock import MINUTE_MS, floor_div
from clickdex.operators.timeline import number_runs
from clickdex.sources.store import Commit, Table
from clickdex.streaming.event_time import (
    WindowedJob,
    parse_with_event_time,
    with_watermark,
)
from clickdex.streaming.job import cached


class LiveAttribution(WindowedJob):
    """Attribute to each on-time impression the on-time clicks that follow within ``window_ms``.

    A stream-stream join would store a hot id's clicks under one state key and match each with every duplicate
    of the impression. Instead, each click is assigned to its own time window and the previous one, so a
    complete window contains all the clicks its impressions need and running sums can replace the join.
    """

    CLOSED = Table(
        "closed_impressions",
        "impression_id string, ts bigint, referrer string, ad_id string, clicks bigint, first_click_ts bigint",
    )

    def __init__(
        self, spark: SparkSession, path: str, window_ms: int = ATTRIBUTION_WINDOW_MS
    ):
        super().__init__(spark, path)
        self.window_ms = window_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_impression = F.col("is_impression")
        event_ms = F.col("event_ms")
        event_times = F.when(is_impression, F.array(event_ms)).otherwise(
            F.array(event_ms, event_ms - self.window_ms)
        )
        records = parse_with_event_time(stream, RATE_FIELDS).withColumn(
            "event_ms", F.explode(event_times)
        )
        pair_cols = (
            F.when(is_impression, F.col(name)).alias(name) for name in PAIR_KEYS
        )
        event = F.when(
            F.col("on_time"),
            F.struct("impression_id", "ts", "is_impression", *pair_cols),
        )
        return with_watermark(records, self.window_ms).select(
            "event_time", event.alias("event")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(
            F.window("event_time", f"{self.window_ms} milliseconds"), "event"
        ).count()

    def process(self, batch: DataFrame, label: str) -> None:
        events = batch.select(F.col("window.start").alias("period"), "event.*", "count")
        id_window = Window.partitionBy("impression_id", "period")
        is_click = ~F.col("is_impression")
        click_sum = F.sum(F.when(is_click, F.col("count")).otherwise(0))
        sum_to_end = click_sum.over(
            id_window.orderBy("ts").rangeBetween(
                Window.unboundedPreceding, self.window_ms
            )
        )
        sum_before = click_sum.over(
            id_window.orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
        )
        next_click = F.min(F.when(is_click, F.col("ts"))).over(
            id_window.orderBy(F.desc("ts"))
        )
        attributed = (
            events.withColumns(
                {
                    "clicks": sum_to_end - F.coalesce(sum_before, F.lit(0)),
                    "next_click": next_click,
                }
            )
            .filter("is_impression")
            .withColumn(
                "first_click_ts", F.when(F.col("clicks") > 0, F.col("next_click"))
            )
        )
        with self.store.commit(label) as commit:
            commit.write(self.CLOSED, attributed)
        self.store.compact(self.CLOSED)

    def result(self) -> DataFrame:
        return self.store.read(self.CLOSED)


class ClickFloodDetector(WindowedJob):
    """Alert on each run of at least ``min_clicks`` clicks from one IP address with gaps of at most ``max_gap_ms``.

    A session window would store all users of a run in a single state value, and a busy address's run may
    never end. Open runs are therefore stored in a table with one row per run and user.
    """

    ALERTS = Table(
        "alerts",
        "ip string, start_ts bigint, end_ts bigint, clicks bigint, user_count bigint",
    )
    OPEN_RUNS = Table(
        "open_runs",
        "ip string, start_ts bigint, end_ts bigint, user_id string, clicks bigint",
        replaced=True,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap_ms: int = MINUTE_MS,
        min_clicks: int = 5,
    ):
        super().__init__(spark, path)
        self.max_gap_ms = max_gap_ms
        self.min_clicks = min_clicks

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Keep all other rows, with a null ip and user_id, so that each batch can track event-time progress.
        is_valid_click = (
            F.col("on_time") & ~F.col("is_impression") & F.col("ip").isNotNull()
        )
        return with_watermark(parse_with_event_time(stream, ["ip", "user_id"])).select(
            "event_time",
            "ts",
            *(
                F.when(is_valid_click, F.col(name)).alias(name)
                for name in ("ip", "user_id")
            ),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(
            F.window("event_time", f"{self.max_gap_ms} milliseconds"), "ip", "user_id"
        ).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("clicks"),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(batch), self.store.commit(label) as commit:
            max_window_end = batch.agg(F.max(F.unix_millis("window.end"))).first()[0]
            if max_window_end is not None:
                self._advance(
                    batch.dropna(subset="ip").select(*self.OPEN_RUNS.columns),
                    max_window_end,
                    commit,
                )
        self.store.compact(self.ALERTS)

    def result(self) -> DataFrame:
        return self.store.read(self.ALERTS)

    def _advance(
        self, new_runs: DataFrame, max_window_end: int, commit: Commit
    ) -> None:
        """Extend the open runs and close those that no click at or after ``max_window_end`` can extend."""
        runs = self._join_up(new_runs.unionByName(self.store.read(self.OPEN_RUNS)))
        is_closed = F.col("end_ts") + self.max_gap_ms < max_window_end
        closed_runs = (
            runs.filter(is_closed)
            .groupBy("ip", "start_ts", "end_ts")
            .agg(
                F.sum("clicks").alias("clicks"), F.count("user_id").alias("user_count")
            )
        )
        with cached(runs):
            commit.write(
                self.ALERTS, closed_runs.filter(F.col("clicks") >= self.min_clicks)
            )
            commit.write(self.OPEN_RUNS, runs.filter(~is_closed))

    def _join_up(self, parts: DataFrame) -> DataFrame:
        """Merge partial runs into one row per run and user, with the start and end times of the full run."""
        parts = parts.withColumn(
            "period", floor_div(F.col("start_ts"), self.max_gap_ms)
        )
        spans = parts.groupBy("ip", "period").agg(
            F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
        )
        w = Window.partitionBy("ip", "run_no")
        runs = number_runs(spans, ["ip"], self.max_gap_ms).select(
            "ip",
            "period",
            F.min("start_ts").over(w).alias("start_ts"),
            F.max("end_ts").over(w).alias("end_ts"),
        )
        return (
            parts.drop("start_ts", "end_ts")
            .join(runs, ["ip", "period"])
            .groupBy("ip", "start_ts", "end_ts", "user_id")
            .agg(F.sum("clicks").alias("clicks"))
        )
