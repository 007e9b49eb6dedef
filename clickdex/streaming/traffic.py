"""Streaming ad log jobs: event deduplication, hourly counts and frequency caps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.ads.records import parse_lines, timeliness
from clickdex.functions.clock import HOUR_MS, utc_date_from_millis, floor_div
from clickdex.operators.ranking import top_per_group
from clickdex.sources.store import Table, newest, summed
from clickdex.streaming.event_time import parse_with_event_time, with_watermark
from clickdex.streaming.job import StreamingJob, cached


class EventDeduplicator(StreamingJob):
    """Deduplicate on-time records into typed events. State is evicted once no duplicate can arrive on time.

    ``dropDuplicates`` would shuffle every duplicate of a line to one task, whereas an aggregation combines
    them map-side. An event is new when the first and last batch that contained it are the same.
    """

    output_mode = "update"

    EVENTS = Table(
        "events",
        "is_impression boolean, impression_id string, ts bigint, referrer string, ad_id string, user_id string",
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = with_watermark(
            parse_with_event_time(
                stream, ["impression_id", "referrer", "ad_id", "user_id"]
            )
        )
        # Referencing event_time prevents predicate pushdown past the watermark, so all rows still advance it.
        on_time_records = records.filter(
            F.when(F.col("on_time"), F.col("event_time")).isNotNull()
        )
        return on_time_records.select("event_time", *self.EVENTS.columns)

    def combine(self, df: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp, which Spark restores on replay.
        timestamped = df.withColumn("batch_time", F.current_timestamp())
        is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        return timestamped.groupBy(*df.columns).agg(is_new).filter("is_new")

    def process(self, batch: DataFrame, label: str) -> None:
        with self.store.commit(label) as commit:
            commit.write(self.EVENTS, batch)
        self.store.compact(self.EVENTS)

    def result(self) -> DataFrame:
        return self.store.read(self.EVENTS)


class HourlyTraffic(StreamingJob):
    """Count on-time impressions and clicks per ad and hour, and write all other lines to a quarantine table.

    Both tables are updated in one commit, so together they always account for every line. Counts are
    additive, so the job is stateless and independent of arrival order.
    """

    COUNTS = Table(
        "hourly_counts",
        "hour_start timestamp, ad_id string, impressions bigint, clicks bigint",
        keys=("hour_start", "ad_id"),
        fold=summed,
    )
    SET_ASIDE = Table(
        "set_aside",
        "log_file string, line_no bigint, received_at timestamp, raw_line string, reason string",
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = parse_lines(stream, ["ad_id", "ts"]).withColumn(
            "reason", timeliness()
        )
        return records.select(
            F.timestamp_millis(floor_div(F.col("ts"), HOUR_MS) * HOUR_MS).alias(
                "hour_start"
            ),
            "ad_id",
            "is_impression",
            F.when(
                F.col("reason") != "on_time", F.struct(*self.SET_ASIDE.columns)
            ).alias("aside"),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        is_impression = F.col("is_impression")
        counts = (
            batch.filter("aside IS NULL")
            .groupBy(*self.COUNTS.keys)
            .agg(
                F.count_if(is_impression).alias("impressions"),
                F.count_if(~is_impression).alias("clicks"),
            )
        )
        with cached(batch), self.store.commit(label) as commit:
            commit.write(self.COUNTS, counts)
            commit.write(
                self.SET_ASIDE, batch.filter("aside IS NOT NULL").select("aside.*")
            )
        self.store.compact(self.COUNTS, self.SET_ASIDE)

    def result(self) -> DataFrame:
        return self.store.read(self.COUNTS)

    def set_aside(self) -> DataFrame:
        """Return the lines quarantined as ``malformed``, ``untimed``, ``late`` or ``future``."""
        return self.store.read(self.SET_ASIDE)


class FrequencyCaps(StreamingJob):
    """Track users who were shown the same ad more than ``cap`` times in a UTC day, updating after every batch.

    Exposures are stored as table rows rather than per-user state, so a hot user is counted across many tasks.
    Days never expire, so a log may lag by any amount, and each batch reads only the days that it contains.
    """

    VIEWER = ("user_id", "ad_id", "event_day")
    EXPOSURES = Table(
        "exposures",
        "user_id string, ad_id string, event_day date, impression_id string, ts bigint",
        keys=("event_day", "user_id", "ad_id"),
    )
    EXCEEDED = Table(
        "exceeded",
        "user_id string, ad_id string, event_day date, impressions bigint, exceeded_ts bigint",
        keys=VIEWER,
        fold=newest,
    )

    def __init__(self, spark: SparkSession, path: str, cap: int = 3):
        super().__init__(spark, path)
        self.cap = cap

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = parse_with_event_time(
            stream, ["impression_id", "ad_id", "user_id"]
        ).filter("is_impression AND on_time")
        return (
            records.withColumn("event_day", utc_date_from_millis(F.col("ts")))
            .select(*self.EXPOSURES.columns)
            .dropna()
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with self.store.commit(label) as commit:
            new_exposures = commit.write(self.EXPOSURES, batch)
            prior_exposures = self.store.read(
                self.EXPOSURES, matching=new_exposures.select(*self.VIEWER).distinct()
            )
            commit.write(
                self.EXCEEDED,
                self._exceeded(new_exposures.unionByName(prior_exposures)),
            )
        self.store.compact(self.EXPOSURES, self.EXCEEDED)

    def result(self) -> DataFrame:
        return self.store.read(self.EXCEEDED)

    def _exceeded(self, exposures: DataFrame) -> DataFrame:
        deduplicated = exposures.groupBy(*self.VIEWER, "impression_id").agg(
            F.min("ts").alias("exceeded_ts")
        )
        counts = deduplicated.groupBy(*self.VIEWER).agg(
            F.count("exceeded_ts").alias("impressions")
        )
        earliest = top_per_group(
            deduplicated, self.VIEWER, ["exceeded_ts"], self.cap + 1
        )
        over_cap = counts.filter(F.col("impressions") > self.cap)
        return over_cap.join(
            earliest.filter(F.col("place") > self.cap), list(self.VIEWER)
        )
