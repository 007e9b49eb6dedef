"""Incremental click rate updates that avoid reprocessing earlier logs."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.ads.attribution import (
    ATTRIBUTION,
    PAIR_KEYS,
    attribute_clicks,
    attribution_columns,
    attributed_pair_columns,
)
from clickdex.ads.rates import rate_column
from clickdex.ads.records import RATE_FIELDS, parse_lines
from clickdex.functions.clock import utc_week_start
from clickdex.functions.distinct import checksum_agg
from clickdex.sources.scratch import materialize, release
from clickdex.sources.store import Commit, Table, TableStore, newest, summed


def _max_pair_where(condition: Column) -> Column:
    return F.max(F.when(condition, F.struct(*PAIR_KEYS)))


def _merge_attributions(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = parts.groupBy(*keys).agg(
        _max_pair_where(F.col("has_impression")).alias("shown"),
        F.sum("clicks").alias("clicks"),
    )
    return merged.select(*attribution_columns())


IMPRESSIONS = Table(
    "impressions", ATTRIBUTION.schema, keys=("impression_id",), fold=_merge_attributions
)
RATES = Table(
    "rates",
    "referrer string, ad_id string, clicks bigint, unclicked bigint, rate double",
    keys=PAIR_KEYS,
    fold=newest,
    live="clicks + unclicked > 0",
)


class RateLedger:
    """An incrementally maintained attribution table and the rate table derived from it.

    A load writes only the affected ids and (referrer, ad) pairs. When an id changes, its contribution to
    the old pair is retracted, so a late-arriving impression reassigns its clicks from the empty pair.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def merge(self, lines: DataFrame, label: str, note: str = "") -> None:
        """Merge raw log lines as one commit named ``label``. The caller must ensure they were not already merged."""
        with self.store.commit(label, note) as commit:
            incoming = commit.write(
                IMPRESSIONS, attribute_clicks(parse_lines(lines, RATE_FIELDS))
            )
            existing = self.store.parts(
                IMPRESSIONS, matching=incoming.select("impression_id")
            ).select(*incoming.columns)
            apply_rate_changes(commit, _attribution_changes(existing, incoming))
        self.store.compact(IMPRESSIONS, RATES)

    def merge_weeks(self, lines: DataFrame) -> None:
        """Merge one load per week of ``received_at`` in chronological order, labeled with its Monday's date.

        Fully merged weeks are skipped. For a partially merged week, only the later lines are merged.
        Raises ``ValueError`` if a week's previously merged lines have changed.
        """
        arrival = F.unix_micros("received_at")
        checksum = checksum_agg("log_file", "line_no", "received_at")
        weeks = lines.groupBy(utc_week_start("received_at")).agg(
            F.max(arrival), checksum
        )
        for monday, last_arrival, week_checksum in sorted(weeks.collect()):
            start = datetime.datetime.combine(
                monday, datetime.time(), datetime.timezone.utc
            )
            in_week = (F.col("received_at") >= start) & (
                F.col("received_at") < start + datetime.timedelta(weeks=1)
            )
            week_lines = lines.filter(in_week)
            note = f"{last_arrival} {week_checksum}"
            previous_note = self.store.note_of(monday.isoformat())
            if previous_note == note:
                continue
            if previous_note is not None:
                high_watermark, previous_checksum = previous_note.split()
                if (
                    week_lines.filter(arrival <= int(high_watermark))
                    .agg(checksum)
                    .first()[0]
                    != previous_checksum
                ):
                    raise ValueError(
                        f"the week of {monday} was merged with other lines than it has now"
                    )
                week_lines = week_lines.filter(arrival > int(high_watermark))
            self.merge(week_lines, monday.isoformat(), note)

    def impressions(self) -> DataFrame:
        """Return the attribution table merged across all loads."""
        return self.store.read(IMPRESSIONS)

    def rates(self) -> DataFrame:
        """Return the current rate of each pair with at least one impression id."""
        return self.store.read(RATES)

    def rate_changes(self) -> DataFrame:
        """Return the pairs changed by each ``load``, with their new values."""
        return self.store.history(RATES).withColumnRenamed("label", "load")


def apply_rate_changes(commit: Commit, changes: DataFrame) -> None:
    """Upsert the rates affected by ids changing from ``old_pair``/``old_clicks`` to ``new_pair``/``new_clicks``.

    A pair is null while the id has no impression, and ``old_clicks`` is null for a new id.
    """
    deltas = materialize(summed(_rate_deltas(changes), PAIR_KEYS))
    commit.write(
        RATES,
        _changed_rates(
            commit.store.read(RATES, matching=deltas.select(*PAIR_KEYS)), deltas
        ),
    )
    release(deltas)


def _attribution_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the pair and click count of each incoming id before and after the load."""
    is_existing = F.col("earlier")
    has_impression = F.col("has_impression")
    return (
        existing.withColumn("earlier", F.lit(True))
        .unionByName(incoming.withColumn("earlier", F.lit(False)))
        .groupBy("impression_id")
        .agg(
            _max_pair_where(has_impression & is_existing).alias("old_pair"),
            F.sum(F.when(is_existing, F.col("clicks"))).alias("old_clicks"),
            _max_pair_where(has_impression).alias("new_pair"),
            F.sum("clicks").alias("new_clicks"),
        )
    )


def _rate_deltas(changes: DataFrame) -> DataFrame:
    """Emit signed deltas that retract each id's counts from its old pair and add them to its new pair."""

    def build_delta(pair_col: str, clicks_col: str, sign: int) -> Column:
        return F.struct(
            *attributed_pair_columns(F.col(pair_col)),
            (F.col(clicks_col) * sign).alias("clicks"),
            ((F.col(clicks_col) == 0).cast("long") * sign).alias("unclicked"),
        )

    deltas = F.array(
        build_delta("old_pair", "old_clicks", -1),
        build_delta("new_pair", "new_clicks", 1),
    )
    return changes.select(F.inline(deltas)).dropna(subset="clicks")


def _changed_rates(rates: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated rate rows for pairs with a nonzero net delta."""

    def has_net_change(count_col: str) -> Column:
        return F.sum(F.when(F.col("is_correction"), F.col(count_col))) != 0

    return (
        deltas.withColumn("is_correction", F.lit(True))
        .unionByName(rates.drop("rate").withColumn("is_correction", F.lit(False)))
        .groupBy(*PAIR_KEYS)
        .agg(
            (has_net_change("clicks") | has_net_change("unclicked")).alias("changed"),
            F.sum("clicks").alias("clicks"),
            F.sum("unclicked").alias("unclicked"),
        )
        .filter("changed")
        .select(*PAIR_KEYS, "clicks", "unclicked", rate_column())
    )
