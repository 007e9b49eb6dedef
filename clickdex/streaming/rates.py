"""Streaming click-rate table, derived from per-impression-id totals in Spark's state store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickdex.ads.attribution import PAIR_KEYS
from clickdex.ads.ledger import RATES, apply_rate_changes
from clickdex.ads.records import RATE_FIELDS, parse_lines
from clickdex.session import default_setting
from clickdex.sources.store import Table
from clickdex.streaming.job import StreamingJob, cached

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class LiveRates(StreamingJob):
    """Update the click-rate table after every batch, accepting arbitrarily late data.

    A streaming aggregation stores one fixed-width row per id. It combines map-side, and each batch fetches state
    only for its own ids. An id's contribution to its old (referrer, ad_id) pair is derived from its updated row and
    the batch's clicks, except when a greater pair arrives after two or more impressions. In that case the old pair
    is looked up in ``LEADS``, scanning only as far back as that id's first impression.
    """

    output_mode = "update"

    # History of each id's maximum pair, recorded in the batch in which the pair became the maximum.
    LEADS = Table(
        "leads",
        "batch_time bigint, impression_id string, pair struct<referrer: string, ad_id: string>",
        keys=("batch_time", "impression_id"),
    )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job. State is never evicted, so use RocksDB unless the session configures another provider."""
        with default_setting(
            streams[0].sparkSession, _STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ):
            return super().start(*streams, every=every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream, RATE_FIELDS).select("is_impression", *RATE_FIELDS)

    def combine(self, df: DataFrame) -> DataFrame:
        """Return the updated ``totals`` of each id in the batch, plus one row with null totals per new click."""
        clicks = df.filter(~F.col("is_impression")).select("impression_id")
        return _running_totals(df).unionByName(clicks, allowMissingColumns=True)

    def process(self, batch: DataFrame, label: str) -> None:
        changes = _compute_state_changes(batch)
        with cached(changes), self.store.commit(label) as commit:
            commit.write(
                self.LEADS,
                changes.filter("takes_lead").withColumnRenamed("new_pair", "pair"),
            )
            apply_rate_changes(commit, self._with_displaced_pairs(changes))
        self.store.compact(self.LEADS, RATES)

    def result(self) -> DataFrame:
        return self.store.read(RATES)

    def _with_displaced_pairs(self, changes: DataFrame) -> DataFrame:
        min_batch_time = changes.agg(F.min("unsettled_since")).first()[0]
        if min_batch_time is None:
            return changes
        unresolved = changes.dropna(subset="unsettled_since").drop("old_pair")
        pair_history = self.store.read(self.LEADS).filter(
            F.col("batch_time") >= min_batch_time
        )
        history_by_id = pair_history.join(
            unresolved, "impression_id", "left_semi"
        ).groupBy("impression_id")
        resolved = unresolved.join(
            history_by_id.agg(F.max("pair").alias("old_pair")), "impression_id"
        )
        return changes.filter(F.col("unsettled_since").isNull()).unionByName(resolved)


def _batch_time() -> Column:
    """Return the timestamp that identifies a batch. It need not be monotonic, and Spark restores it on replay."""
    return F.unix_micros(F.current_timestamp())


def _running_totals(records: DataFrame) -> DataFrame:
    """Aggregate a ``totals`` struct per id across all batches. Ties for ``greatest`` go to the earliest batch time."""
    is_impression = F.col("is_impression")
    pair = F.struct(*PAIR_KEYS).alias("pair")
    batch_time = F.col("batch_time")
    totals = {
        "clicks": F.count_if(~is_impression),
        "impressions": F.count_if(is_impression),
        "greatest": F.max(
            F.when(is_impression, F.struct(pair, (-batch_time).alias("earliness")))
        ),
        "least_pair": F.min(F.when(is_impression, pair)),
        "first_shown": F.min(F.when(is_impression, batch_time)),
        "last_shown": F.max(F.when(is_impression, batch_time)),
    }
    per_id = records.withColumn("batch_time", _batch_time()).groupBy("impression_id")
    updated = per_id.agg(
        *(expr.alias(name) for name, expr in totals.items())
    ).withColumn("batch_time", _batch_time())
    return updated.select(
        "impression_id", F.struct("batch_time", *totals).alias("totals")
    )


def _compute_state_changes(batch: DataFrame) -> DataFrame:
    """Return each id's pair and click count before and after a batch.

    A non-null ``unsettled_since`` means the old pair still has to be looked up in ``LEADS``.
    """
    per_id = batch.groupBy("impression_id").agg(
        F.max("totals").alias("totals"),
        F.count_if(F.col("totals").isNull()).alias("added_clicks"),
    )
    now = F.col("batch_time")
    old_clicks = F.col("clicks") - F.col("added_clicks")
    is_new_max = now.eqNullSafe(-F.col("greatest.earliness"))
    had_impression = (F.col("impressions") > 0) & (
        (F.col("first_shown") != now) | (F.col("last_shown") != now)
    )
    old_pair = F.when(is_new_max, F.col("least_pair")).otherwise(F.col("greatest.pair"))
    return per_id.select("impression_id", "added_clicks", "totals.*").select(
        "batch_time",
        "impression_id",
        is_new_max.alias("takes_lead"),
        F.when(had_impression, old_pair).alias("old_pair"),
        F.when(had_impression | (old_clicks > 0), old_clicks).alias("old_clicks"),
        F.col("greatest.pair").alias("new_pair"),
        F.col("clicks").alias("new_clicks"),
        F.when(
            had_impression & is_new_max & (F.col("impressions") > 2),
            F.col("first_shown"),
        ).alias("unsettled_since"),
    )
