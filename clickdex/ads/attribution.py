"""Click-to-impression attribution.

Impressions and clicks share one records table, so the join is a single aggregation by impression id.
Map-side partial aggregation reduces even the most skewed id to one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.ads.records import valid_records, valid_clicks, valid_impressions
from clickdex.functions.clock import MINUTE_MS
from clickdex.operators.copies import count_copies, restore_copies
from clickdex.operators.joins import skew_aware_lookup
from clickdex.operators.timeline import as_of_join
from clickdex.sources.scratch import materialize
from clickdex.sources.store import Table, TableStore

ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS

# When impressions share an id, keep the maximum ordered by these fields. Nulls sort lowest.
TIEBREAK_FIELDS = ("referrer", "ad_id", "ts", "user_id", "device", "slot")
PAIR_KEYS = TIEBREAK_FIELDS[:2]

ATTRIBUTION = Table(
    "attribution",
    "impression_id string, referrer string, ad_id string, clicks bigint, has_impression boolean",
    replaced=True,
)


def _aggregate_by_impression_id(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute ``shown`` (the maximum impression struct, or null if none) and the ``clicks`` count per id."""
    is_impression = F.col("is_impression")
    return records.groupBy("impression_id").agg(
        F.max(F.when(is_impression, F.struct(*fields))).alias("shown"),
        F.count_if(~is_impression).alias("clicks"),
    )


def tiebreak_fields_through(last_field: str) -> tuple[str, ...]:
    """Return ``TIEBREAK_FIELDS`` up to and including ``last_field``."""
    return TIEBREAK_FIELDS[: TIEBREAK_FIELDS.index(last_field) + 1]


def attributed_pair_columns(impression: Column) -> list[Column]:
    """Extract the referrer and ad from an impression struct, using empty strings if the struct is null."""
    return [
        F.when(impression.isNull(), "").otherwise(impression[name]).alias(name)
        for name in PAIR_KEYS
    ]


def attribution_columns() -> list[Column | str]:
    """Build the ``ATTRIBUTION`` columns from ``impression_id``, ``shown`` and ``clicks``."""
    impression = F.col("shown")
    return [
        "impression_id",
        *attributed_pair_columns(impression),
        "clicks",
        impression.isNotNull().alias("has_impression"),
    ]


def attribute_clicks(records: DataFrame) -> DataFrame:
    """Return the full outer join of impressions and clicks, with one row per impression id.

    Duplicate clicks are all counted, and the ad id on a click is ignored. Any malformed records
    in the input are grouped under the empty id.
    """
    return _aggregate_by_impression_id(records, PAIR_KEYS).select(
        *attribution_columns()
    )


def union_as_records(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union already parsed impression and click tables into one records table."""
    return (
        impressions.withColumn("is_impression", F.lit(True))
        .unionByName(
            clicks.withColumn("is_impression", F.lit(False)), allowMissingColumns=True
        )
        .withColumn("malformed", F.lit(False))
    )


def save_attribution(attributed: DataFrame, path: str, label: str = "saved") -> None:
    """Save the attribution table atomically. Readers see the previous version until the write commits."""
    with TableStore(attributed.sparkSession, path).commit(label) as commit:
        commit.write(ATTRIBUTION, attributed)


def load_attribution(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest committed attribution table from ``path``."""
    store = TableStore(spark, path)
    if not store.current(ATTRIBUTION):
        raise FileNotFoundError(f"no complete per-impression table at {path}")
    return store.read(ATTRIBUTION)


def sample_by_impression_id(
    records: DataFrame, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction of impression ids deterministically by hash, keeping all of their records."""
    num_buckets = 1_000_000
    return records.filter(
        F.pmod(F.xxhash64(F.lit(seed), "impression_id"), F.lit(num_buckets))
        < share * num_buckets
    )


def resolve_impressions(
    records: DataFrame, through: str = TIEBREAK_FIELDS[-1]
) -> DataFrame:
    """Return one valid impression per id with its ``clicks`` count, excluding orphan clicks.

    Only the ``TIEBREAK_FIELDS`` up to and including ``through`` are shuffled and returned; later
    fields cannot affect their values.
    """
    per_id = _aggregate_by_impression_id(
        valid_records(records), tiebreak_fields_through(through)
    )
    return per_id.filter(F.col("shown").isNotNull()).select(
        "impression_id", "shown.*", "clicks"
    )


def resolve_impression_ids(records: DataFrame, through: str) -> DataFrame:
    """Return :func:`resolve_impressions` rows plus orphan click ids, distinguished by ``has_impression``."""
    per_id = _aggregate_by_impression_id(
        valid_records(records), tiebreak_fields_through(through)
    )
    return per_id.select(
        "impression_id",
        "shown.*",
        "clicks",
        F.col("shown").isNotNull().alias("has_impression"),
    )


def join_impression_fields(
    clicks: DataFrame, resolved_ids: DataFrame, *fields: str
) -> DataFrame:
    """Join ``has_impression``, ``clicks`` and ``fields`` onto click records.

    ``resolved_ids`` must be the materialized output of :func:`resolve_impression_ids`.
    """
    clicked_ids = resolved_ids.filter(F.col("clicks") > 0).select(
        "impression_id", "has_impression", "clicks", *fields
    )
    return skew_aware_lookup(clicks, clicked_ids, ["impression_id"], weight="clicks")


def clicks_per_impression(records: DataFrame) -> DataFrame:
    """Count valid clicks per impression id, including ids with no matching impression."""
    return (
        valid_clicks(records).groupBy("impression_id").agg(F.count("*").alias("clicks"))
    )


def dedupe_impressions(records: DataFrame) -> DataFrame:
    """Deduplicate to one referrer and ad per id, counting records (``copies``) and distinct pairs (``variants``)."""
    variants = (
        valid_impressions(records)
        .groupBy("impression_id", *PAIR_KEYS)
        .agg(F.count("*").alias("copies"))
    )
    per_id = variants.groupBy("impression_id").agg(
        F.max(F.struct(*PAIR_KEYS)).alias("shown"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
    )
    return per_id.select("impression_id", "shown.*", "copies", "variants")


def orphan_clicks(records: DataFrame) -> DataFrame:
    """Return clicked ids that have no impression, with click and user counts and first and last arrival times."""
    click_stats = (
        valid_clicks(records)
        .groupBy("impression_id")
        .agg(
            F.count("*").alias("clicks"),
            F.count_distinct("user_id").alias("user_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    impression_ids = valid_impressions(records).select("impression_id").distinct()
    return click_stats.join(impression_ids.hint("merge"), "impression_id", "left_anti")


def recover_orphans(
    records: DataFrame, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Match each orphan click to the same user's latest impression in the preceding ``window_ms``."""
    ids = materialize(resolve_impression_ids(records, through="user_id"))
    clicks = count_copies(
        valid_clicks(records).select("impression_id", "user_id", "ts")
    )
    orphans = materialize(
        join_impression_fields(clicks, ids)
        .filter(~F.col("has_impression"))
        .select(F.col("impression_id").alias("orphan_id"), "user_id", "ts", "copies")
    )
    candidates = ids.filter("has_impression").select(
        "user_id", "ts", F.col("impression_id").alias("matched_id"), *PAIR_KEYS
    )
    return restore_copies(
        as_of_join(orphans, candidates, "user_id", "ts", window_ms)
    ).withColumnRenamed("ts", "click_ts")


def click_ad_mismatches(records: DataFrame) -> DataFrame:
    """Count clicks whose ad id differs from their impression's, grouped by shown and clicked ad."""
    ids = materialize(
        resolve_impression_ids(records, through="ad_id").filter(F.col("clicks") > 0)
    )
    clicks = count_copies(
        valid_clicks(records)
        .select("impression_id", F.col("ad_id").alias("clicked_ad_id"))
        .dropna()
    )
    return (
        join_impression_fields(clicks, ids, "ad_id")
        .filter(
            F.col("has_impression") & ~F.col("ad_id").eqNullSafe(F.col("clicked_ad_id"))
        )
        .groupBy(F.col("ad_id").alias("shown_ad_id"), "clicked_ad_id")
        .agg(F.sum("copies").alias("clicks"), F.count("*").alias("impressions"))
    )
