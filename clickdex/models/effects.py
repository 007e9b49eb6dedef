"""Multiplicative click-through rate (CTR) model: overall CTR times a referrer effect times an ad effect."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.ads.attribution import PAIR_KEYS
from clickdex.ads.rates import click_totals
from clickdex.functions.stats import safe_divide
from clickdex.operators.joins import broadcast_if_small, measure_key_table
from clickdex.sources.scratch import truncate_lineage, materialize

_ITERATIONS_PER_CHECKPOINT = 3


class PairTable:
    """Click totals per referrer and ad, materialized for reuse in iterative fits."""

    def __init__(self, impressions: DataFrame):
        totals = click_totals(impressions.dropna(subset=PAIR_KEYS), *PAIR_KEYS)
        self.rows = materialize(totals.select(*PAIR_KEYS, "impressions", "clicked"))
        self.clicked_share = self.rows.agg(
            safe_divide(F.sum("clicked"), F.sum("impressions"))
        ).first()[0]
        self._key_bytes = {
            key: measure_key_table(self.rows.select(key).distinct(), key)[1]
            for key in PAIR_KEYS
        }

    def joinable(self, df: DataFrame, join_key: str) -> DataFrame:
        """Broadcast ``df`` if small enough, assuming it has a few numeric values per ``referrer`` or ``ad_id``."""
        return broadcast_if_small(df, self._key_bytes[join_key])


@dataclass(frozen=True)
class Effects:
    """Fitted referrer and ad effects. Each table has its key, ``impressions``, ``clicked`` and ``effect``."""

    referrers: DataFrame
    ads: DataFrame

    def as_table(self) -> DataFrame:
        """Union the referrer and ad effects, with a ``side`` column to distinguish them."""
        referrers = self.referrers.select(F.lit("referrer").alias("side"), "*")
        return referrers.union(self.ads.select(F.lit("ad"), "*")).withColumnRenamed(
            "referrer", "name_text"
        )


def fit_effects(
    pairs: PairTable, iterations: int = 10, prior_clicks: float = 1.0
) -> Effects:
    """Fit referrer and ad effects alternately, each as observed over predicted clicks with the other held fixed.

    ``prior_clicks`` is added to the numerator and denominator, shrinking the effects of rare referrers and ads toward 1.
    """

    def update_effects(
        key: str, other_key: str, other_effects: DataFrame | None
    ) -> DataFrame:
        if other_effects is None:
            weighted = pairs.rows.withColumn("effect", F.lit(1.0))
        else:
            effect_lookup = pairs.joinable(
                other_effects.select(other_key, "effect"), other_key
            )
            weighted = pairs.rows.join(effect_lookup, other_key, "left")
        predicted = pairs.clicked_share * F.sum(F.col("impressions") * F.col("effect"))
        return weighted.groupBy(key).agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicked").alias("clicked"),
            ((prior_clicks + F.sum("clicked")) / (prior_clicks + predicted)).alias(
                "effect"
            ),
        )

    referrers = update_effects("referrer", "ad_id", None)
    for iteration in range(2, iterations + 1):
        referrers = update_effects(
            "referrer", "ad_id", update_effects("ad_id", "referrer", referrers)
        )
        if (iterations - iteration) % _ITERATIONS_PER_CHECKPOINT == 0:
            referrers = truncate_lineage(referrers)
    return Effects(referrers, update_effects("ad_id", "referrer", referrers))
