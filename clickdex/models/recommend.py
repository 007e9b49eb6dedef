"""Ad recommendations for each referrer, based on referrers with similar click behaviour.

A pair's expected click-through rate is the prediction of :mod:`clickdex.models.effects` times the ad's lift
within the referrer's segment. Segments are fitted to the residuals of the effects model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickdex.ads.attribution import PAIR_KEYS
from clickdex.models.effects import PairTable, fit_effects
from clickdex.operators.ordering import with_prefix_sums
from clickdex.operators.ranking import top_per_group
from clickdex.sources.scratch import materialize, release

_EFFECT_PRIOR_CLICKS = 3.0
_LIFT_PRIOR_CLICKS = 8.0


def recommend_ads(
    impressions: DataFrame, count: int = 5, segment_count: int = 4, iterations: int = 4
) -> DataFrame:
    """Return each referrer's top ``count`` ads by ``expected_share``, excluding ads already shown there.

    All referrers in a segment share one ad ranking. For a referrer that has shown ``n`` ads, the best
    new ones are therefore in its segment's top ``n + count``, so only those candidates are scored.
    """
    pairs = PairTable(impressions)
    effects = fit_effects(pairs, iterations=3, prior_clicks=_EFFECT_PRIOR_CLICKS)
    referrers = effects.referrers.select(
        "referrer", (pairs.clicked_share * F.col("effect")).alias("base_share")
    )
    ads = materialize(effects.ads.select("ad_id", "effect"))
    observed = materialize(
        pairs.rows.join(pairs.joinable(referrers, "referrer"), "referrer")
        .join(pairs.joinable(ads, "ad_id"), "ad_id")
        .select(
            *PAIR_KEYS,
            "clicked",
            (F.col("impressions") * F.col("base_share") * F.col("effect")).alias(
                "expected"
            ),
        )
    )
    members = _fit_segments(pairs, observed, segment_count, iterations)

    totals = _segment_totals(
        observed.join(pairs.joinable(members, "referrer"), "referrer"), segment_count
    )
    lifts = totals.select(
        "ad_id", F.posexplode("totals").alias("segment", "total")
    ).join(ads, "ad_id")
    score = F.col("effect") * _lift(F.col("total.clicked"), F.col("total.expected"))
    ad_scores = lifts.select(
        "segment", "ad_id", score.alias("appeal"), (-score).alias("descending")
    )
    ranked = with_prefix_sums(
        ad_scores, ["segment"], ["descending", "ad_id"], {"better_ads": F.lit(1)}
    )

    candidates = (
        members.join(referrers, "referrer")
        .withColumn(
            "better_ads",
            F.explode(F.sequence(F.lit(0), F.col("ads_shown") + (count - 1))),
        )
        .join(ranked, ["segment", "better_ads"])
        .join(observed, list(PAIR_KEYS), "left_anti")
    )
    expected_ctr = F.least(F.col("base_share") * F.col("appeal"), F.lit(1.0))
    top_ads = top_per_group(candidates, ["referrer"], ["better_ads"], count)
    return top_ads.select(
        "referrer", "place", "ad_id", expected_ctr.alias("expected_share")
    )


def _lift(clicked: Column, expected: Column) -> Column:
    return (_LIFT_PRIOR_CLICKS + clicked) / (_LIFT_PRIOR_CLICKS + expected)


def _segment_totals(assigned: DataFrame, segment_count: int) -> DataFrame:
    """Return a ``totals`` array per ad, with its observed and expected clicked impressions in each segment."""

    def sum_segment(segment: int, name: str) -> Column:
        return F.sum(
            F.when(F.col("segment") == segment, F.col(name)).otherwise(0)
        ).alias(name)

    totals = (
        F.struct(sum_segment(i, "clicked"), sum_segment(i, "expected"))
        for i in range(segment_count)
    )
    return assigned.groupBy("ad_id").agg(F.array(*totals).alias("totals"))


def _fit_segments(
    pairs: PairTable, observed: DataFrame, segment_count: int, iterations: int
) -> DataFrame:
    """Iteratively assign each referrer to the segment with the highest leave-one-out Poisson log-likelihood."""

    def log_likelihood(segment: int) -> Column:
        is_member = (F.col("segment") == segment).cast("int")
        lift = _lift(
            *(
                F.col("totals")[segment][name] - is_member * F.col(name)
                for name in ("clicked", "expected")
            )
        )
        return F.sum(F.col("clicked") * F.log(lift) - F.col("expected") * lift)

    segment_scores = F.array(
        *(
            F.struct(log_likelihood(i), F.lit(i).alias("no"))
            for i in range(segment_count)
        )
    )
    assigned = observed.withColumn(
        "segment", F.pmod(F.hash("referrer"), F.lit(segment_count))
    )
    members = None
    for _ in range(iterations):
        totals = pairs.joinable(_segment_totals(assigned, segment_count), "ad_id")
        previous_members = members
        members = materialize(
            assigned.join(totals, "ad_id")
            .groupBy("referrer")
            .agg(
                F.array_max(segment_scores)["no"].alias("segment"),
                F.count("*").alias("ads_shown"),
            )
        )
        assigned = observed.join(pairs.joinable(members, "referrer"), "referrer")
        if previous_members is not None:
            release(previous_members)
    return members
