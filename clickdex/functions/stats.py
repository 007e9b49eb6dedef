"""Rates, confidence bounds and test statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def click_rate(clicks: Column, unclicked: Column) -> Column:
    """Compute the click-through rate as clicks divided by the sum of clicks and unclicked impressions.

    Repeat clicks count in both the numerator and the denominator, so the rate stays between 0 and 1.
    """
    return safe_divide(clicks, clicks + unclicked)


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, without continuity correction."""
    proportion = successes / trials
    margin = z * F.sqrt(
        proportion * (1 - proportion) / trials + z * z / (4.0 * trials * trials)
    )
    return (proportion + z * z / (2.0 * trials) - margin) / (1 + z * z / trials)


def two_proportion_z(
    successes: Column, trials: Column, base_successes: Column, base_trials: Column
) -> Column:
    """Return the pooled z statistic of a proportion against a baseline, or 0.0 if all outcomes are identical."""
    pooled = (successes + base_successes) / (trials + base_trials)
    standard_error = F.sqrt(pooled * (1 - pooled) * (1 / trials + 1 / base_trials))
    return safe_divide(
        successes / trials - base_successes / base_trials, standard_error
    )


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to nine decimal places so that floating-point noise does not break ties."""
    return F.round(score, 9)
