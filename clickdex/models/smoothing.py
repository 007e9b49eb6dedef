"""Empirical Bayes click-through rates: each referrer-ad pair is shrunk toward a beta prior fitted to all pairs."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.ads.attribution import PAIR_KEYS
from clickdex.ads.rates import click_totals
from clickdex.sources.scratch import materialize

PRIOR_RANGE = (0.01, 10_000.0)

_COUNTS = ("clicked", "unclicked", "impressions")


def smoothed_shares(impressions: DataFrame) -> DataFrame:
    """Return the posterior mean click-through rate per referrer and ad, along with the prior's parameters."""
    pairs = materialize(click_totals(impressions, *PAIR_KEYS))
    alpha, beta = fit_beta_prior(pairs)
    return pairs.select(
        *PAIR_KEYS,
        "impressions",
        "clicked",
        F.lit(alpha).alias("prior_alpha"),
        F.lit(beta).alias("prior_beta"),
        ((F.col("clicked") + alpha) / (F.col("impressions") + (alpha + beta))).alias(
            "smoothed_share"
        ),
    )


def fit_beta_prior(totals: DataFrame) -> tuple[float, float]:
    """Fit ``(alpha, beta)`` to grouped click totals by beta-binomial maximum likelihood, within ``PRIOR_RANGE``.

    The likelihood depends only on the histograms of clicked, unclicked and total impressions, so only
    those are collected to the driver. For ``n`` impressions, each has at most ``sqrt(2n) + 1`` rows.
    """
    histograms = (
        totals.unpivot([], _COUNTS, "kind", "value")
        .groupBy("kind", "value")
        .count()
        .toPandas()
    )
    clicked_hist, unclicked_hist, impressions_hist = (
        histograms.loc[histograms["kind"] == kind, ["value", "count"]]
        .sort_values("value")
        .to_numpy(dtype=float)
        for kind in _COUNTS
    )
    low, high = PRIOR_RANGE

    def fit_log_odds(strength: float) -> tuple[float, float]:
        """Return the optimal ``ln(alpha / beta)`` and its log-likelihood, which is unimodal for fixed ``alpha + beta``."""

        def log_likelihood(log_odds: np.ndarray) -> np.ndarray:
            alpha, beta = _split(strength, log_odds)
            return _sum_log_rising_factorials(
                clicked_hist, alpha
            ) + _sum_log_rising_factorials(unclicked_hist, beta)

        min_param = max(low, strength - high)
        max_log_odds = math.log((strength - min_param) / min_param)
        log_odds, value = _maximize(
            log_likelihood, -max_log_odds, max_log_odds, passes=6
        )
        return (
            log_odds,
            value
            - _sum_log_rising_factorials(impressions_hist, np.array([strength]))[0],
        )

    def profile_log_likelihood(log_strengths: np.ndarray) -> np.ndarray:
        return np.array(
            [fit_log_odds(strength)[1] for strength in np.exp(log_strengths)]
        )

    strength = math.exp(
        _maximize(
            profile_log_likelihood, math.log(2 * low), math.log(2 * high), passes=4
        )[0]
    )
    alpha, beta = np.clip(_split(strength, fit_log_odds(strength)[0]), low, high)
    return float(alpha), float(beta)


def _split(strength: float, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return strength / (1 + np.exp(-log_odds)), strength / (1 + np.exp(log_odds))


def _maximize(
    objective: Callable[[np.ndarray], np.ndarray], low: float, high: float, passes: int
) -> tuple[float, float]:
    """Return the argmax and maximum of ``objective`` by grid search, narrowing the range tenfold in each pass."""
    for _ in range(passes):
        grid = np.linspace(low, high, 21)
        values = objective(grid)
        best = int(np.argmax(values))
        low = grid[max(best - 1, 0)]
        high = grid[min(best + 1, len(grid) - 1)]
    return grid[best], values[best]


def _sum_log_rising_factorials(histogram: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each start, sum ``lgamma(start + value) - lgamma(start)`` over a histogram of values."""
    values, counts = histogram.T
    return (_log_gamma(starts[:, None] + values) - _log_gamma(starts[:, None])) @ counts


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 6`` where it is accurate to about 1e-9."""
    z = x + 6
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (
        (z - 0.5) * np.log(z)
        - z
        + 0.5 * math.log(2 * math.pi)
        + series
        - np.log(rising_factorial)
    )
