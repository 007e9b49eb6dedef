"""Test the click models against brute-force results or held-out data. All users and bots are synthetic."""

import itertools
import math
import random
import statistics
import zlib
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from clickdex.ads.fraud import invalid_click_scores
from clickdex.ads.records import parse_lines
from clickdex.models import click_model
from clickdex.models.effects import PairTable, fit_effects
from clickdex.models.recommend import recommend_ads
from clickdex.models.smoothing import fit_beta_prior
from clickdex.operators import joins
from clickdex.operators.graph import page_rank
from clickdex.plans import clicks, performance, visitors
from tests.support.compare import assert_same_result, collect_sorted_rows, select
from tests.support.tables import (
    HOUR,
    SECOND,
    START_MS,
    make_click_line,
    make_df,
    impression,
    make_log_df,
)

IMPRESSIONS_SCHEMA = "impression_id string, referrer string, ad_id string, ts bigint, device string, slot bigint, clicks bigint"


def area_under_curve(labels, scores):
    labels = pd.Series(labels)
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_referrer_rank(spark, data_dir):
    visits = select(
        data_dir,
        "SELECT user_id, ts, impression_id, referrer FROM kept WHERE (user_id || ts || referrer) IS NOT NULL",
    )
    edges = Counter(
        (a[3], b[3])
        for a, b in itertools.pairwise(visits)
        if a[0] == b[0] and a[3] != b[3]
    )
    out_degree = Counter(source for source, _ in edges.elements())
    nodes = {visit[3] for visit in visits}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    assert dict(
        collect_sorted_rows(visitors.referrer_rank(spark, data_dir))
    ) == pytest.approx(scores, rel=1e-9)


def test_referrer_and_ad_effects(spark, data_dir):
    rows = select(
        data_dir,
        "SELECT referrer, ad_id, clicks > 0 FROM kept WHERE (referrer || ad_id) IS NOT NULL",
    )
    global_ctr = statistics.fmean(row[2] for row in rows)
    effects = [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
    expected = {}
    for _, (side, name) in itertools.product(range(10), enumerate(["referrer", "ad"])):
        impressions, clicked, exposure = Counter(), Counter(), Counter()
        for row in rows:
            impressions[row[side]] += 1
            clicked[row[side]] += row[2]
            exposure[row[side]] += effects[1 - side][row[1 - side]]
        effects[side] = {
            key: (1 + clicked[key]) / (1 + global_ctr * exposure[key])
            for key in impressions
        }
        expected |= {
            (name, key, impressions[key], clicked[key]): effects[side][key]
            for key in impressions
        }

    fitted = collect_sorted_rows(performance.referrer_ad_effects(spark, data_dir))
    assert len(fitted) == len(expected)
    assert {row[:4]: row[4] for row in fitted} == pytest.approx(expected, rel=1e-9)


def test_shuffle_and_broadcast_joins_fit_the_same_models(spark, monkeypatch):
    rng = random.Random(8)
    rows = [
        (rng.choice("abcdef"), rng.choice("abcdefgh"), rng.randrange(2))
        for _ in range(200)
    ]
    impressions = make_df(spark, rows, "referrer string, ad_id string, clicks bigint")
    edges = (
        impressions.groupBy("referrer", "ad_id")
        .count()
        .toDF("source", "target", "weight")
    )

    def fit_models():
        ranks = page_rank(
            make_df(spark, zip("abcdefgh"), "node string"), edges, iterations=2
        )
        return [ranks, fit_effects(PairTable(impressions), iterations=2).as_table()]

    broadcast_results = fit_models()
    monkeypatch.setattr(joins, "_ROW_OVERHEAD_BYTES", joins.BROADCAST_BYTES)
    for shuffled, expected in zip(fit_models(), broadcast_results):
        assert (
            "Broadcast" not in shuffled._jdf.queryExecution().executedPlan().toString()
        )
        assert_same_result(shuffled, expected)


def assert_best_prior(groups, alpha, beta):
    """Assert that the prior maximizes log-likelihood over a full-range grid and a finer grid near the fit."""
    group_counts = Counter(groups)

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(a, b):
        return sum(
            count * (log_beta(k + a, n - k + b) - log_beta(a, b))
            for (n, k), count in group_counts.items()
        )

    def make_grid(fitted):
        values = [10 ** (step / 10) for step in range(-20, 41)] + [
            fitted * 1.02**step for step in range(-8, 9)
        ]
        return [value for value in values if 0.01 <= value <= 10_000]

    assert 0.01 <= alpha <= 10_000 and 0.01 <= beta <= 10_000
    assert (
        log_likelihood(alpha, beta)
        >= max(log_likelihood(a, b) for a in make_grid(alpha) for b in make_grid(beta))
        - 0.01
    )


def test_smoothed_click_rate(spark, data_dir):
    rows = collect_sorted_rows(performance.smoothed_click_rate(spark, data_dir))
    assert [row[:4] for row in rows] == select(
        data_dir,
        "SELECT referrer, ad_id, count(*), count(*) FILTER (clicks > 0) FROM kept GROUP BY referrer, ad_id",
    )
    [(alpha, beta)] = {row[4:6] for row in rows}
    assert_best_prior([row[2:4] for row in rows], alpha, beta)
    assert [row[6] for row in rows] == pytest.approx(
        [(row[3] + alpha) / (row[2] + alpha + beta) for row in rows]
    )


@pytest.mark.parametrize(
    "groups",
    [
        [(9, 0)] * 5,
        [(4, 4)] * 5,
        [(50, 0), (50, 50)] * 9,
        [(1000, 100)] * 50,
        [(1, 0), (1, 1)],
        [(10**7, 10**6), (3, 2)],
    ],
)
def test_beta_prior_at_parameter_bounds(spark, groups):
    totals = make_df(
        spark,
        [(n, k, n - k) for n, k in groups],
        "impressions bigint, clicked bigint, unclicked bigint",
    )
    assert_best_prior(groups, *fit_beta_prior(totals))


def test_click_prediction_on_temporal_holdout(spark, sample_dir, tmp_path):
    rows = collect_sorted_rows(
        performance.click_prediction(spark, sample_dir, str(tmp_path / "model"))
    )
    held_out = select(
        sample_dir,
        "SELECT impression_id, clicks > 0 FROM kept WHERE event_day >= DATE '2025-03-24'",
    )
    assert [row[:2] for row in rows] == held_out
    _, labels, probabilities = zip(*rows)
    assert area_under_curve(labels, probabilities) >= 0.66
    assert 0.8 <= sum(probabilities) / sum(labels) <= 1.2

    unseen_rows = [
        ("1", None, None, 0, None, None, 0),
        ("2", "new", "new", 0, "new", 10**12, 0),
    ]
    unseen_df = make_df(spark, unseen_rows, IMPRESSIONS_SCHEMA)
    scored = click_model.score_impressions(
        PipelineModel.load(str(tmp_path / "model")), unseen_df
    )
    assert all(0.01 < row.probability < 0.5 for row in scored.collect())


def test_backtest_does_not_leak_future_clicks_into_training(spark, tmp_path):
    rows = [
        (str(number), "r", "a", number, "tv", 1, int(number >= 50 and number % 2))
        for number in range(100)
    ]
    scored = collect_sorted_rows(
        click_model.backtest(
            make_df(spark, rows, IMPRESSIONS_SCHEMA), 50, str(tmp_path / "model")
        )
    )
    [probability] = {row[2] for row in scored}
    assert len(scored) == 50
    assert 0 < probability < 0.1


def test_recommendations_recover_held_out_preferences(spark):
    rng = random.Random(2)

    def true_ctr(referrer, ad):
        return 0.3 if int(referrer) % 2 == int(ad) % 2 else 0.05

    seen_pairs = {
        (str(referrer), str(ad))
        for referrer in range(60)
        for ad in rng.sample(range(30), 18)
    }
    rows = [
        (*pair, int(rng.random() < true_ctr(*pair)))
        for pair in sorted(seen_pairs)
        for _ in range(30)
    ]
    rows += [
        (None, "1", 1),
        ("1", None, 1),
        *(("1001", str(ad), 0) for ad in range(30)),
    ]
    recs = collect_sorted_rows(
        recommend_ads(
            make_df(spark, rows, "referrer string, ad_id string, clicks bigint"),
            count=3,
        )
    )

    assert [row[:2] for row in recs] == sorted(
        (str(referrer), rank) for referrer in range(60) for rank in (1, 2, 3)
    )
    assert not seen_pairs & {(referrer, ad) for referrer, _, ad, _ in recs}
    assert (
        statistics.fmean(true_ctr(referrer, ad) for referrer, _, ad, _ in recs) > 0.28
    )
    assert (
        statistics.fmean(
            abs(ctr - true_ctr(referrer, ad)) for referrer, _, ad, ctr in recs
        )
        < 0.06
    )


def test_recommendations_match_or_beat_ad_ctr_baseline_on_held_out_pairs(
    spark, sample_dir
):
    query = "SELECT referrer, ad_id, clicks FROM kept WHERE referrer IS NOT NULL AND ad_id IS NOT NULL"
    train_rows = []
    held_out = defaultdict(lambda: defaultdict(list))
    labels_by_ad = defaultdict(list)
    for referrer, ad, count in select(str(Path(sample_dir).with_name("sf0.1")), query):
        if zlib.crc32(f"{referrer} {ad}".encode()) % 3:
            train_rows.append((referrer, ad, count))
            labels_by_ad[ad].append(count > 0)
        else:
            held_out[referrer][ad].append(count > 0)
    ranked = recommend_ads(
        make_df(spark, train_rows, "referrer string, ad_id string, clicks bigint"),
        count=len(labels_by_ad),
    )
    test_pairs = make_df(
        spark,
        [(site, ad) for site in held_out for ad in held_out[site]],
        "referrer string, ad_id string",
    )
    ranks = {
        (referrer, ad): rank
        for referrer, ad, rank, _ in ranked.join(
            test_pairs, test_pairs.columns
        ).collect()
    }
    global_ctr = statistics.fmean(count > 0 for *_, count in train_rows)

    def top_quintile_ctr(rank_key):
        """Macro-average CTR over top-quintile pairs so that a few high-volume pairs do not dominate."""
        candidates = (
            (site, [ad for ad in ads if (site, ad) in ranks])
            for site, ads in held_out.items()
        )
        top_pairs = (
            (site, ad)
            for site, ads in candidates
            for ad in sorted(ads, key=partial(rank_key, site))[: len(ads) // 5]
        )
        return statistics.fmean(
            statistics.fmean(held_out[referrer][ad]) for referrer, ad in top_pairs
        )

    model_ctr = top_quintile_ctr(lambda referrer, ad: ranks[referrer, ad])
    baseline_ctr = top_quintile_ctr(lambda _, ad: -statistics.fmean(labels_by_ad[ad]))
    assert model_ctr >= baseline_ctr and model_ctr > 1.2 * global_ctr


def test_synthetic_bots_score_higher_than_humans(spark):
    rng = random.Random(4)
    lines = []

    def add_visit(impression_id, user, impression_ts, delays):
        lines.append(impression(impression_id, ts=impression_ts, userId=user))
        lines.extend(
            make_click_line(
                impression_id, ts=impression_ts + delay, userId=user, ip=f"ip-{user}"
            )
            for delay in delays
        )

    for number in range(200):
        delay = rng.randint(2, 90) * SECOND
        add_visit(
            f"p{number}",
            f"person{number % 70}",
            START_MS + number * HOUR,
            [delay, delay + 200][: rng.randint(1, 2)],
        )
    for number in range(20):
        add_visit(f"a{number}", "bot-burst", START_MS + number * SECOND, [5 * SECOND])
        add_visit(f"b{number}", "bot-fast", START_MS + number * HOUR, [30])
    add_visit("c", "bot-repeat", START_MS, [number * HOUR for number in range(1, 21)])

    rows = invalid_click_scores(parse_lines(make_log_df(spark, lines))).collect()
    assert all((row.score > 0.5) == row.user_id.startswith("bot") for row in rows)
    assert {(row.user_id, row.reasons[0]) for row in rows if row.reasons} == {
        ("bot-burst", "user_burst"),
        ("bot-fast", "too_fast"),
        ("bot-repeat", "repeated_impression"),
    }


def test_every_click_gets_one_score(spark, data_dir):
    rows = collect_sorted_rows(clicks.invalid_click_scores(spark, data_dir))
    assert [row[:6] for row in rows] == select(
        data_dir,
        "SELECT log_file, line_no, impression_id, user_id, ip, ts FROM valid_clicks",
    )
    assert all(
        0 <= score <= 1 and bool(reasons) == (score > 0) for *_, score, reasons in rows
    )
