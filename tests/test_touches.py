"""Tests for multi-touch attribution against a brute-force reference that enumerates every path."""

import random
from collections import Counter, defaultdict

from clickdex.ads.touches import touch_credits
from tests.support.compare import assert_same_result, collect_sorted_rows
from tests.support.tables import make_arrow_table, make_df

IMPRESSIONS_SCHEMA = "impression_id string, referrer string, user_id string, ad_id string, ts bigint, clicks bigint"
CREDITS_SCHEMA = "referrer string, first_touch bigint, last_touch bigint, assists bigint, shared_credit double"


def reference_attribution(rows, lookback):
    credits_by_referrer = defaultdict(Counter)
    for impression_id, referrer, user_id, ad_id, ts, _ in (
        row for row in rows if row[5]
    ):
        path = [referrer]
        if None not in (user_id, ad_id, ts):
            history = sorted(
                (row[4], *row[:2])
                for row in rows
                if row[2:4] == (user_id, ad_id) and row[4] is not None
            )
            path = [
                row[2]
                for row in history
                if row[0] >= ts - lookback and row[:2] <= (ts, impression_id)
            ]
        credits_by_referrer[path[0]]["first"] += 1
        credits_by_referrer[referrer]["last"] += 1
        for touch_referrer, touch_count in Counter(path).items():
            credits_by_referrer[touch_referrer].update(
                assists=touch_referrer != referrer, credit=touch_count / len(path)
            )
    return [
        (
            touch_referrer,
            totals["first"],
            totals["last"],
            int(totals["assists"]),
            totals["credit"],
        )
        for touch_referrer, totals in credits_by_referrer.items()
    ]


def test_overlapping_paths_with_ties_and_nulls(spark, many_tasks):
    rng = random.Random(2)
    column_values = (
        [None, *"abcdefgh"],
        [None, *"uuuuvwx"],
        [None, *"xxxy"],
        [None, *range(60)],
        [0, 0, 0, 2],
    )
    rows = [(str(i), *map(rng.choice, column_values)) for i in range(1500)]
    rows += [
        ("far", "off every path", "lone", "x", 0, 0),
        ("edge", "just on", "lone", "x", 1, 0),
    ]
    rows += [
        ("end", "a", "lone", "x", 8, 1),
        ("later", "off every path", "lone", "x", 8, 0),
    ]
    assert_same_result(
        touch_credits(make_df(spark, rows, IMPRESSIONS_SCHEMA), 7),
        make_arrow_table(reference_attribution(rows, 7), CREDITS_SCHEMA),
    )


def test_user_clicking_every_impression_does_not_cause_join_explosion(
    spark, many_tasks
):
    columns = (
        "string(id) AS impression_id",
        "if(id = 0, 'first', 'rest') AS referrer",
        "id AS ts",
        "1 AS clicks",
    )
    impressions_df = spark.range(200_000).selectExpr(
        *columns, "'u' AS user_id", "'a' AS ad_id"
    )
    first, rest = collect_sorted_rows(touch_credits(impressions_df))
    assert (first[:4], rest[:4]) == (
        ("first", 200_000, 1, 199_999),
        ("rest", 0, 199_999, 0),
    )
    assert (
        abs(first[4] - sum(1 / path_length for path_length in range(1, 200_001)))
        < 1e-9
        > abs(first[4] + rest[4] - 200_000)
    )
