"""Tests for the generic operators against brute-force results, with groups that span many partitions."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickdex.functions.clock import floor_div
from clickdex.operators import joins, ordering, timeline
from clickdex.operators.copies import count_copies, restore_copies
from clickdex.operators.graph import connected_components, page_rank
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_df

pytestmark = pytest.mark.usefixtures("many_tasks")

EVENTS = "key string, at bigint, amount bigint"


@pytest.fixture(scope="module")
def events():
    """Return events with distinct, sorted timestamps per key. One hot key has half the rows, and one key is null."""
    rng = random.Random(3)
    rows_per_key = {
        None: 150,
        "": 1,
        "a": 40,
        "hot": 400,
        **{f"k{i}": 10 for i in range(20)},
    }
    return [
        (key, ts, rng.randint(-2, 5))
        for key, row_count in rows_per_key.items()
        for ts in sorted(rng.sample(range(-600, 600), row_count))
    ]


def groups(events):
    return [
        list(group)
        for _, group in itertools.groupby(events, key=lambda event: event[0])
    ]


def max_partition_rows(df):
    return max(
        Counter(
            row[-1] for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_floor_div_is_exact_for_negative_and_extreme_values(spark):
    values = [-(2**63), -11, -10, -1, 0, 9, 10, 2**63 - 1]
    df = make_df(spark, zip(values), "value bigint").withColumn(
        "period", floor_div(F.col("value"), 10)
    )
    assert collect_sorted_rows(df) == [(value, value // 10) for value in values]


def test_rows_are_numbered_without_gaps(spark, events):
    numbered_df = ordering.number_rows(
        make_df(spark, events, EVENTS), ["amount", "at", "key"], "number"
    )
    expected = enumerate(sorted((amount, ts) for _, ts, amount in events), 1)
    assert collect_sorted_rows(numbered_df.select("number", "amount", "at")) == [
        (number, *row) for number, row in expected
    ]


def test_prefix_sums_continue_across_partitions(spark, events):
    events_df = make_df(spark, events, EVENTS)
    sum_exprs = {"before": F.col("amount"), "rank": F.lit(1)}
    expected = Counter(
        (*event, sum(prior_event[2] for prior_event in group[:rank]), rank)
        for group in groups(events)
        for rank, event in enumerate(group)
    )
    assert (
        Counter(
            collect_sorted_rows(
                ordering.with_prefix_sums(events_df, ["key"], ["at"], sum_exprs)
            )
        )
        == expected
    )
    assert (
        Counter(
            collect_sorted_rows(
                ordering.with_prefix_sums_by_position(
                    events_df, ["key"], "at", sum_exprs, slice_positions=16
                )
            )
        )
        == expected
    )


def test_prefix_sums_distribute_hot_key_across_partitions(spark, events):
    summed_df = ordering.with_prefix_sums(
        make_df(spark, events, EVENTS), ["key"], ["at"], {"before": F.col("amount")}
    )
    assert max_partition_rows(summed_df) < len(events) / 5


def test_next_value_crosses_partitions_and_preserves_nulls(spark, events):
    events = [(key, ts, amount if amount > 1 else None) for key, ts, amount in events]
    result_df = ordering.with_next_value(
        make_df(spark, events, EVENTS), ["key"], ["at"], "amount", "next"
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        (*event, next_event and next_event[2])
        for group in groups(events)
        for event, next_event in zip(group, [*group[1:], None])
    )


@pytest.mark.parametrize("reach", [(0, 5), (-3, 3), (-7, 0)])
def test_sliding_sums_span_period_boundaries(spark, events, reach):
    summed_df = timeline.sliding_sum(
        make_df(spark, events, EVENTS), ["key"], "at", "amount", reach, "total"
    )
    assert Counter(collect_sorted_rows(summed_df)) == Counter(
        (
            *event,
            sum(
                amount
                for _, ts, amount in group
                if reach[0] <= ts - event[1] <= reach[1]
            ),
        )
        for group in groups(events)
        for event in group
    )


def test_long_interval_keeps_later_intervals_in_same_run(spark):
    intervals = [
        ("k", 0, 100),
        ("k", 5, 6),
        ("k", 110, 110),
        ("k", 121, 130),
        ("other", 500, 500),
    ]
    numbered_df = timeline.number_runs(
        make_df(spark, intervals, "key string, start_ts bigint, end_ts bigint"),
        ["key"],
        10,
    )
    assert [row[-1] for row in collect_sorted_rows(numbered_df)] == [1, 1, 1, 2, 1]


def test_as_of_join_picks_latest_match_and_breaks_ties_by_max_value(spark, events):
    probes = [(key, ts + amount) for key, ts, amount in events] * 2 + [
        ("hot", None),
        ("unknown", 0),
    ]
    candidates = events + [(key, ts, 9) for key, ts, _ in events[::5]]

    def find_expected_amount(key, probe_ts):
        if key is None or probe_ts is None:
            return None
        matches = [
            (ts, amount)
            for candidate_key, ts, amount in candidates
            if candidate_key == key and 0 <= probe_ts - ts <= 3
        ]
        return max(matches)[1] if matches else None

    joined_df = timeline.as_of_join(
        make_df(spark, probes, "key string, at bigint"),
        make_df(spark, candidates, EVENTS),
        "key",
        "at",
        tolerance=3,
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        (*probe, find_expected_amount(*probe)) for probe in probes
    )


@pytest.mark.parametrize("hot_keys", [1, 100])
def test_skew_aware_lookup_matches_left_join_and_distributes_hot_key(spark, hot_keys):
    rows_per_key = {"hot": 3000, None: 300, "cold": 5, "missing": 2}
    rows = [
        (key, i) for key, row_count in rows_per_key.items() for i in range(row_count)
    ]
    entries = {
        "hot": (3000, None),
        None: (300, "null key"),
        "cold": (5, "c"),
        "unused": (0, "u"),
    }
    lookup_df = make_df(
        spark,
        [(key, *entry) for key, entry in entries.items()],
        "key string, weight bigint, label string",
    )
    joined_df = joins.skew_aware_lookup(
        make_df(spark, rows, "key string, number bigint"),
        lookup_df,
        ["key"],
        "weight",
        hot_keys,
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        (*row, *entries.get(row[0], (None, None))) for row in rows
    )
    assert max_partition_rows(joined_df) < 1000


def test_table_is_broadcast_only_within_size_limit(spark):
    keys_df = make_df(spark, [("abc",), ("é",)], "key string")
    row_count, size = joins.measure_key_table(keys_df, "key")
    assert row_count == 2

    def get_join_plan(size_limit):
        joined_df = make_df(spark, [("abc",)], "key string").join(
            joins.broadcast_if_small(keys_df, size, size_limit), "key"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "Broadcast" in get_join_plan(size)
    assert "Broadcast" not in get_join_plan(size - 1)


def test_duplicates_are_restored_across_partitions(spark):
    rows = [("hot",)] * 2001 + [(None,)] * 20 + [("one",)]
    restored_df = restore_copies(
        count_copies(make_df(spark, rows, "key string")), step=20
    )
    assert Counter(collect_sorted_rows(restored_df)) == Counter(rows)
    assert max_partition_rows(restored_df) < 1000


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(60)]
    star = [("s", f"s{i}") for i in range(400)]
    edges_df = make_df(
        spark,
        [*chain, *star, ("x", "x"), ("y\0a", "y"), ("y", "y\0a")],
        "a string, b string",
    ).repartition(7)
    labels = collect_sorted_rows(connected_components(edges_df))
    assert len(labels) == 61 + 401 + 1 + 2
    assert len({component for _, component in labels}) == 4
    assert all(node[0] == component[0] for node, component in labels)


def test_page_rank_without_edges_is_uniform(spark):
    nodes_df = make_df(spark, [("a",), ("b",)], "node string")
    assert collect_sorted_rows(
        page_rank(
            nodes_df, make_df(spark, [], "source string, target string, weight bigint")
        )
    ) == [
        ("a", 0.5),
        ("b", 0.5),
    ]
