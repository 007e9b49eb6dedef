"""Test sketch-based estimates and sampling against exact results."""

import itertools
import math
from collections import Counter

from clickdex.ads.attribution import sample_by_impression_id
from clickdex.ads.sketches import ReachSummaries
from clickdex.corpus.sketches import FINGERPRINTS, frequent_phrases
from clickdex.functions.distinct import estimate_cardinality, hll_sketch
from clickdex.plans import clicks, indexing, logs, searching, subjects, visitors
from clickdex.sources.store import TableStore
from tests.support.compare import collect_sorted_rows, select
from tests.support.tables import START_MS, make_corpus_df


def assert_mostly_close(cases):
    """Assert that at least 99% of ``(estimate, exact, scale)`` cases are within tolerance.

    The tolerance is 5% of ``scale``, with a minimum of 2. No error may exceed three times the tolerance.
    """
    normalized_errors = [
        abs(estimate - exact) / max(0.05 * scale, 2) for estimate, exact, scale in cases
    ]
    assert max(normalized_errors) <= 3
    assert sum(error <= 1 for error in normalized_errors) >= 0.99 * len(
        normalized_errors
    )


def test_rolling_weekly_reach(spark, data_dir):
    estimates = collect_sorted_rows(visitors.approx_ad_reach(spark, data_dir))
    exact = select(
        data_dir,
        """
        SELECT DISTINCT ad_id, event_day, count(*) OVER (PARTITION BY ad_id, event_day),
          count(DISTINCT user_id) OVER (PARTITION BY ad_id ORDER BY event_day RANGE INTERVAL 6 DAY PRECEDING)
        FROM kept WHERE user_id IS NOT NULL AND ts IS NOT NULL
        """,
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert_mostly_close(
        (actual[3], expected[3], expected[3])
        for actual, expected in zip(estimates, exact)
    )


def test_high_cardinality_reach_sketches_merge_across_batches(spark, tmp_path):
    def make_users(start, end):
        return spark.range(start, end).selectExpr(
            "'ad' AS ad_id", f"{START_MS} AS ts", "string(id) AS user_id"
        )

    summaries = ReachSummaries(spark, str(tmp_path))
    summaries.add(make_users(0, 200_000), "first")
    summaries.add(make_users(100_000, 300_000), "second")
    summaries.add(make_users(100_000, 300_000), "second")
    [(_, _, impressions, reach)] = collect_sorted_rows(summaries.week_reach())
    assert impressions == 400_000
    assert_mostly_close([(reach, 300_000, 300_000)])


def test_distinct_estimates_are_independent_of_partitioning_and_duplicates(spark):
    values = spark.range(40_000).selectExpr("floor(log2(id + 1)) AS size", "id")
    layouts = [
        values.coalesce(1),
        values.repartition(2),
        values.repartition(9),
        values.union(values).repartition(30),
    ]
    estimates = [
        collect_sorted_rows(
            layout.groupBy("size").agg(estimate_cardinality(hll_sketch("id")))
        )
        for layout in layouts
    ]
    assert all(estimate == estimates[0] for estimate in estimates)


def test_audience_overlap(spark, data_dir):
    visits = select(
        data_dir,
        "SELECT referrer, user_id FROM kept WHERE referrer IS NOT NULL AND user_id IS NOT NULL",
    )
    top_referrers = sorted(
        referrer
        for referrer, _ in Counter(referrer for referrer, _ in visits).most_common(50)
    )
    users = {
        name: {user for referrer, user in visits if referrer == name}
        for name in top_referrers
    }

    estimates = collect_sorted_rows(visitors.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(
        itertools.combinations(top_referrers, 2)
    )
    assert all(0 <= overlap <= union for _, _, overlap, union in estimates)
    assert_mostly_close(
        (overlap, len(users[a] & users[b]), len(users[a] | users[b]))
        for a, b, overlap, _ in estimates
    )
    assert_mostly_close(
        (union, len(users[a] | users[b]), len(users[a] | users[b]))
        for a, b, _, union in estimates
    )


def test_arrival_lag(spark, data_dir):
    estimates = collect_sorted_rows(logs.approx_arrival_lag(spark, data_dir))
    exact = select(
        data_dir,
        """
        SELECT received_at::DATE, if(is_impression, 'impression', 'click'), count(*),
               list_sort(list(epoch_ms(received_at) - ts))
        FROM records WHERE ts IS NOT NULL GROUP BY ALL
        """,
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for estimate, (_, _, size, lags) in zip(estimates, exact):
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[3:]):
            min_rank = math.floor((quantile - 0.002) * size)
            max_rank = math.ceil((quantile + 0.002) * size) + 1
            assert lags[max(min_rank, 1) - 1] <= value <= lags[min(max_rank, size) - 1]


def test_sampling_keeps_all_records_for_a_sampled_id(spark, data_dir):
    sample = collect_sorted_rows(clicks.sampled_attribution(spark, data_dir))
    population = select(
        data_dir, "SELECT impression_id, referrer, ad_id, clicks FROM attributed"
    )
    assert set(sample) <= set(population)

    def count_by_group(rows):
        return Counter(
            group
            for _, referrer, _, n in rows
            for group in ("all", ("clicked", n > 0), ("on", referrer))
        )

    sample_counts = count_by_group(sample)
    assert all(
        abs(sample_counts[group] - n / 10) <= 1.5 * math.sqrt(n) + 3
        for group, n in count_by_group(population).items()
        if n >= 100
    )


def test_sampled_ids_are_stable_as_the_log_grows(spark):
    small_sample, large_sample = (
        sample_by_impression_id(
            spark.range(n).selectExpr("id", "string(id) impression_id"), 0.1
        )
        for n in (500, 2000)
    )
    assert (
        collect_sorted_rows(small_sample)
        == collect_sorted_rows(large_sample.filter("id < 500"))
        != []
    )


def test_vocabulary(spark, data_dir):
    estimates = collect_sorted_rows(indexing.approx_vocabulary(spark, data_dir))
    exact = select(
        data_dir,
        """
        SELECT array_to_string(string_split(file_path, '/')[:-2], '/') AS folder, count(*), count(DISTINCT term)
        FROM tokens GROUP BY ROLLUP (folder)
        """,
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert_mostly_close(
        (actual[2], expected[2], expected[2])
        for actual, expected in zip(estimates, exact)
    )


def assert_frequent_items(reported, exact, one_in):
    threshold = sum(exact.values()) / one_in
    assert {
        phrase for phrase, count in exact.items() if count >= threshold
    } <= reported.keys()
    assert all(exact[phrase] >= threshold / 2 for phrase in reported)
    assert all(
        abs(count - exact[phrase]) <= threshold / 2
        for phrase, count in reported.items()
    )


def test_frequent_phrases(spark, data_dir):
    exact = select(
        data_dir,
        """
        SELECT phrase, count(*) FROM (
          SELECT term || ' ' || lead(term) OVER text || ' ' || lead(term, 2) OVER text AS phrase
          FROM tokens WINDOW text AS (PARTITION BY file_path ORDER BY token_pos))
        WHERE phrase IS NOT NULL GROUP BY phrase
        """,
    )
    assert_frequent_items(
        dict(collect_sorted_rows(subjects.approx_frequent_phrases(spark, data_dir))),
        dict(exact),
        10_000,
    )


def test_frequent_phrases_when_sketches_exceed_capacity(spark):
    texts = {
        str(file): "a b c " * 12 + " ".join(f"{file}-{word}" for word in range(900))
        for file in range(20)
    }
    trigrams = (
        trigram
        for words in map(str.split, texts.values())
        for trigram in zip(words, words[1:], words[2:])
    )
    exact = Counter(map(" ".join, trigrams))
    reported = dict(
        collect_sorted_rows(frequent_phrases(make_corpus_df(spark, texts), one_in=100))
    )
    assert "a b c" in reported
    assert_frequent_items(reported, exact, 100)


def test_skip_filters_have_no_false_negatives_and_bounded_size(
    spark, data_dir, tmp_path
):
    candidates = collect_sorted_rows(
        searching.term_skip_filters(spark, data_dir, str(tmp_path))
    )
    tokens = select(data_dir, "SELECT file_path, list(term) FROM tokens GROUP BY ALL")
    file_terms = {path: set(terms) for path, terms in tokens}
    searches = select(
        data_dir, "SELECT search_id, words FROM searches WHERE len(words) > 0"
    )
    match_by_pair = {
        (search_id, path): file_terms[path].issuperset(words)
        for search_id, words in searches
        for path in file_terms
    }
    matching = {pair for pair, is_match in match_by_pair.items() if is_match}

    assert matching <= set(candidates) <= match_by_pair.keys()
    assert len(candidates) - len(matching) <= 5
    summaries = collect_sorted_rows(TableStore(spark, str(tmp_path)).read(FINGERPRINTS))
    assert all(
        len(fingerprints) <= len(file_terms.get(path, ()))
        for path, fingerprints in summaries
    )
