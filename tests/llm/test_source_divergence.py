"""Test the source divergence audit against a term-by-term reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from clickdex.llm import queries
from clickdex.llm.source_divergence import (
    ShareSmoothing,
    SourceProfiles,
    audit_sources,
    profile_sources,
    source_distances,
    top_distinctive_terms,
)
from tests.llm.support import run_reference_query, with_clashing_columns, words
from tests.support.compare import assert_same_result, collect_sorted_rows
from tests.support.tables import make_df


def make_corpus_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "lang string, source string, text string"),
        "term",
        "value",
        "docs",
    )


def reference_divergence(rows, min_documents, top):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [
            token.decode()
            for token in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        ]
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_shares(term_counts, vocabulary):
        smoothed_total = sum(term_counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 5) // smoothed_total
            for term in vocabulary
        }

    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_shares = compute_smoothed_shares(
            sum(sources.values(), Counter()), vocabulary
        )
        profiles = {
            source: compute_smoothed_shares(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, shares in profiles.items():
            distances = {
                other: sum(abs(shares[t] - other_shares[t]) for t in vocabulary)
                for other, other_shares in profiles.items()
                if other != source
            }
            terms = {
                t: shares[t] - lang_shares[t]
                for t in vocabulary
                if sources[source][t] and shares[t] > lang_shares[t]
            }
            for section, values, limit in (
                ("pair", distances, None),
                ("term", terms, top),
            ):
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, section, item, values[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )


def generate_skewed_rows(count):
    rng = random.Random(3)
    vocabulary = [*words(1, 150), "É", "é", "ｆ", "😀", "Zebra", "zEBRA"]
    weights = [1 / (1 + i % 40) for i in range(len(vocabulary))]
    texts = (
        rng.choice(" 7_[").join(rng.choices(vocabulary, weights, k=20))
        for _ in range(count)
    )
    return [
        (rng.choice("aab"), f"s{rng.choice([0, rng.randrange(12)])}", text)
        for text in texts
    ]


def test_matches_reference_with_edge_cases_and_skewed_sources(spark, many_tasks):
    rows = [
        *generate_skewed_rows(400),
        *[(None, None, "same words"), ("", "", "same thing"), (None, "x", "same same")]
        * 3,
        *[
            ("a", "silent", None),
            ("a", "mute", ""),
            ("rare", "x", "once"),
            ("rare", "y", None),
            ("lone", "x", "a a"),
        ],
        ("a", "long", " ".join(words(1, 150) * 4000)),
    ]
    assert collect_sorted_rows(
        audit_sources(make_corpus_df(spark, rows), 3, top=7)
    ) == sorted(reference_divergence(rows, 3, 7))


@pytest.mark.parametrize("top", [1, 50, 303])
def test_large_group_of_tied_terms_is_truncated_in_byte_order(spark, top):
    rows = [
        ("a", "x", " ".join(["😀", "ｆ", "é", *words(2, 301)])),
        ("a", "y", "other " * 9000),
    ]
    assert collect_sorted_rows(
        audit_sources(make_corpus_df(spark, rows), 1, top)
    ) == sorted(reference_divergence(rows, 1, top))


def test_terms_with_different_counts_and_equal_scores_are_ranked_together(spark):
    rows = [
        ("l", "x", "b " * 30 + "a " * 31 + "d " * 31 + "c " * 30),
        ("l", "y", "z " * 900),
    ]
    coarse_profiles = profile_sources(
        make_corpus_df(spark, rows), 1, ShareSmoothing(prior=0, scale=10)
    )
    ranked = collect_sorted_rows(
        top_distinctive_terms(coarse_profiles, top=3)
        .filter("source = 'x'")
        .select("rank", "term", "value")
    )
    assert ranked == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_distances_are_independent_of_tiling_and_sharding(spark):
    rows = [*generate_skewed_rows(150), ("a", "silent", None)]
    expected = sorted((*row[:2], *row[3:]) for row in reference_divergence(rows, 2, 0))
    assert (
        collect_sorted_rows(
            source_distances(
                profile_sources(make_corpus_df(spark, rows), 2), 2, shard_terms=30
            )
        )
        == expected
    )


def test_shares_stay_exact_when_scaled_counts_exceed_int64(spark):
    large_count = 7 * 10**12
    counts = [
        ("l", "x", "a", large_count, large_count + 1),
        ("l", "y", "a", 1, large_count + 1),
        ("l", "y", "b", 2, 2),
    ]
    source_stats = [
        ("l", "x", 1, large_count + 10, large_count + 13, 2, 2),
        ("l", "y", 2, 13, large_count + 13, 2, 2),
    ]
    stats_schema = (
        "terms bigint, mass bigint, lang_mass bigint, vocabulary bigint, sources bigint"
    )
    profiles = SourceProfiles(
        make_df(
            spark,
            counts,
            "lang string, source string, term string, count bigint, lang_count bigint",
        ),
        make_df(spark, source_stats, f"lang string, source string, {stats_schema}"),
        ShareSmoothing(),
    )
    assert collect_sorted_rows(top_distinctive_terms(profiles)) == [
        ("l", "y", "b", 538_461_538, 1)
    ]
    assert (
        collect_sorted_rows(source_distances(profiles).select("value"))
        == [(1_076_923_076,)] * 2
    )


def test_empty_table(spark):
    assert collect_sorted_rows(audit_sources(make_corpus_df(spark, []))) == []


def test_sample_documents(spark, sample_dir):
    assert_same_result(
        queries.source_audit(spark, sample_dir),
        run_reference_query(sample_dir, "source_audit"),
    )
