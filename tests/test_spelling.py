"""Tests for spelling suggestions against a brute-force comparison of every word with every term."""

import itertools
import random

import pytest

from clickdex.corpus.suggest import spelling_suggestions
from clickdex.plans import searching
from tests.support.compare import collect_sorted_rows, select
from tests.support.tables import make_df


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def reference_suggestions(vocabulary, words, max_edits=2, top_n=3):
    rows = []
    for word in sorted(words):
        more_frequent_terms = (
            (term, doc_freq)
            for term, doc_freq in vocabulary.items()
            if doc_freq > vocabulary.get(word, 0)
        )
        scored = sorted(
            (edit_distance(word, term), -doc_freq, term)
            for term, doc_freq in more_frequent_terms
        )
        top_candidates = [
            candidate for candidate in scored if candidate[0] <= max_edits
        ][:top_n]
        rows += [
            (word, rank, term, edits, -neg_doc_freq)
            for rank, (edits, neg_doc_freq, term) in enumerate(top_candidates, 1)
        ]
    return rows


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_finds_all_suggestions_within_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    terms = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product("aé😀", repeat=length)
    ]
    vocabulary = {term: rng.randint(1, 9) for term in terms}
    words = {*terms[:14], *rng.sample(terms, 30), "z", "zz", "aèa😁a", "aaaaaaaa"}
    vocabulary_df = make_df(spark, vocabulary.items(), "term string, docs bigint")
    suggestions_df = spelling_suggestions(
        vocabulary_df, make_df(spark, zip(words), "term string"), max_edits, 2000
    )
    assert collect_sorted_rows(suggestions_df) == reference_suggestions(
        vocabulary, words, max_edits, 2000
    )


def test_suggestions_for_saved_searches_match_reference(spark, awkward_dir):
    vocabulary = dict(select(awkward_dir, "SELECT term, docs FROM vocabulary"))
    words = [
        word
        for (word,) in select(awkward_dir, "SELECT DISTINCT term FROM search_terms")
    ]
    assert collect_sorted_rows(
        searching.spelling_suggestions(spark, awkward_dir)
    ) == reference_suggestions(vocabulary, words)
