"""Test near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from clickdex.llm import queries
from clickdex.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from clickdex.llm.superminhash import compute_signatures
from tests.llm.support import (
    collect_multiset,
    run_reference_query,
    documents,
    random_text,
    words,
)
from tests.support.compare import assert_same_result

EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\x0bTWO "),
        (6, "one two three"),
    ],
    *[(7, "É"), (8, "é")],
    *[
        (9, "a a a a a a a"),
        (10, "a a a a a"),
        (11, "a a a a"),
        (12, "twice"),
        (12, "twice"),
        (None, "one two three"),
    ],
    *[
        (13, random_text(1, 30_000)),
        (14, random_text(1, 29_000)),
        (15, random_text(2, 24)),
        (16, random_text(2, 20)),
        (17, random_text(2, 16)),
    ],
]


def reference_near_dedup(rows, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, 1))
                if tokens
            }
        )
    components = [{index} for index in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        component_id = min(
            (rows[index][0] for index in component),
            key=lambda member_id: (member_id is not None, member_id),
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def generate_near_duplicates(seed, count, edit_counts, n_replacement_tokens):
    rng = random.Random(seed)
    for _ in range(count):
        tokens = words(seed, 104)
        for position in rng.sample(range(0, 104, 8), rng.choice(edit_counts)):
            tokens[position] = str(rng.randrange(n_replacement_tokens))
        yield " ".join(tokens[: rng.choice([104, 104, 104, 99, 93])])


def assert_matches_reference(spark, rows, config):
    marked_df = mark_near_duplicates(documents(spark, rows, "kept", "digest"), config)
    expected = Counter(reference_near_dedup(rows, round(100 * config.threshold)))
    assert (
        collect_multiset(marked_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_edge_cases_threshold_boundary_and_transitive_matches(spark):
    overlapping_texts = [
        " ".join(words("chain", 400)[start : start + 100]) for start in range(0, 300, 8)
    ]
    assert_matches_reference(
        spark,
        [*EDGE_CASE_ROWS, *enumerate([*overlapping_texts, *["the same"] * 300], 100)],
        SimilarityConfig(),
    )


def test_groups_split_across_tasks_preserve_connected_components(spark, many_tasks):
    mostly_similar = generate_near_duplicates(1, 90, [1, 1, 2, 3], 2)
    below_threshold = generate_near_duplicates(2, 60, [2], 10**9)
    boilerplate = (
        f"{random_text('passage', 80)} {random_text(seed, 14)}" for seed in range(50)
    )
    rows = list(
        enumerate(
            [
                *mostly_similar,
                *below_threshold,
                *generate_near_duplicates(3, 70, [2, 3], 1),
                *boilerplate,
            ]
        )
    )
    assert_matches_reference(spark, rows, SimilarityConfig(0.85, block_sets=2))


def test_keeps_exactly_one_row_per_component(spark):
    docs = documents(spark, EDGE_CASE_ROWS, "kept")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (None, 1, 2, 2, 3, 4, 7, 8, 9, 11, 12, 13, 15, 17)
    )


def test_empty_table(spark):
    assert_matches_reference(spark, [], SimilarityConfig())


@pytest.mark.parametrize(("third", "most_variance"), [(10, 0.6), (600, 1.1)])
def test_jaccard_estimates_are_unbiased_with_bounded_variance_relative_to_minhash(
    third, most_variance
):
    elements = np.random.default_rng(0).integers(
        2**64, size=(1000, 3 * third), dtype=np.uint64
    )
    offsets = np.arange(1001) * 2 * third
    left, right = (
        compute_signatures(subset.ravel(), offsets, 64)
        for subset in (elements[:, third:], elements[:, :-third])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.var() < most_variance * (1 / 3) * (2 / 3) / 64


def test_sample_documents(spark, sample_dir):
    assert_same_result(
        queries.near_copies(spark, sample_dir),
        run_reference_query(sample_dir, "near_copies"),
    )
