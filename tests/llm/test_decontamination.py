"""Tests for decontamination, using synthetic benchmark items and a reference edit distance implementation."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickdex.llm import item_index, queries
from clickdex.llm.cgk import WordSequence
from clickdex.llm.decontamination import drop_contaminated, find_contamination
from clickdex.llm.item_index import ItemIndex, infix_distance
from clickdex.llm.words import tokenize_on_word_boundaries
from tests.llm.support import (
    collect_multiset,
    make_benchmark_df,
    documents,
    random_text,
    words,
)
from tests.support.compare import collect_sorted_rows


def hash_texts(texts):
    return tokenize_on_word_boundaries(pa.array(texts, pa.string()))


def build_item_index(items, max_edit_ratio=0.1):
    hashes, offsets = hash_texts(items)
    return ItemIndex(np.split(hashes, offsets[1:-1]), max_edit_ratio, 0.99)


def brute_force_matches(texts, items):
    """Yield (text index, item index, distance) for matches within 10% of the item's word count, using the full DP table."""
    word_ids = {}
    word_pattern = re.compile(r"[^\x00-/:-`{-\xbf\u2000-\u207f]+")

    def encode_words(text):
        return [
            word_ids.setdefault(word, len(word_ids))
            for word in word_pattern.findall(text.lower())
        ]

    texts, items = list(map(encode_words, texts)), list(map(encode_words, items))
    padding = [-1] * max(map(len, items))
    corpus = np.array(
        [word_id for text in texts for word_id in padding + text], np.int32
    )
    starts = np.cumsum([0, *(len(padding + text) for text in texts)])[:-1]
    positions = np.arange(len(corpus), dtype=np.int32)
    for item_idx, item in enumerate(items):
        row = np.zeros_like(corpus)
        for i, item_word_id in enumerate(item):
            row = np.minimum(
                row + 1, np.append(np.int32(i), row[:-1]) + (corpus != item_word_id)
            )
            row = np.minimum.accumulate(row - positions) + positions
        min_distances = np.minimum.reduceat(
            np.where(corpus < 0, len(item), row), starts
        )
        yield from (
            (text_idx, item_idx, min_distances[text_idx])
            for text_idx in np.flatnonzero(min_distances <= len(item) // 10)
        )


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, derandomize=True, database=None)
@given(
    pattern=st.text("abc", min_size=1, max_size=80), text=st.text("abcd", max_size=90)
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert infix_distance(list(pattern), list(text)) == reference_edit_distance(
        pattern, text
    )


def test_high_recall_at_edit_threshold_without_false_positives(spark):
    rng = random.Random(4)
    items = [
        words(seed, rng.choice([5, 8, 12, 19, 20, 33, 50, 70, 140]))
        for seed in range(60)
    ]
    rows, expected = [], set()
    for doc_id in range(900):
        item = items[doc_id % 60]
        edited_item = list(item)
        for _ in range(
            [0, len(item) // 10, len(item) // 10, len(item) // 10 + 1][doc_id // 60 % 4]
        ):
            position, (n_deleted, n_inserted) = rng.randrange(
                len(edited_item)
            ), rng.choice([(0, 1), (1, 0), (1, 1)])
            edited_item[position : position + n_deleted] = words(
                rng.random(), n_inserted
            )
        text = [
            *words(-doc_id - 1, doc_id % 7 * 5),
            *edited_item,
            *words("after", doc_id % 3),
        ]
        rows.append((doc_id, " ".join(text)))
        if (distance := reference_edit_distance(item, text)) <= len(item) // 10:
            expected.add((doc_id, doc_id % 60, distance))

    matches_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    actual = set(
        collect_sorted_rows(matches_df.select("doc_id", "item_id", "edit_distance"))
    )
    false_negatives = expected - actual
    assert actual <= expected and len(expected) < len(rows)
    assert all(distance for _, _, distance in false_negatives)
    assert len(false_negatives) <= 0.02 * sum(
        1 for _, _, distance in expected if distance
    )


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    question = "Which école lies north of the old river?"
    items = [
        (1, question),
        (1, question),
        (None, random_text("item", 30)),
        (2, None),
        (3, ""),
        (4, "the old river"),
    ]
    contaminated_rows = [
        (1, "WHICH ÉCOLE — lies\nnorth, of the “old” river!"),
        (None, question),
        (2, question),
        (2, question),
    ]
    contaminated_rows.append(
        (3, f"{random_text(1, 200_000)} {random_text('item', 30)}")
    )
    clean_rows = [
        (2, "the old river"),
        (4, None),
        (5, ""),
        (6, "Which école lies north"),
        (7, "of the old river"),
    ] * 2
    docs_df = documents(spark, contaminated_rows + clean_rows, "item_id")
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, items), min_item_words=4, block_bytes=150
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(clean_rows)


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # The questions and their edited variants are synthetic.
    items = [
        (1, "哪一所学校位于老河的北边？"),
        (2, "古い川の北にある学校はどれですか"),
        (3, "โรงเรียนใดอยู่ทางเหนือ"),
        (4, "𠮷野用GPU𩸽"),
    ]
    rows = [(item_id, f"前文{text}abc后文") for item_id, text in items]
    rows += [
        (5, "请问「哪一所学校」，位于老河的北边。"),
        (6, "请问哪一所学校位于小河的北边呢"),
        (7, "哪一所学校位于市中心"),
    ]
    matches_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    ).select("doc_id", "item_id", "edit_distance")
    assert collect_sorted_rows(matches_df) == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (4, 4, 0),
        (5, 1, 0),
        (6, 1, 1),
    ]


def test_short_items_match_within_proportional_edit_threshold(spark):
    short_items = [
        "Donaudampfschifffahrt",
        "Who wrote Hamlet?",
        "Explain mitochondrial oxidative phosphorylation",
        "7 * 23",
    ]
    items = list(enumerate([*short_items, "?" * 40]))
    rows = [
        (item_id, f"{random_text(1, 9)} {text} {random_text(2, 9)}")
        for item_id, text in items
    ]
    rows += [
        (8, short_items[0]),
        (9, "Explain mitochondrial oxidative stress"),
        (10, "Who wrote Faust?"),
    ]
    docs_df = documents(spark, rows)
    matches_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), max_edit_share=0.3
    ).drop("text_key")
    assert collect_sorted_rows(matches_df) == [
        (0, 0, 1, 0),
        (1, 1, 3, 0),
        (2, 2, 4, 0),
        (3, 3, 2, 0),
        (8, 0, 1, 0),
        (9, 2, 4, 1),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark, items)).select("doc_id")
    ) == [(4,), (9,), (10,)]


@pytest.mark.parametrize("length", [1, 2, 5, 10, 13, 20, 31, 70])
def test_finds_items_of_one_repeated_word(length):
    items = [f"{word} " * length for word in range(150)]
    edited_items = [
        " ".join("x" if position % 10 == 4 else str(word) for position in range(length))
        for word in range(150)
    ]
    texts = [*(f"a {item}b" for item in items), *edited_items, "35 " * 3000]
    assert set(build_item_index(items).search(*hash_texts(texts))) == set(
        brute_force_matches(texts, items)
    )


def test_shared_template_alone_does_not_generate_candidates():
    template = words("template", 18)
    rng = random.Random(5)
    items = [
        " ".join([*template, *words(seed, rng.randint(4, 20))]) for seed in range(1000)
    ]
    clean_texts = [" ".join([*template, *words(-seed, 30)]) for seed in range(1, 300)]
    index, (hashes, offsets) = build_item_index(items), hash_texts(clean_texts)
    # The hash tables use only 16 bits per word, so collisions produce a few candidate pairs.
    assert (
        index._proposals(WordSequence(hashes), offsets).shape[1]
        < len(clean_texts) * len(items) / 1000
    )

    leaks = [item.split() for item in items[:300]]
    for leak in leaks:
        for position in rng.sample(range(18, len(leak)), len(leak) // 10):
            leak[position] = "x"
    actual = set(index.search(*hash_texts([" ".join(leak) for leak in leaks])))
    assert actual == {(i, i, len(leak) // 10) for i, leak in enumerate(leaks)}


def test_partial_matches_are_pruned_before_computing_edit_distance(monkeypatch):
    index = build_item_index([random_text(seed, 60) for seed in range(20)])
    hashes, offsets = hash_texts(
        [f"{random_text(seed, 45)} {random_text('other', 30)}" for seed in range(20)]
    )
    monkeypatch.setattr(item_index, "infix_distance", None)
    assert index._proposals(WordSequence(hashes), offsets).shape[1] == 20 and not list(
        index.search(hashes, offsets)
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, random_text(1, 9))]), ([(1, random_text(1, 9))], [])]
)
def test_handles_empty_input(spark, rows, items):
    assert find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    ).isEmpty()


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    pairs = brute_force_matches(docs["text"], items["text"])
    expected = {
        (docs["doc_id"][doc_idx], items["item_id"][item_idx], distance)
        for doc_idx, item_idx, distance in pairs
    }
    actual = set(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir).drop("item_words")
        )
    )
    assert expected and actual <= expected and len(actual) >= 0.95 * len(expected)
    assert all(distance for _, _, distance in expected - actual)
