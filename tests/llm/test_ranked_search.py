"""Test signature-based search against brute-force BM25 scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickdex.llm import queries
from clickdex.llm.ranked_search import BM25Scorer, _QueryBlock, build_index, search
from clickdex.llm.signatures import LEVELS, SignatureBlock, encode_block
from clickdex.llm.terms import LETTERS_AND_DIGITS, TermCounts
from clickdex.llm.words import tokenize_as_single_token
from tests.llm.support import (
    make_benchmark_df,
    run_reference_query,
    documents,
    random_text,
    words,
)
from tests.support.compare import assert_same_result, collect_sorted_rows

VOCABULARY = [*words(1, 3000), "É", "é", "x1", "😀"]


def generate_texts(seed, count, max_words):
    rng = random.Random(seed)
    weights = [1 / (1 + rank) for rank in range(len(VOCABULARY))][::-1]
    return [
        " ".join(rng.choices(VOCABULARY, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


def terms_of(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(rows, items, top=10):
    docs = [(doc_id, terms) for doc_id, text in rows if (terms := terms_of(text))]
    n_docs = len(docs)
    n_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def score(query_terms, doc_terms):
        length_norm = 25 + 75 * doc_terms.total() * n_docs // n_terms
        shared_terms = query_terms.keys() & doc_terms.keys()
        return sum(
            query_terms[t]
            * idf[t]
            * (10**9 * doc_terms[t] // (1000 * doc_terms[t] + 8 * length_norm))
            for t in shared_terms
        )

    for item_id, query_terms in (
        (item_id, terms_of(text)) for item_id, text in set(items)
    ):
        top_hits = sorted(
            (-score(query_terms, terms), doc_id is not None, doc_id)
            for doc_id, terms in docs
        )[:top]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_hits, 1)
            if neg_score
        )


def test_matches_reference_with_edge_cases_ties_and_multiple_blocks(spark, many_tasks):
    long_text = random_text("long", 150_000)
    rows = [
        *enumerate(generate_texts(2, 500, 300)),
        *((1000 - i, "Copied, VERY often") for i in range(300)),
        *[(7, "twice_here")] * 2,
        *[(None, "copied very often"), (8, None), (9, ""), (10, "?!"), (11, long_text)],
    ]
    items = [
        *enumerate(generate_texts(3, 60, 40)),
        (-1, "often COPIED often"),
        *[(None, "twice")] * 2,
        (3, "here"),
    ]
    items += [(-2, None), (-3, ""), (-4, "unheardofword"), (-5, long_text[-30_000:])]
    index = build_index(
        documents(spark, rows, "score", "lot").repartition(5), block_bytes=60_000
    )
    hits = search(index, make_benchmark_df(spark, items), block_bytes=20_000)
    assert Counter(collect_sorted_rows(hits)) == Counter(
        brute_force_search(rows, items)
    )


def test_persisted_indexes_can_be_searched_together(spark, tmp_path):
    rows = list(enumerate(generate_texts(4, 90, 50)))
    items = list(enumerate(generate_texts(5, 9, 5)))
    for name, batch in (("old", rows[:50]), ("new", rows[50:])):
        build_index(documents(spark, batch), str(tmp_path / name))
    hits = search(
        spark.read.parquet(f"{tmp_path}/old", f"{tmp_path}/new"),
        make_benchmark_df(spark, items),
        top=3,
    )
    assert collect_sorted_rows(hits) == sorted(brute_force_search(rows, items, top=3))


def test_signatures_have_no_false_negatives_and_few_false_positives():
    docs = generate_texts(6, 200, 2000)
    row = encode_block(
        pa.array(range(200)), TermCounts.of(pa.array(docs), LETTERS_AND_DIGITS)
    )
    terms = pa.array(sorted({word.encode() for word in VOCABULARY[-300:]}))
    block = SignatureBlock(row, terms, tokenize_as_single_token(terms)[0])
    counts = np.array(
        [
            [doc_terms[term] for term in terms.to_pylist()]
            for doc_terms in map(terms_of, docs)
        ]
    ).T
    for level, matches in zip(
        LEVELS, block.weighted_sums(np.arange(len(terms)), np.eye(len(terms)))
    ):
        assert matches[counts >= level].all() and matches[counts < level].mean() < 0.02


def test_score_bounds_prune_most_documents_before_exact_scoring(spark, monkeypatch):
    rows = list(enumerate(generate_texts(7, 2000, 300)))
    items = generate_texts(8, 20, 30)
    index = build_index(documents(spark, rows))
    batch = pa.record_batch({"item_id": range(20), "text": items})
    query_block = _QueryBlock.of(
        batch,
        index,
        BM25Scorer(),
        2000,
        sum(terms_of(text).total() for _, text in rows),
        top=10,
    )

    lookup_sizes = []
    original_counts = SignatureBlock.counts
    monkeypatch.setattr(
        SignatureBlock,
        "counts",
        lambda *args: lookup_sizes.append(len(args[1])) or original_counts(*args),
    )
    hits = pa.Table.from_batches(
        query_block.scan(np.ones(20, np.int64), index.toArrow().to_batches())
    )
    expected = sorted(
        (item_id, doc_id, score)
        for item_id, _, doc_id, score in brute_force_search(rows, enumerate(items))
    )
    assert collect_sorted_rows(hits.drop_columns("item")) == expected
    assert sum(lookup_sizes) < 0.05 * 2000 * len(query_block.entries.rows)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_tables(spark, rows, items):
    assert (
        collect_sorted_rows(
            search(build_index(documents(spark, rows)), make_benchmark_df(spark, items))
        )
        == []
    )


def test_sample_documents(spark, sample_dir):
    expected = run_reference_query(sample_dir, "benchmark_neighbours")
    assert_same_result(queries.benchmark_neighbours(spark, sample_dir), expected)
