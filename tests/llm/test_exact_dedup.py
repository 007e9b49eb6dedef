"""Tests for exact deduplication, using a group-by on the full text as the reference."""

import time
from collections import Counter, defaultdict

import pytest

from clickdex.llm import queries
from clickdex.llm.exact_dedup import (
    Fingerprinter,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tests.llm.support import (
    collect_multiset,
    run_reference_query,
    documents,
    random_text,
)
from tests.support.compare import assert_same_result, collect_sorted_rows

LONG_TEXT = random_text(1, 30_000) + "é"
ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, "a"),
        (4, "a\x00"),
        (5, "A"),
        (6, "a"),
        (6, "a"),
        (6, "other"),
        (None, "a"),
    ],
    *[
        (None, "alone"),
        (7, LONG_TEXT),
        (8, LONG_TEXT),
        (9, LONG_TEXT[:-1] + "è"),
        (10, "twice"),
        (10, "twice"),
    ],
    *((doc_id, "copied very often") for doc_id in range(100, 500)),
]


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        text: (max(ids, key=lambda doc_id: (doc_id is not None, doc_id)), len(ids))
        for text, ids in groups.items()
    }


def expected_duplicate_flags(rows):
    groups = expected_groups(rows)
    return Counter(
        (doc_id, *groups[text or ""], doc_id == groups[text or ""][0])
        for doc_id, text in rows
    )


def test_marks_duplicates_in_edge_case_rows_and_large_group(spark, many_tasks):
    marked_df = mark_exact_duplicates(documents(spark, ROWS, "kept", "keep_id"))
    assert collect_multiset(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == expected_duplicate_flags(ROWS)


def test_keeps_exactly_one_row_per_text(spark):
    docs_df = documents(spark, ROWS, "kept")
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        (doc_id, text) for text, (doc_id, _) in expected_groups(ROWS).items()
    )


def test_duplicate_ids_do_not_degrade_performance(spark):
    def measure_runtime(doc_id_expr):
        start_time = time.monotonic()
        marked_df = mark_exact_duplicates(
            spark.range(200_000).selectExpr(
                f"{doc_id_expr} AS doc_id", "'one text' AS text"
            )
        )
        assert collect_sorted_rows(marked_df.groupBy("group_size").count()) == [
            (200_000, 200_000)
        ]
        return time.monotonic() - start_time

    assert 3 * measure_runtime("id") > measure_runtime("id % 2")


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rows = list(enumerate(["abcd", "abdc", "abcd", "bacd", "abdc"]))
    byte_sum_fingerprinter = Fingerprinter(chunk_bytes=2, bases=(1, 1))
    marked_df = mark_exact_duplicates(documents(spark, rows), byte_sum_fingerprinter)
    assert collect_multiset(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == expected_duplicate_flags(rows)


@pytest.mark.parametrize("chunk_bytes", [3, 1000])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    text = "ü😀 " + random_text(2, 20)
    fingerprinter = Fingerprinter(chunk_bytes)
    data, prime = text.encode(), fingerprinter.prime
    hashes = (
        sum(byte * base**i for i, byte in enumerate(data)) % prime
        for base in fingerprinter.bases
    )
    fingerprints_df = compute_fingerprints(
        documents(spark, [(1, text)] * 3), fingerprinter
    ).select("rows", "n_bytes", "hash_a", "hash_b")
    assert collect_sorted_rows(fingerprints_df) == [(3, len(data), *hashes)]


def test_handles_empty_input(spark):
    assert not collect_multiset(mark_exact_duplicates(documents(spark, [])), "keep_id")


def test_sample_documents_match_reference_query(spark, sample_dir):
    assert_same_result(
        queries.exact_copies(spark, sample_dir),
        run_reference_query(sample_dir, "exact_copies"),
    )
