"""Test suffix-based deduplication against a brute-force count of every byte window."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickdex.llm import queries, suffix_dedup
from clickdex.llm.suffix_dedup import (
    _sample_windows,
    _partition_by_range,
    _SuffixOrder,
    remove_spans,
    find_repeated_spans,
)
from clickdex.llm.suffix_sort import suffix_ranks
from tests.llm.support import collect_multiset, documents, random_text
from tests.support.compare import collect_sorted_rows


def reference_suffix_dedup(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[offset : offset + window_size])
        for _, data in texts
        for offset in range(len(data) - window_size + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window_size + 1):
            if counts[hash(data[offset : offset + window_size])] > 1:
                duplicate_mask[offset : offset + window_size] = True
        n_spans = np.count_nonzero(np.diff(duplicate_mask.astype(int), prepend=0) == 1)
        yield doc_id, n_spans, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()


def assert_matches_reference(spark, rows, window_size, **options):
    docs = documents(spark, rows, "spans", "kept_bytes")
    deduped_df = remove_spans(
        docs, find_repeated_spans(docs, window_size, **options)
    ).withColumn("spans", F.size("spans"))
    assert collect_multiset(deduped_df, "doc_id", "spans", "kept_bytes") == Counter(
        reference_suffix_dedup(rows, window_size)
    )


def shuffle_by_range(order, splitters, range_buckets, batches):
    """Simulate the range shuffle, yielding the input batches for each range of ``range_buckets`` buckets."""
    boundaries = np.array(
        splitters["sort_key"].to_pylist()[range_buckets - 1 :: range_buckets], "S244"
    )
    partitioned = pa.Table.from_batches(_partition_by_range(order, boundaries, batches))
    for range_id in range(len(boundaries) + 1):
        range_splitters = splitters[
            max(range_id * range_buckets - 2, 0) : (range_id + 1) * range_buckets
        ]
        splitter_batches = suffix_dedup._pack_splitters(
            range_splitters.append_column(
                "address", [[range_id] * len(range_splitters)]
            ).to_batches()
        )
        yield [
            *splitter_batches,
            *partitioned.filter(
                partitioned["address"].to_numpy() == range_id
            ).to_batches(),
        ]


def shuffle_by_bucket(order, range_batches):
    bucket_batches = list(suffix_dedup._partition_by_bucket(order, range_batches))
    return (
        pa.Table.from_batches(bucket_batches)
        .sort_by([("kind", "ascending"), ("address", "ascending")])
        .to_batches()
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    data=st.lists(st.sampled_from([b"\x00" * 9, b"\xff", b"a", b"ab" * 6])).map(
        b"".join
    ),
    depth=st.integers(8, 27),
)
def test_multikey_quicksort_ranks_match_builtin_sort(data, depth):
    suffixes = [
        data[offset : offset + depth] for offset in range(len(data) - depth + 1)
    ]
    ranks = suffix_ranks(np.frombuffer(data, np.uint8), np.arange(len(suffixes)), depth)
    assert ranks.tolist() == list(map(sorted(suffixes).index, suffixes))


def test_edge_cases_and_minimum_repeat_length_boundary(spark, many_tasks):
    shared = random_text("shared", 60)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "x" * 200),
            (4, "y" * 201),
            (5, "abc" * 50_000),
            (None, "é" * 300 + "😀"),
        ],
        *[
            (6, f"<{shared[:199]}>"),
            (7, f"[{shared[:199]}]"),
            (8, f"({shared[200:400]})"),
            (8, f"-{shared[200:400]}-"),
        ],
        *[(9, random_text(9, 40))] * 2,
        *[(10, random_text(10, 40) + "w" * 150), (11, "w" * 150 + random_text(11, 40))],
        (
            12,
            random_text(12, 20_000)
            + random_text("inner", 50)
            + random_text(13, 20_000)
            + random_text("inner", 50),
        ),
    ]
    assert_matches_reference(spark, rows, 200)


@pytest.mark.parametrize(
    ("size", "alphabet", "range_buckets"),
    [(13, "ab", 256), (8, "a\x00é", 1), (41, ("a" * 9, "ab" * 4, "c"), 7)],
)
def test_finds_repeats_across_bucket_boundaries(spark, size, alphabet, range_buckets):
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(50))))
        for doc_id in range(120)
    ]
    bucket_bytes = sum(len(text) for _, text in rows) // 60
    assert_matches_reference(
        spark, rows, size, bucket_bytes=bucket_bytes, range_buckets=range_buckets
    )


@pytest.mark.parametrize("lone", range(4))
def test_finds_duplicate_in_separate_batch_for_any_choice_of_splitters(lone):
    order = _SuffixOrder(200, 32)
    duplicate_ids = [None, 1, 2, 3]
    texts = [random_text("shared", 60)[:200]] * 4 + [random_text("unique", 60)[:202]]
    docs = pa.record_batch(
        {"doc_id": [*duplicate_ids, 4], "text_key": [7, 7, 7, 7, 8], "text": texts}
    )
    batches = [docs.filter(np.arange(5) != lone), docs.slice(lone, 1)]
    windows = pa.Table.from_batches(_sample_windows(order, 1, [docs])).sort_by(
        "sort_key"
    )
    for range_buckets, *splitter_mask in itertools.product(
        [1, 2, 8], *[[False, True]] * len(windows)
    ):
        actual = set()
        for range_batches in shuffle_by_range(
            order, windows.filter(splitter_mask), range_buckets, batches
        ):
            for spans in suffix_dedup._find_spans_in_range(
                order, shuffle_by_bucket(order, range_batches)
            ):
                actual |= {
                    (span["doc_id"], span["start"], span["end"])
                    for span in spans.to_pylist()
                }
        assert actual == {(doc_id, 0, 200) for doc_id in duplicate_ids}


def test_extra_buckets_do_not_increase_text_shuffle_and_are_sorted_separately(
    monkeypatch,
):
    order = _SuffixOrder(200, 32)
    texts = [random_text(seed, 500) for seed in range(300)]
    docs = pa.record_batch(
        {"doc_id": range(300), "text_key": range(300), "text": texts}
    )
    windows = pa.Table.from_batches(_sample_windows(order, 64, [docs])).sort_by(
        "sort_key"
    )

    def run_shuffle(n_buckets):
        splitters = windows.take(np.arange(1, n_buckets) * len(windows) // n_buckets)
        return list(shuffle_by_range(order, splitters, n_buckets // 8, [docs]))

    few_bucket_ranges = run_shuffle(8)
    many_bucket_ranges = run_shuffle(1024)
    assert [batches[1:] for batches in many_bucket_ranges] == [
        batches[1:] for batches in few_bucket_ranges
    ]
    bucket_sizes = []
    monkeypatch.setattr(
        suffix_dedup, "_repeats", lambda *args: bucket_sizes.append(len(args[-1])) or ()
    )
    list(
        suffix_dedup._find_spans_in_range(
            order, shuffle_by_bucket(order, many_bucket_ranges[3])
        )
    )
    assert len(bucket_sizes) == 128 and max(bucket_sizes) < sum(bucket_sizes) / 50


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short")]])
def test_empty_table_and_texts_shorter_than_window(spark, rows):
    assert_matches_reference(spark, rows, 200)


def test_sample_documents(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    expected = [
        (
            doc_id,
            n_bytes := len(texts[doc_id].encode()),
            n_bytes - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_spans, kept_bytes in reference_suffix_dedup(texts.items(), 200)
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == expected
