"""Test line deduplication against Python and SQL reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from clickdex.llm import queries
from clickdex.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.support import collect_multiset, run_reference_query, documents
from tests.support.compare import assert_same_result


def reference_line_dedup(rows, min_documents, keep_first):
    occurrences = defaultdict(set)
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences[line.encode().strip().lower()].add(
                (-1 if doc_id is None else doc_id, position)
            )
    first_occurrences = {key: min(locations) for key, locations in occurrences.items()}
    frequent_lines = {
        key
        for key, locations in occurrences.items()
        if key and len({doc for doc, _ in locations}) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (key := line.encode().strip().lower()) not in frequent_lines
            or (
                keep_first
                and first_occurrences[key]
                == (-1 if doc_id is None else doc_id, position)
            )
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (10, False), (1000, True)]
)
def test_matches_reference_with_edge_cases_and_hot_key(
    spark, many_tasks, min_documents, keep_first
):
    rng = random.Random(3)
    lines = [
        "",
        " \t",
        "Hot",
        " hot\r",
        "HOT\x0b",
        "\xa0hot",
        "École",
        "école",
        "ÉCOLE",
        *map(str, range(400)),
    ]
    weights = [20] * 2 + [200] * 3 + [1] * 404
    rows = [
        (doc_id, "\n".join(rng.choices(lines, weights, k=rng.randrange(8))))
        for doc_id in range(1500)
    ]
    rows += [
        (None, "7\nhot\n"),
        (2000, None),
        (2001, "\n".join(map(str, range(300, 30_000)))),
        *[(2002, "again")] * 12,
    ]
    docs = documents(spark, rows, "n_lines", "keep_runs")
    deduped_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first)
    )
    assert collect_multiset(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == Counter(reference_line_dedup(rows, min_documents, keep_first))
    assert not any(
        operator in deduped_df._jdf.queryExecution().executedPlan().toString()
        for operator in ("Python", "MapIn")
    )


def test_bitmaps_are_run_length_encoded_and_distinguish_texts_with_same_id(spark):
    docs = documents(spark, [(1, "a\nb\na\na\nc\nd"), (1, "e\ne"), (2, "b")])
    runs = {
        row.n_lines: [tuple(run) for run in row.keep_runs]
        for row in build_keep_bitmaps(docs).collect()
    }
    assert runs == {6: [(0, 2), (4, 2)], 2: [(0, 1)], 1: []}


def test_bitmaps_from_empty_table_leave_rows_unchanged(spark):
    bitmaps = build_keep_bitmaps(documents(spark, []))
    assert collect_multiset(
        apply_bitmaps(documents(spark, [(1, "a\na")]), bitmaps), "text", "n_dropped"
    ) == {("a\na", 0): 1}


def test_sample_documents(spark, sample_dir):
    assert_same_result(
        queries.boilerplate_lines(spark, sample_dir),
        run_reference_query(sample_dir, "boilerplate_lines"),
    )
