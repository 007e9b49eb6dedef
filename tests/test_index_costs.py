"""Check that the text jobs shuffle few rows and scale their task count with input size. All texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from clickdex.corpus import index, mining, stored
from clickdex.corpus.maintenance import FILE_POSTINGS, IncrementalIndex
from clickdex.models import thesaurus, topics
from clickdex.models.clusters import BagsOfWords
from clickdex.models.matrices import SparseDocumentBatch
from clickdex.operators import sizing
from clickdex.plans import indexing
from clickdex.streaming.texts import GrowingIndex, LiveDictionary
from tests.support.compare import collect_sorted_rows
from tests.support.costs import costs
from tests.support.tables import (
    START_MS,
    make_corpus_df,
    make_df,
    millis_to_datetime,
    write_tables,
)

TEXTS = {
    f"d{doc:02}": " ".join(f"w{word:03}" for word in [*range(100), 0])
    for doc in range(60)
}
POSTINGS = [
    (f"w{word:03}", doc, 1 + (word == 0)) for word in range(100) for doc in TEXTS
]
TASKS = 12


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size so that ``TEXTS`` and their postings each span ``TASKS`` tasks."""
    monkeypatch.setattr(sizing, "TASK_ROWS", len(POSTINGS) // TASKS)
    monkeypatch.setattr(
        sizing, "TASK_TEXT_BYTES", sum(map(len, TEXTS.values())) // TASKS
    )


def test_related_terms_do_not_shuffle_per_context_pairs(spark):
    terms = [f"t{number:03}" for number in range(600)]
    rows = [(term, f"c{context}", 1.0) for term in terms for context in range(70)]
    with costs(spark) as metrics:
        actual = collect_sorted_rows(
            thesaurus.related_terms(
                make_df(spark, rows, "term string, context string, weight double")
            )
        )
    neighbors = {
        term: [other for other in terms[:6] if other != term][:5] for term in terms
    }
    assert actual == [
        (term, *ranked_neighbor, pytest.approx(1), 70)
        for term in terms
        for ranked_neighbor in enumerate(neighbors[term], 1)
    ]
    assert metrics["shuffled"] < len(rows)


def test_postings_are_shuffled_only_for_duplicate_doc_names(spark):
    edge_cases = [
        ("n", "b a b"),
        ("n", "b"),
        (None, "a"),
        (None, "a"),
        ("null", None),
        ("blank", " \n"),
    ]
    with costs(spark) as metrics:
        actual = collect_sorted_rows(
            index.build_postings(
                make_df(
                    spark, [*TEXTS.items(), *edge_cases], "doc string, file_text string"
                )
            )
        )
    assert actual == [("a", None, 2), ("a", "n", 1), ("b", "n", 3), *POSTINGS]
    assert metrics["shuffled"] < len(POSTINGS) / 10


def test_index_sort_tasks_scale_with_input(spark, small_tasks, tmp_path):
    store = stored.IndexStore(spark, str(tmp_path))
    with costs(spark) as metrics:
        store.write_by_term(
            stored.POSTINGS, index.build_postings(make_corpus_df(spark, TEXTS))
        )
    assert collect_sorted_rows(store.read(stored.POSTINGS)) == POSTINGS
    assert metrics["tasks"] >= TASKS


def test_posting_list_partitions_scale_with_input(spark, small_tasks, tmp_path):
    posting_lists = indexing.posting_lists(
        spark, write_tables(tmp_path, documents=enumerate(TEXTS.values()))
    )
    doc_ids = list(range(len(TEXTS)))
    assert collect_sorted_rows(posting_lists) == [
        ("w000", sorted(doc_ids * 2), 120),
        *((f"w{word:03}", doc_ids, 60) for word in range(1, 100)),
    ]
    assert posting_lists.rdd.getNumPartitions() == TASKS


def test_incremental_index_build_and_update_tasks_scale_with_input(
    spark, small_tasks, tmp_path
):
    incremental_index = IncrementalIndex(spark, str(tmp_path))
    incremental_index.build(make_corpus_df(spark, TEXTS))
    assert len(incremental_index.store.read(FILE_POSTINGS).inputFiles()) > TASKS / 2
    changed = incremental_index.apply(
        make_df(
            spark,
            [(1, doc, "put", "w000", millis_to_datetime(START_MS)) for doc in TEXTS],
            "corpus_changes",
        )
    )
    assert collect_sorted_rows(changed) == [
        (*posting, posting[2] - 1) for posting in POSTINGS
    ]
    assert len(changed.inputFiles()) == TASKS


def test_live_dictionary_partitions_scale_with_input(spark, small_tasks, tmp_path):
    job = LiveDictionary(spark, str(tmp_path))
    job.seed(make_corpus_df(spark, TEXTS))
    assert collect_sorted_rows(job.result()) == [
        (f"w{word:03}", 60 if word else 120, 60) for word in range(100)
    ]
    assert job.index.postings().rdd.getNumPartitions() == TASKS


def test_positional_postings_avoid_shuffle_unless_paths_are_duplicated(spark):
    positions = index.positional_postings(
        make_corpus_df(spark, TEXTS | {"null": None, "blank": " "})
    )
    with costs(spark) as metrics:
        actual = collect_sorted_rows(positions)
    assert actual == [
        (term, doc, [int(term[1:]) + 1, 101][:count]) for term, doc, count in POSTINGS
    ]
    assert metrics["shuffled"] == 0
    duplicates_df = make_df(
        spark, [("p", "a b a"), ("p", "b a"), ("q", "a")], "corpus_files"
    )
    assert collect_sorted_rows(index.positional_postings(duplicates_df)) == [
        ("a", "p", [1, 2, 3]),
        ("a", "q", [1]),
        ("b", "p", [1, 2]),
    ]


def test_growing_index_write_and_merge_tasks_scale_with_input(
    spark, small_tasks, tmp_path
):
    job = GrowingIndex(spark, str(tmp_path))
    for directory in "ab":
        job.process(
            make_corpus_df(
                spark, {f"{directory}/{doc}": text for doc, text in TEXTS.items()}
            ),
            directory,
        )
    result = job.result()
    assert collect_sorted_rows(result) == [
        (term, doc, 2 * count, 2) for term, doc, count in POSTINGS
    ]
    assert len(result.inputFiles()) == result.rdd.getNumPartitions() == 2 * TASKS


def test_shard_sort_tasks_scale_with_input(spark, small_tasks, tmp_path):
    store = stored.IndexStore(spark, str(tmp_path))
    store.write_shards(
        index.build_postings(make_corpus_df(spark, TEXTS)), shard_count=2
    )
    shards = store.read(stored.SHARDS)
    assert collect_sorted_rows(shards.drop("shard_no")) == POSTINGS
    assert len(shards.inputFiles()) >= TASKS


def test_inverted_index_partitions_scale_with_input(spark, small_tasks):
    posting_lists = index.inverted_index(
        index.build_postings(make_corpus_df(spark, TEXTS))
    )
    assert [row[2] for row in collect_sorted_rows(posting_lists)] == [
        sorted([*TEXTS] * 2),
        *[[*TEXTS]] * 99,
    ]
    assert posting_lists.rdd.getNumPartitions() == TASKS


def test_report_sort_tasks_scale_with_input(spark, small_tasks):
    report = index.index_report(index.build_postings(make_corpus_df(spark, TEXTS)))
    actual = [
        (row.term, doc) for row in report.collect() for doc in row.postings_text.split()
    ]
    assert actual == [
        (term, doc) for term, doc, count in POSTINGS for _ in range(count)
    ]
    assert report.rdd.getNumPartitions() == TASKS


def test_related_documents_do_not_shuffle_pairs(spark):
    docs = {
        f"d{row:02}{column:02}": (row, column)
        for row in range(40)
        for column in range(40)
    }
    rows = [
        (term, doc)
        for doc, (row, column) in docs.items()
        for term in (f"row{row}", f"column{column}")
    ]
    with costs(spark) as metrics:
        actual = collect_sorted_rows(
            mining.related_documents(make_df(spark, rows, "term string, doc string"))
        )
    assert actual[:5] == [("d0000", rank, f"d00{rank:02}", 1) for rank in range(1, 6)]
    assert len(actual) == 5 * len(docs)
    assert metrics["shuffled"] < len(docs) * 78 / 2


@pytest.mark.parametrize("broadcast_bytes", [0, 500, 10**6])
def test_document_frequencies_are_independent_of_broadcast_limit(
    spark, broadcast_bytes
):
    rows = [
        (f"w{doc_freq:02}", f"d{doc:02}", doc_freq)
        for doc_freq in range(1, 20)
        for doc in range(doc_freq)
    ]
    postings = make_df(spark, rows, "term string, doc string")
    assert (
        collect_sorted_rows(index.with_document_frequency(postings, broadcast_bytes))
        == rows
    )


def test_bags_of_words_shuffle_postings_once(spark):
    with costs(spark) as metrics:
        bags = BagsOfWords(index.build_postings(make_corpus_df(spark, TEXTS)))
    assert collect_sorted_rows(bags.documents.select("doc", "term_count")) == [
        (doc, 100) for doc in TEXTS
    ]
    assert metrics["shuffled"] < 1.5 * len(POSTINGS)
    assert metrics["wrote"] < 1.5 * len(POSTINGS)


def test_topic_inference_matches_reference_with_bounded_memory():
    rng = np.random.default_rng(0)
    doc_indices = np.repeat(np.arange(256), rng.integers(1, 800, 256))
    features = rng.integers(0, 500, len(doc_indices))
    token_counts = rng.integers(0, 4, len(doc_indices)).astype(float)
    batch = SparseDocumentBatch(
        pa.record_batch({"doc": np.arange(256)}),
        doc_indices,
        features,
        token_counts,
        token_counts,
    )
    topic_term_probs = rng.dirichlet(np.ones(500), 12)
    mixtures = np.ones((12, 256))
    for _ in range(12):
        expected_counts = topic_term_probs[:, features] * mixtures[:, doc_indices]
        expected_counts *= token_counts / expected_counts.sum(axis=0)
        mixtures = 0.1 + batch.sum_by_doc(expected_counts)

    tracemalloc.start()
    actual = topics._infer_document_topics(topic_term_probs, batch)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(actual[0], mixtures / mixtures.sum(axis=0), rtol=1e-10)
    np.testing.assert_allclose(actual[1], expected_counts, rtol=1e-10)
    assert peak_bytes < 1.5 * expected_counts.nbytes
