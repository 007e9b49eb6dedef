"""Tests for text models on the sample corpus and on synthetic documents with known topics."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from clickdex.corpus.index import build_postings
from clickdex.models import thesaurus, topics
from clickdex.models.clusters import BagsOfWords, cluster_documents
from clickdex.plans import inputs, subjects
from tests.support.compare import collect_sorted_rows, select
from tests.support.tables import make_corpus_df, make_df

TOPICS = "abc"
EDGE_CASE_TEXTS = {
    "odd-null": None,
    "odd-blank": " \n",
    "odd-alone": "😀 unheard-of",
    "odd-common": "the",
}


@pytest.fixture(scope="module")
def planted():
    """Return edge cases plus single-topic documents whose names start with their topic letter."""
    rng = random.Random(6)
    return {
        f"{topic}{i}": " ".join(
            rng.choice(["the", f"{topic}-{rng.randrange(30)}"]) for _ in range(80)
        )
        for topic in TOPICS
        for i in range(40)
    } | EDGE_CASE_TEXTS


def make_bags_of_words(spark, texts):
    return BagsOfWords(build_postings(make_corpus_df(spark, texts)))


def assert_topics_are_separated(labels):
    labels_by_topic = {
        topic: {label for doc, label in labels.items() if doc[0] == topic}
        for topic in TOPICS
    }
    assert all(len(topic_labels) == 1 for topic_labels in labels_by_topic.values())
    assert len(set().union(*labels_by_topic.values())) == len(TOPICS)


def test_clustering_recovers_known_topics(spark, planted):
    rows = collect_sorted_rows(
        cluster_documents(make_bags_of_words(spark, planted), cluster_count=3)
    )
    assert len(rows) == len(planted) - 2
    assert_topics_are_separated({doc: cluster_no for doc, _, cluster_no in rows})


def test_models_keep_all_documents_when_no_terms_are_informative(spark):
    bags = make_bags_of_words(spark, {"a": "x x", "b": "x"})
    assert collect_sorted_rows(cluster_documents(bags)) == [("a", 1, 1), ("b", 1, 1)]
    assert [
        row[:3]
        for row in collect_sorted_rows(topics.topic_mixtures(bags, topic_count=2))
    ] == [(doc, topic_no, 0.5) for doc in "ab" for topic_no in (1, 2)]


def test_clustering_recovers_topics_despite_frequent_noise_terms(spark):
    rng = random.Random(8)

    def make_text(topic):
        topic_terms = [f"{topic}-{term_id}" for term_id in rng.sample(range(30), 12)]
        return " ".join([*map(str, rng.sample(range(5000), 2300)), *topic_terms * 8])

    texts = {f"{topic}{i}": make_text(topic) for topic in TOPICS for i in range(40)}
    doc_freqs = Counter(term for text in texts.values() for term in set(text.split()))
    assert all(term.isdigit() for term, _ in doc_freqs.most_common(4096))
    rows = collect_sorted_rows(
        cluster_documents(make_bags_of_words(spark, texts), cluster_count=3)
    )
    assert_topics_are_separated({doc: cluster_no for doc, _, cluster_no in rows})


def test_intra_cluster_similarity_exceeds_corpus_average(spark, sample_dir):
    rows = collect_sorted_rows(subjects.document_clusters(spark, sample_dir))
    assert [row[:2] for row in rows] == select(
        sample_dir, "SELECT doc, count(*) FROM postings GROUP BY doc"
    )
    assert {row[2] for row in rows} <= set(range(1, 13))

    vectors = defaultdict(dict)
    frequencies_sql = "SELECT doc, term, postings.occurrences, docs FROM postings JOIN vocabulary USING (term)"
    for doc, term, term_freq, doc_freq in select(sample_dir, frequencies_sql):
        vectors[doc][term] = term_freq * math.log(len(rows) / doc_freq)

    def sum_pairwise_cosines(docs):
        vector_sum = Counter()
        for doc in docs:
            norm = math.hypot(*vectors[doc].values())
            vector_sum.update(
                {term: weight / norm for term, weight in vectors[doc].items()}
            )
        return sum(weight**2 for weight in vector_sum.values()) - len(docs)

    def compute_mean_cosine(groups):
        return sum(map(sum_pairwise_cosines, groups)) / sum(
            len(docs) * (len(docs) - 1) for docs in groups
        )

    clusters = [
        [doc for doc, _, assigned_cluster in rows if assigned_cluster == cluster_no]
        for cluster_no in range(1, 13)
    ]
    assert compute_mean_cosine(clusters) >= 2 * compute_mean_cosine([list(vectors)])


def test_topic_model_recovers_known_topics(spark, planted):
    rows = topics.topic_mixtures(
        make_bags_of_words(spark, planted), topic_count=3
    ).collect()
    weight_totals = Counter()
    for row in rows:
        weight_totals[row.doc] += row.weight
    assert weight_totals == pytest.approx(
        dict.fromkeys(planted.keys() - {"odd-null", "odd-blank"}, 1.0)
    )

    dominant_topics = {
        row.doc: row
        for row in rows
        if row.weight > 0.8 and row.doc not in EDGE_CASE_TEXTS
    }
    assert len(dominant_topics) == 120
    assert_topics_are_separated(
        {doc: row.topic_no for doc, row in dominant_topics.items()}
    )
    assert all(
        term[0] == doc[0]
        for doc, row in dominant_topics.items()
        for term in row.topic_terms
    )


def test_topic_terms_are_discriminative_on_sample_corpus(spark, sample_dir):
    rows = subjects.corpus_topics(spark, sample_dir).collect()
    doc_term_pairs = set(select(sample_dir, "SELECT doc, term FROM postings"))
    assert len(rows) == 12 * len({doc for doc, _ in doc_term_pairs})

    def compute_term_coverage(predicate):
        return statistics.fmean(
            (row.doc, term) in doc_term_pairs
            for row in rows
            if predicate(row)
            for term in row.topic_terms
        )

    assert compute_term_coverage(
        lambda row: row.weight > 0.5
    ) > 4 * compute_term_coverage(lambda row: row.weight < 0.1)


def test_sample_related_terms_are_exact_top_k_and_cover_saved_searches(
    spark, sample_dir
):
    vectors = defaultdict(dict)
    terms_by_context = defaultdict(list)
    neighbors = defaultdict(list)
    for term, context, weight in collect_sorted_rows(
        thesaurus.find_informative_contexts(inputs.files(spark, sample_dir))
    ):
        vectors[term][context] = weight
    for term, vector in vectors.items():
        norm = math.hypot(*vector.values())
        for context in vector:
            vector[context] /= norm
            terms_by_context[context].append(term)
    for row in subjects.related_terms(spark, sample_dir).collect():
        neighbors[row.term].append(row)

    match_count = expected_count = 0
    for term, vector in vectors.items():
        cosines = Counter()
        for context, weight in vector.items():
            cosines.update(
                {
                    other: weight * vectors[other][context]
                    for other in terms_by_context[context]
                    if other != term
                }
            )
        top_cosines = [cosine for _, cosine in cosines.most_common(5)]
        assert all(
            row.similarity == pytest.approx(cosines[row.related_term])
            for row in neighbors[term]
        )
        match_count = match_count + sum(
            row.similarity > top_cosines[-1] - 1e-9 for row in neighbors[term]
        )
        expected_count = expected_count + len(top_cosines)
    assert match_count == expected_count

    search_terms_sql = (
        "SELECT unnest(regexp_extract_all(query_text, '\\S+')) FROM saved_searches"
    )
    search_terms = select(
        sample_dir,
        f"SELECT term FROM vocabulary WHERE occurrences >= 10 AND term IN ({search_terms_sql})",
    )
    assert (
        statistics.fmean(
            bool(neighbors[search_term]) for (search_term,) in search_terms
        )
        >= 0.8
    )


@pytest.mark.parametrize("min_shared", [1, 2])
def test_related_terms_are_exact_when_large_contexts_are_bucketed(spark, min_shared):
    rng = random.Random(8)
    vectors = {f"twin{i}": {"c0": 2.0} for i in range(20)}
    for i in range(200):
        sampled_contexts = rng.choices(
            range(90), [1 / rank for rank in range(1, 91)], k=rng.randint(1, 6)
        )
        vectors[f"t{i}"] = {
            f"c{context}": rng.choice([1.5, rng.uniform(1, 6)])
            for context in sampled_contexts
        }

    expected = []
    for term, vector in vectors.items():
        candidates = []
        for related_term, related_vector in vectors.items():
            products = [
                vector[context] * related_vector[context]
                for context in vector.keys() & related_vector.keys()
            ]
            if related_term != term and len(products) >= min_shared:
                cosine = (
                    sum(products)
                    / math.hypot(*vector.values())
                    / math.hypot(*related_vector.values())
                )
                candidates.append((-round(cosine, 9), related_term, len(products)))
        expected += [
            (term, rank, *candidate[1:])
            for rank, candidate in enumerate(sorted(candidates)[:5], 1)
        ]

    rows = [
        (term, *entry) for term, vector in vectors.items() for entry in vector.items()
    ]
    contexts_df = make_df(spark, rows, "term string, context string, weight double")
    actual_df = thesaurus.related_terms(
        contexts_df, min_shared=min_shared, bucket_size=4
    )
    assert collect_sorted_rows(actual_df.drop("similarity")) == sorted(expected)


def test_terms_with_shared_contexts_are_related(spark):
    rng = random.Random(7)

    def make_sentence():
        context_id = rng.randrange(30)
        return f"the before{context_id} {rng.choice('xy')}{context_id} after{context_id} the"

    texts = {
        str(i): " ".join(make_sentence() for _ in range(30)) for i in range(40)
    } | EDGE_CASE_TEXTS
    rows = collect_sorted_rows(
        thesaurus.related_terms(
            thesaurus.find_informative_contexts(make_corpus_df(spark, texts))
        )
    )
    nearest = {
        term: related_term for term, rank, related_term, _, _ in rows if rank == 1
    }
    assert all(
        nearest[f"x{context_id}"] == f"y{context_id}"
        and nearest[f"y{context_id}"] == f"x{context_id}"
        for context_id in range(30)
    )
    assert all(
        term != related_term and 0 < similarity <= 1
        for term, _, related_term, similarity, _ in rows
    )


def test_related_terms_match_brute_force_reference(spark, planted):
    cooccurrences = Counter()
    for tokens in ((text or "").split() for text in planted.values()):
        for left, right in itertools.chain(
            zip(tokens, tokens[1:]), zip(tokens, tokens[2:])
        ):
            cooccurrences.update(
                [(left, right), (right, left)] if left != right else []
            )
    marginals = Counter(term for term, _ in cooccurrences.elements())
    vectors = defaultdict(dict)
    for (term, context), count in cooccurrences.items():
        lift = count * marginals.total() / marginals[term] / marginals[context]
        if count > 1 and lift >= 3:
            vectors[term][context] = math.log(lift)

    expected = {}
    for (term, left), (related_term, right) in itertools.permutations(
        vectors.items(), 2
    ):
        products = [
            left[context] * right[context] for context in left.keys() & right.keys()
        ]
        if len(products) >= 2:
            expected[term, related_term] = (
                sum(products) / math.hypot(*left.values()) / math.hypot(*right.values())
            )

    contexts_df = thesaurus.find_informative_contexts(make_corpus_df(spark, planted))
    actual = thesaurus.related_terms(contexts_df, count=1000, min_shared=2).collect()
    assert {
        (row.term, row.related_term): row.similarity for row in actual
    } == pytest.approx(expected)
    assert actual and all(row.term[0] == row.related_term[0] for row in actual)
