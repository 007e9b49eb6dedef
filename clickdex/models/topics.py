"""Topic modelling: topics as distributions over terms, and documents as mixtures of topics.

The model is probabilistic latent semantic analysis (Hofmann, 1999) with Dirichlet smoothing, fitted
by expectation maximization. It is initialized from the document clusters, which gives far cleaner topics
than the random initialization that MLlib's LDA requires. In each iteration, tasks compute their documents'
expected token counts per topic, and Spark sums those counts into a fixed-size matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickdex.models.clusters import BagsOfWords, fit_centroids, nearest_centroids
from clickdex.models.matrices import SparseDocumentBatch, aggregate_matrix
from clickdex.operators.ranking import top_per_group
from clickdex.sources.scratch import materialize

_TERM_PRIOR = 0.01
_TOPIC_PRIOR = 0.1
_STEPS_PER_DOCUMENT = 12


def topic_mixtures(
    bags: BagsOfWords,
    topic_count: int = 12,
    iterations: int = 4,
    terms_per_label: int = 8,
) -> DataFrame:
    """Return one row per document and ``topic_no``, with the topic's ``weight`` and its top ``topic_terms``.

    A document's weights sum to 1, and are uniform if all of its terms occur in every document.
    """
    shape = topic_count, bags.size
    topics = _topic_feature_probabilities(
        aggregate_matrix(
            bags.documents,
            shape,
            partial(_accumulate_cluster_counts, fit_centroids(bags, topic_count)),
        )
    )
    for _ in range(iterations):
        topics = _topic_feature_probabilities(
            aggregate_matrix(
                bags.documents, shape, partial(_accumulate_topic_counts, topics)
            )
        )

    def infer_mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in SparseDocumentBatch.of(batches):
            yield pa.record_batch(
                {
                    "doc": batch.docs["doc"],
                    "weights": _infer_document_topics(topics, batch)[0].T.tolist(),
                }
            )

    mixtures = materialize(
        bags.documents.mapInArrow(infer_mixtures, "doc string, weights array<double>")
    )
    # A partition has no more documents than postings, so its mixtures fit in the join's hash table.
    copartitioned_mixtures = mixtures.repartition(bags.tasks, "doc").hint(
        "shuffle_hash"
    )
    labels = _build_topic_labels(
        bags.postings.join(copartitioned_mixtures, "doc"), topic_count, terms_per_label
    )
    weights = mixtures.select("doc", F.posexplode("weights").alias("topic", "weight"))
    return weights.select(
        "doc",
        (F.col("topic") + 1).alias("topic_no"),
        "weight",
        F.get(labels, "topic").alias("topic_terms"),
    )


def _topic_feature_probabilities(token_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed probability of each feature (column) in each topic (row)."""
    return (token_counts + _TERM_PRIOR) / (token_counts + _TERM_PRIOR).sum(
        axis=1, keepdims=True
    )


def _accumulate_cluster_counts(
    centres: np.ndarray, totals: np.ndarray, bags: SparseDocumentBatch
) -> None:
    np.add.at(
        totals, (nearest_centroids(centres, bags)[bags.owner], bags.index), bags.tokens
    )


def _accumulate_topic_counts(
    topics: np.ndarray, totals: np.ndarray, bags: SparseDocumentBatch
) -> None:
    totals += [
        np.bincount(bags.index, row, topics.shape[1])
        for row in _infer_document_topics(topics, bags)[1]
    ]


def _infer_document_topics(
    topics: np.ndarray, bags: SparseDocumentBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return topic weights per document and expected token counts per entry, each with one row per topic.

    Each step needs only the summed counts, which take two matrix products. Per-entry counts are computed once, at the end.
    """
    weights = np.empty((len(bags.docs), len(topics)))
    expected_counts = np.zeros((len(bags.index), len(topics)))
    by_feature = np.ascontiguousarray(topics.T)
    for rows, entries, tokens in bags.padded(bags.tokens):
        likelihoods = by_feature.take(bags.index[entries], axis=0).astype(float)
        mixtures = np.ones((len(rows), 1, len(topics)))
        for _ in range(_STEPS_PER_DOCUMENT):
            previous_mixtures = mixtures
            scales = tokens[:, :, None] / (likelihoods @ mixtures.mT)
            mixtures = _TOPIC_PRIOR + previous_mixtures * (scales.mT @ likelihoods)
        weights[rows] = mixtures[:, 0] / mixtures.sum(axis=2)
        expected_counts[entries[tokens > 0]] = (
            likelihoods * previous_mixtures * scales
        )[tokens > 0]
    return weights.T, expected_counts.T


def _build_topic_labels(
    postings: DataFrame, topic_count: int, terms_per_label: int
) -> Column:
    """Return each topic's most distinctive terms, given postings joined with their document's topic ``weights``."""
    topic_tokens = F.array(
        *(
            F.sum(F.col("tokens") * F.col("weights")[topic])
            for topic in range(topic_count)
        )
    )
    terms = materialize(
        postings.filter(F.col("tokens") > 0)
        .groupBy("term")
        .agg(topic_tokens.alias("shares"))
    )
    totals = terms.agg(
        *(F.sum(F.col("shares")[topic]) for topic in range(topic_count))
    ).first()

    probs = [
        F.col("shares")[topic] / (total or 1.0) for topic, total in enumerate(totals)
    ]
    probs = terms.select(
        "term", (sum(probs) / topic_count).alias("mean"), F.posexplode(F.array(*probs))
    )
    kl_score = F.col("col") * F.log(F.col("col") / F.col("mean"))
    top_terms = top_per_group(
        probs.withColumn("telling", kl_score),
        ["pos"],
        [F.desc("telling"), "term"],
        terms_per_label,
    )
    top_terms = sorted(top_terms.select("pos", "place", "term").collect())
    labels = (
        [term for term_topic, _, term in top_terms if term_topic == topic]
        for topic in range(topic_count)
    )
    return F.array(*(F.lit(label).cast("array<string>") for label in labels))
