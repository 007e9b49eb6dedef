"""Document clustering with spherical k-means on TF-IDF weights."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.corpus.index import with_document_frequency
from clickdex.models.matrices import SparseDocumentBatch, aggregate_matrix
from clickdex.operators.sizing import tasks_for_rows
from clickdex.sources.scratch import materialize

_SEEDS_PER_CLUSTER = 20


class BagsOfWords:
    """Documents as sparse vectors of ``size`` features. Every term is hashed to a feature, so no posting is dropped.

    Attributes:
        postings: one row per ``term`` and ``doc``, with the term's feature ``index``, its TF-IDF ``weight``, and
            ``tokens``: its occurrence count, downweighted if over a third of the documents contain the term.
        documents: one row per ``doc``, with its ``term_count`` and ``entries`` of ``index``, ``tokens`` and ``weight``.
        tasks: the number of partitions needed for each task's postings to fit in memory.
    """

    def __init__(self, postings: DataFrame, size: int = 2**15):
        self.size = size
        postings = materialize(postings)
        self.tasks = tasks_for_rows(postings)
        idf = F.log(postings.select("doc").distinct().count() / F.col("docs"))
        # Repartition once for all later per-document steps. Shuffle the raw counts, which compress better than weights.
        counts = with_document_frequency(postings).withColumn(
            "index", F.pmod(F.xxhash64("term"), F.lit(size))
        )
        self.postings = counts.repartition(self.tasks, "doc").select(
            "term",
            "doc",
            "index",
            (F.col("occurrences") * F.least(idf, F.lit(1.0))).alias("tokens"),
            (F.col("occurrences") * idf).alias("weight"),
        )
        sums = (F.sum(name).alias(name) for name in ("tokens", "weight"))
        features = self.postings.groupBy("doc", "index").agg(
            F.count("*").alias("terms"), *sums
        )
        entries = F.sort_array(
            F.collect_list(F.struct("index", "tokens", "weight"))
        ).alias("entries")
        self.documents = materialize(
            features.groupBy("doc").agg(F.sum("terms").alias("term_count"), entries)
        )


def cluster_documents(
    bags: BagsOfWords, cluster_count: int = 12, restarts: int = 5, iterations: int = 6
) -> DataFrame:
    """Return each ``doc`` with its ``term_count`` and 1-based ``cluster_no``. Ties go to the lowest cluster number."""
    centroids = fit_centroids(bags, cluster_count, restarts, iterations)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in SparseDocumentBatch.of(batches):
            yield batch.docs.append_column(
                "cluster_no",
                pa.array(nearest_centroids(centroids, batch) + 1, pa.int32()),
            )

    return bags.documents.mapInArrow(
        assign_clusters, "doc string, term_count bigint, cluster_no int"
    )


def fit_centroids(
    bags: BagsOfWords, cluster_count: int, restarts: int = 5, iterations: int = 6
) -> np.ndarray:
    """Fit spherical k-means and return the centroids, one row per cluster.

    A single run often merges two topics and splits a third, so each pass over the documents updates several
    restarts at once. The run whose cluster sums have the largest total norm, and so the tightest clusters, is chosen.
    """
    sums = _init_centroids(bags, cluster_count, restarts)
    for _ in range(iterations):
        sums = aggregate_matrix(
            bags.documents,
            sums.shape,
            partial(_accumulate_centroid_sums, _normalize_rows(sums)),
        )
    return _normalize_rows(sums[np.linalg.norm(sums, axis=2).sum(axis=1).argmax()])


def nearest_centroids(centroids: np.ndarray, bags: SparseDocumentBatch) -> np.ndarray:
    """Return each document's nearest centroid index by cosine similarity. Stacked runs give one row per run."""
    by_feature = np.ascontiguousarray(centroids.reshape(-1, centroids.shape[-1]).T)
    products = np.empty((len(bags.docs), by_feature.shape[1]))
    for rows, entries, weights in bags.padded(bags.weight):
        # Unlike a BLAS product, einsum rounds identically for equal centroids, so ties go to the lowest index.
        products[rows] = np.einsum(
            "de,dec->dc",
            weights,
            by_feature.take(bags.index[entries], axis=0).astype(float),
        )
    return products.T.reshape(*centroids.shape[:-1], -1).argmax(axis=-2)


def _accumulate_centroid_sums(
    runs: np.ndarray, sums: np.ndarray, bags: SparseDocumentBatch
) -> None:
    norms = np.sqrt(bags.sum_by_doc([bags.weight**2])[0])
    unit_weights = (bags.weight / np.maximum(norms, 1e-30)[bags.owner]).astype(
        sums.dtype
    )
    for assignments, run_sums in zip(nearest_centroids(runs, bags), sums):
        np.add.at(
            run_sums.ravel(),
            assignments[bags.owner] * runs.shape[2] + bags.index,
            unit_weights,
        )


def _init_centroids(bags: BagsOfWords, cluster_count: int, restarts: int) -> np.ndarray:
    """Seed each run with greedy k-means++ on a small document sample. The sample only affects initialization."""
    sample = (
        bags.documents.orderBy(F.xxhash64("doc"), "doc")
        .limit(_SEEDS_PER_CLUSTER * cluster_count)
        .toArrow()
    )
    seeds, offset = np.zeros((max(len(sample), 1), bags.size), np.float32), 0
    for batch in SparseDocumentBatch.of(sample.to_batches()):
        seeds[offset + batch.owner, batch.index] = batch.weight
        offset += len(batch.docs)
    seeds = _normalize_rows(seeds)
    cosines = (seeds @ seeds.T).astype(float)
    rng = np.random.default_rng(0)

    def choose_seeds() -> Iterator[int]:
        max_similarity = np.zeros(len(seeds))
        for _ in range(cluster_count):
            distances = np.maximum(1 - max_similarity, 1e-9)
            candidates = rng.choice(
                len(seeds), size=_SEEDS_PER_CLUSTER, p=distances / distances.sum()
            )
            yield (
                best := candidates[
                    np.maximum(cosines[candidates], max_similarity).sum(axis=1).argmax()
                ]
            )
            max_similarity = np.maximum(max_similarity, cosines[best])

    return seeds[[list(choose_seeds()) for _ in range(restarts)]]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-30)
