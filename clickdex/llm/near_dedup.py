"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are first collapsed into one node. Nodes whose SuperMinHash signatures
match in at least two bands become candidates, which :mod:`set_links` verifies against their full sets.
Union-find then builds connected components, within tasks and then across them. Each shingle is a 64-bit hash.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.llm.arrays import split_batches
from clickdex.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    apply_dedup_decisions,
    select_key_and_text,
    with_join_hint,
)
from clickdex.llm.set_links import BLOCK_SETS, verify_candidate_links, group_buckets
from clickdex.llm.superminhash import band_keys, shingle_sets, compute_signatures
from clickdex.operators.graph import connected_components
from clickdex.operators.joins import skew_aware_lookup
from clickdex.sources.scratch import materialize, release

_SLICE_BYTES = 512 * 1024
_LINKS_PER_TASK = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are linked as near-duplicates.

    Attributes:
        threshold: minimum Jaccard similarity of their shingle sets, rounded to six decimal places.
        shingle_words: words per shingle. Text is split on ASCII whitespace and A-Z is lowercased.
        band_size: signature values per LSH band.
        max_miss: maximum false negative probability for a pair at the threshold. Determines the number of bands.
        block_sets: sets per block when comparing a large group. Does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 5
    max_miss: float = 1e-6
    block_sets: int = BLOCK_SETS

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.max_miss < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and max_miss between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """Minimum band count such that P(fewer than two bands match) <= ``max_miss`` for a pair at the threshold."""
        match_prob = self.threshold**self.band_size
        miss_probs = (
            (n, (1 - match_prob) ** n + n * match_prob * (1 - match_prob) ** (n - 1))
            for n in itertools.count(2)
        )
        return next(n for n, miss_prob in miss_probs if miss_prob <= self.max_miss)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its shingle set's ``size``, 128-bit ``digest`` and LSH ``buckets``."""
        for batch in split_batches(batches, _SLICE_BYTES):
            shingles, bounds = shingle_sets(batch["text"], self.shingle_words)
            keys = band_keys(
                compute_signatures(shingles, bounds, self.bands * self.band_size),
                self.bands,
            )
            digests = [
                hashlib.sha256(shingle_set).digest()[:16]
                for shingle_set in np.split(shingles, bounds[1:-1])
            ]
            buckets = pa.ListArray.from_arrays(
                np.arange(len(bounds)) * self.bands, keys.ravel()
            )
            batch = batch.drop_columns("text").append_column("size", np.diff(bounds))
            yield batch.append_column("digest", pa.array(digests)).append_column(
                "buckets", buckets
            )

    def shingle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with an ``elements`` column containing its shingle set."""
        for batch in split_batches(batches, _SLICE_BYTES):
            shingles, bounds = shingle_sets(batch["text"], self.shingle_words)
            sets = pa.ListArray.from_arrays(bounds, shingles.view(np.int64))
            yield batch.drop_columns("text").append_column("elements", sets)


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and a ``kept`` flag.

    A text shorter than the shingle size forms a single shingle. Null texts and texts with no words have no shingles
    and are never linked. Every row with its component's smallest id is ``kept``, even if several rows share that id.
    """
    decisions_df = _compute_dedup_decisions(docs, similarity).select(
        *DOC_KEY, "n_shingles", "component_id"
    )
    marked_df = join_on_doc_key(docs, with_join_hint(decisions_df))
    return marked_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per component, the one with the smallest id. Rows with no words are all kept."""
    return apply_dedup_decisions(docs, _compute_dedup_decisions(docs, similarity))


def _compute_dedup_decisions(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts_df = select_key_and_text(docs)
    schema = f"{DOC_KEY_SCHEMA}, size bigint, digest binary, buckets array<bigint>"
    signatures_df = materialize(texts_df.mapInArrow(similarity.sign, schema))
    by_digest = signatures_df.filter(F.col("size") > 0).groupBy("digest")
    nodes_df = by_digest.agg(
        F.min(F.struct(*DOC_KEY, "size", "buckets")).alias("first"),
        F.count("*").alias("rows"),
    )
    nodes_df = materialize(
        nodes_df.select(
            F.monotonically_increasing_id().alias("node"), "digest", "rows", "first.*"
        )
    )

    representatives_df = materialize(
        _select_representatives(nodes_df, _links(texts_df, nodes_df, similarity))
    )
    doc_counts_df = signatures_df.groupBy(*DOC_KEY, "digest", "size").agg(
        F.count("*").alias("copies")
    )
    representative = F.coalesce("keeper", F.struct(*DOC_KEY))
    decisions_df = skew_aware_lookup(
        doc_counts_df, representatives_df, ["digest"], weight="rows"
    ).select(
        *DOC_KEY,
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative == F.struct(*DOC_KEY)).alias("kept"),
        ((F.col("copies") > 1) & (F.col("size") > 0)).alias("repeated"),
    )
    decisions_df = materialize(decisions_df)
    release(signatures_df, nodes_df, representatives_df)
    return decisions_df


def _links(
    texts_df: DataFrame, nodes_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    buckets_df = nodes_df.select("node", "size", F.explode("buckets").alias("bucket"))
    groups_df = materialize(group_buckets(buckets_df, min_buckets=2))
    candidates_df = materialize(
        nodes_df.select(*DOC_KEY, "node", "rows").join(groups_df, "node", "left_semi")
    )
    candidate_texts_df = join_on_doc_key(
        texts_df, with_join_hint(candidates_df), "inner"
    ).select("node", "rows", "text")
    shingles_df = materialize(
        candidate_texts_df.mapInArrow(
            similarity.shingle, "node bigint, rows bigint, elements array<bigint>"
        )
    )
    # Duplicate input rows can repeat a node, so deduplicate to one shingle set per node.
    sets_df = (
        shingles_df.filter(F.col("rows") == 1)
        .union(shingles_df.filter(F.col("rows") > 1).distinct())
        .drop("rows")
    )
    threshold = Fraction(round(similarity.threshold * 10**6), 10**6)
    links_df = verify_candidate_links(
        groups_df, sets_df, threshold, similarity.block_sets
    )
    release(groups_df, candidates_df, shingles_df)
    return links_df


def _select_representatives(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the representative document (``keeper``) for each ``digest`` that has a link or multiple ``rows``."""
    # Each task merges all links in its partition, so fewer, larger partitions minimize the number of passes.
    coalesced_df = links_df.coalesce(links_df.count() // _LINKS_PER_TASK + 1)
    components_df = connected_components(
        coalesced_df.select(*(F.col(endpoint).cast("string") for endpoint in "ab"))
    )
    components_df = components_df.select(
        *(F.col(name).cast("long") for name in components_df.columns)
    )
    members_df = nodes_df.drop("buckets").join(components_df, "node", "left")
    members_df = members_df.filter(F.col("component").isNotNull() | (F.col("rows") > 1))
    members_df = materialize(
        members_df.withColumn("component", F.coalesce("component", "node"))
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min(F.struct(*DOC_KEY)).alias("keeper"), F.count("*").alias("members")
    )
    return skew_aware_lookup(
        members_df, representatives_df, ["component"], weight="members"
    ).select("digest", "keeper", "rows")
