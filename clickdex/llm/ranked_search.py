"""Exact top-k BM25 retrieval for batches of queries, using a Bloom signature index.

The index is a table of self-contained blocks (:mod:`signatures`), so neither indexing nor searching shuffles text or
postings, regardless of term frequency. Within each block, weighted sums of bit slices give an upper bound on every
document's score. A document is pruned only if its bound is below the current top-k score threshold; all others are
scored from their exact term counts. A first pass over a sample of the blocks provides the initial thresholds for the
tasks that search the remaining blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.llm.arrays import bounded_slices, expand, sizes_to_offsets, split_batches
from clickdex.llm.documents import item_blocks, text_or_empty
from clickdex.llm.signatures import (
    BLOCK_SCHEMA,
    SignatureBlock,
    document_frequencies,
    encode_block,
)
from clickdex.llm.terms import LETTERS_AND_DIGITS, TermCounts
from clickdex.llm.words import tokenize_as_single_token
from clickdex.operators.ranking import top_per_group
from clickdex.sources.scratch import materialize, release

# Rows are about 1 MB each, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}

# Per-document overhead counted toward the block size, so that many short documents do not produce long bit slices.
_ROW_BYTES = 1024
_FIRST_PASS_SAMPLING_FACTOR = 16
_TERMS_PER_BATCH = 1024
_LOOKUPS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class BM25Scorer:
    """Fixed-point BM25 (``k1`` in tenths, ``b`` in hundredths), so scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be 0 to 100"
            )

    def weight(self, doc_freq: int, n_docs: int) -> int:
        """Return the inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return ``k1`` times each document's length normalization factor, in thousandths."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    def gain(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, in millionths. It is non-decreasing in the term count."""
        return 1_000_000_000 * counts // np.maximum(1000 * counts + length_norms, 1)


def build_index(
    docs: DataFrame, path: str | None = None, block_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Build a full-text index in a new Parquet directory ``path``, or by default in application-scoped scratch storage.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every row is
    indexed as a document, including duplicates. Rows without terms, such as null or empty texts, are skipped, and
    other columns are ignored. The union of two indexes is a valid index of the combined corpus.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    blocks = texts.mapInArrow(partial(_build_index_blocks, block_bytes), BLOCK_SCHEMA)
    # The value is constant within a file, so each search pass can skip the other pass's files.
    blocks = blocks.withColumn(
        "lot", F.spark_partition_id() % _FIRST_PASS_SAMPLING_FACTOR
    )
    if path is None:
        return materialize(blocks, **_PARQUET_OPTIONS)
    blocks.write.options(**_PARQUET_OPTIONS).parquet(path)
    return docs.sparkSession.read.parquet(path)


def search(
    index: DataFrame,
    items: DataFrame,
    top: int = 10,
    scorer: BM25Scorer = BM25Scorer(),
    block_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's ``top`` documents with a positive score.

    ``items`` has an integer ``item_id`` and a query ``text``, in which every occurrence of a term counts. Ties are
    broken by ascending ``doc_id``, nulls first. Identical items are deduplicated, and different texts that share an id
    are each ranked from 1. An item without terms, or an empty index, produces no rows. The index is read once per
    ``block_bytes`` of items.
    """
    if top < 1:
        raise ValueError("top must be positive")
    n_docs, n_terms = (
        total or 0 for total in index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    )
    results = []
    for block in item_blocks(items, block_bytes):
        queries = _QueryBlock.of(block, index, scorer, n_docs, n_terms, top)
        thresholds = np.ones(len(block), np.int64)
        sample_hits = materialize(
            _get_top_hits(queries.hits(index.filter("lot = 0"), thresholds), top)
        )
        kth_hits = sample_hits.filter(F.col("place") == top).toArrow()
        thresholds[kth_hits["item"].to_numpy()] = kth_hits["score"].to_numpy()
        results.append(
            materialize(
                _get_top_hits(
                    queries.hits(index.filter("lot > 0"), thresholds).union(
                        sample_hits.drop("place")
                    ),
                    top,
                )
            )
        )
        release(sample_hits)
    return reduce(DataFrame.union, results).select(
        "item_id", F.col("place").alias("rank"), "doc_id", "score"
    )


def _build_index_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, block_bytes, _ROW_BYTES):
        term_counts = TermCounts.of(batch["text"], LETTERS_AND_DIGITS)
        if len(term_counts.rows):
            yield encode_block(batch["doc_id"], term_counts)


def _get_top_hits(hits: DataFrame, top: int) -> DataFrame:
    return top_per_group(hits, ["item"], [F.desc("score"), "doc_id"], top)


def _global_document_frequencies(index: DataFrame, terms: pa.Array) -> np.ndarray:
    """Return each term's document frequency across the whole index."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            document_frequencies(dictionary.as_buffer(), terms)
            for batch in batches
            for dictionary in batch["dictionary"]
        )
        total = sum(counts, np.zeros(len(terms), np.int64))
        yield pa.record_batch({"term": np.flatnonzero(total), "docs": total[total > 0]})

    partial_counts = index.select("dictionary").mapInArrow(
        count_partition, "term bigint, docs bigint"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    doc_freqs = np.zeros(len(terms), np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["docs"].to_numpy()
    return doc_freqs


@dataclass(frozen=True)
class _QueryBlock:
    """A block of query items. ``entries`` holds the terms that can affect a score, with weights in place of counts."""

    item_ids: pa.Array
    entries: TermCounts
    scoring: BM25Scorer
    n_docs: int
    n_terms: int
    top: int

    @classmethod
    def of(
        cls,
        items: pa.RecordBatch,
        index: DataFrame,
        scorer: BM25Scorer,
        n_docs: int,
        n_terms: int,
        top: int,
    ):
        term_counts = TermCounts.of(items["text"], LETTERS_AND_DIGITS)
        weights = [
            scorer.weight(freq, n_docs) if freq else 0
            for freq in _global_document_frequencies(index, term_counts.terms).tolist()
        ]
        weights = np.array(weights, np.int64)[term_counts.codes] * term_counts.counts
        entries = TermCounts(
            term_counts.terms,
            *(
                values[weights > 0]
                for values in (term_counts.rows, term_counts.codes, weights)
            ),
        )
        return cls(items["item_id"], entries, scorer, n_docs, n_terms, top)

    def hits(self, blocks: DataFrame, thresholds: np.ndarray) -> DataFrame:
        """Return each partition's top-k documents per item, among those that meet the item's score threshold."""
        return blocks.mapInArrow(
            partial(self.scan, thresholds),
            "item bigint, item_id bigint, doc_id bigint, score bigint",
        )

    def scan(
        self, thresholds: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        items, sizes = np.unique(self.entries.rows, return_counts=True)
        offsets = sizes_to_offsets(sizes)
        hashes = tokenize_as_single_token(self.entries.terms)[0]
        collectors = [
            _TopKCollector(
                self,
                items[chunk],
                offsets[chunk.start : chunk.stop + 1],
                thresholds[items[chunk]],
            )
            for chunk in bounded_slices(offsets, _TERMS_PER_BATCH)
        ]
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = SignatureBlock(row, self.entries.terms, hashes)
            length_norms = self.scoring.damping(
                block.lengths, self.n_docs, self.n_terms
            )
            for collector in collectors:
                collector.enter(block, length_norms)
        return (collector.result() for collector in collectors)


class _TopKCollector:
    """Track the running top-k documents for a batch of items, and the score threshold for entering each top k."""

    def __init__(
        self,
        queries: _QueryBlock,
        items: np.ndarray,
        offsets: np.ndarray,
        thresholds: np.ndarray,
    ):
        self._queries = queries
        self._items = items
        self._bounds = offsets
        self._bars = thresholds
        # One column per hit: (item, negated score, has_id, doc_id). Lexicographic order is rank order.
        self._leaders = np.zeros((4, 0), np.int64)

    def enter(self, block: SignatureBlock, length_norms: np.ndarray) -> None:
        max_scores = self.upper_bounds(block, length_norms)
        items, docs = np.nonzero(max_scores >= self._bars[:, None])
        docs = docs[np.lexsort((-max_scores[items, docs], items))]
        ranks = np.arange(len(items)) - np.searchsorted(items, items)
        # Score the highest upper bounds first, in rounds of increasing size, to raise the pruning thresholds early.
        round_ids = np.log2(1 + ranks // self._queries.top).astype(int)
        for round_id in np.unique(round_ids):
            candidates = np.flatnonzero(
                (round_ids == round_id) & (max_scores[items, docs] >= self._bars[items])
            )
            for chunk in bounded_slices(
                sizes_to_offsets(np.diff(self._bounds)[items[candidates]]),
                _LOOKUPS_PER_BATCH,
            ):
                item_idx = items[candidates[chunk]]
                doc_idx = docs[candidates[chunk]]
                self._admit(
                    item_idx,
                    self._scores(block, length_norms, item_idx, doc_idx),
                    block.doc_ids.take(doc_idx),
                )

    def upper_bounds(
        self, block: SignatureBlock, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the score of each (item, document) pair.

        Each frequency level that a term may reach adds the gain at its maximum count minus that of the previous level.
        """
        entries = self._queries.entries
        gain_deltas = np.diff(
            self._queries.scoring.gain(block.ceilings(), length_norms),
            axis=0,
            prepend=0,
        )
        max_scores = np.zeros((len(self._items), len(length_norms)), np.int64)
        for start in range(self._bounds[0], self._bounds[-1], _TERMS_PER_BATCH):
            chunk = slice(start, min(start + _TERMS_PER_BATCH, self._bounds[-1]))
            weights = np.where(
                entries.rows[chunk] == self._items[:, None], entries.counts[chunk], 0.0
            )
            for gain_delta, sums in zip(
                gain_deltas, block.weighted_sums(entries.codes[chunk], weights)
            ):
                max_scores += gain_delta * sums
        return max_scores

    def result(self) -> pa.RecordBatch:
        item_idx, negated_scores, has_id, doc_id = self._leaders
        items = self._items[item_idx]
        doc_ids = pa.array(doc_id, mask=has_id == 0)
        return pa.record_batch(
            {
                "item": items,
                "item_id": self._queries.item_ids.take(items),
                "doc_id": doc_ids,
                "score": -negated_scores,
            }
        )

    def _scores(
        self,
        block: SignatureBlock,
        length_norms: np.ndarray,
        items: np.ndarray,
        docs: np.ndarray,
    ) -> np.ndarray:
        entries = self._queries.entries
        sizes = np.diff(self._bounds)[items]
        pair_idx, term_offsets = expand(sizes)
        entry_idx = self._bounds[items][pair_idx] + term_offsets
        doc_idx = docs[pair_idx]
        gains = self._queries.scoring.gain(
            block.counts(doc_idx, entries.codes[entry_idx]), length_norms[doc_idx]
        )
        return np.add.reduceat(
            entries.counts[entry_idx] * gains, sizes_to_offsets(sizes)[:-1]
        )

    def _admit(self, items: np.ndarray, scores: np.ndarray, doc_ids: pa.Array) -> None:
        candidates = np.stack(
            [
                items,
                -scores,
                np.asarray(doc_ids.is_valid()),
                doc_ids.fill_null(0).to_numpy(),
            ]
        )
        merged = np.hstack([self._leaders, candidates[:, scores >= self._bars[items]]])
        merged = merged[:, np.lexsort(merged[::-1])]
        ranks = np.arange(1, merged.shape[1] + 1) - np.searchsorted(
            merged[0], merged[0]
        )
        self._leaders, kth_hits = (
            merged[:, ranks <= self._queries.top],
            merged[:, ranks == self._queries.top],
        )
        self._bars[kth_hits[0]] = -kth_hits[1]
