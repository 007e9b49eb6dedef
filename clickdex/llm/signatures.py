"""Store blocks of documents as bit-sliced Bloom signatures, together with their exact term counts.

Each document has a Bloom filter of its terms. Filters of the same height (bit length) are stored transposed: a *slice*
holds one bit per document, so ANDing a few slices tests a term against all of them (Goodwin et al., "BitFunnel", 2017).
A term is inserted again for each frequency threshold, or *level*, that it reaches, so the filters give an upper bound
on term frequency as well as testing membership. False positives are possible, but false negatives are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickdex.llm.arrays import mix64, serialize_batch, deserialize_batch
from clickdex.llm.terms import TermCounts
from clickdex.llm.words import tokenize_as_single_token

LEVELS = (1, 2, 4, 16)

BLOCK_SCHEMA = "n_docs bigint, n_terms bigint, documents binary, slices binary, dictionary binary, postings binary"

# With heights rounded up to a power of two, the false positive rate is about 1 in 400.
_BITS_PER_ENTRY = 12
_PROBES = 4


def encode_block(doc_ids: pa.Array, term_counts: TermCounts) -> pa.RecordBatch:
    """Encode the documents that have at least one term as a single ``BLOCK_SCHEMA`` row."""
    rows, offsets, sizes = np.unique(
        term_counts.rows, return_index=True, return_counts=True
    )
    entry_counts = np.add.reduceat(
        np.searchsorted(LEVELS, term_counts.counts, "right"), offsets
    )
    heights = 1 << np.ceil(np.log2(entry_counts * _BITS_PER_ENTRY)).astype(np.int64)
    documents = {
        "doc_id": doc_ids.take(rows),
        "length": np.add.reduceat(term_counts.counts, offsets),
        "max_count": np.maximum.reduceat(term_counts.counts, offsets),
        "size": sizes,
        "height": heights,
    }
    hashes = tokenize_as_single_token(term_counts.terms)[0][term_counts.codes]
    slices = _slices(
        heights, np.repeat(np.arange(len(rows)), sizes), hashes, term_counts.counts
    )
    # Term codes are sorted within each document, so delta encoding improves compression.
    postings = {
        "step": np.diff(term_counts.codes, prepend=0).astype(np.int32),
        "count": term_counts.counts.astype(np.int32),
    }
    block = {
        "n_docs": len(rows),
        "n_terms": int(term_counts.counts.sum()),
        "documents": serialize_batch(pa.record_batch(documents)),
        "slices": serialize_batch(
            pa.record_batch({"byte": np.concatenate(list(slices))})
        ),
        "dictionary": serialize_batch(
            pa.record_batch(
                {
                    "term": term_counts.terms,
                    "docs": np.bincount(term_counts.codes).astype(np.int32),
                }
            )
        ),
        "postings": serialize_batch(pa.record_batch(postings)),
    }
    return pa.RecordBatch.from_pylist([block])


def document_frequencies(dictionary: pa.Buffer, terms: pa.Array) -> np.ndarray:
    """Return a block's document frequency for each of the distinct ``terms``, reading only its ``dictionary``."""
    dictionary_batch = deserialize_batch(dictionary)
    return np.append(dictionary_batch["docs"], 0)[
        _lookup_term_codes(dictionary_batch["term"], terms)
    ]


class SignatureBlock:
    """Reader that queries a stored block for an array of distinct ``terms``. Methods take indices into that array."""

    def __init__(self, row: pa.RecordBatch, terms: pa.Array, hashes: np.ndarray):
        self._row = row
        self._terms = terms
        self._hashes = hashes
        documents = self._part("documents")
        self.doc_ids = documents["doc_id"]
        self.lengths, self._max_counts, self._sizes, heights = (
            column.to_numpy() for column in documents.columns[1:]
        )

        slice_bytes = self._part("slices")["byte"].to_numpy()
        self._slices = []
        self._bits = np.zeros(len(heights), np.int64)
        for height, members in _group_by_height(heights):
            width = -(-len(members) // 8)
            self._bits[members] = 8 * sum(
                slices.shape[1] for slices in self._slices
            ) + np.arange(len(members))
            self._slices.append(slice_bytes[: height * width].reshape(height, width))
            slice_bytes = slice_bytes[height * width :]

    def ceilings(self) -> np.ndarray:
        """Return, per level and document, an upper bound on the count of a term that does not reach the next level."""
        return np.stack(
            [
                *(np.minimum(self._max_counts, level - 1) for level in LEVELS[1:]),
                self._max_counts,
            ]
        )

    def weighted_sums(
        self, term_indices: np.ndarray, weights: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each level, ``weights`` multiplied by the term-document matrix of Bloom filter matches."""
        match_bits = 0xFF
        for level in LEVELS:
            probes = _probe_hashes(self._hashes[term_indices], level)
            match_bits &= np.hstack(
                [
                    np.bitwise_and.reduce(slices[probes & len(slices) - 1])
                    for slices in self._slices
                ]
            )
            has_match = match_bits.any(axis=1)
            term_indices = term_indices[has_match]
            weights = weights[:, has_match]
            match_bits = match_bits[has_match]
            # Doubles represent these integers exactly and make the matrix multiplication much faster.
            yield (weights @ np.unpackbits(match_bits, axis=1).astype(float))[
                :, self._bits
            ].astype(np.int64)

    def counts(self, doc_indices: np.ndarray, term_indices: np.ndarray) -> np.ndarray:
        """Return the exact term frequency for each element-wise pair of ``doc_indices`` and ``term_indices``."""
        codes, keys, counts = self._postings
        lookup_keys = doc_indices << 32 | codes[term_indices]
        positions = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        return np.where(keys[positions] == lookup_keys, counts[positions], 0).astype(
            np.int64
        )

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode the postings lazily, as they are only needed when a candidate passes the signature filter."""
        deltas, counts = (
            column.to_numpy() for column in self._part("postings").columns
        )
        keys = np.repeat(np.arange(len(self._sizes)), self._sizes) << 32 | np.cumsum(
            deltas, dtype=np.int64
        )
        return (
            _lookup_term_codes(self._part("dictionary")["term"], self._terms),
            keys,
            counts,
        )

    def _part(self, name: str) -> pa.RecordBatch:
        return deserialize_batch(self._row[name][0].as_buffer())


def _slices(
    heights: np.ndarray, doc_indices: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the packed bit slices for each filter height."""
    entry_heights = heights[doc_indices]
    columns = np.zeros(len(heights), np.int64)
    for height, members in _group_by_height(heights):
        columns[members] = np.arange(len(members))
        bits = np.zeros((height, len(members)), bool)
        entries = np.flatnonzero(entry_heights == height)
        for level in LEVELS:
            entries = entries[counts[entries] >= level]
            bits[
                _probe_hashes(hashes[entries], level) & height - 1,
                columns[doc_indices[entries]],
            ] = True
        yield np.packbits(bits, axis=1).ravel()


def _group_by_height(heights: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (height, np.flatnonzero(heights == height))
        for height in np.unique(heights).tolist()
    )


def _probe_hashes(hashes: np.ndarray, level: int) -> np.ndarray:
    """Compute one row of hashes per probe using double hashing. The low bits select the slice."""
    mixed = mix64(hashes + np.uint64(level)).view(np.int64)
    return mixed + np.arange(_PROBES)[:, None] * (mixed >> 32 | 1)


def _lookup_term_codes(dictionary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index of each term in ``dictionary``, or ``len(dictionary)`` for missing terms."""
    codes = np.full(len(terms) + 1, len(dictionary))
    codes[pc.index_in(dictionary, terms).fill_null(len(terms)).to_numpy()] = np.arange(
        len(dictionary)
    )
    return codes[:-1]
