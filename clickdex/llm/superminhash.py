"""Batch computation of shingle sets and their SuperMinHash signatures (Ertl, 2017).

A batch of sets is stored as a flat array of 64-bit elements plus the offsets of the set boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clickdex.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets
from clickdex.llm.words import tokenize_on_whitespace

_EMPTY = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A short text has one shingle, or none if it has no words."""
    words, offsets = tokenize_on_whitespace(texts)
    counts = np.diff(offsets)
    # Zero-pad each text so that a short one still fills a shingle.
    words = np.insert(words, np.repeat(offsets[1:], shingle_words - 1), 0)
    starts = offsets[:-1] + np.arange(len(counts)) * (shingle_words - 1)
    ends = starts + np.maximum(counts - shingle_words + 1, counts > 0)

    shingles = np.zeros(max(len(words) - shingle_words + 1, 0), np.uint64)
    for position in range(shingle_words):
        shingles = (shingles ^ shingles >> _HALF_BITS) * GOLDEN_GAMMA + words[
            position : position + len(shingles)
        ]
    sets = [
        _deduplicate_sorted(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.concatenate([shingles[:0], *sets]), sizes_to_offsets(
        [len(elements) for elements in sets]
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a signature of ``size`` slots per set. Two sets match in a slot with probability equal to their Jaccard index.

    Each element permutes the slots and gives the j-th one a candidate value of rank j plus a random fraction; each
    slot keeps its minimum. No element ranks first in two slots, which reduces the variance. A set is
    complete once every slot is filled, since later ranks cannot be lower.
    """
    signatures = np.full((len(offsets) - 1, size), _EMPTY)
    set_ids = np.repeat(np.arange(len(signatures)), np.diff(offsets))
    permutations = None
    for rank in range(size):
        hashes = mix64(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64))
        swap_idx = rank + (
            (hashes >> _HALF_BITS) * np.uint64(size - rank) >> _HALF_BITS
        ).view(np.int64)
        if permutations is None:
            slots = swap_idx
        else:
            slots = permutations[row_offsets + swap_idx]
            permutations[row_offsets + swap_idx] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * size + slots,
            np.uint64(rank) << _HALF_BITS | hashes.astype(np.uint32),
        )

        active = np.flatnonzero((signatures == _EMPTY).any(axis=1)[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        if permutations is None:
            # Only small sets get this far, so only their elements need Fisher-Yates shuffle state.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
            )
            row_offsets = np.arange(len(elements)) * size
            permutations[row_offsets + swap_idx[active]] = 0
        else:
            row_offsets = row_offsets[active]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band, seeded with the band index."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot_values in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix64(keys + slot_values)
    return keys.view(np.int64)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
