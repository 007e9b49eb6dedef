"""Multikey quicksort of suffixes (Bentley and Sedgewick, 1997), for the buckets of :mod:`suffix_dedup`."""

from __future__ import annotations

import numpy as np

from clickdex.llm.arrays import sliding_uint64_view, sizes_to_offsets


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, depth: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Return the zero-based rank of each suffix of ``data``, ordered by group and then by its first ``depth`` bytes.

    Equal suffixes share a rank. Each pass splits every active partition three ways around a random pivot, comparing
    eight bytes. Only the part equal to the pivot advances to the next eight. ``depth`` must be at least 8.
    """
    digits = sliding_uint64_view(data)
    rng = np.random.default_rng(0)
    ranks = np.empty(len(starts), np.int64)
    indices = np.arange(len(starts))
    partition = np.zeros(len(starts), np.int64) if groups is None else groups
    sizes = np.bincount(partition)
    offsets = sizes_to_offsets(sizes)[:-1]
    bytes_compared = np.zeros(len(sizes), np.int64)
    while True:
        is_active = (sizes > 1) & (bytes_compared < depth)
        is_pending = is_active[partition]
        if not is_pending.all():
            ranks[indices[~is_pending]] = offsets[partition[~is_pending]]
            indices = indices[is_pending]
            starts = starts[is_pending]
            partition = partition[is_pending]
        if not len(indices):
            return ranks
        partition = (np.cumsum(is_active) - 1)[partition]
        offsets = offsets[is_active]
        bytes_compared = bytes_compared[is_active]

        digit = digits[
            starts + np.minimum(bytes_compared, depth - 8)[partition]
        ].byteswap()
        priority = rng.random(len(indices), np.float32)
        max_priority = np.zeros(len(offsets), np.float32)
        np.maximum.at(max_priority, partition, priority)
        pivot_idx = np.flatnonzero(priority == max_priority[partition])
        pivots = np.empty(len(offsets), np.uint64)
        pivots[partition[pivot_idx]] = digit[pivot_idx]
        pivot = pivots[partition]
        partition = 3 * partition + (digit >= pivot) + (digit > pivot)

        split_sizes = np.bincount(partition, minlength=3 * len(offsets)).reshape(-1, 3)
        offsets = (
            offsets[:, None] + np.cumsum(split_sizes, axis=1) - split_sizes
        ).ravel()
        sizes = split_sizes.ravel()
        bytes_compared = (bytes_compared[:, None] + [0, 8, 0]).ravel()


def find_ties(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that share their rank with another suffix."""
    return np.bincount(ranks)[ranks] > 1
