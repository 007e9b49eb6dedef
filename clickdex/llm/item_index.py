"""Search texts for approximate matches of many word sequences at once, each with its own edit distance limit.

Multiple :mod:`cgk` LSH tables generate candidate locations. They handle some items poorly: walks over a single repeated
word overrun the end, and keys from a shared template would match every item that uses it. These items are also indexed
by their ``max_edits + 1`` rarest disjoint n-grams, so every match contains at least one unchanged. A vectorized
word-count filter then prunes most candidates, and the rest are verified by exact edit distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

from clickdex.llm.arrays import bounded_slices, expand, sizes_to_offsets
from clickdex.llm.cgk import (
    SAMPLED_STEPS,
    WINDOW_SIZES,
    SampledEmbedding,
    LshTable,
    WordSequence,
    covering_windows,
    concat_sequences,
    estimate_repetitions,
)

_ITEMS_PER_KEY = 4
_WORDS_PER_BATCH = 1 << 20

# Assumed factor by which a chance match in prose becomes more likely when an n-gram is one word shorter.
_ODDS_PER_WORD = 16


class ItemIndex:
    """Approximate-match index over items, each a non-empty array of word hashes."""

    def __init__(
        self, items: list[np.ndarray], max_edit_share: float, target_recall: float
    ):
        self._items = items
        self._lengths = np.array([len(item) for item in items], np.int64)
        self._max_edits = (self._lengths * max_edit_share + 1e-9).astype(np.int64)
        sequence, self._starts = concat_sequences(items)
        item_ids, offsets = expand(self._lengths)
        self._bags = np.unique(
            item_ids << 16 | sequence.words[self._starts[item_ids] + offsets],
            return_counts=True,
        )

        self._tables = []
        is_covered = np.zeros(len(items), bool)
        size_classes = np.where(
            self._max_edits > 0,
            np.searchsorted(WINDOW_SIZES, self._lengths, "right"),
            0,
        )
        for size_class in np.unique(size_classes[size_classes > 0]):
            class_item_ids = np.flatnonzero(size_classes == size_class)
            is_covered[
                self._add_windows(
                    sequence,
                    class_item_ids,
                    WINDOW_SIZES[size_class - 1],
                    target_recall,
                )
            ] = True
        if not is_covered.all():
            self._add_pieces(sequence, np.flatnonzero(~is_covered))

    def search(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the text index, item index and minimum edit distance found for each matching pair."""
        sequence, min_distances = WordSequence(words), {}
        item_ids, starts, ends = self._share_enough_words(
            sequence, self._proposals(sequence, bounds)
        )
        text_ids = np.searchsorted(bounds, starts, "right") - 1
        for text_id, item_id, start, end in np.stack(
            [text_ids, item_ids, starts, ends], axis=1
        ).tolist():
            if min_distances.get((text_id, item_id)) != 0:
                distance = infix_distance(
                    self._items[item_id].tolist(), words[start:end].tolist()
                )
                if distance <= min_distances.get(
                    (text_id, item_id), self._max_edits[item_id]
                ):
                    min_distances[text_id, item_id] = distance
        return (
            (text_id, item_id, distance)
            for (text_id, item_id), distance in min_distances.items()
        )

    def _add_windows(
        self,
        sequence: WordSequence,
        item_ids: np.ndarray,
        size: int,
        target_recall: float,
    ) -> np.ndarray:
        """Index items by fixed-size windows and return those with mostly usable keys and no bucket overflow."""
        repetitions = estimate_repetitions(
            size, self._lengths[item_ids], self._max_edits[item_ids], target_recall
        )
        item_indices, windows = covering_windows(
            self._starts[item_ids], self._lengths[item_ids], size
        )
        key_counts = np.zeros(len(windows))
        overflowed = np.zeros(len(self._items), bool)
        for embedding in itertools.islice(SampledEmbedding.series(size), repetitions):
            positions, usable = embedding.read(sequence, windows)
            self._tables.append(
                LshTable(
                    embedding,
                    sequence,
                    item_ids[item_indices[usable]],
                    positions[:, usable],
                    _ITEMS_PER_KEY,
                )
            )
            overflowed[self._tables[-1].crowded_out] = True
            key_counts += usable
        return item_ids[
            (
                2 * np.bincount(item_indices, key_counts)
                > repetitions * np.bincount(item_indices)
            )
            & ~overflowed[item_ids]
        ]

    def _add_pieces(self, sequence: WordSequence, item_ids: np.ndarray) -> None:
        """Index each item by its rarest non-overlapping n-grams of a single length."""
        costs = {}
        ngrams = np.zeros(len(sequence.words), np.uint64)
        for size in range(1, SAMPLED_STEPS + 1):
            ngrams = ngrams << np.uint64(16) | np.roll(sequence.words, 1 - size)
            _, ngram_ids, counts = np.unique(
                ngrams, return_inverse=True, return_counts=True
            )
            # Square the count: an n-gram shared by many items matches more often and makes them all candidates.
            costs[size] = counts[ngram_ids] ** 2.0 * _ODDS_PER_WORD ** (
                SAMPLED_STEPS - size
            )

        def iter_ngram_options(
            start: int, end: int, num_ngrams: int
        ) -> Iterator[tuple[int, np.ndarray]]:
            for size, cost in costs.items():
                grids = (
                    np.arange(start + offset, end - size + 1, size)
                    for offset in range(size)
                )
                yield from (
                    (size, grid[np.argsort(cost[grid])[:num_ngrams]])
                    for grid in grids
                    if len(grid) >= num_ngrams
                )

        starts_by_size = {size: [] for size in costs}
        for start, length, max_edits in zip(
            self._starts[item_ids], self._lengths[item_ids], self._max_edits[item_ids]
        ):
            options = iter_ngram_options(start, start + length, max_edits + 1)
            size, starts = min(
                options, key=lambda option: costs[option[0]][option[1]].sum()
            )
            starts_by_size[size] += starts.tolist()
        for size, starts in starts_by_size.items():
            if starts:
                embedding = SampledEmbedding.straight(size)
                ngram_item_ids = np.searchsorted(self._starts, starts, "right") - 1
                self._tables.append(
                    LshTable(
                        embedding,
                        sequence,
                        ngram_item_ids,
                        embedding.read(sequence, np.array(starts))[0],
                    )
                )

    def _proposals(self, sequence: WordSequence, bounds: np.ndarray) -> np.ndarray:
        """Return candidate word ranges from LSH collisions, with one (item, start, end) column per range."""
        ranges = [np.zeros((3, 0), np.int64)]
        for positions, item_ids, first, last in (
            hits for table in self._tables for hits in table.collisions(sequence)
        ):
            text_ids = np.searchsorted(bounds, positions, "right") - 1
            max_edits = self._max_edits[item_ids]
            starts = np.maximum(
                positions - last + self._starts[item_ids] - max_edits, bounds[text_ids]
            )
            ends = np.minimum(
                positions
                - first
                + self._starts[item_ids]
                + self._lengths[item_ids]
                + max_edits,
                bounds[text_ids + 1],
            )
            ranges.append(_merge_overlapping_ranges(item_ids, starts, ends))
        return _merge_overlapping_ranges(*np.hstack(ranges))

    def _share_enough_words(
        self, sequence: WordSequence, ranges: np.ndarray
    ) -> np.ndarray:
        """Filter out ranges missing too many of the item's words, since each missing word costs one edit."""
        (item_ids, starts, ends), (bag_keys, bag_counts), overlap = (
            ranges,
            self._bags,
            np.zeros(ranges.shape[1]),
        )
        for chunk in bounded_slices(sizes_to_offsets(ends - starts), _WORDS_PER_BATCH):
            range_ids, offsets = expand((ends - starts)[chunk])
            word_keys = (
                item_ids[chunk][range_ids] << 16
                | sequence.words[starts[chunk][range_ids] + offsets]
            )
            slots = np.searchsorted(bag_keys, word_keys).clip(max=len(bag_keys) - 1)
            matches, counts = np.unique(
                (range_ids << 32 | slots)[bag_keys[slots] == word_keys],
                return_counts=True,
            )
            overlap[chunk] = np.bincount(
                matches >> 32,
                np.minimum(counts, bag_counts[matches & 0xFFFFFFFF]),
                len(overlap[chunk]),
            )
        return ranges[:, overlap >= (self._lengths - self._max_edits)[item_ids]]


def infix_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers' bit vectors, 1999)."""
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        if not (min_distance := min(min_distance, distance)):
            break
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _merge_overlapping_ranges(
    item_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping ranges that belong to the same item."""
    order = np.lexsort((starts, item_ids))
    item_ids, starts = item_ids[order], starts[order]
    max_ends = np.maximum.accumulate(item_ids << 32 | ends[order])
    is_new_range = (item_ids << 32 | starts) >= np.append(0, max_ends)[:-1]
    return np.stack(
        [
            item_ids[is_new_range],
            starts[is_new_range],
            max_ends[np.roll(is_new_range, -1)] & 0xFFFFFFFF,
        ]
    )
