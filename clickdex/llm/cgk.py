"""Locality-sensitive hashing (LSH) of word sequences under edit distance, using CGK embedding and bit sampling.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a window: each step emits
the current word, and a random bit that depends on the step and the word decides whether to advance. Walks
over similar windows resynchronize after an edit, so their outputs differ in few positions. Each hash
table samples a few of those positions, and tables are added until the target recall is reached.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from clickdex.llm.arrays import bounded_slices, expand, sizes_to_offsets

# Window sizes in words, each about 1.5 times the previous one. An item is covered by windows
# of the largest size that fits in it.
WINDOW_SIZES = (4, 6, 9, 13, 20, 30, 45, 68)
SAMPLED_STEPS = 4

_RANDOM_BITS_PER_WORD = 16
_COLLISIONS_PER_BATCH = 1 << 20
_TRIALS = 1000
_MAX_REPETITIONS = 1000
_SENTINEL = np.zeros(1, np.uint64)


class WordSequence:
    """Word hashes for random walks. Zero is a sentinel that no walk passes, and one is appended at the end.

    Each hash is truncated to 16 bits, which double as the word's random bits, so that the sequence fits in the
    CPU cache. The lowest bit of every word is set ("advance"), so that no walk stalls on a word forever.
    """

    def __init__(self, words: np.ndarray):
        words = np.concatenate([words, _SENTINEL])
        self.words = words.astype(np.uint16) | (words != 0)
        advance_masks = (
            np.packbits(self.words & (1 << bit) != 0, bitorder="little")
            for bit in range(_RANDOM_BITS_PER_WORD)
        )
        self._bitmaps = [int.from_bytes(mask, "little") for mask in advance_masks]

    def walk(self, positions: np.ndarray, bit_indices: tuple[int, ...]) -> np.ndarray:
        """Return the end positions of walks that start at ``positions`` and take one step per bit index."""
        positions = positions.copy()
        for bit in bit_indices if len(positions) else ():
            positions += self.words.take(positions) >> bit & 1
        return positions

    def visit(
        self, starts: np.ndarray, segments: tuple[tuple[int, ...], ...]
    ) -> np.ndarray:
        """Return a matrix of positions: ``starts``, followed by one row for the end of each walk segment."""
        return np.stack(list(itertools.accumulate(segments, self.walk, initial=starts)))

    def walk_from_everywhere(self, bit_indices: tuple[int, ...]) -> np.ndarray:
        """Return the distinct results of :meth:`walk` from every position. Walks merge when they meet, so a bitmap suffices."""
        occupied = (1 << len(self.words)) - 1
        for bit in bit_indices:
            advancing = occupied & self._bitmaps[bit]
            occupied = occupied ^ advancing | advancing << 1
        bits = np.frombuffer(
            occupied.to_bytes(len(self.words) // 8 + 1, "little"), np.uint8
        )
        return np.flatnonzero(np.unpackbits(bits, bitorder="little").view(bool))


@dataclass(frozen=True)
class SampledEmbedding:
    """A CGK embedding and its sampled steps. ``legs`` holds the bit indices of the walk segment before each sample."""

    legs: tuple[tuple[int, ...], ...]
    key_words: int

    @classmethod
    def series(cls, window_size: int) -> Iterator[SampledEmbedding]:
        """Yield an infinite, deterministic series of embeddings for the given window size."""
        rng = np.random.default_rng(window_size)
        # A walk averages two steps per word, so with this many steps it rarely leaves its window.
        steps = 3 * window_size // 2
        while True:
            bit_indices = np.concatenate(
                [
                    rng.permutation(_RANDOM_BITS_PER_WORD)
                    for _ in range(steps // _RANDOM_BITS_PER_WORD + 1)
                ]
            )
            sampled_steps = (
                (np.arange(SAMPLED_STEPS) + rng.random(SAMPLED_STEPS) / 2)
                * steps
                / (SAMPLED_STEPS - 0.5)
            )
            segments = tuple(
                tuple(segment.tolist())
                for segment in np.split(bit_indices, sampled_steps.astype(int))[:-1]
            )
            yield cls(
                segments, min((window_size + 2) // 2, window_size, SAMPLED_STEPS - 1)
            )

    @classmethod
    def straight(cls, words: int) -> SampledEmbedding:
        """Return the embedding that samples ``words`` consecutive words, padded with the last. Any such n-gram is a valid key."""
        return cls(
            tuple((0,) * (0 < step < words) for step in range(SAMPLED_STEPS)), words
        )

    def read(
        self, sequence: WordSequence, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled positions of the windows at ``starts``, one row per step, and a mask of those with valid keys.

        A key is invalid if its walk reached a sentinel or sampled fewer than ``key_words`` words, since
        such a short key would collide with ordinary prose.
        """
        positions = sequence.visit(starts, self.legs)[1:]
        word_counts = 1 + np.count_nonzero(np.diff(positions, axis=0), axis=0)
        return positions, (sequence.words[positions[-1]] != 0) & (
            word_counts >= self.key_words
        )


class LshTable:
    """A hash table of item windows for one embedding, built from each window's item and sampled ``positions``.

    An *entry* represents all windows of one item that share a key. Entries whose key is shared by more than
    ``max_items`` items are dropped, and their items are recorded in ``crowded_out``.
    """

    def __init__(
        self,
        embedding: SampledEmbedding,
        sequence: WordSequence,
        items: np.ndarray,
        positions: np.ndarray,
        max_items=np.inf,
    ):
        keys = _pack_key(sequence.words[positions])
        order = np.lexsort((positions[0], keys))
        keys = keys[order]
        items = items[order]
        positions = positions[:, order]
        is_entry_start = (np.diff(items, prepend=-1) != 0) | (keys != np.roll(keys, 1))
        first_idx = np.flatnonzero(is_entry_start)
        last_idx = np.flatnonzero(np.roll(is_entry_start, -1))
        _, bucket_idx, bucket_sizes = np.unique(
            keys[first_idx], return_inverse=True, return_counts=True
        )
        within_limit = bucket_sizes[bucket_idx] <= max_items
        self.crowded_out = items[first_idx[~within_limit]]
        first_idx = first_idx[within_limit]
        last_idx = last_idx[within_limit]

        self._sampling = embedding
        self._keys = keys[first_idx]
        self._entries = np.stack(
            [items[first_idx], positions[0, first_idx], positions[0, last_idx]]
        ).astype(np.int32)
        self._seen = np.zeros((SAMPLED_STEPS, 1 << 16), bool)
        for seen, prefix_hashes in zip(
            self._seen,
            itertools.accumulate(
                sequence.words[positions[:, first_idx]], _extend_prefix_hash
            ),
        ):
            seen[prefix_hashes] = True

    def collisions(self, sequence: WordSequence) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield collisions in bounded batches: the first sampled position of the window in ``sequence``, the item it
        collides with, and the first sampled positions of that entry's first and last windows.

        A walk is pruned as soon as its prefix matches no item's key.
        """
        segments = self._sampling.legs
        first_positions = positions = sequence.walk_from_everywhere(segments[0])
        prefix_hashes = sequence.words.take(positions)
        for seen, segment in zip(self._seen, segments[1:]):
            active = np.flatnonzero(seen.take(prefix_hashes))
            first_positions = first_positions.take(active)
            positions = sequence.walk(positions.take(active), segment)
            prefix_hashes = _extend_prefix_hash(
                prefix_hashes.take(active), sequence.words.take(positions)
            )
        first_positions = first_positions[self._seen[-1].take(prefix_hashes)]
        keys = _pack_key(sequence.words[sequence.visit(first_positions, segments[1:])])
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in (
            bounded_slices(sizes_to_offsets(counts), _COLLISIONS_PER_BATCH)
            if counts.any()
            else ()
        ):
            window_idx, offsets = expand(counts[batch])
            yield first_positions[batch][window_idx], *self._entries[
                :, bucket_starts[batch][window_idx] + offsets
            ].astype(np.int64)


def estimate_repetitions(
    window_size: int, lengths: np.ndarray, edit_counts: np.ndarray, target_recall: float
) -> int:
    """Estimate how many hash tables are needed to reach ``target_recall`` for the given item lengths and edit counts.

    The theoretical bound is far too loose for sizing, so recall is simulated on random items, edited at
    random positions and prefixed with random words. Returns 0 if ``_MAX_REPETITIONS`` tables are not enough.
    """
    rng = np.random.default_rng(0)
    trials = rng.integers(len(lengths), size=_TRIALS)
    items = [rng.integers(1, 2**64, length, np.uint64) for length in lengths[trials]]
    edited_copies = (
        _apply_random_edits(item, count, rng)
        for item, count in zip(items, edit_counts[trials])
    )
    text_sequence, _ = concat_sequences(
        [
            np.append(rng.integers(1, 2**64, window_size, np.uint64), copy)
            for copy in edited_copies
        ]
    )
    item_sequence, starts = concat_sequences(items)
    window_items, window_starts = covering_windows(starts, lengths[trials], window_size)

    found = np.zeros(_TRIALS, bool)
    # Aim two standard errors above the target to allow for sampling noise.
    required_recall = min(
        target_recall + 2 * np.sqrt(target_recall * (1 - target_recall) / _TRIALS), 1
    )
    for count, embedding in zip(
        range(1, _MAX_REPETITIONS + 1), SampledEmbedding.series(window_size)
    ):
        positions, valid = embedding.read(item_sequence, window_starts)
        for _, item, _, _ in LshTable(
            embedding, item_sequence, window_items[valid], positions[:, valid]
        ).collisions(text_sequence):
            found[item] = True
        if found.mean() >= required_recall:
            return count
    return 0


def _extend_prefix_hash(beginnings: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend the 16-bit prefix hashes in ``beginnings`` with the next sampled words."""
    return (beginnings >> 1) * np.uint16(40503) + words


def _pack_key(samples: np.ndarray) -> np.ndarray:
    """Pack the four 16-bit samples in each column into one 64-bit key."""
    return np.ascontiguousarray(samples.T).view(np.uint64).ravel()


def covering_windows(
    starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item indices and start positions of the fewest windows that cover each item."""
    item_idx, window_idx = expand(-(-lengths // window_size))
    return item_idx, starts[item_idx] + np.minimum(
        window_idx * window_size, lengths[item_idx] - window_size
    )


def concat_sequences(sequences: list[np.ndarray]) -> tuple[WordSequence, np.ndarray]:
    """Concatenate the sequences with a sentinel before each, and return the result and their start offsets."""
    words = np.concatenate(
        [
            _SENTINEL[:0],
            *(part for sequence in sequences for part in (_SENTINEL, sequence)),
        ]
    )
    return (
        WordSequence(words),
        sizes_to_offsets([len(sequence) + 1 for sequence in sequences])[:-1] + 1,
    )


def _apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    edited = words.tolist()
    for position, edit_type, word in rng.integers(1, 2**63, (n_edits, 3)).tolist():
        position %= max(len(edited), 1)
        n_removed, inserted = ((1, [word]), (1, []), (0, [word]))[edit_type % 3]
        edited[position : position + n_removed] = inserted
    return np.array(edited, np.uint64)
