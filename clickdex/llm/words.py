"""Tokenize a batch of texts into 64-bit word hashes.

Each tokenizer returns a flat array of hashes for all texts, plus the offsets of the text boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickdex.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    sliding_uint64_view,
    expand,
    mix64,
    sizes_to_offsets,
    word_runs,
)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Sorted, half-open code point ranges.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x1950, 0x1AB0),  # Tai scripts, Buginese
    (0x1B00, 0x1B80),  # Balinese
    (0x2E80, 0x3130),  # Radicals, kana, Bopomofo
    (0x3190, 0xA4D0),  # Han, Yi
    (0xA980, 0xAAE0),  # Javanese, Cham, more Myanmar and Tai
    (0xF900, 0xFB00),  # Compatibility Han
    (0xFF66, 0xFFA0),  # Half-width kana
    (0x1AFF0, 0x1B170),  # Historic kana
    (0x20000, 0x40000),  # Rare Han
)
_ASIAN_PUNCTUATION = (
    (0x0E5A, 0x0E5C),  # Thai
    (0x0F04, 0x0F13),  # Tibetan
    (0x104A, 0x104C),  # Myanmar
    (0x17D4, 0x17D7),  # Khmer
    (0x3000, 0x3005),  # Ideographic space, comma and full stop
    (0x3008, 0x3021),  # Brackets and quotes
    (0x30FB, 0x30FC),  # Middle dot
    (0xFE10, 0xFE1A),  # Vertical forms
    (0xFE30, 0xFE70),  # Compatibility and small forms
    (0xFF01, 0xFF10),  # Full-width forms, excluding digits and letters
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFF66),
)


def tokenize_on_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, lowercasing only A to Z."""
    data, offsets = byte_view(pc.ascii_lower(texts))
    return _hash_runs(data, offsets, (data != 0x20) & ~_between(data, 0x09, 0x0D))


def tokenize_on_word_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase, then split on whitespace and on ASCII, Latin-1, general and Asian punctuation.

    In scripts that are written without spaces, each character is a token.
    """
    data, offsets = byte_view(pc.utf8_lower(texts))
    in_word = (
        (data >= 0x80)
        | _between(data, ord("a"), ord("z"))
        | _between(data, ord("0"), ord("9"))
    )
    # In UTF-8, U+0080 to U+00BF start with C2, and U+2000 to U+207F with E2 80 or E2 81.
    latin = np.flatnonzero(data[:-1] == 0xC2)
    general = np.flatnonzero(data[:-2] == 0xE2)
    general = general[data[general + 1] <= 0x81]
    in_word[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
        False
    )

    starts, sizes, code_points = _decode_wide_characters(data)
    is_punctuation = _in_ranges(code_points, _ASIAN_PUNCTUATION)
    in_word[starts[is_punctuation, None] + np.arange(3)] = False
    is_unspaced = _in_ranges(code_points, _UNSPACED_SCRIPTS)
    return _hash_runs(
        data, offsets, in_word, starts[is_unspaced], (starts + sizes)[is_unspaced]
    )


def tokenize_as_single_token(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each non-empty text as a single token, without normalization."""
    data, offsets = byte_view(texts)
    return _hash_runs(data, offsets, np.ones(len(data), bool))


def _decode_wide_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, sizes and code points of the three- and four-byte characters in valid UTF-8 ``data``."""
    starts = np.flatnonzero(data >= 0xE0)
    first, second, third, fourth = (
        data.take(starts + i, mode="clip").astype(np.int32) for i in range(4)
    )
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    is_four_byte = first >= 0xF0
    return (
        starts,
        3 + is_four_byte,
        np.where(is_four_byte, code_points << 6 | fourth & 0x3F, code_points),
    )


def _in_ranges(
    code_points: np.ndarray, ranges: tuple[tuple[int, int], ...]
) -> np.ndarray:
    return np.searchsorted(np.ravel(ranges), code_points, "right") % 2 == 1


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low


def _hash_runs(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, *breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = word_runs(in_word, offsets, *breaks)
    uint64_view = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    hashes = (
        mix64(uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    # Each additional 8-byte chunk of a word adds a hash of its content and offset.
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_idx, chunk_idx = expand(extra_chunks)
    word_idx = long_words[word_idx]
    byte_offset = 8 * (chunk_idx + 1)
    content = (
        uint64_view[starts[word_idx] + byte_offset]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offset, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(mix64(content) + byte_offset.view(np.uint64)),
        sizes_to_offsets(extra_chunks)[:-1],
    )
    return hashes, np.searchsorted(starts, offsets)
