"""Term counts for a batch of texts, keyed by raw bytes, for operators that need exact terms or counts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickdex.llm.arrays import binary_array, byte_view, sizes_to_offsets, word_runs

LETTERS = string.ascii_lowercase
LETTERS_AND_DIGITS = string.ascii_lowercase + string.digits


@dataclass(frozen=True)
class TermCounts:
    """Sparse term counts, sorted by row and code: ``terms[codes[i]]`` occurs ``counts[i]`` times in text ``rows[i]``."""

    terms: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: str) -> TermCounts:
        """Count terms, defined as maximal runs of ``alphabet`` and non-ASCII characters after ASCII lowercasing."""
        data, offsets = byte_view(pc.ascii_lower(texts))
        allowed = np.arange(256) >= 0x80
        allowed[list(alphabet.encode())] = True
        in_term = allowed[data]
        starts, lengths = word_runs(in_term, offsets)
        encoded = binary_array(
            data[in_term], sizes_to_offsets(lengths)
        ).dictionary_encode()
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        entries, counts = np.unique(
            rows << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        return cls(
            encoded.dictionary.cast(pa.binary()),
            entries >> 32,
            entries & 0xFFFFFFFF,
            counts,
        )
