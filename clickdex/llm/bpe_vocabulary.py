"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes.
Each prefix therefore has exactly one valid last token: the one that ends there and is compatible with the last
token of the preceding prefix. A table of these tokens stays valid when bytes are appended or later bytes change.
"""

from __future__ import annotations

import base64
from pathlib import Path

_CACHED_PAIRS = 1 << 17


class Vocabulary:
    """BPE tokens in rank order, with the merge rule that produces each. A token's id is its rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in self.ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(tokens):
            if len(token) > 1:
                self._halves[rank] = pair = self._find_halves(token)
                self._merges[pair] = rank
        self.prefixes = {
            token[:length] for token in tokens for length in range(1, len(token) + 1)
        }

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a local rank file with one base64 token and its rank per line. Ranks must be contiguous from 0."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens[rank] for rank in range(len(tokens))])

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same pair.

        Undo their merges in reverse order, checking that no merge across the boundary takes priority over
        the one just undone. Ties in rank go to the leftmost merge.
        """
        rank_limit = len(self.tokens)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if right in self._halves and (right >= left or left not in self._halves):
                rank_limit = right + 1
                right = self._halves[right][0]
            elif left in self._halves:
                rank_limit, left = left, self._halves[left][1]
            else:
                return True
        return False

    def _find_halves(self, token: bytes) -> tuple[int, int]:
        for split_index in range(1, len(token)):
            parts = token[:split_index], token[split_index:]
            if all(
                len(part) == 1 or self.ids.get(part) in self._halves for part in parts
            ):
                pair = self.ids[parts[0]], self.ids[parts[1]]
                if self.compatible(*pair):
                    return pair
        raise ValueError(f"the token {token!r} is not the merge of two earlier tokens")


class PrefixEncoder:
    """An incremental BPE encoder that tracks the last token of every input prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._data = b""
        self._last: list[int] = []
        # For each prefix length, the start offset of the longest suffix that is also a prefix of some token.
        self._open_from = [0]
        self._compatible: dict[int, bool] = {}

    def append(self, suffix: bytes) -> None:
        """Append ``suffix`` and extend the prefix table, leaving existing entries unchanged."""
        ids = self._vocabulary.ids
        prefixes = self._vocabulary.prefixes
        last_ids = self._last
        cache = self._compatible
        self._data = data = self._data + suffix
        min_start = self._open_from[-1]
        vocab_size = len(ids)
        for end in range(len(last_ids) + 1, len(data) + 1):
            while data[min_start:end] not in prefixes:
                min_start += 1
            for start in range(min_start, end):
                if (token := ids.get(data[start:end])) is None:
                    continue
                if not start:
                    break
                if (
                    valid := cache.get(last_ids[start - 1] * vocab_size + token)
                ) is None:
                    valid = self._learn(last_ids[start - 1], token)
                if valid:
                    break
            last_ids.append(token)
            self._open_from.append(min_start)

    def rewrite(self, data: bytes) -> None:
        """Replace the input with ``data``, reusing the table entries for the longest common prefix."""
        prefix_len = min(len(data), len(self._data))
        diff_bits = int.from_bytes(data[:prefix_len], "big") ^ int.from_bytes(
            self._data[:prefix_len], "big"
        )
        prefix_len -= (diff_bits.bit_length() + 7) // 8
        self._data = data[:prefix_len]
        del self._last[prefix_len:], self._open_from[prefix_len + 1 :]
        self.append(data[prefix_len:])

    def token_ids(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first ``length`` bytes, or for the entire input by default."""
        tokens, ids = self._vocabulary.tokens, []
        end = len(self._last) if length is None else length
        while end:
            ids.append(token := self._last[end - 1])
            end -= len(tokens[token])
        return ids[::-1]

    def _learn(self, left: int, right: int) -> bool:
        if len(self._compatible) >= _CACHED_PAIRS:
            self._compatible.clear()
        self._compatible[left * len(self._vocabulary.ids) + right] = valid = (
            self._vocabulary.compatible(left, right)
        )
        return valid
