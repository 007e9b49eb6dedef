"""Encode texts to byte-level BPE token ids, decode them, and re-encode them after edits, all without a shuffle.

Each task splits its texts into words, pre-tokenizes them into pieces, and encodes each distinct piece once.
Pieces are encoded in sorted order so that each can reuse the previous piece's prefix table.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.udf import UserDefinedFunction

from clickdex.llm.arrays import (
    binary_array,
    bounded_slices,
    byte_view,
    sizes_to_offsets,
)
from clickdex.llm.bpe_vocabulary import PrefixEncoder, Vocabulary
from clickdex.llm.documents import temp_column_name, text_or_empty

# Pre-tokenization pattern for the public 50k rank files. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code point ranges of the letters, then the digits, assigned after Unicode 16. The regex package
# recognizes them but tiktoken does not, so they are treated as punctuation to match tiktoken's ids.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
""".split()

# Bytes of text over which words are deduplicated. Larger values are faster but use more worker memory.
SHARED_BYTES = 16 * 1024 * 1024

_STEP_BYTES = 512 * 1024
_STEP_WORDS = 8192


def encode(
    df: DataFrame, vocabulary: Vocabulary, shared_bytes: int = SHARED_BYTES
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column. Null or empty text yields an empty array.

    Special tokens are encoded as ordinary text. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary, shared_bytes)

    return df.withColumn("token_ids", _apply_text_udf(encode_texts))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    Null arrays and null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in bounded_slices(
                id_lists.offsets.to_numpy().astype(np.int64), _STEP_BYTES // 4
            ):
                yield _decode(id_lists[rows], tokens)

    return df.withColumn("decoded", decode_ids("token_ids"))


def round_trip(
    df: DataFrame, vocabulary: Vocabulary, shared_bytes: int = SHARED_BYTES
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python worker per task instead of two."""
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_batches(batches, vocabulary, shared_bytes):
            yield pa.StructArray.from_arrays(
                [id_lists, _decode(id_lists, tokens)], ["token_ids", "decoded"]
            )

    struct_col = temp_column_name()
    output_cols = {name: F.col(struct_col)[name] for name in ("token_ids", "decoded")}
    return (
        df.withColumn(struct_col, _apply_text_udf(encode_and_decode))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def apply_edit(
    df: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Update ``token_ids`` to reflect replacing the byte range ``[start, end)`` with ``replacement``.

    Only the words around the edit are re-encoded, but the result matches a full re-encode. Offsets are
    zero-based; a null or too-large offset means the end of the text. Null id arrays and replacements are
    treated as empty. If the edit splits a multibyte character, its remaining bytes become U+FFFD.
    """
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    @F.arrow_udf("array<int>")
    def edit_ids(
        id_lists: pa.Array, starts: pa.Array, ends: pa.Array, replacements: pa.Array
    ) -> pa.Array:
        edits = zip(
            id_lists, starts.to_pylist(), ends.to_pylist(), replacements.to_pylist()
        )
        parts = [_split_around_edit(ids.values, tokens, *edit) for ids, *edit in edits]
        texts = pa.array([text for _, text, _ in parts], pa.string())
        encoded_spans = chain.from_iterable(
            _encode_batches([texts], vocabulary, SHARED_BYTES)
        )
        spliced = (
            np.concatenate([head, span.values, tail])
            for (head, _, tail), span in zip(parts, encoded_spans)
        )
        return pa.array(spliced, pa.list_(pa.int32()))

    ids = F.coalesce(F.col("token_ids"), F.array()).cast("array<int>")
    replacement_bytes = F.coalesce(replacement.cast("binary"), F.lit(b""))
    return df.withColumn(
        "token_ids",
        edit_ids(ids, start.cast("long"), end.cast("long"), replacement_bytes),
    )


def append_text(df: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Update ``token_ids`` to reflect appending ``suffix``, re-encoding only the last word of the existing text."""
    return apply_edit(df, vocabulary, F.lit(None), F.lit(None), suffix)


def _apply_text_udf(udf: UserDefinedFunction) -> Column:
    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return udf.asNondeterministic()(F.make_valid_utf8(text_or_empty()))


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    data, offsets = byte_view(tokens.take(id_lists.flatten()))
    return binary_array(
        data, offsets[sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0))]
    ).cast(pa.binary())


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag spaces adjacent to a visible ASCII character. Splitting before them does not affect pre-tokenization."""
    is_visible = data - np.uint8(0x21) <= 0x7E - 0x21
    starts = np.zeros(len(data) + 1, bool)
    starts[1 : len(data) - 1] = (data[1:-1] == 0x20) & (
        is_visible[:-2] | is_visible[2:]
    )
    return starts


def _encode_batches(
    batches: Iterable[pa.Array], vocabulary: Vocabulary, shared_bytes: int
) -> Iterator[pa.ListArray]:
    """Yield the token ids of the texts in small chunks of rows, regardless of input batch size."""
    chunks = (
        texts[rows]
        for texts in batches
        for rows in bounded_slices(byte_view(texts)[1], _STEP_BYTES)
    )
    while word_batch := _next_word_batch(chunks, shared_bytes):
        words, offsets_by_chunk = word_batch
        pa.default_memory_pool().release_unused()
        encoded_words = _encode_words(words.dictionary.cast(pa.string()), vocabulary)
        word_indices = words.indices
        for text_offsets in offsets_by_chunk:
            yield _concatenate(
                encoded_words.take(word_indices[: text_offsets[-1]]), text_offsets
            )
            word_indices = word_indices[text_offsets[-1] :]
        del word_batch, words, encoded_words, word_indices
        pa.default_memory_pool().release_unused()


def _next_word_batch(
    chunks: Iterator[pa.Array], limit: int
) -> tuple[pa.DictionaryArray, Sequence[np.ndarray]] | None:
    """Read about ``limit`` bytes of chunks, or return None if the input is exhausted.

    Return the dictionary-encoded words and, for each chunk, the word offsets of its texts within that chunk.
    """
    buffered, buffered_bytes = [], 0
    while buffered_bytes < limit and (texts := next(chunks, None)) is not None:
        buffered.append(_split_into_words(texts))
        buffered_bytes += texts.nbytes
    if not buffered:
        return None
    words, offsets_by_chunk = zip(*buffered)
    return (
        pa.chunked_array(words).dictionary_encode().combine_chunks(),
        offsets_by_chunk,
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = byte_view(texts)
    starts = _word_starts(data)
    starts[offsets] = True
    starts = np.flatnonzero(starts)
    return binary_array(data, starts).cast(pa.binary()), np.searchsorted(
        starts, offsets
    )


def _get_split_pattern(words: pa.Array) -> regex.Pattern:
    """Compile the split pattern for Unicode 16. Excluding newer characters is slower, so do it only if they occur."""
    newer = "".join(
        "-".join(chr(int(code, 16)) for code in span.split("-"))
        for span in _AFTER_UNICODE_16
    )
    if not pc.any(pc.match_substring_regex(words, f"[{newer}]")).as_py():
        return regex.compile(SPLIT_PATTERN)
    return regex.compile(
        regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{newer}]]", SPLIT_PATTERN
        ),
        regex.V1,
    )


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    split = _get_split_pattern(words).findall
    dtype = pa.list_(pa.binary())
    lists = pa.chunked_array(
        [pa.array(map(split, chunk), dtype) for chunk in _iter_chunks(words)], dtype
    ).combine_chunks()
    pieces = lists.values.dictionary_encode()
    return _concatenate(
        _encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices),
        lists.offsets,
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    order = pc.sort_indices(pieces).to_numpy()
    encoder = PrefixEncoder(vocabulary)
    ids = array("i")
    offsets = array("i", [0])
    for piece in chain.from_iterable(_iter_chunks(pieces.take(order))):
        encoder.rewrite(piece)
        ids.extend(encoder.token_ids())
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
        np.argsort(order)
    )


def _iter_chunks(values: pa.Array) -> Iterator[np.ndarray]:
    """Convert values to Python objects one chunk at a time to limit memory use."""
    for start in range(0, len(values), _STEP_WORDS):
        yield values[start : start + _STEP_WORDS].to_numpy(zero_copy_only=False)


def _concatenate(
    lists: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the lists within each group delimited by ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _split_around_edit(
    ids: pa.Array,
    tokens: pa.Array,
    start: int | None,
    end: int | None,
    replacement: bytes,
) -> tuple[pa.Array, str, pa.Array]:
    """Return the unchanged ids before the edit, the text to re-encode, and the unchanged ids after it."""
    data, offsets = byte_view(tokens.take(ids))
    start = len(data) if start is None else min(max(start, 0), len(data))
    end = len(data) if end is None else min(max(end, start), len(data))
    boundaries = np.flatnonzero(_word_starts(data))
    low = boundaries[boundaries + 1 < start].max(initial=0)
    high = boundaries[boundaries > end].min(initial=len(data))
    text = data[low:start].tobytes() + replacement + data[end:high].tobytes()
    head_end, tail_start = np.searchsorted(offsets, [low, high])
    return ids[:head_end], text.decode(errors="replace"), ids[tail_start:]
