"""Column expressions for tokens, lines and file names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate tokens: space, tab, line feed, carriage return and form feed.
SEPARATORS = r" \t\n\r\f"

_TOKEN = rf"[^{SEPARATORS}]++"
_LINE_END = r"\r\n?|\n"
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def tokens(text: Column | str) -> Column:
    """Split text into tokens, preserving order, case, punctuation and Unicode form."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def padded_tokens(text: Column | str) -> Column:
    """Split text into tokens, keeping each token's leading separators."""
    return F.regexp_extract_all(text, F.lit(rf"\G[{SEPARATORS}]*+{_TOKEN}"), 0)


def strip_separators(padded_token: Column | str) -> Column:
    """Strip the separators from an element of :func:`padded_tokens`."""
    return F.regexp_extract(padded_token, _TOKEN, 0)


def token_count(text: Column | str) -> Column:
    """Count the tokens in ``text``."""
    return F.regexp_count(text, F.lit(_TOKEN)).cast("long")


def ngrams(words: Column | str, *field_names: str) -> Column:
    """Build one n-gram struct per array element, with the element and its successors as ``field_names``.

    Successors past the end of the array are null.
    """
    shifted = (
        F.slice(words, start, F.array_size(words)).alias(name)
        for start, name in enumerate(field_names, 1)
    )
    return F.arrays_zip(*shifted)


def terminated_lines(text: Column | str) -> Column:
    """Split text into lines, keeping each LF, CRLF or CR. A trailing terminator does not add an empty line."""
    return F.regexp_extract_all(text, F.lit(rf"[^\r\n]*+(?:{_LINE_END})|[^\r\n]++"), 0)


def strip_terminator(line: Column | str) -> Column:
    """Strip the terminator from an element of :func:`terminated_lines`."""
    return F.substring_index(F.substring_index(line, "\n", 1), "\r", 1)


def line_end_count(text: Column | str) -> Column:
    """Count the line terminators in ``text``, treating CRLF as one."""
    return F.regexp_count(text, F.lit(_LINE_END)).cast("long")


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has none."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def is_hidden(name: Column) -> Column:
    """Check whether a base name denotes a hidden file, which all jobs skip."""
    return name.startswith("_") | name.startswith(".")


def normalize_token(token: Column) -> Column:
    """Lowercase a token, normalize it to NFC and strip surrounding punctuation.

    Spark has no built-in Unicode normalization, so non-ASCII tokens go through a pandas UDF.
    """

    @F.pandas_udf("string")
    def lowercase_and_normalize(words: pd.Series) -> pd.Series:
        return words.astype("string").str.lower().str.normalize("NFC")

    non_ascii_token = F.when(F.octet_length(token) > F.length(token), token)
    normalized = F.coalesce(lowercase_and_normalize(non_ascii_token), F.lower(token))
    return F.regexp_extract(
        normalized, rf"(?s){_WORD_CHARACTER}(?:.*{_WORD_CHARACTER})?", 0
    )
