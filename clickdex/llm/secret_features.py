"""Features for the secret scanner's random forest: candidate length, character patterns, file path and context."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickdex.llm.documents import text_or_empty

# Words that commonly appear in identifiers, paths and placeholders.
CODE_WORDS = tuple("""
    access account admin and api app auth build cache change class client code com config count create data default
    delete demo dev docs dummy error event example factory fake file for from get handler here host html http id image
    index insert item key license list local main manager max message name new node not number object org page pass
    path place holder private project public read replace request response sample secret server service session set
    src static string test text that the this time tion token type update url user util value version with word work
    www xxx your
    """.split())

# Keywords that indicate a credential, excluding false matches such as "author", "tokenizer" and "compass".
SECRET_WORDS = (
    r"token(?!i[sz])|secret(?!ar|ion|ly)|passw|passphrase|passcode|pwd|credential|bearer|auth(?!or(?!i[sz]ation))"
    r"|pass(?<![a-z]pass)(?![a-z])|key(?<=(?:api|access|private|license)\skey|[\w.-]key)(?<!monkey|turkey)(?![a-z])"
)
# Every lowercased SECRET_WORDS match contains one of these substrings.
SECRET_STEMS = ("token", "secret", "pass", "pwd", "credential", "bearer", "auth", "key")

# Keywords for values that only resemble credentials, and name suffixes that indicate metadata about a credential.
_HARMLESS_WORDS = (
    r"commit|sha-?\d|md5|checksum|digest|hash|uuid|etag|revision|integrity|fingerprint|version|public|certificate"
    r"|base64|ssh-|(?<![a-z])id\b|(?-i:Id\b)"
)
_METADATA_WORDS = "id|name|type|url|uri|endpoint|file|path|dir|length|size|count|limit|ttl|expir[a-z]*|hash|field|method"
_PLACEHOLDER_WORDS = r"your|example|sample|dummy|fake|change|insert|replace|here|placeholder|redacted|todo|xxx|\*\*\*"
_SAMPLE_PATHS = r"test|spec|mock|fixture|example|sample|docs?/|\.md$|\.lock$"
_SETTINGS_PATHS = (
    r"\.env|config|settings|secret|credential|\.ya?ml$|\.ini$|\.properties$"
)


def build_dictionary(docs: DataFrame, size: int = 3000) -> tuple[str, ...]:
    """Return ``CODE_WORDS`` plus the top ``size`` ASCII words by document frequency, breaking ties alphabetically."""
    words = F.explode(
        F.array_distinct(F.regexp_extract_all(text_or_empty(), F.lit("[a-z]{5,20}"), 0))
    ).alias("word")
    top_words = (
        docs.select(words)
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(size)
    )
    return (*CODE_WORDS, *(row.word for row in top_words.collect()))


def build_feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build named numeric features from ``candidate``, ``before``, ``after`` and ``path``, treating nulls as empty."""
    candidate, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("candidate", "before", "after", "path")
    )
    length = F.greatest(F.length(candidate), F.lit(1))

    def matches_per_char(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    def has_match(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}").cast("double")

    # Look up short fragments of the candidate, because words may be concatenated or inflected.
    fragments = F.regexp_extract_all(
        candidate, F.lit("[A-Za-z][a-z]{2,3}|[A-Z]{3,4}"), 0
    )
    known_fragments = F.filter(
        fragments,
        lambda fragment: F.lit(" ".join(dictionary)).contains(F.lower(fragment)),
    )
    return {
        "candidate_length": length.cast("double"),
        "class_transitions": matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
        - 1 / length,
        "digit_transitions": matches_per_char("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "repeated_chars": matches_per_char(r"(.)(?=\1)"),
        "digits": matches_per_char("[0-9]"),
        "capitals": matches_per_char("[A-Z]"),
        "separators": matches_per_char(r"[-_/.\s]"),
        "hexadecimal": has_match(candidate, r"^[0-9a-f-]+\z"),
        "prefixed_key": has_match(
            candidate,
            r"^(?-i:(?:[a-z]{2,8}[_-]){1,2}|[A-Z]{2}|eyJ)(?=[A-Za-z-]*+\d)[A-Za-z0-9]{10}",
        ),
        "expression": has_match(
            candidate, r"^(?:\$[{(A-Z]|[<{%\[])|^[a-z_.]+[(\[]|^[a-z_]+\.[a-z_]+"
        ),
        "dictionary_coverage": F.length(F.array_join(known_fragments, "")) / length,
        "placeholder_word": has_match(candidate, _PLACEHOLDER_WORDS),
        "sample_path": has_match(path, _SAMPLE_PATHS),
        "settings_path": has_match(path, _SETTINGS_PATHS),
        "secret_word_before": has_match(
            before, rf"(?:{SECRET_WORDS})[\w.-]*\W*(?:\w+\W+)?\z|://[^\s/:]*:\z"
        ),
        "secret_word_near": has_match(F.concat_ws(" ", before, after), SECRET_WORDS),
        "harmless_word_before": has_match(
            before,
            rf"(?:{_HARMLESS_WORDS})\w*\W*(?:\w+\W+)?\z|(?:{_METADATA_WORDS})\W+\z",
        ),
        "harmless_word_near": has_match(
            F.concat_ws(" ", before, after), _HARMLESS_WORDS
        ),
        "assigned": has_match(before, r"[=:]\W*\z"),
        "within_longer_token": has_match(before, r"[\w.,@%]\z|://\S*\z")
        * has_match(after, "^(?!@)"),
    }
