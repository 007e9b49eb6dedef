"""Detect credentials in text using only built-in Spark functions.

Any value that follows a secret keyword is a candidate regardless of length, whether it appears in an assignment, a
flag, a header or a sentence. URL passwords, private key bodies and long key-like tokens with no preceding keyword are
also candidates. Most are ordinary words, numbers or digests, which a random forest trained on labelled findings filters
out. The forest is stored as a single SQL expression, so scans run entirely in the JVM and the model is plain text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickdex.llm.documents import text_or_empty
from clickdex.llm.secret_features import (
    CODE_WORDS,
    SECRET_STEMS,
    SECRET_WORDS,
    build_feature_columns,
)
from clickdex.sources.scratch import materialize, release

CONTEXT_CHARS = 48

# Java's regex engine matches an explicit character list several times faster than a list of ranges.
_LONG_TOKEN = f"[{string.ascii_letters}{string.digits}+/_-]{{16,}}+={{0,2}}"
# Match a name from its last secret keyword, so that repeated keywords take linear time.
_SECRET_NAME = rf"(?i:(?:{SECRET_WORDS})(?:(?!{SECRET_WORDS})[\w.-])*+)"
# Separates a name from its value: an operator, the end of a tag, a function call, a comma between strings, or whitespace.
_KEY_VALUE_SEPARATOR = r"""(?:["'\]]*+[ \t]*+(?::=|=>|[=:>])\s*+(?:[|>]-?\s++)?+|\(|["'],[ \t]*+(?=["'])|[ \t]++)"""
_VALUE_PREFIX = r"(?i:(?:is|was|to|basic|bearer|token)(?::\s*+|[ \t]++))?+"
_QUOTED_VALUE = "|".join(rf"(?<={quote})(?:\\.|[^{quote}\r\n])++" for quote in "\"'`")
# Skip an unquoted word that is itself a secret name followed by a value, so that it can start its own match.
_BARE_VALUE = rf"""(?<!["'`])(?!=|[\w.-]{{0,32}}?{_SECRET_NAME}{_KEY_VALUE_SEPARATOR}\S)(?:[^\s,;"'`<]|[,;"'`]++(?=\w)|<(?!/))++"""
# Group 1 captures the prefix and group 2 the candidate. Every match contains one of the stems its pattern maps to.
_CONTEXT_PATTERNS = {
    rf"""({_SECRET_NAME}{_KEY_VALUE_SEPARATOR}{_VALUE_PREFIX}["'`]?+)({_QUOTED_VALUE}|{_BARE_VALUE})""": SECRET_STEMS,
    r"""(://[^\s/:"]*+:)([^\s/"]+)(?=@)""": ("://",),
    r"(-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*+-----\s*+)((?:[\w+/=:,\\]|-(?!-)|\s++(?=[\w+/=]))++)": (
        "-----begin",
    ),
}


@dataclass(frozen=True)
class SecretModel:
    """A random forest stored as a SQL expression over the ``feature`` struct, with the dictionary used to train it."""

    score_sql: str
    dictionary: tuple[str, ...] = CODE_WORDS

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees that predict a secret, to ``findings`` from :func:`find_candidates`."""
        feature_cols = [
            column.alias(name)
            for name, column in build_feature_columns(self.dictionary).items()
        ]
        with_features = findings.withColumn("score", F.array(F.struct(*feature_cols)))
        # Using a lambda computes each feature once and avoids compiling the forest into one oversized Java method.
        return with_features.withColumn(
            "score", F.expr(f"transform(score, feature -> {self.score_sql})[0]")
        )


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Return each ``candidate`` with its ``doc_id``, ``path``, ``start``, and the text ``before`` and ``after`` it.

    ``start`` is a zero-based character offset, and the context spans line breaks. A value with punctuation is returned
    whole, in addition to any long token inside it. Null and empty texts yield no candidates, a null path is treated as
    empty, and rows with the same id, path and text are deduplicated. Other columns are dropped.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce(path, F.lit("")).alias("path"),
        text_or_empty().alias("text"),
    )
    pieces_by_kind = F.transform(F.array(F.lower("text")), _extract_pieces_by_kind)[0]
    doc_keys = ["doc_id", "path", "text_key"]
    exploded = texts.withColumn("text_key", F.xxhash64("text")).select(
        *doc_keys, F.posexplode_outer(pieces_by_kind).alias("kind", "all")
    )
    pieces = exploded.select(
        *doc_keys, "kind", F.posexplode_outer("all").alias("number", "piece")
    )
    before = F.concat_ws("", "piece.gap", "piece.intro")
    context_chars = F.lit(CONTEXT_CHARS)
    candidates = pieces.filter(F.col("piece.candidate").isNotNull()).select(
        *pieces.columns[:-1],
        "piece.candidate",
        F.right(before, context_chars).alias("before"),
        F.left("piece.after", context_chars).alias("after"),
        (F.length(before) + F.length("piece.candidate")).alias("advance"),
    )
    match_window = Window.partitionBy(*doc_keys, "kind").orderBy("number")
    # A long name is itself a candidate, but must still appear in the context of the value that follows it.
    previous_context = (
        F.lag(F.concat("before", F.right("candidate", context_chars)), offset).over(
            match_window
        )
        for offset in (2, 1)
    )
    position_cols = {
        "start": F.sum("advance").over(match_window) - F.length("candidate"),
        "before": F.right(F.concat_ws("", *previous_context, "before"), context_chars),
    }
    with_positions = (
        candidates.distinct().repartition(*doc_keys).withColumns(position_cols)
    )
    first_kind = F.min("kind").over(Window.partitionBy(*doc_keys, "start", "candidate"))
    deduplicated = with_positions.withColumn("first_kind", first_kind).filter(
        F.col("kind") == F.col("first_kind")
    )
    return deduplicated.select(
        "doc_id", "path", "start", "candidate", "before", "after"
    )


def label_candidates(findings: DataFrame, secrets: DataFrame) -> DataFrame:
    """Add ``is_secret``, true when a finding overlaps a known secret given by ``doc_id``, ``start`` and ``end``."""
    secret_spans = secrets.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("is_secret")
    )
    start = F.col("start")
    end = F.col("start") + F.length("candidate")
    overlaps = F.exists(
        "is_secret", lambda secret: (secret["start"] < end) & (start < secret["end"])
    )
    joined = findings.drop("is_secret").join(secret_spans, "doc_id", "left")
    return joined.withColumn("is_secret", F.coalesce(overlaps, F.lit(False)))


def fit_secret_model(
    findings: DataFrame,
    max_rows: int = 20_000,
    trees: int = 25,
    depth: int = 9,
    dictionary: Sequence[str] = CODE_WORDS,
) -> SecretModel:
    """Train a model on findings with ``candidate``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    At most ``max_rows`` distinct findings are sampled by hash, up to half per class. Unlabelled rows are ignored,
    and other nulls are treated as empty strings. With no labelled rows, the model keeps every candidate.
    """
    labelled = findings.select(
        "candidate",
        "before",
        "after",
        "path",
        F.col("is_secret").cast("double").alias("label"),
    )
    labelled = materialize(labelled.dropna(subset="label").distinct())
    hash_order = F.xxhash64(*labelled.columns), *labelled.columns
    positives, negatives = (
        labelled.filter(f"label = {label}").orderBy(*hash_order).limit(max_rows // 2)
        for label in (1, 0)
    )

    feature_cols = build_feature_columns(dictionary)
    sample = positives.union(negatives).repartition(
        findings.sparkSession.sparkContext.defaultParallelism
    )
    # Write a single sorted file so that the trained forest does not depend on the input partitioning.
    sorted_sample = (
        sample.withColumns(feature_cols)
        .repartition(1)
        .sortWithinPartitions(*hash_order)
    )
    training_data = materialize(sorted_sample.select(*feature_cols, "label"))
    positive_rate = training_data.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        score_sql = "0D" if positive_rate == 0 else "1D"
    else:
        vectors = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(training_data)
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=0
        )
        score_sql = forest_to_sql(
            forest.fit(vectors), [f"feature.{name}" for name in feature_cols]
        )
    release(labelled, training_data)
    return SecretModel(score_sql, tuple(dictionary))


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: Column | str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the :func:`find_candidates` rows with ``score >= min_score``. The inclusive bound reports tied votes."""
    return materialize(model.score(find_candidates(docs, path))).filter(
        F.col("score") >= min_score
    )


def forest_to_sql(
    forest: RandomForestClassificationModel, columns: Sequence[str]
) -> str:
    """Build a SQL expression that averages the trees' predictions. ``columns`` lists the feature names in order."""
    votes = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), columns)
        for tree in forest.trees
    ]
    return f"({' + '.join(votes)}) / {len(votes)}"


def _extract_pieces_by_kind(lowered: Column) -> Column:
    """Extract the matches of each pattern. Context patterns rarely match, so a much cheaper stem check runs first."""
    context_matches = (
        F.when(
            F.exists(F.lit(list(stems)), lambda stem: lowered.contains(stem)),
            _pieces(pattern, announced=True),
        )
        for pattern, stems in _CONTEXT_PATTERNS.items()
    )
    return F.array(_pieces(_LONG_TOKEN), *context_matches)


def _pieces(pattern: str, announced: bool = False) -> Column:
    """Split ``text`` into a struct per match: the preceding ``gap``, any ``intro``, ``candidate`` and the gap ``after``."""
    gaps = F.split("text", pattern)
    prefixes = (
        F.regexp_extract_all("text", F.lit(pattern), 1)
        if announced
        else F.array().cast("array<string>")
    )
    candidates = F.regexp_extract_all("text", F.lit(pattern), 2 if announced else 0)
    after = F.slice(gaps, 2, F.octet_length("text"))
    return F.arrays_zip(
        gaps.alias("gap"),
        prefixes.alias("intro"),
        candidates.alias("candidate"),
        after.alias("after"),
    )


def _tree_to_sql(lines: Iterator[str], columns: Sequence[str]) -> str:
    """Convert a tree's MLlib debug lines to SQL. Each split is a condition, left subtree, "Else" and right subtree."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines, columns)
    _ = next(lines)
    right = _tree_to_sql(lines, columns)
    return f"IF({columns[int(feature)]} <= {float(threshold)!r}D, {left}, {right})"
