"""Turn raw documents into training tokens: language ID, exact and near deduplication, decontamination and BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All stages but the
last are filters that return rows unchanged, preserving all columns regardless of name. Every stage processes text of
any length without truncation, accepts null ids and duplicate rows, and returns empty output for empty input.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.llm import bpe, decontamination, exact_dedup, language_id, near_dedup
from clickdex.llm.documents import text_or_empty
from clickdex.llm.tables import load_multilingual_vocabulary, read_input
from clickdex.session import default_setting
from clickdex.sources.scratch import is_materialized, materialize, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 1024 * 1024


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Limit Arrow batches to 4 MB while the stage runs, unless the session sets its own limit.

    A task holds several copies of a batch off-heap, which at the default of 64 MB uses most of an executor's memory
    overhead. The limit is reset afterwards, so a stage must evaluate its Python UDFs before it returns.
    """

    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with default_setting(spark, _ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES):
            return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep texts whose top probability is at least 0.5.

    Null texts and texts without letters are dropped. If no document has a ``lang``, only those are dropped.
    Duplicate rows are either all kept or all dropped.
    """
    return materialize(
        language_id.filter_by_language(docs, language_id.fit_languages(docs))
    )


@_with_arrow_batch_limit
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


@_with_arrow_batch_limit
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents are linked at a similarity threshold of 80% on five-word shingles. Texts without words are kept.
    """
    return near_dedup.drop_near_duplicates(docs)


@_with_arrow_batch_limit
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` table item, however short. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


@_with_arrow_batch_limit
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, ``n_tokens`` and whether decoding restores its text. Null counts as empty."""
    decoded = bpe.round_trip(
        docs, load_multilingual_vocabulary(), shared_bytes=_ARROW_BATCH_BYTES
    )
    round_trip = (F.col("decoded") == text_or_empty().cast("binary")).alias(
        "round_trip"
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return materialize(decoded.select("doc_id", "token_ids", n_tokens, round_trip))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        previous_docs = docs
        docs = result if is_materialized(result) else materialize(result)
        release(previous_docs)
    return docs
