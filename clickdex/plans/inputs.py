"""Loaders for derived inputs shared across queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickdex.ads.attribution import (
    TIEBREAK_FIELDS,
    attribute_clicks,
    tiebreak_fields_through,
    resolve_impressions,
)
from clickdex.ads.records import FIELDS, RATE_FIELDS, parse_lines
from clickdex.corpus.documents import visible_files
from clickdex.corpus.index import build_postings, build_vocabulary
from clickdex.sources.tables import read_logs, read_table, ensure_min_partitions


def records(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Read and parse the impression and click logs."""
    return parse_lines(read_logs(spark, data_dir), fields)


def load_attributed_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per impression id in either log.

    Orphan clicks and malformed lines are assigned to the empty (referrer, ad) pair.
    """
    return attribute_clicks(records(spark, data_dir, RATE_FIELDS))


def impressions(
    spark: SparkSession, data_dir: str, through: str = TIEBREAK_FIELDS[-1]
) -> DataFrame:
    """Return deduplicated impressions with their click counts and the tiebreak fields up to ``through``."""
    return resolve_impressions(
        records(spark, data_dir, ("impression_id", *tiebreak_fields_through(through))),
        through,
    )


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus files, excluding hidden files."""
    return visible_files(
        ensure_min_partitions(read_table(spark, data_dir, "corpus_files"))
    )


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each corpus document."""
    return build_postings(files(spark, data_dir))


def load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and document frequency of each corpus term."""
    return build_vocabulary(files(spark, data_dir))


def load_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved searches."""
    return read_table(spark, data_dir, "saved_searches")


def load_shipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines shipped from large files, including duplicates."""
    return read_table(spark, data_dir, "text_lines")
