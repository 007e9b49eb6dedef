"""Sketch-based corpus summaries: vocabulary size, frequent phrases and skip filters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.corpus.documents import token_positions, tokenize
from clickdex.corpus.search import match_all_terms, search_terms
from clickdex.functions import text
from clickdex.functions.distinct import estimate_cardinality, hll_sketch
from clickdex.sources.store import Table, TableStore

_TASKS_PER_MERGE = 256

FINGERPRINTS = Table(
    "fingerprints", "file_path string, fingerprints array<int>", replaced=True
)


def vocabulary_sizes(files: DataFrame) -> DataFrame:
    """Count tokens and estimate distinct terms per folder, with a grand total row whose folder is null.

    The corpus is scanned once: the overall estimate comes from the union of the per-folder sketches.
    """
    folder_stats = (
        tokenize(files.withColumn("folder", text.folder_name("file_path")), "folder")
        .groupBy("folder")
        .agg(F.count("*").alias("tokens"), hll_sketch("term").alias("terms"))
    )
    return folder_stats.rollup("folder").agg(
        F.sum("tokens").alias("token_count"),
        estimate_cardinality(F.hll_union_agg("terms")).alias("term_count"),
    )


def frequent_phrases(files: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Find trigrams with a relative frequency of at least ``1 / one_in``, in a single pass.

    Each task keeps a fixed-size Misra-Gries sketch, and the sketches are merged in two levels.
    Counts are never underestimated, and are overestimated by less than half the threshold. So there
    are no false negatives, and no phrase below half the threshold is reported.
    """
    # A sketch with m slots and a load factor of 0.75 has an error of at most 3.5 / m of the total.
    slots = 2 ** math.ceil(math.log2(7 * one_in))
    capacity = F.lit(slots * 3 // 4)
    term_cols = ["first", "second", "third"]
    phrases = (
        token_positions(files, *term_cols)
        .dropna(subset="third")
        .select(
            F.concat_ws(" ", *term_cols).alias("phrase"),
            F.floor(F.spark_partition_id() / _TASKS_PER_MERGE).alias("tasks"),
        )
    )
    partial_sketches = phrases.groupBy("tasks").agg(
        F.count("*").alias("total"),
        F.call_function("approx_top_k_accumulate", "phrase", capacity).alias("sketch"),
    )
    # Grouping by a constant yields no row for a corpus without phrases, which avoids an empty merge.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("total").alias("total"),
        F.call_function("approx_top_k_combine", "sketch", capacity).alias("sketch"),
    )
    return (
        merged.select(
            "total",
            F.inline(
                F.call_function("approx_top_k_estimate", "sketch", F.lit(2 * one_in))
            ),
        )
        .filter(F.col("count") * one_in >= F.col("total"))
        .select(F.col("item").alias("phrase"), F.col("count").alias("occurrences"))
    )


class SkipFilters:
    """A data-skipping index that stores a four-byte fingerprint of each distinct term in each file.

    Unlike Bloom filters, fingerprints work as join keys, so a query need not be tested against every file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def build(self, files: DataFrame) -> None:
        """Compute and write each file's fingerprints in one pass, without a shuffle."""
        hashes = F.array_distinct(
            F.transform(text.tokens("file_text"), lambda term: F.hash(term))
        )
        with self.store.commit("build") as commit:
            commit.write(FINGERPRINTS, files.withColumn("fingerprints", hashes))

    def candidates(self, searches: DataFrame) -> DataFrame:
        """Return the files that may contain all terms of a query, with no false negatives."""
        fingerprints = self.store.read(FINGERPRINTS).select(
            "file_path", F.explode("fingerprints").alias("term")
        )
        return match_all_terms(
            fingerprints,
            search_terms(searches).withColumn("term", F.hash("term")),
            ["file_path"],
        )
