"""Run a table of search queries as one batch.

Queries are matched to documents only through equi-joins on terms. When the queries are small enough,
Spark broadcasts them and filters out non-matching tokens before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickdex.corpus.documents import token_positions
from clickdex.corpus.index import with_document_frequency
from clickdex.corpus.offsets import line_offsets
from clickdex.functions import text
from clickdex.functions.stats import round_for_ranking
from clickdex.operators.ranking import top_per_group
from clickdex.sources.scratch import materialize


def search_terms(searches: DataFrame, column: str = "query_text") -> DataFrame:
    """Tokenize ``column`` into one row per ``search_id`` and distinct ``term``, with the query's ``term_count``."""
    terms = searches.select(
        "search_id", F.array_distinct(text.tokens(column)).alias("terms")
    )
    return terms.select(
        "search_id",
        F.array_size("terms").alias("term_count"),
        F.explode("terms").alias("term"),
    )


def match_all_terms(
    index: DataFrame, query_terms: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``search_id`` and ``keys`` that match every query term. ``index`` has one row per key and term."""
    return (
        index.join(query_terms, "term")
        .groupBy("search_id", *keys)
        .agg((F.count("*") == F.max("term_count")).alias("has_all"), *aggregates)
        .filter("has_all")
        .drop("has_all")
    )


def _filter_by_terms(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter an index to ``terms``. Unlike an inner join, a semi join is pushed down below an aggregation."""
    return index.join(terms, "term", "left_semi")


def boolean_search(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Find documents with every term of ``query_text`` and none of ``exclude_text``, and count their ``hits``."""
    excluded = search_terms(searches, "exclude_text").drop("term_count")
    terms = search_terms(searches).unionByName(excluded, allowMissingColumns=True)
    return (
        _filter_by_terms(postings, terms)
        .join(terms, "term")
        .groupBy("search_id", "doc")
        .agg(
            F.sum("occurrences").alias("hits"),
            (F.count("term_count") == F.max("term_count")).alias("has_all"),
            F.bool_or(F.col("term_count").isNull()).alias("has_excluded"),
        )
        .filter(F.col("has_all") & ~F.col("has_excluded"))
        .select("search_id", "doc", "hits")
    )


def phrase_search(files: DataFrame, searches: DataFrame) -> DataFrame:
    """Find exact phrase matches, returning the match count and first position per query and file.

    Phrases are matched on bigrams, which are far more selective than single terms. Each matching bigram
    implies a start position, and the phrase matches where all of its bigrams imply the same one.
    """
    phrases = searches.select("search_id", text.tokens("query_text").alias("words"))
    bigram_count = F.greatest(F.array_size("words") - 1, F.lit(1))
    query_bigrams = phrases.select(
        "search_id",
        bigram_count.alias("votes_needed"),
        F.posexplode(
            F.slice(text.ngrams("words", "term", "wanted_next"), 1, bigram_count)
        ).alias("index", "pair"),
    ).select("search_id", "votes_needed", "index", "pair.*")
    match_starts = (
        token_positions(files, "term", "next_term")
        .join(query_bigrams, "term")
        .filter(
            F.col("wanted_next").isNull() | (F.col("wanted_next") == F.col("next_term"))
        )
        .groupBy(
            "search_id",
            "votes_needed",
            "file_path",
            (F.col("token_pos") - F.col("index")).alias("start"),
        )
        .count()
        .filter(F.col("count") == F.col("votes_needed"))
    )
    return match_starts.groupBy("search_id", "file_path").agg(
        F.count("*").alias("match_count"), F.min("start").alias("first_pos")
    )


def proximity_search(positions: DataFrame, searches: DataFrame) -> DataFrame:
    """Find each file's shortest span containing all terms of a multi-term query, using a positional index.

    A span starting at a given hit must extend to the first occurrence of every term, and to the next
    occurrence of each preceding hit's term. Its end is therefore a running maximum over the file's hits.
    """
    query_terms = search_terms(searches).filter(F.col("term_count") > 1)
    matches = match_all_terms(
        _filter_by_terms(positions, query_terms),
        query_terms,
        ["file_path"],
        F.max(F.col("positions")[0]).alias("all_seen"),
        F.collect_list("positions").alias("lists"),
    )
    sentinel_pos = F.lit(2**62)
    hits = matches.select(
        "search_id", "file_path", "all_seen", F.explode("lists").alias("positions")
    ).select(
        "search_id",
        "file_path",
        "all_seen",
        F.inline(text.ngrams("positions", "start_pos", "next_pos")),
    )
    file_window = Window.partitionBy("search_id", "file_path").orderBy("start_pos")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_pos = F.greatest(
        "all_seen", F.max(F.coalesce("next_pos", sentinel_pos)).over(preceding_window)
    )
    return (
        hits.withColumn("span_tokens", end_pos - F.col("start_pos") + 1)
        .groupBy("search_id", "file_path")
        .agg(F.min(F.struct("span_tokens", "start_pos")).alias("shortest"))
        .select("search_id", "file_path", "shortest.*")
    )


def ranked_search(
    postings: DataFrame,
    lengths: DataFrame,
    searches: DataFrame,
    top_k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top documents for each query by BM25. ``lengths`` has each ``doc`` and its ``length``."""
    query_terms = search_terms(searches).drop("term_count")
    matches = materialize(_filter_by_terms(postings, query_terms))
    lengths = materialize(lengths)
    doc_count, mean_length = lengths.agg(
        F.count("*"), F.coalesce(F.avg("length"), F.lit(1.0))
    ).first()

    idf = F.log(1 + (doc_count - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    term_freq = F.col("occurrences")
    saturation = (
        (k1 + 1)
        * term_freq
        / (term_freq + k1 * (1 - b + b * F.col("length") / mean_length))
    )
    scores = (
        with_document_frequency(matches)
        .join(lengths, "doc")
        .join(query_terms, "term")
        .groupBy("search_id", "doc")
        .agg(F.sum(idf * saturation).alias("score"))
    )
    top_docs = top_per_group(
        scores, ["search_id"], [round_for_ranking("score").desc(), "doc"], top_k
    )
    return top_docs.select("search_id", "place", "doc", "score")


def find_matching_lines(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the ingested lines that contain every term of a query, with their byte offsets."""
    keys = ["file_path", "line_no"]
    terms = search_terms(searches)
    index = _filter_by_terms(
        lines.select(*keys, F.explode(text.tokens("line_text")).alias("term")), terms
    ).distinct()
    hits = match_all_terms(index, terms, keys)
    return hits.join(line_offsets(lines), keys).select(
        "search_id", *keys, "byte_offset", "line_text"
    )
