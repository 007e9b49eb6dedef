"""Queries for saved searches, spelling suggestions and autocomplete.

If ``path`` points to an index written by ``term_document_index`` or ``positional_index``, a search
looks up its terms there instead of tokenizing the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickdex.corpus import documents, index, search, stored, suggest
from clickdex.corpus.sketches import SkipFilters
from clickdex.plans import inputs
from clickdex.sources.scratch import new_scratch_path
from clickdex.sources.store import Table


def _fetch_from_index(
    spark: SparkSession, path: str, searches: DataFrame, table: Table = stored.POSTINGS
) -> DataFrame:
    terms = search.search_terms(searches).union(
        search.search_terms(searches, "exclude_text")
    )
    return stored.IndexStore(spark, path).fetch_all(terms, table)


def boolean_search(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Find documents that contain all of a search's required terms and none of its excluded terms."""
    searches = inputs.load_searches(spark, data_dir)
    return search.boolean_search(
        (
            _fetch_from_index(spark, path, searches)
            if path
            else inputs.postings(spark, data_dir)
        ),
        searches,
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that contain the search text as an exact phrase."""
    return search.phrase_search(
        inputs.files(spark, data_dir), inputs.load_searches(spark, data_dir)
    )


def proximity_search(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Find the shortest span in each file that contains all of a search's terms."""
    searches = inputs.load_searches(spark, data_dir)
    if path:
        return search.proximity_search(
            _fetch_from_index(spark, path, searches, stored.POSITIONS), searches
        )
    return search.proximity_search(
        index.positional_postings(inputs.files(spark, data_dir)), searches
    )


def ranked_search(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return the top ten documents for each search, ranked by BM25.

    Document lengths are not stored in the index, so they are always computed from the corpus.
    """
    files = inputs.files(spark, data_dir)
    searches = inputs.load_searches(spark, data_dir)
    postings = (
        _fetch_from_index(spark, path, searches)
        if path
        else index.build_postings(files)
    )
    return search.ranked_search(postings, documents.document_lengths(files), searches)


def search_hit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipped lines that contain all of a search's terms, with their byte offsets."""
    return search.find_matching_lines(
        inputs.load_shipped_lines(spark, data_dir),
        inputs.load_searches(spark, data_dir),
    )


def term_skip_filters(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store a data-skipping filter of each file's terms and return the candidate files for each search."""
    filters = SkipFilters(spark, path or new_scratch_path(spark, "skip-filters"))
    filters.build(inputs.files(spark, data_dir))
    return filters.candidates(inputs.load_searches(spark, data_dir))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest more frequent terms within edit distance 2 of each search term."""
    vocabulary = inputs.load_vocabulary(spark, data_dir)
    return suggest.spelling_suggestions(
        vocabulary, search.search_terms(inputs.load_searches(spark, data_dir))
    )


def prefix_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by document frequency for each prefix of up to four characters."""
    return suggest.prefix_completions(inputs.load_vocabulary(spark, data_dir))
