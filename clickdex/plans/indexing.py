"""Queries that index the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickdex.corpus import documents, index, sketches, stored
from clickdex.corpus.maintenance import IncrementalIndex
from clickdex.operators.sizing import tasks_for_texts
from clickdex.plans import inputs
from clickdex.sources.scratch import new_scratch_path
from clickdex.sources.tables import read_table


def _open_index_folder(spark: SparkSession, path: str | None) -> stored.IndexStore:
    return stored.IndexStore(spark, path or new_scratch_path(spark, "index"))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each term to its file names, one entry per occurrence, in chunks of up to 16 MB."""
    return index.inverted_index(inputs.postings(spark, data_dir))


def index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the inverted index as a sorted text report, reading the corpus table instead of text files."""
    return index.index_report(inputs.postings(spark, data_dir))


def posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a text column, mapping each term to its document ids, one entry per occurrence."""
    texts = read_table(spark, data_dir, "documents")
    num_tasks = tasks_for_texts(texts, "text")
    postings = index.build_postings(
        texts.repartition(num_tasks, "doc_id"), "doc_id", column="text"
    )
    return index.posting_lists(postings, tasks=num_tasks)


def tokenize_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token with its file, position, line and byte offset."""
    return documents.located_tokens(inputs.files(spark, data_dir))


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, bytes, lines, tokens and distinct terms of each document."""
    return documents.document_stats(inputs.files(spark, data_dir))


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's frequency, document frequency and ordinal in the sorted index."""
    return index.term_dictionary(inputs.load_vocabulary(spark, data_dir))


def folded_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index with terms normalized for case, accent encoding and surrounding punctuation."""
    return index.normalize_postings(inputs.postings(spark, data_dir))


def term_document_index(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store the index as (term, document, count) rows that support lookups by term."""
    index_store = _open_index_folder(spark, path)
    index_store.write_by_term(stored.POSTINGS, inputs.postings(spark, data_dir))
    return index_store.read(stored.POSTINGS)


def positional_index(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store the positions of each term in each file."""
    index_store = _open_index_folder(spark, path)
    index_store.write_by_term(
        stored.POSITIONS, index.positional_postings(inputs.files(spark, data_dir))
    )
    return index_store.read(stored.POSITIONS)


def posting_blocks(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Number the documents and store each posting list as delta-encoded blocks of 128."""
    index_store = _open_index_folder(spark, path)
    index_store.write_blocks(inputs.files(spark, data_dir))
    return index_store.read(stored.BLOCKS)


def balanced_index_shards(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store the index as up to 16 balanced term-range shards and return the routing table."""
    index_store = _open_index_folder(spark, path)
    index_store.write_shards(inputs.postings(spark, data_dir))
    return index_store.read(stored.ROUTING)


def index_apply_changes(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store the index, merge the file changes into it, and return the changed postings."""
    incremental_index = IncrementalIndex(
        spark, path or new_scratch_path(spark, "live-index")
    )
    incremental_index.build(inputs.files(spark, data_dir))
    return incremental_index.apply(read_table(spark, data_dir, "corpus_changes"))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per folder and overall."""
    return sketches.vocabulary_sizes(inputs.files(spark, data_dir))
