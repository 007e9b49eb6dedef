"""Queries for text mining and topic modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickdex.ads.rates import catalog_rates
from clickdex.corpus import mining, sketches
from clickdex.models import clusters, thesaurus, topics
from clickdex.plans import inputs
from clickdex.sources.tables import read_table


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's top five keywords by TF-IDF."""
    return mining.extract_keywords(inputs.postings(spark, data_dir))


def term_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score frequent bigrams by how much more often they occur than expected by chance."""
    return mining.collocations(inputs.files(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent word trigrams without keeping a count for every trigram."""
    return sketches.frequent_phrases(inputs.files(spark, data_dir))


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find the five most similar documents by shared rare terms."""
    return mining.related_documents(inputs.postings(spark, data_dir))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term with sufficient support, find the five terms with the most similar contexts."""
    return thesaurus.related_terms(
        thesaurus.find_informative_contexts(inputs.files(spark, data_dir))
    )


def contextual_ad_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three ads per document, ranked by keyword matches and then by click rate."""
    ads = catalog_rates(
        inputs.impressions(spark, data_dir, through="ad_id"),
        read_table(spark, data_dir, "ad_catalog"),
    )
    return mining.matching_ads(inputs.postings(spark, data_dir), ads)


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 12 clusters using bag-of-words features."""
    return clusters.cluster_documents(
        clusters.BagsOfWords(inputs.postings(spark, data_dir))
    ).drop("entries")


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distribution over 12 learned topics, with each topic's top terms."""
    return topics.topic_mixtures(clusters.BagsOfWords(inputs.postings(spark, data_dir)))
