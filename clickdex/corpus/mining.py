"""Text mining on the index: keywords, collocations, related documents and ad matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.corpus.documents import token_positions
from clickdex.corpus.index import with_document_frequency
from clickdex.functions import text
from clickdex.functions.stats import round_for_ranking
from clickdex.operators.joins import (
    broadcast_if_small,
    skew_aware_lookup,
    measure_key_table,
)
from clickdex.operators.ordering import number_rows
from clickdex.operators.ranking import top_per_group
from clickdex.operators.sizing import tasks_for_rows
from clickdex.sources.scratch import materialize, release


def tf_idf(postings: DataFrame) -> DataFrame:
    """Add document frequency (``docs``) and TF-IDF (``score``) to materialized postings."""
    doc_count = postings.select("doc").distinct().count()
    score = F.col("occurrences") * F.log(doc_count / F.col("docs"))
    return with_document_frequency(postings).withColumn("score", score)


def extract_keywords(postings: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each document's top terms by TF-IDF."""
    postings = materialize(postings)
    scores = tf_idf(postings).repartition(tasks_for_rows(postings), "doc")
    top_terms = top_per_group(
        scores, ["doc"], [round_for_ranking("score").desc(), "term"], top_k
    )
    return top_terms.select("doc", "place", "term", "occurrences", "docs", "score")


def collocations(files: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute pointwise mutual information for bigrams that occur at least ``min_count`` times."""
    term_cols = ["first_term", "second_term"]
    bigrams = token_positions(files, *term_cols).dropna(subset="second_term")
    bigram_counts = materialize(
        bigrams.groupBy(*term_cols).agg(F.count("*").alias("pair_count"))
    )
    frequent = bigram_counts.filter(F.col("pair_count") >= min_count)
    for term_col in term_cols:
        marginal_counts = bigram_counts.groupBy(term_col).agg(
            F.sum("pair_count").alias(f"{term_col}_count")
        )
        frequent = skew_aware_lookup(
            frequent, marginal_counts, [term_col], weight=f"{term_col}_count"
        )
    total_bigrams = bigram_counts.agg(F.sum("pair_count")).scalar()
    lift = (F.col("pair_count") / F.col("first_term_count")) * (
        total_bigrams / F.col("second_term_count")
    )
    return frequent.select(*term_cols, "pair_count", F.log(lift).alias("pmi"))


def related_documents(
    postings: DataFrame, max_doc_freq: int = 50, top_k: int = 5
) -> DataFrame:
    """For each document, return the documents that share the most rare terms with it.

    Terms in more than ``max_doc_freq`` documents are filtered out before posting lists are collected,
    which bounds list size and keeps the work linear in the postings. Identical lists are exploded once.
    Lists store document numbers instead of names, and pairs are generated only in the task that ranks them.
    """
    term_docs = materialize(postings.select("term", "doc"))
    doc_numbers = materialize(
        number_rows(term_docs.select("doc").distinct().dropna(), ["doc"], "doc_no")
    )
    doc_numbers = broadcast_if_small(
        doc_numbers, measure_key_table(doc_numbers, "doc")[1]
    )
    rare = (
        with_document_frequency(term_docs)
        .filter(F.col("docs").between(2, max_doc_freq))
        .join(doc_numbers, "doc")
    )
    posting_lists = rare.groupBy("term").agg(
        F.sort_array(F.collect_list("doc_no")).alias("holders")
    )
    distinct_lists = materialize(
        posting_lists.groupBy("holders").agg(F.count("*").alias("terms"))
    )
    release(term_docs)

    exploded = distinct_lists.withColumn("doc_no", F.explode("holders"))
    related_no = F.explode(F.array_remove("holders", F.col("doc_no"))).alias(
        "related_no"
    )
    shared_counts = (
        exploded.repartition(tasks_for_rows(exploded.select(related_no)), "doc_no")
        .select("doc_no", related_no, "terms")
        .groupBy("doc_no", "related_no")
        .agg(F.sum("terms").alias("shared_terms"))
    )
    top = top_per_group(
        shared_counts, ["doc_no"], [F.desc("shared_terms"), "related_no"], top_k
    )
    names = doc_numbers.select(
        F.col("doc").alias("related_doc"), F.col("doc_no").alias("related_no")
    )
    return (
        top.join(doc_numbers, "doc_no")
        .join(names, "related_no")
        .select("doc", "place", "related_doc", "shared_terms")
    )


def matching_ads(postings: DataFrame, ads: DataFrame, top_k: int = 3) -> DataFrame:
    """Rank ads per document by matched keywords, then rate. ``ads`` has ``ad_id``, ``keyword_text``, ``rate``.

    An ad that matches only one keyword can qualify only if it is in that keyword's ``top_k``. So among
    the keywords where an ad is outside the ``top_k``, the one with the most ads is excluded from candidate
    generation and checked only against the resulting candidates. The result is exact, and avoids a
    Cartesian product of a hot keyword's ads and documents.
    """
    by_rate = [F.desc("rate"), "ad_id"]
    keyword = F.explode(F.array_distinct(text.tokens("keyword_text"))).alias("term")
    ad_terms = materialize(ads.select("ad_id", "rate", keyword))
    term_docs = materialize(
        postings.join(ad_terms, "term", "left_semi").select("term", "doc")
    )

    ad_counts = ad_terms.groupBy("term").agg(F.count("*").alias("crowd"))
    deferred = (
        skew_aware_lookup(ad_terms, ad_counts, ["term"], weight="crowd")
        .join(
            top_per_group(ad_terms, ["term"], by_rate, top_k),
            ["term", "ad_id"],
            "left_anti",
        )
        .groupBy("ad_id")
        .agg(F.max_by("term", F.struct("crowd", "term")).alias("deferred"))
    )
    probes = materialize(
        ad_terms.join(deferred, "ad_id", "left").filter(
            ~F.col("term").eqNullSafe(F.col("deferred"))
        )
    )
    # Force a sort-merge join: postings compress so well that Spark could broadcast them based on their size on disk.
    deferred_lookup = term_docs.select(
        "doc", F.col("term").alias("deferred"), F.lit(1).alias("extra")
    ).hint("merge")
    matches = (
        term_docs.join(probes, "term")
        .groupBy("doc", "ad_id", "rate", "deferred")
        .count()
        .join(deferred_lookup, ["doc", "deferred"], "left")
        .withColumn("matched", F.col("count") + F.coalesce("extra", F.lit(0)))
    )
    top_ads = top_per_group(matches, ["doc"], [F.desc("matched"), *by_rate], top_k)
    return top_ads.select("doc", "place", "ad_id", "matched", "rate")
