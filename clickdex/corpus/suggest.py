"""Query autocomplete and spelling correction based on the index vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickdex.operators.ranking import top_per_group
from clickdex.sources.scratch import materialize


def prefix_completions(
    vocabulary: DataFrame, max_prefix_length: int = 4, top_k: int = 5
) -> DataFrame:
    """Return the top terms per prefix by document frequency. ``vocabulary`` has ``term`` and ``docs``."""
    lengths = F.sequence(F.lit(1), F.least(F.length("term"), F.lit(max_prefix_length)))
    prefixed = vocabulary.select(
        "term", "docs", F.explode(lengths).alias("length")
    ).withColumn("prefix_text", F.left("term", "length"))
    top_terms = top_per_group(
        prefixed, ["prefix_text"], [F.desc("docs"), "term"], top_k
    )
    return top_terms.select("prefix_text", "place", "term", "docs")


def spelling_suggestions(
    vocabulary: DataFrame, words: DataFrame, max_edits: int = 2, top_k: int = 3
) -> DataFrame:
    """For each ``term`` in ``words``, return the closest vocabulary terms with a higher document frequency.

    Candidates come from a partition-based join (Pass-Join; Li, Deng, Wang and Feng, 2011). Each word is split
    into ``max_edits + 1`` segments, at least one of which must remain unedited and near its original position.
    This gives no false negatives and uses a fixed number of join keys per term, regardless of its length.
    """
    vocabulary = materialize(vocabulary.select("term", "docs"))
    segments = (
        words.select(
            F.col("term").alias("query_term"), F.length("term").alias("word_length")
        )
        .distinct()
        .withColumn("segment_no", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("segment", _segment("query_term", F.lit(0), max_edits))
    )
    probes = (
        vocabulary.select("term", "docs", F.inline(_alignments(max_edits)))
        .withColumn("word_length", F.length("term") - F.col("growth"))
        .withColumn("segment", _segment("term", F.col("shift"), max_edits))
    )
    # levenshtein returns -1 when the distance exceeds the threshold.
    distance = F.levenshtein("query_term", "term", max_edits).alias("distance")
    candidates = (
        probes.join(segments, ["word_length", "segment_no", "segment"])
        .select("query_term", F.col("term").alias("suggestion"), distance, "docs")
        .filter(F.col("distance") > 0)
        .distinct()
        .join(vocabulary.toDF("query_term", "own_docs"), "query_term", "left")
        .filter(F.col("docs") > F.coalesce("own_docs", F.lit(0)))
    )
    top_suggestions = top_per_group(
        candidates, ["query_term"], ["distance", F.desc("docs"), "suggestion"], top_k
    )
    return top_suggestions.select(
        "query_term", "place", "suggestion", "distance", "docs"
    )


def _segment(word_col: str, shift: Column, max_edits: int) -> Column:
    """Extract segment ``segment_no`` from ``word_col``, using the boundaries for ``word_length`` plus ``shift``."""

    def boundary(segment_no: Column) -> Column:
        return F.floor(F.col("word_length") * segment_no / (max_edits + 1)).cast("int")

    start = boundary(F.col("segment_no"))
    end = boundary(F.col("segment_no") + 1)
    return F.when(
        start + shift >= 0, F.substr(word_col, start + shift + 1, end - start)
    )


def _alignments(max_edits: int) -> Column:
    """Enumerate the possible shifts of an unedited segment for each length difference (``growth``).

    It suffices to find a segment ``n`` with at most ``n`` edits before it and the remaining edits after it.
    """
    return F.array(
        *(
            F.struct(
                F.lit(growth).alias("growth"),
                F.lit(segment_no).alias("segment_no"),
                F.lit(shift).alias("shift"),
            )
            for growth in range(-max_edits, max_edits + 1)
            for segment_no in range(max_edits + 1)
            for shift in range(-segment_no, segment_no + 1)
            if abs(growth - shift) <= max_edits - segment_no
        )
    )
