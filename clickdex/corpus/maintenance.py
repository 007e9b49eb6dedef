"""Incremental index maintenance: apply file inserts, updates and deletes without re-tokenizing unchanged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.corpus.documents import term_counts, visible_files
from clickdex.corpus.index import build_postings, term_totals
from clickdex.functions.text import base_name
from clickdex.operators.joins import broadcast_if_small, measure_key_table
from clickdex.operators.sizing import tasks_for_rows, tasks_for_texts
from clickdex.sources.scratch import materialize, release
from clickdex.sources.store import Table, TableStore, newest, summed

FILE_POSTINGS = Table(
    "file_postings",
    "doc string, file_path string, term string, occurrences bigint",
    keys=("doc", "file_path", "term"),
    fold=summed,
    live="occurrences > 0",
)
# Deleted files remain in this table as tombstones, so a late-arriving older update cannot restore them.
LAST_CHANGE = Table(
    "last_change",
    "file_path string, change_id bigint",
    keys=("file_path",),
    fold=newest,
)
DICTIONARY = Table(
    "dictionary",
    "term string, occurrences bigint, docs bigint",
    ("term",),
    summed,
    live="docs > 0",
)
CHANGED_POSTINGS = Table(
    "changed_postings",
    "term string, doc string, old_occurrences bigint, new_occurrences bigint",
    replaced=True,
)


def _aggregate_file_postings(
    file_postings: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum file-level postings per term and document.

    Repartitions first: few postings within a task share a document, so map-side aggregation would only waste memory.
    """
    repartitioned = file_postings.repartition(num_partitions, "term", "doc")
    return repartitioned.groupBy("term", "doc").agg(
        F.sum("occurrences").alias("occurrences")
    )


class IncrementalIndex:
    """Stores term counts per file and writes only deltas when applying changes."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def build(self, files: DataFrame, with_dictionary: bool = False) -> None:
        """Build the index from an initial snapshot of visible files. No-op if it already exists."""
        if self.store.current(FILE_POSTINGS):
            return
        with self.store.commit("build") as commit:
            repartitioned = files.repartition(tasks_for_texts(files), "file_path")
            file_postings = commit.write(
                FILE_POSTINGS, build_postings(repartitioned, "doc", "file_path")
            )
            if with_dictionary:
                commit.write(
                    DICTIONARY,
                    term_totals(
                        _aggregate_file_postings(
                            file_postings, tasks_for_rows(file_postings)
                        )
                    ),
                )

    def apply(self, changes: DataFrame, label: str = "changes") -> DataFrame:
        """Merge file changes and return the (term, document) pairs whose counts changed.

        A change is applied only if its ``change_id`` exceeds all others seen for that path, so the merge
        is idempotent and tolerates out-of-order changes.
        """
        changes = visible_files(changes)
        with self.store.commit(label) as commit:
            accepted = commit.write(LAST_CHANGE, self._accept(changes))
            affected_docs = accepted.select(
                base_name("file_path").alias("doc")
            ).distinct()
            affected_docs = broadcast_if_small(
                affected_docs, measure_key_table(affected_docs, "doc")[1]
            )
            old_postings = materialize(
                self.store.parts(FILE_POSTINGS, matching=affected_docs).select(
                    *FILE_POSTINGS.columns
                )
            )
            num_partitions = max(tasks_for_rows(old_postings), tasks_for_texts(changes))
            deltas = commit.write(
                FILE_POSTINGS,
                _posting_deltas(old_postings, changes, accepted, num_partitions),
            )
            changed_postings = commit.write(
                CHANGED_POSTINGS,
                _changed_postings(old_postings, deltas, num_partitions),
            )
            release(old_postings)
            if self.store.current(DICTIONARY):
                commit.write(DICTIONARY, _dictionary_deltas(changed_postings))
        self.store.compact(FILE_POSTINGS, LAST_CHANGE, DICTIONARY)
        return changed_postings

    def postings(self) -> DataFrame:
        """Return the current ``occurrences`` per ``term`` and ``doc``."""
        return _aggregate_file_postings(
            self.store.read(FILE_POSTINGS),
            tasks_for_rows(self.store.parts(FILE_POSTINGS)),
        )

    def dictionary(self) -> DataFrame:
        """Return ``occurrences`` and ``docs`` per ``term`` from the stored dictionary, or compute them if absent."""
        return (
            self.store.read(DICTIONARY)
            if self.store.current(DICTIONARY)
            else term_totals(self.postings())
        )

    def _accept(self, changes: DataFrame) -> DataFrame:
        latest = changes.groupBy("file_path").agg(F.max("change_id").alias("change_id"))
        applied = self.store.read(
            LAST_CHANGE, matching=latest.select("file_path")
        ).toDF("file_path", "applied")
        return latest.join(applied, "file_path", "left").filter(
            "applied IS NULL OR change_id > applied"
        )


def _posting_deltas(
    old_postings: DataFrame,
    changes: DataFrame,
    accepted: DataFrame,
    num_partitions: int,
) -> DataFrame:
    upserts = (
        changes.filter(F.col("change_kind") != "delete")
        .join(accepted, ["file_path", "change_id"], "left_semi")
        .select("doc", "file_path", "file_text")
        .repartition(num_partitions, "file_path")
        .distinct()
    )
    additions = term_counts(upserts, "doc", "file_path")
    retractions = old_postings.join(accepted, "file_path", "left_semi").withColumn(
        "occurrences", -F.col("occurrences")
    )
    deltas = additions.unionByName(retractions).repartition(
        num_partitions, "doc", "file_path"
    )
    return summed(deltas, FILE_POSTINGS.keys).filter(F.col("occurrences") != 0)


def _changed_postings(
    old_postings: DataFrame, deltas: DataFrame, num_partitions: int
) -> DataFrame:
    old_count = F.coalesce(F.sum("occurrences"), F.lit(0))
    return (
        old_postings.unionByName(
            deltas.withColumnRenamed("occurrences", "difference"),
            allowMissingColumns=True,
        )
        .repartition(num_partitions, "term", "doc")
        .groupBy("term", "doc")
        .agg(
            old_count.alias("old_occurrences"),
            (old_count + F.sum("difference")).alias("new_occurrences"),
        )
        .filter(F.col("old_occurrences") != F.col("new_occurrences"))
    )


def _dictionary_deltas(changed_postings: DataFrame) -> DataFrame:
    old_count = F.col("old_occurrences")
    new_count = F.col("new_occurrences")
    return changed_postings.groupBy("term").agg(
        F.sum(new_count - old_count).alias("occurrences"),
        (F.count_if(new_count > 0) - F.count_if(old_count > 0)).alias("docs"),
    )
