"""Parquet tables with atomic commits, which stay consistent even if a job fails mid-write.

A job writes its changes to new ``<table>/commit=<name>`` directories, then creates one empty marker file in
``_commits`` whose name lists them. Readers ignore data without a marker, so a commit is atomic across tables.
Reads use plain Spark: a Parquet scan of the commit directories, plus a ``groupBy`` if the table has a merge key.
Files are never overwritten, moved or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickdex.operators.joins import join_null_safe
from clickdex.operators.sizing import tasks_for_rows
from clickdex.sources import filesystem

COMMIT_COLUMN = "commit"

# Reserved label for compaction commits; jobs cannot use it.
_COMPACTION = "_compaction"

# Appended to a table name in a commit marker when the commit is a full snapshot of that table.
_FULL_SNAPSHOT_MARKER = "!"

# Up to this many keys are pushed down as a scan filter, so Parquet pages that cannot contain them are skipped.
_SMALL_LOOKUP_MAX_KEYS = 256
_PAGE_ROWS = 2048

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def _value_columns(changes: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in changes.columns if name not in (*keys, COMMIT_COLUMN)]


def newest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge upserts by keeping the row from the latest commit for each key."""
    latest_row = F.max_by(F.struct(*_value_columns(changes, keys)), COMMIT_COLUMN)
    return changes.groupBy(*keys).agg(latest_row.alias("row")).select(*keys, "row.*")


def summed(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge counters by summing each value column across commits for each key."""
    return changes.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _value_columns(changes, keys))
    )


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. By default, each commit appends rows.

    Attributes:
        keys: primary key columns. Files are sorted by them, and lookups filter on the first.
        fold: function that merges rows with the same key across commits.
        live: SQL predicate; a key whose merged row fails it is treated as deleted.
        replaced: whether each commit is a full snapshot of the table.
        partition_by: partition columns.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    fold: MergeFunction | None = None
    live: str | None = None
    replaced: bool = False
    partition_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


@dataclass(frozen=True)
class Commit:
    """An in-progress commit."""

    store: TableStore
    name: str
    tables: list[str] = field(default_factory=list)

    def write(self, table: Table, df: DataFrame, replace: bool = False) -> DataFrame:
        """Write ``df`` to ``table``, as a full snapshot if ``replace`` is set, and return a scan of the written rows."""
        commit_dir = self.store.folder(table, self.name)
        df = df.select(*table.columns)
        writer = df.write
        if table.keys and not table.partition_by:
            writer = df.sortWithinPartitions(*table.keys).write.option(
                "parquet.page.row.count.limit", _PAGE_ROWS
            )
        writer.partitionBy(*table.partition_by).parquet(commit_dir)
        self.tables.append(
            table.name + _FULL_SNAPSHOT_MARKER * (replace or table.replaced)
        )
        return self.store.scan(table, [commit_dir]).drop(COMMIT_COLUMN)


def label_of(commit: str) -> str:
    """Extract the label from a commit name of the form ``<number>.<attempt>.<label>``."""
    return commit.rpartition(".")[2]


class TableStore:
    """A directory of tables that share a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self, table: Table | None = None) -> list[str]:
        """List completed commits, oldest first, optionally only those that wrote to ``table``."""
        markers = self._markers()
        return [
            name
            for name, _, *tables in markers
            if table is None
            or {table.name, table.name + _FULL_SNAPSHOT_MARKER} & set(tables)
        ]

    def labels(self) -> list[str]:
        """List the labels of all :meth:`commits`."""
        return [label_of(name) for name in self.commits()]

    def current(self, table: Table) -> list[str]:
        """List a table's active commits: the latest full snapshot and all later commits."""
        active_commits = []
        for name, _, *tables in self._markers():
            if table.name + _FULL_SNAPSHOT_MARKER in tables:
                active_commits = [name]
            elif table.name in tables:
                active_commits.append(name)
        return active_commits

    def note_of(self, label: str) -> str | None:
        """Return the note of the latest completed commit with this label, or None. Jobs use it to track their progress."""
        return next(
            (
                unquote(note)
                for name, note, *_ in reversed(self._markers())
                if label_of(name) == label
            ),
            None,
        )

    def commit(self, label: str, note: str = "") -> AbstractContextManager[Commit]:
        """Open a commit that is published if the ``with`` block succeeds. ``note`` must fit in a file name."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", label):
            raise ValueError(
                f"a commit label has only letters, digits and inner '_' or '-': {label!r}"
            )
        return self._commit(label, note)

    @contextmanager
    def _commit(self, label: str, note: str = "") -> Iterator[Commit]:
        commit = Commit(
            self, f"{len(self._markers()) + 1:010d}.{uuid.uuid4().hex[:12]}.{label}"
        )
        yield commit
        marker = "+".join([commit.name, quote(note, safe=""), *commit.tables])
        filesystem.create_marker(self.spark, f"{self.path}/_commits/{marker}")

    def folder(self, table: Table, commit: str) -> str:
        """Return a table's data directory for the given commit."""
        return f"{self.path}/{table.name}/{COMMIT_COLUMN}={commit}"

    def scan(self, table: Table, commit_dirs: Sequence[str]) -> DataFrame:
        """Read a table's unmerged rows from the given directories, including the commit column."""
        schema = f"{table.schema}, {COMMIT_COLUMN} string"
        if not commit_dirs:
            return (
                self.spark.range(1)
                .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{table.name}"
        )
        return reader.parquet(*commit_dirs).select(*table.columns, COMMIT_COLUMN)

    def parts(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Return the rows that :meth:`read` would merge, including the commit column.

        ``matching`` holds the key values to filter by, and is evaluated more than once. If it has few distinct values
        of the first key, such as one day or a search's terms, predicate pushdown skips most of a large table.
        """
        commits = self.current(table)
        df = self.scan(table, [self.folder(table, name) for name in commits])
        if matching is None or not commits:
            return df
        if (key := table.keys[0]) in matching.columns:
            values = [
                value
                for (value,) in matching.select(key)
                .distinct()
                .take(_SMALL_LOOKUP_MAX_KEYS + 1)
            ]
            if len(values) <= _SMALL_LOOKUP_MAX_KEYS:
                df = df.filter(
                    F.col(key).isin([value for value in values if value is not None])
                    | F.col(key).isNull()
                )
        return join_null_safe(df, matching, matching.columns, "left_semi")

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the current state of a table, optionally filtered to the keys in ``matching``."""
        df = self.parts(table, matching)
        if table.fold is not None and len(self.current(table)) > 1:
            if matching is None and table.keys:
                # Keys are unique within a commit, so map-side aggregation would fill task memory for little benefit.
                df = df.repartition(tasks_for_rows(df), *table.keys)
            df = table.fold(df, table.keys)
        df = df.select(*table.columns)
        return df if table.live is None else df.filter(table.live)

    def history(self, table: Table) -> DataFrame:
        """Return a table's change history, merged per commit ``label``."""
        commits = [
            name for name in self.commits(table) if label_of(name) != _COMPACTION
        ]
        df = self.scan(table, [self.folder(table, name) for name in commits])
        df = df.withColumn("label", F.substring_index(COMMIT_COLUMN, ".", -1))
        if table.fold is not None and len(set(map(label_of, commits))) < len(commits):
            df = table.fold(df, [*table.keys, "label"])
        return df.select(*table.columns, "label")

    def compact(self, *tables: Table, beyond: int = 32) -> None:
        """Rewrite each table as a merged, sorted snapshot once it has more than ``beyond`` active commits.

        The threshold grows by one for every eight commits, keeping rewrite cost proportional to the data loaded.
        """
        for table in tables:
            num_active_commits = len(self.current(table))
            if (
                num_active_commits > beyond
                and num_active_commits > beyond + len(self.commits(table)) // 8
            ):
                df = self.read(table)
                with self._commit(_COMPACTION) as commit:
                    snapshot_df = (
                        df.repartitionByRange(*table.keys, F.xxhash64(*table.columns))
                        if table.keys
                        else df
                    )
                    commit.write(table, snapshot_df, replace=True)

    def superseded(self, table: Table) -> list[str]:
        """List the commit directories needed only by :meth:`history`, which a retention policy may delete."""
        active_commits = set(self.current(table))
        commit_dirs = (
            self.folder(table, name)
            for name in self.commits(table)
            if name not in active_commits
        )
        return [
            commit_dir
            for commit_dir in commit_dirs
            if filesystem.exists(self.spark, commit_dir)
        ]

    def _markers(self) -> list[list[str]]:
        """Parse the commit markers into ``[name, note, *tables]`` lists, oldest first."""
        return [
            marker.split("+")
            for marker in filesystem.list_names(self.spark, f"{self.path}/_commits")
        ]
