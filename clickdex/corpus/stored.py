"""Indexes persisted as tables. Each build is committed atomically and replaces the previous one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickdex.corpus.index import document_numbers, posting_blocks, term_totals
from clickdex.operators.ordering import with_prefix_sums
from clickdex.operators.sizing import tasks_for_rows
from clickdex.sources.scratch import materialize, release
from clickdex.sources.store import Table, TableStore

TERM_BUCKETS = 16


def _term_bucketed_table(name: str, columns: str, unit: str) -> Table:
    schema = f"term string, {unit} string, {columns}, term_bucket int"
    return Table(
        name, schema, keys=("term", unit), replaced=True, partition_by=("term_bucket",)
    )


POSTINGS = _term_bucketed_table("postings", "occurrences bigint", unit="doc")
POSITIONS = _term_bucketed_table(
    "positions", "positions array<bigint>", unit="file_path"
)

DOCUMENT_NUMBERS = Table(
    "document_numbers", "doc string, doc_no bigint, file_count bigint", replaced=True
)
BLOCKS = Table(
    "blocks",
    "term string, block_no bigint, first_doc_no bigint, last_doc_no bigint, gaps array<bigint>, counts array<bigint>",
    replaced=True,
)

ROUTING = Table(
    "routing",
    "shard_no int, first_term string, last_term string, term_count bigint, weight bigint",
    replaced=True,
)
SHARDS = Table(
    "shards",
    "term string, doc string, occurrences bigint, shard_no int",
    replaced=True,
    partition_by=("shard_no",),
)


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(TERM_BUCKETS))


class IndexStore:
    """Read and write the index tables stored in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def read(self, table: Table) -> DataFrame:
        """Read the latest build of one of this module's tables."""
        return self.store.read(table).drop("term_bucket")

    def write_by_term(self, table: Table, df: DataFrame) -> None:
        """Write ``POSTINGS`` or ``POSITIONS`` for :meth:`fetch`.

        Rows are hash-bucketed by term and sorted within each bucket. The sort key includes the document,
        so a common term is spread over several tasks and files. The partition count scales with the row count.
        """
        sort_cols = ["term_bucket", *table.keys]
        bucketed = materialize(
            df.withColumn("term_bucket", _term_bucket(F.col("term")))
        )
        partitioned = bucketed.repartitionByRange(tasks_for_rows(bucketed), *sort_cols)
        with self.store.commit(table.name) as commit:
            commit.write(table, partitioned.sortWithinPartitions(*sort_cols))
        release(bucketed)

    def fetch(self, term: str, table: Table = POSTINGS) -> DataFrame:
        """Return one term's rows, pruning the scan to its bucket and the pages whose range includes it."""
        predicate = (F.col("term_bucket") == _term_bucket(F.lit(term))) & (
            F.col("term") == term
        )
        return self.store.read(table).filter(predicate).drop("term_bucket")

    def fetch_all(self, terms: DataFrame, table: Table = POSTINGS) -> DataFrame:
        """Return the rows for every ``term`` in ``terms``. For a few terms, only their pages are read."""
        if not self.store.current(table):
            raise FileNotFoundError(f"{self.store.path} holds no table of {table.name}")
        return self.store.read(table, matching=terms.select("term")).drop("term_bucket")

    def write_blocks(self, files: DataFrame, block_size: int = 128) -> None:
        """Write ``DOCUMENT_NUMBERS`` and the gap-encoded ``BLOCKS`` that refer to them."""
        with self.store.commit(BLOCKS.name) as commit:
            doc_numbers = commit.write(DOCUMENT_NUMBERS, document_numbers(files))
            commit.write(BLOCKS, posting_blocks(files, doc_numbers, block_size))

    def write_shards(self, postings: DataFrame, shard_count: int = 16) -> None:
        """Write ``SHARDS``, with one sorted partition per term range, and the ``ROUTING`` table of those ranges."""
        postings = materialize(postings)
        with self.store.commit(SHARDS.name) as commit:
            routing = commit.write(ROUTING, shard_routing(postings, shard_count))
            lower_bounds = [
                row.first_term for row in routing.select("first_term").collect()
            ]
            shard_no = sum(
                ((F.col("term") >= bound).cast("int") for bound in lower_bounds),
                F.lit(0),
            )
            partitioned = postings.repartitionByRange(
                tasks_for_rows(postings), "term", "doc"
            )
            sharded = partitioned.withColumn("shard_no", shard_no)
            commit.write(
                SHARDS, sharded.sortWithinPartitions("shard_no", "term", "doc")
            )
        release(postings)


def shard_routing(postings: DataFrame, shard_count: int) -> DataFrame:
    """Split the terms into at most ``shard_count`` contiguous ranges with roughly equal posting counts.

    Each term is assigned to the range containing its first posting, so a range exceeds its target size
    by less than the posting count of its last term.
    """
    offsets = with_prefix_sums(
        term_totals(postings).select("term", "docs"),
        [],
        ["term"],
        {"before": F.col("docs")},
    )
    range_id = F.call_function(
        "div", F.col("before") * shard_count, F.lit(max(postings.count(), 1))
    )
    ranges = offsets.groupBy(range_id.alias("share")).agg(
        F.min("term").alias("first_term"),
        F.max("term").alias("last_term"),
        F.count("*").alias("term_count"),
        F.sum("docs").alias("weight"),
    )
    return ranges.withColumn(
        "shard_no", F.row_number().over(Window.orderBy("share"))
    ).select(*ROUTING.columns)
