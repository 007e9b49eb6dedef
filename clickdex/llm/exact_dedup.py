"""Find documents with identical texts, using polynomial fingerprints followed by a byte-for-byte comparison.

The fingerprint of bytes ``b`` is ``sum(b[i] * base**i)`` modulo a prime, for two bases, along with the length.
It is composable: ``f(x + y) = f(x) + base**len(x) * f(y)``, so the chunks of a very large text are hashed by
different tasks, shifted by their offsets and summed. Texts that share a fingerprint are then compared chunk
by chunk with the canonical document (the one to keep), so a hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.llm.arrays import binary_array, byte_view, expand
from clickdex.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    apply_dedup_decisions,
    select_key_and_text,
    with_join_hint,
)
from clickdex.operators.joins import join_null_safe, skew_aware_lookup
from clickdex.sources.scratch import materialize, release

_FINGERPRINT_COLUMNS = ("n_bytes", "hash_a", "hash_b")
_CANONICAL_KEY = ("keep_id", "keep_key")

# The canonical document's chunks are replicated once per salt bucket of this many documents to compare.
_DUPLICATES_PER_SALT = 64


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprint parameters. They affect performance, never the deduplication result."""

    chunk_bytes: int = 64 * 1024
    prime: int = 2**31 - 1
    bases: tuple[int, int] = (742_938_285, 950_706_376)

    def __post_init__(self):
        if not (0 < self.chunk_bytes <= 2**24 and 1 < self.prime < 2**31):
            raise ValueError(
                "a chunk's sum must fit 64 bits: use chunks of up to 16 MiB and a prime below 2**31"
            )

    def shifted_hashes(
        self, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each ``chunk`` with its contribution to the text's fingerprint, given its ``offset``."""
        powers = np.ones((2, 1), np.int64)
        while powers.shape[1] < self.chunk_bytes:
            powers = np.hstack(
                [powers, powers * self._shift(powers.shape[1])[:, None] % self.prime]
            )
        for batch in chunks:
            data, bounds = byte_view(batch["chunk"])
            hashes = np.empty((2, len(batch)), np.int64)
            for row_idx, (start, end, offset) in enumerate(
                zip(bounds, bounds[1:], batch["offset"].to_pylist())
            ):
                chunk_hash = powers[:, : end - start] @ data[start:end] % self.prime
                hashes[:, row_idx] = (
                    chunk_hash * self._shift(offset) % self.prime
                    if offset
                    else chunk_hash
                )
            yield batch.drop_columns("chunk").append_column(
                "hash_a", hashes[0]
            ).append_column("hash_b", hashes[1])

    def _shift(self, length: int) -> np.ndarray:
        return np.array([pow(base, length, self.prime) for base in self.bases])


def mark_exact_duplicates(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add ``keep_id`` (the largest id with the same text), ``group_size`` (the text's row count) and ``kept`` to ``docs``.

    Texts are compared without normalization, and null equals empty. Rows with the same id and text all count
    toward ``group_size`` and share one value of ``kept``. A null id is kept only if the text has no other id.
    """
    decisions = _compute_dedup_decisions(docs, fingerprinter).select(
        *DOC_KEY, "keep_id", "group_size", "kept"
    )
    defaults = {
        "keep_id": F.col("doc_id").cast("long"),
        "group_size": F.lit(1),
        "kept": F.lit(True),
    }
    return join_on_doc_key(docs, with_join_hint(decisions)).withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def drop_exact_duplicates(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Deduplicate by text, keeping exactly one unchanged row with the largest id. Null and empty texts are equal."""
    return apply_dedup_decisions(docs, _compute_dedup_decisions(docs, fingerprinter))


def compute_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return the row count (``rows``) and fingerprint (``n_bytes``, ``hash_a``, ``hash_b``) of each document key."""
    texts = select_key_and_text(docs).withColumn("n_bytes", F.octet_length("text"))
    is_single_chunk = F.col("n_bytes") <= fingerprinter.chunk_bytes
    small_texts = texts.filter(is_single_chunk).withColumns(
        {"offset": F.lit(0).cast("long"), "chunk": F.col("text").cast("binary")}
    )
    large_text_chunks = _chunks(
        texts.filter(~is_single_chunk), fingerprinter.chunk_bytes
    ).repartition(*DOC_KEY, "offset")
    hashed = large_text_chunks.unionByName(small_texts.drop("text")).mapInArrow(
        fingerprinter.shifted_hashes,
        f"{DOC_KEY_SCHEMA}, n_bytes int, offset bigint, hash_a bigint, hash_b bigint",
    )
    # A duplicate row adds every chunk again, so the sums are divided by the row count.
    summed = hashed.groupBy(*DOC_KEY, "n_bytes").agg(
        F.count_if(F.col("offset") == 0).alias("rows"),
        *(
            F.sum(F.col(name).cast("decimal(28, 0)")).alias(name)
            for name in _FINGERPRINT_COLUMNS[1:]
        ),
    )
    return summed.withColumns(
        {
            name: F.expr(f"{name} div `rows`") % fingerprinter.prime
            for name in _FINGERPRINT_COLUMNS[1:]
        }
    )


def _compute_dedup_decisions(
    docs: DataFrame, fingerprinter: Fingerprinter
) -> DataFrame:
    """Return the deduplication decision for each document whose fingerprint occurs in more than one row."""
    passes = []
    unresolved = materialize(compute_fingerprints(docs, fingerprinter))
    # Documents that differ from their canonical document are regrouped among themselves. This only happens on a hash collision.
    while not passes or not unresolved.isEmpty():
        members = materialize(_select_canonical_candidates(unresolved))
        collisions = _find_hash_collisions(
            docs, members, fingerprinter.chunk_bytes
        ).withColumn("differs", F.lit(True))
        passes.append(materialize(join_null_safe(members, collisions, DOC_KEY, "left")))
        release(unresolved, members)
        unresolved = (
            passes[-1].filter("differs").select(*DOC_KEY, "rows", *_FINGERPRINT_COLUMNS)
        )

    verified = (
        reduce(DataFrame.unionByName, passes)
        .filter("differs IS NULL")
        .select(*DOC_KEY, *_CANONICAL_KEY, "rows", "kept")
    )
    sizes = verified.groupBy(*_CANONICAL_KEY).agg(F.sum("rows").alias("group_size"))
    decisions = materialize(
        skew_aware_lookup(verified, sizes, _CANONICAL_KEY, "group_size").withColumn(
            "repeated", F.col("rows") > 1
        )
    )
    release(*passes)
    return decisions


def _select_canonical_candidates(fingerprints: DataFrame) -> DataFrame:
    groups = fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.max(F.struct(*DOC_KEY)).alias("keeper"),
        F.count("*").alias("members"),
        F.sum("rows").alias("total"),
    )
    duplicate_groups = groups.filter(F.col("total") > 1).drop("total")
    members = skew_aware_lookup(
        fingerprints, duplicate_groups, _FINGERPRINT_COLUMNS, weight="members"
    ).dropna(subset="members")
    return members.select(
        *fingerprints.columns,
        *(
            F.col("keeper")[name].alias(alias)
            for name, alias in zip(DOC_KEY, _CANONICAL_KEY)
        ),
        (F.struct(*DOC_KEY) == F.col("keeper")).alias("kept"),
        F.ceil(F.col("members") / _DUPLICATES_PER_SALT).alias("lanes"),
    )


def _find_hash_collisions(
    docs: DataFrame, members: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of members that differ from their canonical document in any chunk. Lengths are known to be equal."""
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assignments = members.select(
        *DOC_KEY,
        *_CANONICAL_KEY,
        "kept",
        "rows",
        F.least("lanes", F.lit(4 * n_partitions)).alias("lanes"),
    )
    all_chunks = materialize(
        _chunks(
            join_on_doc_key(
                select_key_and_text(docs), with_join_hint(assignments), "inner"
            ),
            chunk_bytes,
        )
    )
    # Deduplicate the chunks of repeated rows to avoid a many-to-many join between a canonical document and its copies.
    chunks = all_chunks.filter(F.col("rows") == 1).union(
        all_chunks.filter(F.col("rows") > 1).distinct()
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    canonical_chunks = chunks.filter("kept").select(
        *_CANONICAL_KEY, "offset", F.col("chunk").alias("original"), all_salts
    )
    candidate_chunks = chunks.filter(~F.col("kept")).withColumn(
        "lane", F.pmod(F.xxhash64(*DOC_KEY), "lanes")
    )
    pairs = join_null_safe(
        candidate_chunks,
        canonical_chunks.hint("merge"),
        [*_CANONICAL_KEY, "offset", "lane"],
    )
    collisions = materialize(
        pairs.filter(F.col("chunk") != F.col("original")).select(*DOC_KEY).distinct()
    )
    release(all_chunks)
    return collisions


def _chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Replace ``text`` with one row per ``chunk`` of its bytes, along with the chunk's ``offset``."""
    schema = (
        texts.drop("text")
        .withColumns({"offset": F.lit(0).cast("long"), "chunk": F.lit(b"")})
        .schema
    )
    return texts.mapInArrow(partial(_cut, chunk_bytes), schema)


def _cut(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = byte_view(batch["text"])
        row_idx, chunk_idx = expand(-(-np.diff(bounds) // chunk_bytes))
        offsets = chunk_idx * chunk_bytes
        chunks = binary_array(
            data, np.append(bounds[row_idx] + offsets, len(data))
        ).cast(pa.binary())
        yield batch.drop_columns("text").take(row_idx).append_column(
            "offset", offsets
        ).append_column("chunk", chunks)
