"""PageRank and connected components over edge lists with string node IDs."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.operators.joins import (
    broadcast_if_small,
    skew_aware_lookup,
    measure_key_table,
)
from clickdex.sources.scratch import truncate_lineage, materialize, release

_BATCHES_PER_FOREST = 64


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    A score is the inflow from incoming edges plus a uniform base score that covers teleportation
    and dangling nodes. Scores sum to 1, so the base score is ``(1 - total inflow) / node count``.
    """
    nodes = materialize(nodes)
    node_count, node_bytes = measure_key_table(nodes, "node")
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    links = materialize(
        skew_aware_lookup(edges, out_weights, ["source"], weight="outgoing").select(
            F.col("source").alias("node"),
            "target",
            (damping * F.col("weight") / F.col("outgoing")).alias("share"),
        )
    )

    def with_score(df: DataFrame, inflows: DataFrame) -> DataFrame:
        base_score = (
            1 - inflows.agg(F.coalesce(F.sum("inflow"), F.lit(0.0))).scalar()
        ) / max(node_count, 1)
        joined = df.join(broadcast_if_small(inflows, node_bytes), "node", "left")
        return joined.withColumn("score", F.coalesce("inflow", F.lit(0.0)) + base_score)

    inflows = nodes.limit(0).withColumn("inflow", F.lit(0.0))
    for _ in range(iterations):
        inflows = truncate_lineage(
            with_score(links, inflows)
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        )
    release(edges, links)
    return with_score(nodes, inflows).select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with a representative node of its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, which shrinks the graph by a constant factor in each round, even for
    a path graph. Labels are then propagated back through the merges to the original nodes.
    """
    levels = []
    for seed in itertools.count():
        merges = materialize(_choose_merges(edges, seed))
        levels.append(merges)
        previous_edges = edges
        edges = materialize(_contract_edges(edges, merges))
        if seed:
            release(previous_edges)
        if edges.isEmpty():
            break

    labels = levels.pop().select("node", F.col("into").alias("component"))
    for merges in reversed(levels):
        parent_labels = materialize(
            labels.join(merges, "node").select(
                F.col("node").alias("into"), "component", "degree"
            )
        )
        propagated = skew_aware_lookup(
            merges.select("node", "into"), parent_labels, ["into"], weight="degree"
        )
        labels = propagated.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and merge target ``into``, the lowest-hash connected node found.

    Each task first runs union-find on its local edges, so the target is often well beyond a node's direct neighbours.
    """
    batches_per_forest = _BATCHES_PER_FOREST

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(itertools.islice(batches, batches_per_forest)):
            table = pa.Table.from_batches(buffered)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
            hashes[codes] = np.concatenate(
                [table["a_hash"].to_numpy(), table["b_hash"].to_numpy()]
            )
            hash_order = np.argsort(hashes, kind="stable")
            codes = np.argsort(hash_order)[codes]
            a, b = np.split(codes, 2)
            root = np.arange(len(hash_order))
            while not np.array_equal(root[a], root[b]):
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while not np.array_equal(root, root[root]):
                    root = root[root]
            node_ids = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": node_ids,
                    "into": node_ids.take(root),
                    "degree": np.bincount(codes),
                }
            )

    hashed = edges.select(
        "a", "b", *(F.xxhash64(F.lit(seed), end).alias(f"{end}_hash") for end in "ab")
    )
    local_roots = hashed.mapInArrow(
        find_local_roots, "node string, into string, degree bigint"
    )
    return local_roots.groupBy("node").agg(
        F.min_by("into", F.xxhash64(F.lit(seed), "into")).alias("into"),
        F.sum("degree").alias("degree"),
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    # Keep the original endpoints through both lookups so that a hub's rows stay distinct and spread across partitions.
    for end in "ab":
        edges = skew_aware_lookup(
            edges, merges.toDF(end, f"new_{end}", "degree"), [end], weight="degree"
        ).drop("degree")
    return (
        edges.select("new_a", "new_b")
        .toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
