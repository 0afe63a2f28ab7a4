"""Connected components, using union-find within each task and graph contraction across tasks."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from leafcast.llm.arrays import hash_uint64
from leafcast.llm.workers import Columns, map_batches
from leafcast.operators.skew import salted_join
from leafcast.runtime import materialize_as_parquet

# About one million edges per chunk.
_BATCHES_PER_CHUNK = 100


class UnionFind:
    """Union-find over the nodes of one task. ``roots`` holds the smallest index in each node's component."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each node with ``component_id``, the smallest ``first_id`` in its connected component.

    ``nodes_df`` has the bigint key ``node`` and ``first_id``. ``edges_df`` has ``node`` and ``other``;
    edges are undirected and may contain duplicates. Nodes without edges are omitted.
    """
    members_df = materialize_as_parquet(
        _contract_graph(edges_df).join(nodes_df.select("node", "first_id"), "node")
    )
    component_ids_df = members_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(members_df, component_ids_df, ["group"]).select(
        "node", "component_id"
    )


def _contract_graph(edges_df: DataFrame) -> DataFrame:
    """Assign a ``group`` to each node with an edge by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

    Each iteration merges every node into the lowest-hash node that any task found connected to it. Candidates
    include its neighbours, so even a path graph shrinks by a constant factor and the iteration count is logarithmic.
    """
    mapping_dfs = []
    while not mapping_dfs or not edges_df.isEmpty():
        local_roots_df = map_batches(
            edges_df,
            partial(_find_local_roots, seed=len(mapping_dfs)),
            "node long, group long, hash long",
        )
        mapping_dfs.append(
            materialize_as_parquet(
                local_roots_df.groupBy("node").agg(
                    min_by("group", "hash").alias("group")
                )
            )
        )
        for _ in range(2):
            edges_df = salted_join(edges_df, mapping_dfs[-1], ["node"]).selectExpr(
                "other AS node", "group AS other"
            )
        cross_group_edges_df = edges_df.filter("node != other").selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges_df = materialize_as_parquet(cross_group_edges_df.distinct())

    groups_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        joined_df = salted_join(
            mapping_df, groups_df.toDF("group", "later"), ["group"], "left"
        )
        groups_df = joined_df.selectExpr("node", "coalesce(later, group) AS group")
    return groups_df


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[Columns]:
    """Map each node to the lowest-hash node in its component, separately for each chunk of edges."""
    for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["other"].to_numpy()]
        )
        hashes = hash_uint64(
            hash_uint64(endpoints.view(np.uint64)) + np.uint64(seed)
        ).view(np.int64)
        hashes, first_indices, inverse_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        union_find = UnionFind(len(hashes))
        union_find.link(*inverse_indices.reshape(2, -1))
        yield {
            "node": endpoints[first_indices],
            "group": endpoints[first_indices[union_find.roots]],
            "hash": hashes[union_find.roots],
        }
