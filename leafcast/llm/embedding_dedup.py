"""Near-duplicate vector detection using a pivot-permutation index (Tellez, Chavez and Navarro, 2013).

A vector's signature is the ordered list of its nearest pivots, and the vector is indexed in the posting
lists of the first few. Two vectors in a posting list form a candidate pair if their signatures share
enough pivots. Exact cosine similarity is only used to verify candidate pairs.

Pivots are random directions rather than sampled rows, so a large cluster of near duplicates cannot skew
their distribution. The probability of finding a pair depends only on its angle, which allows recall to
be estimated in advance.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from leafcast.functions.sql import column
from leafcast.llm.components import UnionFind, connected_components
from leafcast.llm.workers import Columns, map_groups
from leafcast.operators.skew import skew_aware_join, salted_join, get_shuffle_partitions
from leafcast.runtime import materialize_as_parquet, distribute_library

# Pivots per signature, posting lists per vector, and minimum shared pivots for a candidate pair.
DESCRIBED, POSTED, MIN_SHARED = 16, 6, 3

# Minimum recall for pairs exactly at the similarity threshold. Recall is higher for more similar pairs.
MIN_RECALL = 0.97

MAX_PIVOTS = 2**16
TILE_SIZE = 2048

_MAX_MATRIX_CELLS = 2**21
_RECALL_SAMPLE_PAIRS = 2000
_BLOCKING_KEYS = ("label", "length")


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster vectors with the same ``label`` and dimension whose cosine similarity is at least ``threshold``.

    Returns one row per vector: its key, ``n_links`` (the number of matches), ``component_id`` (the smallest
    key in its connected component) and ``kept``, which is true for that smallest key. Similarity is computed
    in double precision. Exact duplicates are indexed once. Long posting lists are compared in tiles, and
    each task returns only match counts and a spanning forest rather than all matching pairs.

    A row has no matches if its label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Duplicate rows match each other. A null key can match, but is never used as a
    component ID or marked as kept. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a cosine above 0")
    label_col = column(label) if label else lit(0)
    input_df = vectors_df.select(
        column(key).alias("id"),
        column(vector).alias("vector"),
        label_col.alias("label"),
    )
    is_valid = expr(
        "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    hash_cols = [
        xxhash64(lit(seed), "label", "vector").alias(f"half_{seed}")
        for seed in range(2)
    ]
    input_df = input_df.withColumn("content", when(is_valid, struct(*hash_cols)))
    nodes_df = materialize_as_parquet(
        input_df.filter(is_valid)
        .groupBy("content", "label", size("vector").alias("length"), "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    matches_df = materialize_as_parquet(
        _verify_candidates(nodes_df, threshold, tile_size)
    )
    node_results_df = (
        nodes_df.select("node", "content", "first_id", "copies")
        .join(
            matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(
            connected_components(nodes_df, matches_df.select("node", "other")),
            "node",
            "left",
        )
    )
    component_id = coalesce("component_id", "first_id", "id")
    return salted_join(
        input_df.select("id", "content"), node_results_df, ["content"], "left"
    ).select(
        col("id").alias(key),
        expr("coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def find_nearest_pivots(unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the indices of the ``DESCRIBED`` nearest pivots for each unit vector, nearest first."""
    signatures = []
    for chunk in np.array_split(
        unit_vectors, len(unit_vectors) * len(pivots) // _MAX_MATRIX_CELLS + 1
    ):
        distances = -(chunk.astype(np.float32) @ pivots.T)
        nearest = np.argpartition(distances, DESCRIBED - 1)[:, :DESCRIBED]
        signatures.append(
            np.take_along_axis(
                nearest, np.argsort(np.take_along_axis(distances, nearest, 1)), 1
            )
        )
    return np.concatenate(signatures)


def estimate_recall(pivots: np.ndarray, cosine: float) -> float:
    """Estimate the fraction of random pairs with exactly this cosine similarity that become candidates."""
    rng = np.random.default_rng(1)
    left, orthogonal = (
        _l2_normalize(rng.standard_normal((_RECALL_SAMPLE_PAIRS, pivots.shape[1])))
        for _ in range(2)
    )
    orthogonal = _l2_normalize(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    is_shared = (
        find_nearest_pivots(left, pivots)[:, :, None]
        == find_nearest_pivots(right, pivots)[:, None, :]
    )
    return float(
        np.mean(
            is_shared[:, :POSTED, :POSTED].any(axis=(1, 2))
            & (is_shared.sum(axis=(1, 2)) >= MIN_SHARED)
        )
    )


@functools.lru_cache(maxsize=4)
def choose_pivots(length: int, wanted: int, threshold: float) -> np.ndarray | None:
    """Generate ``wanted`` pivots and halve the set until it meets ``MIN_RECALL``, or return None if it never does.

    The seed is fixed so that every task gets the same pivots.
    """
    pivots = _l2_normalize(
        np.random.default_rng(0).standard_normal((wanted, length), np.float32)
    )
    while length > 1 and len(pivots) >= DESCRIBED:
        if estimate_recall(pivots, threshold) >= MIN_RECALL:
            return pivots
        pivots = pivots[: len(pivots) // 2]
    return None


def _verify_candidates(
    nodes_df: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Verify candidate pairs and return the union-find root and match count per matched node and tile pair."""
    distribute_library(nodes_df.sparkSession)
    max_block_size = (
        nodes_df.groupBy(*_BLOCKING_KEYS).count().agg(F.max("count")).first()[0] or 0
    )
    # This pivot count roughly balances the cost of computing signatures against scanning the posting lists.
    max_pivots = min(MAX_PIVOTS, max(4 * DESCRIBED, 3 * math.isqrt(max_block_size)))

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        # Without usable pivots, all vectors get the same signature, which falls back to an all-pairs comparison.
        signatures = np.tile(np.arange(DESCRIBED, dtype=np.int32), (len(vectors), 1))
        lengths = pc.list_value_length(vectors).to_numpy()
        for length in np.unique(lengths).tolist():
            if (pivots := choose_pivots(length, max_pivots, threshold)) is not None:
                mask = lengths == length
                signatures[mask] = find_nearest_pivots(
                    _l2_normalize(_to_matrix(vectors.filter(mask), np.float64)), pivots
                )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * DESCRIBED, signatures.ravel()
        )

    signatures_df = nodes_df.withColumn(
        "pivots", arrow_udf(compute_signatures, "array<int>")("vector")
    )
    signatures_df = materialize_as_parquet(
        signatures_df.select(*_BLOCKING_KEYS, "node", "copies", "vector", "pivots")
    )
    postings_df = signatures_df.withColumn(
        "pivot", explode(F.slice("pivots", 1, POSTED))
    )
    tile_counts_df = postings_df.groupBy(*_BLOCKING_KEYS, "pivot").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    n_tiles = coalesce("n_tiles", lit(1))
    tiled_df = (
        skew_aware_join(
            postings_df,
            tile_counts_df.filter("n_tiles > 1"),
            [*_BLOCKING_KEYS, "pivot"],
            "left",
        )
        .withColumn("tile", pmod(xxhash64("node"), n_tiles))
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
    )
    tile_pair_keys = [*_BLOCKING_KEYS, "pivot", "low", "high"]
    # The comparison is CPU-heavy for its input size, so set the partition count to prevent AQE coalescing.
    grouped = tiled_df.repartition(
        get_shuffle_partitions(nodes_df.sparkSession), *tile_pair_keys
    ).groupBy(*tile_pair_keys)
    return map_groups(
        grouped,
        lambda postings: _compare_tiles(postings, threshold),
        "node long, other long, n_links long",
    )


def _compare_tiles(postings: pa.Table, threshold: float) -> Columns:
    """Verify candidate pairs between two tiles of a posting list.

    To avoid double counting, a pair is only counted in the lowest-numbered list that contains both vectors.
    """
    pivot, low_tile, high_tile = (
        postings[name][0].as_py() for name in ("pivot", "low", "high")
    )
    node_ids, copy_counts, tile_ids = (
        postings[name].to_numpy() for name in ("node", "copies", "tile")
    )
    signatures = _to_matrix(postings["pivots"], np.int32)
    unit_vectors = _l2_normalize(_to_matrix(postings["vector"], np.float64))
    lower_pivots = np.where(signatures[:, :POSTED] < pivot, signatures[:, :POSTED], -1)
    left_rows = np.flatnonzero(tile_ids == low_tile)
    right_rows = np.flatnonzero(tile_ids == high_tile)

    union_find = UnionFind(len(postings))
    n_links = np.zeros(len(postings), np.int64)
    for left_chunk in np.array_split(
        left_rows, len(left_rows) * len(right_rows) // _MAX_MATRIX_CELLS + 1
    ):
        is_candidate = (
            _count_shared_pivots(signatures[left_chunk], signatures[right_rows])
            >= MIN_SHARED
        )
        is_candidate &= (
            _count_shared_pivots(lower_pivots[left_chunk], lower_pivots[right_rows])
            == 0
        )
        if low_tile == high_tile:
            is_candidate &= left_chunk[:, None] < right_rows
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left_candidates = left_chunk[left_mask]
        right_candidates = right_rows[right_mask]
        is_match = is_candidate[np.ix_(left_mask, right_mask)] & (
            unit_vectors[left_candidates] @ unit_vectors[right_candidates].T
            >= threshold
        )
        n_links[left_candidates] += is_match @ copy_counts[right_candidates]
        n_links[right_candidates] += copy_counts[left_candidates] @ is_match
        left_matches, right_matches = np.nonzero(is_match)
        union_find.link(left_candidates[left_matches], right_candidates[right_matches])
    matched_rows = np.flatnonzero(n_links)
    return {
        "node": node_ids[matched_rows],
        "other": node_ids[union_find.roots[matched_rows]],
        "n_links": n_links[matched_rows],
    }


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows, using an inverted index of the right rows."""
    left_pivots, inverse = np.unique(left, return_inverse=True)
    rows, ranks = np.nonzero(np.isin(right, left_pivots) & (right >= 0))
    inverted_index = np.zeros((len(left_pivots), len(right)), np.uint8)
    inverted_index[np.searchsorted(left_pivots, right[rows, ranks]), rows] = 1
    return sum(inverted_index[indices] for indices in inverse.reshape(left.shape).T)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(dtype)
        .reshape(len(list_array), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
