"""Near-duplicate text detection using SimHash and an exact, tiled comparison of fingerprints.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, and the
same holds for any subset of the 64 bits. The bits are split into parts, fingerprints are bucketed into
cells by their per-part popcounts, and cells are split into tiles. Two tiles are compared only if their
popcounts differ by at most the radius in total. The number of parts grows with the number of
fingerprints, so each cell holds about one tile and only the number of neighboring cells increases.
Neither the number of parts nor the tile size affects the result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from leafcast.functions.sql import column, literal
from leafcast.llm.components import UnionFind, connected_components
from leafcast.llm.workers import Columns, map_batches, records, with_computed_columns
from leafcast.operators.skew import salted_join, get_shuffle_partitions
from leafcast.runtime import checkpoint, materialize_as_parquet

SEED = 42
TILE_SIZE = 4096

_MAX_PARTS = 16
_SHINGLES_PER_BATCH = 2**16
_PAIRS_PER_BATCH = 2**16


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Return the SimHash as a signed int64. A bit is set if it is set in over half of the XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each document's key, ``fingerprint`` and ``component_id`` (the smallest key in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``radius``. Texts are never shuffled,
    and fingerprints are deduplicated before comparison.

    Null and empty texts have fingerprint 0 and are grouped as usual. Long texts are not truncated.
    Duplicate rows are preserved. Rows with null keys are grouped too, but ``component_id`` is null only
    if every key in the group is null. Empty input returns no rows. Other columns are ignored.
    """
    fingerprints = _fingerprints(docs, column(key), column(text), shingle_size)
    nodes = materialize_as_parquet(
        fingerprints.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    labels = connected_components(
        nodes, link_similar_fingerprints(nodes, radius, tile_size)
    )
    groups = nodes.join(labels, "node", "left").select(
        "node", coalesce("component_id", "first_id").alias("smallest")
    )
    members = salted_join(fingerprints, groups, ["node"]).select(
        "id", "node", "smallest"
    )
    return members.toDF(key, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each group from ``find_near_duplicate_groups``, with all its columns.

    Null keys sort last, ties are broken by text hash, and only one copy of a duplicate row is kept.
    """
    sort_key = struct(
        column(key).isNull().alias("last"),
        column(key).alias("key"),
        xxhash64(column(text)),
    )
    keyed = docs.select(
        sort_key.alias("id"), column(text).alias("text"), struct("*").alias("row")
    )
    canonical = find_near_duplicate_groups(
        keyed, shingle_size, radius, key="id"
    ).filter("id = component_id")
    # Match the join key types exactly so the join reuses the shuffle from dropDuplicates.
    deduplicated = keyed.select(
        col("id").cast(canonical.schema["id"].dataType), "row"
    ).dropDuplicates(["id"])
    return deduplicated.join(canonical, "id", "left_semi").select("row.*")


def link_similar_fingerprints(
    nodes: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``node``, ``other``) between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as the full set of pairs within Hamming distance ``radius``.
    """
    masks = _part_masks(nodes.count(), radius, tile_size)
    base = masks[0].bit_count() + 1
    popcounts = [
        bit_count(col("node").bitwiseAND(_to_signed_int64(mask))).cast("long")
        for mask in masks
    ]
    bucketed = nodes.select(
        "node",
        sum(count * base**part for part, count in enumerate(popcounts)).alias("cell"),
    )
    cells = materialize_as_parquet(
        bucketed.groupBy("cell").agg(ceil(F.count("*") / tile_size).alias("n_tiles"))
    )
    tiles = checkpoint(
        salted_join(bucketed, cells, ["cell"])
        .groupBy("cell", pmod(xxhash64("node"), col("n_tiles")).alias("tile"))
        .agg(collect_list("node").alias("prints"))
    )

    tile_keys = cells.select(
        "cell", explode(sequence(lit(0), col("n_tiles") - 1)).alias("tile")
    )
    offsets_sql = ", ".join(
        map(literal, _neighbor_cell_offsets(len(masks), base, radius))
    )
    pairs = (
        tile_keys.selectExpr("*", f"explode(array({offsets_sql})) AS step")
        .withColumn("other_cell", col("cell") + col("step"))
        .join(tile_keys.toDF("other_cell", "other_tile"), "other_cell")
        .filter("step > 0 OR tile <= other_tile")
        .join(tiles, ["cell", "tile"])
        # Comparison is CPU-heavy relative to the data size, so prevent Spark from coalescing these partitions.
        .repartition(
            get_shuffle_partitions(nodes.sparkSession), "other_cell", "other_tile"
        )
        .join(
            tiles.toDF("other_cell", "other_tile", "others").hint("shuffle_hash"),
            ["other_cell", "other_tile"],
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pair in records(batches):
            edges = _compare_tiles(
                pair["prints"].values.to_numpy(),
                pair["others"].values.to_numpy(),
                radius,
            )
            if len(edges["node"]):
                yield edges

    return materialize_as_parquet(
        map_batches(
            pairs.select("prints", "others"), find_edges, "node long, other long"
        )
    )


def _fingerprints(
    docs: DataFrame, key: Column, text: Column, shingle_size: int
) -> DataFrame:
    if shingle_size < 1:
        raise ValueError("a shingle has at least one word")

    def hash_texts(texts: pa.Array) -> Columns:
        return {
            "node": [
                fingerprint(text, shingle_size)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    keyed = docs.select(key.alias("id"), text.alias("text"))
    return materialize_as_parquet(
        with_computed_columns(keyed, col("text"), hash_texts, "node long").drop("text")
    )


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> Columns:
    """Return a spanning forest of two tiles' pairs within ``radius``, which has fewer edges than fingerprints."""
    forest = UnionFind(len(left) + len(right))
    batch_size = max(1, _PAIRS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        distances = np.bitwise_count(
            (left[start : start + batch_size, None] ^ right).view(np.uint64)
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            forest.link(start + rows, len(left) + columns)
    fingerprints = np.concatenate([left, right])
    is_non_root = fingerprints != fingerprints[forest.roots]
    return {
        "node": fingerprints[is_non_root],
        "other": fingerprints[forest.roots[is_non_root]],
    }


def _part_masks(n_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Return bitmasks that split the 64 bits round-robin into the fewest parts for a typical cell to fit in one tile.

    The number of parts stops increasing before a cell's neighbor count would exceed ``tile_size``.
    """
    n_parts = 1
    while (
        n_parts < _MAX_PARTS
        and n_fingerprints > tile_size * (64 * math.pi / n_parts) ** (n_parts / 2)
        and len(_neighbor_cell_offsets(n_parts + 1, 2 * radius + 1, radius))
        <= tile_size
    ):
        n_parts += 1
    return [
        sum(1 << bit for bit in range(part, 64, n_parts)) for part in range(n_parts)
    ]


def _neighbor_cell_offsets(n_parts: int, base: int, radius: int) -> list[int]:
    """Return the non-negative cell id offsets reachable within ``radius`` bit flips. Ids have one digit per part."""
    deltas = [0, *(sign * base**part for part in range(n_parts) for sign in (1, -1))]
    offsets = {0}
    for _ in range(radius):
        offsets = {offset + delta for offset in offsets for delta in deltas}
    return sorted(offset for offset in offsets if offset >= 0)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
