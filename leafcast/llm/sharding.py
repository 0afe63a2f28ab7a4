"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on the hash ring, and a key maps to the next node clockwise. If that
node's shard is full, the key overflows to the following nodes. All keys in an arc (the hash range before
a node) share a probe sequence, so assignments are computed from per-arc row counts, and each row only
needs its rank within its arc.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, struct, xxhash64

from leafcast.functions.sql import column
from leafcast.operators.ordering import running_totals
from leafcast.runtime import create_small_dataframe, write_and_read

# Limits the size of the ring, per-arc counts and rank range table, which are all broadcast or collected.
MAX_VIRTUAL_NODES = 2**21


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index within the shard. Rows are shuffled once.

    Each shard gets at most ``1 + slack`` times the mean row count, rounded up. With no slack, shard sizes
    differ by at most one. Adding a shard reassigns roughly that shard's share of the rows, plus any
    overflow. Increasing ``virtual_nodes`` or ``slack`` reduces overflow.

    Null is treated as a regular key. Rows with equal keys are adjacent in unspecified order and can overflow
    like any other rows; heavily skewed keys are spread across tasks. Only the key is inspected, so texts may
    be null or of any length. Empty input returns no rows. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_VIRTUAL_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring has 1 to {MAX_VIRTUAL_NODES} virtual nodes, and slack is not negative"
        )
    positions, owners = _build_hash_ring(n_shards, virtual_nodes)

    def find_next_node(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(positions, hashes.to_numpy()) % len(positions))

    hashed = docs.select(
        struct("*").alias("row"), xxhash64(column(key).cast("string")).alias("hash")
    )
    hashed = hashed.withColumn("arc", arrow_udf(find_next_node, "long")("hash"))
    arc_counts = dict(hashed.groupBy("arc").count().collect())
    rank_ranges = create_small_dataframe(
        docs.sparkSession,
        _assign_rank_ranges(
            arc_counts,
            owners,
            _shard_capacities(sum(arc_counts.values()), n_shards, slack),
        ),
        "arc long, after long, until long, shard int, first_slot long",
    )
    assigned = (
        running_totals(hashed, ["arc"], ["hash"], {"rank": "1"}, rescan=True)
        .join(broadcast(rank_ranges), "arc")
        .filter("after < cum_rank AND cum_rank <= until")
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return assigned.select(
        *input_cols, "shard", expr("first_slot + cum_rank - after - 1 AS slot")
    )


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``, and return it."""
    return write_and_read(
        assigned.sortWithinPartitions("shard", "slot"), path, ["shard"]
    )


def _build_hash_ring(n_shards: int, virtual_nodes: int) -> tuple[np.ndarray, list[int]]:
    """Return the sorted virtual node positions and the shard owning each. Positions are stable across ring sizes."""
    node_keys = (
        f"{shard}/{node}".encode()
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    positions = np.fromiter(map(xxhash.xxh64_intdigest, node_keys), np.uint64).view(
        np.int64
    )
    order = np.argsort(positions)
    return positions[order], (order // virtual_nodes).tolist()


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(n_rows + math.floor(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _assign_rank_ranges(
    arc_counts: Mapping[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield rank ranges as (arc, after, until, shard, first_slot). Each range exhausts an arc or fills a shard.

    Overflow keys go to the back of the queue, so they never displace keys with a shorter probe distance.
    """
    loads = [0] * len(capacities)
    queue = deque((arc, arc, 0) for arc in sorted(arc_counts))
    while queue:
        arc, node, n_assigned = queue.popleft()
        shard = owners[node % len(owners)]
        if range_size := min(
            arc_counts[arc] - n_assigned, capacities[shard] - loads[shard]
        ):
            yield arc, n_assigned, n_assigned + range_size, shard, loads[shard]
            loads[shard] += range_size
        if n_assigned + range_size < arc_counts[arc]:
            queue.append((arc, node + 1, n_assigned + range_size))
