"""Skew-aware ordered window operations.

A window function processes each group in a single task. To avoid that, hot groups are first
range-partitioned into chunks by sort key. Windows run within each chunk, and one summary row per
chunk propagates state to the next.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from leafcast.functions import sql
from leafcast.operators import skew
from leafcast.runtime import checkpoint

CHUNK = "_chunk"

# Capping the chunk count bounds the size of both broadcasts below. Beyond the cap, chunks get larger.
MAX_CHUNKS = 100_000

# Sampled boundaries produce uneven chunks, so target an average size smaller than a slice (salt bucket).
_CHUNKS_PER_SLICE = 4


@dataclass(frozen=True)
class ChunkPlan:
    """Chunk boundaries for a DataFrame's hot groups. Rows with equal sort keys share a chunk."""

    group_hash: str
    hot_hashes: Collection[int]
    position: str
    borders: DataFrame
    max_borders: int

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(sql.is_in(self.group_hash, self.hot_hashes))

    def has_large_ties(self) -> bool:
        """Return whether enough rows share a sort key to risk an oversized chunk."""
        return not self.borders.filter(
            f"_sampled - size(_borders) >= {_CHUNKS_PER_SLICE}"
        ).isEmpty()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``CHUNK``: the number of the group's boundaries at or before the row, or 0 if it has none.

        Do not filter on the new column right away. Spark would push the filter down and inline the
        binary search, which takes one projection per bit, into an exponentially large expression.
        """
        keyed_df = df.selectExpr(
            "*", f"{self.group_hash} AS _key", f"{self.position} AS _position"
        )
        chunked_df = keyed_df.join(broadcast(self.borders), "_key", "left").withColumn(
            CHUNK, lit(0)
        )
        for bit in reversed(range(self.max_borders.bit_length())):
            step = 1 << bit
            reached_boundary = f"get(_borders, {CHUNK} + {step - 1}) <= _position"
            chunked_df = chunked_df.withColumn(
                CHUNK, expr(f"{CHUNK} + IF({reached_boundary}, {step}, 0)")
            )
        return chunked_df.select(*df.columns, CHUNK)


def plan_chunks(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> ChunkPlan | None:
    """Choose chunk boundaries for the hot groups, or return None if no group is hot.

    Boundaries are randomly sampled rows, so chunk sizes are roughly equal for any value distribution.
    """
    if skew.fits_in_single_task(df):
        return None
    sort_key = f"struct({', '.join(map(sql.identifier, order))})"
    sample_df = checkpoint(
        skew.sample_keys(df, group_cols, f"{sort_key} AS _position").hint("rebalance")
    )
    hot_keys = skew.find_hot_keys(sample_df)
    if not hot_keys:
        return None
    n_slices = sum(hot_keys.values())
    n_chunks = min(MAX_CHUNKS, int(_CHUNKS_PER_SLICE * n_slices))
    max_boundaries = 2 * n_chunks
    # Checkpoint the boundaries so they are identical for every reader and every task retry.
    boundaries_df = checkpoint(
        sample_df.filter(sql.is_in("_key", hot_keys))
        .sample(
            min(
                1.0,
                n_chunks
                / n_slices
                / skew.get_sample_rows_per_salt_bucket(df.sparkSession),
            ),
            seed=1,
        )
        .limit(max_boundaries)
        .groupBy("_key")
        .agg(
            expr("sort_array(collect_set(_position)) AS _borders"),
            count("*").alias("_sampled"),
        )
    )
    return ChunkPlan(
        skew.build_key_hash_sql(df, group_cols),
        hot_keys,
        sort_key,
        boundaries_df,
        max_boundaries,
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, str],
    rescan: bool = False,
) -> DataFrame:
    """Add ``cum_<name>`` and ``total_<name>`` for each named, non-null SQL expression in ``amounts``.

    ``cum_`` is the group's cumulative sum in ascending ``order``, including the current row; ``total_``
    is the group total. The expression ``1`` gives row numbers. Any number of rows may tie, and their
    order is unspecified. Large inputs are read several times, so they are checkpointed first unless
    ``rescan`` marks the input as a plain scan.
    """
    if not (rescan or skew.fits_in_single_task(df)):
        df = checkpoint(df)
    chunk_plan = plan_chunks(df, group_cols, order)
    if chunk_plan is None:
        return window_running_totals(df, group_cols, order, amounts)
    if chunk_plan.has_large_ties():
        # Add a tiebreaker id so tied rows can span chunks. Checkpoint it to keep it stable across task retries.
        numbered_df = checkpoint(
            df.withColumn("_number", monotonically_increasing_id())
        )
        return running_totals(
            numbered_df, group_cols, [*order, "_number"], amounts
        ).drop("_number")

    chunk_sums = (
        chunk_plan.assign(chunk_plan.hot_rows(df))
        .groupBy(*group_cols, CHUNK)
        .agg(*[expr(f"sum({amount}) AS _{name}") for name, amount in amounts.items()])
    )
    chunk_id = struct(*group_cols, CHUNK).alias("_chunk_id")
    offsets_df = window_running_totals(
        chunk_sums, group_cols, [CHUNK], {name: f"_{name}" for name in amounts}
    ).select(
        chunk_id,
        *[expr(f"cum_{name} - _{name} AS _before_{name}") for name in amounts],
        *[expr(f"total_{name} AS _all_{name}") for name in amounts],
    )
    return (
        window_running_totals(
            chunk_plan.assign(df), [*group_cols, CHUNK], order, amounts
        )
        .select("*", chunk_id)
        .join(broadcast(offsets_df), "_chunk_id", "left")
        .select(
            *df.columns,
            *[
                expr(f"cum_{name} + coalesce(_before_{name}, 0) AS cum_{name}")
                for name in amounts
            ],
            *[
                expr(f"coalesce(_all_{name}, total_{name}) AS total_{name}")
                for name in amounts
            ],
        )
    )


def window_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, str],
) -> DataFrame:
    """Like ``running_totals``, but processes each group in a single task. Use for groups of bounded size."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    frames = {
        "cum": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{prefix}_{name}": expr(f"sum({amount})").over(frame)
            for prefix, frame in frames.items()
            for name, amount in amounts.items()
        }
    )
