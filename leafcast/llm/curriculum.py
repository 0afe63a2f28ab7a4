"""Source mixing with weights that vary over training, using only DataFrame functions.

A source's schedule gives its weight at evenly spaced points in training, with linear interpolation between
them. The schedule's integral sets the source's share, and its cumulative integral gives the demand: how much
of the source should be consumed by each point. A source's documents follow a seeded order, repeated each
epoch. Inverting the cumulative integral at a document's offset in that order gives its training time, and
the total demand of all sources at that time is its position in the training stream.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from leafcast.functions.sql import column
from leafcast.operators.ordering import running_totals
from leafcast.operators.skew import get_rows_per_salt_bucket, salted_join
from leafcast.runtime import checkpoint

_SOURCE_CHUNK_KEYS = ["source", "stretch"]
_CHUNK_SORT_KEYS = ["turn", "size"]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    source_names_df = docs.select(column(source_col).alias("source")).distinct()
    sources_df = source_names_df.select(
        "source", lit(0).alias("all"), isnull("source").alias("last")
    )
    ranked_df = running_totals(sources_df, ["all"], ["last", "source"], {"rank": "1"})
    schedule_array = array(
        *[lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    return ranked_df.select(
        "source",
        schedule_array[((col("cum_rank") - 1) % len(schedules)).cast("int")].alias(
            "schedule"
        ),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules_df: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add each document's sampled size and its positions in the training stream.

    ``schedules_df`` has one row per ``source``, with a ``schedule`` array of weights. All schedules must have
    the same length, at least two. ``budget`` times the total size is allocated to sources by mean weight. Each
    source is capped at ``max_epochs`` times its own size, and the excess is redistributed by weight.

    The new columns are ``size``, the source's ``source_size`` and ``target``, ``taken`` (size times the
    number of occurrences) and ``positions`` (the stream offset of each occurrence's midpoint).
    Documents are never split or truncated, so a source misses its target by at most half a document.

    Null is a valid source, and a source without a schedule has weight 0. A null size is treated as 0, and such
    documents are never sampled. Any number of duplicate rows and null keys count as separate documents; ties on
    source, key and size are ordered arbitrarily. Otherwise the result depends on the seed and not on
    partitioning. Empty input gives empty output, and the new columns overwrite existing ones of the same name.
    """
    rows_df = docs.select(
        struct("*").alias("row"),
        # Wrap the join key in a struct to make it null-safe: structs compare equal even with null fields.
        struct(column(source_col).alias("name")).alias("source"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), column(key_col)).alias("turn"),
    )
    # Compute prefix sums in two levels, so no window partition holds much more than sqrt(row count) rows.
    rows_df = rows_df.withColumn(
        "stretch", pmod("turn", lit(math.isqrt(docs.count()) + 1))
    )
    chunks_df = checkpoint(
        rows_df.groupBy(_SOURCE_CHUNK_KEYS).agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
    )
    sources_df, n_weights = _compute_source_targets(
        chunks_df, schedules_df, budget, max_epochs
    )
    rates = [col("rates")[i] for i in range(n_weights)]
    total_rates = [
        rate or 0.0
        for rate in sources_df.agg(
            *[_deterministic_sum(rate) for rate in rates]
        ).first()
    ]
    with_offsets_df = _with_chunk_offsets(rows_df, chunks_df, sources_df)

    midpoint = col("offset") + col("before") + col("size") / 2
    n_occurrences = when(
        col("size") > 0, ceil((col("target") - midpoint) / col("source_size"))
    ).otherwise(0)
    source_offsets = transform(
        array_repeat(midpoint, n_occurrences.cast("int")),
        lambda offset, epoch: offset + epoch * col("source_size"),
    )
    output_cols = {
        **{name: col(name) for name in ("size", "source_size", "target")},
        "taken": n_occurrences * col("size"),
        "positions": transform(
            source_offsets,
            lambda offset: _training_position(offset, rates, total_rates),
        ),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in output_cols
    ]
    return with_offsets_df.select(
        *passthrough_cols, *[expr.alias(name) for name, expr in output_cols.items()]
    )


def build_training_order(plan_df: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Explode the plan to one row per document occurrence, globally sorted by ``position`` and then by key."""
    return (
        plan_df.withColumn("position", explode("positions"))
        .drop("positions")
        .orderBy("position", column(key_col))
    )


def _with_chunk_offsets(
    rows_df: DataFrame, chunks_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Add each row's source columns, its chunk's ``offset``, and its own offset within the chunk (``before``)."""
    offsets_df = chunks_df.select(
        *_SOURCE_CHUNK_KEYS,
        _preceding_size_sum(["source"], ["stretch"]).alias("offset"),
    ).join(sources_df, "source")
    if chunks_df.filter(
        col("n_rows") > get_rows_per_salt_bucket(rows_df.sparkSession)
    ).isEmpty():
        return rows_df.withColumn(
            "before", _preceding_size_sum(_SOURCE_CHUNK_KEYS, _CHUNK_SORT_KEYS)
        ).join(offsets_df, _SOURCE_CHUNK_KEYS)
    # Handle skew: rows with the same key share a chunk, so a hot key makes it too large for one task.
    cumulative_df = running_totals(
        rows_df, _SOURCE_CHUNK_KEYS, _CHUNK_SORT_KEYS, {"size": "size"}
    )
    return salted_join(
        cumulative_df.withColumn("before", F.expr("cum_size - size")),
        offsets_df,
        _SOURCE_CHUNK_KEYS,
    )


def _preceding_size_sum(partition_cols: Sequence[str], order: Sequence[str]) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(cumulative_window) - col("size")


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on partition order."""
    return F.sum(values.cast("decimal(38, 18)")).cast("double")


def _compute_source_targets(
    chunks_df: DataFrame, schedules_df: DataFrame, budget: float, max_epochs: int
) -> tuple[DataFrame, int]:
    """Compute each source's size, ``target`` and ``rates`` (its schedule, scaled to integrate to the target)."""
    schedules_df = checkpoint(
        schedules_df.select(
            struct(col("source").alias("name")).alias("source"), "schedule"
        )
    )
    n_weights = _schedule_length(schedules_df)
    weights = [
        coalesce(col("schedule")[i].cast("double"), lit(0.0)) for i in range(n_weights)
    ]
    source_weight = sum((start + end) / 2 for start, end in itertools.pairwise(weights))
    source_sizes_df = chunks_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = checkpoint(source_sizes_df.join(schedules_df, "source", "left"))

    # Water-filling: raise the size per unit of weight until the uncapped sources absorb the remaining budget.
    size_cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = source_weight * scale >= size_cap
        remaining_budget = F.sum("source_size") * budget - _deterministic_sum(
            when(is_capped, size_cap).otherwise(0.0)
        )
        next_scale = sources_df.agg(
            try_divide(
                remaining_budget, _deterministic_sum(when(~is_capped, source_weight))
            )
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = least(source_weight * scale, size_cap)
    rates = array(*[try_divide(weight * target, source_weight) for weight in weights])
    return (
        sources_df.select(
            "source", "source_size", target.alias("target"), rates.alias("rates")
        ),
        n_weights,
    )


def _schedule_length(schedules_df: DataFrame) -> int:
    min_length, max_length, is_valid = schedules_df.selectExpr(
        "coalesce(min(size(schedule)), 2)",
        "coalesce(max(size(schedule)), 2)",
        "count(DISTINCT source) = count(*)"
        " AND count_if(forall(schedule, weight -> weight >= 0 AND weight < double('inf'))) = count(*)",
    ).first()
    if min_length != max_length or min_length < 2 or not is_valid:
        raise ValueError(
            "each source needs one schedule of equally many weights, at least two and none negative"
        )
    return max_length


def _training_position(
    source_offset: Column, rates: Sequence[Column], total_rates: Sequence[float]
) -> Column:
    """Return the total demand of all sources at the time one source's demand reaches ``source_offset``.

    Within a phase the rate is linear and the demand quadratic, so the quadratic formula gives the elapsed fraction.
    """
    position = lit(0.0)
    cumulative_demand = lit(0.0)
    for (start_rate, end_rate), (total_start_rate, total_end_rate) in zip(
        itertools.pairwise(rates), itertools.pairwise(total_rates)
    ):
        remaining = source_offset - cumulative_demand
        phase_demand = (start_rate + end_rate) / 2
        root = (
            2
            * remaining
            / (
                start_rate
                + sqrt(
                    greatest(
                        start_rate * start_rate
                        + 2 * (end_rate - start_rate) * remaining,
                        lit(0.0),
                    )
                )
            )
        )
        elapsed_fraction = (
            when(remaining <= 0, 0.0)
            .when(remaining >= phase_demand, 1.0)
            .otherwise(root)
        )
        position += elapsed_fraction * (
            total_start_rate
            + elapsed_fraction * (total_end_rate - total_start_rate) / 2
        )
        cumulative_demand += phase_demand
    return position
