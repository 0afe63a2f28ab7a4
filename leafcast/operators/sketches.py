"""Approximate aggregations with mergeable sketches, for tables too large to rank or deduplicate.

Each task aggregates its rows into fixed-size sketches, and only the sketches are shuffled. The sizes
below keep errors well within each function's documented bound. A very large scan produces too many
sketches per group for a single task, so they are first merged within shards of input partitions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from leafcast.functions import sql
from leafcast.functions.times import whole_seconds_between
from leafcast.models.bin_rules import BinRule
from leafcast.models.filters import DateRange
from leafcast.operators import binning, metrics
from leafcast.operators.anchors import LABEL
from leafcast.operators.columns import melt, value_counts
from leafcast.operators.events import explode_properties
from leafcast.operators.ordering import window_running_totals
from leafcast.operators.skew import get_shuffle_partitions
from leafcast.runtime import checkpoint

# Distinct-count sketches keep 2^14 entries, for a standard error of 0.8%.
DISTINCT_BITS = 14

# Number of evenly spaced quantiles per distribution summary, each with a rank error within 0.02%.
QUANTILES = 1000
RANK_ACCURACY = 5000

# Individual percentiles have a rank error within 0.2%.
PERCENTILE_ACCURACY = 500

PARTITIONS_PER_SHARD = 1000

# The error in frequent-item counts is less than 0.4% of the row count.
TRACKED_VALUES = 1000

# A block of this many sketches takes at most 32 MB.
TYPES_PER_BLOCK = 128


def _group_by_shard(rows: DataFrame, *group: str | Column) -> GroupedData:
    """Group by the given keys and by shard. The caller must then merge the shards of each key."""
    sharded_df = rows.withColumn(
        "_shard", expr(f"spark_partition_id() DIV {PARTITIONS_PER_SHARD}")
    )
    return sharded_df.groupBy(*group, "_shard")


def active_customers(
    events: DataFrame, start_date: date, end_date: date, periods: Sequence[int]
) -> DataFrame:
    """Count events and distinct customers per event type, ``end_day`` and lookback period in days.

    Event counts are exact; customer counts are estimated to within 5%. Events are sketched once per
    day, and each rolling window is a union of the daily sketches.
    """
    start_ts = datetime.combine(start_date, time()) - timedelta(days=max(periods) - 1)
    end_ts = datetime.combine(end_date, time()) + timedelta(days=1)
    daily_df = (
        _group_by_shard(
            events.filter(DateRange(start_ts, end_ts).sql()),
            col("ts").cast("date").alias("day"),
            "event_type",
        )
        .agg(
            F.count("*").alias("n_events"),
            hll_sketch_agg("customer_id", DISTINCT_BITS).alias("seen"),
        )
        .groupBy("day", "event_type")
        .agg(F.sum("n_events").alias("n_events"), hll_union_agg("seen").alias("seen"))
    )
    return (
        daily_df.withColumn("period_days", explode(lit(list(periods))))
        .withColumn(
            "end_day", expr("explode(sequence(day, date_add(day, period_days - 1)))")
        )
        .filter(
            f"end_day BETWEEN {sql.literal(start_date)} AND {sql.literal(end_date)}"
        )
        .groupBy("end_day", "period_days", "event_type")
        .agg(
            F.sum("n_events").alias("n_events"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("n_customers"),
        )
    )


def type_overlap(events: DataFrame) -> DataFrame:
    """For each pair of event types, estimate the distinct customers of each type and of their intersection.

    Combines per-type sketches instead of self-joining the events. The error is within 5% of the
    customers who have either type. Types are hashed into blocks and each pair of blocks is joined in
    one task, so a sketch is shuffled once per block rather than once per pair of types.
    """
    sketches_df = checkpoint(
        _group_by_shard(events, "event_type")
        .agg(theta_sketch_agg("customer_id", DISTINCT_BITS).alias("seen"))
        .groupBy("event_type")
        .agg(theta_union_agg("seen", DISTINCT_BITS).alias("seen"))
        .withColumn("n", theta_sketch_estimate("seen"))
    )
    n_partitions = get_shuffle_partitions(events.sparkSession)
    n_blocks = max(
        math.isqrt(2 * n_partitions), math.ceil(sketches_df.count() / TYPES_PER_BLOCK)
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches_df.selectExpr(
            f"event_type AS type_{suffix}",
            f"seen AS seen_{suffix}",
            f"n AS n_{suffix}",
            f"pmod(hash(event_type), {n_blocks}) AS block_{suffix}",
            f"explode(sequence(0, {n_blocks - 1})) AS block_{other_suffix}",
        ).repartition(n_partitions, "block_a", "block_b")

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["block_a", "block_b"])
        .filter("type_a < type_b")
        .selectExpr(
            "type_a",
            "type_b",
            "n_a",
            "n_b",
            "least(n_a, n_b, theta_sketch_estimate(theta_intersection(seen_a, seen_b))) AS n_both",
        )
    )


def frequent_property_values(
    events: DataFrame, min_share: Fraction = binning.CATEGORY_SHARE
) -> DataFrame:
    """Return values with a frequency of at least ``min_share`` per event type and property, with estimated counts.

    Values up to one percentage point below ``min_share`` may also be returned.
    """
    share_threshold = float(min_share) - 0.005
    top_k = min(TRACKED_VALUES, math.ceil(1 / share_threshold) + 1)
    return (
        _group_by_shard(
            explode_properties(events).filter("value IS NOT NULL"),
            "event_type",
            "property",
        )
        .agg(
            F.count("*").alias("n_total"),
            expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES}) AS seen"),
        )
        .groupBy("event_type", "property")
        .agg(
            F.sum("n_total").alias("n_total"),
            expr(f"approx_top_k_combine(seen, {TRACKED_VALUES}) AS seen"),
        )
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(seen, {top_k})) AS (value, n_estimate)"
        )
        .filter(col("n_estimate") >= col("n_total") * share_threshold)
        .select("event_type", "property", "value", "n_total", "n_estimate")
    )


def time_to_conversion(
    events: DataFrame, target_type: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the seconds from a customer's first event of each type to their first target event."""
    first_events_df = events.groupBy("customer_id", "event_type").agg(
        F.min("ts").alias("ts")
    )
    is_target = col("event_type") == target_type
    converted_ts = F.min(when(is_target, col("ts"))).over(
        Window.partitionBy("customer_id")
    )
    wait_secs = whole_seconds_between(
        "ts", "converted_ts", events.schema["ts"].dataType
    )
    wait_percentiles = percentile_approx(
        wait_secs, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return (
        first_events_df.withColumn("converted_ts", converted_ts)
        .filter(~is_target & expr("ts <= converted_ts"))
        .groupBy("event_type")
        .agg(
            F.count("*").alias("n_customers"),
            map_from_arrays(lit(list(percentiles)), wait_percentiles).alias("waits"),
        )
        .selectExpr(
            "event_type", "n_customers", "explode(waits) AS (percentile, wait_secs)"
        )
        .select("event_type", "percentile", "n_customers", "wait_secs")
    )


def quantile_summary(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Summarise each group and shard as at most ``QUANTILES`` values, each weighted by ``n_rows``.

    The weights sum to the exact non-null row count. Groups with fewer than ``QUANTILES`` rows are
    reproduced exactly.
    """
    midpoints_sql = ", ".join(
        f"{(index + 0.5) / QUANTILES}D" for index in range(QUANTILES)
    )
    quantiles_sql = (
        f"percentile_approx({value}, array({midpoints_sql}), {RANK_ACCURACY})"
    )
    weight_sql = f"floor((index + 1) * n / {QUANTILES} + 0.5) - floor(index * n / {QUANTILES} + 0.5)"
    return (
        _group_by_shard(rows, *group)
        .agg(F.count(value).alias("n"), expr(f"{quantiles_sql} AS quantiles"))
        .selectExpr(*group, "n", f"posexplode(quantiles) AS (index, {value})")
        .selectExpr(*group, value, f"{weight_sql} AS n_rows")
        .filter("n_rows > 0")
    )


def sketch_score_counts(scored_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return a bounded-size summary of score counts that gives AUC within 0.005 for any score distribution.

    Each class is sketched separately, so class imbalance does not reduce accuracy.
    """
    summary_df = quantile_summary(
        metrics.filter_valid_scores(scored_df), [*group, LABEL], "score"
    )
    return summary_df.selectExpr(
        *group,
        "score",
        f"n_rows * {LABEL} AS n_pos",
        f"n_rows * (1 - {LABEL}) AS n_neg",
    )


def sketch_range_rules(
    table: DataFrame,
    columns: Sequence[str],
    n_rows: int,
    min_share: Fraction = binning.RANGE_SHARE,
) -> list[BinRule]:
    """Fit range bins with cut points within one percentage point of ``min_share`` and exact row counts.

    One pass sketches the columns and a second counts the rows per bin; neither shuffles distinct values.
    """
    summary_df = quantile_summary(
        melt(table, columns, "double"), ["column_name"], "value"
    )
    # Downsample the per-shard summaries so that only about ``QUANTILES`` rows per column are collected.
    downsampled_df = window_running_totals(
        summary_df, ["column_name"], ["value"], {"rows": "n_rows"}
    ).filter(
        f"cum_rows * {QUANTILES} DIV total_rows > (cum_rows - n_rows) * {QUANTILES} DIV total_rows"
    )
    cum_counts_by_col = defaultdict(dict)
    for name, value, cum_rows in sorted(
        downsampled_df.select("column_name", "value", "cum_rows").collect()
    ):
        cum_counts_by_col[name][value] = cum_rows

    rules = []
    for name in columns:
        cuts, cum_count, count_at_last_cut = [], 0, 0
        for value, cum_count in cum_counts_by_col[name].items():
            if cum_count - count_at_last_cut >= min_share * n_rows:
                cuts.append(binning.Cut(value, cum_count))
                count_at_last_cut = cum_count
        rules += binning.cuts_to_range_rules(name, cuts, cum_count)

    bin_count_rows = value_counts(
        binning.apply_rules(table, rules, columns), columns, "int"
    ).collect()
    exact_counts = {(name, bin_id): count for name, bin_id, count in bin_count_rows}
    return [
        rule._replace(n_rows=exact_counts.get((rule.column_name, rule.bin), 0))
        for rule in rules
    ]
