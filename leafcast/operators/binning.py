"""Fitting bin rules and applying them to DataFrames.

There are at most a dozen rules per column, so they are held on the driver. The value counts that
they are fitted on stay distributed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, log, try_divide

from leafcast.functions import sql
from leafcast.models.bin_rules import (
    CATEGORY,
    NO_BIN,
    NULL,
    OTHERS,
    RANGE,
    RULE_SCHEMA,
    BinRule,
    bin_sql,
)
from leafcast.models.tree import ClassCounts
from leafcast.operators import columns as cols
from leafcast.operators.anchors import LABEL
from leafcast.operators.ordering import running_totals
from leafcast.operators.sampling import count_classes, class_count_sums
from leafcast.operators.skew import skew_aware_join
from leafcast.runtime import checkpoint, create_small_dataframe

# Minimum fraction of rows for a category to get its own bin, and for a range bin to be closed.
CATEGORY_SHARE = Fraction(5, 100)
RANGE_SHARE = Fraction(20, 100)
MAX_CATEGORIES = 10

# Floor on bin shares in the population stability index (PSI), and the PSI above which a column has drifted.
MIN_SHARE = 0.0001
REFIT_THRESHOLD = 0.25


class Cut(NamedTuple):
    """A cut point: the upper bound of a range and the cumulative non-null row count at that bound."""

    value: float | None
    cum_rows: int


def rules_table(spark: SparkSession, rules: Iterable[BinRule]) -> DataFrame:
    return create_small_dataframe(spark, rules, RULE_SCHEMA)


def fit_category_rules(
    df: DataFrame,
    columns: Sequence[str],
    n_rows: int,
    min_fraction: Fraction = CATEGORY_SHARE,
) -> list[BinRule]:
    """Assign frequent values to bins 1..k in descending order of count.

    All other values go to bin 0 if together they exceed ``min_fraction`` of the rows, otherwise to bin k.
    """
    frequent_df = cols.top_values(df, columns, MAX_CATEGORIES).filter(
        col("n_rows") >= math.ceil(min_fraction * n_rows)
    )
    rules_by_column = _group_rules_by_column(
        BinRule(row.column_name, CATEGORY, row.rank, row.category, n_rows=row.n_rows)
        for row in frequent_df.collect()
    )
    rules = []
    for name in columns:
        n_other = n_rows - sum(rule.n_rows for rule in rules_by_column[name])
        other_bin = 0 if n_other > min_fraction * n_rows else len(rules_by_column[name])
        rules += [
            *rules_by_column[name],
            BinRule(name, OTHERS, other_bin, n_rows=n_other),
        ]
    return rules


def fit_range_rules(
    df: DataFrame,
    columns: Sequence[str],
    n_rows: int,
    min_fraction: Fraction = RANGE_SHARE,
) -> list[BinRule]:
    """Bin each column's values in ascending order, closing a bin once it holds ``min_fraction`` of all rows.

    These are not quantiles: the count resets at each cut point, so a frequent value shifts all later cuts.
    Nulls get their own bin if they reach the minimum bin size, and otherwise go to the first bin.
    """
    min_rows = math.ceil(min_fraction * n_rows)
    cuts, non_null_counts = _find_cuts(
        cols.value_counts(df, columns, "double").filter("value IS NOT NULL"), min_rows
    )
    rules = []
    for name in columns:
        rules += cuts_to_range_rules(name, cuts[name], non_null_counts.get(name, 0))
        if n_null := n_rows - non_null_counts.get(name, 0):
            rules.append(
                BinRule(name, NULL, NO_BIN if n_null >= min_rows else 1, n_rows=n_null)
            )
    return rules


def _find_cuts(
    counts: DataFrame, min_rows: int
) -> tuple[dict[str, list[Cut]], dict[str, int]]:
    """Return each column's cut points and non-null row count.

    Each cut depends on the previous one, so there is one pass per cut, covering all columns. A pass
    is a shuffle-free filter for the first value whose cumulative count reaches the next target.
    """
    cum_counts = checkpoint(
        running_totals(counts, ["column_name"], ["value"], {"rows": "n_rows"})
    )

    def filter_at_rank(rank_sql: str) -> DataFrame:
        return cum_counts.filter(f"cum_rows - {rank_sql} BETWEEN 0 AND n_rows - 1")

    # A column too sparse for any cut yields its last value, so the first pass finds every column.
    cut_rows = filter_at_rank(f"least({min_rows}, total_rows)").collect()
    cuts = defaultdict(list)
    non_null_counts = {row.column_name: row.total_rows for row in cut_rows}
    while cut_rows:
        targets = []
        for row in cut_rows:
            if row.cum_rows >= min_rows:
                cuts[row.column_name].append(Cut(row.value, row.cum_rows))
            if row.cum_rows + min_rows <= row.total_rows:
                targets += map(sql.literal, (row.column_name, row.cum_rows + min_rows))
        cut_rows = (
            filter_at_rank(f"map({', '.join(targets)})[column_name]").collect()
            if targets
            else []
        )
    return cuts, non_null_counts


def cuts_to_range_rules(
    name: str, cuts: Sequence[Cut], n_non_null: int
) -> Iterator[BinRule]:
    """Yield a column's range rules from ascending cut points. The first and last ranges are unbounded."""
    edges = [Cut(None, 0), *cuts, Cut(None, n_non_null)]
    for bin_id, (lo, hi) in enumerate(pairwise(edges), start=1):
        yield BinRule(
            name,
            RANGE,
            bin_id,
            lo=lo.value,
            hi=hi.value,
            n_rows=hi.cum_rows - lo.cum_rows,
        )


def apply_rules(
    df: DataFrame,
    rules: Iterable[BinRule],
    columns: Sequence[str],
    categorical: Iterable[str] | None = None,
) -> DataFrame:
    """Replace the given columns with their bin ids, leaving the others unchanged. This is a plain projection.

    ``categorical`` columns (by default, the string columns) are binned as strings, and the rest as doubles.
    """
    rules_by_column = _group_rules_by_column(rules)
    categorical_columns = set(
        cols.string_columns(df, skip=()) if categorical is None else categorical
    )
    renamed_df, aliases = cols.sanitize_column_names(df, df.columns)

    def build_column_sql(name: str) -> str:
        if name not in columns:
            return aliases[name]
        value_sql = f"try_cast({aliases[name]} AS {'string' if name in categorical_columns else 'double'})"
        return bin_sql(
            value_sql, rules_by_column[name], categorical=name in categorical_columns
        )

    return renamed_df.selectExpr(*map(build_column_sql, df.columns)).toDF(*df.columns)


def outcomes_per_bin(
    labelled_df: DataFrame, rules: Iterable[BinRule], columns: Sequence[str]
) -> DataFrame:
    """Compute class counts, positive rate and lift over the base rate for each column and bin."""
    binned_df = cols.melt(
        apply_rules(labelled_df, rules, columns), columns, "int", keep=[LABEL]
    )
    counts = count_classes(
        binned_df.withColumnRenamed("value", "bin"), ["column_name", "bin"]
    )
    window = Window.partitionBy("column_name")
    base_rate = F.sum("n_pos").over(window) / expr("sum(n_pos + n_neg)").over(window)
    return counts.selectExpr("*", "n_pos / (n_pos + n_neg) AS pos_rate").withColumn(
        "lift", try_divide("pos_rate", base_rate)
    )


def information_value(outcomes: DataFrame) -> DataFrame:
    """Compute each column's information value (IV) from the output of ``outcomes_per_bin``.

    Unlike AUC, IV needs no ordering, so it is comparable across categorical and numeric columns.
    Additive smoothing of 0.5 per count keeps it finite for bins that contain a single class.
    """
    window = Window.partitionBy("column_name")
    pos_share, neg_share = (
        (col(n) + 0.5) / F.sum(col(n) + 0.5).over(window) for n in ("n_pos", "n_neg")
    )
    return (
        outcomes.withColumn(
            "divergence", (pos_share - neg_share) * log(pos_share / neg_share)
        )
        .groupBy("column_name")
        .agg(count("*").alias("n_bins"), F.sum("divergence").alias("information_value"))
    )


def compute_drift(
    df: DataFrame,
    rules: Sequence[BinRule],
    baseline_df: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Compare the current and fit-time bin distributions of the columns that have rules.

    ``baseline_df`` holds each rule's ``n_rows`` at fit time, by ``column_name`` and ``bin``. In the result,
    ``psi`` is the column's population stability index, and ``needs_refit`` flags a PSI above ``REFIT_THRESHOLD``.
    """
    binned_columns = sorted({rule.column_name for rule in rules}.intersection(columns))
    current_counts = cols.value_counts(
        apply_rules(df, rules, binned_columns), binned_columns, "int"
    )
    baseline_counts = baseline_df.filter(
        f"n_rows > 0 AND {sql.is_in('column_name', binned_columns)}"
    )
    window = Window.partitionBy("column_name")
    shares_df = (
        current_counts.selectExpr(
            "column_name", "value AS bin", "n_rows", "0L AS n_fitted"
        )
        .union(baseline_counts.selectExpr("column_name", "bin", "0L", "n_rows"))
        .groupBy("column_name", "bin")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_fitted").alias("n_fitted"))
        .withColumn("share", try_divide("n_rows", F.sum("n_rows").over(window)))
        .withColumn(
            "fitted_share", try_divide("n_fitted", F.sum("n_fitted").over(window))
        )
    )
    actual, expected = (
        expr(f"IF({name} < {MIN_SHARE}, {MIN_SHARE}, {name})")
        for name in ("share", "fitted_share")
    )
    psi_df = shares_df.withColumn(
        "psi", F.sum((actual - expected) * log(actual / expected)).over(window)
    )
    return psi_df.withColumn("needs_refit", col("psi") > REFIT_THRESHOLD)


def bin_sparse_features(
    df: DataFrame, population: ClassCounts, min_fraction: Fraction = RANGE_SHARE
) -> DataFrame:
    """Fit range bins on labelled (``feature``, ``value``) rows and compute class counts per bin.

    Customers missing a feature have no row for it, so null counts are derived by subtracting from
    ``population``. The cut points also stay distributed, so this scales to any number of features.
    """
    min_rows = math.ceil(min_fraction * population.total)
    counts = count_classes(df, ["feature", "value"])
    cum_counts = checkpoint(
        running_totals(counts, ["feature"], ["value"], {"rows": "n_pos + n_neg"})
    )
    cut_dfs = []
    candidates = cum_counts.withColumn("passed", lit(0))
    for _ in range(math.floor(1 / min_fraction)):
        next_cuts = candidates.filter(
            f"cum_rows - passed - {min_rows} BETWEEN 0 AND n_pos + n_neg - 1"
        )
        cut_dfs.append(
            checkpoint(
                next_cuts.selectExpr("feature", "value AS cut", "cum_rows AS passed")
            )
        )
        candidates = skew_aware_join(cum_counts, cut_dfs[-1], ["feature"])
    cuts = (
        reduce(DataFrame.union, cut_dfs)
        .groupBy("feature")
        .agg(collect_list("cut").alias("cuts"))
    )
    counts_with_totals = (
        skew_aware_join(cum_counts, cuts, ["feature"], "left")
        .withColumn(
            "bin", expr("1 + size(filter(coalesce(cuts, array()), cut -> cut < value))")
        )
        .groupingSets([["feature", "bin"], ["feature"]], "feature", "bin")
        .agg(F.max("value").alias("max_value"), *class_count_sums())
    )
    # Convert each feature's subtotal row (null bin) into the counts of customers missing that feature.
    counts_with_nulls = counts_with_totals.selectExpr(
        "feature",
        f"coalesce(bin, IF({population.total} - n_pos - n_neg >= {min_rows}, {NO_BIN}, 1)) AS bin",
        "IF(bin IS NULL, NULL, max_value) AS max_value",
        f"IF(bin IS NULL, {population.pos} - n_pos, n_pos) AS n_pos",
        f"IF(bin IS NULL, {population.neg} - n_neg, n_neg) AS n_neg",
    )
    return (
        counts_with_nulls.filter("n_pos + n_neg > 0")
        .groupBy("feature", "bin")
        .agg(F.max("max_value").alias("max_value"), *class_count_sums())
    )


def _group_rules_by_column(rules: Iterable[BinRule]) -> dict[str, list[BinRule]]:
    grouped = defaultdict(list)
    for rule in rules:
        grouped[rule.column_name].append(rule)
    return grouped
