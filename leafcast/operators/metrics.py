"""Classification metrics: error rate, AUC and lift.

Ranking metrics are computed from score counts: ``n_pos`` and ``n_neg`` per group and ``score``. The counts
can be exact or come from a sketch or a tree's leaves. Rows with tied scores are always ranked together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from leafcast.operators.anchors import LABEL
from leafcast.operators.columns import melt
from leafcast.operators.ordering import running_totals, window_running_totals
from leafcast.operators.sampling import count_classes, class_count_sums

_RANK_AMOUNTS = {"scores": "1", "pos": "n_pos", "neg": "n_neg"}


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and error rate per group from a 0/1 ``prediction`` and the label."""
    cells = {
        "true_pos": (1, 1),
        "false_pos": (1, 0),
        "false_neg": (0, 1),
        "true_neg": (0, 0),
    }
    return scored_df.groupBy(*group_cols).agg(
        *[
            expr(f"count_if(prediction = {predicted} AND {LABEL} = {actual}) AS {name}")
            for name, (predicted, actual) in cells.items()
        ],
        expr(f"count_if(prediction != {LABEL}) / count(*) AS error_rate"),
    )


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null score and a label of 0 or 1."""
    return scored_df.filter(f"score IS NOT NULL AND {LABEL} IN (0, 1)")


def score_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return count_classes(filter_valid_scores(scored_df), [*group_cols, "score"])


def rank_scores(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add cumulative and total counts of scores, positives and negatives, in descending score order."""
    return running_totals(
        counts_df.selectExpr("*", "-score AS falling"),
        group_cols,
        ["falling"],
        _RANK_AMOUNTS,
    )


def rank_scores_in_small_groups(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like ``rank_scores``, for groups of bounded size such as leaves or sketches. Duplicate scores are merged."""
    merged_df = (
        counts_df.repartition(*group_cols)
        .groupBy(*group_cols, "score")
        .agg(*class_count_sums())
    )
    return window_running_totals(
        merged_df.selectExpr("*", "-score AS falling"),
        group_cols,
        ["falling"],
        _RANK_AMOUNTS,
    )


def roc_auc(
    ranked_df: DataFrame, group_cols: Sequence[str], threshold: float | None = None
) -> DataFrame:
    """Compute class counts and ``auc``, the fraction of correctly ranked (positive, negative) pairs.

    Ties count as half, and AUC is null for a group with only one class. If ``threshold`` is given, also
    compute the ``error_rate`` of predicting 1 for scores above it.
    """
    concordant_pairs = "sum(n_neg * (cum_pos - n_pos / 2))"
    agg_exprs = [
        "sum(n_pos) AS n_pos",
        "sum(n_neg) AS n_neg",
        f"try_divide({concordant_pairs}, double(sum(n_pos)) * sum(n_neg)) AS auc",
    ]
    if threshold is not None:
        agg_exprs.append(
            f"sum(IF(score > {threshold}D, n_neg, n_pos)) / sum(n_pos + n_neg) AS error_rate"
        )
    return ranked_df.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def lift_curve(ranked_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the lift curve, with one ``point`` per score plus point 0 at the origin.

    ``x`` is the percentage of rows at or above the score, and ``y`` is their positive rate divided by
    the group's overall positive rate.
    """
    point = """struct(cum_scores AS point, score,
        100 * (cum_pos + cum_neg) / (total_pos + total_neg) AS x,
        try_divide(cum_pos / (cum_pos + cum_neg), total_pos / (total_pos + total_neg)) AS y)"""
    origin = "struct(0L AS point, double(NULL) AS score, 0D AS x, 0D AS y)"
    return ranked_df.selectExpr(
        *group_cols,
        f"inline(IF(cum_scores = 1, array({origin}, {point}), array({point})))",
    )


def lift_at(
    ranked_df: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute the positive count and lift ``y`` for the top ``x`` percent of rows; ties count pro rata."""
    remaining_rows = (
        "(total_pos + total_neg) * x / 100 - (cum_pos + cum_neg - n_pos - n_neg)"
    )
    included_fraction = f"least(1D, greatest(0D, ({remaining_rows}) / (n_pos + n_neg)))"
    return (
        ranked_df.selectExpr(
            "*", f"explode(array({', '.join(map(str, percents))})) AS x"
        )
        .groupBy(*group_cols, "x")
        .agg(
            expr(f"sum(n_pos * {included_fraction}) AS positives"),
            F.sum("n_pos").alias("total_pos"),
        )
        .selectExpr(
            *group_cols,
            "x",
            "positives",
            "try_divide(positives, total_pos) / (x / 100) AS y",
        )
    )


def find_best_cutoff(ranked_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the best inclusive score cutoff, with its precision and recall, for each group with both classes.

    The cutoff maximises ``separation``: true positive rate minus false positive rate (Youden's J).
    Ties go to the highest score, since it selects the fewest rows.
    """
    stats = """struct(cum_pos / total_pos - cum_neg / total_neg AS separation, score AS cutoff,
        cum_pos / (cum_pos + cum_neg) AS precision, cum_pos / total_pos AS recall)"""
    best = (
        ranked_df.filter("total_pos > 0 AND total_neg > 0")
        .groupBy(*group_cols)
        .agg(expr(f"max({stats}) AS best"))
    )
    return best.select(
        *group_cols, "best.cutoff", "best.separation", "best.precision", "best.recall"
    )


def single_feature_auc(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the AUC of each column used as a score, and its direction-independent ``strength``.

    A strength near 1 usually indicates target leakage.
    """
    group_cols = ["column_name"]
    scored_df = melt(labelled_df, columns, "double", keep=[LABEL]).withColumn(
        "score", expr("nvl(value, 0D)")
    )
    return roc_auc(
        rank_scores(score_counts(scored_df, group_cols), group_cols), group_cols
    ).selectExpr(*group_cols, "auc", "greatest(auc, 1 - auc) AS strength")
