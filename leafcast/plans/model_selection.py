"""Model selection using holdout evaluation and cross-validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from leafcast.operators import metrics, sampling, scoring, training
from leafcast.operators.anchors import LABEL
from leafcast.operators.vectors import Features
from leafcast.runtime import checkpoint, run_concurrently, create_small_dataframe

FOLD_SCHEMA = "max_depth int, fold int, n_rows bigint, n_wrong bigint, error_rate double, is_best boolean"


def compare_models(
    labelled: DataFrame, features: Features, key_col: str = "customer_id"
) -> DataFrame:
    """Fit a classification tree, a regression tree and a logistic model on half the rows, and score all rows with each.

    Each output row includes the ``error_rate`` and ``auc`` of its model on its ``dataset`` split.
    """
    split_df = labelled.withColumn("dataset", sampling.assign_dataset_split(key_col))
    train_df = split_df.filter(col("dataset") == sampling.TRAINING)

    def fit_and_score_tree(settings: training.TreeSettings) -> Column:
        return scoring.predict_label(
            training.fit_tree(train_df, features, settings), features
        )

    fit_tasks = {
        "tree": partial(fit_and_score_tree, training.CLASSIFIER_TREE_SETTINGS),
        "regression_tree": partial(
            fit_and_score_tree, training.REGRESSION_TREE_SETTINGS
        ),
        "logistic": partial(
            logistic_score, train_df, features, training.FAST_LOGISTIC_SETTINGS
        ),
    }
    scores = run_concurrently(labelled.sparkSession, list(fit_tasks.values()))
    id_cols = [key_col, LABEL, "dataset"]
    wide_df = split_df.select(
        *id_cols, *[score.alias(name) for name, score in zip(fit_tasks, scores)]
    )
    scored = wide_df.unpivot(id_cols, list(fit_tasks), "model", "score")

    group_cols = ["model", "dataset"]
    ranked = metrics.rank_scores(metrics.score_counts(scored, group_cols), group_cols)
    metrics_df = checkpoint(metrics.roc_auc(ranked, group_cols, threshold=0.5))
    return scored.join(broadcast(metrics_df), group_cols).select(
        "model", *id_cols, "score", "error_rate", "auc"
    )


def logistic_score(
    labelled: DataFrame, features: Features, settings: training.LogisticSettings
) -> Column:
    """Fit a logistic model and return the probability of label 1. Single-class input always predicts that class."""
    model = training.fit_logistic(labelled, features, settings)
    return (
        model.probability(features)
        if model
        else lit(sampling.class_sizes(labelled).rate)
    )


def cross_validate_depth(
    labelled: DataFrame,
    features: Features,
    key_col: str = "customer_id",
    n_folds: int = 3,
    settings: training.TreeSettings = training.CLASSIFIER_TREE_SETTINGS,
) -> DataFrame:
    """Return the cross-validation error per tree depth; ``is_best`` marks the smallest depth with the lowest error.

    Truncating a greedy tree gives the tree for any smaller depth, so one fit per fold covers all depths.
    """
    folds = range(1, n_folds + 1)
    depths = range(1, settings.max_depth + 1)

    def evaluate_fold(fold: int) -> tuple[int, dict[int, int]]:
        df = labelled.withColumn(
            "held_out", sampling.assign_fold(key_col, n_folds) == fold
        )
        tree = training.fit_tree(df.filter("NOT held_out"), features, settings)
        leaf_counts = scoring.leaf_counts(
            df.withColumn("node_id", scoring.predict_leaf(tree, features)), "held_out"
        )
        train_counts = tree.roll_up(leaf_counts[False])
        holdout_counts = tree.roll_up(leaf_counts[True])
        node_errors = {
            i: counts.neg if train_counts[i].majority else counts.pos
            for i, counts in holdout_counts.items()
        }
        errors_by_depth = {
            depth: sum(node_errors[leaf.node_id] for leaf in tree.leaves_at(depth))
            for depth in depths
        }
        return (
            sum(counts.total for counts in leaf_counts[True].values()),
            errors_by_depth,
        )

    results = run_concurrently(
        labelled.sparkSession, [partial(evaluate_fold, fold) for fold in folds]
    )
    n_rows = sum(size for size, _ in results)
    n_errors = {depth: sum(errors[depth] for _, errors in results) for depth in depths}
    best_depth = min(depths, key=n_errors.get)
    report = [
        (
            depth,
            fold,
            size,
            errors[depth],
            n_errors[depth] / n_rows if n_rows else None,
            depth == best_depth,
        )
        for depth in depths
        for fold, (size, errors) in zip(folds, results)
    ]
    return create_small_dataframe(labelled.sparkSession, report, FOLD_SCHEMA)
