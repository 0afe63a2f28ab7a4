"""Train decision trees and logistic regression models on a labelled table with Spark ML.

Fitted models are returned as plain Python objects that score through SQL expressions. They can be
serialized to JSON, and scoring requires neither ML vectors nor features that the model does not use.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from leafcast.functions import sql
from leafcast.models.tree import ROOT, Split, Tree
from leafcast.operators.anchors import LABEL
from leafcast.operators.sampling import class_sizes
from leafcast.operators.scoring import node_counts
from leafcast.operators.vectors import Features


@dataclass(frozen=True)
class TreeSettings:
    max_depth: int = 5
    max_bins: int = 32
    min_gini_gain: float = 0.01
    min_rows_per_child: int = 1


@dataclass(frozen=True)
class LogisticSettings:
    max_iterations: int = 5
    regularisation: float = 0.01
    tolerance: float = 1e-6


CLASSIFIER_TREE_SETTINGS = TreeSettings()
REGRESSION_TREE_SETTINGS = TreeSettings(
    max_bins=10, min_gini_gain=0.0, min_rows_per_child=100
)
FAST_LOGISTIC_SETTINGS = LogisticSettings()
CONVERGED_LOGISTIC_SETTINGS = LogisticSettings(max_iterations=200, tolerance=1e-9)

_TREE_LINE_PATTERN = re.compile(
    r"If \(feature (?P<index>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<rate>\S+)"
)


def fit_tree(
    labelled: DataFrame,
    features: Features,
    settings: TreeSettings = CLASSIFIER_TREE_SETTINGS,
) -> Tree:
    """Fit a decision tree using Gini impurity. Each leaf predicts the positive rate of its training rows.

    The variance of a 0/1 label is half its Gini impurity, so Spark's regressor picks the same splits
    as its classifier. The regressor is used because the classifier prunes sibling leaves with the same
    majority class, which would merge segments with conversion rates as different as 2% and 40%.
    """
    if not features.names or labelled.isEmpty():
        return Tree.from_splits(features.names, {}, {ROOT: class_sizes(labelled).rate})
    model = DecisionTreeRegressor(
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInfoGain=settings.min_gini_gain / 2,
        minInstancesPerNode=settings.min_rows_per_child,
        seed=0,
    ).fit(_prepare_model_input(labelled, features))

    # The debug string is PySpark's only public view of the tree structure. It lists nodes depth first.
    splits, leaf_rates, node_stack = {}, {}, [ROOT]
    for match in _TREE_LINE_PATTERN.finditer(model.toDebugString):
        node_id = node_stack.pop()
        if match["rate"]:
            leaf_rates[node_id] = float(match["rate"])
        else:
            splits[node_id] = Split(
                features.names[int(match["index"])], float(match["threshold"])
            )
            node_stack += [2 * node_id + 1, 2 * node_id]
    return Tree.from_splits(features.names, splits, leaf_rates)


def fit_classifier(
    labelled: DataFrame,
    features: Features,
    settings: TreeSettings = CLASSIFIER_TREE_SETTINGS,
) -> Tree:
    """Fit a decision tree whose nodes store their training counts and predict the majority class."""
    tree = fit_tree(labelled, features, settings)
    counts = node_counts(labelled, tree, features)
    return tree.predicting_majority(counts).with_counts(counts)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with coefficients for the unscaled features, keyed by feature name."""

    coefficients: dict[str, float]
    intercept: float

    def probability(self, features: Features) -> Column:
        terms = [
            f"{sql.literal(coef)} * {features.value(name)}"
            for name, coef in self.coefficients.items()
            if coef
        ]
        return expr(
            f"1 / (1 + exp(-{sql.sum_of([sql.literal(self.intercept), *terms])}))"
        )


def fit_logistic(
    labelled: DataFrame,
    features: Features,
    settings: LogisticSettings = FAST_LOGISTIC_SETTINGS,
) -> LogisticModel | None:
    """Fit a logistic regression with an L2 penalty on the standardised coefficients.

    Returns None unless both classes are present.
    """
    if not all(class_sizes(labelled)):
        return None
    model = LogisticRegression(
        maxIter=settings.max_iterations,
        regParam=settings.regularisation,
        tol=settings.tolerance,
    ).fit(_prepare_model_input(labelled, features))
    return LogisticModel(
        dict(zip(features.names, model.coefficients.toArray().tolist())),
        model.intercept,
    )


def _prepare_model_input(labelled: DataFrame, features: Features) -> DataFrame:
    return labelled.select(
        col(LABEL).cast("double").alias("label"),
        array_to_vector(features.array()).alias("features"),
    )
