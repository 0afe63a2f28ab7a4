"""A decision tree that splits only at saved bin edges.

Spark ML picks its own thresholds from a sample. This tree uses the edges that reports already show
and breaks ties by a fixed rule, so training is deterministic. Each level takes one aggregation,
which returns at most one row per frontier node, feature and edge.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leafcast.functions import sql
from leafcast.models.bin_rules import RANGE, BinRule
from leafcast.models.tree import ROOT, ClassCounts, Split, Tree
from leafcast.operators.columns import melt
from leafcast.operators.sampling import class_sizes, count_classes
from leafcast.operators.scoring import predict_leaf
from leafcast.operators.training import CLASSIFIER_TREE_SETTINGS, TreeSettings
from leafcast.operators.vectors import ColumnFeatures, Features
from leafcast.runtime import checkpoint

# Gains within this tolerance are tied. Ties are broken by feature name, then by lowest threshold.
GAIN_TOLERANCE = 1e-12


class _SplitCandidate(NamedTuple):
    split: Split
    first_child: ClassCounts
    gain: float


def fit_binned_tree(
    labelled_df: DataFrame,
    features: Features,
    rules: Iterable[BinRule],
    settings: TreeSettings = CLASSIFIER_TREE_SETTINGS,
) -> Tree:
    """Fit a greedy Gini tree with per-node class counts, splitting at the range rules' upper bounds."""
    edges = defaultdict(set)
    for rule in rules:
        if (
            rule.kind == RANGE
            and rule.hi is not None
            and rule.column_name in features.names
        ):
            edges[rule.column_name].add(rule.hi)
    aliases = {name: f"edge_{i}" for i, name in enumerate(edges)}
    # Rows in the same bins follow the same decision path, so pre-aggregate them once.
    bin_exprs = [
        expr(
            f"{_round_up_to_edge(features.value(name), edges[name])} AS {aliases[name]}"
        )
        for name in edges
    ]
    bin_counts = checkpoint(count_classes(labelled_df, bin_exprs))

    counts = {ROOT: class_sizes(labelled_df)}
    splits = {}
    frontier = [ROOT]
    for _ in range(settings.max_depth):
        if not frontier:
            break
        histograms = _compute_histograms(
            bin_counts, aliases, Tree.from_splits(features.names, splits), frontier
        )
        frontier = []
        for node_id, histogram in histograms.items():
            if best := _find_best_split(histogram, counts[node_id], settings):
                splits[node_id] = best.split
                counts[2 * node_id] = best.first_child
                counts[2 * node_id + 1] = counts[node_id] - best.first_child
                frontier += [
                    child
                    for child in (2 * node_id, 2 * node_id + 1)
                    if all(counts[child])
                ]
    tree = Tree.from_splits(features.names, splits)
    return tree.predicting_majority(counts).with_counts(counts)


def _round_up_to_edge(value_sql: str, edges: Iterable[float]) -> str:
    """Build SQL that rounds a value up to the nearest edge, preserving its side of every split."""
    cases = " ".join(
        f"WHEN {value_sql} <= {edge} THEN {edge}"
        for edge in map(sql.literal, sorted(edges))
    )
    return f"CASE {cases} ELSE double('inf') END"


def _compute_histograms(
    bin_counts: DataFrame, aliases: Mapping[str, str], tree: Tree, frontier: list[int]
) -> dict[int, dict[Split, ClassCounts]]:
    """Compute class counts per feature and edge for each frontier node."""
    node_counts = bin_counts.withColumn(
        "node_id", predict_leaf(tree, ColumnFeatures(aliases))
    )
    node_counts = node_counts.filter(sql.is_in("node_id", frontier))
    melted_df = melt(
        node_counts,
        list(aliases.values()),
        "double",
        keep=["node_id", "n_pos", "n_neg"],
    )
    histogram_df = melted_df.groupBy("node_id", "column_name", "value").sum(
        "n_pos", "n_neg"
    )
    feature_by_column = {column: name for name, column in aliases.items()}
    histograms = defaultdict(dict)
    for node_id, column, edge, n_pos, n_neg in histogram_df.collect():
        histograms[node_id][Split(feature_by_column[column], edge)] = ClassCounts(
            n_pos, n_neg
        )
    return histograms


def _find_best_split(
    histogram: Mapping[Split, ClassCounts], parent: ClassCounts, settings: TreeSettings
) -> _SplitCandidate | None:
    candidates = list(_candidates(histogram, parent, settings.min_rows_per_child))
    max_gain = max((candidate.gain for candidate in candidates), default=None)
    if max_gain is None or max_gain < settings.min_gini_gain:
        return None
    return next(
        candidate
        for candidate in candidates
        if candidate.gain >= max_gain - GAIN_TOLERANCE
    )


def _candidates(
    histogram: Mapping[Split, ClassCounts], parent: ClassCounts, min_rows: int
) -> Iterator[_SplitCandidate]:
    cum_counts = defaultdict(ClassCounts)
    for split in sorted(histogram):
        cum_counts[split.feature] += histogram[split]
        children = (cum_counts[split.feature], parent - cum_counts[split.feature])
        if all(child.total >= min_rows for child in children):
            weighted_impurity = (
                sum(_gini(child) * child.total for child in children) / parent.total
            )
            yield _SplitCandidate(split, children[0], _gini(parent) - weighted_impurity)


def _gini(counts: ClassCounts) -> float:
    return 2 * counts.rate * (1 - counts.rate)
