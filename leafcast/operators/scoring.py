"""Decision tree scoring and per-leaf statistics.

Each tree compiles to one nested conditional, so scoring is a projection in generated code. It needs no
join or shuffle, and also works on streaming DataFrames. Per-leaf tables are bounded by tree size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, broadcast, col, count, desc, expr, row_number

from leafcast.functions import sql
from leafcast.models.schemes import FeatureScheme
from leafcast.models.tree import ROOT, ClassCounts, Node, Tree, get_split_features
from leafcast.operators.anchors import LABEL
from leafcast.operators.features import feature_columns
from leafcast.operators.sampling import count_classes
from leafcast.operators.vectors import ColumnFeatures, Features
from leafcast.runtime import create_small_dataframe

LEAF_KEY = ["model_name", "node_id"]

NODE_SCHEMA = """model_name string, node_id bigint, parent_id bigint, depth int, is_leaf boolean,
    split_feature string, threshold double, rule string, prediction double, n_pos bigint, n_neg bigint"""


def _tree_to_sql(
    tree: Tree, feature_to_sql: Callable[[str], str], leaf_to_sql: Callable[[Node], str]
) -> str:
    def node_to_sql(node_id: int) -> str:
        node = tree.nodes[node_id]
        if node.is_leaf:
            return leaf_to_sql(node)
        goes_left = f"{feature_to_sql(node.feature)} <= {sql.literal(node.threshold)}"
        return f"IF({goes_left}, {node_to_sql(2 * node_id)}, {node_to_sql(2 * node_id + 1)})"

    return node_to_sql(ROOT)


def predict_leaf(tree: Tree, features: Features) -> Column:
    """Return the id of the leaf that each row reaches."""
    return expr(
        _tree_to_sql(tree, features.value, lambda leaf: sql.literal(leaf.node_id))
    )


def predict_label(tree: Tree, features: Features) -> Column:
    """Return the prediction of the leaf that each row reaches."""
    return expr(
        _tree_to_sql(tree, features.value, lambda leaf: sql.literal(leaf.prediction))
    )


def score(
    df: DataFrame, trees: Sequence[Tree], features: Features | None = None
) -> DataFrame:
    """Return one row per input row and tree, adding ``model_name`` and the leaf's ``node_id`` and ``prediction``.

    By default, each feature is read from the column of the same name.
    """
    split_features = get_split_features(trees)
    features = features or ColumnFeatures.named(split_features)
    temp_columns = {name: f"_feature_{i}" for i, name in enumerate(split_features)}

    def prediction_sql(tree: Tree) -> str:
        def leaf_to_sql(leaf: Node) -> str:
            return f"struct({', '.join(map(sql.literal, (tree.name, leaf.node_id, leaf.prediction)))})"

        return _tree_to_sql(tree, temp_columns.__getitem__, leaf_to_sql)

    predictions = f"array({', '.join(map(prediction_sql, trees))})"
    if not trees:
        predictions = "CAST(array() AS array<struct<a string, b bigint, c double>>)"
    return (
        df.selectExpr(
            "*",
            *[
                f"{features.value(name)} AS {column}"
                for name, column in temp_columns.items()
            ],
        )
        .selectExpr("*", f"inline({predictions}) AS (model_name, node_id, prediction)")
        .drop(*temp_columns.values())
    )


def score_from_events(
    events: DataFrame, anchors: DataFrame, scheme: FeatureScheme, trees: Sequence[Tree]
) -> DataFrame:
    """Score customers as of their anchors, computing only the features that the trees split on."""
    split_features = get_split_features(trees)
    resolved = scheme.features_named(split_features)
    temp_columns = {name: f"_measured_{i}" for i, name in enumerate(resolved)}
    features_df = feature_columns(
        events,
        anchors,
        scheme,
        {temp_columns[name]: resolved[name] for name in resolved},
    )
    features = ColumnFeatures(
        {name: temp_columns.get(name, "NULL") for name in split_features}
    )
    return score(features_df, trees, features).drop(*temp_columns.values())


def leaf_counts(
    scored_df: DataFrame, group_col: str
) -> dict[object, dict[int, ClassCounts]]:
    """Collect class counts per ``node_id`` for each value of ``group_col``, which must have low cardinality."""
    counts = defaultdict(dict)
    for group, node_id, n_pos, n_neg in count_classes(
        scored_df, [group_col, "node_id"]
    ).collect():
        counts[group][node_id] = ClassCounts(n_pos, n_neg)
    return counts


def node_counts(
    labelled_df: DataFrame, tree: Tree, features: Features
) -> dict[int, ClassCounts]:
    """Return the class counts of the rows that pass through each node."""
    leaf_rows = count_classes(labelled_df, [predict_leaf(tree, features)]).collect()
    return tree.roll_up(
        {node_id: ClassCounts(n_pos, n_neg) for node_id, n_pos, n_neg in leaf_rows}
    )


def node_table(spark: SparkSession, trees: Iterable[Tree]) -> DataFrame:
    """Return one row per tree and node with its stored counts. Join it to scored rows on ``LEAF_KEY``."""
    rows = [
        (
            tree.name,
            n.node_id,
            n.parent_id,
            n.depth,
            n.is_leaf,
            n.feature,
            n.threshold,
            n.rule,
            n.prediction,
            *n.counts,
        )
        for tree in trees
        for n in tree.nodes.values()
    ]
    return create_small_dataframe(spark, rows, NODE_SCHEMA)


def with_segment_stats(scored_df: DataFrame) -> DataFrame:
    """Add ``segment_size`` and ``segment_rate``: the row count and positive rate of each row's leaf."""
    stats_df = scored_df.groupBy(*LEAF_KEY).agg(
        count("*").alias("segment_size"), avg(LABEL).alias("segment_rate")
    )
    return scored_df.join(broadcast(stats_df), LEAF_KEY)


def with_rule_paths(scored_df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Add ``rule_path``, the human-readable conditions that lead to the row's leaf."""
    paths = [
        (tree.name, leaf.node_id, leaf.rule_path)
        for tree in trees
        for leaf in tree.leaves
    ]
    schema = "model_name string, node_id bigint, rule_path string"
    return scored_df.join(
        broadcast(create_small_dataframe(scored_df.sparkSession, paths, schema)),
        LEAF_KEY,
    )


def most_at_risk(scored_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` negative rows per model, ranked by segment positive rate, then longest inactivity.

    Spark applies the rank limit in each task before the shuffle, so no task receives all of a model's rows.
    """
    risk_window = Window.partitionBy("model_name").orderBy(
        desc("segment_rate"), "anchor_ts", "customer_id"
    )
    return (
        with_segment_stats(scored_df)
        .filter(col(LABEL) == 0)
        .withColumn("rank", row_number().over(risk_window))
        .filter(col("rank") <= limit)
    )
