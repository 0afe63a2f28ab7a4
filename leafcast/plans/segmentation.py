"""Jobs that split customers into interpretable segments and compute class counts for every tree node."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from leafcast.models.filters import EventFilter
from leafcast.models.segmentation import Segmentation
from leafcast.models.tree import Tree
from leafcast.operators import sampling, scoring
from leafcast.operators.anchors import CUSTOMER_KEY, DELIVERED_CAMPAIGN
from leafcast.operators.sampling import CLASS_CAP, EVALUATION, TRAINING
from leafcast.operators.training import CLASSIFIER_TREE_SETTINGS, TreeSettings, fit_tree
from leafcast.operators.vectors import Features, MapFeatures
from leafcast.plans import problems
from leafcast.runtime import checkpoint, create_small_dataframe
from leafcast.sources import catalog

_NODE_FIELDS = """node_id bigint, split_feature string, threshold double, prediction double,
    sample_pos bigint, sample_neg bigint, n_pos bigint, n_neg bigint,
    train_pos bigint, train_neg bigint, eval_pos bigint, eval_neg bigint"""


def build_segmentation_table(
    spark: SparkSession, results: Mapping[tuple, Segmentation], *key_fields: str
) -> DataFrame:
    """Return one row per result and node with all its class counts. ``key_fields`` define the key columns in DDL."""
    rows = []
    for key, result in results.items():
        all_counts = (
            result.sample,
            result.population,
            result.training,
            result.evaluation,
        )
        for node_id, node in result.tree.nodes.items():
            class_counts = [count for counts in all_counts for count in counts[node_id]]
            rows.append(
                (
                    *key,
                    node_id,
                    node.feature,
                    node.threshold,
                    node.prediction,
                    *class_counts,
                )
            )
    return create_small_dataframe(spark, rows, ", ".join([*key_fields, _NODE_FIELDS]))


def segment(
    labelled: DataFrame,
    features: Features,
    key_col: str = "customer_id",
    cap: int = CLASS_CAP,
    seed: int = 0,
    settings: TreeSettings = CLASSIFIER_TREE_SETTINGS,
) -> Segmentation:
    """Downsample each class to ``cap``, train a tree on half of the sample, and assign every input row to a leaf.

    Downsampling reduces class imbalance but biases the sample rates; the population counts are
    unaffected. ``labelled`` is scanned three times, so it should be materialized first.
    """
    fraction = sampling.sampling_fraction(sampling.class_sizes(labelled), cap)
    split_df = labelled.withColumn(
        "_dataset",
        when(
            sampling.is_sampled(key_col, fraction, seed),
            sampling.assign_dataset_split(key_col, seed),
        ),
    )
    train_df = (
        split_df.filter(col("_dataset") == TRAINING)
        .repartition(key_col)
        .sortWithinPartitions(key_col)
    )
    tree = fit_tree(checkpoint(train_df), features, settings)

    leaf_counts = scoring.leaf_counts(
        split_df.withColumn("node_id", scoring.predict_leaf(tree, features)), "_dataset"
    )
    training, evaluation, unsampled = (
        tree.roll_up(leaf_counts[split]) for split in (TRAINING, EVALUATION, None)
    )
    population = {
        node_id: training[node_id] + evaluation[node_id] + unsampled[node_id]
        for node_id in unsampled
    }
    return Segmentation(
        tree.predicting_majority(training), training, evaluation, population
    )


def run_churn_model_job(
    events: DataFrame,
    lapsed_by: datetime,
    output: str,
    activity: EventFilter = DELIVERED_CAMPAIGN,
) -> Segmentation:
    """Train a churn tree on features from all event types, and write it with its population counts."""
    labelled = checkpoint(
        problems.churn(lapsed_by, activity.matches()).features(events, CUSTOMER_KEY)
    )
    result = segment(labelled, MapFeatures.found_in(labelled))
    tree = result.tree.named("churn", "churn").with_counts(result.population)
    catalog.write_trees(events.sparkSession, [tree], output)
    return result


def run_annotation_job(
    labelled: DataFrame, trees: Sequence[Tree], output: str
) -> list[Tree]:
    """Compute per-node class counts for existing trees in one pass, and write the annotated trees."""
    leaf_counts = scoring.leaf_counts(scoring.score(labelled, trees), "model_name")
    annotated = [
        tree.with_counts(tree.roll_up(leaf_counts[tree.name])) for tree in trees
    ]
    catalog.write_trees(labelled.sparkSession, annotated, output)
    return annotated
