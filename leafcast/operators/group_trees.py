"""Train one decision tree per group, such as a tenant, in a fixed number of Spark jobs.

Sampling, leaf assignment and counting are distributed over all groups at once, so groups can be any size.
Only a group's class-capped training sample is sent to a single task for fitting. Trees are kept in a
DataFrame as the arrays ``route_features`` and ``route_thresholds``, both indexed by node id.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    map_entries,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafcast.models.segmentation import Segmentation
from leafcast.models.tree import ROOT, Split
from leafcast.operators import sampling
from leafcast.operators.anchors import LABEL
from leafcast.operators.sampling import CLASS_CAP, EVALUATION, TRAINING
from leafcast.operators.skew import skew_aware_join, get_shuffle_partitions
from leafcast.operators.training import CLASSIFIER_TREE_SETTINGS, TreeSettings
from leafcast.runtime import checkpoint, distribute_library

ROUTES_SCHEMA = "route_features array<string>, route_thresholds array<double>"
COUNT_COLUMNS = [
    f"{subset}_{label}" for subset in ("n", "train", "eval") for label in ("pos", "neg")
]
NODE_COLUMNS = ["node_id", "split_feature", "threshold", *COUNT_COLUMNS]

_LEAF_ID_SQL = f"""bigint(aggregate(sequence(1, length(bin(greatest(size(route_features), 0)))), {ROOT}, (node, level) ->
    coalesce(2 * node + int(coalesce(features[get(route_features, node)], 0) > get(route_thresholds, node)), node)))"""

# The node ids on the path from the root to a node are the binary prefixes of that node's id.
_NODE_PATH_SQL = "transform(sequence(length(bin(node_id)) - 1, 0), up -> int(shiftright(node_id, up)))"


def segment_groups(
    labelled_df: DataFrame,
    group_cols: Sequence[str],
    key: str = "customer_id",
    cap: int = CLASS_CAP,
    seed: int = 0,
    settings: TreeSettings = CLASSIFIER_TREE_SETTINGS,
) -> DataFrame:
    """Fit a tree per group on half of its class-capped sample, then assign all of the group's rows to leaves.

    ``labelled_df`` must have a sparse ``features`` map. It is read several times, so it should be materialized.
    Returns one row per group with a ``nodes`` array of structs whose fields are ``NODE_COLUMNS``.
    """
    with_counts = skew_aware_join(
        labelled_df,
        checkpoint(sampling.count_classes(labelled_df, group_cols)),
        group_cols,
    )
    fraction = sampling.capped_fraction(expr(f"IF({LABEL} = 1, n_pos, n_neg)"), cap)
    dataset = when(
        sampling.is_sampled(key, fraction, seed),
        sampling.assign_dataset_split(key, seed),
    )
    split_df = with_counts.select(
        *group_cols, LABEL, "features", dataset.alias("dataset")
    )
    trees_df = checkpoint(
        _fit_group_trees(
            split_df.where(col("dataset") == TRAINING), group_cols, settings
        )
    )

    filters = {
        "n": "TRUE",
        "train": f"dataset = '{TRAINING}'",
        "eval": f"dataset = '{EVALUATION}'",
    }
    sums = [
        f"sum(IF({filters[name]}, n_{label}, 0)) AS {name}_{label}"
        for name in filters
        for label in ("pos", "neg")
    ]
    return checkpoint(
        sampling.count_classes(
            assign_leaves(split_df, trees_df, group_cols),
            [*group_cols, "node_id", "dataset"],
        )
        .join(trees_df, list(group_cols), "left")
        .withColumn("node_id", explode(expr(_NODE_PATH_SQL)))
        .groupBy(
            *group_cols,
            col("node_id").cast("long").alias("node_id"),
            get("route_features", "node_id").alias("split_feature"),
            get("route_thresholds", "node_id").alias("threshold"),
        )
        .agg(*map(expr, sums))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(struct(*NODE_COLUMNS))).alias("nodes"))
    )


def assign_leaves(
    df: DataFrame, trees_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each row to its group's tree and add its leaf's ``node_id``. Missing features are treated as 0."""
    return skew_aware_join(df, trees_df, group_cols, "left").withColumn(
        "node_id", expr(_LEAF_ID_SQL)
    )


def decision_path_columns() -> list[Column]:
    """Build the root-to-leaf ``split_features`` and ``thresholds`` columns for the output of ``assign_leaves``."""
    ancestor_ids = f"array_remove({_NODE_PATH_SQL}, int(node_id))"
    return [
        expr(f"transform({ancestor_ids}, node -> {source}[node]) AS {name}")
        for source, name in (
            ("route_features", "split_features"),
            ("route_thresholds", "thresholds"),
        )
    ]


def splits_to_routes(splits: Mapping[int, Split]) -> dict[str, list]:
    by_node = [
        splits.get(node_id, (None, None))
        for node_id in range(max(splits, default=0) + 1)
    ]
    return dict(zip(("route_features", "route_thresholds"), map(list, zip(*by_node))))


def iter_segmentations(
    nodes_df: DataFrame, group_cols: Sequence[str]
) -> Iterator[tuple[tuple, Segmentation]]:
    """Yield (group key, segmentation) pairs in key order from one row per node, without collecting all rows."""
    rows = nodes_df.orderBy(*group_cols).toLocalIterator()
    for key, group_rows in itertools.groupby(
        rows, lambda row: tuple(row[name] for name in group_cols)
    ):
        yield key, Segmentation.from_nodes(list(group_rows))


def fit_splits(
    entries: pa.ListArray, labels: np.ndarray, settings: TreeSettings
) -> dict[int, Split]:
    """Fit a Gini decision tree on per-row (name, value) entries and return its splits by node id.

    Ties are broken by feature name, in ascending order.
    """
    binned_features = list(_bin_features(entries, settings.max_bins))
    splits = {}
    node_ids = np.full(len(labels), ROOT)
    for _ in range(settings.max_depth):
        leaves, leaf_indices = np.unique(node_ids, return_inverse=True)
        best_gains = np.zeros(len(leaves))
        best_splits = {}
        for name, thresholds, bins in binned_features:
            shape = len(leaves), len(thresholds) + 1, 2
            counts = np.bincount(
                np.ravel_multi_index((leaf_indices, bins, labels), shape),
                minlength=np.prod(shape),
            )
            gains = _gini_gains(counts.reshape(shape), settings)
            for i in np.flatnonzero(gains.max(axis=1) > best_gains + 1e-12):
                cut = gains[i].argmax()
                best_gains[i], best_splits[i] = gains[i, cut], (
                    Split(name, float(thresholds[cut])),
                    bins > cut,
                )
        if not best_splits:
            break
        for i, (split, goes_right) in best_splits.items():
            splits[int(leaves[i])] = split
            node_ids = np.where(leaf_indices == i, 2 * node_ids + goes_right, node_ids)
    return splits


def _fit_group_trees(
    training_df: DataFrame, keys: Sequence[str], settings: TreeSettings
) -> DataFrame:
    distribute_library(training_df.sparkSession)
    schema = StructType(
        [*training_df.select(*keys).schema, *StructType.fromDDL(ROUTES_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group_key: tuple, table: pa.Table) -> pa.Table:
        splits = fit_splits(
            table["entries"].combine_chunks(), table[LABEL].to_numpy(), settings
        )
        return pa.Table.from_pylist(
            [dict(zip(keys, group_key)) | splits_to_routes(splits)], arrow_schema
        )

    df = training_df.select(*keys, LABEL, map_entries("features").alias("entries"))
    # Fitting is expensive relative to the data size, so fix the partition count to prevent AQE coalescing.
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(fit_group, schema)
    )


def _bin_features(
    entries: pa.ListArray, max_bins: int
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield (name, midpoint thresholds, per-row bin indices) for each non-constant feature, sorted by name."""
    names, values = entries.flatten().flatten()
    exploded = pa.table(
        {
            "name": names,
            "row": pc.list_parent_indices(entries),
            "value": values.fill_null(0),
        }
    )
    by_name = (
        exploded.group_by("name")
        .aggregate([("row", "list"), ("value", "list")])
        .sort_by("name")
    )
    for name, row_indices, sparse_values in zip(
        by_name["name"], by_name["row_list"], by_name["value_list"]
    ):
        column = np.zeros(len(entries))
        column[row_indices.values.to_numpy()] = sparse_values.values.to_numpy()
        distinct, counts = np.unique(column, return_counts=True)
        cuts = np.arange(len(distinct) - 1)
        if len(distinct) > max_bins:
            # Cap the counts so that a frequent value, such as 0 in a sparse feature, takes at most one bin.
            ranks = np.cumsum(np.minimum(counts, len(column) / max_bins))
            cuts = np.intersect1d(
                cuts,
                np.searchsorted(ranks, ranks[-1] * np.arange(1, max_bins) / max_bins),
            )
        if len(cuts):
            thresholds = distinct[cuts] / 2 + distinct[cuts + 1] / 2
            yield name.as_py(), thresholds, np.searchsorted(thresholds, column).astype(
                np.min_scalar_type(max_bins)
            )


def _gini_gains(counts: np.ndarray, settings: TreeSettings) -> np.ndarray:
    """Compute the Gini gain of splitting after each bin except the last; disallowed splits get 0.

    ``counts`` holds row counts indexed by (leaf, bin, label).
    """

    def weighted_impurity(class_counts: np.ndarray) -> np.ndarray:
        return (
            2.0
            * class_counts[..., 0]
            * class_counts[..., 1]
            / np.maximum(class_counts.sum(axis=-1), 1)
        )

    left, total = np.split(counts.cumsum(axis=1), [-1], axis=1)
    gains = (
        weighted_impurity(total)
        - weighted_impurity(left)
        - weighted_impurity(total - left)
    ) / total.sum(axis=-1)
    min_child_size = np.minimum(left.sum(axis=-1), (total - left).sum(axis=-1))
    return np.where(
        (gains >= settings.min_gini_gain)
        & (min_child_size >= settings.min_rows_per_child),
        gains,
        0.0,
    )
