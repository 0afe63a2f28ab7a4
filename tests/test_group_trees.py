import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from leafcast.operators.group_trees import fit_splits, segment_groups
from leafcast.operators.training import TreeSettings
from leafcast.plans.definition_job import run_definitions
from leafcast.runtime import create_small_dataframe
from tests import brute_force
from tests.builders import (
    definition,
    make_event_table,
    make_funnel,
    make_profile_table,
    make_random_events,
    step,
)
from tests.comparing import count_jobs

SCHEMA = (
    "tenant int, customer_id bigint, target_event int, features map<string, double>"
)


def generate_sparse_features(
    n_rows: int, n_values: int, seed: int = 0
) -> tuple[pd.DataFrame, pd.Series, list[dict]]:
    rng = np.random.default_rng(seed)
    values = rng.integers(-2, n_values, (n_rows, 4)) * (rng.random((n_rows, 4)) < 0.6)
    features = pd.DataFrame(values, columns=["B", "a", "b", "é"], dtype=float)
    labels = (
        (features.a > n_values / 2) | (features.B < 0) ^ (rng.random(n_rows) < 0.1)
    ).astype(int)
    return (
        features,
        labels,
        [
            {k: v for k, v in row.items() if v} or None
            for row in features.to_dict("records")
        ],
    )


def to_arrow_map_entries(feature_maps: list[dict]) -> pa.Array:
    return pa.array(
        [
            feature_map and [{"key": k, "value": v} for k, v in feature_map.items()]
            for feature_map in feature_maps
        ]
    )


@pytest.mark.parametrize("seed", range(5))
def test_matches_greedy_tree_with_one_bin_per_value(seed):
    features, labels, feature_maps = generate_sparse_features(300, 20, seed)
    splits = fit_splits(
        to_arrow_map_entries(feature_maps),
        labels.to_numpy(),
        TreeSettings(min_rows_per_child=1 + seed),
    )
    expected = brute_force.fit_greedy_tree(features, labels, min_rows=1 + seed)
    assert brute_force.route_to_leaves(features, splits).equals(
        brute_force.route_to_leaves(features, expected)
    )


def test_high_cardinality_binning_error_is_within_tolerance():
    features, labels, feature_maps = generate_sparse_features(3000, 10_000)
    splits = fit_splits(
        to_arrow_map_entries(feature_maps), labels.to_numpy(), TreeSettings()
    )
    baseline_error = brute_force.tree_error(
        features, labels, brute_force.fit_greedy_tree(features, labels)
    )
    assert brute_force.tree_error(features, labels, splits) <= baseline_error + 0.01


def test_groups_are_sampled_and_counted_independently(spark, either_path):
    features, labels, feature_maps = generate_sparse_features(900, 20)
    tenants = np.minimum(np.arange(900) // 100, 2)
    labels[tenants == 0] = 1
    rows = [
        *zip(tenants.tolist(), range(900), labels, feature_maps),
        *((3 + i, i, 0, None) for i in range(8)),
    ]
    trees = dict(
        segment_groups(
            create_small_dataframe(spark, rows, SCHEMA), ["tenant"], cap=100
        ).collect()
    )
    for tenant in range(3):
        brute_force.assert_node_counts(
            trees[tenant], features[tenants == tenant], labels[tenants == tenant]
        )
    small_group_root = trees[1][0]
    large_group_root = trees[2][0]
    assert (
        len(trees[0]) == 1
        and small_group_root.train_pos + small_group_root.eval_pos
        == small_group_root.n_pos
    )
    assert (
        large_group_root.train_pos + large_group_root.eval_pos,
        large_group_root.train_neg + large_group_root.eval_neg,
    ) == pytest.approx((100, 100), rel=0.25)
    assert [[node.n_neg for node in trees[3 + i]] for i in range(8)] == [[1]] * 8


def test_spark_job_count_does_not_scale_with_groups(spark):
    _, labels, feature_maps = generate_sparse_features(600, 20)

    def measure_job_count(n_groups):
        df = create_small_dataframe(
            spark,
            [(i % n_groups, i, labels[i], feature_maps[i]) for i in range(600)],
            SCHEMA,
        )
        return count_jobs(spark, lambda: segment_groups(df, ["tenant"]))

    assert measure_job_count(200) <= measure_job_count(2) + 3


def test_spark_job_count_does_not_scale_with_definitions(spark, tmp_path):
    events = make_event_table(
        spark,
        make_random_events(1, n_events=300, n_customers=60, types="abc", n_moments=50),
    )
    profiles = make_profile_table(spark, dict.fromkeys(range(60)))
    definition_text = json.dumps(
        definition([[]], [[make_funnel("c")]], [step("a"), step("b")])
    )

    def measure_job_count(n_definitions):
        definition_texts = dict.fromkeys(
            map(str, range(n_definitions)), definition_text
        )
        return count_jobs(
            spark,
            lambda: run_definitions(
                events, profiles, definition_texts, str(tmp_path / str(n_definitions))
            ),
        )

    assert measure_job_count(20) <= measure_job_count(2) + 3
