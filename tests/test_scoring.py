"""Test stored trees and evaluation metrics using a tree small enough to verify manually."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from leafcast.models.tree import ClassCounts, Split, Tree
from leafcast.operators import metrics, scoring
from leafcast.operators.sampling import count_classes
from leafcast.plans.segmentation import run_annotation_job
from leafcast.runtime import create_small_dataframe
from leafcast.sources import catalog
from tests.builders import read_documents
from tests.comparing import assert_same_rows

TREE = Tree.from_splits(
    ["f 1", "f.0"], {1: Split("f.0", 0.0), 3: Split("f 1", 100.0)}, {6: 1.0}
)
ROWS = [
    (0, 5, 0),
    (None, 500, 0),
    (0, 7, 0),
    (0, 9, 1),
    (1, 100, 1),
    (2, None, 1),
    (3, 101, 0),
    (1, 900, 0),
]
MODEL_KEY_COLUMNS = ["model_name"]


def create_labelled_table(spark, rows=ROWS):
    return create_small_dataframe(spark, rows, "`f.0` int, `f 1` int, target_event int")


def test_segments_have_readable_rule_paths(spark):
    scored_df = scoring.with_rule_paths(
        scoring.with_segment_stats(scoring.score(create_labelled_table(spark), [TREE])),
        [TREE],
    )
    assert_same_rows(
        scored_df.select(
            "node_id", "rule_path", "segment_size", "segment_rate"
        ).distinct(),
        [
            (2, "f.0<=0.0", 4, 0.25),
            (6, "f.0>0.0 AND f 1<=100.0", 2, 1.0),
            (7, "f.0>0.0 AND f 1>100.0", 2, 0.0),
        ],
    )


def test_error_rate_auc_and_lift(spark):
    scored_df = scoring.score(create_labelled_table(spark), [TREE])
    assert_same_rows(
        metrics.confusion_matrix(scored_df, MODEL_KEY_COLUMNS),
        [("tree", 2, 0, 1, 5, 1 / 8)],
    )
    leaves_df = count_classes(scored_df, scoring.LEAF_KEY).selectExpr(
        "*", "n_pos / (n_pos + n_neg) AS score"
    )
    ranked_df = metrics.rank_scores_in_small_groups(leaves_df, MODEL_KEY_COLUMNS)
    assert metrics.roc_auc(ranked_df, MODEL_KEY_COLUMNS).first().auc == pytest.approx(
        0.9
    )
    lift_df = metrics.lift_curve(ranked_df, MODEL_KEY_COLUMNS).select("point", "x", "y")
    assert_same_rows(
        lift_df, [(0, 0.0, 0.0), (1, 25.0, 8 / 3), (2, 75.0, 4 / 3), (3, 100.0, 1.0)]
    )


def test_auc_handles_tied_scores_and_single_class(spark):
    rows = [
        ("flat", 0.5, 1),
        ("flat", 0.5, 0),
        ("flat", None, 1),
        ("flat", 0.9, None),
        ("flat", 0.9, 2),
    ]
    rows += [
        ("zeros", 0.0, 1),
        ("zeros", -0.0, 0),
        ("negative", 0.1, 0),
        ("unusable", None, 0),
    ]
    scored_df = create_small_dataframe(
        spark, rows, "model_name string, score double, target_event int"
    )
    auc_df = metrics.roc_auc(
        metrics.rank_scores(
            metrics.score_counts(scored_df, MODEL_KEY_COLUMNS), MODEL_KEY_COLUMNS
        ),
        MODEL_KEY_COLUMNS,
    )
    assert_same_rows(
        auc_df, [("flat", 1, 1, 0.5), ("zeros", 1, 1, 0.5), ("negative", 0, 1, None)]
    )


def test_auc_does_not_overflow_on_trillions_of_rows(spark):
    rows = [("m", 0.9, 3 * 10**12, 10**12), ("m", 0.1, 10**12, 3 * 10**12)]
    counts_df = create_small_dataframe(
        spark, rows, "model_name string, score double, n_pos bigint, n_neg bigint"
    )
    assert metrics.roc_auc(
        metrics.rank_scores(counts_df, MODEL_KEY_COLUMNS), MODEL_KEY_COLUMNS
    ).first().auc == pytest.approx(0.75)


def test_annotation_zero_fills_empty_leaves_and_preserves_other_keys(spark, tmp_path):
    tree = TREE.with_keys({node_id: {"owner": "sales"} for node_id in TREE.nodes})
    run_annotation_job(
        create_labelled_table(spark, ROWS[:-2]), [tree], str(tmp_path / "out")
    )
    (loaded_tree,) = catalog.read_trees(spark, str(tmp_path / "out"))
    counts = {
        node_id: tuple(node.counts) for node_id, node in loaded_tree.nodes.items()
    }
    assert counts == {1: (3, 3), 2: (1, 3), 3: (2, 0), 6: (2, 0), 7: (0, 0)}
    assert loaded_tree.with_counts(dict.fromkeys(counts, ClassCounts())) == tree
    assert (
        read_documents(tmp_path / "out")[0]["tree"]["children"][1]["attribute"] == "f.0"
    )


def test_scoring_without_trees_returns_no_rows(spark):
    assert (
        metrics.confusion_matrix(
            scoring.score(create_labelled_table(spark), []), MODEL_KEY_COLUMNS
        ).collect()
        == []
    )


@given(st.lists(st.integers(min_value=0), max_size=20), st.randoms())
def test_parent_counts_equal_sum_of_child_counts(choices, rng):
    leaves, splits = [1], {}
    for choice in choices:
        node_id = leaves.pop(choice % len(leaves))
        splits[node_id] = Split("f", 0.0)
        leaves += [2 * node_id, 2 * node_id + 1]
    leaf_counts = {
        leaf: ClassCounts(rng.randrange(9), rng.randrange(9)) for leaf in leaves[1:]
    }
    counts = Tree.from_splits(["f"], splits).roll_up(leaf_counts)
    assert all(counts[i] == counts[2 * i] + counts[2 * i + 1] for i in splits)
    assert counts[1] == sum(leaf_counts.values(), ClassCounts())
