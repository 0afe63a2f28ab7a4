"""Tests for sampling and training, checked against brute-force reference models fitted on the same rows."""

import math
from datetime import datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit

from leafcast.models.bin_rules import BinRule
from leafcast.operators import sampling, scoring, training
from leafcast.operators.binned_tree import fit_binned_tree
from leafcast.operators.columns import model_columns, with_label
from leafcast.operators.vectors import ColumnFeatures
from leafcast.plans import model_selection
from leafcast.plans.segmentation import segment
from leafcast.queries import modelling, shop
from leafcast.runtime import create_small_dataframe
from tests import brute_force
from tests.builders import Event
from tests.comparing import assert_same_rows, connect


@pytest.fixture(scope="module")
def table(warehouse):
    with connect(warehouse) as connection:
        features = (
            connection.sql(modelling.MODEL_INPUT_TABLE_SQL)
            .df()
            .set_index("customer_id")
        )
    return features, features.pop("target_event")


@pytest.fixture
def planted(spark):
    """Return a synthetic dataset and its features. The label is 1 exactly when x > 6 and `y.z` is null (treated as 0)."""
    df = spark.range(3000).selectExpr(
        "id AS customer_id", "id % 10 AS x", "nullif(id DIV 10 % 3, 0) AS `y.z`"
    )
    labelled_df = df.selectExpr(
        "*", "5 AS constant", "int(x > 6 AND `y.z` IS NULL) AS target_event"
    )
    return labelled_df, ColumnFeatures.named(model_columns(labelled_df))


def is_within_sampling_tolerance(n_sampled: int, n_rows: int, fraction: float) -> bool:
    return abs(n_sampled - n_rows * fraction) <= 5 * math.sqrt(
        n_rows * fraction * (1 - fraction)
    )


def test_label_binarisation_and_feature_selection(spark):
    schema = "customer_id int, target int, target_events_ts double, zip string, `a b` int, n_purchase int, on boolean"
    labelled_df = with_label(
        create_small_dataframe(
            spark, [(1, t, 1.0, "1", 1, 1, True) for t in (None, -1, 0, 1, 3)], schema
        )
    )
    assert [row.target_event for row in labelled_df.collect()] == [0, 0, 0, 1, 1]
    assert model_columns(labelled_df) == ["a b"]


def test_vector_metadata_contains_feature_names(spark, warehouse, table):
    assert modelling.labelled_vectors(spark, warehouse).schema["features"].metadata[
        "names"
    ] == list(table[0])


def test_stratified_samples_have_expected_size(spark, warehouse, table):
    sample = modelling.stratified_sample(spark, warehouse).toPandas()
    for (cap, label), stratum in sample.groupby(["cap", "target_event"]):
        ids = np.sort(table[1].index[table[1] == label])
        fraction = min(1, cap / len(ids))
        assert (
            set(stratum.fraction) == {fraction}
            and stratum.customer_id.is_unique
            and stratum.customer_id.isin(ids).all()
        )
        for id_subset in (ids, *np.array_split(ids, 2)):
            assert is_within_sampling_tolerance(
                stratum.customer_id.isin(id_subset).sum(), len(id_subset), fraction
            )


def test_train_test_split_divides_each_class_evenly(spark, warehouse, table):
    split = modelling.train_test_split(spark, warehouse).toPandas()
    assert sorted(split.customer_id) == sorted(table[0].index)
    for _, rows in split.groupby("target_event"):
        assert is_within_sampling_tolerance(
            (rows.dataset == "training").sum(), len(rows), 0.5
        )


def test_sampling_and_split_are_independent_of_partitioning_and_each_other(spark):
    def sample_and_split(df):
        return (
            df.where(sampling.is_sampled("id", lit(0.1)))
            .select("id", sampling.assign_dataset_split("id"))
            .collect()
        )

    sample = sample_and_split(spark.range(20_000, numPartitions=1))
    assert_same_rows(sample_and_split(spark.range(20_000).repartition(7)), sample)
    assert is_within_sampling_tolerance(
        sum(dataset == "training" for _, dataset in sample), len(sample), 0.5
    )


def test_recovers_known_rule_from_capped_sample(planted):
    result = segment(*planted, cap=400)
    top_segment = result.summary()[0]
    assert (
        set(top_segment["segment"].split(" AND ")),
        top_segment["size"],
        top_segment["rate"],
    ) == ({"x>6.5", "y.z<=0.5"}, 300, 1.0)
    assert result.sample[1].pos == 300 and is_within_sampling_tolerance(
        result.sample[1].neg, 2700, 400 / 2700
    )


@pytest.mark.parametrize("condition", ["false", "customer_id = 7", "target_event = 0"])
def test_degenerate_tables_produce_single_leaf_and_no_coefficients(planted, condition):
    labelled_df = planted[0].where(condition)
    features = planted[1]
    assert list(segment(labelled_df, features).tree.nodes) == [1]
    assert list(
        fit_binned_tree(labelled_df, features, [BinRule("x", "range", 1, hi=3.0)]).nodes
    ) == [1]
    assert training.fit_logistic(labelled_df, features) is None
    scores = model_selection.compare_models(labelled_df, features).collect()
    assert len(scores) == 3 * labelled_df.count() and all(
        row.auc is None for row in scores
    )


def test_tree_predictions_match_spark_ml_gini_classifier(spark, warehouse):
    labelled_df, features = shop.load_model_input(spark, warehouse)
    vectors = labelled_df.withColumn("features", array_to_vector(features.array()))
    classifier = DecisionTreeClassifier(
        labelCol="target_event", maxDepth=5, maxBins=32, minInfoGain=0.01, seed=0
    )
    predicted_label = scoring.predict_label(
        training.fit_classifier(labelled_df, features), features
    )
    assert (
        classifier.fit(vectors)
        .transform(vectors)
        .where(col("prediction") != predicted_label)
        .count()
        == 0
    )


def test_train_tree_classifier(spark, warehouse, table):
    nodes = {
        node.node_id: node
        for node in modelling.train_tree_classifier(spark, warehouse).collect()
    }
    brute_force.assert_node_counts(list(nodes.values()), *table)
    splits = brute_force.get_splits(nodes.values())
    impurity = {
        i: (n.n_pos + n.n_neg) * brute_force.gini(n.n_pos, n.n_pos + n.n_neg)
        for i, n in nodes.items()
    }
    for i in splits:
        assert impurity[i] - impurity[2 * i] - impurity[2 * i + 1] >= 0.01 * (
            nodes[i].n_pos + nodes[i].n_neg
        )
    assert all(node.prediction == (node.n_pos > node.n_neg) for node in nodes.values())
    reference_splits = brute_force.fit_greedy_tree(*table)
    assert (
        brute_force.tree_error(*table, splits)
        <= brute_force.tree_error(*table, reference_splits) + 0.03
    )


def test_train_tree_regressor(spark, warehouse, table):
    nodes = modelling.train_tree_regressor(spark, warehouse).collect()
    leaf_stats = (
        table[1]
        .groupby(brute_force.route_to_leaves(table[0], brute_force.get_splits(nodes)))
        .agg(["mean", "size"])
    )
    assert_same_rows(
        [(n.node_id, n.prediction, n.n_rows) for n in nodes if not n.split_feature],
        leaf_stats.itertuples(),
    )
    assert leaf_stats["size"].min() >= 100
    actual_mse, reference_mse = (
        ((brute_force.leaf_rates(*table, splits) - table[1]) ** 2).mean()
        for splits in (
            brute_force.get_splits(nodes),
            brute_force.fit_greedy_tree(*table, min_gain=0, min_rows=100),
        )
    )
    assert actual_mse <= reference_mse + 0.015


def test_grow_tree_on_bins(spark, warehouse, table):
    rules = shop.load_saved_rules(spark, warehouse)

    def get_bin_edges(column):
        return sorted(
            rule.hi
            for rule in rules
            if rule[:2] == (column.name, "range") and rule.hi is not None
        )

    nodes = modelling.grow_tree_on_bins(spark, warehouse).collect()
    assert brute_force.get_splits(nodes) == brute_force.fit_greedy_tree(
        *table, thresholds=get_bin_edges
    )
    brute_force.assert_node_counts(nodes, *table)


def test_split_ties_break_by_feature_name_then_lowest_threshold(planted):
    features = ColumnFeatures({"b": "x", "a": "x", "unruled": "target_event"})
    rules = [
        BinRule(name, "range", 1, hi=hi)
        for name in "ba"
        for hi in (6.9, 6.0, 6.5, -1.0, 99.0)
    ]
    root = fit_binned_tree(planted[0], features, rules).nodes[1]
    assert (root.feature, root.threshold) == ("a", 6.0)
    assert list(fit_binned_tree(planted[0], features, []).nodes) == [1]


def test_logistic_regression_nearly_converges_in_five_iterations(
    spark, warehouse, table
):
    coefficients = dict(modelling.train_logistic(spark, warehouse).collect())
    assert list(coefficients) == [*table[0], "(intercept)"]
    problem = brute_force.LogisticProblem(*table)
    base_rate = table[1].mean()
    initial_loss = problem.objective(
        np.append(
            np.zeros(len(coefficients) - 1), math.log(base_rate / (1 - base_rate))
        )
    )
    final_loss = problem.objective(np.array(list(coefficients.values())))
    optimal_loss = problem.objective(problem.optimum())
    assert initial_loss - final_loss >= 0.9 * (initial_loss - optimal_loss)


def test_constant_features_have_zero_coefficient(planted):
    assert training.fit_logistic(*planted).coefficients["constant"] == 0


def test_logistic_model_scores_high_dimensional_input(spark):
    features = ColumnFeatures({f"f{i}": "id" for i in range(1500)})
    model = training.LogisticModel(dict.fromkeys(features.names, 0.5), intercept=-750.0)
    assert spark.range(1, 2).select(model.probability(features)).first()[0] == 0.5


def test_propensity_scores_match_reference_optimum(spark, warehouse, table):
    actual = (
        modelling.logistic_propensity(spark, warehouse)
        .toPandas()
        .set_index("customer_id")
    )
    expected = brute_force.LogisticProblem(*table).probabilities(table[0])
    assert actual.probability[table[0].index].to_numpy() == pytest.approx(
        expected, rel=1e-3
    )


def test_compare_models_holdout(spark, warehouse, table):
    scores = modelling.compare_models_holdout(spark, warehouse).toPandas()
    assert (
        len(scores) == 3 * len(table[0])
        and scores.groupby("customer_id").dataset.nunique().max() == 1
    )
    baseline_auc = brute_force.best_single_feature_auc(*table)
    for (model, dataset), rows in scores.groupby(["model", "dataset"]):
        assert rows.auc.to_numpy() == pytest.approx(
            brute_force.auc(rows.score, rows.target_event)
        )
        assert rows.error_rate.to_numpy() == pytest.approx(
            ((rows.score > 0.5) != rows.target_event).mean()
        )
        assert rows.auc.min() >= baseline_auc - 0.05
        if model != "logistic" and dataset == "training":
            assert rows.score.to_numpy() == pytest.approx(
                rows.groupby("score").target_event.transform("mean")
            )


def test_cross_validate_tree_depth(spark, warehouse, table):
    report = modelling.cross_validate_tree_depth(spark, warehouse).toPandas()
    for depth, folds in report.groupby("max_depth"):
        assert list(folds.fold) == [1, 2, 3] and folds.n_rows.sum() == len(table[0])
        assert set(folds.error_rate) == {folds.n_wrong.sum() / len(table[0])}
        reference_error = brute_force.tree_error(
            *table, brute_force.fit_greedy_tree(*table, max_depth=depth)
        )
        assert folds.error_rate.max() == pytest.approx(reference_error, abs=0.03)
    assert set(report.max_depth[report.is_best]) == {
        report.max_depth[report.error_rate.idxmin()]
    }


def test_churn_model_job(spark, warehouse):
    with connect(warehouse) as connection:
        feature_values = connection.sql(f"WITH {shop.CHURN_CELLS_CTE} FROM cells").df()
        labels = (
            connection.sql(f"WITH {shop.CHURN_CTE} FROM anchors")
            .df()
            .set_index("customer_id")
            .target_event
        )
    features = (
        feature_values.pivot(index="customer_id", columns="name", values="value")
        .reindex(labels.index)
        .fillna(0)
    )
    nodes = modelling.churn_model_job(spark, warehouse).collect()
    brute_force.assert_node_counts(nodes, features, labels)
    rates = brute_force.leaf_rates(features, labels, brute_force.get_splits(nodes))
    assert (
        brute_force.auc(rates, labels)
        >= brute_force.best_single_feature_auc(features, labels) - 0.05
    )


def test_churn_model_backtest(spark, warehouse):
    timelines = brute_force.group_by_customer(
        Event(*row) for row in shop.events(spark, warehouse).collect()
    )
    week = timedelta(days=7)

    def get_last_delivery_ts(events, cutoff):
        campaigns = [
            e
            for e in events
            if e.arrived_at <= cutoff and e.event_type == "campaign" and e.properties
        ]
        return max(
            (e.ts for e in campaigns if e.properties.get("status") == "delivered"),
            default=datetime.min,
        )

    def build_active_customer_dataset(cutoff):
        rows = {}
        for customer, events in timelines.items():
            if (anchor_ts := get_last_delivery_ts(events, cutoff)) > cutoff - week:
                rows[customer] = [
                    int(get_last_delivery_ts(events, cutoff + week) <= cutoff)
                ]
                history = [
                    e for e in events if e.arrived_at <= cutoff and e.ts <= anchor_ts
                ]
                for event_type in ("session_start", "page_view"):
                    ages = [
                        (anchor_ts - e.ts) / timedelta(days=1)
                        for e in history
                        if e.event_type == event_type
                    ]
                    rows[customer] += [
                        sum(age < 3 for age in ages),
                        min(ages, default=0),
                        max(ages, default=0),
                    ]
        features = pd.DataFrame.from_dict(rows, orient="index").sort_index()
        return features, features.pop(0)

    actual = (
        modelling.churn_model_backtest(spark, warehouse)
        .toPandas()
        .sort_values("customer_id")
    )
    assert sorted({day.day for day in actual.as_of}) == [4, 11, 18, 25]
    for day, rows in actual.groupby("as_of"):
        cutoff = datetime.combine(day, time())
        features, labels = build_active_customer_dataset(cutoff)
        assert list(zip(rows.customer_id, rows.lapsed)) == list(labels.items())
        expected = brute_force.LogisticProblem(
            *build_active_customer_dataset(cutoff - week)
        ).probabilities(features)
        assert rows.score.to_numpy() == pytest.approx(expected, abs=0.01)
