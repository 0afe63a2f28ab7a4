"""Queries for preparing model input, training models and comparing them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from leafcast.operators import sampling, scoring, training
from leafcast.operators.anchors import LABEL
from leafcast.operators.binned_tree import fit_binned_tree
from leafcast.plans import definition_job, model_selection, segmentation, snapshots
from leafcast.queries import shop
from leafcast.runtime import create_small_dataframe

_SPLIT_COLS = ("node_id", "split_feature", "threshold")

_MODEL_COLUMNS = (
    "COLUMNS('^count_(session|view|cart|search|ticket)|_secs$|_days$|^basket_value$')"
)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's row count and the sampling fraction that caps its size for training."""
    counts_df = (
        shop.read_labelled_rows(spark, data_dir)
        .groupBy(LABEL)
        .agg(count("*").alias("n_rows"))
    )
    return counts_df.withColumn(
        "fraction", sampling.capped_fraction(col("n_rows"), sampling.CLASS_CAP)
    )


CLASS_COUNTS_SQL = f"""
WITH {shop.TRAINING_CELLS_CTE}
SELECT target_event, count(*) AS n_rows, least(1, 10000 / count(*)) AS fraction FROM anchors GROUP BY ALL"""


def model_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary label and model features under their original names, with nulls filled with 0."""
    labelled_df, features = shop.load_model_input(spark, data_dir)
    return labelled_df.select("customer_id", LABEL, *features.columns())


MODEL_INPUT_TABLE_SQL = f"""
SELECT customer_id, coalesce(target >= 1, false)::INT AS target_event, coalesce({_MODEL_COLUMNS}, 0)::DOUBLE
FROM training_rows"""


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a label and a dense feature array per row. The array's metadata lists the feature ``names``."""
    labelled_df, features = shop.load_model_input(spark, data_dir)
    features_col = features.array().alias(
        "features", metadata={"names": list(features.names)}
    )
    return labelled_df.select("customer_id", col(LABEL).alias("label"), features_col)


LABELLED_VECTORS_SQL = f"""
SELECT customer_id, target_event AS label, list_value(*{_MODEL_COLUMNS}) AS features
FROM ({MODEL_INPUT_TABLE_SQL})"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw deterministic samples capped at about 10000 and 500 rows per class to reduce class imbalance."""
    labelled_df = shop.read_labelled_rows(spark, data_dir)
    per_cap_df = labelled_df.select(
        explode(lit([sampling.CLASS_CAP, 500])).alias("cap"), "customer_id", LABEL
    )
    fraction = sampling.sampling_fraction(sampling.class_sizes(labelled_df), col("cap"))
    return per_cap_df.withColumn("fraction", fraction).filter(
        sampling.is_sampled("customer_id", col("fraction"))
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to training and evaluation sets with a reproducible random 50/50 split."""
    dataset_col = sampling.assign_dataset_split("customer_id").alias("dataset")
    return shop.read_labelled_rows(spark, data_dir).select(
        "customer_id", LABEL, dataset_col
    )


def train_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a binary decision tree classifier on the full feature table and return its nodes."""
    tree = training.fit_classifier(*shop.load_model_input(spark, data_dir))
    return scoring.node_table(spark, [tree]).select(
        *_SPLIT_COLS, "prediction", "n_pos", "n_neg"
    )


def train_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree with at least 100 rows per node and return each node's conversion rate as its prediction."""
    tree = training.fit_classifier(
        *shop.load_model_input(spark, data_dir), training.REGRESSION_TREE_SETTINGS
    )
    return scoring.node_table(spark, [tree]).selectExpr(
        *_SPLIT_COLS,
        "try_divide(n_pos, n_pos + n_neg) AS prediction",
        "n_pos + n_neg AS n_rows",
    )


def grow_tree_on_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a reproducible tree that splits only at saved bin edges, so its segments align with reports."""
    tree = fit_binned_tree(
        *shop.load_model_input(spark, data_dir), shop.load_saved_rules(spark, data_dir)
    )
    return scoring.node_table(spark, [tree]).select(
        *_SPLIT_COLS, "prediction", "n_pos", "n_neg"
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression for five iterations and return its coefficients and intercept."""
    model = training.fit_logistic(*shop.load_model_input(spark, data_dir))
    terms = (
        [*model.coefficients.items(), ("(intercept)", model.intercept)] if model else []
    )
    return create_small_dataframe(spark, terms, "term string, coefficient double")


def logistic_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's conversion probability with a logistic regression trained to convergence."""
    labelled_df, features = shop.load_model_input(spark, data_dir)
    probability = model_selection.logistic_score(
        labelled_df, features, training.CONVERGED_LOGISTIC_SETTINGS
    )
    return labelled_df.select("customer_id", LABEL, probability.alias("probability"))


def compare_models_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three models on half of the rows and return their scores, with error and AUC for both splits."""
    return model_selection.compare_models(*shop.load_model_input(spark, data_dir))


def cross_validate_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validation error by tree depth, to help choose a depth that does not overfit."""
    return model_selection.cross_validate_depth(*shop.load_model_input(spark, data_dir))


def churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a churn tree on all event types and return churned and active customer counts per node."""
    events_df = shop.events(spark, data_dir)
    result = segmentation.run_churn_model_job(
        events_df, shop.CHURN_CUTOFF, shop.get_temp_output_path(spark)
    )
    nodes_df = scoring.node_table(spark, [result.tree.with_counts(result.population)])
    return nodes_df.select(*_SPLIT_COLS, "n_pos", "n_neg")


def churn_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a churn model, retrained each Monday in January, against the following week's actual churn."""
    events_df = shop.events(spark, data_dir)
    return snapshots.backtest(
        events_df, date(2016, 1, 4), date(2016, 1, 25), ["session_start", "page_view"]
    )


def run_definition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree per supported definition and return it with class counts and AUC for both splits."""
    events_df = shop.events(spark, data_dir)
    profiles_df = shop.profiles(spark, data_dir)
    definition_texts = shop.load_definition_texts(spark, data_dir)
    return definition_job.run_definitions(
        events_df, profiles_df, definition_texts, shop.get_temp_output_path(spark)
    )
