"""Sketch-based reports with stated error bounds, for inputs where exact computation is too expensive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leafcast.operators import binning, metrics, sketches
from leafcast.operators.columns import number_columns
from leafcast.queries import shop
from leafcast.queries.evaluation import MODEL_DATASET_COLS
from leafcast.sources.warehouse import read_table


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per event type over rolling 1, 3, 7 and 28-day windows, to within 5%."""
    events = shop.events(spark, data_dir)
    return sketches.active_customers(
        events, date(2015, 11, 2), date(2016, 1, 31), periods=(1, 3, 7, 28)
    )


def approx_cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer overlap for each pair of event types, to size cohorts before defining a prediction."""
    return sketches.type_overlap(shop.events(spark, data_dir))


def approx_frequent_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which event property values are frequent enough for a dedicated bin."""
    return sketches.frequent_property_values(shop.events(spark, data_dir))


def approx_time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from a customer's first event of each type to their first payment."""
    return sketches.time_to_conversion(
        shop.events(spark, data_dir), shop.PAYMENT_EVENT_TYPE, (25, 50, 75, 90, 99)
    )


def approx_numeric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit approximate quintile bins for columns with too many distinct values to rank exactly."""
    features = read_table(spark, data_dir, "training_rows")
    rules = sketches.sketch_range_rules(
        features, number_columns(features), features.count()
    )
    return binning.rules_table(spark, rules).drop("kind", "category")


def _rank_approx_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = sketches.sketch_score_counts(
        shop.logged_scores(spark, data_dir), MODEL_DATASET_COLS
    )
    return metrics.rank_scores_in_small_groups(counts, MODEL_DATASET_COLS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.005 in a single pass over the score log."""
    return metrics.roc_auc(_rank_approx_scores(spark, data_dir), MODEL_DATASET_COLS)


def approx_lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 20-point lift curve per model and dataset in a single pass over the score log."""
    points = metrics.lift_at(
        _rank_approx_scores(spark, data_dir), MODEL_DATASET_COLS, range(5, 101, 5)
    )
    return points.withColumnRenamed("positives", "pos_estimate")
