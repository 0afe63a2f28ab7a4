"""Queries for the populations, feature events and training tables of stored prediction definitions.

Unsupported definitions are logged as errors and appear only in the audit output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafcast.models.definition import parse_definitions
from leafcast.operators import definitions as ops
from leafcast.operators.features import feature_rows
from leafcast.operators.sampling import count_classes
from leafcast.queries import shop
from leafcast.runtime import create_small_dataframe


def eligible_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each definition's eligible customers by membership in its target cohort."""
    events = shop.events(spark, data_dir)
    definitions = shop.load_supported_definitions(spark, data_dir)
    return ops.definition_labels(shop.profiles(spark, data_dir), events, definitions)


def definition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored definition's ``error`` or class counts to show which are usable for training."""
    definitions, errors = parse_definitions(shop.load_definition_texts(spark, data_dir))
    statuses = [(definition.name, None) for definition in definitions] + list(
        errors.items()
    )
    labels = ops.definition_labels(
        shop.profiles(spark, data_dir), shop.events(spark, data_dir), definitions
    )
    return (
        create_small_dataframe(spark, statuses, "definition_name string, error string")
        .join(count_classes(labels, ["definition_name"]), "definition_name", "left")
        .fillna(0)
    )


def definition_feature_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that match each definition's date and event filters."""
    matched_events = ops.filter_events_by_definition(
        shop.events(spark, data_dir), shop.load_supported_definitions(spark, data_dir)
    )
    return matched_events.select(
        "definition_name", "event_id", "customer_id", "event_type", "ts"
    )


def definition_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each definition's labelled features from events up to the time a customer reached its target."""
    events = shop.events(spark, data_dir)
    definitions = shop.load_supported_definitions(spark, data_dir)
    features = ops.definition_features(
        shop.profiles(spark, data_dir), events, definitions, feature_rows
    )
    return features.drop(ops.DEFINITION_NUMBER)
