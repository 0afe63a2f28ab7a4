"""Shared inputs and settings for the report queries, with their equivalent SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leafcast.models.definition import Definition, parse_definitions
from leafcast.models.filters import event
from leafcast.models.tree import Tree
from leafcast.operators import anchors
from leafcast.operators.columns import model_columns, with_label
from leafcast.operators.events import filter_valid_events
from leafcast.operators.vectors import ColumnFeatures
from leafcast.runtime import create_scratch_dir
from leafcast.sources import catalog, files
from leafcast.sources.warehouse import read_table

PAYMENT_EVENT_TYPE = "payment"
CART_EVENT_TYPE = "add to cart"

# Reports use this fixed as-of timestamp instead of the system clock.
NOW = datetime(2016, 2, 1)
CHURN_CUTOFF = NOW - anchors.CHURN_HORIZON


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_events(read_table(spark, data_dir, "customer_events"))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(read_table(spark, data_dir, "training_rows"))


def load_model_input(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ColumnFeatures]:
    labelled_df = read_labelled_rows(spark, data_dir)
    return labelled_df, ColumnFeatures.named(model_columns(labelled_df))


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logged_scores").withColumnRenamed(
        "label", anchors.LABEL
    )


def load_stored_trees(
    spark: SparkSession, data_dir: str, feature_set: str
) -> list[Tree]:
    return catalog.collect_trees(
        read_table(spark, data_dir, "tree_models"), feature_set
    )


def load_saved_rules(spark: SparkSession, data_dir: str) -> list[catalog.BinRule]:
    return catalog.collect_rules(read_table(spark, data_dir, "saved_bin_rules"))


def load_definition_texts(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return catalog.collect_definition_texts(
        read_table(spark, data_dir, "prediction_definitions")
    )


def load_supported_definitions(spark: SparkSession, data_dir: str) -> list[Definition]:
    return parse_definitions(load_definition_texts(spark, data_dir))[0]


def compute_payment_anchors(events_df: DataFrame) -> DataFrame:
    return anchors.conversion_anchors(events_df, event(PAYMENT_EVENT_TYPE).matches())


def compute_delivery_anchors(events_df: DataFrame) -> DataFrame:
    return anchors.churn_anchors(
        events_df, anchors.DELIVERED_CAMPAIGN.matches(), CHURN_CUTOFF
    )


def get_temp_output_path(spark: SparkSession) -> str:
    """Return a temporary output path for a job run by a report. Call the job directly to keep its output."""
    return files.join(create_scratch_dir(spark), "output")


EVENTS_CTE = """usable AS (
    SELECT * FROM customer_events
    WHERE customer_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL)"""

CONVERSION_CTE = f"""{EVENTS_CTE},
anchors AS (
    SELECT customer_id, bool_or(event_type = 'payment')::INT AS target_event,
           coalesce(min(ts) FILTER (event_type = 'payment'), max(ts)) AS anchor_ts
    FROM usable GROUP BY ALL),
history AS (
    SELECT *, (epoch_us(anchor_ts) - epoch_us(ts)) // 1000000 AS age
    FROM usable JOIN anchors USING (customer_id) WHERE ts <= anchor_ts)"""

CHURN_CTE = f"""{EVENTS_CTE},
anchors AS (
    SELECT customer_id, (max(ts) <= TIMESTAMP '2016-01-25')::INT AS target_event, max(ts) AS anchor_ts
    FROM usable WHERE event_type = 'campaign' AND properties['status'] = 'delivered'
    GROUP BY customer_id),
history AS (
    SELECT *, (epoch_us(anchor_ts) - epoch_us(ts)) / 86400e6 AS age
    FROM usable JOIN anchors USING (customer_id) WHERE ts <= anchor_ts)"""

# The three fragments below each define ``anchors`` and ``cells`` (customer_id, name, value).
CONVERSION_CELLS_CTE = f"""{CONVERSION_CTE},
cells AS (
    SELECT customer_id,
           unnest([format('count_{{}}_86400s', event_type), format('last_{{}}_secs', event_type),
                   format('first_{{}}_secs', event_type)]) AS name,
           unnest([nullif(count(*) FILTER (age < 86400), 0), min(age), max(age)]) AS value
    FROM history WHERE event_type <> 'payment' GROUP BY customer_id, event_type)"""

CHURN_CELLS_CTE = f"""{CHURN_CTE},
cells AS (
    SELECT customer_id,
           unnest(['c3d_' || event_type, 'dLast_' || event_type, 'dFirst_' || event_type || '_days']) AS name,
           unnest([count(*) FILTER (age < 3), min(age), max(age)]) AS value
    FROM history WHERE event_type NOT IN ('campaign', 'Nightly') GROUP BY customer_id, event_type)"""

TRAINING_CELLS_CTE = """anchors AS (
    SELECT customer_id, coalesce(target >= 1, false)::INT AS target_event FROM training_rows),
cells AS (
    FROM (SELECT customer_id, COLUMNS(* EXCLUDE (
              customer_id, target, target_events_ts, plan, country, channel, device, zip))::DOUBLE
          FROM training_rows)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (customer_id))))),
texts AS (
    SELECT customer_id, name, value FROM training_rows
    UNPIVOT INCLUDE NULLS (value FOR name IN (plan, country, channel, device, zip)))"""


def build_per_type_sql(event_types: Iterable[str], *templates: str) -> str:
    """Build a SELECT list by rendering each template for each event type.

    In a template, ``{t}`` is the event type and ``{own}`` is the predicate that matches its rows.
    """
    return ",\n".join(
        template.format(t=event_type, own=f"event_type = '{event_type}'")
        for event_type in event_types
        for template in templates
    )


DAY_COUNT_TEMPLATE = (
    "nullif(count(*) FILTER ({own} AND age < 86400), 0) AS count_{t}_86400s"
)
TOTAL_COUNT_TEMPLATE = "nullif(count(*) FILTER ({own}), 0) AS count_{t}_all"
AGE_SECONDS_TEMPLATE = "min(age) FILTER ({own}) AS last_{t}_secs, max(age) FILTER ({own}) AS first_{t}_secs"
CHURN_FEATURES_TEMPLATE = """nullif(count(*) FILTER ({own} AND age < 3), 0) AS c3d_{t},
    min(age) FILTER ({own}) AS dlast_{t}, max(age) FILTER ({own}) AS dfirst_{t}_days"""
