"""Batch jobs that build labelled JSON feature records from the raw event store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from leafcast.functions import sql
from leafcast.functions.text import percent_decode
from leafcast.functions.times import round_to_micros
from leafcast.models.filters import EventFilter, event
from leafcast.models.schemes import (
    LOOK_BACK_SECS,
    FeatureScheme,
    churn_scheme,
    conversion_scheme,
)
from leafcast.operators.anchors import (
    CHURN_HORIZON,
    DELIVERED_CAMPAIGN,
    churn_anchors,
    conversion_anchors,
)
from leafcast.operators.features import feature_maps
from leafcast.runtime import rebalance_for_write, materialize_as_parquet
from leafcast.sources import records
from leafcast.sources.event_lines import parse_events
from leafcast.sources.event_store import (
    TENANT_COLS,
    EventStore,
    Tenant,
    use_small_file_settings,
    encode_type_dir,
)

logger = logging.getLogger(__name__)

TENANT_CUSTOMER_COLS = (*TENANT_COLS, "customer_id")


def materialize_parsed_events(events_df: DataFrame) -> DataFrame:
    """Materialize parsed events without their properties, since both anchors and features read them."""
    with use_small_file_settings(events_df.sparkSession):
        return materialize_as_parquet(events_df.drop("properties"))


def run_conversion_job(
    spark: SparkSession,
    data_dir: str,
    tenant: Tenant,
    dates: str,
    target_type: str,
    allowed_types: Sequence[str],
    output_path: str,
    look_back_secs: Sequence[int | None] = LOOK_BACK_SECS,
) -> dict[str, int]:
    """Write one feature set per allowed event type, and return the number of customers in each.

    Each feature set uses only the directories of its own type and the target type, which isolates that
    type's conversion signal. All sets are built from a single read, with target events parsed once and
    reused. The output is partitioned by the URL-encoded feature set name.
    """
    type_by_dir = {
        encode_type_dir(name): name for name in allowed_types if name != target_type
    }
    lines_df = EventStore(spark, data_dir).read(
        tenant, [*type_by_dir.values(), target_type], dates
    )
    parsed_df = materialize_parsed_events(parse_events(lines_df, keep=["type_dir"]))

    all_sets_sql = f"array({', '.join(map(sql.literal, type_by_dir))})"
    feature_sets_sql = f"IF(type_dir = {sql.literal(encode_type_dir(target_type))}, {all_sets_sql}, array(type_dir))"
    events_df = parsed_df.withColumn(
        "feature_set", explode(expr(feature_sets_sql))
    ).drop("type_dir")
    key_cols = ("feature_set", "customer_id")
    anchors_df = conversion_anchors(events_df, event(target_type).matches(), key_cols)
    features_df = feature_maps(
        events_df,
        anchors_df,
        conversion_scheme([target_type], look_back_secs),
        key_cols,
    )
    records.write_feature_maps(features_df, output_path, partition_by=["feature_set"])

    counts_df = (
        records.read_lines(spark, output_path, ["feature_set"])
        .groupBy("feature_set")
        .count()
    )
    customer_counts = dict.fromkeys(type_by_dir.values(), 0) | {
        type_by_dir[name]: n for name, n in counts_df.collect()
    }
    logger.info("customers per feature set: %s", customer_counts)
    return customer_counts


def read_conversion_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the output of ``run_conversion_job`` as one row per feature set, customer and feature."""
    lines_df = records.read_lines(spark, output_path, ["feature_set"])
    return records.unpivot_records(
        lines_df.withColumn("feature_set", percent_decode(col("feature_set")))
    )


def run_churn_job(
    spark: SparkSession,
    data_dir: str,
    as_of_ts: float,
    output_path: str,
    horizon: timedelta = CHURN_HORIZON,
    activity_filter: EventFilter = DELIVERED_CAMPAIGN,
    scheme: FeatureScheme | None = None,
) -> None:
    """Write a churn record for every customer with at least one activity event, partitioned by tenant.

    ``as_of_ts`` is in epoch seconds. The system clock is never read, so runs are reproducible.
    """
    parsed_df = parse_events(EventStore(spark, data_dir).read(), keep=TENANT_COLS)
    events_df = materialize_parsed_events(
        parsed_df.withColumns(
            {"ts": round_to_micros("ts"), "is_activity": activity_filter.matches()}
        )
    )
    anchors_df = churn_anchors(
        events_df,
        col("is_activity"),
        as_of_ts - horizon.total_seconds(),
        TENANT_CUSTOMER_COLS,
    )
    features_df = feature_maps(
        events_df, anchors_df, scheme or churn_scheme(), TENANT_CUSTOMER_COLS
    )
    records.write_feature_maps(
        rebalance_for_write(features_df, TENANT_COLS),
        output_path,
        partition_by=TENANT_COLS,
    )


def read_churn_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the output of ``run_churn_job`` as one row per tenant, customer and feature."""
    return records.unpivot_records(records.read_lines(spark, output_path, TENANT_COLS))
