"""Point-in-time snapshots of churn features, and a backtest built on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lead, lit, when

from leafcast.models.filters import EventFilter
from leafcast.models.schemes import Feature, churn_scheme
from leafcast.operators.anchors import (
    DELIVERED_CAMPAIGN,
    LABEL,
    point_in_time_churn_anchors,
)
from leafcast.operators.features import feature_columns
from leafcast.operators.training import LogisticSettings, fit_logistic
from leafcast.operators.vectors import ColumnFeatures
from leafcast.runtime import checkpoint, run_concurrently
from leafcast.sources.stored import DatedTable

WEEK = timedelta(days=7)
WEEKLY_LOGISTIC_SETTINGS = LogisticSettings(max_iterations=100)


def get_weekly_dates(start: date, end: date) -> list[date]:
    return [start + WEEK * week for week in range((end - start) // WEEK + 1)]


def get_snapshot_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, path, ["as_of"])


def write_snapshots(
    events: DataFrame,
    as_of_dates: Sequence[date],
    event_types: Sequence[str],
    table: DatedTable,
    activity: EventFilter = DELIVERED_CAMPAIGN,
) -> None:
    """Write point-in-time churn labels and features as of the start of each date.

    Snapshots filter on ``arrived_at``, so late-arriving events never change them. All dates share the same
    scans of the events, and only their partitions are overwritten.
    """
    anchors = point_in_time_churn_anchors(events, activity.matches(), as_of_dates)
    snapshots = _compute_point_in_time_features(
        events, anchors, churn_scheme().features_of(event_types)
    )
    table.replace_days(snapshots, [day.isoformat() for day in as_of_dates])


def backtest(
    events: DataFrame,
    start: date,
    end: date,
    event_types: Sequence[str],
    activity: EventFilter = DELIVERED_CAMPAIGN,
) -> DataFrame:
    """Return each week's active customers with their churn ``score`` and whether they ``lapsed`` that week.

    Scores come from a logistic model trained on the previous week, whose labels had just become available.
    The score is null if the training week did not contain both classes.
    """
    weeks = get_weekly_dates(start, end)
    anchors = point_in_time_churn_anchors(
        events, activity.matches(), get_weekly_dates(start - WEEK, end + WEEK)
    )
    # A customer has a row for every week after their first anchor, so lead() returns the next week's label.
    lapsed = lead(LABEL).over(Window.partitionBy("customer_id").orderBy("as_of"))
    active_anchors = (
        anchors.withColumn("lapsed", lapsed)
        .filter(f"{LABEL} = 0 AND lapsed IS NOT NULL")
        .selectExpr("customer_id", "as_of", f"lapsed AS {LABEL}", "anchor_ts")
    )
    feature_specs = churn_scheme().features_of(event_types)
    snapshots = checkpoint(
        _compute_point_in_time_features(events, active_anchors, feature_specs)
    )

    features = ColumnFeatures.named(list(feature_specs))
    fit_tasks = [
        partial(
            fit_logistic,
            snapshots.filter(col("as_of") == week - WEEK),
            features,
            WEEKLY_LOGISTIC_SETTINGS,
        )
        for week in weeks
    ]
    score = lit(None).cast("double")
    for week, model in zip(weeks, run_concurrently(events.sparkSession, fit_tasks)):
        if model:
            score = when(col("as_of") == week, model.probability(features)).otherwise(
                score
            )
    return snapshots.filter(col("as_of") >= start).select(
        "as_of", "customer_id", col(LABEL).alias("lapsed"), score.alias("score")
    )


def _compute_point_in_time_features(
    events: DataFrame, anchors: DataFrame, features: Mapping[str, Feature]
) -> DataFrame:
    arrived_by_cutoff = expr("arrived_at <= CAST(as_of AS timestamp_ntz)")
    return feature_columns(
        events, anchors, churn_scheme(), features, where=arrived_by_cutoff
    )
