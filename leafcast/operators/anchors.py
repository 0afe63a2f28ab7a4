"""Labels and anchor timestamps, the reference times for computing features.

An anchor table has ``target_event`` (the 0/1 label), ``anchor_ts``, and key columns that identify
its rows. Anchors are plain aggregates, so even skewed customers are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from leafcast.functions import sql
from leafcast.functions.times import timestamp_literal
from leafcast.models.filters import event

LABEL = "target_event"
CUSTOMER_KEY = ("customer_id",)

# By default, a delivered campaign counts as activity, and a week without one counts as churn.
DELIVERED_CAMPAIGN = event("campaign", status="delivered")
CHURN_HORIZON = timedelta(days=7)


def conversion_anchors(
    events: DataFrame, is_target: Column, key_columns: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Anchor converters at their first target event and all others at their last event.

    A non-converter's latest event then always has age 0, which can leak the label to a model.
    ``conversion_anchors_as_of`` avoids this leakage.
    """
    return _anchors_with_fallback(events, is_target, F.max("ts"), key_columns)


def conversion_anchors_as_of(
    events: DataFrame,
    is_target: Column,
    as_of: datetime,
    key_columns: Sequence[str] = CUSTOMER_KEY,
) -> DataFrame:
    """Compute conversion anchors from events up to ``as_of``, anchoring non-converters at ``as_of``."""
    events_as_of = events.filter(col("ts") <= timestamp_literal(as_of))
    return _anchors_with_fallback(
        events_as_of, is_target, timestamp_literal(as_of), key_columns
    )


def _anchors_with_fallback(
    events: DataFrame,
    is_target: Column,
    fallback_ts: Column,
    key_columns: Sequence[str],
) -> DataFrame:
    return events.groupBy(*key_columns).agg(*_label_and_anchor(is_target, fallback_ts))


def _label_and_anchor(is_target: Column, fallback_ts: Column) -> list[Column]:
    converted_ts = F.min(when(is_target, col("ts")))
    return [
        converted_ts.isNotNull().cast("int").alias(LABEL),
        coalesce(converted_ts, fallback_ts).alias("anchor_ts"),
    ]


def multi_target_anchors(events: DataFrame, target_types: Sequence[str]) -> DataFrame:
    """Compute conversion anchors for each ``target_type`` in a single pass over the events."""
    anchor_structs = [
        struct(
            lit(target_type).alias("target_type"),
            *_label_and_anchor(event(target_type).matches(), F.max("ts")),
        )
        for target_type in target_types
    ]
    anchors = events.groupBy(*CUSTOMER_KEY).agg(array(*anchor_structs).alias("anchors"))
    return anchors.select(*CUSTOMER_KEY, inline("anchors")).select(
        "target_type", *CUSTOMER_KEY, LABEL, "anchor_ts"
    )


def churn_anchors(
    events: DataFrame,
    is_activity: Column,
    lapsed_by: datetime | float,
    key_columns: Sequence[str] = CUSTOMER_KEY,
) -> DataFrame:
    """Anchor customers at their last activity, excluding customers with no activity.

    The label is 1 if the last activity is at or before the cutoff ``lapsed_by``, the current time
    minus the churn horizon. ``lapsed_by`` must have the same type as the event timestamps.
    """
    return (
        events.filter(is_activity)
        .groupBy(*key_columns)
        .agg(
            expr(f"int(max(ts) <= {sql.literal(lapsed_by)}) AS {LABEL}"),
            F.max("ts").alias("anchor_ts"),
        )
    )


def point_in_time_churn_anchors(
    events: DataFrame,
    is_activity: Column,
    days: Sequence[date],
    horizon: timedelta = CHURN_HORIZON,
) -> DataFrame:
    """Compute churn anchors per ``as_of`` day, using only events that arrived by the start of that day."""
    anchor_structs = []
    for day in days:
        day_start = datetime.combine(day, time())
        anchor_sql = (
            f"max(CASE WHEN arrived_at <= {sql.literal(day_start)} THEN ts END)"
        )
        label_sql = f"int({anchor_sql} <= {sql.literal(day_start - horizon)})"
        anchor_structs.append(
            f"struct({sql.literal(day)} AS as_of, {label_sql} AS {LABEL}, {anchor_sql} AS anchor_ts)"
        )
    return (
        events.filter(is_activity)
        .groupBy(*CUSTOMER_KEY)
        .agg(expr(f"array({', '.join(anchor_structs)}) AS anchors"))
        .select(*CUSTOMER_KEY, inline("anchors"))
        .filter("anchor_ts IS NOT NULL")
        .select("as_of", *CUSTOMER_KEY, LABEL, "anchor_ts")
    )
