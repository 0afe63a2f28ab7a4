"""Sessionization: group each customer's events into sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window


def build_partial_sessions(activities_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate activities into one partial session per customer and tumbling window of length ``gap``.

    Events in the same window are less than ``gap`` apart, so they always share a session. The number of
    output rows per customer is bounded by the time range, regardless of their event count.
    """
    time_window = window(
        "ts", f"{gap // timedelta(microseconds=1)} microseconds"
    ).alias("period")
    return (
        activities_df.groupBy("customer_id", time_window)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_activities"),
        )
        .drop("period")
    )


def merge_sessions(partial_sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial sessions that overlap or are less than ``gap`` apart.

    The output can be merged incrementally with new partial sessions, so no event history has to be kept.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("start_ts")
    prev_max_end_ts = F.max("end_ts").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "after_gap", col("start_ts") - prev_max_end_ts >= lit(gap)
        )
        .withColumn("spell", count_if("after_gap").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_activities").alias("n_activities"),
        )
        .drop("spell")
    )
