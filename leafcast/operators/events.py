"""Filtering, counting and ordering typed events.

An event table has the columns ``customer_id``, ``event_type`` and ``ts``. Operators that filter on
properties also require the ``properties`` map; those that order events require ``event_id``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, max_by, struct, when

from leafcast.functions import sql
from leafcast.functions.text import is_number
from leafcast.models.filters import ALL_TIME, DateRange, EventFilter
from leafcast.operators.ordering import running_totals
from leafcast.runtime import create_small_dataframe


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Drop events with a null customer id, type or timestamp. All other operators assume these are non-null."""
    return events.filter(
        "customer_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL"
    )


def matches_any(
    filters: Collection[EventFilter], dates: DateRange = ALL_TIME
) -> Column:
    """Build a predicate for events in the date range that match at least one of the filters."""
    return pushdown_predicate(filters, [dates]) & expr(
        sql.any_of(entry.sql() for entry in filters)
    )


def pushdown_predicate(
    filters: Iterable[EventFilter], ranges: Iterable[DateRange]
) -> Column:
    """Build a predicate on event type and time. Unlike property filters, it is pushed down to the scan."""
    has_type = sql.is_in("event_type", sorted({entry.event_type for entry in filters}))
    return expr(sql.all_of([has_type, sql.any_of(dates.sql() for dates in ranges)]))


def count_customers(events: DataFrame) -> DataFrame:
    """Count events and distinct customers per event type, plus a grand total row with a null type."""
    counts = events.groupBy("event_type", "customer_id").agg(count("*").alias("n"))
    exploded_df = counts.selectExpr(
        "explode(array(event_type, NULL)) AS event_type", "customer_id", "n"
    )
    customer_counts = exploded_df.groupBy("event_type", "customer_id").agg(
        F.sum("n").alias("n")
    )
    # A zero-count row ensures the grand total is present even when the input is empty.
    zero_count_df = create_small_dataframe(events.sparkSession, [(0,)], "n bigint")
    return (
        customer_counts.unionByName(zero_count_df, allowMissingColumns=True)
        .groupBy("event_type")
        .agg(F.sum("n").alias("n_events"), count("customer_id").alias("n_customers"))
    )


def number_events(
    events: DataFrame, order: Sequence[str] = ("ts", "event_id")
) -> DataFrame:
    """Add 1-based row numbers per customer: ``seq`` (oldest first) and ``seq_desc`` (newest first)."""
    numbered_df = running_totals(
        events, ["customer_id"], order, {"rows": "1"}, rescan=True
    )
    return numbered_df.select(
        *events.columns,
        expr("cum_rows AS seq"),
        expr("total_rows - cum_rows + 1 AS seq_desc"),
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the timestamp and properties of the latest event per customer and type. Supports streaming."""
    return events.groupBy("customer_id", "event_type").agg(
        F.max("ts").alias("ts"),
        max_by("properties", struct("ts", "event_id")).alias("properties"),
    )


def explode_properties(df: DataFrame) -> DataFrame:
    """Explode the ``properties`` map into one row per ``property`` and ``value``, and drop the map."""
    return df.select("*", explode("properties").alias("property", "value")).drop(
        "properties"
    )


def profile_properties(events: DataFrame) -> DataFrame:
    """Compute total, non-null, distinct and numeric value counts per event type and property."""
    value_counts = (
        explode_properties(events).groupBy("event_type", "property", "value").count()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("event_type", "property").agg(
        F.sum("count").alias("n_events"),
        count_rows_where(col("value").isNotNull()).alias("n_filled"),
        count("value").alias("n_distinct"),
        count_rows_where(is_number(col("value"))).alias("n_numeric"),
    )
