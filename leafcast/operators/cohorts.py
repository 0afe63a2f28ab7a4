"""Selecting customer cohorts by profile and behaviour.

A profile table has one row per ``customer_id`` with a ``properties`` map. Events are always
aggregated to one row per customer before joining to the profiles, so these joins have no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from leafcast.functions import sql
from leafcast.functions.times import timestamp_literal
from leafcast.models.filters import Cohort, Condition, Funnel
from leafcast.operators.events import explode_properties
from leafcast.operators.funnels import completion_times


class CustomerFacts:
    """Customer profiles joined with the completion times of every funnel used by the given cohorts."""

    def __init__(
        self, profiles: DataFrame, events: DataFrame, cohorts: Iterable[Cohort]
    ):
        funnels = dict.fromkeys(
            funnel for cohort in cohorts for funnel in cohort.funnels()
        )
        self._column_of = {funnel: f"completed_{i}" for i, funnel in enumerate(funnels)}
        self.rows = profiles
        if funnels:
            completions = completion_times(
                events, {name: f for f, name in self._column_of.items()}
            )
            self.rows = profiles.join(completions, "customer_id", "left")

    def is_member(self, cohort: Cohort) -> str:
        """Build a SQL predicate on ``rows`` for cohort membership. It never evaluates to null."""
        return sql.any_of(
            sql.all_of(map(self._holds, branch)) for branch in cohort.branches
        )

    def first_completion(self, funnels: Iterable[Funnel]) -> str:
        """Build a SQL expression on ``rows`` for the earliest completion time across the funnels."""
        columns = [self._column_of[funnel] for funnel in funnels]
        return f"least(NULL, {', '.join(columns)})" if columns else "NULL"

    def _holds(self, condition: Condition) -> str:
        test = condition.test
        predicate = (
            f"{self._column_of[test]} IS NOT NULL"
            if isinstance(test, Funnel)
            else test.sql()
        )
        return f"NOT ({predicate})" if condition.negate else predicate


def flag_cohorts(
    profiles: DataFrame, events: DataFrame, cohorts: Mapping[str, Cohort]
) -> DataFrame:
    """Add a boolean membership column to the profiles for each named cohort."""
    facts = CustomerFacts(profiles, events, cohorts.values())
    flags = [
        expr(facts.is_member(cohort)).alias(name) for name, cohort in cohorts.items()
    ]
    return facts.rows.select(*profiles.columns, *flags)


def with_activity(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Add each customer's event count and latest event timestamp."""
    activity = events.groupBy("customer_id").agg(
        count("*").alias("n_events"), F.max("ts").alias("last_ts")
    )
    return profiles.join(activity, "customer_id", "left").fillna({"n_events": 0})


def outcomes_by_property(
    profiles: DataFrame,
    events: DataFrame,
    is_target: Column,
    is_activity: Column,
    lapsed_by: datetime,
) -> DataFrame:
    """Compute conversion and churn counts and rates per profile property and value."""
    outcomes = (
        events.filter(is_target | is_activity)
        .groupBy("customer_id")
        .agg(
            bool_or(is_target).alias("converted"),
            (F.max(when(is_activity, col("ts"))) <= timestamp_literal(lapsed_by)).alias(
                "churned"
            ),
        )
    )
    return (
        explode_properties(profiles.join(outcomes, "customer_id", "left"))
        .filter("value IS NOT NULL")
        .groupBy("property", "value")
        .agg(
            count("*").alias("n_customers"),
            count_if("converted").alias("n_converted"),
            count("churned").alias("n_reached"),
            count_if("churned").alias("n_churned"),
        )
        .selectExpr(
            "*",
            "n_converted / n_customers AS conversion_rate",
            "try_divide(n_churned, n_reached) AS churn_rate",
        )
    )
