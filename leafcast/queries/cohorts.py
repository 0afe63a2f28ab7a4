"""Funnel and cohort queries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from leafcast.models.filters import (
    Cohort,
    Condition,
    DateRange,
    Funnel,
    PropertyTest,
    event,
)
from leafcast.operators import cohorts, funnels
from leafcast.operators.anchors import DELIVERED_CAMPAIGN
from leafcast.queries import shop


def build_funnel_matches_cte(*step_conditions: str) -> str:
    """Build CTEs over ``usable``, where ``match_k`` holds the start and end of each match of the first k steps."""
    ctes = [
        f"match_1 AS (SELECT DISTINCT customer_id, ts AS start_ts, ts, event_id FROM usable WHERE {step_conditions[0]})"
    ]
    for k, condition in enumerate(step_conditions[1:], start=2):
        ctes.append(f"""match_{k} AS (
            SELECT e.customer_id, max(m.start_ts) AS start_ts, e.ts, e.event_id
            FROM match_{k - 1} m JOIN (FROM usable WHERE {condition}) e USING (customer_id)
            WHERE (m.ts, m.event_id) < (e.ts, e.event_id) GROUP BY ALL)""")
    return ",\n".join(ctes)


def build_event_type_conditions(*event_types: str) -> list[str]:
    return [f"event_type = '{event_type}'" for event_type in event_types]


def _funnel(*event_types: str, within: timedelta | None = None) -> Funnel:
    return Funnel(tuple(map(event, event_types)), within=within)


def funnel_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first completion time for the funnel: session, two page views, cart, payment."""
    funnel = _funnel(
        "session_start",
        "page_view",
        "page_view",
        shop.CART_EVENT_TYPE,
        shop.PAYMENT_EVENT_TYPE,
    )
    return funnels.funnel_completions(shop.events(spark, data_dir), funnel)


FUNNEL_COHORT_SQL = f"""
WITH {shop.EVENTS_CTE},
{build_funnel_matches_cte(*build_event_type_conditions("session_start", "page_view", "page_view", "add to cart", "payment"))}
SELECT customer_id, min(ts) AS completed_ts FROM match_5 GROUP BY ALL"""


def funnel_within_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who completed the cart-checkout-payment funnel within 10 minutes, 1 day and 30 days."""
    time_limits = {f"within_{minutes}": minutes for minutes in (10, 1440, 43200)}
    timed_funnels = {
        name: _funnel(
            shop.CART_EVENT_TYPE,
            "checkout",
            shop.PAYMENT_EVENT_TYPE,
            within=timedelta(minutes=minutes),
        )
        for name, minutes in time_limits.items()
    }
    stack_args = ", ".join(
        f"{minutes}, {name}" for name, minutes in time_limits.items()
    )
    return (
        funnels.completion_times(shop.events(spark, data_dir), timed_funnels)
        .selectExpr(
            "customer_id",
            f"stack({len(time_limits)}, {stack_args}) AS (limit_minutes, completed_ts)",
        )
        .filter("completed_ts IS NOT NULL")
        .select("limit_minutes", "customer_id", "completed_ts")
    )


FUNNEL_WITHIN_DURATION_SQL = f"""
WITH {shop.EVENTS_CTE}, {build_funnel_matches_cte(*build_event_type_conditions("add to cart", "checkout", "payment"))}
SELECT limit_minutes, customer_id, min(ts) AS completed_ts
FROM (SELECT *, unnest([10, 1440, 43200]) AS limit_minutes FROM match_3)
WHERE ts <= start_ts + to_minutes(limit_minutes) GROUP BY ALL"""


def funnel_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer drop-off at each step of a 30-day funnel from campaign delivery to payment."""
    steps = (
        DELIVERED_CAMPAIGN,
        event("campaign", status=["opened", "clicked"]),
        event("session_start"),
        event(shop.CART_EVENT_TYPE),
        event(shop.PAYMENT_EVENT_TYPE),
    )
    funnel = Funnel(
        steps, DateRange(datetime(2015, 12, 1), shop.NOW), within=timedelta(days=30)
    )
    return funnels.step_counts(shop.events(spark, data_dir), funnel)


_CAMPAIGN_MATCHES_CTE = build_funnel_matches_cte(
    "event_type = 'campaign' AND properties['status'] = 'delivered'",
    "event_type = 'campaign' AND properties['status'] IN ('opened', 'clicked')",
    *build_event_type_conditions("session_start", "add to cart", "payment"),
)

FUNNEL_STEP_COUNTS_SQL = f"""
WITH usable AS (FROM customer_events WHERE customer_id IS NOT NULL AND ts >= '2015-12-01' AND ts < '2016-02-01'),
{_CAMPAIGN_MATCHES_CTE},
matches AS ({" UNION ALL ".join(f"SELECT {k} AS step, * FROM match_{k}" for k in range(1, 6))})
SELECT step::INT AS step, count(DISTINCT customer_id) FILTER (ts <= start_ts + INTERVAL 30 DAY) AS n_customers,
       n_customers / nullif(lag(n_customers) OVER (ORDER BY step), 0) AS step_rate
FROM range(1, 6) AS steps(step) LEFT JOIN matches USING (step) GROUP BY steps.step"""


def attribute_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers on the team and studio plans with their event count and latest event timestamp."""
    members = shop.profiles(spark, data_dir).filter(
        PropertyTest("plan", ("team", "studio")).sql()
    )
    plans = members.selectExpr("customer_id", "properties['plan'] AS plan")
    return cohorts.with_activity(plans, shop.events(spark, data_dir))


ATTRIBUTE_COHORT_SQL = f"""
WITH {shop.EVENTS_CTE}
SELECT customer_id, p.properties['plan'] AS plan, count(ts) AS n_events, max(ts) AS last_ts
FROM customer_profiles p LEFT JOIN usable USING (customer_id)
WHERE p.properties['plan'] IN ('team', 'studio') GROUP BY ALL"""


def boolean_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who abandoned a checkout, or who are in DE/FR, not on the free plan and have no sessions."""
    abandoned = (
        Condition(_funnel(shop.CART_EVENT_TYPE, "checkout", within=timedelta(days=1))),
        Condition(_funnel(shop.PAYMENT_EVENT_TYPE), negate=True),
    )
    dormant = (
        Condition(PropertyTest("country", ("DE", "FR"))),
        Condition(PropertyTest("plan", ("free",)), negate=True),
        Condition(_funnel("session_start"), negate=True),
    )
    branches = {"in_branch_1": Cohort((abandoned,)), "in_branch_2": Cohort((dormant,))}
    flagged = cohorts.flag_cohorts(
        shop.profiles(spark, data_dir), shop.events(spark, data_dir), branches
    )
    return flagged.filter(" OR ".join(branches)).select("customer_id", *branches)


BOOLEAN_COHORT_SQL = f"""
WITH {shop.EVENTS_CTE}, {build_funnel_matches_cte(*build_event_type_conditions("add to cart", "checkout"))},
flagged AS (
    SELECT customer_id,
           customer_id IN (SELECT customer_id FROM match_2 WHERE ts <= start_ts + INTERVAL 1 DAY)
               AND customer_id NOT IN (SELECT customer_id FROM usable WHERE event_type = 'payment')
               AS in_branch_1,
           (properties['country'] IN ('DE', 'FR')) IS TRUE AND properties['plan'] IS DISTINCT FROM 'free'
               AND customer_id NOT IN (SELECT customer_id FROM usable WHERE event_type = 'session_start')
               AS in_branch_2
    FROM customer_profiles)
FROM flagged WHERE in_branch_1 OR in_branch_2"""


def outcomes_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and churn rates for each value of every profile property."""
    return cohorts.outcomes_by_property(
        shop.profiles(spark, data_dir),
        shop.events(spark, data_dir),
        is_target=event(shop.PAYMENT_EVENT_TYPE).matches(),
        is_activity=DELIVERED_CAMPAIGN.matches(),
        lapsed_by=shop.CHURN_CUTOFF,
    )


OUTCOMES_BY_ATTRIBUTE_SQL = f"""
WITH {shop.CHURN_CTE},
entries AS (
    SELECT customer_id, unnest(map_keys(properties)) AS property, unnest(map_values(properties)) AS value,
           customer_id IN (SELECT customer_id FROM usable WHERE event_type = 'payment') AS paid
    FROM customer_profiles)
SELECT property, value, count(*) AS n_customers, count(*) FILTER (paid) AS n_converted,
       count(anchor_ts) AS n_reached, count(*) FILTER (target_event = 1) AS n_churned,
       n_converted / n_customers AS conversion_rate, n_churned / nullif(n_reached, 0) AS churn_rate
FROM entries LEFT JOIN anchors USING (customer_id) WHERE value IS NOT NULL GROUP BY property, value"""
