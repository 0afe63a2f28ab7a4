import json
from datetime import timedelta

import pytest

from leafcast.models.definition import parse_definition
from leafcast.models.filters import Cohort, Condition, Funnel, PropertyTest, event
from leafcast.operators import cohorts, funnels
from tests import brute_force, builders
from tests.builders import (
    DAY,
    timestamp_at,
    make_event_table,
    make_profile_table,
    make_random_events,
    make_timeline,
)
from tests.comparing import assert_same_rows

VIEW_THEN_BUY = (event("view"), event("buy"))

FUNNEL_EVENTS = make_timeline(
    *[(1, "view", 1 * DAY), (1, "view", 50 * DAY), (1, "buy", 60 * DAY)],
    *[(2, "view", 1 * DAY), (2, "buy", 40 * DAY)],
    *[(3, "buy", 1 * DAY), (3, "view", 2 * DAY)],
    *[(4, "view", 1 * DAY), (4, "buy", 31 * DAY)],
)


def test_funnel_matches_from_any_start_event_with_inclusive_time_limit(spark):
    actual_df = funnels.completion_times(
        make_event_table(spark, FUNNEL_EVENTS),
        {
            "ever": Funnel(VIEW_THEN_BUY),
            "soon": Funnel(VIEW_THEN_BUY, within=timedelta(days=30)),
        },
    )
    assert_same_rows(
        actual_df,
        [
            (1, timestamp_at(60 * DAY), timestamp_at(60 * DAY)),
            (2, timestamp_at(40 * DAY), None),
            (4, timestamp_at(31 * DAY), timestamp_at(31 * DAY)),
        ],
    )


def test_event_ids_break_timestamp_ties(spark):
    events = make_timeline((1, "view", 5), (1, "buy", 5), (2, "buy", 5), (2, "view", 5))
    assert_same_rows(
        funnels.funnel_completions(
            make_event_table(spark, events), Funnel(VIEW_THEN_BUY)
        ),
        [(1, timestamp_at(5))],
    )


def test_steps_require_strictly_increasing_timestamps_without_event_ids(spark):
    events = make_timeline(
        (1, "view", 5),
        (1, "buy", 5),
        (2, "view", 5),
        (2, "buy", 5),
        (2, "view", 6),
        (2, "buy", 6),
    )
    events_without_ids = make_event_table(spark, events).drop("event_id")
    assert_same_rows(
        funnels.funnel_completions(events_without_ids, Funnel(VIEW_THEN_BUY)),
        [(2, timestamp_at(6))],
    )


def test_duplicate_events_match_only_one_step(spark, either_path):
    single_view, first_view, second_view = make_timeline(
        (1, "view", 5), (2, "view", 5), (2, "view", 5)
    )
    events = make_event_table(
        spark, [single_view] * 300 + [first_view] * 300 + [second_view]
    )
    two_step_funnel, three_step_funnel = (Funnel((event("view"),) * n) for n in (2, 3))
    assert_same_rows(
        funnels.completion_times(
            events, {"twice": two_step_funnel, "thrice": three_step_funnel}
        ),
        [(2, timestamp_at(5), None)],
    )


@pytest.mark.parametrize(("seed", "window_steps"), [(1, 8), (2, 8), (3, 1)])
def test_multiple_funnels_match_brute_force(
    spark, either_path, monkeypatch, seed, window_steps
):
    monkeypatch.setattr(funnels, "MAX_WINDOW_STEPS", window_steps)
    events = make_random_events(
        seed, n_events=3000, n_customers=90, types="aabcd", n_moments=150
    )
    delivered_step = builders.step(
        "a", builders.make_property_filter("status", "delivered")
    )
    raw_funnels = [
        builders.make_funnel(*steps, minutes=minutes)
        for steps in ("abcda", "abc", "aab", "ddddd", "c", [delivered_step, "a", "b"])
        for minutes in (None, 0, 12, 45)
    ]
    parsed = parse_definition(
        "all", json.dumps(builders.definition([raw_funnels], [], []))
    ).eligible.funnels()
    expected = [
        (customer, *completions)
        for customer, customer_events in brute_force.group_by_customer(events).items()
        if any(
            completions := [
                brute_force.find_funnel_completion(customer_events, funnel)
                for funnel in raw_funnels
            ]
        )
    ]
    actual_df = funnels.completion_times(
        make_event_table(spark, events), {f"f{i}": f for i, f in enumerate(parsed)}
    )
    assert_same_rows(actual_df, expected)


def test_step_counts_include_unreached_steps(spark):
    funnel = Funnel(
        (*VIEW_THEN_BUY, event("refund"), event("view")), within=timedelta(days=30)
    )
    assert_same_rows(
        funnels.step_counts(make_event_table(spark, FUNNEL_EVENTS), funnel),
        [(1, 4, None), (2, 2, 0.5), (3, 0, 0.0), (4, 0, None)],
    )


def test_cohort_flags_are_never_null(spark):
    profiles = make_profile_table(
        spark,
        {1: {"plan": "pro"}, 2: {"plan": None}, 3: {}, 4: None, 5: {"plan": "Pro"}},
    )
    purchase_funnel = Funnel(VIEW_THEN_BUY)
    has_pro_plan = PropertyTest("plan", ("pro",))
    flagged_df = cohorts.flag_cohorts(
        profiles,
        make_event_table(spark, FUNNEL_EVENTS),
        {
            "upsell": Cohort(
                ((Condition(purchase_funnel), Condition(has_pro_plan, negate=True)),)
            ),
            "pro_or_idle": Cohort(
                ((Condition(has_pro_plan),), (Condition(purchase_funnel, negate=True),))
            ),
            "nobody": Cohort(()),
            "everyone": Cohort(((),)),
        },
    )
    expected = [
        (customer, customer in (2, 4), customer in (1, 3, 5), False, True)
        for customer in range(1, 6)
    ]
    assert_same_rows(flagged_df.drop("properties"), expected)
