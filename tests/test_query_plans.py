"""Check that report queries produce the expected physical plans."""

import re

import pytest

from leafcast.queries import (
    bins,
    cohorts,
    definitions,
    estimates,
    evaluation,
    events,
    features,
    scoring,
)


@pytest.fixture
def plan_of(spark, warehouse, capsys):
    def explain(report) -> str:
        report(spark, warehouse).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(node: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "report",
    [
        events.match_events,
        bins.apply_numeric_bins,
        scoring.assign_leaves,
        definitions.definition_feature_events,
    ],
)
def test_narrow_transformations_avoid_shuffles_and_python_udfs(plan_of, report):
    assert not re.search("Exchange|Join|Python", plan_of(report))


def test_filters_are_pushed_down_to_scan(plan_of):
    pushed_filters = re.search("PushedFilters: (.*)", plan_of(events.match_events))[1]
    assert "GreaterThanOrEqual(ts" in pushed_filters
    assert (
        "In(event_type, [add to cart,campaign,payment,session_start])" in pushed_filters
    )


def test_conversion_features_prune_columns_and_push_down_event_type_filter(
    plan_of, either_path
):
    plan = plan_of(features.conversion_features)
    read_schemas = set(re.findall("ReadSchema: (.*)", plan))
    assert read_schemas == {
        "struct<customer_id:bigint,event_type:string,ts:timestamp_ntz>"
    }
    assert "In(event_type, [checkout,page_view,search,session_start])" in plan


def test_large_feature_joins_are_salted(plan_of, split_hot_keys):
    plan = plan_of(features.conversion_features)
    assert (
        re.search(r"hashpartitioning\(customer_id#\w+, _slice", plan)
        and "Broadcast" not in plan
    )


def test_each_json_line_is_parsed_once(plan_of):
    assert plan_of(events.valid_events).count("parseJson") == 1


def test_all_funnel_time_limits_share_one_scan_and_one_sort(plan_of):
    plan = plan_of(cohorts.funnel_within_duration)
    assert (count("Scan parquet ", plan), count("Sort", plan)) == (
        1,
        1,
    ) and "Join" not in plan


@pytest.mark.parametrize("report", [bins.top_categories, scoring.top_churn_risks])
def test_rank_limits_apply_before_shuffle(plan_of, report):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(report))


@pytest.mark.parametrize(
    "report", [events.customer_timeline, evaluation.lift_curve, cohorts.funnel_cohort]
)
def test_chunk_boundary_search_is_not_unrolled(plan_of, split_hot_keys, report):
    lookups_per_line = [
        len(re.findall(r"_borders#\d+\[", line))
        for line in plan_of(report).splitlines()
    ]
    assert max(lookups_per_line) == 1


@pytest.mark.parametrize(
    "report", [estimates.approx_cohort_overlap, bins.bin_event_features]
)
def test_plan_has_no_cross_joins(plan_of, report):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(report))
