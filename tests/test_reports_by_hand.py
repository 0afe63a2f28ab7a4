"""Test reports on a small synthetic warehouse against manually calculated values."""

import math

import pytest

from leafcast.models.bin_rules import BinRule
from leafcast.models.tree import Split, Tree
from leafcast.operators.binning import rules_table
from leafcast.queries import bins, cohorts, evaluation, features, scoring
from leafcast.runtime import create_small_dataframe
from leafcast.sources.catalog import build_trees_table
from leafcast.sources.warehouse import SCHEMAS
from tests.builders import (
    DAY,
    timestamp_at,
    make_event_table,
    make_profile_table,
    make_timeline,
)
from tests.comparing import assert_same_rows

DELIVERED_PROPERTIES = {"status": "delivered"}

# Customer 1 made a payment and has churned, 2 and 3 are active, and 4 has no events.
EVENTS = make_timeline(
    *[
        (1, "view", 0),
        (1, "view", 2 * DAY - 10),
        (1, "payment", 2 * DAY),
        (1, "campaign", 3 * DAY, DELIVERED_PROPERTIES),
    ],
    *[(2, "view", 28 * DAY), (2, "campaign", 29 * DAY, DELIVERED_PROPERTIES)],
    *[(3, "campaign", 27 * DAY, DELIVERED_PROPERTIES), (3, "checkout", 26 * DAY)],
)
PROFILES = {
    1: {"plan": "team"},
    2: {"plan": "team"},
    3: {"plan": "Team", "seats": None},
    4: {"plan": "studio"},
}
ROWS = [(1, 2, "a", 9.0), (2, 1, "b", 2.0), (3, 0, "b", 2.0), (4, None, "b", None)]
BIN_RULES = [
    *[BinRule("plan", "category", 1, "a"), BinRule("plan", "others", 0)],
    *[BinRule("x", "range", 1, hi=2.0), BinRule("x", "range", 2, lo=2.0)],
]
FITTED_BIN_ROWS = [
    ("plan", "category", 1, 2),
    ("plan", "others", 1, 1),
    ("plan", "others", 0, 1),
    ("x", "range", 1, -5),
]
PURCHASE_EVENTS = [
    (1, "view", timestamp_at(0), 0.0),
    (1, "purchase", timestamp_at(5), 149.0),
    (1, "purchase", timestamp_at(DAY), 150.0),
]
LABELLED_SCORES = [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.2), (0, 0.1)]

EXPECTED_ROWS_BY_REPORT = {
    cohorts.attribute_cohort: [
        (1, "team", 4, timestamp_at(3 * DAY)),
        (2, "team", 2, timestamp_at(29 * DAY)),
        (4, "studio", 0, None),
    ],
    cohorts.outcomes_by_attribute: [
        ("plan", "team", 2, 1, 2, 1, 0.5, 0.5),
        ("plan", "Team", 1, 0, 1, 0, 0.0, 0.0),
        ("plan", "studio", 1, 0, 0, 0, 0.0, None),
    ],
    bins.value_histogram: [("x", None, 1, 1), ("x", 2.0, 2, 3), ("x", 9.0, 1, 4)],
    bins.bin_class_counts: [
        *[("plan", 1, 1, 0, 1.0, 2.0), ("plan", 0, 1, 2, 1 / 3, 2 / 3)],
        *[
            ("x", -1, 0, 1, 0.0, 0.0),
            ("x", 1, 1, 1, 0.5, 1.0),
            ("x", 2, 1, 0, 1.0, 2.0),
        ],
    ],
    bins.feature_information_value: [
        ("plan", 2, math.log(5) / 3),
        ("x", 3, 4 / 7 * math.log(3)),
    ],
    bins.bin_drift: [
        *[
            ("plan", 0, 3, 1, 0.75, 0.25, math.log(3), True),
            ("plan", 1, 1, 3, 0.25, 0.75, math.log(3), True),
        ],
        *[
            ("x", bin_id, n_rows, 0, n_rows / 4, None, None, None)
            for bin_id, n_rows in ((-1, 1), (1, 2), (2, 1))
        ],
    ],
    bins.bin_event_features: [
        *[("count_view_86400s", -1, None, 0, 2), ("count_view_86400s", 1, 1, 1, 0)],
        *[
            ("last_view_secs", -1, None, 0, 1),
            ("last_view_secs", 1, 10, 1, 0),
            ("last_view_secs", 2, DAY, 0, 1),
        ],
        *[("first_view_secs", -1, None, 0, 1), ("first_view_secs", 1, DAY, 0, 1)],
        ("first_view_secs", 2, 2 * DAY, 1, 0),
        *[
            ("count_campaign_86400s", -1, None, 1, 0),
            ("count_campaign_86400s", 1, 1, 0, 2),
        ],
        *[
            (f"{prefix}_campaign_secs", *rest)
            for prefix in ("first", "last")
            for rest in ((-1, None, 1, 0), (1, 0, 0, 2))
        ],
        *[
            (f"{prefix}_checkout_secs", *rest)
            for prefix in ("first", "last")
            for rest in ((-1, None, 1, 1), (1, DAY, 0, 1))
        ],
    ],
    evaluation.feature_auc: [("x", 3.5 / 4, 3.5 / 4)],
    evaluation.best_score_cutoffs: [("model", "training", 0.7, 2 / 3, 2 / 3, 1.0)],
    features.large_purchase_features: [
        (1, 1, timestamp_at(DAY), *[None] * 12, None, 1, DAY, DAY)
    ],
    features.multi_target_features: [
        ("payment", 1, "view", 1, timestamp_at(2 * DAY), 1, 10, 2 * DAY),
        ("checkout", 3, None, 1, timestamp_at(26 * DAY), None, None, None),
        *[
            (target, *row)
            for negative_targets, *row in [
                (
                    "checkout trial_start",
                    1,
                    "view",
                    0,
                    timestamp_at(3 * DAY),
                    None,
                    DAY + 10,
                    3 * DAY,
                ),
                (
                    "checkout trial_start",
                    1,
                    "payment",
                    0,
                    timestamp_at(3 * DAY),
                    None,
                    DAY,
                    DAY,
                ),
                (
                    "checkout trial_start",
                    1,
                    "campaign",
                    0,
                    timestamp_at(3 * DAY),
                    1,
                    0,
                    0,
                ),
                (
                    "payment checkout trial_start",
                    2,
                    "view",
                    0,
                    timestamp_at(29 * DAY),
                    None,
                    DAY,
                    DAY,
                ),
                (
                    "payment checkout trial_start",
                    2,
                    "campaign",
                    0,
                    timestamp_at(29 * DAY),
                    1,
                    0,
                    0,
                ),
                (
                    "payment trial_start",
                    3,
                    "checkout",
                    0,
                    timestamp_at(27 * DAY),
                    None,
                    DAY,
                    DAY,
                ),
                (
                    "payment trial_start",
                    3,
                    "campaign",
                    0,
                    timestamp_at(27 * DAY),
                    1,
                    0,
                    0,
                ),
            ]
            for target in negative_targets.split()
        ],
    ],
    scoring.score_customers_from_events: [
        ("pays", 1, 1, 3, 1.0),
        ("pays", 2, 0, 2, 0.0),
        ("pays", 3, 0, 2, 0.0),
    ],
    scoring.top_churn_risks: [
        ("leaves", 1, 2, timestamp_at(29 * DAY), 3, 0.5),
        ("leaves", 2, 3, timestamp_at(27 * DAY), 2, 0.0),
    ],
}


@pytest.fixture(scope="module")
def tiny_warehouse(spark, tmp_path_factory):
    def make_stump(feature, *name_args):
        return Tree.from_splits([feature], {1: Split(feature, 0.5)}, {3: 1.0}).named(
            *name_args
        )

    trees = [
        make_stump("count_view_86400s", "pays", "conversion"),
        make_stump("c3d_view", "leaves", "churn"),
    ]
    tables = {
        "customer_events": make_event_table(spark, EVENTS),
        "customer_profiles": make_profile_table(spark, PROFILES),
        "events": create_small_dataframe(
            spark,
            PURCHASE_EVENTS,
            "user_id bigint, event_type string, ts timestamp_ntz, value double",
        ),
        "training_rows": create_small_dataframe(
            spark, ROWS, "customer_id bigint, target bigint, plan string, x double"
        ),
        "logged_scores": create_small_dataframe(
            spark,
            [(1, "model", "training", *s) for s in LABELLED_SCORES],
            SCHEMAS["logged_scores"],
        ),
        "saved_bin_rules": rules_table(spark, BIN_RULES),
        "saved_bin_counts": create_small_dataframe(
            spark, FITTED_BIN_ROWS, SCHEMAS["saved_bin_counts"]
        ),
        "tree_models": build_trees_table(spark, trees),
    }
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(warehouse_dir / f"{name}.parquet"))
    return str(warehouse_dir)


@pytest.mark.parametrize("report", EXPECTED_ROWS_BY_REPORT)
def test_report_matches_manually_calculated_values(spark, tiny_warehouse, report):
    assert_same_rows(report(spark, tiny_warehouse), EXPECTED_ROWS_BY_REPORT[report])
