from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from leafcast.models.filters import event
from leafcast.models.schemes import churn_scheme, conversion_scheme
from leafcast.operators import anchors, features
from leafcast.operators import events as ops
from tests.builders import DAY, Event, timestamp_at, make_event_table, make_timeline
from tests.comparing import assert_same_rows

PAYMENT_EVENT = event("payment")
DELIVERED = {"status": "delivered"}
SENT = {"status": "sent"}


def build_conversion_features(events, event_types, look_backs=(86400, None)):
    scheme = conversion_scheme(["payment"], look_backs)
    anchors_df = anchors.conversion_anchors(events, PAYMENT_EVENT.matches())
    return features.feature_columns(
        events, anchors_df, scheme, scheme.features_of(event_types)
    )


def test_conversion_features_at_boundaries(spark, either_path):
    events = make_timeline(
        *[(1, "s", seconds) for seconds in (1000, 100000, 150000.5, 190000)],
        (1, "payment", 186400),
        (1, "payment", 200000),
        *[(2, "s", 1000), (2, "s", 5000), (2, "Payment", 10), (2, "payment ", 10)],
        *[(3, "payment", 500), (3, "s", 600)],
        *[(0, "s", 700), (0, "payment", 700), (0, "s", 700)],
        *[(None, "s", 1), (4, None, 1)],
    )
    assert_same_rows(
        build_conversion_features(make_event_table(spark, events), ["s", "payment"]),
        [
            (1, 1, timestamp_at(186400), 1, 3, 36399, 185400),
            (2, 0, timestamp_at(5000), 2, 2, 0, 4000),
            (3, 1, timestamp_at(500), None, None, None, None),
            (0, 1, timestamp_at(700), 2, 2, 0, 0),
        ],
    )


def test_churn_features_at_boundaries(spark):
    events = make_event_table(
        spark,
        make_timeline(
            *[(1, "view", day * DAY) for day in (10, 18, 19.5, 21)],
            *[
                (1, "Nightly", 19 * DAY),
                (1, "campaign", 20 * DAY, DELIVERED),
                (1, "campaign", 25 * DAY, SENT),
            ],
            *[
                (2, "campaign", 2 * DAY, DELIVERED),
                (2, "view", 25 * DAY),
                (2, "campaign", 28 * DAY, DELIVERED),
            ],
            (3, "campaign", 23 * DAY, DELIVERED),
            *[
                (4, "view", 5 * DAY),
                (4, "campaign", 6 * DAY, SENT),
                (4, "shipment", 7 * DAY, DELIVERED),
            ],
        ),
    )
    anchors_df = anchors.churn_anchors(
        events, anchors.DELIVERED_CAMPAIGN.matches(), lapsed_by=timestamp_at(23 * DAY)
    )
    assert_same_rows(
        features.feature_rows(events, anchors_df, churn_scheme()),
        [
            (1, "view", 1, timestamp_at(20 * DAY), 2, 0.5, 10.0),
            (2, "view", 0, timestamp_at(28 * DAY), None, 3.0, 3.0),
            (3, None, 1, timestamp_at(23 * DAY), None, None, None),
        ],
    )


def test_recency_ignores_dst_in_session_time_zone(spark):
    dst_gap_ts = datetime(2015, 10, 18, 0, 30)
    after_gap_ts = datetime(2015, 10, 18, 2)
    events = [
        Event(1, 1, "s", dst_gap_ts, None, after_gap_ts),
        Event(2, 1, "payment", after_gap_ts, None, after_gap_ts),
    ]
    assert (
        build_conversion_features(make_event_table(spark, events), ["s"])
        .first()
        .last_s_secs
        == 5400
    )


def test_events_after_cutoff_are_excluded(spark):
    events = make_event_table(
        spark,
        make_timeline(
            (1, "s", 10), (1, "payment", 101), (2, "payment", 100), (3, "s", 101)
        ),
    )
    anchors_df = anchors.conversion_anchors_as_of(
        events, PAYMENT_EVENT.matches(), timestamp_at(100)
    )
    assert_same_rows(
        features.feature_rows(events, anchors_df, conversion_scheme(["payment"])),
        [
            (1, "s", 0, timestamp_at(100), 1, 90, 90),
            (2, None, 1, timestamp_at(100), None, None, None),
        ],
    )


def test_event_types_support_special_characters(spark):
    event_types = [
        "a.b",
        "it's",
        "back`tick",
        "back\\slash",
        "{}",
        "${env:HOME}",
        "vidéo vue",
        "",
    ]
    events = make_event_table(
        spark,
        make_timeline(
            *[(1, event_type, 0) for event_type in event_types], (1, "payment", 7)
        ),
    )
    actual = (
        build_conversion_features(events, event_types, look_backs=()).first().asDict()
    )
    assert [actual[f"last_{event_type}_secs"] for event_type in event_types] == [
        7
    ] * len(event_types)


def test_case_variants_are_distinct_map_keys_but_rejected_as_columns(spark):
    events = make_event_table(
        spark, make_timeline((1, "view", 0), (1, "View", 2 * DAY), (2, "payment", 0))
    )
    anchors_df = anchors.conversion_anchors(events, PAYMENT_EVENT.matches())
    feature_maps_df = features.feature_maps(
        events, anchors_df, conversion_scheme(["payment"])
    )
    assert {row.customer_id: row.features for row in feature_maps_df.collect()} == {
        1: {
            "last_view_secs": 2 * DAY,
            "first_view_secs": 2 * DAY,
            "count_View_86400s": 1,
            "last_View_secs": 0,
            "first_View_secs": 0,
        },
        2: None,
    }
    with pytest.raises(ValueError, match="more than case"):
        build_conversion_features(events, ["view", "View"])


def test_feature_names_resolve_to_event_types():
    names = [
        "count_a_86400s_86400s",
        "last_x.y_secs",
        "last_payment_secs",
        "last_secs",
        "zip",
    ]
    features_by_name = conversion_scheme(["payment"]).features_named(names)
    assert {name: feature.event_type for name, feature in features_by_name.items()} == {
        "count_a_86400s_86400s": "a_86400s",
        "last_x.y_secs": "x.y",
    }


def test_latest_event_replaces_all_properties(spark):
    events = make_timeline(
        *[
            (1, "view", 5, {"page": "b", "old": "x"}),
            (1, "view", 5, {"page": None}),
            (1, "view", 1, {"page": "a"}),
        ],
        *[(2, "view", 1, {"page": "a"}), (2, "view", 2, None)],
    )
    latest_df = ops.explode_properties(
        ops.get_latest_events(make_event_table(spark, events))
    )
    assert_same_rows(latest_df, [(1, "view", timestamp_at(5), "page", None)])


def test_only_decimal_text_counts_as_numeric(spark):
    numeric_values = ["007", ".5", "5.", "1e3", " -1.5E-2\t", "+inf", "NaN", "Infinity"]
    non_numeric_values = [
        "",
        "1d",
        "12,50",
        ".",
        "1e",
        "0x1F",
        "--1",
        "1 2",
        "٣",
        "infinit",
        "1" * 50_000 + "x",
    ]
    events = make_timeline(
        *[(1, "n", 0, {"k": v}) for v in numeric_values],
        *[(1, "o", 0, {"k": v}) for v in [*non_numeric_values, None]],
    )
    assert_same_rows(
        ops.profile_properties(make_event_table(spark, events)),
        [("n", "k", 8, 8, 8, 8), ("o", "k", 12, 11, 11, 0)],
    )


def test_empty_input_returns_no_features_and_zero_total(spark):
    events = make_event_table(spark, make_timeline((1, "s", 0))).filter(lit(False))
    assert build_conversion_features(events, ["s"]).collect() == []
    assert_same_rows(ops.count_customers(events), [(None, 0, 0)])
