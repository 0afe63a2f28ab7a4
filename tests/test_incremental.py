"""Incremental views match a full recomputation after every load, and each load reads only the data it can affect."""

from datetime import datetime, timedelta
from pathlib import Path

from leafcast.models.filters import Funnel, event
from leafcast.models.schemes import conversion_scheme
from leafcast.models.tree import Split, Tree
from leafcast.operators.anchors import conversion_anchors
from leafcast.operators.events import filter_valid_events
from leafcast.operators.features import feature_rows
from leafcast.operators.skew import ROWS_PER_SLICE_SETTING
from leafcast.plans import incremental
from leafcast.runtime import default_settings, get_shared_dir, create_small_dataframe
from leafcast.sources.event_store import EventStore
from leafcast.sources.warehouse import EVENT_SCHEMA
from leafcast.streaming.customers import ChurnScores
from tests import builders
from tests.builders import (
    DAY,
    timestamp_at,
    make_event_table,
    make_raw_line,
    make_timeline,
    write_store_file,
)
from tests.comparing import assert_same_rows, count_rows_read_and_written
from tests.stopping import stop_at_publishing


def test_incremental_refresh_matches_full_recomputation_after_each_load(
    spark, tmp_path, either_path
):
    initial_events = builders.make_random_events(
        4, n_events=300, n_customers=30, types=["a", "b", "payment"], n_moments=5000
    )
    batches = [initial_events, make_timeline((3, "payment", -1), (99, "a", 5))]
    view = incremental.create_conversion_feature_view(spark, str(tmp_path), "payment")
    for batch_id, batch in enumerate(batches):
        with stop_at_publishing("table/manifests"):
            view.load(make_event_table(spark, batch), str(batch_id))
        for _ in range(2):
            view.load(make_event_table(spark, batch), str(batch_id))
        cumulative_df = make_event_table(spark, sum(batches[: batch_id + 1], []))
        anchors = conversion_anchors(cumulative_df, event("payment").matches())
        assert_same_rows(
            view.table.read(),
            feature_rows(cumulative_df, anchors, conversion_scheme(["payment"])),
        )
    assert view.table.read().filter("customer_id = 3").collect() == [
        (3, None, 1, timestamp_at(-1), None, None, None)
    ]
    assert {row.customer_id for row in view.table.read_load("1").collect()} == {3, 99}


def test_load_skips_old_history_and_converted_customers_and_leaves_no_temp_files(
    spark, tmp_path, split_hot_keys
):
    view = incremental.create_conversion_feature_view(spark, str(tmp_path), "payment")
    old_events = [
        (customer, "view", 500 * i) for customer in (1, 2) for i in range(5000)
    ]
    view.load(
        make_event_table(spark, make_timeline(*old_events, (2, "payment", 30 * DAY))),
        "old",
    )

    scans = {}
    original_scan_for = view.scan_for
    paths_before = set(Path(get_shared_dir(spark)).rglob("*"))
    view.scan_for = lambda table, requested: scans.setdefault(
        table, original_scan_for(table, requested)
    )
    view.load(
        make_event_table(
            spark, make_timeline((1, "view", 40 * DAY), (2, "view", 40 * DAY))
        ),
        "new",
    )

    assert set(Path(get_shared_dir(spark)).rglob("*")) <= paths_before
    assert view.table.read_load("new").filter("NOT _deleted").drop(
        "_deleted"
    ).collect() == [(1, "view", 0, timestamp_at(40 * DAY), 1, 0, 40 * DAY)]
    scans[view.history].collect()
    parquet_scan = (
        scans[view.history]._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert parquet_scan.metrics().apply("numOutputRows").value() <= 2


def test_churn_scoring_batch_does_not_copy_history(spark, tmp_path):
    job = ChurnScores(
        spark,
        str(tmp_path),
        [Tree.from_splits(["c3d_view"], {1: Split("c3d_view", 1.0)}, {3: 1.0})],
    )
    views = [
        (customer, "view", day * DAY) for day in range(200) for customer in range(10)
    ]
    deliveries = [
        (customer, "campaign", 200 * DAY, {"status": "delivered"})
        for customer in range(10)
    ]
    old_df, new_df = (
        job.prepare(make_event_table(spark, make_timeline(*batch)))
        for batch in (views[:1000], views[1000:] + deliveries)
    )
    job.store(old_df, "old")
    n_read, n_written = count_rows_read_and_written(
        spark, lambda: job.store(new_df, "new")
    )

    assert n_read < 3.5 * len(views) and n_written < 1.5 * len(views)
    assert_same_rows(
        job.read(),
        [(customer, timestamp_at(200 * DAY), "tree", 3, 1.0) for customer in range(10)],
    )


def test_small_load_scans_large_history_summary_once(spark, tmp_path):
    view = incremental.create_conversion_feature_view(spark, str(tmp_path), "payment")
    old_events = [
        (customer, "view", day * DAY + customer)
        for day in range(100)
        for customer in range(100)
    ]
    view.load(make_event_table(spark, make_timeline(*old_events)), "old")
    new_df = make_event_table(
        spark, make_timeline(*[(customer, "view", 200 * DAY) for customer in range(5)])
    )
    with default_settings(spark, {ROWS_PER_SLICE_SETTING: "1000"}):
        n_read, _ = count_rows_read_and_written(spark, lambda: view.load(new_df, "new"))

    assert n_read < 1.5 * len(old_events)
    assert view.table.read().filter("customer_id = 1").collect() == [
        (1, "view", 0, timestamp_at(200 * DAY), 1, 0, 200 * DAY - 1)
    ]


def test_handles_duplicates_nulls_and_empty_loads_across_different_lookback_windows(
    spark, tmp_path, either_path
):
    views = [
        (customer, "view", day * DAY + s)
        for customer in (1, 2, 3)
        for day in (0, 5, 9)
        for s in (1, 2, 2, 4)
    ]
    edge_cases = [
        (None, "payment", 1),
        (1, None, 5 * DAY),
        (1, "payment", 5 * DAY + 3),
        (2, "view", 9 * DAY + 4),
    ]
    null_ts_events = [
        e._replace(ts=None) for e in make_timeline((2, "payment", 0), (3, "view", 0))
    ]
    view = incremental.create_conversion_feature_view(spark, str(tmp_path), "payment")
    for name, batch in {
        "old": make_timeline(*views),
        "odd": make_timeline(*edge_cases) + null_ts_events,
        "empty": [],
    }.items():
        view.load(create_small_dataframe(spark, batch, EVENT_SCHEMA), name)
    expected = [
        (1, "view", 1, timestamp_at(5 * DAY + 3), 3, 1, 5 * DAY + 2),
        (2, "view", 0, timestamp_at(9 * DAY + 4), 5, 0, 9 * DAY + 3),
        (3, "view", 0, timestamp_at(9 * DAY + 4), 4, 0, 9 * DAY + 3),
    ]
    assert_same_rows(view.table.read(), expected)


def test_late_arriving_step_moves_funnel_completion_earlier_with_or_without_time_limit(
    spark, tmp_path
):
    initial_events = make_timeline(
        (1, "b", 9 * DAY), (1, "a", 20 * DAY), (1, "b", 20 * DAY + 1), (2, "b", 9 * DAY)
    )
    late_events = make_timeline((1, "a", 8 * DAY), (2, "a", 0), (1, "b", 30 * DAY))
    for name, within, expected_customers in (
        ("day", timedelta(days=1), [1]),
        ("ever", None, [1, 2]),
    ):
        view = incremental.FunnelView(
            spark, str(tmp_path / name), Funnel((event("a"), event("b")), within=within)
        )
        view.load(make_event_table(spark, initial_events), "first")
        view.load(
            make_event_table(
                spark, [e._replace(event_id=e.event_id + 9) for e in late_events]
            ),
            "late",
        )
        assert_same_rows(
            view.table.read(),
            [(customer, timestamp_at(9 * DAY)) for customer in expected_customers],
        )


def test_next_refresh_loads_remainder_of_partially_loaded_month(run, spark, tmp_path):
    view = incremental.create_conversion_feature_view(
        spark, str(tmp_path / "view"), "payment"
    )

    def append_and_refresh(now, *new_events):
        make_event_table(spark, make_timeline(*new_events)).write.mode(
            "append"
        ).parquet(str(tmp_path / "events"))
        run(
            "refresh",
            events=tmp_path / "events",
            target="payment",
            now=now,
            table=tmp_path / "view",
        )
        return view.table.read().select("customer_id", "target_event", "count_86400s")

    assert_same_rows(
        append_and_refresh("2015-12-31", (1, "a", 5), (3, "a", 31 * DAY)), []
    )
    assert_same_rows(append_and_refresh("2016-01-02"), [(1, 0, 1)])
    with stop_at_publishing("table/manifests"):
        append_and_refresh(
            "2016-01-09", (1, "a", 5), (1, "payment", 6), (2, "a", 3 * DAY)
        )
    assert_same_rows(append_and_refresh("2016-01-09"), [(1, 1, 2), (2, 0, 1)])
    assert_same_rows(
        append_and_refresh("2016-03-01"), [(1, 1, 2), (2, 0, 1), (3, 0, 1)]
    )


def test_backfill_scans_events_twice_regardless_of_month_count(spark, tmp_path):
    views = make_timeline(*[(1, "view", month * 31 * DAY) for month in range(4)])
    anonymous_views = make_timeline(
        *[(None, "view", hour * 3600) for hour in range(2000)]
    )
    create_small_dataframe(spark, views + anonymous_views, EVENT_SCHEMA).coalesce(
        1
    ).write.parquet(str(tmp_path / "events"))
    events = filter_valid_events(spark.read.parquet(str(tmp_path / "events")))
    view = incremental.create_conversion_feature_view(
        spark, str(tmp_path / "view"), "payment"
    )
    n_read, _ = count_rows_read_and_written(
        spark, lambda: incremental.load_by_month(view, events)
    )

    assert n_read < 2.5 * len(anonymous_views) and view.table.manifest().version == len(
        views
    )
    assert_same_rows(
        view.table.read(), [(1, "view", 0, timestamp_at(93 * DAY), 1, 0, 93 * DAY)]
    )


def test_interrupted_backfill_does_not_expose_later_months_and_resumes(spark, tmp_path):
    duplicates = [(1, "view", 5)] * 2
    payment_ts = timestamp_at(31 * DAY)
    events = make_timeline(
        *duplicates,
        (1, "payment", 31 * DAY),
        (None, "view", 31 * DAY),
        (2, "view", 62 * DAY)
    )
    view = incremental.create_conversion_feature_view(spark, str(tmp_path), "payment")
    with stop_at_publishing("table/manifests", after=True):
        incremental.load_by_month(view, make_event_table(spark, events))
    assert_same_rows(view.table.read(), [(1, "view", 0, timestamp_at(5), 2, 0, 0)])
    assert view.history.read().count() == 2

    for _ in range(2):
        incremental.load_by_month(view, make_event_table(spark, events + events[:1]))
    age = 31 * DAY - 5
    assert_same_rows(
        view.table.read(),
        [
            (1, "view", 1, payment_ts, None, age, age),
            (2, "view", 0, timestamp_at(62 * DAY), 1, 0, 0),
        ],
    )
    assert (
        view.history.read().count() == 5 and len(view.history.obsolete_folders()) == 2
    )


def test_late_arriving_file_moves_anchor_earlier_only_for_its_tenant(
    run, spark, tmp_path
):
    options = dict(
        store=tmp_path / "store", target="payment", table=tmp_path / "features"
    )
    for tenant in ("main/p1", "main/p2"):
        lines = [
            make_raw_line(1, "view", DAY),
            make_raw_line(1, "campaign", 3 * DAY, status="delivered"),
        ]
        write_store_file(tmp_path / "store", "mixed", "2016-01-01", lines, tenant)
    run("refresh-store", **options)
    write_store_file(
        tmp_path / "store",
        "mixed",
        "2016-01-01",
        [make_raw_line(1, "payment", 0.5)],
        name="late.json",
    )
    assert [run("refresh-store", **options)["loaded"] for _ in range(2)] == [
        ["2016-01-01"],
        [],
    ]

    features = incremental.StoreFeatures(spark, str(tmp_path / "features"), "payment")
    stored_rows = features.read(lapsed_by=datetime(1970, 1, 4)).collect()

    def get_feature_values(*key):
        return {
            row.feature: row.value
            for row in stored_rows
            if (row.company, row.feature_set) == key
        }

    assert get_feature_values("p1", "conversion") == {
        "target_event": 1,
        "target_events_ts": 0.5,
    }
    assert (
        get_feature_values("p2", "conversion").items()
        >= {"target_event": 0, "last_view_secs": 2 * DAY}.items()
    )
    expected_churn = {
        "target_event": 1,
        "target_events_ts": 3 * DAY,
        "c3d_view": 1,
        "dLast_view": 2,
        "dFirst_view_days": 2,
    }
    assert (
        get_feature_values("p2", "churn") == expected_churn
        and get_feature_values("p1", "churn").items() > expected_churn.items()
    )


def test_multi_month_refresh_merges_once(spark, tmp_path):
    features = incremental.StoreFeatures(spark, str(tmp_path / "features"), "payment")
    store = EventStore(spark, str(tmp_path / "store"))
    # The invalid lines are synthetic test data.
    lines = [
        make_raw_line(1, "view", DAY),
        make_raw_line(None, "view", DAY),
        make_raw_line(1, "payment", 1e18),
        "{",
    ]
    for day in ("2015-12-31", "2016-01-02"):
        write_store_file(tmp_path / "store", "mixed", day, lines)
    features.refresh(store)
    lines.append(make_raw_line(2, "campaign", DAY, status="delivered"))
    for day in ("2015-12-31", "2016-01-01", "2016-02-01"):
        write_store_file(tmp_path / "store", "mixed", day, lines, name="late.json")
    with stop_at_publishing("history/manifests", after=True):
        features.refresh(store)
    features.refresh(store)

    assert features.view.table.manifest().version == 2
    target_fields = {"target_event": 0, "target_events_ts": DAY}
    view_features = {"count_view_86400s": 5, "last_view_secs": 0, "first_view_secs": 0}
    campaign_features = {
        "count_campaign_86400s": 3,
        "last_campaign_secs": 0,
        "first_campaign_secs": 0,
    }
    expected = {
        ("conversion", "1"): target_fields | view_features,
        ("conversion", "2"): target_fields | campaign_features,
        ("churn", "2"): target_fields,
    }
    stored_df = features.read(lapsed_by=datetime(1970, 1, 1)).drop(
        "instance", "company"
    )
    assert_same_rows(
        stored_df,
        [
            (*key, *feature)
            for key, values in expected.items()
            for feature in values.items()
        ],
    )
