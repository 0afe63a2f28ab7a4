"""Test that streaming jobs match batch results despite out-of-order rows and a mid-batch failure."""

import json
import os
from collections import defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col

from leafcast.models.filters import Funnel, event
from leafcast.models.tree import Split, Tree
from leafcast.operators import sampling
from leafcast.operators.columns import with_label
from leafcast.runtime import create_small_dataframe
from leafcast.sources import catalog
from leafcast.sources.event_store import EventStore
from leafcast.sources.warehouse import EVENT_SCHEMA
from leafcast.streaming import customers, summaries
from leafcast.streaming.ingest import ValidEvents
from leafcast.streaming.job import read_event_stream, read_parquet_stream
from leafcast.streaming.retraining import TreeRetraining
from tests import brute_force, builders
from tests.builders import (
    DAY,
    timestamp_at,
    make_event_table,
    make_raw_line,
    make_timeline,
    write_store_file,
)
from tests.comparing import assert_same_rows
from tests.stopping import stop_at_publishing

EVENT_TYPES = ["view", "view", "cart", "campaign", "campaign", "payment"]
EVENTS = builders.make_random_events(
    6, n_events=600, n_customers=70, types=EVENT_TYPES, n_moments=100, step=DAY / 2
)
EVENTS_BY_CUSTOMER = brute_force.group_by_customer(EVENTS)


def replay_with_batch_retry(
    job, input_dir, batches, open_stream, stop_after_publishing
):
    """Process the batches in order, failing the second at manifest commit and then retrying it."""
    for index, batch_df in enumerate(batches):
        batch_df.coalesce(2).write.parquet(f"{input_dir}/{index}")
        if index == 1:
            with stop_at_publishing(
                f"{job.table.path}/manifests", stop_after_publishing
            ):
                job.start(open_stream(str(input_dir))).awaitTermination()
        job.start(open_stream(str(input_dir))).awaitTermination()
    return job.read()


@pytest.fixture
def replayed(spark, tmp_path):
    def replay_events(
        job,
        batches=(EVENTS[::3], EVENTS[1::3], EVENTS[2::3]),
        stop_after_publishing=False,
    ):
        batch_dfs = [
            create_small_dataframe(spark, batch, EVENT_SCHEMA) for batch in batches
        ]
        return replay_with_batch_retry(
            job,
            tmp_path / "inbox",
            batch_dfs,
            lambda input_dir: read_event_stream(spark, input_dir),
            stop_after_publishing,
        )

    return replay_events


@pytest.mark.parametrize("stop_after_publishing", [False, True])
def test_daily_activity(spark, tmp_path, replayed, stop_after_publishing):
    events_by_day_and_type = defaultdict(list)
    for e in sum(EVENTS_BY_CUSTOMER.values(), []):
        events_by_day_and_type[e.ts.date(), e.event_type].append(e)
    assert_same_rows(
        replayed(
            summaries.DailyActivity(spark, tmp_path),
            stop_after_publishing=stop_after_publishing,
        ),
        [
            (*k, len(v), len({e.event_id for e in v}), len({e.customer_id for e in v}))
            for k, v in events_by_day_and_type.items()
        ],
    )


def sum_plan_metric(plan, name):
    """Sum the named metric across all nodes of an executed plan."""
    metric = plan.metrics().get(name)
    children = plan.children()
    node_value = metric.get().value() if metric.isDefined() else 0
    return node_value + sum(
        sum_plan_metric(children.apply(index), name) for index in range(children.size())
    )


def test_daily_activity_avoids_buffering_batch_and_shuffling_duplicates(
    spark, tmp_path
):
    n_rows, n_events = 100_000, 50_000
    # All rows belong to one customer, and half are duplicates of a single event.
    spark.range(n_rows).selectExpr(
        f"least(id + 1, {n_events}) AS event_id",
        "7L AS customer_id",
        "'view' AS event_type",
        "TIMESTAMP_NTZ '2016-01-01 12:00:00' AS ts",
    ).write.parquet(str(tmp_path / "inbox"))
    job = summaries.DailyActivity(spark, tmp_path)
    query = job.start(read_event_stream(spark, str(tmp_path / "inbox")))
    query.awaitTermination()
    assert_same_rows(
        job.read(), [(timestamp_at(0).date(), "view", n_rows, n_events, 1)]
    )
    plan = query._jsq.streamingQuery().lastExecution().executedPlan()
    assert n_events < sum_plan_metric(plan, "shuffleRecordsWritten") < 1.01 * n_events
    assert sum_plan_metric(plan, "peakMemory") < 8 * n_events


def test_daily_activity_includes_redelivered_events_only_in_row_count(
    spark, tmp_path, replayed
):
    first, second, pre_epoch = make_timeline(
        (1, "view", 5), (1, "view", 9), (1, "view", -20000 * DAY)
    )
    assert_same_rows(
        replayed(
            summaries.DailyActivity(spark, tmp_path),
            [[first, first, pre_epoch], [first], [second, first]],
        ),
        [(first.ts.date(), "view", 5, 2, 1), (pre_epoch.ts.date(), "view", 1, 1, 1)],
    )


def test_last_properties(spark, tmp_path, replayed):
    latest_events = {
        (e.customer_id, e.event_type): e for e in sum(EVENTS_BY_CUSTOMER.values(), [])
    }
    expected = [
        (*key, e.ts, *entry)
        for key, e in latest_events.items()
        for entry in (e.properties or {}).items()
    ]
    assert_same_rows(replayed(summaries.LastProperties(spark, tmp_path)), expected)


def test_payment_excludes_customer_from_audience_regardless_of_arrival_order(
    spark, tmp_path, replayed
):
    candidates_df = create_small_dataframe(
        spark, [(c, "team") for c in range(1, 6)], "customer_id bigint, plan string"
    )
    job = summaries.Audience(
        spark, tmp_path, candidates_df, event("cart"), event("payment")
    )
    batches = [
        make_timeline(
            (1, "cart", 5), (2, "payment", 9), (3, "cart", 5), (6, "cart", 5)
        ),
        make_timeline(
            (1, "payment", 1), (2, "cart", 1), (3, "cart", 2), (4, "view", 1)
        ),
        make_timeline((1, "cart", 9), (5, "cart", 7)),
    ]
    assert_same_rows(
        replayed(job, batches, stop_after_publishing=True),
        [(3, "team", timestamp_at(2)), (5, "team", timestamp_at(7))],
    )


def test_late_activity_merges_two_sessions(spark, tmp_path, replayed):
    def make_deliveries(*customer_days):
        return make_timeline(
            *[
                (customer, "campaign", day * DAY, {"status": "delivered"})
                for customer, day in customer_days
            ]
        )

    batches = [
        make_deliveries((1, 0), (1, 12), (2, 0), (3, -20000)),
        make_deliveries((1, 6), (1, 6), (2, 7)),
        make_deliveries((1, 3)),
    ]
    expected_sessions = [
        (1, 0, 12, 5),
        (2, 0, 0, 1),
        (2, 7, 7, 1),
        (3, -20000, -20000, 1),
    ]
    assert_same_rows(
        replayed(summaries.ActivitySessions(spark, tmp_path), batches),
        [
            (customer, timestamp_at(start * DAY), timestamp_at(end * DAY), n)
            for customer, start, end, n in expected_sessions
        ],
    )


def test_conversion_features(spark, tmp_path, replayed):
    job = customers.ConversionFeatures(spark, tmp_path, "payment", ["view"])
    assert_same_rows(replayed(job), job.compute(make_event_table(spark, EVENTS)))


def test_late_events_move_anchor_timestamps_earlier_or_later(spark, tmp_path, replayed):
    views = [
        (c, "view", day * DAY + second)
        for c in (1, 2, 3)
        for day in (0, 5)
        for second in (10, 20, 30)
    ]
    batches = [
        make_timeline(*views, (3, "payment", 6 * DAY)),
        make_timeline((1, "other", 6 * DAY + 15), (2, "payment", DAY + 15)),
        make_timeline((3, "view", 5 * DAY + 25), (2, "view", 9 * DAY)),
    ]
    assert_same_rows(
        replayed(
            customers.ConversionFeatures(spark, tmp_path, "payment", ["view"]), batches
        ),
        [
            (1, 0, timestamp_at(6 * DAY + 15), 2, DAY - 15, 6 * DAY + 5),
            (2, 1, timestamp_at(DAY + 15), 2, DAY - 15, DAY + 5),
            (3, 1, timestamp_at(6 * DAY), 4, DAY - 30, 6 * DAY - 10),
        ],
    )


def test_funnel_completions(spark, tmp_path, replayed):
    steps = ("view", "view", "cart")
    job = customers.FunnelCompletions(
        spark, tmp_path, Funnel(tuple(map(event, steps)), within=timedelta(days=20))
    )
    funnel_spec = builders.make_funnel(*steps, minutes=20 * 24 * 60)
    expected = [
        (c, ts)
        for c, events in EVENTS_BY_CUSTOMER.items()
        if (ts := brute_force.find_funnel_completion(events, funnel_spec))
    ]
    assert len(expected) > 3
    assert_same_rows(replayed(job, stop_after_publishing=True), expected)


def test_churn_scores(spark, tmp_path, replayed):
    splits = {
        1: Split("dLast_view", 5.0),
        2: Split("c3d_view", 0.0),
        3: Split("c3d_campaign", 0.0),
    }
    tree = Tree.from_splits(
        [split.feature for split in splits.values()], splits, {5: 1.0}
    )
    job = customers.ChurnScores(spark, tmp_path, [tree])
    actual = replayed(job).collect()
    assert {row.node_id for row in actual} == {4, 5, 6}
    expected = []
    delivery_step = builders.step(
        "campaign", builders.make_property_filter("status", "delivered")
    )
    for customer, events in EVENTS_BY_CUSTOMER.items():
        if anchor_ts := max(
            (e.ts for e in events if brute_force.matches(e, delivery_step)),
            default=None,
        ):
            view_ages_days = [
                (anchor_ts - e.ts) / timedelta(days=1)
                for e in events
                if e.event_type == "view" and e.ts <= anchor_ts
            ]
            leaf_id = (
                6
                if min(view_ages_days, default=0) > 5
                else 4 + any(age < 3 for age in view_ages_days)
            )
            expected.append((customer, anchor_ts, "tree", leaf_id, float(leaf_id == 5)))
    assert_same_rows(actual, expected)


@pytest.fixture
def feature_rows(spark):
    """Return a feature DataFrame, its batches and a stream factory. The target is positive exactly when x > 7."""
    df = spark.range(1800).selectExpr(
        "id AS customer_id", "nullif(id % 10, 0) AS x", "id % 10 - 7 AS target"
    )
    batches = [
        df.where(col("customer_id").between(start, start + 599))
        for start in (0, 600, 1200)
    ]
    return (
        df,
        batches,
        lambda input_dir: read_parquet_stream(spark, input_dir, df.schema),
    )


def test_leaf_stats(spark, tmp_path, feature_rows):
    job = summaries.LeafStats(
        spark, tmp_path, [Tree.from_splits(["x"], {1: Split("x", 6.0)}, {3: 1.0})]
    )
    stats_df = replay_with_batch_retry(
        job, tmp_path / "inbox", *feature_rows[1:], stop_after_publishing=True
    )
    assert_same_rows(stats_df, [("tree", 2, 0, 1260, 0), ("tree", 3, 360, 180, 180)])


def test_each_batch_is_scored_by_tree_trained_on_previous_batches(
    spark, tmp_path, feature_rows
):
    job = TreeRetraining(spark, tmp_path, cap=200)
    scores = replay_with_batch_retry(
        job, tmp_path / "inbox", *feature_rows[1:], stop_after_publishing=False
    ).toPandas()
    scores = scores.sort_values("customer_id")
    assert list(scores.model_name) == [
        name for name in (None, "tree-00000001", "tree-00000002") for _ in range(600)
    ]
    assert (
        pd.isna(scores.prediction[:600]).all()
        and (scores.prediction == scores.target_event)[600:].all()
    )
    assert (
        len(catalog.collect_trees(job.table.read())) == 3
        and job.newest_tree().nodes[1].threshold == 7.5
    )

    labelled_df = with_label(feature_rows[0])
    batch_sample_filter = sampling.is_sampled(
        "customer_id",
        sampling.sampling_fraction(sampling.class_sizes(labelled_df), 200),
    )
    assert_same_rows(
        job.sample.read().select("customer_id"),
        labelled_df.where(batch_sample_filter).select("customer_id"),
    )


def test_valid_events_are_appended_exactly_once_including_late_files(spark, tmp_path):
    root = tmp_path / "store"
    job = ValidEvents(spark, tmp_path / "job")
    store = EventStore(spark, str(root))
    # The second line is synthetic and intentionally truncated.
    write_store_file(
        root,
        "view",
        "2016-01-02",
        [make_raw_line(7, "view", 1.5, page={"id": 3}), "{cut"] * 2,
        "eu/007",
    )
    job.start(store.stream()).awaitTermination()
    write_store_file(
        root,
        "add to cart",
        "2016-01-01",
        [make_raw_line("b", "add to cart", 1)],
        name="old.json",
    )
    os.utime(next(root.rglob("old.json")), (1e9, 1e9))
    for _ in range(2):
        job.start(store.stream()).awaitTermination()
    assert_same_rows(
        job.read().selectExpr(
            "company", "type_dir", "customer_id", "epoch_secs", "to_json(properties)"
        ),
        [("007", "view", "7", 1.5, json.dumps({"page": {"id": 3}}, separators=",:"))]
        * 2
        + [("p1", "add%20to%20cart", "b", 1.0, "{}")],
    )
