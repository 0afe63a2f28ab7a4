"""CLI tests for the batch jobs, using small synthetic event stores with some deliberately malformed lines."""

import json
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from leafcast.plans import feature_jobs, snapshots
from leafcast.plans.incremental import create_conversion_feature_view
from leafcast.plans.ingest import EventTable
from leafcast.sources import catalog
from leafcast.sources.event_store import EventStore
from tests import brute_force, builders
from tests.builders import (
    DAY,
    timestamp_at,
    make_event_table,
    make_raw_line,
    read_documents,
    make_timeline,
    write_lines,
    write_store_file,
)
from tests.comparing import assert_same_rows
from tests.stopping import stop_at_publishing


def test_each_feature_set_reads_only_its_directory_and_target_events(run, tmp_path):
    store, out = tmp_path / "store", tmp_path / "out"
    write_store_file(
        store,
        "payment",
        "2016-01-02",
        [make_raw_line("7", "payment", 100000.5), "{cut"],
    )
    write_store_file(
        store,
        "add to cart",
        "2016-01-01",
        [make_raw_line(7, "add to cart", 1), make_raw_line("b", "misfiled", 5)],
    )
    write_store_file(
        store,
        "view",
        "2016-01-01",
        [make_raw_line("b", "view", 1e15), make_raw_line(0, "view", 9)],
    )
    write_store_file(
        store, "view", "2015-12-31", [make_raw_line("too early", "view", 9)]
    )
    options = dict(
        store=store,
        tenant=["main", "p1"],
        date_pattern="2016*",
        target="payment",
        output=out,
    )

    record_counts = run(
        "conversion-features",
        types=["add to cart", "payment", "view", "refund"],
        **options,
    )
    assert record_counts == {"add to cart": 2, "view": 2, "refund": 1}
    converted_record = {
        "customer_id": "7",
        "target_event": 1,
        "target_events_ts": 100000.5,
    }
    expected = [
        converted_record,
        converted_record,
        converted_record
        | {"last_add to cart_secs": 99999, "first_add to cart_secs": 99999},
    ]
    for event_type, ts in (("misfiled", 5), ("view", 1e15)):
        features = {
            f"count_{event_type}_86400s": 1,
            f"last_{event_type}_secs": 0,
            f"first_{event_type}_secs": 0,
        }
        expected.append(
            {"customer_id": "b", "target_event": 0, "target_events_ts": ts} | features
        )
    actual = read_documents(out)
    assert len(actual) == 5 and all(
        actual.count(record) == expected.count(record) for record in expected
    )

    with pytest.raises(AnalysisException, match="already exists"):
        run("conversion-features", types=["view"], **options)


def test_churn_records_are_isolated_by_tenant(run, spark, tmp_path):
    store, out = tmp_path / "store", tmp_path / "out"
    for tenant, day in (("eu/007", 8), ("eu/7", 8.5)):
        lines = [
            make_raw_line(1, "campaign", day * DAY, status="delivered"),
            make_raw_line(2, "campaign", 1, status="sent"),
        ]
        write_store_file(
            store,
            "campaign",
            "2016-01-01",
            [*lines, make_raw_line("1", "view", 5.5 * DAY)],
            tenant,
        )
    run("churn-features", store=store, now="1970-01-11", horizon_days=2, output=out)
    values = {
        row[1:4]: row.value
        for row in feature_jobs.read_churn_records(spark, str(out)).collect()
    }
    names = (
        "target_event",
        "target_events_ts",
        "dLast_view",
        "dFirst_view_days",
        "c3d_view",
    )
    assert values == {
        **{
            ("007", "1", name): value
            for name, value in zip(names, (1, 8 * DAY, 2.5, 2.5, 1))
        },
        **{("7", "1", name): value for name, value in zip(names, (0, 8.5 * DAY, 3, 3))},
    }


def test_store_without_valid_lines_returns_empty_results(run, spark, tmp_path):
    write_store_file(tmp_path / "store", "view", "2016-01-01", ["{cut"])
    options = dict(store=tmp_path / "store", target="payment")
    record_counts = run(
        "conversion-features",
        tenant=["main", "p1"],
        types="view",
        output=tmp_path / "sets",
        **options,
    )
    assert (
        record_counts == {"view": 0}
        and feature_jobs.read_conversion_records(
            spark, str(tmp_path / "sets")
        ).isEmpty()
    )
    assert run("store-to-tree", output=tmp_path / "trees", **options) == {}


def test_ingestion_resumes_and_reloads_individual_dates(run, spark, tmp_path):
    store = tmp_path / "store"
    table = EventTable(spark, tmp_path / "table")
    days = ["2016-01-01", "2016-01-02", "2016-01-03"]
    for customer_id, day in enumerate(days, start=1):
        write_store_file(
            store,
            "view",
            day,
            [make_raw_line(customer_id, "view", 0.5, cart={"items": [1]})] * 2
            + ["{cut"],
        )
    with stop_at_publishing("0000000002"):
        table.load_new(EventStore(spark, str(store)), dates_per_commit=1)
    assert run("ingest", store=store, table=tmp_path / "table") == {"loaded": days[1:]}

    write_store_file(
        store, "view", days[0], [make_raw_line("unseen", "view", 1)], name="late.json"
    )
    write_store_file(
        store,
        "view",
        days[1],
        [make_raw_line("late", "view", 1e13), make_raw_line(0, "view", 1)],
        name="late.json",
    )
    run("ingest", store=store, table=tmp_path / "table", reload=days[1])
    expected_ts = datetime(1970, 1, 1, 0, 0, 0, 500000)
    assert_same_rows(
        table.events().selectExpr(
            "date_dir", "customer_id", "ts", "to_json(properties)"
        ),
        [
            (day, str(n), expected_ts, '{"cart":{"items":[1]}}')
            for n, day in enumerate(days, start=1)
        ]
        * 2
        + [(days[1], "late", None, "{}")],
    )
    assert_same_rows(
        table.rejects().select("date_dir", "line", "reason"),
        [(day, "{cut", "malformed") for day in days]
        + [(days[1], make_raw_line(0, "view", 1), "no_customer")],
    )

    for expected_dates in (days[:1], []):
        assert run("ingest", store=store, table=tmp_path / "table") == {
            "loaded": expected_dates
        }
    assert (
        table.events().count(),
        table.events().where("customer_id = 'unseen'").count(),
    ) == (8, 1)


def test_trains_one_tree_per_tenant_on_its_own_event_types(run, spark, tmp_path):
    store, out = tmp_path / "store", tmp_path / "out"
    for tenant, predictive_type in (("main/p1", "demo"), ("main/p2", "Demo")):
        lines = [make_raw_line(c, "view", 5) for c in range(1, 81)]
        lines += [
            make_raw_line(c, event_type, 5)
            for c in range(1, 31)
            for event_type in (predictive_type, "payment")
        ]
        write_store_file(store, "mixed", "2016-01-01", lines, tenant)
    report = run("store-to-tree", store=store, target="payment", output=out)
    assert report["main/p1"][0] == {
        "segment": "count_demo_86400s>0.5",
        "size": 30,
        "rate": 1,
    }
    assert report["main/p2"][0] == {
        "segment": "count_Demo_86400s>0.5",
        "size": 30,
        "rate": 1,
    }
    trees = catalog.read_trees(spark, str(out / "trees"), "conversion")
    assert [(tree.name, *tree.nodes[1].counts) for tree in trees] == [
        ("main/p1", 30, 50),
        ("main/p2", 30, 50),
    ]
    assert spark.read.parquet(str(out / "features")).count() == 160

    run("ingest", store=store, table=tmp_path / "table")
    options = dict(ingested=tmp_path / "table", trees=out / "trees", target="payment")
    run("score-store", output=tmp_path / "scores", **options)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scores")),
        [
            (
                "main",
                company,
                "conversion",
                str(c),
                int(c <= 30),
                2 + (c <= 30),
                [feature],
                [0.5],
                float(c <= 30),
            )
            for company, feature in (
                ("p1", "count_demo_86400s"),
                ("p2", "count_Demo_86400s"),
            )
            for c in range(1, 81)
        ],
    )
    write_store_file(
        store, "view", "2016-01-01", [make_raw_line(1, "view", 5)], "main/new"
    )
    run("ingest", store=store, table=tmp_path / "table")
    with pytest.raises(ValueError, match="main/new has customers"):
        run("score-store", output=tmp_path / "more", **options)
    with pytest.raises(ValueError, match="no training tree"):
        run(
            "score",
            rows=out / "features",
            trees=out / "trees",
            output=tmp_path / "more",
        )


def test_downstream_jobs_read_ingested_table(run, spark, tmp_path):
    # In p1, the customers who complained bought after a mobile view and have churned. No customer in p2 did.
    store = tmp_path / "store"
    table = tmp_path / "table"
    now = "1970-01-21"
    lines = [
        make_raw_line(c, "campaign", (5 if c <= 20 else 19) * DAY, status="delivered")
        for c in range(1, 61)
    ]
    same_ts_lines = [
        make_raw_line(1, "view", 2, device="1"),
        make_raw_line(1, "buy", 2),
    ]
    write_store_file(store, "mixed", "2016-01-01", same_ts_lines, "main/p2")
    lines += [
        make_raw_line(c, "view", 1, device="1" if c <= 20 else 1) for c in range(1, 61)
    ]
    lines += [
        make_raw_line(c, event_type, 2)
        for c in range(1, 61)
        for event_type in ["buy", "complaint"][: 1 + (c <= 20)]
    ]
    write_store_file(
        store,
        "mixed",
        "2016-01-01",
        [*lines, make_raw_line("beyond the calendar", "view", 1e15)],
    )
    run("ingest", store=store, table=table)
    p1_options = dict(events=table, tenant=["main", "p1"])

    report = run("churn-model", now=now, output=tmp_path / "tree", **p1_options)
    assert [(segment["size"], segment["rate"]) for segment in report] == [
        (20, 1),
        (40, 0),
    ]
    run(
        "score-events",
        trees=tmp_path / "tree",
        now=now,
        output=tmp_path / "scores",
        **p1_options,
    )
    scores = spark.read.parquet(str(tmp_path / "scores")).select(
        "customer_id", "prediction"
    )
    assert_same_rows(scores, [(str(c), float(c <= 20)) for c in range(1, 61)])
    assert list(
        run("store-churn-model", ingested=table, now=now, output=tmp_path / "trees")
    ) == ["main/p1"]

    run(
        "refresh",
        target="complaint",
        now="2016-01-02",
        table=tmp_path / "view",
        **p1_options,
    )
    refreshed_df = create_conversion_feature_view(
        spark, str(tmp_path / "view"), "complaint"
    ).table.read()
    assert set(refreshed_df.select("customer_id", "target_event").collect()) == {
        (str(c), c <= 20) for c in range(1, 61)
    }

    funnel = builders.make_funnel(
        builders.step("view", builders.make_property_filter("device", "1")), "buy"
    )
    definition = builders.definition([[]], [[funnel]], [builders.step("complaint")])
    write_lines(tmp_path / "mobile.json", [json.dumps(definition)])
    report = run(
        "predict-store",
        ingested=table,
        definition=tmp_path / "mobile.json",
        output=tmp_path / "results",
    )
    assert {
        name: [(segment["size"], segment["rate"]) for segment in segments]
        for name, segments in report.items()
    } == {
        "main/p1/mobile": [(20, 1), (40, 0)],
        "main/p2/mobile": [(1, 0)],
    }
    assert sorted(
        document["company"] for document in read_documents(tmp_path / "results")
    ) == ["p1", "p2"]
    with pytest.raises(ValueError, match="--tenant"):
        run("churn-model", events=table, now=now, output=tmp_path / "mixed")


def test_binning_and_training_use_conversion_record_label(run, tmp_path):
    store = tmp_path / "store"
    records = tmp_path / "records"
    write_store_file(
        store,
        "a view",
        "2016-01-01",
        [make_raw_line(c, "a view", 5) for c in range(1, 81)],
    )
    write_store_file(
        store,
        "payment",
        "2016-01-01",
        [make_raw_line(c, "payment", 7) for c in range(1, 31)],
    )
    run(
        "conversion-features",
        store=store,
        tenant=["main", "p1"],
        target="payment",
        types="a view",
        output=records,
    )
    report = run("train", records=records, output=tmp_path / "tree")
    assert [(segment["size"], segment["rate"]) for segment in report] == [
        (30, 1),
        (50, 0),
    ]

    reports_by_type = run(
        "train-feature-sets",
        records=records,
        types=["a view", "refund"],
        output=tmp_path / "sets",
    )
    assert reports_by_type == {"a view": report}
    run("bin-records", records=records, label="target_event", output=tmp_path / "bins")
    for output_dir in (tmp_path / "sets" / "a%20view", tmp_path / "bins"):
        actual = [
            (r["customer_id"], r["target_event"], r["target_events_ts"])
            for r in read_documents(output_dir / "binned")
        ]
        assert_same_rows(
            actual, [(str(c), c <= 30, 7 if c <= 30 else 5) for c in range(1, 81)]
        )
    with pytest.raises(ValueError, match="no record has"):
        run("train", records=records, label="outcome", output=tmp_path / "unlabelled")


def test_scorecard_weights_minimise_regularised_loss(run, tmp_path):
    rng = np.random.default_rng(0)
    table = pd.DataFrame(
        {
            "plan": rng.choice(["a", "b", None], 400),
            "n.x": rng.integers(9, size=400),
            "same": 1,
        }
    )
    table["target"] = (
        (table.plan == "a") + table["n.x"] / 9 + rng.random(400) > 1.4
    ).astype(int)
    table["n_purchase"] = table.target
    write_lines(
        tmp_path / "in" / "0.json", [table.to_json(orient="records", lines=True)]
    )
    run("scorecard", records=tmp_path / "in", output=tmp_path / "card")
    run(
        "bin-records",
        records=tmp_path / "in",
        rules=tmp_path / "card" / "rules",
        output=tmp_path / "bins",
    )

    scorecard = read_documents(tmp_path / "card" / "weights")
    binned = pd.DataFrame(read_documents(tmp_path / "bins"))
    one_hot_bins = pd.DataFrame(
        {i: binned[row["column_name"]] == row["bin"] for i, row in enumerate(scorecard)}
    )
    assert {row["column_name"] for row in scorecard} == {"plan", "n.x", "same"} and set(
        one_hot_bins.sum(axis=1)
    ) == {3}
    assert [row["n_pos"] for row in scorecard] == list(
        one_hot_bins[binned.target == 1].sum()
    )
    assert [row["weight"] for row in scorecard if row["column_name"] == "same"] == [0]
    problem = brute_force.LogisticProblem(one_hot_bins, binned.target)
    weights = np.array(
        [*(row["weight"] for row in scorecard), scorecard[0]["intercept"]]
    )
    assert problem.objective(weights) <= problem.objective(problem.optimum()) + 1e-6


def test_only_churn_job_rounds_timestamps_and_neither_job_clamps_them(
    run, spark, tmp_path
):
    now = 1452000000.0
    lines = [
        make_raw_line(1, "view", now + 3e-7),
        make_raw_line(1, "view", now - DAY + 3e-7),
        make_raw_line(2, "view", 0),
    ]
    for customer, ts in ((1, now), (2, 1e305)):
        lines += [
            make_raw_line(customer, "payment", ts),
            make_raw_line(customer, "campaign", ts, status="delivered"),
        ]
    write_store_file(tmp_path / "store", "view", "2016-01-01", lines)
    options = dict(store=tmp_path / "store", output=tmp_path / "conversion")
    run(
        "conversion-features",
        tenant=["main", "p1"],
        target="payment",
        types="view",
        **options,
    )
    run(
        "churn-features",
        store=tmp_path / "store",
        now="2016-02-01",
        output=tmp_path / "churn",
    )

    def read_fields(output_dir, *fields):
        return sorted(
            [record.get(field) for field in fields]
            for record in read_documents(tmp_path / output_dir)
        )

    actual = read_fields(
        "conversion", "target_events_ts", "last_view_secs", "count_view_86400s"
    )
    assert actual == [[now, DAY - 1, 1], [1e305, 1e305, None]]
    assert read_fields("churn", "target_events_ts", "dLast_view", "c3d_view") == [
        [now, 0, 2],
        [1e305, 1e305 / DAY, None],
    ]


def test_tree_trained_on_records_annotates_and_scores_table(run, spark, tmp_path):
    targets = [0, None, "3", -1, 2, 1.5]
    records = [
        {"target": t, "x.y": i, "X.y": 1, "n_purchase": i // 4, "z": "1"}
        for i, t in enumerate(targets)
    ] * 20
    write_lines(tmp_path / "records" / "0.json", [*map(json.dumps, records), "{cut"])
    report = run("train", records=tmp_path / "records", output=tmp_path / "tree")
    assert report == [
        {"segment": "x.y>3.5", "size": 40, "rate": 1},
        {"segment": "x.y<=3.5", "size": 80, "rate": 0},
    ]
    (saved_model,) = read_documents(tmp_path / "tree")
    assert (
        saved_model["features"],
        saved_model["tree"]["good"],
        saved_model["tree"]["bad"],
    ) == (["X.y", "x.y"], 40, 80)

    input_df = spark.range(10).selectExpr(
        "id AS customer_id", "id AS `x.y`", "id % 2 AS target"
    )
    input_df.write.parquet(str(tmp_path / "rows"))
    run(
        "annotate",
        rows=tmp_path / "rows",
        trees=tmp_path / "tree",
        output=tmp_path / "annotated",
    )
    children = read_documents(tmp_path / "annotated")[0]["tree"]["children"]
    assert [
        (child["good"], child["bad"], child["prediction"]) for child in children
    ] == [(2, 2, 0), (3, 3, 1)]

    run(
        "score",
        rows=tmp_path / "rows",
        trees=tmp_path / "tree",
        output=tmp_path / "scores",
    )
    scores = spark.read.parquet(str(tmp_path / "scores")).where("customer_id IN (3, 4)")
    assert_same_rows(
        scores, [(3, "tree", 2, 0.0, "x.y<=3.5"), (4, "tree", 3, 1.0, "x.y>3.5")]
    )


def test_saved_bin_rules_apply_to_new_records(run, tmp_path):
    training_records = [
        {"n": n, "zip": str(n % 2), "gone": n % 10 or None} for n in range(1, 11)
    ]
    write_lines(tmp_path / "first" / "0.json", map(json.dumps, training_records))
    run("bin-records", records=tmp_path / "first", output=tmp_path / "fitted")
    write_lines(
        tmp_path / "later" / "0.json",
        ['{"customer_id": 1, "n": 99, "zip": 1, "new": 5}'],
    )
    run(
        "bin-records",
        records=tmp_path / "later",
        rules=tmp_path / "fitted" / "rules",
        output=tmp_path / "applied",
    )
    assert read_documents(tmp_path / "applied") == [
        {"customer_id": 1, "n": 6, "zip": 2, "new": -1, "gone": 1}
    ]


def test_lookback_windows_are_configurable(run, tmp_path):
    lines = [
        make_raw_line(1, "view", 0),
        make_raw_line(1, "campaign", 5 * DAY, status="delivered"),
    ]
    write_store_file(tmp_path / "store", "view", "2016-01-01", lines)
    churn_options = dict(
        store=tmp_path / "store", now="1970-01-07", output=tmp_path / "churn"
    )
    run("churn-features", look_back_days=[1, 7], counts_only=[], **churn_options)
    assert read_documents(tmp_path / "churn") == [
        {
            "customer_id": "1",
            "target_event": 0,
            "target_events_ts": 5 * DAY,
            "c7d_view": 1,
        }
    ]
    conversion_options = dict(
        store=tmp_path / "store", tenant=["main", "p1"], output=tmp_path / "conversion"
    )
    run(
        "conversion-features",
        target="payment",
        types="view",
        look_back_secs="all",
        **conversion_options,
    )
    assert read_documents(tmp_path / "conversion")[0]["count_view_all"] == 1


def test_late_arriving_events_do_not_change_earlier_snapshots(run, spark, tmp_path):
    delivery, view, late_view = make_timeline(
        (1, "campaign", 2 * DAY, {"status": "delivered"}), (1, "v", DAY), (1, "v", 0)
    )
    events = [
        delivery._replace(arrived_at=timestamp_at(3 * DAY)),
        view,
        late_view._replace(arrived_at=timestamp_at(3 * DAY + 1)),
    ]
    make_event_table(spark, events).write.parquet(str(tmp_path / "events"))
    options = dict(
        events=tmp_path / "events",
        types="v",
        now="2016-01-11",
        table=tmp_path / "snapshots",
    )
    run("weekly-snapshots", since="2015-12-28", **options)
    run("weekly-snapshots", since="2016-01-11", **options)
    assert_same_rows(
        snapshots.get_snapshot_table(spark, tmp_path / "snapshots").read(),
        [
            (date(2016, 1, 4), 1, 0, timestamp_at(2 * DAY), 1, 1.0, 1.0),
            (date(2016, 1, 11), 1, 1, timestamp_at(2 * DAY), 2, 1.0, 2.0),
        ],
    )
